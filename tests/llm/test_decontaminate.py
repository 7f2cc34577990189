"""Benchmark containment against a plain scan of every window."""

from __future__ import annotations

import hashlib
import re

import pytest

from ledgerkite.llm.decontaminate import contamination

LONG = " ".join(f"t{i}" for i in range(25))
ITEMS = [(1, LONG), (2, "Short item"), (3, None), (4, ""), (10, "the the the the the the the the the the the"), (11, "Short, item!"), (12, "é-ß")]
DOCS = [
    (1, "x " + LONG.upper() + " y"), (2, "t0 t1 t2 t3 t4 t5 t6 t7 t8"), (3, "a short-item b SHORT item"), (4, None), (5, "the " * 30),
    (6, "q t5 t6 t7 t8 t9 t10 t11 t12 t13 t14 t16 t17"), (7, "É ß é ß"), (8, ""), (9, "item short"), (9, "short item"), (9, "short item"),
    (10, "t15 t16 t17 t18 t19 t20 t21 t22 t23 t24"), (11, "é ß"),
]


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items):
    out = []
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for item, t in items:
            v = words(t)
            for window in [v[i : i + 10] for i in range(max(1, len(v) - 9))] if v else []:
                for at in range(len(w) - len(window) + 1):
                    if w[at : at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        found.add(str(item))
        names = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.append((doc_id, len(w), len(hit), len(found), names, bool(hit)))
    return sorted(out)


@pytest.mark.parametrize("broadcast_rows", [500_000, 0])
def test_matches_a_plain_scan(spark, documents_of, broadcast_rows):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    got = contamination(documents_of(DOCS), items, broadcast_rows=broadcast_rows)
    assert sorted(tuple(r) for r in got.collect()) == expected(DOCS, ITEMS)


def test_empty_tables(spark, documents_of):
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.contaminated for r in contamination(documents_of(DOCS[:2]), none).collect()] == [False, False]
    assert contamination(documents_of([]), none).count() == 0
