"""Exact deduplication against a plain grouping, and the fingerprint code's round trip."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from ledgerkite.llm.exact_dedup import exact_duplicates, rice_decode, rice_encode

ROWS = [
    (1, "a b c"), (2, "abc "), (3, "a  b\tc\n"), (4, "abd"), (5, None), (6, ""), (7, " \r\n"), (8, "é"), (9, "é "),
    (10, "x" * 50_000), (11, "x " * 50_000), (12, "unique"), (13, "unique"), (13, "unique"), (14, "A b c"),
]


def expected(rows):
    bare = lambda t: "".join(c for c in t or "" if c not in " \t\n\x0b\x0c\r")
    out = []
    for i, t in rows:
        group = [(-len(u or ""), j) for j, u in rows if bare(u) == bare(t)]
        out.append((i, min(group)[1], len(group), hashlib.sha256(bare(t).encode()).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize("per_owner", [500_000, 2])
def test_groups_match_a_plain_grouping(documents_of, per_owner):
    got = exact_duplicates(documents_of(ROWS), per_owner).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == expected(ROWS)
    kept = [r.doc_id for r in got if r.kept]
    assert sorted(kept) == sorted({r.keep_id for r in got})


def test_ids_may_be_text(spark):
    rows = [("b", "same text"), ("a", "same text"), (None, "same text"), ("c", "other")]
    got = exact_duplicates(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert sorted((r.doc_id or "", r.keep_id, r.kept) for r in got) == [("", "a", False), ("a", "a", True), ("b", "a", False), ("c", "c", True)]


def test_empty_table(documents_of):
    assert exact_duplicates(documents_of([])).count() == 0


@pytest.mark.parametrize("size", [1, 2, 1000])
def test_rice_code_round_trip(size):
    values = np.unique(np.random.default_rng(size).integers(0, 2**63, size).astype(np.uint64) * np.uint64(2))
    low, code = rice_encode(values)
    assert (rice_decode(low, len(values), code) == values).all()
    assert len(code) < 9 * size + 9
