"""Phrase mining against a plain count of every phrase, and the guarantee of the summaries."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerkite.llm import collocations as module
from ledgerkite.llm.collocations import Summary, collocations


def expected(rows, min_count, max_words, per_language):
    counts, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        folded = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", folded):
            found = re.findall(r"[^ \t]+", piece)
            words[lang] += len(found)
            for n in range(1, max_words + 1):
                counts[lang].update(tuple(found[i : i + n]) for i in range(len(found) - n + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        scored = []
        for p, a in candidates.items():
            score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            inside = lambda q: len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))
            if not any(inside(q) and 100 * b >= 80 * a for q, b in candidates.items()):
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:per_language], 1):
            out.append((lang, rank, p.decode(), -a, l, r, words[lang], -score))
    return sorted(out)


def made_up_texts(seed, size):
    """Random texts of few words, with punctuation, so that many phrases repeat."""
    draw = random.Random(seed)
    vocabulary = ["New", "york", "city", "É", "é", "a", "b", "c d", " ", "x'y", "z"]
    marks = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", " ? "]
    text = lambda: "".join(draw.choice(vocabulary) + draw.choice(marks) for _ in range(draw.randrange(60)))
    return [(text(), draw.choice(["en", "fr", None, ""])) for _ in range(size)] + [(None, "en"), ("", "en"), ("...", None)]


@pytest.mark.parametrize("seed,held", [(1, 12_000_000), (2, 500)])
def test_matches_a_plain_count(spark, monkeypatch, seed, held):
    monkeypatch.setattr(module, "_HELD_HASHES", held)
    monkeypatch.setattr(module, "CHARACTERS_PER_PARTITION", 5000)
    rows = made_up_texts(seed, 300)
    rows += rows[:20]
    table = spark.createDataFrame([(t, lang, "x") for t, lang in rows], "text string, lang string, phrase string").repartition(5)
    got = [tuple(r) for r in collocations(table, min_count=8, per_language=50).collect()]
    assert sorted(got) == expected(rows, 8, 4, 50) and len(got) > 60


def test_very_long_text_and_empty_table(spark):
    long = spark.createDataFrame([("alpha beta " * 300_000, "en")], "text string, lang string")
    # "beta alpha" and "alpha beta" lie inside the longer phrases, which are as frequent.
    assert [r.phrase for r in collocations(long).collect()] == ["alpha beta alpha beta", "beta alpha beta alpha"]
    assert collocations(long.limit(0)).count() == 0


def test_summaries_keep_every_frequent_key():
    draw = np.random.default_rng(5)
    keys = np.minimum(draw.zipf(1.3, 200_000), 1 << 31).astype(np.uint32)
    summary = Summary(len(keys) // 30 + 1)
    for part in np.array_split(keys, 40):
        summary.add(*np.unique(part, return_counts=True))
        summary.settle()
    frequent, counts = np.unique(keys, return_counts=True)
    assert summary.taken < 30 and len(summary.keys) <= summary.capacity
    assert set(frequent[counts >= 30]) <= set(summary.at_least(30))
