"""Language-model scores: counts and baseline exactly, the model against the baseline on held-out text."""

from __future__ import annotations

import math
import random
import re
import time
import zlib
from collections import Counter

import numpy as np

from test_tables import shuffle_files

from ledgerkite.llm.context_mixing import Speller, TextModel, language_model_scores


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), "<end>"]


def test_counts_baseline_and_gain(documents_of):
    pick = random.Random(2)
    languages = [["".join(pick.choices(letters, k=pick.randint(2, 7))) for _ in range(150)] for letters in ("abcdefg", "mnopqrs", "uvwxyzé")]
    rows = []
    for i in range(300):
        words = languages[i % 3]
        common = [words[0]] * 12
        rows.append((i, " ".join(pick.sample([*common, *pick.choices(words, k=60)], 72)).title()))
    rows += [(400, None), (401, ""), (402, "only\x1cnew words Here"), (402, "again"), (None, "nobody")]
    got = language_model_scores(documents_of(rows)).collect()
    held = lambda i: i is None or zlib.crc32(str(i).encode()) % 10 == 0
    count = Counter(t for i, text in rows if not held(i) for t in tokens(text))
    total = sum(count.values())
    want = []
    for i, text in rows:
        base = sum(math.log10((count[t] + 0.1) / (total + 0.1 * (len(count) + 1))) for t in tokens(text))
        want.append((str(i), held(i), len(tokens(text)), sum(count[t] > 0 for t in tokens(text)), total, round(base, 6)))
    assert sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == sorted(want)
    unseen = [r for r in got if r.held_out and r.n_tokens > 5]
    assert sum(r.score for r in unseen) > 0.9 * sum(r.base_score for r in unseen)
    assert all(r.score < 0 and r.bits_per_byte > 0 for r in got)


def test_spelling_is_a_probability():
    speller = Speller()
    words = ["ab", "abc", "b", "abab"] * 30
    speller.count(words)
    for _ in range(5):
        speller.log10(words, 0.02)
    # All continuations of a prefix share its probability, so single bytes and their ends sum to at most one.
    ones = [chr(c) for c in range(128) if c != 32]
    p = 10 ** speller.log10(ones + [" "])
    assert 0 < p.sum() <= 1.000001


def test_word_order_counts(documents_of):
    pick = random.Random(5)
    words = ["".join(pick.choices("abcdefgh", k=5)) for _ in range(300)]
    after = {w: pick.sample(words, 3) for w in words}

    def text():
        line = [pick.choice(words)]
        while len(line) < 80:
            line.append(pick.choice(after[line[-1]]))
        return line

    held = [i for i in range(2000) if zlib.crc32(str(i).encode()) % 10 == 0][:20]
    learnt = [(i, " ".join(text())) for i in range(500) if zlib.crc32(str(i).encode()) % 10]
    lines = [text() for _ in held]
    ordered = [(i, " ".join(line)) for i, line in zip(held, lines, strict=True)]
    mixed = [(i, " ".join(pick.sample(line, len(line)))) for i, line in zip(held, lines, strict=True)]
    score = lambda rows: {r.doc_id: r for r in language_model_scores(documents_of(learnt + rows)).collect() if r.held_out}
    a, b = score(ordered), score(mixed)
    assert all(abs(a[i].base_score - b[i].base_score) < 1e-6 for i in held)
    assert all(a[i].score > b[i].score + 10 for i in held)
    assert all(a[i].score > 0.8 * a[i].base_score for i in held)


def test_codes_after_a_text_sum_to_one():
    pick = np.random.default_rng(3)
    text = pick.choice(pick.integers(0, 1 << 32, 50, np.uint32), 5000)
    start = np.arange(5000) // 100 * 100
    common = np.zeros(1 << 12, bool)
    common[text[:5] >> 20] = True
    model = TextModel(np.zeros((2, 1 << 16), np.int32), common)
    model.count(text, start)
    model.log10(text, start, learn=True)
    # Every possible code as the last word of a copy of the same text, which repeats two of its words.
    every = np.arange(1 << 12, dtype=np.uint32) << np.uint32(20)
    copies = np.column_stack([np.tile(text[[0, 1, 2, 0, 1]], (len(every), 1)), every]).ravel()
    last = model.log10(copies, np.arange(len(copies)) // 6 * 6)[5::6]
    assert abs((10**last).sum() - 1) < 1e-6


def test_empty_table(documents_of):
    assert language_model_scores(documents_of([])).count() == 0


def test_learning_leaves_no_shuffle_files(spark, documents_of):
    before = shuffle_files(spark)
    scores = language_model_scores(documents_of([(i, f"one two three{i % 9} four{i}") for i in range(60)]))
    for _ in range(50):  # Spark removes them in the background
        if not (left := shuffle_files(spark) - before):
            break
        time.sleep(0.1)
    assert not left
    assert scores.count() == 60
