"""Quality and toxicity classifiers: weights against plain loops, held-out accuracy, and odd input."""

from __future__ import annotations

import math
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerkite.llm import quality, toxicity

SCHEMA = "doc_id long, text string, score string"
LABELS = "doc_id long, quality int, toxic int"
INSULTS = ("blockhead", "nitwit", "dunderhead")  # harmless words that stand for insults in the test


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def made_up_corpus(count=400):
    """Good prose and repetitive junk, a quarter of each with an insult; odd texts have no labels."""
    pick = random.Random(6)
    word = lambda: "".join(pick.choices("abcdefghijklmnop", k=pick.randint(2, 9)))
    vocabulary = [word() for _ in range(900)]
    docs, labels = [], []
    for i in range(count):
        good, toxic = i % 2, int(i % 4 < 1 or i % 8 == 5)
        words = pick.choices(vocabulary, k=80) if good else pick.choices(vocabulary[:6], k=60) + ["$$$", "123"] * 9
        if toxic:
            words[10:10] = [pick.choice(INSULTS), pick.choice(INSULTS)]
        docs.append((i, " ".join(words).capitalize() + "."))
        labels.append((i, good, toxic))
    odd = [(1000, None), (1001, ""), (1002, "word " * 400_000), (1003, "\n\t"), docs[3], docs[3]]
    return docs + odd, labels + [(5000, 1, 1), (7, None, None), (9, 3, 4), labels[11]]


@pytest.mark.parametrize("score,column", [(quality.score_quality, 1), (toxicity.score_toxicity, 2)])
def test_held_out_documents_and_odd_texts(spark, score, column):
    docs, labels = made_up_corpus()
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], SCHEMA).repartition(4)
    got = score(table, spark.createDataFrame(labels, LABELS)).collect()
    assert sorted(r.doc_id for r in got) == sorted(i for i, _ in docs)
    truth = {row[0]: row[column] for row in labels[:400]}
    tested = [r for r in got if r.doc_id < 1000 and held_out(r.doc_id)]
    assert all(r.held_out == held_out(r.doc_id) and 0 <= r.score <= 1 for r in got)
    assert sum(r.predicted == truth[r.doc_id] for r in tested) >= 0.95 * len(tested) > 50
    # Labels of the held-out fold teach nothing.
    flip = lambda i, label: 1 - label if label in (0, 1) and held_out(i) else label
    turned = [(i, flip(i, q), flip(i, t)) for i, q, t in labels]
    again = score(table, spark.createDataFrame(turned, LABELS)).collect()
    scores = lambda rows: [r.score for r in sorted(rows, key=lambda r: (r.doc_id, r.score))]
    assert scores(again) == pytest.approx(scores(got))


@pytest.mark.parametrize("score,constant", [(quality.score_quality, 0.3), (toxicity.score_toxicity, 0.0)])
def test_without_usable_labels_or_documents(spark, score, constant):
    docs = spark.createDataFrame([(1, "some text", "x"), (2, None, "x")], SCHEMA)
    none = spark.createDataFrame([], LABELS)
    assert [r.score for r in score(docs, none).collect()] == pytest.approx([constant] * 2)
    assert score(docs.limit(0), spark.createDataFrame([(1, 1, 0), (2, 0, 1)], LABELS)).count() == 0


def test_one_label_only(spark):
    docs, labels = made_up_corpus(40)
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], SCHEMA)
    only = spark.createDataFrame([(i, 1, 0) for i, _, _ in labels], LABELS)
    assert {r.score for r in quality.score_quality(table, only).collect()} == {0.3}
    assert all(r.predicted == 0 for r in toxicity.score_toxicity(table, only).collect())


def test_online_updates_match_a_plain_loop():
    draw = np.random.default_rng(2)
    s = toxicity.Settings(bits=5, l1=0.3, epochs=3)
    rows = [np.unique(draw.integers(0, 32, 6)).astype(np.int32) for _ in range(60)]
    labels = np.array([float(5 in r) for r in rows])
    z, n = [0.0] * 33, [0.0] * 33

    def weight(i):
        if abs(z[i]) <= s.l1:
            return 0.0
        return -(z[i] - math.copysign(s.l1, z[i])) / ((s.beta + math.sqrt(n[i])) / s.alpha + s.l2)

    for _ in range(s.epochs):
        for row, y in zip(rows, labels):
            active = [*row, 32]
            w = [weight(i) for i in active]
            g = (1 / (1 + math.exp(-sum(w))) - y) * (s.toxic_weight if y else 1)
            for i, old in zip(active, w):
                z[i] += g - (math.sqrt(n[i] + g * g) - math.sqrt(n[i])) / s.alpha * old
                n[i] += g * g
    weights, bias = toxicity.fit_ftrl(rows, labels, s)
    assert weights.tolist() == pytest.approx([weight(i) for i in range(32)]) and bias == pytest.approx(weight(32))


def test_pair_weights_minimise_the_ranking_loss():
    draw = np.random.default_rng(4)
    better, worse = draw.normal(0.4, 1, (500, 3)), draw.normal(0, 1, (500, 3))
    w = quality.fit_pairs(better, worse, 0.01, 30)
    plain = np.zeros(3)
    for _ in range(3000):  # gradient descent on the same loss, pair by pair
        slope = 0.01 * plain
        for gap in (better - worse).reshape(10, 50, 3):
            slope = slope - (gap / (1 + np.exp(gap @ plain))[:, None]).sum(axis=0) / 500
        plain = plain - 0.5 * slope
    assert w == pytest.approx(plain, abs=1e-5)


def test_groups_give_the_sums_of_all_their_pairs():
    draw = np.random.default_rng(5)
    good, bad = draw.normal(0.4, 1, (30, 3)), draw.normal(0, 1, (20, 3))
    grouped = quality.newton_steps(lambda w: quality.group_sums(good, bad, w), 3, 0.01, 30)
    assert grouped == pytest.approx(quality.fit_pairs(np.repeat(good, 20, axis=0), np.tile(bad, (30, 1)), 0.01, 30))


def test_quality_is_learnt_from_every_label(spark):
    """Bad examples come last in the order of hashed ids, behind more than 20,000 good ones."""
    ids = [r.id for r in spark.range(27_000).orderBy(F.xxhash64("id")).collect()]
    bad = set(ids[-1000:])
    docs = spark.createDataFrame([(i, "no no no no" if i in bad else f"Some text, number {i}.", "x") for i in ids], SCHEMA)
    got = quality.score_quality(docs, spark.createDataFrame([(i, int(i not in bad), 0) for i in ids], LABELS)).collect()
    assert all(r.predicted == (r.doc_id not in bad) for r in got)
