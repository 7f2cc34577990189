"""Clustering against plain k-means on integers."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from ledgerkite.llm.centroids import cluster_vectors, nearest_centroids

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain(rows, clusters, rounds, dimensions):
    kept = [(i, tuple(math.floor(1024 * x) for x in v)) for i, v in rows if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]]
    apart = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    nearest = lambda v: min(range(len(centroids)), key=lambda k: (apart(v, centroids[k]), k))
    for _ in range(rounds):
        names = [nearest(v) for _, v in kept]
        for k in range(len(centroids)):
            own = [v for (_, v), name in zip(kept, names) if name == k]
            if own:
                centroids[k] = tuple(sum(c) // len(own) for c in zip(*own))
    found = [(i, nearest(v), apart(v, centroids[nearest(v)])) for i, v in kept]
    total = lambda k: sum(d for _, c, d in found if k in (None, c))
    digest = lambda k: hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest()
    return sorted((i, k, d, total(k), total(None), digest(k)) for i, k, d in found)


def vectors(count, dimensions, seed=0):
    draw = np.random.default_rng(seed)
    return [(i, [float(x) for x in np.float32(draw.normal(size=dimensions).round(1))]) for i in range(count)]


@pytest.mark.parametrize("count", [3, 400])
def test_matches_plain_clustering(spark, count):
    odd = [(1000, None), (1001, []), (1002, [0.5] * 5), (1003, [0.0] * 5 + [None]), (1004, [float("nan")] * 6), (1005, [float("inf")] * 6)]
    rows = vectors(count, 6) + odd
    rows += rows[:2]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA).repartition(4)
    assert sorted(map(tuple, cluster_vectors(table, dimensions=6).collect())) == plain(rows, 8, 10, 6)


def test_empty_table_and_too_large_components(spark):
    assert cluster_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    with pytest.raises(Exception, match="too large"):
        cluster_vectors(spark.createDataFrame([(1, [1e30] * 64, "x")], SCHEMA))


@pytest.mark.parametrize("spread", [1, 5, 1000])
def test_walk_finds_the_nearest_centroid(spread):
    draw = np.random.default_rng(spread)
    v, c = (draw.integers(-spread, spread + 1, (n, 7)) for n in (500, 9))
    apart = ((v[:, None] - c[None]) ** 2).sum(axis=2)
    name, distance = nearest_centroids(v, c)
    assert (name == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()
