"""Near-duplicate vectors against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerkite.llm import vector_graph
from ledgerkite.llm.vector_links import audited_beam, near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, node string, rows string"


def groups_of_copies(seed, sizes, noise, dimensions=16):
    """Random directions, each with some near copies, in random order."""
    draw = np.random.default_rng(seed)
    rows = []
    for size in sizes:
        center = draw.normal(size=dimensions)
        rows += [center + noise * draw.normal(size=dimensions) for _ in range(size)]
    return np.float32(draw.permutation(np.array(rows)))


def all_pairs(rows, threshold=0.93):
    """Every link by comparing all rows of a label, and the smallest id that links reach."""
    usable = lambda v, label: label is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)
    links = {i: set() for i in range(len(rows))}
    groups = {}
    for i, (_, v, label) in enumerate(rows):
        if usable(v, label):
            groups.setdefault((label, len(v)), []).append(i)
    for members in groups.values():
        unit = np.array([rows[i][1] for i in members], float)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        for a, b in zip(*np.nonzero(unit @ unit.T >= threshold)):
            if a != b:
                links[members[a]].add(members[b])
    out = []
    for i in range(len(rows)):
        seen, open_ = {i}, [i]
        while open_:
            new = links[open_.pop()] - seen
            seen |= new
            open_ += new
        first = min(rows[j][0] for j in seen)
        out.append((rows[i][0], len(links[i]), first, rows[i][0] == first))
    return sorted(out)


@pytest.mark.parametrize("rows_per_shard", [16_384, 150])
def test_matches_all_pairs(spark, rows_per_shard):
    vectors = groups_of_copies(1, [1] * 300 + [2] * 60 + [5] * 20 + [150], 0.08)
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(vectors)]
    rows += [(1000 + i, v, label) for i, v, label in rows[:40]]
    rows += [(2000, None, 0), (2001, [], 0), (2002, [0.0] * 16, 0), (2003, [1.0, None] * 8, 0), (2004, [float("nan")] * 16, 0)]
    rows += [(2005, rows[0][1], None), (2006, [1.0, 2.0], 0), (2007, [2.0, 4.0], 0), (2008, [float("inf")] * 16, 1), (2009, [1e-30, 2e-30], 0)]
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(3)
    assert sorted(map(tuple, near_duplicate_vectors(table, rows_per_shard=rows_per_shard).collect())) == all_pairs(rows)


def test_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_recall_in_a_large_shard():
    vectors = groups_of_copies(2, [1] * 3000 + [2] * 500 + [300], 0.1, 64)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = vector_graph.build(vectors)
    a, b = vector_graph.within(graph, vectors, 0.93, audited_beam(graph, 0.93))
    true = vectors @ vectors.T >= 0.93
    assert true[a, b].all() and len(set(zip(a, b))) == len(a)
    assert len(a) >= 0.99 * true.sum()
