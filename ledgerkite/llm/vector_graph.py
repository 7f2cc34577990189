"""A hierarchical navigable small-world graph over some vectors, searched for many queries at once.

Vectors are in random order and every layer holds the first so many of them. The bottom layer holds
all; each one above it a sixteenth of the one below. A search starts in the top layer, goes down with
the best vectors found, and keeps a beam of the most similar ones in each layer.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DEGREE = 16
BUILD_BEAM = 48
# Bounds of the working memory of one search: cells of the visited table, and of gathered vectors.
_VISITED = 1 << 26
_GATHERED = 1 << 22


@dataclass
class Graph:
    """``vectors`` of unit length, and per layer (top first) the neighbours of its vectors; -1 is none."""

    vectors: np.ndarray
    layers: list[np.ndarray]


def _distinct(keys: np.ndarray) -> np.ndarray:
    """Sorted distinct integers; faster than ``np.unique`` for many small repeats."""
    keys = np.sort(keys)
    return keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys


def _similar(vectors: np.ndarray, queries: np.ndarray, row: np.ndarray, node: np.ndarray) -> np.ndarray:
    """Dot products of ``queries[row]`` and ``vectors[node]``, gathered in bounded pieces."""
    piece = max(1, _GATHERED // vectors.shape[1])
    parts = [np.einsum("ij,ij->i", queries[row[i : i + piece]], vectors[node[i : i + piece]]) for i in range(0, len(row), piece)]
    return np.concatenate(parts) if parts else np.zeros(0, vectors.dtype)


def _beam(vectors: np.ndarray, neighbours: np.ndarray, queries: np.ndarray, entries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` most similar vectors that a walk from ``entries`` finds: (node or -1, similarity), best first."""
    rows = len(queries)
    visited = np.zeros((rows, len(neighbours)), bool)
    node = np.full((rows, max(width, entries.shape[1])), -1)
    near = np.full(node.shape, -np.inf, vectors.dtype)
    node[:, : entries.shape[1]] = entries
    row, place = np.nonzero(node >= 0)
    near[row, place] = _similar(vectors, queries, row, node[row, place])
    visited[row, node[row, place]] = True
    order = np.argsort(-near, axis=1, kind="stable")[:, :width]
    node, near = np.take_along_axis(node, order, 1), np.take_along_axis(near, order, 1)
    fresh = node >= 0
    step = max(4, width // 8)
    active = np.arange(rows)
    while len(active):
        # The best few vectors of each beam whose neighbours haven't been looked at yet.
        rank = np.cumsum(fresh[active], axis=1)
        row, place = np.nonzero(fresh[active] & (rank <= step))
        row = active[row]
        fresh[row, place] = False
        around = neighbours[node[row, place]]
        row, around = np.repeat(row, around.shape[1]), around.ravel()
        new = around >= 0
        row, around = row[new], around[new]
        new = ~visited[row, around]
        row, around = np.divmod(_distinct(row[new] * len(neighbours) + around[new]), len(neighbours))
        visited[row, around] = True
        similarity = _similar(vectors, queries, row, around)
        better = similarity > near[row, -1]
        row, around, similarity = row[better], around[better], similarity[better]
        met, first, count = np.unique(row, return_index=True, return_counts=True)
        if len(met):
            extra = np.full((len(met), count.max()), -1)
            beside = np.full(extra.shape, -np.inf, vectors.dtype)
            at = np.repeat(np.arange(len(met)), count), np.arange(len(row)) - np.repeat(first, count)
            extra[at], beside[at] = around, similarity
            all_near = np.hstack([near[met], beside])
            order = np.argsort(-all_near, axis=1, kind="stable")[:, :width]
            near[met] = np.take_along_axis(all_near, order, 1)
            node[met] = np.take_along_axis(np.hstack([node[met], extra]), order, 1)
            fresh[met] = np.take_along_axis(np.hstack([fresh[met], extra >= 0]), order, 1)
        active = active[fresh[active].any(axis=1)]
    return node, near


def _diverse(vectors: np.ndarray, node: np.ndarray, near: np.ndarray, keep: int) -> np.ndarray:
    """Up to ``keep`` of each row's candidates (best first), preferring those not closer to one already kept.

    Without that preference a dense group of near copies would only know itself.
    """
    rows, width = node.shape
    candidates = vectors[np.maximum(node, 0)]
    between = candidates @ candidates.transpose(0, 2, 1)
    kept = np.zeros((rows, width), bool)
    for i in range(width):
        shadowed = (kept & (between[:, i] > near[:, i, None])).any(axis=1)
        kept[:, i] = (node[:, i] >= 0) & ~shadowed & (kept.sum(axis=1) < keep)
    order = np.argsort(np.where(node < 0, 2, ~kept), axis=1, kind="stable")[:, :keep]
    return np.take_along_axis(node, order, 1)


def _padded(row: np.ndarray, value: np.ndarray, near: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(distinct rows, their ``most`` nearest values, similarities), best first, from single entries."""
    order = np.lexsort((-near, row))
    row, value, near = row[order], value[order], near[order]
    names, first, count = np.unique(row, return_index=True, return_counts=True)
    place = np.arange(len(row)) - np.repeat(first, count)
    within = place < most
    node = np.full((len(names), most), -1)
    similarity = np.full(node.shape, -np.inf, near.dtype)
    at = np.repeat(np.arange(len(names)), count)[within], place[within]
    node[at], similarity[at] = value[within], near[within]
    return names, node, similarity


def _extend(graph: Graph, neighbours: np.ndarray, start: int, degree: int) -> None:
    """Connect the vectors from ``start`` on to a layer, in batches no larger than what it already holds."""
    vectors, total = graph.vectors, len(neighbours)
    while start < total:
        end = min(total, start + max(1, min(start, 512)))
        queries = vectors[start:end]
        entries = descend(graph, queries) if graph.layers else np.zeros((end - start, 1), np.int64)
        node, near = _beam(vectors, neighbours[:start], queries, entries, BUILD_BEAM)
        among = queries @ queries.T
        np.fill_diagonal(among, -np.inf)
        closest = np.argsort(-among, axis=1, kind="stable")[:, : min(degree, end - start - 1)]
        node, near = np.hstack([node, closest + start]), np.hstack([near, np.take_along_axis(among, closest, 1)])
        order = np.argsort(-near, axis=1, kind="stable")
        chosen = _diverse(vectors, np.take_along_axis(node, order, 1), np.take_along_axis(near, order, 1), degree)
        neighbours[start:end, : chosen.shape[1]] = chosen
        # Every link goes both ways; a vector with too many keeps a diverse part of them.
        new, place = np.nonzero(chosen >= 0)
        source, target = new + start, chosen[new, place]
        touched = _distinct(target)
        old, place = np.nonzero(neighbours[touched] >= 0)
        row, value = np.concatenate([touched[old], target]), np.concatenate([neighbours[touched][old, place], source])
        row, value = np.divmod(_distinct(row * total + value), total)
        names, node, near = _padded(row, value, _similar(vectors, vectors, row, value), 3 * degree)
        kept = _diverse(vectors, node, near, neighbours.shape[1])
        neighbours[names, : kept.shape[1]] = kept
        start = end


def build(vectors: np.ndarray, degree: int = DEGREE) -> Graph:
    """The graph of vectors of unit length, which must be in random order."""
    sizes = [len(vectors)]
    while sizes[-1] > 4 * degree:
        sizes.append(sizes[-1] // degree)
    graph = Graph(np.ascontiguousarray(vectors), [])
    for size in reversed(sizes):
        neighbours = np.full((size, 2 * degree), -1)
        known = 0
        if graph.layers:
            above = graph.layers[-1]
            known = len(above)
            neighbours[:known] = above
        _extend(graph, neighbours, max(known, 1), degree)
        graph.layers.append(neighbours)
    return graph


def descend(graph: Graph, queries: np.ndarray, width: int = 8) -> np.ndarray:
    """Vectors near each query in the lowest layer built so far."""
    entries = np.zeros((len(queries), 1), np.int64)
    for neighbours in graph.layers:
        entries, _ = _beam(graph.vectors, neighbours, queries, entries, min(width, len(neighbours)))
    return entries


def within(graph: Graph, queries: np.ndarray, threshold: float, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(query, vector) pairs with a similarity of ``threshold`` or more, found with beams from ``width`` on.

    A beam full of such vectors may have missed others, so it is doubled until it isn't.
    """
    found: list[tuple[np.ndarray, np.ndarray]] = []
    upper = Graph(graph.vectors, graph.layers[:-1])
    bottom = graph.layers[-1]
    waiting = np.arange(len(queries))
    while len(waiting):
        width = min(width, len(bottom))
        full = []
        piece = max(1, min(_VISITED // len(bottom), _GATHERED // width))
        for i in range(0, len(waiting), piece):
            row = waiting[i : i + piece]
            node, near = _beam(graph.vectors, bottom, queries[row], descend(upper, queries[row]), width)
            hit = near >= threshold
            more = hit.all(axis=1) & (width < len(bottom))
            full.append(row[more])
            at, place = np.nonzero(hit & ~more[:, None])
            found.append((row[at], node[at, place]))
        waiting, width = np.concatenate(full), width * 2
    return tuple(np.concatenate(part) for part in zip(*found)) if found else (np.zeros(0, np.int64),) * 2
