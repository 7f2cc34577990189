"""Near-duplicate vectors, found with navigable small-world graphs.

Vectors are only compared within a label. Each label's vectors are dealt to shards of bounded size,
every shard becomes one graph, and every graph is asked for the neighbours of all vectors of the
label. Beams widen until an audit with known neighbours passes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkite.llm import vector_graph
from ledgerkite.llm.components import connected_components
from ledgerkite.llm.tables import materialize, read_text_table

MIN_COSINE = 0.93
ROWS_PER_SHARD = 16_384
FIRST_BEAM = 32
AUDITED = 256
MIN_RECALL = 0.99
# Graphs are searched in single precision, a little below the threshold; links are verified in double.
_SLACK = 1e-5


def audited_beam(graph: vector_graph.Graph, threshold: float, width: int = FIRST_BEAM) -> int:
    """The first beam width, doubling from ``width``, that finds enough neighbours of a sample.

    The sample is made from vectors of the graph, each turned away until its cosine with the
    original is just ``threshold``: every one has a neighbour that is as hard to find as any link.
    What the search finds is held against all vectors of the shard.
    """
    vectors = graph.vectors[: min(AUDITED, len(graph.vectors))]
    turn = np.random.default_rng(0).standard_normal(vectors.shape)
    turn -= (turn * vectors).sum(axis=1, keepdims=True) * vectors
    length = np.linalg.norm(turn, axis=1, keepdims=True)
    turned = np.where(length > 1e-6, threshold * vectors + np.sqrt(max(0.0, 1 - threshold**2)) * turn / np.maximum(length, 1e-6), vectors)
    turned = turned.astype(vectors.dtype)
    near = (turned @ graph.vectors.T >= threshold - _SLACK).sum()
    while width < len(graph.vectors):
        found, _ = vector_graph.within(graph, turned, threshold - _SLACK, width)
        if len(found) >= MIN_RECALL * near:
            break
        width *= 2
    return width


def _smallest_reached(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``count`` nodes, the smallest one that the links ``a``-``b`` reach."""
    name = np.arange(count)
    while True:
        before = name.copy()
        low = np.minimum(name[a], name[b])
        np.minimum.at(name, name[a], low)
        np.minimum.at(name, name[b], low)
        name = name[name]
        if (name == before).all():
            return name


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, without overflow or underflow on the way."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def links_between(left: dict, right: dict | None, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(node, linked rows, peer) of the vectors of one or two shards that link with each other.

    ``peer`` is one node reached within these shards; together the peers connect what the links do.
    """
    sides = [left] if right is None else [left, right]
    graphs = [s["graph"] for s in sides]
    own = [s["vectors"].astype(np.float32) for s in sides]
    if right is None:
        a, b = vector_graph.within(graphs[0], own[0], threshold - _SLACK, left["beam"])
        vectors, count = left["vectors"], len(own[0])
    else:
        b, a = vector_graph.within(graphs[0], own[1], threshold - _SLACK, left["beam"])
        c, d = vector_graph.within(graphs[1], own[0], threshold - _SLACK, right["beam"])
        a, b = np.concatenate([a, c]), np.concatenate([b, d]) + len(own[0])
        vectors, count = np.concatenate([s["vectors"] for s in sides]), len(own[0]) + len(own[1])
    keys = np.sort(np.minimum(a, b) * count + np.maximum(a, b))
    a, b = np.divmod(keys[np.flatnonzero(np.diff(keys, prepend=-1))], count)
    piece = max(1, (1 << 22) // vectors.shape[1])
    cosine = [np.einsum("ij,ij->i", vectors[a[i : i + piece]], vectors[b[i : i + piece]]) for i in range(0, len(a), piece)]
    linked = (np.concatenate(cosine) >= threshold) & (a != b) if len(a) else np.zeros(0, bool)
    a, b = a[linked], b[linked]
    node, rows = (np.concatenate([s[c] for s in sides]) for c in ("node", "rows"))
    total = np.zeros(count, np.int64)
    np.add.at(total, a, rows[b])
    np.add.at(total, b, rows[a])
    met = np.flatnonzero(total)
    return node[met], total[met], node[_smallest_reached(count, a, b)[met]]


_PACKED = "struct<node: binary, rows: binary, vectors: binary, layers: array<binary>, beam: int>"
_PACKED_ARROW = pa.struct([("node", pa.binary()), ("rows", pa.binary()), ("vectors", pa.binary()), ("layers", pa.list_(pa.binary())), ("beam", pa.int32())])


def _pack(node: np.ndarray, rows: np.ndarray, vectors: np.ndarray, graph: vector_graph.Graph, beam: int) -> dict:
    layers = [layer.astype("<i4").tobytes() for layer in graph.layers]
    return {"node": node.tobytes(), "rows": rows.tobytes(), "vectors": vectors.tobytes(), "layers": layers, "beam": beam}


def _unpack(row: dict) -> dict:
    node = np.frombuffer(row["node"], np.int64)
    vectors = np.frombuffer(row["vectors"], np.float64).reshape(len(node), -1)
    layers = [np.frombuffer(layer, "<i4").reshape(-1, 2 * vector_graph.DEGREE).astype(np.int64) for layer in row["layers"]]
    graph = vector_graph.Graph(vectors.astype(np.float32), layers)
    return {"node": node, "rows": np.frombuffer(row["rows"], np.int64), "vectors": vectors, "graph": graph, "beam": row["beam"]}


def vector_links(vectors: DataFrame, threshold: float, rows_per_shard: int) -> DataFrame:
    """``(node, links, peer)`` for distinct vectors ``(node, label, embedding, rows)``; a node may have several rows.

    Two shards meet in one task, which holds both graphs and reports counts and one peer for each
    vector instead of every pair.
    """
    space = ["label", "dims"]
    vectors = vectors.withColumn("dims", F.size("embedding"))
    shards = vectors.groupBy(*space).agg(F.ceil(F.count(F.lit(1)) / rows_per_shard).cast("int").alias("shards"))
    dealt = vectors.join(shards, space).withColumn("shard", F.pmod(F.xxhash64("node"), F.col("shards")).cast("int"))

    def build(table: pa.Table) -> pa.Table:
        node = table.column("node").to_numpy()
        # Graphs need random order; mixing the node's bits gives the same one whenever a task is repeated.
        order = np.argsort((node + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), kind="stable")
        parts = table.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float)
        unit = _unit(parts.reshape(len(node), -1))[order]
        graph = vector_graph.build(unit.astype(np.float32))
        packed = _pack(node[order], table.column("rows").to_numpy()[order], unit, graph, audited_beam(graph, threshold))
        return table.select([*space, "shard", "shards"]).slice(0, 1).append_column("packed", pa.array([packed], _PACKED_ARROW))

    label_type = vectors.schema["label"].dataType.simpleString()
    graphs = (
        dealt.select(*space, "shard", "shards", "node", "rows", "embedding")
        .groupBy(*space, "shard")
        .applyInArrow(build, f"label {label_type}, dims int, shard int, shards int, packed {_PACKED}")
    )
    partner = graphs.select("*", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("other"))
    meeting = partner.select(*space, F.least("shard", "other").alias("low"), F.greatest("shard", "other").alias("high"), "packed")

    def search(table: pa.Table) -> pa.Table:
        sides = [_unpack(row) for row in table.column("packed").to_pylist()]
        node, links, peer = links_between(sides[0], sides[1] if len(sides) > 1 else None, threshold)
        return pa.table({"node": node, "links": links, "peer": peer})

    return meeting.groupBy(*space, "low", "high").applyInArrow(search, "node long, links long, peer long")


def near_duplicate_vectors(embeddings: DataFrame, threshold: float = MIN_COSINE, rows_per_shard: int = ROWS_PER_SHARD) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Rows link when their ``label`` is the same and the cosine of their vectors is at least
    ``threshold``; a component is all that links reach, named by its smallest ``vec_id``, whose row
    is kept. Equal vectors are searched once and link with each other. Null labels, and vectors that
    are null, empty, zero or hold null or non-finite components, link with nothing; neither do
    vectors of different lengths. A null id only names a component that has no other. Other columns
    are ignored, and an empty table gives an empty result.

    The search is approximate: see :func:`audited_beam`. A label of n vectors costs about
    (n / rows_per_shard)^2 searches of a whole shard, so make shards as large as a task can hold.
    """
    value = F.col("embedding").cast("array<double>")
    sound = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))) & F.exists(value, lambda x: x != 0)
    usable = F.coalesce(F.col("label").isNotNull() & (F.size("embedding") > 0) & sound, F.lit(False))
    rows = embeddings.select("vec_id", "label", "embedding", usable.alias("usable"))
    distinct = rows.where("usable").groupBy("label", "embedding").agg(F.count(F.lit(1)).alias("rows"), F.min("vec_id").alias("first"))
    nodes = materialize(distinct.withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    links = materialize(vector_links(nodes.drop("first"), threshold, rows_per_shard), "vector-links")
    reached = connected_components(links.select(F.col("node").alias("u"), F.col("peer").alias("v"))).select("node", "component")
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    found = nodes.join(counts, "node", "left").join(reached, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = found.groupBy("component").agg(F.min("first").alias("component_id"))
    named = found.join(names, "component").select("label", "embedding", (F.col("rows") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    linked = rows.where("usable").join(named, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of the folder's embedding vectors."""
    return near_duplicate_vectors(read_text_table(spark, folder, "embeddings"))
