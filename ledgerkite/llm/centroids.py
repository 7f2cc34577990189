"""k-means clustering of vectors, with the threshold algorithm finding each vector's centroid.

For every dimension the centroids are listed by their value there. A vector walks these lists
outward from its own values and measures each centroid that it meets. No centroid still unmet can
be nearer than the sum of the squared distances to the lists' frontiers, so the walk ends as soon as
that sum exceeds the best distance found.

All arithmetic is on integers, so results don't depend on how rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkite.llm.tables import materialize, read_text_table

DIMENSIONS = 64
CLUSTERS = 8
ROUNDS = 10
SEED = 3
SCALE = 1024
# Components of this size and more are refused, since sums of their squares could pass 64 bits.
TOO_LARGE = 1 << 24
_ROWS = 4096


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number, squared distance) of the nearest centroid of each vector; ties go to the smaller number."""
    rows, (k, dims) = len(vectors), centroids.shape
    order = np.argsort(centroids, axis=0, kind="stable")
    lists = np.take_along_axis(centroids, order, axis=0)
    far = np.int64(1) << 30
    column = np.arange(dims)
    best, name = np.full(rows, np.iinfo(np.int64).max), np.zeros(rows, np.int64)
    walking = np.arange(rows)
    met = np.zeros((rows, k), bool)
    # Next place to visit below and above the vector's own value, in every list.
    above = (lists[None] < vectors[:, None, :]).sum(axis=1)
    below = above - 1
    while len(walking):
        v = vectors[walking]
        down = np.where(below >= 0, v - lists[np.maximum(below, 0), column], far)
        up = np.where(above < k, lists[np.minimum(above, k - 1), column] - v, far)
        frontier = np.minimum(down, up)
        # A list that is walked to its end has shown all centroids, so nothing is left to find.
        done = (frontier == far).any(axis=1) | ((frontier * frontier).sum(axis=1) > best[walking])
        if done.any():
            walking, v, met, above, below, down, up = (a[~done] for a in (walking, v, met, above, below, down, up))
        lower = down <= up
        visited = order[np.where(lower, below, above), column]
        seen_now = np.zeros_like(met)
        np.put_along_axis(seen_now, visited, True, axis=1)
        row, centroid = np.nonzero(seen_now & ~met)
        met |= seen_now
        below, above = below - lower, above + ~lower
        distance = np.full(met.shape, np.iinfo(np.int64).max)
        distance[row, centroid] = ((v[row] - centroids[centroid]) ** 2).sum(axis=1)
        number = distance.argmin(axis=1)
        found = distance[np.arange(len(number)), number]
        nearer = (found < best[walking]) | ((found == best[walking]) & (number < name[walking]))
        best[walking[nearer]], name[walking[nearer]] = found[nearer], number[nearer]
    return name, best


def integer_vectors(embeddings: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """``vec_id`` and ``parts``, the components times ``scale`` rounded down, of complete finite vectors.

    Vectors of another length, or with a null, infinite or NaN component, are left out.
    """
    value = F.col("embedding").cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    kept = embeddings.where((F.size("embedding") == dimensions) & finite)
    part = lambda x: F.when(F.abs(x * scale) < TOO_LARGE, F.floor(x * scale).cast("int")).otherwise(F.raise_error(F.lit("a vector component is too large to cluster")).cast("int"))
    return kept.select("vec_id", F.transform(value, part).alias("parts"))


def _matrix(column: pa.ListArray, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, dimensions)


def _blocks(batch: pa.RecordBatch, dimensions: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for start in range(0, batch.num_rows, _ROWS):
        part = batch.slice(start, _ROWS)
        yield part, _matrix(part.column("parts"), dimensions)


def _next_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Mean of every centroid's vectors, rounded down; a centroid without any stays where it is.

    Each task sends one row of sums per centroid.
    """
    k, dims = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros((k, dims), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            for _, parts in _blocks(batch, dims):
                name, _ = nearest_centroids(parts, centroids)
                np.add.at(total, name, parts)
                rows += np.bincount(name, minlength=k)
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(np.arange(k)), "rows": pa.array(rows), "total": pa.array(total.tolist(), pa.list_(pa.int64()))})

    summed = vectors.select("parts").mapInArrow(sums, "cluster long, rows long, total array<long>").groupBy("cluster")
    wide = lambda c: F.sum(F.col(c).cast("decimal(38,0)")) if isinstance(c, str) else F.sum(c.cast("decimal(38,0)"))
    moved = centroids.copy()
    for row in summed.agg(wide("rows").alias("rows"), F.array(*[wide(F.col("total")[i]) for i in range(dims)]).alias("total")).collect():
        if row.rows:
            moved[row.cluster] = [int(t) // int(row.rows) for t in row.total]
    return moved


def cluster_vectors(
    embeddings: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS, seed: int = SEED, scale: int = SCALE
) -> DataFrame:
    """``vec_id``, ``cluster``, squared ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid_sha256`` per vector.

    Vectors are clustered as integers: components times ``scale``, rounded down. The first
    centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``; with fewer vectors
    than ``clusters``, each starts one. Equal distances go to the smaller cluster number. Null and
    incomplete vectors are left out, repeated rows count again, other columns are ignored, and an
    empty table gives an empty result. A component of 2^24 or more after scaling fails the job. The
    driver holds the centroids and one row of sums for each, never vectors.
    """
    vectors = materialize(integer_vectors(embeddings, dimensions, scale), "vectors")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = vectors.orderBy(drawn, "parts").limit(clusters).collect()
    if not first:
        centroids = np.zeros((1, dimensions), np.int64)
    else:
        centroids = np.array([r.parts for r in first], np.int64)
        for _ in range(rounds):
            centroids = _next_centroids(vectors, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, parts in _blocks(batch, dimensions):
                name, distance = nearest_centroids(parts, centroids)
                yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array(name.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    assigned = materialize(vectors.mapInArrow(assign, f"vec_id {id_type}, cluster int, distance long"), "assigned")
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    totals = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    inertia = {r.cluster: r.cluster_inertia for r in totals.collect()}
    per_cluster = assigned.sparkSession.createDataFrame(
        [(i, inertia.get(i, 0), sum(inertia.values()), d) for i, d in enumerate(digests)], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    )
    return assigned.join(F.broadcast(per_cluster), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of the folder's embedding vectors."""
    return cluster_vectors(read_text_table(spark, folder, "embeddings"))
