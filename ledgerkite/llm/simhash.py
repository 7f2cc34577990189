"""SimHash near-duplicates by meeting in the middle.

Two fingerprints that differ in at most ``r`` bits differ in at most ``r - 1`` bits once the first of a
few bit blocks that differs is left out, and only in later blocks. Every fingerprint therefore emits,
for each block left out, all variants of its remaining bits within half of ``r - 1`` that change later
blocks alone; near fingerprints meet on a common variant in the middle between them. The shuffle is on
the variants, and colliding pairs are verified with their true bit distance.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkite.llm.components import connected_components
from ledgerkite.llm.tables import LOWER, UPPER, drop_rows, materialize, read_text_table, row_key

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BLOCKS = 4
_FOLD = str.maketrans(UPPER, LOWER)
_PIECE = 1 << 16


def simhash(text: str | None, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a whole text as a signed integer.

    Words are split at ASCII white space after lower-casing A-Z. Each shingle's XXH64 (seed 42)
    votes on every bit, repeats included; a bit is set when over half of the shingles set it. A
    text of fewer words is one shingle; a text without words has fingerprint 0.
    """
    # str.split() would also split at Unicode spaces; encoded bytes split at the ASCII ones only.
    words = (text or "").translate(_FOLD).encode("utf-8", "replace").split()
    if not words:
        return 0
    n = min(words_per_shingle, len(words))
    votes, total = np.zeros(64, np.int64), len(words) - n + 1
    digest = xxhash.xxh64_intdigest
    for start in range(0, total, _PIECE):
        part = words[start : start + _PIECE + n - 1]
        hashes = np.array([digest(b" ".join(s), 42) for s in zip(*(part[i:] for i in range(n)), strict=False)], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > total, bitorder="little").view("<i8")[0])


def with_simhash(documents: DataFrame, words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``key`` (identity of the row) and ``bits`` (its SimHash) for every row."""

    @F.pandas_udf("long")
    def bits(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, words_per_shingle) for t in texts], dtype="int64")

    return documents.select("doc_id", row_key().alias("key"), bits("text").alias("bits"))


def ball_keys(max_distance: int, blocks: int) -> list[tuple[int, int, int]]:
    """(block left out, mask of kept bits, bits to flip) for every variant a fingerprint emits.

    The block left out is the first that differs, so the blocks before it are equal and keep their bits.
    """
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    width = 64 // blocks
    keys = []
    for block in range(blocks):
        kept = [b for b in range(64) if not block * width <= b < (block + 1) * width]
        mask, later = sum(1 << b for b in kept), [b for b in kept if b >= (block + 1) * width]
        for flips in range((max_distance + 1) // 2 + 1):
            keys += [(block, signed(mask), signed(sum(1 << b for b in c))) for c in combinations(later, flips)]
    return keys


def near_fingerprints(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, blocks: int = BLOCKS) -> DataFrame:
    """Pairs ``(a, b)``, ``a < b``, of distinct ``bits`` at most ``max_distance`` bits apart.

    Leaving out the first block that differs takes at least one difference away, so the variants only have to
    bridge ``max_distance - 1`` bits of later blocks from both ends.
    """
    if max_distance < 1:
        return fingerprints.select(F.col("bits").alias("a"), F.col("bits").alias("b")).where("false")
    # Every fingerprint becomes hundreds of rows, so the few files they come from are dealt to all tasks first.
    fingerprints = fingerprints.repartition(int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    keys = F.array(*[F.struct(F.lit(b).alias("block"), F.lit(m).alias("mask"), F.lit(f).alias("flip")) for b, m, f in ball_keys(max_distance - 1, blocks)])
    variants = fingerprints.select("bits", F.explode(keys).alias("k")).select(
        F.col("k.block").alias("block"), F.col("bits").bitwiseAND(F.col("k.mask")).bitwiseXOR(F.col("k.flip")).alias("variant"), "bits"
    )
    left, right = variants.withColumnRenamed("bits", "a"), variants.withColumnRenamed("bits", "b")
    # Spark takes the variants to be as few as the fingerprints and would send all of them to every worker.
    met = left.join(right.hint("merge"), ["block", "variant"]).where(
        (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    )
    return met.select("a", "b").distinct()


def linked_rows(documents: DataFrame, words_per_shingle: int, max_distance: int, blocks: int) -> tuple[DataFrame, DataFrame]:
    """SimHash of every row, and the ``component`` that each distinct fingerprint belongs to."""
    hashed = materialize(with_simhash(documents, words_per_shingle), "simhash")
    nodes = materialize(hashed.select("bits").distinct(), "fingerprints")
    links = near_fingerprints(nodes, max_distance, blocks)
    reached = connected_components(links.select(F.col("a").alias("u"), F.col("b").alias("v")))
    members = nodes.join(reached, F.col("bits") == F.col("node"), "left")
    return hashed, members.select("bits", F.coalesce("component", "bits").alias("component"))


def simhash_components(
    documents: DataFrame, words_per_shingle: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE, blocks: int = BLOCKS
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row.

    Fingerprints link when at most ``max_distance`` bits differ; a component is all that links
    reach, named by its smallest ``doc_id``. Copies share a fingerprint and are searched once.
    Null and empty texts have fingerprint zero and link like any other. A row with a null id gets
    its component too but never names one; if all ids of a component are null, so is its name.
    Other columns are ignored; an empty table gives an empty result.
    """
    hashed, members = linked_rows(documents, words_per_shingle, max_distance, blocks)
    firsts = hashed.groupBy("bits").agg(F.min("doc_id").alias("first")).join(members, "bits")
    names = firsts.groupBy("component").agg(F.min("first").alias("component_id"))
    named = members.join(names, "component").select("bits", "component_id")
    return hashed.join(named, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(
    documents: DataFrame, words_per_shingle: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE, blocks: int = BLOCKS
) -> DataFrame:
    """``documents`` with one row of each component: the one with the smallest id, null ids last.

    Rows that repeat an id and its text exactly are one document here and stay or go together.
    """
    hashed, members = linked_rows(documents, words_per_shingle, max_distance, blocks)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    firsts = hashed.groupBy("bits").agg(F.min(order).alias("first")).join(members, "bits")
    stays = firsts.groupBy("component").agg(F.min("first").alias("first"))
    kept = members.join(stays, "component").select("bits", F.col("first.key").alias("kept_key"))
    dropped = hashed.join(kept, "bits").where("key <> kept_key").select("key")
    return drop_rows(documents, materialize(dropped.distinct(), "near-duplicates"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document of the folder."""
    return simhash_components(read_text_table(spark, folder, "documents"))
