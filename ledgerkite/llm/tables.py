"""Shared plumbing: reading text tables and cutting lineage through shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkite.sources.sinks import checkpoint_root

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_text_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder; the path may be in any store that Spark can read."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared checkpoint folder and read it back.

    Later steps then start from files that outlive any executor, and a column computed from
    partition ids keeps its values however often those steps are retried. Every call writes to a
    folder of its own; files stay there as long as the cluster keeps its checkpoints, because the
    returned DataFrame reads them lazily. The shuffle files behind ``df`` are not needed any more
    and are removed at once, so a job of many steps takes the disk of its largest step, not of all.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/llm/{label}-{uuid.uuid4().hex}"
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def in_fold(doc_id: str, folds: int) -> Column:
    """True for rows held out of learning: CRC-32 of the id as text leaves no remainder.

    A null id belongs to no fold and is held out, so nothing is learned from it.
    """
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0, F.lit(True))


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """Identity of a row for joins: rows that share an id but not their text stay apart."""
    return F.xxhash64(F.col(doc_id), F.col(text))


def rows_with(documents: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi or anti join of ``documents`` with ``keys(key)`` on :func:`row_key`; columns may have any name."""
    name = "key"
    while name in documents.columns:
        name += "_"
    return documents.join(keys.select(F.col("key").alias(name)).distinct(), row_key() == F.col(name), how)


def marked_rows(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """``documents(doc_id, text)`` without most rows whose :func:`row_key` is not in ``keys(key)``; all others stay.

    Every key marks one of at most 2^26 bits (8 MB), which go to all tasks. A join with ``keys`` then shuffles
    few texts that have no partner.
    """
    bits = 1 << min(26, max(15, (16 * keys.count()).bit_length()))
    place = keys.select(F.pmod("key", F.lit(bits)).alias("place"))
    marks = place.groupBy(F.shiftright("place", 15).alias("part")).agg(F.bitmap_construct_agg(F.col("place") % (1 << 15)).alias("marks"))
    own = documents.withColumn("own", F.pmod(row_key(), F.lit(bits))).join(F.broadcast(marks), F.shiftright("own", 15) == F.col("part"))
    byte = F.substr("marks", (F.col("own") % (1 << 15) / 8).cast("int") + 1, F.lit(1))
    marked = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (F.col("own") % 8).cast("int")) == 1
    return own.where(marked).select("doc_id", "text")


def drop_rows(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """``documents`` without the rows whose :func:`row_key` is in ``keys(key)``."""
    return rows_with(documents, keys, "left_anti")
