"""Exact deduplication by exchanging compressed fingerprints instead of texts.

Every block of documents sorts the 64-bit fingerprints of its texts, cuts them by the owner of
each hash range and sends each owner one Golomb-Rice coded list. The owner merges the lists and
answers with one bit per fingerprint: seen elsewhere or not. Only documents whose bit is set, or
whose fingerprint repeats inside their own block, are suspects; their texts are compared byte for
byte by a grouping on the text itself. A unique document costs a few bytes of network.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkite.llm.tables import drop_rows, materialize, read_text_table, row_key, rows_with

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
ROWS_PER_OWNER = 500_000
ROWS_PER_BLOCK = 50_000


def without_whitespace(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), ASCII_WHITESPACE, "")


def rice_encode(values: np.ndarray) -> tuple[int, bytes]:
    """Golomb-Rice code of ascending uint64 values: (bits of a remainder, code)."""
    gaps = np.diff(values, prepend=np.uint64(0))
    mean = float(values[-1]) / len(values) if len(values) else 0.0
    low = max(0, int(math.log2(mean))) if mean >= 1 else 0
    quotients = (gaps >> np.uint64(low)).astype(np.int64)
    ends = np.cumsum(quotients + 1)
    unary = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint8)
    unary[ends - 1] = 1
    rest = (gaps[:, None] >> np.arange(low, dtype=np.uint64) & np.uint64(1)).astype(np.uint8)
    return low, np.packbits(np.concatenate([unary, rest.ravel()])).tobytes()


def rice_decode(low: int, count: int, code: bytes) -> np.ndarray:
    """Inverse of :func:`rice_encode`."""
    bits = np.unpackbits(np.frombuffer(code, np.uint8))
    ends = np.flatnonzero(bits)[:count]
    quotients = np.diff(ends, prepend=-1) - 1
    start = int(ends[-1]) + 1 if count else 0
    rest = bits[start : start + count * low].reshape(count, low).astype(np.uint64)
    gaps = quotients.astype(np.uint64) << np.uint64(low)
    for bit in range(low):
        gaps |= rest[:, bit] << np.uint64(bit)
    return np.cumsum(gaps, dtype=np.uint64)


def _sender(owner_bits: int):
    shift = np.uint64(64 - owner_bits)

    def send(block: pd.DataFrame) -> pd.DataFrame:
        hashes = np.unique(block["fingerprint"].to_numpy(np.int64).view(np.uint64))
        owners = (hashes >> shift).astype(np.int64)
        rows = []
        for owner, at in zip(*np.unique(owners, return_index=True), strict=True):
            own = hashes[at : np.searchsorted(owners, owner, "right")] - (np.uint64(owner) << shift)
            rows.append((int(block["block"].iloc[0]), int(owner), len(own), *rice_encode(own)))
        return pd.DataFrame(rows, columns=["block", "owner", "count", "low", "code"])

    return send


def _owner(lists: pd.DataFrame) -> pd.DataFrame:
    """Mark, in every sender's list, the fingerprints that another sender has too."""
    decoded = [rice_decode(*x) for x in zip(lists["low"], lists["count"], lists["code"], strict=True)]
    values, counts = np.unique(np.concatenate(decoded), return_counts=True)
    shared = values[counts > 1]
    bitmaps = [np.packbits(np.isin(x, shared, assume_unique=True)).tobytes() for x in decoded]
    return pd.DataFrame({"block": lists["block"], "owner": lists["owner"], "count": lists["count"], "bitmap": bitmaps})


def _suspects(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
    """Fingerprints of the block that occur more than once anywhere."""
    hashes, counts = np.unique(block["fingerprint"].to_numpy(np.int64).view(np.uint64), return_counts=True)
    answers = answers.sort_values("owner")
    marks = [np.unpackbits(np.frombuffer(b, np.uint8))[:n] for b, n in zip(answers["bitmap"], answers["count"], strict=True)]
    elsewhere = np.concatenate(marks).astype(bool) if marks else np.zeros(len(hashes), bool)
    return pd.DataFrame({"fingerprint": hashes[elsewhere | (counts > 1)].view(np.int64)})


def repeated_fingerprints(digests: DataFrame, rows_per_owner: int = ROWS_PER_OWNER) -> DataFrame:
    """Distinct values of ``fingerprint`` that occur in more than one row of ``digests(block, fingerprint)``.

    ``rows_per_owner`` sets how many fingerprints one owner decodes at once; the number of owners
    grows with the table.
    """
    owner_bits = max(1, math.ceil(math.log2(max(1, digests.count()) / rows_per_owner + 1)))
    own = digests.select("block", "fingerprint")
    sent = own.groupBy("block").applyInPandas(_sender(owner_bits), "block long, owner long, count long, low int, code binary")
    answers = sent.groupBy("owner").applyInPandas(_owner, "block long, owner long, count long, bitmap binary")
    marked = own.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(_suspects, "fingerprint long")
    return marked.distinct()


def grouped_rows(documents: DataFrame, rows_per_owner: int = ROWS_PER_OWNER) -> DataFrame:
    """Every row's digests with ``group_size``, ``keep_id`` and ``kept``; see :func:`exact_duplicates`."""
    rows = documents.select("doc_id", row_key().alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    digests = materialize(
        rows.select(
            "doc_id",
            "key",
            F.char_length("text").alias("points"),
            without_whitespace(F.col("text")).alias("bare"),
            F.monotonically_increasing_id().alias("row"),
        ).select(
            "doc_id",
            "key",
            "points",
            "row",
            F.sha2("bare", 256).alias("text_sha256"),
            F.xxhash64("bare").alias("fingerprint"),
            F.floor(F.col("row") / ROWS_PER_BLOCK).alias("block"),
        ),
        "digests",
    )
    suspects = materialize(repeated_fingerprints(digests, rows_per_owner), "suspects")
    texts = rows.select(without_whitespace(F.col("text")).alias("bare")).withColumn("fingerprint", F.xxhash64("bare"))
    verified = (
        texts.join(suspects, "fingerprint", "left_semi")
        .groupBy("fingerprint", "bare")
        .agg(F.count("*").alias("group_size"))
        .where("group_size > 1")
        .select(F.sha2("bare", 256).alias("text_sha256"), "group_size")
    )
    order = F.struct((-F.col("points")).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    best = digests.join(suspects, "fingerprint", "left_semi").groupBy("text_sha256").agg(F.min(order).alias("best"))
    groups = verified.join(best, "text_sha256").select(
        "text_sha256", "group_size", F.col("best.doc_id").alias("best_id"), F.col("best.row").alias("best_row")
    )
    # Once written, the groups are sent to the digests if they are few, and else a large group can be split.
    groups = materialize(groups, "copies")
    return digests.join(groups, "text_sha256", "left").select(
        "doc_id",
        "key",
        F.when(F.col("best_row").isNull(), F.col("doc_id")).otherwise(F.col("best_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("best_row") == F.col("row"), F.lit(True)).alias("kept"),
        "text_sha256",
    )


def exact_duplicates(documents: DataFrame, rows_per_owner: int = ROWS_PER_OWNER) -> DataFrame:
    """Group documents whose texts are equal apart from ASCII white space.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the id of the row that stays),
    ``group_size``, ``kept`` and ``text_sha256``. The row with the most code points in its original
    text stays, then the one with the smallest id; of rows that repeat an id and its text exactly,
    one stays. A null text counts as empty, all empty texts are equal, and a null id sorts last.
    Other columns are ignored; an empty table gives an empty result.
    """
    return grouped_rows(documents, rows_per_owner).drop("key")


def drop_exact_duplicates(documents: DataFrame, rows_per_owner: int = ROWS_PER_OWNER) -> DataFrame:
    """``documents`` with one row of each group of equal texts, with all its columns."""
    marked = materialize(grouped_rows(documents, rows_per_owner).select("key", "kept"), "kept")
    keys = marked.groupBy("key").agg(F.max("kept").alias("kept"), F.count("*").alias("rows"))
    once = drop_rows(documents, keys.where("not kept or rows > 1"))
    repeated = keys.where("kept and rows > 1")
    if repeated.isEmpty():
        return once
    # Rows that repeat both id and text share a key; one of each is put back.
    again = rows_with(documents, repeated, "left_semi").dropDuplicates(["doc_id", "text"])
    return once.unionByName(again)


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder with the copy that stays in its place."""
    return exact_duplicates(read_text_table(spark, folder, "documents"))
