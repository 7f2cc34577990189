"""Toxicity classifier: FTRL-proximal logistic regression over hashed words, word pairs and skip pairs.

Per-coordinate learning rates let rare insults learn as fast as common words, and the L1 penalty
leaves most of the hashed weights at exactly zero, so the model is a short list that travels with
the scoring tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkite.llm.tables import in_fold, read_text_table

FOLDS = 5
CUTOFF = 0.5
# ASCII letters in lower case, digits and all bytes of other characters make up words.
_WORD_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


@dataclass(frozen=True)
class Settings:
    """``max_rows`` bounds the labelled rows that the model is fitted on; toxic ones are rarer and
    weigh ``toxic_weight`` times as much."""

    max_rows: int = 20_000
    bits: int = 20
    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 10.0
    l2: float = 0.1
    epochs: int = 5
    toxic_weight: float = 4.0


def hashed_features(text: str | None, bits: int) -> np.ndarray:
    """Distinct buckets of a whole text: words, neighbouring pairs and pairs that skip one word."""
    words = (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()
    one = np.fromiter(map(zlib.crc32, words), np.uint32, len(words)).astype(np.uint64)
    pair = lambda step, odd: one[:-step] * np.uint64(odd) + one[step:] * np.uint64(0x9E3779B97F4A7C15)
    mixed = np.concatenate([one * np.uint64(0xD6E8FEB86659FD93), pair(1, 0xC2B2AE3D27D4EB4F), pair(2, 0x165667B19E3779F9)])
    return np.unique((mixed >> np.uint64(64 - bits)).astype(np.int32))


def fit_ftrl(rows: list[np.ndarray], labels: np.ndarray, s: Settings) -> tuple[np.ndarray, float]:
    """Weights of the buckets and the bias, from passes over the rows in the given order."""
    z, n = np.zeros(2**s.bits + 1), np.zeros(2**s.bits + 1)
    bias = np.int32(2**s.bits)  # the last coordinate; it is added row by row, as a copy of all rows would be large

    def weights(i: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[i]) * np.maximum(np.abs(z[i]) - s.l1, 0)
        return -shrunk / ((s.beta + np.sqrt(n[i])) / s.alpha + s.l2)

    for _ in range(s.epochs):
        for row, y in zip(rows, labels, strict=True):
            i = np.append(row, bias)
            w = weights(i)
            g = (1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - y) * (s.toxic_weight if y else 1.0)
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / s.alpha * w
            n[i] += g * g
    w = weights(slice(None))
    return w[:-1], float(w[-1])


def train_toxicity(documents: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit on labelled rows outside the held-out fold; returns (buckets, their weights, bias).

    At most ``max_rows`` labels, the first by a hash of their id, are used. Features are extracted
    in parallel; one task then runs the online updates and returns only the non-zero weights.
    """
    chosen = (
        labels.where(~in_fold("doc_id", FOLDS) & F.col("toxic").isin(0, 1))
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic")
        .limit(settings.max_rows)
    )

    @F.pandas_udf("array<int>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([hashed_features(t, settings.bits) for t in texts])

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = pd.concat(batches, ignore_index=True)
        if table.empty:
            return
        w, bias = fit_ftrl(list(table["features"]), table["toxic"].to_numpy(float), settings)
        used = np.flatnonzero(w)
        yield pd.DataFrame({"bucket": np.append(used, -1), "weight": np.append(w[used], bias)})

    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", features("text").alias("features"))
    ordered = rows.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "toxic", F.size("features"))
    model = ordered.select("toxic", "features").mapInPandas(fit, "bucket long, weight double").toPandas()
    if model.empty:
        return np.zeros(0, np.int64), np.zeros(0), -np.inf
    bias = float(model["weight"][model["bucket"] < 0].iloc[0])
    used = model[model["bucket"] >= 0]
    return used["bucket"].to_numpy(), used["weight"].to_numpy(), bias


def toxicity_of(documents: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> Column:
    """The toxicity (0 to 1) of the whole ``text`` as a column, learnt from labelled rows of ``documents``."""
    buckets, values, bias = train_toxicity(documents, labels, settings)

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        dense = np.zeros(2**settings.bits, np.float32)
        dense[buckets] = values
        for texts in parts:
            sums = np.array([dense[hashed_features(t, settings.bits)].sum() for t in texts], float) + bias
            yield pd.Series(1 / (1 + np.exp(-np.clip(sums, -700, 700))))

    return score("text")


def drop_toxic(documents: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """The rows of ``documents`` that the classifier does not reject, with all their columns."""
    return documents.where(toxicity_of(documents, labels, settings) < CUTOFF)


def score_toxicity(documents: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from a score of one half) for every row.

    Null and empty texts score by the bias alone. Labels that are null, not 0 or 1, or without a
    document are ignored, repeated labels count as often as they occur, and without any usable
    label every score is 0. Ids, languages and sources never enter a score.
    """
    scored = documents.select("doc_id", toxicity_of(documents, labels, settings).alias("score"))
    return scored.select(
        "doc_id", in_fold("doc_id", FOLDS).alias("held_out"), "score", (F.col("score") >= CUTOFF).cast("int").alias("predicted")
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document of the folder, learnt from the folder's labels."""
    return score_toxicity(read_text_table(spark, folder, "documents"), read_text_table(spark, folder, "labels"))
