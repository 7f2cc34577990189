"""Quality scores by Bradley-Terry ranking.

A good document should beat a bad one: each preference pair is a good and a bad labelled document,
and logistic loss on the difference of their features learns one score whose differences are log
odds of winning. All labelled documents are dealt to groups of about a thousand, and in each group
every good one meets every bad one, so the work grows with the labels and not with their square.
The scores have no natural zero, so the cut between keeping and dropping is the quantile of training
scores that matches the share of bad labels.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkite.llm.tables import in_fold, materialize, read_text_table

FOLDS = 5
CUTOFF = 0.3
_KINDS = ("upper", "lower", "digit", "space", "line", "stop", "mark", "other")
_KIND_OF_BYTE = np.array(
    [
        _KINDS.index(
            "other" if b > 127
            else "upper" if chr(b).isupper()
            else "lower" if chr(b).islower()
            else "digit" if chr(b).isdigit()
            else "line" if b == 10
            else "space" if chr(b).isspace()
            else "stop" if chr(b) in ".,;:'\"?-()"
            else "mark"
        )
        for b in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class Settings:
    """``group_rows`` is the usual size of a group; a group has about ``rivals`` of the rarer label or more."""

    group_rows: int = 1000
    rivals: int = 50
    ridge: float = 1e-3
    steps: int = 30


def text_features(text: str | None) -> np.ndarray:
    """Shape of a whole text: mix of characters, repetition of words and lines, word lengths."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return np.zeros(len(_KINDS) + 9)
    kinds = np.bincount(_KIND_OF_BYTE[np.frombuffer(raw, np.uint8)], minlength=len(_KINDS)) / len(raw)
    lines = [x for x in raw.split(b"\n") if x.strip()]
    n, different = len(words), len(set(words))
    again = sum(map(bytes.__eq__, words, words[1:])) / n
    pairs = len(set(zip(words, words[1:], strict=False))) / max(1, n - 1)
    length = sum(map(len, words)) / n
    shares = [different / n, different / n**0.75, again, pairs, len(set(lines)) / len(lines)]
    return np.concatenate([np.sqrt(kinds), shares, [np.log(length), np.log1p(n), np.log1p(n) ** 2 / 10, 1.0]])


def newton_steps(sums: Callable[[np.ndarray], tuple], size: int, ridge: float, steps: int) -> np.ndarray:
    """Weights of the least mean logistic loss; ``sums`` gives the pairs, slope and curvature at given weights."""
    w = np.zeros(size)
    for _ in range(steps):
        pairs, slope, bend = sums(w)
        step = np.linalg.solve(bend / pairs + ridge * np.eye(size), ridge * w - slope / pairs)
        w -= step * min(1.0, 5.0 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit_pairs(better: np.ndarray, worse: np.ndarray, ridge: float, steps: int) -> np.ndarray:
    """Bradley-Terry weights of listed pairs: row by row, ``better`` beats ``worse``."""
    gap = better - worse

    def sums(w: np.ndarray) -> tuple:
        lost = 1 / (1 + np.exp(np.clip(gap @ w, -35, 35)))
        return len(gap), gap.T @ lost, (gap * (lost * (1 - lost))[:, None]).T @ gap

    return newton_steps(sums, gap.shape[1], ridge, steps)


def group_sums(good: np.ndarray, bad: np.ndarray, w: np.ndarray) -> tuple:
    """Pairs, slope and curvature of a group in which every good document meets every bad one."""
    lost = 1 / (1 + np.exp(np.clip((good @ w)[:, None] - bad @ w, -35, 35)))
    bent = lost * (1 - lost)
    cross = good.T @ bent @ bad
    bend = (good * bent.sum(axis=1)[:, None]).T @ good + (bad * bent.sum(axis=0)[:, None]).T @ bad - cross - cross.T
    return lost.size, lost.sum(axis=1) @ good - lost.sum(axis=0) @ bad, bend


def standardised(features: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Features on a common scale, and their squares."""
    x = np.clip((features - mean) / scale, -8, 8)
    return np.concatenate([x, x * x], axis=1)


@dataclass(frozen=True)
class Ranking:
    """A fitted score: ``strength`` of standardised features, and the ``cut`` between keeping and dropping."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def strength(self, features: np.ndarray) -> np.ndarray:
        return standardised(features, self.mean, self.scale) @ self.weights


def preference_groups(examples: DataFrame, rows: int, good: int, s: Settings) -> DataFrame:
    """One row per group of ``examples(doc_id, quality, x)``: the labels ``good`` and the features ``x``, end to end.

    Every example is in a group. Those of the rarer label join several when there are too few for all groups.
    """
    rare = min(good, rows - good)
    groups = -(-rows // s.group_rows)
    seats = min(groups, -(-s.rivals * groups // rare))
    last = F.when(F.col("quality") == int(good == rare), seats - 1).otherwise(0)
    seated = examples.select("quality", "x", F.xxhash64("doc_id", "x").alias("hash"), F.explode(F.sequence(F.lit(0), last)).alias("seat"))
    members = seated.groupBy(F.pmod(F.pmod("hash", F.lit(groups)) + F.col("seat"), F.lit(groups)).alias("group")).agg(
        F.sort_array(F.collect_list(F.struct("quality", "x"))).alias("members")
    )
    return members.select(F.col("members.quality").alias("good"), F.flatten("members.x").alias("x"))


def fit_ranking(examples: DataFrame, s: Settings) -> Ranking | None:
    """Learn from all ``examples(doc_id, quality, x)``; None if a label is missing.

    Each step sums up the groups where they are; the driver gets one slope and curvature per task.
    """
    size = len(text_features(None))
    columns = [F.get("x", F.lit(i)) for i in range(size)]
    rows, good, *moments = examples.agg(F.count("*"), F.sum("quality"), *map(F.avg, columns), *map(F.stddev_pop, columns)).first()
    if not good or good == rows:
        return None
    mean, scale = np.array(moments[:size]), np.array(moments[size:]) + 1e-6
    groups = materialize(preference_groups(examples, rows, good, s), "preference-groups")

    def sums(w: np.ndarray) -> tuple:
        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            pairs, slope, bend = 0, np.zeros(len(w)), np.zeros((len(w), len(w)))
            for batch in batches:
                for labels, features in zip(batch["good"], batch["x"], strict=True):
                    x, won = standardised(features.reshape(-1, size), mean, scale), labels == 1
                    more = group_sums(x[won], x[~won], w)
                    pairs, slope, bend = pairs + more[0], slope + more[1], bend + more[2]
            yield pd.DataFrame({"pairs": [pairs], "slope": [slope], "bend": [bend.ravel()]})

        parts = groups.mapInPandas(add, "pairs long, slope array<double>, bend array<double>").toPandas()
        return parts["pairs"].sum(), np.sum(parts["slope"].tolist(), axis=0), np.sum(parts["bend"].tolist(), axis=0).reshape(len(w), -1)

    ranking = Ranking(mean, scale, newton_steps(sums, 2 * size, s.ridge, s.steps), 0.0)

    @F.pandas_udf("double")
    def strength(x: pd.Series) -> pd.Series:
        return pd.Series(ranking.strength(np.stack(x)) if len(x) else [], dtype=float)

    # The cut lies between the last place that a bad document would take and the next one.
    places = [(rows - good - 0.5) / rows, (rows - good + 0.5) / rows]
    around = examples.select(strength("x").alias("strength")).agg(F.percentile_approx("strength", places, 100_000)).first()[0]
    return Ranking(mean, scale, ranking.weights, float(np.mean(around)))


def score_quality(documents: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from a score of 0.3) for every row.

    All labels outside the held-out fold are learnt from. A document at the cut scores 0.3, and the
    score's log odds rise with its strength. Null and empty texts share one feature vector. Labels
    that are null, not 0 or 1, or without a document are ignored; unless both labels occur nothing
    can be ranked and every score is 0.3. Ids, languages and sources never enter a score.
    """

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(t) for t in texts])

    # Features are much smaller than texts, and both learning and scoring read them.
    described = materialize(documents.select("doc_id", features("text").alias("x")), "text-features")
    known = labels.where(~in_fold("doc_id", FOLDS) & F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("quality"))
    ranking = fit_ranking(materialize(described.join(known, "doc_id"), "labelled-features"), settings)

    @F.pandas_udf("double")
    def score(x: pd.Series) -> pd.Series:
        if ranking is None or not len(x):
            return pd.Series(np.full(len(x), CUTOFF))
        lead = ranking.strength(np.stack(x)) - ranking.cut
        return pd.Series(1 / (1 + (1 - CUTOFF) / CUTOFF * np.exp(-np.clip(lead, -35, 35))))

    scored = described.select("doc_id", score("x").alias("score"))
    return scored.select(
        "doc_id", in_fold("doc_id", FOLDS).alias("held_out"), "score", (F.col("score") >= CUTOFF).cast("int").alias("predicted")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document of the folder, learnt from the folder's labels."""
    return score_quality(read_text_table(spark, folder, "documents"), read_text_table(spark, folder, "labels"))
