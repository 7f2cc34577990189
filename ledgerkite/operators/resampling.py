"""Confidence intervals for rows that belong together, by resampling whole groups of them."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DRAWS = 4000
_ROWS = 512


def resampled_totals(units: DataFrame, measures: Sequence[str], draws: int = DRAWS, seed: int = 0) -> DataFrame:
    """``draw`` and the total of every measure in each of ``draws`` samples of ``units`` with replacement.

    ``units`` has one row per unit with whole-number ``measures``. Units with equal measures are counted
    first; how often such a group is drawn then follows a Poisson distribution whose random numbers
    depend on the measures and the seed only. One pass therefore makes all samples, wherever rows lie,
    and the work grows with the number of different units. The size of a sample varies a little,
    which ratios of totals don't notice.
    """
    measures = list(measures)
    groups = units.groupBy(*measures).agg(F.count(F.lit(1)).alias("units"))
    keyed = groups.select(F.xxhash64(F.lit(seed), *measures).alias("key"), "units", *[F.col(m).cast("long").alias(m) for m in measures])

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((draws, len(measures)), np.int64)
        for batch in (b.slice(i, _ROWS) for b in batches for i in range(0, b.num_rows, _ROWS)):
            values = np.column_stack([batch.column(m).to_numpy() for m in measures])
            times = np.empty((batch.num_rows, draws), np.int64)
            for i, (key, count) in enumerate(zip(batch.column("key").to_pylist(), batch.column("units").to_pylist())):
                times[i] = np.random.default_rng(key % (1 << 64)).poisson(count, draws)
            totals += times.T @ values
        columns = [pa.array(np.arange(draws)), *[pa.array(np.ascontiguousarray(t)) for t in totals.T]]
        yield pa.RecordBatch.from_arrays(columns, ["draw", *measures])

    schema = ", ".join(["draw long", *[f"`{m}` long" for m in measures]])
    return keyed.mapInArrow(draw, schema).groupBy("draw").agg(*[F.sum(m).alias(m) for m in measures])
