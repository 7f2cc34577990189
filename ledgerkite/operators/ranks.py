"""Distributed ranks and exact quantiles.

Spark's ``percentile`` aggregate keeps every distinct value of a group in one task's memory, and a
window over a whole group sends the group to one task. Either breaks when one group holds a third
of the rows. Here a value's rank is built in three steps that all stay bounded:

1. collapse rows to one row per (stratum, value) with its count (partial aggregation map-side);
2. cut each stratum's distinct values into about ``buckets`` ranges with a mergeable quantile
   sketch (``percentile_approx``), and total the rows per range: a tiny table whose running sum
   gives each range's offset;
3. run the in-range running sum only inside (stratum, range), so no task ever holds more than
   about 1/``buckets`` of a stratum's distinct values.

The result is exact: the sketch only decides where the ranges are cut, never a rank.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 128


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null keys match each other (SQL ``<=>``).

    With no keys, ``right`` must be a global aggregate (at most one row by construction): it is
    broadcast and attached to every row, so the join is linear in ``left``.
    """
    keys = list(keys)
    if not keys:
        return left.join(F.broadcast(right), F.lit(True), how)
    renamed = {k: f"__right_{k}" for k in keys}
    r = right.withColumnsRenamed(renamed)
    cond = functools.reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[renamed[k]]) for k in keys])
    return left.join(r, cond, how).drop(*renamed.values())


def _window(by: Sequence[str]) -> Window:
    return Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))


def bucketed_counts(
    df: DataFrame,
    value: str,
    by: Iterable[str] = (),
    aggregates: Mapping[str, Column] | None = None,
    buckets: int = DEFAULT_BUCKETS,
    weight: str | None = None,
) -> DataFrame:
    """One row per (``by``..., ``value``) with ``rows``, extra aggregates and ``_bucket``: the
    value's range within its stratum, cut by a sketch so ranges hold similar numbers of
    distinct values."""
    by = list(by)
    extra = [expr.alias(name) for name, expr in (aggregates or {}).items()]
    rows = F.sum(weight) if weight else F.count(F.lit(1))
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(rows.alias("rows"), *extra)
    probs = [i / buckets for i in range(1, buckets)]
    # The sketch only balances the ranges, so a coarse one (error 1/(4 buckets)) is enough.
    bounds = counts.groupBy(*by).agg(F.percentile_approx(value, probs, 4 * buckets).alias("_bounds"))
    keyed = join_on_keys(counts, bounds, by)
    return _with_bucket_index(keyed, "_bounds", value, len(probs)).drop("_bounds")


def _with_bucket_index(df: DataFrame, bounds: str, value: str, n_bounds: int) -> DataFrame:
    """Add ``_bucket`` = how many of the sorted ``bounds`` lie strictly below ``value``.

    A binary search of log2(n_bounds) steps over ``try_element_at`` lookups, one column per step
    so the expression stays linear; unlike a lambda over the array it compiles into the
    generated code of the stage.
    """
    out = df.withColumn("_bucket", F.lit(0))
    step = 1 << (max(n_bounds, 1).bit_length() - 1)
    while step >= 1:
        probe = F.col("_bucket") + F.lit(step)
        below = F.coalesce(F.try_element_at(F.col(bounds), probe) < F.col(value), F.lit(False))
        out = out.withColumn("_bucket", F.when((probe <= F.lit(n_bounds)) & below, probe).otherwise(F.col("_bucket")))
        step >>= 1
    return out


def rank_table(
    df: DataFrame,
    value: str,
    by: Iterable[str] = (),
    aggregates: Mapping[str, Column] | None = None,
    buckets: int = DEFAULT_BUCKETS,
    weight: str | None = None,
) -> DataFrame:
    """One row per (``by``..., ``value``) over non-null values.

    Columns: the keys, ``value``, ``rows`` (rows holding that value), any extra ``aggregates``
    (name -> aggregate expression over those rows), ``below`` = rows of the same stratum with a
    strictly smaller value, and ``stratum_rows`` = non-null rows of the stratum. A value's
    mid-rank is ``below + (rows + 1) / 2``. ``weight`` names a column that says how many rows each
    row of ``df`` stands for.
    """
    by = list(by)
    keyed = bucketed_counts(df, value, by, aggregates, buckets, weight)
    per_bucket = keyed.groupBy(*by, "_bucket").agg(F.sum("rows").alias("_bucket_rows"))
    running = _window(by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *by,
        "_bucket",
        F.coalesce(F.sum("_bucket_rows").over(running), F.lit(0)).alias("_offset"),
        F.sum("_bucket_rows").over(_window(by)).cast("long").alias("stratum_rows"),
    )

    ranked = join_on_keys(keyed, offsets, by + ["_bucket"])
    within = Window.partitionBy(*by, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    below = F.col("_offset") + F.coalesce(F.sum("rows").over(within), F.lit(0))
    return ranked.withColumn("below", below.cast("long")).drop("_bucket", "_offset")


def midrank(below: str = "below", rows: str = "rows") -> Column:
    """Mid-rank (1-based) of the values sharing one row of a rank table."""
    return F.col(below).cast("double") + (F.col(rows).cast("double") + 1) / 2


def tie_term(rows: str = "rows") -> Column:
    """t^3 - t for a tie group of t rows, in doubles so large groups do not overflow."""
    t = F.col(rows).cast("double")
    return t * t * t - t


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    by: Iterable[str] = (),
    names: Sequence[str] | None = None,
    buckets: int = DEFAULT_BUCKETS,
    weight: str | None = None,
) -> DataFrame:
    """Linearly interpolated quantiles (position (n-1)p of the sorted values), one row per stratum.

    Columns: the ``by`` keys, ``n`` (non-null values) and one double column per probability
    (``names`` or ``q_<p>``). Null values are ignored; a stratum with no values is absent.
    """
    by = list(by)
    names = list(names) if names is not None else [f"q_{str(p).replace('.', '_')}" for p in probs]
    ranked = rank_table(df, value, by, buckets=buckets, weight=weight).withColumnRenamed("stratum_rows", "n")
    v = F.col(value).cast("double")
    reach = F.col("below") + F.col("rows")
    aggs = [F.max("n").alias("n")]
    for i, p in enumerate(probs):
        pos = (F.col("n") - 1).cast("double") * F.lit(float(p))
        aggs.append(F.min(F.when(reach > F.floor(pos), v)).alias(f"_lo{i}"))
        aggs.append(F.min(F.when(reach > F.ceil(pos), v)).alias(f"_hi{i}"))
    out = ranked.groupBy(*by).agg(*aggs)
    cols = [*by, "n"]
    for i, (p, name) in enumerate(zip(probs, names)):
        pos = (F.col("n") - 1).cast("double") * F.lit(float(p))
        frac = pos - F.floor(pos)
        cols.append((F.col(f"_lo{i}") + (F.col(f"_hi{i}") - F.col(f"_lo{i}")) * frac).alias(name))
    return out.select(*cols)


def approx_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    by: Iterable[str] = (),
    names: Sequence[str] | None = None,
    relative_error: float = 0.0001,
) -> DataFrame:
    """Sketch quantiles: each result is a value of its stratum whose rank is close to (n-1)p.

    One mergeable sketch (``percentile_approx``) per stratum, whatever its size: memory is bounded
    and the rank error is at most ``relative_error`` * n, and half a rank where the sketch is exact.
    """
    by = list(by)
    names = list(names) if names is not None else [f"q_{str(p).replace('.', '_')}" for p in probs]
    # The sketch takes the value at rank ceil(np). Just above np that is never more than half a rank from (n-1)p.
    targets = [p + 1e-9 if p < 0.5 else p for p in probs]
    sketch = F.percentile_approx(F.col(value).cast("double"), targets, int(round(1.0 / relative_error)))
    out = df.where(F.col(value).isNotNull()).groupBy(*by).agg(F.count(F.lit(1)).alias("n"), sketch.alias("_sketch"))
    return out.select(*by, "n", *[F.col("_sketch")[i].alias(name) for i, name in enumerate(names)])
