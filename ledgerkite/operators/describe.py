"""Descriptive aggregations: frequencies, exact distributions, cross tabs, histograms, tiers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkite.functions.stats import safe_ratio
from ledgerkite.operators.ranks import approx_quantiles, exact_quantiles, join_on_keys

QUARTILES = (0.25, 0.5, 0.75)


def value_counts(df: DataFrame, cols: Sequence[str], count_name: str = "rows", keep_null: bool = False) -> DataFrame:
    """Frequency of each combination of ``cols``; rows with a null key are dropped unless ``keep_null``."""
    src = df if keep_null else df.dropna(subset=list(cols))
    return src.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_name))


def describe_exact(df: DataFrame, col: str, by: Iterable[str] = (), approximate: bool = False) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max of ``col`` per stratum.

    Moments come from one mergeable aggregate; quartiles from the distributed exact quantile
    operator (or the sketch when ``approximate``). Columns: ``by``, n, mean, std, min, q1,
    median, q3, max. ``std`` is null for fewer than two values.
    """
    by = list(by)
    values = df.where(F.col(col).isNotNull())
    moments = values.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col(col).cast("double")).alias("mean"),
        F.stddev_samp(F.col(col).cast("double")).alias("std"),
        F.min(col).alias("min"),
        F.max(col).alias("max"),
    )
    quantile_op = approx_quantiles if approximate else exact_quantiles
    qs = quantile_op(values, col, QUARTILES, by, names=["q1", "median", "q3"]).drop("n")
    joined = join_on_keys(moments, qs, by)
    std = F.when(F.col("n") >= 2, F.col("std"))
    return joined.select(*by, "n", "mean", std.alias("std"), "min", "q1", "median", "q3", "max")


def describe_one_row(df: DataFrame, col: str) -> DataFrame:
    """``describe_exact`` without strata that always returns one row (statistics null when empty).

    min and max keep the column's type.
    """
    c = F.col(col)
    moments = df.agg(
        F.count(c).alias("n"),
        F.avg(c.cast("double")).alias("mean"),
        F.stddev_samp(c.cast("double")).alias("std"),
        F.min(c).alias("min"),
        F.max(c).alias("max"),
    )
    qs = exact_quantiles(df.select(col), col, QUARTILES, names=["q1", "median", "q3"]).drop("n")
    out = join_on_keys(moments, qs, [], how="left")
    return out.select("n", "mean", F.when(F.col("n") >= 2, F.col("std")).alias("std"), "min", "q1", "median", "q3", "max")


def group_size_summary(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``describe_exact`` of the number of rows per key combination."""
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("group_rows"))
    return describe_exact(sizes, "group_rows")


def iqr_fences(df: DataFrame, col: str, by: Iterable[str] = (), k: float = 1.5, approximate: bool = False, weight: str | None = None) -> DataFrame:
    """Per stratum: n, q1, q3, iqr and the ``k``·IQR fences; ``weight`` as in the exact quantiles."""
    by = list(by)
    if approximate:
        qs = approx_quantiles(df, col, (0.25, 0.75), by, names=["q1", "q3"])
    else:
        qs = exact_quantiles(df, col, (0.25, 0.75), by, names=["q1", "q3"], weight=weight)
    iqr = F.col("q3") - F.col("q1")
    return qs.select(
        *by,
        "n",
        "q1",
        "q3",
        iqr.alias("iqr"),
        (F.col("q1") - F.lit(k) * iqr).alias("low_fence"),
        (F.col("q3") + F.lit(k) * iqr).alias("high_fence"),
    )


def iqr_outliers(df: DataFrame, col: str, by: Iterable[str] = (), k: float = 1.5, weight: str | None = None) -> DataFrame:
    """Rows of ``df`` strictly outside their stratum's ``k``·IQR fences (null strata included).

    The fence table has one row per stratum and is joined back null-safely, so rows whose
    stratum key is null are compared with the null stratum's fences.
    """
    by = list(by)
    fences = iqr_fences(df, col, by, k, weight=weight).select(*by, "low_fence", "high_fence")
    joined = join_on_keys(df, fences, by)
    v = F.col(col)
    return joined.where((v < F.col("low_fence")) | (v > F.col("high_fence"))).drop("low_fence", "high_fence")


def with_group_quantiles(df: DataFrame, col: str, by: Iterable[str], probs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """Attach per-stratum exact quantiles to every row (aggregate, then join back null-safely)."""
    by = list(by)
    qs = exact_quantiles(df, col, probs, by, names=names).drop("n")
    return join_on_keys(df, qs, by, how="left")


def box_summary(df: DataFrame, col: str, k: float = 1.5) -> DataFrame:
    """Numbers behind a box plot: quartiles, whiskers (furthest values within k·IQR) and outlier counts."""
    qs = exact_quantiles(df, col, QUARTILES, names=["q1", "median", "q3"])
    iqr = F.col("q3") - F.col("q1")
    fences = qs.select("q1", "median", "q3", iqr.alias("iqr"))
    lo = F.col("q1") - F.lit(k) * F.col("iqr")
    hi = F.col("q3") + F.lit(k) * F.col("iqr")
    v = F.col(col)
    joined = join_on_keys(df.where(v.isNotNull()).select(col), fences, [])
    outside = joined.agg(
        F.min(F.when(v >= lo, v)).alias("lower_whisker"),
        F.max(F.when(v <= hi, v)).alias("upper_whisker"),
        F.count_if(v < lo).alias("low_outliers"),
        F.count_if(v > hi).alias("high_outliers"),
    )
    both = join_on_keys(outside, fences, [], how="left")
    return both.select("q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "low_outliers", "high_outliers")


def level_counts(df: DataFrame, column: str, levels: Sequence, count_if: dict[str, Column], by: Sequence[str] = ()) -> DataFrame:
    """Zero-filled counts per listed level of ``column``, in one pass.

    ``count_if`` maps an output count name to a row predicate; every (level, count) pair is a
    ``count_if`` of one aggregate, then the wide row is unpivoted. Levels absent from the data
    still appear with zeros; values outside ``levels`` are ignored.
    """
    aggs = []
    for i, level in enumerate(levels):
        in_level = F.col(column) == F.lit(level)
        for name, pred in count_if.items():
            aggs.append(F.count_if(in_level & pred).alias(f"_l{i}_{name}"))
    wide = df.groupBy(*by).agg(*aggs)
    structs = [
        F.struct(F.lit(level).alias(column), *[F.col(f"_l{i}_{name}").alias(name) for name in count_if])
        for i, level in enumerate(levels)
    ]
    return wide.select(*by, F.inline(F.array(*structs)))


def crosstab(df: DataFrame, row: str, row_levels: Sequence, col: str, col_levels: Sequence, margins: bool = True, all_label: str = "All") -> DataFrame:
    """Zero-filled two-way counts, one row per row level (plus an ``All`` row when ``margins``).

    Count columns are named after the column levels; ``total`` is their sum.
    """
    preds = {str(c): (F.col(col) == F.lit(c)) for c in col_levels}
    table = level_counts(df, row, row_levels, preds)
    total = sum((F.col(str(c)) for c in col_levels), F.lit(0))
    table = table.withColumn("total", total)
    if margins:
        sums = table.agg(*[F.sum(str(c)).alias(str(c)) for c in col_levels], F.sum("total").alias("total"))
        table = table.unionByName(sums.select(F.lit(all_label).alias(row), *[str(c) for c in col_levels], "total"))
    return table


def pivot_mean(df: DataFrame, row: str, col: str, value: Column, levels: Sequence[str], names: Sequence[str] | None = None) -> DataFrame:
    """Two-key mean spread one column per listed level; a cell without rows is null."""
    names = list(names) if names is not None else [str(level) for level in levels]
    aggs = [F.avg(F.when(F.col(col) == F.lit(level), value)).alias(name) for level, name in zip(levels, names)]
    return df.groupBy(row).agg(*aggs)


def histogram(df: DataFrame, col: str, edges: Sequence[float], count_name: str = "count") -> DataFrame:
    """Counts in ``[lo, hi)`` bins, the last bin closed; empty bins kept, one pass.

    Columns: bin (1-based), lo, hi, count. Values outside the edges fall in no bin.
    """
    v = F.col(col)
    n_bins = len(edges) - 1
    aggs = []
    for i in range(n_bins):
        lo, hi = float(edges[i]), float(edges[i + 1])
        upper = (v <= F.lit(hi)) if i == n_bins - 1 else (v < F.lit(hi))
        aggs.append(F.count_if((v >= F.lit(lo)) & upper).alias(f"_b{i}"))
    wide = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(i + 1).alias("bin"),
            F.lit(float(edges[i])).alias("lo"),
            F.lit(float(edges[i + 1])).alias("hi"),
            F.col(f"_b{i}").alias(count_name),
        )
        for i in range(n_bins)
    ]
    return wide.select(F.inline(F.array(*structs)))


def quartile_tiers(df: DataFrame, col: str, labels: Sequence[str] = ("Q1 Low", "Q2 Medium", "Q3 High", "Q4 Top"), tier_name: str = "tier") -> DataFrame:
    """Label rows by the exact 25/50/75% cut points of ``col``; a value on a cut point takes the lower tier.

    Unlike ``ntile``, equal values always share a tier. Adds ``tier_name``, q1, q2, q3.
    """
    cuts = exact_quantiles(df, col, QUARTILES, names=["q1", "q2", "q3"]).drop("n")
    joined = join_on_keys(df, cuts, [])
    v = F.col(col).cast("double")
    tier = (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(v <= F.col("q1"), F.lit(labels[0]))
        .when(v <= F.col("q2"), F.lit(labels[1]))
        .when(v <= F.col("q3"), F.lit(labels[2]))
        .otherwise(F.lit(labels[3]))
    )
    return joined.withColumn(tier_name, tier)


def sort_by_category(df: DataFrame, col: str, levels: Sequence[str], ordinal: str = "ordinal") -> DataFrame:
    """Attach the declared position of each level (unseen levels last) and sort on it."""
    pos = F.array_position(F.array(*[F.lit(x) for x in levels]), F.col(col))
    ordinal_col = F.when(pos > 0, pos).otherwise(F.lit(len(levels) + 1)).cast("int")
    return df.withColumn(ordinal, ordinal_col).orderBy(ordinal, col)


def top_k(df: DataFrame, keys: Sequence[Column], k: int) -> DataFrame:
    """First ``k`` rows by ``keys`` (planned as a distributed take-ordered, not a full sort)."""
    return df.orderBy(*keys).limit(k)


def with_share(df: DataFrame, count: str, name: str = "share") -> DataFrame:
    """Add ``name`` = ``count`` / total of ``count`` over all rows; the total is a one-row
    aggregate broadcast to every row, so the result stays distributed."""
    total = df.agg(F.sum(count).alias("_total"))
    return join_on_keys(df, total, []).withColumn(name, safe_ratio(F.col(count), F.col("_total"))).drop("_total")
