"""Grouped hypothesis tests as Spark aggregations, one result row per stratum (or per cell).

Every test reduces its input to small count tables with ordinary aggregates first (partial
aggregation runs map-side), so the statistics are computed over a handful of rows per stratum no
matter how large the input. P-values use the native tails of ``ledgerkite.functions.stats``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerkite.functions.stats import chi2_upper_tail, normal_cdf, normal_quantile, required_sample_size, safe_ratio
from ledgerkite.operators.ranks import midrank, rank_table, tie_term


def _div(numerator: Column, denominator: Column) -> Column:
    """Division as a double that gives null instead of failing (ANSI) when the divisor is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def _strata_window(by: Sequence[str]) -> Window:
    # The tables these windows run over hold one row per level of a stratum (a few rows), never
    # data rows, so one partition per stratum is small.
    return Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))


def chi_square_cells(
    wide: DataFrame,
    row: str,
    levels: Sequence[tuple[object, str]],
    col_name: str,
    by: Iterable[str] = (),
    threshold: float = 2.0,
) -> DataFrame:
    """r x c independence test from a wide count table, one output row per cell.

    ``wide`` has one row per (``by``..., ``row``) level; ``levels`` lists (column level value,
    count column). Row levels whose total is 0 and column levels whose total is 0 are dropped.
    Output: by, row, ``col_name``, observed, expected, residual (Pearson, never corrected),
    large_residual (|residual| > threshold), chi2 (Yates-corrected only when dof = 1), dof,
    p_value (null when dof is 0).
    """
    by = list(by)
    total_row = sum((F.col(c) for _, c in levels), F.lit(0))
    w = _strata_window(by)
    t = wide.withColumn("_row_total", total_row).where(F.col("_row_total") > 0)
    t = t.withColumns({f"_ct{i}": F.sum(c).over(w) for i, (_, c) in enumerate(levels)})
    t = t.withColumn("_n", F.sum("_row_total").over(w)).withColumn("_r", F.count(F.lit(1)).over(w))
    c_present = sum((F.when(F.col(f"_ct{i}") > 0, 1).otherwise(0) for i in range(len(levels))), F.lit(0))
    t = t.withColumn("_dof", ((F.col("_r") - 1) * (c_present - 1)).cast("int"))
    cells = F.array(
        *[
            F.struct(F.lit(level).alias(col_name), F.col(c).cast("long").alias("observed"), F.col(f"_ct{i}").alias("_col_total"))
            for i, (level, c) in enumerate(levels)
        ]
    )
    long = t.select(*by, row, "_row_total", "_n", "_dof", F.inline(cells)).where(F.col("_col_total") > 0)
    o = F.col("observed").cast("double")
    e = F.col("_row_total").cast("double") * F.col("_col_total").cast("double") / F.col("_n").cast("double")
    long = long.withColumn("expected", e)
    diff = F.abs(o - F.col("expected"))
    yates = F.greatest(diff - F.lit(0.5), F.lit(0.0))
    term = F.when(F.col("_dof") == 1, yates * yates).otherwise(diff * diff) / F.col("expected")
    long = long.withColumn("_chi2", F.sum(term).over(w))
    valid = F.col("_dof") > 0
    residual = (o - F.col("expected")) / F.sqrt(F.col("expected"))
    return long.select(
        *by,
        row,
        col_name,
        "observed",
        "expected",
        residual.alias("residual"),
        (F.abs(residual) > F.lit(threshold)).alias("large_residual"),
        F.when(valid, F.col("_chi2")).alias("chi2"),
        "_dof",
    ).withColumn("p_value", F.when(valid, chi2_upper_tail("chi2", "_dof"))).withColumnRenamed("_dof", "dof")


def two_by_two_counts(df: DataFrame, exposure: Column, outcome: Column, by: Iterable[str] = ()) -> DataFrame:
    """a = exposed & outcome, b = exposed & not, c = unexposed & outcome, d = neither, per stratum.

    Rows where either flag is null are left out of every cell.
    """
    return df.groupBy(*list(by)).agg(
        F.count_if(exposure & outcome).alias("a"),
        F.count_if(exposure & ~outcome).alias("b"),
        F.count_if(~exposure & outcome).alias("c"),
        F.count_if(~exposure & ~outcome).alias("d"),
    )


def _expected_cells() -> list[tuple[Column, Column]]:
    a, b, c, d = (F.col(x).cast("double") for x in "abcd")
    n = a + b + c + d
    r1, r2, c1, c2 = a + b, c + d, a + c, b + d
    return [(a, _div(r1 * c1, n)), (b, _div(r1 * c2, n)), (c, _div(r2 * c1, n)), (d, _div(r2 * c2, n))]


def yates_chi2() -> Column:
    """Yates-corrected chi-square of columns a, b, c, d; null when a margin is 0."""
    a, b, c, d = (F.col(x) for x in "abcd")
    zero_margin = ((a + b) == 0) | ((c + d) == 0) | ((a + c) == 0) | ((b + d) == 0)
    total = F.lit(0.0)
    for o, e in _expected_cells():
        corrected = F.greatest(F.abs(o - e) - F.lit(0.5), F.lit(0.0))
        total = total + _div(corrected * corrected, e)
    return F.when(~zero_margin, total)


def max_abs_residual_2x2() -> Column:
    """Largest |O - E| / sqrt(E) of the four cells (uncorrected); null when a margin is 0."""
    a, b, c, d = (F.col(x) for x in "abcd")
    zero_margin = ((a + b) == 0) | ((c + d) == 0) | ((a + c) == 0) | ((b + d) == 0)
    return F.when(~zero_margin, F.greatest(*[_div(F.abs(o - e), F.sqrt(e)) for o, e in _expected_cells()]))


def yates_test(counts: DataFrame) -> DataFrame:
    """Add chi2, dof (1) and p_value to a table of 2x2 counts a, b, c, d."""
    return counts.withColumn("chi2", yates_chi2()).withColumn("dof", F.lit(1)).withColumn(
        "p_value", chi2_upper_tail(F.col("chi2"), F.lit(1))
    )


def mann_whitney(df: DataFrame, value: str, group: Column, by: Iterable[str] = ()) -> DataFrame:
    """Two-sided Mann-Whitney rank-sum test per stratum (normal approximation, tie and continuity corrected).

    ``group`` is a boolean: true rows form group 1, false rows group 0, null rows are left out.
    Columns: by, n1, n0, u (group 1's statistic), z, p_value, small_sample (a group has at most
    8 values). Statistics are null when a group is empty or the variance is 0.
    """
    by = list(by)
    src = df.where(group.isNotNull()).withColumn("_g", group)
    ranks = rank_table(src, value, by, {"_c1": F.count_if(F.col("_g")), "_c0": F.count_if(~F.col("_g"))})
    agg = ranks.groupBy(*by).agg(
        F.sum("_c1").alias("n1"),
        F.sum("_c0").alias("n0"),
        F.sum(F.col("_c1").cast("double") * midrank()).alias("_r1"),
        F.sum(tie_term()).alias("_ties"),
        F.count(F.lit(1)).alias("_values"),
    )
    n1, n0 = F.col("n1").cast("double"), F.col("n0").cast("double")
    n = n1 + n0
    u = F.col("_r1") - n1 * (n1 + 1) / 2
    var = n1 * n0 / 12 * ((n + 1) - _div(F.col("_ties"), n * (n - 1)))
    ok = (F.col("n1") > 0) & (F.col("n0") > 0)
    # With one distinct value the variance is 0, whatever rounding makes of it in a large stratum.
    sigma = F.when(ok & (F.col("_values") > 1), F.sqrt(F.greatest(var, F.lit(0.0))))
    z = F.when(sigma > 0, _div(F.abs(u - n1 * n0 / 2) - F.lit(0.5), sigma))
    p = F.least(F.lit(1.0), F.lit(2.0) * normal_cdf(-z))
    return agg.select(
        *by,
        "n1",
        "n0",
        F.when(ok, u).alias("u"),
        z.alias("z"),
        F.when(z.isNotNull(), p).alias("p_value"),
        ((F.col("n1") <= 8) | (F.col("n0") <= 8)).alias("small_sample"),
    )


def hedges_g(df: DataFrame, value: str, group: Column, by: Iterable[str] = ()) -> DataFrame:
    """Bias-corrected standardised mean difference (group 1 minus group 0) per stratum."""
    by = list(by)
    v = F.col(value).cast("double")
    g = group
    agg = df.where(g.isNotNull() & v.isNotNull()).groupBy(*by).agg(
        F.count_if(g).alias("_n1"),
        F.count_if(~g).alias("_n0"),
        F.avg(F.when(g, v)).alias("_m1"),
        F.avg(F.when(~g, v)).alias("_m0"),
        F.var_samp(F.when(g, v)).alias("_v1"),
        F.var_samp(F.when(~g, v)).alias("_v0"),
    )
    n1, n0 = F.col("_n1").cast("double"), F.col("_n0").cast("double")
    n = n1 + n0
    pooled = _div((n1 - 1) * F.coalesce(F.col("_v1"), F.lit(0.0)) + (n0 - 1) * F.coalesce(F.col("_v0"), F.lit(0.0)), n - 2)
    s = F.when(n > 2, F.sqrt(pooled))
    g_val = F.when((s > 0) & (F.col("_n1") > 0) & (F.col("_n0") > 0), _div(F.col("_m1") - F.col("_m0"), s) * (1 - _div(F.lit(3.0), 4 * n - 9)))
    return agg.select(*by, g_val.alias("hedges_g"))


def kruskal_wallis(df: DataFrame, value: str, group: str, levels: Sequence, by: Iterable[str] = ()) -> DataFrame:
    """Tie-corrected Kruskal-Wallis H across the listed group levels, per stratum.

    Columns: by, n_<i> (1-based per level), h, dof (levels present - 1), p_value. h and p_value
    are null with fewer than two groups present or when every value ties.
    """
    by = list(by)
    src = df.where(F.col(group).isin(list(levels)))
    counts = {f"_c{i}": F.count_if(F.col(group) == F.lit(level)) for i, level in enumerate(levels)}
    ranks = rank_table(src, value, by, counts)
    aggs = [F.sum(f"_c{i}").alias(f"n{i + 1}") for i in range(len(levels))]
    aggs += [F.sum(F.col(f"_c{i}").cast("double") * midrank()).alias(f"_r{i}") for i in range(len(levels))]
    aggs.append(F.sum(tie_term()).alias("_ties"))
    agg = ranks.groupBy(*by).agg(*aggs)
    n = sum((F.col(f"n{i + 1}").cast("double") for i in range(len(levels))), F.lit(0.0))
    sum_r2n = sum(
        (F.when(F.col(f"n{i + 1}") > 0, _div(F.col(f"_r{i}") * F.col(f"_r{i}"), F.col(f"n{i + 1}"))).otherwise(F.lit(0.0)) for i in range(len(levels))),
        F.lit(0.0),
    )
    present = sum((F.when(F.col(f"n{i + 1}") > 0, 1).otherwise(0) for i in range(len(levels))), F.lit(0))
    correction = F.lit(1.0) - _div(F.col("_ties"), n * n * n - n)
    h_raw = _div(_div(F.lit(12.0), n * (n + 1)) * sum_r2n - 3 * (n + 1), correction)
    valid = (present >= 2) & (correction > 0)
    out = agg.select(*by, *[F.col(f"n{i + 1}") for i in range(len(levels))], F.when(valid, h_raw).alias("h"), (present - 1).cast("int").alias("dof"))
    return out.withColumn("p_value", F.when(F.col("h").isNotNull(), chi2_upper_tail("h", "dof")))


def bonferroni(df: DataFrame, m: int, alpha: float = 0.05, p_col: str = "p_value") -> DataFrame:
    """Add p_corrected = min(m p, 1) and significant = p < alpha / m; null p stays null.

    ``m`` is the number of planned tests, which stays fixed when some strata are skipped.
    """
    p = F.col(p_col)
    return df.withColumn("p_corrected", F.when(p.isNotNull(), F.least(p * F.lit(float(m)), F.lit(1.0)))).withColumn(
        "significant", F.when(p.isNotNull(), p < F.lit(alpha / m))
    )


def power_column(n: Column, w: float, alpha: float) -> Column:
    """Power of a 1-dof chi-square test to detect effect ``w`` with ``n`` observations."""
    z = normal_quantile(1 - alpha / 2)
    root = F.lit(w) * F.sqrt(n.cast("double"))
    return normal_cdf(root - F.lit(z)) + normal_cdf(-root - F.lit(z))


def power_by_stratum(df: DataFrame, by: Sequence[str], w: float = 0.3, alpha: float = 0.0125, count_name: str = "n_total") -> DataFrame:
    """Count each stratum and give its power to detect effect ``w`` at level ``alpha``."""
    counts = df.groupBy(*by).agg(F.count(F.lit(1)).alias(count_name))
    return counts.withColumn("power", power_column(F.col(count_name), w, alpha))


def sample_size_gap(df: DataFrame, by: Sequence[str], w: float = 0.3, power: float = 0.8, alpha: float = 0.0125, count_name: str = "n_total") -> DataFrame:
    """Size, required size for the target power, shortfall and whether powered, per stratum.

    The required size depends only on the parameters, so it is solved once, not per row.
    """
    required = required_sample_size(w, alpha, power)
    counts = df.groupBy(*by).agg(F.count(F.lit(1)).alias(count_name))
    shortfall = F.greatest(F.lit(required) - F.col(count_name), F.lit(0)).cast("long")
    return counts.select(
        *by,
        count_name,
        F.lit(required).cast("long").alias("required_n"),
        shortfall.alias("shortfall"),
        (shortfall == 0).alias("powered"),
    )


def effect_rates(df: DataFrame, exposure: Column, outcome: Column, by: Sequence[str]) -> DataFrame:
    """Per stratum: rows exposed / unexposed and the outcome rate in each group, and their difference."""
    agg = df.where(exposure.isNotNull()).groupBy(*by).agg(
        F.count_if(exposure).alias("rows_exposed"),
        F.count_if(~exposure).alias("rows_unexposed"),
        F.count_if(exposure & outcome).alias("_o1"),
        F.count_if(~exposure & outcome).alias("_o0"),
    )
    r1 = safe_ratio("_o1", "rows_exposed")
    r0 = safe_ratio("_o0", "rows_unexposed")
    return agg.select(*by, "rows_exposed", "rows_unexposed", r1.alias("rate_exposed"), r0.alias("rate_unexposed"), (r1 - r0).alias("difference"))


__all__ = [
    "bonferroni",
    "chi_square_cells",
    "effect_rates",
    "hedges_g",
    "kruskal_wallis",
    "mann_whitney",
    "max_abs_residual_2x2",
    "power_by_stratum",
    "power_column",
    "sample_size_gap",
    "two_by_two_counts",
    "yates_chi2",
    "yates_test",
]

