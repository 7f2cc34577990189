"""Statistics: native tails against known values, tests against published and hand-computed results,
and the distributed rank / quantile operator against a brute-force computation."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerkite.functions.stats import chi2_upper_tail, erfc, normal_cdf, one_dof_power, required_sample_size
from ledgerkite.operators.describe import box_summary, describe_exact, histogram, quartile_tiers
from ledgerkite.operators.inference import (
    bonferroni,
    chi_square_cells,
    hedges_g,
    max_abs_residual_2x2,
    kruskal_wallis,
    mann_whitney,
    power_by_stratum,
    sample_size_gap,
    two_by_two_counts,
    yates_test,
)
from ledgerkite.operators.ranks import bucketed_counts, exact_quantiles, rank_table


def test_erfc_matches_python(spark):
    xs = [0.0, 1e-6, 0.3, 1.0, 1.99, 2.0, 2.01, 3.5, 6.0, 12.0, -0.5, -2.5, -7.0]
    got = spark.createDataFrame([(x,) for x in xs], "x double").select("x", erfc("x").alias("e"), normal_cdf("x").alias("p")).collect()
    for r in got:
        assert r.e == pytest.approx(math.erfc(r.x), rel=1e-12, abs=1e-300)
        assert r.p == pytest.approx(0.5 * math.erfc(-r.x / math.sqrt(2)), rel=1e-12, abs=1e-300)


@pytest.mark.parametrize(
    "x,dof,expected",
    [
        (65.041252, 6, 4.2311e-12),
        (8.844363, 3, 0.031433),
        (8.844363, 4, 0.065110),
        (12.75, 3, 0.00521),
        (5.4, 1, 0.020137),
        (4.082862, 2, 0.129843),
        (0.0, 1, 1.0),
        (1.0, 1, 0.3173105),
    ],
)
def test_chi2_upper_tail(spark, x, dof, expected):
    p = spark.createDataFrame([(x, dof)], "x double, k int").select(chi2_upper_tail("x", "k").alias("p")).first().p
    assert p == pytest.approx(expected, rel=2e-4)


def _upper_gamma_series(x: float, dof: int) -> float:
    """Brute-force chi-square tail: 1 - regularized lower incomplete gamma, by its power series."""
    a, h = dof / 2.0, x / 2.0
    total = sum(math.exp((a + n) * math.log(h) - h - math.lgamma(a + n + 1)) for n in range(3000))
    return 1.0 - total


def test_chi2_tail_matches_series_on_grid(spark):
    grid = [(x, k) for x in (0.2, 1.5, 3.0, 7.7, 15.0, 20.0, 33.3) for k in range(1, 13)]
    got = spark.createDataFrame(grid, "x double, k int").select("x", "k", chi2_upper_tail("x", "k").alias("p")).collect()
    for r in got:
        assert r.p == pytest.approx(_upper_gamma_series(r.x, r.k), abs=1e-12), (r.x, r.k)


def test_chi2_tail_nulls_and_far_tail(spark):
    rows = spark.createDataFrame([(None, 2), (3.0, None), (1500.0, 3), (400.0, 6)], "x double, k int")
    got = [r.p for r in rows.select(chi2_upper_tail("x", "k").alias("p")).collect()]
    assert got[0] is None and got[1] is None
    assert 0.0 <= got[2] < 1e-300 and 0.0 < got[3] < 1e-80


def test_weekday_reach_golden(spark):
    # Published weekday x reached table (reconstructed counts), 435 calls.
    reached = {"Mon": 51, "Tue": 20, "Wed": 54, "Thu": 22, "Fri": 27, "Sat": 28, "Sun": 78}
    missed = {"Mon": 8, "Tue": 25, "Wed": 10, "Thu": 43, "Fri": 6, "Sat": 10, "Sun": 53}
    wide = spark.createDataFrame([(d, reached[d], missed[d]) for d in reached], "weekday string, yes bigint, no bigint")
    cells = chi_square_cells(wide, "weekday", [(True, "yes"), (False, "no")], "reached").collect()
    assert len(cells) == 14
    assert cells[0].chi2 == pytest.approx(65.041252, rel=1e-6)
    assert cells[0].dof == 6
    assert cells[0].p_value == pytest.approx(4.2311e-12, rel=1e-3)
    res = {(c.weekday, c.reached): round(c.residual, 2) for c in cells}
    assert res[("Thu", True)] == -3.07 and res[("Thu", False)] == 4.12
    assert res[("Mon", True)] == 2.11 and res[("Sun", False)] == 0.93
    assert sum(c.large_residual for c in cells) == 6


def test_day_bin_golden_with_margin_dof(spark):
    # Published day-bin x completion table; the stray margin row would add one dof.
    rows = [("0-14", 72, 40), ("15-40", 85, 23), ("41-90", 45, 30), ("90+", 92, 48)]
    wide = spark.createDataFrame(rows, "day_bin string, done bigint, not_done bigint")
    cells = chi_square_cells(wide, "day_bin", [(True, "done"), (False, "not_done")], "completed")
    got = cells.withColumn("p2", chi2_upper_tail(F.col("chi2"), F.col("dof") + 1)).first()
    assert got.chi2 == pytest.approx(8.844363, rel=1e-6)
    assert got.dof == 3
    assert got.p_value == pytest.approx(0.031433, rel=1e-4)
    assert got.p2 == pytest.approx(0.065110, rel=1e-4)


def test_chi_square_drops_empty_levels_and_yates_for_one_dof(spark):
    # One row level with no observations and one column level empty everywhere.
    wide = spark.createDataFrame([("a", 20, 10, 0), ("b", 10, 20, 0), ("c", 0, 0, 0)], "k string, x bigint, y bigint, z bigint")
    cells = chi_square_cells(wide, "k", [("x", "x"), ("y", "y"), ("z", "z")], "col").collect()
    assert len(cells) == 4
    assert cells[0].dof == 1
    assert cells[0].chi2 == pytest.approx(5.4)


def test_power_and_required_size(spark):
    assert one_dof_power(27, 0.3, 0.0125) == pytest.approx(0.1739, abs=1e-4)
    assert one_dof_power(51, 0.3, 0.0125) == pytest.approx(0.3612, abs=1e-4)
    assert one_dof_power(123, 0.3, 0.0125) == pytest.approx(0.7966, abs=1e-4)
    assert one_dof_power(124, 0.3, 0.0125) == pytest.approx(0.8004, abs=1e-4)
    assert required_sample_size(0.3, 0.0125, 0.8) == 124
    df = spark.createDataFrame([("A",)] * 27 + [("B",)] * 51 + [("C",)] * 124, "t string")
    power = {r.t: r.power for r in power_by_stratum(df, ["t"]).collect()}
    assert power["A"] == pytest.approx(0.1739, abs=1e-4) and power["B"] == pytest.approx(0.3612, abs=1e-4)
    gap = {r.t: (r.required_n, r.shortfall, r.powered) for r in sample_size_gap(df, ["t"]).collect()}
    assert gap["A"] == (124, 97, False) and gap["C"] == (124, 0, True)


A = [1.0, 1.0, 1.0, 0.5, 0.5, 0.0]
B = [0.0, 0.0, 0.5, 0.5, 1.0]
C = [0.0, 0.0, 0.0, 0.5]


def _groups(spark):
    rows = [("s", v, True, 1) for v in A] + [("s", v, False, 2) for v in B] + [("s", v, None, 3) for v in C]
    return spark.createDataFrame(rows, "s string, v double, g boolean, k int")


def test_mann_whitney_and_hedges_g(spark):
    df = _groups(spark)
    mw = mann_whitney(df, "v", F.col("g"), ["s"]).first()
    assert mw.u == pytest.approx(20.5)
    assert mw.z == pytest.approx(0.967147, rel=1e-5)
    assert mw.p_value == pytest.approx(0.333470, rel=1e-5)
    assert mw.small_sample is True
    g = hedges_g(df, "v", F.col("g"), ["s"]).first()
    assert g.hedges_g == pytest.approx(0.590682, rel=1e-5)
    swapped = mann_whitney(df, "v", ~F.col("g"), ["s"]).first()
    assert mw.u + swapped.u == pytest.approx(len(A) * len(B))


def test_kruskal_wallis(spark):
    kw = kruskal_wallis(_groups(spark), "v", "k", [1, 2, 3], ["s"]).first()
    assert (kw.n1, kw.n2, kw.n3, kw.dof) == (6, 5, 4, 2)
    assert kw.h == pytest.approx(4.082862, rel=1e-6)
    assert kw.p_value == pytest.approx(0.129843, rel=1e-5)


def test_kruskal_wallis_all_ties_is_null(spark):
    df = spark.createDataFrame([(1.0, 1), (1.0, 2), (1.0, 2)], "v double, k int")
    kw = kruskal_wallis(df, "v", "k", [1, 2]).first()
    assert kw.h is None and kw.p_value is None


@pytest.mark.parametrize("cells,chi2,p", [((20, 10, 10, 20), 5.4, 0.020137), ((10, 10, 10, 11), 0.0, 1.0)])
def test_yates_two_by_two(spark, cells, chi2, p):
    a, b, c, d = cells
    rows = [(True, True)] * a + [(True, False)] * b + [(False, True)] * c + [(False, False)] * d
    df = spark.createDataFrame(rows, "x boolean, y boolean")
    got = yates_test(two_by_two_counts(df, F.col("x"), F.col("y"))).first()
    assert (got.a, got.b, got.c, got.d) == cells
    assert got.chi2 == pytest.approx(chi2, abs=1e-9)
    assert got.p_value == pytest.approx(p, rel=1e-4)


def test_yates_zero_margin_is_null(spark):
    df = spark.createDataFrame([(True, True), (True, False)], "x boolean, y boolean")
    got = yates_test(two_by_two_counts(df, F.col("x"), F.col("y"))).first()
    assert got.chi2 is None and got.p_value is None


def test_bonferroni_keeps_planned_family(spark):
    df = spark.createDataFrame([(0.01,), (0.3,), (None,)], "p_value double")
    got = bonferroni(df, m=4).collect()
    assert got[0].p_corrected == pytest.approx(0.04) and got[0].significant is True
    assert got[1].p_corrected == 1.0 and got[1].significant is False
    assert got[2].p_corrected is None and got[2].significant is None


def _skewed_rows(seed: int = 7):
    rng = random.Random(seed)
    rows = []
    # One hot stratum with a third of the rows, many ties, a null stratum and a singleton.
    for _ in range(1500):
        rows.append(("hot", float(rng.choice([1, 2, 2, 3, 5, 8, 13]) + rng.choice([0, 0, 0.5]))))
    for _ in range(2000):
        rows.append((rng.choice(["a", "b", "c"]), round(rng.lognormvariate(3, 1), 2)))
    for _ in range(600):
        rows.append((None, round(rng.uniform(0, 100), 1)))
    rows.append(("single", 42.0))
    rows.append(("a", None))
    return rows


def test_exact_quantiles_match_numpy(spark):
    rows = _skewed_rows()
    df = spark.createDataFrame(rows, "k string, v double").repartition(5)
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    for buckets in (4, 256):
        got = {r.k: r for r in exact_quantiles(df, "v", probs, ["k"], buckets=buckets).collect()}
        groups: dict = {}
        for k, v in rows:
            if v is not None:
                groups.setdefault(k, []).append(v)
        assert set(got) == set(groups)
        for k, vals in groups.items():
            expected = np.percentile(np.array(vals), [p * 100 for p in probs], method="linear")
            assert got[k].n == len(vals)
            for i, p in enumerate(probs):
                name = f"q_{str(p).replace('.', '_')}"
                assert got[k][name] == pytest.approx(expected[i], rel=1e-12, abs=1e-9), (k, p, buckets)


def test_rank_table_matches_brute_force(spark):
    rows = _skewed_rows(11)
    df = spark.createDataFrame(rows, "k string, v double")
    ranked = rank_table(df, "v", ["k"], buckets=3).collect()
    for r in ranked:
        below = sum(1 for k, v in rows if k == r.k and v is not None and v < r.v)
        same = sum(1 for k, v in rows if k == r.k and v == r.v)
        assert (r.below, r.rows) == (below, same)


def test_describe_and_box_summary(spark):
    vals = [1, 2, 3, 10, 10, 11, 40, -30]
    df = spark.createDataFrame([(v,) for v in vals], "v int")
    d = describe_exact(df, "v").first()
    arr = np.array(vals, dtype=float)
    assert d.n == 8 and d.mean == pytest.approx(arr.mean()) and d.std == pytest.approx(arr.std(ddof=1))
    assert (d.q1, d.median, d.q3) == tuple(np.percentile(arr, [25, 50, 75]))
    b = box_summary(df, "v").first()
    q1, q3 = np.percentile(arr, [25, 75])
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    assert b.lower_whisker == min(v for v in vals if v >= lo) and b.upper_whisker == max(v for v in vals if v <= hi)
    assert (b.low_outliers, b.high_outliers) == (sum(v < lo for v in vals), sum(v > hi for v in vals))


def test_histogram_edges(spark):
    # 0.1 falls in bin 2, 0.3 in bin 4, 1.0 in the closed last bin; out-of-range and null in none.
    df = spark.createDataFrame([(0.1,), (0.3,), (1.0,), (0.0,), (1.5,), (None,)], "r double")
    got = {r.bin: r.patients for r in histogram(df, "r", [i / 10 for i in range(11)], "patients").collect()}
    assert len(got) == 10
    assert got[1] == 1 and got[2] == 1 and got[4] == 1 and got[10] == 1 and sum(got.values()) == 4


def test_quartile_tiers_ties_share_tier(spark):
    vals = [10, 20, 20, 20, 30, 40, 50, 60, 70, 80]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, v int")
    tiers = {r.i: r.tier for r in quartile_tiers(df, "v").collect()}
    q1, q2, q3 = np.percentile(vals, [25, 50, 75])
    for i, v in enumerate(vals):
        expected = "Q1 Low" if v <= q1 else "Q2 Medium" if v <= q2 else "Q3 High" if v <= q3 else "Q4 Top"
        assert tiers[i] == expected


def test_degenerate_strata_give_nulls_not_errors(spark):
    one = spark.createDataFrame([(1.0, 1)], "v double, k int")
    kw = kruskal_wallis(one, "v", "k", [1, 2]).first()
    assert kw.h is None and kw.p_value is None and kw.n1 == 1
    flags = spark.createDataFrame([(None, True), (None, False)], "x boolean, y boolean")
    counts = two_by_two_counts(flags, F.col("x"), F.col("y"))
    got = yates_test(counts).withColumn("r", max_abs_residual_2x2()).first()
    assert (got.a, got.b, got.c, got.d) == (0, 0, 0, 0) and got.chi2 is None and got.p_value is None and got.r is None
    single_group = spark.createDataFrame([(1.0, True), (2.0, True)], "v double, g boolean")
    mw = mann_whitney(single_group, "v", F.col("g")).first()
    assert mw.n0 == 0 and mw.u is None and mw.p_value is None
    assert hedges_g(single_group, "v", F.col("g")).first().hedges_g is None
    one_row = spark.createDataFrame([("a", 3, 4)], "k string, x bigint, y bigint")
    cell = chi_square_cells(one_row, "k", [(True, "x"), (False, "y")], "c").first()
    assert cell.dof == 0 and cell.chi2 is None and cell.p_value is None


def test_hot_stratum_is_split_across_ranges(spark):
    """A stratum with a third of all rows and many distinct values is cut into ranges of similar
    size, so the running sums never see more than a small share of it in one partition."""
    hot = spark.range(60000).select(F.lit("hot").alias("k"), (F.col("id") % 20000).cast("double").alias("v"))
    cold = spark.range(120000).select((F.col("id") % 50).cast("string").alias("k"), (F.col("id") % 997).cast("double").alias("v"))
    df = hot.unionByName(cold)
    sizes = bucketed_counts(df, "v", ["k"], buckets=64).where(F.col("k") == "hot").groupBy("_bucket").count()
    largest = sizes.agg(F.max("count")).first()[0]
    assert sizes.count() >= 60
    assert largest <= 3 * 20000 / 64
    q = exact_quantiles(df.where(F.col("k") == "hot"), "v", [0.5], buckets=64).first()
    assert q.q_0_5 == pytest.approx(np.percentile(np.arange(60000) % 20000, 50))
