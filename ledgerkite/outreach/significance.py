"""Grouped hypothesis tests of the outreach campaign, each one Spark job over the full log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkite.functions.stats import chi2_upper_tail, safe_ratio
from ledgerkite.operators.inference import (
    bonferroni,
    chi_square_cells,
    hedges_g,
    kruskal_wallis,
    mann_whitney,
    max_abs_residual_2x2,
    power_by_stratum,
    sample_size_gap,
    two_by_two_counts,
    yates_test,
)
from ledgerkite.outreach.metrics import (
    TYPE,
    compliance_by_lead_time,
    compliance_by_reach,
    full_compliance_by_type,
    done,
    reach_by_weekday,
    reached,
)

# Screening types compared one by one; the Bonferroni family is these four tests.
TESTED_TYPES = ("BCS", "CBP", "COL", "EED")
ALPHA = 0.05
EFFECT_SIZE = 0.3
POWER_ALPHA = ALPHA / len(TESTED_TYPES)
TARGET_POWER = 0.8

_REACHED_LEVELS = [(True, "succ_calls"), (False, "unsucc_calls")]


def weekday_reach_test(eligible: DataFrame) -> DataFrame:
    """Weekday of the last call against call success."""
    table = reach_by_weekday(eligible).where(F.col("t_calls") > 0)
    return chi_square_cells(table, "weekday", _REACHED_LEVELS, "reached")


def type_reach_test(eligible: DataFrame, excluded: tuple[str, ...] = ("OMW",)) -> DataFrame:
    """Screening type (without the excluded types) against call success."""
    calls = eligible.where(reached().isNotNull() & F.col(TYPE).isNotNull() & ~F.col(TYPE).isin(list(excluded)))
    table = calls.groupBy(TYPE).agg(F.count_if(reached()).alias("succ_calls"), F.count_if(~reached()).alias("unsucc_calls"))
    return chi_square_cells(table, TYPE, _REACHED_LEVELS, "reached")


def type_compliance_test(patient_types: DataFrame) -> DataFrame:
    """Screening type against full compliance of patient-type pairs (all types)."""
    table = full_compliance_by_type(patient_types)
    return chi_square_cells(table, TYPE, [(True, "fcompliant"), (False, "nf_patients")], "fully_compliant")


def reach_full_compliance_test(patient_types: DataFrame, types: tuple[str, ...] = TESTED_TYPES) -> DataFrame:
    """Per type: Yates 2x2 test of being reached against full compliance."""
    rows = patient_types.where(F.col(TYPE).isin(list(types)))
    counts = two_by_two_counts(rows, F.col("was_reached"), F.col("fully_compliant"), [TYPE])
    return yates_test(counts).select(TYPE, "a", "b", "c", "d", "chi2", "dof", "p_value")


def overall_reach_compliance_test(targeted_rows: DataFrame) -> DataFrame:
    """One Yates 2x2 test over patients: reached at least once against fully compliant.

    Both flags come from one aggregate per patient.
    """
    per_patient = targeted_rows.groupBy("patient_id").agg(
        F.count(TYPE).alias("_eligible"),
        F.count_if(done()).alias("_completed"),
        F.bool_or(F.coalesce(reached(), F.lit(False))).alias("_reached"),
    )
    fully = F.col("_completed") == F.col("_eligible")
    counts = two_by_two_counts(per_patient, F.col("_reached"), fully)
    return yates_test(counts).select("a", "b", "c", "d", "chi2", "dof", "p_value")


def reach_compliance_rate_test(patient_types: DataFrame, types: tuple[str, ...] = TESTED_TYPES) -> DataFrame:
    """One row per listed type: Mann-Whitney and Hedges' g of compliance rate, reached against not, Bonferroni corrected."""
    rows = patient_types.where(F.col(TYPE).isin(list(types)))
    reached = F.col("was_reached")
    means = compliance_by_reach(rows)
    mw = mann_whitney(rows, "compliance_rate", reached, [TYPE]).select(TYPE, "u", "z", "p_value", "small_sample")
    g = hedges_g(rows, "compliance_rate", reached, [TYPE])
    # A type without any patient still has its row.
    listed = patient_types.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, types))).alias(TYPE))
    joined = listed.join(means, TYPE, "left").join(mw, TYPE, "left").join(g, TYPE, "left").fillna(0, ["n_reached", "n_not_reached"])
    tested = bonferroni(joined, m=len(types), alpha=ALPHA)
    return tested.select(
        TYPE,
        "n_reached",
        "n_not_reached",
        "mean_reached",
        "mean_not_reached",
        "mean_diff",
        "u",
        "z",
        "p_value",
        "p_corrected",
        "significant",
        "hedges_g",
        F.coalesce(F.col("small_sample"), (F.col("n_reached") <= 8) | (F.col("n_not_reached") <= 8)).alias("small_sample"),
    )


def type_count_tests(patient_counts: DataFrame, groups: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Kruskal-Wallis across patients with 1, 2 and 3 screening types, for three measures.

    The measures are unpivoted into (measure, value) so all three tests run as one grouped job.
    """
    rows = patient_counts.where(F.col("number_unique_types").isin(list(groups)))
    measures = {
        "compliance_rate": F.col("compliance_rate").cast("double"),
        "num_eligible": F.col("num_eligible").cast("double"),
        "fully_compliant": F.col("fully_compliant").cast("int").cast("double"),
    }
    long = rows.select(
        "number_unique_types",
        F.inline(F.array(*[F.struct(F.lit(name).alias("measure"), expr.alias("value")) for name, expr in measures.items()])),
    )
    kw = kruskal_wallis(long, "value", "number_unique_types", list(groups), ["measure"])
    # A measure without any patient still has its row.
    listed = patient_counts.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, measures))).alias("measure"))
    sizes = [F.coalesce(f"n{i + 1}", F.lit(0)).alias(f"n{i + 1}") for i in range(len(groups))]
    return listed.join(kw, "measure", "left").select("measure", *sizes, "h", "dof", "p_value")


def screening_uplift_test(targeted_rows: DataFrame, types: tuple[str, ...] = TESTED_TYPES, min_cell: int = 5) -> DataFrame:
    """Per type: completion uplift from being reached with a Yates 2x2 test; types with an
    observed cell below ``min_cell`` are omitted but the Bonferroni family stays the listed types."""
    rows = targeted_rows.where(F.col(TYPE).isin(list(types)))
    counts = two_by_two_counts(rows, reached(), done(), [TYPE])
    counts = counts.where(F.least("a", "b", "c", "d") >= min_cell)
    tested = bonferroni(yates_test(counts), m=len(types), alpha=ALPHA)
    rate_r = safe_ratio(F.col("a"), F.col("a") + F.col("b"))
    rate_n = safe_ratio(F.col("c"), F.col("c") + F.col("d"))
    return tested.select(
        TYPE,
        rate_n.alias("rate_not_reached"),
        rate_r.alias("rate_reached"),
        (rate_r - rate_n).alias("uplift"),
        "chi2",
        "p_value",
        "p_corrected",
        "significant",
        max_abs_residual_2x2().alias("max_abs_residual"),
    )


def lead_time_compliance_test(timed_rows: DataFrame) -> DataFrame:
    """Day bin from call to screening against completion, plus the p-value a stray margin row would give."""
    table = compliance_by_lead_time(timed_rows).where(F.col("day_bin") != "All")
    cells = chi_square_cells(table, "day_bin", [(True, "completed"), (False, "not_completed")], "completed")
    return cells.withColumn("p_value_with_margin_row", chi2_upper_tail(F.col("chi2"), F.col("dof") + 1))


def power_by_type(patient_types: DataFrame, types: tuple[str, ...] = TESTED_TYPES) -> DataFrame:
    rows = patient_types.where(F.col(TYPE).isin(list(types)))
    return power_by_stratum(rows, [TYPE], EFFECT_SIZE, POWER_ALPHA)


def sample_size_gap_by_type(patient_types: DataFrame, types: tuple[str, ...] = TESTED_TYPES) -> DataFrame:
    rows = patient_types.where(F.col(TYPE).isin(list(types)))
    return sample_size_gap(rows, [TYPE], EFFECT_SIZE, TARGET_POWER, POWER_ALPHA)


def within_patient_uplift(targeted_rows: DataFrame) -> DataFrame:
    """One row: completion uplift from being reached, each patient compared only with themselves.

    Patients with reached and unreached rows are the strata of a Mantel-Haenszel rate difference
    and test; ``raw_uplift`` ignores who the patients are. Patients are reduced to counts first.
    """
    n, r1, c1, a = (F.col(c).cast("double") for c in ("n", "r1", "c1", "a"))
    r0, c0 = n - r1, n - c1
    both = (r1 > 0) & (r0 > 0)
    over = lambda value: F.sum(F.when(both, value))
    per_patient = targeted_rows.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(reached()).alias("r1"), F.count_if(done()).alias("c1"), F.count_if(reached() & done()).alias("a")
    )
    sums = per_patient.agg(
        F.count(F.lit(1)).alias("patients"),
        F.count_if(both).alias("compared"),
        (safe_ratio(F.sum(a), F.sum(r1)) - safe_ratio(F.sum(c1 - a), F.sum(r0))).alias("raw_uplift"),
        safe_ratio(over((a * r0 - (c1 - a) * r1) / n), over(r1 * r0 / n)).alias("uplift"),
        over(a - r1 * c1 / n).alias("excess"),
        over(r1 * r0 * c1 * c0 / (n * n * (n - 1))).alias("variance"),
    )
    distance = F.greatest(F.abs("excess") - 0.5, F.lit(0.0))
    tested = sums.withColumn("chi2", safe_ratio(distance * distance, "variance"))
    return tested.select("patients", "compared", "raw_uplift", "uplift", "chi2", chi2_upper_tail("chi2", 1).alias("p_value"))
