"""Reach and compliance metrics of the outreach campaign.

Each metric names the population it reads (see ``cleaning``); patient-level metrics aggregate
per patient first and summarise those rows, so every patient counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkite.functions.dates import WEEKDAYS, bin_values, days_between, weekday_name
from ledgerkite.functions.stats import round_to, safe_ratio
from ledgerkite.operators.describe import box_summary, describe_one_row, histogram, level_counts, pivot_mean, sort_by_category, with_share

# Call-to-screening day bins, closed on both ends; values outside every bin are left out.
LEAD_TIME_BINS = ((0, 14, "0-14"), (15, 40, "15-40"), (41, 90, "41-90"), (91, 365, "90+"))
RATE_EDGES = tuple(i / 10 for i in range(11))

TYPE = "screening_type"


def done() -> F.Column:
    """The parsed completion flag."""
    return F.col("screening_completed_ind")


def reached() -> F.Column:
    """The parsed reach flag (null when the row records no call)."""
    return F.col("reached_ind")


def completion_by_type(eligible: DataFrame) -> DataFrame:
    agg = eligible.where(F.col(TYPE).isNotNull()).groupBy(TYPE).agg(
        F.count(F.lit(1)).alias("eligible_rows"), F.count_if(done()).alias("completed_rows")
    )
    return agg.withColumn("completion_rate", safe_ratio("completed_rows", "eligible_rows"))


def reach_by_weekday(eligible: DataFrame, screening_type: str | None = None) -> DataFrame:
    """Calls, successful and unsuccessful calls and reach rate per weekday of the last call,
    all seven weekdays present (zeros when no call)."""
    rows = eligible.where(F.col("latest_call_date").isNotNull())
    if screening_type is not None:
        rows = rows.where(F.col(TYPE) == screening_type)
    rows = rows.withColumn("weekday", weekday_name("latest_call_date"))
    counts = level_counts(rows, "weekday", WEEKDAYS, {"t_calls": reached().isNotNull(), "succ_calls": F.coalesce(reached(), F.lit(False))})
    number = (F.array_position(F.array(*[F.lit(d) for d in WEEKDAYS]), F.col("weekday"))).cast("int")
    return counts.select(
        "weekday",
        number.alias("weekday_no"),
        "succ_calls",
        (F.col("t_calls") - F.col("succ_calls")).alias("unsucc_calls"),
        "t_calls",
        safe_ratio("succ_calls", "t_calls").alias("reach_rate"),
    )


def reach_report(eligible: DataFrame) -> DataFrame:
    """Reach per weekday as printed in campaign reports: percentages with one decimal, halves to even.

    Days come in calendar order, days without calls included, and the total last.
    """
    days = reach_by_weekday(eligible).select("weekday", "t_calls", "succ_calls")
    total = days.agg(F.sum("t_calls").alias("t_calls"), F.sum("succ_calls").alias("succ_calls")).select(F.lit("All").alias("weekday"), "t_calls", "succ_calls")
    table = days.unionByName(total).withColumn("reach_pct", round_to(safe_ratio("succ_calls", "t_calls", 100.0), 1, half_even=True))
    return sort_by_category(table, "weekday", WEEKDAYS, "position").select("position", "weekday", "t_calls", "succ_calls", "reach_pct")


def reach_matrix(eligible: DataFrame, excluded: tuple[str, ...] = ("OMW",)) -> DataFrame:
    calls = eligible.where(
        reached().isNotNull() & F.col("latest_call_date").isNotNull() & F.col(TYPE).isNotNull() & ~F.col(TYPE).isin(list(excluded))
    ).withColumn("weekday", weekday_name("latest_call_date"))
    return pivot_mean(calls, TYPE, "weekday", reached().cast("double"), WEEKDAYS, [d.lower() for d in WEEKDAYS])


def call_reach_rate(eligible: DataFrame) -> DataFrame:
    agg = eligible.agg(F.count_if(F.coalesce(reached(), F.lit(False))).alias("succ_calls"), F.count("reached_ind").alias("t_calls"))
    return agg.withColumn("reach_pct", safe_ratio("succ_calls", "t_calls", 100.0))


def patient_reach_rate(eligible: DataFrame) -> DataFrame:
    per_patient = eligible.groupBy("patient_id").agg(
        F.bool_or(reached().isNotNull()).alias("_targeted"), F.bool_or(F.coalesce(reached(), F.lit(False))).alias("_reached")
    )
    agg = per_patient.agg(
        F.count_if(F.col("_targeted")).alias("targeted_patients"), F.count_if(F.col("_reached")).alias("reached_patients")
    )
    return agg.withColumn("reach_pct", safe_ratio("reached_patients", "targeted_patients", 100.0))


def targeting_by_type(eligible: DataFrame) -> DataFrame:
    agg = eligible.where(F.col(TYPE).isNotNull()).groupBy(TYPE).agg(
        F.count_distinct("patient_id").alias("patients"),
        F.count(F.lit(1)).alias("scr_av"),
        F.count_if(F.coalesce(reached(), F.lit(False))).alias("succ_calls"),
        F.count("reached_ind").alias("t_calls"),
    )
    return agg.select(
        TYPE,
        "patients",
        "scr_av",
        "succ_calls",
        "t_calls",
        safe_ratio("scr_av", "patients").alias("scr_per_p"),
        safe_ratio("succ_calls", "t_calls").alias("reach_rate"),
        safe_ratio("t_calls", "patients").alias("call_per_p"),
    )


def repeated_incomplete(targeted_rows: DataFrame, min_rows: int = 2) -> DataFrame:
    incomplete = targeted_rows.where(~done() & F.col(TYPE).isNotNull())
    agg = incomplete.groupBy("patient_id", TYPE).agg(F.count(F.lit(1)).alias("incomplete_rows"))
    return agg.where(F.col("incomplete_rows") >= min_rows)


def screening_type_counts(eligible: DataFrame) -> DataFrame:
    counts = eligible.where(F.col(TYPE).isNotNull()).groupBy(TYPE).agg(F.count(F.lit(1)).alias("rows"))
    return with_share(counts, "rows", "share")


def patient_compliance(targeted_rows: DataFrame, with_type_count: bool = False) -> DataFrame:
    """Per targeted patient: eligible rows (typed), completed rows (any), rate, full compliance.

    Rows count individually. With ``with_type_count`` the same aggregate also counts the
    patient's distinct non-null screening types.
    """
    aggs = [F.count(TYPE).alias("num_eligible"), F.count_if(done()).alias("num_completed")]
    if with_type_count:
        aggs.append(F.count_distinct(TYPE).alias("number_unique_types"))
    agg = targeted_rows.groupBy("patient_id").agg(*aggs)
    cols = [
        "patient_id",
        "num_eligible",
        "num_completed",
        safe_ratio("num_completed", "num_eligible").alias("compliance_rate"),
        (F.col("num_completed") == F.col("num_eligible")).alias("fully_compliant"),
    ]
    if with_type_count:
        cols.append("number_unique_types")
    return agg.select(*cols)


def compliance_overview(patients: DataFrame) -> DataFrame:
    agg = patients.agg(
        F.count(F.lit(1)).alias("patients"),
        F.avg("compliance_rate").alias("mean_compliance_rate"),
        F.count_if(F.col("fully_compliant")).alias("fully_compliant_patients"),
    )
    return agg.withColumn("fully_compliant_share", safe_ratio("fully_compliant_patients", "patients"))


def compliance_rate_distribution(patients: DataFrame) -> DataFrame:
    return describe_one_row(patients, "compliance_rate")


def compliance_rate_histogram(patients: DataFrame) -> DataFrame:
    return histogram(patients, "compliance_rate", RATE_EDGES, "patients")


def rows_per_patient_type_summary(targeted_rows: DataFrame) -> DataFrame:
    sizes = targeted_rows.where(F.col(TYPE).isNotNull()).groupBy("patient_id", TYPE).agg(F.count(F.lit(1)).alias("pair_rows"))
    d = describe_one_row(sizes, "pair_rows")
    return d.select(F.col("n").alias("pairs"), "mean", "std", "min", "q1", "median", "q3", "max")


def patient_type_compliance(targeted_rows: DataFrame) -> DataFrame:
    agg = targeted_rows.where(F.col(TYPE).isNotNull()).groupBy("patient_id", TYPE).agg(
        F.count(F.lit(1)).alias("num_eligible"),
        F.count_if(done()).alias("num_completed"),
        F.bool_or(F.coalesce(reached(), F.lit(False))).alias("was_reached"),
    )
    return agg.select(
        "patient_id",
        TYPE,
        "num_eligible",
        "num_completed",
        safe_ratio("num_completed", "num_eligible").alias("compliance_rate"),
        (F.col("num_completed") == F.col("num_eligible")).alias("fully_compliant"),
        "was_reached",
    )


def full_compliance_by_type(patient_types: DataFrame) -> DataFrame:
    return patient_types.groupBy(TYPE).agg(
        F.count_if(F.col("fully_compliant")).alias("fcompliant"), F.count_if(~F.col("fully_compliant")).alias("nf_patients")
    )


def compliance_by_reach(patient_types: DataFrame) -> DataFrame:
    r = F.col("was_reached")
    rate = F.col("compliance_rate")
    agg = patient_types.groupBy(TYPE).agg(
        F.count_if(r).alias("n_reached"),
        F.avg(F.when(r, rate)).alias("mean_reached"),
        F.count_if(~r).alias("n_not_reached"),
        F.avg(F.when(~r, rate)).alias("mean_not_reached"),
    )
    return agg.withColumn("mean_diff", F.col("mean_reached") - F.col("mean_not_reached"))


def patient_type_counts(targeted_rows: DataFrame) -> DataFrame:
    return patient_compliance(targeted_rows, with_type_count=True)


def compliance_by_type_count(patient_counts: DataFrame) -> DataFrame:
    agg = patient_counts.groupBy("number_unique_types").agg(
        F.count(F.lit(1)).alias("patients"),
        F.avg("compliance_rate").alias("mean_compliance_rate"),
        F.count_if(F.col("fully_compliant")).alias("_fully"),
        F.avg("num_eligible").alias("mean_num_eligible"),
    )
    return agg.select(
        "number_unique_types",
        "patients",
        "mean_compliance_rate",
        safe_ratio("_fully", "patients").alias("fully_compliant_share"),
        "mean_num_eligible",
    )


def outreach_uplift(targeted_rows: DataFrame) -> DataFrame:
    rows = targeted_rows.where(F.col(TYPE).isNotNull())
    agg = rows.groupBy(TYPE).agg(
        F.count_if(reached()).alias("rows_reached"),
        F.count_if(~reached()).alias("rows_not_reached"),
        F.count_if(reached() & done()).alias("_done_reached"),
        F.count_if(~reached() & done()).alias("_done_not_reached"),
    )
    r1 = safe_ratio("_done_reached", "rows_reached")
    r0 = safe_ratio("_done_not_reached", "rows_not_reached")
    return agg.select(TYPE, "rows_reached", "rows_not_reached", r1.alias("rate_reached"), r0.alias("rate_not_reached"), (r1 - r0).alias("uplift"))


def with_lead_time(timed_rows: DataFrame) -> DataFrame:
    """Days from the last call to the screening (negative when the call came after)."""
    return timed_rows.withColumn("days_between", days_between("latest_call_date", "screening_date"))


def call_lead_time(timed_rows: DataFrame) -> DataFrame:
    return describe_one_row(with_lead_time(timed_rows), "days_between")


def lead_time_box_summary(timed_rows: DataFrame) -> DataFrame:
    return box_summary(with_lead_time(timed_rows), "days_between")


def compliance_by_lead_time(timed_rows: DataFrame) -> DataFrame:
    """Completed / not completed per day bin (empty bins kept) plus an ``All`` row over binned rows."""
    binned = with_lead_time(timed_rows).withColumn("day_bin", bin_values("days_between", LEAD_TIME_BINS))
    labels = [label for _, _, label in LEAD_TIME_BINS]
    per_bin = level_counts(binned, "day_bin", labels, {"completed": done(), "not_completed": ~done()})
    all_row = per_bin.agg(F.sum("completed").alias("completed"), F.sum("not_completed").alias("not_completed")).select(
        F.lit("All").alias("day_bin"), F.col("completed").cast("long"), F.col("not_completed").cast("long")
    )
    table = per_bin.unionByName(all_row)
    total = F.col("completed") + F.col("not_completed")
    return table.select("day_bin", "completed", "not_completed", total.alias("total"), safe_ratio(F.col("completed"), total).alias("rate"))


def call_after_screening_rows(eligible: DataFrame) -> DataFrame:
    late = eligible.where(
        F.col("screening_date").isNotNull() & F.col("latest_call_date").isNotNull() & (F.col("latest_call_date") > F.col("screening_date"))
    )
    return late.withColumn("days_late", days_between("screening_date", "latest_call_date").cast("int"))
