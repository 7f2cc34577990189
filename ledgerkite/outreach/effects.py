"""Effects of outreach that allow for how its calls came about, and the design of a fair trial."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkite.functions.dates import WEEKDAYS, bin_values, weekday_name
from ledgerkite.functions.stats import required_sample_size, safe_ratio
from ledgerkite.operators.logistic import fit_grouped_logistic
from ledgerkite.operators.ranks import join_on_keys, rank_table
from ledgerkite.operators.resampling import resampled_totals
from ledgerkite.outreach.metrics import LEAD_TIME_BINS, TYPE, done, patient_type_counts, reached, with_lead_time
from ledgerkite.outreach.significance import EFFECT_SIZE, POWER_ALPHA, TARGET_POWER, TESTED_TYPES

PENALTY = 0.005
CONFIDENCE = 0.95
TRIAL_SEED = 2024
ARMS = ("outreach", "control")


def adjusted_outreach_effect(timed_rows: DataFrame, targeted_rows: DataFrame) -> DataFrame:
    """One row per term of a logistic model of completion: coefficient, standard error, odds ratio, p-value.

    The effect of ``reached`` is what remains with screening type, time from call to screening, weekday
    of the call and the patient's number of types held equal. Rows are counted per combination of these
    before and after they meet the patients; only those counts, at most a few thousand, reach the driver.
    """
    labels = [label for _, _, label in LEAD_TIME_BINS]
    rows = with_lead_time(timed_rows.where(F.col(TYPE).isin(*TESTED_TYPES))).select(
        "patient_id", TYPE, reached().alias("reached"), done().alias("done"), bin_values("days_between", LEAD_TIME_BINS).alias("bin"), weekday_name("latest_call_date").alias("weekday")
    )
    keys = [TYPE, "reached", "bin", "weekday"]
    per_patient = rows.where("bin is not null").groupBy("patient_id", *keys).agg(F.count(F.lit(1)).alias("trials"), F.count_if("done").alias("successes"))
    types = patient_type_counts(targeted_rows).select("patient_id", "number_unique_types")
    counted = join_on_keys(per_patient, types, ["patient_id"]).groupBy(*keys, "number_unique_types").agg(F.sum("trials").alias("trials"), F.sum("successes").alias("successes")).collect()

    terms = ["intercept", "reached", *TESTED_TYPES[1:], *labels[1:], *WEEKDAYS[1:], "number_unique_types"]
    features = np.zeros((len(counted), len(terms)))
    for i, row in enumerate(counted):
        present = {"intercept": 1, "reached": int(row.reached), row[TYPE]: 1, row.bin: 1, row.weekday: 1, "number_unique_types": row.number_unique_types}
        features[i] = [present.get(term, 0) for term in terms]
    fitted = fit_grouped_logistic(features, np.array([r.successes for r in counted]), np.array([r.trials for r in counted]), PENALTY)
    result = [(t, float(b), float(e), math.exp(b), math.erfc(abs(b / e) / math.sqrt(2))) for t, b, e in zip(terms, *fitted)]
    return timed_rows.sparkSession.createDataFrame(result, "term string, coefficient double, std_error double, odds_ratio double, p_value double")


def weekday_reach_intervals(eligible: DataFrame) -> DataFrame:
    """Per weekday of the last call: reach rate, its distance from the overall rate, and that distance's interval.

    One patient's calls are not independent, so whole patients are resampled. All seven days are
    listed; a day without calls has zero counts and nulls.
    """
    calls = eligible.where(reached().isNotNull() & F.col("latest_call_date").isNotNull()).withColumn("weekday", weekday_name("latest_call_date"))
    days = range(len(WEEKDAYS))
    on = [F.col("weekday") == day for day in WEEKDAYS]
    per_patient = calls.groupBy("patient_id").agg(
        *[F.count_if(on[i]).alias(f"calls{i}") for i in days], *[F.count_if(on[i] & reached()).alias(f"reached{i}") for i in days]
    )
    measures = [c for c in per_patient.columns if c != "patient_id"]

    def by_day(totals: DataFrame, *also: str) -> DataFrame:
        """One row per weekday from the fourteen totals, with its rate and its distance from the overall rate."""
        overall = safe_ratio(sum(F.col(f"reached{i}") for i in days), sum(F.col(f"calls{i}") for i in days))
        day = lambda i: F.struct(
            F.lit(WEEKDAYS[i]).alias("weekday"),
            F.col(f"calls{i}").alias("calls"),
            *[F.col(f"{c}{i}").alias(c) for c in also],
            safe_ratio(f"reached{i}", f"calls{i}").alias("reach_rate"),
            (safe_ratio(f"reached{i}", f"calls{i}") - overall).alias("diff"),
        )
        return totals.select(F.inline(F.array(*[day(i) for i in days])))

    # Without any patient the sums are null.
    observed = per_patient.agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in measures], *[F.count_if(F.col(f"calls{i}") > 0).alias(f"patients{i}") for i in days])
    tail = (1 - CONFIDENCE) / 2
    drawn = by_day(resampled_totals(per_patient, measures)).where("calls > 0")
    bounds = drawn.groupBy("weekday").agg(F.percentile("diff", F.array(F.lit(tail), F.lit(1 - tail))).alias("bounds"))
    # Draws may hold calls of a day only if there are some.
    joined = by_day(observed, "patients").join(bounds, "weekday", "left").withColumns({"low": F.col("bounds")[0], "high": F.col("bounds")[1]})
    return joined.select("weekday", "calls", "patients", "reach_rate", "diff", "low", "high", ((F.col("low") > 0) | (F.col("high") < 0)).alias("notable"))


def trial_assignment(eligible: DataFrame, seed: int = TRIAL_SEED) -> DataFrame:
    """``patient_id``, ``stratum`` (the patient's screening types) and ``arm``, balanced within each stratum.

    Patients are put in the order of a seeded hash and take turns, so the arms of a stratum differ by at
    most one patient. Who goes first, and so which arm gets an odd patient, depends on the hashes of
    all its patients. Ranks come from the distributed rank table; no task orders a whole stratum.
    """
    patients = eligible.where(F.col(TYPE).isin(*TESTED_TYPES)).groupBy("patient_id").agg(F.array_join(F.array_sort(F.collect_set(TYPE)), "+").alias("stratum"))
    drawn = patients.withColumn("ticket", F.xxhash64(F.lit(seed), "patient_id"))
    # Patients with the same ticket, if ever there are two, share one row of the rank table.
    ranked = rank_table(drawn, "ticket", ["stratum"], {"patients": F.sort_array(F.collect_list("patient_id"))})
    first = drawn.groupBy("stratum").agg(F.bit_xor(F.xxhash64(F.lit(seed + 1), "patient_id")).alias("first"))
    placed = ranked.join(first, "stratum").select("stratum", "below", "first", F.posexplode("patients").alias("among", "patient_id"))
    turn = F.pmod(F.col("below") + F.col("among") + F.pmod("first", F.lit(2)), F.lit(2))
    return placed.select("patient_id", "stratum", F.when(turn == 0, ARMS[0]).otherwise(ARMS[1]).alias("arm"))


def trial_sizes(assignment: DataFrame) -> DataFrame:
    """Patients per screening type and arm, and whether they are as many as the study needs.

    A patient counts under each of their types.
    """
    needed = required_sample_size(EFFECT_SIZE, POWER_ALPHA, TARGET_POWER)
    listed = assignment.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, TESTED_TYPES))).alias(TYPE)).select(TYPE, F.explode(F.array(*map(F.lit, ARMS))).alias("arm"))
    counts = assignment.select(F.explode(F.split("stratum", r"\+")).alias(TYPE), "arm").groupBy(TYPE, "arm").agg(F.count(F.lit(1)).alias("patients"))
    filled = listed.join(counts, [TYPE, "arm"], "left").withColumn("patients", F.coalesce("patients", F.lit(0)))
    return filled.select(TYPE, "arm", "patients", F.lit(needed).cast("long").alias("needed"), (F.col("patients") >= needed).alias("enough"))
