"""Cleaning of the screening-outreach call log and its three populations.

* eligible: the cleaned log;
* targeted: eligible rows that record a call (non-null ``reached_ind``);
* timed: targeted rows with both the call and the screening date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkite.functions.dates import try_parse_date
from ledgerkite.functions.text import parse_flag, parse_nullable_flag, strip_text
from ledgerkite.operators.cleaning import drop_duplicate_rows, drop_missing, exclude_values

# Flag tokens of the export. Completion: these mean done, any other text means not done.
COMPLETED_TOKENS = ("1.0", "s")
# Reach: these mean reached, this means not reached, anything else is unknown.
REACHED_TOKENS = ("1.0", "1 and reached")
NOT_REACHED_TOKENS = ("0.0",)
# Screening type outside the programme, removed before analysis.
STRAY_TYPES = ("A1C",)

CLEAN_COLUMNS = ("patient_id", "screening_type", "screening_completed_ind", "screening_date", "latest_call_date", "reached_ind")


def clean_outreach(raw: DataFrame) -> DataFrame:
    """Dedupe exact raw copies, strip ids, drop stray types and rows without a completion flag,
    then parse flags and dates. Rows that only become equal after stripping both stay."""
    kept = drop_missing(exclude_values(drop_duplicate_rows(raw), "screening_type", STRAY_TYPES), ["screening_completed_ind"])
    return kept.select(
        strip_text("patient_id").alias("patient_id"),
        "screening_type",
        parse_flag("screening_completed_ind", COMPLETED_TOKENS).alias("screening_completed_ind"),
        try_parse_date("screening_date").alias("screening_date"),
        try_parse_date("latest_call_date").alias("latest_call_date"),
        parse_nullable_flag("reached_ind", REACHED_TOKENS, NOT_REACHED_TOKENS).alias("reached_ind"),
    )


def targeted(eligible: DataFrame) -> DataFrame:
    return eligible.where(F.col("reached_ind").isNotNull())


def timed(eligible: DataFrame) -> DataFrame:
    return targeted(eligible).where(F.col("screening_date").isNotNull() & F.col("latest_call_date").isNotNull())


def token_treatment() -> dict[str, Column]:
    """How cleaning reads each raw token, per audited column (value column ``value``)."""
    v = F.col("value")
    return {
        "screening_type": F.when(v.isin(list(STRAY_TYPES)), "dropped").otherwise("kept"),
        "screening_completed_ind": F.when(v.isNull(), "dropped").when(v.isin(list(COMPLETED_TOKENS)), "true").otherwise("false"),
        "reached_ind": F.when(v.isin(list(REACHED_TOKENS)), "true").when(v.isin(list(NOT_REACHED_TOKENS)), "false").otherwise("null"),
    }


def outreach_token_values(raw: DataFrame) -> DataFrame:
    """Domain of the raw type and flag columns, nulls included, with counts and their reading.

    The three columns are unpivoted into (column, value) pairs in one scan and counted in one
    aggregate.
    """
    cols = list(token_treatment())
    pairs = raw.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])))
    counts = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    treat = F.lit(None).cast("string")
    for c, expr in token_treatment().items():
        treat = F.when(F.col("column_name") == c, expr).otherwise(treat)
    return counts.withColumn("treated_as", treat)
