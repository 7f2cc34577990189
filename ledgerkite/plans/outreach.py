"""Outreach jobs: each takes a Spark session and the folder of raw exports and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerkite.outreach import cleaning, effects, metrics, significance
from ledgerkite.plans._common import raw, warehouse
from ledgerkite.sources.sinks import overwrite_table

AREA = "outreach"


def eligible_of(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned (eligible) call log, derived lazily."""
    return cleaning.clean_outreach(raw(spark, folder).outreach_log)


def targeted_of(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible rows that record a call."""
    return cleaning.targeted(eligible_of(spark, folder))


def timed_of(spark: SparkSession, folder: str) -> DataFrame:
    """Targeted rows with both the call and the screening date."""
    return cleaning.timed(eligible_of(spark, folder))


def patient_types_of(spark: SparkSession, folder: str) -> DataFrame:
    """Compliance per targeted patient and screening type, derived lazily."""
    return metrics.patient_type_compliance(targeted_of(spark, folder))


def clean_outreach(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cleaned (eligible) log as a table and return it."""
    wh = warehouse(spark, folder, AREA)
    return overwrite_table(eligible_of(spark, folder), wh, "clean_outreach")


def outreach_token_values(spark: SparkSession, folder: str) -> DataFrame:
    """Raw type and flag tokens with counts and how cleaning reads them."""
    return cleaning.outreach_token_values(raw(spark, folder).outreach_log)


def completion_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Share of eligible screenings completed per type."""
    return metrics.completion_by_type(eligible_of(spark, folder))


def reach_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Calls, successes and reach rate per weekday of the last call."""
    return metrics.reach_by_weekday(eligible_of(spark, folder))


def reach_by_weekday_bcs(spark: SparkSession, folder: str) -> DataFrame:
    """Reach per weekday for breast-cancer screening rows only."""
    return metrics.reach_by_weekday(eligible_of(spark, folder), "BCS")


def reach_report(spark: SparkSession, folder: str) -> DataFrame:
    """Reach per weekday in calendar order, in rounded percentages, with the total."""
    return metrics.reach_report(eligible_of(spark, folder))


def reach_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Reach rate per screening type and weekday, one column per day."""
    return metrics.reach_matrix(eligible_of(spark, folder))


def call_reach_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Successful calls as a percentage of all calls."""
    return metrics.call_reach_rate(eligible_of(spark, folder))


def patient_reach_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Percentage of called patients reached at least once."""
    return metrics.patient_reach_rate(eligible_of(spark, folder))


def targeting_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Patients, screenings, calls and ratios per screening type."""
    return metrics.targeting_by_type(eligible_of(spark, folder))


def repeated_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Patient-type pairs with two or more incomplete targeted rows."""
    return metrics.repeated_incomplete(targeted_of(spark, folder))


def screening_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible rows and share per screening type."""
    return metrics.screening_type_counts(eligible_of(spark, folder))


def patient_compliance(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible and completed screenings and compliance per targeted patient."""
    return metrics.patient_compliance(targeted_of(spark, folder))


def compliance_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Mean patient compliance, targeted and fully compliant patients."""
    return metrics.compliance_overview(patient_compliance(spark, folder))


def compliance_rate_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distribution of patient compliance rates."""
    return metrics.compliance_rate_distribution(patient_compliance(spark, folder))


def compliance_rate_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Patients in ten equal compliance-rate bins."""
    return metrics.compliance_rate_histogram(patient_compliance(spark, folder))


def rows_per_patient_type_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of targeted rows per patient-type pair."""
    return metrics.rows_per_patient_type_summary(targeted_of(spark, folder))


def patient_type_compliance(spark: SparkSession, folder: str) -> DataFrame:
    """Compliance and reach per targeted patient and screening type."""
    return patient_types_of(spark, folder)


def full_compliance_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Fully and not fully compliant patient-type pairs per type."""
    return metrics.full_compliance_by_type(patient_types_of(spark, folder))


def compliance_by_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Mean compliance of reached and unreached pairs per type."""
    return metrics.compliance_by_reach(patient_types_of(spark, folder))


def patient_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Patient compliance with the number of distinct screening types."""
    return metrics.patient_type_counts(targeted_of(spark, folder))


def compliance_by_type_count(spark: SparkSession, folder: str) -> DataFrame:
    """Compliance summaries per number of distinct screening types."""
    return metrics.compliance_by_type_count(patient_type_counts(spark, folder))


def outreach_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Completion rate of reached minus unreached rows per type."""
    return metrics.outreach_uplift(targeted_of(spark, folder))


def call_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of days from the last call to the screening."""
    return metrics.call_lead_time(timed_of(spark, folder))


def lead_time_box_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot numbers of call-to-screening days."""
    return metrics.lead_time_box_summary(timed_of(spark, folder))


def compliance_by_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """Completion per call-to-screening day bin, with an All row."""
    return metrics.compliance_by_lead_time(timed_of(spark, folder))


def call_after_screening_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows whose last call came after the screening."""
    return metrics.call_after_screening_rows(eligible_of(spark, folder))


def weekday_reach_test(spark: SparkSession, folder: str) -> DataFrame:
    """Chi-square test of weekday against call success, with residuals."""
    return significance.weekday_reach_test(eligible_of(spark, folder))


def type_reach_test(spark: SparkSession, folder: str) -> DataFrame:
    """Chi-square test of screening type (without OMW) against call success."""
    return significance.type_reach_test(eligible_of(spark, folder))


def type_compliance_test(spark: SparkSession, folder: str) -> DataFrame:
    """Chi-square test of screening type against full compliance."""
    return significance.type_compliance_test(patient_types_of(spark, folder))


def reach_full_compliance_test(spark: SparkSession, folder: str) -> DataFrame:
    """Yates 2x2 test per type of being reached against full compliance."""
    return significance.reach_full_compliance_test(patient_types_of(spark, folder))


def overall_reach_compliance_test(spark: SparkSession, folder: str) -> DataFrame:
    """Yates 2x2 test over patients of reach against full compliance."""
    return significance.overall_reach_compliance_test(targeted_of(spark, folder))


def reach_compliance_rate_test(spark: SparkSession, folder: str) -> DataFrame:
    """Mann-Whitney and Hedges' g of compliance, reached against not, per type."""
    return significance.reach_compliance_rate_test(patient_types_of(spark, folder))


def type_count_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Kruskal-Wallis tests across patients with one, two and three types."""
    return significance.type_count_tests(patient_type_counts(spark, folder))


def screening_uplift_test(spark: SparkSession, folder: str) -> DataFrame:
    """Completion uplift from being reached, Yates test, Bonferroni, per type."""
    return significance.screening_uplift_test(targeted_of(spark, folder))


def lead_time_compliance_test(spark: SparkSession, folder: str) -> DataFrame:
    """Chi-square test of day bin against completion, with the margin-row p-value."""
    return significance.lead_time_compliance_test(timed_of(spark, folder))


def power_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Patient-type pairs and power to detect a medium effect, per type."""
    return significance.power_by_type(patient_types_of(spark, folder))


def sample_size_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs available, pairs required for 80% power and the shortfall, per type."""
    return significance.sample_size_gap_by_type(patient_types_of(spark, folder))


def within_patient_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Completion uplift from being reached, within patients."""
    return significance.within_patient_uplift(targeted_of(spark, folder))


def adjusted_outreach_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Effect of being reached on completion, other circumstances held equal."""
    return effects.adjusted_outreach_effect(timed_of(spark, folder), targeted_of(spark, folder))


def weekday_reach_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Weekday reach rates against the overall rate, with intervals over patients."""
    return effects.weekday_reach_intervals(eligible_of(spark, folder))


def trial_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Write the random assignment of patients to trial arms, and the size of each arm per screening type."""
    wh = warehouse(spark, folder, AREA)
    assignment = overwrite_table(effects.trial_assignment(eligible_of(spark, folder)), wh, "trial_assignment")
    overwrite_table(effects.trial_sizes(assignment), wh, "trial_sizes")
    return assignment
