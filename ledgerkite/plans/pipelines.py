"""Whole runs: the marketplace ELT, the funnel reports, and the outreach analysis.

Each step writes its table and the next step reads the written table, so lineage is cut at every
layer: a lost executor only recomputes the current step, and a failed run can simply be rerun,
since every write replaces its table.
"""

from __future__ import annotations

import functools
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkite.marketplace import audits, checks, funnel, sellers, staging
from ledgerkite.outreach import cleaning, metrics, significance
from ledgerkite.plans._common import raw, warehouse
from ledgerkite.sources.sinks import Warehouse, overwrite_table


def write_tables(tables: dict[str, DataFrame], wh: Warehouse, parallel: int = 8) -> dict[str, DataFrame]:
    """Write independent result tables concurrently (each write is its own Spark job).

    Small report tables leave most executors idle when written one by one; submitting a few at a
    time lets the scheduler overlap them. Returns the written tables by name.
    """
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        futures = {name: pool.submit(overwrite_table, df, wh, name) for name, df in tables.items()}
        return {name: f.result() for name, f in futures.items()}


def _inventory(tables: dict[str, DataFrame]) -> DataFrame:
    """(table, rows) of written tables, counted by Spark."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows") for name, df in tables.items()]
    return functools.reduce(DataFrame.unionByName, parts)


def write_staged_tables(spark: SparkSession, folder: str, wh: Warehouse) -> dict[str, DataFrame]:
    """Stage the four funnel inputs, check them, and return the written tables.

    Orders and lines must keep their raw row counts and their null counts must equal raw nulls
    plus the repairs; the checks raise before anything downstream is written.
    """
    r = raw(spark, folder)
    staged = {
        "stage_leads": overwrite_table(staging.stage_leads(r.leads), wh, "stage_leads"),
        "stage_deals": overwrite_table(staging.stage_deals(r.deals), wh, "stage_deals"),
        "stage_orders": overwrite_table(staging.stage_orders(r.purchases), wh, "stage_orders"),
        "stage_order_lines": overwrite_table(staging.stage_order_lines(r.order_lines), wh, "stage_order_lines"),
    }
    checks.assert_reconciled(
        audits.staging_reconciliation(r.purchases, staged["stage_orders"], r.order_lines, staged["stage_order_lines"])
    )
    checks.assert_no_late_limits(staged["stage_order_lines"])
    checks.assert_same_rows(r.deals, staged["stage_deals"], "stage_deals")
    checks.assert_one_row_per_key(staged["stage_leads"], "mql_id", "stage_leads")
    return staged


def marketplace_elt(spark: SparkSession, folder: str) -> DataFrame:
    """Raw leads, deals, orders and lines -> checked staging -> seller summary -> funnel fact.

    Staged tables are plain (not bucketed on an id): bucketing would put every row of a hot
    key into one file and one task, while the summary's map-side aggregation already shrinks
    what it shuffles. Returns the written fact.
    """
    wh = warehouse(spark, folder, "marketplace")
    staged = write_staged_tables(spark, folder, wh)
    summary = overwrite_table(
        sellers.seller_order_summary(staged["stage_order_lines"], staged["stage_orders"]), wh, "seller_order_summary"
    )
    fact = funnel.funnel_fact(staged["stage_leads"], staged["stage_deals"], summary)
    return overwrite_table(fact, wh, "funnel_fact")


def funnel_reporting(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact once, then write every funnel report from it; returns (table, rows)."""
    wh = warehouse(spark, folder, "marketplace")
    fact = marketplace_elt(spark, folder)
    orders = spark.table(wh.qualified("stage_orders"))
    reps = overwrite_table(funnel.rep_performance(fact), wh, "rep_performance")
    reports = {
        "funnel_overview": funnel.funnel_overview(fact),
        "channel_conversion": funnel.channel_conversion(fact),
        "landing_page_conversion": funnel.landing_page_conversion(fact),
        "landing_page_coverage": funnel.landing_page_coverage(fact),
        "sales_cycle_summary": funnel.sales_cycle_summary(fact),
        "sales_cycle_by_origin": funnel.sales_cycle_by_origin(fact),
        "rep_cycle_correlation": funnel.rep_cycle_correlation(reps),
        "seller_gmv_tiers": funnel.seller_gmv_tiers(fact),
        "funnel_quality": funnel.funnel_quality(fact, orders, raw(spark, folder).leads),
    }
    written = {"funnel_fact": fact, "rep_performance": reps}
    written.update(write_tables(reports, wh))
    return _inventory(written)


def outreach_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Raw call log -> cleaned rows -> patient tables -> metrics and tests; returns (table, rows).

    Every later step reads the written cleaned log and patient tables, so the dedupe runs once.
    """
    wh = warehouse(spark, folder, "outreach")
    eligible = overwrite_table(cleaning.clean_outreach(raw(spark, folder).outreach_log), wh, "clean_outreach")
    targeted = cleaning.targeted(eligible)
    timed = cleaning.timed(eligible)
    patients = overwrite_table(metrics.patient_type_counts(targeted), wh, "patient_compliance")
    pairs = overwrite_table(metrics.patient_type_compliance(targeted), wh, "patient_type_compliance")
    results = {
        "completion_by_type": metrics.completion_by_type(eligible),
        "reach_by_weekday": metrics.reach_by_weekday(eligible),
        "reach_by_weekday_bcs": metrics.reach_by_weekday(eligible, "BCS"),
        "reach_matrix": metrics.reach_matrix(eligible),
        "call_reach_rate": metrics.call_reach_rate(eligible),
        "patient_reach_rate": metrics.patient_reach_rate(eligible),
        "targeting_by_type": metrics.targeting_by_type(eligible),
        "screening_type_counts": metrics.screening_type_counts(eligible),
        "compliance_overview": metrics.compliance_overview(patients),
        "compliance_rate_distribution": metrics.compliance_rate_distribution(patients),
        "compliance_rate_histogram": metrics.compliance_rate_histogram(patients),
        "compliance_by_type_count": metrics.compliance_by_type_count(patients),
        "full_compliance_by_type": metrics.full_compliance_by_type(pairs),
        "compliance_by_reach": metrics.compliance_by_reach(pairs),
        "outreach_uplift": metrics.outreach_uplift(targeted),
        "repeated_incomplete": metrics.repeated_incomplete(targeted),
        "call_lead_time": metrics.call_lead_time(timed),
        "compliance_by_lead_time": metrics.compliance_by_lead_time(timed),
        "weekday_reach_test": significance.weekday_reach_test(eligible),
        "type_reach_test": significance.type_reach_test(eligible),
        "type_compliance_test": significance.type_compliance_test(pairs),
        "reach_full_compliance_test": significance.reach_full_compliance_test(pairs),
        "overall_reach_compliance_test": significance.overall_reach_compliance_test(targeted),
        "reach_compliance_rate_test": significance.reach_compliance_rate_test(pairs),
        "type_count_tests": significance.type_count_tests(patients),
        "screening_uplift_test": significance.screening_uplift_test(targeted),
        "lead_time_compliance_test": significance.lead_time_compliance_test(timed),
        "power_by_type": significance.power_by_type(pairs),
        "sample_size_gap": significance.sample_size_gap_by_type(pairs),
    }
    written = {"clean_outreach": eligible, "patient_compliance": patients, "patient_type_compliance": pairs}
    written.update(write_tables(results, wh))
    return _inventory(written)
