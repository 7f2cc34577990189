"""Marketplace jobs: each takes a Spark session and the folder of raw exports and returns a DataFrame.

Jobs whose purpose is to publish a table (staging, seller summary, funnel fact) write it to the
session's warehouse, replacing the previous version, and return the written table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkite.marketplace import activation, attribution, audits, checks, funnel, lines, outcomes, repair, sellers, staging
from ledgerkite.operators.cleaning import evolve_columns
from ledgerkite.operators.quality import join_coverage
from ledgerkite.plans._common import raw, warehouse
from ledgerkite.sources.sinks import create_view, overwrite_table, stored_once

AREA = "marketplace"
# Activation cutoff used when a funnel overview should only count sellers won early enough to
# have had time to sell; None counts every won seller.
ACTIVATION_CUTOFF: dt.date | None = None


# Staged inputs, lazily derived from the raw tables.


def staged_leads(spark: SparkSession, folder: str) -> DataFrame:
    """Staged leads, derived lazily from the raw export."""
    return staging.stage_leads(raw(spark, folder).leads)


def staged_deals(spark: SparkSession, folder: str) -> DataFrame:
    """Staged deals, derived lazily from the raw export."""
    return staging.stage_deals(raw(spark, folder).deals)


def staged_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Staged orders, derived lazily from the raw export."""
    return staging.stage_orders(raw(spark, folder).purchases)


def staged_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Staged order lines, derived lazily from the raw export."""
    return staging.stage_order_lines(raw(spark, folder).order_lines)


def summary_of(spark: SparkSession, folder: str) -> DataFrame:
    """Seller order summary over staged lines and orders, without writing it."""
    return sellers.seller_order_summary(staged_lines(spark, folder), staged_orders(spark, folder))


def fact_of(spark: SparkSession, folder: str, with_tier: bool = True) -> DataFrame:
    """The funnel fact over the raw exports, without writing it."""
    return funnel.funnel_fact(staged_leads(spark, folder), staged_deals(spark, folder), summary_of(spark, folder), with_tier)


def report_fact_of(spark: SparkSession, folder: str) -> DataFrame:
    """The fact as the funnel reports read it (they never use the GMV tier)."""
    return fact_of(spark, folder, with_tier=False)


# Staging jobs (write, check, return the staged table).


def stage_leads(spark: SparkSession, folder: str) -> DataFrame:
    """Write staged leads; an unparseable contact date fails the write."""
    wh = warehouse(spark, folder, AREA)
    out = overwrite_table(staged_leads(spark, folder), wh, "stage_leads")
    checks.assert_one_row_per_key(out, "mql_id", "stage_leads")
    return out


def stage_deals(spark: SparkSession, folder: str) -> DataFrame:
    """Write staged deals (won date parsed, every deal kept) and check the row count."""
    wh = warehouse(spark, folder, AREA)
    out = overwrite_table(staged_deals(spark, folder), wh, "stage_deals")
    checks.assert_same_rows(raw(spark, folder).deals, out, "stage_deals")
    return out


def stage_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Write staged orders, then check row counts and null counts against raw plus repairs."""
    r = raw(spark, folder)
    wh = warehouse(spark, folder, AREA)
    out = overwrite_table(staging.stage_orders(r.purchases), wh, "stage_orders")
    recon = audits.staging_reconciliation(r.purchases, out, r.order_lines, staging.stage_order_lines(r.order_lines))
    checks.assert_reconciled(recon.where(F.col("table_name") == "stage_orders"))
    return out


def stage_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write staged lines, check the row count, and recheck that no limit is past the cutoff."""
    r = raw(spark, folder)
    wh = warehouse(spark, folder, AREA)
    out = overwrite_table(staging.stage_order_lines(r.order_lines), wh, "stage_order_lines")
    checks.assert_same_rows(r.order_lines, out, "stage_order_lines")
    checks.assert_no_late_limits(out)
    return out


def order_table_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Store the raw orders, then repair that table in place; contradictory orders go to quarantine."""
    return repair.repair_order_table(raw(spark, folder).purchases, warehouse(spark, folder, AREA))


def staging_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Row and null counts of every repaired column before and after staging."""
    r = raw(spark, folder)
    return audits.staging_reconciliation(r.purchases, staging.stage_orders(r.purchases), r.order_lines, staging.stage_order_lines(r.order_lines))


# Seller summary and funnel.


def seller_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the seller summary as a table (and a session view of the same name)."""
    wh = warehouse(spark, folder, AREA)
    out = overwrite_table(summary_of(spark, folder), wh, "seller_order_summary")
    return create_view(spark, "seller_order_summary", out)


def seller_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """GMV, average order value and cancellation rate per seller."""
    return sellers.seller_kpis(summary_of(spark, folder))


def enrich_leads(spark: SparkSession, folder: str) -> DataFrame:
    """Every staged lead with its deal's fields (null when not won)."""
    return funnel.enrich_leads(staged_leads(spark, folder), staged_deals(spark, folder))


def funnel_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Write the one-row-per-lead funnel fact, replacing the old one."""
    wh = warehouse(spark, folder, AREA)
    return overwrite_table(fact_of(spark, folder), wh, "funnel_fact")


def seller_gmv_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Activated sellers labelled Q1 Low to Q4 Top by exact GMV quartiles."""
    return funnel.seller_gmv_tiers(report_fact_of(spark, folder))


def zombie_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Won sellers without delivered or canceled orders, flagged when they sold at all."""
    return funnel.zombie_sellers(staged_deals(spark, folder), summary_of(spark, folder), raw(spark, folder).order_lines)


def seller_join_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct sellers in deals and in order lines: each side, both, one only."""
    r = raw(spark, folder)
    cov = join_coverage(r.deals, r.order_lines, "seller_id", "deal", "order")
    return evolve_columns(cov, rename={"deal_keys": "deal_sellers", "order_keys": "order_sellers", "deal_only": "deals_only", "order_only": "orders_only"})


def approx_distinct_order_sellers(spark: SparkSession, folder: str, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct sellers per purchase month and overall, from HyperLogLog++ sketches.

    Lines are joined to the months of their orders (orders reduced to one month per id first);
    the per-month and overall estimates come from one grouping-sets aggregate.
    """
    r = raw(spark, folder)
    months = (
        staging.stage_orders(r.purchases)
        .select("order_id", F.trunc("order_purchase_date", "month").alias("month"))
        .distinct()
    )
    joined = r.order_lines.select("order_id", "seller_id").join(months, "order_id", "left")
    est = F.approx_count_distinct("seller_id", relative_error).cast("double")
    per_month = joined.where(F.col("month").isNotNull()).groupBy("month").agg(est.alias("sellers_estimate"))
    overall = r.order_lines.agg(est.alias("sellers_estimate")).select(F.lit(None).cast("date").alias("month"), "sellers_estimate")
    return per_month.unionByName(overall)


# Funnel reports.


def funnel_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Lead, won and activated volumes with step and end-to-end rates."""
    return funnel.funnel_overview(report_fact_of(spark, folder), ACTIVATION_CUTOFF)


def channel_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Leads, share, wins, activations and rates per lead origin."""
    return funnel.channel_conversion(report_fact_of(spark, folder))


def landing_page_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Conversion per landing page with enough leads, flagging pages without wins."""
    return funnel.landing_page_conversion(report_fact_of(spark, folder))


def landing_page_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Pages and leads above and below the minimum-leads threshold."""
    return funnel.landing_page_coverage(report_fact_of(spark, folder))


def sales_cycle_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of valid sales cycles (count, quartiles, extremes, mean)."""
    return funnel.sales_cycle_summary(report_fact_of(spark, folder))


def sales_cycle_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Valid sales cycles per origin: count, exact median, mean."""
    return funnel.sales_cycle_by_origin(report_fact_of(spark, folder))


def rep_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per sales rep with enough wins: median cycle, activation, GMV and cancellation."""
    return funnel.rep_performance(report_fact_of(spark, folder))


def rep_cycle_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation across reps of median cycle and activation rate."""
    return funnel.rep_cycle_correlation(funnel.rep_performance(report_fact_of(spark, folder)))


def funnel_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Data-quality counts of the funnel fact."""
    return funnel.funnel_quality(report_fact_of(spark, folder), staged_orders(spark, folder), raw(spark, folder).leads)


# Audits of raw tables.


def lead_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """One-row audit of raw leads: size, repeats, origins, contact dates."""
    return audits.lead_quality_report(raw(spark, folder).leads)


def lead_origin_values(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lead origin values with row counts, null included."""
    return audits.lead_origin_values(raw(spark, folder).leads)


def order_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen named check counts over raw orders."""
    return audits.order_quality_report(raw(spark, folder).purchases)


def duplicate_order_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids in more than one raw row, with row and distinct-row counts."""
    return audits.duplicate_order_ids(raw(spark, folder).purchases)


def conflicting_order_values(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids with several distinct customers or statuses."""
    return audits.conflicting_order_values(raw(spark, folder).purchases)


def order_completeness_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and filled approval, carrier and delivery times per raw status."""
    return audits.order_completeness_by_status(raw(spark, folder).purchases)


def order_chronology_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Raw orders whose lifecycle times are out of order, per rule."""
    return audits.order_chronology_violations(raw(spark, folder).purchases)


def carrier_before_approval_top40(spark: SparkSession, folder: str) -> DataFrame:
    """The 40 earliest-approved raw orders handed to the carrier before approval."""
    return audits.carrier_before_approval_top(raw(spark, folder).purchases, 40)


def order_line_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """One-row audit of raw order lines against orders and products."""
    r = raw(spark, folder)
    return audits.order_line_quality_report(r.order_lines, r.products, r.purchases)


def order_line_rule_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order lines matching each named rule."""
    r = raw(spark, folder)
    return audits.order_line_rule_counts(r.order_lines, r.purchases)


def date_range_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest and latest value and null rows of every raw date/time column."""
    r = raw(spark, folder)
    return audits.date_range_profile(r.leads, r.deals, r.purchases, r.order_lines)


def column_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Type, null count and null rate of every column of every raw table."""
    r = raw(spark, folder)
    names = ("leads", "deals", "purchases", "order_lines", "products", "category_translation", "outreach_log")
    return audits.column_null_profile({n: getattr(r, n) for n in names})


def untrimmed_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with surrounding whitespace per key or category column."""
    r = raw(spark, folder)
    return audits.untrimmed_value_counts(
        {
            "purchases": (r.purchases, ["order_id", "customer_id", "order_status"]),
            "order_lines": (r.order_lines, ["order_id", "product_id", "seller_id"]),
            "products": (r.products, ["product_id", "product_category_name"]),
            "outreach_log": (r.outreach_log, ["patient_id", "screening_type"]),
        }
    )


def products_missing_category(spark: SparkSession, folder: str) -> DataFrame:
    """Sold products without a category and the lines they cover."""
    r = raw(spark, folder)
    return lines.products_missing_category(r.order_lines, r.products)


# Order-line joins and price statistics.


def lines_with_category(spark: SparkSession, folder: str) -> DataFrame:
    """Every order line with its category and English category name."""
    r = raw(spark, folder)
    out = lines.lines_with_category(r.order_lines, r.products, r.category_translation)
    return out.select(
        "order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value", lines.CATEGORY, lines.CATEGORY_EN
    )


def late_lines_with_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with a placeholder shipping limit, with their orders' status and dates."""
    r = raw(spark, folder)
    return lines.late_lines_with_orders(r.order_lines, staging.stage_orders(r.purchases))


def free_freight_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Count, min, mean and max price of zero-freight lines."""
    return lines.free_freight_prices(raw(spark, folder).order_lines)


def freight_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Free and paid freight line counts per product with any free line."""
    return lines.freight_mix(raw(spark, folder).order_lines)


def category_price_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact price quartiles and 1.5 IQR fences per category."""
    r = raw(spark, folder)
    return lines.category_price_quartiles(r.order_lines, r.products)


def approx_category_price_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch price quartiles and fences per category, for very large inputs."""
    r = raw(spark, folder)
    return lines.category_price_quartiles(r.order_lines, r.products, approximate=True)


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines priced outside their category's fences; lines are counted per product and price once."""
    r = raw(spark, folder)
    priced = stored_once(lines.priced_products(r.order_lines, r.products), "priced-products")
    return lines.price_outliers(r.order_lines, priced, r.category_translation)


# Further reports of the funnel and order data.


def seller_activation_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Activation of won sellers by month of winning."""
    return funnel.seller_activation_cohorts(report_fact_of(spark, folder))


def category_revenue_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered merchandise value and its share per product category."""
    r = raw(spark, folder)
    return lines.category_revenue_mix(staged_lines(spark, folder), staged_orders(spark, folder), r.products, r.category_translation)


def rep_segment_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Sales rep conversion per declared business segment."""
    return funnel.rep_segment_conversion(report_fact_of(spark, folder))


# Won and lost leads, and what became of the sellers.


def sdr_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Win rate, sales cycle and activation per development rep."""
    return outcomes.sdr_performance(report_fact_of(spark, folder), raw(spark, folder).lost_leads)


def rep_origin_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Results per closing rep and lead origin beside what the origin would lead one to expect."""
    return outcomes.rep_origin_conversion(report_fact_of(spark, folder), raw(spark, folder).lost_leads)


def landing_page_cycle_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Landing pages with unusually short or long sales cycles."""
    return outcomes.landing_page_cycle_outliers(stored_once(outcomes.page_cycles(report_fact_of(spark, folder)), "page-cycles"))


def loss_reasons_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Why leads of each origin are lost."""
    r = raw(spark, folder)
    return outcomes.loss_reasons_by_origin(staged_leads(spark, folder), r.deals, r.lost_leads)


def seller_delivery_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Late deliveries and review scores per seller."""
    return outcomes.seller_delivery_scorecard(staged_lines(spark, folder), staged_orders(spark, folder), raw(spark, folder).order_reviews)


def multi_touch_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Won sellers and their merchandise value credited to the channels of their journeys."""
    r = raw(spark, folder)
    return attribution.multi_touch_attribution(report_fact_of(spark, folder), staging.stage_deals(r.deals), r.lead_touches)


def channel_removal_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Wins that would be missing without each channel, learned from won and unwon journeys."""
    return attribution.channel_removal_effect(staged_leads(spark, folder), staged_deals(spark, folder), raw(spark, folder).lead_touches)


def activation_survival_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Share of won sellers not yet activated, by lead origin and days since winning."""
    return activation.activation_survival(staged_leads(spark, folder), staged_deals(spark, folder), raw(spark, folder).order_lines, staged_orders(spark, folder))
