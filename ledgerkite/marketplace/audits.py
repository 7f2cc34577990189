"""Audits of the raw marketplace exports, before and after staging.

Each report scans a table once: row-level checks are fused into one aggregate, and key-level
checks (repeated or conflicting ids) aggregate per key first and are then summed, so one shuffle
on the key serves every check of the report.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerkite.functions.dates import parse_date_or_datetime, parse_datetime
from ledgerkite.functions.text import is_untrimmed
from ledgerkite.marketplace.lines import CATEGORY
from ledgerkite.marketplace.staging import (
    SHIPPING_CUTOFF,
    STAGED_ORDER_DATES,
    carrier_before_purchase,
    shipping_limit_past_cutoff,
)
from ledgerkite.operators.describe import top_k
from ledgerkite.operators.quality import (
    completeness_by_group,
    distinct_values,
    duplicate_keys,
    long_form,
    null_profile,
    range_profile,
    reconcile,
    rule_counts,
    untrimmed_counts,
)
from ledgerkite.operators.ranks import join_on_keys


def _flag(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def chronology_rules() -> dict[str, Column]:
    """Order lifecycle checks on raw purchases; a comparison with a null never violates."""
    purchase = parse_datetime("order_purchase_timestamp")
    approved = parse_datetime("order_approved_at")
    carrier = parse_datetime("order_delivered_carrier_date")
    customer = parse_datetime("order_delivered_customer_date")
    estimate = parse_datetime("order_estimated_delivery_date")
    return {
        "purchase_after_approval": purchase > approved,
        "purchase_after_carrier": purchase > carrier,
        "approval_after_carrier": approved > carrier,
        "approval_after_customer_delivery": approved > customer,
        "approval_after_both": (approved > customer) & (approved > carrier),
        "approval_after_estimate": approved > estimate,
    }


def order_chronology_violations(purchases: DataFrame) -> DataFrame:
    return rule_counts(purchases, chronology_rules(), "rule", "violations")


def order_quality_report(purchases: DataFrame) -> DataFrame:
    """Sixteen named checks over raw purchases in one scan and one shuffle on ``order_id``."""
    row_checks: dict[str, Column] = {
        "untrimmed_order_id": is_untrimmed("order_id"),
        "untrimmed_customer_id": is_untrimmed("customer_id"),
        "untrimmed_status": is_untrimmed("order_status"),
        "null_approved": F.col("order_approved_at").isNull(),
        "null_carrier": F.col("order_delivered_carrier_date").isNull(),
        "null_customer_delivery": F.col("order_delivered_customer_date").isNull(),
        **chronology_rules(),
    }
    # "More than one distinct non-null value" is min != max: mergeable map-side, unlike a
    # distinct count, which would expand every row once per distinct column.
    per_id = purchases.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        (F.min("customer_id") != F.max("customer_id")).alias("_customers_conflict"),
        (F.min("order_status") != F.max("order_status")).alias("_statuses_conflict"),
        *[F.count_if(_flag(pred)).alias(name) for name, pred in row_checks.items()],
    )
    totals = per_id.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("rows"),
        F.count_if(F.col("_rows") > 1).alias("duplicate_order_ids"),
        F.count_if(_flag(F.col("_customers_conflict"))).alias("conflicting_customer_ids"),
        F.count_if(_flag(F.col("_statuses_conflict"))).alias("conflicting_statuses"),
        *[F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name) for name in row_checks],
    )
    checks = ["rows", "duplicate_order_ids", "conflicting_customer_ids", "conflicting_statuses", *row_checks]
    return long_form(totals, checks, "check", "count")


def duplicate_order_ids(purchases: DataFrame) -> DataFrame:
    return duplicate_keys(purchases, ["order_id"], with_distinct_rows=True).select("order_id", "rows", "distinct_rows")


def conflicting_order_values(purchases: DataFrame) -> DataFrame:
    """Orders with several distinct customers or statuses.

    Customers are only counted, so an id shared by a large part of all rows needs no more memory;
    the set of statuses is bounded by their domain and is reported as a sorted list.
    """
    per_customer = purchases.groupBy("order_id", "customer_id").agg(F.collect_set("order_status").alias("_statuses"))
    agg = per_customer.groupBy("order_id").agg(
        F.count("customer_id").alias("n_customers"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("_statuses")))).alias("statuses"),
    )
    out = agg.select(
        "order_id",
        "n_customers",
        F.size("statuses").cast("long").alias("n_statuses"),
        "statuses",
    )
    return out.where((F.col("n_customers") > 1) | (F.col("n_statuses") > 1))


def order_completeness_by_status(purchases: DataFrame) -> DataFrame:
    return completeness_by_group(
        purchases,
        ["order_status"],
        {"approved": "order_approved_at", "carrier": "order_delivered_carrier_date", "customer": "order_delivered_customer_date"},
    )


def carrier_before_approval_top(purchases: DataFrame, k: int = 40) -> DataFrame:
    """The ``k`` earliest-approved raw orders handed to the carrier before approval, ranked 1..k.

    Ordering: approval time, then order_id, order_status, customer_id, then the remaining
    columns so identical rows take consecutive ranks deterministically. Planned as a
    distributed take-ordered of ``k`` rows; the rank window then runs over those ``k`` rows only.
    """
    approved = parse_datetime("order_approved_at")
    carrier = parse_datetime("order_delivered_carrier_date")
    candidates = purchases.where(carrier < approved).withColumn("_approved", approved)
    order = [
        "_approved",
        "order_id",
        "order_status",
        "customer_id",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ]
    top = top_k(candidates, [F.col(c).asc_nulls_first() for c in order], k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*[F.col(c).asc_nulls_first() for c in order])).cast("int"))
    return ranked.select("rank", *purchases.columns)


def lead_quality_report(leads: DataFrame) -> DataFrame:
    """One row auditing raw leads: size, distinct rows and ids, repeated ids, origin codes, dates.

    Copies are counted per distinct row, then per id, then in total; each level combines
    map-side, so repeated exports of one lead never pile up in one task.
    """
    origin = F.col("origin")
    contact = F.col("first_contact_date")
    bad_date = contact.isNotNull() & (~contact.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") | F.try_to_date(contact, "yyyy-MM-dd").isNull())
    checks = {
        "null_origin": origin.isNull(),
        "origin_other": origin == "other",
        "origin_other_publicities": origin == "other_publicities",
        "origin_unknown": origin == "unknown",
        "null_contact_date": contact.isNull(),
        "bad_contact_date": bad_date,
    }
    copies = leads.groupBy(*leads.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = copies.groupBy("mql_id").agg(
        F.sum("_copies").alias("_rows"),
        F.count(F.lit(1)).alias("_distinct_rows"),
        *[F.sum(F.when(_flag(pred), F.col("_copies")).otherwise(0)).alias(name) for name, pred in checks.items()],
    )
    out = per_id.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum("_distinct_rows"), F.lit(0)).cast("long").alias("distinct_rows"),
        F.count("mql_id").alias("distinct_mql_ids"),
        F.count_if(F.col("mql_id").isNotNull() & (F.col("_rows") > 1)).alias("duplicate_mql_ids"),
        *[F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name) for name in checks],
    )
    return out


def lead_origin_values(leads: DataFrame) -> DataFrame:
    return distinct_values(leads, "origin", "rows")


def order_line_rule_counts(lines: DataFrame, purchases: DataFrame, cutoff: dt.date = SHIPPING_CUTOFF) -> DataFrame:
    """Lines matching each rule; the latest purchase time is a one-row aggregate broadcast to the lines."""
    last = purchases.agg(F.max(parse_datetime("order_purchase_timestamp")).alias("_last_purchase"))
    joined = join_on_keys(lines, last, [])
    rules = {
        "limit_after_last_purchase": parse_datetime("shipping_limit_date") > F.col("_last_purchase"),
        "limit_past_cutoff": shipping_limit_past_cutoff(cutoff),
        "zero_freight": F.col("freight_value") == 0,
    }
    return rule_counts(joined, rules, "rule", "matches")


def order_line_quality_report(lines: DataFrame, products: DataFrame, purchases: DataFrame, cutoff: dt.date = SHIPPING_CUTOFF) -> DataFrame:
    """One row auditing raw order lines against purchases and the product catalogue."""
    last = purchases.agg(F.max(parse_datetime("order_purchase_timestamp")).alias("_last_purchase"))
    order_ids = purchases.select("order_id").distinct().withColumn("_has_order", F.lit(True))
    catalog = products.select("product_id", CATEGORY).withColumn("_has_product", F.lit(True))
    joined = lines.join(order_ids, "order_id", "left").join(catalog, "product_id", "left")
    joined = join_on_keys(joined, last, [])
    untrimmed = _flag(is_untrimmed("order_id")) | _flag(is_untrimmed("product_id")) | _flag(is_untrimmed("seller_id"))
    null_cat = F.col("_has_product").isNotNull() & F.col(CATEGORY).isNull()
    return joined.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("order_item_id").alias("min_item_id"),
        F.max("order_item_id").alias("max_item_id"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.min("freight_value").alias("min_freight"),
        F.max("freight_value").alias("max_freight"),
        F.count_if(untrimmed).alias("untrimmed_ids"),
        F.count_if(_flag(parse_datetime("shipping_limit_date") > F.col("_last_purchase"))).alias("limit_after_last_purchase"),
        F.count_if(_flag(shipping_limit_past_cutoff(cutoff))).alias("limit_past_cutoff"),
        F.count_if(_flag(F.col("freight_value") == 0)).alias("zero_freight"),
        F.count_if(F.col("_has_order").isNull()).alias("lines_without_order"),
        F.count_distinct(F.when(null_cat, F.col("product_id"))).alias("products_without_category"),
    )


def date_range_profile(leads: DataFrame, deals: DataFrame, purchases: DataFrame, lines: DataFrame) -> DataFrame:
    """Earliest and latest parsed value and null rows of every raw date/time column."""

    def parsed(*cols: str) -> dict[str, Column]:
        return {c: parse_date_or_datetime(c) for c in cols}

    parts = [
        range_profile(leads, "leads", parsed("first_contact_date")),
        range_profile(deals, "deals", parsed("won_date")),
        range_profile(purchases, "purchases", parsed(*STAGED_ORDER_DATES.values())),
        range_profile(lines, "order_lines", parsed("shipping_limit_date")),
    ]
    return functools.reduce(DataFrame.unionByName, parts)


def column_null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, [null_profile(df, name) for name, df in tables.items()])


def untrimmed_value_counts(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, [untrimmed_counts(df, name, cols) for name, (df, cols) in tables.items()])


def staging_reconciliation(
    raw_orders: DataFrame,
    staged_orders: DataFrame,
    raw_lines: DataFrame,
    staged_lines: DataFrame,
    cutoff: dt.date = SHIPPING_CUTOFF,
) -> DataFrame:
    """Row and null counts before and after staging for every repaired date column, with expected repairs."""
    orders = reconcile(
        raw_orders,
        staged_orders,
        "stage_orders",
        STAGED_ORDER_DATES,
        {"order_delivered_carrier_date": carrier_before_purchase()},
    )
    lines = reconcile(
        raw_lines,
        staged_lines,
        "stage_order_lines",
        {"shipping_limit_date": "shipping_limit_date"},
        {"shipping_limit_date": shipping_limit_past_cutoff(cutoff)},
    )
    return orders.unionByName(lines)
