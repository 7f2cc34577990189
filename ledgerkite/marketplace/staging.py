"""Staging of the raw marketplace exports: one narrow projection per table, no row dropped
(except exact lead copies), bad date text failing the job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkite.functions.dates import parse_date, parse_datetime, parse_datetime_to_date
from ledgerkite.functions.stats import round_to
from ledgerkite.operators.cleaning import drop_duplicate_rows, recode_values, retype_columns, update_where

# Shipping limits on or after this day are treated as placeholders and nulled.
SHIPPING_CUTOFF = dt.date(2018, 12, 31)

# Lead origins: missing becomes "unknown"; the two spellings of the catch-all channel are merged.
ORIGIN_RECODES = {"other": "other_publicities"}
ORIGIN_MISSING = "unknown"

STAGED_ORDER_DATES = {
    "order_purchase_date": "order_purchase_timestamp",
    "order_approved_at_date": "order_approved_at",
    "order_delivered_carrier_date": "order_delivered_carrier_date",
    "order_delivered_customer_date": "order_delivered_customer_date",
    "order_estimated_delivery_date": "order_estimated_delivery_date",
}


def stage_leads(raw: DataFrame) -> DataFrame:
    """One row per distinct lead row: origin recoded, first contact parsed (bad text fails)."""
    recoded = recode_values(drop_duplicate_rows(raw), "origin", ORIGIN_RECODES, null_as=ORIGIN_MISSING)
    typed = retype_columns(recoded, {"first_contact_date": ("first_contact_date", parse_date)})
    return typed.select("mql_id", "landing_page_id", "origin", "first_contact_date")


def stage_deals(raw: DataFrame) -> DataFrame:
    """Every deal kept; the won time reduced to its date (bad text fails)."""
    return retype_columns(raw, {"won_date": ("won_date", parse_datetime_to_date)}).select(
        "mql_id",
        "seller_id",
        "sdr_id",
        "sr_id",
        "won_date",
        "business_segment",
        "lead_type",
        "business_type",
        "declared_monthly_revenue",
    )


def carrier_before_purchase() -> F.Column:
    """Raw orders whose carrier hand-over time is strictly earlier than the purchase time."""
    return parse_datetime("order_delivered_carrier_date") < parse_datetime("order_purchase_timestamp")


def stage_orders(raw: DataFrame) -> DataFrame:
    """Null carrier times that precede purchase, then reduce the five times to dates.

    Every row is kept, repeats and conflicting re-exports included; statuses stay untrimmed.
    """
    purchase = parse_datetime("order_purchase_timestamp")
    carrier = parse_datetime("order_delivered_carrier_date")
    repaired_carrier = F.when(carrier < purchase, F.lit(None)).otherwise(carrier)
    return raw.select(
        "order_id",
        "customer_id",
        "order_status",
        purchase.cast("date").alias("order_purchase_date"),
        parse_datetime_to_date("order_approved_at").alias("order_approved_at_date"),
        repaired_carrier.cast("date").alias("order_delivered_carrier_date"),
        parse_datetime_to_date("order_delivered_customer_date").alias("order_delivered_customer_date"),
        parse_datetime_to_date("order_estimated_delivery_date").alias("order_estimated_delivery_date"),
    )


def shipping_limit_past_cutoff(cutoff: dt.date = SHIPPING_CUTOFF) -> F.Column:
    """Raw lines whose shipping limit falls on or after the cutoff day (midnight included)."""
    return parse_datetime_to_date("shipping_limit_date") >= F.lit(cutoff)


def stage_order_lines(raw: DataFrame, cutoff: dt.date = SHIPPING_CUTOFF) -> DataFrame:
    """Null shipping limits on or after ``cutoff`` and reduce them to dates; money as decimal(18,2).

    Every row is kept. Prices are rounded half away from zero to cents.
    """
    money = lambda c: round_to(c, 2).cast("decimal(18,2)")
    parsers = {"shipping_limit_date": parse_datetime_to_date, "price": money, "freight_value": money}
    typed = retype_columns(raw, {column: (column, parser) for column, parser in parsers.items()})
    repaired = update_where(typed, {"shipping_limit_date": F.lit(None)}, F.col("shipping_limit_date") >= F.lit(cutoff))
    return repaired.select("order_id", "order_item_id", "product_id", "seller_id", *parsers)
