"""Declared schemas of the raw exports.

Raw tables keep text as text: dates, times, statuses and flag tokens are strings so that
auditing sees exactly what arrived. Only counts and money are numeric.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, L, D = T.StringType(), T.LongType(), T.DoubleType()

LEADS = _schema(
    ("mql_id", S),
    ("first_contact_date", S),
    ("landing_page_id", S),
    ("origin", S),
)

DEALS = _schema(
    ("mql_id", S),
    ("seller_id", S),
    ("sdr_id", S),
    ("sr_id", S),
    ("won_date", S),
    ("business_segment", S),
    ("lead_type", S),
    ("business_type", S),
    ("declared_monthly_revenue", D),
)

PURCHASES = _schema(
    ("order_id", S),
    ("customer_id", S),
    ("order_status", S),
    ("order_purchase_timestamp", S),
    ("order_approved_at", S),
    ("order_delivered_carrier_date", S),
    ("order_delivered_customer_date", S),
    ("order_estimated_delivery_date", S),
)

ORDER_LINES = _schema(
    ("order_id", S),
    ("order_item_id", L),
    ("product_id", S),
    ("seller_id", S),
    ("shipping_limit_date", S),
    ("price", D),
    ("freight_value", D),
)

PRODUCTS = _schema(
    ("product_id", S),
    ("product_category_name", S),
    ("product_name_length", L),
    ("product_description_length", L),
    ("product_photos_qty", L),
    ("product_weight_g", D),
)

CATEGORY_TRANSLATION = _schema(
    ("product_category_name", S),
    ("product_category_name_english", S),
)

OUTREACH_LOG = _schema(
    ("patient_id", S),
    ("screening_type", S),
    ("screening_completed_ind", S),
    ("screening_date", S),
    ("latest_call_date", S),
    ("reached_ind", S),
)

LOST_LEADS = _schema(
    ("mql_id", S),
    ("sdr_id", S),
    ("sr_id", S),
    ("lost_date", S),
    ("loss_reason", S),
)

ORDER_REVIEWS = _schema(
    ("review_id", S),
    ("order_id", S),
    ("review_score", L),
    ("review_comment_title", S),
    ("review_comment_message", S),
    ("review_creation_date", S),
    ("review_answer_timestamp", S),
)

LEAD_TOUCHES = _schema(
    ("mql_id", S),
    ("touched_at", S),
    ("channel", S),
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "leads": LEADS,
    "deals": DEALS,
    "purchases": PURCHASES,
    "order_lines": ORDER_LINES,
    "products": PRODUCTS,
    "category_translation": CATEGORY_TRANSLATION,
    "outreach_log": OUTREACH_LOG,
    "lost_leads": LOST_LEADS,
    "order_reviews": ORDER_REVIEWS,
    "lead_touches": LEAD_TOUCHES,
}

MARKETPLACE_TABLES = ("leads", "deals", "purchases", "order_lines", "products", "category_translation")
