"""Per-seller order summary and KPIs from staged order lines and orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkite.functions.stats import safe_ratio

DELIVERED, CANCELED = "delivered", "canceled"


def seller_order_values(lines: DataFrame) -> DataFrame:
    """Distinct staged lines summed to one value per (order, seller).

    Both steps aggregate map-side before they shuffle: exact copies collapse in the task that
    reads them, and the dedupe shuffle hashes whole rows, so neither a repeated row nor an order
    with very many lines concentrates in one task. Only the per-(order, seller) sums, not the
    lines, are shuffled again for the join with order statuses.
    """
    distinct_lines = lines.dropDuplicates()
    return distinct_lines.groupBy("order_id", "seller_id").agg(F.sum("price").alias("order_value"))


def order_status_flags(orders: DataFrame) -> DataFrame:
    """Per order: whether any row is delivered / canceled (exact text) and the purchase-date
    range of those rows. Only the two statuses are read, so the filter reaches the scan."""
    relevant = orders.where(F.col("order_status").isin(DELIVERED, CANCELED))
    is_del = F.col("order_status") == DELIVERED
    is_can = F.col("order_status") == CANCELED
    date = F.col("order_purchase_date")
    return relevant.groupBy("order_id").agg(
        F.bool_or(is_del).alias("is_delivered"),
        F.bool_or(is_can).alias("is_canceled"),
        F.min(F.when(is_del, date)).alias("first_delivered"),
        F.max(F.when(is_del, date)).alias("last_delivered"),
        F.min(F.when(is_can, date)).alias("first_canceled"),
        F.max(F.when(is_can, date)).alias("last_canceled"),
    )


def seller_order_summary(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller with at least one delivered or canceled order: order counts, order values
    and first/last purchase dates per status.

    An order counts once for each of its sellers; sums and dates are null when the count is 0.
    Lines of orders absent from ``orders`` drop out at the inner join. The final aggregate is
    partially computed map-side, so a seller holding a large share of lines does not land in
    one task.
    """
    values = seller_order_values(lines)
    flags = order_status_flags(orders)
    joined = values.join(flags, "order_id", "inner")
    d, c = F.col("is_delivered"), F.col("is_canceled")
    return joined.groupBy("seller_id").agg(
        F.count_if(d).alias("t_orders_delivered"),
        F.count_if(c).alias("t_orders_canceled"),
        F.sum(F.when(d, F.col("order_value"))).cast("decimal(28,2)").alias("t_price_delivered"),
        F.sum(F.when(c, F.col("order_value"))).cast("decimal(28,2)").alias("t_price_canceled"),
        F.min("first_delivered").alias("first_order_date_delivered"),
        F.max("last_delivered").alias("last_order_date_delivered"),
        F.min("first_canceled").alias("first_order_date_canceled"),
        F.max("last_canceled").alias("last_order_date_canceled"),
    )


def seller_kpis(summary: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """GMV (delivered merchandise value), average order value and cancellation rate per seller.

    ``keep`` names summary columns to carry along (e.g. the first delivered order date).
    """
    delivered, canceled = F.col("t_orders_delivered"), F.col("t_orders_canceled")
    return summary.select(
        "seller_id",
        "t_orders_delivered",
        "t_orders_canceled",
        F.col("t_price_delivered").cast("decimal(28,2)").alias("gmv"),
        safe_ratio(F.col("t_price_delivered").cast("double"), delivered).alias("aov"),
        safe_ratio(canceled, delivered + canceled).alias("canc_rate"),
        *keep,
    )
