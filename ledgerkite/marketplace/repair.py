"""Repair of the stored orders table: one row per order, contradictory orders set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkite.marketplace.checks import assert_one_row_per_key
from ledgerkite.marketplace.staging import stage_orders
from ledgerkite.sources.sinks import Warehouse, overwrite_table, replace_table

ORDERS, QUARANTINE = "orders", "orders_quarantine"


def consistent_orders(orders: DataFrame) -> DataFrame:
    """The row of every order id that has exactly one distinct row.

    Repeats collapse before the shuffle, and an order is reduced to a count and one row, however
    many versions of it there are.
    """
    row = F.struct(*orders.columns)
    versions = orders.distinct().groupBy("order_id").agg(F.count(F.lit(1)).alias("versions"), F.min(row).alias("row"))
    return versions.where("versions = 1").select("row.*")


def contradictory_orders(orders: DataFrame) -> DataFrame:
    """All distinct rows of the order ids that have more than one."""
    distinct = orders.distinct()
    several = distinct.groupBy("order_id").agg(F.count(F.lit(1)).alias("versions")).where("versions > 1").select("order_id")
    # A null id is an id like any other.
    return distinct.alias("o").join(several.alias("s"), F.expr("o.order_id <=> s.order_id"), "left_semi")


def repair_order_table(raw: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Store ``raw`` as the orders table, then replace it by its staged, consistent rows.

    The quarantine table is written first. The repaired version only takes the name when it and the
    quarantine together hold every order id; until then readers find the unrepaired table.
    """
    spark = raw.sparkSession
    stored = overwrite_table(raw, warehouse, ORDERS)
    quarantined = overwrite_table(contradictory_orders(stored), warehouse, QUARANTINE)

    def assert_no_order_lost(repaired: DataFrame) -> None:
        ids = lambda df: df.select("order_id").distinct().count()
        assert_one_row_per_key(repaired, "order_id", ORDERS)
        before, after = ids(stored), ids(repaired) + ids(quarantined)
        if before != after:
            raise ValueError(f"{before} order ids before the repair, {after} after it")

    return replace_table(spark, warehouse, ORDERS, lambda orders: stage_orders(consistent_orders(orders)), assert_no_order_lost)
