"""The seller order summary, kept up to date while orders and their corrections arrive.

The stream remembers, for every order and status, the first and last purchase date seen so far. When a
pair arrives for the first time, the order is added to its sellers' counts and values; when it
arrives again, it may only move their dates. Every micro-batch builds its summary from the one that the
batch before it left, under a name of its own: a batch that is run again after a crash starts from
the same summary as the first time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkite.marketplace.sellers import CANCELED, DELIVERED
from ledgerkite.marketplace.staging import stage_orders
from ledgerkite.sources.schemas import PURCHASES
from ledgerkite.sources.sinks import Warehouse, overwrite_table, point_name_at

SUMMARY = "seller_summary_upkeep"
STATUSES = (DELIVERED, CANCELED)


def seller_increments(changed: DataFrame, order_values: DataFrame) -> DataFrame:
    """What changed order-status pairs add to the summary of their sellers.

    ``changed`` has ``order_id``, ``order_status``, ``first_date``, ``last_date`` and ``is_new``;
    ``order_values`` one ``order_value`` per order and seller.
    """
    by_status = {s: F.col("order_status") == s for s in STATUSES}
    new = {s: F.col("is_new") & match for s, match in by_status.items()}
    return changed.join(order_values, "order_id").groupBy("seller_id").agg(
        *[F.count_if(new[s]).alias(f"t_orders_{s}") for s in STATUSES],
        *[F.sum(F.when(new[s], F.col("order_value"))).cast("decimal(28,2)").alias(f"t_price_{s}") for s in STATUSES],
        *[f(F.when(by_status[s], F.col(c))).alias(f"{name}_{s}") for s in STATUSES for f, c, name in ((F.min, "first_date", "first_order_date"), (F.max, "last_date", "last_order_date"))],
    )


def merge_summaries(parts: DataFrame) -> DataFrame:
    """One row per seller from several summaries of different orders."""
    how = {"t_orders": F.sum, "t_price": F.sum, "first_order_date": F.min, "last_order_date": F.max}
    merged = [f(f"{name}_{s}").cast(parts.schema[f"{name}_{s}"].dataType).alias(f"{name}_{s}") for name, f in how.items() for s in STATUSES]
    return parts.groupBy("seller_id").agg(*merged).select(parts.columns)


def apply_batch(changed: DataFrame, batch_id: int, warehouse: Warehouse, order_values: str) -> None:
    """Write the summary after this batch and move the public name to it."""
    spark = changed.sparkSession
    after = lambda batch: f"{SUMMARY}_after_{batch}"
    summary = seller_increments(changed, spark.table(warehouse.qualified(order_values)))
    if batch_id > 0:
        summary = merge_summaries(spark.table(warehouse.qualified(after(batch_id - 1))).unionByName(summary))
    overwrite_table(summary, warehouse, after(batch_id))
    point_name_at(spark, warehouse, SUMMARY, after(batch_id))


def start_seller_upkeep(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse,
    order_values: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
):
    """Start the stream over the order exports matching ``source``; it stops when all are read.

    ``order_values`` names the warehouse table of values per order and seller. State is kept for every
    delivered or canceled order, because a correction may come at any time; for many orders let the
    session keep it in RocksDB (``spark.sql.streaming.stateStore.providerClass``).
    """
    reader = spark.readStream.schema(PURCHASES)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    arrived = stage_orders(reader.parquet(source)).where(F.col("order_status").isin(*STATUSES))
    # The time is the same for all rows of a batch, also when the batch is run again.
    pairs = arrived.withColumn("batch_time", F.current_timestamp()).groupBy("order_id", "order_status").agg(
        F.min("order_purchase_date").alias("first_date"),
        F.max("order_purchase_date").alias("last_date"),
        (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
    )
    writer = pairs.writeStream.outputMode("update").option("checkpointLocation", checkpoint).trigger(availableNow=True)
    return writer.foreachBatch(lambda changed, batch_id: apply_batch(changed, batch_id, warehouse, order_values)).start()


def seller_summary_upkeep(
    spark: SparkSession, source: str, warehouse: Warehouse, order_values: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read every export that has arrived and return the summary."""
    start_seller_upkeep(spark, source, warehouse, order_values, checkpoint, max_files_per_trigger).awaitTermination()
    return spark.table(warehouse.qualified(SUMMARY))
