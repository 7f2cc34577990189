"""Restart-safe incremental load of newly exported orders into the staged orders table.

Order exports arrive as files. A Structured Streaming query reads each new file once, stages its
rows with the batch staging rules, and appends them to a Parquet table through the file sink.
Progress (which files were read) lives in the checkpoint, and the sink commits each micro-batch
in its own log, so a stopped or crashed run resumes where it left off: no file is read twice and
no half-written batch is ever visible to readers of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerkite.marketplace.staging import stage_orders
from ledgerkite.sources.schemas import PURCHASES


def start_incremental_order_load(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Start the stream and return its ``StreamingQuery``.

    ``source`` is a folder or glob of raw order export files (Parquet, raw purchases schema).
    With ``available_now`` the query processes everything present, in batches of at most
    ``max_files_per_trigger`` files, and stops; otherwise it keeps polling every
    ``processing_time``.
    """
    reader = spark.readStream.schema(PURCHASES)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    staged = stage_orders(reader.parquet(source))
    writer = (
        staged.writeStream.format("parquet")
        .outputMode("append")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time is not None:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_staged_orders(spark: SparkSession, table_path: str) -> DataFrame:
    """The committed rows of the incrementally loaded table (the sink's log hides partial batches)."""
    return spark.read.parquet(table_path)


def incremental_order_load(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the stream over every available export and return the staged orders table."""
    query = start_incremental_order_load(spark, source, table_path, checkpoint, max_files_per_trigger)
    query.awaitTermination()
    return read_staged_orders(spark, table_path)
