"""Loads of raw exports into warehouse tables with declared schemas, and the incremental order load."""

from __future__ import annotations

import functools
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerkite.marketplace.sellers import seller_order_values
from ledgerkite.marketplace.staging import stage_order_lines
from ledgerkite.plans._common import raw, warehouse
from ledgerkite.sources.schemas import RAW_SCHEMAS
from ledgerkite.sources.sinks import Warehouse, load_tables, overwrite_table
from ledgerkite.sources.tables import read_csv, read_table
from ledgerkite.streaming.incremental_orders import incremental_order_load as run_incremental_load
from ledgerkite.streaming.seller_upkeep import SUMMARY, seller_summary_upkeep as run_seller_upkeep

AREA = "raw"


def _reader(name: str):
    def read(spark: SparkSession, folder: str) -> DataFrame:
        return read_table(spark, folder, name, RAW_SCHEMAS[name])

    return read


def load_raw_tables(spark: SparkSession, folder: str, names: tuple[str, ...]) -> DataFrame:
    """Replace one warehouse table per named export; returns (table, rows written)."""
    return load_tables(spark, folder, {n: _reader(n) for n in names}, warehouse(spark, folder, AREA))


def load_order_tables(spark: SparkSession, folder: str) -> DataFrame:
    return load_raw_tables(spark, folder, ("purchases", "order_lines", "products", "category_translation"))


def load_funnel_tables(spark: SparkSession, folder: str) -> DataFrame:
    return load_raw_tables(spark, folder, ("leads", "deals"))


def load_outreach_log(spark: SparkSession, folder: str) -> DataFrame:
    """The call log keeps every column as text: padded ids, flag tokens and date text unchanged."""
    return load_raw_tables(spark, folder, ("outreach_log",))


def incremental_order_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the purchase exports of ``folder`` into a staged orders table and return it.

    Exports are the files matching ``purchases*.parquet``; a later export dropped next to the
    first is picked up by the next run. The progress lies beside the table, so a rerun resumes and
    a new table location loads everything. Readers find the table by name in the warehouse.
    """
    wh = warehouse(spark, folder, "marketplace")
    table_path = wh.path("stage_orders_incremental")
    source = os.path.join(folder, "purchases*.parquet")
    loaded = run_incremental_load(spark, source, table_path, f"{table_path}__progress")
    name = wh.qualified("stage_orders_incremental")
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=table_path, source="parquet", schema=loaded.schema)
    return loaded


def seller_summary_upkeep(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the stored seller summary up to date with the order exports that have arrived.

    Exports are found as in :func:`incremental_order_load`, and progress lies beside the summary's table.
    """
    wh = warehouse(spark, folder, "marketplace")
    overwrite_table(seller_order_values(stage_order_lines(raw(spark, folder).order_lines)), wh, "seller_order_values")
    source = os.path.join(folder, "purchases*.parquet")
    return run_seller_upkeep(spark, source, wh, "seller_order_values", f"{wh.path(SUMMARY)}__progress")


# Exports whose free text may hold line breaks inside quotes; only their files can't be split.
FREE_TEXT_EXPORTS = ("order_reviews",)


def column_totals(table: DataFrame, name: str) -> DataFrame:
    """One row per column: rows, nulls and, for text, the characters of all values."""
    measures = [F.count(F.lit(1)).alias("rows")]
    for i, field in enumerate(table.schema.fields):
        measures.append(F.count(F.col(field.name)).alias(f"n{i}"))
        if isinstance(field.dataType, T.StringType):
            measures.append(F.coalesce(F.sum(F.char_length(field.name)), F.lit(0)).alias(f"chars{i}"))
    chars = lambda i, f: F.col(f"chars{i}") if isinstance(f.dataType, T.StringType) else F.lit(None).cast("long")
    rows = [
        F.struct(F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"), F.col("rows"), (F.col("rows") - F.col(f"n{i}")).alias("nulls"), chars(i, f).alias("chars"))
        for i, f in enumerate(table.schema.fields)
    ]
    return table.agg(*measures).select(F.inline(F.array(*rows)))


def load_csv_exports(spark: SparkSession, exports: dict[str, str], target: Warehouse) -> DataFrame:
    """Replace one table per CSV export (table name -> path) and return control totals per column.

    Files have a header; fields with commas, quotes or line breaks are quoted and their quotes
    doubled. Missing-value tokens become null, every other value is kept as it is.
    """
    totals = []
    for name, path in exports.items():
        rows = read_csv(spark, path, RAW_SCHEMAS[name], multiline=name in FREE_TEXT_EXPORTS)
        totals.append(column_totals(overwrite_table(rows, target, name), name))
    return functools.reduce(DataFrame.unionByName, totals)
