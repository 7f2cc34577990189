"""Table sinks: truncate-and-load tables, views, and where they live.

Tables are external Parquet tables under the session's warehouse directory
(``spark.sql.warehouse.dir``), which on a cluster is shared storage. Every write makes a new version;
the table's name is a view that is moved to it in one catalog update. Whoever reads the name finds
the old version or the new one, also while a run breaks off, and rerunning a load leaves the same
table.
"""

from __future__ import annotations

import functools
import hashlib
import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _strip_scheme(uri: str) -> str:
    return uri[len("file:") :] if uri.startswith("file:") and not uri.startswith("file://") else uri


@dataclass(frozen=True)
class Warehouse:
    """A database (namespace) of tables rooted in a storage folder."""

    root: str
    database: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{self.database}.db/{name}"

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"


def warehouse_for(spark: SparkSession, database: str) -> Warehouse:
    """The warehouse of the session, under database ``database``."""
    root = spark.conf.get("spark.sql.warehouse.dir")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{root.rstrip('/')}/{database}.db'")
    return Warehouse(root, database)


def database_for_source(prefix: str, folder: str) -> str:
    """A stable database name per input folder, so loads of different folders never collide."""
    digest = hashlib.sha1(os.path.abspath(_strip_scheme(folder)).encode()).hexdigest()[:10]
    return f"{prefix}_{digest}"


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, as named by the session's ``spark.checkpoint.dir``.

    A session that names none may only be a local one; it gets a folder under its warehouse.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    if not spark.conf.get("spark.master", "").startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"


def stored_once(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back, for results that several steps read.

    Every call has a folder of its own, which stays as long as the cluster keeps its checkpoints.
    """
    path = f"{checkpoint_root(df.sparkSession).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def point_name_at(spark: SparkSession, warehouse: Warehouse, name: str, version: str) -> None:
    """Make ``name`` stand for ``version``; an existing name moves in a single catalog update."""
    query = f"SELECT * FROM {warehouse.qualified(version)}"
    # CREATE OR REPLACE VIEW would drop the name before making it anew; ALTER VIEW swaps it.
    spark.sql(f"CREATE VIEW IF NOT EXISTS {warehouse.qualified(name)} AS {query}")
    spark.sql(f"ALTER VIEW {warehouse.qualified(name)} AS {query}")


def overwrite_table(
    df: DataFrame,
    warehouse: Warehouse,
    name: str,
    bucket_by: tuple[str, int] | None = None,
    check: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Truncate-and-load ``df`` into ``warehouse.name``; returns the version just written.

    Each version is a table of its own, and the name moves to it only after the write and ``check``
    (which gets the written version and may raise) have succeeded: a failed load leaves the earlier
    version in place, loads may overlap, and a DataFrame over an earlier version stays readable.
    Old versions are left for the warehouse's own retention.

    ``bucket_by=(column, buckets)`` writes the table bucketed and sorted on a key so later joins
    and aggregations on that key read co-located data without a shuffle.
    """
    spark = df.sparkSession
    version = f"{name}__{uuid.uuid4().hex}"
    writer = df.write.format("parquet").option("path", f"{warehouse.path(name)}/{version}")
    if bucket_by is not None:
        column, buckets = bucket_by
        writer = writer.bucketBy(buckets, column).sortBy(column)
    writer.saveAsTable(warehouse.qualified(version))
    written = spark.table(warehouse.qualified(version))
    if check is not None:
        check(written)
    point_name_at(spark, warehouse, name, version)
    return written


def replace_table(
    spark: SparkSession,
    warehouse: Warehouse,
    name: str,
    transform: Callable[[DataFrame], DataFrame],
    check: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Replace a table with a query over itself; the next replacement starts from this one's result."""
    return overwrite_table(transform(spark.table(warehouse.qualified(name))), warehouse, name, check=check)


def create_view(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Name a query without materialising it (a session view)."""
    df.createOrReplaceTempView(name)
    return spark.table(name)


def load_tables(
    spark: SparkSession,
    folder: str,
    manifest: dict[str, Callable[[SparkSession, str], DataFrame]],
    warehouse: Warehouse,
) -> DataFrame:
    """Load each manifest entry (name -> reader) into its own table; returns ``(table, rows)``.

    Executors read and write the data; the row counts are a Spark aggregate over what was
    written, so only one small row per table ever reaches the driver.
    """
    counts = []
    for name, reader in manifest.items():
        written = overwrite_table(reader(spark, folder), warehouse, name)
        counts.append(written.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows"))
    return functools.reduce(DataFrame.unionByName, counts)
