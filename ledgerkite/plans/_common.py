"""Shared plumbing of the jobs: raw table access and the warehouse each job writes to."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerkite.sources.sinks import Warehouse, database_for_source, warehouse_for
from ledgerkite.sources.tables import read_table


@dataclass(frozen=True)
class RawTables:
    """Lazy readers of the raw exports in one folder (each access is a fresh pruned scan)."""

    spark: SparkSession
    folder: str

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)


def raw(spark: SparkSession, folder: str) -> RawTables:
    return RawTables(spark, folder)


def warehouse(spark: SparkSession, folder: str, area: str) -> Warehouse:
    """Database for tables derived from ``folder`` in a subject area (marketplace, outreach, raw)."""
    return warehouse_for(spark, database_for_source(area, folder))
