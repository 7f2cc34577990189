"""Staging checks that gate writes: row counts kept, null counts reconciled, no late limit left."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkite.marketplace.staging import SHIPPING_CUTOFF


class StagingCheckError(RuntimeError):
    """A staging check failed; nothing downstream should be written."""


def assert_reconciled(reconciliation: DataFrame) -> None:
    """Fail when any reconciliation row is not ``ok`` (the report has one row per column)."""
    failed = reconciliation.where(~F.col("ok")).collect()
    if failed:
        details = ", ".join(f"{r['table_name']}.{r['column_name']}: rows {r['rows_before']}->{r['rows_after']}, repaired {r['repaired']}" for r in failed)
        raise StagingCheckError(f"staging reconciliation failed: {details}")


def assert_same_rows(raw: DataFrame, staged: DataFrame, name: str) -> None:
    before, after = raw.count(), staged.count()
    if before != after:
        raise StagingCheckError(f"{name}: {before} raw rows but {after} staged rows")


def assert_no_late_limits(staged_lines: DataFrame, cutoff: dt.date = SHIPPING_CUTOFF) -> None:
    late = staged_lines.where(F.col("shipping_limit_date") >= F.lit(cutoff)).limit(1).count()
    if late:
        raise StagingCheckError(f"staged order lines still hold shipping limits on or after {cutoff}")


def assert_one_row_per_key(df: DataFrame, key: str, name: str) -> None:
    repeated = df.groupBy(key).count().where(F.col("count") > 1).limit(1).count()
    if repeated:
        raise StagingCheckError(f"{name}: {key} is not unique")
