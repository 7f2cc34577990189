"""Cleaning operators: conditional updates, recoding, schema evolution, retyping, row filters.

All are narrow projections or filters, so a chain of them collapses into one codegen stage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerkite.functions.text import recode


def update_where(df: DataFrame, assignments: Mapping[str, Column], predicate: Column) -> DataFrame:
    """Set columns where ``predicate`` holds and keep every row (a null predicate changes nothing)."""
    cond = F.coalesce(predicate, F.lit(False))
    return df.withColumns({c: F.when(cond, value).otherwise(F.col(c)) for c, value in assignments.items()})


def recode_values(df: DataFrame, col: str, mapping: Mapping[str, str], null_as: str | None = None) -> DataFrame:
    """Fill nulls and merge categories in ``col``; other values pass through unchanged."""
    return df.withColumn(col, recode(col, dict(mapping), null_as))


def evolve_columns(
    df: DataFrame,
    add: Mapping[str, T.DataType] | None = None,
    drop: Iterable[str] = (),
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add typed null columns, drop columns and rename columns, in that order."""
    out = df
    if add:
        out = out.withColumns({c: F.lit(None).cast(t) for c, t in add.items()})
    out = out.drop(*drop)
    if rename:
        out = out.withColumnsRenamed(dict(rename))
    return out


def retype_columns(df: DataFrame, parsers: Mapping[str, tuple[str, Callable[[Column], Column]]]) -> DataFrame:
    """Swap several text columns for parsed ones in one projection.

    ``parsers`` maps an output column to (source column, parser). Source columns that are not
    themselves outputs are dropped; column order follows the input with outputs in place.
    """
    produced = {out: parser(F.col(src)) for out, (src, parser) in parsers.items()}
    sources = {src for src, _ in parsers.values()}
    cols = []
    placed = set()
    for c in df.columns:
        for out, (src, _) in parsers.items():
            if src == c and out not in placed:
                cols.append(produced[out].alias(out))
                placed.add(out)
        if c not in sources and c not in parsers:
            cols.append(F.col(c))
    return df.select(*cols)


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Remove fully identical rows (nulls compare equal)."""
    return df.dropDuplicates()


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove rows null in any of ``cols``."""
    return df.dropna(subset=list(cols))


def exclude_values(df: DataFrame, col: str, values: Iterable[str]) -> DataFrame:
    """Remove listed values of ``col`` but keep rows where it is null."""
    return df.where(~F.coalesce(F.col(col).isin(list(values)), F.lit(False)))
