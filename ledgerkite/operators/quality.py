"""Data-quality profiling: sizes, repeated and conflicting keys, nulls, whitespace, ranges, rules.

Checks of one kind are fused into a single aggregate so a table is scanned once per report, and
wide one-row results are unpivoted into long (name, value) form.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkite.functions.stats import safe_ratio
from ledgerkite.functions.text import is_untrimmed
from ledgerkite.operators.ranks import join_on_keys


def row_count(df: DataFrame, name: str = "rows") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def long_form(wide: DataFrame, names: Sequence[str], key: str, value: str, ids: Sequence[str] = ()) -> DataFrame:
    """Unpivot named columns of a (usually one-row) result into (key, value) rows, in order."""
    structs = [F.struct(F.lit(n).alias(key), F.col(n).alias(value)) for n in names]
    return wide.select(*ids, F.inline(F.array(*structs)))


def rule_counts(df: DataFrame, rules: Mapping[str, Column], key: str = "rule", value: str = "matches") -> DataFrame:
    """Rows matching each named predicate (a null predicate never matches); every rule appears."""
    wide = df.agg(*[F.count_if(F.coalesce(pred, F.lit(False))).alias(name) for name, pred in rules.items()])
    return long_form(wide, list(rules), key, value)


def duplicate_keys(df: DataFrame, keys: Sequence[str], with_distinct_rows: bool = False) -> DataFrame:
    """Keys occurring in more than one row, with ``rows`` (and ``distinct_rows``: distinct whole rows).

    Both aggregation levels combine map-side before shuffling, so a key (or a row) repeated
    very many times is reduced to one partial count per task instead of landing in one task.
    """
    keys = list(keys)
    if with_distinct_rows:
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        out = per_row.groupBy(*keys).agg(F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    else:
        out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    return out.where(F.col("rows") > 1)


def conflicting_values(df: DataFrame, keys: Sequence[str], cols: Sequence[str], list_col: str | None = None) -> DataFrame:
    """Keys with more than one distinct non-null value in any of ``cols``.

    Columns: keys, ``n_<col>`` distinct counts, and optionally the sorted distinct values of ``list_col``.
    """
    aggs = [F.count_distinct(c).alias(f"n_{c}") for c in cols]
    if list_col is not None:
        aggs.append(F.array_sort(F.collect_set(list_col)).alias(f"{list_col}_values"))
    out = df.groupBy(*keys).agg(*aggs)
    conflict = F.lit(False)
    for c in cols:
        conflict = conflict | (F.col(f"n_{c}") > 1)
    return out.where(conflict)


def null_profile(df: DataFrame, table_name: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Per column: declared type, null count, non-null count and null rate, from one aggregate."""
    cols = list(cols) if cols is not None else df.columns
    types = dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(types[c]).alias("data_type"),
            F.col(f"`{c}`").alias("null_count"),
        )
        for c in cols
    ]
    long = wide.select("_rows", F.inline(F.array(*structs)))
    return long.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        "data_type",
        F.col("null_count").cast("long").alias("null_count"),
        (F.col("_rows") - F.col("null_count")).cast("long").alias("non_null_count"),
        safe_ratio("null_count", "_rows").alias("null_rate"),
    )


def distinct_values(df: DataFrame, col: str, count_name: str = "rows") -> DataFrame:
    """Value domain of a column with row counts; null is one of the values."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(count_name))


def untrimmed_counts(df: DataFrame, table_name: str, cols: Sequence[str]) -> DataFrame:
    """Rows whose non-null value carries leading or trailing whitespace, per column, one pass."""
    wide = df.agg(*[F.count_if(F.coalesce(is_untrimmed(c), F.lit(False))).alias(c) for c in cols])
    return long_form(wide, cols, "column_name", "untrimmed_rows").select(
        F.lit(table_name).alias("table_name"), "column_name", "untrimmed_rows"
    )


def range_profile(df: DataFrame, table_name: str, cols: Mapping[str, Column]) -> DataFrame:
    """Min, max and null rows per (parsed) column, from one aggregate.

    ``cols`` maps a column name to the expression to profile (e.g. the parsed timestamp).
    """
    aggs = []
    for i, (_, expr) in enumerate(cols.items()):
        aggs += [F.min(expr).alias(f"_min{i}"), F.max(expr).alias(f"_max{i}"), F.count_if(expr.isNull()).alias(f"_null{i}")]
    wide = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"_min{i}").alias("min_value"),
            F.col(f"_max{i}").alias("max_value"),
            F.col(f"_null{i}").alias("null_rows"),
        )
        for i, name in enumerate(cols)
    ]
    return wide.select(F.lit(table_name).alias("table_name"), F.inline(F.array(*structs)))


def completeness_by_group(df: DataFrame, by: Sequence[str], cols: Mapping[str, str], total: str = "total") -> DataFrame:
    """Row total and non-null counts (output name -> column) per group."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias(total), *[F.count(c).alias(name) for name, c in cols.items()])


def keys_missing_attribute(df: DataFrame, key: str, col: str) -> DataFrame:
    """Distinct keys whose attribute is null, and rows carrying them."""
    return df.agg(
        F.count_distinct(F.when(F.col(col).isNull(), F.col(key))).alias("keys"),
        F.count_if(F.col(col).isNull()).alias("rows"),
    )


def join_coverage(left: DataFrame, right: DataFrame, key: str, left_name: str = "left", right_name: str = "right") -> DataFrame:
    """Distinct non-null keys on each side, on both, and on one side only.

    Each side is reduced to its distinct keys first (partial aggregation absorbs a hot key), then
    the two key sets are full-outer joined: no side ever carries repeated keys into the join.
    """
    lk = left.where(F.col(key).isNotNull()).select(F.col(key).alias("_k")).distinct().withColumn("_l", F.lit(True))
    rk = right.where(F.col(key).isNotNull()).select(F.col(key).alias("_k")).distinct().withColumn("_r", F.lit(True))
    both = lk.join(rk, "_k", "full_outer")
    in_left, in_right = F.col("_l").isNotNull(), F.col("_r").isNotNull()
    counts = both.agg(
        F.count_if(in_left).alias(f"{left_name}_keys"),
        F.count_if(in_right).alias(f"{right_name}_keys"),
        F.count_if(in_left & in_right).alias("in_both"),
        F.count_if(in_left & ~in_right).alias(f"{left_name}_only"),
        F.count_if(in_right & ~in_left).alias(f"{right_name}_only"),
    )
    return counts


def reconcile(
    before: DataFrame,
    after: DataFrame,
    table_name: str,
    col_map: Mapping[str, str],
    expected_repairs: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Row and null counts of repaired columns before and after a cleaning step.

    ``col_map`` maps each staged column to its raw column. ``expected_repairs`` maps a staged
    column to a predicate over the raw rows counting the values the step should have nulled
    (0 for unlisted columns). ``ok`` holds when no row was lost and the repairs match.
    """
    expected_repairs = dict(expected_repairs or {})
    staged_cols = list(col_map)
    b = before.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(raw).isNull()).alias(f"_nb{i}") for i, raw in enumerate(col_map.values())],
        *[
            F.count_if(F.coalesce(expected_repairs[c], F.lit(False))).alias(f"_ex{i}") if c in expected_repairs else F.lit(0).cast("long").alias(f"_ex{i}")
            for i, c in enumerate(staged_cols)
        ],
    )
    a = after.agg(
        F.count(F.lit(1)).alias("_rows_after"),
        *[F.count_if(F.col(c).isNull()).alias(f"_na{i}") for i, c in enumerate(staged_cols)],
    )
    wide = join_on_keys(b, a, [])
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_nb{i}").alias("nulls_before"),
            F.col(f"_na{i}").alias("nulls_after"),
            F.col(f"_ex{i}").alias("_expected"),
        )
        for i, c in enumerate(staged_cols)
    ]
    long = wide.select("_rows", "_rows_after", F.inline(F.array(*structs)))
    repaired = F.col("nulls_after") - F.col("nulls_before")
    return long.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("_rows").alias("rows_before"),
        F.col("_rows_after").alias("rows_after"),
        "nulls_before",
        "nulls_after",
        repaired.alias("repaired"),
        ((F.col("_rows") == F.col("_rows_after")) & (repaired == F.col("_expected"))).alias("ok"),
    )
