"""Helpers that compare a Spark result with a DuckDB reference result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("leads", "deals", "purchases", "order_lines", "products", "category_translation", "outreach_log", "lost_leads", "lead_touches", "order_reviews")


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if abs(v) < 1e-4:
            # Tiny values (p-values far in the tail) compare on an absolute scale.
            return round(v, 12) + 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows, digits: int = 9):
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=_key)


def diff_rows(spark_rows, ref_rows, digits: int = 9, show: int = 5) -> str | None:
    """None when equal as multisets (floats to ``digits`` significant digits), else a description."""
    a, b = normalise(spark_rows, digits), normalise(ref_rows, digits)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:show]
    only_b = [r for r in b if r not in sa][:show]
    return f"rows spark={len(a)} reference={len(b)}; only spark: {only_a}; only reference: {only_b}"


def reference_rows(con: duckdb.DuckDBPyConnection, sql: str, columns: list[str]):
    rel = con.sql(sql)
    ref_cols = rel.columns
    missing = [c for c in columns if c not in ref_cols]
    if missing:
        raise AssertionError(f"reference lacks columns {missing}")
    return [tuple(r[ref_cols.index(c)] for c in columns) for r in rel.fetchall()]
