"""Generic cleaning, profiling and descriptive operators on small rows built by the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerkite.functions.dates import parse_date, parse_datetime_to_date, try_parse_date, weekday_name, weekday_number
from ledgerkite.functions.stats import round_to, safe_ratio
from ledgerkite.functions.text import any_present, parse_flag, parse_nullable_flag, strip_text
from ledgerkite.operators.cleaning import (
    drop_duplicate_rows,
    drop_missing,
    evolve_columns,
    exclude_values,
    recode_values,
    retype_columns,
    update_where,
)
from ledgerkite.operators.describe import (
    crosstab,
    group_size_summary,
    pivot_mean,
    sort_by_category,
    top_k,
    value_counts,
    with_group_quantiles,
)
from ledgerkite.operators.quality import (
    completeness_by_group,
    conflicting_values,
    distinct_values,
    duplicate_keys,
    join_coverage,
    keys_missing_attribute,
    row_count,
)


@pytest.fixture()
def rows(spark):
    data = [
        ("a", "x", 1, "2024-01-05", None),
        ("a", "y", 2, "2024-1-6", "t"),
        ("b", None, 3, "bad", "t"),
        ("b", "x", None, None, None),
        ("b", "x", None, None, None),
    ]
    return spark.createDataFrame(data, "k string, cat string, v int, d string, f string")


def test_cleaning_operators(rows):
    updated = update_where(rows, {"v": F.lit(0)}, F.col("v") > 2)
    assert sorted(r.v for r in updated.collect() if r.v is not None) == [0, 1, 2]
    assert updated.count() == rows.count()
    recoded = recode_values(rows, "cat", {"y": "x"}, null_as="none")
    assert sorted(r.cat for r in recoded.collect()) == ["none", "x", "x", "x", "x"]
    evolved = evolve_columns(rows, add={"z": T.DateType()}, drop=["f"], rename={"v": "value"})
    assert evolved.columns == ["k", "cat", "value", "d", "z"]
    assert drop_duplicate_rows(rows).count() == 4
    assert drop_missing(rows, ["v"]).count() == 3
    kept = exclude_values(rows, "cat", ["y"])
    assert kept.count() == 4 and kept.where(F.col("cat").isNull()).count() == 1


def test_retype_columns_in_place(rows):
    out = retype_columns(rows, {"day": ("d", try_parse_date)})
    assert out.columns == ["k", "cat", "v", "day", "f"]
    assert [r.day for r in out.collect()][:3] == [dt.date(2024, 1, 5), dt.date(2024, 1, 6), None]


def test_column_functions(spark):
    df = spark.createDataFrame([(" \tid\n", "2024-03-04", "2024-03-04 23:59:59", "1 and reached", 7, 2)], "s string, d string, t string, f string, a int, b int")
    r = df.select(
        strip_text("s").alias("s"),
        parse_date("d").alias("d"),
        parse_datetime_to_date("t").alias("t"),
        weekday_name(parse_date("d")).alias("w"),
        weekday_number(parse_date("d")).alias("n"),
        parse_flag("f", ["1.0"]).alias("flag"),
        parse_nullable_flag("f", ["1 and reached"], ["0.0"]).alias("reached"),
        safe_ratio("a", "b").alias("ratio"),
        safe_ratio("a", F.lit(0)).alias("none"),
        round_to(F.lit(2.5), 0).alias("half_up"),
        round_to(F.lit(2.5), 0, half_even=True).alias("half_even"),
    ).first()
    assert (r.s, r.d, r.t, r.w, r.n) == ("id", dt.date(2024, 3, 4), dt.date(2024, 3, 4), "Monday", 1)
    assert (r.flag, r.reached, r.ratio, r.none) == (False, True, 3.5, None)
    assert (float(r.half_up), float(r.half_even)) == (3.0, 2.0)


def test_any_present(spark):
    df = spark.createDataFrame([("p", None), ("p", "x"), ("q", None)], "k string, v string")
    got = {r.k: r.has for r in df.groupBy("k").agg(any_present("v").alias("has")).collect()}
    assert got == {"p": True, "q": False}


def test_profiling_operators(rows, spark):
    assert row_count(rows).first().rows == 5
    dup = {r.k: (r.rows, r.distinct_rows) for r in duplicate_keys(rows, ["k"], with_distinct_rows=True).collect()}
    assert dup == {"a": (2, 2), "b": (3, 2)}
    conflicts = {r.k: r.n_cat for r in conflicting_values(rows, ["k"], ["cat"]).collect()}
    assert conflicts == {"a": 2}
    domain = {r.cat: r.rows for r in distinct_values(rows, "cat").collect()}
    assert domain == {"x": 3, "y": 1, None: 1}
    comp = {r.k: (r.total, r.with_v) for r in completeness_by_group(rows, ["k"], {"with_v": "v"}).collect()}
    assert comp == {"a": (2, 2), "b": (3, 1)}
    missing = keys_missing_attribute(rows, "k", "cat").first()
    assert (missing.keys, missing.rows) == (1, 1)
    other = spark.createDataFrame([("b",), ("c",), (None,)], "k string")
    cov = join_coverage(rows, other, "k").first()
    assert (cov.left_keys, cov.right_keys, cov.in_both, cov.left_only, cov.right_only) == (2, 2, 1, 1, 1)


def test_descriptive_operators(rows, spark):
    counts = {(r.k, r.cat): r.rows for r in value_counts(rows, ["k", "cat"]).collect()}
    assert counts == {("a", "x"): 1, ("a", "y"): 1, ("b", "x"): 2}
    sizes = group_size_summary(rows, ["k"]).first()
    assert (sizes.n, sizes.min, sizes.max, sizes.median) == (2, 2, 3, 2.5)
    table = {r.k: (r.x, r.y, r.total) for r in crosstab(rows, "k", ["a", "b", "c"], "cat", ["x", "y"]).collect()}
    assert table == {"a": (1, 1, 2), "b": (2, 0, 2), "c": (0, 0, 0), "All": (3, 1, 4)}
    wide = {r.k: (r.x, r.y) for r in pivot_mean(rows, "k", "cat", F.col("v").cast("double"), ["x", "y"]).collect()}
    assert wide == {"a": (1.0, 2.0), "b": (None, None)}
    with_q = with_group_quantiles(rows, "v", ["k"], [0.5], ["median"]).collect()
    assert {r.k: r.median for r in with_q} == {"a": 1.5, "b": 3.0} and len(with_q) == 5
    ordered = [r.cat for r in sort_by_category(rows.where(F.col("cat").isNotNull()), "cat", ["y", "x"]).collect()]
    assert ordered[0] == "y"
    first_two = top_k(rows, [F.col("v").desc_nulls_last()], 2).collect()
    assert [r.v for r in first_two] == [3, 2]
