"""The seller summary of a stream of orders equals the one computed at once, however the orders arrive."""

from __future__ import annotations

import os

import pytest

from ledgerkite.marketplace.sellers import seller_order_summary, seller_order_values
from ledgerkite.marketplace.staging import stage_order_lines, stage_orders
from ledgerkite.plans import loading, marketplace
from ledgerkite.sources.schemas import PURCHASES
from ledgerkite.sources.sinks import Warehouse, overwrite_table
from ledgerkite.sources.tables import read_table
from ledgerkite.streaming import seller_upkeep


def rows_of(df):
    return sorted(map(str, df.collect()))


@pytest.fixture()
def stream(spark, data_dir, scratch_dir):
    """Orders in six files and the tables that the stream needs."""
    folder = str(data_dir / "sf0.001")
    name = f"upkeep_{scratch_dir.name}"
    spark.sql(f"CREATE DATABASE `{name}` LOCATION '{scratch_dir}/wh/{name}.db'")
    wh = Warehouse(str(scratch_dir / "wh"), name)
    lines = stage_order_lines(read_table(spark, folder, "order_lines"))
    overwrite_table(seller_order_values(lines), wh, "order_values")
    exports = str(scratch_dir / "exports")
    read_table(spark, folder, "purchases").repartition(6).write.parquet(exports)

    def run():
        return seller_upkeep.seller_summary_upkeep(spark, exports, wh, "order_values", str(scratch_dir / "progress"), max_files_per_trigger=1)

    def expected():
        return seller_order_summary(lines, stage_orders(spark.read.schema(PURCHASES).parquet(exports)))

    return exports, run, expected


def test_survives_a_crash_after_each_step(spark, stream, monkeypatch):
    exports, run, expected = stream
    failures = iter(["overwrite_table", "point_name_at"])

    def stopping(name):
        real = getattr(seller_upkeep, name)

        def wrapped(*args):
            result = real(*args)
            if "_after_2" in str(args[-1]):
                raise RuntimeError("stopped")
            return result

        return wrapped

    # The third batch is written but the run breaks off, first before the name moves and then after it.
    for step in failures:
        with monkeypatch.context() as patch:
            patch.setattr(seller_upkeep, step, stopping(step))
            with pytest.raises(Exception, match="stopped"):
                run()
    assert rows_of(run()) == rows_of(expected())

    # Rows that arrive again change nothing; a correction counts under its new status, and moves dates.
    before = rows_of(run())
    raw = spark.read.schema(PURCHASES).parquet(exports)
    raw.limit(40).coalesce(1).write.mode("append").parquet(exports)
    assert rows_of(run()) == before
    delivered = raw.where("order_status = 'delivered'").limit(10)
    changed = delivered.selectExpr("order_id", "customer_id", "'canceled' order_status", "'2016-01-01 00:00:00' order_purchase_timestamp", *raw.columns[4:])
    moved = delivered.selectExpr(*raw.columns[:3], "'2019-01-01 00:00:00' order_purchase_timestamp", *raw.columns[4:])
    changed.unionByName(moved).coalesce(1).write.mode("append").parquet(exports)
    after = rows_of(run())
    assert after != before and after == rows_of(expected())


@pytest.mark.parametrize("size", ["odd", "sf0.001"])
def test_job_equals_the_summary_of_the_whole_table(spark, data_dir, size):
    folder = str(data_dir / size)
    first = loading.seller_summary_upkeep(spark, folder)
    assert first.schema.simpleString() == marketplace.summary_of(spark, folder).schema.simpleString()
    assert rows_of(first) == rows_of(marketplace.summary_of(spark, folder))
    assert rows_of(loading.seller_summary_upkeep(spark, folder)) == rows_of(first)
