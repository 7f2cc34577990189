"""Sinks replace rather than append, loads are repeatable, and the incremental order stream
survives a stop and restart without losing or doubling rows."""

from __future__ import annotations

import os
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from ledgerkite.marketplace import repair
from ledgerkite.marketplace.staging import stage_orders
from ledgerkite.plans import loading, pipelines
from ledgerkite.sources import sinks
from ledgerkite.sources.schemas import PURCHASES
from ledgerkite.sources.sinks import Warehouse, overwrite_table, replace_table, warehouse_for
from ledgerkite.sources.tables import read_csv, read_table
from ledgerkite.streaming.incremental_orders import incremental_order_load, read_staged_orders, start_incremental_order_load


@pytest.fixture()
def small(data_dir):
    return str(data_dir / "sf0.001")


def test_overwrite_twice_replaces(spark, scratch_dir):
    wh = Warehouse(str(scratch_dir / "wh"), "sink_test")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS sink_test LOCATION '{scratch_dir}/wh/sink_test.db'")
    df = spark.range(10).withColumn("x", F.col("id") * 2)
    assert overwrite_table(df, wh, "t").count() == 10
    assert overwrite_table(df, wh, "t").count() == 10
    replaced = replace_table(spark, wh, "t", lambda d: d.where(F.col("id") < 3))
    assert replaced.count() == 3


def test_bucketed_table_round_trip(spark, scratch_dir):
    wh = Warehouse(str(scratch_dir / "wh"), "bucket_test")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS bucket_test LOCATION '{scratch_dir}/wh/bucket_test.db'")
    df = spark.range(100).withColumn("k", F.col("id") % 7)
    out = overwrite_table(df, wh, "b", bucket_by=("k", 4))
    assert sorted(r.id for r in out.collect()) == list(range(100))
    plan = out.groupBy("k").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


@pytest.mark.parametrize("job,tables", [(loading.load_order_tables, 4), (loading.load_funnel_tables, 2), (loading.load_outreach_log, 1)])
def test_loads_are_repeatable(spark, small, job, tables):
    first = sorted(tuple(r) for r in job(spark, small).collect())
    second = sorted(tuple(r) for r in job(spark, small).collect())
    assert first == second and len(first) == tables
    for name, rows in first:
        assert rows == read_table(spark, small, name).count()


def test_outreach_log_load_keeps_text(spark, small):
    loading.load_outreach_log(spark, small)
    db = warehouse_for(spark, [d.name for d in spark.catalog.listDatabases() if d.name.startswith("raw_")][0])
    table = spark.table(db.qualified("outreach_log"))
    assert all(f.dataType.simpleString() == "string" for f in table.schema.fields)
    raw = read_table(spark, small, "outreach_log")
    assert table.exceptAll(raw).count() == 0 and raw.exceptAll(table).count() == 0


def test_read_csv_nulls_tokens_but_keeps_flags(spark, scratch_dir):
    path = scratch_dir / "log.csv"
    # Made-up rows for the test: a padded id, an NA token and flag tokens.
    path.write_text('patient_id,screening_type,flag\n" 0001",NA,1.0\n0002,BCS,NA\n')
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField(c, T.StringType()) for c in ("patient_id", "screening_type", "flag")])
    rows = read_csv(spark, str(path), schema, keep_text=("flag",)).collect()
    assert rows[0].patient_id == " 0001" and rows[0].screening_type is None and rows[1].flag == "NA"


def _split_exports(spark, small, folder, parts):
    raw = read_table(spark, small, "purchases")
    tmp = os.path.join(folder, "_split")
    raw.repartition(parts).write.mode("overwrite").parquet(tmp)
    os.makedirs(os.path.join(folder, "exports"), exist_ok=True)
    names = sorted(n for n in os.listdir(tmp) if n.endswith(".parquet"))
    for i, n in enumerate(names):
        os.rename(os.path.join(tmp, n), os.path.join(folder, "exports", f"purchases-{i:03d}.parquet"))
    return raw


def _same_rows(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_incremental_load_survives_stop_and_restart(spark, small, scratch_dir):
    folder = str(scratch_dir)
    raw = _split_exports(spark, small, folder, 4)
    source = os.path.join(folder, "exports", "purchases-*.parquet")
    table, checkpoint = os.path.join(folder, "table"), os.path.join(folder, "checkpoint")

    query = start_incremental_order_load(spark, source, table, checkpoint, max_files_per_trigger=1, available_now=False, processing_time="2 seconds")
    deadline = time.time() + 60
    while time.time() < deadline and not any(p.get("numInputRows", 0) > 0 for p in query.recentProgress):
        time.sleep(0.2)
    query.stop()
    partial = read_staged_orders(spark, table).count()
    assert 0 < partial <= raw.count()

    result = incremental_order_load(spark, source, table, checkpoint, max_files_per_trigger=1)
    assert _same_rows(result, stage_orders(raw))

    # A rerun with nothing new changes nothing; a new export is appended exactly once.
    assert incremental_order_load(spark, source, table, checkpoint).count() == raw.count()
    extra = raw.limit(5)
    extra.write.mode("overwrite").parquet(os.path.join(folder, "_extra"))
    part = [n for n in os.listdir(os.path.join(folder, "_extra")) if n.endswith(".parquet")][0]
    os.rename(os.path.join(folder, "_extra", part), os.path.join(folder, "exports", "purchases-999.parquet"))
    final = incremental_order_load(spark, source, table, checkpoint)
    assert _same_rows(final, stage_orders(raw.unionByName(spark.read.schema(PURCHASES).parquet(os.path.join(folder, "exports", "purchases-999.parquet")))))


def test_marketplace_elt_rerun_gives_same_fact(spark, small):
    first = sorted(tuple(r) for r in pipelines.marketplace_elt(spark, small).collect())
    second = sorted(tuple(r) for r in pipelines.marketplace_elt(spark, small).collect())
    assert first == second
    assert len({r[0] for r in first}) == len(first)


@pytest.fixture()
def versions(spark, scratch_dir):
    name = f"versions_{scratch_dir.name.replace('-', '_')}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{scratch_dir}/wh/{name}.db'")
    return Warehouse(str(scratch_dir / "wh"), name)


def test_earlier_version_stays_readable(spark, versions):
    first = overwrite_table(spark.range(10), versions, "t")
    assert overwrite_table(spark.range(3), versions, "t").count() == 3
    assert first.count() == 10 and spark.table(versions.qualified("t")).count() == 3


def test_failed_write_keeps_the_table(spark, versions):
    overwrite_table(spark.range(10), versions, "t")
    with pytest.raises(Exception, match="stop here"):
        overwrite_table(spark.range(5).select(F.when(F.col("id") > 3, F.raise_error(F.lit("stop here"))).otherwise(F.col("id")).alias("id")), versions, "t")
    assert spark.table(versions.qualified("t")).count() == 10


def test_run_stopped_before_the_switch_keeps_the_table(spark, versions, monkeypatch):
    overwrite_table(spark.range(10), versions, "t")
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(sinks, "point_name_at", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        overwrite_table(spark.range(3), versions, "t")
    assert spark.table(versions.qualified("t")).count() == 10
    assert overwrite_table(spark.range(3).withColumn("more", F.lit("x")), versions, "t").count() == 3
    assert spark.table(versions.qualified("t")).columns == ["id", "more"]


def test_rejected_version_never_takes_the_name(spark, versions):
    overwrite_table(spark.range(10), versions, "t")

    def refuse(written):
        raise ValueError(f"{written.count()} rows refused")

    with pytest.raises(ValueError, match="5 rows refused"):
        replace_table(spark, versions, "t", lambda d: d.where("id < 5"), check=refuse)
    assert spark.table(versions.qualified("t")).count() == 10


def test_name_is_readable_at_all_times(spark, versions):
    """Readers that look the name up again and again during replacements find whole versions only."""
    overwrite_table(spark.range(100), versions, "t")
    with ThreadPoolExecutor(1) as pool:
        writes = pool.submit(lambda: [overwrite_table(spark.range(100 * (i % 3 + 1)), versions, "t") for i in range(12)])
        seen = {spark.table(versions.qualified("t")).count()}
        while not writes.done():
            seen.add(spark.table(versions.qualified("t")).count())
        writes.result()
    assert len(seen) > 1 and seen <= {100, 200, 300}


def test_order_repair_splits_rows_and_survives_a_failed_run(spark, versions, monkeypatch):
    row = lambda order, status, customer="c": (order, customer, status, "2018-01-01 10:00:00", None, None, None, "2018-01-09 00:00:00")
    raw = spark.createDataFrame([row("a", "delivered"), row("a", "delivered"), row("b", "delivered"), row("b", "delivered "), row("c", "shipped"), row("b", "delivered")], PURCHASES)
    for _ in range(2):
        assert sorted(r.order_id for r in repair.repair_order_table(raw, versions).collect()) == ["a", "c"]
        assert sorted((r.order_id, r.order_status) for r in spark.table(versions.qualified(repair.QUARANTINE)).collect()) == [("b", "delivered"), ("b", "delivered ")]
    monkeypatch.setattr(repair, "consistent_orders", lambda orders: orders.where("order_id = 'a'").distinct())
    with pytest.raises(ValueError, match="order ids before the repair"):
        repair.repair_order_table(raw, versions)
    assert spark.table(versions.qualified(repair.ORDERS)).count() == 6


def test_replacements_build_on_each_other(spark, versions):
    overwrite_table(spark.range(10), versions, "t")
    replace_table(spark, versions, "t", lambda d: d.where("id < 6"))
    assert [r.id for r in replace_table(spark, versions, "t", lambda d: d.where("id > 3")).orderBy("id").collect()] == [4, 5]


def test_overlapping_runs_over_one_folder(spark, small):
    with ThreadPoolExecutor(2) as pool:
        runs = [pool.submit(pipelines.marketplace_elt, spark, small) for _ in range(2)]
        facts = [sorted(map(str, r.result().collect())) for r in runs]
    assert facts[0] == facts[1] and facts[0]
