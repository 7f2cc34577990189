"""Tables written between the steps of a job."""

from __future__ import annotations

import time
from pathlib import Path

from pyspark.sql import functions as F

from ledgerkite.llm.tables import SHUFFLE_CLEANUP, marked_rows, materialize, row_key


def shuffle_files(spark):
    """Shuffle data files of the session's local folders, by path."""
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    return {file for folder in folders for file in Path(folder).rglob("shuffle_*.data")}


def test_no_shuffle_files_stay_behind_a_written_table(spark):
    before, setting = shuffle_files(spark), spark.conf.get(SHUFFLE_CLEANUP)
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("rest")).count()
    written = materialize(counts, "counts")
    for _ in range(50):  # Spark removes them in the background
        if not (left := shuffle_files(spark) - before):
            break
        time.sleep(0.1)
    assert not left
    assert spark.conf.get(SHUFFLE_CLEANUP) == setting
    assert sorted(written.collect()) == sorted(counts.collect())


def test_marked_rows_keep_every_wanted_row_and_few_others(spark):
    documents = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 7 > 0, F.col("id").cast("string")).alias("text"))
    wanted = documents.where("doc_id % 10 = 3")
    kept = {row.doc_id for row in marked_rows(documents, wanted.select(row_key().alias("key"))).collect()}
    assert kept >= set(range(3, 20_000, 10))
    assert len(kept) < 2000 + 18_000 / 8
    assert marked_rows(documents, wanted.select(row_key().alias("key")).limit(0)).count() == 0
