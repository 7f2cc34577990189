"""Benchmark decontamination as a prefix-filtered containment join.

A benchmark item is a set of windows of consecutive words. A document contains a window only if it
contains the window's rarest word, so that one word is the whole prefix that has to be joined. The
word's place in the window then fixes where the window must start, which gives the length and
positional bounds, and the words at that place are compared one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerkite.llm.tables import LOWER, UPPER, drop_rows, materialize, read_text_table, row_key

WINDOW_WORDS = 10
BROADCAST_ROWS = 500_000
_BREAKS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())


def alphanumeric_words(text: Column) -> Column:
    """Runs of ASCII letters and digits and of all non-ASCII characters, A-Z in lower case."""
    spaced = F.translate(F.coalesce(text, F.lit("")), UPPER + _BREAKS, LOWER + " " * len(_BREAKS))
    return F.array_remove(F.split(spaced, " "), "")


def item_windows(benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows of all items: ``window`` (words) and ``items`` (ids that have it).

    An item of fewer words is one window; an item without words has none.
    """
    words = benchmark.select(F.col("item_id").cast("string").alias("item"), alphanumeric_words(F.col("text")).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - window_words + 1))
    return (
        words.where(F.size("words") > 0)
        .select("item", "words", F.explode(starts).alias("at"))
        .groupBy(F.slice("words", F.col("at"), window_words).alias("window"))
        .agg(F.collect_set("item").alias("items"))
    )


def _bounded(side: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast a written table that is known to be small; join a larger one by shuffling."""
    return F.broadcast(side) if side.count() <= max_rows else side


def _matches(places: DataFrame) -> DataFrame:
    """Of the ``places`` where a window's rarest word occurs, those where all of its words do."""
    start = F.col("at") - F.col("place")
    fits = (start >= 0) & (start + F.size("window") <= F.size("words"))
    same = F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size("window")) == F.col("window")
    return places.where(fits & same).select("key", start.alias("start"), (start + F.size("window")).alias("stop"), "items")


def window_occurrences(documents: DataFrame, benchmark: DataFrame, window_words: int, broadcast_rows: int) -> DataFrame:
    """``(key, start, stop, items)`` for every place where a benchmark window occurs in a document."""
    windows = materialize(item_windows(benchmark, window_words).withColumn("id", F.monotonically_increasing_id()), "windows")
    tokens = windows.select("id", F.posexplode("window").alias("place", "word"))
    vocabulary = materialize(tokens.select("word").distinct(), "vocabulary")
    words = documents.select(alphanumeric_words(F.col("text")).alias("words"))
    rarity = (
        words.select(F.explode("words").alias("word"))
        .join(_bounded(vocabulary, broadcast_rows), "word", "left_semi")
        .groupBy("word")
        .agg(F.count("*").alias("uses"))
    )
    rarest = (
        tokens.join(rarity, "word", "left")
        .groupBy("id")
        .agg(F.min(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "word", "place")).alias("rarest"))
        .where("rarest.uses > 0")
    )
    prefixes = materialize(
        windows.join(rarest, "id").select(F.col("rarest.word").alias("word"), F.col("rarest.place").alias("place"), "window", "items"),
        "prefixes",
    )
    texts = documents.select(row_key().alias("key"), alphanumeric_words(F.col("text")).alias("words"))
    if prefixes.count() <= broadcast_rows:
        return _matches(texts.select("key", "words", F.posexplode("words").alias("at", "word")).join(F.broadcast(prefixes), "word"))
    # Only single words are shuffled; each text then meets the places found in it once.
    prefixes = prefixes.withColumn("id", F.monotonically_increasing_id())
    met = texts.select("key", F.posexplode("words").alias("at", "word")).join(prefixes.select("id", "word", "place"), "word")
    found = met.select("key", "at", "id", "place").distinct().join(texts.dropDuplicates(["key"]), "key")
    return _matches(found.join(prefixes.select("id", "window", "items"), "id"))


def contamination(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, broadcast_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """Which benchmark items occur in which documents, and how much of the text they cover.

    Returns one row per document row: ``doc_id``, ``n_words``, ``n_hit`` (words inside any
    occurrence), ``n_items``, ``items_sha256`` (of the sorted, comma-joined item ids) and
    ``contaminated``. Null and empty texts have no words. A window of an item without an id counts
    as a hit but names no item. Repeated items are one item, repeated documents each get the same
    answer. Empty tables on either side give no hits; other columns are ignored.

    ``broadcast_rows`` bounds the benchmark side of the join that may be sent to every executor;
    beyond it the same join shuffles.
    """
    found = materialize(window_occurrences(documents, benchmark, window_words, broadcast_rows), "occurrences")
    spans = found.groupBy("key", "start").agg(F.max("stop").alias("stop"))
    earlier = W.partitionBy("key").orderBy("start").rowsBetween(W.unboundedPreceding, -1)
    covered = spans.withColumn("done", F.coalesce(F.max("stop").over(earlier), F.lit(0))).withColumn(
        "fresh", F.greatest(F.lit(0), F.col("stop") - F.greatest("start", "done"))
    )
    hits = covered.groupBy("key").agg(F.sum("fresh").alias("n_hit"))
    items = found.select("key", F.explode("items").alias("item")).groupBy("key").agg(F.sort_array(F.collect_set("item")).alias("items"))
    marked = hits.join(items, "key", "left")
    counted = documents.select("doc_id", row_key().alias("key"), F.size(alphanumeric_words(F.col("text"))).cast("long").alias("n_words"))
    listed = F.coalesce("items", F.array().cast("array<string>"))
    return counted.join(marked, "key", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(listed).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", listed), 256).alias("items_sha256"),
        F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, broadcast_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """The rows of ``documents`` that contain no benchmark window, with all their columns."""
    found = window_occurrences(documents, benchmark, window_words, broadcast_rows).select("key")
    return drop_rows(documents, materialize(found.distinct(), "contaminated"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Contamination of every document of the folder by the folder's benchmark items."""
    return contamination(read_text_table(spark, folder, "documents"), read_text_table(spark, folder, "benchmark"))
