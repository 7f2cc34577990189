"""Corpus pipeline: from raw documents to packed training sequences.

Each stage works on everything the one before it kept. A stage's result is written to shared
storage and read back before the next stage starts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerkite.llm.decontaminate import drop_contaminated
from ledgerkite.llm.exact_dedup import drop_exact_duplicates
from ledgerkite.llm.packing import TOKENIZER_FILE, pack_documents
from ledgerkite.llm.simhash import drop_near_duplicates
from ledgerkite.llm.tables import materialize, read_text_table
from ledgerkite.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier accepts; it learns from the folder's labels."""
    return drop_toxic(docs, read_text_table(spark, sf_dir, "labels"))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of texts that are equal apart from white space."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each SimHash component: three-word shingles, at most three differing bits."""
    return drop_near_duplicates(docs, words_per_shingle=3, max_distance=3)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any ten-word passage of the folder's benchmark."""
    return drop_contaminated(docs, read_text_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The tokens of all remaining documents, and their places in sequences of 4096."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact deduplication", remove_copies),
    ("near deduplication", remove_near_copies),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed pieces."""
    docs = read_text_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
