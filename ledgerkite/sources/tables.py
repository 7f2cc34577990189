"""Readers for raw tables and CSV exports.

Raw tables are read with their declared schema (``schemas.RAW_SCHEMAS``) instead of trusting
whatever the files infer, so a type drift in an export fails loudly at the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerkite.sources.schemas import RAW_SCHEMAS

# Text that pandas-style CSV readers treat as missing; a declared-schema read keeps it as text,
# so the CSV reader maps these tokens to null before casting.
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def table_path(folder: str, name: str) -> str:
    """Location of a raw table inside a folder of Parquet exports."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan one raw Parquet table with its declared schema (or the one given)."""
    schema = schema if schema is not None else RAW_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> tuple[DataFrame, ...]:
    return tuple(read_table(spark, folder, n) for n in names)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    multiline: bool = False,
    keep_text: tuple[str, ...] = (),
) -> DataFrame:
    """Headered CSV scan.

    Every column is first read as text, the missing-value tokens of ``NA_TOKENS`` become null,
    then columns are cast to ``schema`` (when given). Columns named in ``keep_text`` are never
    nulled, so flag tokens survive for later parsing. ``multiline`` is opt-in because quoted
    newlines stop Spark from splitting a file across tasks.
    """
    reader = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("mode", "FAILFAST")
        .option("inferSchema", False)
    )
    if schema is not None:
        reader = reader.schema(T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields]))
    df = reader.csv(path)
    tokens = list(NA_TOKENS)
    cleaned = {
        c: (F.col(c) if c in keep_text else F.when(F.col(c).isin(tokens), F.lit(None)).otherwise(F.col(c)))
        for c in df.columns
    }
    df = df.withColumns(cleaned)
    if schema is not None:
        df = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return df
