"""Slice files: immutable batches of ``(key, vec, meta)`` rows waiting for ingest.

Parquet slices hold ``meta`` as JSON text and are zstd-compressed; JSON Lines slices hold
``meta`` as a nested object. Both are written one file per slice (all rows of a slice go to
one task, sorted by their row index) into a folder per slice, and both read back with a
declared schema, which keeps a nested ``meta`` object as JSON text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PARQUET_READ_SCHEMA = "key string, vec array<float>, meta string, slice_file string"
JSONL_READ_SCHEMA = "row_index int, key string, vec array<float>, meta string, slice_file string"


def _one_file_per_slice(rows: DataFrame) -> DataFrame:
    return rows.repartition("slice_file").sortWithinPartitions("slice_file", "row_index")


def write_parquet_slices(rows: DataFrame, out: str) -> None:
    """``rows``: slice_file, row_index, key, vec, meta (text; null written as '{}')."""
    (_one_file_per_slice(rows.select("slice_file", "row_index", "key", "vec",
                                     F.coalesce("meta", F.lit("{}")).alias("meta")))
     .drop("row_index")
     .write.mode("errorifexists").option("compression", "zstd").partitionBy("slice_file").parquet(out))


def read_parquet_slices(spark: SparkSession, path: str) -> DataFrame:
    """slice_file, row_index (position in its file), key, vec, meta."""
    df = spark.read.schema(PARQUET_READ_SCHEMA).parquet(path)
    return df.select("slice_file", F.col("_metadata.row_index").cast("int").alias("row_index"), "key", "vec", "meta")


def write_jsonl_slices(rows: DataFrame, out: str) -> None:
    """``rows``: slice_file, row_index, key, vec, meta (a JSON object text, or null → {})."""
    nested = F.try_parse_json(F.coalesce("meta", F.lit("{}")))
    (_one_file_per_slice(rows.select("slice_file", "row_index", "key", "vec", nested.alias("meta")))
     .write.mode("errorifexists").partitionBy("slice_file").json(out))


def read_jsonl_slices(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.schema(JSONL_READ_SCHEMA).json(path)
    return df.select("slice_file", "row_index", "key", "vec", "meta")
