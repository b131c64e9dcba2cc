"""Slice file round trips: write staged rows as slice files, then read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.functions.metadata import is_object
from quiver.session import fresh_dir
from quiver.sources import slices as S
from quiver.sources.tables import read_table


def _staged(spark, root, suffix: str) -> DataFrame:
    return read_table(spark, root, "staged_slices").where(F.col("slice_file").endswith(suffix))


def parquet_slices(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Parquet slice rows written as one zstd Parquet file per slice and read back."""
    out = out or fresh_dir(spark, "parquet-slices")
    S.write_parquet_slices(_staged(spark, root, ".parquet"), out)
    return S.read_parquet_slices(spark, out)


def jsonl_slices(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """JSON Lines slice rows written with nested meta, one file per slice, and read back with
    meta as JSON text. Of members that repeat a name, the last is written. Rows whose meta is not
    an object, or whose vector has a NaN or infinite element, are rejected and listed in
    ``<out>/rejected``."""
    out = out or fresh_dir(spark, "jsonl-slices")
    rows = _staged(spark, root, ".jsonl")
    finite = F.forall("vec", lambda x: x.isNull() | (~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))))
    nests = F.col("meta").isNull() | is_object(F.col("meta"))
    ok = nests & F.coalesce(finite, F.lit(True))
    flagged = rows.withColumn("_ok", ok)
    (flagged.where(~F.col("_ok"))
     .select("slice_file", "row_index", "key",
             F.when(~nests, "metadata_invalid")
             .otherwise("vector_not_finite").alias("reason"))
     .write.mode("errorifexists").parquet(f"{out}/rejected"))
    S.write_jsonl_slices(flagged.where(F.col("_ok")).drop("_ok"), f"{out}/slices")
    return S.read_jsonl_slices(spark, f"{out}/slices")


# Reference SQL (DuckDB) for the Parquet slice rows after the round trip.
PARQUET_SLICES_SQL = """
SELECT slice_file, row_index, key, vec, coalesce(meta, '{}') AS meta
FROM staged_slices WHERE slice_file LIKE '%.parquet'
"""
