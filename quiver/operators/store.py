"""Collection storage layout.

A catalog folder holds ``specs/`` (one row per collection) and ``collections/`` (all rows,
Parquet partitioned by ``collection``). Writers never overwrite a folder that is being read:
every rewrite goes to a new folder.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from quiver.session import path_exists
from quiver.sources.tables import STORED_SCHEMA


class CollectionExists(RuntimeError):
    """A create would overwrite an existing collection."""


def create_collections(spark: SparkSession, new_specs: DataFrame, catalog: str, *, replaces: str | None = None) -> None:
    """Writes specs and their empty collections to a catalog; fails if any name already exists there.

    Every collection gets a readable table without rows, in its own partition folder. To create
    with overwriting on, name the existing catalog in ``replaces``, and a new folder in
    ``catalog``: that gets the old catalog's other collections with their rows, and the old one
    stays as it is for its readers.
    """
    names = new_specs.select("collection")
    if replaces == catalog:
        raise ValueError("overwriting needs a new catalog folder")
    if path_exists(spark, f"{catalog}/specs"):
        if spark.read.parquet(f"{catalog}/specs").join(names, "collection", "left_semi").limit(1).count() > 0:
            raise CollectionExists(f"collections already exist in {catalog}")
    if replaces is not None:
        read_collections(spark, replaces).join(names, "collection", "left_anti").write.partitionBy("collection").parquet(f"{catalog}/collections")
        if path_exists(spark, f"{replaces}/specs"):
            spark.read.parquet(f"{replaces}/specs").join(names, "collection", "left_anti").write.parquet(f"{catalog}/specs")
    empty = spark.createDataFrame([], STORED_SCHEMA).drop("collection")
    # one small write per new spec; specs are few
    for row in names.collect():
        empty.write.mode("append").parquet(f"{catalog}/collections/collection={quote(row['collection'], safe=' ')}")
    new_specs.write.mode("append").parquet(f"{catalog}/specs")


def read_collections(spark: SparkSession, catalog: str) -> DataFrame:
    """All rows of a catalog's collections."""
    return spark.read.schema(STORED_SCHEMA).parquet(f"{catalog}/collections")


def compact(rows: DataFrame, out: str, rows_per_file: int = 1_000_000) -> None:
    """Rewrite rows into ``out`` partitioned by collection, range-clustered and sorted by key.

    Range partitioning on (collection, key) keeps a large collection spread over many tasks
    and files, each holding a contiguous key range of about ``rows_per_file`` rows at most.
    """
    total = rows.count()
    n = max(1, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // rows_per_file))
    (rows.repartitionByRange(n, "collection", "key")
     .sortWithinPartitions("collection", "key")
     .write.mode("errorifexists").option("compression", "zstd")
     .partitionBy("collection").parquet(out))
