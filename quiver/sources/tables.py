"""Reading the input tables of a vector store root.

A root folder holds one Parquet dataset per table: ``vector_collections`` (specs),
``stored_vectors`` (the current snapshot), ``vector_puts`` and ``vector_deletes`` (change
requests), ``staged_slices`` (rows waiting in slice files), the request tables
(``search_requests``, ``get_requests``, ``list_requests``) and ``source_texts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.session import accept_repeated_names

# Typed metadata columns of a stored collection and their Spark types.
TYPED_COLUMNS = {
    "category": "string",
    "score": "double",
    "published_date": "string",
    "is_public": "boolean",
    "age": "bigint",
}

STORED_SCHEMA = (
    "row_id bigint, collection string, key string, vector array<float>, metadata_json string, "
    "category string, score double, published_date string, is_public boolean, age bigint, "
    "written_at timestamp"
)

COLLECTION_COLUMNS = [
    "key", "vector", "metadata_json", "category", "score", "published_date", "is_public", "age",
]

SLICE_SCHEMA = "key string, vec array<float>, meta string"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table of the root. From now on, the session accepts JSON objects that repeat a member name."""
    accept_repeated_names(spark)
    return spark.read.parquet(table_path(root, name))


def specs(spark: SparkSession, root: str) -> DataFrame:
    """Collection specs with the metric normalised: lower case, null meaning cosine."""
    return read_table(spark, root, "vector_collections").withColumn(
        "metric", F.lower(F.coalesce(F.col("distance_metric"), F.lit("cosine")))
    )


def stored(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stored_vectors")


def table_stream_path(root: str, name: str) -> tuple[str, str]:
    """(glob, base path) for streaming one table's files with a file source.

    File sources take a folder or a glob; a glob that matches the table's own path works for a
    table stored as a single file as well as for a folder of part files.
    """
    path = table_path(root, name)
    return f"{path[:-1]}[{path[-1]}]", root.rstrip("/")
