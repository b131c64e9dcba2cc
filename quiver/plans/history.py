"""The history of stored collections: every version that a key ever had, with the time it was valid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.functions.json_values import merged_json
from quiver.operators import writes as W
from quiver.plans.ingest import valid_puts
from quiver.session import fresh_dir
from quiver.sources.tables import read_table, stored


def version_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every stored row and valid put as a version of its key: when it became valid, when and how that ended.

    The versions are written to ``out`` as a table, from which ``as_of`` reads the rows of any time.
    ``put_id`` is null for a stored row. ``ended_by`` is ``write`` or ``delete``.
    """
    out = out or fresh_dir(spark, "history")
    base, puts = stored(spark, root), valid_puts(spark, root)
    no_id = F.lit(None).cast("bigint")
    rows = base.select(*W.KEYS, F.col("written_at").alias("ts"), F.lit(W.STORED).alias("kind"), no_id.alias("request_id"),
                       F.lit(None).cast("int").alias("position"), F.col("row_id").alias("id"))
    later = W.changes(base.limit(0), puts, read_table(spark, root, "vector_deletes")).withColumnRenamed("put_id", "id")
    versions = W.numbered_versions(rows.unionByName(later))
    # only keys and times were sorted; vectors and metadata join their version now
    kept = versions.where(F.col("kind") == W.STORED).join(base.select(F.col("row_id").alias("id"), "vector", merged_json().alias("metadata")), "id")
    put = versions.where(F.col("kind") == W.PUT).join(
        puts.select(F.col("put_id").alias("id"), F.col("vector").cast("array<float>").alias("vector"), merged_json("metadata", {}).alias("metadata")), "id")
    found = kept.unionByName(put).select(
        *W.KEYS, "version", F.when(F.col("kind") == W.PUT, F.col("id")).alias("put_id"), F.col("ts").alias("valid_from"),
        "valid_to", "ended_by", "vector", "metadata")
    found.write.partitionBy("collection").parquet(out)
    return spark.read.schema(found.schema).parquet(out).select(found.columns)


def as_of(history: DataFrame, at: dt.datetime) -> DataFrame:
    """The rows that were live at a time."""
    return history.where((F.col("valid_from") <= F.lit(at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(at))))


# Reference SQL (DuckDB) for the times and numbers of all versions, from the view ``valid_puts``.
VERSION_TIMES_SQL = """
WITH log AS (
  SELECT collection, key, written_at AS ts, 0 AS kind, NULL AS request_id, NULL AS position, row_id AS id FROM stored_vectors
  UNION ALL SELECT collection, key, received_at, 1, request_id, position, put_id FROM valid_puts
  UNION ALL SELECT collection, key, requested_at, 2, request_id, NULL, NULL FROM vector_deletes WHERE key IS NOT NULL),
ended AS (SELECT *, lead(ts) OVER w AS valid_to, lead(kind) OVER w AS next_kind FROM log
          WINDOW w AS (PARTITION BY collection, key ORDER BY ts, kind, request_id NULLS FIRST, position NULLS FIRST, id NULLS FIRST))
SELECT collection, key,
       row_number() OVER (PARTITION BY collection, key ORDER BY ts, kind, request_id NULLS FIRST, position NULLS FIRST, id NULLS FIRST) AS version,
       CASE WHEN kind = 1 THEN id END AS put_id, ts AS valid_from, valid_to,
       CASE next_kind WHEN 2 THEN 'delete' WHEN 1 THEN 'write' WHEN 0 THEN 'write' END AS ended_by
FROM ended WHERE kind <> 2
"""
