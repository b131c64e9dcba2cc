"""Streaming jobs: ingest staged slice rows, and maintain live collections from change streams.

Both run a file-source stream with ``trigger(availableNow=True)`` to completion, with their
checkpoints under the output folder, and return the final live view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.session import fresh_dir, path_exists
from quiver.sources.tables import read_table, specs, stored, table_stream_path
from quiver.streaming import changelog, ingest


def stream_ingest(spark: SparkSession, root: str, out: str | None = None, index_dir: str | None = None) -> DataFrame:
    """Consume staged slice rows as a stream, validate and upsert them into the stored
    collections, and return each key's winning row (slice file and row, or the stored row).

    Rejected rows are written with their reasons. With ``index_dir``, a folder that the index
    build job wrote, the rows are also added to the indexes there.
    """
    out = out or fresh_dir(spark, "stream-ingest")
    glob, base = table_stream_path(root, "staged_slices")
    dims = specs(spark, root).select("collection", F.col("dimension").cast("int").alias("dimension"))
    q = ingest.start(spark, glob, base, dims, out, f"{out}/_checkpoint", index_dir=index_dir)
    q.awaitTermination()
    if path_exists(spark, f"{out}/changes"):
        ingest.late_rejections(spark, out).write.mode("overwrite").parquet(f"{out}/quarantine_late")
    live = ingest.live_rows(spark, stored(spark, root), out)
    return live.select("collection", "key", "slice_file", F.col("row_index").cast("int"),
                       F.col("vector").cast("array<float>"))


def stream_change_log(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Maintain live collections from put and delete streams; equals the batch replay.

    The live rows are written per collection with their vectors and metadata; their keys are returned.
    """
    out = out or fresh_dir(spark, "stream-changes")
    put_schema = read_table(spark, root, "vector_puts").schema
    del_schema = read_table(spark, root, "vector_deletes").schema
    queries = []
    for name, schema, folder in (("vector_puts", put_schema, "puts"), ("vector_deletes", del_schema, "deletes")):
        glob, base = table_stream_path(root, name)
        queries.append(changelog.start(spark, schema, glob, base, f"{out}/{folder}", f"{out}/_checkpoints/{folder}"))
    for q in queries:
        q.awaitTermination()
    live = changelog.live_rows(spark, stored(spark, root), specs(spark, root), out, put_schema, del_schema)
    live.write.mode("overwrite").partitionBy("collection").parquet(f"{out}/live")
    return spark.read.parquet(f"{out}/live").select("collection", "key", "put_id")


# Reference SQL (DuckDB) for the state after every staged slice row is consumed: the last valid
# slice row per key (slice file, then row) replaces the stored row.
STREAM_INGEST_SQL = """
WITH first_dim AS (SELECT collection, arg_min(len(vec), (slice_file, row_index)) AS d
                   FROM staged_slices WHERE vec IS NOT NULL AND len(vec) > 0 GROUP BY 1),
dims AS (SELECT coalesce(c.collection, f.collection) AS collection, coalesce(c.dimension, f.d) AS dim
         FROM vector_collections c FULL JOIN first_dim f ON c.collection = f.collection),
valid AS (SELECT s.* FROM staged_slices s LEFT JOIN dims ON s.collection = dims.collection
          WHERE s.key IS NOT NULL AND s.key <> '' AND length(s.key) <= 512
            AND s.vec IS NOT NULL AND len(s.vec) > 0 AND len(s.vec) = dims.dim
            AND len(list_filter(s.vec, lambda x: x IS NULL OR NOT isfinite(x))) = 0
            AND (s.meta IS NULL OR (coalesce(CASE WHEN json_valid(s.meta) THEN json_type(s.meta) END, '') = 'OBJECT'
                 AND strlen(s.meta) <= 8192
                 AND len(json_keys(CASE WHEN json_valid(s.meta) THEN s.meta END)) <= 50))),
w AS (SELECT collection, key, arg_max({'f': slice_file, 'r': row_index, 'v': vec}, (slice_file, row_index)) AS b
      FROM valid GROUP BY 1, 2)
SELECT s.collection, s.key, NULL::VARCHAR AS slice_file, NULL::INTEGER AS row_index, s.vector FROM stored_vectors s
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.collection = s.collection AND w.key = s.key)
UNION ALL
SELECT collection, key, b.f, b.r, b.v FROM w
"""
