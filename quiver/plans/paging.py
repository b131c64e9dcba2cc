"""Fetch, list, page and export jobs over the stored collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quiver.functions.json_values import merged_json
from quiver.functions.segments import key_hash, segment_of
from quiver.session import fresh_dir
from quiver.sources.tables import read_table, stored

DEFAULT_MAX_RESULTS = 1000
POSITION_PAGE_SIZE = 100
LIST_SEGMENTS = 8
EXPORT_SEGMENTS = 4


def _last_delete(spark, root) -> DataFrame:
    return (read_table(spark, root, "vector_deletes").where(F.col("key").isNotNull())
            .groupBy("collection", "key").agg(F.max("requested_at").alias("_last_delete")))


def _alive_flag(spark, root, rows: DataFrame) -> DataFrame:
    """Adds ``alive``: false when the key was deleted after the row was written."""
    return (rows.join(_last_delete(spark, root), ["collection", "key"], "left")
            .withColumn("alive", ~F.coalesce(F.col("_last_delete") > F.col("written_at"), F.lit(False)))
            .drop("_last_delete"))


def get_vectors(spark: SparkSession, root: str) -> DataFrame:
    """For every get request, the stored rows of its distinct known keys, with the requested fields."""
    req = read_table(spark, root, "get_requests")
    wanted = (req.select("request_id", "collection", F.explode("keys").alias("key"), "return_data", "return_metadata")
              .where(F.col("key").isNotNull()).dropDuplicates(["request_id", "key"]))
    rows = stored(spark, root).select("collection", "key", "vector", merged_json().alias("metadata"))
    return wanted.join(rows, ["collection", "key"]).select(
        "request_id", "key",
        F.when(F.coalesce("return_data", F.lit(True)), F.col("vector")).alias("vector"),
        F.when(F.coalesce("return_metadata", F.lit(True)), F.col("metadata")).alias("metadata"))


def list_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every valid list request's page of keys (ascending, after its token, optionally within one
    hash segment), with next_token set on full pages."""
    from quiver.operators.paging import first_keys_after

    req = read_table(spark, root, "list_requests")
    m = F.coalesce("max_results", F.lit(DEFAULT_MAX_RESULTS))
    seg_id = F.coalesce("segment_id", F.lit(0))
    valid = (m >= 1) & (F.col("segment_count").isNull()
                        | ((F.col("segment_count") >= 1) & (seg_id >= 0) & (seg_id < F.col("segment_count"))))
    ok = req.where(valid)
    q = ok.select(F.col("request_id").alias("rid"), "collection", m.cast("bigint").alias("m"),
                  F.col("next_token").alias("token"), F.col("segment_count").cast("bigint").alias("seg_n"),
                  F.when(F.col("segment_count").isNotNull(), seg_id).cast("bigint").alias("seg_id"))
    rows = stored(spark, root).select("collection", "key", key_hash("key").alias("seg_hash"), "vector",
                                      merged_json().alias("metadata"))
    page = first_keys_after(q, rows, carry=["vector", "metadata"])
    full = page.groupBy("rid").agg(F.count(F.lit(1)).alias("_n"), F.max_by("key", "rank").alias("_last"))
    return (page.join(full, "rid").join(q.select("rid", "m"), "rid")
            .join(ok.select(F.col("request_id").alias("rid"), "return_data", "return_metadata"), "rid")
            .select(F.col("rid").alias("request_id"), F.col("rank").cast("int"), "key",
                    F.when(F.col("_n") == F.col("m"), F.col("_last")).alias("next_token"),
                    F.when(F.coalesce("return_data", F.lit(False)), F.col("vector")).alias("vector"),
                    F.when(F.coalesce("return_metadata", F.lit(False)), F.col("metadata")).alias("metadata")))


def list_segment(spark: SparkSession, root: str, segments: int = LIST_SEGMENTS) -> DataFrame:
    """The hash segment of every stored key."""
    return stored(spark, root).select("collection", "key", segment_of("key", segments).alias("segment"))


def list_by_position(spark: SparkSession, root: str, page_size: int = POSITION_PAGE_SIZE) -> DataFrame:
    """Dense insertion-order ids per collection; live rows in id order fill pages, and each page
    names the id of the next page's first live row."""
    from quiver.operators.ids import dense_ids

    rows = stored(spark, root).select("collection", "key", "written_at", "row_id")
    ids = dense_ids(rows, "collection", ["written_at", "row_id"]).withColumnRenamed("_idx", "id")
    live = _alive_flag(spark, root, ids).where("alive").drop("alive")
    ranked = dense_ids(live.select("collection", "key", "id"), "collection", ["id"]).withColumnRenamed("_idx", "pos")
    ranked = ranked.withColumn("page", (F.col("pos") / page_size).cast("bigint"))
    heads = ranked.where(F.col("pos") % page_size == 0).select(
        "collection", (F.col("page") - 1).alias("page"), F.col("id").alias("next_token"))
    return (ranked.join(heads, ["collection", "page"], "left")
            .select("collection", F.col("id").cast("bigint"), "key", F.col("page").cast("int"),
                    F.col("next_token").cast("bigint")))


def hydrate_results(spark: SparkSession, root: str) -> DataFrame:
    """Ranked hit lists (each get request's keys, in order) turned into stored records; unknown,
    deleted and repeated hits are dropped and survivors are re-ranked from 1."""
    req = read_table(spark, root, "get_requests")
    hits = req.select("request_id", "collection", F.posexplode("keys").alias("pos", "key")).where(F.col("key").isNotNull())
    firsts = hits.groupBy("request_id", "collection", "key").agg(F.min("pos").alias("pos"))
    rows = _alive_flag(spark, root, stored(spark, root).select("collection", "key", "vector", "written_at"))
    alive = rows.where("alive").select("collection", "key", "vector")
    joined = firsts.join(alive, ["collection", "key"])
    w = Window.partitionBy("request_id").orderBy("pos")
    return joined.select("request_id", F.row_number().over(w).cast("int").alias("rank"), "key", "vector")


def export_segments(spark: SparkSession, root: str, out: str | None = None, segments: int = EXPORT_SEGMENTS) -> DataFrame:
    """Write every collection as disjoint hash segments (one folder per collection and segment,
    written in parallel) and report each segment's row count, empty segments included."""
    out = out or fresh_dir(spark, "export")
    rows = stored(spark, root).select("collection", "key", "vector", merged_json().alias("metadata"),
                                      segment_of("key", segments).alias("segment"))
    rows.write.mode("errorifexists").partitionBy("collection", "segment").parquet(out)
    written = spark.read.parquet(out).groupBy("collection", "segment").agg(F.count(F.lit(1)).alias("rows"))
    grid = (stored(spark, root).select("collection").distinct()
            .select("collection", F.explode(F.sequence(F.lit(0), F.lit(segments - 1))).alias("segment")))
    return (grid.join(written, ["collection", "segment"], "left")
            .select("collection", F.col("segment").cast("int"), F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


# Reference SQL (DuckDB) for the 8-way hash segment of every stored key.
LIST_SEGMENT_SQL = """
SELECT collection, key, CAST(('0x' || substr(md5(key), 1, 8))::BIGINT % 8 AS INTEGER) AS segment
FROM stored_vectors
"""

# Reference SQL (DuckDB) for row counts of the 4-way hash segments per collection.
EXPORT_SEGMENTS_SQL = """
WITH c AS (SELECT DISTINCT collection FROM stored_vectors),
g AS (SELECT collection, unnest(range(4))::INTEGER AS segment FROM c),
s AS (SELECT collection, (('0x' || substr(md5(key), 1, 8))::BIGINT % 4)::INTEGER AS segment, count(*) AS rows
      FROM stored_vectors GROUP BY 1, 2)
SELECT g.collection, g.segment, coalesce(s.rows, 0)::BIGINT AS rows FROM g LEFT JOIN s USING (collection, segment)
"""

# Reference SQL (DuckDB) for list pages without the metadata column (request, rank, key, token, vector).
LIST_VECTORS_PAGES_SQL = """
WITH r AS (SELECT request_id, collection, coalesce(max_results, 1000) AS m, next_token, segment_count AS n,
                  coalesce(segment_id, 0) AS sid, return_data FROM list_requests
           WHERE coalesce(max_results, 1000) >= 1
             AND (segment_count IS NULL OR (segment_count >= 1 AND coalesce(segment_id, 0) >= 0
                                            AND coalesce(segment_id, 0) < segment_count))),
c AS (SELECT r.request_id, s.key, r.m, CASE WHEN coalesce(r.return_data, false) THEN s.vector END AS vector,
             row_number() OVER (PARTITION BY r.request_id ORDER BY s.key) AS rank
      FROM r JOIN stored_vectors s ON s.collection = r.collection
      WHERE (r.next_token IS NULL OR r.next_token = '' OR s.key > r.next_token)
        AND (r.n IS NULL OR ('0x' || substr(md5(s.key), 1, 8))::BIGINT % r.n = r.sid)),
p AS (SELECT * FROM c WHERE rank <= m),
f AS (SELECT request_id, count(*) AS cnt, max(key) AS last FROM p GROUP BY 1)
SELECT p.request_id, p.rank::INTEGER AS rank, p.key, CASE WHEN f.cnt = p.m THEN f.last END AS next_token, p.vector
FROM p JOIN f USING (request_id)
"""

# Reference SQL (DuckDB) for fetched rows without the metadata column (request, key, vector).
GET_VECTORS_ROWS_SQL = """
WITH w AS (SELECT DISTINCT request_id, collection, unnest(keys) AS key, return_data FROM get_requests)
SELECT w.request_id, w.key, CASE WHEN coalesce(w.return_data, true) THEN s.vector END AS vector
FROM w JOIN stored_vectors s ON s.collection = w.collection AND s.key = w.key
WHERE w.key IS NOT NULL
"""

# Reference SQL (DuckDB) for hit lists turned into live records in hit order.
HYDRATE_RESULTS_SQL = """
WITH hits AS (SELECT request_id, collection, keys[i] AS key, i AS pos
              FROM (SELECT request_id, collection, keys, generate_subscripts(keys, 1) AS i FROM get_requests)),
firsts AS (SELECT request_id, collection, key, min(pos) AS pos FROM hits WHERE key IS NOT NULL GROUP BY 1, 2, 3),
dead AS (SELECT collection, key, max(requested_at) AS last_delete FROM vector_deletes WHERE key IS NOT NULL GROUP BY 1, 2),
alive AS (SELECT s.collection, s.key, s.vector FROM stored_vectors s
          LEFT JOIN dead d ON d.collection = s.collection AND d.key = s.key
          WHERE d.last_delete IS NULL OR NOT (d.last_delete > s.written_at))
SELECT f.request_id, (row_number() OVER (PARTITION BY f.request_id ORDER BY f.pos))::INTEGER AS rank, f.key, a.vector
FROM firsts f JOIN alive a ON a.collection = f.collection AND a.key = f.key
"""
