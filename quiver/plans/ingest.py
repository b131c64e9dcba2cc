"""Ingest jobs: flatten and validate put records, apply them, delete, replay, assign ids.

Each job reads the root's tables and returns a DataFrame. Jobs that write take an ``out``
folder (default: a new folder under the session's shared root) and return what they wrote,
read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.functions.json_values import merged_json
from quiver.functions.metadata import STORED_PROMOTION, is_object, promote, promoted
from quiver.operators import records as R
from quiver.operators import writes as W
from quiver.operators.ann.build import build_indexes
from quiver.session import fresh_dir
from quiver.sources.tables import read_table, specs, stored


def _puts(spark, root) -> DataFrame:
    return read_table(spark, root, "vector_puts")


def ingest_records(spark: SparkSession, root: str) -> DataFrame:
    """Raw put records flattened to key, float32 vector and metadata text ('{}' when null)."""
    flat = R.flatten_puts(_puts(spark, root))
    return flat.select("put_id", "collection", "key", F.col("vector").cast("array<float>"),
                       F.coalesce("metadata", F.lit("{}")).alias("metadata"))


def validate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every put record with each reason it is rejected (sorted; empty when valid)."""
    v = R.validated_puts(_puts(spark, root), specs(spark, root))
    return v.select("put_id", "valid", "reasons")


def rejection_summary(spark: SparkSession, root: str) -> DataFrame:
    """Put records per collection and rejection reason ('valid' for records without one)."""
    v = R.validated_puts(_puts(spark, root), specs(spark, root))
    reason = F.explode(F.when(F.size("reasons") == 0, F.array(F.lit("valid"))).otherwise(F.col("reasons")))
    return (v.select("collection", reason.alias("reason"))
            .groupBy("collection", "reason").agg(F.count(F.lit(1)).alias("records")))


def _batch(spark, root, dedupe: bool = True) -> DataFrame:
    """Puts with a non-empty key and a non-null vector, one per put_id (no other checks)."""
    flat = R.flatten_puts(_puts(spark, root), dedupe)
    return flat.where(F.col("key").isNotNull() & (F.col("key") != "") & F.col("vector").isNotNull())


def append_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every stored row followed by every batch row; keys may repeat."""
    base = stored(spark, root).select(F.lit("stored").alias("origin"), F.col("row_id").alias("origin_id"),
                                      "collection", "key", "vector")
    batch = _batch(spark, root).select(F.lit("put").alias("origin"), F.col("put_id").alias("origin_id"),
                                       "collection", "key", F.col("vector").cast("array<float>"))
    return W.append(base, batch)


def upsert_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Last batch row per (collection, key) replaces the stored row; new keys are added."""
    base = stored(spark, root).select("collection", "key", F.lit(None).cast("bigint").alias("put_id"), "vector")
    batch = _batch(spark, root, dedupe=False)  # copies of a put cannot change the last write
    return W.upsert(base, batch, R.arrival(), ["put_id", "vector"]).select(
        "collection", "key", "put_id", F.col("vector").cast("array<float>"))


def _write_quarantine(checked: DataFrame, out: str) -> None:
    (checked.where(~F.col("valid"))
     .select("put_id", "request_id", "collection", "key", "reasons", "received_at")
     .write.mode("errorifexists").parquet(f"{out}/quarantine"))


def _write_new_specs(checked: DataFrame, known: DataFrame, out: str) -> DataFrame:
    """Writes and returns a spec for each collection that only valid puts name."""
    new = (checked.where(F.col("valid")).join(known.select("collection"), "collection", "left_anti")
           .groupBy("collection")
           .agg(F.min_by(F.size("vector"), R.arrival()).cast("int").alias("dimension"),
                F.min("received_at").alias("created_at"))
           .select("collection", "dimension", F.lit("cosine").alias("distance_metric"),
                   F.lit("AUTO").alias("index_type"), "created_at"))
    new.write.mode("errorifexists").parquet(f"{out}/new_specs")
    return checked.sparkSession.read.parquet(f"{out}/new_specs")


def put_vectors(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply every put: validate, quarantine invalid records with reasons, type metadata, keep
    the last valid write per (collection, key), write each collection's new snapshot and a spec
    for each new collection. Returns the written snapshot's collection, key, put_id, vector.
    """
    out = out or fresh_dir(spark, "put-vectors")
    sp = specs(spark, root)
    # validated once: quarantine, snapshot and new specs all read the checkpointed result
    v = R.validated_puts(_puts(spark, root), sp).checkpoint(eager=True)
    _write_quarantine(v, out)

    good = v.where(F.col("valid")).select(
        "collection", "key", "put_id", F.col("vector").cast("array<float>").alias("vector"),
        *promote(F.col("metadata")), F.col("received_at").alias("written_at"),
        "received_at", "request_id", "position")
    base = stored(spark, root).select(
        "collection", "key", F.lit(None).cast("bigint").alias("put_id"), "vector", "metadata_json",
        *STORED_PROMOTION, "written_at")
    payload = ["put_id", "vector", "metadata_json", *STORED_PROMOTION, "written_at"]
    snap = W.upsert(base, good, R.arrival(), payload)
    snap.write.mode("errorifexists").partitionBy("collection").parquet(f"{out}/collections")

    _write_new_specs(v, sp, out)
    written = spark.read.parquet(f"{out}/collections")
    return written.select("collection", "key", "put_id", "vector")


def valid_puts(spark: SparkSession, root: str, dedupe: bool = True) -> DataFrame:
    v = R.validated_puts(_puts(spark, root), specs(spark, root), dedupe)
    return v.where(F.col("valid"))


def tombstone_vectors(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Replay stored rows, valid puts and deletes as one change log with tombstones.

    The change log is appended as rows (a delete is a tombstone row, nothing is rewritten),
    written once, and the live keys are derived from it.
    """
    out = out or fresh_dir(spark, "change-log")
    log = W.changes(stored(spark, root), valid_puts(spark, root, dedupe=True), read_table(spark, root, "vector_deletes"))
    log.write.mode("errorifexists").parquet(out)
    return W.live_from_changes(spark.read.parquet(out))


def refresh_collections(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Replays all puts and deletes and publishes every collection's live rows.

    Writes the rows with their vectors and metadata as the new snapshot, invalid puts with their
    reasons, a spec for each new collection, and new indexes for the collections that changed.
    Returns the snapshot: collection, key, put_id (null for a stored row), vector, metadata.
    """
    out = out or fresh_dir(spark, "refreshed")
    known, rows, deletes = specs(spark, root), stored(spark, root), read_table(spark, root, "vector_deletes")
    checked = R.validated_puts(_puts(spark, root), known).checkpoint(eager=True)
    _write_quarantine(checked, out)
    new = _write_new_specs(checked, known, out)
    valid = checked.where("valid")
    live = W.with_data(W.replay(rows, valid, deletes), rows, valid)
    live.write.mode("errorifexists").partitionBy("collection").parquet(f"{out}/collections")
    written = spark.read.schema(live.schema).parquet(f"{out}/collections").select(*live.columns)

    changed = valid.select("collection").union(deletes.select("collection")).distinct()
    all_specs = known.unionByName(new.withColumn("metric", F.lit("cosine")), allowMissingColumns=True)
    build_indexes(spark, all_specs.join(changed, "collection", "left_semi"), written.select("collection", "key", "vector"), f"{out}/indexes")
    return written


def delete_vectors(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply delete requests in (requested_at, request_id) order; per request, count the
    distinct keys it names and the stored rows it actually removed. Writes each collection
    without the removed rows.
    """
    out = out or fresh_dir(spark, "delete-vectors")
    dels = read_table(spark, root, "vector_deletes")
    base = stored(spark, root)
    first = W.first_deleter(dels, F.struct("requested_at", "request_id"))
    removed = base.select(*W.KEYS).join(first, W.KEYS).groupBy("request_id").agg(F.count(F.lit(1)).alias("removed"))
    W.delete(base, dels).write.mode("errorifexists").partitionBy("collection").parquet(out)
    requested = dels.groupBy("request_id").agg(F.count_distinct("collection", "key").alias("requested"))
    return (requested.join(removed, "request_id", "left")
            .select("request_id", F.col("requested").cast("bigint"),
                    F.coalesce("removed", F.lit(0)).cast("bigint").alias("removed")))


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    """Dense ids for new records per collection, continuing from the stored row count."""
    from quiver.operators.ids import dense_ids

    batch = _batch(spark, root).select("put_id", "collection", *R.ARRIVAL[:-1])
    counts = stored(spark, root).groupBy("collection").agg(F.count(F.lit(1)).alias("base"))
    ids = dense_ids(batch, "collection", list(R.ARRIVAL))
    return (ids.join(counts, "collection", "left")
            .select("put_id", "collection", (F.coalesce("base", F.lit(0)) + F.col("_idx")).cast("bigint").alias("id")))


def infer_metadata_types(spark: SparkSession, root: str) -> DataFrame:
    """One storage type per (collection, metadata key), independent of record order."""
    from quiver.operators.metadata_ops import infer_types

    flat = R.flatten_puts(_puts(spark, root)).where(is_object(F.col("metadata")))
    return infer_types(flat, "metadata")


def promote_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Typed stored columns and a residual JSON object per put record."""
    from quiver.functions.json_values import json_object_or_null

    flat = R.flatten_puts(_puts(spark, root)).where(json_object_or_null(F.col("metadata")))
    return flat.select("put_id", *promote(F.col("metadata")))


EVOLVED = {"price": "number", "stock": "integer", "in_stock": "boolean"}
EVOLVE_COLLECTION = "catalog_items"


def evolve_schema(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows plus catalog puts that bring new typed keys (price, stock, in_stock); older
    rows read the new columns as null."""
    base = stored(spark, root).select(F.lit("stored").alias("origin"), F.col("row_id").alias("origin_id"),
                                      "collection", "key", "category", "score", "age")
    puts = (R.flatten_puts(_puts(spark, root))
            .where((F.col("collection") == EVOLVE_COLLECTION) & F.col("key").isNotNull() & (F.col("key") != "")
                   & is_object(F.col("metadata"))))
    m = F.col("metadata")
    new = puts.select(F.lit("put").alias("origin"), F.col("put_id").alias("origin_id"), "collection", "key",
                      promoted(m, "category", "string").alias("category"),
                      promoted(m, "score", "number").alias("score"),
                      promoted(m, "age", "integer").alias("age"),
                      *[promoted(m, n, k).alias(n) for n, k in EVOLVED.items()])
    return base.unionByName(new, allowMissingColumns=True)


DECLARED = {"category": "string", "price": "number", "tags": "string[]"}
DECLARED_COLLECTION = "catalog_items"


def declared_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Type catalog metadata by a declared schema; non-filterable keys stay only in JSON."""
    sp = specs(spark, root).where(F.col("collection") == DECLARED_COLLECTION)
    spec = sp.select("nonfilterable_keys").first()  # one spec row
    nonfilterable = list(spec[0] or []) if spec else []
    puts = (R.flatten_puts(_puts(spark, root))
            .where((F.col("collection") == DECLARED_COLLECTION) & is_object(F.col("metadata"))))
    return puts.select("put_id", *promote(F.col("metadata"), DECLARED, keep_names=nonfilterable))


def merge_metadata(spark: SparkSession, root: str) -> DataFrame:
    """One merged metadata object per stored row: JSON members overridden by typed columns."""
    return stored(spark, root).select("collection", "key", merged_json().alias("metadata"))


# Reference SQL (DuckDB) for flattened put records.
INGEST_RECORDS_SQL = """
SELECT DISTINCT ON (put_id) put_id, collection, key, coalesce(data.float32, data.vector) AS vector,
       coalesce(metadata, '{}') AS metadata
FROM vector_puts
"""

# Reference SQL (DuckDB) for last-write-wins upsert of the put batch into the stored rows.
UPSERT_VECTORS_SQL = """
WITH b AS (SELECT DISTINCT ON (put_id) put_id, collection, key, coalesce(data.float32, data.vector) AS vector,
                  received_at, request_id, position FROM vector_puts),
b2 AS (SELECT * FROM b WHERE key IS NOT NULL AND key <> '' AND vector IS NOT NULL),
w AS (SELECT collection, key, arg_max(put_id, (received_at, request_id, position, put_id)) AS put_id
      FROM b2 GROUP BY 1, 2)
SELECT s.collection, s.key, NULL::BIGINT AS put_id, s.vector FROM stored_vectors s
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.collection = s.collection AND w.key = s.key)
UNION ALL
SELECT w.collection, w.key, w.put_id, b2.vector FROM w JOIN b2 ON w.put_id = b2.put_id
"""

# Reference SQL (DuckDB) for per-request requested and removed counts of deletes.
DELETE_VECTORS_SQL = """
WITH firsts AS (SELECT collection, key, arg_min(request_id, (requested_at, request_id)) AS request_id
                FROM vector_deletes WHERE key IS NOT NULL GROUP BY 1, 2),
removed AS (SELECT f.request_id, count(*) AS removed FROM firsts f
            JOIN stored_vectors s ON s.collection = f.collection AND s.key = f.key GROUP BY 1),
req AS (SELECT request_id, count(DISTINCT (collection, key)) FILTER (WHERE key IS NOT NULL) AS requested
        FROM vector_deletes GROUP BY 1)
SELECT req.request_id, requested::BIGINT AS requested, coalesce(removed, 0)::BIGINT AS removed
FROM req LEFT JOIN removed USING (request_id)
"""

# Reference SQL (DuckDB) for dense per-collection ids of new records in arrival order.
ASSIGN_IDS_SQL = """
WITH b AS (SELECT DISTINCT ON (put_id) put_id, collection, key, coalesce(data.float32, data.vector) AS vector,
                  received_at, request_id, position FROM vector_puts),
n AS (SELECT collection, count(*) AS n FROM stored_vectors GROUP BY 1)
SELECT put_id, collection,
       (coalesce(n.n, 0) + row_number() OVER (PARTITION BY collection
                                              ORDER BY received_at, request_id, position, put_id) - 1)::BIGINT AS id
FROM b LEFT JOIN n USING (collection) WHERE key IS NOT NULL AND key <> '' AND vector IS NOT NULL
"""

# Reference SQL (DuckDB): every put record once, with its rejection reasons (empty when valid).
PUT_REASONS_CTE = """
WITH p AS (SELECT DISTINCT ON (put_id) put_id, request_id, position, collection, key,
                  coalesce(data.float32, data.vector) AS v, metadata, received_at FROM vector_puts),
first_dim AS (SELECT collection, arg_min(len(v), (received_at, request_id, position, put_id)) AS d
              FROM p WHERE v IS NOT NULL AND len(v) > 0 GROUP BY 1),
dims AS (SELECT coalesce(s.collection, f.collection) AS collection, coalesce(s.dimension, f.d) AS dim
         FROM vector_collections s FULL JOIN first_dim f ON s.collection = f.collection),
r AS (SELECT p.*, list_sort(list_filter([
        CASE WHEN key IS NULL OR key = '' THEN 'key_missing' END,
        CASE WHEN length(key) > 512 THEN 'key_too_long' END,
        CASE WHEN v IS NULL THEN 'vector_missing' END,
        CASE WHEN v IS NOT NULL AND len(v) = 0 THEN 'vector_empty' END,
        CASE WHEN v IS NOT NULL AND (dims.dim IS NULL OR len(v) <> dims.dim)
             THEN 'dimension_mismatch' END,
        CASE WHEN v IS NOT NULL AND len(list_filter(v, lambda x: x IS NULL OR NOT isfinite(x))) > 0
             THEN 'vector_not_finite' END,
        CASE WHEN metadata IS NOT NULL
                  AND coalesce(CASE WHEN json_valid(metadata) THEN json_type(metadata) END, '') NOT IN ('OBJECT', 'NULL')
             THEN 'metadata_invalid' END,
        CASE WHEN strlen(metadata) > 8192 THEN 'metadata_too_large' END,
        CASE WHEN CASE WHEN json_valid(metadata) AND json_type(CASE WHEN json_valid(metadata) THEN metadata END) = 'OBJECT'
                       THEN len(json_keys(CASE WHEN json_valid(metadata) THEN metadata END)) END > 50
             THEN 'metadata_too_many_keys' END
      ], lambda x: x IS NOT NULL)) AS reasons
      FROM p LEFT JOIN dims ON p.collection = dims.collection),
valid AS (SELECT * FROM r WHERE len(reasons) = 0)
"""

# Reference SQL (DuckDB) for the rejection reasons of every put record.
VALIDATE_VECTORS_SQL = PUT_REASONS_CTE + """
SELECT put_id, len(reasons) = 0 AS valid, reasons FROM r
"""

# Reference SQL (DuckDB) for the snapshot after applying valid puts: last valid put per key wins.
PUT_VECTORS_SQL = PUT_REASONS_CTE + """,
w AS (SELECT collection, key, arg_max(put_id, (received_at, request_id, position, put_id)) AS put_id
      FROM valid GROUP BY 1, 2)
SELECT s.collection, s.key, NULL::BIGINT AS put_id, s.vector FROM stored_vectors s
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.collection = s.collection AND w.key = s.key)
UNION ALL
SELECT w.collection, w.key, w.put_id, valid.v FROM w JOIN valid ON w.put_id = valid.put_id
"""

# Reference SQL (DuckDB) for the live keys of the replayed change log (stored rows, valid puts,
# deletes; by time, then stored < put < delete, then request and position).
LIVE_KEYS_SQL = PUT_REASONS_CTE + """,
changes AS (SELECT collection, key, written_at AS ts, 0 AS kind, NULL::BIGINT AS request_id,
                   NULL::INTEGER AS position, NULL::BIGINT AS put_id FROM stored_vectors
            UNION ALL SELECT collection, key, received_at, 1, request_id, position, put_id FROM valid
            UNION ALL SELECT collection, key, requested_at, 2, request_id, NULL, NULL
                      FROM vector_deletes WHERE key IS NOT NULL),
last AS (SELECT collection, key, arg_max({'kind': kind, 'put_id': put_id}, (ts, kind, request_id, position)) AS c
         FROM changes GROUP BY 1, 2)
SELECT collection, key, c.put_id AS put_id FROM last WHERE c.kind <> 2
"""

# Reference SQL (DuckDB) for stored rows followed by the unchecked put batch.
APPEND_VECTORS_SQL = """
SELECT 'stored' AS origin, row_id AS origin_id, collection, key, vector FROM stored_vectors
UNION ALL
SELECT 'put', put_id, collection, key, v FROM
  (SELECT DISTINCT ON (put_id) put_id, collection, key, coalesce(data.float32, data.vector) AS v FROM vector_puts)
WHERE key IS NOT NULL AND key <> '' AND v IS NOT NULL
"""
