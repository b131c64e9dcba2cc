"""Catalog jobs: create collections, describe them, count them, size their indexes, compact
and measure them."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.operators.records import MAX_DIMENSION, MIN_DIMENSION
from quiver.operators.store import create_collections, read_collections
from quiver.session import fresh_dir
from quiver.sources.tables import STORED_SCHEMA, read_table, specs, stored

METRICS = ("cosine", "euclidean")


def _counts(spark, root) -> DataFrame:
    return stored(spark, root).groupBy("collection").agg(F.count(F.lit(1)).alias("n"))


def _judged_specs(spark: SparkSession, root: str) -> DataFrame:
    """Every spec with its status: CREATED (dimension 1..4096, metric cosine or euclidean) or ERROR."""
    valid = F.col("dimension").between(MIN_DIMENSION, MAX_DIMENSION) & F.col("metric").isin(*METRICS)
    return specs(spark, root).select(
        "collection", F.col("dimension").cast("int"), "metric", F.coalesce("index_type", F.lit("AUTO")).alias("index_type"),
        F.when(valid, "CREATED").otherwise("ERROR").alias("status"), "index_params", "nonfilterable_keys", "created_at")


def create_collection(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One status per spec: CREATED (dimension 1..4096, metric cosine or euclidean) or ERROR.

    Writes the created specs and an empty, partitioned collection table; refuses to run when a
    created name already exists in the target catalog.
    """
    judged = _judged_specs(spark, root)
    create_collections(spark, judged.where("status = 'CREATED'").drop("status"), out or fresh_dir(spark, "catalog"))
    return judged.select("collection", "dimension", "metric", "index_type", "status")


def overwrite_collections(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Creates every spec's collection anew in a copy of the stored ones, and counts the rows dropped and left.

    A valid spec leaves its collection empty; an invalid one leaves an existing collection as it
    was. Collections without a spec are copied and not listed.
    """
    out = out or fresh_dir(spark, "catalogs")
    before, after = f"{out}/before", f"{out}/after"
    stored(spark, root).write.partitionBy("collection").parquet(f"{before}/collections")
    judged = _judged_specs(spark, root)
    create_collections(spark, judged.where("status = 'CREATED'").drop("status"), after, replaces=before)
    left = read_collections(spark, after).groupBy("collection").agg(F.count(F.lit(1)).alias("left"))
    remaining = F.coalesce("left", F.lit(0))
    return (judged.join(_counts(spark, root), "collection", "left").join(left, "collection", "left")
            .select("collection", "status", (F.coalesce("n", F.lit(0)) - remaining).alias("dropped_rows"),
                    remaining.alias("remaining_rows")))


def collection_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per spec: stored rows, rows deleted after they were written, and rows still alive."""
    dels = (read_table(spark, root, "vector_deletes").where(F.col("key").isNotNull())
            .groupBy("collection", "key").agg(F.max("requested_at").alias("_last_delete")))
    rows = stored(spark, root).select("collection", "key", "written_at").join(dels, ["collection", "key"], "left")
    per = rows.groupBy("collection").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("_last_delete") > F.col("written_at")).alias("deleted_count"))
    return (specs(spark, root).select("collection", F.col("dimension").cast("int"), "metric")
            .join(per, "collection", "left")
            .select("collection", "dimension", "metric",
                    F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
                    F.coalesce("deleted_count", F.lit(0)).cast("bigint").alias("deleted_count"))
            .withColumn("alive_count", F.col("row_count") - F.col("deleted_count")))


def collection_inventory(spark: SparkSession, root: str, prefix: str | None = None) -> DataFrame:
    """Specs sorted by name with dimension, data type, metric, creation time and vector count;
    optionally only names starting with ``prefix`` (an exact name describes one collection)."""
    from pyspark.sql import Window

    sp = specs(spark, root)
    if prefix is not None:
        sp = sp.where(F.col("collection").startswith(prefix))
    inv = (sp.join(_counts(spark, root), "collection", "left")
           .select("collection", F.col("dimension").cast("int"), F.lit("float32").alias("data_type"), "metric",
                   "created_at", F.coalesce("n", F.lit(0)).cast("bigint").alias("vector_count")))
    # one row per spec: the catalog is small, so ranking it in one window is fine
    return inv.withColumn("rank", F.row_number().over(Window.orderBy(F.col("collection").cast("binary")))).select(
        F.col("rank").cast("int"), "collection", "dimension", "data_type", "metric", "created_at", "vector_count")


def index_sizing(spark: SparkSession, root: str) -> DataFrame:
    """The index each sizing preset chooses per collection, with its parameters."""
    from quiver.operators.ann.sizing import preset_choices

    base = specs(spark, root).join(_counts(spark, root), "collection", "left").select(
        "collection", F.coalesce("n", F.lit(0)).alias("n"), F.col("dimension").alias("d"))
    return preset_choices(base)


def build_index(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Idempotent build job over every spec; see ``quiver.operators.ann.build``."""
    from quiver.operators.ann.build import build_indexes

    out = out or fresh_dir(spark, "indexes")
    return build_indexes(spark, specs(spark, root), stored(spark, root), out)


def compact_collection(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rewrite every collection into a new folder clustered by key; content is unchanged."""
    from quiver.operators.store import compact

    out = out or fresh_dir(spark, "compacted")
    compact(stored(spark, root), out)
    return spark.read.schema(_compacted_schema()).parquet(out).select(
        "row_id", "collection", "key", "vector", "metadata_json", "category", "score", "published_date",
        "is_public", "age", "written_at")


def _compacted_schema() -> str:
    return STORED_SCHEMA


SCAN_COLLECTION = "photo_tiles"


def scan_collection(spark: SparkSession, root: str, collection: str = SCAN_COLLECTION) -> DataFrame:
    """All stored rows of one collection with the stored schema."""
    return (stored(spark, root).where(F.col("collection") == collection)
            .select("key", "vector", "metadata_json", "category", "score", "published_date", "is_public", "age"))


def storage_footprint(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stored bytes per collection (zstd Parquet, clustered by key) against 4 x rows x dimension."""
    from quiver.operators.store import compact

    out = out or fresh_dir(spark, "footprint")
    compact(stored(spark, root), out)
    files = (spark.read.parquet(out).select("collection", "_metadata.file_path", "_metadata.file_size")
             .distinct().groupBy("collection").agg(F.sum("file_size").alias("stored_bytes")))
    rows = stored(spark, root).groupBy("collection").agg(F.count(F.lit(1)).alias("rows"))
    sp = specs(spark, root).select("collection", "dimension")
    return (rows.join(sp, "collection", "left").join(files, "collection", "left")
            .select("collection", F.col("rows").cast("bigint"), F.col("dimension").cast("int"),
                    F.col("stored_bytes").cast("bigint"),
                    (F.lit(4) * F.col("rows") * F.col("dimension")).cast("bigint").alias("raw_bytes"))
            .withColumn("ratio", F.col("stored_bytes") / F.col("raw_bytes")))


# Reference SQL (DuckDB) for the rows that creating every valid spec anew drops and leaves.
OVERWRITE_COLLECTIONS_SQL = """
WITH s AS (SELECT collection, dimension BETWEEN 1 AND 4096
                  AND lower(coalesce(distance_metric, 'cosine')) IN ('cosine', 'euclidean') AS valid FROM vector_collections),
n AS (SELECT collection, count(*) AS n FROM stored_vectors GROUP BY 1)
SELECT collection, CASE WHEN valid THEN 'CREATED' ELSE 'ERROR' END AS status,
       CASE WHEN valid THEN coalesce(n, 0) ELSE 0 END::BIGINT AS dropped_rows,
       CASE WHEN valid THEN 0 ELSE coalesce(n, 0) END::BIGINT AS remaining_rows
FROM s LEFT JOIN n USING (collection)
"""

# Reference SQL (DuckDB) for stored, deleted-after-write and alive rows per spec.
COLLECTION_STATS_SQL = """
WITH d AS (SELECT collection, key, max(requested_at) AS last_delete FROM vector_deletes
           WHERE key IS NOT NULL GROUP BY 1, 2),
r AS (SELECT s.collection, count(*) AS row_count,
             count(*) FILTER (WHERE d.last_delete > s.written_at) AS deleted_count
      FROM stored_vectors s LEFT JOIN d ON s.collection = d.collection AND s.key = d.key GROUP BY 1)
SELECT c.collection, CAST(c.dimension AS INTEGER) AS dimension,
       lower(coalesce(c.distance_metric, 'cosine')) AS metric,
       coalesce(r.row_count, 0)::BIGINT AS row_count, coalesce(r.deleted_count, 0)::BIGINT AS deleted_count,
       (coalesce(r.row_count, 0) - coalesce(r.deleted_count, 0))::BIGINT AS alive_count
FROM vector_collections c LEFT JOIN r ON c.collection = r.collection
"""

# Reference SQL (DuckDB) for the index each sizing preset chooses.
INDEX_SIZING_SQL = """
WITH n AS (SELECT c.collection, coalesce(s.n, 0) AS n, c.dimension AS d FROM vector_collections c
           LEFT JOIN (SELECT collection, count(*) AS n FROM stored_vectors GROUP BY 1) s USING (collection)),
p AS (SELECT collection, 'auto' AS preset,
             CASE WHEN n >= 200000 AND d >= 256 THEN 'IVF_PQ' ELSE 'HNSW' END AS choice,
             greatest(256, floor(2 * sqrt(n)))::INTEGER AS nlist, greatest(8, d // 8)::INTEGER AS m FROM n
      UNION ALL SELECT collection, 'hybrid', CASE WHEN n < 10000 THEN 'HNSW' ELSE 'IVF_PQ' END, 1024, 16 FROM n
      UNION ALL SELECT collection, 'threshold', CASE WHEN n < 50000 THEN 'NONE' ELSE 'IVF_PQ' END, 256, 16 FROM n)
SELECT collection, preset, choice,
       (CASE WHEN choice = 'IVF_PQ' THEN nlist END)::INTEGER AS nlist,
       (CASE WHEN choice = 'IVF_PQ' THEN m END)::INTEGER AS m,
       (CASE WHEN choice = 'IVF_PQ' THEN 8 END)::INTEGER AS nbits
FROM p
"""

# Reference SQL (DuckDB) for one stored collection.
SCAN_COLLECTION_SQL = """
SELECT key, vector, metadata_json, category, score, published_date, is_public, age
FROM stored_vectors WHERE collection = 'photo_tiles'
"""


def vector_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per collection with stored rows: how many vectors have the wrong dimension for the spec,
    a null, NaN or infinite element, all zeros, or an exact copy in another row of the same
    collection. Copies are found by grouping on the vector itself (a partial aggregate), so a
    vector repeated across a third of all rows is still counted map-side."""
    from quiver.functions import vectors as V

    rows = stored(spark, root).join(specs(spark, root).select("collection", "dimension"), "collection", "left")
    flags = rows.select(
        "collection", "vector",
        (F.col("dimension").isNotNull() & (F.size("vector") != F.col("dimension"))).alias("wrong_dim"),
        (~V.is_finite_vector("vector")).alias("non_finite"),
        (V.is_finite_vector("vector") & (F.size("vector") > 0) & F.forall("vector", lambda x: x == 0)).alias("zero"))
    per = flags.groupBy("collection").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("wrong_dim").alias("wrong_dimension"),
        F.count_if("non_finite").alias("non_finite"),
        F.count_if("zero").alias("zero_vectors"))
    copies = (flags.groupBy("collection", "vector").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
              .groupBy("collection").agg(F.sum("n").alias("duplicate_rows")))
    return (per.join(copies, "collection", "left")
            .select("collection", F.col("rows").cast("bigint"), F.col("wrong_dimension").cast("bigint"),
                    F.col("non_finite").cast("bigint"), F.col("zero_vectors").cast("bigint"),
                    F.coalesce("duplicate_rows", F.lit(0)).cast("bigint").alias("duplicate_rows")))


# Reference SQL (DuckDB) for the per-collection vector quality counts.
VECTOR_QUALITY_REPORT_SQL = """
WITH r AS (SELECT s.collection, s.vector, c.dimension,
                  len(list_filter(s.vector, lambda x: x IS NULL OR NOT isfinite(x))) > 0 AS non_finite
           FROM stored_vectors s LEFT JOIN vector_collections c ON s.collection = c.collection),
per AS (SELECT collection, count(*) AS rows,
               count(*) FILTER (WHERE dimension IS NOT NULL AND len(vector) <> dimension) AS wrong_dimension,
               count(*) FILTER (WHERE non_finite) AS non_finite,
               count(*) FILTER (WHERE NOT non_finite AND len(vector) > 0
                                AND len(list_filter(vector, lambda x: x <> 0)) = 0) AS zero_vectors
        FROM r GROUP BY 1),
dup AS (SELECT collection, sum(n) AS duplicate_rows FROM
          (SELECT collection, vector, count(*) AS n FROM stored_vectors GROUP BY 1, 2 HAVING count(*) > 1)
        GROUP BY 1)
SELECT per.collection, rows::BIGINT AS rows, wrong_dimension::BIGINT AS wrong_dimension,
       non_finite::BIGINT AS non_finite, zero_vectors::BIGINT AS zero_vectors,
       coalesce(dup.duplicate_rows, 0)::BIGINT AS duplicate_rows
FROM per LEFT JOIN dup ON per.collection = dup.collection
"""


def metadata_key_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per collection and metadata key: how many stored rows carry a non-null value for it in the
    merged metadata object, the share of the collection's rows, and whether it is a typed
    column. Keys are counted with one explode and a partial aggregate, so a key present in
    every row is combined map-side."""
    from quiver.functions.json_values import merged_members
    from quiver.sources.tables import TYPED_COLUMNS

    rows = stored(spark, root)
    per_key = (rows.select("collection", F.explode(F.map_keys(merged_members())).alias("metadata_key"))
               .groupBy("collection", "metadata_key").agg(F.count(F.lit(1)).alias("rows_with_key")))
    return (per_key.join(_counts(spark, root), "collection")
            .select("collection", "metadata_key", F.col("rows_with_key").cast("bigint"),
                    (F.col("rows_with_key") / F.col("n")).alias("share"),
                    F.col("metadata_key").isin(*TYPED_COLUMNS).alias("typed")))


# Reference SQL (DuckDB) for metadata key coverage: JSON members with non-null values and
# non-null typed columns, each key counted once per row.
METADATA_KEY_COVERAGE_SQL = """
WITH j AS (SELECT row_id, collection, metadata_json AS m FROM stored_vectors WHERE json_valid(metadata_json)),
members AS (SELECT row_id, collection, k AS metadata_key
            FROM (SELECT row_id, collection, m, unnest(json_keys(m)) AS k FROM j)
            WHERE json_type(json_extract(m, '$."' || k || '"')) <> 'NULL'),
typed AS (SELECT row_id, collection, 'category' AS metadata_key FROM stored_vectors WHERE category IS NOT NULL
          UNION ALL SELECT row_id, collection, 'score' FROM stored_vectors WHERE score IS NOT NULL
          UNION ALL SELECT row_id, collection, 'published_date' FROM stored_vectors WHERE published_date IS NOT NULL
          UNION ALL SELECT row_id, collection, 'is_public' FROM stored_vectors WHERE is_public IS NOT NULL
          UNION ALL SELECT row_id, collection, 'age' FROM stored_vectors WHERE age IS NOT NULL),
allk AS (SELECT DISTINCT row_id, collection, metadata_key FROM (SELECT * FROM members UNION ALL SELECT * FROM typed)),
n AS (SELECT collection, count(*) AS n FROM stored_vectors GROUP BY 1)
SELECT a.collection, a.metadata_key, count(*)::BIGINT AS rows_with_key, count(*) / any_value(n.n) AS share,
       a.metadata_key IN ('category', 'score', 'published_date', 'is_public', 'age') AS typed
FROM allk a JOIN n ON a.collection = n.collection GROUP BY a.collection, a.metadata_key
"""
