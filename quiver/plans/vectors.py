"""Vector math and single-query search jobs over one stored collection.

The query vector is a stored row's vector, fetched once (one row) and used as a literal, so
scoring every row is a single projection over the scan with no join or shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.functions import filters as FL
from quiver.functions import vectors as V
from quiver.operators import knn
from quiver.sources.tables import stored

CATALOG = "catalog_items"
CATALOG_QUERY_KEY = "sku-000-0000000"
TILES = "photo_tiles"
TILES_QUERY_KEY = "tile:000:0000001"


def _collection(spark: SparkSession, root: str, name: str) -> DataFrame:
    return stored(spark, root).where(F.col("collection") == name)


def _stored_query(rows: DataFrame, key: str):
    return knn.query_vector(rows.where(F.col("key") == key), "vector")


def _lit_vector(q: list[float]):
    return F.lit(q).cast("array<double>")


def normalize_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every stored vector scaled to unit length (x / (|x| + 1e-9)); zero vectors stay zero."""
    return stored(spark, root).select("collection", "key", V.normalize("vector").alias("unit"))


def _score_all(spark, root, name, key, fn, out: str) -> DataFrame:
    rows = _collection(spark, root, name)
    q = _stored_query(rows, key)
    if q is None:
        return spark.createDataFrame([], f"key string, {out} double")
    return rows.select("key", fn("vector", _lit_vector(q)).alias(out))


def inner_product(spark: SparkSession, root: str) -> DataFrame:
    """Dot product of every catalog vector with the catalog's query row."""
    return _score_all(spark, root, CATALOG, CATALOG_QUERY_KEY, V.dot, "score")


def cosine_distance(spark: SparkSession, root: str) -> DataFrame:
    """Cosine distance of every catalog vector to the catalog's query row."""
    return _score_all(spark, root, CATALOG, CATALOG_QUERY_KEY, V.cosine_distance, "distance")


def euclidean_distance(spark: SparkSession, root: str) -> DataFrame:
    """Squared euclidean distance of every tile vector to the tiles' query row."""
    return _score_all(spark, root, TILES, TILES_QUERY_KEY, V.squared_l2, "distance")


def _knn(spark, root, where=None, k: int = 10) -> DataFrame:
    rows = _collection(spark, root, CATALOG)
    q = _stored_query(rows, CATALOG_QUERY_KEY)
    if q is None:
        return spark.createDataFrame([], "rank int, key string, distance double")
    cand = rows if where is None else rows.where(where)
    scored = cand.select("key", knn.distance_to(cand, q, "cosine").alias("distance"))
    return knn.top_k(scored, k).select(F.col("rank").cast("int"), "key", "distance")


def knn_exact(spark: SparkSession, root: str) -> DataFrame:
    """The 10 catalog rows nearest to the query row by cosine (the query row included)."""
    return _knn(spark, root)


def knn_filtered(spark: SparkSession, root: str) -> DataFrame:
    """Filter first (category 'garden' and score > 0.5), then the 10 nearest matches."""
    flt = {"operator": "and", "conditions": [
        {"operator": "equals", "metadata_key": "category", "value": "garden"},
        {"operator": "greater_than", "metadata_key": "score", "value": 0.5},
    ]}
    return _knn(spark, root, FL.to_column(flt))


# Reference SQL (DuckDB) for the 10 nearest catalog rows to the catalog's query row.
KNN_EXACT_SQL = """
WITH c AS (SELECT key, vector::DOUBLE[] AS x FROM stored_vectors WHERE collection = 'catalog_items'),
q AS (SELECT x AS v FROM c WHERE key = 'sku-000-0000000'),
d AS (SELECT key, 1 - list_dot_product(x, v)
        / (sqrt(list_dot_product(x, x)) * sqrt(list_dot_product(v, v)) + 1e-12) AS distance
      FROM c, q WHERE len(x) = len(v))
SELECT CAST(row_number() OVER (ORDER BY distance, key) AS INTEGER) AS rank, key, distance
FROM d QUALIFY rank <= 10
"""
