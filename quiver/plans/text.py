"""Text jobs: embed source texts into their collections, and answer text search requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.functions.embed import embed_column
from quiver.functions.metadata import promote
from quiver.operators import batch_search
from quiver.operators import writes as W
from quiver.operators.records import last_per_key
from quiver.session import fresh_dir
from quiver.sources.tables import read_table, specs, stored


def embed_and_load(spark: SparkSession, root: str, out: str | None = None, embedder=None) -> DataFrame:
    """Embed the latest non-blank text per (collection, key) and upsert it with its metadata.

    Writes the skipped (blank) texts and the new collection snapshot under ``out``; returns
    collection, key, text_id and vector of the embedded rows.
    """
    out = out or fresh_dir(spark, "embed-load")
    texts = read_table(spark, root, "source_texts")
    blank = F.col("body").isNull() | ~F.col("body").rlike(r"\S")
    texts.where(blank).select("text_id", "collection", "key").write.mode("errorifexists").parquet(f"{out}/skipped")
    latest = last_per_key(texts.where(~blank), ["collection", "key"], F.struct("updated_at", "text_id"),
                          ["text_id", "body", "metadata", "updated_at"])
    dims = specs(spark, root).select("collection", "dimension")
    emb = (latest.join(dims, "collection")
           .select("collection", "key", "text_id", embed_column(F.col("body"), F.col("dimension"), embedder).alias("vector"),
                   *promote(F.col("metadata")), F.col("updated_at").alias("written_at")))
    emb.write.mode("errorifexists").parquet(f"{out}/embedded")
    embedded = spark.read.parquet(f"{out}/embedded")
    base = stored(spark, root).select("collection", "key", "vector", "metadata_json", "category", "score",
                                      "published_date", "is_public", "age", "written_at")
    batch = embedded.drop("text_id").withColumn("_seq", F.lit(1))
    snapshot = W.upsert(base, batch, F.col("_seq"), ["vector", "metadata_json", "category", "score",
                                                     "published_date", "is_public", "age", "written_at"])
    snapshot.write.mode("errorifexists").partitionBy("collection").parquet(f"{out}/collections")
    return embedded.select("collection", "key", "text_id", "vector")


def text_search(spark: SparkSession, root: str, embedder=None) -> DataFrame:
    """Embed each valid text-only request with its collection's dimension and return its
    filtered top_k stored rows by the collection's metric."""
    from quiver.plans.requests import answerable_requests, filter_text

    checked = answerable_requests(spark, root, "text")
    q = checked.select(F.col("query_id").alias("qid"), "collection",
                       embed_column(F.col("query_text"), F.col("dimension"), embedder).alias("qvec"),
                       "metric", "k", filter_text(F.col("filter")).alias("filter"))
    q = q.checkpoint(eager=True)  # each text is embedded once, though the join reads q twice
    from quiver.functions.json_values import merged_json

    rows = stored(spark, root).select("collection", "key", "vector", merged_json().alias("metadata"))
    hits = batch_search.search(q, rows, filter_col="filter", meta_col="metadata")
    return hits.select(F.col("qid").alias("query_id"), F.col("rank").cast("int"), "key", "distance")
