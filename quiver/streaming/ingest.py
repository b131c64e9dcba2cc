"""Streaming ingest of staged slice rows into collections.

The stream reads slice rows from files with a declared schema (a file source, so a consumed
file is never read again, and the checkpoint lets a stopped query resume without loss). Each
micro-batch:

* validates rows against the collection's dimension and the metadata rules, writing invalid
  rows with their reasons to ``quarantine/batch=<id>``;
* appends valid rows, tagged with their slice order, to ``changes/batch=<id>`` per collection;
* writes a manifest row per collection to ``manifest/batch=<id>``: rows added in the batch, and
  rows pending until their collection, which has no spec, gets its dimension.

Every batch folder is written with overwrite, so a replayed micro-batch rewrites the same
rows and changes nothing. The live view is the last row per (collection, key) in slice order
over the stored snapshot plus all change rows, so batch boundaries never change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.operators import records as R
from quiver.session import path_exists

SLICE_ROW_SCHEMA = (
    "slice_file string, row_index int, collection string, key string, vec array<float>, meta string"
)


def slice_order() -> "F.Column":
    return F.struct(F.col("_origin"), F.col("slice_file"), F.col("row_index"))


def validate_slices(batch: DataFrame, dims: DataFrame) -> DataFrame:
    """Adds ``reasons``, ``valid`` and ``pending_dim`` to slice rows (meta null counts as {}).

    Rows of a collection with a spec are checked against its dimension. Rows of a collection
    without one pass the dimension check here (``pending_dim``); the live view checks them
    against the collection's first non-empty row over everything consumed.
    """
    joined = batch.join(dims, "collection", "left")
    has_spec = F.col("dimension").isNotNull()
    dim = F.when(has_spec, F.col("dimension")).otherwise(F.size("vec"))
    return (joined
            .withColumn("reasons", R.rejection_reasons(F.col("key"), F.col("vec"), F.col("meta"), dim,
                                                       object_required=True))
            .withColumn("valid", F.size("reasons") == 0)
            .withColumn("pending_dim", ~has_spec))


def _batch_writer(out: str, dims: DataFrame, index_dir: str | None = None):
    def write(batch: DataFrame, batch_id: int) -> None:
        checked = validate_slices(batch, dims).persist()
        try:
            (checked.where(~F.col("valid"))
             .select("slice_file", "row_index", "collection", "key", "reasons")
             .write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id}"))
            # first non-empty row of each collection without a spec, for its dimension
            (checked.where(F.col("pending_dim") & F.col("vec").isNotNull() & (F.size("vec") > 0))
             .groupBy("collection")
             .agg(F.min_by(F.size("vec"), F.struct("slice_file", "row_index")).alias("dim"),
                  F.min(F.struct("slice_file", "row_index")).alias("first"))
             .write.mode("overwrite").parquet(f"{out}/first_rows/batch={batch_id}"))
            good = checked.where("valid").select(
                "collection", "key", "slice_file", "row_index", F.col("vec").alias("vector"),
                F.coalesce("meta", F.lit("{}")).alias("meta"), "pending_dim")
            good.write.mode("overwrite").partitionBy("collection").parquet(f"{out}/changes/batch={batch_id}")
            (good.groupBy("collection")
             .agg(F.count_if(~F.col("pending_dim")).alias("rows_added"), F.count_if("pending_dim").alias("rows_pending"))
             .withColumn("batch_id", F.lit(batch_id))
             .write.mode("overwrite").parquet(f"{out}/manifest/batch={batch_id}"))
            if index_dir is not None:
                from quiver.operators.ann.build import add_to_indexes

                add_to_indexes(batch.sparkSession, index_dir,
                               good.where(~F.col("pending_dim")).select("collection", "key", "vector"), batch_id)
        finally:
            checked.unpersist()
    return write


def start(spark: SparkSession, source_glob: str, base_dir: str, dims: DataFrame, out: str, checkpoint: str,
          max_files_per_trigger: int | None = None, index_dir: str | None = None):
    """Start the ingest stream over files matching ``source_glob`` and return the query.

    With ``index_dir`` (a folder written by the index build job), each batch's rows are also
    added to the indexes built there.
    """
    reader = spark.readStream.schema(SLICE_ROW_SCHEMA).option("basePath", base_dir)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_glob)
    return (stream.writeStream.foreachBatch(_batch_writer(out, dims, index_dir))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def _changes(spark: SparkSession, out: str) -> DataFrame:
    """All change rows; ``fits`` tells whether a pending row has the dimension of its collection's first row."""
    firsts = (spark.read.parquet(f"{out}/first_rows").groupBy("collection")
              .agg(F.min_by("dim", "first").alias("_first_dim")))
    return (spark.read.parquet(f"{out}/changes").join(firsts, "collection", "left")
            .withColumn("fits", ~F.col("pending_dim") | F.coalesce(F.size("vector") == F.col("_first_dim"), F.lit(False))))


def late_rejections(spark: SparkSession, out: str) -> DataFrame:
    """Consumed rows whose collection has no spec and another dimension, like the quarantined rows of the batches."""
    return _changes(spark, out).where(~F.col("fits")).select(
        "slice_file", "row_index", "collection", "key", F.array(F.lit("dimension_mismatch")).alias("reasons"))


def live_rows(spark: SparkSession, stored: DataFrame, out: str) -> DataFrame:
    """The last row per (collection, key): stored rows first, then change rows in slice order."""
    base = stored.select("collection", "key", F.lit(0).alias("_origin"),
                         F.lit(None).cast("string").alias("slice_file"), F.lit(None).cast("int").alias("row_index"),
                         "vector")
    if not path_exists(spark, f"{out}/changes"):
        return base.drop("_origin")
    changes = _changes(spark, out).where("fits").select(
        "collection", "key", F.lit(1).alias("_origin"), "slice_file", "row_index", "vector")
    allrows = base.unionByName(changes)
    return R.last_per_key(allrows, ["collection", "key"], slice_order(), ["slice_file", "row_index", "vector"])
