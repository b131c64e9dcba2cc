"""Live collections maintained from put and delete streams.

Two file-source streams (puts and deletes) append their rows, per micro-batch, to
``puts/batch=<id>`` and ``deletes/batch=<id>`` with overwrite, so a replayed batch rewrites
the same folder and changes nothing. Checkpoints let a stopped stream resume without loss.
The live view replays the stored snapshot plus every appended change (puts deduplicated by
``put_id`` across batches, validated against the collection dimensions of the whole log) and
is written per collection; it equals the batch replay whatever the batch boundaries were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quiver.operators import records as R
from quiver.operators import writes as W
from quiver.session import path_exists


def _appender(folder: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")
    return write


def start(spark: SparkSession, schema, source_glob: str, base_dir: str, folder: str, checkpoint: str,
          max_files_per_trigger: int | None = None):
    reader = spark.readStream.schema(schema).option("basePath", base_dir)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (reader.parquet(source_glob).writeStream.foreachBatch(_appender(folder))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def live_rows(spark: SparkSession, stored: DataFrame, specs: DataFrame, out: str, put_schema, delete_schema) -> DataFrame:
    """Replay stored rows and every appended change; returns collection, key, put_id, vector, metadata."""
    puts = (spark.read.schema(put_schema).parquet(f"{out}/puts") if path_exists(spark, f"{out}/puts")
            else spark.createDataFrame([], put_schema))
    dels = (spark.read.schema(delete_schema).parquet(f"{out}/deletes") if path_exists(spark, f"{out}/deletes")
            else spark.createDataFrame([], delete_schema))
    valid = R.validated_puts(puts, specs).where("valid")
    return W.with_data(W.replay(stored, valid, dels), stored, valid)
