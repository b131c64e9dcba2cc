"""Dense, gap-free ids per group in a global order, without a single-partition window.

Rows are range-partitioned by (group, order) and sorted inside each partition; the result is
checkpointed so ids stay stable if a task is retried. Each partition's rows of one group are
contiguous, so a small table of per-(partition, group) counts gives each block its offset, and
``monotonically_increasing_id`` gives each row its place inside its partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quiver.session import shared_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row's place in its partition in the low 33 bits


def dense_ids(df: DataFrame, group: str, order: list[str], partitions: int | None = None) -> DataFrame:
    """Adds ``_idx``: 0, 1, 2, ... per ``group`` value following ``order``."""
    spark = df.sparkSession
    shared_root(spark)  # makes sure a checkpoint folder exists
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, group, *order)
              .sortWithinPartitions(group, *order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id().bitwiseAND((1 << _LOCAL_BITS) - 1)))
    ranged = ranged.checkpoint(eager=True)
    blocks = ranged.groupBy("_pid", group).agg(F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_cnt"))
    w = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_cnt").over(w), F.lit(0)))
    return (ranged.join(blocks.select("_pid", group, "_first", "_offset"), ["_pid", group])
            .withColumn("_idx", F.col("_offset") + F.col("_local") - F.col("_first"))
            .drop("_pid", "_local", "_first", "_offset"))
