"""Keyed writes on collections: append, last-write-wins upsert, deletes and tombstones.

Collections here are DataFrames keyed by (collection, key). Every write is expressed as joins
and partial aggregates so that a key with many changes is combined map-side, and every written
table goes to a new folder: a job never overwrites the folder it reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quiver.functions.json_values import merged_json
from quiver.operators.records import last_per_key
from quiver.session import shared_root
from quiver.sources.tables import TYPED_COLUMNS

KEYS = ["collection", "key"]


def append(base: DataFrame, batch: DataFrame) -> DataFrame:
    """All rows of both, keys may repeat (UNION ALL by name)."""
    return base.unionByName(batch, allowMissingColumns=True)


def upsert(base: DataFrame, batch: DataFrame, order: Column, payload: list[str], keys=KEYS) -> DataFrame:
    """Last write per key wins, also within the batch; batch rows replace base rows entirely.

    ``order`` ranks batch rows (greatest wins); ``payload`` lists the batch columns kept.
    """
    winners = last_per_key(batch, list(keys), order, payload)
    kept = base.join(winners.select(*keys), list(keys), "left_anti")
    return kept.unionByName(winners, allowMissingColumns=True)


def first_deleter(deletes: DataFrame, order: Column, keys=KEYS) -> DataFrame:
    """Per named key, the delete row that comes first in ``order`` (null keys ignored)."""
    d = deletes.where(F.col("key").isNotNull())
    return d.groupBy(*keys).agg(F.min_by(F.col("request_id"), order).alias("request_id"))


def delete(base: DataFrame, deletes: DataFrame, keys=KEYS) -> DataFrame:
    """Base rows whose key is not named by any delete; unknown keys are no-ops."""
    named = deletes.where(F.col("key").isNotNull()).select(*keys).distinct()
    return base.join(named, list(keys), "left_anti")


# Change kinds in replay order for equal timestamps: stored rows, then puts, then deletes.
STORED, PUT, DELETE = 0, 1, 2


def replay(stored: DataFrame, puts: DataFrame, deletes: DataFrame) -> DataFrame:
    """Replay a change log with tombstones and return the live keys.

    ``stored``: collection, key, written_at. ``puts`` (valid only): collection, key, put_id,
    received_at, request_id, position. ``deletes``: collection, key, requested_at, request_id.
    Changes order by time, then stored < put < delete, then request_id and position. A key is
    live when its last change is not a delete. Returns collection, key, put_id (null when the
    stored row is the last change).
    """
    log = changes(stored, puts, deletes)
    return live_from_changes(log)


def changes(stored: DataFrame, puts: DataFrame, deletes: DataFrame) -> DataFrame:
    """The change log as rows: collection, key, ts, kind, request_id, position, put_id."""
    null_long = F.lit(None).cast("bigint")
    s = stored.select("collection", "key", F.col("written_at").alias("ts"), F.lit(STORED).alias("kind"),
                      null_long.alias("request_id"), F.lit(None).cast("int").alias("position"),
                      null_long.alias("put_id"))
    p = puts.select("collection", "key", F.col("received_at").alias("ts"), F.lit(PUT).alias("kind"),
                    "request_id", "position", "put_id")
    d = deletes.where(F.col("key").isNotNull()).select(
        "collection", "key", F.col("requested_at").alias("ts"), F.lit(DELETE).alias("kind"),
        "request_id", F.lit(None).cast("int").alias("position"), null_long.alias("put_id"))
    return s.unionByName(p).unionByName(d)


def change_order() -> Column:
    return F.struct("ts", "kind", "request_id", "position")


def live_from_changes(log: DataFrame) -> DataFrame:
    last = last_per_key(log, KEYS, change_order(), ["kind", "put_id", "ts", "request_id", "position"])
    return last.where(F.col("kind") != DELETE).select("collection", "key", "put_id")


def versions(log: DataFrame) -> DataFrame:
    """Every state that a key was ever in: collection, key, put_id, and the times it held ``since`` and ``until``.

    ``until`` is the time of the key's next change, which already counts then; null if there is none.
    """
    until = F.lead("ts").over(Window.partitionBy(*KEYS).orderBy(change_order()))
    return log.withColumn("until", until).where(F.col("kind") != DELETE).select(*KEYS, "put_id", F.col("ts").alias("since"), "until")


def numbered_versions(log: DataFrame) -> DataFrame:
    """Every write of the change log with its ``version`` (from 1 per key), and ``valid_to`` and ``ended_by`` of the key's next change.

    ``log``: collection, key, ts, kind, request_id, position, and ``id`` for the last ties. The log is
    sorted over all tasks, so that a key with very many changes is spread over several: each part of
    it is numbered by itself, and goes on from what the parts before it hold.
    """
    order = ["ts", "kind", "request_id", "position", "id"]
    shared_root(log.sparkSession)
    parted = log.repartitionByRange(*KEYS, *order).withColumn("part", F.spark_partition_id()).checkpoint()
    own = Window.partitionBy("part", *KEYS).orderBy(*order)
    change, write = F.struct("ts", "kind"), F.col("kind") != DELETE
    numbered = parted.withColumn("next", F.lead(change).over(own)).withColumn("place", F.sum(write.cast("int")).over(own))
    parts = parted.groupBy("part", *KEYS).agg(F.min_by(change, F.struct(*order)).alias("first"), F.count_if(write).alias("writes"))
    by_key = Window.partitionBy(*KEYS).orderBy("part")  # at most one row per task and key
    parts = parts.select("part", *KEYS, F.lead("first").over(by_key).alias("following"),
                         F.coalesce(F.sum("writes").over(by_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    after = F.coalesce("next", "following")
    return numbered.where(write).join(parts, ["part", *KEYS]).select(
        *KEYS, "ts", "kind", "id", (F.col("before") + F.col("place")).cast("int").alias("version"), after["ts"].alias("valid_to"),
        F.when(after["kind"] == DELETE, "delete").when(after["kind"].isNotNull(), "write").alias("ended_by"))


def with_data(live: DataFrame, stored: DataFrame, puts: DataFrame) -> DataFrame:
    """Live keys (collection, key, put_id, and any more columns) with the vector and the metadata of their last change.

    ``puts`` has one row per put_id. Metadata is a JSON object without null members, or null. The
    replay itself moves keys only; vectors and metadata are read, and merged, for the changes that won.
    """
    by_put = puts.select("put_id", "vector", "metadata")
    by_key = stored.select(*KEYS, "vector", "metadata_json", *TYPED_COLUMNS)
    columns = [*live.columns, F.col("vector").cast("array<float>").alias("vector")]
    return (live.where(F.col("put_id").isNotNull()).join(by_put, "put_id").select(*columns, merged_json("metadata", {}).alias("metadata"))
            .unionByName(live.where(F.col("put_id").isNull()).join(by_key, KEYS).select(*columns, merged_json().alias("metadata"))))
