"""Token ids of documents as raw binary shards, with a minimal perfect hash index over their keys.

A shard file holds, for each of its documents, the ids as little-endian unsigned integers, the end
id last. Behind them stands the footer: the documents' keys and numbers of ids, then the number of
documents. Shards in order of their names hold the documents in ascending order of their keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quiver.llm.arrow import checkpointed
from quiver.llm.word_ids import encoder, id_kind
from quiver.session import ship_package

#: Keys in a bucket of the index, about.
BUCKET = 4096
#: Stands for a null key in a footer.
NULL = np.iinfo(np.int64).min
FOOTER = np.dtype([("key", "<i8"), ("count", "<i8")])


def write_shards(docs: DataFrame, vocabulary: str, path: str, end_id: int = 1) -> None:
    """Encodes every whole text and writes the ids, each document's followed by ``end_id``, in order of ``doc_id``.

    ``vocabulary`` is the JSON text of a ``tokenizers`` file, taken without special tokens. Null
    and empty texts have the end id only. Null keys come first; rows that share a key are kept,
    one after another. Spark's own writer commits the files, so tasks can be repeated safely; the
    end ids are its row separators.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared, kind = spark.sparkContext.broadcast(vocabulary), id_kind(vocabulary)
    end = np.array([end_id], kind).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        footer = []
        for batch in batches:
            for start in range(0, batch.num_rows, 250):
                some = batch.slice(start, 250)
                ids = encoder(shared.value, kind).encode(some.column(1).to_pylist())
                rows = np.empty(len(ids), FOOTER)
                rows["key"] = some.column(0).fill_null(NULL).to_numpy()
                rows["count"] = [len(x) // len(end) + 1 for x in ids]
                footer.append(rows)
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary())], names=["ids"])
        if footer:
            size = np.array([sum(map(len, footer))], "<i8")
            last = b"".join(x.tobytes() for x in footer) + size.tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([last], pa.binary())], names=["ids"])

    encoded = docs.select("doc_id", "text").orderBy("doc_id").mapInArrow(encode, "ids binary")
    encoded.select(F.col("ids").cast("string")).write.option("lineSep", end.decode("latin-1")).text(path)


def read_shards(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """``shard`` (file name), ``doc_id``, ``nth`` (from 0, of rows that share a key), ``position`` and ``ids``.

    ``position`` is the document's first id's place in the shard. A shard is read by one task.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    files = files.where("length > 0").select(F.element_at(F.split("path", "/"), -1).alias("shard"), "content")
    width = np.dtype(kind).itemsize

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch.column(0), batch.column(1)):
                data = content.as_buffer()
                end = data.size - width - 8
                size = int(np.frombuffer(data, "<i8", 1, end)[0])
                rows = np.frombuffer(data, FOOTER, size, end - size * FOOTER.itemsize)
                stops = np.cumsum(rows["count"])
                ids = np.frombuffer(data, kind, int(stops[-1]))
                first = np.concatenate([[True], rows["key"][1:] != rows["key"][:-1]])
                nth = np.arange(size) - np.maximum.accumulate(np.where(first, np.arange(size), 0))
                for i in range(0, size, 1000):
                    part, stop = rows[i : i + 1000], stops[i : i + 1000]
                    start = int(stop[0] - part["count"][0])
                    offsets = np.concatenate([[0], stop - start]).astype(np.int32)
                    values = pa.array(ids[start : int(stop[-1])].astype(np.int32))
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([shard.as_py()] * len(part), pa.string()),
                            pa.array(part["key"], mask=part["key"] == NULL),
                            pa.array(nth[i : i + 1000], pa.int64()),
                            pa.array(stop - part["count"], pa.int64()),
                            pa.ListArray.from_arrays(pa.array(offsets), values),
                        ],
                        names=["shard", "doc_id", "nth", "position", "ids"],
                    )

    return files.mapInArrow(read, "shard string, doc_id bigint, nth bigint, position bigint, ids array<int>")


def mixed(keys: np.ndarray, seed: np.ndarray | int) -> np.ndarray:
    """Another 64-bit hash of each key for each seed."""
    x = keys ^ (np.asarray(seed, np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(0x9E3779B97F4A7C15))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def perfect_hash(keys: np.ndarray) -> np.ndarray:
    """Seeds that give every one of the distinct keys a slot of its own among as many slots.

    Keys are grouped; large groups first, each gets the first seed under which all its keys fall
    on free slots. A negative seed names the slot of a group's only key.
    """
    size = len(keys)
    groups = max(1, size // 4)
    group = (keys % np.uint64(groups)).astype(np.int64)
    order = np.argsort(group, kind="stable")
    bounds = np.searchsorted(group[order], np.arange(groups + 1))
    counts = np.diff(bounds)
    seeds, free = np.zeros(groups, np.int64), np.ones(size, bool)
    for g in np.argsort(-counts, kind="stable"):
        if counts[g] < 2:
            break
        members, first = keys[order[bounds[g] : bounds[g + 1]]], 0
        while True:
            tried = np.arange(first, first + 256)
            slots = np.sort((mixed(members[None, :], tried[:, None]) % np.uint64(size)).astype(np.int64), axis=1)
            fits = free[slots].all(axis=1) & (slots[:, 1:] != slots[:, :-1]).all(axis=1)
            if fits.any():
                break
            first += 256
        seeds[g] = tried[fits.argmax()]
        free[slots[fits.argmax()]] = False
    single = np.flatnonzero(counts == 1)
    seeds[single] = -1 - np.flatnonzero(free)[: len(single)]
    return seeds


def slots_of(keys: np.ndarray, seeds: np.ndarray, size: int) -> np.ndarray:
    """The slot of each key; of a key that isn't indexed, any slot."""
    seed = seeds[(keys % np.uint64(len(seeds))).astype(np.int64)]
    slot = (mixed(keys, np.maximum(seed, 0)) % np.uint64(size)).astype(np.int64)
    return np.where(seed < 0, -1 - seed, slot)


INDEX = "bucket bigint, seeds array<bigint>, prints array<bigint>, shards array<string>, positions array<bigint>, counts array<bigint>"


def build_index(places: DataFrame, buckets: int) -> DataFrame:
    """One row per bucket of keys: hash seeds, and by slot a fingerprint of the key and where its ids are."""
    ship_package(places.sparkSession)

    def build(rows: pa.Table) -> pa.Table:
        keys = rows["hash"].to_numpy().view(np.uint64)
        seeds = perfect_hash(keys)
        order = pa.array(np.argsort(slots_of(keys, seeds, len(keys))))
        rows = rows.take(order)
        columns = [seeds, rows["hash"].to_numpy() & 0xFFFFFFFF, rows["shard"].to_pylist(), rows["position"].to_numpy(), rows["count"].to_numpy()]
        return pa.table([rows["bucket"][:1].combine_chunks(), *(pa.array([x]) for x in columns)], names=["bucket", "seeds", "prints", "shards", "positions", "counts"])

    return with_bucket(places, buckets).groupBy("bucket").applyInArrow(build, INDEX)


def with_bucket(keys: DataFrame, buckets: int) -> DataFrame:
    hashed = keys.withColumn("hash", F.xxhash64(F.coalesce("doc_id", F.lit(NULL)), F.col("nth").cast("bigint")))
    return hashed.withColumn("bucket", F.pmod(F.shiftrightunsigned("hash", 20), F.lit(buckets).cast("bigint")))


def look_up(keys: DataFrame, index: DataFrame, buckets: int) -> DataFrame:
    """``doc_id``, ``nth``, ``shard``, ``position``, ``count`` of every key that the index has.

    A key costs one hash and one comparison, however many keys there are. Fingerprints have 32
    bits: of keys that were never indexed, one in four billion is found by mistake.
    """
    ship_package(keys.sparkSession)

    def find(asked: pa.Table, held: pa.Table) -> pa.Table:
        names = ["doc_id", "nth", "shard", "position", "count"]
        if not held.num_rows or not asked.num_rows:
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64())], names=names)
        seeds, prints, shards, positions, counts = (held[c].combine_chunks()[0].values for c in ("seeds", "prints", "shards", "positions", "counts"))
        hashes = asked["hash"].to_numpy()
        slot = slots_of(hashes.view(np.uint64), seeds.to_numpy(), len(prints))
        found = prints.to_numpy()[slot] == hashes & 0xFFFFFFFF
        asked, at = asked.filter(pa.array(found)), pa.array(slot[found])
        return pa.table([asked["doc_id"], asked["nth"], shards.take(at), positions.take(at), counts.take(at)], names=names)

    asked = with_bucket(keys.select("doc_id", F.col("nth").cast("bigint").alias("nth")), buckets)
    kinds = "doc_id bigint, nth bigint, shard string, position bigint, count bigint"
    return asked.groupBy("bucket").cogroup(index.groupBy("bucket")).applyInArrow(find, kinds)


def store_and_read_back(docs: DataFrame, vocabulary: str, path: str, end_id: int = 1) -> DataFrame:
    """Writes the ids of all documents to ``path`` and finds every document again through the index.

    Returns one row per row of ``docs``: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` (with the end id) and ``ids_crc32`` (of its ids as 32-bit integers).
    """
    spark, kind = docs.sparkSession, id_kind(vocabulary)
    write_shards(docs, vocabulary, f"{path}/shards", end_id)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zlib

        for batch in batches:
            sums = [zlib.crc32(x.values.to_numpy().astype("<u4").tobytes()) for x in batch.column(4)]
            counts = batch.column(4).value_lengths().cast(pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], counts, pa.array(sums, pa.int64())], names=[*batch.schema.names[:4], "count", "crc"])

    kinds = "shard string, doc_id bigint, nth bigint, position bigint, count bigint, crc bigint"
    held = checkpointed(read_shards(spark, f"{path}/shards", kind).mapInArrow(check, kinds))
    buckets = max(1, held.count() // BUCKET)
    build_index(held, buckets).write.parquet(f"{path}/index")
    keys = docs.groupBy("doc_id").count().select("doc_id", F.explode(F.expr("sequence(0L, count - 1)")).alias("nth"))
    found = look_up(keys, spark.read.parquet(f"{path}/index"), buckets)
    before = F.sum("size").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    sizes = held.groupBy("shard").agg(F.sum("count").alias("size")).select("shard", F.coalesce(before, F.lit(0)).alias("before"))
    ids = held.select("shard", "position", "crc").join(sizes, "shard")
    return found.join(ids, ["shard", "position"]).select(
        "doc_id", (F.col("before") + F.col("position")).alias("start"), F.col("count").alias("n_tokens"), F.col("crc").alias("ids_crc32")
    )
