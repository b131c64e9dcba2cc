"""Near-duplicate embeddings by NN-descent over a neighbour graph."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from itertools import count as count_up

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quiver.llm.arrow import checkpointed
from quiver.llm.graphs import block_pairs, connected_components, merge_labels
from quiver.session import ship_package

log = logging.getLogger(__name__)
#: Neighbours in a list at first and at most, vectors that a bucket is aimed to hold, and tables of buckets for the first graph.
NEIGHBOURS, LONGEST, BUCKET, TABLES = 12, 192, 1024, 2
#: Neighbours are introduced again as long as that adds this share to the connected vectors.
WORTHWHILE = 0.1
#: Vectors, and as many linked ones, that the audit compares with all others.
AUDITED = 500
#: Neighbourhoods, and vectors of small components, that one task takes at once; rows compared in one block.
CHUNK, BLOCK = 512, 2048
#: Neighbours with their cosine. Without one, ``a`` and ``b`` are connected over links.
GRAPH = "a bigint, b bigint, cosine double"


def unit(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The vectors scaled to length one in double precision, shorter ones filled up with zeros."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    sizes = vectors.value_lengths().to_numpy()
    x = np.zeros((len(sizes), sizes.max(initial=1)))
    x[np.arange(x.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def best(a: np.ndarray, b: np.ndarray, cosine: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Positions of the ``room[a]`` best distinct partners ``b`` of each ``a``."""
    order = np.lexsort((b, -cosine, a))
    a, b = a[order], b[order]
    fresh = np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])[: len(a)]
    order, a = order[fresh], a[fresh]
    start = np.maximum.accumulate(np.where(np.concatenate([[True], a[1:] != a[:-1]])[: len(a)], np.arange(len(a)), 0))
    return order[np.arange(len(a)) - start < room[a]]


def best_lists(graph: DataFrame, neighbours: int, of: str = "a") -> DataFrame:
    place = F.row_number().over(Window.partitionBy(of).orderBy(F.desc("cosine"), "a", "b"))
    return graph.withColumn("place", place).where(F.col("place") <= neighbours).drop("place")


def connections(ids: np.ndarray, labels: np.ndarray) -> pa.Table:
    """One row without a cosine per vector that ``labels`` connects with an earlier one."""
    joined = np.flatnonzero(labels != np.arange(len(ids)))
    return pa.table({"a": ids[joined], "b": ids[labels[joined]], "cosine": pa.nulls(len(joined), pa.float64())})


def bucket_bits(count: int) -> int:
    return max(0, math.ceil(math.log2(max(count, 1) / BUCKET)))


def bucket_neighbours(points: DataFrame, count: int, least: float, neighbours: int, turn: int, tables: int = TABLES) -> DataFrame:
    """Neighbours and connections of vectors that fall on the same side of a few random hyperplanes.

    All vectors of a bucket are compared. Every ``turn``, and every one of its ``tables``, has hyperplanes of its own.
    """
    bits = bucket_bits(count)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(1).value_lengths().to_numpy()
            for size in np.unique(sizes):
                some = batch.filter(pa.array(sizes == size))
                x = unit(some.column(1))
                for table in range(tables):
                    planes = np.random.default_rng([turn, table, size]).standard_normal((size, bits))
                    side = (x @ planes > 0) @ (1 << np.arange(bits, dtype=np.int64))
                    key = (side * tables + table) * 65_536 + int(size)
                    yield pa.RecordBatch.from_arrays([pa.array(key.astype(np.int64)), *some.columns], names=["bucket", "id", "vector"])

    def link(rows: pa.Table) -> pa.Table:
        part, low, high = rows["part"].to_numpy(), rows["low"][0].as_py(), rows["high"][0].as_py()
        ids, x, labels = rows["id"].to_numpy(), unit(rows["vector"]), np.arange(rows.num_rows)
        left, right = np.flatnonzero(part == low), np.flatnonzero(part == high)
        found = []
        for own, others in [(left, right)] if low == high else [(left, right), (right, left)]:
            if not len(own) or not len(others):
                continue
            step = max(1, 2_000_000 // len(others))
            for some in (own[i : i + step] for i in range(0, len(own), step)):
                cosine = x[some] @ x[others].T
                cosine[some[:, None] == others[None, :]] = -2
                a, b = np.nonzero(cosine >= least)
                labels = merge_labels(labels, some[a], others[b])
                near = np.argpartition(-cosine, min(neighbours, len(others)) - 1, axis=1)[:, :neighbours]
                row = np.repeat(np.arange(len(some)), near.shape[1])
                near = near.ravel()
                real = cosine[row, near] > -2
                row, near = row[real], near[real]
                found.append(pa.table({"a": ids[some[row]], "b": ids[others[near]], "cosine": cosine[row, near]}))
        return pa.concat_tables([*found, connections(ids, labels)])

    placed = points.select("id", "vector").mapInArrow(place, "bucket bigint, id bigint, vector array<float>")
    return block_pairs(placed, "bucket", "id", 4 * BUCKET).groupBy("bucket", "low", "high").applyInArrow(link, GRAPH)


def list_rooms(graph: DataFrame, least: float, neighbours: int) -> DataFrame:
    """``id``, ``room``, ``worst``: how many neighbours a list may hold, and the cosine that a new one has to exceed.

    A list is saturated if it is full of links, as more may lie beyond its end. It then gets twice
    the room, if its vector has a smaller id than all its neighbours. Links between two groups
    connect all their members, so a few long lists in a group are enough; as a list grows, fewer
    vectors come before all their neighbours, and the lists of a group hold about as many entries as before.
    """
    lists = graph.groupBy("a").agg(F.min("cosine").alias("worst"), F.count("*").alias("n"), F.min("b").alias("first"))
    saturated = (F.col("n") >= neighbours) & (F.col("worst") >= least) & (F.col("a") < F.col("first"))
    room = F.when(saturated, F.least(2 * F.col("n"), F.lit(LONGEST))).otherwise(F.greatest("n", F.lit(neighbours)))
    worst = F.when(F.col("n") >= room, F.col("worst")).otherwise(-2.0)
    return lists.select(F.col("a").alias("id"), room.cast("int").alias("room"), worst.alias("worst"))


def introduced(graph: DataFrame, points: DataFrame, rooms: DataFrame, count: int, least: float, neighbours: int) -> DataFrame:
    """Introduces all neighbours of a vector, in either direction, to each other.

    Returns those that are better than the neighbours in a list, and all connections.
    """
    back = best_lists(graph, neighbours, of="b").select(F.col("b").alias("pivot"), F.col("a").alias("id"))
    around = graph.select(F.col("a").alias("pivot"), F.col("b").alias("id")).unionByName(back).distinct()
    chunk = F.pmod(F.xxhash64("pivot"), F.lit(max(1, count // CHUNK)).cast("bigint"))
    around = around.withColumn("chunk", chunk)
    known = points.select("id", "vector").join(rooms, "id", "left").fillna({"worst": -2.0, "room": neighbours})
    needed = around.select("chunk", "id").distinct().join(known, "id")
    needed = needed.select(F.col("chunk").alias("place"), F.col("id").alias("known"), "vector", "worst", "room")

    def introduce(pairs: pa.Table, held: pa.Table) -> pa.Table:
        ids = held["known"].to_numpy()
        order = np.argsort(ids)
        ids, x, worst = ids[order], unit(held["vector"].take(pa.array(order))), held["worst"].to_numpy()[order]
        room = held["room"].to_numpy()[order]
        pivot, member = pairs["pivot"].to_numpy(), np.searchsorted(ids, pairs["id"].to_numpy())
        order = np.argsort(pivot, kind="stable")
        member, starts = member[order], np.flatnonzero(np.diff(pivot[order], prepend=pivot.min() - 1))
        found, labels = [], np.arange(len(ids))
        for group in np.split(member, starts[1:]):
            cosine = x[group] @ x[group].T
            a, b = np.nonzero(cosine >= least)
            labels = merge_labels(labels, group[a], group[b])
            a, b = np.nonzero(cosine > worst[group][:, None])
            other = a != b
            a, b = a[other], b[other]
            found.append((group[a], group[b], cosine[a, b]))
        a, b, cosine = (np.concatenate(c) for c in zip(*found))
        kept = best(a, b, cosine, room)
        better = pa.table({"a": ids[a[kept]], "b": ids[b[kept]], "cosine": cosine[kept]})
        return pa.concat_tables([better, connections(ids, labels)])

    return around.groupBy("chunk").cogroup(needed.groupBy("place")).applyInArrow(introduce, GRAPH)


def merged_lists(graph: DataFrame, met: DataFrame, rooms: DataFrame, neighbours: int) -> DataFrame:
    both = graph.unionByName(met.where("cosine is not null")).groupBy("a", "b").agg(F.max("cosine").alias("cosine"))
    place = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("cosine"), "b"))
    placed = both.withColumn("place", place).where(F.col("place") <= LONGEST)
    roomy = rooms.where(F.col("room") > neighbours).select(F.col("id").alias("a"), "room")
    return placed.join(roomy, "a", "left").where(F.col("place") <= F.coalesce("room", F.lit(neighbours))).select("a", "b", "cosine")


def missed_links(points: DataFrame, roots: DataFrame, least: float) -> int:
    """How many links of a sample of vectors lead out of their component, by a comparison with all vectors.

    Links may be rare, so half of the sample are vectors that have some.
    """
    placed = points.join(roots, points["id"] == roots["node"], "left").select("id", "vector", F.coalesce("root", "id").alias("root"), "node")
    order = F.xxhash64("id", F.lit(1))
    linked = placed.where("node is not null").orderBy(order).limit(AUDITED)
    sample = placed.orderBy(order).limit(AUDITED).unionByName(linked).dropDuplicates(["id"]).drop("node").toArrow()
    sizes = sample["vector"].combine_chunks().value_lengths().to_numpy()
    parts = {s: sample.filter(pa.array(sizes == s)) for s in np.unique(sizes)}
    held = {s: (part["root"].to_numpy(), unit(part["vector"])) for s, part in parts.items()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(0).value_lengths().to_numpy()
            for size, (own, x) in held.items():
                some = batch.filter(pa.array(sizes == size))
                if some.num_rows:
                    # products of other shapes round differently
                    close = x @ unit(some.column(0)).T >= least + 1e-9
                    yield pa.RecordBatch.from_pydict({"n": [int((close & (own[:, None] != some.column(1).to_numpy()[None, :])).sum())]})

    return placed.select("vector", "root").mapInArrow(count, "n bigint").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]


def with_connections(roots: DataFrame, met: DataFrame) -> tuple[DataFrame, int]:
    """``roots`` after the connections in ``met``, and how many vectors are joined to a smaller one."""
    links = met.where("cosine is null").select("a", "b").unionByName(roots.toDF("a", "b"))
    roots = checkpointed(connected_components(links))
    return roots, roots.where("node <> root").count()


def refined(
    graph: DataFrame, roots: DataFrame, joined: int, points: DataFrame, count: int, least: float, neighbours: int
) -> tuple[DataFrame, DataFrame, int]:
    """Introduces neighbours of neighbours until that connects few further vectors.

    Takes and returns the lists, the connected vectors and their number.
    """
    while True:
        rooms = checkpointed(list_rooms(graph, least, neighbours))
        met = checkpointed(introduced(graph, points, rooms, count, least, neighbours))
        graph = checkpointed(merged_lists(graph, met, rooms, neighbours))
        before = joined
        roots, joined = with_connections(roots, met)
        log.info("neighbours of neighbours: %d vectors joined to others, %d before", joined, before)
        if joined - before <= WORTHWHILE * before:
            return graph, roots, joined


def connected(points: DataFrame, count: int, least: float, neighbours: int) -> DataFrame:
    """``node``, ``root`` of every vector that has links.

    A few tables of random buckets give the first lists of neighbours, which are then refined. Twice
    as many new tables audit the result: they compare vectors all over the data, whatever the lists
    say. What they find goes into the lists, which are refined again and audited by twice as many
    tables. The search ends when an audit connects nothing new, and a comparison of a sample
    with all vectors misses no link either. Every pair within ``least`` that meets is connected,
    whether or not the lists have room for it.
    """
    session = points.sparkSession
    graph, roots, joined = session.createDataFrame([], GRAPH), session.createDataFrame([], "node bigint, root bigint"), 0
    for turn in count_up():
        met = checkpointed(bucket_neighbours(points, count, least, neighbours, turn, TABLES << turn))
        before = joined
        roots, joined = with_connections(roots, met)
        log.info("audit %d: %d vectors joined to others, %d before", turn, joined, before)
        if turn and joined == before and missed_links(points, roots, least) == 0:
            return roots
        graph = checkpointed(merged_lists(graph, met, list_rooms(graph, least, neighbours), neighbours))
        graph, roots, joined = refined(graph, roots, joined, points, count, least, neighbours)


def component_links(members: DataFrame, count: int, least: float) -> DataFrame:
    """``id``, ``links``: the copies of all other vectors of the component within ``least``, counted exactly.

    A component of any size is cut into pairs of blocks; no pair of vectors leaves a task.
    """

    def compare(rows: pa.Table) -> pa.Table:
        part, low, high = rows["part"].to_numpy(), rows["low"][0].as_py(), rows["high"][0].as_py()
        ids, root, copies = (rows[c].to_numpy() for c in ("id", "root", "copies"))
        x, links = unit(rows["vector"]), np.zeros(len(ids), np.int64)
        left, right = np.flatnonzero(part == low), np.flatnonzero(part == high)
        close = (x[left] @ x[right].T >= least) & (root[left][:, None] == root[right][None, :])
        close &= left[:, None] != right[None, :]
        links[left] += close @ copies[right]
        if low != high:
            links[right] += copies[left] @ close
        return pa.table({"id": ids, "links": links})

    grouped = members.withColumn("chunk", F.pmod(F.xxhash64("root"), F.lit(max(1, count // CHUNK)).cast("bigint")))
    blocks = block_pairs(grouped, "chunk", "id", BLOCK).groupBy("chunk", "low", "high")
    return blocks.applyInArrow(compare, "id bigint, links bigint").groupBy("id").agg(F.sum("links").alias("links"))


def near_duplicates(embeddings: DataFrame, least: float = 0.9, neighbours: int = NEIGHBOURS) -> DataFrame:
    """Links vectors whose cosine is ``least`` or more, and groups those connected by links.

    Returns one row per row of ``embeddings`` (``vec_id``, ``embedding``): ``vec_id``, ``n_links``
    (other vectors linked directly), ``component_id`` (the smallest ``vec_id`` reachable) and
    ``kept`` (whether that is its own). Null, empty and zero vectors and those with null or non-finite
    elements have no links, nor do vectors of different lengths with each other. Repeated rows and
    equal vectors are linked copies; they are searched for once.

    Links are found by NN-descent over a neighbour graph that starts from a few random buckets, see
    ``connected``. A list of neighbours only guides the search, and grows where it is full of links:
    pairs are connected when they meet, so groups with more links than a list holds stay whole. The links of all connected vectors are
    then counted in their whole component, compared exactly in double precision.
    """
    ship_package(embeddings.sparkSession)
    usable = F.col("embedding").isNotNull() & (F.size("embedding") > 0) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    ) & F.exists("embedding", lambda x: x != 0)
    rows = embeddings.select("vec_id", "embedding", F.coalesce(usable, F.lit(False)).alias("usable"))
    distinct = rows.where("usable").groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    points = checkpointed(distinct.select(F.monotonically_increasing_id().alias("id"), F.col("embedding").alias("vector"), "vec_id", "copies"))
    count = points.count()

    roots = connected(points, count, least, neighbours)
    members = checkpointed(points.join(roots, points["id"] == roots["node"]).select("id", "vector", "copies", "root", "vec_id"))
    groups = members.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    linked = component_links(members, count, least).join(members.select("id", "root"), "id").join(groups, "root")
    known = points.join(linked.select("id", "links", "component_id"), "id", "left").select(
        F.col("vector").alias("embedding"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )
    joined = rows.where("usable").join(known, "embedding").select("vec_id", "n_links", "component_id")
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return joined.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
