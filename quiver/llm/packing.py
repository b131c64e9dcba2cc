"""Packing documents into training sequences of a fixed number of tokens by a grouping genetic algorithm.

Pieces are dealt into blocks of a bounded size. Each block is packed by several islands, populations
of solutions that evolve in tasks of their own. A solution is a list of bins; as pieces of one length
can take each other's place, a bin is known by the lengths in it. A crossover puts whole full bins of
one solution into another, takes the lengths that are now there twice out of the others' loosest
bins, and finds the tightest fitting bins for the lengths that lost theirs. Between epochs, the best
solution of every island moves on to the next one. A block is done when no packing can have fewer bins.
"""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quiver.llm.arrow import checkpointed
from quiver.llm.word_ids import encoder
from quiver.session import ship_package

#: Pieces in a block, about.
BLOCK = 16_384
#: Islands of a block, epochs at most, crossovers of an island in an epoch, and solutions that an island holds.
ISLANDS, EPOCHS, CROSSOVERS, HELD = 3, 4, 16, 5

Solution = list[list[int]]


def cut(docs: DataFrame, vocabulary: str, length: int, end_id: int = 0) -> DataFrame:
    """The ids of every whole text, followed by ``end_id``, in pieces of at most ``length`` ids.

    ``vocabulary`` is the JSON text of a ``tokenizers`` file, taken without special tokens. Returns
    ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before it), ``length`` and ``ids``
    (little-endian unsigned 32-bit integers). Only the last piece of a document may be shorter than
    ``length``. Null and empty texts have the end id only.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared, end, size = spark.sparkContext.broadcast(vocabulary), np.array([end_id], "<u4").tobytes(), 4 * length

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 250):
                some = batch.slice(first, 250)
                owner, piece, ids = [], [], []
                for i, raw in enumerate(encoder(shared.value, "<u4").encode(some.column(1).to_pylist())):
                    raw += end
                    for n, at in enumerate(range(0, len(raw), size)):
                        owner.append(i)
                        piece.append(n)
                        ids.append(raw[at : at + size])
                pieces = np.array(piece, np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        some.column(0).take(pa.array(owner, pa.int64())),
                        pa.array(pieces),
                        pa.array(pieces.astype(np.int64) * length),
                        pa.array([len(x) // 4 for x in ids], pa.int64()),
                        pa.array(ids, pa.binary()),
                    ],
                    names=["doc_id", "piece", "start", "length", "ids"],
                )

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id bigint, piece int, start bigint, length bigint, ids binary")


def best_fit(bins: Solution, lengths: list[int], capacity: int) -> Solution:
    """Puts every length, in the given order, into the bin that it leaves the least room in, or into a new one."""
    by_room: dict[int, list[list[int]]] = {}
    rooms = 0  # bit r is set while a bin has room r
    for held in bins:
        room = capacity - sum(held)
        if room:
            by_room.setdefault(room, []).append(held)
            rooms |= 1 << room
    for x in lengths:
        fitting = rooms >> x
        if fitting:
            room = x + (fitting & -fitting).bit_length() - 1
            held = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
            held.append(x)
        else:
            room, held = capacity, [x]
            bins.append(held)
        room -= x
        if room:
            by_room.setdefault(room, []).append(held)
            rooms |= 1 << room
    return bins


def crossover(taker: Solution, giver: Solution, capacity: int, pick: random.Random) -> Solution:
    """A solution with half of the giver's full bins, and the taker's bins as far as they can stay."""
    full = [x for x in giver if sum(x) == capacity]
    injected = pick.sample(full, (len(full) + 1) // 2)
    twice = Counter(x for held in injected for x in held)
    kept, displaced = [], []
    for held in sorted(taker, key=sum):
        if any(twice[x] > 0 for x in held):
            for x in held:
                if twice[x] > 0:
                    twice[x] -= 1
                else:
                    displaced.append(x)
        else:
            kept.append(held)
    # the loosest of the others are opened as well, so that what lies in them can move
    loose = 1 + len(kept) // 20
    displaced += [x for held in kept[:loose] for x in held]
    return best_fit([list(x) for x in kept[loose:] + injected], sorted(displaced, reverse=True), capacity)


def worth(solution: Solution) -> tuple[int, int]:
    """Fewer bins are better, then fuller ones."""
    return -len(solution), sum(sum(held) ** 2 for held in solution)


def fewest(lengths: list[int], capacity: int) -> int:
    """A number of bins that no solution can go below: no two lengths of more than half a bin share one."""
    return max(-(-sum(lengths) // capacity), sum(2 * x > capacity for x in lengths))


def evolve(solutions: list[Solution], lengths: list[int], capacity: int, seed: str, crossovers: int = CROSSOVERS) -> list[Solution]:
    """An island's solutions after some crossovers, best first. Missing solutions start as best fits in random order."""
    pick, least = random.Random(seed), fewest(lengths, capacity)
    while len(solutions) < HELD:
        solutions = [*solutions, best_fit([], pick.sample(lengths, len(lengths)), capacity)]
    solutions = sorted(solutions, key=worth, reverse=True)
    for _ in range(crossovers):
        if len(solutions[0]) <= least:
            break
        taker, giver = pick.sample(solutions[: HELD - 1], 2)
        solutions = sorted([*solutions[: HELD - 1], crossover(taker, giver, capacity, pick)], key=worth, reverse=True)
    return solutions


#: A solution: its bins' lengths one after another, how many each bin has, and how many bins it may have too many.
STATE = "block bigint, island int, place int, lengths array<int>, sizes array<int>, over int"


def solve(blocks: DataFrame, capacity: int, tasks: int) -> DataFrame:
    """``block``, ``lengths``, ``sizes``: the best solution found for every block of ``block``, ``lengths``.

    ``tasks`` tasks evolve the islands; their rows are so few bytes that Spark would put them all into one.
    """
    names = StructType.fromDDL(STATE).names

    def run(rows: pa.Table) -> pa.Table:
        block, island, epoch = (rows[c][0].as_py() for c in ("block", "island", "epoch"))
        solutions = []
        for lengths, sizes in zip(rows["lengths"].to_pylist(), rows["sizes"].to_pylist()):
            if sizes is not None:
                ends = np.cumsum(sizes).tolist()
                solutions.append([lengths[a:b] for a, b in zip([0, *ends], ends)])
        after = evolve(solutions, sorted(lengths), capacity, f"{block}/{island}/{epoch}")[:2]
        flat = [[x for held in s for x in held] for s in after]
        sizes = [[len(held) for held in s] for s in after]
        over = [len(s) - fewest(lengths, capacity) for s in after]
        columns = [[block] * len(after), [island] * len(after), range(len(after)), flat, sizes, over]
        kinds = [pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.int32()]
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    island = F.explode(F.array(*map(F.lit, range(ISLANDS)))).alias("island")
    states = blocks.select("block", island, F.lit(0).alias("place"), "lengths", F.lit(None).cast("array<int>").alias("sizes"), F.lit(0).alias("over"))
    for epoch in range(EPOCHS):
        dealt = states.withColumn("epoch", F.lit(epoch)).repartition(tasks, "block", "island")
        states = checkpointed(dealt.groupBy("block", "island").applyInArrow(run, STATE))
        open_blocks = states.groupBy("block").agg(F.min("over").alias("over")).where("over > 0")
        if epoch == EPOCHS - 1 or open_blocks.isEmpty():
            break
        moving = states.where("place = 0").withColumn("island", ((F.col("island") + 1) % ISLANDS).cast("int"))
        states = states.unionByName(moving)
    return states.groupBy("block").agg(F.min_by(F.struct("lengths", "sizes"), F.struct("over", "island", "place")).alias("best")).select("block", "best.*")


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Every row of ``pieces`` with ``sequence_id`` and ``offset``, its place in a sequence of ``capacity``.

    ``length`` must lie between 1 and ``capacity``. The pieces of a sequence follow each other
    without a gap from offset 0. Rows with the same content are packed one by one. Columns of the
    names that are added are replaced.
    """
    ship_package(pieces.sparkSession)
    added = ["sequence_id", "offset"]
    pieces = pieces.select(*(F.col(f"`{c}`") for c in pieces.columns if c not in added))
    rows = checkpointed(pieces.select(F.struct("*").alias("row"), F.col("length").cast("int").alias("size"), F.monotonically_increasing_id().alias("id")))
    # a full piece is a sequence of its own; odd numbers are theirs
    alone = rows.where(F.col("size") >= capacity).select("row", (2 * F.col("id") + 1).alias(added[0]), F.lit(0).cast("long").alias(added[1]))
    rest = rows.where(F.col("size") < capacity)
    count = -(-rest.count() // BLOCK)
    rest = rest.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(max(1, count)).cast("long")))
    best = solve(rest.groupBy("block").agg(F.collect_list("size").alias("lengths")), capacity, tasks=min(10_000, max(1, count * ISLANDS)))
    schema = StructType([rest.schema["row"], *(StructField(c, LongType()) for c in added)])

    def seat(held: pa.Table, solution: pa.Table) -> pa.Table:
        lengths, sizes = (solution[c].combine_chunks()[0].values.to_numpy() for c in ("lengths", "sizes"))
        bins = np.repeat(np.arange(len(sizes)), sizes)
        before = np.cumsum(lengths) - lengths
        offsets = before - before[np.cumsum(sizes) - sizes][bins]
        seats = np.argsort(lengths, kind="stable")
        order = np.lexsort((held["id"].to_numpy(), held["size"].to_numpy()))
        sequence = 2 * ((held["block"][0].as_py() << 24) + bins[seats])
        return pa.table([held["row"].take(pa.array(order)), pa.array(sequence, pa.int64()), pa.array(offsets[seats], pa.int64())], names=schema.names)

    seated = rest.groupBy("block").cogroup(best.groupBy("block")).applyInArrow(seat, schema)
    return seated.unionByName(alone).select("row.*", *added)
