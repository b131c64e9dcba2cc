"""Near-duplicate documents by SimHash fingerprints, searched with vantage-point trees."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiver.llm.arrow import checkpointed, map_column
from quiver.llm.graphs import block_pairs, connected_components, merge_labels
from quiver.llm.shingles import ascii_words, hashes, shingle_texts, text_digest
from quiver.session import ship_package

BITS = 64
#: Fingerprints that set the split distances of the trees.
SAMPLE = 100_000
#: Fingerprints a leaf is aimed to hold, and the most that one task compares with as many others.
LEAF, BLOCK = 512, 16_384


def fingerprint(text: str | None, size: int) -> int:
    """The 64-bit SimHash of the text's word shingles: a bit is 1 if over half the shingle hashes set it."""
    found = hashes(shingle_texts(ascii_words(text or ""), size))
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(found), 65_536):
        block = found[i : i + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(found), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, size: int = 4, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and ``fp`` (the fingerprint as a signed long) of every row of ``docs``."""

    def run(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([fingerprint(t.as_py(), size) for t in texts], pa.int64())]

    return map_column(docs, "text", run, "fp bigint", keep=keep)


@dataclass
class Tree:
    """A vantage-point tree over the bits of ``mask``, its nodes in heap order."""

    mask: np.uint64
    radius: int
    depth: int
    vantage: np.ndarray
    split: np.ndarray

    @classmethod
    def grow(cls, mask: int, radius: int, depth: int, sample: np.ndarray, seed: int) -> Tree:
        """Random vantage points; a node splits its share of the sample at the median distance."""
        random = np.random.default_rng(seed)
        vantage = random.integers(0, 2**BITS, 2**depth - 1, np.uint64, endpoint=False) & np.uint64(mask)
        split = np.full(len(vantage), mask.bit_count() // 2, np.int64)
        node = np.zeros(len(sample), np.int64)
        for level in range(depth):
            distance = np.bitwise_count((sample & np.uint64(mask)) ^ vantage[node]).astype(np.int64)
            order = np.lexsort((distance, node))
            held, first, count = np.unique(node[order], return_index=True, return_counts=True)
            split[held] = distance[order][first + (count - 1) // 2]
            node = 2 * node + 1 + (distance > split[node])
        return cls(np.uint64(mask), radius, depth, vantage, split)

    def route(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions of points, the leaves they go to, and whether they live there or only visit.

        A point lives in one leaf. By the triangle inequality, a point within ``radius`` of it can
        only lie across a split if the distance of both to the vantage point is within ``radius``
        of the split distance. Those beyond the split also visit the near side, so any two points
        within ``radius`` of each other meet in a leaf where one of them lives.
        """
        row, node, home = np.arange(len(points)), np.zeros(len(points), np.int64), np.ones(len(points), bool)
        for _ in range(self.depth):
            distance = np.bitwise_count((points[row] & self.mask) ^ self.vantage[node]).astype(np.int64)
            split = self.split[node]
            near = np.where(home, distance <= split, distance - self.radius <= split)
            far = np.where(home, distance > split, distance + self.radius > split)
            visits = home & far & (distance - self.radius <= split)
            row = np.concatenate([row[near], row[far], row[visits]])
            home = np.concatenate([home[near], home[far], np.zeros(visits.sum(), bool)])
            node = np.concatenate([2 * node[near] + 1, 2 * node[far] + 2, 2 * node[visits] + 1])
        return row, node, home


def grow_trees(sample: np.ndarray, count: int, max_bits: int) -> list[Tree]:
    """One tree per band of bits: of ``max_bits`` differing bits, some band has its equal share at most."""
    bands = max_bits // 2 + 1
    depth = max(0, math.ceil(math.log2(max(count, 1) / LEAF)))
    edges = [BITS * i // bands for i in range(bands + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [Tree.grow(m, max_bits // bands, depth, sample, i) for i, m in enumerate(masks)]


def link_block(block: pa.Table, max_bits: int) -> pa.Table:
    """Links every fingerprint of one leaf to the smallest position it is connected with there."""
    fp = block["fp"].to_numpy()
    home, part = block["home"].to_numpy(), block["part"].to_numpy()
    low, high = block["low"][0].as_py(), block["high"][0].as_py()
    points, labels = fp.view(np.uint64), np.arange(len(fp))
    rows = np.flatnonzero(part == low)
    columns = np.flatnonzero(part == high)
    step = max(1, 4_000_000 // max(len(columns), 1))
    for i in range(0, len(rows), step):
        some = rows[i : i + step]
        close = np.bitwise_count(points[some, None] ^ points[None, columns]) <= max_bits
        a, b = np.nonzero(close)
        a, b = some[a], columns[b]
        lives = (home[a] | home[b]) & (a != b)
        labels = merge_labels(labels, a[lives], b[lives])
    linked = labels != np.arange(len(fp))
    return pa.table({"a": fp[linked], "b": fp[labels[linked]]})


def fingerprint_links(distinct: DataFrame, max_bits: int = 4) -> DataFrame:
    """``a``, ``b`` links that connect every two of the distinct fingerprints ``fp`` within ``max_bits`` bits.

    Fingerprints are dealt to the leaves of one vantage-point tree per band of bits and compared
    exactly, over all 64 bits, with those that live or visit there. A leaf returns one link per
    connected fingerprint, not every pair of a dense group.
    """
    ship_package(distinct.sparkSession)
    sample = distinct.orderBy(F.xxhash64("fp")).limit(SAMPLE).toPandas()["fp"].to_numpy(np.int64).view(np.uint64)
    trees = grow_trees(sample, distinct.count(), max_bits)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fp = batch.column(0).to_numpy()
            for i, tree in enumerate(trees):
                row, node, home = tree.route(fp.view(np.uint64))
                yield pa.RecordBatch.from_pydict({"leaf": node * len(trees) + i, "fp": fp[row], "home": home})

    leaves = distinct.select("fp").mapInArrow(route, "leaf bigint, fp bigint, home boolean")
    return block_pairs(leaves, "leaf", "fp", BLOCK).groupBy("leaf", "low", "high").applyInArrow(
        lambda block: link_block(block, max_bits), "a bigint, b bigint"
    )


def fingerprint_groups(every: DataFrame, max_bits: int) -> DataFrame:
    """``fp``, ``root``, ``component_id`` of every distinct fingerprint: its group and the group's smallest ``doc_id``."""
    distinct = checkpointed(every.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(fingerprint_links(distinct, max_bits))
    members = roots.join(distinct, roots["node"] == distinct["fp"]).select("fp", "root", "first_id")
    smallest = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = members.join(smallest, "root").select("fp", "root", "component_id")
    return distinct.join(groups, "fp", "left").select(
        "fp", F.coalesce("root", "fp").alias("root"), F.coalesce("component_id", "first_id").alias("component_id")
    )


def near_duplicates(docs: DataFrame, size: int = 4, max_bits: int = 4) -> DataFrame:
    """Groups documents whose SimHash fingerprints differ in ``max_bits`` bits or fewer.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest ``doc_id`` reachable over links, the row's own included. Words
    are split at ASCII white space, A-Z lower-cased, and taken in shingles of ``size`` words; a
    shorter text is one shingle. Null, empty and blank texts have fingerprint zero and are linked
    like any other. Repeated rows are kept and fall in one group; null ids never become a
    component's id unless the group has no other. An empty table gives an empty result.

    Copies share a fingerprint and are reduced to it before the search, so a group of copies of
    any size costs one search.
    """
    every = checkpointed(fingerprints(docs, size))
    groups = fingerprint_groups(every, max_bits)
    return every.join(groups, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each_group(docs: DataFrame, size: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents without near duplicates: of each group, the row with the smallest ``doc_id`` stays.

    Null ids come last. Rows are told apart by id and text, so different documents that share an id
    or have none all stay.
    """
    digest = "__digest"
    marked = docs.withColumn(digest, text_digest(F.col("text")))
    every = checkpointed(fingerprints(marked, size, keep=["doc_id", digest]))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", digest)).alias("first")
    kept = every.join(fingerprint_groups(every, max_bits), "fp").groupBy("root").agg(first)
    kept = kept.select(F.col("first.doc_id").alias("kept_id"), F.col(f"first.{digest}").alias("kept_digest"))
    same = marked["doc_id"].eqNullSafe(kept["kept_id"]) & (marked[digest] == kept["kept_digest"])
    return marked.join(kept, same, "left_semi").dropDuplicates(["doc_id", digest]).drop(digest)
