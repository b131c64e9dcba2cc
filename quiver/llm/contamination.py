"""Benchmark decontamination: short test items that stand inside long documents."""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiver.llm.arrow import map_column
from quiver.llm.shingles import hashes, plain_words, shingle_texts

#: Characters of test items that are searched for, and held by the driver and each task, at once.
BLOCK_CHARS = 32_000_000
#: The column of found items, and its type.
FOUND, FOUND_TYPE = "__items", "array<struct<item_id: bigint, containment: double>>"


@dataclass
class Sketches:
    """Bottom-k MinHash sketches of test items, partitioned by the items' number of shingles.

    A document that contains the share ``least`` of an item's ``m`` shingles lacks ``m - least * m``
    of them at most, so it has at least one of any larger number. Items of a size class keep that
    many of their smallest hashes, counted for the largest size of the class: no item that a
    document contains can be missed, whatever the document's length.

    An item of fewer than ``size`` words is one shingle of its own length. ``short`` has their ids
    by number of words and text.
    """

    size: int
    least: float
    items: list[tuple[int, frozenset[str]]]
    minima: np.ndarray
    owners: list[list[int]]
    short: dict[int, dict[str, list[int]]]

    @classmethod
    def build(cls, rows: list[tuple[int, str]], size: int, least: float) -> Sketches:
        """Items without a word are left out."""
        split = [(i, plain_words(text or "")) for i, text in rows]
        items = [(i, frozenset(shingle_texts(words, size))) for i, words in split if len(words) >= size]
        short = defaultdict(lambda: defaultdict(list))
        for i, words in split:
            if 0 < len(words) < size:
                short[len(words)][" ".join(words)].append(i)
        owners = defaultdict(list)
        for at, (_, shingles) in enumerate(items):
            largest = 2 ** len(shingles).bit_length() - 1
            kept = largest - math.ceil(least * largest - 1e-9) + 1
            for x in np.sort(hashes(list(shingles)))[:kept].tolist():
                owners[x].append(at)
        minima = np.array(sorted(owners), np.uint64)
        return cls(size, least, items, minima, [owners[x] for x in minima.tolist()], {n: dict(x) for n, x in short.items()})

    def search(self, text: str | None) -> list[dict]:
        """The items whose shingles the text contains to the share ``least``, counted exactly."""
        words = plain_words(text or "")
        quoted = [
            {"item_id": i, "containment": 1.0}
            for length, items in self.short.items()
            for run in items.keys() & set(shingle_texts(words, length))
            for i in items[run]
        ]
        shingles = shingle_texts(words, self.size)
        if not shingles or not self.items:
            return quoted
        own = hashes(shingles)
        at = np.minimum(np.searchsorted(self.minima, own), len(self.minima) - 1)
        candidates = {item for x in set(at[self.minima[at] == own].tolist()) for item in self.owners[x]}
        present = set(shingles) if candidates else set()
        shares = ((i, len(s & present) / len(s)) for i, s in (self.items[c] for c in sorted(candidates)))
        return quoted + [{"item_id": i, "containment": share} for i, share in shares if share >= self.least]


def find_items(
    docs: DataFrame, benchmark: DataFrame, keep: list[str], size: int = 5, least: float = 0.8
) -> DataFrame:
    """The columns ``keep`` of every document, and in column ``FOUND`` the test items it contains.

    ``benchmark`` has ``item_id`` and ``text``. A document contains an item if it has the share
    ``least`` of the item's distinct shingles of ``size`` words (runs of letters and digits, in
    lower case); a shorter item is one shingle of its own length. Null and empty texts contain
    nothing, items without a word are in nothing, and every one of several equal items is named. Repeated rows are each answered.

    Items are searched for in blocks of about ``BLOCK_CHARS`` characters, one pass over the
    documents per block, so that neither the driver nor a task holds a large benchmark whole.
    """
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(chars / BLOCK_CHARS))
    found = docs.withColumn(FOUND, F.expr(f"cast(array() as {FOUND_TYPE})"))
    for block in range(blocks):
        some = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text")
        sketches = Sketches.build([(r[0], r[1]) for r in some.collect()], size, least)

        def run(texts: pa.Array, sketches: Sketches = sketches) -> list[pa.Array]:
            kind = pa.list_(pa.struct([("item_id", pa.int64()), ("containment", pa.float64())]))
            return [pa.array([sketches.search(t.as_py()) for t in texts], kind)]

        kept = keep if block == blocks - 1 else docs.columns
        found = map_column(found, "text", run, f"__more {FOUND_TYPE}", keep=[*kept, FOUND])
        found = found.withColumn(FOUND, F.concat(FOUND, "__more")).drop("__more")
    return found


def contaminated(docs: DataFrame, benchmark: DataFrame, size: int = 5, least: float = 0.8) -> DataFrame:
    """``doc_id``, ``item_id``, ``containment``: one row per document and test item inside it."""
    return find_items(docs, benchmark, ["doc_id"], size, least).select("doc_id", F.inline(FOUND))


def without_items(docs: DataFrame, benchmark: DataFrame, size: int = 5, least: float = 0.8) -> DataFrame:
    """The documents that contain no test item."""
    return find_items(docs, benchmark, docs.columns, size, least).where(F.size(FOUND) == 0).select(*docs.columns)
