"""Ranked lexical search: the best documents for each of a set of texts, term at a time with few accumulators.

Documents become shards of an inverted file that holds only the terms asked for. In a shard, the
terms of an item are taken rarest first. Each document met gets an accumulator, until the highest
scores that the remaining terms can add lie below the kth best partial score: from then on, only
documents with an accumulator are updated, and only while they can still be among the best.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quiver.llm.arrow import checkpointed
from quiver.session import ship_package

#: Postings in a shard, about, and letters of items that are searched for in one pass over the documents.
SHARD, ITEMS = 1_000_000, 16 << 20
#: Terms are runs of letters and digits, where all characters beyond ASCII are letters. Only A-Z are lower-cased.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if chr(b).isalnum() or b > 127 else 32 for b in range(256))
#: Stands for a null id, which comes first among equal scores.
NULL = np.iinfo(np.int64).min
INDEX = "docs array<bigint>, lengths array<bigint>, terms array<int>, counts array<int>, at array<int>, times array<int>"


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text, repeats included."""
    return text.translate(TERM_BYTES).split() if text else []


def invert(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """Shards of an inverted file over the whole texts, for the given terms.

    ``docs`` and ``lengths`` list the shard's documents and their numbers of terms; those without
    a term are left out. ``terms`` and ``counts`` tell how many postings each term has; these lie
    one after another in ``at`` (the document's place in ``docs``, ascending) and ``times``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared, wide = spark.sparkContext.broadcast(terms), len(terms)

    def shard(ids: list[np.ndarray], lengths: list[int], found: list[np.ndarray], times: list[np.ndarray]) -> pa.RecordBatch:
        at, term = np.divmod(np.concatenate(found), wide)
        order = np.argsort(term, kind="stable")
        held, counts = np.unique(term, return_counts=True)
        columns = [np.concatenate(ids), np.array(lengths), held, counts, at[order], np.concatenate(times)[order]]
        kinds = [pa.int64(), pa.int64(), *[pa.int32()] * 4]
        return pa.RecordBatch.from_arrays([pa.array([c.astype(k.to_pandas_dtype())], pa.list_(k)) for c, k in zip(columns, kinds)], names=names)

    names = [x.split()[0] for x in INDEX.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value.get
        ids, lengths, found, times, postings = [], [], [], [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                some = batch.slice(start, 1000)
                split = [terms_of(t) for t in some.column(1).cast(pa.binary()).to_pylist()]
                has = np.array([bool(x) for x in split])
                split = [x for x in split if x]
                hits = [[i for i in map(known, x) if i is not None] for x in split]
                owner = np.repeat(np.arange(len(lengths), len(lengths) + len(hits)), [len(x) for x in hits])
                keys, n = np.unique(owner * wide + np.array([i for x in hits for i in x], np.int64), return_counts=True)
                ids.append(some.column(0).cast(pa.int64()).fill_null(NULL).to_numpy()[has])
                lengths += map(len, split)
                found.append(keys)
                times.append(n)
                postings += len(keys)
                if postings > SHARD:
                    yield shard(ids, lengths, found, times)
                    ids, lengths, found, times, postings = [], [], [], [], 0
        if lengths:
            yield shard(ids, lengths, found, times)

    return docs.select("doc_id", "text").mapInArrow(run, INDEX)


@dataclass
class Postings:
    """The postings of one shard with what each adds to a score, before the term's weight."""

    docs: np.ndarray
    at: dict[int, np.ndarray]
    impacts: dict[int, np.ndarray]

    @classmethod
    def read(cls, row: dict[str, np.ndarray], documents: int, length: int) -> Postings:
        measure = 10 + 90 * row["lengths"] * documents // length
        times = row["times"].astype(np.int64)
        impacts = 1_000_000_000 * times // (1000 * times + 8 * measure[row["at"]])
        cuts, terms = np.cumsum(row["counts"])[:-1], row["terms"].tolist()
        return cls(row["docs"], dict(zip(terms, np.split(row["at"], cuts))), dict(zip(terms, np.split(impacts, cuts))))

    def best(self, weights: dict[int, int], k: int, floor: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Places and exact scores of the documents that can be among the best ``k``, if these score ``floor`` at least."""
        held = sorted((t for t in weights if t in self.at), key=lambda t: -weights[t])
        most = [weights[t] * int(self.impacts[t].max()) for t in held]
        rest = np.cumsum([0, *most[::-1]])[::-1].tolist()  # what the terms from here on can add
        scores = np.zeros(len(self.docs), np.int64)
        live, kth = None, floor
        for i, t in enumerate(held):
            if live is None and rest[i] < kth:
                live = np.flatnonzero(scores)  # no new accumulators from here on
            if live is None:
                scores[self.at[t]] += weights[t] * self.impacts[t]
                partial = scores[scores > 0]
            else:
                live = live[scores[live] + rest[i] >= kth]
                place = np.minimum(np.searchsorted(self.at[t], live), len(self.at[t]) - 1)
                met = self.at[t][place] == live
                scores[live[met]] += weights[t] * self.impacts[t][place[met]]
                partial = scores[live]
            if len(partial) >= k:
                kth = max(kth, int(np.partition(partial, len(partial) - k)[len(partial) - k]))
        live = np.flatnonzero(scores) if live is None else live
        live = live[scores[live] >= max(kth, 1)]
        return live, scores[live]


def first_k(docs: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((docs, -scores))[:k]
    return docs[order], scores[order]


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id``, ``score``: the ``k`` documents with the highest scores above 0.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. Equal scores are
    ranked by ascending ``doc_id``. Null and empty texts are never found, and find nothing. Every
    row is an item or a document of its own, also where ids repeat. A term counts once for an item.
    """
    letters = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + letters // ITEMS
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = [_search_block(docs, items.where(block == b).select("item_id", "text"), k) for b in range(blocks)]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def _search_block(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    spark, kind = docs.sparkSession, items.schema["item_id"].dataType.simpleString()
    asked = items.toArrow()  # bounded by ITEMS
    wanted = [set(terms_of(t)) for t in asked["text"].cast(pa.binary()).to_pylist()]
    numbers = {t: i for i, t in enumerate(sorted(set().union(*wanted)))}
    shards = checkpointed(invert(docs, numbers or {b"": 0}))
    documents, length = shards.agg(F.sum(F.size("docs").cast("long")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x))).first()
    held = shards.select(F.explode(F.arrays_zip("terms", "counts")).alias("x")).groupBy("x.terms").agg(F.sum("x.counts"))
    weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for t, n in held.collect()}  # one row per term of the items at most
    weights = [{i: weight[i] for i in map(numbers.get, x) if i in weight} for x in wanted]
    shared, names = spark.sparkContext.broadcast((weights, asked["item_id"].combine_chunks())), ["item", "item_id", "doc_id", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, item_ids = shared.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(weights)
        for batch in batches:
            for n in range(batch.num_rows):
                postings = Postings.read({c: batch.column(c)[n].values.to_numpy() for c in batch.schema.names}, documents, length)
                for i, own in enumerate(weights):
                    before = best[i]
                    at, scores = postings.best(own, k, int(before[1][-1]) if len(before[1]) == k else 0)
                    best[i] = first_k(np.concatenate([before[0], postings.docs[at]]), np.concatenate([before[1], scores]), k)
        item = pa.array(np.repeat(np.arange(len(best)), [len(x[0]) for x in best]), pa.int64())
        if len(item):
            ids, scores = (np.concatenate(x) for x in zip(*best))
            yield pa.RecordBatch.from_arrays([item, item_ids.take(item), pa.array(ids, mask=ids == NULL), pa.array(scores)], names=names)

    hits = shards.mapInArrow(run, f"item bigint, item_id {kind}, doc_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
