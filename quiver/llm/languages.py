"""Language identification by rank-order profiles of character n-grams."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quiver.llm.arrow import map_column

UNKNOWN = "und"
#: N-grams in a profile, and labelled documents per language that a profile is learned from, about.
PROFILE, SAMPLE = 300, 2_000
#: Stands for a word's border in an n-gram. A character takes 21 bits.
BORDER, WIDTH = 1, 21
#: Characters of a text that are counted at once, about.
PART = 1_000_000


@lru_cache(1)
def letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The text's one- to three-letter n-grams, packed into integers in ascending order, and their counts.

    Words are runs of letters in lower case; borders count as a letter beside others.
    """
    found: tuple[np.ndarray, np.ndarray] = (np.empty(0, np.int64), np.empty(0, np.int64))
    end = 0
    while end < len(text):
        start, end = end, end + PART
        while end < len(text) and text[end - 1].isalpha() and text[end].isalpha():
            end += 1  # words stay whole
        code = np.frombuffer(text[start:end].lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        code = np.concatenate([[BORDER], np.where(letters()[code], code, BORDER), [BORDER]]).astype(np.int64)
        code = code[np.concatenate([[True], (code[1:] != BORDER) | (code[:-1] != BORDER)])]
        two = code[:-1] << WIDTH | code[1:]
        three = (two[:-1] << WIDTH | code[2:])[code[1:-1] != BORDER]
        some = np.unique(np.concatenate([code[code != BORDER], two, three]), return_counts=True)
        if start:
            keys, at = np.unique(np.concatenate([found[0], some[0]]), return_inverse=True)
            some = keys, np.bincount(at, np.concatenate([found[1], some[1]])).astype(np.int64)
        found = some
    return found if letters_in(found[0]) else (found[0][:0], found[1][:0])


def letters_in(keys: np.ndarray) -> bool:
    return len(keys) > 0 and BORDER < keys[0] < 1 << WIDTH


def ranked(keys: np.ndarray, counts: np.ndarray, top: int) -> np.ndarray:
    """The ``top`` most frequent n-grams, most frequent first; of equally frequent ones, smaller keys first."""
    if len(keys) > top:
        often = counts >= np.partition(counts, len(counts) - top)[len(counts) - top]
        keys, counts = keys[often], counts[often]
    return keys[np.argsort(-counts, kind="stable")][:top]


@dataclass
class Profiles:
    """Per language, the rank of each n-gram in its profile; ``top`` where the profile lacks it."""

    languages: list[str]
    keys: np.ndarray
    ranks: np.ndarray
    top: int

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language with the smallest out-of-place distance, and one minus that distance's share of the largest."""
        own = ranked(*grams(text or ""), self.top)
        if not len(own) or not self.languages:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.keys, own), len(self.keys) - 1)
        places = np.where(self.keys[at] == own, self.ranks[:, at], self.top)
        out = np.where(places < self.top, np.abs(places - np.arange(len(own))), self.top).sum(axis=1)
        best = int(out.argmin())
        return self.languages[best], 1 - float(out[best]) / (self.top * len(own))


def learn_profiles(labelled: DataFrame, top: int = PROFILE, sample: int = SAMPLE) -> Profiles:
    """Profiles of every non-null ``lang`` of the labelled documents.

    About ``sample`` documents of each language, picked by a hash of their ids, are read;
    their n-gram counts are added up in Spark. The driver gets ``top`` n-grams per language.
    """
    labelled = labelled.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    sizes = labelled.groupBy("lang").count().collect()
    if not sizes:
        return Profiles([], np.empty(0, np.int64), np.empty((0, 0), np.int64), top)
    share = F.create_map(*(F.lit(x) for r in sizes for x in (r["lang"], min(1.0, sample / r["count"]))))
    picked = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def count(texts: pa.Array) -> list[pa.Array]:
        found = [grams(t.as_py()) for t in texts]
        return [pa.array([k for k, _ in found], pa.list_(pa.int64())), pa.array([n for _, n in found], pa.list_(pa.int64()))]

    counted = map_column(picked, "text", count, "keys array<bigint>, counts array<bigint>", keep=["lang"])
    counted = counted.select("lang", F.inline(F.arrays_zip("keys", "counts")))
    total = counted.groupBy("lang", "keys").agg(F.sum("counts").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "keys"))
    rows = total.withColumn("place", place).where(F.col("place") <= top).collect()
    languages = sorted({r["lang"] for r in rows})
    keys = np.unique(np.array([r["keys"] for r in rows], np.int64))
    ranks = np.full((len(languages), len(keys)), top, np.int64)
    for r in rows:
        ranks[languages.index(r["lang"]), np.searchsorted(keys, r["keys"])] = r["place"] - 1
    return Profiles(languages, keys, ranks, top)


def in_known_languages(docs: DataFrame, profiles: Profiles, least: float) -> DataFrame:
    """The documents with a letter and a score of at least ``least``; a missing ``lang`` is filled in."""
    renamed = docs.select(*(F.col(f"`{c}`").alias(c if c == "text" else f"__{c}") for c in docs.columns))
    judged = identify(renamed, profiles, tuple(renamed.columns)).where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least))
    judged = judged.withColumn("__lang", F.coalesce("__lang", "lang_pred"))
    return judged.select(*(F.col(a).alias(c) for a, c in zip(renamed.columns, docs.columns)))


def identify(docs: DataFrame, profiles: Profiles, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every document with ``lang_pred`` and ``score`` (0 to 1).

    The whole text is read. Null texts, and texts without a letter, are ``und`` with score 0, as
    is every text if no language was learned. Equal distances go to the first language by name.
    """

    def run(texts: pa.Array) -> list[pa.Array]:
        found = [profiles.predict(t.as_py()) for t in texts]
        return [pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())]

    return map_column(docs, "text", run, "lang_pred string, score double", keep=keep)
