"""URL filtering: a blocked Bloom filter in front of an exact join with the listed URLs."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiver.session import ship_package

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Bits set per key, all in one block of 512 bits; the filter's bits per key, and its most bytes.
HASHES, BITS, MOST_BYTES = 8, 16, 1 << 25


def canonical(urls: DataFrame, url: str = "url") -> DataFrame:
    """Adds ``host`` (after the first ``://``, A-Z lower-cased) and ``path`` (then up to ``?`` or ``#``).

    Both are empty for null and for text without ``://``.
    """
    parts, text = r"(?s)^.*?://([^/?#]*)([^?#]*)", F.coalesce(F.col(url), F.lit(""))
    host = F.translate(F.regexp_extract(text, parts, 1), UPPER, LOWER)
    return urls.withColumns({"host": host, "path": F.regexp_extract(text, parts, 2)})


@dataclass
class BlockedBloom:
    """A Bloom filter that touches one cache line per key: rows of eight 64-bit words."""

    words: np.ndarray

    @staticmethod
    def places(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per key, its block, and the words and bits that it sets there: nine bits of the hash each."""
        x = hashes.view(np.uint64)
        block = ((x >> np.uint64(32)) % np.uint64(blocks)).astype(np.int64)
        step = x * np.uint64(0x9E3779B97F4A7C15) | np.uint64(1)
        bit = (x[:, None] + step[:, None] * np.arange(HASHES, dtype=np.uint64)) >> np.uint64(55)
        return block[:, None], (bit >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bit & np.uint64(63))

    @classmethod
    def build(cls, keys: DataFrame) -> BlockedBloom:
        """From the longs in ``key``. The driver gets the bits that tasks have set, ``MOST_BYTES`` at most.

        A list too long for that size makes more false hits, which cost time but no correctness.
        """
        ship_package(keys.sparkSession)
        blocks = int(min(max(1, keys.count() * BITS // 512), MOST_BYTES // 64))

        def place(batches):
            for batch in batches:
                block, word, bit = cls.places(batch["key"].to_numpy(), blocks)
                yield pd.DataFrame({"at": (block * 8 + word).ravel(), "bit": bit.view(np.int64).ravel()})

        found = keys.select("key").mapInPandas(place, "at bigint, bit bigint").groupBy("at").agg(F.bit_or("bit").alias("bits"))
        words, rows = np.zeros(blocks * 8, np.uint64), found.toPandas()
        words[rows["at"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).view(np.uint64)
        return cls(words.reshape(blocks, 8))

    def may_contain(self, hashes: np.ndarray) -> np.ndarray:
        block, word, bit = self.places(hashes, len(self.words))
        return (self.words[block, word] & bit != 0).all(axis=1)


def judge(urls: DataFrame, rules: DataFrame, key: str = "page_id", default: str = "allow") -> DataFrame:
    """``key``, ``host``, ``path``, ``rule`` and ``verdict`` of every row of ``urls``.

    ``rules`` lists canonical URLs: ``host``, ``path`` and ``verdict``. A rule fits its host and
    all subdomains if the URL's path starts with the rule's; of several, the longest host and path
    together wins, then the longest host. ``rule`` is both joined, or null where none fits, and then the
    verdict is ``default``. Null urls and those without ``://`` fit no rule but one with an empty
    host. Repeated rows are each judged; of repeated rules, the smallest verdict by name counts.

    Each URL is looked up once per shape that a rule has (labels of the host, characters of the
    path). The Bloom filter drops most lookups before the exact join removes its false hits.
    """
    rules = rules.groupBy("host", "path").agg(F.min("verdict").alias("verdict"))
    labels = F.when(F.col("host") == "", 0).otherwise(F.size(F.split("host", r"\.", -1)))
    rules = rules.select("host", "path", "verdict", labels.alias("labels"), F.length("path").alias("chars"))
    shapes = rules.select("labels", "chars").distinct().collect()
    bloom = urls.sparkSession.sparkContext.broadcast(BlockedBloom.build(rules.select(F.xxhash64("host", "path").alias("key"))))

    @F.pandas_udf("boolean")
    def listed(keys: pd.Series) -> pd.Series:
        return pd.Series(bloom.value.may_contain(keys.to_numpy(np.int64)))

    pages = canonical(urls.select(key, F.col("url").alias("url"))).select(key, "host", "path")
    distinct = pages.select("host", "path").distinct()
    tries = [
        F.struct(F.substring_index("host", ".", r["labels"] and -r["labels"]).alias("rule_host"), F.substring("path", 1, r["chars"]).alias("rule_path"))
        for r in shapes
    ]
    kind = "array<struct<rule_host: string, rule_path: string>>"
    tried = distinct.select("host", "path", F.explode(F.array_distinct(F.array(*tries).cast(kind))).alias("t")).select("host", "path", "t.*")
    hits = tried.where(listed(F.xxhash64("rule_host", "rule_path")))
    exact = hits.join(
        rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict"), ["rule_host", "rule_path"]
    )
    length = F.length("rule_host") + F.length("rule_path")
    best = exact.groupBy("host", "path").agg(
        F.max(F.struct(length, F.length("rule_host"), F.concat("rule_host", "rule_path").alias("rule"), "verdict")).alias("best")
    )
    return pages.join(best, ["host", "path"], "left").select(
        key, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
