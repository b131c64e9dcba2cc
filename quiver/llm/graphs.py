"""Connected components, and splitting large groups into pairs of blocks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiver.llm.arrow import checkpointed


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Joins the sets of linked positions; ``labels[i]`` is the smallest position in the set of ``i``."""
    while True:
        a, b = labels[left], labels[right]
        differ = a != b
        if not differ.any():
            return labels
        left, right, a, b = left[differ], right[differ], a[differ], b[differ]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(jumped := labels[labels], labels):
            labels = jumped


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``root`` (the smallest node it is connected with) for every node of ``a``, ``b`` long links.

    Alternates two star contractions: every node hands its larger, then its smaller neighbours to
    the smallest node it knows. Both are a minimum per node (combined before the shuffle) and a
    join, so a node with very many links is never gathered in one task. The number of rounds grows
    with the logarithm of the longest chain.
    """
    edges = checkpointed(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = edges.where("a <> b").distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        small = edges.join(least, "a")
        edges = checkpointed(
            small.select("a", F.col("m").alias("b")).unionByName(small.select(F.col("b").alias("a"), F.col("m").alias("b")))
            .where("a <> b").distinct()
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )


def block_pairs(df: DataFrame, key: str, identity: str, limit: int) -> DataFrame:
    """Adds ``part``, ``low``, ``high`` so that groups of ``key``, ``low``, ``high`` hold about ``2 * limit`` rows at most.

    A group of more than ``limit`` rows is cut into parts by a hash of ``identity``; every pair of
    parts forms one group, so any two rows of the original group meet in exactly one of them: rows
    of the same part where ``low = high``, rows of different parts where ``low < high``.
    """
    large = df.groupBy(key).count().where(F.col("count") > limit)
    large = large.select(key, F.ceil(F.col("count") / limit).cast("int").alias("parts"))
    cut = df.join(large, key, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    cut = cut.withColumn("part", F.expr(f"cast(pmod(xxhash64({identity}, 7), parts) as int)"))
    cut = cut.withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
    return cut.select(
        *df.columns, "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")
    )
