"""Index sizing rules: which index a collection gets and with which parameters.

Presets: ``auto`` (IVF-PQ for N >= 200000 and d >= 256, else HNSW), ``hybrid`` (HNSW below
10000 rows, else IVF-PQ with 1024 lists) and ``threshold`` (no index below 50000 rows, else
IVF-PQ with 256 lists).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AUTO_IVF_MIN_ROWS = 200_000
AUTO_IVF_MIN_DIM = 256
HYBRID_HNSW_MAX_ROWS = 10_000
THRESHOLD_MIN_ROWS = 50_000
NBITS = 8
HNSW_M = 16
HNSW_EF_CONSTRUCTION = 200


def auto_choice(n: Column, d: Column) -> Column:
    return F.when((n >= AUTO_IVF_MIN_ROWS) & (d >= AUTO_IVF_MIN_DIM), "IVF_PQ").otherwise("HNSW")


def auto_nlist(n: Column) -> Column:
    return F.greatest(F.lit(256), F.floor(F.lit(2.0) * F.sqrt(n.cast("double")))).cast("int")


def auto_m(d: Column) -> Column:
    return F.greatest(F.lit(8), F.floor(d / 8)).cast("int")


def preset_choices(base: DataFrame) -> DataFrame:
    """``base``: collection, n, d. One row per (collection, preset)."""
    n, d = F.col("n"), F.col("d")
    auto = auto_choice(n, d)
    presets = F.array(
        F.struct(F.lit("auto").alias("preset"), auto.alias("choice"),
                 auto_nlist(n).alias("nlist"), auto_m(d).alias("m")),
        F.struct(F.lit("hybrid").alias("preset"),
                 F.when(n < HYBRID_HNSW_MAX_ROWS, "HNSW").otherwise("IVF_PQ").alias("choice"),
                 F.lit(1024).alias("nlist"), F.lit(16).alias("m")),
        F.struct(F.lit("threshold").alias("preset"),
                 F.when(n < THRESHOLD_MIN_ROWS, "NONE").otherwise("IVF_PQ").alias("choice"),
                 F.lit(256).alias("nlist"), F.lit(16).alias("m")),
    )
    p = base.select("collection", F.explode(presets).alias("p"))
    ivf = F.col("p.choice") == "IVF_PQ"
    return p.select("collection", F.col("p.preset").alias("preset"), F.col("p.choice").alias("choice"),
                    F.when(ivf, F.col("p.nlist")).cast("int").alias("nlist"),
                    F.when(ivf, F.col("p.m")).cast("int").alias("m"),
                    F.when(ivf, F.lit(NBITS)).cast("int").alias("nbits"))
