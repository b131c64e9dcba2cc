"""Product quantisation: per-slice k-means codebooks, encoding and decoding.

Vectors are cut into ``m`` slices of equal width (zero-padded to a multiple of ``m``); each
slice gets its own codebook of ``K`` centres. All slices train together as independent groups
of one Lloyd job. Codes are ``array<smallint>``; codebooks are ``m x K x w`` doubles, small
enough to broadcast for encoding and for decoding at query time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quiver.operators.ann.kmeans import lloyd, nearest
from quiver.session import ship_package

DEFAULT_NBITS = 8
DEFAULT_ROUNDS = 10


@dataclass
class PqModel:
    codebooks: np.ndarray  # m x K x w
    dim: int

    @property
    def m(self) -> int:
        return self.codebooks.shape[0]

    def to_frame(self, spark) -> DataFrame:
        rows = [(j, c, self.codebooks[j, c].tolist()) for j in range(self.m) for c in range(self.codebooks.shape[1])]
        return spark.createDataFrame(rows, "subspace int, code int, centroid array<double>")


def codebook_size(n_rows: int, nbits: int = DEFAULT_NBITS) -> int:
    return max(1, min(2 ** nbits, max(2, n_rows), n_rows))


def slice_width(dim: int, m: int) -> int:
    return -(-dim // m)


def padded(vector_col: str, dim: int, m: int) -> Column:
    w = slice_width(dim, m)
    x = F.transform(vector_col, lambda v: v.cast("double"))
    pad = w * m - dim
    return F.concat(x, F.array_repeat(F.lit(0.0), pad)) if pad else x


def train(rows: DataFrame, dim: int, m: int, nbits: int = DEFAULT_NBITS, rounds: int = DEFAULT_ROUNDS,
          vector_col: str = "vector") -> PqModel:
    """Codebooks seeded, per slice, with that slice of the first K rows by key."""
    w = slice_width(dim, m)
    xs = rows.select("key", padded(vector_col, dim, m).alias("x"))
    n = xs.count()
    k = codebook_size(n, nbits)
    seed_rows = np.array([r[0] for r in xs.orderBy("key").limit(k).select("x").collect()], dtype=np.float64)
    seeds = {j: seed_rows[:, j * w:(j + 1) * w] for j in range(m)}
    pts = xs.select(F.posexplode(F.array(*[F.slice("x", j * w + 1, w) for j in range(m)])).alias("group", "x"))
    cents, _ = lloyd(pts, seeds, rounds)
    return PqModel(np.stack([cents[j] for j in range(m)]), dim)


def encode_column(spark, model: PqModel, vector_col: str = "vector") -> Column:
    """``array<smallint>`` codes: the nearest centre of each slice (ties to the lower code)."""
    ship_package(spark)
    bc = spark.sparkContext.broadcast(model.codebooks)
    w = model.codebooks.shape[2]

    @F.pandas_udf(T.ArrayType(T.ShortType()))
    def enc(vs: pd.Series) -> pd.Series:
        cb = bc.value
        X = np.stack([np.asarray(v, dtype=np.float64) for v in vs])
        codes = np.stack([nearest(X[:, j * w:(j + 1) * w], cb[j]) for j in range(cb.shape[0])], axis=1)
        return pd.Series([c.astype(np.int16) for c in codes])

    return enc(padded(vector_col, model.dim, model.m))


def decode_column(spark, model: PqModel, codes_col: str = "codes") -> Column:
    """The reconstruction of each row from its codes (array<float>, padding included).

    Squared L2 from a query to the reconstruction is the sum of per-slice squared distances to
    the coded centres, so exact kernels score PQ codes without a separate lookup-table path.
    """
    ship_package(spark)
    bc = spark.sparkContext.broadcast(model.codebooks)

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def dec(cs: pd.Series) -> pd.Series:
        cb = bc.value
        out = []
        for c in cs:
            out.append(np.concatenate([cb[j, int(code)] for j, code in enumerate(c)]))
        return pd.Series(out)

    return dec(F.col(codes_col))
