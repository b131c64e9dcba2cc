"""Text embedding as an Arrow-batched pandas UDF around a pluggable embedder.

The default embedder is offline and deterministic: signed feature hashing of lower-cased word
tokens into ``dim`` buckets, then scaling to unit length. Identical texts get identical vectors.
Any object with ``embed(texts: list[str], dim: int) -> np.ndarray`` can replace it; it is
shipped to the Python workers with the UDF.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quiver.session import ship_package

TOKEN = re.compile(r"\w+", re.UNICODE)


class HashingEmbedder:
    """Signed feature hashing of word tokens, normalised to unit length."""

    def _vector(self, text: str, dim: int) -> np.ndarray:
        tokens = TOKEN.findall(text.lower()) or [text.strip()]
        v = np.zeros(dim, dtype=np.float64)
        for t in tokens:
            h = int.from_bytes(hashlib.blake2b(t.encode("utf-8"), digest_size=8).digest(), "little")
            v[h % dim] += 1.0 if (h >> 63) & 1 == 0 else -1.0
        n = np.linalg.norm(v)
        if n == 0.0:
            v[0] = 1.0
            n = 1.0
        return v / n

    def embed(self, texts: list[str], dim: int) -> np.ndarray:
        return np.stack([self._vector(t, dim) for t in texts]) if texts else np.zeros((0, dim))


def embed_column(text: Column, dim: Column, embedder=None) -> Column:
    """``array<float>`` embedding of ``text`` with ``dim`` elements (both per row)."""
    ship_package()
    model = embedder or HashingEmbedder()

    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def embed(texts: pd.Series, dims: pd.Series) -> pd.Series:
        out = [None] * len(texts)
        frame = pd.DataFrame({"t": texts, "d": dims})
        for d, part in frame.groupby("d"):
            vecs = model.embed(part["t"].tolist(), int(d))
            for i, v in zip(part.index, vecs):
                out[i] = v.astype(np.float32)
        return pd.Series(out)

    return embed(text, dim.cast("int"))
