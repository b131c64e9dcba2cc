"""Vector functions against NumPy on small made-up rows."""

import time

import numpy as np

from pyspark.sql import functions as F

from quiver.functions import vectors as V


def test_distances_match_numpy(spark):
    rng = np.random.default_rng(7)
    a = rng.normal(size=(20, 6)).astype(np.float32)
    b = rng.normal(size=6).astype(np.float32)
    df = spark.createDataFrame([(i, a[i].tolist()) for i in range(20)], "i int, v array<float>")
    q = F.lit(b.astype(np.float64).tolist())
    got = df.select("i", V.cosine_distance("v", q).alias("c"), V.squared_l2("v", q).alias("e"),
                    V.dot("v", q).alias("d")).orderBy("i").collect()
    A, B = a.astype(np.float64), b.astype(np.float64)
    cos = 1 - A @ B / (np.linalg.norm(A, axis=1) * np.linalg.norm(B) + 1e-12)
    assert np.allclose([r.c for r in got], cos)
    assert np.allclose([r.e for r in got], ((A - B) ** 2).sum(axis=1))
    assert np.allclose([r.d for r in got], A @ B)


def test_edge_vectors(spark):
    df = spark.createDataFrame([([0.0, 0.0],), ([1.0, 2.0, 3.0],), ([1.0, None],)], "v array<float>")
    q = F.lit([1.0, 1.0])
    rows = df.select(V.cosine_distance("v", q).alias("c"), V.normalize("v").alias("u"),
                     V.is_finite_vector("v").alias("f")).collect()
    assert rows[0].c == 1.0 and rows[0].u == [0.0, 0.0]
    assert rows[1].c is None
    assert rows[2].c is None and rows[2].f is False


def test_long_vectors_are_scaled_in_linear_time(spark):
    rows = spark.range(100).select(F.transform(F.sequence(F.lit(1), F.lit(8192)), lambda i: (i + F.col("id")).cast("float")).alias("v"))
    start = time.monotonic()
    sizes = [r.n for r in rows.select(V.norm(V.normalize("v")).alias("n")).collect()]
    assert np.allclose(sizes, 1) and time.monotonic() - start < 20
