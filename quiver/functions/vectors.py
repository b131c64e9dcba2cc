"""Vector column functions, computed in double precision inside the JVM.

Vectors are ``array<float>`` columns. Every function returns null when an input is null,
when lengths differ, or when an element is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COSINE_EPS = 1e-12   # added to the norm product in cosine distance
NORMALISE_EPS = 1e-9  # added to the norm when scaling to unit length


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0).cast("double"), lambda acc, v: acc + v)


def dot(a, b) -> Column:
    """Inner product a·b in double; null unless both have the same length."""
    a, b = _c(a), _c(b)
    prod = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.when(F.size(a) == F.size(b), _sum(prod))


def squared_norm(a) -> Column:
    a = _c(a)
    return _sum(F.transform(a, lambda x: x.cast("double") * x.cast("double")))


def norm(a) -> Column:
    return F.sqrt(squared_norm(a))


def cosine_distance(a, b, a_norm=None, b_norm=None) -> Column:
    """1 - a·b / (|a||b| + 1e-12); a zero vector gives 1.0. Precomputed norms may be passed."""
    a, b = _c(a), _c(b)
    na = _c(a_norm) if a_norm is not None else norm(a)
    nb = _c(b_norm) if b_norm is not None else norm(b)
    return F.lit(1.0) - dot(a, b) / (na * nb + F.lit(COSINE_EPS))


def squared_l2(a, b) -> Column:
    """Squared euclidean distance; no square root is taken."""
    a, b = _c(a), _c(b)
    diff = F.zip_with(a, b, lambda x, y: (x.cast("double") - y.cast("double")) * (x.cast("double") - y.cast("double")))
    return F.when(F.size(a) == F.size(b), _sum(diff))


def normalize(a) -> Column:
    """x / (|x| + 1e-9) as array<double>; a zero vector stays zero."""
    a = _c(a)
    # inside the lambda, the norm would be computed again for every element
    scale = F.array_repeat(norm(a) + F.lit(NORMALISE_EPS), F.size(a))
    return F.zip_with(a, scale, lambda x, n: x.cast("double") / n)


def distance(metric, a, b) -> Column:
    """Distance under a metric column or name: squared L2 for euclidean, else cosine."""
    m = F.lit(metric) if isinstance(metric, str) and metric in ("cosine", "euclidean") else _c(metric)
    return F.when(m == "euclidean", squared_l2(a, b)).when(m == "cosine", cosine_distance(a, b))


def is_finite_vector(a) -> Column:
    """True when every element is present and finite (an empty array counts as finite)."""
    a = _c(a)
    return F.forall(a, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
