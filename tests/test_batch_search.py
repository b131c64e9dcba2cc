"""Batch search against brute force: ties, unusable vectors, many blocks of queries, cells, filters and codes."""

import json
import math
import re

import numpy as np
import pyarrow as pa
import pytest

from quiver.operators import batch_search

ROWS = "collection string, key string, vector array<float>, cell int, meta string"
QUERIES = "qid bigint, collection string, qvec array<float>, metric string, k int, cell int, filter string, qkey string"


def distance(metric, a, b):
    a, b = np.asarray(a, np.float64), np.asarray(b, np.float64)
    if metric == "euclidean":
        return ((a - b) ** 2).sum()
    return 1 - (a * b).sum() / (math.sqrt((a * a).sum()) * math.sqrt((b * b).sum()) + 1e-12)


def brute_force(queries, rows, fits=lambda q, r: True):
    out = set()
    for q in queries:
        near = [(distance(q[3], q[2], r[2]), r[1]) for r in rows
                if r[0] == q[0 + 1] and r[2] is not None and len(r[2]) == len(q[2]) and all(x is not None and math.isfinite(x) for x in r[2]) and fits(q, r)]
        out |= {(q[0], n + 1, key) for n, (_, key) in enumerate(sorted(near)[: q[4]])}
    return out


@pytest.fixture(scope="module")
def tables():
    rng = np.random.default_rng(3)

    def vector(size):
        return rng.normal(size=size).astype(np.float32).tolist()

    rows = [("a" if i % 3 else "b", f"k{i:04}", vector(8), i % 5, json.dumps({"n": i % 4})) for i in range(900)]
    copy = rows[4][2]
    rows += [("a", f"copy{i:03}", copy, i % 5, None) for i in range(400)]  # ties, beyond every k
    rows += [("a", "short", vector(3), 0, None), ("a", "null", None, 0, None), ("a", "hole", [None, *vector(7)], 0, None),
             ("a", "nan", [math.nan, *vector(7)], 0, None), ("a", "zero", [0.0] * 8, 0, None)]
    queries = [(i, "ab"[i % 2], vector(8), ("cosine", "euclidean")[i // 2 % 2], 1 + i % 9, i % 5, None, None) for i in range(60)]
    queries += [(60, "a", copy, "cosine", 7, 0, None, "copy002"), (61, "a", copy, "euclidean", 7, 1, None, "copy000"), (62, "c", copy, "cosine", 7, 1, None, None)]
    return rows, queries


def keys(found):
    return {(r["qid"], r["rank"], r["key"]) for r in found.collect()}


def test_search_equals_brute_force(spark, tables, monkeypatch):
    rows, queries = tables
    r, q = spark.createDataFrame(rows, ROWS).repartition(3), spark.createDataFrame(queries, QUERIES)
    expected = brute_force(queries, rows)
    assert keys(batch_search.search(q, r)) == expected
    monkeypatch.setattr(batch_search, "DISTANCES", 500)
    monkeypatch.setattr(batch_search, "ROWS", 70)
    monkeypatch.setattr(batch_search, "BLOCK", 20_000)
    assert keys(batch_search.search(q, r)) == expected


def test_rows_are_scanned_where_they_lie(spark, tables):
    rows, queries = tables
    found = batch_search.search(spark.createDataFrame(queries, QUERIES), spark.createDataFrame(rows, ROWS))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == plan.count("Exchange hashpartitioning(qid") == 1 and "Join" not in plan


def test_cells_filters_and_own_keys(spark, tables):
    rows, queries = tables
    r, q = spark.createDataFrame(rows, ROWS), spark.createDataFrame(queries, QUERIES)
    found = batch_search.search(q, r, parts=["collection", "cell"], carry=["meta"])
    assert keys(found) == brute_force(queries, rows, lambda q, r: q[5] == r[3])
    assert {x["key"]: x["meta"] for x in found.collect()}.items() <= {x[1]: x[4] for x in rows}.items()
    assert keys(batch_search.search(q, r, exclude_self=True)) >= {(60, 1, "copy000"), (61, 1, "copy001")}
    some = json.dumps({"operator": "equals", "metadata_key": "n", "value": 2})
    asked = [(*x[:6], some if x[0] % 3 else None, None) for x in queries]
    q = spark.createDataFrame(asked, QUERIES)
    passes = lambda q, r: q[6] is None or r[4] == '{"n": 2}'
    assert keys(batch_search.search(q, r, filter_col="filter", meta_col="meta")) == brute_force(asked, rows, passes)
    counts = {x["qid"]: x["matches"] for x in batch_search.match_counts(q, r, "filter", "meta").collect()}
    assert {i: n for i, n in counts.items() if n} == {x[0]: n for x in asked if (n := sum(passes(x, y) for y in rows if y[0] == x[1]))}


def test_codes_are_scored_by_their_centres(spark, tables):
    queries = [x for x in tables[1] if x[1] == "a"]
    rng = np.random.default_rng(4)
    books, codes = rng.normal(size=(4, 16, 2)), rng.integers(0, 16, (500, 4))
    stored = [("a", f"k{i:03}", c.tolist(), i % 5) for i, c in enumerate(codes)]
    decoded = [(*x[:2], np.concatenate([books[j, c] for j, c in enumerate(x[2])]).tolist(), x[3]) for x in stored]
    queries = [(*x[:3], "euclidean", *x[4:]) for x in queries]
    found = batch_search.search(spark.createDataFrame(queries, QUERIES), spark.createDataFrame(stored, "collection string, key string, codes array<smallint>, cell int"),
                                codebooks={"a": books})
    assert keys(found) == brute_force(queries, decoded)
    scores = {(x["qid"], x["key"]): x["distance"] for x in found.collect()}
    vectors = {x[1]: x[2] for x in decoded}
    assert all(abs(d - distance("euclidean", queries[[x[0] for x in queries].index(i)][2], vectors[k])) < 1e-9 for (i, k), d in scores.items())


def test_very_short_vectors_are_measured_as_defined(spark):
    rng = np.random.default_rng(5)
    rows = [("a", f"k{i:03}", (rng.normal(size=8) * 10.0 ** -(i % 9)).astype(np.float32).tolist(), 0, None) for i in range(300)]
    queries = [(i, "a", (rng.normal(size=8) * 10.0 ** -i).astype(np.float32).tolist(), "cosine", 5, 0, None, None) for i in range(9)]
    found = batch_search.search(spark.createDataFrame(queries, QUERIES), spark.createDataFrame(rows, ROWS))
    assert keys(found) == brute_force(queries, rows)


def test_finds_of_many_queries_are_thinned_out_as_they_come(monkeypatch):
    rng, queries, k = np.random.default_rng(6), 6000, 20

    def lists(n):
        return pa.array(rng.normal(size=(n, 4)).tolist(), pa.list_(pa.float64()))

    none = pa.nulls(queries, pa.string())
    asked = pa.table({"qid": np.arange(queries), "collection": ["a"] * queries, "qvec": lists(queries), "metric": ["cosine"] * queries,
                      "k": np.full(queries, k), "filter": none, "qkey": none, "at": np.zeros(queries, np.int64)})
    nearest, settle, most = batch_search.Nearest(asked, ["collection"], None, False, []), batch_search.Nearest._settle, []

    def noted(self):
        most.append(self.count - (self.held.num_rows if self.held else 0))
        settle(self)

    monkeypatch.setattr(batch_search.Nearest, "_settle", noted)
    nearest.offer(pa.record_batch({"collection": ["a"] * 4000, "key": [str(i) for i in range(4000)], "vector": lists(4000)}))
    assert sum(b.num_rows for b in nearest.found(["qid", "key", "distance", "_k"])) == queries * k
    assert max(most) < 20_000
