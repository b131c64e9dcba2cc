"""Proximity graphs: size of the work, recall, rows with equal vectors, filters and shards."""

import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from quiver.operators.ann import hnsw


def shard(x, metric="euclidean"):
    n = len(x)
    return pa.table({"collection": ["c"] * n, "shard": pa.array([0] * n, pa.int32()), "key": [f"{i:06}" for i in range(n)],
                     "vector": pa.array(list(x), pa.list_(pa.float32())), "metric": [metric] * n, "metadata": pa.array([None] * n, pa.string())})


def recall(graph, x, asked, k, wanted):
    query, row, distance = graph.search(asked, np.full(len(asked), k), 64, wanted)
    assert wanted[row].all() and len(set(zip(query, row))) == len(row) == k * len(asked)
    last = np.sort(((x[wanted].astype(float)[None] - asked[:, None]) ** 2).sum(axis=2), axis=1)[:, k - 1]
    return (distance <= last[query] + 1e-9).mean()


@pytest.mark.parametrize("copies", [1, 40])
def test_graph_finds_the_nearest_rows_past_copies_and_unwanted_rows(copies):
    random = np.random.default_rng(3)
    x = np.repeat(random.standard_normal((4000 // copies, 16)), copies, axis=0).astype(np.float32)
    graph = hnsw.Graph(hnsw._build_shard(shard(x), 16, 200), "euclidean")
    asked = random.standard_normal((50, 16))
    for share in (1.0, 0.7, 0.01):
        assert recall(graph, x, asked, 10, random.random(len(x)) < share) >= 0.9


def test_walks_share_their_marks():
    random = np.random.default_rng(9)
    x, asked = random.standard_normal((6000, 4)).astype(np.float32), random.standard_normal((400, 4)).astype(np.float32)
    graph = hnsw.Graph(hnsw._build_shard(shard(x), 8, 20), "euclidean")
    first = graph.candidates(graph.space.place(asked), 16)
    tracemalloc.start()
    again = graph.candidates(graph.space.place(asked), 16)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (first == again).all() and most < 4 * len(x) * len(asked)  # a mark for every query and node


def test_a_graph_is_built_in_a_few_milliseconds_a_row():
    x = np.random.default_rng(4).standard_normal((6000, 64)).astype(np.float32)
    start = time.process_time()
    built = hnsw._build_shard(shard(x, "cosine"), 16, 200)
    assert len(built) == 6000 and time.process_time() - start < 6000 * 0.004


def test_shards_share_the_candidates(spark):
    random = np.random.default_rng(5)
    x, asked = random.standard_normal((3000, 8)).astype(np.float32), random.standard_normal((40, 8)).astype(np.float32)
    rows = spark.createDataFrame([("c", f"{i:04}", v.tolist(), "euclidean") for i, v in enumerate(x)],
                                 "collection string, key string, vector array<float>, metric string")
    graph = hnsw.build(rows, shard_rows=200).localCheckpoint()
    queries = spark.createDataFrame([(i, "c", v.tolist(), 20) for i, v in enumerate(asked)], "qid bigint, collection string, qvec array<float>, k int")
    metrics = spark.createDataFrame([("c", "euclidean")], "collection string, metric string")
    found = {(r["qid"], int(r["key"])) for r in hnsw.search(graph, queries, metrics, query_block=16).collect()}
    exact = {(q, int(i)) for q, v in enumerate(asked) for i in np.argsort(((x - v) ** 2).sum(axis=1))[:20]}
    assert len(found) == 800 and len(found & exact) >= 0.9 * 800


def test_one_search_for_several_numbers_of_candidates(spark):
    rng = np.random.default_rng(8)
    rows = [("a", f"k{i:04}", rng.normal(size=6).tolist(), "euclidean") for i in range(1200)]
    graph = hnsw.build(spark.createDataFrame(rows, "collection string, key string, vector array<float>, metric string"), shard_rows=300).localCheckpoint()
    queries = spark.createDataFrame([(i, "a", rng.normal(size=6).tolist(), 1 + i) for i in range(20)], "qid long, collection string, qvec array<float>, k int")
    metrics = spark.createDataFrame([("a", "euclidean")], "collection string, metric string")
    together = {tuple(r) for r in hnsw.search(graph, queries, metrics, ef=[32, 200]).select("ef", "qid", "rank", "key").collect()}
    apart = {(ef, *r) for ef in (32, 200) for r in hnsw.search(graph, queries, metrics, ef=ef).select("qid", "rank", "key").collect()}
    assert together == apart and len(together) == 2 * sum(range(1, 21))
