"""Searches over rows that change: as of the time of each request, and in saved indexes with later changes."""

import datetime as dt
import os

import numpy as np

from quiver.functions.filter_eval import MetadataBlock, evaluate
from quiver.functions.filters import parse_filter
from quiver.operators import batch_search
from quiver.operators import writes as W
from quiver.operators.ann import build
from quiver.plans.ingest import valid_puts
from quiver.sources.tables import read_table, stored


def nearest(live, request):
    """(key, put_id) of the live rows nearest a request that pass its filter, by brute force."""
    keys = sorted(live)
    if request["filter"] not in (None, "{}"):
        passed = evaluate(parse_filter(request["filter"]), MetadataBlock([live[k][2] for k in keys]))
        keys = [k for k, ok in zip(keys, passed) if ok]
    q = np.array(request["query_vector"]["float32"], float)

    def distance(key):
        x = np.array(live[key][1], float)
        if request["metric"] == "euclidean":
            return float(((x - q) ** 2).sum())
        return float(1 - x @ q / (np.linalg.norm(x) * np.linalg.norm(q) + 1e-12))

    ranked = sorted((round(distance(k), 9), k) for k in keys)[: request["k"]]
    return [(k, live[k][0]) for _, k in ranked]


def all_changes(spark, root):
    """The change log in order, each change with its vector and metadata."""
    base, puts = stored(spark, root), valid_puts(spark, root)
    log = W.changes(base, puts, read_table(spark, root, "vector_deletes"))
    data = {(r["collection"], r["key"], r["put_id"]): (r["put_id"], r["vector"], r["metadata"])
            for r in W.with_data(log.where(f"kind <> {W.DELETE}").select("collection", "key", "put_id"), base, puts).collect()}
    rows = sorted(log.collect(), key=lambda r: (r["ts"], r["kind"], r["request_id"] or 0, r["position"] or 0))
    return [(r["ts"], r["collection"], r["key"], None if r["kind"] == W.DELETE else data[r["collection"], r["key"], r["put_id"]])
            for r in rows]


def state(changes, collection, at=None):
    live = {}
    for ts, name, key, row in changes:
        if name == collection and (at is None or ts <= at):
            live[key] = row
    return {k: r for k, r in live.items() if r is not None}


def grouped(found):
    answers = {}
    for r in sorted(found.collect(), key=lambda r: (r["query_id"], r["rank"])):
        answers.setdefault(r["query_id"], []).append(r)
    return answers


def test_a_change_counts_from_its_own_time(spark):
    at = [dt.datetime(2024, 1, 1, hour) for hour in range(5)]
    log = spark.createDataFrame(
        [("c", "a", at[1], W.STORED, None, None, None), ("c", "a", at[2], W.PUT, 1, 0, 7), ("c", "a", at[2], W.PUT, 1, 1, 8),
         ("c", "a", at[3], W.DELETE, 2, None, None)],
        "collection string, key string, ts timestamp, kind int, request_id bigint, position int, put_id bigint")
    rows = W.versions(log).selectExpr("*", "array(float(coalesce(put_id, 0))) AS vector")
    queries = spark.createDataFrame([(i, "c", [0.0], "euclidean", 5, t) for i, t in enumerate([*at, None])],
                                    "qid bigint, collection string, qvec array<float>, metric string, k int, at timestamp")
    found = batch_search.search(queries, rows, as_of=True)
    assert {(r["qid"], r["distance"]) for r in found.collect()} == {(1, 0.0), (2, 64.0)}


def recalls(changes, requests, answers):
    """The share of each request's nearest live rows that was found; checks that all that was found is live and passes."""
    out = {}
    for r in requests:
        live = state(changes, r["collection"])
        everything = dict(r.asDict(), k=len(live))
        passing = [k for k, _ in nearest(live, everything)]
        hits = [h["key"] for h in answers.get(r["query_id"], [])]
        assert len(set(hits)) == len(hits) <= r["k"] and set(hits) <= set(passing)
        if passing:
            best = set(passing[: r["k"]])
            out[r["query_id"]] = len(best & set(hits)) / len(best)
    return out


def test_an_index_of_many_cells_is_probed_as_far_as_its_recall_needs(spark, tmp_path):
    random = np.random.default_rng(6)
    x = random.standard_normal((5000, 32)).astype(np.float32)
    rows = spark.createDataFrame([("c", f"{i:04}", v.tolist()) for i, v in enumerate(x)], "collection string, key string, vector array<float>")
    spec = spark.createDataFrame([("c", 32, "euclidean", "IVF_PQ", {"numPartitions": 120, "numSubVectors": 4})],
                                 "collection string, dimension int, metric string, index_type string, index_params map<string, int>")
    build.build_indexes(spark, spec, rows, str(tmp_path / "index"))
    asked = random.standard_normal((40, 32)).astype(np.float32)
    queries = spark.createDataFrame([(i, "c", v.tolist(), "euclidean", 10) for i, v in enumerate(asked)],
                                    "qid bigint, collection string, qvec array<float>, metric string, k int")

    def recall(**probes):
        found = {(r["qid"], int(r["key"])) for r in build.search_indexes(spark, str(tmp_path / "index"), queries, **probes).collect()}
        return len(found & exact) / len(exact)

    exact = {(q, int(i)) for q, v in enumerate(asked) for i in np.argsort(((x - v) ** 2).sum(axis=1))[:10]}
    assert recall(nprobe=16) < 0.9 <= recall()
