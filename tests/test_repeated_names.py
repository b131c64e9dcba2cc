"""JSON objects that repeat a member name are read with its last value, wherever metadata is used.

The stored rows and requests are made up for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from quiver.plans import ingest, paging, slices
from quiver.sources.tables import STORED_SCHEMA

NOW = dt.datetime(2026, 3, 1)
TEXTS = {
    "outer": '{"category":"hats","category":"shoes","score":0.1,"score":0.9}',
    "inner": '{"a":1,"n":{"x":1,"x":2}}',
    "typed": '{"category":"hats","optional_field":1,"optional_field":null}',
    "broken": '{"optional_field":1}}',
    "none": None,
}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("root"))

    def table(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")

    typed = {"typed": "shoes"}
    table("stored_vectors", [(i, "c", k, [1.0, float(i)], t, typed.get(k), None, None, None, None, NOW) for i, (k, t) in enumerate(TEXTS.items())], STORED_SCHEMA)
    table("vector_collections", [("c", 2, "euclidean", "NONE", {}, [], NOW)],
          "collection string, dimension int, distance_metric string, index_type string, index_params map<string,int>, nonfilterable_keys array<string>, created_at timestamp")
    table("vector_puts", [(i, i, 0, "c", k, ([1.0, 2.0], None), t, NOW, NOW) for i, (k, t) in enumerate(TEXTS.items())],
          "put_id bigint, request_id bigint, position int, collection string, key string, data struct<float32:array<float>,vector:array<float>>, "
          "metadata string, sent_at timestamp, received_at timestamp")
    shoes = json.dumps({"operator": "equals", "metadata_key": "category", "value": "shoes"})
    table("search_requests", [(1, "c", ([1.0, 0.0],), None, 10, shoes, False, True, True, NOW)],
          "query_id bigint, collection string, query_vector struct<float32:array<float>>, query_text string, top_k int, filter string, "
          "return_data boolean, return_metadata boolean, return_distance boolean, requested_at timestamp")
    table("get_requests", [(1, "c", list(TEXTS), False, True, NOW)],
          "request_id bigint, collection string, keys array<string>, return_data boolean, return_metadata boolean, requested_at timestamp")
    table("list_requests", [(1, "c", None, None, None, None, False, True, NOW)],
          "request_id bigint, collection string, max_results int, next_token string, segment_id int, segment_count int, return_data boolean, return_metadata boolean, requested_at timestamp")
    table("staged_slices", [("staged/c/1-w.jsonl", i, "c", k, [1.0, 2.0], t) for i, (k, t) in enumerate(TEXTS.items())],
          "slice_file string, row_index int, collection string, key string, vec array<float>, meta string")
    return folder


MERGED = {"outer": {"category": "shoes", "score": 0.9}, "inner": {"a": 1, "n": {"x": 2}}, "typed": {"category": "shoes"}, "broken": None, "none": None}


def by_key(df, column):
    return {r["key"]: r[column] and json.loads(r[column]) for r in df.collect()}


def test_merged_metadata(spark, root):
    assert by_key(ingest.merge_metadata(spark, root), "metadata") == MERGED
    assert by_key(paging.get_vectors(spark, root), "metadata") == MERGED
    assert by_key(paging.list_vectors(spark, root), "metadata") == MERGED


def test_promotion_loses_nothing(spark, root, monkeypatch):
    found = {r["put_id"]: r for r in ingest.promote_metadata(spark, root).collect()}
    assert (found[0]["category"], found[0]["score"], found[0]["metadata_json"]) == ("shoes", 0.9, None)
    assert json.loads(found[1]["metadata_json"]) == {"a": 1, "n": {"x": 2}}
    assert found[2]["category"] == "hats" and set(found) == {0, 1, 2, 4}
    monkeypatch.setattr(ingest, "DECLARED_COLLECTION", "c")
    declared = ingest.declared_metadata(spark, root).where(F.col("put_id") == 1).first()
    assert json.loads(declared["metadata_json"]) == {"a": 1, "n": {"x": 2}}


def test_slices_keep_such_rows(spark, root, tmp_path):
    kept = {r["key"]: json.loads(r["meta"]) for r in slices.jsonl_slices(spark, root, str(tmp_path / "out")).collect()}
    # nulls that a row names itself stay in its slice
    assert kept == {"outer": {"category": "shoes", "score": 0.9}, "inner": {"a": 1, "n": {"x": 2}}, "typed": {"category": "hats", "optional_field": None}, "none": {}}
