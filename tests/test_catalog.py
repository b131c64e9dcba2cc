import numpy as np
import pytest
from pyspark.sql import functions as F

from quiver.operators.ann.build import build_indexes
from quiver.operators.store import CollectionExists, create_collections, read_collections


def specs_of(spark, rows):
    return spark.createDataFrame(rows, "collection string, dimension int, metric string, index_type string, index_params map<string,int>")


def test_new_collections_read_back_empty(spark, tmp_path):
    specs = specs_of(spark, [("one", 4, "cosine", "AUTO", {}), ("two words", 4, "euclidean", "AUTO", {})])
    create_collections(spark, specs, str(tmp_path))
    table = spark.read.parquet(str(tmp_path / "collections"))
    assert table.count() == 0 and {"key", "vector", "metadata_json", "collection"} <= set(table.columns)
    with pytest.raises(CollectionExists):
        create_collections(spark, specs.limit(1), str(tmp_path))


def test_overwriting_empties_named_collections_only(spark, tmp_path):
    old, new = str(tmp_path / "old"), str(tmp_path / "new")
    create_collections(spark, specs_of(spark, [("one", 4, "cosine", "AUTO", {}), ("a=b/ä", 4, "cosine", "AUTO", {})]), old)
    rows = spark.createDataFrame([(1, "one", "k"), (2, "a=b/ä", "k"), (3, "no spec", "k")], "row_id bigint, collection string, key string")
    rows.write.mode("append").partitionBy("collection").parquet(f"{old}/collections")
    again = specs_of(spark, [("one", 8, "euclidean", "AUTO", {}), ("fresh", 4, "cosine", "AUTO", {})])
    with pytest.raises(CollectionExists):
        create_collections(spark, again, old)
    create_collections(spark, again, new, replaces=old)
    assert sorted(r["row_id"] for r in read_collections(spark, new).collect()) == [2, 3]
    assert read_collections(spark, old).count() == 3
    dimensions = {r["collection"]: r["dimension"] for r in spark.read.parquet(f"{new}/specs").collect()}
    assert dimensions == {"one": 8, "a=b/ä": 4, "fresh": 4}
    with pytest.raises(ValueError):
        create_collections(spark, again, old, replaces=old)


def test_builds_can_be_rerun_as_collections_are_added(spark, tmp_path):
    random = np.random.default_rng(0)
    rows = spark.createDataFrame(
        [(c, f"k{i}", random.standard_normal(8).tolist()) for c in ("first", "second", "third") for i in range(40)],
        "collection string, key string, vector array<float>",
    )
    first = specs_of(spark, [("first", 8, "cosine", "HNSW", {"M": 8})])
    more = specs_of(spark, [
        ("first", 8, "cosine", "IVF_PQ", {}), ("second", 8, "cosine", "HNSW", {"M": 8}),
        ("third", 8, "euclidean", "IVF_PQ", {"numPartitions": 2, "numSubVectors": 2}),
    ])
    out = str(tmp_path / "index")
    assert [r["index_type"] for r in build_indexes(spark, first, rows, out).collect()] == ["HNSW"]
    report = {r["collection"]: r for r in build_indexes(spark, more, rows, out).collect()}
    assert {c: r["status"] for c, r in report.items()} == {"first": "READY", "second": "READY", "third": "READY"}
    assert (report["first"]["index_type"], report["first"]["hnsw_m"]) == ("HNSW", 8)
    before = spark.read.parquet(f"{out}/_manifest").count()
    again = build_indexes(spark, more, rows, out)
    assert {r["collection"]: r for r in again.collect()} == report
    assert spark.read.parquet(f"{out}/_manifest").where(F.col("folder").isNotNull()).count() == before == 3
