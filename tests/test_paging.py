"""Keyset paging cases: order, tokens, full pages, and a token that is plain data."""

import pytest
from pyspark.sql import functions as F

from quiver.functions.segments import key_hash
from quiver.operators.paging import first_keys_after


def page(spark, keys, m, token=None, bucket=4096):
    rows = spark.createDataFrame([("c", k) for k in keys], "collection string, key string").select(
        "collection", "key", key_hash("key").alias("seg_hash"))
    q = spark.createDataFrame([(1, "c", m, token, None, None)],
                              "rid bigint, collection string, m bigint, token string, seg_n bigint, seg_id bigint")
    return [r.key for r in first_keys_after(q, rows, bucket=bucket).orderBy("rank").collect()]


@pytest.mark.parametrize("bucket", [4096, 2])
def test_pages(spark, bucket):
    assert page(spark, ["doc1", "doc2", "doc3"], 10, bucket=bucket) == ["doc1", "doc2", "doc3"]
    assert page(spark, [f"doc{i}" for i in range(5)], 5, bucket=bucket) == [f"doc{i}" for i in range(5)]
    assert page(spark, ["zebra", "alpha", "beta", "gamma"], 10, bucket=bucket) == ["alpha", "beta", "gamma", "zebra"]
    assert page(spark, [f"doc{i}" for i in range(10)], 10, "doc5", bucket=bucket) == ["doc6", "doc7", "doc8", "doc9"]
    # a made-up hostile token: it is compared as data, never interpreted
    assert page(spark, ["doc1", "doc2"], 5, "doc1' OR '1'='1", bucket=bucket) == ["doc2"]


def test_segments_partition_keys(spark):
    keys = [f"key-{i}" for i in range(200)] + ["Key-1", " key-1"]
    df = spark.createDataFrame([(k,) for k in keys], "key string").select(
        "key", F.pmod(key_hash("key"), F.lit(8)).alias("s"))
    assert df.count() == len(keys) and df.select("key").distinct().count() == len(keys)
    assert set(r.s for r in df.collect()) <= set(range(8))
