"""Metadata texts are made up for the tests, broken ones included."""

import json

from pyspark.sql import functions as F

from quiver.functions import json_values, metadata
from quiver.operators.metadata_ops import infer_types


def column(spark, texts, **columns):
    frame = spark.createDataFrame(list(enumerate(texts)), "i int, meta string").coalesce(1)
    return sorted(frame.select("i", *(c.alias(n) for n, c in columns.items())).collect())


def test_only_one_whole_object_has_members(spark):
    good = ['{"a":1}', '\t{"a":1}\n', "{}", ' {"a":{"b":[1,2]}} ', '{"a":"}]"}']
    bad = ['{"a":1}}', '{"a":1}]', '{"a":1} x', '{"a":1},{"b":2}', '{"a":1},', '{"a":', "[1]", "null", "", None, '"a"', '{"a":NaN}']
    rows = column(spark, good + bad, members=F.size(json_values.members("meta")), one=json_values.is_one_object("meta"))
    assert [r["one"] for r in rows] == [True] * len(good) + [False] * len(bad)
    assert [r["members"] for r in rows[: len(good)]] == [1, 1, 0, 1, 1]


def test_promotion_keeps_every_member(spark):
    texts = [
        '{"age": 30, "score": 8, "category": "shoes", "x": [1]}\n',
        '\t{"age": 30.0, "is_public": "yes"}',
        '{"age": 123456789012345678901234567890}',
        '{"age": 3e1, "optional": null}',
    ]
    rows = column(spark, texts, **{c: v for c, v in zip([*metadata.STORED_PROMOTION, "rest"], metadata.promote(F.col("meta")))})
    assert [r["age"] for r in rows] == [30, None, None, None]
    assert (rows[0]["score"], rows[0]["category"]) == (8.0, "shoes")
    rest = [json.loads(r["rest"]) for r in rows]
    assert rest == [{"x": [1]}, {"age": 30, "is_public": "yes"}, {"age": 123456789012345678901234567890}, {"age": 30}]


def test_fractions_are_no_integers(spark):
    texts = ['{"whole": 1, "part": 8.0, "mix": 1, "key": "a"}', '{"whole": -2, "part": 9.0, "mix": "1"}', '{"whole": 3}}']
    table = spark.createDataFrame([("c", t) for t in texts], "collection string, meta string")
    found = {r["metadata_key"]: (r["inferred_type"], r["value_count"]) for r in infer_types(table, "meta").collect()}
    assert found == {"whole": ("bigint", 2), "part": ("double", 2), "mix": ("json", 2), "key": ("json", 1)}
