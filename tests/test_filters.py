"""Filter semantics on small made-up rows, and agreement of the JVM and Arrow evaluators."""

import json

import numpy as np
import pytest

from quiver.functions import filters as FL
from quiver.functions.filter_eval import MetadataBlock, evaluate
from quiver.functions.json_values import merged_json

# made-up rows: key, metadata_json and typed columns (category, score, published_date, is_public, age)
ROWS = [
    ("empty", "{}", None, None, None, None, None),
    ("x_null", '{"x": null}', None, None, None, None, None),
    ("x_one", '{"x": 1}', None, None, None, None, None),
    ("x_str5", '{"x": "5"}', None, None, None, None, None),
    ("x_eight", '{"x": 8.0, "zoom": 8}', None, None, None, None, None),
    ("typed", '{"dynamic_field": "value123", "optional_field": "o"}', "test", 0.95, "2023-05-01", True, 17),
    ("typed2", '{"category": "ignored"}', "example", 0.87, "2022-01-01", False, 40),
    ("json_cat", '{"category": "test", "score": 0.9}', None, None, None, None, None),
    ("json_str_score", '{"category": "test", "score": "0.9"}', None, None, None, None, None),
    ("quote", '{"category": "it\'s"}', None, None, None, None, None),
    ("space", '{"category": " test"}', None, None, None, None, None),
    ("bad", "not json", None, None, None, None, None),
    ("array", "[1, 2]", None, None, None, None, None),
    ("nulltext", None, None, None, None, None, None),
    ("dotted", '{"a.b": 3, "tags": ["AI"]}', None, None, None, None, None),
]
SCHEMA = ("key string, metadata_json string, category string, score double, published_date string, "
          "is_public boolean, age bigint")


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def keys_where(df, doc):
    return sorted(r[0] for r in df.where(FL.to_column(doc)).select("key").collect())


def leaf(op, key, value):
    return {"operator": op, "metadata_key": key, "value": value}


def test_truth_table(rows):
    assert "empty" not in keys_where(rows, leaf("equals", "x", 1))
    assert "empty" not in keys_where(rows, leaf("not_equals", "x", 1))
    assert "empty" not in keys_where(rows, leaf("not_in", "x", [1]))
    assert "empty" in keys_where(rows, leaf("not_in", "x", []))
    assert "x_one" not in keys_where(rows, leaf("in", "x", []))
    assert "x_null" not in keys_where(rows, leaf("exists", "x", True))
    assert "x_str5" not in keys_where(rows, leaf("greater_than", "x", 1))
    assert len(keys_where(rows, {"operator": "or", "conditions": []})) == len(ROWS)


def test_typed_column_first_then_json(rows):
    assert keys_where(rows, leaf("equals", "category", "test")) == ["json_cat", "json_str_score", "typed"]
    assert keys_where(rows, leaf("equals", "dynamic_field", "value123")) == ["typed"]
    assert keys_where(rows, leaf("equals", "category", "it's")) == ["quote"]


def test_numbers_compare_by_value_and_types_must_match(rows):
    assert keys_where(rows, leaf("equals", "zoom", 8)) == ["x_eight"]
    assert keys_where(rows, leaf("equals", "x", 8)) == ["x_eight"]
    assert "json_str_score" not in keys_where(rows, leaf("greater_than", "score", 0.5))
    assert keys_where(rows, {"operator": "and", "conditions": [
        leaf("equals", "category", "test"), leaf("greater_than", "score", 0.8)]}) == ["json_cat", "typed"]


def test_not_is_two_valued(rows):
    eq = set(keys_where(rows, leaf("equals", "category", "test")))
    neg = set(keys_where(rows, {"operator": "not", "operand": leaf("equals", "category", "test")}))
    assert eq.isdisjoint(neg) and eq | neg == {r[0] for r in ROWS}


def test_invalid_documents_raise():
    for doc in ['{"operator": "regex", "metadata_key": "a", "value": 1}', '{"operator": "equals", "value": 1}',
                '{"operator": "and", "conditions": {}}', "category = shoes", "[1]"]:
        with pytest.raises(FL.FilterError):
            FL.parse_filter(doc)
    assert FL.parse_filter(None) == FL.TRUE and FL.parse_filter("{}") == FL.TRUE


def test_nonfilterable_keys_are_refused():
    with pytest.raises(FL.FilterError):
        FL.to_column(leaf("equals", "description", "x"), nonfilterable=["description"])


DOCS = [
    leaf("equals", "category", "test"), leaf("not_equals", "category", "test"), leaf("greater_equal", "score", 0.9),
    leaf("less_than", "published_date", "2023-01-01"), leaf("in", "category", ["test", "example"]),
    leaf("not_in", "category", ["test"]), leaf("not_in", "x", []), leaf("exists", "optional_field", False),
    leaf("$eq", "is_public", True), leaf("equals", "a.b", 3), leaf("in", "tags", ["AI"]),
    {"operator": "or", "operands": [leaf("equals", "x", 1), leaf("$lte", "age", 18)]},
    {"operator": "$and", "value": []},
]


def test_arrow_evaluator_agrees_with_columns(rows):
    merged = [r[0] for r in rows.orderBy("key").select(merged_json()).collect()]
    keys = [r[0] for r in rows.orderBy("key").select("key").collect()]
    block = MetadataBlock(merged)
    for doc in DOCS:
        got = sorted(np.array(keys)[evaluate(FL.parse_filter(json.dumps(doc)), block)].tolist())
        assert got == keys_where(rows, doc), doc


def test_lenient_and_by_field(rows):
    ne = sorted(r[0] for r in rows.where(FL.lenient_column(leaf("not_equals", "category", "test"))).select("key").collect())
    assert "empty" in ne and "typed" not in ne
    gt = sorted(r[0] for r in rows.where(FL.lenient_column(leaf("greater_than", "score", 0.5))).select("key").collect())
    assert "json_str_score" in gt
    assert rows.where(FL.lenient_column({"operator": "or", "conditions": []})).count() == 0
    present = sorted(r[0] for r in rows.where(FL.by_field_column({"x": {"exists": True}})).select("key").collect())
    assert "x_null" in present


def test_long_metadata_text_is_parsed(spark):
    # made-up metadata with a very long value and escaped quotes
    long = '{"body": "' + "x" * 200000 + '\\"", "category": "test"}'
    df = spark.createDataFrame([("long", long)], "key string, metadata_json string")
    typed = {}
    assert df.where(FL.to_column(leaf("equals", "category", "test"), typed=typed)).count() == 1
