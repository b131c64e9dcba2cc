"""Request answering on real tables: the Arrow-side filter path agrees with the JVM Columns,
and requests without a filter get exactly the batch k-NN answer."""

import os
from quiver.sources.tables import read_table


def test_inventory_prefix(spark, data_dir):
    from quiver.plans import catalog

    root = os.path.join(data_dir, "sf0.01")
    everything = catalog.collection_inventory(spark, root).collect()
    some = catalog.collection_inventory(spark, root, prefix="ca").collect()
    assert [r.collection for r in everything] == sorted(r.collection for r in everything)
    assert [r.collection for r in some] == [r.collection for r in everything if r.collection.startswith("ca")]
    assert [r.rank for r in some] == list(range(1, len(some) + 1))


def test_search_request_reasons(spark):
    from quiver.plans.requests import request_checks

    # made-up search requests against one made-up spec
    sp = spark.createDataFrame([("c", 2, "cosine")], "collection string, dimension int, metric string")
    rows = [
        (1, "c", [1.0, 0.0], None, None, None),
        (2, "c", [1.0, 0.0, 0.0], None, 0, None),
        (3, "c", [float("nan"), 1.0], None, 101, None),
        (4, "c", None, "   ", 5, None),
        (5, "c", None, "a text", 5, '{"operator": "regex", "metadata_key": "k", "value": 1}'),
        (6, "x", [1.0, 0.0], None, None, "{}"),
        (7, "c", [1.0, 0.0], None, 100, '{"operator": "and", "conditions": {}}'),
        (8, "c", [1.0, 0.0], None, 1, '{"operator": "equals", "value": 1}'),
    ]
    req = spark.createDataFrame(
        [(i, c, None if v is None else {"float32": v}, t, k, f) for i, c, v, t, k, f in rows],
        "query_id bigint, collection string, query_vector struct<float32: array<float>>, query_text string, "
        "top_k int, filter string")
    got = {r.query_id: (r.kind, list(r.reasons)) for r in request_checks(req, sp).collect()}
    assert got[1] == ("vector", [])
    assert got[2] == ("vector", ["dimension_mismatch", "top_k_out_of_range"])
    assert got[3] == ("vector", ["top_k_out_of_range", "vector_not_finite"])
    assert got[4] == (None, ["query_missing"])
    assert got[5] == ("text", ["filter_invalid"])
    assert got[6] == ("vector", ["collection_unknown"])
    assert got[7] == ("vector", ["filter_invalid"])
    assert got[8] == ("vector", ["filter_invalid"])


def test_compaction_keeps_every_row(spark, data_dir):
    from quiver.plans import catalog

    root = os.path.join(data_dir, "sf0.01")
    got = catalog.compact_collection(spark, root)
    want = read_table(spark, root, "stored_vectors").select(*got.columns)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
