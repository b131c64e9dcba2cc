"""Version history against reference SQL, and past states read from it. The changes are made up for the tests."""

import datetime as dt
import json
import os

import duckdb

from quiver.operators import writes as W
from quiver.plans import history, ingest


def test_versions_equal_reference_sql(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    found = history.version_history(spark, root, str(tmp_path / "history"))
    con = duckdb.connect()
    for name in ("stored_vectors", "vector_deletes"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    ingest.valid_puts(spark, root).select("collection", "key", "received_at", "request_id", "position", "put_id").write.parquet(str(tmp_path / "puts"))
    con.execute(f"CREATE VIEW valid_puts AS SELECT * FROM read_parquet('{tmp_path}/puts/*.parquet')")
    naive = lambda row: tuple(x.replace(tzinfo=None) if isinstance(x, dt.datetime) else x for x in row)
    expected = sorted(map(naive, con.execute(history.VERSION_TIMES_SQL).fetchall()), key=repr)
    assert sorted(map(naive, found.drop("vector", "metadata").collect()), key=repr) == expected

    live = {(r["collection"], r["key"], r["put_id"], r["metadata"], tuple(r["vector"])) for r in ingest.refresh_collections(spark, root, str(tmp_path / "new")).collect()}
    last = history.as_of(found, dt.datetime(2100, 1, 1)).collect()
    assert {(r["collection"], r["key"], r["put_id"], r["metadata"], tuple(r["vector"])) for r in last} == live and len(last) == len(live)


def test_a_key_with_many_changes_is_numbered_over_several_tasks(spark):
    at = dt.datetime(2026, 3, 1)
    # every fifth change is a delete; two changes share each second
    changes = [("c", "hot", at + dt.timedelta(seconds=i // 2), W.DELETE if i % 10 == 9 else W.PUT, i, 0, i) for i in range(1000)]
    log = spark.createDataFrame(changes + [("c", "cold", at, W.STORED, None, None, 1)],
                                "collection string, key string, ts timestamp, kind int, request_id bigint, position int, id bigint")
    rows = W.numbered_versions(log.repartition(7)).collect()
    hot = sorted((r for r in rows if r["key"] == "hot"), key=lambda r: r["version"])
    ordered = sorted(changes, key=lambda c: (c[2], c[3], c[4]))
    expected = [(c[6], n[2], "delete" if n[3] == W.DELETE else "write") for c, n in zip(ordered, ordered[1:]) if c[3] != W.DELETE]
    assert [r["version"] for r in hot] == list(range(1, len(hot) + 1))
    assert [(r["id"], r["valid_to"], r["ended_by"]) for r in hot] == expected + ([] if ordered[-1][3] == W.DELETE else [(ordered[-1][6], None, None)])
    assert [(r["version"], r["valid_to"]) for r in rows if r["key"] == "cold"] == [(1, None)]


def test_metadata_is_merged_for_live_rows_only(spark):
    live = spark.createDataFrame([("a", "x", 1), ("a", "y", None)], "collection string, key string, put_id long")
    stored = spark.createDataFrame([("a", "y", [2.0], '{"b": 2, "c": null}', "shoes", None, None, None, None)],
                                   "collection string, key string, vector array<float>, metadata_json string, category string, "
                                   "score double, published_date string, is_public boolean, age long")
    puts = spark.createDataFrame([(1, [1.0], '{"b": 1}'), (2, [3.0], '{"b": 3}')], "put_id long, vector array<float>, metadata string")
    found = W.with_data(live, stored, puts)
    assert {r["key"]: json.loads(r["metadata"]) for r in found.collect()} == {"x": {"b": 1}, "y": {"b": 2, "category": "shoes"}}
    # nothing is merged below a join, where rows that lost are still there
    joined = None
    for line in found._jdf.queryExecution().analyzed().toString().splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        joined = depth if " Join " in f" {line.lstrip(' :+-')} " else joined if joined is not None and depth > joined else None
        assert joined is None or "to_json" not in line
