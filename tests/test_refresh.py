import json
import os

import duckdb

from quiver.operators.writes import with_data
from quiver.plans import ingest


def test_live_rows_carry_their_last_change(spark):
    live = spark.createDataFrame([("c", "a", 7), ("c", "b", None), ("c", "n", 8)], "collection string, key string, put_id bigint")
    typed = "category string, score double, published_date string, is_public boolean, age bigint"
    stored = spark.createDataFrame(
        [("c", "a", [1.0], '{"old": 1}', "x", None, None, None, None), ("c", "b", [2.0], '{"k": null, "age": "old"}', None, 0.5, None, None, 3)],
        f"collection string, key string, vector array<float>, metadata_json string, {typed}")
    puts = spark.createDataFrame([(7, [3.0], '{"new": [1, 2], "gone": null}\n'), (8, [4.0], '{"gone": null}')],
                                 "put_id bigint, vector array<float>, metadata string")
    found = {r["key"]: (r["vector"], json.loads(r["metadata"] or "null")) for r in with_data(live, stored, puts).collect()}
    assert found == {"a": ([3.0], {"new": [1, 2]}), "b": ([2.0], {"score": 0.5, "age": 3}), "n": ([4.0], None)}


def test_refreshed_collections_equal_the_replay(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    con = duckdb.connect()
    for name in ("stored_vectors", "vector_puts", "vector_deletes", "vector_collections"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    found = ingest.refresh_collections(spark, root, str(tmp_path / "new"))
    assert found.columns == ["collection", "key", "put_id", "vector", "metadata"]
    rows = found.collect()
    assert {tuple(r)[:3] for r in rows} == set(con.execute(ingest.LIVE_KEYS_SQL).fetchall())
    assert len({tuple(r)[:2] for r in rows}) == len(rows) and all(r["vector"] for r in rows)
    built = {r["collection"] for r in spark.read.parquet(str(tmp_path / "new/indexes/_manifest")).collect()}
    assert built and built <= {r["collection"] for r in rows}
