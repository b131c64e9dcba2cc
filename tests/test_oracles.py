"""Jobs compared with their reference SQL, run by DuckDB over the same tables (sf0.01)."""

import glob
import math
import os

import duckdb
import pytest

from quiver.plans import  paging, vectors


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(values):
    return sorted((tuple(norm(x) for x in r) for r in values), key=repr)


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "sf0.01", "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def test_list_pages_match_reference_sql(spark, data_dir, duck):
    df = paging.list_vectors(spark, os.path.join(data_dir, "sf0.01")).drop("metadata")
    got = rows_of([tuple(r) for r in df.collect()])
    want = rows_of(duck.execute(paging.LIST_VECTORS_PAGES_SQL).fetchall())
    assert got == want


def test_get_rows_match_reference_sql(spark, data_dir, duck):
    df = paging.get_vectors(spark, os.path.join(data_dir, "sf0.01")).drop("metadata")
    got = rows_of([tuple(r) for r in df.collect()])
    want = rows_of(duck.execute(paging.GET_VECTORS_ROWS_SQL).fetchall())
    assert got == want
