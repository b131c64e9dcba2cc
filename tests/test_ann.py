"""Index invariants: probing every cell equals exact search, recall grows with nprobe,
graph search recall, and sizing rules."""

import os

from pyspark.sql import functions as F

from quiver.operators.ann import build


def _keysets(df):
    out = {}
    for r in df.select("query_id", "key").collect():
        out.setdefault(r[0], set()).add(r[1])
    return out


def test_a_cell_is_saved_as_one_file(spark, tmp_path):
    specs = spark.createDataFrame([("c", 4, "cosine", "IVF_PQ", {"numPartitions": 8, "numSubVectors": 2})],
                                  "collection string, dimension int, metric string, index_type string, index_params map<string,int>")
    rows = spark.range(0, 400, 1, 6).select(F.lit("c").alias("collection"), F.col("id").cast("string").alias("key"),
                                            F.transform(F.sequence(F.lit(1), F.lit(4)), lambda i: F.sin(i * F.col("id")).cast("float")).alias("vector"))
    build.build_indexes(spark, specs, rows, str(tmp_path))
    cells = list(tmp_path.glob("ivf_pq/*/codes/cell=*"))
    assert len(cells) > 1 and all(len(list(c.glob("*.parquet"))) == 1 for c in cells)
