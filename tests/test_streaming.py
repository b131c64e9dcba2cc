"""Streams equal their batch replays, also when stopped and resumed from the checkpoint."""

import os
import tempfile

from pyspark.sql import functions as F

from quiver.operators import records as R
from quiver.plans import ingest, streams
from quiver.sources.tables import read_table
from quiver.streaming import ingest as stream_ingest


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_change_log_stream_equals_batch_replay(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    cols = ["collection", "key", "put_id"]
    assert _rows(streams.stream_change_log(spark, root), cols) == _rows(ingest.tombstone_vectors(spark, root), cols)


def test_slice_stream_resumes_without_loss_or_double_apply(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    staged = read_table(spark, root, "staged_slices")
    work = tempfile.mkdtemp(prefix="slices-")
    files = sorted(r[0] for r in staged.select("slice_file").distinct().collect())
    half = set(files[: len(files) // 2])
    src = os.path.join(work, "src")
    # two arrivals of staged rows: the second folder appears after the first run stopped
    staged.where(F.col("slice_file").isin(*half)).write.parquet(os.path.join(src, "a"))
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    dims = read_table(spark, root, "vector_collections").select("collection", F.col("dimension").cast("int"))
    q = stream_ingest.start(spark, os.path.join(src, "*", "*.parquet"), src, dims, out, ckpt)
    q.awaitTermination()
    staged.where(~F.col("slice_file").isin(*half)).write.parquet(os.path.join(src, "b"))
    q = stream_ingest.start(spark, os.path.join(src, "*", "*.parquet"), src, dims, out, ckpt)
    q.awaitTermination()
    q = stream_ingest.start(spark, os.path.join(src, "*", "*.parquet"), src, dims, out, ckpt)
    q.awaitTermination()
    stored = read_table(spark, root, "stored_vectors")
    got = _rows(stream_ingest.live_rows(spark, stored, out), ["collection", "key", "slice_file", "row_index"])
    assert got == _rows(streams.stream_ingest(spark, root), ["collection", "key", "slice_file", "row_index"])
    # the batch rule: last valid slice row per key in (slice_file, row_index) order, else the stored row
    checked = stream_ingest.validate_slices(staged, dims).where("valid")
    last = R.last_per_key(checked, ["collection", "key"], F.struct("slice_file", "row_index"),
                          ["slice_file", "row_index"])
    kept = stored.select("collection", "key").join(last, ["collection", "key"], "left_anti")
    want = sorted(_rows(last, ["collection", "key", "slice_file", "row_index"])
                  + [(c, k, None, None) for c, k in _rows(kept, ["collection", "key"])],
                  key=lambda t: tuple("" if x is None else x for x in t))
    assert sorted(got, key=lambda t: tuple("" if x is None else x for x in t)) == want


def test_stream_adds_rows_to_built_indexes(spark, data_dir):
    from quiver.operators.ann.build import build_indexes

    root = os.path.join(data_dir, "sf0.01")
    work = tempfile.mkdtemp(prefix="stream-index-")
    specs = read_table(spark, root, "vector_collections").withColumn(
        "metric", F.lower(F.coalesce("distance_metric", F.lit("cosine"))))
    stored = read_table(spark, root, "stored_vectors")
    index_dir = os.path.join(work, "index")
    build_indexes(spark, specs, stored, index_dir).collect()
    dims = specs.select("collection", F.col("dimension").cast("int"))
    src = os.path.join(root, "staged_slices.parque[t]")
    q = stream_ingest.start(spark, src, root, dims, os.path.join(work, "out"), os.path.join(work, "ckpt"),
                            index_dir=index_dir)
    q.awaitTermination()
    added = {r.collection: r.rows_added for r in spark.read.parquet(os.path.join(index_dir, "_manifest_updates")).collect()}
    consumed = {r.collection: r.rows_added for r in spark.read.parquet(os.path.join(work, "out", "manifest")).collect()}
    folders = {r.collection: r.folder for r in spark.read.parquet(os.path.join(index_dir, "_manifest")).collect()}
    built = set(folders)
    assert added and all(added[c] == consumed[c] for c in added) and set(added) <= built
    codes = spark.read.parquet(os.path.join(index_dir, folders["news_clips"], "codes_added"))
    assert codes.count() == added.get("news_clips", 0)


def test_every_consumed_row_is_kept_or_rejected(spark, data_dir, tmp_path):
    root, out = os.path.join(data_dir, "sf0.01"), str(tmp_path / "out")
    streams.stream_ingest(spark, root, out)
    row = ["slice_file", "row_index"]
    staged = read_table(spark, root, "staged_slices").select("collection", *row)
    early, late = (spark.read.parquet(f"{out}/{name}") for name in ("quarantine", "quarantine_late"))
    added = spark.read.parquet(f"{out}/manifest").agg(F.sum("rows_added"), F.sum("rows_pending")).first()
    assert sum(added) + early.count() == staged.count()
    known = read_table(spark, root, "vector_collections").select("collection")
    unspecified = staged.join(known, "collection", "left_anti")
    assert late.join(unspecified, row, "left_anti").count() == 0 and late.count() <= added[1]
    assert {tuple(r["reasons"]) for r in late.collect()} <= {("dimension_mismatch",)}
