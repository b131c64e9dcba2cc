"""Idempotent index build job.

Sizes each collection's index from its spec and row count, builds READY ones (HNSW graphs for
all HNSW collections in one sharded job per parameter set; IVF cells plus PQ codebooks and
codes per IVF-PQ collection), saves each build in a folder of its own and appends manifest rows
(collection, algorithm, dimension, metric, vector count, parameters, cells to probe, folder). A collection already in the manifest
is kept as is and reported READY; writes elsewhere never trigger a build.
"""

from __future__ import annotations

import uuid
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quiver.operators import batch_search
from quiver.operators.ann import hnsw, ivf, pq
from quiver.operators.ann.sizing import (AUTO_IVF_MIN_DIM, AUTO_IVF_MIN_ROWS, HNSW_EF_CONSTRUCTION, HNSW_M,
                                         auto_m, auto_nlist)
from quiver.session import path_exists

PARAMETERS = ("nlist", "m", "hnsw_m", "ef_construction")
MANIFEST = ("collection string, algorithm string, dimension int, metric string, vector_count bigint, nlist int, m int, "
            "hnsw_m int, ef_construction int, nprobe int, folder string, built_at timestamp")
KNOWN_TYPES = ("AUTO", "HNSW", "IVF_PQ", "NONE")
# a search probes as many cells as find this share of the nearest rows; later rows may lie less well
TARGET_RECALL = 0.95
MIN_NPROBE = 16
MEASURED_QUERIES = 200
MEASURED_K = 100  # the most that a request asks for
GRAPH_EF = 256
PASSING = 10  # a filtered search goes on until it has seen so many passing rows for each that it returns


def _param(name: str) -> Column:
    return F.try_element_at(F.col("index_params"), F.lit(name))


def plan(specs: DataFrame, rows: DataFrame) -> DataFrame:
    """One row per spec: status, built type and its parameters."""
    counts = rows.groupBy("collection").agg(F.count(F.lit(1)).alias("n"))
    s = specs.join(counts, "collection", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    t = F.coalesce(F.col("index_type"), F.lit("AUTO"))
    built = F.when(t == "AUTO", F.when((F.col("n") >= AUTO_IVF_MIN_ROWS) & (F.col("dimension") >= AUTO_IVF_MIN_DIM),
                                       "IVF_PQ").otherwise("HNSW")).otherwise(t)
    status = (F.when(t == "NONE", "SKIPPED")
              .when(~t.isin(*KNOWN_TYPES) | (F.col("n") == 0), "ERROR").otherwise("READY"))
    s = s.withColumn("status", status).withColumn("_type", F.when(F.col("status") == "READY", built))
    ivf_ = F.col("_type") == "IVF_PQ"
    hnsw_ = F.col("_type") == "HNSW"
    return s.select(
        "collection", "status", F.col("_type").alias("index_type"),
        F.when(ivf_, F.coalesce(_param("numPartitions"), auto_nlist(F.col("n")))).cast("int").alias("nlist"),
        F.when(ivf_, F.coalesce(_param("numSubVectors"), auto_m(F.col("dimension")))).cast("int").alias("m"),
        F.when(hnsw_, F.coalesce(_param("M"), F.lit(HNSW_M))).cast("int").alias("hnsw_m"),
        F.when(hnsw_, F.coalesce(_param("efConstruction"), F.lit(HNSW_EF_CONSTRUCTION))).cast("int").alias("ef_construction"),
        F.col("dimension").cast("int").alias("dimension"), "metric", F.col("n").cast("bigint").alias("vector_count"))


def probes_needed(model: ivf.IvfModel, assigned: DataFrame, metric: str, queries: DataFrame | None = None) -> int:
    """How many cells a search must probe to find ``TARGET_RECALL`` of the nearest rows on average.

    Measured against exact search, for a sample of the index's own rows and, if given, of
    ``queries`` (qvec, k). Each of the two must reach the target.
    """
    own = assigned.orderBy(F.xxhash64("key")).limit(MEASURED_QUERIES).select(
        F.lit(0).alias("kind"), F.col("key").alias("qkey"), F.col("vector").alias("qvec"), F.lit(MEASURED_K).alias("k"))
    if queries is not None:
        asked = queries.orderBy(F.xxhash64("qvec")).limit(MEASURED_QUERIES)
        own = own.unionByName(asked.select(F.lit(1).alias("kind"), F.lit(None).cast("string").alias("qkey"), "qvec", F.col("k").cast("int").alias("k")))
    sample = own.collect()  # a few hundred at most
    asked = assigned.sparkSession.createDataFrame(
        [(i, "", q.qkey or "", q.qvec, metric, q.k) for i, q in enumerate(sample)],
        "qid bigint, collection string, qkey string, qvec array<float>, metric string, k int")
    near = batch_search.search(asked, assigned.select(F.lit("").alias("collection"), "key", "vector", "cell"),
                        exclude_self=True, carry=["cell"]).select("qid", "cell").toPandas()
    if near.empty:
        return min(MIN_NPROBE, model.cells)
    x = np.array([q.qvec for q in sample], dtype=np.float64)
    if metric == "cosine":
        x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)
    place = np.argsort(ivf.nearest_n(x, model.centroids, model.cells), axis=1)
    qid = near["qid"].to_numpy()
    wanted = np.bincount(qid, minlength=len(sample))
    found = np.zeros((len(sample), model.cells))
    np.add.at(found, (qid, place[qid, near["cell"].to_numpy()]), 1 / wanted[qid])
    kind = np.array([q.kind for q in sample])
    recall = np.min([found[(kind == k) & (wanted > 0)].mean(axis=0).cumsum() for k in set(kind[wanted > 0])], axis=0)
    return min(model.cells, max(MIN_NPROBE, 1 + int(np.argmax(recall >= TARGET_RECALL))))


def build_indexes(spark: SparkSession, specs: DataFrame, rows: DataFrame, out: str, queries: DataFrame | None = None) -> DataFrame:
    """Builds the READY indexes that the manifest lacks, and reports all: kept ones as they were built.

    The number of cells that a search of an IVF-PQ index probes is measured and entered with it, on
    its rows and on ``queries`` (collection, qvec, k) that are typical of later ones.

    Every build writes a new folder and enters it in the manifest at once. A rerun after a crash
    therefore repeats only the builds that were not entered, and leaves their old folders alone.

    ``rows`` may have ``metadata`` text; searches can then filter by it.
    """
    manifest_path = f"{out}/_manifest"
    built = _manifest(spark, manifest_path)
    names = {r["collection"] for r in built.select("collection").collect()}
    # the plan has one row per collection spec, so it is read on the driver to drive the builds
    planned = plan(specs, rows)
    todo = [r for r in planned.where(F.col("status") == "READY").collect() if r["collection"] not in names]

    def enter(done: list[Row], folder: str, nprobe: int | None = None) -> None:
        entries = [(r["collection"], r["index_type"], r["dimension"], r["metric"], r["vector_count"], *(r[p] for p in PARAMETERS), nprobe, folder)
                   for r in done]
        (spark.createDataFrame(entries, MANIFEST.replace(", built_at timestamp", "")).coalesce(1)
         .withColumn("built_at", F.current_timestamp()).write.mode("append").parquet(manifest_path))

    for (m, efc) in sorted({(r["hnsw_m"], r["ef_construction"]) for r in todo if r["index_type"] == "HNSW"}):
        alike = [r for r in todo if r["index_type"] == "HNSW" and (r["hnsw_m"], r["ef_construction"]) == (m, efc)]
        sel = rows.where(F.col("collection").isin([r["collection"] for r in alike]))
        folder = f"hnsw/{uuid.uuid4().hex}"
        graph = hnsw.build(sel.join(specs.select("collection", "metric"), "collection"), m=m, ef_construction=efc)
        graph.write.partitionBy("collection").parquet(f"{out}/{folder}")
        enter(alike, folder)
    for r in todo:
        if r["index_type"] != "IVF_PQ":
            continue
        sel = rows.where(F.col("collection") == r["collection"])
        normalise, folder = r["metric"] == "cosine", f"ivf_pq/{uuid.uuid4().hex}"
        cells = ivf.train(ivf.training_points(sel, normalise), nlist=r["nlist"])
        codebooks = pq.train(sel, r["dimension"], r["m"])
        cells.to_frame(spark).write.parquet(f"{out}/{folder}/centroids")
        codebooks.to_frame(spark).write.parquet(f"{out}/{folder}/codebooks")
        assigned = sel.withColumn("cell", ivf.assign_column(spark, cells, ivf.space_column(normalise)))
        (_by_cell(assigned.select("cell", "key", pq.encode_column(spark, codebooks).alias("codes"), "vector", *_metadata(sel)))
         .write.partitionBy("cell").parquet(f"{out}/{folder}/codes"))
        listed = spark.read.schema(LISTED).parquet(f"{out}/{folder}/codes")
        typical = queries.where(F.col("collection") == r["collection"]) if queries is not None else None
        enter([r], folder, probes_needed(cells, listed, r["metric"], typical))

    kept = built.select("collection", F.struct(F.col("algorithm").alias("index_type"), *PARAMETERS).alias("kept"))
    report = planned.join(F.broadcast(kept), "collection", "left")
    return report.select(
        "collection", F.when(F.col("kept").isNotNull(), "READY").otherwise(F.col("status")).alias("status"),
        *(F.when(F.col("kept").isNotNull(), F.col(f"kept.{c}")).otherwise(F.col(c)).alias(c) for c in ("index_type", *PARAMETERS)))


def _manifest(spark: SparkSession, path: str) -> DataFrame:
    """One row per built collection; its rows are few, and held by the session, so that later builds don't change them."""
    rows = spark.read.schema(MANIFEST).parquet(path).collect() if path_exists(spark, path) else []
    return spark.createDataFrame(rows, MANIFEST)


def _by_cell(rows: DataFrame) -> DataFrame:
    """Rows dealt so that a cell is written as one file, not one from every task; only very large cells are split."""
    return rows.hint("rebalance", "cell")


def _load_cells(spark: SparkSession, base: str) -> ivf.IvfModel:
    cents = sorted(spark.read.parquet(f"{base}/centroids").collect())
    return ivf.IvfModel(np.array([r.centroid for r in cents], dtype=np.float64),
                        np.array([r["size"] for r in cents], dtype=np.int64))


def _load_codebooks(spark: SparkSession, base: str, dim: int) -> pq.PqModel:
    book_rows = spark.read.parquet(f"{base}/codebooks").collect()
    m = 1 + max(r.subspace for r in book_rows)
    k = 1 + max(r.code for r in book_rows)
    books = np.zeros((m, k, len(book_rows[0].centroid)))
    for r in book_rows:
        books[r.subspace, r.code] = r.centroid
    return pq.PqModel(books, dim)


def _metadata(rows: DataFrame) -> list[str]:
    return ["metadata"] if "metadata" in rows.columns else []


LISTED = "cell int, key string, vector array<float>, metadata string"


def _listed(spark: SparkSession, base: str, columns: list[str]) -> DataFrame:
    """The rows that an IVF-PQ index holds: ``cell``, ``key`` and ``columns``. With a filter on ``cell``,
    only those cells' files are read, and the keys of the added batches: a key's last batch
    supersedes its older rows."""
    columns = ["cell", "key", *columns]
    rows = spark.read.schema(LISTED).parquet(f"{base}/codes").select(columns)
    if path_exists(spark, f"{base}/codes_added"):
        added = spark.read.schema(f"{LISTED}, batch bigint").parquet(f"{base}/codes_added").select(*columns, "batch")
        last = added.groupBy("key").agg(F.max("batch").alias("batch"))
        # a removed key has no cell
        rows = rows.join(last, "key", "left_anti").unionByName(added.join(last, ["key", "batch"]).drop("batch")).where("cell IS NOT NULL")
    return rows


def _graph(spark: SparkSession, index_dir: str, built: list[Row]) -> DataFrame:
    """The saved graphs with all shards that were added later. ``live`` tells which rows hold their key's last state."""
    columns = ["collection", F.col("shard").cast("string").alias("shard"), "key", "level", "vector", "neighbours", "metadata"]
    graph = reduce(DataFrame.unionByName, [spark.read.parquet(f"{index_dir}/{folder}").select(*columns, F.lit(-1).cast("long").alias("batch"))
                                           for folder in sorted({r.folder for r in built})])
    if path_exists(spark, f"{index_dir}/hnsw_changed"):
        added = spark.read.schema(T.StructType([*hnsw.GRAPH_SCHEMA, T.StructField("batch", T.LongType())])).parquet(f"{index_dir}/hnsw_added").select(*columns, "batch")
        graph = graph.unionByName(added.withColumn("shard", F.concat_ws("/", "batch", "shard")))
        changed = spark.read.schema("collection string, key string, batch bigint").parquet(f"{index_dir}/hnsw_changed")
        last = changed.groupBy("collection", "key").agg(F.max("batch").alias("last"))
        graph = graph.join(last, ["collection", "key"], "left").withColumn("live", F.coalesce("last", F.lit(-1)) == F.col("batch")).drop("last")
    return graph.where(F.col("collection").isin([r.collection for r in built])).drop("batch")


def _cells_of_filters(rows: DataFrame, asked: DataFrame, least: int) -> DataFrame:
    """For each query, the cells to search: from the nearest on, those with a passing row, until ``least``
    cells and ``PASSING`` times k passing rows are covered.

    ``asked`` has ``cells``, all of them, nearest first. Only metadata is read to count the rows that pass.
    """
    counts = batch_search.match_counts(asked, rows, filter_col="filter", meta_col="metadata", by="cell")
    ranked = asked.select("*", F.posexplode("cells").alias("place", "cell")).drop("cells").join(counts, ["qid", "cell"])
    before = Window.partitionBy("qid").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.sum("matches").over(before), F.lit(0))
    ranked = ranked.withColumn("covered", covered).where((F.col("place") < least) | (F.col("covered") < PASSING * F.col("k")))
    return ranked.drop("place", "matches", "covered")


def search_indexes(spark: SparkSession, index_dir: str, queries: DataFrame, nprobe: int | None = None) -> DataFrame:
    """The top k of every query, from the saved indexes of its collection and by exact distance.

    An IVF-PQ index is searched in the ``nprobe`` nearest cells. Without ``nprobe``, as many cells are
    probed as the index was measured to need, or all if it never was. Proximity graphs are searched
    with at least ``GRAPH_EF`` candidates.

    ``queries``: qid, collection, qvec, metric, k, and perhaps ``filter``, a valid filter document or
    null: then only rows whose metadata passes count, and cells without any such row are skipped.
    Queries of collections without an index under ``index_dir`` get no rows. Returns qid, rank, key, distance.
    """
    filtered = "filter" in queries.columns
    built = _manifest(spark, f"{index_dir}/_manifest").collect()  # one row per built collection
    found = [spark.createDataFrame([], "qid bigint, key string, distance double, rank int")]
    for r in (r for r in built if r.algorithm == "IVF_PQ"):
        base, asked = f"{index_dir}/{r.folder}", queries.where(F.col("collection") == r.collection)
        model, least = _load_cells(spark, base), nprobe or r.nprobe or 10**9
        x = ivf.space_column(r.metric == "cosine", "qvec")
        if filtered:
            free = asked.where("filter IS NULL").withColumn("cell", F.explode(ivf.probe_column(spark, model, x, least)))
            bound = asked.where("filter IS NOT NULL").withColumn("cells", ivf.probe_column(spark, model, x, model.cells))
            held = _listed(spark, base, ["metadata"]).withColumn("collection", F.lit(r.collection))
            asked = free.unionByName(_cells_of_filters(held, bound, least)).checkpoint()
        else:
            asked = asked.withColumn("cell", F.explode(ivf.probe_column(spark, model, x, least)))
        rows = _listed(spark, base, ["vector", *(["metadata"] if filtered else [])]).withColumn("collection", F.lit(r.collection))
        found.append(batch_search.search(asked, rows, parts=["collection", "cell"], **({"filter_col": "filter", "meta_col": "metadata"} if filtered else {})))
    graphs = [r for r in built if r.algorithm == "HNSW"]
    if graphs:
        metrics = spark.createDataFrame([(r.collection, r.metric) for r in graphs], "collection string, metric string")
        found.append(hnsw.search(_graph(spark, index_dir, graphs), queries.drop("metric"), metrics, ef=GRAPH_EF))
    return reduce(DataFrame.unionByName, found)


def add_to_indexes(spark: SparkSession, index_dir: str, new_rows: DataFrame, batch_id: int) -> None:
    """Add rows (collection, key, vector) to the indexes built under ``index_dir`` without
    retraining: IVF-PQ rows get their cell and codes, HNSW rows a new graph shard per batch.
    Everything a batch adds goes to ``.../batch=<id>`` folders written with overwrite, so a
    replayed batch changes nothing; a later batch supersedes older rows of the same key.
    A row without a vector removes its key. Rows may have ``metadata`` text, like those of the build.
    """
    manifest_path = f"{index_dir}/_manifest"
    if not path_exists(spark, manifest_path):
        return
    # the manifest has one row per built collection
    built = _manifest(spark, manifest_path).collect()
    names = [r.collection for r in built]
    rows = new_rows.where(F.col("collection").isin(names)).persist()
    try:
        counts = rows.groupBy("collection").agg(F.count(F.lit(1)).alias("rows_added"))
        for r in built:
            if r.algorithm != "IVF_PQ":
                continue
            sel = rows.where(F.col("collection") == r.collection)
            base = f"{index_dir}/{r.folder}"
            cells, books = _load_cells(spark, base), _load_codebooks(spark, base, r.dimension)
            coded = (sel.where(F.col("vector").isNotNull())
                     .withColumn("cell", ivf.assign_column(spark, cells, ivf.space_column(r.metric == "cosine")))
                     .select("cell", "key", pq.encode_column(spark, books).alias("codes"), "vector", *_metadata(rows)))
            removed = sel.where(F.col("vector").isNull()).select("key")
            (_by_cell(coded.unionByName(removed, allowMissingColumns=True).withColumn("batch_id", F.lit(batch_id)))
             .write.mode("overwrite").partitionBy("cell").parquet(f"{base}/codes_added/batch={batch_id}"))
        for (m, efc) in sorted({(r.hnsw_m, r.ef_construction) for r in built if r.algorithm == "HNSW"}):
            alike = [(r.collection, r.metric) for r in built if r.algorithm == "HNSW" and (r.hnsw_m, r.ef_construction) == (m, efc)]
            sel = rows.join(F.broadcast(spark.createDataFrame(alike, "collection string, metric string")), "collection")
            (hnsw.build(sel, m=m, ef_construction=efc).write.mode("overwrite").partitionBy("collection")
             .parquet(f"{index_dir}/hnsw_added/m={m}/efc={efc}/batch={batch_id}"))
        graphs = [r.collection for r in built if r.algorithm == "HNSW"]
        if graphs:
            (rows.where(F.col("collection").isin(graphs)).select("collection", "key")
             .write.mode("overwrite").partitionBy("collection").parquet(f"{index_dir}/hnsw_changed/batch={batch_id}"))
        (counts.join(spark.createDataFrame([(r.collection, r.algorithm) for r in built],
                                           "collection string, algorithm string"), "collection")
         .withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").parquet(f"{index_dir}/_manifest_updates/batch={batch_id}"))
    finally:
        rows.unpersist()
