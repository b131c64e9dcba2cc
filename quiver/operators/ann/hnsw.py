"""Proximity-graph (HNSW) indexes, built and searched per bounded hash shard.

Each collection is split into shards of about ``shard_rows`` rows by a hash of the key; one Arrow
task builds one shard's graph (Malkov and Yashunin, 2018) and writes it as rows
``(collection, shard, key, level, vector, neighbours)``, where ``neighbours[l]`` lists the node's
neighbour keys on level ``l``. Levels and the order of insertion come from a hash of the key, so
builds are deterministic. Rows with equal vectors share a node: the first of them has its links, the
others are linked to that row only, so that copies never crowd out the way to other rows.

Nodes are inserted, and queries answered, many at a time by array operations. Search sends each
query to every shard of its collection. As a hash deals the rows, each shard holds about an equal
share of a query's nearest rows, so the more shards there are, the fewer candidates each one keeps.
A per-query window merges what they found.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quiver.functions.vectors import COSINE_EPS
from quiver.operators.batch_search import Filters
from quiver.session import ship_package

DEFAULT_M = 16
DEFAULT_EF_CONSTRUCTION = 200
SHARD_ROWS = 16_384
#: Queries that meet a shard in one task; more of them read the shard again.
QUERY_BLOCK = 65_536
#: Fewest candidates that a shard keeps, candidates followed at once, and links measured for each on average.
LEAST_EF, FOLLOWED, LINKS = 32, 4, 16
#: Array elements held at once.
HELD = 4_000_000

GRAPH_SCHEMA = T.StructType([
    T.StructField("collection", T.StringType()), T.StructField("shard", T.IntegerType()),
    T.StructField("key", T.StringType()), T.StructField("level", T.IntegerType()),
    T.StructField("vector", T.ArrayType(T.FloatType())),
    T.StructField("neighbours", T.ArrayType(T.ArrayType(T.StringType()))),
    T.StructField("metadata", T.StringType()),
])


def search_ef(k: int) -> int:
    return max(2 * k, 32)


def _hash(key: str) -> int:
    return int.from_bytes(hashlib.blake2b(key.encode("utf-8"), digest_size=8).digest(), "little")


def _level(h: int, m: int) -> int:
    return int(-math.log((h + 1) / float(2 ** 64 + 1)) / math.log(m))


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    values = pc.list_flatten(vectors).to_numpy().astype(np.float64)
    return values.reshape(len(vectors), -1)


class Space:
    """Vectors in single precision, scaled so that ``squares[a] + squares[b] - 2 a.b`` orders them like their metric."""

    def __init__(self, X: np.ndarray, metric: str) -> None:
        self.metric = metric
        X = np.clip(X, -1e38, 1e38)
        self.centre = X.mean(axis=0) if metric == "euclidean" else np.zeros(X.shape[1])
        self.scale = max(float(np.abs(X - self.centre).max(initial=0)), 1e-300)
        self.X = self.place(X)
        self.squares = np.einsum("ij,ij->i", self.X, self.X) if metric == "euclidean" else np.ones(len(X), np.float32)

    def place(self, X: np.ndarray) -> np.ndarray:
        if self.metric == "euclidean":
            return np.clip((X - self.centre) / self.scale, -1e15, 1e15).astype(np.float32)
        return (X / np.maximum(np.linalg.norm(X, axis=1, keepdims=True), 1e-300)).astype(np.float32)


def _select(space: Space, near: np.ndarray, found: np.ndarray, m: int) -> np.ndarray:
    """For each node, up to ``m`` of its candidates ``found`` (nearest first, at distance ``near``; -1 for none).

    A candidate is kept unless a kept one is closer to it than the node is; the nearest others fill up.
    """
    rows, width = found.shape
    out = np.full((rows, m), -1, np.int64)
    step = max(1, HELD // (width * space.X.shape[1]))
    for a in range(0, rows, step):
        cand, d = found[a:a + step], near[a:a + step]
        V, squares, r = space.X[cand], space.squares[cand], np.arange(len(cand))
        barred, kept = cand < 0, np.zeros(cand.shape, bool)
        for _ in range(min(m, width)):
            j = np.argmin(barred, axis=1)
            some = ~barred[r, j]
            if not some.any():
                break
            kept[r[some], j[some]] = True
            between = squares + squares[r, j][:, None] - 2 * np.matmul(V, V[r, j][:, :, None])[:, :, 0]
            barred |= (between < d) & some[:, None]
            barred[r, j] = True
        order = np.argsort(np.where(kept, 0, np.where(cand < 0, 2, 1)), axis=1, kind="stable")[:, :m]
        out[a:a + step, :order.shape[1]] = np.take_along_axis(cand, order, axis=1)
    return out


def _link(space: Space, nodes: np.ndarray, m: int, ef_construction: int, max_links: int) -> np.ndarray:
    """The links of one level, whose ``nodes`` are inserted in this order: a row of ``max_links`` nodes each, -1 for none.

    Each node chooses among the ``ef_construction`` nearest of those before it. Links go both ways;
    a node with too many of them chooses again.
    """
    X, squares, n = space.X[nodes], space.squares[nodes], len(nodes)
    sources, targets, distances = [], [], []
    start = 1
    while start < n:
        end = min(n, start + max(1, min(1024, HELD // (start + 1024))))
        near = (-2 * X[start:end]) @ X[:end].T
        near += squares[:end]
        near[:, start:][np.triu_indices(end - start)] = np.inf
        width = min(ef_construction, end)
        found = np.argpartition(near, width - 1, axis=1)[:, :width]
        d = np.take_along_axis(near, found, axis=1) + squares[start:end, None]
        order = np.argsort(d, axis=1)
        found, d = np.take_along_axis(found, order, axis=1), np.take_along_axis(d, order, axis=1)
        chosen = _select(space, d, np.where(d < np.inf, nodes[found], -1), m)
        i, j = np.nonzero(chosen >= 0)
        sources.append(nodes[start + i])
        targets.append(chosen[i, j])
        start = end
    links = np.full((len(space.X), max_links), -1, np.int64)
    if not sources:
        return links
    one, other = np.concatenate(sources), np.concatenate(targets)
    for a in range(0, len(one), 100_000):
        s, t = one[a:a + 100_000], other[a:a + 100_000]
        distances.append(space.squares[s] + space.squares[t] - 2 * np.einsum("ij,ij->i", space.X[s], space.X[t]))
    d = np.tile(np.concatenate(distances), 2)
    one, other = np.concatenate([one, other]), np.concatenate([other, one])
    order = np.lexsort((other, d, one))
    one, other, d = one[order], other[order], d[order]
    place = np.arange(len(one)) - np.searchsorted(one, one)
    few = place < max(ef_construction, max_links)
    one, other, d, place = one[few], other[few], d[few], place[few]
    count = np.bincount(one, minlength=len(links))
    easy = count[one] <= max_links
    links[one[easy], place[easy]] = other[easy]
    full = np.flatnonzero(count > max_links)
    row = np.searchsorted(full, one[~easy])
    for a in range(0, len(full), 4096):
        some = (row >= a) & (row < a + 4096)
        cand = np.full((min(4096, len(full) - a), count.max()), -1, np.int64)
        near = np.full(cand.shape, np.inf, np.float32)
        at = row[some] - a, place[~easy][some]
        cand[at], near[at] = other[~easy][some], d[~easy][some]
        links[full[a:a + 4096]] = _select(space, near, cand, max_links)
    return links


def _nodes(X: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first row in ``order`` of each distinct vector, and for every row the place of its vector among them."""
    as_bytes = np.ascontiguousarray(X[order] + 0.0).view(np.dtype((np.void, X.shape[1] * 8)))[:, 0]
    _, first, same = np.unique(as_bytes, return_index=True, return_inverse=True)
    by_order = np.argsort(first)
    place = np.empty_like(by_order)
    place[by_order] = np.arange(len(by_order))
    node = np.empty(len(X), np.int64)
    node[order] = place[same]
    return order[first[by_order]], node


def _build_shard(rows: pa.Table, m: int, ef_construction: int) -> pa.Table:
    rows = rows.sort_by("key")
    keys = rows["key"].combine_chunks()
    X, hashes = _matrix(rows["vector"]), [_hash(k) for k in keys.to_pylist()]
    first, node = _nodes(X, np.argsort(np.array([h & 0xFFFFFFFF for h in hashes]), kind="stable"))
    space = Space(X[first], rows["metric"][0].as_py())
    node_level = np.array([_level(hashes[i], m) for i in first])
    level = np.zeros(len(X), np.int64)
    level[first] = node_level
    # (row, level, neighbouring row), for the copies of a node as well
    copies = np.setdiff1d(np.arange(len(X)), first)
    linked = [(copies, np.zeros(len(copies), np.int64), first[node[copies]])]
    for at in range(int(node_level.max()) + 1):
        links = _link(space, np.flatnonzero(node_level >= at), m, ef_construction, 2 * m if at == 0 else m)
        i, j = np.nonzero(links >= 0)
        linked.append((first[i], np.full(len(i), at), first[links[i, j]]))
    row, at, neighbour = (np.concatenate(c) for c in zip(*linked))
    lists = np.concatenate([[0], np.cumsum(level + 1)])
    member = lists[row] + at
    ends = np.concatenate([[0], np.cumsum(np.bincount(member, minlength=lists[-1]))])
    names = keys.take(pa.array(neighbour[np.argsort(member, kind="stable")]))
    inner = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), names.cast(pa.string()))
    return pa.table({"collection": rows["collection"], "shard": rows["shard"], "key": keys, "level": pa.array(level, pa.int32()), "vector": rows["vector"],
                     "neighbours": pa.ListArray.from_arrays(pa.array(lists, pa.int32()), inner), "metadata": rows["metadata"]})


class Graph:
    """One shard's graph, read from its rows in the order of their keys."""

    def __init__(self, rows: pa.Table, metric: str) -> None:
        self.rows, self.metric, self.vectors = rows, metric, _matrix(rows["vector"])
        level = rows["level"].to_numpy()
        # of equal vectors, the row with links to others comes first: it has the most
        neighbours = rows["neighbours"].combine_chunks()
        degree = np.diff(neighbours.flatten().offsets.to_numpy())[np.cumsum(level + 1) - level - 1] if len(level) else level
        self.first, self.node = _nodes(self.vectors, np.lexsort((-degree, -level)))
        self.space = Space(self.vectors[self.first], metric)
        n = len(self.first)
        inner = neighbours.flatten()
        row = np.repeat(np.arange(len(level)), level + 1)
        at = np.arange(len(row)) - np.repeat(np.cumsum(level + 1) - level - 1, level + 1)
        sizes = np.diff(inner.offsets.to_numpy())
        target = pc.index_in(inner.flatten(), value_set=rows["key"].combine_chunks()).fill_null(-1).to_numpy()
        one, at = self.node[np.repeat(row, sizes)], np.repeat(at, sizes)
        other = np.where(target < 0, -1, self.node[target])
        good = (other >= 0) & (other != one)
        one, at, other = one[good], at[good], other[good]
        self.links = []
        for lv in range(int(level.max()) + 1):
            mine = at == lv
            a, b = one[mine], other[mine]
            order = np.argsort(a, kind="stable")
            a, b = a[order], b[order]
            place = np.arange(len(a)) - np.searchsorted(a, a)
            links = np.full((n, 1 + int(place.max(initial=0))), n, np.int64)
            links[a, place] = b
            self.links.append(links)
        self.top = np.flatnonzero(level[self.first] == level.max())[:64]
        # when each query met each node, counted over all walks, so that no walk has to clear it
        self.seen, self.met = np.zeros(0, np.int32), 0

    def walk(self, q: np.ndarray, start: np.ndarray, links: np.ndarray, ef: int) -> tuple[np.ndarray, np.ndarray]:
        """Best-first search of one level for many queries at once: the ``ef`` nearest nodes found, nearest first, and how near."""
        n, X, squares = len(self.first), self.space.X, self.space.squares
        if len(self.seen) < len(q) * (n + 1) or self.met > 2**30:
            self.seen, self.met = np.zeros(max(len(self.seen), len(q) * (n + 1)), np.int32), 0
        seen, before = self.seen, self.met
        ids, near = np.full((len(q), ef), n), np.full((len(q), ef), np.inf, np.float32)
        followed = np.ones((len(q), ef), bool)
        r, new = np.repeat(np.arange(len(q)), start.shape[1]), start.ravel()
        while True:
            some = np.flatnonzero(new < n)
            r, new = r.take(some), new.take(some)
            place = r * (n + 1) + new
            some = np.flatnonzero(seen.take(place) <= before)
            r, new, place = r.take(some), new.take(some), place.take(some)
            mark = np.arange(self.met + 1, self.met + len(r) + 1, dtype=np.int32)
            self.met += len(r)
            seen[place] = mark
            some = np.flatnonzero(seen.take(place) == mark)
            r, new = r.take(some), new.take(some)
            d = squares.take(new) - 2 * np.einsum("ij,ij->i", X.take(new, axis=0), q.take(r, axis=0))
            close = d < near[r, -1]
            r, new, d = r[close], new[close], d[close]
            if len(r):
                some, row = np.unique(r, return_inverse=True)
                place = np.arange(len(r)) - np.searchsorted(r, r)
                size = ef + 1 + int(place.max())
                wide_d, wide_id, wide_f = np.full((len(some), size), np.inf, np.float32), np.full((len(some), size), n), np.ones((len(some), size), bool)
                wide_d[:, :ef], wide_id[:, :ef], wide_f[:, :ef] = near[some], ids[some], followed[some]
                wide_d[row, ef + place], wide_id[row, ef + place], wide_f[row, ef + place] = d, new, False
                order = np.argsort(wide_d, axis=1, kind="stable")[:, :ef]
                near[some], ids[some], followed[some] = (np.take_along_axis(w, order, axis=1) for w in (wide_d, wide_id, wide_f))
            ahead = ~followed
            r, c = np.nonzero(ahead & (np.cumsum(ahead, axis=1) <= FOLLOWED))
            if not len(r):
                return ids, near
            followed[r, c] = True
            new = links[ids[r, c]].ravel()
            r = np.repeat(r, links.shape[1])

    def candidates(self, q: np.ndarray, ef: int) -> np.ndarray:
        """The ``ef`` nearest nodes found for each query, nearest first; the number of nodes stands for none."""
        at = np.broadcast_to(self.top, (len(q), len(self.top)))
        for links in self.links[:0:-1]:
            at = self.walk(q, at, links, FOLLOWED * 2)[0]
        return self.walk(q, at, self.links[0], ef)[0]

    def search(self, Q: np.ndarray, k: np.ndarray, ef: int, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, row, distance) of the ``k`` nearest ``wanted`` rows found for each query.

        The more rows are unwanted, the more candidates are kept. Where following links would measure
        more rows than are wanted, or finds too few, the wanted rows are measured one and all.
        """
        members = np.flatnonzero(wanted)
        members = members[np.argsort(self.node[members], kind="stable")]  # by node, then by key
        count = np.bincount(self.node[members], minlength=len(self.first) + 1)
        begin, passing = np.cumsum(count) - count, np.flatnonzero(count)
        if not len(passing):
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        q, n, out = self.space.place(Q), len(self.first), []
        kept = min(n, -(-ef * n // len(passing)))
        step = max(1, HELD // (n + 1 + 8 * kept))
        for a in range(0, len(Q), step):
            some, rest = np.arange(a, min(len(Q), a + step)), np.arange(a, min(len(Q), a + step))
            if kept * LINKS < len(passing):
                found = self.candidates(q[some], kept)
                short = count[found].sum(axis=1) < np.minimum(k[some], len(members))
                out.append(self._rows(Q, k, some[~short], found[~short], members, begin, count))
                rest = some[short]
            if len(rest):
                near = self.space.squares[passing] - 2 * (q[rest] @ self.space.X[passing].T)
                most = min(len(passing), int(k[rest].max()) + 8)
                found = np.argpartition(near, most - 1, axis=1)[:, :most]
                found = np.take_along_axis(found, np.argsort(np.take_along_axis(near, found, axis=1), axis=1), axis=1)
                out.append(self._rows(Q, k, rest, passing[found], members, begin, count))
        return tuple(np.concatenate(c) for c in zip(*out))

    def _rows(self, Q, k, asked, found, members, begin, count):
        """The nearest ``k`` rows of the nodes ``found``, by exact distance and key."""
        size = np.minimum(count[found], k[asked][:, None])
        i, j = np.nonzero((size > 0) & (np.cumsum(size, axis=1) - size < k[asked][:, None] + 8))
        nodes, size = found[i, j], size[i, j]
        x, y = self.vectors[self.first[nodes]], Q[asked[i]]
        if self.metric == "euclidean":
            d = ((x - y) ** 2).sum(axis=1)
        else:
            d = 1 - (x * y).sum(axis=1) / (np.sqrt((x ** 2).sum(axis=1)) * np.sqrt((y ** 2).sum(axis=1)) + COSINE_EPS)
        within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        row, query, d = members[np.repeat(begin[nodes], size) + within], np.repeat(asked[i], size), np.repeat(d, size)
        order = np.lexsort((row, d, query))
        row, query, d = row[order], query[order], d[order]
        best = np.arange(len(query)) - np.searchsorted(query, query) < k[query]
        return query[best], row[best], d[best]


def _shards(rows: DataFrame, shard_rows: int) -> DataFrame:
    counts = rows.groupBy("collection").agg(
        F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / shard_rows)).cast("int").alias("_shards"))
    return rows.join(F.broadcast(counts), "collection").withColumn(
        "shard", F.pmod(F.xxhash64("key"), F.col("_shards")).cast("int")).drop("_shards")


def build(rows: DataFrame, metric_col: str = "metric", m: int = DEFAULT_M,
          ef_construction: int = DEFAULT_EF_CONSTRUCTION, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Graph rows for ``rows`` (collection, key, vector, metric, and metadata text if searches filter by it); one task per shard."""
    ship_package(rows.sparkSession)
    metadata = F.col("metadata") if "metadata" in rows.columns else F.lit(None).cast("string").alias("metadata")
    sharded = _shards(rows.select("collection", "key", "vector", F.col(metric_col).alias("metric"), metadata), shard_rows)
    clean = sharded.where(F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x)))
    return _dealt(clean, "collection", "shard").groupBy("collection", "shard").applyInArrow(lambda shard: _build_shard(shard, m, ef_construction), GRAPH_SCHEMA)


def _share(number, shards):
    """How many of a query's ``number`` nearest rows one of ``shards`` equal shards holds at most, but for rare cases."""
    part = number / shards
    return np.minimum(number, np.ceil(part + 4 * np.sqrt(part) + 3)).astype(np.int64)


def _dealt(rows: DataFrame, *columns: str) -> DataFrame:
    """The rows with a shard's in one task, over many tasks: shards take long for their few bytes."""
    return rows.repartition(8 * rows.sparkSession.sparkContext.defaultParallelism, *columns)


def search(graph: DataFrame, queries: DataFrame, metrics: DataFrame, query_block: int = QUERY_BLOCK,
           ef: int | Sequence[int] | None = None) -> DataFrame:
    """Top k per query over every shard of its collection.

    ``queries``: qid, collection, qvec, k, and ``filter`` if only rows whose metadata passes it are
    wanted. ``metrics``: collection, metric. ``ef`` is the number of candidates kept (default: by k),
    and at least k; the shards of a collection share them. With several numbers, each shard is read once
    for all, and the column ``ef`` tells them apart. Where the graph has a column ``live``,
    other rows lead the way but are never found. Shards named ``a/b`` belong to a later addition ``a``.
    Returns qid, rank, key, distance (exact distance of each returned key).
    """
    ship_package(graph.sparkSession)
    # fresh aliases keep the shard list distinct from the graph it is read from
    shards = graph.select(F.col("collection").alias("collection"), F.col("shard").alias("shard")).distinct()
    # rows added later may lie elsewhere, so only shards written together have equal shares
    together = Window.partitionBy("collection", F.regexp_extract(F.col("shard").cast("string"), "^(.*/)?", 0))
    shards = shards.withColumn("_shards", F.count(F.lit(1)).over(together))
    qn = queries.groupBy("collection").agg(
        F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / query_block)).cast("int").alias("_nqb"))
    if "filter" not in queries.columns:
        queries = queries.withColumn("filter", F.lit(None).cast("string"))
    q = (queries.join(metrics, "collection").join(qn, "collection")
         .withColumn("_qb", F.pmod(F.xxhash64("qid"), F.col("_nqb")).cast("int"))
         .join(shards, "collection")
         .select("collection", "shard", "_qb", "_shards", "qid", F.col("qvec").cast("array<float>").alias("qvec"), "metric", F.col("k").cast("int").alias("k"), "filter"))
    g = (graph.join(qn, "collection")
         .withColumn("_qb", F.explode(F.sequence(F.lit(0), F.col("_nqb") - 1))).drop("_nqb"))
    out = pa.schema([("qid", pa.int64()), ("key", pa.string()), ("distance", pa.float64()), ("_k", pa.int32())])
    efs = list(ef) if isinstance(ef, Sequence) else [ef]

    def answer(rows: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(rows) or not len(asked):
            return out.empty_table().append_column("ef", pa.array([], pa.int32()))
        rows = rows.sort_by("key")
        shard, filters = Graph(rows, asked["metric"][0].as_py()), Filters(rows["metadata"].combine_chunks())
        live = rows["live"].to_numpy() if "live" in rows.column_names else np.ones(len(rows), bool)
        k, number = asked["k"].to_numpy(), asked["_shards"][0].as_py()
        documents = asked["filter"].combine_chunks().dictionary_encode(null_encoding="encode")

        def nearest(kept: np.ndarray) -> pa.Table:
            # alike queries go together: same filter, about as many candidates
            size = np.ceil(np.log2(np.maximum(kept, 1))).astype(np.int64)
            group = documents.indices.to_numpy() * 64 + size
            found = [out.empty_table()]
            for g_ in np.unique(group):
                at = np.flatnonzero(group == g_)
                wanted = live & filters(documents.dictionary[int(g_) // 64].as_py())
                query, row, distance = shard.search(_matrix(asked["qvec"].take(pa.array(at))), _share(k[at], number), int(kept[at].max()), wanted)
                found.append(pa.table([asked["qid"].take(pa.array(at[query])), rows["key"].take(pa.array(row)).cast(pa.string()),
                                       pa.array(distance), pa.array(k[at[query]], pa.int32())], schema=out))
            return pa.concat_tables(found)

        done, tables = {}, []
        for wide in efs:
            kept = np.maximum(k, wide or np.maximum(2 * k, LEAST_EF))
            kept = np.maximum(_share(kept, number), np.minimum(kept, LEAST_EF))
            # among many shards, different numbers come to the same share
            same = kept.tobytes()
            if same not in done:
                done[same] = nearest(kept)
            tables.append(done[same].append_column("ef", pa.array(np.full(len(done[same]), wide or 0), pa.int32())))
        return pa.concat_tables(tables)

    place = ["collection", "shard", "_qb"]
    hits = (_dealt(g, *place).groupBy(*place).cogroup(_dealt(q, *place).groupBy(*place))
            .applyInArrow(answer, "qid bigint, key string, distance double, _k int, ef int"))
    w = Window.partitionBy("qid", "ef").orderBy("distance", "key")
    hits = hits.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.col("_k")).drop("_k")
    return hits if isinstance(ef, Sequence) else hits.drop("ef")
