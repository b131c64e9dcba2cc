"""Exact search for a whole set of queries in one scan of the rows, which are never shuffled.

Queries go to the scan's tasks in blocks of a checked size, and every task keeps the nearest rows of
each query as it reads on. Only these meet in a shuffle. More queries than one block holds mean
further scans, one after another. Rows are measured by their vectors, or by product-quantisation
codes with a table of distances per query.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quiver.functions.filter_eval import MetadataBlock, evaluate
from quiver.functions.filters import parse_filter
from quiver.functions.vectors import COSINE_EPS
from quiver.session import ship_package, shared_root

#: Bytes that a block of queries may take in a task, with all that is kept for them.
BLOCK = 64 << 20
#: Rows that are measured at once, distances held at once, and collections or cells that a scan is narrowed to.
ROWS, DISTANCES, NARROWED = 4096, 250_000, 1000
END = 2**63 - 1  # after all times


def search(
    queries: DataFrame,
    rows: DataFrame,
    *,
    parts: Iterable[str] = ("collection",),
    filter_col: str | None = None,
    meta_col: str | None = None,
    exclude_self: bool = False,
    as_of: bool = False,
    carry: Iterable[str] = (),
    codebooks: dict[str, np.ndarray] | None = None,
) -> DataFrame:
    """The ``k`` nearest rows of every query in its part: qid, rank, key, distance and the ``carry`` columns.

    ``queries``: ``qid`` bigint, ``qvec``, ``metric`` (``cosine`` or ``euclidean``), ``k``, the columns
    ``parts`` (the collection, perhaps also a cell), ``filter_col`` if given (a valid filter document)
    and ``qkey`` with ``exclude_self``. One query may search several parts, with a row for each.
    ``rows``: ``key``, ``vector``, ``parts``, ``meta_col`` (metadata text, for filters), ``carry``.
    With ``as_of``, a query sees only rows with ``since`` <= its ``at`` < ``until`` (timestamps; a null
    ``until`` has no end). Vectors with a null or non-finite element, or of another dimension than the
    query's, are never found. Ties go to the smaller key.

    ``codebooks`` has the codebooks of each value of the first part column (slice x code x width).
    Rows then have ``codes`` instead of ``vector``, and the distance is squared L2 to the coded vector.
    """
    ship_package(queries.sparkSession)
    parts, carry, value = list(parts), list(carry), "codes" if codebooks else "vector"
    q = queries.select(
        F.col("qid"), *parts, F.col("qvec").cast("array<double>"), "metric", F.col("k").cast("long"),
        (F.col(filter_col) if filter_col else F.lit(None).cast("string")).alias("filter"),
        (F.col("qkey") if exclude_self else F.lit(None).cast("string")).alias("qkey"),
        (F.unix_micros("at") if as_of else F.lit(0).cast("long")).alias("at"),
    ).where("k > 0 AND at IS NOT NULL AND qvec IS NOT NULL")
    r = rows.select(
        *parts, "key", value, *(c for c in carry if c not in ("key", value)),
        *([F.col(meta_col).alias("_meta")] if filter_col else []),
        *([F.unix_micros("since").alias("_since"), F.coalesce(F.unix_micros("until"), F.lit(END)).alias("_until")] if as_of else []),
    )
    kept = [f for f in r.schema.fields if f.name in carry]
    out = T.StructType([T.StructField("qid", T.LongType()), T.StructField("key", T.StringType()), T.StructField("distance", T.DoubleType()),
                        T.StructField("_k", T.LongType()), *(f for f in kept if f.name != "key")])

    def scan(asked: pa.Table) -> DataFrame:
        shared = queries.sparkSession.sparkContext.broadcast(asked)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            nearest = Nearest(shared.value, parts, codebooks, exclude_self, [f.name for f in out.fields[4:]])
            for batch in batches:
                for start in range(0, batch.num_rows, ROWS):
                    nearest.offer(batch.slice(start, ROWS))
            yield from nearest.found(out.names)

        return _narrowed(r, parts, asked).mapInArrow(run, out)

    wide = sum(isinstance(f.dataType, (T.ArrayType, T.StringType)) for f in kept if f.name != "key")
    size = F.size("qvec") * 8 + F.col("k") * (200 + 8 * F.size("qvec") * wide)
    if codebooks:
        size = size + 8 * sum(b.shape[0] * b.shape[1] for b in codebooks.values())
    hits = _in_blocks(q, size, scan)
    rank = F.row_number().over(Window.partitionBy("qid").orderBy("distance", "key"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= F.col("_k")).drop("_k")


def match_counts(queries: DataFrame, rows: DataFrame, filter_col: str, meta_col: str, by: str | None = None) -> DataFrame:
    """``qid``, ``matches``: how many rows of its collection pass each query's filter, in one scan.

    With ``by``, an int column of the rows, they are counted for each of its values that has any.
    """
    ship_package(queries.sparkSession)
    q = queries.select("qid", "collection", F.col(filter_col).alias("filter"))
    r = rows.select("collection", F.col(meta_col).alias("_meta"), (F.col(by) if by else F.lit(0)).cast("int").alias("_by"))

    def scan(asked: pa.Table) -> DataFrame:
        shared = queries.sparkSession.sparkContext.broadcast(asked)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names, filters = (np.array(shared.value[c].to_pylist(), object) for c in ("collection", "filter"))
            matches: Counter = Counter()
            for batch in batches:
                passing = Filters(batch.column("_meta"))
                for (name, value), at in _grouped(batch, ["collection", "_by"]):
                    for i in np.flatnonzero(names == name):
                        matches[i, value] += int(passing(filters[i])[at].sum())
            found = [(i, value, n) for (i, value), n in matches.items() if n]
            if found:
                i, value, n = zip(*found)
                yield pa.RecordBatch.from_arrays([shared.value["qid"].combine_chunks().take(pa.array(i)), pa.array(value, pa.int32()), pa.array(n)], names=["qid", "_by", "matches"])

        return _narrowed(r, ["collection"], asked).mapInArrow(run, "qid bigint, _by int, matches bigint")

    return _in_blocks(q, F.lit(100) + F.coalesce(F.length("filter"), F.lit(0)), scan).withColumnRenamed("_by", by or "_by").groupBy("qid", *([by] if by else [])).agg(F.sum("matches").alias("matches"))


def _in_blocks(queries: DataFrame, size, scan) -> DataFrame:
    """The union of ``scan`` over blocks of queries that take ``BLOCK`` bytes at most, about."""
    blocks = 1 + int(queries.agg(F.sum(size)).first()[0] or 0) // BLOCK
    if blocks == 1:
        return scan(queries.toArrow())
    shared_root(queries.sparkSession)
    mine = F.pmod(F.xxhash64("qid"), F.lit(blocks))
    # each block's finds are stored before the next block's queries are read
    return reduce(DataFrame.unionByName, [scan(queries.where(mine == b).toArrow()).checkpoint() for b in range(blocks)])


def _narrowed(rows: DataFrame, parts: list[str], asked: pa.Table) -> DataFrame:
    """Only rows that some query asks for, so that the scan can skip the others' files."""
    for part in parts:
        names = pc.unique(asked[part]).to_pylist()
        if len(names) <= NARROWED:
            rows = rows.where(F.col(part).isin(names))
    return rows


def _grouped(batch: pa.RecordBatch, parts: list[str]) -> list[tuple[tuple, np.ndarray]]:
    """The values of ``parts`` in the batch, and the rows that have them."""
    code, values = np.zeros(batch.num_rows, np.int64), []
    for part in parts:
        found = batch.column(part).dictionary_encode(null_encoding="encode")
        values.append(found.dictionary.to_pylist())
        code = code * len(values[-1]) + found.indices.to_numpy()
    order = np.argsort(code, kind="stable")
    codes, starts = np.unique(code[order], return_index=True)
    out = []
    for c, at in zip(codes.tolist(), np.split(order, starts[1:])):
        name = []
        for v in reversed(values):
            c, i = divmod(c, len(v))
            name.append(v[i])
        out.append((tuple(reversed(name)), at))
    return out


class Filters:
    """Which rows pass a filter document; each document is evaluated once."""

    def __init__(self, metadata: pa.Array) -> None:
        self.metadata, self.rows, self.passing = metadata, None, {}

    def __call__(self, document: str | None) -> np.ndarray:
        if document not in self.passing:
            if document is None:
                self.passing[document] = np.ones(len(self.metadata), bool)
            else:
                self.rows = self.rows or MetadataBlock(self.metadata.to_pylist())
                self.passing[document] = np.asarray(evaluate(parse_filter(document), self.rows), bool)
        return self.passing[document]


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


class Nearest:
    """The nearest rows of every query among those offered so far."""

    def __init__(self, asked: pa.Table, parts: list[str], codebooks: dict | None, exclude_self: bool, carry: list[str]) -> None:
        self.parts, self.codebooks, self.exclude_self, self.carry = parts, codebooks, exclude_self, carry
        self.qid, self.owner = np.unique(asked["qid"].to_numpy(), return_inverse=True)  # a query's rows share what it finds
        self.k = np.zeros(len(self.qid), np.int64)
        self.k[self.owner] = asked["k"].to_numpy()
        self.worst = np.full(len(self.qid), np.inf)  # the k-th nearest so far
        self.at, self.filters, self.qkey = asked["at"].to_numpy(), asked["filter"].to_pylist(), np.array(asked["qkey"].to_pylist(), object)
        self.filtered = any(f is not None for f in self.filters)
        self.vectors = asked["qvec"].combine_chunks()
        self.groups: dict[tuple, dict[tuple, list[int]]] = {}
        metric, sizes = asked["metric"].to_pylist(), self.vectors.value_lengths().to_pylist()
        for i, name in enumerate(zip(*(asked[p].to_pylist() for p in parts))):
            self.groups.setdefault(name, {}).setdefault((metric[i], sizes[i]), []).append(i)
        self.tables: dict[tuple, np.ndarray] = {}
        self.held: pa.Table | None = None
        self.new: list[pa.Table] = []
        self.count = 0

    def offer(self, batch: pa.RecordBatch) -> None:
        passing = Filters(batch.column("_meta")) if self.filtered else None
        for name, at in _grouped(batch, self.parts):
            for (metric, size), asked in self.groups.get(name, {}).items():
                if self.codebooks:
                    self._codes(batch, at, name, np.array(asked), passing)
                else:
                    self._vectors(batch, at, metric, size, np.array(asked), passing)

    def _vectors(self, batch: pa.RecordBatch, at: np.ndarray, metric: str, size: int, asked: np.ndarray, passing: Filters | None) -> None:
        lists = batch.column("vector")
        at = at[lists.value_lengths().fill_null(-1).to_numpy()[at] == size]
        x = _matrix(lists.take(pa.array(at)), size)
        finite = np.isfinite(x).all(axis=1)
        at, x = at[finite], x[finite]
        if not len(at):
            return
        squares = np.einsum("ij,ij->i", x, x)
        norms = np.sqrt(squares)
        unit = x / np.where(norms > 0, norms, 1)[:, None] if metric != "euclidean" else x
        least = norms[norms > 0].min(initial=1)
        for some in np.array_split(asked, 1 + len(asked) * len(at) // DISTANCES):
            q = _matrix(self.vectors.take(pa.array(some)), size)
            own = np.einsum("ij,ij->i", q, q)
            if metric == "euclidean":
                near = (-2 * q) @ x.T
                near += squares
                near += own[:, None]
                slack = 1e-9 * (1 + own + squares.max())
            else:
                length = np.where(own > 0, np.sqrt(own), 1)
                near = (q / -length[:, None]) @ unit.T
                near += 1
                # what is added to the norms matters for very short vectors only
                slack = 1e-9 + np.minimum(2, COSINE_EPS / np.maximum(length * least, COSINE_EPS / 2))

            def exact(i: np.ndarray, j: np.ndarray) -> np.ndarray:
                # sums over one row each, so that equal vectors are equally far wherever they lie
                if metric == "euclidean":
                    return ((x[j] - q[i]) ** 2).sum(axis=1)
                return 1 - (x[j] * q[i]).sum(axis=1) / (np.sqrt((x[j] ** 2).sum(axis=1)) * np.sqrt((q[i] ** 2).sum(axis=1)) + COSINE_EPS)

            self._take(batch, at, some, near, slack, exact, passing)

    def _codes(self, batch: pa.RecordBatch, at: np.ndarray, name: tuple, asked: np.ndarray, passing: Filters | None) -> None:
        books = self.codebooks[name[0]]
        slices, _, width = books.shape
        codes = batch.column("codes").take(pa.array(at)).flatten().to_numpy().reshape(-1, slices)
        for some in np.array_split(asked, 1 + len(asked) * len(at) // DISTANCES):
            tables = np.stack([self._table(i, name[0], books, slices, width) for i in some])
            near = np.zeros((len(some), len(at)))
            for j in range(slices):
                near += tables[:, j, codes[:, j]]
            self._take(batch, at, some, near, np.zeros(len(some)), lambda i, j, near=near: near[i, j], passing)

    def _table(self, i: int, name: str, books: np.ndarray, slices: int, width: int) -> np.ndarray:
        """Squared distances of a query's slices to all codes; a query's cells share them."""
        key = (name, int(self.owner[i]))
        if key not in self.tables:
            q = np.zeros(slices * width)
            own = self.vectors[int(i)].values.to_numpy()
            q[: len(own)] = own
            self.tables[key] = ((books - q.reshape(slices, 1, width)) ** 2).sum(axis=2)
        return self.tables[key]

    def _take(self, batch, at, asked, near, slack, exact, passing) -> None:
        """Keeps the rows that can be among the nearest: ``near`` is the distance to within ``slack``."""
        if passing:
            near[~np.stack([passing(self.filters[i]) for i in asked])[:, at]] = np.inf
        if "_since" in batch.schema.names:
            since, until, time = batch.column("_since").to_numpy()[at], batch.column("_until").to_numpy()[at], self.at[asked][:, None]
            near[(time < since) | (time >= until)] = np.inf
        owner, limit = self.owner[asked], self.worst[self.owner[asked]].copy()
        wanted = self.k[owner] + self.exclude_self
        close = near <= (limit + slack)[:, None]
        # the nearest of these rows set a limit only where too many are close by what was found before
        many = np.count_nonzero(close, axis=1) > wanted
        for k in np.unique(wanted[many]):
            mine = np.flatnonzero(many & (wanted == k))
            limit[mine] = np.minimum(limit[mine], np.partition(near[mine], k - 1, axis=1)[:, k - 1])
            close[mine] = near[mine] <= (limit + slack)[mine, None]
        i, j = np.divmod(np.flatnonzero(close), len(at))
        found = near[i, j] < np.inf
        i, j = i[found], j[found]
        if self.exclude_self:
            other = np.array(batch.column("key").take(pa.array(at[j])).to_pylist(), object) != self.qkey[asked[i]]
            i, j = i[other], j[other]
        if not len(i):
            return
        step = 100_000
        distance = np.concatenate([exact(i[a : a + step], j[a : a + step]) for a in range(0, len(i), step)])
        columns = {"owner": pa.array(owner[i]), "distance": pa.array(distance)}
        rows = pa.array(at[j])
        columns |= {c: batch.column(c).take(rows) for c in ("key", *self.carry)}
        self.new.append(pa.table(columns))
        self.count += len(i)
        if self.count > 10_000 + (self.held.num_rows if self.held else 0):
            self._settle()

    def _settle(self) -> None:
        """Drops all but the nearest of what was taken."""
        if not self.new:
            return
        rows = pa.concat_tables([self.held, *self.new] if self.held else self.new)
        rows = rows.take(pc.sort_indices(rows, [(c, "ascending") for c in ("owner", "distance", "key")]))
        owner = rows["owner"].to_numpy()
        place, k = np.arange(len(owner)) - np.searchsorted(owner, owner), self.k[owner]
        last = place == k - 1
        self.worst[owner[last]] = rows["distance"].to_numpy()[last]
        self.held, self.new, self.count = rows.filter(pa.array(place < k)), [], 0

    def found(self, names: list[str]) -> Iterator[pa.RecordBatch]:
        self._settle()
        if self.held:
            owner = self.held["owner"].to_numpy()
            columns = [pa.array(self.qid[owner]), self.held["key"], self.held["distance"], pa.array(self.k[owner]), *(self.held[c] for c in self.carry)]
            yield from pa.table(columns, names=names).to_batches(max_chunksize=10_000)
