"""Hard negatives for contrastive training: rows of other labels that score almost like an anchor's best rows of its own.

Every row keeps its angles to a few reference directions, and rows lie sorted by their nearest one,
so that neighbours in a window of rows have similar angles. By the triangle inequality, the angles of
an anchor and of a window bound the angle between them, and with the norms the score. Only windows
whose bounds overlap what an anchor still looks for are scored, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quiver.llm.arrow import checkpointed
from quiver.session import ship_package

#: Reference directions and the rows they are chosen from; rows in a window; scores held at once.
DIRECTIONS, SAMPLE, ROWS, SCORES = 16, 2000, 1024, 2_000_000
#: Bytes of anchors that are searched for in one pass over the rows, about.
ANCHORS = 64 << 20
#: Below all scores, with room to change its sign.
NONE = -(2**63 - 1)
#: More than what angles lose by rounding, kept as 32-bit numbers.
SLACK = 1e-5


def whole(vectors: pa.Array, width: int) -> np.ndarray:
    """Each component as ``floor(256 * x)``; shorter vectors are filled up with zeros."""
    sizes = vectors.value_lengths().to_numpy()
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = np.floor(256 * vectors.flatten().to_numpy().astype(np.float64))
    return out


def angles(x: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """The angle of each row to each direction; rows without a length stand upright on all."""
    norms = np.linalg.norm(x, axis=1, keepdims=True)
    return np.arccos(np.clip(x @ directions.T / np.where(norms > 0, norms, 1), -1, 1))


def spread(x: np.ndarray, count: int) -> np.ndarray:
    """Unit vectors of up to ``count`` rows, each as far as possible from those before it."""
    norms = np.linalg.norm(x, axis=1)
    x = x[norms > 0] / norms[norms > 0, None]
    if not len(x):
        return np.eye(1, x.shape[1])
    chosen, nearest = [0], x @ x[0]
    while len(chosen) < min(count, len(x)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, x @ x[chosen[-1]])
    return x[chosen]


def bounds(anchors: np.ndarray, lengths: np.ndarray, low: np.ndarray, high: np.ndarray, shortest: float, longest: float) -> tuple[np.ndarray, np.ndarray]:
    """The lowest and highest score that each anchor can have with a row of a window.

    ``anchors`` are their angles to the directions and ``lengths`` their norms; the window's rows
    have angles from ``low`` to ``high`` and norms from ``shortest`` to ``longest``.
    """
    least = np.maximum(np.maximum(low - anchors, anchors - high), 0).max(axis=1) - SLACK
    most = np.minimum(anchors + high, 2 * np.pi - anchors - low).min(axis=1) + SLACK
    lowest, highest = np.cos(np.clip(most, 0, np.pi)), np.cos(np.clip(least, 0, np.pi))
    room = 1 + 1e-9 * lengths * longest
    return lengths * np.where(lowest > 0, shortest, longest) * lowest - room, lengths * np.where(highest > 0, longest, shortest) * highest + room


def products(a: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, below 2**63."""
    if np.linalg.norm(a, axis=1).max(initial=0) * np.linalg.norm(x, axis=1).max(initial=0) < 2**52:
        return (a @ x.T).astype(np.int64)
    return a.astype(np.int64) @ x.astype(np.int64).T


class Best:
    """The first ``k`` rows of every query among those offered: higher scores first, then smaller ids."""

    def __init__(self, queries: int, k: int) -> None:
        self.score, self.vec_id, self.row = (np.full((queries, k), NONE) for _ in range(3))

    @property
    def last(self) -> np.ndarray:
        """The score that a row must reach to be among the first."""
        return self.score[:, -1]

    def offer(self, query: np.ndarray, *found: np.ndarray) -> None:
        """Takes rows by their query, score, id and row number."""
        asked, k = np.unique(query), self.score.shape[1]
        held = [x[asked].ravel() for x in (self.score, self.vec_id, self.row)]
        query = np.concatenate([np.repeat(asked, k), query])
        score, ids, row = (np.concatenate(x) for x in zip(held, found))
        order = np.lexsort((row, ids, -score, query))
        order = order[np.arange(len(order)) - np.searchsorted(query[order], query[order]) < k]
        self.score[asked], self.vec_id[asked], self.row[asked] = (x[order].reshape(-1, k) for x in (score, ids, row))

    def rows(self) -> list[np.ndarray]:
        """Query, score, id and row number of all that are held."""
        at = np.nonzero(self.score != NONE)
        return [at[0], self.score[at], self.vec_id[at], self.row[at]]


PLACED = "row bigint, vec_id bigint, label bigint, vector array<float>, near int, near_angle float, angles array<float>"


def place(rows: DataFrame) -> tuple[DataFrame, int, np.ndarray]:
    """The usable rows with their angles, sorted by the nearest direction; the widest vector's size; the directions."""
    ship_package(rows.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    usable = usable.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<float>").alias("vector"))
    width = usable.agg(F.max(F.size("vector"))).first()[0] or 1
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
    directions = spread(whole(sample, width), DIRECTIONS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = angles(whole(batch.column(3), width), directions).astype(np.float32)
            near = found.argmin(axis=1)
            offsets = pa.array(np.arange(len(found) + 1, dtype=np.int32) * len(directions))
            new = [pa.array(near, pa.int32()), pa.array(found[np.arange(len(found)), near]), pa.ListArray.from_arrays(offsets, pa.array(found.ravel()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=[x.split()[0] for x in PLACED.split(", ")])

    placed = usable.select(F.monotonically_increasing_id().alias("row"), "*").mapInArrow(run, PLACED)
    order = ["near", "near_angle", "vec_id", "row"]  # the ids also spread equal vectors over tasks
    return checkpointed(placed.repartitionByRange(*order).sortWithinPartitions(*order)), width, directions


def scan(placed: DataFrame, width: int, anchors: pa.Table, per_anchor: int, k: int, same_label: bool, limits: np.ndarray | None = None, least: int = 0) -> DataFrame:
    """``query``, ``score``, ``vec_id``, ``row``: the first ``k`` rows that every task finds for each query.

    An anchor has ``per_anchor`` queries: query ``q`` belongs to anchor ``q // per_anchor``. With
    ``limits``, a query takes only scores from ``least`` hundredths of its limit up to the limit.
    """
    spark = placed.sparkSession
    shared = spark.sparkContext.broadcast((anchors.combine_chunks(), limits))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, limits = shared.value
        a, own, own_label = whole(asked["vector"].combine_chunks(), width), asked["row"].to_numpy(), asked["label"].to_numpy()
        a_angles, a_norms = np.stack(asked["angles"].to_numpy()), np.linalg.norm(a, axis=1)
        best, queries = Best(len(a) * per_anchor, k), np.arange(len(a) * per_anchor).reshape(-1, per_anchor)
        floor = np.full(queries.shape, NONE) if limits is None else -(-least * limits // 100)
        top = np.full(queries.shape, -NONE) if limits is None else limits
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                some = batch.slice(start, ROWS)
                ids, row, label = (some.column(c).to_numpy() for c in ("vec_id", "row", "label"))
                x, x_angles = whole(some.column("vector"), width), np.stack(some.column("angles").to_numpy(zero_copy_only=False))
                norms = np.linalg.norm(x, axis=1)
                low, high = bounds(a_angles, a_norms, x_angles.min(axis=0), x_angles.max(axis=0), norms.min(), norms.max())
                wanted = np.maximum(floor, best.last[queries])
                overlap = ((wanted <= high[:, None]) & (top >= low[:, None]) & (floor <= top)).any(axis=1)
                for mine in np.unique(label) if same_label else [None]:
                    among = np.flatnonzero(overlap & (own_label == mine) if same_label else overlap)
                    at = np.flatnonzero(label == mine) if same_label else np.arange(len(x))
                    for chunk in np.array_split(among, 1 + len(among) * len(at) // SCORES):
                        if len(chunk):
                            offer(best, products(a[chunk], x[at]), chunk, at, own, row, ids, own_label, label)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in best.rows()], names=["query", "score", "vec_id", "row"])

    def offer(best, scores, chunk, at, own, row, ids, own_label, label) -> None:
        limits = shared.value[1]
        for q in range(per_anchor):
            query = chunk * per_anchor + q
            fits = (scores >= best.last[query][:, None]) & (own[chunk][:, None] != row[at])
            if not same_label:
                fits &= own_label[chunk][:, None] != label[at]
            if limits is not None:
                limit = limits[chunk, q][:, None]
                fits &= (scores <= limit) & (100 * scores >= least * limit)
            if scores.shape[1] > k:  # of many, the best k of this window will do
                held = np.where(fits, scores, NONE)
                fits &= scores >= np.partition(held, -k, axis=1)[:, -k][:, None]
            i, j = np.nonzero(fits)
            if len(i):
                best.offer(query[i], scores[i, j], ids[at[j]], row[at[j]])

    return placed.mapInArrow(run, "query bigint, score bigint, vec_id bigint, row bigint")


def first(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id", "row"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def mine(rows: DataFrame, every: int = 100, positives: int = 5, negatives: int = 5, least: int = 80) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    ``rows`` has ``vec_id``, ``embedding`` and ``label``. A score is the inner product of the components
    as ``floor(256 * x)``; higher ones come first, then smaller ids. Anchors are the rows whose id is
    divisible by ``every``. Each is paired with its first ``positives`` other rows of the same label,
    and each pair with the first ``negatives`` rows of other labels that score at most as much as the
    positive and at least ``least`` hundredths of it.

    Rows with a null id, label, vector or component, or one that isn't finite, take no part. Shorter
    vectors are filled up with zeros. Rows that repeat are rows of their own.
    """
    placed, width, _ = place(rows)
    asked = placed.where(F.col("vec_id") % every == 0).select("row", "vec_id", "label", "vector", "angles")
    blocks = 1 + asked.count() * (12 * width + 4 * DIRECTIONS + 64 * positives * negatives) // ANCHORS
    found = [_mine_block(placed, width, asked.where(F.pmod(F.xxhash64("row"), F.lit(blocks)) == b), positives, negatives, least) for b in range(blocks)]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def _mine_block(placed: DataFrame, width: int, asked: DataFrame, positives: int, negatives: int, least: int) -> DataFrame:
    anchors = asked.orderBy("row").toArrow()  # bounded by ANCHORS, and so are their positives
    near = first(scan(placed, width, anchors, 1, positives, same_label=True), positives).toPandas()
    limits = np.full((len(anchors), positives), -1, np.int64)  # no score lies between -0.8 and -1
    ids = np.zeros(limits.shape, np.int64)
    at = near["query"].to_numpy(np.int64), near["rank"].to_numpy(np.int64) - 1
    limits[at], ids[at] = near["score"], near["vec_id"]
    shared = placed.sparkSession.sparkContext.broadcast((np.repeat(anchors["vec_id"].to_numpy(), positives), ids.ravel(), limits.ravel()))

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            query = batch.column("query").to_numpy()
            anchor, positive, score = (pa.array(x[query]) for x in shared.value)
            columns = [anchor, positive, batch.column("rank"), batch.column("vec_id"), score, batch.column("score")]
            yield pa.RecordBatch.from_arrays(columns, names=["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])

    hard = first(scan(placed, width, anchors, positives, negatives, same_label=False, limits=limits, least=least), negatives)
    return hard.mapInArrow(name, "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint")
