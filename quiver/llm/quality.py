"""Document quality from a linear-chain conditional random field over lines."""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiver.llm.arrow import map_column

#: Labelled documents that the model is fitted on, about; lines of a training sequence; steps.
SAMPLE, SEQUENCE, STEPS = 8_000, 64, 250
FEATURES = 13


@lru_cache(1)
def character_classes() -> np.ndarray:
    """Per code point: 0 other, 1 letter, 2 upper-case letter, 3 digit, 4 white space, 5 sentence mark."""
    kinds = np.zeros(0x110000, np.uint8)
    for i in range(0x110000):
        c = chr(i)
        kinds[i] = 2 if c.isupper() else 1 if c.isalpha() else 3 if c.isdigit() else 4 if c.isspace() else 5 * (c in ".,;:?'\"-")
    return kinds


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """One row of ``FEATURES`` per line, and the lines' weights: their lengths, one at least."""
    lines = (text or "").split("\n")
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass") + b"\n\0\0\0", np.uint32)
    kinds, starts = character_classes()[codes], np.concatenate([[0], np.cumsum(lengths + 1)[:-1]])
    counts = np.stack([np.add.reduceat(kinds == k, starts, dtype=np.int64) for k in range(6)], axis=1).astype(np.float64)
    share = counts / (lengths + 1.0)[:, None]
    letters = counts[:, 1] + counts[:, 2]
    words = [line.split() for line in lines]
    n = np.fromiter(map(len, words), np.float64, len(words))
    some = np.maximum(n, 1)
    repeats = np.array([sum(map(operator.eq, w, w[1:])) for w in words]) / some
    distinct = np.array([len(set(w)) for w in words]) / some
    seen: dict[str, int] = {}
    for line in lines:
        seen[line] = seen.get(line, 0) + 1
    again = np.array([seen[line] > 1 for line in lines], np.float64)
    ends = np.array([line.rstrip()[-1:] in (".", "!", "?") for line in lines], np.float64)
    found = [
        np.log1p(lengths), share[:, 0], share[:, 3], share[:, 4], share[:, 5], counts[:, 2] / np.maximum(letters, 1), letters / some,
        repeats, distinct, again, ends, counts[:, 0] / some, n == 0,
    ]
    return np.stack(found, axis=1), np.maximum(lengths, 1).astype(np.float64)


def with_neighbours(lines: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Adds the features of the lines before and after (zeros at the ends of a document), and a constant."""
    before, after = np.zeros_like(lines), np.zeros_like(lines)
    before[1:], after[:-1] = lines[:-1], lines[1:]
    before[first] = 0
    after[first[1:] - 1] = 0
    return np.concatenate([lines, before, after, np.ones((len(lines), 1))], axis=1)


def forward_backward(scores: np.ndarray, moves: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability to be good, and the expected number of each move, bad or good to bad or good.

    ``scores``: log odds of good by the line's own features; ``moves``: scores of the moves. Sequences
    lie behind each other; they advance together, one line per step.
    """
    order = np.argsort(-sizes, kind="stable")
    first, sizes = first[order], sizes[order]
    own = np.stack([np.zeros_like(scores), scores], axis=1)
    ahead, behind = own.copy(), np.zeros_like(own)
    going = [first[: np.searchsorted(-sizes, -t, side="left")] for t in range(1, int(sizes.max()))]
    for t, some in enumerate(going, 1):
        step = ahead[some + t - 1][:, :, None] + moves
        ahead[some + t] += np.logaddexp(step[:, 0], step[:, 1])
    for t, some in reversed(list(enumerate(going, 1))):
        step = (own[some + t] + behind[some + t])[:, None, :] + moves
        behind[some + t - 1] = np.logaddexp(step[:, :, 0], step[:, :, 1])
    total = ahead + behind
    norm = np.logaddexp(total[:, 0], total[:, 1])
    inner = np.ones(len(scores), bool)
    inner[first] = False
    at = np.flatnonzero(inner)
    pairs = ahead[at - 1][:, :, None] + moves + (own[at] + behind[at])[:, None, :] - norm[at][:, None, None]
    return np.exp(total[:, 1] - norm), np.exp(pairs).sum(axis=0)


def adam(start: np.ndarray, gradient, steps: int, rate: float) -> np.ndarray:
    x, mean, square = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for t in range(1, steps + 1):
        g = gradient(x)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        x -= rate * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
    return x


def logit(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-6, 1 - 1e-6)
    return np.log(p / (1 - p))


@dataclass
class Model:
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    moves: np.ndarray
    scale: np.ndarray

    def document_odds(self, lines: list[np.ndarray], weights: list[np.ndarray]) -> np.ndarray:
        """Log odds of the length-weighted mean of each document's line marginals."""
        sizes = np.array([len(x) for x in lines])
        first = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        x = with_neighbours((np.concatenate(lines) - self.centre) / self.spread, first)
        good, _ = forward_backward(x @ self.weights, self.moves, first, sizes)
        weight = np.concatenate(weights)
        return logit(np.add.reduceat(good * weight, first) / np.add.reduceat(weight, first))

    def score(self, texts: list[str | None]) -> np.ndarray:
        if not texts:
            return np.empty(0)
        lines, weights = zip(*map(line_features, texts))
        return 1 / (1 + np.exp(-(self.scale[0] * self.document_odds(list(lines), list(weights)) + self.scale[1])))

    @classmethod
    def fit(cls, texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> Model:
        """Maximises the likelihood of lines that all have their document's label, then scales the scores.

        Without two different labels, every score is the share of good ones, or a half.
        """
        blank = cls(np.zeros(FEATURES), np.ones(FEATURES), np.zeros(3 * FEATURES + 1), np.zeros((2, 2)), np.zeros(2))
        if len(set(labels.tolist())) < 2:
            blank.scale[1] = 0 if not len(labels) else 6.0 if labels[0] else -6.0
            return blank
        every = np.concatenate([x for x, _ in texts])
        centre, spread = every.mean(axis=0), every.std(axis=0) + 1e-3
        parts = [(x[i : i + SEQUENCE], y) for (x, _), y in zip(texts, labels) for i in range(0, len(x), SEQUENCE)]
        sizes = np.array([len(x) for x, _ in parts])
        first = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        x = with_neighbours((every - centre) / spread, first)
        truth = np.repeat([float(y) for _, y in parts], sizes)
        stays = np.array([[((1 - truth).sum() - sum(1 for _, y in parts if not y)), 0], [0, truth.sum() - sum(1 for _, y in parts if y)]])

        def gradient(w: np.ndarray) -> np.ndarray:
            good, moved = forward_backward(x @ w[:-4], w[-4:].reshape(2, 2), first, sizes)
            return np.concatenate([x.T @ (good - truth), (moved - stays).ravel()]) / len(x) + 1e-3 * w

        w = adam(np.zeros(x.shape[1] + 4), gradient, STEPS, 0.05)
        model = cls(centre, spread, w[:-4], w[-4:].reshape(2, 2), np.array([1.0, 0.0]))
        odds = np.concatenate([model.document_odds([a for a, _ in texts[i : i + 500]], [b for _, b in texts[i : i + 500]]) for i in range(0, len(texts), 500)])

        def slope(s: np.ndarray) -> np.ndarray:
            miss = 1 / (1 + np.exp(-(s[0] * odds + s[1]))) - labels
            return np.array([(miss * odds).mean(), miss.mean()]) + 1e-4 * s

        model.scale = adam(model.scale, slope, 400, 0.05)
        model.scale[0] = max(model.scale[0], 1e-3)
        return model


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Fits the model on about ``sample`` labelled documents, picked by a hash of their ids.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); of several labels for an id the smallest
    counts, null ones don't. The features of the picked documents' lines go to the driver.
    """
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    share = min(1.0, sample / max(known.count(), 1))
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")

    def describe(texts: pa.Array) -> list[pa.Array]:
        found = [line_features(t.as_py()) for t in texts]
        return [pa.array([x.ravel() for x, _ in found], pa.list_(pa.float64())), pa.array([w for _, w in found], pa.list_(pa.float64()))]

    rows = map_column(texts, "text", describe, "lines array<double>, weights array<double>", keep=["doc_id", "quality"])
    rows = rows.toArrow().sort_by("doc_id")
    lines = [(np.array(a.values).reshape(-1, FEATURES), np.array(b.values)) for a, b in zip(rows["lines"], rows["weights"])]
    return Model.fit(lines, rows["quality"].to_numpy().astype(np.float64))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher for better) of every whole text; null and empty texts are one empty line."""

    def run(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(model.score(texts.to_pylist()), pa.float64())]

    return map_column(docs, "text", run, "score double", keep=["doc_id"])
