import itertools
import os

import numpy as np

from quiver.llm import jobs, quality


def test_marginals_equal_all_labellings():
    random = np.random.default_rng(0)
    sizes = np.array([1, 4, 2, 6])
    first = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    scores, moves = random.standard_normal(13), random.standard_normal((2, 2))
    good, moved = quality.forward_backward(scores, moves, first, sizes)
    want, steps = np.zeros(13), np.zeros((2, 2))
    for f, n in zip(first, sizes):
        paths = list(itertools.product((0, 1), repeat=int(n)))
        odds = np.exp([sum(scores[f + i] * y for i, y in enumerate(p)) + sum(moves[a, b] for a, b in zip(p, p[1:])) for p in paths])
        for p, share in zip(paths, odds / odds.sum()):
            want[f : f + n] += share * np.array(p)
            for a, b in zip(p, p[1:]):
                steps[a, b] += share
    assert np.allclose(good, want) and np.allclose(moved, steps)


def test_held_out_documents_are_judged_right(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    found = jobs.document_quality(spark, root).where("held_out")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "quality")
    rows = found.join(labels, "doc_id").collect()
    assert sum(r["predicted"] == r["quality"] for r in rows) > 0.97 * len(rows) > 100


def test_odd_rows_and_missing_labels(spark, documents, odd_texts):
    docs = documents([*odd_texts, "\n\n", "good line.\n!!! ###", *odd_texts])
    labels = spark.createDataFrame([(0, 0), (5, 1), (6, 1), (6, None), (None, 1), (900, 0)], "doc_id bigint, quality int")
    for known in (labels, labels.where("quality = 1"), labels.limit(0)):
        found = quality.score(docs, quality.learn(docs, known)).collect()
        assert len(found) == 2 * len(odd_texts) + 2
        assert all(0 <= r["score"] <= 1 for r in found)
    assert quality.score(docs.limit(0), quality.learn(docs, labels)).count() == 0
    assert quality.line_features("a b\n\nC")[1].tolist() == [3, 1, 1]
