import math
import random

import numpy as np
import pytest

from quiver.llm import hard_negatives

KINDS = "vec_id bigint, embedding array<float>, label int, near string, row string"


def brute_force(rows, every, positives, negatives, least):
    def whole(v):
        return [math.floor(256 * float(np.float32(x))) for x in v]

    rows = [(n, i, whole(v), l) for n, (i, v, l, *_) in enumerate(rows) if None not in (i, v, l) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for n, i, v, l in rows:
        if i % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, m, k) for m, j, w, k in rows)
        for ps, p, _, _ in [s for s in scored if s[3] == l and s[2] != n][:positives]:
            hard = [s for s in scored if s[3] != l and least * -ps <= 100 * -s[0] <= 100 * -ps][:negatives]
            out += [(i, p, r + 1, j, -ps, -s) for r, (s, j, _, _) in enumerate(hard)]
    return sorted(out)


@pytest.mark.parametrize("windows", [(1024, 2_000_000), (16, 100)])
def test_triples_equal_brute_force(spark, monkeypatch, windows):
    monkeypatch.setattr(hard_negatives, "ROWS", windows[0])
    monkeypatch.setattr(hard_negatives, "SCORES", windows[1])
    rng, pick = np.random.default_rng(5), random.Random(5)
    centres = rng.normal(size=(12, 8))
    rows = [(i, (centres[pick.randrange(12)] + rng.normal(size=8) / 4).tolist(), pick.randrange(4), "x", "y") for i in range(700)]
    rows += [(700 + i, rows[3][1], i % 2, "x", "y") for i in range(300)]  # equal vectors
    rows += [rows[20], rows[50]]  # repeated rows, one of them an anchor
    rows += [(2000, [0.0] * 8, 1, "x", "y"), (2001, None, 1, "x", "y"), (2010, [1.0, None] * 4, 1, "x", "y"), (2020, [math.nan] * 8, 1, "x", "y"),
             (2030, [math.inf] * 8, 1, "x", "y"), (2040, [1.0] * 8, None, "x", "y"), (None, [1.0] * 8, 1, "x", "y"), (2050, [1.0, 2.0], 1, "x", "y")]
    found = hard_negatives.mine(spark.createDataFrame(rows, KINDS).repartition(3), every=10)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 10, 5, 5, 80)


def test_anchors_in_blocks_and_empty_tables(spark, monkeypatch):
    rng = np.random.default_rng(6)
    rows = [(i, rng.normal(size=4).tolist(), i % 3, "x", "y") for i in range(120)]
    table = spark.createDataFrame(rows, KINDS)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 20_000)
    assert sorted(map(tuple, hard_negatives.mine(table, every=5).collect())) == brute_force(rows, 5, 5, 5, 80)
    assert hard_negatives.mine(table.limit(0)).count() == 0


def test_bounds_hold_and_rule_windows_out():
    rng = np.random.default_rng(7)
    directions = hard_negatives.spread(rng.normal(size=(50, 6)), 8)
    ruled_out = 0
    for _ in range(200):
        centre = rng.normal(size=6) * 200
        a, x = np.floor(rng.normal(size=(20, 6)) * 200), np.floor(centre + rng.normal(size=(30, 6)) * 10)
        norms, turned = np.linalg.norm(x, axis=1), hard_negatives.angles(x, directions)
        low, high = hard_negatives.bounds(hard_negatives.angles(a, directions), np.linalg.norm(a, axis=1), turned.min(axis=0), turned.max(axis=0), norms.min(), norms.max())
        scores = hard_negatives.products(a, x)
        assert (low <= scores.min(axis=1)).all() and (scores.max(axis=1) <= high).all()
        ruled_out += (high < 0.5 * np.linalg.norm(a, axis=1) * norms.max()).sum()
    assert ruled_out > 1000
