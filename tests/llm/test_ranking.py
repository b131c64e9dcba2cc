import math
import random
import re
from collections import Counter

import numpy as np

from quiver.llm import ranking

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def brute_force(docs, items, k):
    counted = [(i, Counter(terms(t)), len(terms(t))) for i, t in docs if terms(t)]
    total, length = len(counted), sum(n for _, _, n in counted)
    df = Counter(t for _, c, _ in counted for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c, n in counted:
            m = 100 - 90 + (90 * n * total) // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if c[t])
            scores.append((-score, i is not None, i))
        out += [(item, r + 1, i, -s) for r, (s, _, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:k])]
    return out


def test_scores_equal_brute_force(spark, documents, odd_texts, monkeypatch):
    monkeypatch.setattr(ranking, "SHARD", 400)
    pick = random.Random(8)
    words = [f"w{i}" for i in range(60)] + ["Été", "été", "ÉTÉ", "x_y", "A1", "日本"]
    weights = [1 / (i + 1) for i in range(len(words))]
    texts = odd_texts + [" ".join(pick.choices(words, weights, k=pick.randint(1, 60))) for _ in range(500)]
    texts += [texts[-1]] * 300  # equal scores
    ids = [*range(len(texts) - 1), None]
    items = [(n, " ".join(pick.choices(words, k=pick.randint(1, 12)))) for n in range(40)] + [(40, None), (41, ""), (42, "absent"), (5, texts[-1]), (None, "w3 w3 W3")]
    asked = spark.createDataFrame(items, "item_id int, text string")
    found = ranking.search(documents(texts, ids), asked, k=7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    key = lambda r: [(x is not None, x) for x in r]
    assert sorted(map(tuple, found.collect()), key=key) == sorted(brute_force(list(zip(ids, texts)), items, 7), key=key)


def test_items_in_blocks_and_empty_tables(spark, documents, monkeypatch):
    docs, kinds = documents(["one two", "two three", "three"]), "item_id int, text string"
    items = spark.createDataFrame([(i, t) for i, t in enumerate(["one", "two", "three", "four"])], kinds)
    whole = sorted(map(tuple, ranking.search(docs, items).collect()))
    monkeypatch.setattr(ranking, "ITEMS", 6)
    assert sorted(map(tuple, ranking.search(docs, items).collect())) == whole and len(whole) == 5
    assert ranking.search(docs.limit(0), items).count() == 0
    assert ranking.search(docs, items.limit(0)).count() == 0


def test_common_terms_create_no_accumulators():
    """A common term can't lift documents without the rare ones, so only those with an accumulator are scored."""
    size = 1000
    everywhere, rare = np.arange(size, dtype=np.int32), np.arange(0, 20, dtype=np.int32)
    postings = ranking.Postings(np.arange(size), {0: everywhere, 1: rare}, {0: np.full(size, 10), 1: np.full(20, 10)})
    at, scores = postings.best({0: 1, 1: 100}, k=5)
    assert at.tolist() == rare.tolist() and set(scores.tolist()) == {1010}
