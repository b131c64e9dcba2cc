import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from quiver.llm import graphs, simhash


def plain_fingerprint(text, size=4):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    found = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in found) > len(found))


def components(points, close):
    root = list(range(len(points)))
    changed = True
    while changed:
        changed = False
        for i in range(len(points)):
            for j in range(i):
                if close(points[i], points[j]) and root[i] != root[j]:
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    return root


def test_groups_equal_all_pairs(documents, odd_texts):
    pick = random.Random(1)
    words = [f"W{i}x" for i in range(400)]
    texts = []
    for _ in range(25):
        base = [pick.choice(words) for _ in range(300)]
        for _ in range(4):
            copy = list(base)
            copy[pick.randrange(300)] = "changed"
            texts.append(" ".join(copy))
    texts += odd_texts + odd_texts
    found = sorted(simhash.near_duplicates(documents(texts)).collect())
    own = [plain_fingerprint(t) for t in texts]
    assert [int(r["fingerprint"], 16) for r in found] == own
    assert [r["component_id"] for r in found] == components(own, lambda a, b: (a ^ b).bit_count() <= 4)


def test_repeated_rows_empty_tables_and_null_ids(documents):
    twice = documents(["a b c d e", "a b c d e", "a b c d e", "q r s t"], ids=[7, 7, None, 9])
    found = simhash.near_duplicates(twice).groupBy("component_id").count().collect()
    assert {r["component_id"]: r["count"] for r in found} == {7: 3, 9: 1}
    assert sorted(r["doc_id"] for r in simhash.one_of_each_group(twice).collect()) == [7, 9]
    assert simhash.one_of_each_group(twice).columns == twice.columns
    assert simhash.near_duplicates(twice.limit(0)).count() == 0


def test_different_documents_without_an_own_id_all_stay(documents):
    texts = [" ".join(f"{name}{i}" for i in range(50)) for name in "abcdef"]
    docs = documents([*texts, texts[0], texts[1]], ids=[None, None, None, 5, 5, 6, None, 7])
    kept = simhash.one_of_each_group(docs).collect()
    assert sorted(r["text"] for r in kept) == texts
    assert {r["text"]: r["doc_id"] for r in kept}[texts[1]] == 7


def test_trees_lose_no_close_pair(spark):
    """Many leaves, chains of close fingerprints and dense groups against a comparison of all pairs."""
    random_ = np.random.default_rng(3)
    points = list(random_.integers(0, 2**63, 3000, np.uint64))
    for p in points[:300]:
        for _ in range(4):
            bits = random_.choice(64, random_.integers(1, 5), replace=False)
            p = p ^ np.uint64(sum(1 << int(b) for b in bits))
            points.append(p)
    points = np.unique(np.array(points, np.uint64))
    trees = simhash.grow_trees(points[::3], 64 * len(points), 4)
    assert trees[0].depth > 8
    a, b = np.nonzero(np.triu(np.bitwise_count(points[:, None] ^ points[None, :]) <= 4, 1))
    met = set()
    for tree in trees:
        row, node, home = tree.route(points)
        assert np.array_equal(np.sort(row[home]), np.arange(len(points)))
        at = {(r, n): h for r, n, h in zip(row.tolist(), node.tolist(), home.tolist())}
        leaves = {}
        for r, n in at:
            leaves.setdefault(r, set()).add(n)
        met |= {
            (i, j) for i, j in zip(a.tolist(), b.tolist()) if any(at[i, n] or at[j, n] for n in leaves[i] & leaves[j])
        }
    assert len(met) == len(a) > 1000


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(3, 3), (9, 8), (8, 9)]
    found = graphs.connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    roots = {r["node"]: r["root"] for r in found}
    assert len(found) == len(roots)
    assert roots == {i: 100 for i in range(100, 141)} | {i: 7 for i in [7, *range(200, 260)]} | {8: 8, 9: 8}
    assert graphs.connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_large_groups_are_cut_so_that_all_rows_meet_once(spark):
    rows = spark.range(100).select(F.when(F.col("id") < 90, 1).otherwise(2).alias("k"), "id")
    groups = {}
    for r in graphs.block_pairs(rows, "k", "id", 20).collect():
        groups.setdefault((r["k"], r["low"], r["high"]), []).append((r["id"], r["part"]))
    met = [
        (a, b)
        for (_, low, high), held in groups.items()
        for a, p in held for b, q in held
        if a < b and ((p, q) in ((low, high), (high, low)))
    ]
    assert len(met) == len(set(met)) == 90 * 89 // 2 + 10 * 9 // 2
