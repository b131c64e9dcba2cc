import numpy as np

from quiver.llm import vectors_dedup


def test_links_equal_a_comparison_of_all(spark, monkeypatch):
    """Single vectors, pairs, chains, a dense group larger than a list or block, copies, and useless vectors."""
    monkeypatch.setattr(vectors_dedup, "BLOCK", 100)
    random = np.random.default_rng(2)
    base = random.standard_normal((900, 24))
    near = [base[i % 150] + random.standard_normal(24) * 0.3 for i in range(300)]
    dense = [base[200] * 3 + random.standard_normal(24) * 0.4 for _ in range(250)]
    x = np.array([*base, *near, *dense, *base[:40], *base[:40]], np.float32)
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [float("inf")] + [1.0] * 23]
    rows += [(5000 + i, v, "clash") for i, v in enumerate(odd)] + [(6000, [1.0, 1.0], ""), (6001, [2.0, 2.0], "")]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, component_id string").repartition(4)
    found = {r["vec_id"]: r for r in vectors_dedup.near_duplicates(table).collect()}

    y = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    close = (y @ y.T) >= 0.9
    root = np.arange(len(y))
    while not np.array_equal(root, less := np.where(close, root[None, :], len(y)).min(axis=1)):
        root = less
    assert len(found) == len(rows)
    links = close.sum(axis=1) - 1
    right = sum(found[i]["n_links"] == links[i] and found[i]["component_id"] == root[i] for i in range(len(y)))
    assert right >= 0.99 * len(y)
    assert all(found[i]["n_links"] <= links[i] for i in range(len(y)))
    assert all((found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (0, i, True) for i in range(5000, 5006))
    assert [(found[i]["n_links"], found[i]["component_id"]) for i in (6000, 6001)] == [(1, 6000)] * 2
    assert vectors_dedup.near_duplicates(table.limit(0)).count() == 0


def test_dense_groups_larger_than_a_list_stay_linked(spark, monkeypatch):
    """Two groups of 40 vectors, nearer to their own group than to the other, but all within the threshold."""
    monkeypatch.setattr(vectors_dedup, "BUCKET", 64)
    random = np.random.default_rng(4)
    axes = np.linalg.qr(random.standard_normal((64, 64)))[0]
    centres = [axes[0], 0.94 * axes[0] + np.sqrt(1 - 0.94**2) * axes[1]]
    groups = [c + 0.1 * axes[2 + i] for c in centres for i in range(40)]
    x = np.array([*groups, *random.standard_normal((600, 64))], np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<float>")
    found = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in vectors_dedup.near_duplicates(table).collect()}
    assert [found[i] for i in range(80)] == [(79, 0, i == 0) for i in range(80)]
    assert all(found[i] == (0, i, True) for i in range(80, 680))


def test_rare_links_are_found_without_help_of_the_audit(spark, monkeypatch):
    """Pairs just within the threshold among many small buckets; the audit sees next to none of them."""
    monkeypatch.setattr(vectors_dedup, "BUCKET", 8)
    monkeypatch.setattr(vectors_dedup, "AUDITED", 1)
    random = np.random.default_rng(5)
    x = random.standard_normal((4000, 64))
    x /= np.linalg.norm(x, axis=1)[:, None]
    aside = random.standard_normal((100, 64))
    aside -= (aside * x[:100]).sum(axis=1)[:, None] * x[:100]
    near = 0.905 * x[:100] + np.sqrt(1 - 0.905**2) * aside / np.linalg.norm(aside, axis=1)[:, None]
    rows = [(i, v.tolist()) for i, v in enumerate(np.array([*x, *near], np.float32))]
    found = vectors_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"))
    assert found.where("n_links = 1").count() >= 198
    assert found.where("not kept").count() >= 99


def pairs_among_others(count: int, pairs: int) -> np.ndarray:
    """Random directions, followed by a vector just within the threshold of each of the first ones."""
    random = np.random.default_rng(7)
    x = random.standard_normal((count, 32))
    x /= np.linalg.norm(x, axis=1)[:, None]
    aside = random.standard_normal((pairs, 32))
    aside -= (aside * x[:pairs]).sum(axis=1)[:, None] * x[:pairs]
    near = 0.905 * x[:pairs] + np.sqrt(1 - 0.905**2) * aside / np.linalg.norm(aside, axis=1)[:, None]
    return np.array([*x, *near], np.float32)


def test_neighbours_of_neighbours_find_links_that_the_first_graph_lacks(spark, monkeypatch):
    monkeypatch.setattr(vectors_dedup, "BUCKET", 64)
    x = pairs_among_others(3000, 400)
    points = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id bigint, vector array<float>")
    met = vectors_dedup.bucket_neighbours(points, len(x), 0.9, 12, 0).checkpoint()
    roots, first = vectors_dedup.with_connections(spark.createDataFrame([], "node bigint, root bigint"), met)
    rooms = spark.createDataFrame([], "id bigint, room int, worst double")
    graph = vectors_dedup.merged_lists(spark.createDataFrame([], vectors_dedup.GRAPH), met, rooms, 12)
    joined = vectors_dedup.refined(graph, roots, first, points, len(x), 0.9, 12)[2]
    assert first < 330
    assert joined - first > (400 - first) / 2


def test_lists_full_of_links_grow(spark):
    """The list of vector 0 is full of links, that of 9 too but behind smaller ids, that of 20 ends below the threshold."""
    rows = [(a, b, cosine) for a, cosine in ((0, 0.95), (9, 0.95), (20, 0.8)) for b in range(a - 1 if a == 9 else a + 1, a + 5) if b != a]
    graph = spark.createDataFrame(rows, vectors_dedup.GRAPH)
    rooms = {r["id"]: (r["room"], r["worst"]) for r in vectors_dedup.list_rooms(graph, 0.9, 4).collect()}
    assert rooms == {0: (8, -2.0), 9: (5, 0.95), 20: (4, 0.8)}
    met = spark.createDataFrame([(a, b, 0.91) for a in (0, 9, 20) for b in range(50, 60)], vectors_dedup.GRAPH)
    lists = vectors_dedup.merged_lists(graph, met, vectors_dedup.list_rooms(graph, 0.9, 4), 4).groupBy("a").count()
    assert {r["a"]: r["count"] for r in lists.collect()} == {0: 8, 9: 5, 20: 4}
