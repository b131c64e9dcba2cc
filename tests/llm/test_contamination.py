import random
import re

from quiver.llm import contamination


def plain_share(item, text, size=5):
    size = min(size, max(1, len(re.findall(r"\w+", item or ""))))

    def shingles(t):
        w = re.findall(r"\w+", (t or "").lower())
        return {tuple(w[i : i + size]) for i in range(len(w) - size + 1)}

    own = shingles(item)
    return len(own & shingles(text)) / len(own) if own else 0


def test_found_items_equal_a_comparison_of_all(spark, documents, odd_texts):
    pick = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    items = [" ".join(pick.choices(words, k=pick.randint(3, 70))) for _ in range(40)] + odd_texts
    items += items[:2]
    texts = []
    for n in range(80):
        item = pick.choice(items[:40]).split()
        for _ in range(n % 5):
            item[pick.randrange(len(item))] = "other"
        around = pick.choices(words, k=pick.choice([0, 50, 4000]))
        at = pick.randrange(len(around) + 1)
        texts.append(", ".join(around[:at] + item + around[at:]).upper())
    texts += odd_texts
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    found = {(r[0], r[1]): r[2] for r in contamination.contaminated(documents(texts), benchmark).collect()}
    shares = {(d, i): plain_share(x, t) for i, x in enumerate(items) for d, t in enumerate(texts)}
    assert found == {k: v for k, v in shares.items() if v >= 0.8}
    assert {v < 1 for v in found.values()} == {True, False}


def test_blocks_of_items_and_clean_documents(spark, documents, monkeypatch):
    items = [f"one{i} two{i} three{i} four{i} five{i} six{i}" for i in range(30)]
    texts = [f"before {items[i]} after" if i % 2 else f"clean {i}" for i in range(30)] + [None, None]
    docs = documents(texts)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    monkeypatch.setattr(contamination, "BLOCK_CHARS", 300)
    assert {tuple(r)[:2] for r in contamination.contaminated(docs, benchmark).collect()} == {(i, i) for i in range(1, 30, 2)}
    clean = contamination.without_items(docs, benchmark)
    assert clean.columns == docs.columns
    assert sorted(r["doc_id"] for r in clean.collect()) == [*range(0, 30, 2), 30, 31]
    assert contamination.without_items(docs, benchmark.limit(0)).count() == 32
    assert contamination.contaminated(docs.limit(0), benchmark).count() == 0


def test_short_items_are_found_as_whole_runs_of_words(spark, documents):
    benchmark = spark.createDataFrame([(0, "Blue whale?"), (1, "42"), (2, "!!")], "item_id bigint, text string")
    docs = documents(["the blue whale sings", "a whale, blue", "blue whales", "number 42", "!!", "blue whale"])
    found = contamination.contaminated(docs, benchmark).collect()
    assert {tuple(r) for r in found} == {(0, 0, 1.0), (3, 1, 1.0), (5, 0, 1.0)}
