import os
from collections import Counter

from pyspark.sql import functions as F

from quiver.llm import jobs, languages


def test_grams_are_counted_within_words():
    keys, counts = languages.grams("Ab, ab 7")

    def unpack(key):
        codes = [key >> s & (1 << 21) - 1 for s in (42, 21, 0)]
        return "".join("_" if c == 1 else chr(c) for c in codes if c)

    want = Counter({"a": 2, "b": 2, "_a": 2, "ab": 2, "b_": 2, "_ab": 2, "ab_": 2})
    assert {unpack(k): c for k, c in zip(keys.tolist(), counts.tolist())} == want


def test_held_out_documents_are_recognised(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    found = jobs.document_languages(spark, root).where("held_out")
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    share = found.join(docs, "doc_id").agg(F.avg(F.expr("cast(lang = lang_pred as double)"))).first()[0]
    assert share > 0.97


def test_odd_rows(documents, odd_texts):
    docs = documents(odd_texts + odd_texts)
    profiles = languages.learn_profiles(docs)
    found = sorted(languages.identify(docs, profiles).collect())
    assert len(found) == 2 * len(odd_texts)
    assert [r["lang_pred"] for r in found[:5]] == ["und", "und", "und", "und", "x"]
    assert all(0 <= r["score"] <= 1 for r in found)
    nothing = languages.learn_profiles(docs.limit(0))
    assert {r["lang_pred"] for r in languages.identify(docs, nothing).collect()} == {"und"}


def test_long_texts_are_counted_in_parts(monkeypatch):
    text = "the quick brown fox " * 60_000
    keys, counts = languages.grams(text)
    one, single = languages.grams("the quick brown fox ")
    assert set(one.tolist()) <= set(keys.tolist())
    top = set(languages.ranked(keys, counts, 20).tolist())
    assert len(top & set(languages.ranked(one, single, 20).tolist())) >= 18


def test_long_texts_are_not_cut_inside_words(monkeypatch):
    text = "some words, ünd Wörter; " * 50
    whole = [x.tolist() for x in languages.grams(text)]
    for part in (7, 10, 11):
        monkeypatch.setattr(languages, "PART", part)
        assert [x.tolist() for x in languages.grams(text)] == whole
