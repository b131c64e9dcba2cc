"""The whole pipeline over documents, test items and credentials that are made up for the test."""

import random

import corpus_pipeline


def test_stages_keep_clean_documents_and_nothing_else(spark, tmp_path):
    pick = random.Random(11)
    words = {lang: [f"{start}{pick.choice(middle)}{end}" for start in starts for end in ends for _ in range(4)]
             for lang, starts, middle, ends in (("en", ["th", "wh", "st", "br"], ["a", "ee", "ou"], ["ing", "ed", "ly", "th"]),
                                                ("de", ["sch", "zw", "kn", "ü"], ["ei", "au", "ö"], ["ung", "en", "lich", "ß"]))}

    def prose(lang, size=150):
        return " ".join(pick.choices(words[lang], k=size))

    item = prose("en", 40)
    texts = {i: (prose("en" if i % 2 else "de"), "en" if i % 2 else "de") for i in range(60)}
    texts[60] = (texts[1][0], "en")  # a copy
    texts[61] = (f"{prose('en')} {item} {prose('en')}", "en")  # holds a test item
    texts[62] = (f"{prose('de')} password=hunter2hunter2 {prose('de')}", "de")
    texts[63] = ("12345 67890 !!", "en")  # no letters
    rows = [(i, t, lang, f"s{i % 5}", len(t)) for i, (t, lang) in texts.items()]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) == set(texts) - {63, 61} - {max({1, 60} - set(found))}
    assert all(r["exact"] and r["n_tokens"] == len(r["ids"]) for r in found.values())

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    redacted = corpus_pipeline.redact_secrets(spark, docs, str(tmp_path)).where("doc_id = 62").first()
    assert "hunter2" not in redacted["text"] and redacted["n_chars"] == len(redacted["text"])
