"""Corpus jobs over the tables of a root folder: one function ``(spark, root) -> DataFrame`` per job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.llm import (bpe, contamination, credentials, dialogues, hard_negatives, languages, packing, quality, ranking, simhash,
                        token_store, url_rules, vectors_dedup)
from quiver.session import fresh_dir
from quiver.sources.tables import read_table


def crc_of_id(parts: int):
    """The remainder that decides whether a row may be learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def formatted_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation with its roles repaired, rendered for training."""
    return dialogues.format_conversations(read_table(spark, root, "conversations"))


def simhash_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, at most 4 of 64 bits different."""
    return simhash.near_duplicates(read_table(spark, root, "documents"), size=4, max_bits=4)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a third of the ids is held out of learning the profiles."""
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(crc_of_id(3) == 1, F.lit(False))
    profiles = languages.learn_profiles(docs.where(~held_out))
    return languages.identify(docs, profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Every document that contains at least 0.8 of a test item's five-word shingles, with the item."""
    return contamination.contaminated(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """The secrets in every document: counts and a hash of the certain kinds, and all spans.

    ``n_live`` counts spans whose secret isn't a widely copied example.
    """
    found = credentials.scan(read_table(spark, root, "documents"))
    base = F.filter("spans", lambda s: s["certain"])

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: ~s["example"])).cast("long").alias("n_live"),
    )


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and hashes of every document's ids and decoded text, by the multilingual byte-level vocabulary."""
    return bpe.digests(read_table(spark, root, "documents"), bpe.read_ranks(spark))


def word_vocabulary() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Where every document's ids are in the token store, by the word vocabulary, as read back from it."""
    return token_store.store_and_read_back(read_table(spark, root, "documents"), word_vocabulary(), fresh_dir(spark, "tokens"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in training sequences of 2048 ids: where every piece lies, and a checksum of its ids."""
    pieces = packing.cut(read_table(spark, root, "documents"), word_vocabulary(), length=2048)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), 2048)


#: Listed sites and sections: host, path, verdict.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether every page's url is allowed or blocked by the listed sites; unlisted ones are allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge(read_table(spark, root, "pages"), rules)


def embedding_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of all vectors linked by a cosine of 0.9 or more, whatever their labels."""
    return vectors_dedup.near_duplicates(read_table(spark, root, "embeddings"), least=0.9)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document; a fifth of the ids is held out of learning."""
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(crc_of_id(5) == 0, F.lit(False))
    model = quality.learn(docs, read_table(spark, root, "labels").where(~held_out))
    scored = quality.score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that rank highest for every item of the benchmark."""
    return ranking.search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), k=10)


def mined_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every hundredth vector; each seventh counts as one of the next class, as if mislabelled."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine(read_table(spark, root, "embeddings").withColumn("label", label), every=100, positives=5, negatives=5, least=80)
