"""The corpus pipeline: documents in, token ids of the clean and distinct ones out.

Each stage takes the documents that the one before it kept and returns those that it keeps, with
the same columns; the last returns ids. ``run`` writes every stage's result in the shared folder
and reads it again, so a lost executor costs the current stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.llm import bpe, contamination, credentials, languages, simhash
from quiver.session import fresh_dir
from quiver.sources.tables import read_table

#: Documents that agree less than this with the nearest language profile are in no known language.
LEAST_AGREEMENT = 0.15


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents without a letter or in none of the languages that ``lang`` names; fills in missing ``lang``."""
    return languages.in_known_languages(docs, languages.learn_profiles(docs), LEAST_AGREEMENT)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group whose fingerprints of four-word shingles differ in 4 bits at most."""
    return simhash.one_of_each_group(docs, size=4, max_bits=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that contain a test item of the ``benchmark`` table."""
    return contamination.without_items(docs, read_table(spark, root, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replaces live-looking secrets in the texts."""
    return credentials.redact(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``doc_id``, ``lang``, ``source``, ``n_tokens`` and ``ids``, and whether the ids decode to the very text."""
    ranks = bpe.read_ranks(spark)
    encoded = bpe.encode(docs, ranks, ["doc_id", "lang", "source", "text"])
    decoded = bpe.decode(encoded, ranks, encoded.columns)
    exact = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return decoded.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids", exact.alias("exact"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret redaction", redact_secrets),
    ("tokenization", encode_texts),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` of a root folder."""
    docs = read_table(spark, root, "documents")
    folder = fresh_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
