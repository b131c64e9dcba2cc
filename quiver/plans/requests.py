"""Checks on search requests and the shared rules for answering them.

A search request names a collection, carries a query vector (``query_vector.float32``) or a
query text, a ``top_k`` (null means 10, valid 1 to 100), an optional filter document and three
return flags (data and metadata default to false, distance to true).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quiver.functions import filters as FL
from quiver.functions import vectors as V
from quiver.session import shared_root, ship_package
from quiver.sources.tables import read_table, specs

DEFAULT_TOP_K = 10
MAX_TOP_K = 100


@F.pandas_udf(T.BooleanType())
def _filter_ok(docs: pd.Series) -> pd.Series:
    return docs.map(lambda d: True if d is None else FL.is_valid(d))


def valid_filter(col: Column) -> Column:
    """True when the filter document is null, ``{}`` or a valid filter tree."""
    ship_package()
    return _filter_ok(col)


def filter_text(col: Column) -> Column:
    """The filter document, or null when it means no filter (null or an empty object)."""
    parsed = F.try_parse_json(col)
    empty = F.coalesce(F.schema_of_variant(parsed) == "OBJECT<>", F.lit(False))
    return F.when(col.isNull() | empty, F.lit(None).cast("string")).otherwise(col)


def top_k_col(col: str = "top_k") -> Column:
    return F.coalesce(F.col(col), F.lit(DEFAULT_TOP_K))


def request_checks(req: DataFrame, sp: DataFrame, check_filter: bool = True) -> DataFrame:
    """Adds ``kind``, ``reasons`` (sorted) and ``valid`` to search requests, plus spec columns.

    ``sp`` holds ``collection``, ``dimension`` and ``metric`` for each spec. Jobs that ignore
    filters pass ``check_filter=False``.
    """
    qv = F.col("query_vector.float32")
    kind = (F.when(qv.isNotNull(), "vector")
            .when(F.coalesce(F.col("query_text").rlike(r"\S"), F.lit(False)), "text"))
    known = F.col("dimension").isNotNull()
    k = top_k_col()
    reasons = F.array_compact(F.array(
        F.when(~known, "collection_unknown"),
        F.when((k < 1) | (k > MAX_TOP_K), "top_k_out_of_range"),
        F.when(F.col("kind").isNull(), "query_missing"),
        F.when((F.col("kind") == "vector") & known & (F.size(qv) != F.col("dimension")), "dimension_mismatch"),
        F.when((F.col("kind") == "vector") & ~V.is_finite_vector(qv), "vector_not_finite"),
        F.when(~valid_filter(F.col("filter")), "filter_invalid") if check_filter else F.lit(None).cast("string"),
    ))
    return (req.join(sp.select("collection", "dimension", "metric"), "collection", "left")
            .withColumn("kind", kind)
            .withColumn("reasons", F.array_sort(reasons))
            .withColumn("valid", F.size("reasons") == 0))


def validate_search_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every search request with its kind and each reason it cannot be answered."""
    req = read_table(spark, root, "search_requests")
    checked = request_checks(req, specs(spark, root))
    return checked.select("query_id", "kind", "valid", "reasons")


def answerable_requests(spark: SparkSession, root: str, kind: str = "vector", ignore_filter: bool = False,
                        collection: str | None = None) -> DataFrame:
    """Valid requests of one kind with their spec's dimension, metric and effective k.

    The checked requests are checkpointed (in the shared folder), so the checks run once even
    though a search job reads the requests several times.
    """
    shared_root(spark)  # makes sure a checkpoint folder exists
    req = read_table(spark, root, "search_requests")
    if collection is not None:
        req = req.where(F.col("collection") == collection)
    if ignore_filter:
        req = req.withColumn("filter", F.lit(None).cast("string"))
    checked = request_checks(req, specs(spark, root), check_filter=not ignore_filter)
    ok = checked.where(F.col("valid") & (F.col("kind") == kind)).withColumn("k", top_k_col())
    return ok.checkpoint(eager=True)


def answerable_vector_requests(spark: SparkSession, root: str) -> DataFrame:
    """Valid vector-kind requests with their spec's metric and effective k."""
    return answerable_requests(spark, root, "vector")
