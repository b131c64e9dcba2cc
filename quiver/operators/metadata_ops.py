"""Metadata type inference over many records, independent of record order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiver.functions.json_values import kind_of, member_texts, members

RESERVED = ("key", "vector")  # core column names; metadata keys equal to them (any case) stay JSON


def infer_types(df: DataFrame, meta_col: str, group: str = "collection") -> DataFrame:
    """Per (group, metadata_key): inferred_type and value_count over non-null values.

    boolean / bigint / double / string when every value has that kind (integers and other
    numbers together give double); anything else, nested values and reserved names give json.
    """
    ex = df.select(group, member_texts(meta_col).alias("texts"), F.explode(members(meta_col)).alias("metadata_key", "v"))
    text = F.try_element_at("texts", F.col("metadata_key"))
    ex = ex.select(group, "metadata_key", kind_of(F.col("v"), text).alias("kind")).where(F.col("kind").isNotNull())
    agg = ex.groupBy(group, "metadata_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("kind") == "boolean").alias("nb"),
        F.count_if(F.col("kind") == "integer").alias("ni"),
        F.count_if(F.col("kind") == "number").alias("nf"),
        F.count_if(F.col("kind") == "string").alias("ns"),
    )
    t = (F.when(F.lower("metadata_key").isin(*RESERVED), "json")
         .when(F.col("nb") == F.col("n"), "boolean")
         .when(F.col("ni") == F.col("n"), "bigint")
         .when(F.col("ni") + F.col("nf") == F.col("n"), "double")
         .when(F.col("ns") == F.col("n"), "string")
         .otherwise("json"))
    return agg.select(group, "metadata_key", t.alias("inferred_type"), F.col("n").cast("bigint").alias("value_count"))
