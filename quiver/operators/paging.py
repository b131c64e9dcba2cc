"""Key-ordered paging for many list requests at once, by exact ranks.

Each request wants the first ``m`` keys of its collection (optionally of one hash segment)
after a token. Keys are ranked inside their (collection, segment count, segment) group with a
range-partitioned sort; a token's rank is the number of keys not above it, found by ranking
tokens and keys together. A page is then the keys whose rank lies in ``[start, start + m)``,
reached by an equi-join on rank buckets: a request touches only the buckets its page spans,
so no request is ever paired with a whole collection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quiver.operators.ids import dense_ids

BUCKET = 4096


def _group(collection: Column, seg_n: Column, seg: Column) -> Column:
    return F.struct(collection.alias("c"), seg_n.alias("n"), seg.alias("s"))


def first_keys_after(requests: DataFrame, rows: DataFrame, carry=(), bucket: int = BUCKET) -> DataFrame:
    """``requests``: rid, collection, m, token (null for none), seg_n, seg_id (null for none).
    ``rows``: collection, key, seg_hash (bigint) and ``carry`` columns.
    Returns rid, rank, key and the carry columns for each request's first m keys in binary order.
    """
    carry = [c for c in carry if c not in ("key", "collection", "seg_hash")]
    sn = F.coalesce(F.col("seg_n"), F.lit(0)).cast("bigint")
    req = requests.select(
        "rid", "collection", "m", "token", sn.alias("_n"),
        F.when(F.col("seg_n").isNotNull(), F.col("seg_id")).otherwise(F.lit(0)).cast("bigint").alias("_s"))
    req = req.withColumn("_g", _group(F.col("collection"), F.col("_n"), F.col("_s")))
    # each key once per segment count its collection's requests use (0 stands for no segments)
    counts = req.select("collection", "_n").distinct()
    keyed = rows.join(counts, "collection").withColumn(
        "_s", F.when(F.col("_n") == 0, F.lit(0).cast("bigint")).otherwise(F.pmod(F.col("seg_hash"), F.col("_n"))))
    keyed = keyed.withColumn("_g", _group(F.col("collection"), F.col("_n"), F.col("_s")))
    wanted = req.select("_g").distinct()
    keyed = keyed.join(wanted, "_g", "left_semi")
    ranked = dense_ids(keyed.select("_g", "key", *carry), "_g", ["key"]).withColumnRenamed("_idx", "_pos")
    sizes = ranked.groupBy("_g").agg(F.count(F.lit(1)).alias("_size"))

    # rank of each token: its place among keys and tokens, less its place among tokens
    has_token = F.col("token").isNotNull() & (F.col("token") != "")
    tokens = req.where(has_token).select("_g", F.col("token").alias("_k"), "rid")
    both = (ranked.select("_g", F.col("key").alias("_k"), F.lit(0).alias("_t"), F.lit(None).cast("bigint").alias("rid"))
            .unionByName(tokens.select("_g", "_k", F.lit(1).alias("_t"), "rid")))
    in_both = dense_ids(both, "_g", ["_k", "_t", "rid"]).where(F.col("_t") == 1).select("rid", F.col("_idx").alias("_u"))
    among = dense_ids(tokens, "_g", ["_k", "rid"]).select("rid", F.col("_idx").alias("_v"))
    starts = in_both.join(among, "rid").select("rid", (F.col("_u") - F.col("_v")).alias("_start"))

    q = (req.join(starts, "rid", "left").withColumn("_start", F.coalesce("_start", F.lit(0)))
         .join(sizes, "_g")
         .withColumn("_end", F.least(F.col("_start") + F.col("m"), F.col("_size")))
         .where(F.col("_end") > F.col("_start"))
         .select("rid", "_g", "_start", "_end",
                 F.explode(F.sequence((F.col("_start") / bucket).cast("bigint"),
                                      ((F.col("_end") - 1) / bucket).cast("bigint"))).alias("_b")))
    keys = ranked.withColumn("_b", (F.col("_pos") / bucket).cast("bigint"))
    page = (keys.join(q, ["_g", "_b"])
            .where((F.col("_pos") >= F.col("_start")) & (F.col("_pos") < F.col("_end"))))
    return page.select("rid", (F.col("_pos") - F.col("_start") + 1).cast("int").alias("rank"), "key", *carry)
