"""Put records: flattening, arrival order, validation reasons and per-key winners.

A put record is ``{key, data: {float32, vector}, metadata}`` plus request bookkeeping. Its vector
is ``data.float32`` when present, else ``data.vector``. Redelivered copies share a ``put_id``.
Arrival order is ``received_at``, then ``request_id``, then ``position``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quiver.functions import vectors as V
from quiver.functions.json_values import json_object_or_null

MAX_KEY_CHARS = 512
MAX_METADATA_BYTES = 8192
MAX_METADATA_KEYS = 50
MIN_DIMENSION = 1
MAX_DIMENSION = 4096

ARRIVAL = ("received_at", "request_id", "position", "put_id")


def arrival() -> Column:
    return F.struct(*[F.col(c) for c in ARRIVAL])


def flatten_puts(puts: DataFrame, dedupe: bool = True) -> DataFrame:
    """Puts with ``vector`` = data.float32, else data.vector; one row per put_id by default.

    Redelivered copies are identical rows, so jobs that only keep a last write per key (a max
    over arrival order) may pass ``dedupe=False`` and save the shuffle on ``put_id``.
    """
    flat = puts.withColumn("vector", F.coalesce(F.col("data.float32"), F.col("data.vector")))
    return flat.dropDuplicates(["put_id"]) if dedupe else flat


def collection_dimensions(flat: DataFrame, specs: DataFrame, vector_col: str = "vector",
                          order: Column | None = None) -> DataFrame:
    """Dimension per collection name: the spec's, else the first non-empty vector's length.

    ``order`` ranks rows (default: arrival order). Returns collection, dimension, has_spec.
    """
    order = arrival() if order is None else order
    first = (flat.where(F.col(vector_col).isNotNull() & (F.size(vector_col) > 0))
             .groupBy("collection")
             .agg(F.min_by(F.size(vector_col), order).alias("_first_dim")))
    sp = specs.select("collection", F.col("dimension").alias("_spec_dim"))
    return (first.join(sp, "collection", "full")
            .select("collection",
                    F.coalesce("_spec_dim", "_first_dim").cast("int").alias("dimension"),
                    F.col("_spec_dim").isNotNull().alias("has_spec")))


def rejection_reasons(key: Column, vector: Column, metadata: Column, dimension: Column,
                      object_required: bool = False) -> Column:
    """Sorted array of rejection reasons; empty when the record is valid.

    With ``object_required``, a JSON null literal is also rejected (null text still counts as
    an empty object).
    """
    meta_ok = json_object_or_null(metadata)
    if object_required:
        from quiver.functions.metadata import is_object
        meta_ok = metadata.isNull() | is_object(metadata)
    n_keys = F.size(F.json_object_keys(metadata))
    reasons = F.array(
        F.when(key.isNull() | (key == ""), "key_missing"),
        F.when(F.length(key) > MAX_KEY_CHARS, "key_too_long"),
        F.when(vector.isNull(), "vector_missing"),
        F.when(vector.isNotNull() & (F.size(vector) == 0), "vector_empty"),
        F.when(vector.isNotNull() & (dimension.isNull() | (F.size(vector) != dimension)), "dimension_mismatch"),
        F.when(vector.isNotNull() & ~V.is_finite_vector(vector), "vector_not_finite"),
        F.when(~meta_ok, "metadata_invalid"),
        F.when(F.coalesce(F.octet_length(metadata) > MAX_METADATA_BYTES, F.lit(False)), "metadata_too_large"),
        F.when(F.coalesce(n_keys > MAX_METADATA_KEYS, F.lit(False)), "metadata_too_many_keys"),
    )
    return F.array_sort(F.array_compact(reasons))


def validated_puts(puts: DataFrame, specs: DataFrame, dedupe: bool = True) -> DataFrame:
    """Flattened puts with ``dimension``, ``reasons`` and ``valid``."""
    flat = flatten_puts(puts, dedupe)
    dims = collection_dimensions(flat, specs)
    # one short row per collection; a shuffle by collection would put most puts into a few tasks
    return (flat.join(F.broadcast(dims.select("collection", "dimension")), "collection", "left")
            .withColumn("reasons", rejection_reasons(F.col("key"), F.col("vector"), F.col("metadata"),
                                                     F.col("dimension")))
            .withColumn("valid", F.size("reasons") == 0))


def last_per_key(df: DataFrame, keys: list[str], order: Column, payload: list[str]) -> DataFrame:
    """The row with the greatest ``order`` per key, as one partial (map-side combined) aggregate.

    A key that holds a large share of all rows is combined inside each task before the shuffle,
    so it never lands on one task whole.
    """
    best = F.max_by(F.struct(*[F.col(c) for c in payload]), order).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload])
