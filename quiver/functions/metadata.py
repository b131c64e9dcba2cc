"""Metadata typing: promote JSON members into typed columns, keep the rest as residual JSON.

A promotion schema maps a metadata key to a kind: ``string``, ``number`` (any JSON number, as
double), ``integer`` (JSON integers only, as bigint), ``boolean`` or ``string[]`` (an array whose
elements are all strings). A member moves to its column only when its value has that kind;
otherwise it stays in the residual object, which is null when empty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quiver.functions.json_values import MEMBER_MAP, kind_of, member_texts, members

# Promotion schema of the stored typed columns.
STORED_PROMOTION = {
    "category": "string",
    "score": "number",
    "published_date": "string",
    "is_public": "boolean",
    "age": "integer",
}

SPARK_TYPES = {
    "string": "string",
    "number": "double",
    "integer": "bigint",
    "boolean": "boolean",
    "string[]": "array<string>",
}


def _fits(v: Column, kind: str, text: Column) -> Column:
    """Whether a member moves to a column of this kind: it has the kind, and the column's type can hold it."""
    k = kind_of(v, text)
    if kind == "integer":
        return F.coalesce((k == kind) & F.try_variant_get(v, "$", "bigint").isNotNull(), F.lit(False))
    if kind == "number":
        return F.coalesce(k.isin("integer", "number"), F.lit(False))
    if kind == "string[]":
        t = F.schema_of_variant(v)
        arr = F.try_variant_get(v, "$", "array<string>")
        return F.coalesce(t.isin("ARRAY<STRING>", "ARRAY<VOID>") & F.forall(arr, lambda x: x.isNotNull()), F.lit(False))
    return F.coalesce(k == kind, F.lit(False))


def promoted(meta: Column, name: str, kind: str) -> Column:
    """The typed value of member ``name`` of a JSON object text, null when absent or a misfit."""
    v = F.try_element_at(members(meta), F.lit(name))
    text = F.try_element_at(member_texts(meta), F.lit(name))
    return F.when(_fits(v, kind, text), F.try_variant_get(v, "$", SPARK_TYPES[kind])).cast(SPARK_TYPES[kind])


def residual(meta: Column, schema: dict[str, str], keep_names=()) -> Column:
    """JSON text of the members not promoted by ``schema`` (nulls dropped), null when empty.

    Names in ``keep_names`` always stay in the residual (non-filterable keys).
    """
    m = F.coalesce(members(meta), F.create_map().cast(MEMBER_MAP))
    keep, texts = set(keep_names), member_texts(meta)

    def stays(k: Column, v: Column) -> Column:
        cond = F.schema_of_variant(v) != "VOID"
        for name, kind in schema.items():
            if name in keep:
                continue
            cond = cond & ~((k == F.lit(name)) & _fits(v, kind, F.try_element_at(texts, k)))
        return cond

    rest = F.map_filter(m, stays)
    return F.when(F.size(rest) > 0, F.to_json(rest))


def promote(meta: Column, schema: dict[str, str] | None = None, keep_names=()) -> list[Column]:
    """Typed columns (named after the keys) followed by ``metadata_json``."""
    schema = STORED_PROMOTION if schema is None else schema
    keep = set(keep_names)
    cols = [
        (F.lit(None).cast(SPARK_TYPES[kind]) if name in keep else promoted(meta, name, kind)).alias(name)
        for name, kind in schema.items()
    ]
    return cols + [residual(meta, schema, keep).alias("metadata_json")]


def is_object(meta: Column) -> Column:
    """True when the text is exactly one JSON object (strictly parsed)."""
    from quiver.functions.json_values import json_kind

    return F.coalesce(json_kind(meta) == "object", F.lit(False))
