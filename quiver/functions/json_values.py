"""Typed access to JSON metadata, JVM-side through Spark's variant type.

A metadata member is classified by ``schema_of_variant`` into one of the JSON kinds
``string``, ``number``, ``boolean``, ``object``, ``array``; a JSON null is treated as absent.
Numbers keep the distinction between integers (no fraction or exponent) and other numbers.

Of members that repeat a name, at any depth, the last one counts. Spark's variant type refuses such
text unless ``session.accept_repeated_names`` was called, which reading a table does.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quiver.sources.tables import TYPED_COLUMNS

MEMBER_MAP = "map<string,variant>"
STRICT = {"allowNonNumericNumbers": "false"}

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_FLOAT_TYPES = ("DOUBLE", "FLOAT")


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def is_one_object(json_text) -> Column:
    """Whether the text is exactly one JSON object, white space around it aside.

    Spark's JSON reader stops after the first value and would accept text behind it. Whatever
    stands there breaks the text as the only element of an array or as the only member of an object.
    """
    t = _c(json_text)
    element = F.from_json(F.concat(F.lit("["), t, F.lit("]")), "array<map<string,string>>", STRICT)
    value = F.from_json(F.concat(F.lit('{"v":'), t, F.lit("}")), "map<string,map<string,string>>", STRICT)
    one = (F.size(element) == 1) & F.get(element, F.lit(0)).isNotNull()
    return F.coalesce(one & (F.size(value) == 1) & F.try_element_at(value, F.lit("v")).isNotNull(), F.lit(False))


def members(json_text) -> Column:
    """The members of a JSON object text as map<string,variant>; null unless it is an object."""
    t = _c(json_text)
    return F.when(is_one_object(t), F.try_variant_get(F.try_parse_json(t), "$", MEMBER_MAP))


def member_texts(json_text) -> Column:
    """The members of a JSON object text as they are written, strings without their quotes."""
    found = F.from_json(_c(json_text), "map<string,string>", STRICT)
    names = F.map_keys(found)
    last = F.filter(F.map_entries(found), lambda e, i: i == F.size(names) - F.array_position(F.reverse(names), e["key"]))
    return F.when(F.size(names) == F.size(F.array_distinct(names)), found).otherwise(F.map_from_entries(last))


def member(json_text, name: str) -> Column:
    """One member of a JSON object text as a variant (null when absent or not an object)."""
    return F.try_element_at(members(json_text), F.lit(name))


def kind_of(v: Column, text: Column | None = None) -> Column:
    """JSON kind of a variant: string, integer, number, boolean, object, array; null for null.

    A variant doesn't tell ``8.0`` from ``8``; with the member's ``text``, only the latter is an integer.
    """
    t = F.schema_of_variant(v)
    whole = t.isin(*_INTEGER_TYPES) | t.rlike(r"^DECIMAL\(\d+,0\)$")
    fraction = F.lit(False) if text is None else ~text.rlike(r"^-?\d+$")
    return (
        F.when(v.isNull(), F.lit(None))
        .when(t == "STRING", "string")
        .when(whole & fraction, "number")
        .when(whole, "integer")
        .when(t.isin(*_FLOAT_TYPES) | t.startswith("DECIMAL"), "number")
        .when(t == "BOOLEAN", "boolean")
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
    )


@dataclass(frozen=True)
class Value:
    """A resolved metadata value: its kind and its typed readings (null when of another kind)."""

    kind: Column     # 'string' | 'integer' | 'number' | 'boolean' | 'object' | 'array' | null
    string: Column
    number: Column   # double, for integer and number kinds
    boolean: Column

    @property
    def is_number(self) -> Column:
        return self.kind.isin("integer", "number")


def variant_value(v: Column) -> Value:
    k = kind_of(v)
    return Value(
        kind=k,
        string=F.when(k == "string", F.try_variant_get(v, "$", "string")),
        number=F.when(k.isin("integer", "number"), F.try_variant_get(v, "$", "double")),
        boolean=F.when(k == "boolean", F.try_variant_get(v, "$", "boolean")),
    )


def typed_value(col: Column, spark_type: str) -> Value:
    """A typed column read as a metadata value (null column means absent)."""
    none = F.lit(None)
    if spark_type == "string":
        return Value(F.when(col.isNotNull(), "string"), col, none.cast("double"), none.cast("boolean"))
    if spark_type == "boolean":
        return Value(F.when(col.isNotNull(), "boolean"), none.cast("string"), none.cast("double"), col)
    kind = "integer" if spark_type in ("bigint", "int") else "number"
    return Value(F.when(col.isNotNull(), kind), none.cast("string"), col.cast("double"), none.cast("boolean"))


def resolve(name: str, json_col="metadata_json", typed=None) -> Value:
    """The value of metadata key ``name``: its typed column when non-null, else the JSON member.

    ``typed`` maps typed column names to Spark types (default: the stored typed columns).
    """
    typed = TYPED_COLUMNS if typed is None else typed
    js = variant_value(member(json_col, name))
    if name not in typed:
        return js
    tv = typed_value(F.col(f"`{name}`"), typed[name])
    has = F.col(f"`{name}`").isNotNull()
    return Value(
        kind=F.when(has, tv.kind).otherwise(js.kind),
        string=F.when(has, tv.string).otherwise(js.string),
        number=F.when(has, tv.number).otherwise(js.number),
        boolean=F.when(has, tv.boolean).otherwise(js.boolean),
    )


def merged_members(json_col="metadata_json", typed=None) -> Column:
    """map<string,variant> of the merged metadata object.

    Starts from the members of ``json_col`` when it is a JSON object, lets each non-null typed
    column set its member, and drops members whose value is null.
    """
    typed = TYPED_COLUMNS if typed is None else typed
    base = F.coalesce(members(json_col), F.create_map().cast(MEMBER_MAP))
    names = list(typed)
    overridden = F.filter(
        F.array(*[F.when(F.col(f"`{n}`").isNotNull(), F.lit(n)) for n in names]), lambda x: x.isNotNull()
    ) if names else F.array().cast("array<string>")
    kept = F.map_filter(
        base, lambda k, v: (F.schema_of_variant(v) != "VOID") & ~F.array_contains(overridden, k)
    )
    if not names:
        return kept
    entries = F.filter(
        F.array(*[
            F.when(F.col(f"`{n}`").isNotNull(),
                   F.struct(F.lit(n).alias("key"), F.col(f"`{n}`").cast("variant").alias("value")))
            for n in names
        ]),
        lambda e: e.isNotNull(),
    )
    return F.map_concat(kept, F.map_from_entries(entries))


def merged_json(json_col="metadata_json", typed=None) -> Column:
    """The merged metadata object as JSON text, null when it has no members."""
    m = merged_members(json_col, typed)
    return F.when(F.size(m) > 0, F.to_json(m))


def _strict_kind(text):
    if text is None:
        return None
    try:
        v = json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None
    if v is None:
        return "null"
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list):
        return "array"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    return "string"


def _reject_constant(name):
    raise ValueError(f"{name} is not JSON")


@F.pandas_udf(T.StringType())
def _json_kind(texts: pd.Series) -> pd.Series:
    return texts.map(_strict_kind)


def json_kind(text) -> Column:
    """Top-level kind of a JSON text by a strict parser ('object', 'array', 'string', 'number',
    'boolean', 'null'), or null when the text is null or not exactly one JSON value."""
    from quiver.session import ship_package

    ship_package()
    return _json_kind(_c(text))


def json_object_or_null(text) -> Column:
    """True when the text is null, the JSON literal null, or a JSON object (strictly parsed)."""
    t = _c(text)
    return t.isNull() | F.coalesce(json_kind(t).isin("object", "null"), F.lit(False))
