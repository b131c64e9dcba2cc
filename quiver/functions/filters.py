"""Metadata filters.

A filter document is a tree of leaves ``{"operator", "metadata_key", "value"}`` under ``and``,
``or`` and ``not`` nodes. ``parse_filter`` turns a document (dict or JSON text) into a small
node tree; ``to_column`` turns that tree into a boolean Column over a collection, resolving each
key to its typed column when non-null and to the ``metadata_json`` member otherwise.

Default semantics (used by search): a leaf holds only when the stored value and the literal
share a JSON type (string, number, boolean); strings compare exactly, by code point; numbers by
value; a missing key fails every leaf except ``exists`` false; ``in []`` is false and
``not_in []`` true. Every leaf is two-valued, so ``not`` is plain negation.

``lenient_column`` and ``by_field_column`` give the two alternative rule sets of the module
docstrings below.
"""

from __future__ import annotations

import json
import operator
from collections.abc import Iterable
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from quiver.functions.json_values import Value, members, merged_members, resolve, variant_value

# Operator names accepted in filter documents, with their `$`-style aliases.
OPERATORS = {
    "equals": "eq", "$eq": "eq",
    "not_equals": "ne", "$ne": "ne",
    "greater_than": "gt", "$gt": "gt",
    "greater_equal": "gte", "$gte": "gte",
    "less_than": "lt", "$lt": "lt",
    "less_equal": "lte", "$lte": "lte",
    "in": "in", "$in": "in",
    "not_in": "nin", "$nin": "nin",
    "exists": "exists", "$exists": "exists",
    "and": "and", "$and": "and",
    "or": "or", "$or": "or",
    "not": "not", "$not": "not",
}

CHILD_FIELDS = ("conditions", "operands", "value")
NOT_FIELDS = ("operand", "condition")

TRUE = ("true",)


class FilterError(ValueError):
    """A filter document that cannot be evaluated."""


def parse_filter(doc: Any):
    """Parse a filter document into nodes.

    Nodes: ``("true",)``, ``("leaf", op, key, value)``, ``("and", [..])``, ``("or", [..])``,
    ``("not", node)``. Null and ``{}`` mean no filter. Raises FilterError for
    invalid JSON, non-object nodes, unknown operators, keyless leaves and non-list children.
    """
    if doc is None:
        return TRUE
    if isinstance(doc, str):
        try:
            doc = json.loads(doc)
        except ValueError as exc:
            raise FilterError(f"filter is not valid JSON: {exc}") from None
    if isinstance(doc, dict) and not doc:
        return TRUE
    return _node(doc)


def _node(doc):
    if not isinstance(doc, dict):
        raise FilterError("filter node is not an object")
    raw = doc.get("operator")
    op = OPERATORS.get(raw) if isinstance(raw, str) else None
    if op is None:
        raise FilterError(f"unknown operator {raw!r}")
    if op in ("and", "or"):
        children = None
        for field in CHILD_FIELDS:
            if field in doc:
                children = doc[field]
                break
        if children is None:
            children = []
        if not isinstance(children, list):
            raise FilterError(f"{op} children must be a list")
        return (op, [_node(c) for c in children])
    if op == "not":
        for field in NOT_FIELDS:
            if field in doc and doc[field] is not None:
                return ("not", _node(doc[field]))
        return ("not", None)
    key = doc.get("metadata_key")
    if not isinstance(key, str) or key == "":
        raise FilterError("leaf without metadata_key")
    return ("leaf", op, key, doc.get("value"))


def is_valid(doc: Any) -> bool:
    try:
        parse_filter(doc)
        return True
    except FilterError:
        return False


def literal_kind(v: Any) -> str | None:
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    return None


def keys_of(node) -> set[str]:
    """Metadata keys a parsed filter reads."""
    if node[0] == "leaf":
        return {node[2]}
    if node[0] in ("and", "or"):
        return set().union(*[keys_of(c) for c in node[1]]) if node[1] else set()
    if node[0] == "not":
        return keys_of(node[1]) if node[1] is not None else set()
    return set()


# ---------------------------------------------------------------- default rules, as Columns

def _same_kind_eq(val: Value, lit: Any) -> Column:
    kind = literal_kind(lit)
    if kind == "string":
        return F.coalesce(val.string == F.lit(lit), F.lit(False))
    if kind == "number":
        return F.coalesce(val.is_number & (val.number == F.lit(float(lit))), F.lit(False))
    if kind == "boolean":
        return F.coalesce(val.boolean == F.lit(lit), F.lit(False))
    return F.lit(False)


def _has_kind(val: Value, kind: str | None) -> Column:
    if kind == "string":
        return F.coalesce(val.kind == "string", F.lit(False))
    if kind == "number":
        return F.coalesce(val.is_number, F.lit(False))
    if kind == "boolean":
        return F.coalesce(val.kind == "boolean", F.lit(False))
    return F.lit(False)


_ORDER = {"gt": operator.gt, "gte": operator.ge, "lt": operator.lt, "lte": operator.le}


def leaf_column(val: Value, op: str, lit: Any) -> Column:
    """One leaf under the default rules; never null."""
    if op == "exists":
        present = val.kind.isNotNull()
        return present if bool(lit) else ~present
    if op == "eq":
        return _same_kind_eq(val, lit)
    if op == "ne":
        return _has_kind(val, literal_kind(lit)) & ~_same_kind_eq(val, lit)
    if op in _ORDER:
        kind = literal_kind(lit)
        cmp = _ORDER[op]
        if kind == "string":
            return F.coalesce(cmp(val.string, F.lit(lit)), F.lit(False))
        if kind == "number":
            return F.coalesce(val.is_number & cmp(val.number, F.lit(float(lit))), F.lit(False))
        return F.lit(False)
    if op in ("in", "nin"):
        if not isinstance(lit, list) or not lit:
            return F.lit(op == "nin")
        any_eq = reduce(operator.or_, [_same_kind_eq(val, x) for x in lit])
        if op == "in":
            return any_eq
        kinds = {literal_kind(x) for x in lit} - {None}
        typed = reduce(operator.or_, [_has_kind(val, k) for k in kinds], F.lit(False))
        return typed & ~any_eq
    raise FilterError(f"unknown operator {op!r}")


def node_column(node, value_of) -> Column:
    kind = node[0]
    if kind == "true":
        return F.lit(True)
    if kind == "leaf":
        _, op, key, lit = node
        return leaf_column(value_of(key), op, lit)
    if kind == "and":
        return reduce(operator.and_, [node_column(c, value_of) for c in node[1]], F.lit(True))
    if kind == "or":
        if not node[1]:
            return F.lit(True)
        return reduce(operator.or_, [node_column(c, value_of) for c in node[1]])
    if kind == "not":
        if node[1] is None:
            return F.lit(True)
        return ~node_column(node[1], value_of)
    raise FilterError(f"unknown node {kind!r}")


def to_column(doc: Any, json_col: str = "metadata_json", typed=None, nonfilterable=()) -> Column:
    """Boolean Column for a filter document under the default rules.

    ``typed`` maps typed column names to Spark types (default: the stored typed columns).
    Filtering on a key listed in ``nonfilterable`` raises FilterError.
    """
    node = parse_filter(doc) if not isinstance(doc, tuple) else doc
    blocked = keys_of(node) & set(nonfilterable)
    if blocked:
        raise FilterError(f"metadata keys are not filterable: {sorted(blocked)}")
    cache: dict[str, Value] = {}

    def value_of(key: str) -> Value:
        if key not in cache:
            cache[key] = resolve(key, json_col, typed)
        return cache[key]

    return node_column(node, value_of)


# ---------------------------------------------------------------- lenient rules

def lenient_column(doc: Any, json_col: str = "metadata_json", typed=None) -> Column:
    """Two-valued lenient rules over the merged metadata object.

    A member with a null value is missing. ``not_equals`` and ``not_in`` hold when the key is
    missing; equality needs the same value (8 equals 8.0, strings never equal numbers, booleans
    only equal booleans). Ranges read both sides as double, numeric strings included, and fail
    when either side cannot be read; booleans cannot be read. An ``or`` with no children holds
    for no row. Accepts the aliases ``gt``, ``gte``, ``lt``, ``lte``.
    """
    merged = merged_members(json_col, typed)
    node = _parse_lenient(json.loads(doc) if isinstance(doc, str) else doc)

    def value_of(key: str) -> Value:
        return variant_value(F.try_element_at(merged, F.lit(key)))

    def as_double(val: Value) -> Column:
        return F.when(val.is_number, val.number).when(val.kind == "string", val.string.try_cast("double"))

    def lit_double(lit: Any) -> float | None:
        if isinstance(lit, bool):
            return None
        if isinstance(lit, (int, float)):
            return float(lit)
        if isinstance(lit, str):
            try:
                return float(lit)
            except ValueError:
                return None
        return None

    def build(n) -> Column:
        if n[0] == "true":
            return F.lit(True)
        if n[0] == "and":
            return reduce(operator.and_, [build(c) for c in n[1]], F.lit(True))
        if n[0] == "or":
            return reduce(operator.or_, [build(c) for c in n[1]], F.lit(False))
        if n[0] == "not":
            return F.lit(True) if n[1] is None else ~build(n[1])
        _, op, key, lit = n
        val = value_of(key)
        missing = val.kind.isNull()
        if op == "exists":
            return ~missing if bool(lit) else missing
        if op == "eq":
            return _same_kind_eq(val, lit)
        if op == "ne":
            return missing | ~_same_kind_eq(val, lit)
        if op in ("in", "nin"):
            lits = lit if isinstance(lit, list) else []
            any_eq = reduce(operator.or_, [_same_kind_eq(val, x) for x in lits], F.lit(False))
            return any_eq if op == "in" else (missing | ~any_eq)
        bound = lit_double(lit)
        if bound is None:
            return F.lit(False)
        return F.coalesce(_ORDER[op](as_double(val), F.lit(bound)), F.lit(False))

    return build(node)


_LENIENT_ALIASES = {"gt": "gt", "gte": "gte", "lt": "lt", "lte": "lte"}


def _parse_lenient(doc):
    if doc is None or (isinstance(doc, dict) and not doc):
        return TRUE
    if not isinstance(doc, dict):
        raise FilterError("filter node is not an object")
    raw = doc.get("operator")
    op = OPERATORS.get(raw) or _LENIENT_ALIASES.get(raw)
    if op is None:
        raise FilterError(f"unknown operator {raw!r}")
    if op in ("and", "or"):
        children = next((doc[f] for f in CHILD_FIELDS if f in doc), [])
        if not isinstance(children, list):
            raise FilterError(f"{op} children must be a list")
        return (op, [_parse_lenient(c) for c in children])
    if op == "not":
        child = next((doc[f] for f in NOT_FIELDS if doc.get(f) is not None), None)
        return ("not", None if child is None else _parse_lenient(child))
    key = doc.get("metadata_key")
    if not isinstance(key, str) or key == "":
        raise FilterError("leaf without metadata_key")
    return ("leaf", op, key, doc.get("value"))


# ---------------------------------------------------------------- field-keyed rules

BY_FIELD_OPS = ("eq", "neq", "gt", "gte", "lt", "lte", "in", "nin", "exists")


def by_field_column(doc: dict, json_col: str = "metadata_json", typed=None) -> Column:
    """Field-keyed filters ``{field: {op: arg, ...}, ...}``, all conditions ANDed.

    A key is present when its typed column is non-null or ``json_col`` has the member, even
    with a null value. ``eq`` and ``in`` need an equal value; ``neq`` and ``nin`` hold when the
    key is missing; ranges need a JSON number on the row; ``exists`` tests presence.
    """
    from quiver.sources.tables import TYPED_COLUMNS

    typed = TYPED_COLUMNS if typed is None else typed
    merged = merged_members(json_col, typed)
    raw_members = members(json_col)
    conds: list[Column] = []
    for field, spec in doc.items():
        if not isinstance(spec, dict):
            raise FilterError(f"condition for {field!r} is not an object")
        val = variant_value(F.try_element_at(merged, F.lit(field)))
        present = F.coalesce(F.array_contains(F.map_keys(raw_members), F.lit(field)), F.lit(False))
        if field in typed:
            present = present | F.col(f"`{field}`").isNotNull()
        for op, arg in spec.items():
            if op not in BY_FIELD_OPS:
                raise FilterError(f"unknown operator {op!r}")
            if op == "exists":
                conds.append(present if bool(arg) else ~present)
            elif op == "eq":
                conds.append(_same_kind_eq(val, arg))
            elif op == "neq":
                conds.append(~_same_kind_eq(val, arg))
            elif op in ("in", "nin"):
                lits = arg if isinstance(arg, list) else []
                any_eq = reduce(operator.or_, [_same_kind_eq(val, x) for x in lits], F.lit(False))
                conds.append(any_eq if op == "in" else ~any_eq)
            else:
                if literal_kind(arg) != "number":
                    conds.append(F.lit(False))
                else:
                    conds.append(F.coalesce(val.is_number & _ORDER[op](val.number, F.lit(float(arg))), F.lit(False)))
    return reduce(operator.and_, conds, F.lit(True))


def string_list_column(values: Column, op: str, wanted: Iterable[str]) -> Column:
    """Whether a list of strings holds any (``in``) or none (``not_in``) of the wanted ones.

    A null list is a missing key: ``in`` fails, and so does ``not_in``, unless nothing is wanted.
    """
    wanted = list(wanted)
    if op not in ("in", "not_in"):
        raise FilterError(f"operator {op!r} doesn't apply to a list of strings")
    if not wanted:
        return F.lit(op == "not_in")
    any_of = F.arrays_overlap(values, F.array(*map(F.lit, wanted)))
    return F.coalesce(any_of if op == "in" else ~any_of, F.lit(False))
