"""Vectorised evaluation of parsed filters over a block of metadata objects.

Used inside Arrow tasks where each query carries its own filter document, so the filter is
data rather than a fixed Column. Semantics match ``quiver.functions.filters.to_column``.
"""

from __future__ import annotations

import json
from typing import Any

import numpy as np

from quiver.functions.filters import literal_kind

MISSING, STRING, NUMBER, BOOLEAN, OTHER = 0, 1, 2, 3, 4


class MetadataBlock:
    """Metadata of a block of rows, parsed once and split per key into typed arrays."""

    def __init__(self, texts):
        self.objs = [_load(t) for t in texts]
        self.n = len(self.objs)
        self._cols: dict[str, tuple] = {}

    def column(self, key: str):
        if key not in self._cols:
            kinds = np.zeros(self.n, dtype=np.int8)
            nums = np.full(self.n, np.nan)
            strs = np.empty(self.n, dtype=object)
            bools = np.zeros(self.n, dtype=bool)
            for i, o in enumerate(self.objs):
                v = o.get(key)
                if v is None:
                    continue
                if isinstance(v, bool):
                    kinds[i] = BOOLEAN
                    bools[i] = v
                elif isinstance(v, (int, float)):
                    kinds[i] = NUMBER
                    nums[i] = float(v)
                elif isinstance(v, str):
                    kinds[i] = STRING
                    strs[i] = v
                else:
                    kinds[i] = OTHER
            self._cols[key] = (kinds, nums, strs, bools)
        return self._cols[key]


def _load(text) -> dict:
    if text is None:
        return {}
    try:
        v = json.loads(text)
    except (TypeError, ValueError):
        return {}
    return v if isinstance(v, dict) else {}


def _eq(col, lit: Any) -> np.ndarray:
    kinds, nums, strs, bools = col
    k = literal_kind(lit)
    if k == "string":
        return (kinds == STRING) & (strs == lit)
    if k == "number":
        return (kinds == NUMBER) & (nums == float(lit))
    if k == "boolean":
        return (kinds == BOOLEAN) & (bools == lit)
    return np.zeros(len(kinds), dtype=bool)


_KIND_CODE = {"string": STRING, "number": NUMBER, "boolean": BOOLEAN}


def _cmp(col, op: str, lit: Any) -> np.ndarray:
    kinds, nums, strs, _ = col
    k = literal_kind(lit)
    if k == "number":
        x = float(lit)
        ok = kinds == NUMBER
        with np.errstate(invalid="ignore"):
            r = {"gt": nums > x, "gte": nums >= x, "lt": nums < x, "lte": nums <= x}[op]
        return ok & r
    if k == "string":
        ok = kinds == STRING
        out = np.zeros(len(kinds), dtype=bool)
        for i in np.nonzero(ok)[0]:
            s = strs[i]
            out[i] = {"gt": s > lit, "gte": s >= lit, "lt": s < lit, "lte": s <= lit}[op]
        return out
    return np.zeros(len(kinds), dtype=bool)


def evaluate(node, block: MetadataBlock) -> np.ndarray:
    """Boolean mask of the rows of ``block`` for which the parsed filter holds."""
    n = block.n
    kind = node[0]
    if kind == "true":
        return np.ones(n, dtype=bool)
    if kind == "and":
        out = np.ones(n, dtype=bool)
        for c in node[1]:
            out &= evaluate(c, block)
        return out
    if kind == "or":
        if not node[1]:
            return np.ones(n, dtype=bool)
        out = np.zeros(n, dtype=bool)
        for c in node[1]:
            out |= evaluate(c, block)
        return out
    if kind == "not":
        return np.ones(n, dtype=bool) if node[1] is None else ~evaluate(node[1], block)
    _, op, key, lit = node
    col = block.column(key)
    kinds = col[0]
    if op == "exists":
        present = kinds != MISSING
        return present if bool(lit) else ~present
    if op == "eq":
        return _eq(col, lit)
    if op == "ne":
        k = _KIND_CODE.get(literal_kind(lit))
        if k is None:
            return np.zeros(n, dtype=bool)
        return (kinds == k) & ~_eq(col, lit)
    if op in ("gt", "gte", "lt", "lte"):
        return _cmp(col, op, lit)
    if op in ("in", "nin"):
        if not isinstance(lit, list) or not lit:
            return np.full(n, op == "nin")
        any_eq = np.zeros(n, dtype=bool)
        for x in lit:
            any_eq |= _eq(col, x)
        if op == "in":
            return any_eq
        typed = np.zeros(n, dtype=bool)
        for k in {_KIND_CODE.get(literal_kind(x)) for x in lit} - {None}:
            typed |= kinds == k
        return typed & ~any_eq
    raise ValueError(f"unknown operator {op!r}")
