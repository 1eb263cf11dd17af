"""Comparison helpers for tests."""

from __future__ import annotations

import math
from collections import Counter


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def multiset(rows) -> Counter:
    return Counter(norm(tuple(r)) for r in rows)


def assert_same_rows(spark_rows, duck_rows):
    a, b = multiset(spark_rows), multiset(duck_rows)
    extra, missing = a - b, b - a
    assert not extra and not missing, (
        f"spark only: {list(extra.elements())[:2]}\nduckdb only: {list(missing.elements())[:2]}"
    )
