"""Comparison helpers for the tests."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime


def norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(norm_value(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm_value(x) for x in v.values())
    if hasattr(v, "item"):
        return norm_value(v.item())
    return v


def norm_rows(rows) -> Counter:
    return Counter(tuple(norm_value(x) for x in r) for r in rows)


def assert_same_rows(got, expected, label=""):
    a, b = norm_rows(got), norm_rows(expected)
    if a != b:
        only_a = list((a - b).items())[:5]
        only_b = list((b - a).items())[:5]
        raise AssertionError(f"{label}: {sum(a.values())} vs {sum(b.values())} rows\n"
                             f"  only in Spark: {only_a}\n  only expected: {only_b}")
