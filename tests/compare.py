"""Comparing a Spark result with rows from DuckDB, as multisets with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

REL_TOL = 1e-9
ABS_TOL = 1e-9


def normalise(value):
    """A hashable, comparable form of one cell: lists to tuples, maps and structs to sorted
    (key, value) tuples,
    timestamps to UTC microseconds, floats kept (compared with a tolerance later)."""
    if hasattr(value, "asDict"):
        value = value.asDict()
    if isinstance(value, dict):
        return tuple(sorted((normalise(k), normalise(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return int(value.timestamp() * 1_000_000)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return value.item()
    return value


def _float_free(row):
    return tuple("<float>" if isinstance(v, float) else v for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isinf(a) or math.isinf(b):
            return a == b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=REL_TOL, abs_tol=ABS_TOL)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_rows, duck_rows, what: str = "") -> None:
    """Equal as multisets of rows; float cells may differ by REL_TOL."""
    left = sorted((tuple(normalise(v) for v in r) for r in spark_rows), key=repr)
    right = sorted((tuple(normalise(v) for v in r) for r in duck_rows), key=repr)
    assert len(left) == len(right), f"{what}: {len(left)} Spark rows vs {len(right)} SQL rows"
    exact_left = Counter(_float_free(r) for r in left)
    exact_right = Counter(_float_free(r) for r in right)
    if exact_left != exact_right:
        missing = list((exact_right - exact_left).elements())[:5]
        extra = list((exact_left - exact_right).elements())[:5]
        raise AssertionError(f"{what}: rows differ; SQL only {missing}, Spark only {extra}")
    by_key_left = sorted(left, key=lambda r: repr(_float_free(r)))
    by_key_right = sorted(right, key=lambda r: repr(_float_free(r)))
    for a, b in zip(by_key_left, by_key_right):
        if not _close(a, b):
            raise AssertionError(f"{what}: {a} != {b}")
