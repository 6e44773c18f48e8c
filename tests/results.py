"""Comparing query results from Spark and DuckDB as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import Row


def normalize(value):
    """A plain, comparable form: structs and maps as sorted (key, value) tuples."""
    if value is None:
        return None
    if isinstance(value, Row):
        return tuple(sorted((k, normalize(v)) for k, v in value.asDict(recursive=False).items()))
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, Decimal):
        return value.quantize(Decimal("0.0001"))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return value
    return value


def _sort_key(value):
    if value is None:
        return (0, "")
    if isinstance(value, float):
        return (1, f"{value:.6g}")
    if isinstance(value, tuple):
        return (2, tuple(_sort_key(v) for v in value))
    return (1, repr(value))


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-7)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df) -> list[tuple]:
    return [tuple(normalize(v) for v in row) for row in df.collect()]


def rows_of_duck(rel) -> list[tuple]:
    return [tuple(normalize(v) for v in row) for row in rel.fetchall()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], context: str = "") -> None:
    assert len(actual) == len(expected), f"{context}: {len(actual)} rows, expected {len(expected)}"
    left = sorted(actual, key=_sort_key)
    right = sorted(expected, key=_sort_key)
    for got, want in zip(left, right):
        assert _same(got, want), f"{context}: row {got!r} differs from expected {want!r}"
