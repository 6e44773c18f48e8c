"""Report filters: time range and term drill-down.

Both are plain predicates, so over a stored Parquet table they reach the scan
(time bounds as pushed filters and, with a month partition column, pruned
partitions).  Over invoices the time range applies to the invoice's
first-line time, after the roll-up, so no invoice is split.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.calendar import utc_instant
from tillsight.operators.geo import filter_bounding_box, in_bounding_box
from tillsight.operators.aggregations import filter_keywords, keyword_ok

TimeBound = dt.datetime | str | None


def _instant(value: dt.datetime | str) -> Column:
    return F.lit(utc_instant(value))


def time_range_condition(col: str, start: TimeBound = None, end: TimeBound = None) -> Column:
    """``start <= col < end`` as a filter predicate (NULL for a NULL time)."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= _instant(start))
    if end is not None:
        cond = cond & (F.col(col) < _instant(end))
    return cond


def in_time_range(col: str, start: TimeBound = None, end: TimeBound = None) -> Column:
    """``start <= col < end``, either bound optional, as a flag; NULL never passes a bound."""
    return F.coalesce(time_range_condition(col, start, end), F.lit(False))


# Stored tables carry this yyyymm partition column of their time column.
MONTH_COLUMN = "month"


def _month_number(value: dt.datetime) -> int:
    return value.year * 100 + value.month


def month_bounds(start: TimeBound = None, end: TimeBound = None) -> Column:
    """The yyyymm months that can hold instants of [start, end)."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(MONTH_COLUMN) >= _month_number(utc_instant(start)))
    if end is not None:
        last = utc_instant(end) - dt.timedelta(microseconds=1)
        cond = cond & (F.col(MONTH_COLUMN) <= _month_number(last))
    return cond


def filter_time_range(df: DataFrame, col: str = "invoice_ts", start: TimeBound = None,
                      end: TimeBound = None) -> DataFrame:
    """Rows with ``col`` in the half-open range [start, end).

    On a stored table partitioned by ``month`` the months outside the range
    are pruned as well, so only their folders are read.
    """
    if start is None and end is None:
        return df
    # A plain predicate (no coalesce) so the bounds reach the Parquet scan.
    cond = time_range_condition(col, start, end)
    if MONTH_COLUMN in df.columns:
        cond = month_bounds(start, end) & cond
    return df.where(cond)


def has_term(col: str, values: Sequence[str], is_array: bool) -> Column:
    """The scalar equals, or the list holds, any of ``values`` (exact text)."""
    wanted = list(values)
    if is_array:
        hit = F.arrays_overlap(F.col(col), F.array(*[F.lit(v) for v in wanted]))
    else:
        hit = F.col(col).isin(wanted)
    return F.coalesce(hit, F.lit(False))


def filter_term(df: DataFrame, col: str, values: Sequence[str], negate: bool = False) -> DataFrame:
    """Rows matching any of ``values``; with ``negate`` exactly the other rows.

    A list column matches when any element equals a value; an empty or NULL
    list, or a NULL scalar, never matches.
    """
    is_array = df.schema[col].dataType.typeName() == "array"
    hit = has_term(col, values, is_array)
    return df.where(~hit if negate else hit)


__all__ = [
    "filter_bounding_box",
    "filter_keywords",
    "filter_term",
    "filter_time_range",
    "has_term",
    "in_bounding_box",
    "in_time_range",
    "keyword_ok",
]
