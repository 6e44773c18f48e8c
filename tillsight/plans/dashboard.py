"""The dashboard: eleven panels under one filter set, as one long table.

Every panel is the same report run alone, restricted by the shared time
range and item filter where its table has the field.  The invoice panels
read one invoice DataFrame; when it is a roll-up, Spark reuses the roll-up's
shuffle for all of them instead of repeating it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.calendar import date_start
from tillsight.operators.filters import TimeBound, filter_term, filter_time_range
from tillsight.operators.waits import average_wait
from tillsight.plans import reports

DASHBOARD_COLUMNS = ["panel", "key", "bucket", "value"]


def _rows(df: DataFrame, panel: str, key: Column | None, bucket: Column | None,
          value: Column) -> DataFrame:
    return df.select(
        F.lit(panel).alias("panel"),
        (key if key is not None else F.lit(None)).cast("string").alias("key"),
        (bucket if bucket is not None else F.lit(None)).cast("timestamp").alias("bucket"),
        value.cast("double").alias("value"),
    )


def _restrict(df: DataFrame, ts: str | None, item_col: str | None, start: TimeBound,
              end: TimeBound, items: Sequence[str] | None) -> DataFrame:
    if ts is not None and (start is not None or end is not None):
        df = filter_time_range(df, ts, start, end)
    if items and item_col is not None and item_col in df.columns:
        df = filter_term(df, item_col, items)
    return df


def dashboard(invoices: DataFrame, product_lines: DataFrame, located: DataFrame,
              samples: DataFrame, start: TimeBound = None, end: TimeBound = None,
              items: Sequence[str] | None = None) -> DataFrame:
    """All panels as (panel, key, bucket, value).

    ``located`` is the invoices with merchant coordinates.  The time range
    and item filter apply to every panel whose table has the field; the
    abnormal-trends panel takes both as its foreground, against all invoices.
    """
    inv = _restrict(invoices, "invoice_ts", "items", start, end, items)
    lines = _restrict(product_lines, "invoice_ts", "item", start, end, items)
    loc = _restrict(located, "invoice_ts", "items", start, end, items)
    waits = _restrict(samples, "polled_at", None, start, end, items)

    panels = [
        _rows(reports.customer_order_counts(inv), "customer_order_counts",
              F.col("customer_id"), None, F.col("invoices")),
        _rows(reports.customer_spending(inv), "customer_spending",
              F.col("customer_id"), None, F.col("spending")),
        _rows(reports.spending_over_time(inv), "spending_over_time",
              None, date_start("day"), F.col("revenue")),
        _rows(reports.popular_products(inv), "popular_products",
              F.col("item"), None, F.col("invoices")),
        _rows(reports.abnormal_product_trends(invoices, start, end, items=items), "abnormal_product_trends",
              F.col("item"), None, F.col("score")),
        _rows(reports.popular_items_weekly(lines), "popular_items_weekly",
              F.col("item"), F.col("week"), F.col("lines")),
        _rows(reports.top_selling_products(inv), "top_selling_products",
              F.col("item"), None, F.col("revenue")),
        _rows(reports.total_revenue(inv), "total_revenue", None, None, F.col("revenue")),
        _rows(reports.product_total(lines), "product_total", None, None, F.col("total")),
        _rows(average_wait(waits), "average_wait", F.col("name"), None, F.col("avg_wait")),
        _rows(reports.merchant_locations(loc), "merchant_locations",
              F.col("cell"), None, F.col("invoices")),
    ]
    result = panels[0]
    for panel in panels[1:]:
        result = result.unionByName(panel)
    return result
