"""Trend reports: customer concentration, product direction and revenue forecasts.

Least-squares lines are fitted over series whose empty buckets count as 0.
Instead of materialising those zero rows, the fits use closed forms over the
non-empty buckets: for x = 0..n (N = n + 1 points),

    slope = 6 * (2 * sum(x*y) - n * sum(y)) / (N * (N^2 - 1))
    intercept = sum(y) / N - slope * n / 2

which equal the ordinary least-squares fit over all N points.  Each series
is one group of a single aggregation, so a series never gathers in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.calendar import week_start_day
from tillsight.operators.aggregations import keyword_ok, top_k
from tillsight.operators.invoices import PRODUCT_LINES_SQL
from tillsight.session import checkpoint_root


def _slope(n_points: Column, sum_xy: Column, sum_y: Column) -> Column:
    n = n_points - 1
    numerator = (F.lit(2) * sum_xy - n * sum_y).cast("double") * 6.0
    denominator = n_points.cast("double") * (n_points.cast("double") * n_points.cast("double") - 1.0)
    return F.when(n_points > 1, numerator / denominator)


def customer_pareto(invoices: DataFrame, size: int = 20) -> DataFrame:
    """Rank, share and running share of the ``size`` customers with the most invoices.

    Shares are against all identified customers' invoices, a scalar subquery;
    the running share is a window over the ``size`` chosen rows only.
    """
    counts = (
        invoices.where(keyword_ok("customer_id"))
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("invoices"))
    )
    total = counts.agg(F.sum("invoices")).scalar()
    top = top_k(counts, "invoices", "customer_id", size)
    order = Window.orderBy(F.col("invoices").desc(), F.col("customer_id").asc())
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shared = top.select(
        F.row_number().over(order).cast("bigint").alias("rank"),
        "customer_id",
        "invoices",
        (F.col("invoices") / total).alias("share"),
    )
    return shared.select("*", F.sum("share").over(running).alias("cumulative_share"))


def product_trend_direction(product_lines: DataFrame, flat_band: float = 0.01) -> DataFrame:
    """Each item's least-squares slope of weekly line counts, labelled up, down or flat.

    Runs one job to aggregate and checkpoint the per-item sums (one row per
    item) in the session's checkpoint folder.

    The weeks W run from the first to the last week holding any dated line of
    a bucketable item; an item's missing weeks count as 0.  The slope is NULL
    when W has one week; ``direction`` is up above ``flat_band``, down below
    ``-flat_band`` and flat otherwise.
    """
    dated = product_lines.where(keyword_ok("item") & F.col("invoice_ts").isNotNull())
    placed = dated.select("item", (week_start_day("invoice_ts") / 7).cast("bigint").alias("_week"))
    # One row per item with sums over absolute week numbers, checkpointed:
    # W's bounds are read off this small table and the shift to W's first
    # week is applied per item, so the lines are aggregated only once.
    checkpoint_root(product_lines.sparkSession)
    per_item = (
        placed.groupBy("item")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("_week").alias("_sum_wy"),
            F.min("_week").alias("_first"),
            F.max("_week").alias("_last"),
        )
        .checkpoint()
    )
    bounds = per_item.agg(F.min("_first").alias("first"), F.max("_last").alias("last")).first()
    if bounds["first"] is None:
        return per_item.select(
            "item", F.lit(None).cast("bigint").alias("weeks"), "lines",
            F.lit(None).cast("double").alias("slope"), F.lit(None).cast("string").alias("direction"),
        )
    first_week = F.lit(bounds["first"]).cast("bigint")
    n_weeks = F.lit(bounds["last"] - bounds["first"] + 1).cast("bigint")
    sum_xy = F.col("_sum_wy") - first_week * F.col("lines")
    slope = _slope(n_weeks, sum_xy, F.col("lines"))
    return per_item.select(
        "item",
        n_weeks.alias("weeks"),
        "lines",
        slope.alias("slope"),
        F.when(slope > flat_band, "up").when(slope < -flat_band, "down").otherwise("flat").alias("direction"),
    )


def linear_forecast(daily: DataFrame, value: str, horizon: int = 30,
                    by: Sequence[str] = (), day: str = "day") -> DataFrame:
    """Extend each series' straight-line trend ``horizon`` days past its last day.

    ``daily`` holds one row per series and non-empty day (a DATE column);
    days between a series' first and last day without a row count as 0.
    Returns the ``by`` columns, ``day`` and ``forecast`` for days n+1..n+H.
    """
    keys = list(by)
    numbered = daily.select(*keys, F.unix_date(day).cast("bigint").alias("_d"),
                            F.col(value).cast("decimal(38,4)").alias("_y"))
    grouped = numbered.groupBy(*keys) if keys else numbered.groupBy()
    fits = grouped.agg(
        F.min("_d").alias("_d0"),
        F.max("_d").alias("_d1"),
        F.sum("_y").alias("_sum_y"),
        F.sum(F.col("_d") * F.col("_y")).alias("_sum_dy"),
    )
    n = F.col("_d1") - F.col("_d0")
    n_points = n + 1
    sum_xy = F.col("_sum_dy") - F.col("_d0") * F.col("_sum_y")
    slope = F.coalesce(_slope(n_points, sum_xy, F.col("_sum_y")), F.lit(0.0))
    intercept = F.col("_sum_y").cast("double") / n_points - slope * n / 2.0
    fitted = fits.select(*keys, "_d0", n.alias("_n"), slope.alias("_b"), intercept.alias("_a"))
    ahead = fitted.where(F.lit(horizon > 0)).select(
        *keys, "_d0", "_a", "_b",
        F.explode(F.sequence(F.col("_n") + 1, F.col("_n") + max(horizon, 1))).alias("_x"),
    )
    return ahead.select(
        *keys,
        F.date_from_unix_date((F.col("_d0") + F.col("_x")).cast("int")).alias(day),
        (F.col("_a") + F.col("_b") * F.col("_x")).alias("forecast"),
    )


# Reference SQL (DuckDB): slopes fitted by regr_slope over an explicitly
# zero-filled item x week grid.
PRODUCT_TREND_DIRECTION_SQL = f"""
WITH dated AS (SELECT item, date_trunc('week', invoice_ts) AS week FROM ({PRODUCT_LINES_SQL})
               WHERE item IS NOT NULL AND length(item) <= 256 AND invoice_ts IS NOT NULL)
, bounds AS (SELECT min(week) AS w0, max(week) AS w1 FROM dated)
, weeks AS (SELECT CAST(datediff('day', w0, g.w) / 7 AS BIGINT) AS x, g.w AS week
            FROM bounds, generate_series(w0, w1, INTERVAL 7 DAY) AS g(w))
, items AS (SELECT item, count(*) AS lines FROM dated GROUP BY item)
, counts AS (SELECT item, week, count(*) AS c FROM dated GROUP BY item, week)
, grid AS (SELECT items.item, weeks.x, coalesce(counts.c, 0) AS y
           FROM items CROSS JOIN weeks
           LEFT JOIN counts ON counts.item = items.item AND counts.week = weeks.week)
, fits AS (SELECT item, count(*) AS n, CASE WHEN count(*) > 1 THEN regr_slope(y, x) END AS slope
           FROM grid GROUP BY item)
SELECT item, n AS weeks, lines, slope,
       CASE WHEN slope > 0.01 THEN 'up' WHEN slope < -0.01 THEN 'down' ELSE 'flat' END AS direction
FROM items JOIN fits USING (item)
"""
