"""The dashboard's saved queries and the reports built on the same operators.

Each report takes the stored tables as DataFrames (invoices, product lines,
located invoices, wait samples) plus its parameters, and returns a
DataFrame.  Sums of money are exact decimals; averages and scores are doubles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.calendar import utc_day
from tillsight.operators import conform as conform_sql
from tillsight.operators import geo as geo_sql
from tillsight.operators import invoices as invoices_sql
from tillsight.operators import waits as waits_sql
from tillsight.operators.aggregations import (
    date_histogram,
    global_metric,
    keyword_ok,
    money_sum,
    significant_terms,
    top_array_terms,
    top_k,
    top_terms,
    top_terms_over_time,
)
from tillsight.operators.filters import TimeBound, filter_term, filter_time_range, has_term, in_time_range
from tillsight.operators.geo import filter_bounding_box, geohash_grid
from tillsight.operators.trends import linear_forecast
from tillsight.schemas import MONEY



def _count():
    return F.count(F.lit(1))


# Saved dashboard panels ---------------------------------------------------


def customer_order_counts(invoices: DataFrame, size: int = 20) -> DataFrame:
    """The ``size`` customers with the most invoices."""
    return top_terms(invoices, "customer_id", {"invoices": _count()}, "invoices", size)


def customer_spending(invoices: DataFrame, size: int = 25) -> DataFrame:
    """The ``size`` customers with the highest summed invoice totals."""
    return top_terms(
        invoices, "customer_id", {"spending": money_sum("total_price")}, "spending", size
    )


def spending_over_time(invoices: DataFrame) -> DataFrame:
    """Revenue per UTC day of dated invoices."""
    return date_histogram(invoices, "invoice_ts", "day", {"revenue": money_sum("total_price")})


def total_revenue(invoices: DataFrame) -> DataFrame:
    """The exact sum of all invoice totals."""
    return invoices.agg(money_sum("total_price").alias("revenue"))


def revenue_goal(invoices: DataFrame, goal: int = 200000) -> DataFrame:
    """Total revenue, the goal, and revenue / goal (NULL for a zero goal)."""
    return total_revenue(invoices).select(
        "revenue",
        F.lit(goal).cast("bigint").alias("goal"),
        (F.col("revenue").cast("double") / F.lit(goal).cast("double")).alias("progress")
        if goal != 0
        else F.lit(None).cast("double").alias("progress"),
    )


def popular_products(invoices: DataFrame, size: int = 10) -> DataFrame:
    """The ``size`` items found in the most invoices, an invoice counted once per item."""
    return top_array_terms(invoices, "items", "item", {"invoices": _count()}, "invoices", size)


def abnormal_product_trends(invoices: DataFrame, start: TimeBound = None, end: TimeBound = None,
                            size: int = 10, min_count: int = 3,
                            items: Sequence[str] | None = None) -> DataFrame:
    """Items over-represented in the invoices of [start, end) that hold any of ``items``, against all invoices.

    Range and items are the foreground, not a pre-filter; without either there
    is no foreground and the result is empty.
    """
    if start is None and end is None and not items:
        return invoices.sparkSession.createDataFrame(
            [], "item string, fg_count bigint, bg_count bigint, score double"
        )
    foreground = F.lit(True) if start is None and end is None else in_time_range("invoice_ts", start, end)
    if items:
        foreground = foreground & has_term("items", items, True)
    return significant_terms(invoices, "items", "item", foreground, size, min_count)


def popular_items_weekly(product_lines: DataFrame, size: int = 5, key: str = "item") -> DataFrame:
    """Weekly line counts for the ``size`` items on the most lines overall."""
    return top_terms_over_time(
        product_lines, key, "invoice_ts", "week", {"lines": _count()}, size
    ).select(key, "week", "lines")


def popular_descriptions_weekly(lines: DataFrame, size: int = 5) -> DataFrame:
    """The same series keyed on the raw export description of typed lines."""
    return popular_items_weekly(lines, size, key="description")


def top_selling_products(invoices: DataFrame, size: int = 7) -> DataFrame:
    """Items by the summed totals of the invoices holding them, each whole total credited."""
    return top_array_terms(
        invoices, "items", "item", {"revenue": money_sum("total_price")}, "revenue", size,
        keep=["total_price"],
    )


def product_total(product_lines: DataFrame) -> DataFrame:
    """The exact sum of all product-line totals."""
    return product_lines.agg(money_sum("total_price").alias("total"))


def merchant_locations(located: DataFrame, precision: int = 3,
                       box: tuple[float, float, float, float] | None = None) -> DataFrame:
    """Invoice counts and centroids per geohash cell, optionally inside a viewport.

    ``box`` is (south, west, north, east).
    """
    points = located if box is None else filter_bounding_box(located, *box)
    return geohash_grid(points, precision, count_name="invoices")


# Reports on the same operators ----------------------------------------------


def largest_invoices(invoices: DataFrame, size: int = 25) -> DataFrame:
    """The ``size`` invoices with the largest totals, ties by invoice number."""
    priced = invoices.where(F.col("total_price").isNotNull()).select("invoice_no", "total_price")
    return top_k(priced, "total_price", "invoice_no", size)


def top_countries(invoices: DataFrame, size: int = 10) -> DataFrame:
    """The ``size`` countries with the most invoices."""
    return top_terms(invoices, "country", {"invoices": _count()}, "invoices", size)


def top_stock_codes(invoices: DataFrame, size: int = 10) -> DataFrame:
    """The ``size`` stock codes on the most invoices, an invoice counted once per code."""
    return top_array_terms(invoices, "stock_codes", "stock_code", {"invoices": _count()}, "invoices", size)


def weekly_invoices(invoices: DataFrame) -> DataFrame:
    """Invoice count and revenue per Monday-start UTC week."""
    return date_histogram(
        invoices, "invoice_ts", "week", {"invoices": _count(), "revenue": money_sum("total_price")}
    )


def daily_top_stock_codes(product_lines: DataFrame, size: int = 5) -> DataFrame:
    """Daily lines and revenue of the ``size`` stock codes on the most lines."""
    return top_terms_over_time(
        product_lines, "stock_code", "invoice_ts", "day",
        {"lines": _count(), "revenue": money_sum("total_price")}, size,
    ).select("stock_code", "day", "lines", "revenue")


def country_stock_codes(invoices: DataFrame, country: str = "France", size: int = 10) -> DataFrame:
    """Stock codes typical of one country's invoices compared with all invoices."""
    foreground = F.col("country") == F.lit(country)
    return significant_terms(invoices, "stock_codes", "stock_code", foreground, size)


def customer_spending_by_product(invoices: DataFrame, item: str, size: int = 25) -> DataFrame:
    """The customers spending most on invoices that contain ``item``."""
    holding = filter_term(invoices, "items", [item])
    return top_terms(
        holding, "customer_id",
        {"invoices": _count(), "spending": money_sum("total_price")}, "spending", size,
    ).select("customer_id", "invoices", "spending")


def revenue_in_range(invoices: DataFrame, product_lines: DataFrame, start: TimeBound,
                     end: TimeBound) -> DataFrame:
    """Invoice revenue and product-line total of one time range, side by side.

    An invoice is dated by its first line, a product line by its own date.
    """
    invoice_revenue = (
        filter_time_range(invoices, "invoice_ts", start, end)
        .agg(money_sum("total_price").alias("_v"))
        .scalar()
    )
    line_total = (
        filter_time_range(product_lines, "invoice_ts", start, end)
        .agg(money_sum("total_price").alias("_v"))
        .scalar()
    )
    spark = invoices.sparkSession
    return spark.range(1).select(
        invoice_revenue.alias("invoice_revenue"), line_total.alias("product_total")
    )


def item_revenue(product_lines: DataFrame) -> DataFrame:
    """Per item: its lines, units and true revenue from its own lines."""
    return (
        product_lines.where(keyword_ok("item"))
        .groupBy("item")
        .agg(
            _count().alias("lines"),
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
            money_sum("total_price").alias("revenue"),
        )
    )


def popular_products_in_range(invoices: DataFrame, start: TimeBound, end: TimeBound,
                              size: int = 10) -> DataFrame:
    """The ``size`` items in the most invoices dated in [start, end)."""
    return popular_products(filter_time_range(invoices, "invoice_ts", start, end), size)


def daily_revenue(invoices: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Exact revenue per UTC day of dated invoices, per ``by`` group."""
    dated = invoices.where(F.col("invoice_ts").isNotNull())
    for key in by:
        dated = dated.where(F.col(key).isNotNull())
    return dated.groupBy(*by, utc_day("invoice_ts").alias("day")).agg(
        money_sum("total_price").alias("revenue")
    )


def forecast_revenue(invoices: DataFrame, horizon: int = 30) -> DataFrame:
    """Straight-line forecast of daily revenue for ``horizon`` days past the last sale."""
    return linear_forecast(daily_revenue(invoices), "revenue", horizon)


def forecast_revenue_by_country(invoices: DataFrame, horizon: int = 30) -> DataFrame:
    """Per-country straight-line forecasts, each fitted on its own daily series."""
    return linear_forecast(daily_revenue(invoices, ["country"]), "revenue", horizon, by=["country"])


__all__ = [
    "abnormal_product_trends",
    "country_stock_codes",
    "customer_order_counts",
    "customer_spending",
    "customer_spending_by_product",
    "daily_revenue",
    "daily_top_stock_codes",
    "forecast_revenue",
    "forecast_revenue_by_country",
    "global_metric",
    "item_revenue",
    "largest_invoices",
    "merchant_locations",
    "popular_descriptions_weekly",
    "popular_items_weekly",
    "popular_products",
    "popular_products_in_range",
    "product_total",
    "revenue_goal",
    "revenue_in_range",
    "spending_over_time",
    "top_countries",
    "top_selling_products",
    "top_stock_codes",
    "total_revenue",
    "weekly_invoices",
]



def store_revenue_by_month(located: DataFrame) -> DataFrame:
    """Per store and UTC month: invoices, returns and exact revenue, with the merchant name.

    Invoices without a store or a date form no row; returns are invoices
    whose number starts with ``C``.
    """
    dated = located.where(F.col("store_id").isNotNull() & F.col("invoice_ts").isNotNull())
    return dated.groupBy(
        "store_id", F.trunc(utc_day("invoice_ts"), "month").alias("month")
    ).agg(
        F.max(F.col("merchant")["name"]).alias("name"),
        _count().alias("invoices"),
        F.count_if(F.col("invoice_no").startswith("C")).alias("returns"),
        money_sum("total_price").alias("revenue"),
    ).select("store_id", "month", "name", "invoices", "returns", "revenue")


def return_rate_by_product(product_lines: DataFrame) -> DataFrame:
    """Per item: units sold, units returned and the share of sold units that came back.

    Sold units are the positive quantities; returned units the negated
    negative quantities.  The rate is NULL when nothing was sold.
    """
    q = F.col("quantity")
    per_item = (
        product_lines.where(keyword_ok("item"))
        .groupBy("item")
        .agg(
            F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0)).cast("bigint").alias("units_sold"),
            F.coalesce(F.sum(F.when(q < 0, -q)), F.lit(0)).cast("bigint").alias("units_returned"),
        )
    )
    return per_item.select(
        "item", "units_sold", "units_returned",
        F.when(F.col("units_sold") > 0, F.col("units_returned") / F.col("units_sold")).alias("return_rate"),
    )


def customer_retention_cohorts(invoices: DataFrame) -> DataFrame:
    """How many of the customers won in each month buy again in later months, and for how much."""
    bought = invoices.where(
        keyword_ok("customer_id") & F.col("invoice_ts").isNotNull() & F.col("invoice_no").isNotNull() & ~F.col("invoice_no").startswith("C")
    )
    months = bought.groupBy("customer_id", F.trunc(utc_day("invoice_ts"), "month").alias("month")).agg(F.sum("total_price").alias("revenue"))
    months = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    since = F.months_between("month", "cohort_month").cast("bigint")
    cohorts = months.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count("*").alias("customers"), F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue")
    )
    won = F.max("customers").over(Window.partitionBy("cohort_month"))
    return cohorts.select("cohort_month", "months_since", "customers", (F.col("customers") / won).alias("share"), "revenue")


def repeat_customers_by_month(invoices: DataFrame) -> DataFrame:
    """Per UTC month: customers who bought, how many bought for the first time, and the share returning.

    A purchase is a dated invoice with a number that does not start with
    ``C`` and a usable customer id.  Each customer's months are gathered in
    one shuffle on customer_id (at most one entry per calendar month, so a
    busy customer stays small); the earliest is the month they were new.
    """
    purchases = invoices.where(
        keyword_ok("customer_id")
        & F.col("invoice_ts").isNotNull()
        & F.col("invoice_no").isNotNull()
        & ~F.col("invoice_no").startswith("C")
    )
    per_customer = purchases.groupBy("customer_id").agg(
        F.collect_set(F.trunc(utc_day("invoice_ts"), "month")).alias("months")
    )
    active = per_customer.select(
        F.explode("months").alias("month"), F.array_min("months").alias("first_month")
    )
    counted = active.groupBy("month").agg(
        _count().alias("customers"),
        F.count_if(F.col("month") == F.col("first_month")).alias("new_customers"),
    )
    returning = F.col("customers") - F.col("new_customers")
    return counted.select(
        "month", "customers", "new_customers", returning.alias("returning_customers"),
        (returning / F.col("customers")).alias("returning_share"),
    )


def wait_by_hour_of_day(samples: DataFrame) -> DataFrame:
    """Per named queue and UTC hour of day (0-23): samples with a wait and their mean."""
    hour = (F.pmod(F.unix_seconds("polled_at"), F.lit(86400)) / 3600).cast("int")
    return (
        samples.where(F.col("name").isNotNull() & F.col("wait").isNotNull())
        .groupBy("name", hour.alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("samples"),
            (F.sum(F.col("wait").cast("decimal(38,0)")).cast("double") / F.count(F.lit(1))).alias("avg_wait"),
        )
    )


# Reference SQL (DuckDB, over the landed tables registered as views) ---------
#
# Each constant states what its report returns, independently of the
# DataFrame code, and is compared with it by the tests.

_REPORT_TABLES = (
    f"WITH invoices AS ({invoices_sql.ROLLUP_INVOICES_SQL}), "
    f"product_lines AS ({invoices_sql.PRODUCT_LINES_SQL}), "
    f"lines AS ({conform_sql.TYPED_LINES_SQL}) "
)


def _keyword(col: str) -> str:
    return f"{col} IS NOT NULL AND length({col}) <= 256"


def _money(expr: str) -> str:
    return f"CAST(coalesce(sum({expr}), 0) AS DECIMAL(38,4))"


CUSTOMER_ORDER_COUNTS_SQL = _REPORT_TABLES + f"""
SELECT customer_id, count(*) AS invoices FROM invoices WHERE {_keyword('customer_id')}
GROUP BY customer_id ORDER BY invoices DESC, customer_id LIMIT 20
"""

CUSTOMER_SPENDING_SQL = _REPORT_TABLES + f"""
SELECT customer_id, {_money('total_price')} AS spending FROM invoices WHERE {_keyword('customer_id')}
GROUP BY customer_id ORDER BY spending DESC, customer_id LIMIT 25
"""

SPENDING_OVER_TIME_SQL = _REPORT_TABLES + f"""
SELECT CAST(invoice_ts AS DATE) AS day, {_money('total_price')} AS revenue
FROM invoices WHERE invoice_ts IS NOT NULL GROUP BY 1
"""

REVENUE_GOAL_SQL = _REPORT_TABLES + f"""
SELECT {_money('total_price')} AS revenue, CAST(200000 AS BIGINT) AS goal,
       CAST({_money('total_price')} AS DOUBLE) / 200000 AS progress
FROM invoices
"""

TOTAL_REVENUE_SQL = _REPORT_TABLES + f"SELECT {_money('total_price')} AS revenue FROM invoices"

PRODUCT_TOTAL_SQL = _REPORT_TABLES + f"SELECT {_money('total_price')} AS total FROM product_lines"

GLOBAL_METRIC_SQL = _REPORT_TABLES + f"""
SELECT count(*) AS invoices, {_money('total_price')} AS revenue,
       CAST(avg(total_price) AS DOUBLE) AS avg_total
FROM invoices
"""

POPULAR_PRODUCTS_SQL = _REPORT_TABLES + f"""
SELECT item, count(*) AS invoices
FROM (SELECT unnest(list_distinct(items)) AS item FROM invoices)
WHERE {_keyword('item')} GROUP BY item ORDER BY invoices DESC, item LIMIT 10
"""

POPULAR_PRODUCTS_IN_RANGE_SQL = _REPORT_TABLES + f"""
SELECT item, count(*) AS invoices
FROM (SELECT unnest(list_distinct(items)) AS item FROM invoices
      WHERE invoice_ts >= TIMESTAMP '2022-12-01' AND invoice_ts < TIMESTAMP '2023-01-01')
WHERE {_keyword('item')} GROUP BY item ORDER BY invoices DESC, item LIMIT 10
"""

TOP_SELLING_PRODUCTS_SQL = _REPORT_TABLES + f"""
SELECT item, {_money('total_price')} AS revenue
FROM (SELECT total_price, unnest(list_distinct(items)) AS item FROM invoices)
WHERE {_keyword('item')} GROUP BY item ORDER BY revenue DESC, item LIMIT 7
"""


def _significant_sql(array_col: str, term: str, foreground: str) -> str:
    return _REPORT_TABLES + f"""
, flagged AS (SELECT coalesce({foreground}, false) AS fg, {array_col} AS terms FROM invoices)
, totals AS (SELECT count(*) FILTER (WHERE fg) AS f_total, count(*) AS b_total FROM flagged)
, counted AS (
    SELECT {term}, count(*) FILTER (WHERE fg) AS fg_count, count(*) AS bg_count
    FROM (SELECT fg, unnest(list_distinct(terms)) AS {term} FROM flagged)
    WHERE {_keyword(term)} GROUP BY {term})
, shares AS (
    SELECT {term}, fg_count, bg_count, fg_count / f_total::DOUBLE AS f, bg_count / b_total::DOUBLE AS b
    FROM counted, totals WHERE f_total > 0 AND fg_count >= 3)
SELECT {term}, fg_count, bg_count, (f - b) * f / b AS score FROM shares WHERE f > b
ORDER BY score DESC, {term} LIMIT 10
"""


ABNORMAL_PRODUCT_TRENDS_SQL = _significant_sql(
    "items", "item",
    "invoice_ts >= TIMESTAMP '2023-11-01' AND invoice_ts < TIMESTAMP '2023-12-01'",
)

SIGNIFICANT_TERMS_SQL = _significant_sql("stock_codes", "stock_code", "country = 'France'")


def _weekly_top_sql(table: str, term: str) -> str:
    return _REPORT_TABLES + f"""
, top AS (SELECT {term} FROM {table} WHERE {_keyword(term)}
          GROUP BY {term} ORDER BY count(*) DESC, {term} LIMIT 5)
SELECT {term}, date_trunc('week', invoice_ts) AS week, count(*) AS lines
FROM {table} WHERE {term} IN (SELECT {term} FROM top) AND invoice_ts IS NOT NULL
GROUP BY 1, 2
"""


POPULAR_ITEMS_WEEKLY_SQL = _weekly_top_sql("product_lines", "item")
POPULAR_DESCRIPTIONS_WEEKLY_SQL = _weekly_top_sql("lines", "description")

TOP_TERMS_SQL = _REPORT_TABLES + f"""
SELECT country, count(*) AS invoices FROM invoices WHERE {_keyword('country')}
GROUP BY country ORDER BY invoices DESC, country LIMIT 10
"""

TOP_ARRAY_TERMS_SQL = _REPORT_TABLES + f"""
SELECT stock_code, count(*) AS invoices
FROM (SELECT unnest(list_distinct(stock_codes)) AS stock_code FROM invoices)
WHERE {_keyword('stock_code')} GROUP BY stock_code ORDER BY invoices DESC, stock_code LIMIT 10
"""

DATE_HISTOGRAM_SQL = _REPORT_TABLES + f"""
SELECT date_trunc('week', invoice_ts) AS week, count(*) AS invoices, {_money('total_price')} AS revenue
FROM invoices WHERE invoice_ts IS NOT NULL GROUP BY 1
"""

TOP_TERMS_OVER_TIME_SQL = _REPORT_TABLES + f"""
, top AS (SELECT stock_code FROM product_lines WHERE {_keyword('stock_code')}
          GROUP BY stock_code ORDER BY count(*) DESC, stock_code LIMIT 5)
SELECT stock_code, CAST(invoice_ts AS DATE) AS day, count(*) AS lines, {_money('total_price')} AS revenue
FROM product_lines WHERE stock_code IN (SELECT stock_code FROM top) AND invoice_ts IS NOT NULL
GROUP BY 1, 2
"""

TOP_K_SQL = _REPORT_TABLES + """
SELECT invoice_no, total_price FROM invoices WHERE total_price IS NOT NULL
ORDER BY total_price DESC, invoice_no ASC NULLS LAST LIMIT 25
"""

FILTER_TIME_RANGE_SQL = _REPORT_TABLES + """
SELECT * FROM invoices
WHERE invoice_ts >= TIMESTAMP '2022-11-01' AND invoice_ts < TIMESTAMP '2023-01-01'
"""

FILTER_TERM_SQL = _REPORT_TABLES + """
SELECT * FROM invoices WHERE list_contains(items, 'PAPER CARRIER BAG SMALL')
"""

FILTER_KEYWORDS_SQL = _REPORT_TABLES + f"SELECT line_no, item FROM product_lines WHERE {_keyword('item')}"

CUSTOMER_SPENDING_BY_PRODUCT_SQL = _REPORT_TABLES + f"""
SELECT customer_id, count(*) AS invoices, {_money('total_price')} AS spending
FROM invoices WHERE list_contains(items, 'PAPER CARRIER BAG SMALL') AND {_keyword('customer_id')}
GROUP BY customer_id ORDER BY spending DESC, customer_id LIMIT 25
"""

REVENUE_IN_RANGE_SQL = _REPORT_TABLES + f"""
SELECT (SELECT {_money('total_price')} FROM invoices
        WHERE invoice_ts >= TIMESTAMP '2023-11-01' AND invoice_ts < TIMESTAMP '2023-12-01') AS invoice_revenue,
       (SELECT {_money('total_price')} FROM product_lines
        WHERE invoice_ts >= TIMESTAMP '2023-11-01' AND invoice_ts < TIMESTAMP '2023-12-01') AS product_total
"""

ITEM_REVENUE_SQL = _REPORT_TABLES + f"""
SELECT item, count(*) AS lines, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       {_money('total_price')} AS revenue
FROM product_lines WHERE {_keyword('item')} GROUP BY item
"""

CUSTOMER_PARETO_SQL = _REPORT_TABLES + f"""
, counts AS (SELECT customer_id, count(*) AS invoices FROM invoices WHERE {_keyword('customer_id')}
             GROUP BY customer_id)
, total AS (SELECT sum(invoices) AS t FROM counts)
, top AS (SELECT * FROM counts ORDER BY invoices DESC, customer_id LIMIT 20)
SELECT CAST(row_number() OVER w AS BIGINT) AS rank, customer_id, invoices,
       invoices / t::DOUBLE AS share,
       sum(invoices / t::DOUBLE) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_share
FROM top, total
WINDOW w AS (ORDER BY invoices DESC, customer_id)
"""

# Fitted over an explicitly zero-filled daily series, as a check of the
# closed form the DataFrame code uses.
FORECAST_REVENUE_SQL = _REPORT_TABLES + """
, daily AS (SELECT CAST(invoice_ts AS DATE) AS day, CAST(coalesce(sum(total_price), 0) AS DOUBLE) AS revenue
            FROM invoices WHERE invoice_ts IS NOT NULL GROUP BY 1)
, bounds AS (SELECT min(day) AS d0, max(day) AS d1 FROM daily)
, series AS (SELECT CAST(g.day AS DATE) - d0 AS x, coalesce(daily.revenue, 0) AS y
             FROM bounds, generate_series(CAST(d0 AS TIMESTAMP), CAST(d1 AS TIMESTAMP), INTERVAL 1 DAY) AS g(day)
             LEFT JOIN daily ON daily.day = CAST(g.day AS DATE))
, fit AS (SELECT CASE WHEN count(*) > 1 THEN regr_slope(y, x) ELSE 0 END AS b, avg(y) - CASE WHEN count(*) > 1 THEN regr_slope(y, x) ELSE 0 END * avg(x) AS a,
                 max(x) AS n FROM series)
SELECT d0 + CAST(h AS INTEGER) AS day, a + b * h AS forecast
FROM fit, bounds, generate_series(n + 1, n + 30) AS t(h)
"""

FORECAST_REVENUE_BY_COUNTRY_SQL = _REPORT_TABLES + """
, daily AS (SELECT country, CAST(invoice_ts AS DATE) AS day,
                   CAST(coalesce(sum(total_price), 0) AS DOUBLE) AS revenue
            FROM invoices WHERE invoice_ts IS NOT NULL AND country IS NOT NULL GROUP BY 1, 2)
, bounds AS (SELECT country, min(day) AS d0, max(day) AS d1 FROM daily GROUP BY country)
, series AS (SELECT b.country, CAST(g.day AS DATE) - b.d0 AS x, coalesce(daily.revenue, 0) AS y
             FROM bounds b, generate_series(CAST(b.d0 AS TIMESTAMP), CAST(b.d1 AS TIMESTAMP), INTERVAL 1 DAY) AS g(day)
             LEFT JOIN daily ON daily.country = b.country AND daily.day = CAST(g.day AS DATE))
, fit AS (SELECT country, CASE WHEN count(*) > 1 THEN regr_slope(y, x) ELSE 0 END AS b,
                 avg(y) - CASE WHEN count(*) > 1 THEN regr_slope(y, x) ELSE 0 END * avg(x) AS a, max(x) AS n
          FROM series GROUP BY country)
SELECT fit.country, bounds.d0 + CAST(h AS INTEGER) AS day, a + b * h AS forecast
FROM fit JOIN bounds USING (country), generate_series(n + 1, n + 30) AS t(h)
"""


STORE_REVENUE_BY_MONTH_SQL = f"""
WITH located AS ({geo_sql.LOCATED_INVOICES_SQL})
SELECT store_id, CAST(date_trunc('month', invoice_ts) AS DATE) AS month, max(merchant.name) AS name,
       count(*) AS invoices, count(*) FILTER (WHERE starts_with(invoice_no, 'C')) AS returns,
       {_money('total_price')} AS revenue
FROM located WHERE store_id IS NOT NULL AND invoice_ts IS NOT NULL
GROUP BY 1, 2
"""

RETURN_RATE_BY_PRODUCT_SQL = _REPORT_TABLES + f"""
SELECT item, units_sold, units_returned,
       CASE WHEN units_sold > 0 THEN units_returned / units_sold::DOUBLE END AS return_rate
FROM (SELECT item,
             CAST(coalesce(sum(quantity) FILTER (WHERE quantity > 0), 0) AS BIGINT) AS units_sold,
             CAST(coalesce(sum(-quantity) FILTER (WHERE quantity < 0), 0) AS BIGINT) AS units_returned
      FROM product_lines WHERE {_keyword('item')} GROUP BY item)
"""

REPEAT_CUSTOMERS_BY_MONTH_SQL = _REPORT_TABLES + f"""
, active AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_ts) AS DATE) AS month
             FROM invoices
             WHERE {_keyword('customer_id')} AND invoice_ts IS NOT NULL AND invoice_no IS NOT NULL
               AND NOT starts_with(invoice_no, 'C'))
, first AS (SELECT customer_id, min(month) AS first_month FROM active GROUP BY customer_id)
SELECT month, count(*) AS customers, count(*) FILTER (WHERE month = first_month) AS new_customers,
       count(*) FILTER (WHERE month > first_month) AS returning_customers,
       count(*) FILTER (WHERE month > first_month) / count(*)::DOUBLE AS returning_share
FROM active JOIN first USING (customer_id)
GROUP BY month
"""

WAIT_BY_HOUR_OF_DAY_SQL = f"""
SELECT name, CAST(hour(polled_at) AS INTEGER) AS hour, count(*) AS samples, CAST(avg(wait) AS DOUBLE) AS avg_wait
FROM ({waits_sql.WAIT_SAMPLES_SQL})
WHERE name IS NOT NULL AND wait IS NOT NULL
GROUP BY 1, 2
"""

CUSTOMER_RETENTION_COHORTS_SQL = _REPORT_TABLES + f"""
, bought AS (SELECT customer_id, CAST(date_trunc('month', invoice_ts) AS DATE) AS month, total_price
             FROM invoices
             WHERE {_keyword('customer_id')} AND invoice_ts IS NOT NULL AND invoice_no IS NOT NULL
               AND NOT starts_with(invoice_no, 'C'))
, first AS (SELECT customer_id, min(month) AS cohort_month FROM bought GROUP BY customer_id)
, sizes AS (SELECT cohort_month, count(*) AS won FROM first GROUP BY cohort_month)
SELECT cohort_month, datediff('month', cohort_month, month) AS months_since, count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) / any_value(won)::DOUBLE AS share, {_money('total_price')} AS revenue
FROM bought JOIN first USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month
"""
