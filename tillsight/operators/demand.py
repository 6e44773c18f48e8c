"""Weekly demand of products, with the seasons of the year, for restocking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.calendar import week_start_day
from tillsight.session import store_for_reuse

#: Weeks forecast, and weeks held out at the end to test the forecast.
HORIZON = 8
YEAR_DAYS = 365.25
#: A past week has the season of a later one if it lies so many days at most from the same day of another year.
SEASON_DAYS = 17.5
#: Weeks of a product's own season that count as much as the season all products share.
SHARED_WEEKS = 100


def weekly_units(lines: DataFrame) -> DataFrame:
    """``stock_code, week, units`` from typed lines; ``week`` counts Monday-start UTC weeks and returns are subtracted."""
    sold = lines.where(F.col("stock_code").isNotNull() & F.col("quantity").isNotNull() & F.col("invoice_ts").isNotNull())
    week = F.floor((week_start_day("invoice_ts") + 3) / 7).cast("int")
    return sold.groupBy("stock_code", week.alias("week")).agg(F.sum("quantity").alias("units"))


def in_season(weeks_before: Column | int) -> Column | bool:
    """Whether a week so many weeks before another one, half a year at least, lies in the same season."""
    apart = (weeks_before * 7 + SEASON_DAYS) % YEAR_DAYS
    return (weeks_before > 26) & (apart <= 2 * SEASON_DAYS)


def forecast_demand(weekly: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Each product's expected units in the last ``horizon`` weeks, as a test, and in the ``horizon`` weeks after them.

    A forecast is the product's average week times the season of the target
    week.  The season all products share is what they sold at that time of
    earlier years against an average week; a product's own sales at that time
    move its forecast the more, the more years there are.  Test forecasts use
    the weeks before the test only.  A product not yet sold is expected to
    sell nothing, and returns never make a forecast negative.

    Returns ``stock_code, week`` (its Monday), ``period`` (``test`` or
    ``future``), ``units`` (null in the future) and ``forecast``.  One pass
    sums each product's history for all target weeks; the shared season is the
    sum of these rows.  No sales give no rows.
    """
    weekly = store_for_reuse(weekly, "weekly-units")
    first, last = weekly.agg(F.min("week"), F.max("week")).first()
    if first is None:
        first = last = 0
    tested = last - horizon + 1
    targets = range(tested, last + horizon + 1)
    known_until = [tested if week <= last else last + 1 for week in targets]
    history = [max(end - first, 1) for end in known_until]
    seasons = [sum(in_season(week - past) for past in range(first, end)) for week, end in zip(targets, known_until)]

    def units_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("units"))), F.lit(0))

    week = F.col("week")
    products = store_for_reuse(
        weekly.groupBy("stock_code").agg(
            F.array(*[units_where(week < end) for end in known_until]).alias("total"),
            F.array(*[units_where((week < end) & in_season(F.lit(target) - week)) for target, end in zip(targets, known_until)]).alias("season"),
            F.array(*[units_where(week == target) for target in targets]).alias("units"),
        ),
        "product-history",
    )
    places = range(len(targets))
    everything = products.agg(*[F.sum(F.get(c, F.lit(i))).cast("double") for c in ("total", "season") for i in places]).first()
    totals, in_seasons = everything[: len(targets)], everything[len(targets) :]
    shared = [
        max(own / weeks / (total / past), 0.0) if weeks and total and total > 0 else 1.0
        for own, weeks, total, past in zip(in_seasons, seasons, totals, history)
    ]
    rows = F.array(*[
        F.struct(
            F.date_from_unix_date(F.lit(target * 7 - 3)).alias("week"),
            F.lit("test" if target <= last else "future").alias("period"),
            (F.get("units", F.lit(i)) if target <= last else F.lit(None)).cast("bigint").alias("units"),
            F.greatest(
                F.lit(0.0),
                (F.get("season", F.lit(i)) + F.get("total", F.lit(i)) * (SHARED_WEEKS * shared[i] / history[i])) / float(SHARED_WEEKS + seasons[i]),
            ).alias("forecast"),
        )
        for i, target in enumerate(targets)
    ])
    return products.select("stock_code", F.explode(rows).alias("row")).select("stock_code", "row.*")
