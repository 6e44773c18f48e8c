"""Demand forecasts against a plain average, and customer segments against plain k-means."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest

from tests.conftest import data_root
from tillsight.operators.demand import forecast_demand, weekly_units
from tillsight.operators.segments import customer_activity, segment_customers
from tillsight.plans import runs

LINES = "stock_code string, quantity bigint, invoice_ts timestamp"
MONDAY = dt.datetime(2021, 1, 4, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecasts_beat_the_average_week(spark, scale):
    tables = str(data_root() / scale)
    found = runs.run_forecast_product_demand(spark, tables).toPandas()
    weekly = weekly_units(runs.Workspace(spark, tables).lines).toPandas()
    assert len(found) == 16 * weekly["stock_code"].nunique() and found["forecast"].ge(0).all()
    first, last = weekly["week"].min(), weekly["week"].max()
    test = found[found.period == "test"]
    assert test["units"].sum() == weekly[weekly.week > last - 8]["units"].sum()
    sold = weekly[weekly.week <= last - 8].groupby("stock_code")["units"].sum() / (last - 7 - first)
    average = test["stock_code"].map(sold).fillna(0)
    assert ((test["units"] - test["forecast"]) ** 2).sum() <= ((test["units"] - average) ** 2).sum()


def test_a_yearly_season_is_learned(spark):
    """Made-up sales: ten a week, and a hundred in the last eight weeks of each year; one product is new."""
    weeks = [MONDAY + dt.timedelta(weeks=i) for i in range(156)]
    rows = [("a", 100 if i % 52 >= 44 else 10, week) for i, week in enumerate(weeks)]
    rows += [("new", 5, weeks[-1]), ("back", -3, weeks[0]), ("a", None, weeks[3]), (None, 9, weeks[3]), ("a", 9, None)]
    found = forecast_demand(weekly_units(spark.createDataFrame(rows, LINES))).toPandas().sort_values("week")
    of = lambda code, period: found[(found.stock_code == code) & (found.period == period)]
    assert of("a", "test")["forecast"].iloc[2:6].between(60, 110).all() and of("a", "future")["forecast"].iloc[3:].between(5, 30).all()
    assert of("a", "test")["week"].iloc[0] == weeks[-8].date() and of("a", "future")["week"].iloc[-1] == weeks[-1].date() + dt.timedelta(weeks=8)
    assert of("new", "test")["forecast"].eq(0).all() and of("new", "test")["units"].tolist() == [0] * 7 + [5]
    assert of("new", "future")["forecast"].gt(0).all() and of("back", "future")["forecast"].eq(0).all()
    assert of("a", "future")["units"].isna().all()


def test_forecasts_of_few_or_no_sales(spark):
    one = forecast_demand(weekly_units(spark.createDataFrame([("a", 4, MONDAY)], LINES))).toPandas()
    assert one[one.period == "test"]["forecast"].eq(0).all() and one[one.period == "future"]["forecast"].eq(4).all()
    assert forecast_demand(weekly_units(spark.createDataFrame([], LINES))).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_segments_are_as_tight_as_plain_k_means(spark, scale):
    found = runs.run_segment_customers(spark, str(data_root() / scale)).toPandas()
    spending = found["spending"].astype(float)
    points = np.stack([found["recency_days"], np.log1p(found["invoices"]), np.log1p(spending.clip(lower=0))], axis=1).astype(float)
    points = (points - points.mean(0)) / points.std(0)

    def error(labels):
        return sum(((points[labels == k] - points[labels == k].mean(0)) ** 2).sum() for k in np.unique(labels))

    errors = []
    for seed in range(20):
        centres = points[np.random.default_rng(seed).choice(len(points), 4, replace=False)]
        for _ in range(60):
            labels = ((points[:, None] - centres) ** 2).sum(2).argmin(1)
            centres = np.stack([points[labels == k].mean(0) if (labels == k).any() else centres[k] for k in range(4)])
        errors.append(error(labels))
    assert error(found["segment"].to_numpy()) <= 1.05 * min(errors)
    assert spending.groupby(found["segment"]).mean().is_monotonic_decreasing
    assert found.groupby(["recency_days", "invoices", "spending"])["segment"].nunique().eq(1).all()


def test_few_customers_have_few_segments(spark):
    at = [MONDAY, MONDAY + dt.timedelta(days=9, hours=-1)]
    rows = [("a", at[0], Decimal(5)), ("b", at[0], Decimal(5)), ("c", at[1], None), ("c", None, Decimal(90)), ("d", None, Decimal(1)), (None, at[1], Decimal(1))]
    activity = customer_activity(spark.createDataFrame(rows, "customer_id string, invoice_ts timestamp, total_price decimal(38,4)"))
    found = {r.customer_id: tuple(r)[1:] for r in segment_customers(activity).collect()}
    assert found == {"a": (8, 1, 5, 2), "b": (8, 1, 5, 2), "c": (0, 2, 90, 1)}
    assert segment_customers(activity.limit(0)).count() == segment_customers(customer_activity(spark.createDataFrame([], "customer_id string, invoice_ts timestamp, total_price decimal(38,4)"))).count() == 0
