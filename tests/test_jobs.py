"""Jobs that store tables, streams and the dashboard: restarts, merges and plans."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter
from itertools import combinations, groupby

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.results import assert_same_rows, rows_of_spark
from tillsight.operators import products
from tillsight.operators.cleaning import clean_sales
from tillsight.operators.waits import average_wait, wait_samples
from tillsight.plans import dashboard as dashboard_plan
from tillsight.plans import imports, reports, runs
from tillsight.sources.tables import read_sales_export
from tillsight.streaming.waits import (
    current_panel,
    ingest_wait_stream,
    live_average_wait,
    read_poll_stream,
    run_to_completion,
)

UTC = dt.timezone.utc


def _poll(poll_id, minute, entries):
    at = dt.datetime(2023, 9, 1, 10, minute, tzinfo=UTC).isoformat()
    body = None if entries is None else json.dumps({"responseData": {"merchantList": entries}})
    return json.dumps({"poll_id": poll_id, "polled_at": at, "landed_at": at, "body": body})


def _land(folder, name, polls):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text("\n".join(polls) + "\n")


def test_wait_stream_restart_neither_repeats_nor_loses(spark, tmp_path):
    landing = tmp_path / "landing"
    sink, checkpoint = str(tmp_path / "samples"), str(tmp_path / "checkpoint")
    _land(landing, "a.json", [
        _poll(1, 0, [{"name": "North", "waitTime": "200"}, {"name": "South", "waitTime": 650}]),
        _poll(2, 1, None),
        '{"poll_id": 3, "polled_at": "2023-09-01T10:02:00Z", "landed_at": "2023-09-01T10:02:00Z", '
        '"body": "<html>502</html>"}',
    ])
    run_to_completion(ingest_wait_stream(read_poll_stream(spark, str(landing)), sink, checkpoint,
                                         trigger="availableNow"), 300)
    assert spark.read.parquet(sink).count() == 2

    _land(landing, "b.json", [_poll(4, 3, [{"name": "North", "waitTime": "400.9"}])])
    run_to_completion(ingest_wait_stream(read_poll_stream(spark, str(landing)), sink, checkpoint,
                                         trigger="availableNow"), 300)
    rows = sorted((r.name, r.wait) for r in spark.read.parquet(sink).collect())
    assert rows == [("North", 200), ("North", 400), ("South", 650)]


def test_live_average_equals_batch_and_resumes(spark, tmp_path):
    landing = tmp_path / "landing"
    panel, checkpoint = str(tmp_path / "panel"), str(tmp_path / "checkpoint")
    first = [_poll(1, 0, [{"name": "North", "waitTime": "200"}, {"name": "South", "waitTime": "650"}])]
    second = [_poll(2, 1, [{"name": "North", "waitTime": "400"}, {"name": "East", "waitTime": 90}]),
              _poll(2, 1, [{"name": "North", "waitTime": "400"}, {"name": "East", "waitTime": 90}])]
    _land(landing, "a.json", first)
    run_to_completion(live_average_wait(read_poll_stream(spark, str(landing)), panel, checkpoint,
                                        trigger="availableNow"), 300)
    _land(landing, "b.json", second)
    run_to_completion(live_average_wait(read_poll_stream(spark, str(landing)), panel, checkpoint,
                                        trigger="availableNow"), 300)
    batch = average_wait(wait_samples(spark.read.schema(
        "poll_id bigint, polled_at timestamp, landed_at timestamp, body string").json(str(landing))))
    assert_same_rows(rows_of_spark(current_panel(spark, panel)), rows_of_spark(batch), "live average")
    got = {r.name: r.avg_wait for r in current_panel(spark, panel).collect()}
    assert got["North"] == pytest.approx(1000 / 3)
    for old in (tmp_path / "panel" / "trigger=0").rglob("*.parquet"):
        old.write_text("only the newest panel is opened")
    assert len(current_panel(spark, panel).collect()) == 3


def _small_tables(spark, folder):
    # Made-up export: two monthly files and a corrections file whose late
    # lines belong to invoices of both months.
    rows = [
        (1, "shop/2023-01.csv", "1", "A", "MUG", "2", "1/5/23 9:00", "1.50", "7", "France", "11"),
        (2, "shop/2023-01.csv", "1", "B", "LAMP", "1", "1/5/23 9:00", "9.00", "7", "France", "11"),
        (3, "shop/2023-01.csv", "2", "A", "MUG", "1", "1/6/23 9:00", "1.50", None, "Spain", None),
        (4, "shop/2023-02.csv", "3", "C", "BOWL", "3", "2/1/23 9:00", "2.00", "8", "Spain", "12"),
        (5, "shop/2023-02.csv", None, "C", "BOWL", "1", "2/1/23 9:00", "2.00", "8", "Spain", "12"),
        (6, "shop/corrections.csv", "1", "C", "BOWL", "-1", "1/5/23 9:01", "2.00", "9", "Italy", "12"),
        (7, "shop/corrections.csv", "3", "A", None, "abc", "2/1/23 9:02", "1.50", "8", "Spain", "12"),
        (8, "shop/corrections.csv", None, "A", "MUG", "1", "2/2/23 9:00", "1.50", None, None, None),
    ]
    spark.createDataFrame(rows, "line_no bigint, source_file string, invoice_no string, "
                          "stock_code string, description string, quantity string, invoice_date string, "
                          "unit_price string, customer_id string, country string, store_id string"
                          ).write.parquet(str(folder / "sales_export.parquet"))
    at = dt.datetime(2023, 6, 1, tzinfo=UTC)
    body = ('{"merchantSearchServiceResponse": {"response": [{"responseValues": '
            '{"merchantCity": "Sample Town", "merchantPostalCode": "01234-5678"}}]}}')
    spark.createDataFrame([("11", at, 200, body), ("12", at, 200, None)],
                          "store_id string, fetched_at timestamp, http_status int, body string"
                          ).write.parquet(str(folder / "merchant_responses.parquet"))
    spark.createDataFrame([(1, "zip", "latitude", "longitude"), (2, "01234", " 42.5", "-71.25\t")],
                          "line_no bigint, code string, lat string, lon string"
                          ).write.parquet(str(folder / "postal_codes.parquet"))
    return {name: str(folder / f"{name}.parquet")
            for name in ("sales_export", "merchant_responses", "postal_codes")}


def test_import_append_and_overwrite(spark, tmp_path):
    paths = _small_tables(spark, tmp_path)
    out = str(tmp_path / "lines")
    imports.import_product_lines(spark, paths["sales_export"], out)
    imports.import_product_lines(spark, paths["sales_export"], out)
    assert spark.read.parquet(out).count() == 16
    imports.import_product_lines(spark, paths["sales_export"], out, mode="overwrite")
    assert spark.read.parquet(out).count() == 8


@pytest.fixture(scope="module")
def tables_dir():
    return str(data_root() / "sf0.001")


def test_dashboard_panels_equal_reports(spark, tables_dir):
    ws = runs.Workspace(spark, tables_dir)
    board = dashboard_plan.dashboard(ws.invoices, ws.product_lines, ws.located, ws.samples)
    panels = {r.panel for r in board.select("panel").distinct().collect()}
    assert panels == {
        "customer_order_counts", "customer_spending", "spending_over_time", "popular_products",
        "popular_items_weekly", "top_selling_products", "total_revenue", "product_total",
        "average_wait", "merchant_locations",
    }
    spending = board.where("panel = 'customer_spending'").select("key", "value")
    alone = reports.customer_spending(ws.invoices).select(
        "customer_id", F.col("spending").cast("double"))
    assert_same_rows(rows_of_spark(spending), rows_of_spark(alone), "spending panel")
    weekly = board.where("panel = 'popular_items_weekly'").select("key", "bucket", "value")
    alone = reports.popular_items_weekly(ws.product_lines).select("item", "week", F.col("lines").cast("double"))
    assert_same_rows(rows_of_spark(weekly), rows_of_spark(alone), "weekly panel")


def test_dashboard_filters_apply_per_panel(spark, tables_dir):
    ws = runs.Workspace(spark, tables_dir)
    start, end = "2023-11-01", "2023-12-01"
    board = dashboard_plan.dashboard(ws.invoices, ws.product_lines, ws.located, ws.samples,
                                     start=start, end=end, items=["PAPER CARRIER BAG SMALL"])
    trends = board.where("panel = 'abnormal_product_trends'").count()
    alone = reports.abnormal_product_trends(ws.invoices, start, end, items=["PAPER CARRIER BAG SMALL"])
    assert trends == alone.count()
    total = board.where("panel = 'product_total'").collect()[0].value
    lines = ws.product_lines.where(
        (F.col("item") == "PAPER CARRIER BAG SMALL")
        & (F.col("invoice_ts") >= dt.datetime(2023, 11, 1, tzinfo=UTC))
        & (F.col("invoice_ts") < dt.datetime(2023, 12, 1, tzinfo=UTC)))
    assert total == pytest.approx(float(reports.product_total(lines).collect()[0].total))


def test_revenue_invariants(spark, tables_dir):
    ws = runs.Workspace(spark, tables_dir)
    revenue = reports.total_revenue(ws.invoices).collect()[0].revenue
    assert revenue == reports.product_total(ws.product_lines).collect()[0].total
    assert ws.located.count() == ws.invoices.count()
    repartitioned = reports.total_revenue(ws.invoices.repartition(3)).collect()[0].revenue
    assert repartitioned == revenue
    assert_same_rows(
        rows_of_spark(reports.popular_descriptions_weekly(ws.lines)),
        rows_of_spark(reports.popular_items_weekly(ws.product_lines)), "stale description panel")


def test_plans_stay_on_the_jvm(spark, tables_dir):
    ws = runs.Workspace(spark, tables_dir)
    for df in (ws.located, runs.run_dashboard(spark, tables_dir), runs.run_significant_terms(spark, tables_dir)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    located = ws.located
    located.collect()  # adaptive execution picks the joins while it runs
    located_plan = located._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in located_plan or "BroadcastExchange" in located_plan


def test_product_reports_build_no_full_item_lists(spark, tables_dir):
    for run in (runs.run_popular_products, runs.run_top_selling_products, runs.run_popular_products_in_range,
                runs.run_top_array_terms, runs.run_customer_spending_by_product):
        plan = run(spark, tables_dir)._jdf.queryExecution().optimizedPlan().toString()
        assert "collect_list" not in plan, run.__name__


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_lines_are_moved_once(spark, tables_dir):
    plan = _plan(clean_sales(read_sales_export(spark, f"{tables_dir}/sales_export.parquet")))
    assert plan.count("Exchange hashpartitioning") == 1


def test_product_pairs_are_counted_by_number(spark, tables_dir):
    assert re.search(r"Exchange hashpartitioning\(a#\d+L, b#\d+L", _plan(runs.run_related_products(spark, tables_dir)))


def test_item_pairs_are_dealt_out_by_item(spark, monkeypatch):
    """Each task gets the pairs of one block of items, and every pair of an invoice comes up once."""
    monkeypatch.setattr(products, "DIFFERENT_PAIRS_PER_TASK", 10)
    monkeypatch.setattr(products, "PAIRS_PER_TASK", 10)
    baskets = [(str(i), sorted({i % 9, i % 7, i % 5, 8})) for i in range(60)] + [("one", [3]), ("none", [])]
    expected = Counter(pair for _, ids in baskets for pair in combinations(ids, 2))
    pairs = products._item_pairs(spark.createDataFrame(baskets, "invoice_no string, ids array<bigint>"), 9, expected.total())
    found = pairs.withColumn("task", F.spark_partition_id()).collect()
    assert Counter((row.a, row.b) for row in found) == expected
    blocks = 4 + 9**2 // 2 // 10
    assert all(len({row.a % blocks for row in rows}) == 1 for _, rows in groupby(sorted(found, key=lambda row: row.task), lambda row: row.task))
    assert len({row.task for row in found}) > blocks


def test_related_products_of_odd_invoices(spark):
    """Invoices without a number, without items or with one count as before, and too long names form no pair."""
    long = "X" * 257
    rows = [("1", ["A", "B", long]), ("2", ["A", "B", long]), ("3", ["A", "B", "C", long]), ("4", ["C"]), ("5", []), (None, ["A", "C"])]
    related = products.related_products(spark.createDataFrame(rows, "invoice_no string, items array<string>"))
    found = sorted((r.item, r.rank, r.related_item, r.together, round(r.score, 6)) for r in related.collect())
    assert found == [("A", 1, "B", 3, 0.666667), ("B", 1, "A", 3, 0.666667)]


def test_dashboard_stores_no_stock_codes(spark, tables_dir, monkeypatch):
    stored = []
    monkeypatch.setattr(runs, "store_for_reuse", lambda df, name: stored.extend(df.columns) or df)
    runs.run_dashboard(spark, tables_dir)
    assert "items" in stored and "stock_codes" not in stored


def test_dashboard_looks_stores_up_after_storing_invoices(spark, tables_dir, monkeypatch):
    """Item lists do not go through the join with the stores, and the map panel stays the same."""
    stored, store = [], runs.store_for_reuse
    monkeypatch.setattr(runs, "store_for_reuse", lambda df, name: stored.extend(df.columns) or store(df, name))
    board = runs.run_dashboard(spark, tables_dir)
    assert {"items", "store_id"} <= {*stored} and not {"merchant", "lat", "country"} & {*stored}
    cells = board.where("panel = 'merchant_locations'").select("key", "value")
    alone = reports.merchant_locations(runs.Workspace(spark, tables_dir).located).select("cell", F.col("invoices").cast("double"))
    assert_same_rows(rows_of_spark(cells), rows_of_spark(alone), "map panel")
