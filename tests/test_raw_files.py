"""Jobs and readers on raw files: CSV exports, and JSON lines with odd bodies.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import json
from tillsight.operators.merchants import merchant_lookup_requests, parse_merchants
from tillsight.operators.waits import explode_queue_entries, long_wait_episodes

HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country,Store\n"
JANUARY = HEADER + "1,A,MUG,2,1/5/23 9:00,1.50,7,France,11\n1,B,LAMP,1,1/5/23 9:00,9.00,7,France,11\n"
FIXES = HEADER + "1,C,BOWL,-1,1/5/23 9:01,2.00,9,Italy,12\n,C,BOWL,x,1/5/23 9:01,2.00,9,Italy,12\n"
AT = dt.datetime(2023, 9, 1, 10, tzinfo=dt.timezone.utc)


def test_poll_bodies(spark):
    entries = '{"responseData": {"merchantList": [{"name": "a", "waitTime": 1.50}, {"name": "b", "waitTime" : 1e3}, {"name": "c", "waitTime": "7"}, {"name": "d", "waitTime": null}]}}'
    bodies = [entries, entries + " and more", entries + "," + entries, "[" + entries + "]", "", "null", None]
    polls = spark.createDataFrame([(i, AT, b) for i, b in enumerate(bodies)], "poll_id bigint, polled_at timestamp, body string")
    found = [(r["poll_id"], r["name"], r["wait_text"]) for r in explode_queue_entries(polls).collect()]
    assert found == [(0, "a", "1.50"), (0, "b", "1e3"), (0, "c", "7"), (0, "d", None)]


def test_lookup_requests(spark):
    usable = '{"merchantSearchServiceResponse": {"response": [{"responseValues": {"merchantCity": "Sample Town"}}]}}'
    answers = [("1", AT, usable), ("2", AT, usable + "<html>"), ("3", AT, None)]
    responses = spark.createDataFrame(answers, "store_id string, fetched_at timestamp, body string")
    lines = spark.createDataFrame([("1",), ("2",), ("2",), ("3",), ("4",), (None,)], "store_id string")
    assert [r["store_id"] for r in parse_merchants(responses).collect()] == ["1"]
    requests = {r["store_id"]: json.loads(r["request"]) for r in merchant_lookup_requests(lines, responses).collect()}
    assert sorted(requests) == ["2", "3", "4"]
    assert all(body["searchAttrList"] == {"visaStoreId": store} for store, body in requests.items())
    assert len({body["header"]["requestMessageId"] for body in requests.values()}) == 3


def test_a_long_wait_may_span_midnight(spark):
    midnight = dt.datetime(2023, 9, 2, tzinfo=dt.timezone.utc)
    waits = {-50: 600, -15: 500, -5: 900, 10: 700, 40: 550, 71: 500, 80: 499, 90: 501}
    rows = [("a", wait, midnight + dt.timedelta(minutes=m)) for m, wait in waits.items()] * 2
    found = long_wait_episodes(spark.createDataFrame(rows, "name string, wait bigint, polled_at timestamp"))
    assert [(r["samples"], r["peak_wait"]) for r in found.orderBy("started_at").collect()] == [(1, 600), (4, 900), (1, 500), (1, 501)]
