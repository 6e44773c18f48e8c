"""Small hand-checkable inputs with known answers, odd rows included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillsight.functions.geohash import geohash
from tillsight.operators.aggregations import significant_terms
from tillsight.operators.benchmarks import benchmark_stores
from tillsight.operators.cleaning import clean_sales
from tillsight.operators.competitors import nearby_competitors
from tillsight.operators.conform import conform_sales, shift_dates
from tillsight.operators.filters import filter_term
from tillsight.operators.geo import filter_bounding_box, locate_invoices, postal_centroids, store_locations
from tillsight.operators.invoices import product_lines, rollup_export_lines
from tillsight.operators.merchants import merchant_answer_freshness, merchant_history, parse_merchants
from tillsight.operators.waits import average_wait, explode_queue_entries, wait_samples
from tillsight.plans import reports

# A made-up sales export: quoted commas, a doubled quote, a return, a bad
# quantity, a missing date, unpadded and four-digit-year dates.
SALES_CSV = '''InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country,visaStoreId
1001,A1,MUG,6,12/1/10 8:26,2.55,17,France,501
1001,B2,"LAMP, BRASS",2,12/1/10 8:26,10.00,17,France,501
1001,A1,MUG,1,12/1/10 8:27,2.55,17,France,502
1002,A1,MUG,4,12/06/10 09:05,2.25,,Spain,502
1002,C3,,1,12/06/10 09:05,5.00,18,Spain,502
C1003,B2,"LAMP, BRASS",-1,12/7/2010 14:00,10.00,17,France,
1004,D4,"FRAME 7""",3,,4.00,19,Spain,503
1005,A1,MUG,abc,12/8/10 10:00,2.55,20,France,504
'''

# Made-up merchant answers: the first match is the store; later matches and
# later categories are ignored.
MERCHANT_501 = (
    '{"merchantSearchServiceResponse": {"response": ['
    '{"responseValues": {"merchantStreetAddress": "1 Sample St", "merchantCity": "Boston",'
    ' "merchantState": "MA", "merchantPostalCode": "02108-1234", "visaMerchantName": "Corner Shop",'
    ' "merchantCategoryCodeDesc": ["GIFTS", "CARDS"], "primaryMerchantCategoryCode": "5947"}},'
    ' {"responseValues": {"merchantPostalCode": "94105"}}]}}'
)
POSTAL_CSV = "02108, 42.3576, -71.0684\n94105,1.0,1.0\n94105,37.7898,-122.3942\n"


def by_key(df, key):
    return {row[key]: row for row in df.collect()}


def test_rollup_with_one_list_for_all_fields_equals_the_plain_one(spark):
    fields = "line_no long, invoice_no string, stock_code string, description string, quantity string, invoice_date string, unit_price string, customer_id string, country string, store_id string"
    rows = [
        (3, "1", "A", None, "1", "12/1/10 8:26", "2.5", "7", "France", "5"), (2, "1", None, "MUG", "2", None, "1.0", None, None, None),
        (9, "1", "A", "MUG", "x", "12/2/10 8:26", "1.0", "8", "Spain", "6"), (4, None, None, None, None, None, None, None, None, None),
        (5, "2", "B", "LAMP", "-1", "12/3/10 9:00", "4.0", "9", "Spain", "6"),
    ]
    raw = spark.createDataFrame(rows, fields)
    plain, together = rollup_export_lines(raw), rollup_export_lines(raw, together=True)
    assert together.schema.simpleString() == plain.schema.simpleString()
    assert sorted(map(str, together.collect())) == sorted(map(str, plain.collect()))
    # Each line's place is collected once, not once a field.
    plans = [df._jdf.queryExecution().optimizedPlan().toString() for df in (plain, together)]
    assert [plan.count("collect_list(") for plan in plans] == [2, 1]


def test_geohash_cases(spark):
    points = spark.createDataFrame(
        [(57.64911, 10.40744), (90.0, 180.0), (-90.0, -180.0), (42.3576, -71.0684),
         (37.7898, -122.3942), (None, 1.0)],
        "lat double, lon double",
    )
    rows = points.select(geohash("lat", "lon", 11).alias("g11"), geohash("lat", "lon", 3).alias("g3")).collect()
    assert rows[0].g11 == "u4pruydqqvj"
    assert [r.g3 for r in rows] == ["u4p", "zzz", "000", "drt", "9q8", None]


def test_wait_samples_and_average(spark):
    polled = dt.datetime(2023, 9, 1, tzinfo=dt.timezone.utc)
    polls = spark.createDataFrame(
        [
            (1, polled, polled, '{"responseData": {"merchantList": [{"name": "North", "waitTime": "200"},'
                                ' {"name": "South", "waitTime": "650"}]}}'),
            (2, polled + dt.timedelta(seconds=30), polled,
             '{"responseData": {"merchantList": [{"name": "North", "waitTime": "400.9"},'
             ' {"name": "East", "waitTime": 90}]}}'),
            (3, polled + dt.timedelta(seconds=60), polled, '{"responseData": {"merchantList": []}}'),
            (4, polled, polled, "not json"),
            (5, polled, polled, None),
            (6, polled, polled, '{"responseData": null}'),
            (7, polled, polled, '{"responseData": {"merchantList": [{"name": "West", "waitTime": "-5"},'
                                ' {"name": "West", "waitTime": "n/a"}, {"waitTime": "7"}]}}'),
        ],
        "poll_id bigint, polled_at timestamp, landed_at timestamp, body string",
    )
    samples = wait_samples(polls)
    assert samples.count() == 7
    result = [(r.name, r.avg_wait, r.band) for r in average_wait(samples).collect()]
    assert result == [("South", 650.0, "red"), ("North", 300.0, "yellow"), ("East", 90.0, "green"),
                      ("West", -5.0, "out_of_range")]


def test_significant_terms_hand_case(spark):
    # 100 invoices, 10 in the foreground; counts chosen so that a and b qualify.
    rows = []
    for i in range(100):
        fg = i < 10
        terms = []
        if i < 5 or 10 <= i < 15:
            terms.append("a")
        if i < 3 or 10 <= i < 27:
            terms.append("b")
        if 5 <= i < 10 or 15 <= i < 60:
            terms.append("c")
        if i in (8, 9):
            terms.append("d")
        rows.append((fg, terms))
    df = spark.createDataFrame(rows, "fg boolean, terms array<string>")
    result = {r.term: r.score for r in significant_terms(df, "terms", "term", F.col("fg")).collect()}
    assert set(result) == {"a", "b"}
    assert result["a"] == pytest.approx(2.0)
    assert result["b"] == pytest.approx(0.15)


def test_repeat_customers_hand_case(spark):
    def at(month, day, hour=12):
        return dt.datetime(2023, month, day, hour, tzinfo=dt.timezone.utc)

    invoices = spark.createDataFrame(
        [
            ("1", "A", at(1, 5)), ("2", "A", at(1, 31, 23)), ("3", "A", at(2, 1)), ("4", "A", at(3, 9)),
            ("C5", "B", at(1, 7)), ("6", "B", at(2, 14)),
            ("7", None, at(1, 8)), ("8", "D", None),
            (None, "C", at(1, 2)), ("9", "C", at(3, 1, 0)),
        ],
        "invoice_no string, customer_id string, invoice_ts timestamp",
    )
    got = {r.month.isoformat(): tuple(r)[1:] for r in reports.repeat_customers_by_month(invoices).collect()}
    assert got == {
        "2023-01-01": (1, 1, 0, 0.0),
        "2023-02-01": (2, 1, 1, 0.5),
        "2023-03-01": (2, 1, 1, 0.5),
    }


def test_a_date_with_a_line_end_does_not_parse(spark):
    from tillsight.functions.parsing import parse_invoice_date

    row = spark.createDataFrame([("12/1/10 8:26", "12/1/10 8:26\n")], "good string, bad string")
    parsed = row.select(parse_invoice_date("good").alias("good"), parse_invoice_date("bad").alias("bad")).first()
    assert parsed.good is not None and parsed.bad is None


def test_a_forecast_of_no_days_is_empty(spark):
    from tillsight.operators.trends import linear_forecast

    daily = spark.sql("SELECT DATE'2023-01-01' + CAST(id AS INT) AS day, id AS y FROM range(5)")
    assert linear_forecast(daily, "y", horizon=0).count() == 0
    assert linear_forecast(daily, "y", horizon=2).count() == 2


def test_term_filter_keeps_or_drops_lists(spark):
    rows = spark.createDataFrame([(1, ["a", "b"], "a"), (2, [], "b"), (3, None, None), (4, ["c", None], "c")], "id int, codes array<string>, code string")
    ids = lambda df: [r.id for r in df.orderBy("id").collect()]
    for col, hit in (("codes", [1]), ("code", [1, 2])):
        assert ids(filter_term(rows, col, ["a", "b"])) == hit
        assert ids(filter_term(rows, col, ["a", "b"], negate=True)) == [i for i in (1, 2, 3, 4) if i not in hit]
    assert ids(filter_term(rows, "codes", [], negate=True)) == [1, 2, 3, 4]


def test_viewport_across_the_antimeridian(spark):
    places = {"Fiji": (-17.8, 178.0), "Samoa": (-13.8, -172.1), "edge": (-15.0, 180.0), "Lagos": (6.5, 3.4), "north": (40.0, 179.0), "none": (None, None)}
    rows = spark.createDataFrame([(name, *at) for name, at in places.items()], "name string, lat double, lon double")
    found = filter_bounding_box(rows, south=-20, west=175, north=0, east=-170)
    assert {r.name for r in found.collect()} == {"Fiji", "Samoa", "edge"}


def test_numbers_that_are_no_json_make_a_body_invalid(spark):
    at = dt.datetime(2023, 9, 1, 10, tzinfo=dt.timezone.utc)
    waits = ["090", "1-2", "1.", "+5", "7", "-1.50", "2E3 "]
    bodies = [(i, at, '{"responseData": {"merchantList": [{"waitTime":%s,"name": "a"}]}}' % wait) for i, wait in enumerate(waits)]
    found = explode_queue_entries(spark.createDataFrame(bodies, "poll_id bigint, polled_at timestamp, body string"))
    assert [(r.poll_id, r.wait_text) for r in found.orderBy("poll_id").collect()] == [(4, "7"), (5, "-1.50"), (6, "2E3")]


def test_months_and_ages_do_not_depend_on_the_session_zone(spark):
    late = dt.datetime(2023, 2, 1, 3, tzinfo=dt.timezone.utc)
    invoices = spark.createDataFrame([("1", "7", late, None)], "invoice_no string, customer_id string, invoice_ts timestamp, total_price decimal(38,4)")
    body = '{"merchantSearchServiceResponse": {"response": [{"responseValues": {"merchantCity": "Sample Town"}}]}}'
    answers = spark.createDataFrame([("11", late, body)], "store_id string, fetched_at timestamp, body string")
    stores = spark.createDataFrame([("11",)], "store_id string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert reports.customer_retention_cohorts(invoices).first()["cohort_month"] == dt.date(2023, 2, 1)
        assert merchant_answer_freshness(stores, answers, as_of="2023-02-03 03:00:00").first()["age_days"] == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_competitors_across_the_meridian_and_at_one_place(spark):
    """Made-up stores: two places on both sides of 180 degrees, one far off, and rows without category or valid place."""
    rows = [
        ("a", ("toys",), 10.0, 179.99), ("b", ("toys",), 10.0, -179.99), ("c", ("toys",), 10.0, -179.99), ("d", ("toys",), 40.0, 0.0),
        ("e", ("food",), 10.0, 179.99), ("f", (None,), 10.0, 179.99), ("g", ("toys",), 95.0, 0.0), ("h", ("toys",), None, None),
    ]
    stores = spark.createDataFrame(rows, "store_id string, merchant struct<category: string>, lat double, lon double")
    found = {r.store_id: (r.competitors, r.nearest_store_id) for r in nearby_competitors(stores).collect()}
    assert found == {"a": (2, "b"), "b": (2, "c"), "c": (2, "b"), "d": (0, None), "e": (0, None), "f": (0, None)}


def test_clean_lines_history_and_comparisons_of_empty_tables(spark):
    fields = "invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country, store_id".replace(",", " string,")
    merchant = "merchant struct<category: string>"
    assert clean_sales(spark.createDataFrame([], f"line_no long, {fields} string")).count() == 0
    assert merchant_history(spark.createDataFrame([], "store_id string, fetched_at timestamp, http_status int, body string")).count() == 0
    assert nearby_competitors(spark.createDataFrame([], f"store_id string, {merchant}, lat double, lon double")).count() == 0
    located = spark.createDataFrame([], f"invoice_no string, store_id string, {merchant}, total_price decimal(38,4)")
    assert benchmark_stores(located).count() == 0
