"""Column expressions against plain-Python references, and map cells by brute force."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from decimal import Decimal, InvalidOperation

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.conftest import data_root
from tillsight.functions.geohash import GEOHASH_ALPHABET, geohash
from tillsight.functions.parsing import parse_invoice_date, parse_price, parse_wait, parse_whole_number
from tillsight.plans import reports, runs


def geohash_by_bisection(lat: float, lon: float, precision: int) -> str:
    """The textbook encoder: halve the ranges, longitude first, 5 bits per character."""
    lat_lo, lat_hi, lon_lo, lon_hi = -90.0, 90.0, -180.0, 180.0
    bits, out, even = [], [], True
    while len(out) < precision:
        if even:
            mid = (lon_lo + lon_hi) / 2
            bits.append(1 if lon >= mid else 0)
            lon_lo, lon_hi = (mid, lon_hi) if lon >= mid else (lon_lo, mid)
        else:
            mid = (lat_lo + lat_hi) / 2
            bits.append(1 if lat >= mid else 0)
            lat_lo, lat_hi = (mid, lat_hi) if lat >= mid else (lat_lo, mid)
        even = not even
        if len(bits) == 5:
            out.append(GEOHASH_ALPHABET[int("".join(map(str, bits)), 2)])
            bits = []
    return "".join(out)


def whole_number(text):
    if text is None:
        return None
    m = re.fullmatch(r"\s*([+-]?[0-9]+)\s*", text, flags=re.ASCII)
    if not m:
        return None
    value = int(m.group(1))
    return value if -(2**63) <= value < 2**63 else None


def price(text):
    if text is None:
        return None
    m = re.fullmatch(r"\s*([+-]?([0-9]+(\.[0-9]{1,4})?|\.[0-9]{1,4}))\s*", text, flags=re.ASCII)
    if not m:
        return None
    value = Decimal(m.group(1)).quantize(Decimal("0.0001"))
    return value if abs(value) < Decimal(10) ** 14 else None


def invoice_date(text):
    if text is None:
        return None
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}|[0-9]{4}) ([0-9]{1,2}):([0-9]{2})", text,
                     flags=re.ASCII)
    if not m:
        return None
    month, day, year, hour, minute = (int(g) for g in m.groups())
    if len(m.group(3)) == 2:
        year += 2000 if year < 50 else 1900
    try:
        return dt.datetime(year, month, day, hour, minute)
    except ValueError:
        return None


def wait(text):
    if text is None:
        return None
    m = re.fullmatch(r"\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*", text, flags=re.ASCII)
    if not m:
        return None
    try:
        value = int(Decimal(m.group(1)))
    except InvalidOperation:
        return None
    return value if -(2**63) <= value < 2**63 else None


# Text made up to look like export fields: digits, separators, blanks and junk.
FIELD_TEXT = st.one_of(
    st.none(),
    st.text(alphabet="0123456789 /:.-+,\tabe", max_size=18),
    st.builds(lambda m, d, y, h, mi: f"{m}/{d}/{y} {h}:{mi:02d}",
              st.integers(0, 13), st.integers(0, 32), st.sampled_from(["95", "10", "49", "50", "2021", "999"]),
              st.integers(0, 25), st.integers(0, 61)),
)


@settings(max_examples=40, deadline=None)
@given(st.lists(FIELD_TEXT, min_size=1, max_size=40))
def test_parsers_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(
        parse_whole_number("t"), parse_price("t"), parse_invoice_date("t"), parse_wait("t")
    ).collect()
    for text, row in zip(texts, rows):
        assert row[0] == whole_number(text), text
        assert row[1] == price(text), text
        assert row[2] == invoice_date(text), text
        assert row[3] == wait(text), text


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.floats(-90, 90), st.floats(-180, 180)), min_size=1, max_size=30),
       st.integers(1, 12))
def test_geohash_matches_bisection(spark, points, precision):
    df = spark.createDataFrame(points, "lat double, lon double")
    cells = [r[0] for r in df.select(geohash("lat", "lon", precision)).collect()]
    assert cells == [geohash_by_bisection(lat, lon, precision) for lat, lon in points]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_map_cells_by_brute_force(spark, dataset):
    tables_dir = data_root() / dataset
    if not tables_dir.exists():
        pytest.skip(f"no {dataset} tables")
    ws = runs.Workspace(spark, str(tables_dir))
    points = [(r.lat, r.lon) for r in ws.located.select("lat", "lon").collect()
              if r.lat is not None and r.lon is not None]
    for precision, box in ((3, None), (5, None), (3, (35.0, -90.0, 45.0, -70.0))):
        expected = defaultdict(list)
        for lat, lon in points:
            if box and not (box[0] <= lat <= box[2] and box[1] <= lon <= box[3]):
                continue
            expected[geohash_by_bisection(lat, lon, precision)].append((lat, lon))
        got = {r.cell: r for r in reports.merchant_locations(ws.located, precision, box).collect()}
        assert set(got) == set(expected)
        for cell, members in expected.items():
            assert got[cell].invoices == len(members)
            assert got[cell].centroid_lat == pytest.approx(sum(p[0] for p in members) / len(members))
            assert got[cell].centroid_lon == pytest.approx(sum(p[1] for p in members) / len(members))
