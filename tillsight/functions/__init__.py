"""Column expressions: parsing, calendar buckets, geohash cells and renderings."""

from tillsight.functions.calendar import (
    date_start,
    epoch_day,
    epoch_millis,
    utc_day,
    utc_day_start,
    utc_week_start,
    week_start_day,
)
from tillsight.functions.geohash import geohash
from tillsight.functions.parsing import (
    parse_coordinate,
    parse_decimal_number,
    parse_invoice_date,
    parse_price,
    parse_wait,
    parse_whole_number,
    strip_space,
)

__all__ = [
    "date_start",
    "epoch_day",
    "epoch_millis",
    "geohash",
    "parse_coordinate",
    "parse_decimal_number",
    "parse_invoice_date",
    "parse_price",
    "parse_wait",
    "parse_whole_number",
    "strip_space",
    "utc_day",
    "utc_day_start",
    "utc_week_start",
    "week_start_day",
]
