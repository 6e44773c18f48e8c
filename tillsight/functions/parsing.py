"""Column expressions that type raw export text.

All of them are native Spark expressions (regular expressions, ``try_cast``
and ``try_make_timestamp``), so they stay inside whole-stage code generation
and never raise on dirty input: text that does not parse becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.schemas import PRICE

# A signed base-10 whole number, surrounding white space allowed.
WHOLE_NUMBER_PATTERN = r"^\s*([+-]?[0-9]+)\s*$"
# A signed decimal with '.' as separator and at most four fraction digits.
PRICE_PATTERN = r"^\s*([+-]?([0-9]+(\.[0-9]{1,4})?|\.[0-9]{1,4}))\s*$"
# A decimal number, optionally with an exponent, as in queue wait times.
DECIMAL_PATTERN = r"^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$"
# month/day/year hour:minute with one blank between date and time.
US_DATETIME_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}|[0-9]{4}) ([0-9]{1,2}):([0-9]{2})\z"
# Leading and trailing blanks, tabs and other ASCII white space.
EDGE_SPACE_PATTERN = r"^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove surrounding white space (blanks, tabs, line ends)."""
    return F.regexp_replace(_col(c), EDGE_SPACE_PATTERN, "")


def parse_json_object(c: Column | str, schema: T.StructType) -> Column:
    """JSON text to a struct; NULL unless the text is one JSON object and nothing else.

    Read as the only element of a list, an object followed by other text is no valid JSON.
    """
    listed = F.from_json(F.concat(F.lit("["), _col(c), F.lit("]")), T.ArrayType(schema))
    return F.when(F.size(listed) == 1, F.get(listed, 0))


def parse_whole_number(c: Column | str) -> Column:
    """Text to BIGINT; NULL unless it is a signed whole number that fits."""
    digits = F.regexp_extract(_col(c), WHOLE_NUMBER_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def parse_price(c: Column | str) -> Column:
    """Text to DECIMAL(18,4); NULL unless a '.'-separated decimal with <= 4 places."""
    text = F.regexp_extract(_col(c), PRICE_PATTERN, 1)
    return F.when(text != "", text.try_cast(PRICE))


def parse_decimal_number(c: Column | str) -> Column:
    """Text to DECIMAL(38,18): a decimal number, sign and exponent allowed."""
    text = F.regexp_extract(_col(c), DECIMAL_PATTERN, 1)
    return F.when(text != "", text.try_cast("decimal(38,18)"))


def parse_wait(c: Column | str) -> Column:
    """A wait time, text or number, read as a decimal and truncated toward zero."""
    return parse_decimal_number(c).try_cast("bigint")


def parse_coordinate(c: Column | str) -> Column:
    """Coordinate text with surrounding white space removed, as DOUBLE; NULL if not a number."""
    text = strip_space(c)
    ok = text.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
    return F.when(ok, text.try_cast("double"))


def parse_invoice_date(c: Column | str, pivot_year: int = 50) -> Column:
    """``M/d/yy H:mm`` or ``M/d/yyyy H:mm`` text to a UTC timestamp.

    A two-digit year ``yy`` is ``20yy`` below ``pivot_year`` and ``19yy``
    otherwise.  Impossible dates, other layouts and trailing text give NULL.
    The layout is checked by one regular expression; the fields are then cut
    out with plain string functions.
    """
    text = _col(c)
    date_part = F.substring_index(text, " ", 1)
    time_part = F.substring_index(text, " ", -1)
    month = F.substring_index(date_part, "/", 1).cast("int")
    day = F.substring_index(F.substring_index(date_part, "/", 2), "/", -1).cast("int")
    year_text = F.substring_index(date_part, "/", -1)
    year_num = year_text.cast("int")
    full_year = (
        F.when(F.length(year_text) == 4, year_num)
        .when(year_num < pivot_year, year_num + 2000)
        .otherwise(year_num + 1900)
    )
    hour = F.substring_index(time_part, ":", 1).cast("int")
    minute = F.substring_index(time_part, ":", -1).cast("int")
    ts = F.try_make_timestamp(full_year, month, day, hour, minute, F.lit(0), F.lit("UTC"))
    return F.when(text.rlike(US_DATETIME_PATTERN), ts)
