"""Typing of export lines and the quarantine report of lines that fail it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.calendar import SECONDS_PER_DAY
from tillsight.functions.parsing import parse_invoice_date, parse_price, parse_whole_number

def conform_sales(raw: DataFrame, order_col: str = "line_no") -> DataFrame:
    """Type the raw export fields.

    ``quantity`` becomes BIGINT, ``unit_price`` DECIMAL(18,4) and
    ``invoice_date`` the UTC timestamp ``invoice_ts``; text that does not
    parse becomes NULL and its field is named in ``parse_errors``.  Other
    fields are copied unchanged.  ``order_col`` (``line_no`` for the landed
    table, ``line_seq`` for CSV) is kept as the line's place.
    """
    has_store = "store_id" in raw.columns
    typed = raw.select(
        F.col(order_col),
        "invoice_no",
        "stock_code",
        "description",
        parse_whole_number("quantity").alias("quantity"),
        parse_invoice_date("invoice_date").alias("invoice_ts"),
        parse_price("unit_price").alias("unit_price"),
        "customer_id",
        "country",
        *(["store_id"] if has_store else []),
        F.col("quantity").alias("_quantity_text"),
        F.col("invoice_date").alias("_date_text"),
        F.col("unit_price").alias("_price_text"),
    )
    # A second projection over the typed columns, so each field is parsed once.
    failed = [
        (F.col("_quantity_text").isNotNull() & F.col("quantity").isNull(), "quantity"),
        (F.col("_date_text").isNotNull() & F.col("invoice_ts").isNull(), "invoice_date"),
        (F.col("_price_text").isNotNull() & F.col("unit_price").isNull(), "unit_price"),
    ]
    return typed.select(
        *[c for c in typed.columns if not c.startswith("_")],
        problem_list(failed).alias("parse_errors"),
    )


def problem_list(checks: list[tuple[Column, str]]) -> Column:
    """The names whose check holds, in order, as ARRAY<STRING> (generated code, no lambdas)."""
    empty = F.array().cast("array<string>")
    return F.concat(*[F.when(cond, F.array(F.lit(name))).otherwise(empty) for cond, name in checks])


def parse_invoice_dates(raw: DataFrame) -> DataFrame:
    """line_no, the invoice_date text and its parsed ``invoice_ts``."""
    return raw.select("line_no", "invoice_date", parse_invoice_date("invoice_date").alias("invoice_ts"))


def shift_dates(
    lines: DataFrame, col: str = "invoice_ts", days: int = 0, sentinels: bool = False,
    out_col: str = "shifted_ts",
) -> DataFrame:
    """Add a whole number of days to a timestamp column as ``out_col``.

    With ``sentinels`` a NULL time becomes the epoch, unshifted, as the
    original demo import did (``days=2435, sentinels=True``).
    """
    shifted = F.timestamp_micros(F.unix_micros(F.col(col)) + F.lit(days * SECONDS_PER_DAY * 1_000_000))
    if sentinels:
        shifted = F.coalesce(shifted, F.timestamp_seconds(F.lit(0)))
    return lines.withColumn(out_col, shifted)


def line_problems() -> Column:
    """What is wrong with a raw export line.

    Lists, in order, each of quantity, invoice_date and unit_price whose text
    is non-NULL but does not parse, then invoice_no when it is missing.  A
    NULL field is not a parse problem.
    """
    checks = [
        (F.col("quantity").isNotNull() & parse_whole_number("quantity").isNull(), "quantity"),
        (F.col("invoice_date").isNotNull() & parse_invoice_date("invoice_date").isNull(), "invoice_date"),
        (F.col("unit_price").isNotNull() & parse_price("unit_price").isNull(), "unit_price"),
        (F.col("invoice_no").isNull(), "invoice_no"),
    ]
    return problem_list(checks)


def validate_sales_export(raw: DataFrame) -> DataFrame:
    """Quarantine report: export lines with a problem (:func:`line_problems`), one row per line, repeats included."""
    return raw.select("line_no", "source_file", line_problems().alias("problems")).where(F.size("problems") > 0)


# Reference SQL (DuckDB, over the landed ``sales_export`` table): the typed
# lines of ``conform_sales``, including the text fields for the quarantine.
TYPED_LINES_SQL = r"""
SELECT line_no, source_file, invoice_no, stock_code, description, quantity_text, invoice_date,
       price_text, customer_id, country, store_id,
       TRY_CAST(NULLIF(regexp_extract(quantity_text, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS quantity,
       TRY_CAST(NULLIF(regexp_extract(price_text,
                '^\s*([+-]?([0-9]+(\.[0-9]{1,4})?|\.[0-9]{1,4}))\s*$', 1), '') AS DECIMAL(18,4)) AS unit_price,
       CASE WHEN regexp_matches(invoice_date, '^[0-9]{1,2}/[0-9]{1,2}/([0-9]{2}|[0-9]{4}) [0-9]{1,2}:[0-9]{2}$')
                 AND TRY_CAST(dp.h AS INTEGER) < 24 AND TRY_CAST(dp.mi AS INTEGER) < 60
            THEN TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:00',
                     CASE WHEN length(dp.y) = 4 THEN TRY_CAST(dp.y AS INTEGER)
                          WHEN TRY_CAST(dp.y AS INTEGER) < 50 THEN 2000 + TRY_CAST(dp.y AS INTEGER)
                          ELSE 1900 + TRY_CAST(dp.y AS INTEGER) END,
                     TRY_CAST(dp.m AS INTEGER), TRY_CAST(dp.d AS INTEGER),
                     TRY_CAST(dp.h AS INTEGER), TRY_CAST(dp.mi AS INTEGER)) AS TIMESTAMP)
       END AS invoice_ts
FROM (
    SELECT line_no, source_file, invoice_no, stock_code, description, quantity AS quantity_text,
           invoice_date, unit_price AS price_text, customer_id, country, store_id,
           regexp_extract(invoice_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}|[0-9]{4}) ([0-9]{1,2}):([0-9]{2})$',
                          ['m', 'd', 'y', 'h', 'mi']) AS dp
    FROM sales_export
)
"""

# Reference SQL: conform_sales.
CONFORM_SALES_SQL = f"""
SELECT line_no, invoice_no, stock_code, description, quantity, invoice_ts, unit_price,
       customer_id, country, store_id,
       list_filter([CASE WHEN quantity_text IS NOT NULL AND quantity IS NULL THEN 'quantity' END,
                    CASE WHEN invoice_date IS NOT NULL AND invoice_ts IS NULL THEN 'invoice_date' END,
                    CASE WHEN price_text IS NOT NULL AND unit_price IS NULL THEN 'unit_price' END],
                   lambda x: x IS NOT NULL) AS parse_errors
FROM ({TYPED_LINES_SQL})
"""

# Reference SQL: parse_invoice_dates.
PARSE_INVOICE_DATES_SQL = f"SELECT line_no, invoice_date, invoice_ts FROM ({TYPED_LINES_SQL})"

# Reference SQL: shift_dates with days = 2435 and sentinels on.
SHIFT_DATES_SQL = f"""
SELECT line_no, invoice_ts,
       coalesce(invoice_ts + INTERVAL 2435 DAY, TIMESTAMP '1970-01-01 00:00:00') AS shifted_ts
FROM ({TYPED_LINES_SQL})
"""

# Reference SQL: validate_sales_export.
VALIDATE_SALES_EXPORT_SQL = f"""
SELECT line_no, source_file, problems FROM (
    SELECT line_no, source_file,
           list_filter([CASE WHEN quantity_text IS NOT NULL AND quantity IS NULL THEN 'quantity' END,
                        CASE WHEN invoice_date IS NOT NULL AND invoice_ts IS NULL THEN 'invoice_date' END,
                        CASE WHEN price_text IS NOT NULL AND unit_price IS NULL THEN 'unit_price' END,
                        CASE WHEN invoice_no IS NULL THEN 'invoice_no' END],
                       lambda x: x IS NOT NULL) AS problems
    FROM ({TYPED_LINES_SQL})
) WHERE len(problems) > 0
"""
