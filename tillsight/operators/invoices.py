"""Roll typed export lines up into invoices.

One ``groupBy(invoice_no)`` computes everything at once: a basket of
``(line_no, description, stock_code)`` sorted by line, the first line's
header fields via ``min_by``, and the exact total.  All three are partial
aggregates, so lines are combined map-side before the shuffle, and the
adjacent lines of an export make that combine effective.  Lines without an
invoice number form one group, as in the original import.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.parsing import parse_invoice_date, parse_price, parse_whole_number
from tillsight.operators.conform import TYPED_LINES_SQL
from tillsight.schemas import MONEY

INVOICE_COLUMNS = [
    "invoice_no",
    "items",
    "stock_codes",
    "country",
    "customer_id",
    "invoice_ts",
    "total_price",
    "store_id",
]
HEADER_FIELDS = ["country", "customer_id", "invoice_ts", "store_id"]


def line_total(quantity: Column | str = "quantity", unit_price: Column | str = "unit_price") -> Column:
    """Unit price times quantity, exact, as DECIMAL(38,4); NULL when either is NULL."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(unit_price) if isinstance(unit_price, str) else unit_price
    return (p * q.cast("decimal(20,0)")).cast(MONEY)


def _basket_agg(order_col: str, field: str) -> Column:
    """The non-NULL values of ``field`` in line order, repeats kept.

    ``collect_list`` skips NULL entries, so a NULL value leaves no trace; the
    line position travels with each value only to sort it.  One aggregate per
    field lets a report that needs only one list skip reading the other.
    """
    entry = F.when(F.col(field).isNotNull(), F.struct(F.col(order_col), F.col(field).alias("v")))
    return F.transform(F.sort_array(F.collect_list(entry)), lambda x: x["v"])


def _distinct_agg(field: str) -> Column:
    """The different non-NULL values of ``field``, sorted: no longer than the catalogue, however many lines an invoice has."""
    return F.sort_array(F.collect_set(field))


def _first_value(field: str | Column, order_col: str) -> Column:
    """The value on the first line (smallest ``order_col``), even when NULL."""
    value = F.col(field) if isinstance(field, str) else field
    return F.min_by(value, F.col(order_col))


def _total_agg() -> Column:
    return F.sum(line_total()).cast(MONEY)


def rollup_invoices(lines: DataFrame, order_col: str = "line_no") -> DataFrame:
    """One row per invoice number from typed lines (``conform_sales``).

    items / stock_codes: non-NULL descriptions / stock codes in line order,
    repeats kept, each list dropping its own NULLs.  country, customer_id,
    invoice_ts, store_id: the first line's values, even when NULL.
    total_price: exact sum of unit_price x quantity, NULL if no line has both.
    Every output column is its own aggregate, so unused ones are pruned.
    """
    return lines.groupBy("invoice_no").agg(
        _basket_agg(order_col, "description").alias("items"),
        _basket_agg(order_col, "stock_code").alias("stock_codes"),
        *[_first_value(f, order_col).alias(f) for f in ["country", "customer_id", "invoice_ts"]],
        _total_agg().alias("total_price"),
        _first_value("store_id", order_col).alias("store_id"),
    )


def _rollup_together(lines: DataFrame, order_col: str) -> DataFrame:
    """The roll-up's columns from one list and one first line, so that each line's place is shuffled once, not with every field."""
    header = ["country", "customer_id", "invoice_date", "store_id"]
    rolled = lines.groupBy("invoice_no").agg(
        F.sort_array(F.collect_list(F.struct(order_col, "description", "stock_code"))).alias("_basket"),
        _first_value(F.struct(*header), order_col).alias("_first"),
        _total_agg().alias("total_price"),
    )
    return rolled.select(
        "invoice_no",
        F.array_compact("_basket.description").alias("items"),
        F.array_compact("_basket.stock_code").alias("stock_codes"),
        "_first.country",
        "_first.customer_id",
        F.col("_first.invoice_date").alias("_first_date"),
        "total_price",
        "_first.store_id",
    )


def rollup_export_lines(raw: DataFrame, order_col: str = "line_no", distinct: bool = False, together: bool = False) -> DataFrame:
    """``rollup_invoices`` straight from raw export text, typing only what it keeps.

    Quantities and prices are typed per line for the totals; the invoice
    date is kept as text through the aggregation and parsed once per
    invoice, from its first line, instead of once per line.  The result
    equals ``rollup_invoices(conform_sales(raw))``.

    With ``distinct``, items and stock_codes hold each value once, sorted:
    enough for every report that asks which invoices hold an item.  With
    ``together`` less is shuffled if every column is used, but unused ones are
    not pruned.
    """
    basket = _distinct_agg if distinct else partial(_basket_agg, order_col)
    lines = raw.select(
        F.col(order_col),
        "invoice_no",
        "stock_code",
        "description",
        parse_whole_number("quantity").alias("quantity"),
        parse_price("unit_price").alias("unit_price"),
        "country",
        "customer_id",
        "invoice_date",
        "store_id",
    )
    rolled = _rollup_together(lines, order_col) if together else lines.groupBy("invoice_no").agg(
        basket("description").alias("items"),
        basket("stock_code").alias("stock_codes"),
        _first_value("country", order_col).alias("country"),
        _first_value("customer_id", order_col).alias("customer_id"),
        _first_value("invoice_date", order_col).alias("_first_date"),
        _total_agg().alias("total_price"),
        _first_value("store_id", order_col).alias("store_id"),
    )
    return rolled.select(
        "invoice_no", "items", "stock_codes", "country", "customer_id",
        parse_invoice_date("_first_date").alias("invoice_ts"),
        "total_price", "store_id",
    )


def invoice_baskets(lines: DataFrame, order_col: str = "line_no") -> DataFrame:
    """invoice_no, items and stock_codes, in line order, repeats kept, NULLs dropped."""
    return lines.groupBy("invoice_no").agg(
        _basket_agg(order_col, "description").alias("items"),
        _basket_agg(order_col, "stock_code").alias("stock_codes"),
    )


def invoice_headers(lines: DataFrame, order_col: str = "line_no") -> DataFrame:
    """invoice_no and the first line's country, customer_id, invoice_ts and store_id."""
    return lines.groupBy("invoice_no").agg(
        *[_first_value(f, order_col).alias(f) for f in HEADER_FIELDS]
    )


def invoice_totals(lines: DataFrame) -> DataFrame:
    """invoice_no, its number of lines and its exact total."""
    return lines.groupBy("invoice_no").agg(
        F.count(F.lit(1)).alias("lines"), _total_agg().alias("total_price")
    )


def product_lines(lines: DataFrame) -> DataFrame:
    """Typed lines as product lines: description renamed ``item``, plus the line total."""
    return lines.select(
        "line_no",
        "invoice_no",
        "stock_code",
        F.col("description").alias("item"),
        "quantity",
        "invoice_ts",
        "unit_price",
        "customer_id",
        "country",
        line_total().alias("total_price"),
    )


# Reference SQL (DuckDB): invoices as rollup_invoices builds them.
ROLLUP_INVOICES_SQL = f"""
SELECT invoice_no,
       coalesce(list(description ORDER BY line_no) FILTER (WHERE description IS NOT NULL), []::VARCHAR[]) AS items,
       coalesce(list(stock_code ORDER BY line_no) FILTER (WHERE stock_code IS NOT NULL), []::VARCHAR[]) AS stock_codes,
       arg_min_null(country, line_no) AS country,
       arg_min_null(customer_id, line_no) AS customer_id,
       arg_min_null(invoice_ts, line_no) AS invoice_ts,
       CAST(sum(unit_price * quantity) AS DECIMAL(38,4)) AS total_price,
       arg_min_null(store_id, line_no) AS store_id
FROM ({TYPED_LINES_SQL})
GROUP BY invoice_no
"""

# Reference SQL: invoice_baskets.
INVOICE_BASKETS_SQL = f"SELECT invoice_no, items, stock_codes FROM ({ROLLUP_INVOICES_SQL})"

# Reference SQL: invoice_headers.
INVOICE_HEADERS_SQL = (
    f"SELECT invoice_no, country, customer_id, invoice_ts, store_id FROM ({ROLLUP_INVOICES_SQL})"
)

# Reference SQL: invoice_totals.
INVOICE_TOTALS_SQL = f"""
SELECT invoice_no, count(*) AS lines, CAST(sum(unit_price * quantity) AS DECIMAL(38,4)) AS total_price
FROM ({TYPED_LINES_SQL})
GROUP BY invoice_no
"""

# Reference SQL: product lines as import_product_lines stores them.
PRODUCT_LINES_SQL = f"""
SELECT line_no, invoice_no, stock_code, description AS item, quantity, invoice_ts, unit_price,
       customer_id, country, CAST(unit_price * quantity AS DECIMAL(38,4)) AS total_price
FROM ({TYPED_LINES_SQL})
"""
