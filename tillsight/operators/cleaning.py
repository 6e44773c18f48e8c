"""The clean sales lines: uniform codes and names, gaps filled, repeats marked."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.parsing import parse_invoice_date, parse_price, parse_whole_number
from tillsight.operators.conform import TYPED_LINES_SQL, conform_sales
from tillsight.operators.geo import NULL_KEY_SPREAD, left_lookup
from tillsight.operators.products import PRODUCT_CATALOGUE_SQL, product_catalogue
from tillsight.schemas import EXPORT_FIELDS
from tillsight.session import store_for_reuse

#: Fields that a line takes from the first line of its invoice that has them.
SHARED_FIELDS = ["invoice_ts", "customer_id", "country"]


def _filled(text: Column) -> Column:
    return F.when(text != "", text)


def clean_sales(raw: DataFrame) -> DataFrame:
    """One row per export line, typed and tidied; no line is dropped.

    Codes and names lose the blanks around them, customer numbers a final
    ``.0``, and a product always has its usual description.  A missing customer,
    country or time is taken from the first line of the same invoice that has
    one.  ``repeat_of`` is the first line with the same text in every field, null
    on that line itself.

    Lines with the same text are on the same invoice, so the lines are brought
    together once, by invoice.  Those without a number are spread by their text.
    """
    tidy = {name: F.trim(F.col(name), F.lit(" \t")) for name in ("invoice_no", "customer_id", "country", "store_id")}
    number = _filled(tidy["invoice_no"])
    spread = F.when(number.isNull(), F.pmod(F.xxhash64(*EXPORT_FIELDS), F.lit(NULL_KEY_SPREAD)))
    keyed = raw.select("line_no", *EXPORT_FIELDS, number.alias("_invoice"), spread.alias("_spread")).repartition("_invoice", "_spread")
    same_text = Window.partitionBy("_invoice", "_spread", *EXPORT_FIELDS)
    lines = keyed.withColumn("_first", F.min("line_no").over(same_text)).select(
        "line_no",
        "_invoice",
        "_spread",
        "_first",
        F.translate("stock_code", ascii_lowercase, ascii_uppercase).alias("stock_code"),
        "description",
        parse_whole_number("quantity").alias("quantity"),
        parse_invoice_date("invoice_date").alias("invoice_ts"),
        parse_price("unit_price").alias("unit_price"),
        _filled(F.regexp_replace(tidy["customer_id"], r"\.0\z", "")).alias("customer_id"),
        _filled(tidy["country"]).alias("country"),
        _filled(tidy["store_id"]).alias("store_id"),
    )
    invoice = Window.partitionBy("_invoice", "_spread")
    first = {f: F.min(F.when(F.col(f).isNotNull(), F.struct("line_no", f))).over(invoice)[f] for f in SHARED_FIELDS}
    shared = {f: F.coalesce(f, F.when(F.col("_invoice").isNotNull(), first[f])) for f in SHARED_FIELDS}
    # Stored, the catalogue shows its size: while it is small, each task gets it whole and the lines stay where they are.
    items = store_for_reuse(product_catalogue(conform_sales(raw)).select("stock_code", "item"), "catalogue")
    return left_lookup(lines.withColumns(shared), items, "stock_code", "line_no").select(
        "line_no",
        F.col("_invoice").alias("invoice_no"),
        "stock_code",
        F.when(F.col("stock_code").isNull(), F.col("description")).otherwise(F.col("item")).alias("description"),
        "quantity",
        "invoice_ts",
        "unit_price",
        "customer_id",
        "country",
        "store_id",
        F.when(F.col("line_no") > F.col("_first"), F.col("_first")).alias("repeat_of"),
    )


def _first_of_invoice(field: str) -> str:
    return f"""coalesce({field}, CASE WHEN invoice_no IS NOT NULL THEN first_value({field} IGNORE NULLS) OVER (
           PARTITION BY invoice_no ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) END) AS {field}"""


CLEAN_SALES_SQL = f"""
WITH lines AS (
    SELECT line_no, nullif(trim(invoice_no, ' ' || chr(9)), '') AS invoice_no,
           translate(stock_code, '{ascii_lowercase}', '{ascii_uppercase}') AS stock_code, description, quantity, invoice_ts, unit_price,
           nullif(regexp_replace(trim(customer_id, ' ' || chr(9)), '\\.0$', ''), '') AS customer_id,
           nullif(trim(country, ' ' || chr(9)), '') AS country, nullif(trim(store_id, ' ' || chr(9)), '') AS store_id,
           min(line_no) OVER (PARTITION BY invoice_no, stock_code, description, quantity_text, invoice_date, price_text,
                                           customer_id, country, store_id) AS first_line
    FROM ({TYPED_LINES_SQL}))
SELECT l.line_no, invoice_no, l.stock_code, CASE WHEN l.stock_code IS NULL THEN description ELSE p.item END AS description, quantity,
       {_first_of_invoice('invoice_ts')}, l.unit_price, {_first_of_invoice('customer_id')}, {_first_of_invoice('country')},
       store_id, CASE WHEN first_line < l.line_no THEN first_line END AS repeat_of
FROM lines AS l LEFT JOIN ({PRODUCT_CATALOGUE_SQL}) AS p ON p.stock_code = l.stock_code
"""
