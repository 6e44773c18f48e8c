"""The import jobs: typed lines, invoices, product lines and the two dimensions.

Each job reads landed input under a declared schema, transforms it with the
operators, and writes a Parquet table.  Appends are the default (each export
is a new batch); ``mode="overwrite"`` gives a repeatable reload.

The invoice job rolls lines up first and only then looks merchants up, once
per invoice through a store-level dimension (merchant, postal prefix and
centroid in one table), instead of one remote call and one file read per
invoice as in the original import.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.calendar import utc_day
from tillsight.operators import geo as geo_sql
from tillsight.operators import invoices as invoices_sql
from tillsight.operators.cleaning import clean_sales
from tillsight.operators.conform import conform_sales, validate_sales_export
from tillsight.operators.geo import locate_invoices, postal_centroids, store_locations
from tillsight.operators.invoices import INVOICE_COLUMNS, product_lines, rollup_export_lines
from tillsight.operators.merchants import merchant_history, parse_merchants
from tillsight.operators.products import product_catalogue
from tillsight.sources.files import read_postal_file, read_sales_csv
from tillsight.sources.sinks import write_table
from tillsight.sources.tables import (
    read_merchant_response_table,
    read_postal_code_table,
    read_sales_export,
)

LOCATED_INVOICE_COLUMNS = INVOICE_COLUMNS + ["merchant", "postal_prefix", "lat", "lon"]
# Stored tables are partitioned by month (yyyymm) of their time column, so a
# time-range report reads only the months it needs.
MONTH_COLUMN = "month"


def month_of(ts: str) -> F.Column:
    """The UTC yyyymm month of an instant, whatever the session time zone."""
    day = utc_day(ts)
    return (F.year(day) * 100 + F.month(day)).cast("int")


def read_sales(spark: SparkSession, path: str, fmt: str = "parquet", with_store: bool = True) -> DataFrame:
    """Raw export lines with ``line_no``, ``source_file`` and the text fields.

    ``fmt="parquet"`` reads the landed export table, ``fmt="csv"`` export
    files, numbering lines in file order.
    """
    if fmt == "parquet":
        raw = read_sales_export(spark, path)
        return raw if with_store else raw.drop("store_id")
    if fmt == "csv":
        return read_sales_csv(spark, path, with_store=with_store, with_file=True).withColumnRenamed("line_seq", "line_no")
    raise ValueError(f"unknown sales format {fmt!r}")


def read_postal_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Lines of the centroid file as (line_no, code, lat, lon) text."""
    if fmt == "parquet":
        return read_postal_code_table(spark, path)
    if fmt == "csv":
        return read_postal_file(spark, path)
    raise ValueError(f"unknown postal format {fmt!r}")


def build_invoices(raw_lines: DataFrame, merchants: DataFrame, centroids: DataFrame) -> DataFrame:
    """Typed, rolled-up invoices with merchant details and coordinates."""
    invoices = rollup_export_lines(raw_lines, together=True)
    located = locate_invoices(invoices, store_locations(merchants, centroids))
    return located.select(*LOCATED_INVOICE_COLUMNS)


def import_sales_invoices(spark: SparkSession, sales_path: str, responses_path: str,
                          postal_path: str, out_path: str, mode: str = "append",
                          sales_format: str = "parquet", postal_format: str = "parquet") -> None:
    """Read the export, roll up invoices, attach merchants and coordinates, store them."""
    merchants = parse_merchants(read_merchant_response_table(spark, responses_path))
    centroids = postal_centroids(read_postal_lines(spark, postal_path, postal_format))
    invoices = build_invoices(read_sales(spark, sales_path, sales_format), merchants, centroids)
    write_table(invoices.withColumn(MONTH_COLUMN, month_of("invoice_ts")), out_path, mode, [MONTH_COLUMN])


def import_product_lines(spark: SparkSession, sales_path: str, out_path: str, mode: str = "append",
                         sales_format: str = "parquet") -> None:
    """Read the first eight export fields, type them, add line totals, store them."""
    raw = read_sales(spark, sales_path, sales_format, with_store=False)
    lines = product_lines(conform_sales(raw))
    write_table(lines.withColumn(MONTH_COLUMN, month_of("invoice_ts")), out_path, mode, [MONTH_COLUMN])


def refresh_merchant_dimension(spark: SparkSession, responses_path: str, out_path: str) -> None:
    """Rebuild the merchant table from landed answers, replacing the previous one."""
    merchants = parse_merchants(read_merchant_response_table(spark, responses_path))
    write_table(merchants, out_path, "overwrite")


def build_merchant_history(spark: SparkSession, responses_path: str, out_path: str) -> None:
    """Rebuild the table of merchant versions from landed answers, replacing the previous one."""
    write_table(merchant_history(read_merchant_response_table(spark, responses_path)), out_path, "overwrite")


def load_postal_centroids(spark: SparkSession, postal_path: str, out_path: str,
                          postal_format: str = "parquet") -> None:
    """Load the centroid file into one coordinate pair per code, replacing the table."""
    centroids = postal_centroids(read_postal_lines(spark, postal_path, postal_format))
    write_table(centroids, out_path, "overwrite")


def clean_sales_export(spark: SparkSession, sales_path: str, out_path: str, sales_format: str = "parquet") -> None:
    """Rebuild the table of clean sales lines, replacing the previous one."""
    write_table(clean_sales(read_sales(spark, sales_path, sales_format)), out_path, "overwrite")


def build_product_catalogue(spark: SparkSession, sales_path: str, out_path: str, sales_format: str = "parquet") -> None:
    """Rebuild the product table from the sales lines, replacing the previous one."""
    write_table(product_catalogue(conform_sales(read_sales(spark, sales_path, sales_format))), out_path, "overwrite")


def quarantine_sales_export(spark: SparkSession, sales_path: str, out_path: str,
                            mode: str = "append", sales_format: str = "parquet") -> None:
    """Write export lines that fail typing or lack an invoice number to their own table."""
    raw = read_sales(spark, sales_path, sales_format)
    write_table(validate_sales_export(raw), out_path, mode)


# Reference SQL (DuckDB): the stored invoice table of import_sales_invoices.
IMPORT_SALES_INVOICES_SQL = geo_sql.LOCATED_INVOICES_SQL

# Reference SQL: the stored product-line table of import_product_lines.
IMPORT_PRODUCT_LINES_SQL = invoices_sql.PRODUCT_LINES_SQL
