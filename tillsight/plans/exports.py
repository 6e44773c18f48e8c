"""Search-document exports in the original document shapes.

Documents keep the original field names: epoch-millisecond dates, money as
doubles, merchant attributes as a map and coordinates as ``'lat,lon'`` text.
No date shift is applied (see ``operators.conform.shift_dates`` for the
original demo's).  Files are JSON lines, ready for a bulk loader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.calendar import epoch_millis
from tillsight.operators import geo as geo_sql
from tillsight.operators import invoices as invoices_sql
from tillsight.functions.formatting import lat_lon_text
from tillsight.operators.merchants import attribute_map
from tillsight.sources.sinks import write_json_lines

INVOICE_DOCUMENT_DDL = (
    "InvoiceNo STRING, Country STRING, CustomerID STRING, InvoiceDate BIGINT, "
    "Items ARRAY<STRING>, StockCode2 ARRAY<STRING>, TotalPrice DOUBLE, "
    "visaStoreId MAP<STRING,STRING>, merchantPostalCode STRING, latLong STRING"
)
PRODUCT_DOCUMENT_DDL = (
    "InvoiceNo STRING, StockCode STRING, Items STRING, Quantity BIGINT, InvoiceDate BIGINT, "
    "UnitPrice DOUBLE, CustomerID STRING, Country STRING, TotalPrice DOUBLE"
)
WAIT_DOCUMENT_DDL = "name STRING, wait BIGINT, timestamp BIGINT"


def invoice_documents(located: DataFrame) -> DataFrame:
    """Enriched invoices in the invoice document shape."""
    return located.select(
        F.col("invoice_no").alias("InvoiceNo"),
        F.col("country").alias("Country"),
        F.col("customer_id").alias("CustomerID"),
        epoch_millis("invoice_ts").alias("InvoiceDate"),
        F.col("items").alias("Items"),
        F.col("stock_codes").alias("StockCode2"),
        F.col("total_price").cast("double").alias("TotalPrice"),
        attribute_map(F.col("merchant")).alias("visaStoreId"),
        F.col("postal_prefix").alias("merchantPostalCode"),
        lat_lon_text("lat", "lon").alias("latLong"),
    )


def product_documents(product_lines: DataFrame) -> DataFrame:
    """Product lines in the product document shape."""
    return product_lines.select(
        F.col("invoice_no").alias("InvoiceNo"),
        F.col("stock_code").alias("StockCode"),
        F.col("item").alias("Items"),
        F.col("quantity").alias("Quantity"),
        epoch_millis("invoice_ts").alias("InvoiceDate"),
        F.col("unit_price").cast("double").alias("UnitPrice"),
        F.col("customer_id").alias("CustomerID"),
        F.col("country").alias("Country"),
        F.col("total_price").cast("double").alias("TotalPrice"),
    )


def wait_documents(samples: DataFrame) -> DataFrame:
    """Wait samples in the wait document shape."""
    return samples.select("name", "wait", epoch_millis("polled_at").alias("timestamp"))


DOCUMENT_BUILDERS = {
    "invoices": (invoice_documents, INVOICE_DOCUMENT_DDL),
    "product_lines": (product_documents, PRODUCT_DOCUMENT_DDL),
    "wait_samples": (wait_documents, WAIT_DOCUMENT_DDL),
}


def export_documents(df: DataFrame, kind: str, path: str, mode: str = "errorifexists", **options: str) -> None:
    """Write ``df`` (invoices, product_lines or wait_samples) as JSON-lines documents."""
    build, _ = DOCUMENT_BUILDERS[kind]
    write_json_lines(build(df), path, mode, **options)


def read_documents(spark, kind: str, path: str) -> DataFrame:
    """Read exported documents back under their declared shape."""
    _, ddl = DOCUMENT_BUILDERS[kind]
    return spark.read.schema(ddl).json(path)


# Reference SQL (DuckDB): the documents of export_product_documents.
PRODUCT_DOCUMENTS_SQL = f"""
SELECT invoice_no AS InvoiceNo, stock_code AS StockCode, item AS Items, quantity AS Quantity,
       epoch_ms(invoice_ts) AS InvoiceDate, CAST(unit_price AS DOUBLE) AS UnitPrice,
       customer_id AS CustomerID, country AS Country, CAST(total_price AS DOUBLE) AS TotalPrice
FROM ({invoices_sql.PRODUCT_LINES_SQL})
"""

# Reference SQL: the documents of export_invoice_documents.
INVOICE_DOCUMENTS_SQL = f"""
SELECT invoice_no AS InvoiceNo, country AS Country, customer_id AS CustomerID,
       epoch_ms(invoice_ts) AS InvoiceDate, items AS Items, stock_codes AS StockCode2,
       CAST(total_price AS DOUBLE) AS TotalPrice,
       CASE WHEN merchant IS NULL THEN MAP {{}}::MAP(VARCHAR, VARCHAR) ELSE map_from_entries(list_filter([
           {{'key': 'merchantStreetAddress', 'value': merchant.street}},
           {{'key': 'merchantCity', 'value': merchant.city}},
           {{'key': 'merchantState', 'value': merchant.state}},
           {{'key': 'merchantPostalCode', 'value': merchant.postal_code}},
           {{'key': 'visaMerchantName', 'value': merchant.name}},
           {{'key': 'merchantCategoryCodeDesc', 'value': merchant.category}},
           {{'key': 'primaryMerchantCategoryCode', 'value': merchant.category_code}}],
           lambda e: e.value IS NOT NULL)) END AS visaStoreId,
       postal_prefix AS merchantPostalCode,
       CASE WHEN lat IS NOT NULL AND lon IS NOT NULL
            THEN CAST(lat AS VARCHAR) || ',' || CAST(lon AS VARCHAR) END AS latLong
FROM ({geo_sql.LOCATED_INVOICES_SQL})
"""
