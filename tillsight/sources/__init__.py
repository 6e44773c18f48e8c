"""Declared-schema readers of landed tables and files, and table writers."""
from tillsight.sources.tables import (
    Tables,
    read_merchant_response_table,
    read_postal_code_table,
    read_queue_poll_table,
    read_sales_export,
    table_path,
)

__all__ = [
    "Tables",
    "read_merchant_response_table",
    "read_postal_code_table",
    "read_queue_poll_table",
    "read_sales_export",
    "table_path",
]
