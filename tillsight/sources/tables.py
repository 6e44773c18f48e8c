"""Readers for the landed tables (Parquet) under a tables folder.

A tables folder holds one Parquet dataset per table, named
``<table>.parquet``.  Readers select the declared columns by position and
cast them to the declared types, so a renamed column cannot shift fields and
only the needed columns reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _by_position(df: DataFrame, schema: T.StructType) -> DataFrame:
    if len(df.columns) < len(schema.fields):
        raise ValueError(
            f"expected at least {len(schema.fields)} columns, found {len(df.columns)}"
        )
    return df.select(
        [
            F.col(f"`{src}`").cast(field.dataType).alias(field.name)
            for src, field in zip(df.columns, schema.fields)
        ]
    )


def read_sales_export(spark: SparkSession, path: str) -> DataFrame:
    """The landed sales export: line_no, source_file and the nine text fields."""
    return _by_position(spark.read.parquet(path), schemas.SALES_EXPORT_SCHEMA)


def read_merchant_response_table(spark: SparkSession, path: str) -> DataFrame:
    """Landed merchant-lookup answers: store_id, fetched_at, http_status, body."""
    return _by_position(spark.read.parquet(path), schemas.MERCHANT_RESPONSE_SCHEMA)


def read_queue_poll_table(spark: SparkSession, path: str) -> DataFrame:
    """Landed queue polls: poll_id, polled_at, landed_at, body."""
    return _by_position(spark.read.parquet(path), schemas.QUEUE_POLL_SCHEMA)


POSTAL_LINE_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType(), False)] + schemas.POSTAL_FILE_SCHEMA.fields
)


def read_postal_code_table(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the postal centroid file: line_no, code, lat, lon as text."""
    return _by_position(spark.read.parquet(path), POSTAL_LINE_SCHEMA)


class Tables:
    """The landed tables of one tables folder, read lazily by name."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir.rstrip("/")

    def path(self, name: str) -> str:
        return table_path(self.tables_dir, name)

    def sales_export(self) -> DataFrame:
        return read_sales_export(self.spark, self.path("sales_export"))

    def merchant_responses(self) -> DataFrame:
        return read_merchant_response_table(self.spark, self.path("merchant_responses"))

    def queue_polls(self) -> DataFrame:
        return read_queue_poll_table(self.spark, self.path("queue_polls"))

    def postal_codes(self) -> DataFrame:
        return read_postal_code_table(self.spark, self.path("postal_codes"))
