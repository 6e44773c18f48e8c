"""Global order of a table: row numbers and prefix sums without one big task."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.session import store_for_reuse


def with_row_keys(rows: DataFrame) -> DataFrame:
    """``rows`` with a key of its own for each in ``_row``, by which results find their row whatever its id.

    In a Parquet table as read, a row's file and place there are its key.  Any
    other table is first stored with numbers.
    """
    if rows._jdf.queryExecution().analyzed().nodeName() == "LogicalRelation":
        try:
            return rows.select("*", F.struct(F.xxhash64("_metadata.file_path").alias("file"), "_metadata.row_index").alias("_row"))
        except AnalysisException:  # not from Parquet files
            pass
    return store_for_reuse(rows.withColumn("_row", F.monotonically_increasing_id()), "keyed-rows")


def in_global_order(rows: DataFrame, order_by: list[str], amount: str | None = None) -> DataFrame:
    """``rows`` with ``row_index`` (from 0) and, for ``amount``, its sum over all earlier rows.

    Rows are range-partitioned by ``order_by`` and stored once, so that totals
    and running sums see the same partitions even if executors are lost.  Each
    row's position is its place within the partition plus the totals of the
    partitions before it; only those totals, one row per partition, meet in
    one task.  Rows that tie in ``order_by`` take neighbouring places.  Nulls
    sort first.  The sum is in column ``before``.
    """
    value = F.col(amount) if amount else F.lit(1)
    dealt = store_for_reuse(
        rows.repartitionByRange(*order_by).withColumn("_part", F.spark_partition_id()),
        "ordered-rows",
    )
    totals = dealt.groupBy("_part").agg(F.count("*").alias("_rows"), F.sum(value).alias("_amount"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"),
        F.coalesce(F.sum("_amount").over(earlier), F.lit(0)).alias("_amount_before"),
    )
    within = Window.partitionBy("_part").orderBy(*order_by)
    so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = dealt.join(F.broadcast(offsets), "_part").withColumn(
        "row_index", F.col("_rows_before") + F.row_number().over(within) - 1
    )
    if amount:
        placed = placed.withColumn(
            "before", F.col("_amount_before") + F.sum(value).over(so_far) - value
        )
    return placed.drop("_part", "_rows_before", "_amount_before")
