"""How a store's revenue compares with that of its merchant category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.operators.aggregations import money_sum
from tillsight.operators.geo import LOCATED_INVOICES_SQL
from tillsight.session import store_for_reuse


def benchmark_stores(located: DataFrame) -> DataFrame:
    """Per store: invoices and revenue, with its category's number of stores, median revenue and the store's rank.

    Invoices without a number, or whose merchant has no category, do not count.
    Stores of equal revenue share a rank.  Stores are sorted over all tasks, and
    a category that fills several is ranked in each; the numbers of its stores in
    earlier tasks are then added.
    """
    numbered = located.where(F.col("invoice_no").isNotNull() & F.col("merchant")["category"].isNotNull())
    stores = numbered.groupBy("store_id").agg(
        F.max(F.col("merchant")["category"]).alias("category"), F.count("*").alias("invoices"), money_sum("total_price").alias("revenue")
    )
    dealt = stores.repartitionByRange("category", F.col("revenue").desc()).withColumn("_part", F.spark_partition_id())
    dealt = store_for_reuse(dealt, "stores-by-revenue")

    by_part = Window.partitionBy("category").orderBy("_part")
    counts = dealt.groupBy("category", "_part").agg(F.count("*").alias("_here")).select(
        "category",
        "_part",
        (F.sum("_here").over(by_part) - F.col("_here")).alias("_earlier"),
        F.sum("_here").over(Window.partitionBy("category")).alias("category_stores"),
    )
    within = Window.partitionBy("category", "_part").orderBy(F.col("revenue").desc())
    ranked = dealt.join(counts, ["category", "_part"]).withColumns({
        "revenue_rank": F.col("_earlier") + F.rank().over(within),
        "_place": F.col("_earlier") + F.row_number().over(within),
    })
    # One place in the middle of an odd number of stores, two of an even one.
    middle = F.abs(2 * F.col("_place") - F.col("category_stores") - 1) <= 1
    medians = ranked.where(middle).groupBy("category").agg(F.avg(F.col("revenue").cast("double")).alias("median_revenue"))
    return ranked.join(medians, "category").select(
        "store_id", "category", "invoices", "revenue", "category_stores", "median_revenue", "revenue_rank"
    )


BENCHMARK_STORES_SQL = f"""
WITH stores AS (
    SELECT store_id, merchant.category AS category, count(*) AS invoices, CAST(coalesce(sum(total_price), 0) AS DECIMAL(38,4)) AS revenue
    FROM ({LOCATED_INVOICES_SQL}) WHERE invoice_no IS NOT NULL AND merchant.category IS NOT NULL GROUP BY 1, 2)
SELECT *, count(*) OVER (PARTITION BY category) AS category_stores, median(CAST(revenue AS DOUBLE)) OVER (PARTITION BY category) AS median_revenue,
       rank() OVER (PARTITION BY category ORDER BY revenue DESC) AS revenue_rank
FROM stores
"""
