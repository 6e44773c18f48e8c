"""Customer segments by how recently, how often and for how much customers bought."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.calendar import epoch_day
from tillsight.operators.aggregations import keyword_ok
from tillsight.schemas import MONEY
from tillsight.session import store_for_reuse

SEGMENTS = 4
#: Clusterings tried from different starts; the one with the least error counts.
STARTS = 8
FEATURES = ("recency", "frequency", "value")


def customer_activity(invoices: DataFrame) -> DataFrame:
    """``customer_id, recency_days, invoices, spending`` of every customer with a dated invoice.

    ``recency_days`` counts UTC days from a customer's latest invoice to the latest of all.
    """
    customers = invoices.where(keyword_ok("customer_id")).groupBy("customer_id").agg(
        epoch_day(F.max("invoice_ts")).alias("last_day"),
        F.count(F.lit(1)).alias("invoices"),
        F.coalesce(F.sum("total_price"), F.lit(0)).cast(MONEY).alias("spending"),
    )
    customers = store_for_reuse(customers.where("last_day is not null"), "customer-activity")
    latest = customers.agg(F.max("last_day")).first()[0]
    return customers.select("customer_id", (F.lit(latest) - F.col("last_day")).cast("bigint").alias("recency_days"), "invoices", "spending")


def _scaled(value: Column, mean: float, deviation: float) -> Column:
    return (value - mean) / deviation if deviation else F.lit(0.0)


def segment_customers(activity: DataFrame, segments: int = SEGMENTS, starts: int = STARTS) -> DataFrame:
    """``activity`` with ``segment``: customers of similar behaviour share a number, 1 for those who spend most on average.

    Recency and the logarithms of invoices and spending, each scaled to the
    same spread, are clustered by k-means from several starts, and the
    clustering with the least squared error is kept.  Customers with equal
    figures share a segment.  There are fewer segments only if there are fewer
    different customers.  No customers give no rows.
    """
    spent = F.greatest(F.col("spending").cast("double"), F.lit(0.0))
    raw = (F.col("recency_days").cast("double"), F.log1p(F.col("invoices").cast("double")), F.log1p(spent))
    named = activity.withColumns(dict(zip(FEATURES, raw)))
    facts = named.agg(*[f(name) for name in FEATURES for f in (F.mean, F.stddev_pop)]).first()
    scaled = [_scaled(F.col(name), facts[2 * i], facts[2 * i + 1]) for i, name in enumerate(FEATURES)]
    points = store_for_reuse(named.select(*activity.columns, F.array(*scaled).alias("point")), "customer-points")
    different = points.select("point").distinct().limit(segments + 1).collect()
    if len(different) <= segments:
        clustered = points.withColumn("cluster", F.array_position(F.array(*[F.array(*map(F.lit, r["point"])) for r in different]), F.col("point")) if different else F.lit(1))
    else:
        vectors = points.withColumn("features", array_to_vector("point"))
        fits = [KMeans(k=segments, seed=seed, maxIter=100, tol=1e-5, predictionCol="cluster").fit(vectors) for seed in range(starts)]
        best = min(fits, key=lambda fit: (-sum(size > 0 for size in fit.summary.clusterSizes), fit.summary.trainingCost))
        clustered = best.transform(vectors)
    clustered = store_for_reuse(clustered.select(*activity.columns, "cluster"), "customer-clusters")
    spending = clustered.groupBy("cluster").agg(F.avg("spending").alias("average"))
    numbered = spending.select("cluster", F.row_number().over(Window.orderBy(F.desc("average"), "cluster")).cast("bigint").alias("segment"))
    return clustered.join(F.broadcast(numbered), "cluster").select(*activity.columns, "segment")
