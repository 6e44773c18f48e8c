"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.session import store_for_reuse


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a``, ``b``); a component is its least node.

    Two alternating steps hang each node's neighbours on their least one until
    every component is a star: first the larger neighbours of each node, then
    the smaller ones.  Each step is one aggregate and one join on keys, whose
    busy nodes adaptive execution can split.  The number of links never grows,
    and long chains shrink by a constant factor a round.  Loops and repeated
    links are allowed; an empty list gives no rows.
    """
    stars = _stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    seen = None
    while (state := _fingerprint(stars)) != seen:
        seen = state
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")
        stars = _stored(smaller.unionByName(least.select("a", F.col("least").alias("b"))))
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _stored(links: DataFrame) -> DataFrame:
    return store_for_reuse(links.distinct(), "links")


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
