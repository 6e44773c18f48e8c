"""Merchants of the same category near each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.operators.geo import POSTAL_CENTROIDS_SQL
from tillsight.operators.merchants import MERCHANTS_SQL

EARTH_RADIUS_MILES = 3958.8
SPOT = ["category", "lat", "lon"]


def great_circle_miles(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Distance along the sphere; the same in both directions and 0 between equal points."""
    across = F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * F.pow(F.sin(F.radians(other_lon - lon) / 2), F.lit(2.0))
    half = F.pow(F.sin(F.radians(other_lat - lat) / 2), F.lit(2.0)) + across
    return 2 * EARTH_RADIUS_MILES * F.asin(F.least(F.lit(1.0), F.sqrt(half)))


def near_places(places: DataFrame, reach: float) -> DataFrame:
    """``lat, lon, other_lat, other_lon, miles`` of different places at most ``reach`` miles apart.

    Places fall into cubes a little wider than ``reach``, laid through the whole
    globe, so near ones lie in the same or a neighbouring cube, also at the poles
    and across the 180th meridian.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    point = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    cubes = places.withColumns({axis: F.floor(at * (EARTH_RADIUS_MILES / (reach * 1.001))) for axis, at in point.items()})
    around = cubes
    for axis in point:
        around = around.withColumn("_step", F.explode(F.array(*map(F.lit, (-1, 0, 1))))).withColumn(axis, F.col(axis) + F.col("_step")).drop("_step")
    others = cubes.withColumnsRenamed({"lat": "other_lat", "lon": "other_lon"})
    miles = great_circle_miles(F.col("lat"), F.col("lon"), F.col("other_lat"), F.col("other_lon"))
    apart = (F.col("lat") != F.col("other_lat")) | (F.col("lon") != F.col("other_lon"))
    pairs = around.join(others, list(point)).where(apart).withColumn("miles", miles)
    return pairs.where(F.col("miles") <= reach).select("lat", "lon", "other_lat", "other_lon", "miles")


def nearby_competitors(stores: DataFrame, reach: float = 10.0) -> DataFrame:
    """Per placed store: how many others of its category are within ``reach`` miles, and the nearest.

    ``stores`` has ``store_id, merchant, lat, lon``; those without valid
    coordinates take no part.  Stores of one category at one place are counted
    first, so only places meet each other, of which there are no more than postal
    codes.  Equally near stores are told apart by their id.  A store without a
    category has no competitors.
    """
    placed = stores.where(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)).select(
        "store_id", F.col("merchant")["category"].alias("category"), "lat", "lon"
    )
    spots = placed.where("category is not null").groupBy(*SPOT).agg(F.count("*").alias("here"), F.min("store_id").alias("first"))
    # The first store of a place has the second one as its neighbour there.
    second = placed.join(spots, SPOT).where(F.col("store_id") > F.col("first")).groupBy(*SPOT).agg(F.min("store_id").alias("second"))
    others = spots.select("category", F.col("lat").alias("other_lat"), F.col("lon").alias("other_lon"), F.col("here").alias("there"), F.col("first").alias("other"))
    near = near_places(spots.select("lat", "lon").distinct(), reach)
    around = spots.select(*SPOT).join(near, ["lat", "lon"]).join(others, ["category", "other_lat", "other_lon"]).groupBy(*SPOT).agg(
        F.sum("there").alias("there"), F.min(F.struct("miles", F.col("other").alias("store_id"))).alias("away")
    )
    known = placed.join(spots.join(second, SPOT, "left").join(around, SPOT, "left"), SPOT, "left")
    beside = F.when(F.col("store_id") == F.col("first"), F.col("second")).otherwise(F.col("first"))
    nearest = F.least(F.when(F.col("here") > 1, F.struct(F.lit(0.0).alias("miles"), beside.alias("store_id"))), F.col("away"))
    return known.withColumn("_nearest", nearest).select(
        "store_id",
        (F.coalesce("here", F.lit(1)) - 1 + F.coalesce("there", F.lit(0))).alias("competitors"),
        F.col("_nearest")["store_id"].alias("nearest_store_id"),
        F.col("_nearest")["miles"].alias("nearest_miles"),
    )


# Compares all pairs of merchants of a category.
NEARBY_COMPETITORS_SQL = f"""
WITH placed AS (
    SELECT store_id, category, lat, lon
    FROM ({MERCHANTS_SQL}) AS m JOIN ({POSTAL_CENTROIDS_SQL}) AS c ON c.postal_prefix = split_part(m.postal_code, '-', 1)
    WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180)
, pairs AS (
    SELECT a.store_id, b.store_id AS other,
           2 * {EARTH_RADIUS_MILES} * asin(least(1, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS miles
    FROM placed AS a JOIN placed AS b ON a.category = b.category AND a.store_id <> b.store_id)
, near AS (SELECT store_id, count(*) AS competitors, min({{'miles': miles, 'other': other}}) AS nearest FROM pairs WHERE miles <= 10 GROUP BY store_id)
SELECT store_id, coalesce(competitors, 0) AS competitors, nearest.other AS nearest_store_id, nearest.miles AS nearest_miles
FROM placed LEFT JOIN near USING (store_id)
"""
