"""Postal centroids, merchant and coordinate lookups, and map cells.

Lookups are left joins of invoices to a store-level dimension.  The postal
centroids (a fixed-size file) are joined to the merchants, not to the
invoices, so the invoices meet one combined store dimension in one join.
Invoices without a store cannot match; their NULL key is spread over many
shuffle partitions instead of landing in one, and adaptive execution splits
the partitions of the few very busy stores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.formatting import lat_lon_text
from tillsight.functions.geohash import geohash
from tillsight.functions.parsing import parse_coordinate
from tillsight.operators.invoices import ROLLUP_INVOICES_SQL
from tillsight.operators.merchants import MERCHANTS_SQL, merchant_struct, postal_prefix

# Number of distinct values NULL join keys are spread over.
NULL_KEY_SPREAD = 1024


def postal_centroids(postal_lines: DataFrame) -> DataFrame:
    """One coordinate pair per postal code; the line with the largest line_no wins.

    Codes are exact text (leading zeros matter); coordinates are trimmed of
    surrounding white space and read as numbers, NULL when not a number.
    Lines with a NULL code give no row.
    """
    point = F.struct(parse_coordinate("lat").alias("lat"), parse_coordinate("lon").alias("lon"))
    return (
        postal_lines.where(F.col("code").isNotNull())
        .groupBy(F.col("code").alias("postal_prefix"))
        .agg(F.max_by(point, F.col("line_no")).alias("_p"))
        .select("postal_prefix", F.col("_p")["lat"].alias("lat"), F.col("_p")["lon"].alias("lon"))
    )


def store_locations(merchants: DataFrame, centroids: DataFrame) -> DataFrame:
    """Per store: the merchant struct, its postal prefix and the prefix's centroid."""
    located = merchants.select(
        "store_id",
        merchant_struct().alias("merchant"),
        postal_prefix("postal_code").alias("postal_prefix"),
    )
    return located.join(centroids, "postal_prefix", "left").select(
        "store_id", "merchant", "postal_prefix", "lat", "lon"
    )


def _spread_key(key: Column, salt_source: Column) -> Column:
    """The key itself, or for NULL a value no dimension row holds, spread by hash."""
    filler = F.concat(F.lit("\u0000"), F.pmod(F.xxhash64(salt_source), F.lit(NULL_KEY_SPREAD)).cast("string"))
    return F.coalesce(key, filler)


def left_lookup(facts: DataFrame, dim: DataFrame, key: str, salt_col: str) -> DataFrame:
    """``facts LEFT JOIN dim USING (key)`` keeping every fact row exactly once.

    ``dim`` must hold one row per non-NULL key.  NULL keys of the facts are
    replaced, for the join only, by values spread over ``NULL_KEY_SPREAD``
    partitions (from ``salt_col``), which match nothing.
    """
    join_key = "_lookup_key"
    keyed = facts.withColumn(join_key, _spread_key(F.col(key), F.col(salt_col)))
    dim_keyed = dim.withColumnRenamed(key, join_key)
    return keyed.join(dim_keyed, join_key, "left").drop(join_key)


def enrich_merchants(invoices: DataFrame, merchants: DataFrame) -> DataFrame:
    """Each invoice with the ``merchant`` struct of its first store id, NULL when unknown."""
    dim = merchants.select("store_id", merchant_struct().alias("merchant"))
    return left_lookup(invoices, dim, "store_id", "invoice_no")


def locate_invoices(invoices: DataFrame, stores: DataFrame) -> DataFrame:
    """Each invoice with merchant, postal_prefix, lat and lon from ``store_locations``."""
    return left_lookup(invoices, stores, "store_id", "invoice_no")


def geocode(enriched: DataFrame, centroids: DataFrame) -> DataFrame:
    """Invoices carrying a ``merchant`` struct, with postal_prefix, lat and lon added."""
    with_prefix = enriched.withColumn("postal_prefix", postal_prefix(F.col("merchant")["postal_code"]))
    return with_prefix.join(centroids, "postal_prefix", "left")


MISS_REASONS = ("no_store", "unknown_store", "no_postal_code", "unknown_postal_code", "located")


def miss_reason() -> Column:
    """Why an invoice is or is not on the map, the first reason that applies."""
    return (
        F.when(F.col("store_id").isNull(), "no_store")
        .when(F.col("merchant").isNull(), "unknown_store")
        .when(F.col("merchant")["postal_code"].isNull(), "no_postal_code")
        .when(F.col("lat").isNull() | F.col("lon").isNull(), "unknown_postal_code")
        .otherwise("located")
    )


def geocode_miss_reasons(located: DataFrame) -> DataFrame:
    """Invoice counts per reason, for reasons with at least one invoice."""
    return located.groupBy(miss_reason().alias("reason")).agg(F.count(F.lit(1)).alias("invoices"))


def format_locations(located: DataFrame) -> DataFrame:
    """invoice_no and its ``'lat,lon'`` text, NULL when not located."""
    return located.select("invoice_no", lat_lon_text("lat", "lon").alias("location"))


def bounding_box_condition(south: float, west: float, north: float, east: float,
                           lat: str = "lat", lon: str = "lon") -> Column:
    """Inclusive viewport predicate; ``west > east`` means the box crosses the antimeridian."""
    lat_ok = F.col(lat).between(south, north)
    if west <= east:
        lon_ok = F.col(lon).between(west, east)
    else:
        lon_ok = (F.col(lon) >= west) | (F.col(lon) <= east)
    return lat_ok & lon_ok


def in_bounding_box(south: float, west: float, north: float, east: float,
                    lat: str = "lat", lon: str = "lon") -> Column:
    """The viewport test as a flag; NULL coordinates are outside."""
    return F.coalesce(bounding_box_condition(south, west, north, east, lat, lon), F.lit(False))


def filter_bounding_box(df: DataFrame, south: float, west: float, north: float, east: float) -> DataFrame:
    """Rows whose (lat, lon) lies inside the viewport; NULL coordinates never pass.

    A plain predicate, so over a stored table the bounds reach the scan.
    """
    return df.where(bounding_box_condition(south, west, north, east))


def geohash_grid(points: DataFrame, precision: int = 3, count_name: str = "points") -> DataFrame:
    """Count and centroid of the located rows per geohash cell."""
    located = points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return located.groupBy(geohash("lat", "lon", precision).alias("cell")).agg(
        F.count(F.lit(1)).alias(count_name),
        F.avg("lat").alias("centroid_lat"),
        F.avg("lon").alias("centroid_lon"),
    )


__all__ = [
    "enrich_merchants",
    "filter_bounding_box",
    "format_locations",
    "geocode",
    "geocode_miss_reasons",
    "geohash_grid",
    "in_bounding_box",
    "left_lookup",
    "locate_invoices",
    "miss_reason",
    "postal_centroids",
    "store_locations",
]


# Reference SQL (DuckDB, over the landed tables).
POSTAL_CENTROIDS_SQL = r"""
SELECT code AS postal_prefix,
       CASE WHEN regexp_matches(lat_text, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
            THEN TRY_CAST(lat_text AS DOUBLE) END AS lat,
       CASE WHEN regexp_matches(lon_text, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
            THEN TRY_CAST(lon_text AS DOUBLE) END AS lon
FROM (SELECT line_no, code,
             regexp_replace(lat, '^\s+|\s+$', '', 'g') AS lat_text,
             regexp_replace(lon, '^\s+|\s+$', '', 'g') AS lon_text
      FROM postal_codes WHERE code IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY code ORDER BY line_no DESC) = 1
"""


LOCATED_INVOICES_SQL = f"""
SELECT i.*,
       CASE WHEN m.store_id IS NOT NULL THEN
            {{'street': m.street, 'city': m.city, 'state': m.state, 'postal_code': m.postal_code,
              'name': m.name, 'category': m.category, 'category_code': m.category_code}} END AS merchant,
       split_part(m.postal_code, '-', 1) AS postal_prefix, c.lat, c.lon
FROM ({ROLLUP_INVOICES_SQL}) AS i
LEFT JOIN ({MERCHANTS_SQL}) AS m ON i.store_id = m.store_id
LEFT JOIN ({POSTAL_CENTROIDS_SQL}) AS c ON c.postal_prefix = split_part(m.postal_code, '-', 1)
"""

ENRICH_MERCHANTS_SQL = f"SELECT invoice_no, store_id, merchant FROM ({LOCATED_INVOICES_SQL})"

GEOCODE_INVOICES_SQL = f"SELECT invoice_no, postal_prefix, lat, lon FROM ({LOCATED_INVOICES_SQL})"

GEOCODE_MISS_REASONS_SQL = f"""
SELECT reason, count(*) AS invoices FROM (
    SELECT CASE WHEN store_id IS NULL THEN 'no_store'
                WHEN merchant IS NULL THEN 'unknown_store'
                WHEN merchant.postal_code IS NULL THEN 'no_postal_code'
                WHEN lat IS NULL OR lon IS NULL THEN 'unknown_postal_code'
                ELSE 'located' END AS reason
    FROM ({LOCATED_INVOICES_SQL})
) GROUP BY reason
"""

FORMAT_LOCATIONS_SQL = f"""
SELECT invoice_no,
       CASE WHEN lat IS NOT NULL AND lon IS NOT NULL
            THEN CAST(lat AS VARCHAR) || ',' || CAST(lon AS VARCHAR) END AS location
FROM ({LOCATED_INVOICES_SQL})
"""

FILTER_BOUNDING_BOX_SQL = f"""
SELECT invoice_no, postal_prefix, lat, lon FROM ({LOCATED_INVOICES_SQL})
WHERE lat BETWEEN 30 AND 45 AND lon BETWEEN -100 AND -70
"""
