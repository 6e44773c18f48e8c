"""The merchant dimension, built from landed merchant-lookup answers.

The original import called the lookup service once per invoice; here each
answer is landed once and parsed by ``from_json`` under a declared schema.
A body that is not JSON, is JSON ``null`` or holds no match simply gives no
merchant.  The newest usable answer per store wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.calendar import utc_instant
from tillsight.functions.parsing import parse_json_object
from tillsight.schemas import MERCHANT_BODY_SCHEMA, MERCHANT_DOCUMENT_KEYS, MERCHANT_FIELDS


def _matches(body: Column) -> Column:
    return parse_json_object(body, MERCHANT_BODY_SCHEMA)["merchantSearchServiceResponse"]["response"]


def usable_responses(responses: DataFrame) -> DataFrame:
    """Answers whose body is a JSON object with at least one match.

    Adds ``_first``: the first match's responseValues.
    """
    parsed = responses.select("store_id", "fetched_at", "body", _matches(F.col("body")).alias("_matches"))
    return parsed.where(F.size("_matches") >= 1).select(
        "store_id", "fetched_at", "body", F.get("_matches", 0)["responseValues"].alias("_first")
    )


def _details(first: Column) -> Column:
    """The seven attributes of a first match as one struct."""
    return F.struct(
        first["merchantStreetAddress"].alias("street"),
        first["merchantCity"].alias("city"),
        first["merchantState"].alias("state"),
        first["merchantPostalCode"].alias("postal_code"),
        first["visaMerchantName"].alias("name"),
        F.get(first["merchantCategoryCodeDesc"], 0).alias("category"),
        first["primaryMerchantCategoryCode"].alias("category_code"),
    )


def parse_merchants(responses: DataFrame) -> DataFrame:
    """One row per store with a usable answer, from its newest one.

    Columns: store_id, street, city, state, postal_code, name, category
    (first category description), category_code.  Copies of one answer that
    landed twice are one; equal fetch times are broken by the body text so
    the pick is deterministic.
    """
    newest = usable_responses(responses).groupBy("store_id").agg(
        F.max_by(_details(F.col("_first")), F.struct("fetched_at", "body")).alias("_m")
    )
    return newest.select("store_id", *[F.col("_m")[f].alias(f) for f in MERCHANT_FIELDS])


def merchant_history(responses: DataFrame) -> DataFrame:
    """Every version of each store's details, with ``valid_from`` and ``valid_to``.

    Neighbouring answers with the same details are one version, valid until the
    next one begins; a store's last version has no end.  Of answers fetched at
    the same moment the one with the last body counts, as in ``parse_merchants``,
    so the open version always equals the store's row there.
    """
    answers = usable_responses(responses).groupBy("store_id", "fetched_at").agg(F.max_by(_details(F.col("_first")), "body").alias("_m"))
    by_time = Window.partitionBy("store_id").orderBy("fetched_at")
    same = F.lag("_m").over(by_time).eqNullSafe(F.col("_m"))
    versions = answers.withColumn("_same", same).where("not _same").withColumnRenamed("fetched_at", "valid_from")
    until = F.lead("valid_from").over(Window.partitionBy("store_id").orderBy("valid_from"))
    return versions.select("store_id", "valid_from", until.alias("valid_to"), *[F.col("_m")[f].alias(f) for f in MERCHANT_FIELDS])


def merchant_struct(prefix: str = "") -> Column:
    """The seven attributes of a merchant row as one struct column."""
    return F.struct(*[F.col(f"{prefix}{f}").alias(f) for f in MERCHANT_FIELDS])


def attribute_map(merchant: Column) -> Column:
    """The attributes of a merchant struct as a map under the original names.

    A key is present only when its value is non-NULL; a NULL merchant gives
    an empty map.
    """
    entries = F.array(
        *[
            F.struct(F.lit(key).alias("key"), merchant[field].alias("value"))
            for field, key in MERCHANT_DOCUMENT_KEYS.items()
        ]
    )
    present = F.filter(entries, lambda e: e["value"].isNotNull())
    return F.coalesce(F.map_from_entries(present), F.create_map().cast("map<string,string>"))


def merchant_attribute_maps(merchants: DataFrame) -> DataFrame:
    """store_id and its non-NULL attributes as a map under the original names."""
    return merchants.select("store_id", attribute_map(merchant_struct()).alias("attributes"))


def postal_prefix(postal_code: Column | str) -> Column:
    """The postal code up to its first '-', the whole code without one; NULL stays NULL."""
    code = F.col(postal_code) if isinstance(postal_code, str) else postal_code
    return F.substring_index(code, "-", 1)


def postal_prefixes(merchants: DataFrame) -> DataFrame:
    """store_id and the centroid lookup key of its postal code."""
    return merchants.select("store_id", postal_prefix("postal_code").alias("postal_prefix"))


def lookup_request(store_id: Column, message_id: Column | None = None,
                   sent_at: Column | None = None) -> Column:
    """The JSON request body asking the lookup service for one store.

    Every leaf is text.  ``message_id`` defaults to a new random UUID per row
    and ``sent_at`` to the run's local date-time in ISO form.
    """
    message_id = F.expr("uuid()") if message_id is None else message_id
    sent_at = (
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSS") if sent_at is None else sent_at
    )
    body = F.struct(
        F.struct(store_id.alias("visaStoreId")).alias("searchAttrList"),
        F.array(F.lit("GNSTANDARD")).alias("responseAttrList"),
        F.struct(
            F.lit("5").alias("maxRecords"),
            F.lit("true").alias("matchIndicators"),
            F.lit("true").alias("matchScore"),
        ).alias("searchOptions"),
        F.struct(
            message_id.alias("requestMessageId"),
            F.lit("0").alias("startIndex"),
            sent_at.alias("messageDateTime"),
        ).alias("header"),
    )
    return F.to_json(body)


def merchant_lookup_requests(lines: DataFrame, responses: DataFrame) -> DataFrame:
    """One request per store seen in sales without a usable answer yet.

    Stores whose answers all failed are asked again; a store named on many
    lines is asked once.
    """
    stores = lines.select("store_id").where(F.col("store_id").isNotNull()).distinct()
    answered = usable_responses(responses).select("store_id").distinct()
    missing = stores.join(answered, "store_id", "left_anti")
    return missing.select("store_id", lookup_request(F.col("store_id")).alias("request"))


def merchant_answer_freshness(lines: DataFrame, responses: DataFrame, as_of: str | None = None, max_age_days: int = 90) -> DataFrame:
    """Age of each store's newest usable answer, and whether to ask for it again.

    Stores are those named in sales.  Ages count whole days up to ``as_of``, a
    UTC time, or the latest answer of any store; later answers are ignored.
    """
    now = responses.agg(F.max("fetched_at")).scalar() if as_of is None else F.lit(utc_instant(as_of))
    usable = usable_responses(responses).where(F.col("fetched_at") <= now)
    newest = usable.groupBy("store_id").agg(F.max("fetched_at").alias("answered_at"))
    stores = lines.select("store_id").where("store_id is not null").distinct()
    aged = stores.join(newest, "store_id", "left").withColumn(
        "age_days", F.floor((F.unix_micros(now) - F.unix_micros("answered_at")) / 86_400_000_000)
    )
    return aged.withColumn("needs_lookup", F.coalesce(F.col("age_days") >= max_age_days, F.lit(True)))


# Reference SQL (DuckDB, over the landed ``merchant_responses`` table).
USABLE_RESPONSES_SQL = """
SELECT store_id, fetched_at, body,
       json_extract(matches, '$[0].responseValues') AS first_values
FROM (SELECT store_id, fetched_at, body,
             CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                  THEN json_extract(body, '$.merchantSearchServiceResponse.response') END AS matches
      FROM merchant_responses)
WHERE json_type(matches) = 'ARRAY' AND json_array_length(matches) >= 1
"""

MERCHANTS_SQL = f"""
SELECT store_id,
       json_extract_string(first_values, '$.merchantStreetAddress') AS street,
       json_extract_string(first_values, '$.merchantCity') AS city,
       json_extract_string(first_values, '$.merchantState') AS state,
       json_extract_string(first_values, '$.merchantPostalCode') AS postal_code,
       json_extract_string(first_values, '$.visaMerchantName') AS name,
       json_extract_string(first_values, '$.merchantCategoryCodeDesc[0]') AS category,
       json_extract_string(first_values, '$.primaryMerchantCategoryCode') AS category_code
FROM ({USABLE_RESPONSES_SQL})
QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY fetched_at DESC, body DESC) = 1
"""

MERCHANT_HISTORY_SQL = f"""
WITH answers AS (
    SELECT store_id, fetched_at, [json_extract_string(first_values, '$.merchantStreetAddress'), json_extract_string(first_values, '$.merchantCity'),
           json_extract_string(first_values, '$.merchantState'), json_extract_string(first_values, '$.merchantPostalCode'),
           json_extract_string(first_values, '$.visaMerchantName'), json_extract_string(first_values, '$.merchantCategoryCodeDesc[0]'),
           json_extract_string(first_values, '$.primaryMerchantCategoryCode')] AS details
    FROM ({USABLE_RESPONSES_SQL})
    QUALIFY row_number() OVER (PARTITION BY store_id, fetched_at ORDER BY body DESC) = 1)
, versions AS (
    SELECT * FROM answers
    QUALIFY lag(details) OVER (PARTITION BY store_id ORDER BY fetched_at) IS DISTINCT FROM details)
SELECT store_id, fetched_at AS valid_from, lead(fetched_at) OVER (PARTITION BY store_id ORDER BY fetched_at) AS valid_to,
       details[1] AS street, details[2] AS city, details[3] AS state, details[4] AS postal_code,
       details[5] AS name, details[6] AS category, details[7] AS category_code
FROM versions
"""

MERCHANT_ATTRIBUTE_MAPS_SQL = f"""
SELECT store_id, map_from_entries(list_filter([
           {{'key': 'merchantStreetAddress', 'value': street}},
           {{'key': 'merchantCity', 'value': city}},
           {{'key': 'merchantState', 'value': state}},
           {{'key': 'merchantPostalCode', 'value': postal_code}},
           {{'key': 'visaMerchantName', 'value': name}},
           {{'key': 'merchantCategoryCodeDesc', 'value': category}},
           {{'key': 'primaryMerchantCategoryCode', 'value': category_code}}],
           lambda e: e.value IS NOT NULL)) AS attributes
FROM ({MERCHANTS_SQL})
"""

POSTAL_PREFIXES_SQL = f"SELECT store_id, split_part(postal_code, '-', 1) AS postal_prefix FROM ({MERCHANTS_SQL})"

MERCHANT_ANSWER_FRESHNESS_SQL = f"""
WITH newest AS (SELECT store_id, max(fetched_at) AS answered_at FROM ({USABLE_RESPONSES_SQL}) GROUP BY store_id)
, aged AS (SELECT s.store_id, answered_at,
                  ((SELECT epoch_us(max(fetched_at)) FROM merchant_responses) - epoch_us(answered_at)) // 86400000000 AS age_days
           FROM (SELECT DISTINCT store_id FROM sales_export WHERE store_id IS NOT NULL) AS s LEFT JOIN newest USING (store_id))
SELECT *, coalesce(age_days >= 90, true) AS needs_lookup FROM aged
"""
