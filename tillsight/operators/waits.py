"""Queue wait-time polls flattened into samples, and the average-wait panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.formatting import band
from tillsight.functions.parsing import parse_json_object, parse_wait
from tillsight.operators.aggregations import top_k
from tillsight.schemas import QUEUE_BODY_SCHEMA

# A wait given as a JSON number; it is put in quotes so that parsing keeps it as written.
BARE_WAIT_PATTERN = r'("waitTime"\s*:\s*)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}])'
RED_WAIT = 500


def explode_queue_entries(polls: DataFrame) -> DataFrame:
    """One row per element of each poll's ``responseData.merchantList``, untyped.

    Columns: poll_id, polled_at, position (from 0), name and wait_text, a
    JSON number kept as written.  Bodies that are NULL, not JSON or without
    the list give no rows; a poll that landed twice gives its entries twice.
    """
    as_text = F.regexp_replace("body", BARE_WAIT_PATTERN, '$1"$2"')
    listed = polls.select(
        "poll_id",
        "polled_at",
        parse_json_object(as_text, QUEUE_BODY_SCHEMA)["responseData"]["merchantList"].alias("_list"),
    )
    return listed.select("poll_id", "polled_at", F.posexplode("_list").alias("_pos", "_e")).select(
        "poll_id",
        "polled_at",
        F.col("_pos").cast("bigint").alias("position"),
        F.col("_e")["name"].alias("name"),
        F.col("_e")["waitTime"].alias("wait_text"),
    )


def wait_samples(polls: DataFrame) -> DataFrame:
    """Typed samples: name as given, wait truncated toward zero, the poll's polled_at."""
    entries = explode_queue_entries(polls)
    return entries.select("name", parse_wait("wait_text").alias("wait"), "polled_at")


def band_values(samples: DataFrame, col: str = "wait") -> DataFrame:
    """Samples with the gauge ``band`` of their wait."""
    return samples.withColumn("band", band(col))


def wait_sums(samples: DataFrame) -> DataFrame:
    """Per named queue: the exact sum and the count of its non-NULL waits.

    These two are what a stream keeps as state; the average follows from them.
    """
    return (
        samples.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(
            F.sum(F.col("wait").cast("decimal(38,0)")).alias("wait_sum"),
            F.count("wait").alias("wait_count"),
        )
    )


def average_wait_from_sums(sums: DataFrame, size: int = 5) -> DataFrame:
    """The ``size`` queues with the longest average wait, banded."""
    averaged = sums.select(
        "name",
        F.when(F.col("wait_count") > 0, F.col("wait_sum").cast("double") / F.col("wait_count")).alias(
            "avg_wait"
        ),
    )
    return top_k(averaged, "avg_wait", "name", size).withColumn("band", band("avg_wait"))


def average_wait(samples: DataFrame, size: int = 5) -> DataFrame:
    """The ``size`` queues with the highest mean wait; queues with no wait sort last."""
    return average_wait_from_sums(wait_sums(samples), size)


def long_wait_episodes(samples: DataFrame, limit: int = RED_WAIT, gap_minutes: int = 30) -> DataFrame:
    """Every stretch in which a queue's wait stayed at ``limit`` or above.

    A lower sample ends an episode, as does a gap of more than ``gap_minutes``
    between neighbouring samples.  Episodes are found within each queue and
    day, then joined across midnight, so a busy queue is spread over many tasks.
    """
    gap = gap_minutes * 60 * 1_000_000
    known = samples.where("name is not null and wait is not null").groupBy("name", "polled_at").agg(F.max("wait").alias("wait"))
    day = Window.partitionBy("name", "day").orderBy("polled_at")
    high = F.col("wait") >= limit
    placed = known.withColumn("day", F.floor(F.unix_seconds("polled_at") / 86400)).withColumns({
        "before": F.lag("polled_at").over(day),
        "after": F.lead("polled_at").over(day),
        "was_high": F.lag(high, 1, False).over(day),
    })
    goes_on = F.col("was_high") & (F.unix_micros("polled_at") - F.unix_micros("before") <= gap)
    runs = placed.withColumn("run", F.count_if(high & ~F.coalesce(goes_on, F.lit(False))).over(day)).where(high)
    runs = runs.groupBy("name", "day", "run").agg(
        F.min("polled_at").alias("started_at"),
        F.max("polled_at").alias("ended_at"),
        F.count("*").alias("samples"),
        F.max("wait").alias("peak_wait"),
        F.bool_or(F.col("before").isNull()).alias("opens_day"),
        F.bool_or(F.col("after").isNull()).alias("closes_day"),
    )
    queue = Window.partitionBy("name").orderBy("started_at")
    near = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(queue)) <= gap
    same = F.coalesce(F.col("opens_day") & F.lag("closes_day").over(queue) & near, F.lit(False))
    joined = runs.withColumn("same", same).withColumn("episode", F.count_if(~F.col("same")).over(queue))
    return joined.groupBy("name", "episode").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("samples").alias("samples"),
        F.max("peak_wait").alias("peak_wait"),
    ).drop("episode")


# Reference SQL (DuckDB, over the landed ``queue_polls`` table).
QUEUE_ENTRIES_SQL = r"""
SELECT poll_id, polled_at, CAST(i AS BIGINT) AS position,
       json_extract_string(entries[i + 1], '$.name') AS name,
       json_extract_string(entries[i + 1], '$.waitTime') AS wait_text
FROM (SELECT poll_id, polled_at,
             CASE WHEN json_valid(body)
                  THEN TRY_CAST(json_extract(body, '$.responseData.merchantList') AS JSON[]) END AS entries
      FROM queue_polls) AS p,
     unnest(range(coalesce(len(entries), 0))) AS t(i)
"""

WAIT_SAMPLES_SQL = rf"""
SELECT name,
       TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_extract(wait_text,
           '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1), '') AS DECIMAL(38,18))) AS BIGINT) AS wait,
       polled_at
FROM ({QUEUE_ENTRIES_SQL})
"""

_BAND_SQL = """CASE WHEN {v} IS NULL THEN NULL
     WHEN {v} >= 0 AND {v} < 300 THEN 'green'
     WHEN {v} >= 300 AND {v} < 500 THEN 'yellow'
     WHEN {v} >= 500 AND {v} < 700 THEN 'red'
     ELSE 'out_of_range' END"""

BAND_VALUES_SQL = f"""
SELECT name, wait, polled_at, {_BAND_SQL.format(v='wait')} AS band FROM ({WAIT_SAMPLES_SQL})
"""

AVERAGE_WAIT_SQL = f"""
SELECT name, avg_wait, {_BAND_SQL.format(v='avg_wait')} AS band FROM (
    SELECT name, CAST(avg(wait) AS DOUBLE) AS avg_wait FROM ({WAIT_SAMPLES_SQL})
    WHERE name IS NOT NULL GROUP BY name
) ORDER BY avg_wait DESC NULLS LAST, name LIMIT 5
"""

WAIT_DOCUMENTS_SQL = f"""
SELECT name, wait, epoch_ms(polled_at) AS timestamp FROM ({WAIT_SAMPLES_SQL})
"""

LONG_WAIT_EPISODES_SQL = f"""
WITH samples AS (SELECT name, polled_at, max(wait) AS wait FROM ({WAIT_SAMPLES_SQL})
                 WHERE name IS NOT NULL AND wait IS NOT NULL GROUP BY name, polled_at)
, marked AS (SELECT *, coalesce(lag(wait) OVER w < 500 OR polled_at - lag(polled_at) OVER w > INTERVAL 30 MINUTE, true) AS starts
             FROM samples WINDOW w AS (PARTITION BY name ORDER BY polled_at))
, numbered AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY name ORDER BY polled_at) AS episode FROM marked)
SELECT name, min(polled_at) AS started_at, max(polled_at) AS ended_at, count(*) AS samples, max(wait) AS peak_wait
FROM numbered WHERE wait >= 500 GROUP BY name, episode
"""
