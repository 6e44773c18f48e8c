"""General bucket aggregations behind the dashboard panels.

Each is a single ``groupBy`` with partial (map-side) aggregation, so a very
frequent term or customer is combined before the shuffle.  Top-k ends in
``orderBy(...).limit(k)``, which Spark plans as a per-partition top-k and a
final merge of k rows per partition, never a global sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.calendar import utc_day, utc_day_start, utc_week_start
from tillsight.schemas import MONEY
from tillsight.session import checkpoint_root

# Terms longer than this form no bucket, as in the search index's keyword fields.
KEYWORD_MAX_LENGTH = 256


def keyword_ok(c: Column | str, max_length: int | None = KEYWORD_MAX_LENGTH) -> Column:
    """The term can form a bucket: non-NULL and at most ``max_length`` characters."""
    term = F.col(c) if isinstance(c, str) else c
    ok = term.isNotNull()
    if max_length is not None:
        ok = ok & (F.char_length(term) <= max_length)
    return ok


def filter_keywords(df: DataFrame, col: str, max_length: int | None = KEYWORD_MAX_LENGTH) -> DataFrame:
    """Rows whose ``col`` can form a bucket."""
    return df.where(keyword_ok(col, max_length))


def money_sum(c: Column | str) -> Column:
    """Exact sum as DECIMAL(38,4); 0 when there is nothing to add."""
    value = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(value), F.lit(0)).cast(MONEY)


def top_k(df: DataFrame, metric: str, key: str, size: int) -> DataFrame:
    """The ``size`` rows with the largest ``metric``, ties by ``key`` ascending.

    NULL metrics and NULL keys sort last; strings compare in binary order.
    """
    return df.orderBy(F.col(metric).desc_nulls_last(), F.col(key).asc_nulls_last()).limit(size)


def global_metric(invoices: DataFrame) -> DataFrame:
    """invoices (count), revenue (exact sum, 0 when none) and avg_total (DOUBLE)."""
    return invoices.agg(
        F.count(F.lit(1)).alias("invoices"),
        money_sum("total_price").alias("revenue"),
        F.avg("total_price").cast("double").alias("avg_total"),
    )


def top_terms(df: DataFrame, key: str, metrics: dict[str, Column], order_by: str, size: int,
              max_length: int | None = KEYWORD_MAX_LENGTH) -> DataFrame:
    """Groups of a scalar term, its metrics, and the best ``size`` groups by ``order_by``."""
    grouped = filter_keywords(df, key, max_length).groupBy(key).agg(
        *[agg.alias(name) for name, agg in metrics.items()]
    )
    return top_k(grouped, order_by, key, size)


def explode_terms(df: DataFrame, array_col: str, term: str, keep: Sequence[str] = ()) -> DataFrame:
    """One row per distinct element of ``array_col`` that can form a bucket."""
    exploded = df.select(*keep, F.explode(F.array_distinct(array_col)).alias(term))
    return filter_keywords(exploded, term)


def top_array_terms(df: DataFrame, array_col: str, term: str, metrics: dict[str, Column],
                    order_by: str, size: int, keep: Sequence[str] = ()) -> DataFrame:
    """Like ``top_terms`` over a list field: a row counts once per distinct element."""
    grouped = explode_terms(df, array_col, term, keep).groupBy(term).agg(
        *[agg.alias(name) for name, agg in metrics.items()]
    )
    return top_k(grouped, order_by, term, size)


def calendar_bucket(ts: str, interval: str) -> Column:
    """The UTC day (DATE) or the Monday-start week (TIMESTAMP) of ``ts``."""
    if interval == "day":
        return utc_day(ts)
    if interval == "day_start":
        return utc_day_start(ts)
    if interval == "week":
        return utc_week_start(ts)
    raise ValueError(f"unknown interval {interval!r}")


def date_histogram(df: DataFrame, ts: str, interval: str, metrics: dict[str, Column],
                   bucket_name: str | None = None) -> DataFrame:
    """Metrics per calendar bucket of non-NULL ``ts``; empty buckets give no row."""
    name = bucket_name or interval
    return (
        df.where(F.col(ts).isNotNull())
        .groupBy(calendar_bucket(ts, interval).alias(name))
        .agg(*[agg.alias(n) for n, agg in metrics.items()])
    )


def top_terms_over_time(df: DataFrame, key: str, ts: str, interval: str,
                        metrics: dict[str, Column], size: int,
                        bucket_name: str | None = None) -> DataFrame:
    """A series per term for the ``size`` terms with the most rows over the whole table.

    The top terms are chosen over all rows, undated ones included; at most
    ``size`` of them are broadcast to select the series' rows.
    """
    top = top_terms(df, key, {"_rows": F.count(F.lit(1))}, "_rows", size).select(key)
    chosen = df.join(F.broadcast(top), key, "left_semi")
    name = bucket_name or interval
    return (
        chosen.where(F.col(ts).isNotNull())
        .groupBy(key, calendar_bucket(ts, interval).alias(name))
        .agg(*[agg.alias(n) for n, agg in metrics.items()])
    )


def significant_terms(df: DataFrame, array_col: str, term: str, foreground: Column,
                      size: int = 10, min_count: int = 3) -> DataFrame:
    """Terms over-represented in the foreground rows against all rows (JLH score).

    With F and B the numbers of foreground and of all rows (counted before
    looking at terms), f = fg_count / F and b = bg_count / B, the score is
    ``(f - b) * f / b``; terms need ``fg_count >= min_count`` and ``f > b``.

    One aggregation counts every term and, under an extra marker entry that
    each row carries once, the rows themselves.  Its result (one row per
    term) is checkpointed in the session's checkpoint folder, F and B are read
    off it, and the scores follow without a second pass over ``df``.
    """
    checkpoint_root(df.sparkSession)
    marker = F.struct(F.lit(True).alias("_all"), F.lit(None).cast("string").alias("_term"))
    entries = F.transform(
        F.array_distinct(array_col),
        lambda t: F.struct(F.lit(False).alias("_all"), t.alias("_term")),
    )
    flagged = df.select(
        F.coalesce(foreground, F.lit(False)).alias("_fg"),
        F.explode(F.concat(F.array(marker), entries)).alias("_e"),
    ).select("_fg", F.col("_e")["_all"].alias("_all"), F.col("_e")["_term"].alias(term))
    counted = (
        flagged.where(F.col("_all") | keyword_ok(term))
        .groupBy("_all", term)
        .agg(F.count_if("_fg").alias("fg_count"), F.count(F.lit(1)).alias("bg_count"))
        .checkpoint()
    )
    totals = counted.where(F.col("_all")).select("fg_count", "bg_count").first()
    fg_total = totals["fg_count"] if totals else 0
    bg_total = totals["bg_count"] if totals else 0
    terms = counted.where(~F.col("_all")).select(term, "fg_count", "bg_count")
    if fg_total == 0:
        return terms.select(term, "fg_count", "bg_count", F.lit(None).cast("double").alias("score")).where(
            F.lit(False)
        )
    f = F.col("fg_count") / F.lit(float(fg_total))
    b = F.col("bg_count") / F.lit(float(bg_total))
    scored = terms.where(F.col("fg_count") >= min_count).select(
        term, "fg_count", "bg_count", f.alias("_f"), b.alias("_b")
    )
    scored = scored.where(F.col("_f") > F.col("_b")).select(
        term, "fg_count", "bg_count",
        ((F.col("_f") - F.col("_b")) * F.col("_f") / F.col("_b")).alias("score"),
    )
    return top_k(scored, "score", term, size)
