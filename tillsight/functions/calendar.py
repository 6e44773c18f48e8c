"""UTC calendar buckets computed from the epoch, whatever the session zone.

Reports bucket by UTC day and by week starting Monday 00:00 UTC.  These use
plain arithmetic on epoch seconds, so they are exact, stay in generated code,
and do not depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
# 1970-01-01 was a Thursday; shifting by 3 days makes Monday day 0 of a week.
MONDAY_SHIFT = 3


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_instant(value: dt.datetime | str) -> dt.datetime:
    """A bound as an aware datetime; naive values and ISO text are taken as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value


def epoch_day(ts: Column | str) -> Column:
    """Days since 1970-01-01 UTC (BIGINT), floor for instants before it."""
    return F.floor(F.unix_seconds(_col(ts)) / SECONDS_PER_DAY)


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of an instant, as DATE."""
    return F.date_from_unix_date(epoch_day(ts).cast("int"))


def utc_day_start(ts: Column | str) -> Column:
    """The start of the UTC day of an instant, as TIMESTAMP."""
    return F.timestamp_seconds(epoch_day(ts) * SECONDS_PER_DAY)


def week_start_day(ts: Column | str) -> Column:
    """Epoch day of the Monday that starts the instant's UTC week."""
    day = epoch_day(ts)
    return day - F.pmod(day + MONDAY_SHIFT, F.lit(7))


def utc_week_start(ts: Column | str) -> Column:
    """Monday 00:00 UTC of the instant's week, as TIMESTAMP."""
    return F.timestamp_seconds(week_start_day(ts) * SECONDS_PER_DAY)


def date_start(day: Column | str) -> Column:
    """A DATE as the TIMESTAMP of its 00:00 UTC."""
    return F.timestamp_seconds(F.unix_date(_col(day)).cast("bigint") * SECONDS_PER_DAY)


def epoch_millis(ts: Column | str) -> Column:
    """An instant as epoch milliseconds (BIGINT), NULL stays NULL."""
    return F.unix_millis(_col(ts))
