"""Event-time expressions.

Activity timestamps arrive as epoch milliseconds.  The warehouse stores whole
seconds as ``TIMESTAMP_NTZ`` computed by integer arithmetic from the epoch, so
that results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts_ms: Column | str) -> Column:
    """floor(ts / 1000) as BIGINT."""
    return F.floor(_col(ts_ms) / F.lit(1000)).cast("bigint")


def start_time(ts_ms: Column | str) -> Column:
    """1970-01-01 00:00:00 plus floor(ts / 1000) seconds, without time zone."""
    return F.timestamp_add("SECOND", epoch_seconds(ts_ms), F.expr(_EPOCH))


def utc_date(ts_ms: Column | str) -> Column:
    """Calendar date (UTC) of an epoch-millisecond time."""
    return F.to_date(start_time(ts_ms))


def weekday_sunday0(t: Column | str) -> Column:
    """Day of week with Sunday 0 through Saturday 6."""
    return (F.dayofweek(_col(t)) - 1).cast("int")


def calendar_parts(t: Column | str) -> list[Column]:
    """hour, day, week (ISO-8601), month, calendar year and weekday of a timestamp."""
    t = _col(t)
    return [
        F.hour(t).cast("int").alias("hour"),
        F.dayofmonth(t).cast("int").alias("day"),
        F.weekofyear(t).cast("int").alias("week"),
        F.month(t).cast("int").alias("month"),
        F.year(t).cast("int").alias("year"),
        weekday_sunday0(t).alias("weekday"),
    ]
