"""Epoch and clock conversions (session time zone UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest epoch-millisecond magnitude whose microseconds still fit in a long.
_MAX_MILLIS = 9_223_372_036_854_775


def millis_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp keeping the milliseconds; null beyond Spark's range of times."""
    return F.when(ms.between(-_MAX_MILLIS, _MAX_MILLIS), F.timestamp_millis(ms))


def millis_to_second(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp floored to the whole second; null beyond Spark's range of times."""
    seconds = (ms - F.pmod(ms, F.lit(1000))).cast("bigint") / 1000
    return F.when(ms.between(-_MAX_MILLIS, _MAX_MILLIS), F.timestamp_seconds(seconds.cast("bigint")))


def clock_text(ts: Column) -> Column:
    """Timestamp as 'yyyy-MM-dd HH:mm:ss' in the session time zone."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
