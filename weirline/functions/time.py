"""Timestamp arithmetic independent of the session time zone. All timestamps are TIMESTAMP_NTZ in UTC."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    current_timestamp,
    expr,
    hour,
    lit,
    timestamp_add,
    timestamp_seconds,
    unix_micros,
    unix_millis,
    window,
)

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def format_duration(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for windows, watermarks and triggers."""
    seconds, micros = divmod(to_micros(duration), 1_000_000)
    return f"{seconds} seconds {micros} microseconds"


def interval(duration: timedelta) -> Column:
    """Return ``duration`` as an INTERVAL literal for timestamp arithmetic and comparisons."""
    return expr(f"INTERVAL '{format_duration(duration)}'")


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a naive ``datetime`` as a TIMESTAMP_NTZ literal. Plain ``lit`` would apply the system time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def window_start(time: Column | str, width: timedelta) -> Column:
    """Return the start of the epoch-aligned tumbling window containing ``time``.

    Uses Spark's ``window``, so rows with a null timestamp are dropped and each ``select`` can use only one width.
    """
    return window(time, format_duration(width)).start


def floor_hour(time: Column) -> Column:
    """Truncate ``time`` to the hour. Slower than ``window_start``, but keeps nulls and works in any expression."""
    return timestamp_add("HOUR", hour(time), time.cast("date").cast("timestamp_ntz"))


def to_instant(time: Column) -> Column:
    """Convert a UTC TIMESTAMP_NTZ to the time-zone-aware TIMESTAMP that watermarks require."""
    return timestamp_seconds((time - expr(_EPOCH)).cast("decimal(18,6)"))


def from_instant(instant: Column) -> Column:
    return timestamp_add("MICROSECOND", unix_micros(instant), expr(_EPOCH))


def elapsed_ms(start: Column, end: Column) -> Column:
    """Return ``end - start`` in milliseconds, truncating both to millisecond precision first."""
    return unix_millis(to_instant(end)) - unix_millis(to_instant(start))


def arrival_time() -> Column:
    """Return the processing time. Streams use the logged micro-batch timestamp, so retries get the same value."""
    return from_instant(current_timestamp())
