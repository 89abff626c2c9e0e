"""Tumbling, sliding and session window aggregations for batch and streaming DataFrames."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from weirline.functions.time import (
    format_duration,
    from_instant,
    interval,
    timestamp_literal,
    to_instant,
    window_start,
)

# Block length in session gaps. One task merges a key's activity within a block before blocks are combined.
_GAPS_PER_BLOCK = 360


def with_watermark(
    df: DataFrame, time_col: str, tolerance: timedelta | None
) -> DataFrame:
    """Convert ``time_col`` to an instant and watermark it. No-op for batch input or without a ``tolerance``."""
    if tolerance is None or not df.isStreaming:
        return df
    return df.withColumn(time_col, to_instant(col(time_col))).withWatermark(
        time_col, format_duration(tolerance)
    )


def with_window_bounds(df: DataFrame, window_col: str = "window") -> DataFrame:
    """Replace a window struct with ``window_start`` and ``window_end``, as timezone-naive UTC timestamps."""
    has_timezone = (
        df.schema[window_col].dataType["start"].dataType.typeName() == "timestamp"
    )
    fields = {name: col(window_col)[name] for name in ("start", "end")}
    bounds = [
        (from_instant(ts) if has_timezone else ts).alias(f"window_{name}")
        for name, ts in fields.items()
    ]
    index = df.columns.index(window_col)
    return df.select(*df.columns[:index], *bounds, *df.columns[index + 1 :])


def with_window(df: DataFrame, width: timedelta, time_col: str = "ts") -> DataFrame:
    """Add ``window_start`` and ``window_end`` for each row's epoch-aligned tumbling window."""
    return with_window_bounds(
        df.withColumn("_window", F.window(time_col, format_duration(width))), "_window"
    )


def count_occurrences(occurrences: DataFrame) -> DataFrame:
    """Return each distinct row with its ``count``."""
    return occurrences.groupBy(occurrences.columns).count()


def aggregate_by_window(
    df: DataFrame,
    keys: Sequence[str],
    width: timedelta,
    *aggregates: Column,
    time_col: str = "ts",
    slide: timedelta | None = None,
    tolerance: timedelta | None = None,
) -> DataFrame:
    """Aggregate per key and epoch-aligned window, returning keys, ``window_start``, ``window_end`` and aggregates.

    Windows are tumbling unless ``slide`` is set. On a stream, ``tolerance`` is the watermark delay: a window closes
    once event time is that far past its end. Without it, windows stay open indefinitely and no row is late.
    """
    window = F.window(time_col, format_duration(width), format_duration(slide or width))
    return with_window_bounds(
        with_watermark(df, time_col, tolerance).groupBy(*keys, window).agg(*aggregates)
    )


def _merge_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent intervals within each group."""
    window = Window.partitionBy(*keys).orderBy("session_start")
    has_gap = col("session_start") > F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("_apart", has_gap)
        .withColumn(
            "_session",
            count_if("_apart").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy(*keys, "_session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("count").alias("count"),
        )
    )


def count_by_session(
    df: DataFrame, keys: Sequence[str], gap: timedelta, time_col: str = "ts"
) -> DataFrame:
    """Count a batch DataFrame's rows per key and session. A session ends after more than ``gap`` of inactivity.

    ``session_end`` is the last row's timestamp plus the gap. Rows in the same gap-wide bucket always share a
    session, so they are pre-aggregated before any shuffle. Buckets are then merged within time blocks, and only
    sessions at a block boundary (at most two per block) are grouped with those from the key's other blocks.
    """
    timeout = interval(gap)
    block_width = gap * _GAPS_PER_BLOCK
    buckets = df.groupBy(*keys, window_start(time_col, gap).alias("_bucket")).agg(
        F.min(time_col).alias("session_start"),
        (F.max(time_col) + timeout).alias("session_end"),
        count("*").alias("count"),
    )
    per_block = _merge_intervals(
        buckets.withColumn("_block", window_start("_bucket", block_width)),
        [*keys, "_block"],
    )
    start = col("session_start")
    end = col("session_end")
    block_start = col("_block")
    is_complete = (start >= block_start + timeout) & (
        end < block_start + interval(block_width)
    )
    sessions = _merge_intervals(
        per_block.withColumn("_complete", when(is_complete, start)),
        [*keys, "_complete"],
    )
    return sessions.select(*keys, "session_start", "session_end", "count")


def merge_sessions(
    earlier: DataFrame, sessions: DataFrame, keys: Sequence[str], latest_end: datetime
) -> DataFrame:
    """Merge two ``count_by_session`` results. No session in ``earlier`` may end after ``latest_end``."""
    start = col("session_start")
    combined = sessions.unionByName(earlier).withColumn(
        "_alone", when(start > timestamp_literal(latest_end), start)
    )
    return _merge_intervals(combined, [*keys, "_alone"]).select(*sessions.columns)
