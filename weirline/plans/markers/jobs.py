"""Streaming jobs over raw marker lines. Each job keeps the pending STARTs in state."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull

from weirline.functions.text import format_pair
from weirline.functions.time import interval
from weirline.operators.ordered import with_next
from weirline.plans.markers.attempts import LEASE_DURATION, LeasedAttemptTracker
from weirline.plans.markers.parse import (
    START,
    TIME_LIMIT,
    get_completed_pairs,
    pair_starts_with_next,
    parse_markers,
    filter_starts_and_ends,
)
from weirline.sinks.output import Output
from weirline.streaming.job import JobFolders, StreamJob
from weirline.streaming.keyed import keyed_job
from weirline.streaming.ordered import (
    Batch,
    KeyedState,
    union_with_earlier,
    ordered_job,
)


def durations(
    lines: DataFrame, folders: JobFolders, limit: timedelta | None = None
) -> StreamJob:
    """Append each START/END pair to the output, and also write it as a ``(key,duration_ms)`` text line.

    Each batch loads state only for its own keys. If ``limit`` is set, a pending START expires after that duration.
    """
    last_markers = KeyedState(lines.sparkSession, folders, ["key"])
    is_start = col("marker") == START

    def process_batch(batch: Batch) -> tuple[DataFrame, None]:
        markers = batch.cache(filter_starts_and_ends(parse_markers(batch.rows)))
        combined = union_with_earlier(last_markers.touched_by(batch, markers), markers)
        markers_with_next = batch.cache(
            with_next(combined, ["key"], ["seq", "ts", "marker"]).filter(
                is_start | isnull("next")
            )
        )
        last_markers.update(
            batch,
            markers_with_next.filter("next IS NULL").drop("next"),
            ~is_start | batch.has_passed(limit),
        )
        pairs = get_completed_pairs(markers_with_next).drop("start_seq")
        if limit is not None:
            pairs = pairs.filter(
                col("duration_ms") < limit // timedelta(milliseconds=1)
            )
        return pairs, None

    sink = Output(lines.sparkSession, folders.output, format_pair("key", "duration_ms"))
    return ordered_job(lines, process_batch, sink, folders, clock="ts")


def attempts(
    lines: DataFrame, folders: JobFolders, lease: timedelta = LEASE_DURATION
) -> StreamJob:
    """Append each task attempt when it finishes, it is restarted or its ``lease`` expires."""
    return keyed_job(
        parse_markers(lines), ["key"], LeasedAttemptTracker(lease), folders
    )


def timeouts(
    lines: DataFrame, folders: JobFolders, limit: timedelta = TIME_LIMIT
) -> StreamJob:
    """Append each timed-out task once: a START with no later START or END before event time reaches its deadline."""

    def process_batch(batch: Batch) -> tuple[DataFrame, DataFrame]:
        starts = batch.cache(
            pair_starts_with_next(batch.behind_carried(parse_markers(batch.rows)))
        )
        pending = starts.filter(isnull("next") & ~batch.has_passed(limit)).drop("next")
        timed_out = (
            starts.withColumn("deadline", col("ts") + interval(limit))
            .filter(coalesce(expr("next.ts >= deadline"), batch.has_passed(limit)))
            .selectExpr("seq AS start_seq", "key", "ts AS start_ts", "deadline")
        )
        return timed_out, pending

    return ordered_job(
        lines,
        process_batch,
        Output(lines.sparkSession, folders.output),
        folders,
        clock="ts",
    )
