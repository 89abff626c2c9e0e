"""Streaming aggregation jobs: append-only window and session counts, and upserted running totals."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from weirline.operators.windows import (
    merge_sessions,
    count_by_session,
    count_occurrences,
)
from weirline.sinks.output import Output
from weirline.sinks.tables import BatchTable, KeyedTable
from weirline.streaming.job import FINAL_BATCH_ID, JobFolders, StreamJob
from weirline.streaming.ordered import Batch, is_expired, ordered_job

Occurrences = Callable[[DataFrame], DataFrame]


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(counts.drop("count").columns).agg(
        F.sum("count").alias("count")
    )


def count_job(
    stream: DataFrame,
    to_occurrences: Occurrences,
    sink: Output,
    folders: JobFolders,
    tolerance: timedelta | None = None,
) -> StreamJob:
    """Count identical rows returned by ``to_occurrences``, and append each count exactly once, when it is final.

    Without a ``tolerance``, rows may arrive in any order, so counts are final only at the end of the input; until
    then the job's ``result`` returns partial counts. With a ``tolerance``, a window closes once stream time is that
    far past its ``window_end``, and rows that arrive for it afterwards are counted in the ``late`` table.
    """
    if tolerance is None:
        return _count_until_end_job(stream, to_occurrences, sink, folders)

    def process_batch(batch: Batch) -> tuple[DataFrame, DataFrame]:
        counts = batch.cache(
            _sum_counts(
                batch.behind_carried(
                    to_occurrences(batch.rows).withColumn("count", lit(1))
                )
            )
        )
        is_late = is_expired(batch.reached, tolerance, "window_end")
        is_closed = batch.has_passed(tolerance, "window_end")
        if batch.lags(tolerance):
            sink.set_aside(counts.filter(is_late), batch.id)
        return counts.filter(is_closed & ~is_late), counts.filter(~is_closed)

    return ordered_job(
        stream, process_batch, sink, folders, final_step=True, clock="ts"
    )


def _count_until_end_job(
    stream: DataFrame, to_occurrences: Occurrences, sink: Output, folders: JobFolders
) -> StreamJob:
    partial_counts = BatchTable(stream.sparkSession, f"{folders.output}/partial")

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        partial_counts.append(count_occurrences(to_occurrences(batch_df)), batch_id)

    def on_end() -> None:
        if partial_counts.has(0):
            sink.write(_sum_counts(partial_counts.read()), FINAL_BATCH_ID)

    def read_result() -> DataFrame:
        return (
            sink.read()
            if sink.rows.has(FINAL_BATCH_ID)
            else _sum_counts(partial_counts.read())
        )

    return StreamJob(stream, on_batch, read_result, folders, on_end=on_end)


def session_job(
    stream: DataFrame,
    to_events: Occurrences,
    gap: timedelta,
    sink: Output,
    folders: JobFolders,
    tolerance: timedelta,
) -> StreamJob:
    """Count events per session, and append each session once stream time is more than ``tolerance`` past its end.

    ``to_events`` must return ``ts`` and the key columns. Rows up to ``tolerance`` behind stream time are assigned to
    their session regardless of arrival order. Older rows could belong to a session that was already written, so they
    go to the ``late`` table. Events are pre-aggregated before any shuffle, so the job tolerates a single hot key.
    """
    expiry_delay = tolerance + timedelta.resolution

    def process_batch(batch: Batch) -> tuple[DataFrame, DataFrame]:
        is_late = is_expired(batch.reached, expiry_delay)
        if batch.lags(expiry_delay):
            sink.set_aside(batch.rows.filter(is_late), batch.id)
        on_time_events = to_events(batch.rows.filter(~is_late))
        key_columns = on_time_events.drop("ts").columns
        sessions = count_by_session(on_time_events, key_columns, gap)
        if batch.reached:
            sessions = merge_sessions(
                batch.carried, sessions, key_columns, batch.reached + gap
            )
        sessions = batch.cache(sessions)
        is_closed = batch.has_passed(expiry_delay, "session_end")
        return sessions.filter(is_closed), sessions.filter(~is_closed)

    return ordered_job(
        stream, process_batch, sink, folders, final_step=True, clock="ts"
    )


def upsert_job(
    totals: DataFrame, key_columns: Sequence[str], folders: JobFolders
) -> StreamJob:
    """Upsert the changed rows of a streaming aggregate after each micro-batch."""
    table = KeyedTable(totals.sparkSession, folders.output, key_columns)
    return StreamJob(totals, table.upsert, table.read, folders, mode="update")
