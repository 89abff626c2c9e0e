"""Restore arrival order for a feed whose rows are delivered out of order. No rows are dropped."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, lit, struct, when

from weirline.functions.time import MINUTE, interval, timestamp_literal
from weirline.operators.ordered import Store, with_running
from weirline.sinks.output import Output
from weirline.sinks.tables import HourlyTable
from weirline.streaming.job import JobFolders, StreamJob
from weirline.streaming.ordered import (
    Batch,
    union_with_earlier,
    is_expired,
    ordered_job,
)

DELIVERY_ORDER = ("stored_at", "delivery_no")


def reordering_job(
    stream: DataFrame, wait: timedelta, folders: JobFolders
) -> StreamJob:
    """Buffer each row until stream time is ``wait`` past it or the input ends. Late rows are emitted immediately."""

    def step(batch: Batch) -> tuple[DataFrame, DataFrame]:
        df = batch.behind_carried(batch.rows)
        is_ready = batch.has_passed(wait)
        return df.filter(is_ready), df.filter(~is_ready)

    return ordered_job(
        stream,
        step,
        Output(stream.sparkSession, folders.output),
        folders,
        final_step=True,
        clock="ts",
    )


def _flag_late_rows(batch: Batch, wait: timedelta) -> DataFrame:
    """Flag whether each row is ``_late`` or ``_advances`` stream time. ``_passed`` is the watermark at its delivery."""
    df = with_running(
        batch.rows, [], DELIVERY_ORDER, maxima={"_clock": col("ts")}, inclusive=False
    )
    stream_time = (
        greatest("_clock", timestamp_literal(batch.reached))
        if batch.reached
        else col("_clock")
    )
    return (
        df.withColumn("_passed", stream_time - interval(wait))
        .withColumn("_late", coalesce(col("ts") <= col("_passed"), lit(False)))
        .withColumn(
            "_advances", coalesce(col("ts") > stream_time, col("ts").isNotNull())
        )
        .drop("_clock")
    )


def _assign_release_order(
    df: DataFrame, is_ready: Column, timestamps_df: DataFrame, store: Store
) -> DataFrame:
    """Assign ``_number`` to emitted rows, and ``_releaser`` to on-time rows and ``timestamps_df``, in a single sort.

    On-time rows matching ``is_ready`` are emitted in arrival order, so they sort by their own ``ts``. Late rows and
    stream time advances sort by the watermark at their delivery. A late row is therefore numbered where it is emitted,
    and the last advance before a timestamp is its release trigger. Rows of ``timestamps_df`` are not counted.
    """
    is_emitted = col("_passes")
    is_late = col("_late")
    sort_cols = col("_passed").alias("_at"), struct(*DELIVERY_ORDER).alias("_turn")
    output_cols = *df.drop("stored_at", "_passed", "_late", "_advances").columns, lit(
        True
    ).alias("_passes")
    on_time_df = df.filter(is_ready & ~is_late.eqNullSafe(True)).select(*output_cols)
    advances_df = df.filter("_advances").select(*sort_cols, lit(False).alias("_passes"))
    delivery_events_df = union_with_earlier(
        advances_df, df.filter(is_late).select(*output_cols, *sort_cols)
    )
    timeline_df = with_running(
        union_with_earlier(
            delivery_events_df,
            union_with_earlier(timestamps_df, on_time_df).withColumn("_at", col("ts")),
        ),
        [],
        ["_at", "_turn", "seq", "delivery_no"],
        sums={"_number": is_emitted.cast("int")},
        maxima={"_releaser": when(~is_emitted, col("_turn"))},
        store=store,
    )
    return timeline_df.withColumns(
        {"_releaser": col("_releaser.delivery_no"), "_late": isnotnull("_turn")}
    )


def _find_earlier_release_triggers(
    timestamps_df: DataFrame, release_time: Column, advances_df: DataFrame
) -> DataFrame:
    """As-of join each ``ts`` to its ``_releaser``, the first stored advance at or after its ``release_time``."""

    def descending_sort_key(timestamp: Column) -> Column:
        return (timestamp_literal(datetime(1970, 1, 1)) - timestamp).alias("_back")

    candidates_df = advances_df.select(
        descending_sort_key(col("ts")), col("delivery.delivery_no")
    )
    candidates_df = candidates_df.select(
        "_back", struct("_back", "delivery_no").alias("_offer")
    )
    timeline_df = union_with_earlier(
        candidates_df, timestamps_df.select("ts", descending_sort_key(release_time))
    )
    matched_df = with_running(
        timeline_df, [], ["_back", "ts"], maxima={"_nearest": col("_offer")}
    )
    return matched_df.filter("_offer IS NULL").select(
        "ts", col("_nearest.delivery_no").alias("_releaser")
    )


def sequencing_job(
    deliveries: DataFrame, folders: JobFolders, wait: timedelta = MINUTE
) -> StreamJob:
    """Reorder a feed that has ``stored_at`` and ``delivery_no`` columns, independently of micro-batch boundaries.

    A row is buffered until the first delivery whose ``ts`` is ``wait`` past its own, recorded in ``released_by``.
    If that delivery preceded it, the row is ``late`` and is emitted immediately. ``position`` gives the output order.
    Stream time advances are stored in hourly partitions so that late rows can look up their release trigger.
    """
    spark = deliveries.sparkSession
    release_time = col("ts") + interval(wait)
    advances_table = HourlyTable(spark, f"{folders.state}/advances")
    is_late = col("_late")
    payload_cols = [
        column for column in deliveries.columns if column not in DELIVERY_ORDER
    ]

    def step(batch: Batch) -> tuple[DataFrame, DataFrame]:
        flagged_df = batch.store(_flag_late_rows(batch, wait))
        is_ready = batch.has_passed(wait)
        advances_df = flagged_df.filter("_advances").select(
            "ts", struct(*DELIVERY_ORDER).alias("delivery")
        )
        advances_table.append(advances_df, col("ts"), batch.id)
        pending_df = batch.behind_carried(flagged_df)
        late_ts_df = flagged_df.filter(is_late).select("ts").distinct()
        is_overdue = is_expired(batch.reached, wait)
        timeline_df = _assign_release_order(
            pending_df, is_ready, late_ts_df.filter(~is_overdue), batch.store
        )

        triggers_df = timeline_df.filter("_passes IS NULL").select("ts", "_releaser")
        if batch.lags(wait):
            lookup_hours = advances_table.hours_of(
                flagged_df.filter(is_overdue), release_time
            )
            history_df = advances_table.read(
                {*lookup_hours, *advances_table.next_after(lookup_hours)},
                before=batch.id,
            )
            triggers_df = triggers_df.union(
                _find_earlier_release_triggers(
                    late_ts_df.filter(is_overdue), release_time, history_df
                )
            )

        ready_df = timeline_df.filter("_passes")
        position_offset = batch.noted.get("passed", 0)
        batch.notes["passed"] = position_offset + pending_df.filter(is_ready).count()
        output_df = union_with_earlier(
            ready_df.filter(is_late).drop("_releaser").join(triggers_df, "ts"),
            ready_df.filter(~is_late),
        ).select(
            "delivery_no",
            (col("_number") + position_offset).alias("position"),
            *payload_cols,
            is_late.alias("late"),
            col("_releaser").alias("released_by"),
        )
        return output_df, pending_df.filter(~is_ready).select(*deliveries.columns)

    return ordered_job(
        deliveries,
        step,
        Output(spark, folders.output),
        folders,
        final_step=True,
        clock="stored_at",
    )
