"""Align two streams by time, so that each row of one is evaluated against the other as of its timestamp."""

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from weirline.functions.time import MINUTE, arrival_time
from weirline.operators.bundles import tagged_union
from weirline.sinks.output import Output
from weirline.streaming.job import JobFolders, StreamJob
from weirline.streaming.ordered import Batch, is_expired, ordered_job

# How long, in processing time, the leader may produce no rows before it is considered idle rather than lagging.
IDLE_TIMEOUT = 5 * MINUTE


class AlignedBatch(NamedTuple):
    """The ``leader`` batch, including the step's previous carryover, and the follower rows that are ``ready``.

    Follower rows in later batches are at or after ``frontier``, provided their feed preserves arrival order.
    """

    leader: Batch
    ready: DataFrame
    frontier: datetime | None


def aligned_feeds_job(
    leader: DataFrame,
    follower: DataFrame,
    step: Callable[[AlignedBatch], tuple[DataFrame, DataFrame]],
    output: Output,
    folders: JobFolders,
    idle_timeout: timedelta = IDLE_TIMEOUT,
) -> StreamJob:
    """Buffer each ``follower`` row until ``leader`` has advanced past its ``ts``, or the input has ended.

    A leader that produces no rows for ``idle_timeout`` is considered idle, and the next batch flushes the buffer.
    ``step`` maps each ``AlignedBatch`` to its output rows and carryover rows.
    """

    def align_and_process(batch: Batch) -> tuple[DataFrame, DataFrame]:
        leader_arrival = when(isnotnull("leader"), col("now"))
        latest = batch.rows.agg(
            F.max("leader.ts"),
            F.max("follower.ts"),
            F.max(leader_arrival),
            F.max("now"),
        ).first()
        previous = (
            ts and datetime.fromisoformat(ts)
            for ts in batch.noted.get("times", [None] * len(latest))
        )
        leader_ts, follower_ts, leader_seen_at, now = (
            max(filter(None, pair), default=None) for pair in zip(previous, latest)
        )
        leader_seen_at = leader_seen_at or now
        batch.notes["times"] = [
            ts and ts.isoformat()
            for ts in (leader_ts, follower_ts, leader_seen_at, now)
        ]

        if batch.is_final or now and now - leader_seen_at >= idle_timeout:
            is_ready, watermark = lit(True), follower_ts
        else:
            is_ready = is_expired(leader_ts, timedelta.resolution)
            watermark = leader_ts and follower_ts and min(leader_ts, follower_ts)
        follower_batch = batch.part("follower")
        pending_df = follower_batch.behind_carried(follower_batch.rows)
        leader_batch = replace(batch.part("leader"), carried=batch.part("own").carried)
        output_df, carryover_df = step(
            AlignedBatch(leader_batch, pending_df.filter(is_ready), watermark)
        )
        return output_df, tagged_union(
            own=carryover_df, follower=pending_df.filter(~is_ready)
        )

    time_cols = {"ts": coalesce("leader.ts", "follower.ts"), "now": arrival_time()}
    combined_stream = tagged_union(leader=leader, follower=follower).withColumns(
        time_cols
    )
    return ordered_job(
        combined_stream,
        align_and_process,
        output,
        folders,
        final_step=bool(idle_timeout),
        clock="ts",
    )
