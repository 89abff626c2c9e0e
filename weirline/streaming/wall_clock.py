"""Run a job on processing time, so that its windows close even while the source is idle."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from weirline.functions.time import arrival_time
from weirline.sinks.output import Output
from weirline.streaming.job import (
    STAMP_INTERVAL,
    JobFolders,
    StreamJob,
    await_any_termination,
)
from weirline.streaming.ordered import read_output_stream, get_stream_time

_POLL_INTERVAL = timedelta(milliseconds=100)


def wall_clock_job(
    stream: DataFrame,
    build_job: Callable[[DataFrame], StreamJob],
    folders: JobFolders,
    max_interval: timedelta = STAMP_INTERVAL,
) -> StreamJob:
    """Set ``ts`` to each row's wall-clock arrival time and create a job from the result with ``build_job``.

    Timestamps are assigned and persisted in a separate stage that runs at least every ``max_interval``, regardless
    of aggregation time or the job's trigger interval. The stage adds a heartbeat row every second, with all other
    columns null, to advance stream time. Its output is always ordered, so no lateness tolerance is needed.
    """
    spark = stream.sparkSession
    stage_folders = folders.stage("stamps")
    heartbeats = (
        spark.readStream.format("rate")
        .options(rowsPerSecond=1, numPartitions=1)
        .load()
        .select()
    )
    timestamped_df = stream.unionByName(
        heartbeats, allowMissingColumns=True
    ).withColumn("ts", arrival_time())
    sink = Output(spark, stage_folders.output)
    timestamp_job = StreamJob(
        timestamped_df, sink.write, sink.read, stage_folders, pace=max_interval
    )
    return replace(
        build_job(read_output_stream(timestamp_job, timestamped_df.schema)),
        pace=max_interval,
    ).after(timestamp_job)


def await_windows(
    job: StreamJob, queries: Sequence[StreamingQuery], width: timedelta
) -> None:
    """Block until a running wall-clock job has emitted the windows for all currently available input."""

    def await_time_after(
        threshold: datetime, get_time: Callable[[], datetime | None]
    ) -> datetime:
        while (time := get_time()) is None or time <= threshold:
            if await_any_termination(queries, _POLL_INTERVAL):
                raise RuntimeError("the job was stopped before its windows had closed")
        return time

    def get_last_trigger_time() -> datetime | None:
        timestamp_progress = queries[-2].lastProgress
        return timestamp_progress and datetime.fromisoformat(
            timestamp_progress.timestamp
        ).replace(tzinfo=None)

    def utc_now() -> datetime:
        return datetime.now(UTC).replace(tzinfo=None)

    await_time_after(utc_now(), get_last_trigger_time)
    input_cutoff = utc_now()
    await_time_after(
        input_cutoff + width - (input_cutoff - datetime(1970, 1, 1)) % width,
        lambda: get_stream_time(job),
    )
