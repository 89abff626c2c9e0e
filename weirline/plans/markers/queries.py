"""Entry points that run the marker reports and streaming jobs on the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from weirline.plans.markers import jobs, reports
from weirline.plans.markers.attempts import LeasedAttemptTracker
from weirline.plans.markers.parse import TIME_LIMIT, parse_markers
from weirline.sources.replay import Replay
from weirline.sources.tables import read_table
from weirline.streaming.job import JobFolders
from weirline.streaming.keyed import process_keyed


def _read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "marker_lines")


def _read_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_markers(_read_lines(spark, data_dir))


def start_end_duration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each key's START-to-END durations in a streaming job."""
    replay = Replay(_read_lines(spark, data_dir))
    return replay.through(jobs.durations(replay.stream, JobFolders.scratch(spark)))


def start_end_duration_expiring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute durations in a streaming job, expiring pending STARTs after four hours."""
    replay = Replay(_read_lines(spark, data_dir))
    return replay.through(
        jobs.durations(replay.stream, JobFolders.scratch(spark), TIME_LIMIT)
    )


def start_timeouts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect STARTs that reach the four-hour timeout in a streaming job."""
    replay = Replay(_read_lines(spark, data_dir))
    return replay.through(jobs.timeouts(replay.stream, JobFolders.scratch(spark)))


def custom_keyed_process(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every task attempt and its outcome, using keyed state and a timer."""
    return process_keyed(
        _read_markers(spark, data_dir), ["key"], LeasedAttemptTracker()
    )


def custom_keyed_process_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track task attempts in a streaming job, preserving state and timers across a restart."""
    replay = Replay(_read_lines(spark, data_dir))
    folders = JobFolders.scratch(spark)
    replay.play(jobs.attempts(replay.stream, folders), share=0.5)
    return replay.through(jobs.attempts(replay.stream, folders))


def start_end_duration_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duration of every START/END pair in the stored history."""
    return reports.compute_durations(_read_markers(spark, data_dir))


def marker_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unpaired marker lines, each with a reason."""
    return reports.find_unpaired_markers(_read_markers(spark, data_dir))


def duration_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly service-level statistics for task durations."""
    return reports.compute_hourly_stats(_read_markers(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail durations for each task key."""
    return reports.estimate_duration_quantiles(_read_markers(spark, data_dir))


def open_starts_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count concurrent tasks per minute."""
    return reports.count_open_tasks(_read_markers(spark, data_dir))
