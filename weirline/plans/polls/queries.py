"""Entry points that run the poll reports and streaming jobs on the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from weirline.folders import scratch
from weirline.plans.polls import jobs, reports
from weirline.sources.replay import Replay
from weirline.sources.tables import read_table
from weirline.streaming.job import JobFolders


def _read_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "spend_polls")


def poll_changes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed responses that differ from their endpoint's previous response."""
    replay = Replay(_read_polls(spark, data_dir).drop("method", "error"), "fetched_at")
    return replay.through(jobs.changes(replay.stream, JobFolders.scratch(spark)))


def poll_decode_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly validate each response against the transaction schema, then store it as typed data or quarantine it."""
    return reports.validate_polls(
        _read_polls(spark, data_dir), scratch(spark, "polls").path
    )


def poll_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly health metrics for each polled endpoint."""
    return reports.summarize_feed_health(_read_polls(spark, data_dir))


def poll_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages of at least three consecutive failed polls of an endpoint."""
    return reports.find_outages(_read_polls(spark, data_dir))


def poll_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each endpoint's observed JSON fields and types with the declared schema."""
    return reports.detect_schema_drift(_read_polls(spark, data_dir))
