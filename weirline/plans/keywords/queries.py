"""Entry points that run the keyword reports and streaming job on the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from weirline.plans.keywords import jobs, reports
from weirline.sources.replay import Replay
from weirline.sources.tables import read_table
from weirline.streaming.job import JobFolders


def _read_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "text_lines"), read_table(
        spark, data_dir, "keyword_updates"
    )


def keyword_watch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a message for each streamed line that contains the active keyword, as set by a second stream."""
    replay, (lines, updates) = Replay.together(*_read_feeds(spark, data_dir))
    return replay.through(jobs.keyword_watch(lines, updates, JobFolders.scratch(spark)))


def keyword_watch_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored lines that contain the keyword that was active when they arrived."""
    return reports.find_keyword_matches(*_read_feeds(spark, data_dir)).select(
        "seq", "ts", "value", "keyword", "update_seq"
    )


def keyword_watch_custom_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the keyword watch with a custom rule that matches whole words, ignoring ASCII case."""
    return reports.find_keyword_matches(
        *_read_feeds(spark, data_dir), rule=reports.whole_words
    ).select("seq", "ts", "keyword", "hits")


def keyword_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity period, line count and match count for each keyword update."""
    return reports.compute_hit_rates(*_read_feeds(spark, data_dir))


def keyword_context_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten words that co-occur most often with each keyword."""
    return reports.get_top_context_words(*_read_feeds(spark, data_dir))


def keyword_history_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the full history for every past and current keyword."""
    return reports.scan_history(*_read_feeds(spark, data_dir))
