"""Entry points that run the word reports and jobs on the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from weirline.folders import scratch
from weirline.functions.time import SECOND
from weirline.operators.windows import count_occurrences
from weirline.plans.words import gate, jobs, reports
from weirline.sources.replay import Replay
from weirline.sources.tables import read_table
from weirline.streaming.job import JobFolders, run_with_restarts

_LIVE_SECONDS = 7


def _read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed words per 5-second arrival-time window."""
    replay = Replay(_read_lines(spark, data_dir))
    return replay.through(jobs.word_count(replay.stream, JobFolders.scratch(spark)))


def word_count_recoverable_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the windowed word count without quarantined lines, stopping midway and resuming from the checkpoint."""
    replay = Replay(_read_lines(spark, data_dir))
    folders = JobFolders.scratch(spark)
    run_with_restarts(
        lambda: replay.play(jobs.guarded_word_count(replay.stream, folders), share=0.5)
    )
    return run_with_restarts(
        lambda: replay.through(jobs.guarded_word_count(replay.stream, folders))
    )


def wall_clock_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words from a live replay in processing-time windows. The last window closes while the stream is idle."""
    replay = Replay(_read_lines(spark, data_dir), deliveries=_LIVE_SECONDS + 1)
    job = jobs.wall_clock_word_count(replay.stream, JobFolders.scratch(spark))
    return replay.live(job, _LIVE_SECONDS * SECOND, reports.WINDOW)


def word_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain all-time word totals with streaming upserts."""
    replay = Replay(_read_lines(spark, data_dir))
    return replay.through(jobs.word_totals(replay.stream, JobFolders.scratch(spark)))


def word_count_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the streaming word count output from all stored text in a single batch."""
    return count_occurrences(reports.windowed_tokens(_read_lines(spark, data_dir)))


def forbidden_token_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines that the quality gate sets aside for a forbidden word."""
    quarantined = gate.validate_and_publish(
        _read_lines(spark, data_dir), scratch(spark, "gate").path
    )
    return quarantined.select("seq", "ts", "token", "hits")


def top_words_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most frequent words for each hour."""
    return reports.get_top_words(_read_lines(spark, data_dir))


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words whose frequency rises sharply hour over hour."""
    return reports.find_trending_words(_read_lines(spark, data_dir))


def approx_heavy_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's heavy-hitter words with their approximate counts."""
    return reports.find_heavy_hitters(_read_lines(spark, data_dir))
