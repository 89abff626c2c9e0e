"""Entry points that run the click reports and jobs on the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from weirline.folders import materialize, scratch
from weirline.functions.time import SECOND
from weirline.operators.windows import count_by_session, count_occurrences
from weirline.plans.clicks import jobs, models, reports
from weirline.plans.clicks.parse import filter_identified_clicks, parse_clicks
from weirline.sources.replay import Replay
from weirline.sources.tables import read_table
from weirline.streaming.job import JobFolders

_LIVE_SECONDS = 21


def _read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "click_lines")


def _read_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_clicks(_read_lines(spark, data_dir))


def click_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute windowed click counts per user, per article and overall from a single stream."""
    replay = Replay(_read_lines(spark, data_dir))
    return replay.through(jobs.metrics(replay.stream, JobFolders.scratch(spark)))


def wall_clock_click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count a live replay's clicks in processing-time windows. The last windows close while the source is idle."""
    replay = Replay(_read_lines(spark, data_dir), deliveries=_LIVE_SECONDS + 1)
    job = jobs.wall_clock_metrics(replay.stream, JobFolders.scratch(spark))
    return replay.live(job, _LIVE_SECONDS * SECOND, reports.TOTAL_WINDOW)


def click_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the click stream per article and site-wide, emitting each session when it closes."""
    replay = Replay(_read_lines(spark, data_dir))
    return replay.through(jobs.bursts(replay.stream, JobFolders.scratch(spark)))


def top_articles_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the stream's ten most clicked articles in one-hour windows that slide every 15 minutes."""
    replay = Replay(_read_lines(spark, data_dir))
    return replay.through(jobs.leaderboard(replay.stream, JobFolders.scratch(spark)))


def approx_active_users_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate site-wide distinct users per hour from the stream."""
    replay = Replay(_read_lines(spark, data_dir))
    return replay.through(jobs.active_users(replay.stream, JobFolders.scratch(spark)))


def click_metrics_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the streaming click counts from the full history in one batch."""
    return count_occurrences(reports.counted_clicks(_read_lines(spark, data_dir)))


def click_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw lines into a typed click table and quarantine malformed ones."""
    return reports.ingest_clicks(
        _read_lines(spark, data_dir), scratch(spark, "clicks").path
    )


def article_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per article and session."""
    return count_by_session(
        _read_clicks(spark, data_dir), ["article_id"], reports.BURST_GAP
    )


def site_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per site-wide session."""
    return count_by_session(_read_clicks(spark, data_dir), [], reports.BURST_GAP)


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's sessions with their size and their entry and exit points."""
    return reports.sessionize_clicks(_read_clicks(spark, data_dir))


def article_traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up clicks and distinct readers by hour and day, per article and site-wide."""
    return reports.build_traffic_rollup(_read_clicks(spark, data_dir))


def click_flood_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect users whose click rate is too high to be human."""
    return reports.detect_flood_users(_read_clicks(spark, data_dir))


def reader_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many readers in each daily cohort return on each later day."""
    return reports.compute_cohort_retention(_read_clicks(spark, data_dir))


def article_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize reader transitions from each article to the next."""
    return reports.summarize_transitions(_read_clicks(spark, data_dir))


def article_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank articles by PageRank over reader transitions."""
    return reports.compute_article_pagerank(_read_clicks(spark, data_dir))


def approx_article_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each article's distinct readers per day and overall from materialized daily sketches."""
    return reports.estimate_readers(
        materialize(reports.build_reader_sketches(_read_clicks(spark, data_dir)))
    )


def click_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest day's hourly click counts alongside a forecast based on earlier days."""
    return models.forecast_volume(_read_clicks(spark, data_dir))


def article_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unread articles per reader, based on clicks before the latest day."""
    return models.recommend_articles(
        models.exclude_latest_day(
            filter_identified_clicks(_read_clicks(spark, data_dir))
        )
    )
