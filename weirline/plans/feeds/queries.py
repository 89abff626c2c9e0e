"""Entry points that run the feed-level reports and jobs on the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from weirline.plans.feeds import jobs, reports
from weirline.sources.replay import Replay
from weirline.sources.tables import read_table
from weirline.streaming.job import JobFolders
from weirline.streaming.reorder import sequencing_job

MONITORED_FEEDS = (
    "card_payments",
    "spend_transactions",
    "click_lines",
    "text_lines",
    "marker_lines",
)


def running_total_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Double each integer in a bounded stream and compute the cumulative sum."""
    replay = Replay(read_table(spark, data_dir, "number_feed"), "seq")
    return replay.through(jobs.running_total(replay.stream, JobFolders.scratch(spark)))


def feed_reorder_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore payment deliveries to arrival order using a one-minute buffer, restarting the job midway."""
    replay = Replay(read_table(spark, data_dir, "payment_deliveries"), "stored_at")
    folders = JobFolders.scratch(spark)
    replay.play(sequencing_job(replay.stream, folders), share=0.5)
    return replay.through(sequencing_job(replay.stream, folders))


def feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than one minute in the monitored feeds."""
    return reports.find_feed_gaps(
        {name: read_table(spark, data_dir, name) for name in MONITORED_FEEDS}
    )
