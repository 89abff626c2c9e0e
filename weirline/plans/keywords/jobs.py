"""The streaming keyword watch job."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, struct

from weirline.plans.keywords.reports import (
    INITIAL_KEYWORD,
    MatchRule,
    substring,
    find_keyword_matches,
)
from weirline.sinks.output import Output
from weirline.streaming.job import JobFolders, StreamJob
from weirline.streaming.ordered import is_expired
from weirline.streaming.two_feeds import IDLE_TIMEOUT, AlignedBatch, aligned_feeds_job

# Output format for a match. The Chinese labels mean "triggering phrase" (the line) and "keyword".
MESSAGE_TEMPLATE = "触发短句:%s, 关键字：%s"


def keyword_watch(
    lines: DataFrame,
    updates: DataFrame,
    folders: JobFolders,
    rule: MatchRule = substring,
    initial: str = INITIAL_KEYWORD,
    patience: timedelta = IDLE_TIMEOUT,
) -> StreamJob:
    """Write a message for every line that matches the active keyword, as set by ``updates``.

    Either stream may lag: a line is buffered until the updates advance past its timestamp or have been idle for
    ``patience``. Updates that arrive after that are not applied retroactively. State holds the buffered lines, the
    active update and any updates still ahead of the lines in event time.
    """

    def process_batch(batch: AlignedBatch) -> tuple[DataFrame, DataFrame]:
        known_updates = batch.leader.cache(
            batch.leader.behind_carried(batch.leader.rows.dropna())
        )
        message = format_string(MESSAGE_TEMPLATE, "value", "keyword").alias("message")
        matches = find_keyword_matches(
            batch.ready, known_updates, rule, initial
        ).select("seq", "ts", "keyword", message)

        is_applied = is_expired(batch.frontier, timedelta(0))
        active_update = (
            known_updates.filter(is_applied)
            .agg(F.max(struct("ts", "seq", "keyword")).alias("last"))
            .select("last.*")
        )
        return matches, known_updates.filter(~is_applied).unionByName(
            active_update.dropna()
        )

    feeds = updates.select("seq", "ts", "keyword"), lines.select("seq", "ts", "value")
    return aligned_feeds_job(
        *feeds,
        process_batch,
        Output(lines.sparkSession, folders.output, col("message")),
        folders,
        patience
    )
