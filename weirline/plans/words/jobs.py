"""Streaming word count jobs."""

from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, explode

from weirline.functions.text import words
from weirline.plans.words.gate import (
    FORBIDDEN_WORD,
    validate_word,
    split_by_forbidden_word,
)
from weirline.plans.words.reports import WINDOW, windowed_tokens
from weirline.sinks.output import Output
from weirline.sinks.tables import BatchTable
from weirline.streaming.job import JobFolders, StreamJob
from weirline.streaming.wall_clock import wall_clock_job
from weirline.streaming.windows import count_job, upsert_job


def word_count(
    lines: DataFrame,
    folders: JobFolders,
    width: timedelta = WINDOW,
    tolerance: timedelta | None = None,
) -> StreamJob:
    """Count the words in a text stream per arrival-time window and write each final result as ``word : count``.

    Counts are final at the end of the input or, with a ``tolerance``, once the stream is that far past their window.
    """
    output = Output(
        lines.sparkSession, folders.output, concat_ws(" : ", "word", "count")
    )
    return count_job(
        lines, partial(windowed_tokens, width=width), output, folders, tolerance
    )


def guarded_word_count(
    lines: DataFrame,
    folders: JobFolders,
    forbidden: str = FORBIDDEN_WORD,
    width: timedelta = WINDOW,
    tolerance: timedelta | None = None,
) -> StreamJob:
    """As ``word_count``, but lines with the forbidden word go whole to the table ``quarantine`` instead.

    Failing on such a line would not help: a restart replays its batch and would fail again.
    """
    validate_word(forbidden)
    base_job = word_count(lines, folders, width, tolerance)
    quarantine = BatchTable(lines.sparkSession, f"{folders.output}/quarantine")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        clean, rejected = split_by_forbidden_word(batch_df.persist(), forbidden)
        try:
            quarantine.append(rejected, batch_id)
            base_job.on_batch(clean, batch_id)
        finally:
            batch_df.unpersist()

    return replace(base_job, on_batch=process_batch)


def wall_clock_word_count(
    lines: DataFrame, folders: JobFolders, width: timedelta = WINDOW
) -> StreamJob:
    """Count words in processing-time windows, which close on schedule even when the stream is idle."""
    return wall_clock_job(
        lines,
        partial(word_count, folders=folders, width=width, tolerance=timedelta(0)),
        folders,
    )


def word_totals(lines: DataFrame, folders: JobFolders) -> StreamJob:
    """Maintain a table of each word's all-time count and first and last seen times."""
    totals = (
        lines.select("ts", explode(words(col("value"))).alias("word"))
        .groupBy("word")
        .agg(
            count("*").alias("count"),
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
        )
    )
    return upsert_job(totals, ["word"], folders)
