"""Streaming jobs that ingest or process raw poll responses."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from weirline.operators.ordered import with_previous
from weirline.plans.polls.reports import POLL_ORDER, is_successful
from weirline.sinks.output import Output
from weirline.sources.http import HttpSource
from weirline.streaming.job import JobFolders, StreamJob
from weirline.streaming.ordered import (
    Batch,
    KeyedState,
    union_with_earlier,
    ordered_job,
)

FEED_KEY = ("url", "request_body")


def landing(
    spark: SparkSession, source_options: Mapping[str, str], folders: JobFolders
) -> StreamJob:
    """Poll HTTP endpoints, continuing after failures, and append every raw response to a landing table."""
    return HttpSource(spark, source_options).landing_job(folders)


def changes(polls: DataFrame, folders: JobFolders) -> StreamJob:
    """Emit each successful, non-empty response that differs from its feed's previous one, which is kept in state."""
    responses = polls.filter(is_successful() & (col("body") != "")).select(
        "poll_seq", "fetched_at", *FEED_KEY, "body"
    )
    last_responses = KeyedState(polls.sparkSession, folders, FEED_KEY)

    def process_batch(batch: Batch) -> tuple[DataFrame, None]:
        combined = union_with_earlier(
            last_responses.touched_by(batch, batch.rows), batch.rows
        )
        flagged = batch.cache(
            with_previous(combined, FEED_KEY, ["body"], POLL_ORDER)
            .withColumn(
                "changed",
                expr("poll_seq IS NOT NULL AND body IS DISTINCT FROM previous.body"),
            )
            .drop("previous")
        )
        last_responses.update(
            batch, flagged.filter("is_last").select(*FEED_KEY, "body")
        )
        return flagged.filter("changed").select(*responses.columns), None

    return ordered_job(
        responses,
        process_batch,
        Output(polls.sparkSession, folders.output),
        folders,
        clock="fetched_at",
    )
