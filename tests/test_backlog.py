"""Test that splitting a large micro-batch into parts does not change the results."""

from datetime import timedelta

import pytest

from tests.support import (
    Feed,
    assert_matches_sql,
    row_multiset,
    make_feed_rows,
    text_lines,
)
from tests.test_keyed_logic import reference_attempts, read_markers
from tests.test_late_rows import reference_revisions
from tests.test_queries_match_sql import SQL_BY_QUERY
from weirline.plans.clicks.queries import click_sessions_stream
from weirline.plans.feeds.queries import feed_reorder_stream, running_total_job
from weirline.plans.fraud.queries import (
    alerted_account_spend_stream,
    fraud_alert_job,
    fraud_alert_revisions_stream,
    fraud_notifications_stream,
)
from weirline.plans.keywords.queries import keyword_watch_job
from weirline.plans.markers.queries import (
    custom_keyed_process_stream,
    start_end_duration_expiring,
    start_timeouts_stream,
)
from weirline.plans.polls.queries import poll_changes_stream
from weirline.plans.spend.jobs import account_totals
from weirline.plans.spend.queries import spend_report_job
from weirline.plans.words.jobs import word_count
from weirline.session import default_settings
from weirline.sinks.output import Output
from weirline.sinks.tables import SnapshotTable
from weirline.sources import replay
from weirline.streaming import backlog
from weirline.streaming.job import FINAL_BATCH_ID, run_with_restarts
from weirline.streaming.ordered import read_output_stream, ordered_job
from weirline.streaming.reorder import reordering_job

CUT_JOBS = [
    spend_report_job,
    fraud_alert_job,
    start_end_duration_expiring,
    start_timeouts_stream,
    poll_changes_stream,
    running_total_job,
    click_sessions_stream,
    keyword_watch_job,
    alerted_account_spend_stream,
]


@pytest.fixture
def three_parts(spark, monkeypatch):
    """Treat every micro-batch as a backlog to be split into three parts."""
    monkeypatch.setattr(backlog, "MAX_PARTS", 3)
    with default_settings(spark, {backlog.MAX_BATCH_BYTES_SETTING: "1"}):
        yield


@pytest.fixture
def written(monkeypatch) -> list[int]:
    """Record the IDs of written batches in order, excluding the final end-of-input batch."""
    batch_ids, original_write = [], Output.write

    def write_and_record(sink, rows, batch_id):
        original_write(sink, rows, batch_id)
        if batch_id != FINAL_BATCH_ID:
            batch_ids.append(batch_id)

    monkeypatch.setattr(Output, "write", write_and_record)
    return batch_ids


@pytest.mark.parametrize("query", CUT_JOBS, ids=lambda query: query.__name__)
def test_full_history_backlog_matches_sql(
    spark, awkward_dir, monkeypatch, three_parts, written, query
):
    monkeypatch.setattr(replay, "MIN_DELIVERIES", 1)
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, SQL_BY_QUERY[query])
    assert written == [0, 1, 2]


@pytest.mark.parametrize(
    ("query", "plain_loop"),
    [
        (
            custom_keyed_process_stream,
            lambda data_dir: reference_attempts(read_markers(data_dir)),
        ),
        (
            fraud_alert_revisions_stream,
            lambda data_dir: reference_revisions(data_dir)[0],
        ),
    ],
    ids=["keyed logic", "revisions"],
)
def test_backlog_matches_reference_implementation(
    spark, awkward_dir, monkeypatch, three_parts, written, query, plain_loop
):
    monkeypatch.setattr(replay, "MIN_DELIVERIES", 1)
    assert row_multiset(query(spark, awkward_dir)) == row_multiset(
        plain_loop(awkward_dir)
    )
    assert written == [0, 1, 2]


def test_downstream_stage_splits_its_own_backlog(
    spark, awkward_dir, monkeypatch, three_parts, written
):
    monkeypatch.setattr(replay, "MIN_DELIVERIES", 1)
    monkeypatch.setattr(backlog, "MAX_PARTS", 2)
    notifications_df = fraud_notifications_stream(spark, awkward_dir)
    assert_matches_sql(
        notifications_df, awkward_dir, SQL_BY_QUERY[fraud_notifications_stream]
    )
    assert written.count(1) == 2


def test_split_backlog_reordering_matches_single_batch(
    spark, awkward_dir, monkeypatch, request
):
    monkeypatch.setattr(replay, "MIN_DELIVERIES", 1)

    def collect_reordered_rows():
        return row_multiset(
            feed_reorder_stream(spark, awkward_dir).selectExpr("to_json(struct(*))")
        )

    single_batch_rows = collect_reordered_rows()
    _, batch_ids = map(request.getfixturevalue, ("three_parts", "written"))
    assert collect_reordered_rows() == single_batch_rows
    assert batch_ids == [0, 1, 2]


def test_splitting_backlog_does_not_cause_late_rows(
    spark, tmp_path, folders, three_parts
):
    feed = Feed(spark, tmp_path, "text_lines")
    reorder_job = reordering_job(
        feed.stream, timedelta(seconds=1), folders.stage("reorder")
    )
    job = word_count(
        read_output_stream(reorder_job, feed.stream.schema),
        folders,
        tolerance=timedelta(0),
    ).after(reorder_job)
    feed.deliver(make_feed_rows(*((second, "a") for second in reversed(range(20)))))
    job.run_to_end()
    assert text_lines(f"{folders.output}/lines") == ["a : 5"] * 4
    assert all(
        Output(spark, stage.folders.output).rows.has(2) for stage in (reorder_job, job)
    )


def test_batch_of_unknown_size_is_not_split(spark):
    assert backlog._estimate_part_count(spark.range(3).rdd.toDF("ts BIGINT")) == 1


def test_small_batches_are_not_split_and_old_split_metadata_is_pruned(
    spark, tmp_path, folders, written
):
    feed = Feed(spark, tmp_path, "spend_transactions")
    job = ordered_job(
        feed.stream,
        lambda batch: (batch.rows, None),
        Output(spark, folders.output),
        folders,
        clock="ts",
    )
    rows = make_feed_rows(*((second, 1, 1) for second in range(9)))
    feed.play(job, rows[:3], rows[3:6], rows[6:])
    assert written == [0, 1, 2]
    assert SnapshotTable(spark, f"{folders.state}/parts").versions() == [1, 2]


def test_backlog_resumes_from_failed_part(
    spark, tmp_path, folders, monkeypatch, three_parts, written
):
    original_write = Output.write

    def crash_in_second_part(sink, rows, batch_id):
        original_write(sink, rows, batch_id)
        if written == [0, 1]:
            monkeypatch.setattr(backlog, "MAX_PARTS", 2)
            raise OSError("made-up crash")

    monkeypatch.setattr(Output, "write", crash_in_second_part)
    feed = Feed(spark, tmp_path, "spend_transactions")
    job = account_totals(feed.stream, folders)
    rows = make_feed_rows(*((min(second, 9), 1, 1) for second in range(11)))
    # Both files span the whole backlog. The last two rows share a timestamp, so their batch cannot be split.
    feed.deliver(rows[1:9:2])
    feed.deliver(rows[0:9:2])
    run_with_restarts(job.catch_up, restarts=1, delay=timedelta(0))
    assert row_multiset(feed.play(job, rows[9:]), "seq", "total") == row_multiset(
        (seq, seq) for seq in range(1, 12)
    )
    assert written == [0, 1, 1, 2, 3]
