"""Test that stops, failures and restarts cause no data loss or duplicates."""

from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import Feed, at, row_multiset, make_feed_rows, text_lines
from weirline.cli import main
from weirline.plans.feeds.jobs import running_total
from weirline.plans.fraud.jobs import landing
from weirline.plans.spend.jobs import account_totals
from weirline.plans.words.jobs import guarded_word_count, word_count, word_totals
from weirline.sinks.output import Output
from weirline.sinks.tables import BatchTable, SnapshotTable
from weirline.streaming import job as job_module
from weirline.streaming.job import StreamJob, run_with_restarts


def failing_after_each_batch_once(job: StreamJob) -> StreamJob:
    """Wrap the job to fail once per batch, after the write but before Spark commits it, so every batch runs twice."""
    failed_batch_ids = set()

    def on_batch(batch_df, batch_id):
        job.on_batch(batch_df, batch_id)
        if batch_id not in failed_batch_ids:
            failed_batch_ids.add(batch_id)
            raise OSError("made-up crash")

    return replace(
        job,
        on_batch=on_batch,
        upstream=tuple(map(failing_after_each_batch_once, job.upstream)),
    )


def run_with_recovery(feed: Feed, job: StreamJob, *batches) -> None:
    for rows in batches:
        feed.deliver(rows)
        run_with_restarts(job.catch_up, restarts=3, delay=timedelta(0))
    job.finish()


def test_word_counts_and_quarantine_are_written_exactly_once(spark, tmp_path, folders):
    feed = Feed(spark, tmp_path, "text_lines")
    job = failing_after_each_batch_once(guarded_word_count(feed.stream, folders))
    lines = make_feed_rows((0, "a b"), (1, "a Gg"), (4, "a gg!"), (20, "a"), (21, "gg"))
    run_with_recovery(feed, job, lines[:2], lines[2:])
    job.finish()
    assert text_lines(f"{folders.output}/lines") == [
        "a : 1",
        "a : 2",
        "b : 1",
        "gg! : 1",
    ]
    quarantine_df = BatchTable(spark, f"{folders.output}/quarantine").read()
    assert row_multiset(quarantine_df, "seq", "value") == row_multiset(
        [(2, "a Gg"), (5, "gg")]
    )


def test_upserts_are_idempotent_on_batch_retry(spark, tmp_path, folders):
    feed = Feed(spark, tmp_path, "text_lines")
    job = failing_after_each_batch_once(word_totals(feed.stream, folders))
    run_with_recovery(feed, job, make_feed_rows((5, "a a b")), make_feed_rows((1, "a")))
    assert row_multiset(job.result()) == row_multiset(
        [("a", 3, at(1), at(5)), ("b", 1, at(5), at(5))]
    )


def test_landing_deduplicates_against_all_earlier_batches(spark, tmp_path, folders):
    feed = Feed(spark, tmp_path, "card_payments")
    job = failing_after_each_batch_once(landing(feed.stream, folders))
    earlier_row, invalid_row, later_row = make_feed_rows(
        (0, 1, -2.0), (1, 1, None), (10**6, 2, 0.0)
    )
    run_with_recovery(
        feed,
        job,
        [later_row, invalid_row, later_row],
        [],
        [earlier_row, invalid_row, later_row],
    )
    assert row_multiset(job.result()) == row_multiset([earlier_row, later_row])
    assert row_multiset(
        BatchTable(spark, f"{folders.output}/quarantine").read()
    ) == row_multiset([invalid_row])


def test_recovers_from_crash_between_output_and_state_writes(
    spark, tmp_path, folders, monkeypatch
):
    original_replace = SnapshotTable.replace
    failed_versions = set()

    def crash_once_per_version(table, df, version, notes):
        if version not in failed_versions:
            failed_versions.add(version)
            raise OSError("made-up crash")
        original_replace(table, df, version, notes)

    monkeypatch.setattr(SnapshotTable, "replace", crash_once_per_version)
    feed = Feed(spark, tmp_path, "number_feed")
    run_with_recovery(
        feed,
        failing_after_each_batch_once(running_total(feed.stream, folders)),
        [(1, 1), (2, 2)],
        [(3, 1)],
    )
    assert text_lines(f"{folders.output}/lines") == ["2", "6", "8"]


def test_job_restarts_twice_with_ten_second_delay_then_raises(
    spark, tmp_path, folders, monkeypatch
):
    attempts, delays = [], []

    def always_fail(batch_df, batch_id):
        attempts.append(batch_id)
        raise OSError("made-up lasting failure")

    monkeypatch.setattr(job_module, "sleep", delays.append)
    feed = Feed(spark, tmp_path, "number_feed")
    feed.deliver([(1, 1)])
    with pytest.raises(StreamingQueryException, match="lasting failure"):
        run_with_restarts(
            replace(running_total(feed.stream, folders), on_batch=always_fail).run
        )
    assert (attempts, delays) == ([0, 0, 0], [10, 10])


def test_keyed_state_survives_retries_and_writes_only_keys_in_batch(
    spark, tmp_path, folders
):
    feed = Feed(spark, tmp_path, "spend_transactions")
    rows = make_feed_rows(
        *((0, account_id, 5, None) for account_id in [*range(500), None]),
        (1, None, 2, None),
        (2, 7, None, None),
    )
    job = failing_after_each_batch_once(account_totals(feed.stream, folders))
    run_with_recovery(feed, job, rows[:-2], rows[-2:])
    assert row_multiset(
        job.result().filter("seq > 501"), "account_id", "total"
    ) == row_multiset([(None, 7), (7, 5)])
    assert row_multiset(
        BatchTable(spark, f"{folders.state}/keyed/changes").read(1)
    ) == row_multiset([(None, 7), (7, 5)])


@pytest.mark.parametrize("restarts", [0, 1])
def test_restart_or_rerun_recovers_from_crash_during_finish(
    spark, tmp_path, monkeypatch, restarts
):
    def crash_once(*_):
        monkeypatch.undo()
        raise OSError("made-up crash")

    feed = Feed(spark, tmp_path, "text_lines")
    feed.deliver(make_feed_rows((0, "a a")))
    command = f"guarded-word-count --source {feed.folder} --output {tmp_path}/out --until end --restart-delay 0".split()
    monkeypatch.setattr(Output, "write", crash_once)
    if not restarts:
        with pytest.raises(OSError, match="made-up crash"):
            main([*command, "--restarts=0"])
    main([*command, f"--restarts={restarts}"])
    assert text_lines(f"{tmp_path}/out/lines") == ["a : 2"]


def test_new_run_rejects_output_directory_of_another_run(spark, tmp_path, folders):
    feed = Feed(spark, tmp_path, "number_feed")
    feed.play(running_total(feed.stream, folders), [(1, 1)])
    with pytest.raises(ValueError, match="already holds results"):
        running_total(
            feed.stream, replace(folders, state=str(tmp_path / "other"))
        ).catch_up()


def test_finished_job_cannot_resume_and_leaves_session_unchanged(
    spark, tmp_path, folders
):
    original_conf = spark.conf.getAll
    feed = Feed(spark, tmp_path, "text_lines")
    job = word_count(feed.stream, folders)
    run_with_recovery(feed, job, make_feed_rows((0, "a")))
    with pytest.raises(ValueError, match="cannot resume"):
        job.catch_up()
    assert spark.conf.getAll == original_conf
    assert not spark.streams.active
