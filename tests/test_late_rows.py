"""Tests for out-of-order feeds and feeds that lag behind each other. Rows must not be silently lost."""

from bisect import insort
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from tests.support import (
    Feed,
    create_arrow_table,
    assert_matches_sql,
    at,
    row_multiset,
    drain,
    measure_shuffle,
    fetch_sql_rows,
    make_feed_rows,
    text_lines,
)
from weirline.plans.clicks.jobs import bursts
from weirline.plans.feeds.queries import feed_reorder_stream
from weirline.plans.fraud import jobs as fraud
from weirline.plans.fraud import sql as fraud_sql
from weirline.plans.fraud.queries import fraud_alert_revisions_stream
from weirline.plans.fraud.revisions import revised_alerts, read_active_alerts
from weirline.plans.fraud.rule import ANY_TIME_RULE, ONE_MINUTE_RULE
from weirline.plans.keywords import sql as keywords_sql
from weirline.plans.keywords.jobs import keyword_watch
from weirline.plans.spend.jobs import final_report
from weirline.plans.spend.queries import continuous_sql_late_rows
from weirline.plans.words.jobs import word_count
from weirline.sinks.output import Output
from weirline.sinks.tables import HourlyTable, KeyedTable
from weirline.sources import replay
from weirline.sources.tables import read_table
from weirline.streaming.reorder import sequencing_job

HOUR = timedelta(hours=1)
MINUTE = timedelta(minutes=1)
DELIVERIES_SQL = "SELECT delivery_no, ts, seq, account_id, amount FROM payment_deliveries ORDER BY stored_at, delivery_no"


def read_late_rows(spark, folders):
    return Output(spark, folders.output).late.read()


def alerts_among(payments: list[tuple]) -> set[tuple]:
    """Return the payments that trigger an alert, given one account's sorted ``(ts, seq, amount)`` tuples."""
    non_null_pairs = (
        pair
        for pair in pairwise(payments)
        if all(amount is not None for *_, amount in pair)
    )
    return {
        current
        for previous, current in non_null_pairs
        if previous[2] < 1 and current[2] > 500
    }


@pytest.mark.parametrize("rule", [ANY_TIME_RULE, ONE_MINUTE_RULE])
def test_lateness_is_evaluated_per_account(spark, tmp_path, folders, rule):
    rows = make_feed_rows(
        (1, 3, 0.5),
        (10, 1, 20),
        (5, 2, 0.5),
        (6, 2, 900),
        (7, 3, 50),
        (11, 3, 900),
        (9, 1, 0.5),
    )
    feed = Feed(spark, tmp_path, "card_payments")
    alerts_df = feed.play(fraud.alerts(feed.stream, folders, rule), rows[:2], rows[1:])
    assert row_multiset(alerts_df, "account_id") == row_multiset([(2,)])
    assert row_multiset(read_late_rows(spark, folders)) == row_multiset(rows[-1:])


def test_payments_in_arrival_order_are_paired_or_routed_to_late_table(
    spark, awkward_dir, tmp_path, folders
):
    payments = [
        (seq, ts, account, amount)
        for _, ts, seq, account, amount in fetch_sql_rows(awkward_dir, DELIVERIES_SQL)
    ]
    batches = [payments[start : start + 200] for start in range(0, len(payments), 200)]
    accepted_by_account = defaultdict(list)
    late_seqs = set()
    for batch in batches:
        for seq, ts, account, amount in sorted(batch, key=lambda row: (row[1], row[0])):
            if (
                not accepted_by_account[account]
                or (ts, seq) > accepted_by_account[account][-1][:2]
            ):
                accepted_by_account[account].append((ts, seq, amount))
            elif seq != accepted_by_account[account][-1][1]:
                late_seqs.add(seq)

    feed = Feed(spark, tmp_path, "card_payments")
    alerts_df = feed.play(fraud.alerts(feed.stream, folders), *batches)
    assert row_multiset(alerts_df, "ts", "seq", "large_amount") == row_multiset(
        set().union(*map(alerts_among, accepted_by_account.values()))
    )
    assert (
        {row.seq for row in read_late_rows(spark, folders).collect()}
        == late_seqs
        != set()
    )


def reference_revisions(data_dir: str) -> tuple[list[tuple], set[tuple]]:
    payments_by_account = defaultdict(list)
    seen_seqs = set()
    changes = []
    for delivery_no, ts, seq, account, amount in fetch_sql_rows(
        data_dir, DELIVERIES_SQL
    ):
        if seq not in seen_seqs:
            seen_seqs.add(seq)
            alerts_before = alerts_among(payments_by_account[account])
            insort(payments_by_account[account], (ts, seq, amount))
            alerts_after = alerts_among(payments_by_account[account])
            for change_type, alerts in (
                ("raise", alerts_after - alerts_before),
                ("withdraw", alerts_before - alerts_after),
            ):
                changes += [
                    (delivery_no, alert[1], change_type, account, alert[0], alert[2])
                    for alert in alerts
                ]
    return changes, set().union(*map(alerts_among, payments_by_account.values()))


def test_revisions_match_reference_on_sample_tables(spark, data_dir):
    assert row_multiset(fraud_alert_revisions_stream(spark, data_dir)) == row_multiset(
        reference_revisions(data_dir)[0]
    )


def test_active_alerts_match_full_history_after_revisions(
    spark, awkward_dir, folders, tiny_slices
):
    changes, active_alerts = reference_revisions(awkward_dir)
    assert {change[2] for change in changes} == {"raise", "withdraw"}
    feed = replay.Replay(
        read_table(spark, awkward_dir, "payment_deliveries"), "stored_at", deliveries=4
    )
    assert row_multiset(
        feed.through(revised_alerts(feed.stream, folders))
    ) == row_multiset(changes)
    assert row_multiset(
        read_active_alerts(spark, folders), "ts", "seq", "amount"
    ) == row_multiset(active_alerts)


def test_revisions_find_old_predecessors_without_scanning_their_partitions(
    spark, tmp_path, folders, monkeypatch
):
    original_read = HourlyTable.read
    hours_read = defaultdict(set)

    def spy_read(table, hours, before):
        hours_read[before].update(
            hour - (at(0) - datetime(1970, 1, 1)) // HOUR for hour in hours
        )
        return original_read(table, hours, before)

    def make_delivery(delivery_no, seq, hour, account, amount):
        return (
            delivery_no,
            at(10**6 + delivery_no),
            seq,
            at(3600 * hour),
            account,
            amount,
        )

    monkeypatch.setattr(HourlyTable, "read", spy_read)
    history = [
        make_delivery(1, 10, 0, 1, 0.5),
        make_delivery(2, 20, 30, 2, 0.5),
        make_delivery(3, 50, 99, 1, 900.0),
    ]
    first_late = make_delivery(4, 30, 97, 1, 0.7)
    on_time = make_delivery(5, 60, 100, 2, 600.0)
    second_late = make_delivery(6, 40, 98, 1, 700.0)
    duplicate_with_new_ts = make_delivery(7, 10, 101, 2, 0.5)
    feed = Feed(spark, tmp_path, "payment_deliveries")
    batches = [
        history,
        [first_late, on_time],
        [second_late],
        [duplicate_with_new_ts, make_delivery(8, 70, 102, 2, 800.0)],
    ]
    changes = row_multiset(
        feed.play(revised_alerts(feed.stream, folders), *batches),
        "delivery_no",
        "seq",
        "change",
    )
    assert changes == row_multiset(
        [(3, 50, "raise"), (5, 60, "raise"), (6, 40, "raise"), (6, 50, "withdraw")]
    )
    assert hours_read == {0: set(), 1: {99}, 2: {99, 100}, 3: {0}}


@pytest.mark.parametrize(
    ("tables", "deliveries"), [("data_dir", 3), ("awkward_dir", 1), ("awkward_dir", 5)]
)
def test_reordering_matches_reference(spark, request, monkeypatch, tables, deliveries):
    input_dir, buffered, emitted, high_water_marks = (
        request.getfixturevalue(tables),
        [],
        [],
        [],
    )
    for delivery_no, ts, seq, *_ in fetch_sql_rows(input_dir, DELIVERIES_SQL):
        if not high_water_marks or ts > high_water_marks[-1][0]:
            high_water_marks.append((ts, delivery_no))
        if high_water_marks[-1][0] >= ts + MINUTE:
            emitted.append(
                (
                    delivery_no,
                    True,
                    next(
                        released_by
                        for max_ts, released_by in high_water_marks
                        if max_ts >= ts + MINUTE
                    ),
                )
            )
            continue
        insort(buffered, (ts, seq, delivery_no))
        while buffered[0][0] + MINUTE <= ts:
            emitted.append((buffered.pop(0)[2], False, delivery_no))
    emitted += [(delivery_no, False, None) for *_, delivery_no in buffered]

    monkeypatch.setattr(replay, "MIN_DELIVERIES", deliveries)
    result = row_multiset(
        feed_reorder_stream(spark, input_dir),
        "position",
        "delivery_no",
        "late",
        "released_by",
    )
    assert result == row_multiset(
        (position, *row) for position, row in enumerate(emitted, 1)
    )


def test_reordering_shuffles_each_row_only_twice(spark, tmp_path, folders):
    rows = [
        (delivery_no, at(delivery_no), delivery_no, at(delivery_no // 100 * 60), 1, 1.0)
        for delivery_no in range(1000)
    ]
    feed = Feed(spark, tmp_path, "payment_deliveries")
    job = sequencing_job(feed.stream, folders)
    shuffle_metrics = measure_shuffle(spark, lambda: feed.play(job, rows))
    expected = [
        (delivery_no, delivery_no + 1, delivery_no // 100 * 100 + 100)
        for delivery_no in range(900)
    ]
    assert row_multiset(
        job.result(), "delivery_no", "position", "released_by"
    ) == row_multiset(expected)
    assert shuffle_metrics.rows < 2.2 * len(rows)


def test_continuous_sql_keeps_on_time_rows_and_drops_rows_a_full_batch_late(
    spark, data_dir
):
    transactions_sql = """SELECT dense_rank() OVER (ORDER BY time_bucket(INTERVAL 12 HOURS, ts)), account_id, transaction_time
               FROM spend_transactions WHERE transaction_time IS NOT NULL ORDER BY ts, seq"""
    max_event_time, max_event_time_by_batch, count_bounds, dropped_count = (
        datetime.min,
        {},
        defaultdict(lambda: [0, 0]),
        0,
    )
    for batch_no, account, event_time in fetch_sql_rows(data_dir, transactions_sql):
        hour = event_time.replace(minute=0, second=0, microsecond=0)
        closes_at = hour + HOUR + timedelta(seconds=5)
        must_drop = max_event_time_by_batch.get(batch_no - 2, datetime.min) >= closes_at
        count_bounds[account, hour][0] += max_event_time < closes_at
        count_bounds[account, hour][1] += not must_drop
        dropped_count += must_drop
        max_event_time = max_event_time_by_batch[batch_no] = max(
            max_event_time, event_time
        )

    rows = continuous_sql_late_rows(spark, data_dir).collect()
    counts = {row[:2]: row.transactions for row in rows}
    closed_windows = {
        key
        for key in count_bounds
        if key[1] + HOUR + timedelta(seconds=5) <= max_event_time
    }
    assert dropped_count and len(counts) == len(rows) and set(counts) <= closed_windows
    assert all(
        count_bounds[key][0] <= counts.get(key, 0) <= count_bounds[key][1]
        for key in closed_windows
    )


def test_late_line_updates_window_without_duplicating_output(spark, tmp_path, folders):
    feed = Feed(spark, tmp_path, "text_lines")
    job = word_count(feed.stream, folders)
    expected = row_multiset([("a", at(0), at(5), 3), ("b", at(60), at(65), 1)])
    assert (
        row_multiset(
            feed.play(
                job, make_feed_rows((0, "a a"), (60, "b")), make_feed_rows((1, "a"))
            )
        )
        == expected
    )
    assert text_lines(f"{folders.output}/lines") == []
    job.finish()
    assert (row_multiset(job.result()), text_lines(f"{folders.output}/lines")) == (
        expected,
        ["a : 3", "b : 1"],
    )


def test_window_is_not_rewritten_after_allowed_lateness(spark, tmp_path, folders):
    feed = Feed(spark, tmp_path, "text_lines")
    job = word_count(feed.stream, folders, tolerance=timedelta(seconds=10))
    feed.play(
        job, make_feed_rows((0, "a a"), (60, "b")), make_feed_rows((1, "a"), (51, "c"))
    )
    job.finish()
    assert text_lines(f"{folders.output}/lines") == ["a : 2", "b : 1", "c : 1"]
    assert row_multiset(read_late_rows(spark, folders)) == row_multiset(
        [("a", at(0), at(5), 1)]
    )


def test_late_click_is_merged_into_sessions_or_routed_to_late_table(
    spark, tmp_path, folders
):
    lines = make_feed_rows(
        *((second, "u,a") for second in (100, 120, 150, 110, 105, 89))
    )
    feed = Feed(spark, tmp_path, "click_lines")
    job = bursts(feed.stream, folders)
    feed.play(job, lines[:3], lines[3:])
    job.finish()
    expected = [(at(100), at(130), 4), (at(150), at(160), 1)]
    assert row_multiset(
        job.result(), "session_start", "session_end", "count"
    ) == row_multiset(expected * 2)
    assert row_multiset(read_late_rows(spark, folders)) == row_multiset(lines[-1:])


def test_source_without_seq_and_ts_never_emits_an_hour_twice(spark, tmp_path, folders):
    (tmp_path / "in").mkdir()
    source_options, sink_options = (
        {"connector": "parquet", "path": str(tmp_path / name)}
        for name in ("in", "report")
    )
    job = final_report(spark, source_options, sink_options, folders)
    for batch_no, rows in enumerate(
        [[(1, 100, at(10)), (1, 1, at(3605))], [(1, 7, at(20))]]
    ):
        table = create_arrow_table(
            rows, "account_id BIGINT, amount BIGINT, transaction_time TIMESTAMP_NTZ"
        )
        pq.write_table(table, tmp_path / "in" / f"{batch_no}.parquet")
        job.catch_up()
    report = KeyedTable(spark, sink_options["path"], ["account_id", "log_ts"])
    assert (
        row_multiset(job.result())
        == row_multiset(report.read())
        == row_multiset([(1, at(0), 100)])
    )


def test_landing_deduplicates_old_row_by_reading_only_its_partition(
    spark, tmp_path, folders, monkeypatch
):
    original_read, files_read = HourlyTable.read, []

    def spy_read(table, hours, before):
        existing_df = original_read(table, hours, before)
        files_read.extend([] if existing_df is None else existing_df.inputFiles())
        return existing_df

    monkeypatch.setattr(HourlyTable, "read", spy_read)
    rows = make_feed_rows(*((3600 * hour, 1, 1.0) for hour in range(6)))
    feed = Feed(spark, tmp_path, "card_payments")
    assert row_multiset(
        feed.play(fraud.landing(feed.stream, folders), rows[:5], [rows[1], rows[5]])
    ) == row_multiset(rows)
    assert len(files_read) == 1


@pytest.mark.parametrize("ahead", [0, 1])
@pytest.mark.parametrize(
    ("build", "names", "statement"),
    [
        (keyword_watch, ["text_lines", "keyword_updates"], keywords_sql.MESSAGES),
        (
            fraud.spend_after_alerts,
            ["card_payments", "spend_transactions"],
            fraud_sql.SPEND_AFTER_ALERTS,
        ),
    ],
    ids=["keywords", "alerts"],
)
def test_two_feed_job_matches_batch_result_whichever_feed_leads(
    spark, awkward_dir, tmp_path, folders, build, names, statement, ahead
):
    feeds = [Feed(spark, tmp_path, name) for name in names]
    leading_rows, lagging_rows = (
        fetch_sql_rows(awkward_dir, f"FROM {names[side]} ORDER BY ts, seq")
        for side in (ahead, 1 - ahead)
    )
    job = build(*(feed.stream for feed in feeds), folders)
    with job.running() as queries:
        for side, rows in [
            (ahead, leading_rows),
            (1 - ahead, lagging_rows[:31]),
            (1 - ahead, lagging_rows[31:]),
        ]:
            feeds[side].deliver(rows)
            drain(queries)
    job.finish()
    assert_matches_sql(job.result(), awkward_dir, statement)


def test_buffered_lines_are_emitted_after_update_feed_idle_timeout(
    spark, tmp_path, folders
):
    lines_feed = Feed(spark, tmp_path, "text_lines")
    updates_feed = Feed(spark, tmp_path, "keyword_updates")
    job = keyword_watch(
        lines_feed.stream,
        updates_feed.stream,
        folders,
        patience=timedelta(milliseconds=1),
    )
    rows = make_feed_rows((1, "java"), (2, "java"))
    assert lines_feed.play(job, rows[:1]).isEmpty()
    assert lines_feed.play(job, rows[1:]).count() == 2
