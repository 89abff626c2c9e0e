"""Tests for the streaming jobs, using hand-written cases with edge-case micro-batch boundaries."""

import json
from collections import Counter
from datetime import UTC, datetime, timedelta
from functools import partial
from math import nan

import pytest

from tests.fake_web import ScriptedTransport
from tests.support import (
    Feed,
    at,
    row_multiset,
    drain,
    fetch_sql_rows,
    make_feed_rows,
    text_lines,
)
from weirline.plans.clicks import jobs as clicks
from weirline.plans.clicks.queries import wall_clock_click_counts
from weirline.plans.clicks.sql import CLICKS_CTE
from weirline.plans.feeds.jobs import running_total
from weirline.plans.fraud import jobs as fraud
from weirline.plans.fraud.rule import ANY_TIME_RULE, ONE_MINUTE_RULE
from weirline.plans.keywords.jobs import keyword_watch
from weirline.plans.markers import jobs as markers
from weirline.plans.markers.parse import TIME_LIMIT
from weirline.plans.polls.jobs import changes
from weirline.plans.spend import jobs as spend
from weirline.plans.words.jobs import word_count
from weirline.plans.words.queries import wall_clock_window_counts
from weirline.plans.words.sql import WINDOW_COUNTS
from weirline.sinks.http import StubReceiver
from weirline.sinks.tables import KeyedTable, SnapshotTable
from weirline.streaming import ordered
from weirline.streaming.ordered import KeyedState, read_output_stream
from weirline.streaming.reorder import reordering_job

HOUR, DAY = 3600, 86400


def carried(spark, folders):
    return SnapshotTable(spark, f"{folders.state}/carried").read()


def get_posted_payloads(receiver: StubReceiver) -> list[dict]:
    return [json.loads(payload) for (payload,) in sorted(receiver.received().collect())]


# The fourth transaction closes the hour 0 window, so the fifth and sixth are late. The hour 2 window never closes.
SPENDING = [
    (1, 1, 600),
    (1, 2, 3604),
    (1, 4, 1200),
    (None, None, 3605),
    (1, 16, 1800),
    (1, 32, 2400),
    (1, 64, 7205),
]
BODIES = [
    json.dumps(
        {
            "account_id": account_id,
            "amount": amount,
            "transaction_time": str(at(seconds)),
        }
    )
    for account_id, amount, seconds in SPENDING
]
EXPECTED_REPORT = [(1, at(0), 5), (1, at(HOUR), 2), (None, at(HOUR), None)]


@pytest.mark.parametrize("polls_per_batch", [1, 7])
def test_spend_report_drops_same_late_rows_for_any_batch_size(
    spark, tmp_path, folders, polls_per_batch
):
    feed = Feed(spark, tmp_path, "spend_polls")
    receiver = StubReceiver(spark)
    source = {"connector": "responses", "path": str(feed.folder)}
    sink = {"connector": "http", **receiver.options}
    polls = make_feed_rows(*((0, "a", "GET", None, 500, body, None) for body in BODIES))
    batches = [
        polls[start : start + polls_per_batch][::-1]
        for start in range(0, len(polls), polls_per_batch)
    ]

    job = spend.final_report(spark, source, sink, folders, transport=receiver.transport)
    assert row_multiset(feed.play(job, *batches)) == row_multiset(EXPECTED_REPORT)
    assert get_posted_payloads(receiver) == [
        {"account_id": 1, "log_ts": "2024-03-10 00:00:00", "amount": 5},
        {"account_id": 1, "log_ts": "2024-03-10 01:00:00", "amount": 2},
        {"log_ts": "2024-03-10 01:00:00"},
    ]
    assert row_multiset(carried(spark, folders)) == row_multiset([(1, 64, at(7205))])


def test_spend_report_polls_http_source(spark, tmp_path, folders):
    responses = [None, (200, "oops"), *((200, body) for body in BODIES)]
    source = {
        "connector": "http",
        "url": "till.invalid/next",
        "type": "get",
        "pause": "0",
        "polls_per_batch": "5",
    }
    sink = {"connector": "parquet", "path": str(tmp_path / "report")}
    job = spend.final_report(
        spark,
        source,
        sink,
        folders,
        transport=ScriptedTransport({source["url"]: responses}),
    )
    job.catch_up()
    job.catch_up()
    assert row_multiset(
        KeyedTable(spark, sink["path"], ["account_id", "log_ts"]).read()
    ) == row_multiset(EXPECTED_REPORT)


@pytest.mark.parametrize(
    ("rule", "alerted"),
    [(ANY_TIME_RULE, [1, 5, 6, 7, 8, 8]), (ONE_MINUTE_RULE, [1, 6, 7, 8, 8])],
)
def test_fraud_alerts(spark, tmp_path, folders, rule, alerted):
    payments_by_account = {
        1: {0: 0.5, 10: 600},
        2: {0: 0.5, 5: 20, 10: 600},
        3: {0: 1.0, 10: 600},
        4: {0: 0.5, 10: 500},
        5: {0: 0.5, 60: 600},
        6: {0: 0.5, 50: 0.2, 100: 600},
        7: {0: -3, 1: 600, 2: 700},
        8: {0: 0.5, 1: 600, 2: 0.5, 3: 600},
        9: {1: 600},
        10: {0: 0.5, 1: nan, 2: 600},
        11: {40: 0.5},
    }
    rows = make_feed_rows(
        *sorted(
            (second, account_id, amount)
            for account_id, payments in payments_by_account.items()
            for second, amount in payments.items()
        )
    )
    feed = Feed(spark, tmp_path, "card_payments")
    receiver = StubReceiver(spark)
    # Each non-empty batch includes duplicates of all earlier rows.
    alerts_df = feed.play(
        fraud.alerts(feed.stream, folders, rule, receiver.sink()),
        rows[:9],
        [],
        rows[:17],
        rows,
    )
    assert sorted(row.account_id for row in alerts_df.collect()) == alerted
    assert (
        sorted(alert["account_id"] for alert in get_posted_payloads(receiver))
        == alerted
    )
    last_payments = [
        (account_id, at(max(payments)))
        for account_id, payments in payments_by_account.items()
    ]
    assert row_multiset(
        KeyedState(spark, folders, ["account_id"]).table.read(), "account_id", "ts"
    ) == row_multiset(last_payments)


def test_suppressed_notifications_do_not_extend_cooldown(spark, tmp_path, folders):
    account_id = 2**62 + 1
    times = [0, 0, 3599, 3600, 7199, 9000]
    rows = make_feed_rows(
        *((second, account_id, amount) for second in times for amount in (0.5, 600))
    )
    feed = Feed(spark, tmp_path, "card_payments")
    receiver = StubReceiver(spark)
    feed.play(fraud.notifications(feed.stream, folders, receiver.sink()), rows[:5])
    sent_df = feed.play(
        fraud.notifications(feed.stream, folders, receiver.sink()), rows[5:]
    )
    assert row_multiset(sent_df, "ts", "held_back") == row_multiset(
        [(at(0), 0), (at(3600), 2), (at(9000), 1)]
    )
    assert [
        notification["account_id"] for notification in get_posted_payloads(receiver)
    ] == [account_id] * 3


def test_spend_is_flagged_for_one_day_even_if_payment_stream_is_ahead(
    spark, tmp_path, folders
):
    payment_feed = Feed(spark, tmp_path, "card_payments")
    spend_feed = Feed(spark, tmp_path, "spend_transactions")
    job = fraud.spend_after_alerts(payment_feed.stream, spend_feed.stream, folders)
    payment_feed.play(
        job,
        make_feed_rows(
            (0, 1, 0.5),
            (10, 1, 600),
            (3 * DAY, 1, 0.5),
            (3 * DAY, 1, 600),
            (4 * DAY, 2, 1),
        ),
    )
    transactions = make_feed_rows(
        *(
            (second, 1, 2**62 + 1, None)
            for second in [9, 10, DAY + 9, DAY + 10, 3 * DAY]
        )
    )
    flagged_df = spend_feed.play(job, transactions[:2], transactions[2:])
    assert row_multiset(flagged_df, "seq", "alert_seq", "amount") == row_multiset(
        [(2, 2, 2**62 + 1), (3, 2, 2**62 + 1), (5, 4, 2**62 + 1)]
    )
    assert row_multiset(
        carried(spark, folders).filter("own IS NOT NULL"), "own.seq"
    ) == row_multiset([(4,)])


def test_word_counts_are_emitted_on_window_close_or_end_of_input(
    spark, tmp_path, folders
):
    lines = make_feed_rows(
        (0, "a b a"), (1, "a  b "), (2, " A"), (3, ""), (4, "  "), (4, None), (6, "a")
    )
    feed = Feed(spark, tmp_path, "text_lines")
    job = word_count(feed.stream, folders, tolerance=timedelta(seconds=1))
    assert feed.play(job, lines[:2]).isEmpty()
    assert row_multiset(feed.play(job, lines[2:]), "word", "count") == row_multiset(
        {"a": 3, "b": 2, "A": 1, "": 3}.items()
    )
    job.finish()
    assert text_lines(f"{folders.output}/lines") == [
        " : 3",
        "A : 1",
        "a : 1",
        "a : 3",
        "b : 2",
    ]


def test_out_of_order_feed_loses_no_lines(spark, tmp_path, folders):
    feed = Feed(spark, tmp_path, "text_lines")
    reorder_stage = reordering_job(
        feed.stream, timedelta(seconds=60), folders.stage("reorder")
    )
    job = word_count(
        read_output_stream(reorder_stage, feed.stream.schema),
        folders,
        tolerance=timedelta(0),
    ).after(reorder_stage)
    batches = [
        make_feed_rows((0, "a"), (30, "b")),
        make_feed_rows((59, "c")),
        make_feed_rows((1, "a"), (100, "d")),
    ]
    assert row_multiset(feed.play(job, *batches), "word", "count") == row_multiset(
        [("a", 2)]
    )
    job.finish()
    assert text_lines(f"{folders.output}/lines") == ["a : 2", "b : 1", "c : 1", "d : 1"]


def test_processing_time_windows_close_on_idle_feed_and_count_all_words(
    spark, awkward_dir
):
    started_at = datetime.now(UTC).replace(tzinfo=None)
    counts_df = wall_clock_window_counts(spark, awkward_dir)
    expected_totals = fetch_sql_rows(
        awkward_dir, f"SELECT word, sum(count) FROM ({WINDOW_COUNTS}) GROUP BY word"
    )
    assert row_multiset(counts_df.groupBy("word").sum("count")) == row_multiset(
        expected_totals
    )
    for start, end in row_multiset(counts_df, "window_start", "window_end"):
        assert (start.second % 5, start.microsecond, end - start) == (
            0,
            0,
            timedelta(seconds=5),
        )
        assert started_at < end <= datetime.now(UTC).replace(tzinfo=None)


CLICK_LINES = make_feed_rows(
    (0, "u1,a1"),
    (1, "u1,a2"),
    (2, "u2,a1,,"),
    (3, "u3,"),
    (4, "u3,a1,x"),
    (5, ",a1"),
    (15, "u1,a1"),
    (26, "u1,a1"),
)


def test_click_metrics_are_written_as_lines_for_each_metric(spark, tmp_path, folders):
    feed = Feed(spark, tmp_path, "click_lines")
    job = clicks.metrics(feed.stream, folders)
    feed.play(job, CLICK_LINES[:1], CLICK_LINES[1:])
    job.finish()
    expected = {
        "user": ["(u1,2)", "(u2,1)", "(,1)", "(u1,1)", "(u1,1)"],
        "article": ["(a1,2)", "(a2,1)", "(a1,1)", "(a1,1)", "(a1,1)"],
        "total": ["(全部,4)", "(全部,1)", "(全部,1)"],
    }
    actual = row_multiset(spark.read.text(f"{folders.output}/lines"), "metric", "value")
    assert actual == row_multiset(
        (metric, line) for metric, lines in expected.items() for line in lines
    )


def test_steady_feed_fills_consecutive_processing_time_windows_with_contiguous_clicks(
    spark, data_dir
):
    counts = wall_clock_click_counts(spark, data_dir).collect()
    remaining = fetch_sql_rows(
        data_dir, f"WITH {CLICKS_CTE} SELECT * FROM clicks ORDER BY ts, seq"
    )
    expected = Counter()
    window_starts = sorted({row.window_start for row in counts if row.metric == "user"})
    for start in window_starts:
        click_count = sum(
            row["count"]
            for row in counts
            if (row.metric, row.window_start) == ("user", start)
        )
        window_clicks = remaining[:click_count]
        remaining = remaining[click_count:]
        for *_, user, article in window_clicks:
            expected.update([("user", user, start), ("article", article, start)])
        expected[
            "total", "全部", start - timedelta(seconds=start.second % 10)
        ] += click_count
    assert row_multiset((row[:3], row["count"]) for row in counts) == row_multiset(
        expected.items()
    )
    assert not remaining
    assert len(window_starts) >= 4 and window_starts[-1] - window_starts[
        0
    ] == timedelta(seconds=5 * len(window_starts) - 5)


def test_session_stays_open_for_click_at_exact_gap_boundary(spark, tmp_path, folders):
    feed = Feed(spark, tmp_path, "click_lines")
    job = clicks.bursts(feed.stream, folders, tolerance=timedelta(0))
    closed_sessions_df = feed.play(
        job, [*CLICK_LINES[:6], (0, at(15), "u9,a9")], CLICK_LINES[6:]
    )
    expected = [
        ("a1", at(25), 4),
        ("a2", at(11), 1),
        ("a9", at(25), 1),
        ("全部", at(25), 6),
    ]
    assert row_multiset(
        closed_sessions_df, "key", "session_end", "count"
    ) == row_multiset(expected)
    job.finish()
    assert row_multiset(job.result(), "key", "session_end", "count") == row_multiset(
        [*expected, ("a1", at(36), 1), ("全部", at(36), 1)]
    )


def test_article_reenters_leaderboard_with_full_click_count(spark, tmp_path, folders):
    feed = Feed(spark, tmp_path, "click_lines")
    first_batch = make_feed_rows((9, "u,b"), (9, "u,b"), (9, "u,a"), (DAY, "u,c"))
    second_batch = make_feed_rows((1, "u,a"))
    leaderboard_df = feed.play(
        clicks.leaderboard(feed.stream, folders, count=1), first_batch, second_batch
    )
    assert row_multiset(leaderboard_df, "rank", "article_id", "clicks") == row_multiset(
        [(1, "a", 2), (1, "c", 1)] * 4
    )


def test_keyword_watch_applies_updates_while_running(spark, tmp_path, folders):
    line_feed = Feed(spark, tmp_path, "text_lines")
    update_feed = Feed(spark, tmp_path, "keyword_updates")
    lines = make_feed_rows(
        (1, "javascript"),
        (2, "Java"),
        (9, "spark"),
        (10, "pyspark"),
        (11, "java"),
        (21, "100%s"),
    )
    with keyword_watch(
        line_feed.stream, update_feed.stream, folders
    ).running() as queries:
        keywords = make_feed_rows(
            (10, "java"), (10, "spark"), (10, None), (20, ""), (22, None)
        )
        for feed, rows in [
            (line_feed, lines[:2]),
            (update_feed, keywords),
            (line_feed, lines[2:4]),
            (line_feed, lines[4:]),
        ]:
            feed.deliver(rows)
            drain(queries)
    expected_messages = [
        "触发短句:100%s, 关键字：",
        "触发短句:javascript, 关键字：java",
        "触发短句:pyspark, 关键字：spark",
    ]
    assert text_lines(f"{folders.output}/lines") == expected_messages
    assert row_multiset(carried(spark, folders), "own.keyword") == row_multiset([("",)])


@pytest.mark.parametrize(
    ("limit", "long_pair"), [(None, ["(f,14400000)"]), (TIME_LIMIT, [])]
)
def test_durations(spark, tmp_path, folders, limit, long_pair):
    # Synthetic lines, including the malformed ones.
    initial_lines = [
        (0, line)
        for line in "a,START b,START c,END c,START d,START e,start START f,START".split()
    ]
    middle_lines = [(1, ","), (1, "d,PING"), (1, "e,END"), (2, "b,START"), (2, "d,END")]
    rows = make_feed_rows(
        *initial_lines,
        *middle_lines,
        (3, "a,END"),
        (3, "b,END"),
        (3, "d,END"),
        (4, "END"),
        (14400, "f,END"),
    )
    feed = Feed(spark, tmp_path, "marker_lines")
    feed.play(
        markers.durations(feed.stream, folders, limit), rows[:8], rows[8:13], rows[13:]
    )
    assert text_lines(f"{folders.output}/lines") == [
        "(-1,4000)",
        "(a,3000)",
        "(b,1000)",
        "(d,2000)",
        *long_pair,
    ]
    assert row_multiset(
        KeyedState(spark, folders, ["key"]).table.read().filter("marker = 'START'"),
        "key",
    ) == row_multiset([("c",)])


def test_compaction_evicts_finished_and_expired_tasks(
    spark, tmp_path, folders, monkeypatch
):
    monkeypatch.setattr(ordered, "KeyedTable", partial(KeyedTable, snapshot_every=2))
    rows = make_feed_rows(
        (0, "old,START"),
        (1, "done,START"),
        (9, "done,END"),
        (14400, "new,START"),
        (14401, "new,END"),
    )
    feed = Feed(spark, tmp_path, "marker_lines")
    pairs_df = feed.play(
        markers.durations(feed.stream, folders, TIME_LIMIT),
        rows[:2],
        rows[2:4],
        rows[4:],
    )
    assert row_multiset(
        SnapshotTable(spark, f"{folders.state}/keyed/snapshots").read(), "key"
    ) == row_multiset([("new",)])
    assert row_multiset(pairs_df, "key") == row_multiset([("done",), ("new",)])


def test_timeout_is_emitted_once_when_any_line_reaches_deadline(
    spark, tmp_path, folders
):
    rows = make_feed_rows(
        (0, "a,START"),
        (1, "b,START"),
        (14399.999999, None),
        (14400, None),
        (14400, "a,END"),
    )
    feed = Feed(spark, tmp_path, "marker_lines")
    job = markers.timeouts(feed.stream, folders)
    assert feed.play(job, rows[:3]).isEmpty()
    assert (
        row_multiset(feed.play(job, rows[3:4]))
        == row_multiset(feed.play(job, rows[4:]))
        == row_multiset([(1, "a", at(0), at(14400))])
    )
    assert row_multiset(carried(spark, folders), "key") == row_multiset([("b",)])


def test_unchanged_response_is_deduplicated_across_batches_and_failed_polls(
    spark, tmp_path, folders
):
    responses = [(200, "x"), (500, "y"), (200, ""), (200, "x"), (200, "y"), (200, "x")]
    rows = make_feed_rows(
        *((0, "a", "GET", None, *response, None) for response in responses)
    )
    feed = Feed(spark, tmp_path, "spend_polls")
    changed_df = feed.play(changes(feed.stream, folders), rows[:1], rows[1:3], rows[3:])
    assert row_multiset(changed_df, "poll_seq") == row_multiset(zip([1, 5, 6]))


def test_running_total_of_doubled_numbers(spark, tmp_path, folders):
    numbers = list(enumerate([1, 2, 3, 5, 6, 7, 8, 9]))
    feed = Feed(spark, tmp_path, "number_feed")
    totals_df = feed.play(
        running_total(feed.stream, folders), [], numbers[:3], numbers[:2:-1]
    )
    assert row_multiset(totals_df) == row_multiset(
        enumerate([2, 6, 12, 22, 34, 48, 64, 82])
    )
