"""Tests for the tables written by the batch loads. The malformed lines and response bodies are synthetic."""

from datetime import date

import pytest

from tests.support import at, row_multiset, create_df, make_feed_rows
from weirline.plans.clicks.reports import ingest_clicks
from weirline.plans.polls.reports import validate_polls
from weirline.plans.spend.reports import REPORT_KEY, merge_daily_loads, rebuild_report
from weirline.plans.words.gate import ForbiddenWordError, validate_and_publish
from weirline.sinks.tables import KeyedTable, SnapshotTable

DAY = 86400
VALID_BODY = '{"account_id":1,"amount":7,"transaction_time":"2024-03-10 00:10:00"}'


def read_snapshot(spark, path):
    return SnapshotTable(spark, str(path)).read()


def polls(spark, *responses):
    return create_df(
        spark,
        make_feed_rows(
            *((0, "a", "GET", None, *response, None) for response in responses)
        ),
        "spend_polls",
    )


def test_every_line_is_either_clean_or_quarantined(spark, tmp_path):
    lines = make_feed_rows((0, "an eggo, gg!"), (0, "Gg and gg"), (0, None), (0, ""))
    assert row_multiset(
        validate_and_publish(create_df(spark, lines, "text_lines"), str(tmp_path))
    ) == row_multiset([(*lines[1], "Gg", 2)])
    assert row_multiset(read_snapshot(spark, tmp_path / "clean")) == row_multiset(
        [lines[0], *lines[2:]]
    )


def test_fail_mode_reports_forbidden_word_and_publishes_nothing(spark, tmp_path):
    lines_df = create_df(
        spark, make_feed_rows((0, "fine"), (0, "not gG")), "text_lines"
    )
    with pytest.raises(ForbiddenWordError, match="line 2 .* 'gG'"):
        validate_and_publish(lines_df, str(tmp_path), "fail")
    assert not list(tmp_path.iterdir())
    assert validate_and_publish(lines_df, str(tmp_path), "fail", word="other").isEmpty()
    assert read_snapshot(spark, tmp_path / "clean").count() == 2


def test_malformed_clicks_are_quarantined_unchanged(spark, tmp_path):
    ingest_clicks(
        create_df(
            spark,
            make_feed_rows((0, " u,a\r,,"), (0, "u,,a,"), (0, None)),
            "click_lines",
        ),
        str(tmp_path),
    )
    assert row_multiset(
        read_snapshot(spark, tmp_path / "clicks"), "user_id", "article_id"
    ) == row_multiset([(" u", "a\r")])
    assert row_multiset(
        read_snapshot(spark, tmp_path / "quarantine"), "value", "fields"
    ) == row_multiset([("u,,a,", 3), (None, 0)])


def test_rejected_polls_are_quarantined_with_reason_and_body(spark, tmp_path):
    rejected = {
        "failed": (None, None),
        "bad_status": (500, VALID_BODY),
        "not_object": (200, "<html>"),
    }
    rejected |= {"bad_field": (200, '{"amount":"7"}'), "no_time": (200, "{}")}
    validate_polls(polls(spark, (200, VALID_BODY), *rejected.values()), str(tmp_path))
    assert row_multiset(
        read_snapshot(spark, tmp_path / "transactions"), "amount", "transaction_time"
    ) == row_multiset([(7, at(600))])
    quarantined = row_multiset(
        read_snapshot(spark, tmp_path / "quarantine"), "outcome", "status", "body"
    )
    assert quarantined == row_multiset(
        (outcome, *response) for outcome, response in rejected.items()
    )


def test_backfill_rerun_overwrites_previous_report(spark, tmp_path):
    for _ in range(2):
        rebuild_report(
            polls(spark, (200, VALID_BODY), (500, VALID_BODY)),
            SnapshotTable(spark, str(tmp_path)),
        )
    assert row_multiset(read_snapshot(spark, tmp_path)) == row_multiset(
        [(1, at(0), 14)]
    )


def test_daily_merge_resumes_from_first_missing_load(spark, tmp_path):
    class FailOnSecondUpsertTable(KeyedTable):
        def upsert(self, df, batch_id):
            if self.batch_ids():
                raise OSError("made-up crash")
            super().upsert(df, batch_id)

    rows = make_feed_rows(
        (0, None, 1, at(0)),
        (DAY, None, 2, at(5)),
        (DAY, 1, None, at(DAY)),
        (2 * DAY, None, 4, at(9)),
    )
    transactions_df = create_df(spark, rows, "spend_transactions")
    with pytest.raises(OSError):
        merge_daily_loads(
            transactions_df, FailOnSecondUpsertTable(spark, str(tmp_path), REPORT_KEY)
        )

    report_table = KeyedTable(spark, str(tmp_path), REPORT_KEY)
    assert merge_daily_loads(transactions_df, report_table) == [
        date(2024, 3, 11),
        date(2024, 3, 12),
    ]
    assert merge_daily_loads(transactions_df, report_table) == []
    assert row_multiset(report_table.read()) == row_multiset(
        [
            (None, at(0), 7, 3, date(2024, 3, 12)),
            (1, at(DAY), None, 1, date(2024, 3, 11)),
        ]
    )
