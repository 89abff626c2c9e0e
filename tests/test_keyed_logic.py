"""Check that user-defined keyed logic matches a plain Python reference in both batch and streaming mode."""

from datetime import timedelta
from math import nan

import pytest

from tests.support import Feed, row_multiset, fetch_sql_rows, make_feed_rows
from weirline.plans.markers.attempts import LeasedAttemptTracker
from weirline.plans.markers.parse import parse_markers
from weirline.plans.markers.queries import (
    custom_keyed_process,
    custom_keyed_process_stream,
)
from weirline.plans.markers.sql import MARKERS_CTE
from weirline.streaming.keyed import KeyedLogic, keyed_job

LEASE = timedelta(minutes=30)


def reference_attempts(markers: list[tuple]) -> list[tuple]:
    running, ended = {}, []
    for seq, ts, key, marker in markers:
        for expired_key in [
            running_key for running_key, attempt in running.items() if attempt[3] <= ts
        ]:
            ended.append((expired_key, *running.pop(expired_key), "lost"))
        if key in running and marker in ("START", "END"):
            ended.append(
                (
                    key,
                    *running.pop(key)[:3],
                    ts,
                    {"START": "restarted", "END": "finished"}[marker],
                )
            )
        if marker == "START":
            running[key] = (seq, ts, 0, ts + LEASE)
        elif key in running:
            running[key] = (*running[key][:2], running[key][2] + 1, ts + LEASE)
    return ended


def read_markers(data_dir: str) -> list[tuple]:
    return fetch_sql_rows(
        data_dir, f"WITH {MARKERS_CTE} SELECT * FROM markers ORDER BY ts, seq"
    )


def test_batch_matches_reference(spark, data_dir):
    assert row_multiset(custom_keyed_process(spark, data_dir)) == row_multiset(
        reference_attempts(read_markers(data_dir))
    )


@pytest.mark.parametrize("query", [custom_keyed_process, custom_keyed_process_stream])
def test_skewed_key_matches_reference_with_small_slices(
    spark, awkward_dir, tiny_slices, query
):
    expected = reference_attempts(read_markers(awkward_dir))
    assert {attempt[-1] for attempt in expected} == {"finished", "restarted", "lost"}
    assert row_multiset(query(spark, awkward_dir)) == row_multiset(expected)


def test_stream_matches_reference_after_restart(spark, awkward_dir, tmp_path, folders):
    lines = fetch_sql_rows(awkward_dir, "SELECT * FROM marker_lines ORDER BY ts, seq")
    sentinel_seq_ts = (0, lines[-1][1] + 2 * LEASE)
    feed = Feed(spark, tmp_path, "marker_lines")
    job = keyed_job(
        parse_markers(feed.stream), ["key"], LeasedAttemptTracker(), folders
    )
    feed.play(job, lines[:150][::-1])
    attempts_df = feed.play(
        job, lines[150:151], [*lines[151:], (*sentinel_seq_ts, "z,PING")]
    )
    assert row_multiset(attempts_df) == row_multiset(
        reference_attempts(
            [*read_markers(awkward_dir), (*sentinel_seq_ts, "z", "PING")]
        )
    )


def test_stream_passes_exact_values_to_keyed_logic(spark, tmp_path, folders):
    class RowFormatter(KeyedLogic):
        output_schema = "account_id BIGINT, seen STRING"

        def on_row(self, row, context):
            yield row.account_id, f"{context.key} {row.amount} {type(row.ts).__name__}"

    large_id = 2**62 + 1
    feed = Feed(spark, tmp_path, "card_payments")
    job = keyed_job(feed.stream, ["account_id"], RowFormatter(), folders)
    result_df = feed.play(
        job, make_feed_rows((0, large_id, 0.1), (1, large_id, nan), (2, None, None))
    )
    expected = [
        (large_id, f"({large_id},) 0.1 datetime"),
        (large_id, f"({large_id},) nan datetime"),
        (None, "(None,) None datetime"),
    ]
    assert row_multiset(result_df) == row_multiset(expected)
