"""Test the range-sliced operators against sequential reference implementations and for balance under heavy skew."""

from datetime import timedelta
from itertools import groupby

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_add

from tests.support import at, row_multiset, create_df
from weirline.folders import materialize
from weirline.functions.time import timestamp_literal
from weirline.operators.as_of import join_as_of
from weirline.operators.lateness import mark_late
from weirline.operators.ordered import (
    ARRIVAL_ORDER,
    SLICE_COL,
    RangeSlices,
    with_next,
    with_previous,
    with_running,
)
from weirline.operators.search import SortedConstants
from weirline.operators.streaks import find_streaks
from weirline.operators.windows import count_by_session

SCHEMA = "ts TIMESTAMP_NTZ, seq BIGINT, key STRING, value INT"


def numbered(entries: list[tuple]) -> list[tuple]:
    return [
        (at(second), seq, key, value)
        for seq, (second, key, value) in enumerate(entries)
    ]


entry_strategy = st.tuples(
    st.integers(0, 12),
    st.sampled_from(["hot", "hot", "hot", "", None]),
    st.none() | st.integers(-3, 30),
)
tables = st.lists(entry_strategy, min_size=25, max_size=70).map(numbered)
few_examples = settings(
    max_examples=3,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def group_by_key(rows: list[tuple], keys: list[str]) -> list[list[tuple]]:
    """Group rows by key, with each group in arrival order."""
    groups: dict = {}
    for row in sorted(rows):
        groups.setdefault(row[2] if keys else None, []).append(row)
    return list(groups.values())


@pytest.mark.parametrize("keys", [["key"], []])
@few_examples
@given(rows=tables)
@example(rows=[])
def test_lag_and_lead(spark, tiny_slices, keys, rows):
    seq_groups = [[row[1] for row in group] for group in group_by_key(rows, keys)]
    triples = [
        triple
        for group in seq_groups
        for triple in zip([None, *group], group, [*group[1:], None])
    ]
    df = create_df(spark, rows, SCHEMA)

    lagged_rows = row_multiset(
        with_previous(df, keys, ["seq"]), "previous.seq", "seq", "is_last"
    )
    assert lagged_rows == row_multiset(
        (prev_seq, seq, next_seq is None) for prev_seq, seq, next_seq in triples
    )
    assert row_multiset(
        with_next(df, keys, ["seq"]), "seq", "next.seq"
    ) == row_multiset(triple[1:] for triple in triples)


@pytest.mark.parametrize("keys", [["key"], []])
@few_examples
@given(rows=tables)
@example(rows=[])
def test_running_sums_and_maxima(spark, tiny_slices, keys, rows):
    expected = []
    for group in group_by_key(rows, keys):
        seen = []
        for _, seq, _, value in group:
            seen += [] if value is None else [value]
            expected.append((seq, sum(seen), max(seen, default=None)))

    value = col("value")
    result_df = with_running(
        create_df(spark, rows, SCHEMA),
        keys,
        sums={"total": value},
        maxima={"peak": value},
    )
    assert row_multiset(result_df, "seq", "total", "peak") == row_multiset(expected)


@pytest.mark.parametrize("inclusive", [True, False])
def test_running_aggregates_include_all_rows_across_materialized_slices(
    spark, tiny_slices, inclusive
):
    rows = numbered(
        [(seq // 7, "hot" if seq % 3 else None, seq + 1) for seq in range(60)]
    )
    expected = []
    for group in group_by_key(rows, ["key"]):
        for index, row in enumerate(group):
            seen = [value for *_, value in group[: index + inclusive]]
            expected.append((row[1], sum(seen), max(seen, default=None)))

    aggregations = {"sums": {"total": col("value")}, "maxima": {"peak": col("value")}}
    result_df = with_running(
        create_df(spark, rows, SCHEMA),
        ["key"],
        **aggregations,
        inclusive=inclusive,
        store=materialize,
    )
    assert row_multiset(result_df, "seq", "total", "peak") == row_multiset(expected)


@few_examples
@given(rows=tables)
@example(rows=numbered([(0, "hot", 9)] * 60))
def test_finds_streaks_within_and_across_slices(spark, tiny_slices, rows):
    expected = []
    for group in group_by_key(rows, ["key"]):
        runs = [
            (is_match, list(run))
            for is_match, run in groupby(group, lambda row: (row[3] or 0) > 0)
        ]
        for (is_match, run), next_seq in zip(
            runs, [*(next_run[0][1] for _, next_run in runs[1:]), None]
        ):
            if is_match and len(run) >= 2:
                expected.append((run[0][1], run[-1][1], len(run), next_seq))

    result_df = find_streaks(
        create_df(spark, rows, SCHEMA),
        ["key"],
        col("value") > 0,
        min_length=2,
        ended_by=["seq"],
    )
    assert row_multiset(
        result_df, "first.seq", "last.seq", "length", "ended_by.seq"
    ) == row_multiset(expected)


@pytest.mark.parametrize(
    ("keys", "max_inline_bytes"), [([], 1 << 20), ([], 0), (["key"], 1 << 20)]
)
@few_examples
@given(rows=tables, updates=tables)
@example(rows=numbered([(0, "hot", 1)]), updates=[])
def test_as_of_join_with_binary_search_and_merge_strategies(
    spark, tiny_slices, keys, max_inline_bytes, rows, updates
):
    def match_latest_update(row: tuple) -> tuple:
        candidates = [
            update
            for update in updates
            if not keys or (row[2] is not None and update[2] == row[2])
        ]
        _, seq, _, value = max(
            (update for update in candidates if update[0] <= row[0]), default=[None] * 4
        )
        return row[1], seq, value

    joined_df = join_as_of(
        create_df(spark, rows, SCHEMA),
        create_df(spark, updates, SCHEMA),
        "update",
        keys,
        max_inline_bytes,
    )
    assert row_multiset(joined_df, "seq", "update.seq", "update.value") == row_multiset(
        map(match_latest_update, rows)
    )


@few_examples
@given(rows=tables)
@example(rows=[])
def test_lateness_is_evaluated_per_row(spark, rows):
    timestamped_rows = [row for row in sorted(rows) if row[3] is not None]
    expected = []
    for row in timestamped_rows:
        window_start = row[3] // 10 * 10
        closing_row = next(
            (other for other in timestamped_rows if other[3] >= window_start + 10 + 2),
            None,
        )
        expected.append(
            (
                row[1],
                at(window_start),
                closing_row and closing_row[1],
                closing_row is not None and closing_row < row,
            )
        )

    events_df = create_df(spark, rows, SCHEMA).withColumn(
        "time", timestamp_add("SECOND", "value", timestamp_literal(at(0)))
    )
    marked_df = mark_late(
        events_df, "time", timedelta(seconds=10), timedelta(seconds=2)
    )
    assert row_multiset(
        marked_df, "seq", "window_start", "closer.seq", "is_late"
    ) == row_multiset(expected)


@few_examples
@given(
    gaps=st.lists(
        st.sampled_from([0, 3, 10, 10, 10.000001, 20, 3580, 3590]),
        min_size=40,
        max_size=80,
    )
)
@example(gaps=[10] * 1200 + [11, 10])
@example(gaps=[3590, 10, 3590, 10.000001])
def test_sessions_merge_at_exact_gap_and_across_time_buckets(spark, gaps):
    gap, sessions = timedelta(seconds=10), [[at(0)]]
    for seconds in gaps:
        ts = sessions[-1][-1] + timedelta(seconds=seconds)
        if seconds > 10:
            sessions.append([])
        sessions[-1].append(ts)

    df = create_df(
        spark, [(ts,) for session in sessions for ts in session], "ts TIMESTAMP_NTZ"
    )
    assert row_multiset(count_by_session(df, [], gap)) == row_multiset(
        (times[0], times[-1] + gap, len(times)) for times in sessions
    )


@pytest.mark.parametrize("size", [0, 1, 2, 7, 8, 5000])
def test_binary_search_counts_smaller_constants(spark, size):
    constants = SortedConstants.fetch(
        spark.range(size).selectExpr("2 * id AS even"), size
    )
    counts_df = constants.with_count(
        spark.range(-2, 2 * size + 2),
        "smaller",
        lambda constant: constant["even"] < col("id"),
    )
    assert (
        counts_df.filter(
            f"smaller = greatest(least((id + 1) div 2, {size}), 0)"
        ).count()
        == 2 * size + 4
    )


def test_constants_over_limit_raise_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 3"):
        SortedConstants.fetch(spark.range(4), 3)


@pytest.mark.parametrize(
    ("keys", "busy"), [(["key"], "-1"), (["key"], "NULL"), ([], "-1")]
)
def test_slices_stay_small_under_key_and_timestamp_skew(spark, keys, busy):
    columns = (
        "id AS seq",
        f"if(id % 3 = 0, {busy}, id % 1000) AS key",
        "if(id % 3 = 0, 0, id) AS ts",
    )
    df = spark.range(3_000_000).selectExpr(*columns)
    max_slice_size = (
        RangeSlices(df, keys, ARRIVAL_ORDER)
        .labelled()
        .groupBy(*keys, SLICE_COL)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_slice_size < 0.05 * 3_000_000


def test_non_skewed_keys_are_not_split(spark):
    df = spark.range(1_000_000).selectExpr("id AS seq", "id AS ts", "id % 10000 AS key")
    assert not RangeSlices(df, ["key"], ARRIVAL_ORDER).cuts


def test_slice_boundaries_stay_compact_for_long_hot_keys(spark, tiny_slices):
    df = spark.range(600).selectExpr(
        "id AS seq", "id AS ts", "concat(repeat('k', 20000), id % 2) AS key"
    )
    boundaries = RangeSlices(df, ["key"], ARRIVAL_ORDER).cuts
    assert (
        len(boundaries) > 10
        and max(len(str(boundary)) for boundary in boundaries.elements) < 200
    )
    numbered_df = with_running(df, ["key"], sums={"number": lit(1)})
    assert row_multiset(numbered_df, "seq", "number") == row_multiset(
        (seq, seq // 2 + 1) for seq in range(600)
    )


def test_running_maxima_of_unknown_size_do_not_force_broadcast(
    spark, tiny_slices, no_broadcasts, capsys
):
    df = spark.range(100).selectExpr("id AS seq", "id AS ts", "string(id) AS text")
    with_running(df, [], maxima={"greatest": col("text")}).explain()
    assert "Broadcast" not in capsys.readouterr().out
