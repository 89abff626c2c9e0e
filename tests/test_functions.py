import re
from datetime import datetime
from itertools import product
from math import inf, nan

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, unix_seconds

from tests.support import at, row_multiset, create_df
from weirline.functions.numbers import is_finite
from weirline.functions.text import split_fields, tokens, whole_word_matches, words
from weirline.functions.time import (
    HOUR,
    elapsed_ms,
    floor_hour,
    from_instant,
    timestamp_literal,
    to_instant,
    window_start,
)
from weirline.operators.totals import with_running_sum
from weirline.session import default_settings

WHITESPACE_PATTERN = r"[ \t\n\v\f\r]"


def all_strings(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def apply_column_function(
    spark, function, values: list, data_type: str = "STRING"
) -> dict:
    return dict(
        create_df(spark, zip(values), f"value {data_type}")
        .select("value", function(col("value")))
        .collect()
    )


def split_without_trailing_empties(line: str, pattern: str) -> list[str]:
    parts = re.split(pattern, line)
    while line and parts and not parts[-1]:
        parts.pop()
    return parts


@pytest.mark.parametrize(
    ("function", "pattern", "alphabet"),
    [
        (split_fields, ",", 'a, "\n'),
        (tokens, WHITESPACE_PATTERN, "名 \t\n\v\f\r\x85\xa0"),
    ],
)
def test_split_matches_reference_for_all_short_lines(
    spark, function, pattern, alphabet
):
    lines = all_strings(alphabet, 4)
    expected = {line: split_without_trailing_empties(line, pattern) for line in lines}
    assert apply_column_function(spark, function, [*lines, None]) == {
        **expected,
        None: [],
    }


def test_words_drops_empty_tokens_and_preserves_unicode_spaces(spark):
    lines = all_strings("a \v\u3000😀", 4)
    expected = {
        line: [word for word in re.split(WHITESPACE_PATTERN, line) if word]
        for line in lines
    }
    assert apply_column_function(spark, words, [*lines, None]) == {**expected, None: []}


def test_whole_word_matching_is_literal_and_ignores_only_ascii_case(spark):
    cases = {
        ("gg GG\tgG eggo gg! gg\xa0 ｇｇ", "gg"): ["gg", "GG", "gG"],
        ("k K \u212a", "k"): ["k", "K"],
        ("é É", "é"): ["é"],
        ("abc a.c", "a.c"): ["a.c"],
        (r"\E \Q( $1", r"\q("): [r"\Q("],
        ("a b", "a b"): [],
        ("a  b", ""): [],
        (None, "a"): [],
    }
    matches_col = whole_word_matches(col("line"), col("word"))
    rows = (
        create_df(spark, cases, "line STRING, word STRING")
        .select("*", matches_col)
        .collect()
    )
    assert {(line, word): matches for line, word, matches in rows} == cases


def test_time_functions_use_utc_across_session_time_zone_dst_transitions(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 1, 123456),
        datetime(2024, 11, 3, 1, 45),
        datetime(1969, 12, 31, 23, 59, 59),
    ]
    expected_hours = {
        ts: ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps
    }

    def apply_to_timestamps(function):
        return apply_column_function(
            spark, function, [*timestamps, None], "TIMESTAMP_NTZ"
        )

    assert apply_to_timestamps(lambda ts: window_start(ts, HOUR)) == expected_hours
    assert apply_to_timestamps(floor_hour) == {**expected_hours, None: None}
    assert apply_to_timestamps(lambda ts: from_instant(to_instant(ts))) == {
        ts: ts for ts in [*timestamps, None]
    }
    assert (
        apply_to_timestamps(lambda ts: unix_seconds(to_instant(ts)))[timestamps[2]]
        == -1
    )


def test_elapsed_ms_truncates_both_timestamps_before_subtracting(spark):
    duration_cols = [
        elapsed_ms(timestamp_literal(at(start)), timestamp_literal(at(end)))
        for start, end in [(0.0009, 0.001), (0.001, 0.0019)]
    ]
    assert tuple(spark.range(1).select(*duration_cols).first()) == (1, 0)


def test_is_finite_is_false_for_infinity_nan_and_null(spark):
    numbers_df = create_df(
        spark, zip([0.0, -1e308, inf, -inf, nan, None]), "value DOUBLE"
    )
    assert row_multiset(numbers_df.filter(is_finite(col("value")))) == row_multiset(
        [(0.0,), (-1e308,)]
    )
    assert numbers_df.filter(~is_finite(col("value"))).count() == 4


def test_running_sum_supports_full_int64_range(spark, tiny_slices):
    max_int64 = 2**63 - 1
    numbers_df = create_df(
        spark,
        enumerate([-max_int64, max_int64, max_int64, -max_int64] * 10),
        "seq BIGINT, value BIGINT",
    )
    totals_df = with_running_sum(numbers_df, col("value"), order=["seq"])
    assert row_multiset(totals_df, "seq", "total") == row_multiset(
        enumerate([-max_int64, 0, max_int64, 0] * 10)
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_running_sum_raises_on_int64_overflow(spark, ansi):
    numbers_df = create_df(spark, [(1, 2**63 - 1), (2, 1)], "seq BIGINT, value BIGINT")
    with default_settings(spark, {"spark.sql.ansi.enabled": ansi}), pytest.raises(
        PySparkException, match="64 bits"
    ):
        with_running_sum(numbers_df, col("value"), order=["seq"]).collect()
