"""Equivalent DuckDB SQL queries for the word statistics."""

_WHITESPACE_CHARS = r" \t\n\x0B\f\r"

# Extracts the list of words from the ``value`` column.
WORDS_EXPR = f"regexp_extract_all(value, '[^{_WHITESPACE_CHARS}]+')"

_FORBIDDEN_WORDS_EXPR = (
    f"list_filter({WORDS_EXPR}, lambda word: word IN ('gg', 'gG', 'Gg', 'GG'))"
)


def _build_window_counts_sql(predicate: str) -> str:
    return f"""
WITH tokens AS (
    SELECT time_bucket(INTERVAL 5 SECONDS, ts) AS window_start,
           unnest(regexp_split_to_array(regexp_replace(value, '[{_WHITESPACE_CHARS}]+$', ''), '[{_WHITESPACE_CHARS}]')) AS word
    FROM text_lines
    WHERE NOT regexp_full_match(value, '[{_WHITESPACE_CHARS}]+') AND {predicate}
)
SELECT word, window_start, window_start + INTERVAL 5 SECONDS AS window_end, count(*) AS count FROM tokens GROUP BY ALL
"""


WINDOW_COUNTS = _build_window_counts_sql("true")

CLEAN_WINDOW_COUNTS = _build_window_counts_sql(f"len({_FORBIDDEN_WORDS_EXPR}) = 0")

OFFENDING_LINES = f"""
SELECT seq, ts, found[1] AS token, len(found)::INT AS hits
FROM (SELECT *, {_FORBIDDEN_WORDS_EXPR} AS found FROM text_lines)
WHERE len(found) > 0
"""

WORD_TOTALS = f"""
SELECT word, count(*) AS count, min(ts) AS first_seen, max(ts) AS last_seen
FROM (SELECT ts, unnest({WORDS_EXPR}) AS word FROM text_lines)
GROUP BY ALL
"""

TOP_WORDS = f"""
SELECT hour_start, row_number() OVER (PARTITION BY hour_start ORDER BY count(*) DESC, word)::INT AS rank, word,
       count(*) AS count, count(*) / sum(count(*)) OVER (PARTITION BY hour_start) AS share
FROM (SELECT date_trunc('hour', ts) AS hour_start, unnest({WORDS_EXPR}) AS word FROM text_lines)
GROUP BY hour_start, word
QUALIFY rank <= 20
"""

TRENDING_WORDS = f"""
WITH counts AS (
    SELECT hour_start, word, count(DISTINCT seq) AS lines
    FROM (SELECT seq, date_trunc('hour', ts) AS hour_start, unnest({WORDS_EXPR}) AS word FROM text_lines)
    GROUP BY ALL
)
SELECT own.hour_start, own.word, own.lines, coalesce(past.lines, 0) AS previous_lines
FROM counts own LEFT JOIN counts past ON past.word = own.word AND past.hour_start = own.hour_start - INTERVAL 1 HOUR
WHERE own.lines >= 5 AND own.lines > 3 * coalesce(past.lines, 0)
"""
