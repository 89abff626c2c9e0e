"""Reference DuckDB SQL for the keyword queries."""

from string import ascii_lowercase, ascii_uppercase

from weirline.plans.words.sql import WORDS_EXPR

_KEYWORD_MATCHES_CTE = """
settings AS (
    SELECT seq AS update_seq, keyword, ts AS valid_from, lead(ts) OVER (ORDER BY ts NULLS FIRST, seq) AS valid_to
    FROM (SELECT seq, ts, keyword FROM keyword_updates WHERE keyword IS NOT NULL UNION ALL SELECT NULL, NULL, 'java')
),
watched AS (
    SELECT seq, ts, value, keyword, update_seq
    FROM text_lines JOIN settings ON ts >= coalesce(valid_from, '-infinity') AND ts < coalesce(valid_to, 'infinity')
),
caught AS (SELECT * FROM watched WHERE contains(value, keyword))"""


def _ascii_lower_sql(expr: str) -> str:
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


MATCHED_LINES = f"WITH {_KEYWORD_MATCHES_CTE} SELECT * FROM caught"

MESSAGES = f"WITH {_KEYWORD_MATCHES_CTE} SELECT seq, ts, keyword, '触发短句:' || value || ', 关键字：' || keyword AS message FROM caught"

WHOLE_WORD_HITS = f"""
WITH {_KEYWORD_MATCHES_CTE}
SELECT seq, ts, keyword, len(list_filter({WORDS_EXPR}, lambda word: {_ascii_lower_sql("word")} = {_ascii_lower_sql("keyword")}))::INT AS hits
FROM watched
WHERE hits > 0
"""

HIT_RATES = f"""
WITH {_KEYWORD_MATCHES_CTE}
SELECT settings.*, count(seq) AS lines, count(*) FILTER (contains(value, settings.keyword)) AS matches
FROM settings LEFT JOIN watched ON watched.update_seq IS NOT DISTINCT FROM settings.update_seq
GROUP BY ALL
"""

CONTEXT_WORDS = f"""
WITH {_KEYWORD_MATCHES_CTE}
SELECT keyword, row_number() OVER (PARTITION BY keyword ORDER BY count(DISTINCT seq) DESC, word)::INT AS rank, word,
       count(DISTINCT seq) AS lines
FROM (SELECT seq, keyword, unnest({WORDS_EXPR}) AS word FROM caught)
WHERE word <> keyword
GROUP BY keyword, word
QUALIFY rank <= 10
"""

HISTORY_SCAN = f"""
WITH {_KEYWORD_MATCHES_CTE}
SELECT sought.keyword, count(seq) AS matches, count(*) FILTER (watched.keyword <> sought.keyword) AS missed,
       min(ts) AS first_match, max(ts) AS last_match
FROM (SELECT DISTINCT keyword FROM settings) sought LEFT JOIN watched ON contains(value, sought.keyword)
GROUP BY ALL
"""
