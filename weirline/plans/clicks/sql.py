"""DuckDB SQL equivalents of the clickstream queries."""

CLICKS_CTE = """
split AS (SELECT *, string_split(rtrim(value, ','), ',') AS pieces FROM click_lines),
clicks AS (SELECT seq, ts, pieces[1] AS user_id, pieces[2] AS article_id FROM split WHERE len(pieces) = 2)"""

MOVES_CTE = f"""{CLICKS_CTE},
moves AS (
    SELECT user_id, lag(article_id) OVER visit AS from_article, article_id AS to_article
    FROM clicks
    WHERE user_id <> ''
    WINDOW visit AS (PARTITION BY user_id ORDER BY ts, seq)
    QUALIFY from_article <> to_article AND ts <= lag(ts) OVER visit + INTERVAL 30 MINUTES
)"""


def _build_sessions_sql(key: str, gap: str) -> str:
    return f"""(
    WITH keyed AS (SELECT *, {key} AS key FROM clicks),
    flagged AS (SELECT *, ts > lag(ts) OVER (PARTITION BY key ORDER BY ts, seq) + INTERVAL {gap} AS apart FROM keyed),
    numbered AS (SELECT *, sum(if(apart, 1, 0)) OVER (PARTITION BY key ORDER BY ts, seq) AS breaks FROM flagged)
    SELECT key, min(ts) AS session_start, max(ts) + INTERVAL {gap} AS session_end, count(*) AS count,
           count(DISTINCT article_id) AS articles, first(article_id ORDER BY ts, seq) AS entry_article,
           last(article_id ORDER BY ts, seq) AS exit_article
    FROM numbered
    GROUP BY key, breaks
)"""


_ARTICLE_BURSTS = _build_sessions_sql("article_id", "10 SECONDS")
_SITE_BURSTS = _build_sessions_sql("'全部'", "10 SECONDS")

ARTICLE_SESSIONS = f"WITH {CLICKS_CTE} SELECT key AS article_id, session_start, session_end, count FROM {_ARTICLE_BURSTS}"

SITE_SESSIONS = (
    f"WITH {CLICKS_CTE} SELECT session_start, session_end, count FROM {_SITE_BURSTS}"
)

USER_SESSIONS = f"WITH {CLICKS_CTE} SELECT key AS user_id, * EXCLUDE (key) FROM {_build_sessions_sql('user_id', '30 MINUTES')}"

BURSTS_BY_SCOPE = f"""
WITH {CLICKS_CTE}
SELECT 'article' AS scope, key, session_start, session_end, count FROM {_ARTICLE_BURSTS}
UNION ALL
SELECT 'site', key, session_start, session_end, count FROM {_SITE_BURSTS}
"""

WINDOW_METRICS = f"""
WITH {CLICKS_CTE},
counted AS (
    SELECT 'user' AS metric, user_id AS key, ts, INTERVAL 5 SECONDS AS width FROM clicks
    UNION ALL SELECT 'article', article_id, ts, INTERVAL 5 SECONDS FROM clicks
    UNION ALL SELECT 'total', '全部', ts, INTERVAL 10 SECONDS FROM clicks
)
SELECT metric, key, time_bucket(width, ts) AS window_start, time_bucket(width, ts) + width AS window_end,
       count(*) AS count
FROM counted
GROUP BY ALL
"""

LEADERBOARD = f"""
WITH {CLICKS_CTE},
counts AS (
    SELECT time_bucket(INTERVAL 15 MINUTES, ts) - to_minutes(back) AS window_start, article_id, count(*) AS clicks
    FROM clicks, unnest([0, 15, 30, 45]) steps(back)
    GROUP BY ALL
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end,
       row_number() OVER (PARTITION BY window_start ORDER BY clicks DESC, article_id)::INT AS rank, article_id, clicks
FROM counts
QUALIFY rank <= 10
"""

LINE_OUTCOMES = f"""
WITH {CLICKS_CTE}
SELECT seq, split.ts, if(value IS NULL OR regexp_full_match(value, ',+'), 0, len(pieces))::INT AS fields,
       fields = 2 AS accepted, user_id, article_id
FROM split LEFT JOIN clicks USING (seq)
"""

TRAFFIC_ROLLUP = f"""
WITH {CLICKS_CTE}
SELECT period, date_trunc(period, ts) AS period_start, article_id, count(*) AS clicks,
       count(DISTINCT user_id) FILTER (user_id <> '') AS readers
FROM clicks, unnest(['hour', 'day']) periods(period)
GROUP BY GROUPING SETS ((period, period_start, article_id), (period, period_start))
"""

FLOOD_USERS = f"""
WITH {CLICKS_CTE},
counts AS (
    SELECT user_id, time_bucket(INTERVAL 5 SECONDS, ts) AS window_start, count(*) AS n
    FROM clicks
    WHERE user_id <> ''
    GROUP BY ALL
)
SELECT user_id, count(*) FILTER (n >= 10) AS floods, min(window_start) FILTER (n >= 10) AS first_flood,
       max(n) AS peak_clicks, (sum(n) FILTER (n >= 10))::BIGINT AS flood_clicks, sum(n)::BIGINT AS clicks
FROM counts
GROUP BY ALL
HAVING max(n) >= 10
"""

TRANSITIONS = f"""
WITH {MOVES_CTE}
SELECT from_article, to_article, count(*) AS moves, count(DISTINCT user_id) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY from_article) AS share
FROM moves
GROUP BY from_article, to_article
"""

RETENTION = f"""
WITH {CLICKS_CTE},
active AS (SELECT DISTINCT user_id, ts::DATE AS day FROM clicks WHERE user_id <> ''),
readers AS (SELECT user_id, min(day) AS cohort_day FROM active GROUP BY ALL),
chances AS (
    SELECT *, unnest(range((SELECT max(day) FROM active) - cohort_day + 1))::INT AS days_since FROM readers
)
SELECT cohort_day, days_since, count(*) AS cohort_users, count(day) AS active_users, count(day) / count(*) AS retention
FROM chances LEFT JOIN active ON active.user_id = chances.user_id AND day = cohort_day + days_since
GROUP BY ALL
"""
