"""Reference DuckDB SQL for the marker queries."""

MARKERS_CTE = """
split AS (
    SELECT *, string_split(rtrim(value, ','), ',') AS pieces FROM marker_lines WHERE NOT regexp_full_match(value, ',+')
),
markers AS (
    SELECT seq, ts, if(len(pieces) = 2, pieces[1], '-1') AS key, if(len(pieces) = 2, pieces[2], pieces[1]) AS marker
    FROM split
),
linked AS (
    SELECT *, lag(marker, 1, 'END') OVER task AS marker_before, lead(marker) OVER task AS next_marker,
           lead(seq) OVER task AS next_seq, lead(ts) OVER task AS next_ts
    FROM markers
    WHERE marker IN ('START', 'END')
    WINDOW task AS (PARTITION BY key ORDER BY ts, seq)
),
pairs AS (
    SELECT next_seq AS end_seq, seq AS start_seq, key, ts AS start_ts, next_ts AS end_ts,
           epoch_us(next_ts) // 1000 - epoch_us(ts) // 1000 AS duration_ms
    FROM linked
    WHERE marker = 'START' AND next_marker = 'END'
)"""

PAIRS = f"WITH {MARKERS_CTE} SELECT * FROM pairs"

DURATIONS = f"WITH {MARKERS_CTE} SELECT * EXCLUDE (start_seq) FROM pairs"

DURATIONS_WITHIN_LIMIT = f"{DURATIONS} WHERE duration_ms < 14400000"

TIMEOUTS = f"""
WITH {MARKERS_CTE}
SELECT seq AS start_seq, key, ts AS start_ts, ts + INTERVAL 4 HOURS AS deadline
FROM linked
WHERE marker = 'START' AND (next_ts < deadline) IS NOT TRUE AND deadline <= (SELECT max(ts) FROM marker_lines)
"""

UNPAIRED_LINES = f"""
WITH {MARKERS_CTE}
SELECT markers.*,
       CASE WHEN markers.marker = 'END' THEN 'no_start'
            WHEN markers.marker <> 'START' THEN 'other_marker'
            WHEN next_seq IS NULL THEN 'never_ended'
            ELSE 'replaced' END AS problem
FROM markers LEFT JOIN linked USING (seq)
WHERE seq NOT IN (SELECT unnest([start_seq, end_seq]) FROM pairs)
"""

HOURLY_STATS = f"""
WITH {MARKERS_CTE},
hours AS (
    SELECT date_trunc('hour', end_ts) AS hour_start, count(*) AS pairs, avg(duration_ms) AS mean_ms,
           list(duration_ms ORDER BY duration_ms) AS sorted
    FROM pairs
    GROUP BY ALL
)
SELECT hour_start, pairs, mean_ms, sorted[(pairs * 50 + 99) // 100] AS p50_ms,
       sorted[(pairs * 95 + 99) // 100] AS p95_ms, sorted[(pairs * 99 + 99) // 100] AS p99_ms, sorted[pairs] AS max_ms
FROM hours
"""

OPEN_TASKS = f"""
WITH {MARKERS_CTE},
counted AS (
    SELECT seq, ts, sum((marker = 'START')::INT - (marker_before = 'START')::INT) OVER (ORDER BY ts, seq)::BIGINT AS n
    FROM linked
)
SELECT date_trunc('minute', ts) AS minute_start, max(n) AS peak_open, last(n ORDER BY ts, seq) AS open_at_end
FROM counted
GROUP BY ALL
"""
