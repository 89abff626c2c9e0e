"""DuckDB reference queries for the spend reports."""

from weirline.plans.polls.sql import POLLED_TRANSACTIONS_CTE


def _build_event_time_cte(table: str) -> str:
    """Build a CTE of rows with a non-null event time, adding its hour and its running maximum in arrival order."""
    return f"""
timed AS (
    SELECT *, date_trunc('hour', transaction_time) AS log_ts, max(transaction_time) OVER (ORDER BY ts, seq) AS reached
    FROM {table}
    WHERE transaction_time IS NOT NULL
)"""


_EVENT_TIME_CTE = _build_event_time_cte("spend_transactions")
_CLOSING_TIME = "log_ts + INTERVAL 3605 SECONDS"
_NON_NULL_SUMS_CTE = f"""{_EVENT_TIME_CTE},
sums AS (
    SELECT account_id, log_ts, sum(amount)::BIGINT AS amount
    FROM timed
    WHERE account_id IS NOT NULL AND amount IS NOT NULL
    GROUP BY ALL
)"""

CLOSED_HOURS_FROM_POLLS = f"""
WITH {POLLED_TRANSACTIONS_CTE}, {_build_event_time_cte("polled_transactions")}
SELECT account_id, log_ts, sum(amount)::BIGINT AS amount
FROM timed
WHERE reached < {_CLOSING_TIME} AND {_CLOSING_TIME} <= (SELECT max(transaction_time) FROM timed)
GROUP BY ALL
"""

ALL_HOURS_FROM_POLLS = f"""
WITH {POLLED_TRANSACTIONS_CTE}, {_build_event_time_cte("polled_transactions")}
SELECT account_id, log_ts, sum(amount)::BIGINT AS amount FROM timed GROUP BY ALL
"""

HOURLY_SPEND = f"WITH {_EVENT_TIME_CTE} SELECT account_id, log_ts, sum(amount)::BIGINT AS amount FROM timed GROUP BY ALL"

CLOSED_HOURS = f"{HOURLY_SPEND} HAVING {_CLOSING_TIME} <= (SELECT max(transaction_time) FROM timed)"

MERGED_LOADS = f"""
WITH {_EVENT_TIME_CTE}
SELECT account_id, log_ts, sum(amount)::BIGINT AS amount, count(DISTINCT ts::DATE)::INT AS loads,
       max(ts::DATE) AS last_load
FROM timed
GROUP BY ALL
"""

SPEND_OF_ALL_ACCOUNTS = f"""
WITH {_EVENT_TIME_CTE}
SELECT log_ts, count(*) AS transactions, count(DISTINCT account_id) AS accounts, sum(amount)::BIGINT AS amount
FROM timed
GROUP BY ALL
"""

SEGMENT_SPEND = f"""
WITH {_EVENT_TIME_CTE}
SELECT segment, log_ts, count(*) AS transactions, sum(amount)::BIGINT AS amount, max(amount) AS largest_amount
FROM timed LEFT JOIN accounts USING (account_id)
GROUP BY ALL
"""

ACCOUNT_TOTALS = """
SELECT seq, ts, account_id, coalesce(sum(amount) OVER (PARTITION BY account_id ORDER BY ts, seq), 0)::BIGINT AS total
FROM spend_transactions
"""

LATE_TRANSACTIONS = f"""
WITH {_EVENT_TIME_CTE},
late AS (SELECT *, {_CLOSING_TIME} AS closing_time FROM timed WHERE reached >= {_CLOSING_TIME}),
records AS (SELECT * FROM timed QUALIFY row_number() OVER (PARTITION BY reached ORDER BY ts, seq) = 1)
SELECT late.seq, late.account_id, late.amount, late.log_ts, records.seq AS closed_by, records.ts AS closed_at
FROM late ASOF JOIN records ON late.closing_time <= records.reached
"""

CORRECTIONS = f"""
WITH {_EVENT_TIME_CTE}, judged AS (SELECT *, reached >= {_CLOSING_TIME} AS late FROM timed)
SELECT account_id, log_ts, count(*) FILTER (NOT late) AS on_time_rows, count(*) FILTER (late) AS late_rows,
       (sum(amount) FILTER (NOT late))::BIGINT AS reported_amount, sum(amount)::BIGINT AS corrected_amount
FROM judged
GROUP BY ALL
HAVING bool_or(late)
"""

TOLERANCE_SWEEP = f"""
WITH {_EVENT_TIME_CTE}, tolerances AS (SELECT unnest([0, 5, 30, 300, 3600, 86400]) AS tolerance_seconds)
SELECT tolerance_seconds, count(seq) AS late_rows, coalesce(sum(amount), 0)::BIGINT AS late_amount,
       count(DISTINCT (account_id, log_ts)) FILTER (seq IS NOT NULL) AS account_hours
FROM tolerances LEFT JOIN timed ON reached >= log_ts + to_seconds(3600 + tolerance_seconds)
GROUP BY ALL
"""

RUNNING_TOTALS = """
SELECT seq, account_id,
       coalesce(sum(amount) OVER (PARTITION BY account_id ORDER BY transaction_time, seq), 0)::BIGINT AS account_total,
       coalesce(sum(amount) OVER (ORDER BY transaction_time, seq), 0)::BIGINT AS overall_total
FROM spend_transactions
WHERE transaction_time IS NOT NULL
"""

TOP_ACCOUNTS = f"""
WITH {_NON_NULL_SUMS_CTE}
SELECT log_ts, row_number() OVER (PARTITION BY log_ts ORDER BY amount DESC, account_id)::INT AS rank,
       account_id, amount, holder
FROM sums LEFT JOIN accounts USING (account_id)
QUALIFY rank <= 10
"""

SEGMENT_ROLLUP = f"""
WITH {_EVENT_TIME_CTE}, dated AS (SELECT *, log_ts::DATE AS day FROM timed LEFT JOIN accounts USING (account_id))
SELECT ['day_segment', 'day', 'segment', 'all'][grouping(day, segment) + 1] AS level, day, segment,
       count(*) AS transactions, count(DISTINCT account_id) AS accounts, sum(amount)::BIGINT AS amount
FROM dated
GROUP BY CUBE (day, segment)
HAVING count(*) > 0
"""

SPIKES = f"""
WITH {_NON_NULL_SUMS_CTE}
SELECT own.account_id, own.log_ts, own.amount, count(*)::INT AS history_hours, avg(past.amount) AS history_mean
FROM sums own JOIN sums past
  ON past.account_id = own.account_id AND past.log_ts < own.log_ts AND past.log_ts >= own.log_ts - INTERVAL 24 HOURS
GROUP BY ALL
HAVING count(*) >= 3 AND sum(past.amount) > 0 AND own.amount::HUGEINT * count(*) > 5 * sum(past.amount)
"""
