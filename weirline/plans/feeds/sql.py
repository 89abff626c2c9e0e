"""DuckDB SQL equivalents of the feed-level queries."""

DOUBLED_RUNNING_TOTAL = """
SELECT seq, coalesce(sum(2 * value::BIGINT) OVER (ORDER BY seq), 0)::BIGINT AS total FROM number_feed
"""

FEED_GAPS = """
WITH arrivals AS (
    SELECT 'card_payments' AS feed, ts FROM card_payments
    UNION SELECT 'spend_transactions', ts FROM spend_transactions
    UNION SELECT 'click_lines', ts FROM click_lines
    UNION SELECT 'text_lines', ts FROM text_lines
    UNION SELECT 'marker_lines', ts FROM marker_lines
)
SELECT feed, lag(ts) OVER (PARTITION BY feed ORDER BY ts) AS silent_from, ts AS silent_until
FROM arrivals
QUALIFY silent_until > silent_from + INTERVAL 60 SECONDS
"""
