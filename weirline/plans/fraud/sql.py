"""Reference DuckDB SQL for the fraud queries."""

_ALERTS_CTE = """
payments AS (SELECT DISTINCT seq, ts, account_id, if(isnan(amount), NULL, amount) AS amount FROM card_payments),
pairs AS (
    SELECT *, lag(seq) OVER account AS small_seq, lag(ts) OVER account AS small_ts,
           lag(amount) OVER account AS small_amount
    FROM payments
    WINDOW account AS (PARTITION BY account_id ORDER BY ts, seq)
),
alerts AS (SELECT * FROM pairs WHERE small_amount < 1 AND amount > 500)"""

ALERTS = f"WITH {_ALERTS_CTE} SELECT seq, account_id, ts, small_amount, amount AS large_amount FROM alerts"

ALERTS_WITHIN_A_MINUTE = f"{ALERTS} WHERE ts < small_ts + INTERVAL 60 SECONDS"

ALERT_HISTORY = f"""
WITH {_ALERTS_CTE}
SELECT seq, account_id, ts, small_seq, small_amount, amount AS large_amount,
       ts < small_ts + INTERVAL 60 SECONDS AS within_minute
FROM alerts
"""

NOTIFICATIONS = f"""
WITH RECURSIVE {_ALERTS_CTE},
numbered AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY ts, seq) AS place FROM alerts),
sent AS (
    SELECT account_id, ts, place, 0::BIGINT AS held_back FROM numbered WHERE place = 1
    UNION ALL
    SELECT sent.account_id, min(later.ts), min(later.place), min(later.place) - sent.place - 1
    FROM sent JOIN numbered later ON later.account_id = sent.account_id AND later.ts >= sent.ts + INTERVAL 1 HOUR
    GROUP BY sent.account_id, sent.place
)
SELECT seq, account_id, sent.ts, amount, held_back FROM sent JOIN numbered USING (account_id, place)
"""

SPEND_AFTER_ALERTS = f"""
WITH {_ALERTS_CTE}, last_alerts AS (SELECT account_id, ts, max(seq) AS seq FROM alerts GROUP BY ALL)
SELECT spent.seq, spent.ts, spent.account_id, spent.amount, alert.seq AS alert_seq, alert.ts AS alert_ts
FROM spend_transactions spent ASOF JOIN last_alerts alert
  ON spent.account_id = alert.account_id AND spent.ts >= alert.ts
WHERE spent.ts < alert.ts + INTERVAL 24 HOURS
"""

VALID_PAYMENTS = "SELECT DISTINCT seq, ts, account_id, amount FROM card_payments WHERE isfinite(amount)"

ACCOUNT_SUMMARY = f"""
WITH {_ALERTS_CTE},
activity AS (SELECT account_id, count(*) AS payments FROM payments GROUP BY ALL),
cases AS (
    SELECT account_id, count(*) AS alerts, min(ts) AS first_alert, max(ts) AS last_alert, max(amount) AS largest_amount
    FROM alerts
    GROUP BY ALL
)
SELECT account_id, payments, alerts, first_alert, last_alert, largest_amount, segment, active
FROM cases JOIN activity USING (account_id) LEFT JOIN accounts USING (account_id)
"""

BACKTEST = f"""
WITH {_ALERTS_CTE},
verdicts AS (
    SELECT payment_seq AS seq, last(is_fraud ORDER BY reviewed_at, is_fraud) AS verdict
    FROM payment_labels
    WHERE is_fraud IS NOT NULL
    GROUP BY ALL
),
settings AS (
    FROM unnest([0.5, 1, 5]::DOUBLE[]) a(small_below), unnest([250, 500, 1000]::DOUBLE[]) b(large_above),
         unnest([60, 600, 0]) c(within_seconds)
),
trials AS (
    SELECT settings.*, verdict,
           coalesce(small_amount < small_below AND amount > large_above
                    AND (within_seconds = 0 OR ts < small_ts + to_seconds(within_seconds)), false) AS alert
    FROM settings LEFT JOIN (FROM pairs LEFT JOIN verdicts USING (seq)) ON true
)
SELECT small_below, large_above, within_seconds, count(*) FILTER (alert) AS alerts,
       count(*) FILTER (alert AND verdict) AS confirmed, count(*) FILTER (alert AND NOT verdict) AS cleared,
       count(*) FILTER (verdict AND NOT alert) AS missed
FROM trials
GROUP BY ALL
"""

ALERT_EXPOSURE = f"""
WITH {_ALERTS_CTE}, spent AS (SELECT * FROM payments WHERE isfinite(amount) AND amount > 0)
SELECT alerts.seq, alerts.account_id, alerts.ts, count(spent.seq) AS later_payments,
       coalesce(sum(spent.amount), 0) AS later_amount
FROM alerts LEFT JOIN spent
  ON spent.account_id = alerts.account_id AND spent.ts >= alerts.ts AND spent.ts < alerts.ts + INTERVAL 1 HOUR
 AND (spent.ts > alerts.ts OR spent.seq > alerts.seq)
GROUP BY ALL
"""

PROBE_RUNS = f"""
WITH {_ALERTS_CTE},
numbered AS (
    SELECT *, sum(if(amount < 1, 0, 1)) OVER account AS breaks,
           lead(if(amount > 500, 'large', 'other'), 1, 'nothing') OVER account AS sequel
    FROM payments
    WINDOW account AS (PARTITION BY account_id ORDER BY ts, seq)
)
SELECT first(seq ORDER BY ts, seq) AS first_seq, account_id, min(ts) AS started_at, max(ts) AS ended_at,
       count(*) AS probes, last(sequel ORDER BY ts, seq) AS followed_by
FROM numbered
WHERE amount < 1
GROUP BY account_id, breaks
HAVING count(*) >= 2
"""

FRAUD_RINGS = f"""
WITH RECURSIVE {_ALERTS_CTE},
links AS (
    SELECT DISTINCT a.account_id, b.account_id AS other
    FROM alerts a JOIN alerts b ON a.ts::DATE = b.ts::DATE AND a.amount = b.amount AND a.small_amount = b.small_amount
),
reachable AS (
    SELECT account_id, other FROM links
    UNION
    SELECT reachable.account_id, links.other FROM reachable JOIN links ON links.account_id = reachable.other
)
SELECT account_id, min(other) AS ring_id, count(*) AS ring_size FROM reachable GROUP BY ALL HAVING count(*) > 1
"""
