"""DuckDB reference queries for the reports on raw poll responses."""

# Extract the JSON type and text of each poll's three fields. For duplicate keys, the last value is used.
POLL_MEMBERS_CTE = r"""
objects AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_object FROM spend_polls
),
members AS (
    SELECT poll_seq, member.key, arg_max({'kind': member.type, 'text': member.value ->> '$'}, member.id) AS found
    FROM (SELECT poll_seq, if(is_object, body, '{}') AS body FROM objects), json_each(body) AS member
    GROUP BY ALL
    HAVING arg_max(member.type, member.id) <> 'NULL'
),
poll_members AS (
    SELECT objects.*, a.found AS account, m.found AS money, t.found AS moment,
           CASE WHEN regexp_full_match(t.found.text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
                THEN try_cast(left(t.found.text, 26) AS TIMESTAMP) END AS transaction_time
    FROM objects
    LEFT JOIN members a ON a.poll_seq = objects.poll_seq AND a.key = 'account_id'
    LEFT JOIN members m ON m.poll_seq = objects.poll_seq AND m.key = 'amount'
    LEFT JOIN members t ON t.poll_seq = objects.poll_seq AND t.key = 'transaction_time'
)"""


def _lenient_integer_sql(field: str) -> str:
    return rf"""CASE
        WHEN regexp_full_match({field}.text, '[+-]?\d+') THEN try_cast({field}.text AS BIGINT)
        WHEN {field}.kind = 'DOUBLE' THEN try_cast(trunc({field}.text::DOUBLE) AS BIGINT) END"""


def _strict_integer_sql(field: str) -> str:
    return f"CASE WHEN {field}.kind IN ('BIGINT', 'UBIGINT') THEN try_cast({field}.text AS BIGINT) END"


POLLED_TRANSACTIONS_CTE = f"""{POLL_MEMBERS_CTE},
polled_transactions AS (
    SELECT poll_seq AS seq, fetched_at AS ts, transaction_time,
           {_lenient_integer_sql("account")} AS account_id, {_lenient_integer_sql("money")} AS amount
    FROM poll_members
    WHERE transaction_time IS NOT NULL
      AND (account IS NULL) = (account_id IS NULL) AND (money IS NULL) = (amount IS NULL)
)"""

STRICT_OUTCOMES = f"""
WITH {POLL_MEMBERS_CTE},
judged AS (
    SELECT poll_seq, transaction_time, {_strict_integer_sql("account")} AS account_id, {_strict_integer_sql("money")} AS amount,
           CASE WHEN status IS NULL THEN 'failed'
                WHEN status NOT BETWEEN 200 AND 299 THEN 'bad_status'
                WHEN NOT is_object THEN 'not_object'
                WHEN (account IS NULL) <> (account_id IS NULL) OR (money IS NULL) <> (amount IS NULL)
                  OR (moment IS NULL) <> (transaction_time IS NULL) THEN 'bad_field'
                WHEN moment IS NULL THEN 'no_time'
                ELSE 'ok' END AS outcome
    FROM poll_members
)
SELECT poll_seq, outcome, account_id, amount, transaction_time FROM judged WHERE outcome = 'ok'
UNION ALL
SELECT poll_seq, outcome, NULL, NULL, NULL FROM judged WHERE outcome <> 'ok'
"""

FEED_HEALTH = """
SELECT url, date_trunc('hour', fetched_at) AS hour_start, count(*) AS polls,
       count(*) FILTER (status IS NULL) AS failed,
       count(*) FILTER (status NOT BETWEEN 200 AND 299) AS bad_status,
       count(*) FILTER (status BETWEEN 200 AND 299 AND coalesce(body, '') = '') AS empty_bodies,
       coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM spend_polls
GROUP BY ALL
"""

OUTAGES = """
WITH flagged AS (SELECT *, coalesce(status NOT BETWEEN 200 AND 299, true) AS bad FROM spend_polls),
numbered AS (
    SELECT *, sum(if(bad, 0, 1)) OVER polling AS good_so_far, lead(fetched_at) OVER polling AS next_at
    FROM flagged
    WINDOW polling AS (PARTITION BY url ORDER BY fetched_at, poll_seq)
)
SELECT first(poll_seq ORDER BY fetched_at, poll_seq) AS first_seq, url, min(fetched_at) AS started_at,
       max(fetched_at) AS last_bad_at, count(*) AS polls, last(next_at ORDER BY fetched_at, poll_seq) AS recovered_at
FROM numbered
WHERE bad
GROUP BY url, good_so_far
HAVING count(*) >= 3
"""

CHANGED_RESPONSES = """
SELECT poll_seq, fetched_at, url, request_body, body
FROM spend_polls
WHERE status BETWEEN 200 AND 299 AND body <> ''
QUALIFY body IS DISTINCT FROM lag(body) OVER (PARTITION BY url, request_body ORDER BY fetched_at, poll_seq)
"""

SCHEMA_DRIFT = """
WITH objects AS (
    SELECT poll_seq, url, fetched_at, body, count(*) OVER (PARTITION BY url) AS taken
    FROM spend_polls
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
),
members AS (
    SELECT poll_seq, url, fetched_at, taken, found.key AS member, arg_max(found.type, found.id) AS kind
    FROM objects, json_each(body) AS found
    GROUP BY ALL
)
SELECT url, member,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       member IN ('account_id', 'amount', 'transaction_time') AS declared,
       count(*) AS polls, count(*) / max(taken) AS share, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM members
GROUP BY ALL
"""
