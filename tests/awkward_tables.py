"""Small random tables covering ties, nulls, duplicates and the rules' exact boundary values.

All data is synthetic, including the malformed lines and invalid JSON.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import accumulate
from math import inf, nan
from pathlib import Path
from random import Random

from tests.support import MIDNIGHT, write_table

ACCOUNT_IDS = [1, 1, 1, 2, 3, 2**62 + 1, -4]
PAYMENT_AMOUNTS = [
    0.5,
    0.5,
    0.2,
    0.0,
    -3.0,
    1.0,
    4.0,
    300.0,
    500.0,
    500.01,
    900.0,
    900.0,
    1e18,
    inf,
    -inf,
    nan,
    None,
]
CLICKS = ["u1,a1"] * 6 + [
    "u1,a2",
    "u2,a1,,",
    "u2,a3",
    "U2,é",
    ",a1",
    "u3,𝒜",
    "u3,ｚ",
    "u3,",
    "a,b,c",
    "",
    ",,",
    None,
]
MARKERS = ["a,START", "a,END"] * 4 + [
    "b,START,",
    "b,END",
    "A,START",
    "a,PING",
    "a,start",
    "START",
    "END",
    ",START",
]
MARKERS += [",END", "END,x,y", "", ",", None]
WORDS = [
    "java",
    "Java",
    "javascript",
    "a",
    "a",
    "a",
    "b",
    "gg",
    "gG",
    "eggo",
    "gg!",
    "k",
    "\u212a",
    "é",
    "𝒜",
    "ｚ",
    "",
]
WORDS += ["a.c", "abc", "(", "\\E", "$1", "gg\u00a0"]
KEYWORDS = [
    "a",
    "java",
    "",
    None,
    "a.c",
    "(",
    "\\E",
    "$1",
    "K",
    "a b",
    "𝒜",
    "É",
    "never",
]
JSON_NUMBERS = ["7", "-2", "0", "1", '"8"', '"-3"', "1.9", "-1.9", "2e2", "null"]
JSON_NUMBERS += ['"n/a"', '"1.5"', "true", "[1]", str(2**63)]
MALFORMED_BODIES = [
    "",
    "oops",
    "null",
    "[]",
    "{}",
    '{"amount":1',
    '{"transaction_time":"2024-02-30 00:00:00"}',
    None,
]


def _random_arrivals(
    rng: Random, count: int, gaps: list[float]
) -> list[tuple[int, datetime]]:
    """Return ``(seq, ts)`` pairs with unordered sequence numbers and times exactly ``gaps`` apart (0 gives a tie)."""
    timestamps = accumulate(
        (timedelta(seconds=rng.choice(gaps)) for _ in range(count)), initial=MIDNIGHT
    )
    return list(zip(rng.sample(range(-count, 9 * count), count), timestamps))


def _random_event_time(rng: Random, arrival: datetime) -> datetime:
    hour_start = arrival.replace(minute=0, second=0, microsecond=0)
    near_boundary = hour_start + timedelta(seconds=rng.choice([4.999, 5, -1]))
    return rng.choice(
        [
            arrival,
            near_boundary,
            near_boundary,
            arrival - timedelta(hours=rng.choice([1, 2, 30])),
        ]
    )


def _random_body(rng: Random, arrival: datetime) -> str | None:
    account = rng.choice(["1", "1", "2", '"2"', "null"])
    amount = rng.choice(JSON_NUMBERS)
    body = f'{{"account_id":{account},"amount":{amount},"transaction_time":"{_random_event_time(rng, arrival)}"}}'
    variants = [
        body + " x",
        body + body,
        f"[{body}]",
        '{"amount":99,' + body[1:],
        body.replace("amount", "Amount"),
    ]
    return rng.choice([body] * 20 + variants + MALFORMED_BODIES)


def _random_text(rng: Random) -> str | None:
    separators = [" "] * 8 + ["\t", "\r", "\v", "\f", "  ", "\u3000", ""]
    line = "".join(
        rng.choice(WORDS) + rng.choice(separators) for _ in range(rng.randrange(7))
    )
    return None if rng.random() < 0.05 else line


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    choice = rng.choice

    gaps = [0, 0, 1, 1, 30, 59.999999, 60, 600, 1800, 3600]
    payments = [
        (*arrival, choice(ACCOUNT_IDS), choice(PAYMENT_AMOUNTS))
        for arrival in _random_arrivals(rng, 500, gaps)
    ]
    payments += rng.choices(payments, k=100)
    clicks = [
        (*arrival, choice(CLICKS))
        for arrival in _random_arrivals(
            rng, 400, [0, 0, 1, 5, 10, 10, 10.000001, 1790, 1800]
        )
    ]
    clicks += [
        (10_000 + index, MIDNIGHT + timedelta(seconds=index * 0.5), "script,a1")
        for index in range(29)
    ]
    return {
        "accounts": [
            (
                1,
                'A "q"\\\n名',
                "retail",
                True,
                1,
                2,
                3,
                0.1,
                2.25,
                Decimal("12.50"),
                date(2020, 1, 2),
                MIDNIGHT,
                ["x"],
            ),
            (2, "", "retail ", False, None, None, None, nan, inf, None, None, None, []),
            (3, *[None] * 12),
        ],
        "card_payments": payments,
        "payment_labels": [
            (
                choice([choice(payments)[0], 10**9]),
                MIDNIGHT + timedelta(hours=choice([0, 1])),
                choice([True, False, None]),
            )
            for _ in range(900)
        ],
        "spend_transactions": [
            (
                seq,
                ts,
                choice([*ACCOUNT_IDS, None]),
                choice([1, 5, 25, -5, 0, 900, None] * 9 + [2**40]),
                event_time,
            )
            for seq, ts in _random_arrivals(rng, 400, gaps)
            for event_time in [
                None if rng.random() < 0.05 else _random_event_time(rng, ts)
            ]
        ],
        "spend_polls": [
            (
                seq,
                ts,
                choice(["a", "a", "http://a"]),
                "POST",
                choice([None, "", "{}"]),
                status,
                _random_body(rng, ts),
                None,
            )
            for seq, ts in _random_arrivals(rng, 400, [0, 1, 60, 600])
            for status in [choice([200, 200, 200, 299, 300, 199, None])]
        ],
        "click_lines": clicks,
        "text_lines": [
            (*arrival, _random_text(rng))
            for arrival in _random_arrivals(rng, 300, [0, 0, 1, 4, 5, 5, 600])
        ],
        "keyword_updates": [
            (seq, ts + timedelta(minutes=30), choice(KEYWORDS))
            for seq, ts in _random_arrivals(rng, 60, [0, 5, 600, 1200])
        ],
        "marker_lines": [
            (*arrival, choice(MARKERS))
            for arrival in _random_arrivals(
                rng, 400, [0, 0, 0, 0.0006, 600, 1800, 7200, 14400]
            )
        ],
        "number_feed": [
            (seq, choice([1, -7, 2**31 - 1, -(2**31), None]))
            for seq, _ in _random_arrivals(rng, 200, [0])
        ],
        "payment_deliveries": [
            (
                seq,
                payment[1] + timedelta(seconds=choice([0, 0, 0, 1, 60, 4000, 100_000])),
                *payment,
            )
            for seq, payment in zip(rng.sample(range(9000), len(payments)), payments)
        ],
    }


def write_edge_case_tables(output_dir: Path, seed: int) -> None:
    for name, rows in generate_edge_case_tables(seed).items():
        write_table(output_dir, name, Random(seed).sample(rows, len(rows)))
