"""Input tables covering edge cases: hot keys, ties, duplicates, nulls, malformed data and boundary values.

All rows, including the corrupted ones, are synthetic.
"""

import hashlib
import json
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

# The date range includes a leap day, month ends and New York's daylight saving time gap.
START = datetime(2024, 2, 20)
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)
DAYS = 85
CODES = ["USD"] * 8 + [
    "EUR",
    "EUR",
    "BTC",
    "GBP",
    "usd",
    "USD ",
    "",
    "Ç",
    "😀",
    "Ａ",
    None,
    5,
    ["USD"],
]
INVALID_NUMBERS = [
    "",
    "N/A",
    "NaN",
    "Infinity",
    "5,12",
    "1e999",
    "0x10",
    "5d",
    "\t5",
    "5\n",
    True,
    {"v": 1},
    [1],
    None,
]
EDGE_CASE_NUMBERS = [0, "0", -1.5, " 5.1 ", "+5.", ".5", "51e-1", 5]
EDGE_CASE_TIMESTAMPS = [
    0,
    "0000000017",
    9999999999,
    "",
    -1,
    "1708387200000",
    "2024-02-20",
    " 1708387200",
    1708387200.5,
    None,
]
PAIRS = ["USD-BRL"] * 6 + [
    "EUR-BRL",
    "EUR-BRL",
    "BTC-BRL",
    "EUR-USD",
    "USD-EUR",
    "GBP-EUR",
]
RARE_PAIRS = [
    "usd-brl",
    "A-B-BRL",
    "-BRL",
    "BRL-BRL",
    "BRL-JPY",
    "CHF-GBP",
    "XAU-XAG",
    "USDBRL",
    "",
    None,
]


def tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = Random(seed)
    raw_quotes = _generate_raw_quotes(rng)
    files = _generate_landed_files(rng)
    ticks = _generate_ticks(rng)
    return {
        "raw_quotes": raw_quotes,
        "landed_files": files,
        "load_ledger": _generate_ledger(rng, raw_quotes, files),
        "api_responses": _generate_responses(rng),
        "currency_pairs": [
            (pair, None) for pair in [*PAIRS, *RARE_PAIRS[:-1], "-", "USD–BRL", "Ç-BRL"]
        ],
        "market_holidays": [
            (code, (START + timedelta(days=day)).date(), None)
            for code in ("BRL", "EUR", "usd")
            for day in (9, 9, 40 + len(code))
        ],
        "pair_starts": [
            (pair, day and (START + timedelta(days=day)).date())
            for pair, day in (
                ("EUR-BRL", 20),
                ("EUR-BRL", 20),
                ("EUR-BRL", 50),
                ("BTC-BRL", None),
                ("CHF-GBP", 999),
            )
        ],
        "quote_ticks": ticks,
        "tick_reviews": [
            (
                review_id,
                rng.choice(ticks)[0],
                _generate_timestamp(rng),
                rng.choice([True, False, False, None]),
            )
            for review_id in range(200)
        ],
        "foreign_payments": _generate_payments(rng),
        "quality_rules": [
            (1, "quote_ticks", "bid", "unique", None),
            (2, "quote_ticks", "bid", "not_null", ["x"]),
            (3, "quote_ticks", "pair", "accepted_values", []),
            (4, "quote_ticks", "pair", "accepted_values", [None, "USD-BRL", "USD-BRL"]),
            (5, "quote_ticks", "bid", "accepted_values", ["5"]),
            (6, "quote_ticks", "Pair", "unique", None),
            (7, "foreign_payments", "amount", "unique", None),
            (8, "foreign_payments", "booked_at", "unique", None),
            (9, "foreign_payments", "currency", "accepted_values", None),
            (10, "foreign_payments", None, "not_null", None),
            (11, "raw_quotes", "raw_data", "not_null", None),
            (2**40, "foreign_payments", "currency", "NOT_NULL", None),
        ],
    }


def _generate_timestamp(rng: Random, step_hours: int = 6) -> datetime:
    """Generate a timestamp, usually aligned to ``step_hours`` so that ties and boundary values are common."""
    if rng.random() < 0.02:
        return DST_GAP_TIME
    timestamp = START + timedelta(
        hours=step_hours * rng.randrange(DAYS * 24 // step_hours)
    )
    return timestamp + timedelta(
        microseconds=rng.choice([0, 0, 0, 1, -1, rng.randrange(10**10)])
    )


def _generate_quote(rng: Random) -> dict:
    def generate_number():
        draw = rng.random()
        if draw < 0.2:
            return rng.choice(INVALID_NUMBERS if draw < 0.1 else EDGE_CASE_NUMBERS)
        return rng.choice([str, float])(rng.choice([4.5, 5.0, 5.0, 5.0, 5.25, 6.0]))

    epoch_seconds = int(
        (_generate_timestamp(rng, 12) - datetime(1970, 1, 1)).total_seconds()
    )
    quote = {
        "code": rng.choice(CODES),
        "codein": rng.choice(["BRL"] * 8 + ["EUR", "", None]),
        "timestamp": (
            rng.choice(EDGE_CASE_TIMESTAMPS)
            if rng.random() < 0.1
            else rng.choice([str, int])(epoch_seconds)
        ),
        **{
            key: generate_number()
            for key in ("bid", "ask", "high", "low", "varBid", "pctChange")
        },
    }
    quote = {key: value for key, value in quote.items() if rng.random() < 0.96}
    if rng.random() < 0.1:
        quote |= {
            "name": 'Dólar "x"',
            "Bid": 9,
            "varbid": 1,
            "venue": {"bid": 7, "code": "X"},
            "a.b": [None],
        }
    return quote


def _generate_raw_quotes(rng: Random) -> list[tuple]:
    rows = {}
    for _ in range(160):
        load_key = _generate_timestamp(rng, 24), rng.choice(
            ["USD-BRL.json", "usd.json", "manual/revisão 2/a.json"]
        )
        for position in range(rng.randrange(16)):
            payload = json.dumps(_generate_quote(rng), ensure_ascii=rng.random() < 0.5)
            if rng.random() < 0.03:
                payload = rng.choice(
                    [None, "17", '"end"', "[]", "{}", '[{"code": "USD"}]']
                )
            rows[*load_key, position] = payload
    for minute in range(200):
        hot_key_quote = {
            "code": "USD",
            "codein": "BRL",
            "timestamp": 1709251200,
            "bid": rng.choice([5, 5, 5, 6, None]),
        }
        rows[START + timedelta(days=40, minutes=minute), "hot.json", 0] = json.dumps(
            hot_key_quote
        )
    rows = [(payload, *position) for position, payload in rows.items()]
    return rows + rng.sample(rows, 100) + [rows[-1]] * 400


def _generate_landed_files(rng: Random) -> list[tuple]:
    contents = [
        json.dumps([_generate_quote(rng) for _ in range(3)], indent=2).encode()
        for _ in range(6)
    ]
    contents += [
        b"",
        b" ",
        b"[]",
        b"null",
        b"17",
        b"17 notes",
        b"[1] ]",
        b"[1,]",
        b'{"bid": 1}',
        b'{"bid": 1}\n{}',
    ]
    contents += [
        b'[null, "a", [1], {"name": "D\xf3lar", "bid": 2}]',
        contents[0][:-9],
        b"\xef\xbb\xbf[]",
        b"1, 2",
    ]
    file_names = ["USD-BRL.json", "usd-brl.json", "manual/revisão 2/a.json"]
    return [
        (
            100 - i,
            rng.choice(file_names),
            _generate_timestamp(rng, 600),
            rng.choice(contents),
        )
        for i in range(90)
    ]


def _generate_ledger(
    rng: Random, raw_quotes: list[tuple], files: list[tuple]
) -> list[tuple]:
    loads = sorted(
        {(file_name, loaded_at) for _, loaded_at, file_name, _ in raw_quotes}
    )
    entries = [
        (file_name, "0" * 64, loaded_at, rng.randrange(16))
        for file_name, loaded_at in rng.choices(loads, k=150)
    ]
    entries += [
        (file_name, hashlib.sha256(content).hexdigest(), START, 0)
        for _, file_name, _, content in files[:6]
    ]
    entries = [(entry_id, *entry) for entry_id, entry in enumerate(entries)]
    return entries + entries[-20:]


def _generate_responses(rng: Random) -> list[tuple]:
    def generate_body() -> str:
        edge_case_codes = [None, "", 0, 0.0, False, [], {}, " ", "0", True]
        quotes = [
            _generate_quote(rng)
            | {rng.choice(["code", "codein"]): rng.choice(edge_case_codes)}
            for _ in range(4)
        ]
        return json.dumps(quotes)

    bodies = [generate_body() for _ in range(5)] + ["[]", "[{}]"]
    bodies.append(json.dumps(json.loads(bodies[0]), indent=1, sort_keys=True))
    invalid_bodies = [None, "", "{}", "[null]", "[1]", bodies[0][:-5], bodies[0] + "x"]
    pairs = [
        "USD-BRL",
        "USD-BRL",
        "EUR-BRL",
        "usd-brl",
        "-",
        "Ç-BRL",
        "../a b-%41+",
        "_x-[y]:*",
        ".-*",
    ]
    return [
        (
            500 - i,
            i // 5,
            rng.choice([1, 1, 2, 3]),
            (
                rng.choice(pairs)
                if rng.random() < 0.95
                else rng.choice(["USDBRL", "A-B-C", ""])
            ),
            START + timedelta(days=DAYS, hours=12 * rng.randrange(6)),
            200 if rng.random() < 0.9 else rng.choice([None, 204, 500]),
            rng.choice(bodies if rng.random() < 0.9 else invalid_bodies),
        )
        for i in range(120)
    ]


def _generate_ticks(rng: Random) -> list[tuple]:
    delay_hours = [0] * 8 + [1, 2, 2.0001, 30, 72, 73, 240, -5, -200]
    edge_case_prices = [None, 0.0, -1.0, float("nan"), float("inf"), 50.0, 0.5]
    ticks = []
    for i in rng.sample(range(5000), 1800):
        pair = rng.choice(PAIRS if rng.random() < 0.93 else RARE_PAIRS)
        quoted_at = _generate_timestamp(rng)
        base_price = (
            5.0 if pair == "BTC-BRL" else 5.0 + (quoted_at - START).days // 3 % 7 * 0.11
        )
        bid = rng.choice(
            edge_case_prices
            if rng.random() < 0.08
            else [base_price] * 5 + [base_price * 1.04]
        )
        ask = rng.choice(edge_case_prices) if rng.random() < 0.1 else base_price * 1.05
        received_at = quoted_at + timedelta(hours=rng.choice(delay_hours))
        ticks.append(
            (
                2**60 + i,
                pair,
                quoted_at if rng.random() < 0.98 else None,
                received_at,
                bid,
                ask,
            )
        )
    hot_key_timestamp = START + timedelta(days=30)
    ticks += [
        (i, "USD-BRL", hot_key_timestamp, hot_key_timestamp, 5 + i // 40 * 0.3, 9.0)
        for i in range(400)
    ]
    return ticks + rng.sample(ticks, 100) + [ticks[-1]] * 400


def _generate_payments(rng: Random) -> list[tuple]:
    payments = []
    for payment_id in range(500):
        booked_at = _generate_timestamp(rng) + timedelta(
            days=rng.choice([0] * 9 + [-40, 45])
        )
        payments.append(
            (
                payment_id,
                rng.choice([1, 1, 1, 2, 3, None]),
                rng.choice(
                    ["USD"] * 4 + ["EUR", "BTC", "BRL", "usd", "A-B", "", "JPY", None]
                ),
                rng.choice(
                    [Decimal(rng.randrange(-(10**6), 10**6)) / 10**4] * 8
                    + [Decimal(0), None]
                ),
                booked_at if rng.random() < 0.97 else None,
                booked_at
                + timedelta(hours=rng.choice([0, 0, 1, 2, 30, 500, -6, -100])),
            )
        )
    return payments + rng.sample(payments, 30) + [payments[0]] * 200
