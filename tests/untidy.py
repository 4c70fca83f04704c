"""Generate small source tables of dirty data covering the edge cases that the schemas allow.

All rows, including the corrupt strings, are synthetic. They contain nulls in every column, a skewed
key with a third of the rows, many exact duplicates, ties, unmatched and non-unique lookup values,
amounts far beyond 32 bits, and dates at month ends, in the distant past and after the report date.
"""

import random
from collections.abc import Callable
from datetime import date, datetime, time, timedelta
from decimal import Decimal

from tallybook.functions.dates import OPEN_END
from tallybook.sources import schemas
from tallybook.sources.schemas import SourceTable

EDGE_CASE_STRINGS = [
    *[
        "",
        " ",
        " padded ",
        "null",
        "NULL",
        "\\N",
        "#hash",
        "Søvrenne",
        "😀",
        "\ufeffmark",
    ],
    *[
        "a,b",
        '"',
        '""',
        'say "hi"',
        "back\\",
        '\\"',
        "tab\t",
        "a\nb",
        "a\r\nb",
        "\r",
        "end\n",
    ],
]

_BOUNDARY_DATES = [
    date.fromisoformat(text)
    for text in (
        "2011-05-31 2019-12-31 2020-01-01 2020-01-31 2020-02-29 2020-08-31 2020-12-31 2021-01-01"
        " 2021-03-31 2021-04-01 2021-06-29 2021-06-30 2021-07-01 2021-11-15 2098-01-01"
    ).split()
]

_INVALID_DATE_STRINGS = [
    "",
    "n/a",
    "31/2/20",
    "2020-09-07",
    " 7/9/20",
    "7/9/20\n",
    "7/9/020",
    "1/1/0000",
]

# Data type boundary cases: extreme IDs and dates, a date in the 1582 Julian-Gregorian calendar
# gap, dates around the Unix epoch, and amounts that overflow 64 bits when multiplied.
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_EDGE_CASE_PLAN_CHANGES = [
    (_LOWEST, 0, "1582-10-10", datetime(1500, 1, 1)),
    (_LOWEST, 3, OPEN_END, datetime(9999, 12, 31)),
    (_HIGHEST, _HIGHEST, "2020-05-05"),
    (0, 2, "1969-12-31"),
]
_EDGE_CASE_NODE_ASSIGNMENTS = [
    (_LOWEST, 1, _HIGHEST, "1969-12-01", "1970-01-31"),
    (_HIGHEST, 1, 1, "2020-01-01", "9999-12-30"),
    (_HIGHEST, 1, 1, OPEN_END, OPEN_END),
]
_EDGE_CASE_TRANSACTIONS = [
    (_LOWEST, "1969-12-31", "deposit", 7, datetime(1500, 1, 1)),
    (_LOWEST, OPEN_END, "purchase", 5, datetime(9999, 12, 31)),
    (_HIGHEST, "2021-05-03", "purchase", 4 * 10**18),
    (_HIGHEST, "2021-06-03", "purchase", -4 * 10**18),
    (0, "2021-05-03", "fee", -3 * 10**18),
]
_EDGE_CASE_WEEKLY_SALES = [
    (text, "EAST", "Retail", "C1", "New", 7, 9 * 10**14)
    for text in ("1/1/0001", "29/2/1500", "10/10/1582", "31/12/9999")
]


def generate_dirty_tables(seed: int = 1) -> dict[SourceTable, list[tuple]]:
    """Return generated rows keyed by source table."""
    rng = random.Random(seed)
    return {
        schemas.PLANS: [
            (0, "trial", Decimal("0.00")),
            (1, "monthly", Decimal("9.99")),
            (2, "monthly", Decimal("19.99")),
            (3, "pro annual", Decimal("199.00") if seed % 2 else None),
            (4, "churn", None),
            (5, None, Decimal("5.00")),
        ],
        schemas.REGIONS: [
            (1, "North"),
            (2, "North"),
            (3, "north "),
            (4, None),
            (5, "Unused"),
        ],
        schemas.SUBSCRIPTIONS: _generate_fact_rows(rng, _generate_plan_change, 700)
        + _EDGE_CASE_PLAN_CHANGES,
        schemas.CUSTOMER_NODES: _generate_fact_rows(rng, _generate_node_assignment, 900)
        + _EDGE_CASE_NODE_ASSIGNMENTS,
        schemas.TRANSACTIONS: _generate_fact_rows(rng, _generate_transaction, 2500)
        + _EDGE_CASE_TRANSACTIONS,
        schemas.WEEKLY_SALES: _generate_fact_rows(rng, _generate_weekly_sales_row, 2000)
        + _EDGE_CASE_WEEKLY_SALES,
    }


def _generate_fact_rows(
    rng: random.Random, make_row: Callable, count: int
) -> list[tuple]:
    rows = [
        tuple(None if rng.random() < 0.04 else v for v in make_row(rng))
        for _ in range(count)
    ]
    rows += rng.sample(rows, count // 10) + [make_row(rng)] * (count // 10)
    rng.shuffle(rows)
    return rows


def _generate_customer_id(rng: random.Random) -> int:
    return 17 if rng.random() < 1 / 3 else 4_000_000_000 + int(rng.expovariate(1 / 30))


def _day(rng: random.Random) -> date:
    if rng.random() < 0.2:
        return rng.choice(_BOUNDARY_DATES)
    return date(2019, 10, 1) + timedelta(days=rng.randrange(660))


def _generate_load_timestamp(rng: random.Random, event_date: date) -> datetime:
    delay = timedelta(days=rng.choice([-1, 0, 0, 1, 1, 7, 8, 200]))
    return datetime.combine(
        event_date + delay, rng.choice([time.min, time(12), time.max])
    )


def _generate_plan_change(rng: random.Random) -> tuple:
    start_date = _day(rng)
    plan_id = rng.choice([0, 0, 1, 1, 2, 2, 3, 3, 4, 4, 5, 99, -1])
    return (
        _generate_customer_id(rng),
        plan_id,
        start_date,
        _generate_load_timestamp(rng, start_date),
    )


def _generate_node_assignment(rng: random.Random) -> tuple:
    start_date = _day(rng)
    duration = timedelta(
        days=rng.choice([-3, 0, 1, 7, 8, 30, 91, 92, rng.randrange(300)])
    )
    end_date = OPEN_END if rng.random() < 0.05 else start_date + duration
    return (
        _generate_customer_id(rng),
        rng.choice([1, 1, 2, 3, 4, 77]),
        rng.randrange(4),
        start_date,
        end_date,
    )


def _generate_transaction(rng: random.Random) -> tuple:
    txn_date = _day(rng)
    edge_case_types = [
        "Deposit",
        " DEPOSIT  ",
        "deposit\t",
        "depoſit",
        "deposit\n",
        "",
        "fee",
    ]
    txn_types = (
        edge_case_types
        if rng.random() < 0.1
        else ["deposit", "deposit", "purchase", "withdrawal"]
    )
    amount = rng.choice([0, -20, 5, 100, 100, 100, 105, rng.randrange(10_000)])
    if rng.random() < 0.005:
        amount = rng.randrange(10**13)
    return (
        _generate_customer_id(rng),
        txn_date,
        rng.choice(txn_types),
        amount,
        _generate_load_timestamp(rng, txn_date),
    )


def _generate_weekly_sales_row(rng: random.Random) -> tuple:
    week_date = _day(rng)
    if rng.random() < 0.85:
        week_date -= timedelta(days=week_date.weekday())
    date_strings = [
        f"{week_date.day}/{week_date.month}/{week_date:%y}",
        f"{week_date:%d/%m/%Y}",
    ]
    return (
        rng.choice(_INVALID_DATE_STRINGS if rng.random() < 0.05 else date_strings),
        rng.choice(EDGE_CASE_STRINGS if rng.random() < 0.2 else ["EAST", "WEST"]),
        rng.choice(["Retail", "Retail", "Retail", "Shopify", "retail"]),
        rng.choice(
            [
                "C1",
                "C1",
                "C1",
                "C1",
                "F2",
                "F3",
                "C4",
                "null",
                "c1",
                " F2",
                "F2 ",
                "",
                "4",
            ]
        ),
        rng.choice(["New", "New", "New", "Existing", "Guest"]),
        rng.choice([0, -1, 8, 40, 200, rng.randrange(1000)]),
        rng.choice([0, -23, 23, 1, rng.randrange(10**5), rng.randrange(10**11)]),
        _generate_load_timestamp(rng, week_date),
    )
