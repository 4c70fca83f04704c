"""Tests for customer-to-node assignments: repair, region transitions, rebalancing and traffic."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import groupby

import pytest

from tallybook.functions.dates import OPEN_END
from tallybook.jobs.loads import repair_stays
from tallybook.plans.nodes.rebalancing import rebalance_plan
from tallybook.plans.nodes.stays import region_moves
from tallybook.plans.nodes.timeline import build_assignment_timeline
from tallybook.plans.nodes.traffic import transaction_volume
from tallybook.sources.schemas import CUSTOMER_NODES, TRANSACTIONS
from tests.comparison import assert_rows_equal
from tests.tables import day, create_dataframe, write_source


def test_repair_writes_history_and_quarantines_invalid_rows(spark, tmp_path):
    rows = [
        (1, 1, 1, "2020-01-01", "2020-01-31"),
        (1, 1, 1, "2020-01-01", OPEN_END),
        (1, 1, 2, "2020-01-10", "2020-01-12"),
        (1, 2, 1, "2020-02-05", OPEN_END),
        (1, 1, 9, "2020-02-05", "2020-02-06"),
        (2, 1, 1, "2020-01-02", "2020-01-01"),
        (2, None, 1, "2020-01-02", "2020-01-01"),
    ]
    write_source(tmp_path, CUSTOMER_NODES, rows)
    expected = [
        (1, day("2020-01-01"), day("2020-01-09"), 1, 1),
        (1, day("2020-01-10"), day("2020-01-12"), 1, 2),
        (1, day("2020-01-13"), day("2020-01-31"), 1, 1),
        (1, day("2020-02-01"), day("2020-02-04"), None, None),
        (1, day("2020-02-05"), OPEN_END, 2, 1),
    ]
    assert_rows_equal(
        repair_stays(spark, str(tmp_path), str(tmp_path / "out")), expected
    )
    quarantine = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    expected_reasons = [(1, "ends_before_start"), (None, "missing_value")]
    assert_rows_equal(quarantine.select("region_id", "reason"), expected_reasons)


def test_assignment_timeline_matches_day_by_day_reference(spark):
    rng = random.Random(0)
    calendar = [day("2020-01-01") + timedelta(n) for n in range(200)]
    rows = [
        (
            rng.randrange(20),
            rng.randrange(2),
            rng.randrange(2),
            calendar[n],
            calendar[n + length],
        )
        for n, length in (
            (5 * rng.randrange(30), rng.randrange(40)) for _ in range(200)
        )
    ]
    end_dates_by_customer = defaultdict(dict)
    for customer, region, node, start, end in sorted(rows, reverse=True):
        end_dates_by_customer[customer][start, region, node] = end

    expected = []
    for customer, end_dates in end_dates_by_customer.items():
        node_by_date = {
            date: max(
                (key for key in end_dates if key[0] <= date <= end_dates[key]),
                default=[None] * 3,
            )[1:]
            for date in calendar
            if min(end_dates)[0] <= date <= max(end_dates.values())
        }
        for node, run in groupby(node_by_date, key=node_by_date.get):
            days = list(run)
            expected.append((customer, days[0], days[-1], *node))
    assert_rows_equal(
        build_assignment_timeline(create_dataframe(spark, CUSTOMER_NODES.schema, rows)),
        expected,
    )


def test_region_transitions_ignore_duplicates_and_invalid_rows(spark):
    alternating = [
        (1, 2 - n % 2, 1, f"2020-01-0{n}", f"2020-01-0{n}") for n in (1, 2, 3, 4)
    ]
    same_day = [(2, region, 1, "2020-01-31", OPEN_END) for region in (2, 1)]
    incomplete = [
        (3, 1, 1, "2020-01-01", "2020-01-05"),
        (3, 2, None, "2020-01-06", OPEN_END),
    ]
    nodes = create_dataframe(
        spark, CUSTOMER_NODES.schema, [*alternating * 2, *same_day, *incomplete]
    )
    january = day("2020-01-31")
    assert_rows_equal(
        region_moves(nodes), [(january, 1, 2, 3, 2), (january, 2, 1, 1, 1)]
    )


def test_rebalance_plan_is_balanced_minimal_and_deterministic(spark, as_if_huge):
    rng = random.Random(0)
    assignments = {
        n: (rng.choice([1, 1, 1, 2, 99]), int(rng.paretovariate(0.7)))
        for n in range(600)
    }
    assignments[600] = (3, 1)
    rows = [
        (customer, *node, "2021-01-01", OPEN_END)
        for customer, node in assignments.items()
    ]
    superseded = [
        (0, 3, 2, "2020-01-01", OPEN_END),
        (1, 1, -1, "2020-01-01", "2020-02-01"),
    ]
    ignored = [
        (2, 1, -2, "2021-07-01", OPEN_END),
        (None, 1, -3, "2020-01-01", OPEN_END),
    ]
    all_rows = [*rows, *rows[:50], *superseded, *ignored]
    plan = rebalance_plan(
        create_dataframe(spark, CUSTOMER_NODES.schema, all_rows)
    ).collect()
    assert sorted(row[:3] for row in plan) == [
        (customer, *assignments[customer]) for customer in assignments
    ]

    load_before = Counter(assignments.values())
    load_after = Counter((row.region_id, row.target_node_id) for row in plan)
    nodes = {*load_before, (3, 2), (1, -1)}
    min_moves = 0
    assert set(load_after) <= nodes
    for region in (1, 2, 3, 99):
        region_nodes = sorted(
            (node for node in nodes if node[0] == region), key=load_before.__getitem__
        )
        base_quota, remainder = divmod(
            sum(load_before[node] for node in region_nodes), len(region_nodes)
        )
        quotas = [base_quota] * (len(region_nodes) - remainder) + [
            base_quota + 1
        ] * remainder
        assert sorted(load_after[node] for node in region_nodes) == quotas
        min_moves += sum(
            max(load_before[node] - quota, 0)
            for node, quota in zip(region_nodes, quotas)
        )
    assert sum(row.node_id != row.target_node_id for row in plan) == min_moves
    assert_rows_equal(
        rebalance_plan(create_dataframe(spark, CUSTOMER_NODES.schema, all_rows[::-1])),
        plan,
    )


@pytest.mark.parametrize(
    ("entry_copies", "stay_copies"), [(1, 1), (99, 1), (1, 99), (99, 99)]
)
def test_transaction_volume_handles_dirty_rows_with_and_without_skew(
    spark, as_if_huge, entry_copies, stay_copies
):
    transactions = [(1, "2020-01-05", "deposit", 7)] * 2 + [(1, "2020-01-05", None, 3)]
    transactions += [(1, "2020-06-01", "Deposit", 4), (2, "2020-01-05", "deposit", 1)]
    transactions += [
        (None, "2020-01-05", "fee", 9),
        (1, None, "fee", 9),
        (1, "2020-01-05", "fee"),
    ]
    assignments = [
        (1, 1, 1, "2019-01-01", OPEN_END),
        (1, 2, 1, "2020-01-05", "2020-01-05"),
    ]
    assignments += [
        (1, 1, 9, "2020-01-05", "2020-01-06"),
        (1, 3, None, "2020-01-05", OPEN_END),
    ]
    assignments += [
        (None, 3, 3, "2020-01-01", OPEN_END),
        (2, 3, 3, "2020-01-09", "2020-01-01"),
    ]
    volume = transaction_volume(
        create_dataframe(spark, TRANSACTIONS.schema, transactions * entry_copies),
        create_dataframe(spark, CUSTOMER_NODES.schema, assignments * stay_copies),
    )
    base_totals = {
        (2, 1, day("2020-01-31")): (3, 14, 3),
        (1, 1, day("2020-06-30")): (1, 0, 4),
        (None, None, day("2020-01-31")): (1, 1, 0),
    }
    assert_rows_equal(
        volume,
        [(*key, *[n * entry_copies for n in base_totals[key]]) for key in base_totals],
    )
