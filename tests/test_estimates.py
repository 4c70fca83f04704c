"""Tests that compare approximate and sampled results with exact values."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pytest

from tallybook.plans.ledger import queries as ledger
from tallybook.plans.nodes import queries as nodes
from tallybook.plans.nodes.sql import VALID_ASSIGNMENTS
from tallybook.plans.subscriptions import queries as subscriptions
from tallybook.plans.subscriptions.journeys import journey_sample
from tallybook.plans.subscriptions.sql import CUSTOMER_JOURNEY
from tallybook.sources.readers import read_tables
from tallybook.sources.schemas import PLANS, SUBSCRIPTIONS
from tests.comparison import assert_rows_equal, fetch_sql_rows


@pytest.fixture(params=["untidy", "large"])
def source_dir(request, untidy_dir, data_root) -> str:
    return untidy_dir if request.param == "untidy" else str(data_root / "sf0.1")


def test_approx_active_customers_are_within_five_percent(spark, source_dir):
    customers_by_day = defaultdict(Counter)
    transactions = fetch_sql_rows(
        "SELECT txn_date, customer_id FROM customer_transactions", source_dir
    )
    for day, customer_id in transactions:
        if day and customer_id is not None:
            customers_by_day[day][customer_id] += 1

    result = ledger.approx_active_customers(spark, source_dir).collect()
    assert sorted(row.txn_date for row in result) == sorted(customers_by_day)
    for row in result:
        assert row.transaction_count == customers_by_day[row.txn_date].total()
        for window in (1, 7, 30):
            window_dates = [
                row.txn_date - timedelta(offset) for offset in range(window)
            ]
            exact_count = len(
                set().union(*[customers_by_day[day] for day in window_dates])
            )
            assert row[f"active_{window}d"] == pytest.approx(
                exact_count, rel=0.05, abs=2
            )


def test_approx_stay_percentiles_are_within_rank_tolerance(spark, source_dir):
    durations_by_node = defaultdict(list)
    completed_stays_sql = """
        SELECT region_id, node_id, end_date - start_date AS days FROM customer_nodes
        WHERE days IS NOT NULL AND end_date <> DATE '9999-12-31' ORDER BY days
    """
    for region, node, days in fetch_sql_rows(completed_stays_sql, source_dir):
        durations_by_node[region, node].append(days)

    result = nodes.approx_stay_percentiles(spark, source_dir).collect()
    assert len(result) == len(durations_by_node)
    for region, node, stay_count, *estimates in result:
        durations = durations_by_node[region, node]
        assert stay_count == len(durations) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.8, 0.95), estimates, strict=True):
            ranks = [
                rank for rank, days in enumerate(durations, start=1) if days == estimate
            ]
            assert (
                min(abs(rank - quantile * stay_count) for rank in ranks)
                <= 0.01 * stay_count + 1
            )


@pytest.mark.parametrize(
    ("source_dir", "split"),
    [("untidy", False), ("untidy", True), ("large", False)],
    indirect=["source_dir"],
)
def test_long_run_load_matches_stationary_distribution(
    spark, request, source_dir, split
):
    if split:
        request.getfixturevalue("as_if_huge")
    order_by = "ORDER BY customer_id, start_date, end_date, region_id, node_id"
    stays = fetch_sql_rows(
        f"SELECT customer_id, region_id, node_id FROM {VALID_ASSIGNMENTS} {order_by}",
        source_dir,
    )
    node_index = {node: i for i, node in enumerate({stay[1:] for stay in stays})}
    transition_counts = np.zeros((len(node_index), len(node_index)))
    for previous, current in pairwise(stays):
        if previous[0] == current[0]:
            transition_counts[node_index[previous[1:]], node_index[current[1:]]] += 1
    weights = transition_counts + (transition_counts.sum(axis=1, keepdims=True) == 0)
    transition_matrix = 0.85 * weights / weights.sum(
        axis=1, keepdims=True
    ) + 0.15 / len(node_index)
    stationary_distribution = np.linalg.matrix_power(transition_matrix, 256)[0]

    result = nodes.long_run_load(spark, source_dir).collect()
    assert sorted(row[:2] for row in result) == sorted(node_index)
    assert sum(row.load_share for row in result) == pytest.approx(1)
    for region, node, inbound_count, share in result:
        assert inbound_count == transition_counts[:, node_index[region, node]].sum()
        assert share == pytest.approx(
            stationary_distribution[node_index[region, node]], rel=0.001
        )


def test_journey_sample_uniformly_selects_ten_percent_of_complete_journeys(
    spark, source_dir
):
    journeys = [
        row
        for row in fetch_sql_rows(CUSTOMER_JOURNEY, source_dir)
        if row[0] is not None
    ]
    sample_df = subscriptions.journey_sample(spark, source_dir)
    sample_ids = {row.customer_id for row in sample_df.collect()}
    assert_rows_equal(sample_df, [row for row in journeys if row[0] in sample_ids])

    ids = sorted({row[0] for row in journeys})
    for group in (ids, ids[: len(ids) // 2], ids[len(ids) // 2 :]):
        tolerance = 1.5 * math.sqrt(len(group))
        assert len(sample_ids.intersection(group)) == pytest.approx(
            0.1 * len(group), abs=tolerance
        )


def test_sample_membership_changes_only_with_seed(spark, sample_dir):
    subscriptions_df, plans_df = read_tables(spark, sample_dir, SUBSCRIPTIONS, PLANS)
    baseline_df = journey_sample(subscriptions_df, plans_df).filter(
        "plan_name = 'trial'"
    )
    prefiltered_df = journey_sample(
        subscriptions_df.filter("plan_id = 0").repartition(5), plans_df
    )
    assert_rows_equal(prefiltered_df, baseline_df.collect())
    overlap_df = journey_sample(subscriptions_df, plans_df, seed=1).intersectAll(
        baseline_df
    )
    assert overlap_df.count() < 0.2 * baseline_df.count()
