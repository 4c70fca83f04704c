"""Tests for cross-report reconciliation and sort order guarantees on dirty data."""

import pytest
from pyspark.sql import functions as F

from tallybook.operators.ranks import REPORTED_PERCENTILES
from tallybook.plans.ledger import balances
from tallybook.plans.ledger import queries as ledger
from tallybook.plans.ledger.entries import filter_complete_transactions, signed_amount
from tallybook.plans.nodes import queries as nodes
from tallybook.plans.nodes import stays
from tallybook.plans.sales import queries as sales
from tallybook.plans.subscriptions import lifecycle
from tallybook.plans.subscriptions import queries as subscriptions
from tallybook.sources import schemas
from tallybook.sources.readers import read_table
from tests.comparison import assert_rows_equal


def total(df, column: str) -> int:
    return df.agg(F.sum(column)).first()[0]


def test_final_account_balance_equals_sum_of_signed_amounts(spark, untidy_dir):
    transactions_df = read_table(spark, untidy_dir, schemas.TRANSACTIONS)
    totals = (
        transactions_df.groupBy("customer_id").agg(F.sum(signed_amount())).collect()
    )
    monthly = ledger.monthly_closing_balance(spark, untidy_dir).groupBy("customer_id")
    running = ledger.running_balance(spark, untidy_dir).groupBy("customer_id")
    assert_rows_equal(
        monthly.agg(F.max_by("closing_balance", F.struct("end_of_month"))), totals
    )
    assert_rows_equal(running.agg(F.max_by("balance", "txn_number")), totals)


def test_region_balances_reconcile_with_monthly_statements(spark, untidy_dir):
    regions = nodes.region_balances(spark, untidy_dir).groupBy("end_of_month")
    statements = ledger.monthly_statement(spark, untidy_dir).groupBy("end_of_month")
    assert_rows_equal(
        regions.agg(F.sum("customers"), F.sum("held") + F.sum("overdrawn")),
        statements.agg(F.count("*"), F.sum("closing_balance")).collect(),
    )


def test_transaction_volume_counts_each_complete_transaction_once(spark, untidy_dir):
    complete_df = filter_complete_transactions(
        read_table(spark, untidy_dir, schemas.TRANSACTIONS)
    )
    volume_df = nodes.transaction_volume(spark, untidy_dir)
    assert total(volume_df, "transaction_count") == complete_df.count()


def test_histogram_counts_every_trial_to_annual_pair(spark, untidy_dir):
    histogram_df = subscriptions.days_to_annual_histogram(spark, untidy_dir)
    pairs_df = subscriptions.trial_to_annual_gaps(spark, untidy_dir)
    assert total(histogram_df, "customer_count") == pairs_df.count()


def test_percentiles_never_decrease(spark, untidy_dir):
    rows = nodes.dwell_percentiles(spark, untidy_dir).collect()
    rows.sort(key=lambda row: REPORTED_PERCENTILES[row.metric])
    for region in {row.region_name for row in rows}:
        values = [row.value for row in rows if row.region_name == region]
        assert values == sorted(values)


@pytest.mark.parametrize(
    ("analysis", "table"),
    [
        (balances.running_balance, schemas.TRANSACTIONS),
        (stays.gaps_and_overlaps, schemas.CUSTOMER_NODES),
        (lifecycle.downgrades, schemas.SUBSCRIPTIONS),
    ],
)
def test_results_are_independent_of_partitioning(
    spark, untidy_dir, as_if_huge, analysis, table
):
    df = read_table(spark, untidy_dir, table)
    assert_rows_equal(analysis(df.repartition(7)), analysis(df).collect())


@pytest.mark.parametrize(
    ("query", "columns", "descending"),
    [
        (sales.rows_by_year, ["calendar_year"], False),
        (sales.sales_by_region_month, ["region", "month_number"], False),
        (sales.retail_segment_contribution, ["retail_sales_contribution_pct"], True),
        (sales.avg_transaction_size, ["calendar_year"], False),
    ],
)
def test_sorted_reports_treat_null_as_lowest(
    spark, untidy_dir, query, columns, descending
):
    rows = query(spark, untidy_dir).collect()
    sort_keys = [
        [(row[name] is not None, row[name]) for name in columns] for row in rows
    ]
    assert sort_keys == sorted(sort_keys, reverse=descending)
