"""Entry points that run the ledger analyses with default settings on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from tallybook.plans.ledger import (
    activity,
    aging,
    anomalies,
    balances,
    reports,
    segments,
)
from tallybook.sources.readers import read_table
from tallybook.sources.schemas import TRANSACTIONS


def totals_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the total amount and transaction count for each transaction type."""
    return reports.totals_by_type(read_table(spark, source_dir, TRANSACTIONS))


def avg_deposit_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the mean deposit amount and deposit count for the average depositor."""
    return reports.avg_deposit_profile(read_table(spark, source_dir, TRANSACTIONS))


def monthly_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the customers with multiple deposits and exactly one other transaction in each month."""
    return reports.monthly_active_customers(read_table(spark, source_dir, TRANSACTIONS))


def monthly_closing_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each account's closing balance for every month with activity."""
    return reports.monthly_closing_balance(read_table(spark, source_dir, TRANSACTIONS))


def consecutive_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pair each closing balance with the customer's next closing balance."""
    return reports.successive_balances(monthly_closing_balance(spark, source_dir))


def balance_growth_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fraction of successive closing balances that grew by more than 5 percent."""
    return reports.balance_growth_share(monthly_closing_balance(spark, source_dir))


def amount_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute exact amount percentiles for each transaction type."""
    return reports.amount_percentiles(read_table(spark, source_dir, TRANSACTIONS))


def deposit_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each customer's share of total deposits."""
    return reports.deposit_shares(read_table(spark, source_dir, TRANSACTIONS))


def running_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the account balance after each transaction."""
    transactions = read_table(spark, source_dir, TRANSACTIONS).select(
        "*", "_metadata.row_index"
    )
    return balances.running_balance(transactions, row_id="row_index")


def monthly_statement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build monthly statements for every account, including inactive months."""
    return balances.monthly_statement(read_table(spark, source_dir, TRANSACTIONS))


def overdraft_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every period in which an account was overdrawn."""
    return balances.overdraft_periods(read_table(spark, source_dir, TRANSACTIONS))


def compound_interest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the compound interest each customer would earn at 0.5% per month."""
    return balances.compound_interest(read_table(spark, source_dir, TRANSACTIONS))


def second_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each customer's second transaction."""
    return activity.second_transactions(read_table(spark, source_dir, TRANSACTIONS))


def approx_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate daily, 7-day and 30-day active customer counts."""
    return activity.approx_active_customers(read_table(spark, source_dir, TRANSACTIONS))


def heavy_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top ten accounts by transaction count for each month."""
    return activity.heavy_accounts(read_table(spark, source_dir, TRANSACTIONS))


def dormant_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return accounts that have been inactive for at least 90 days, with their balances."""
    return activity.dormant_accounts(read_table(spark, source_dir, TRANSACTIONS))


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (deposits)."""
    return segments.customer_scores(read_table(spark, source_dir, TRANSACTIONS))


def customer_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster customers into five segments."""
    return segments.customer_clusters(read_table(spark, source_dir, TRANSACTIONS))


def debit_spikes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the days on which a customer's debits far exceed their trailing 30-day mean."""
    return anomalies.debit_spikes(read_table(spark, source_dir, TRANSACTIONS))


def anomaly_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank customer-months by anomaly score for fraud review."""
    return anomalies.anomaly_scores(read_table(spark, source_dir, TRANSACTIONS))


def funds_aging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the inflow and outflow dates of each account's funds, matched in FIFO order."""
    return aging.funds_aging(read_table(spark, source_dir, TRANSACTIONS))
