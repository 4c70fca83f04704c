"""Shared transaction helpers: signed amounts, completeness filtering and daily aggregation."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallybook.functions.arithmetic import sum_where
from tallybook.functions.predicates import all_not_null

# Transaction types as they appear in the ledger. Only deposits are credits.
DEPOSIT = "deposit"
TRANSACTION_TYPES = (DEPOSIT, "purchase", "withdrawal")


def is_credit(credit_type: str = DEPOSIT) -> Column:
    """Check whether the type is exactly ``credit_type``. Any other type, including null, is a debit."""
    return F.col("txn_type").eqNullSafe(credit_type)


def signed_amount(credit_type: str = DEPOSIT) -> Column:
    """Return the transaction amount, negated for debits."""
    return F.when(is_credit(credit_type), F.col("txn_amount")).otherwise(
        -F.col("txn_amount")
    )


def filter_complete_transactions(transactions: DataFrame) -> DataFrame:
    """Keep transactions with a non-null customer, date and amount. Duplicates are not removed."""
    return transactions.filter(all_not_null("customer_id", "txn_date", "txn_amount"))


def daily_activity(transactions: DataFrame) -> DataFrame:
    """Aggregate ``transaction_count``, ``deposits`` and ``debits`` per customer and active day.

    The result has at most one row per account and day, so even a hot account fits in a single
    window partition.
    """
    amount = F.col("txn_amount")
    return (
        filter_complete_transactions(transactions)
        .groupBy("customer_id", "txn_date")
        .agg(
            F.count("*").alias("transaction_count"),
            sum_where(is_credit(), amount).alias("deposits"),
            sum_where(~is_credit(), amount).alias("debits"),
        )
    )


def transaction_activity(transactions: DataFrame) -> DataFrame:
    """Return each complete transaction's contribution to its customer's :func:`daily_activity`."""
    amount = F.col("txn_amount")
    return filter_complete_transactions(transactions).select(
        "customer_id",
        "txn_date",
        F.lit(1).alias("transaction_count"),
        F.when(is_credit(), amount).otherwise(0).alias("deposits"),
        F.when(~is_credit(), amount).otherwise(0).alias("debits"),
    )


def account_date_window() -> WindowSpec:
    """Return a window for :func:`daily_activity` rows, partitioned by account and ordered by date."""
    return Window.partitionBy("customer_id").orderBy("txn_date")
