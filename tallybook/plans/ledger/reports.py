"""Standard ledger reports. Input rows are used as is, including duplicates and nulls."""

from typing import NamedTuple, Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybook.functions.arithmetic import ratio, to_wide_decimal
from tallybook.functions.dates import month_label
from tallybook.operators.averages import summarise_group_means
from tallybook.operators.periods import period_over_period
from tallybook.operators.ranks import rank_percentiles
from tallybook.operators.shares import share_of_total
from tallybook.plans.ledger.entries import DEPOSIT, signed_amount


def totals_by_type(transactions: DataFrame) -> DataFrame:
    """Return the unsigned total amount and row count for each raw transaction type."""
    return transactions.groupBy("txn_type").agg(
        F.sum("txn_amount").alias("total_amount"),
        F.count("*").alias("transaction_count"),
    )


class MonthlyAccountSummary(NamedTuple):
    """Transactions aggregated to one row per account and month, shared by three reports.

    Jobs that need several of these reports should stage ``rows`` once. Otherwise Spark computes
    only the columns that the requested report needs.
    """

    rows: DataFrame

    @classmethod
    def of(cls, transactions: DataFrame, credit_type: str = DEPOSIT) -> Self:
        """Build the summary from transactions. A null type counts as neither credit nor debit."""
        is_credit = F.col("txn_type") == credit_type
        credit_amount = F.when(is_credit, F.col("txn_amount"))
        grouped = transactions.groupBy(
            "customer_id", F.last_day("txn_date").alias("month_end")
        )
        return cls(
            grouped.agg(
                F.count_if(is_credit).alias("credits"),
                F.count_if(~is_credit).alias("debits"),
                F.count(credit_amount).alias("credit_amounts"),
                F.sum(credit_amount).alias("credited"),
                F.sum(signed_amount(credit_type)).alias("net"),
            )
        )

    def deposit_profile(self) -> DataFrame:
        """See :func:`avg_deposit_profile`."""
        metric_cols = ("credited", "credit_amounts", "credits")
        totals = [F.sum(name).alias(name) for name in metric_cols]
        depositors = (
            self.rows.filter(F.col("credits") > 0).groupBy("customer_id").agg(*totals)
        )
        return summarise_group_means(depositors, *metric_cols).toDF(
            "avg_deposit_amount", "avg_transactions"
        )

    def active_customers(
        self, min_credits: int = 2, exact_debits: int = 1
    ) -> DataFrame:
        """See :func:`monthly_active_customers`."""
        return (
            self.rows.filter(
                (F.col("credits") >= min_credits) & (F.col("debits") == exact_debits)
            )
            .groupBy("month_end")
            .agg(F.count("customer_id").alias("customers"))
            .select(month_label(F.col("month_end")).alias("month"), "customers")
        )

    def closing_balances(self) -> DataFrame:
        """See :func:`monthly_closing_balance`."""
        running_window = Window.partitionBy("customer_id").orderBy("month_end")
        balances = self.rows.select(
            "customer_id", "month_end", F.sum("net").over(running_window)
        )
        return balances.toDF("customer_id", "end_of_month", "closing_balance")


def avg_deposit_profile(
    transactions: DataFrame, credit_type: str = DEPOSIT
) -> DataFrame:
    """Return the average deposit amount and deposit count, weighting each depositor equally."""
    # Dates are unused, so null them out to get one row per depositor in the first aggregation.
    undated = transactions.withColumn("txn_date", F.lit(None).cast("date"))
    return MonthlyAccountSummary.of(
        undated.filter(F.col("txn_type") == credit_type), credit_type
    ).deposit_profile()


def monthly_active_customers(
    transactions: DataFrame,
    credit_type: str = DEPOSIT,
    min_credits: int = 2,
    exact_debits: int = 1,
) -> DataFrame:
    """Count customers per month with ``min_credits`` or more credits and ``exact_debits`` debits.

    A transaction with a null type counts as neither credit nor debit.
    """
    return MonthlyAccountSummary.of(transactions, credit_type).active_customers(
        min_credits, exact_debits
    )


def monthly_closing_balance(
    transactions: DataFrame, credit_type: str = DEPOSIT
) -> DataFrame:
    """Return each account's closing balance for every month in which it has a transaction.

    Null customer ids are grouped as one account. Null dates are grouped as a month that sorts first.
    """
    return MonthlyAccountSummary.of(transactions, credit_type).closing_balances()


def successive_balances(balances: DataFrame) -> DataFrame:
    """Pair each monthly closing balance with the customer's next one, skipping inactive months."""
    return period_over_period(
        balances, ["customer_id"], "end_of_month", "closing_balance"
    )


def balance_growth_share(balances: DataFrame, threshold_pct: int = 5) -> DataFrame:
    """Return the fraction of :func:`successive_balances` that grew by more than ``threshold_pct``.

    The result ranges from 0 to 1 despite the column name. Pairs with a zero or null starting
    balance are excluded, and those with a negative starting balance never count as growth.
    """
    balance = F.col("closing_balance")
    next_balance = F.col("next_closing_balance")
    exceeds_threshold = (balance > 0) & (
        to_wide_decimal(next_balance) * 100
        > to_wide_decimal(balance) * (100 + threshold_pct)
    )
    share = ratio(F.count_if(exceeds_threshold), F.count("*"), 4)
    return (
        successive_balances(balances)
        .filter(balance != 0)
        .agg(share.alias("percentage_of_customers_increasing_balance"))
    )


def amount_percentiles(transactions: DataFrame) -> DataFrame:
    """Return the exact median, 80th and 95th percentile amounts for each raw transaction type."""
    return rank_percentiles(transactions, ["txn_type"], "txn_amount")


def deposit_shares(transactions: DataFrame, credit_type: str = DEPOSIT) -> DataFrame:
    """Return each customer's deposit total and its unrounded percentage of all deposits."""
    deposits = transactions.filter(F.col("txn_type") == credit_type)
    shares = share_of_total(deposits, ["customer_id"], "txn_amount")
    return shares.withColumnRenamed("total", "total_amount")
