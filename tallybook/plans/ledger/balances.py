"""Per-transaction, daily and monthly balances, and account statements. All balances start at zero."""

from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.functions.arithmetic import (
    ratio,
    sum_where,
    integer_divide,
    to_wide_decimal,
)
from tallybook.functions.dates import last_month_end, month_end, month_index
from tallybook.operators.periods import forward_fill_months
from tallybook.operators.running import with_running_measures, running_sum
from tallybook.plans.defaults import REPORT_DATE
from tallybook.plans.ledger.entries import (
    account_date_window,
    filter_complete_transactions,
    daily_activity,
    signed_amount,
)
from tallybook.plans.ledger.reports import monthly_closing_balance

# 0.5% per month.
MONTHLY_INTEREST_RATE = Fraction(1, 200)


def running_balance(transactions: DataFrame, row_id: str | None = None) -> DataFrame:
    """Return each transaction with its sequence number in the account and the resulting balance.

    Transactions are ordered by date and load time (nulls first), then by signed amount descending
    (nulls last). Hot accounts are split across tasks. Large groups of duplicate rows are also
    split, if a ``row_id`` column is given as a tiebreaker.
    """
    entries = transactions.withColumns(
        {"no_amount": F.col("txn_amount").isNull(), "outflow": -signed_amount()}
    )
    order_cols = ["txn_date", "loaded_at", "no_amount", "outflow"]
    inflow = -F.col("outflow")
    measures = {"txn_number": running_sum(F.lit(1)), "balance": running_sum(inflow)}
    return with_running_measures(
        entries, ["customer_id"], order_cols, measures, row_id=row_id
    ).select(
        "customer_id",
        "txn_number",
        "txn_date",
        inflow.alias("signed_amount"),
        "balance",
    )


def daily_balances(transactions: DataFrame) -> DataFrame:
    """Return the closing ``balance`` for each active day, valid until ``next_txn_date``."""
    return daily_activity(transactions).withColumns(
        {
            "balance": F.sum(F.col("deposits") - F.col("debits")).over(
                account_date_window()
            ),
            "next_txn_date": F.lead("txn_date").over(account_date_window()),
        }
    )


def month_end_balances(
    transactions: DataFrame, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return each account's month-end ``closing_balance``, forward-filled over inactive months."""
    active_months = monthly_closing_balance(filter_complete_transactions(transactions))
    return forward_fill_months(
        active_months, ["customer_id"], "end_of_month", report_date
    )


def monthly_statement(
    transactions: DataFrame, report_date: date = REPORT_DATE
) -> DataFrame:
    """Build each account's monthly statements from its first month on, including inactive months.

    The lowest, highest and average balances cover the closing balance of every calendar day. They
    are computed from the intervals between active days, weighted by length, to avoid generating a
    row for each inactive day.
    """
    cutoff_date = F.lit(last_month_end(report_date))
    txn_date, valid_to, end_of_month, balance = (
        F.col(c) for c in ("txn_date", "until", "end_of_month", "balance")
    )
    balance_intervals = (
        daily_balances(transactions.filter(txn_date <= cutoff_date))
        .withColumn("until", F.coalesce(F.date_sub("next_txn_date", 1), cutoff_date))
        .select(
            "*",
            F.posexplode(
                F.sequence(month_index(txn_date), month_index(valid_to))
            ).alias("n", "m"),
        )
        .withColumn("end_of_month", month_end(F.col("m")))
        .withColumn(
            "days",
            F.datediff(
                F.least(valid_to, end_of_month),
                F.greatest(txn_date, F.trunc(end_of_month, "month")),
            )
            + 1,
        )
    )
    is_active_day = F.col("n") == 0
    deposits = sum_where(is_active_day, F.col("deposits"))
    debits = sum_where(is_active_day, F.col("debits"))
    closing_balance = F.max_by(balance, txn_date)
    # Days not covered by an interval precede the account's first transaction, so their balance is 0.
    initial_balance = F.when(F.sum("days") < F.dayofmonth(end_of_month), 0)
    return balance_intervals.groupBy("customer_id", "end_of_month").agg(
        (closing_balance - deposits + debits).alias("opening_balance"),
        deposits.alias("deposits"),
        debits.alias("debits"),
        closing_balance.alias("closing_balance"),
        F.least(F.min(balance), initial_balance).alias("lowest_balance"),
        F.greatest(F.max(balance), initial_balance).alias("highest_balance"),
        ratio(
            F.sum(to_wide_decimal(balance) * F.col("days")),
            F.dayofmonth(end_of_month),
            2,
        ).alias("average_balance"),
    )


def overdraft_periods(transactions: DataFrame) -> DataFrame:
    """Return each period of consecutive days on which an account's closing balance was negative.

    Each period includes its duration and lowest balance. ``end_date`` and ``overdrawn_days`` are
    null if the account is still overdrawn.
    """
    # Gaps and islands: the running count of non-negative balances is constant within an overdraft.
    period_id = F.count_if(F.col("balance") >= 0).over(account_date_window())
    start_date = F.min("txn_date")
    recovery_date = F.max_by("next_txn_date", "txn_date")
    return (
        daily_balances(transactions)
        .withColumn("spell", period_id)
        .filter(F.col("balance") < 0)
        .groupBy("customer_id", "spell")
        .agg(
            start_date.alias("start_date"),
            F.date_sub(recovery_date, 1).alias("end_date"),
            F.datediff(recovery_date, start_date).alias("overdrawn_days"),
            F.min("balance").alias("lowest_balance"),
        )
        .drop("spell")
    )


def compound_interest(
    transactions: DataFrame,
    monthly_rate: Fraction = MONTHLY_INTEREST_RATE,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Compute the monthly compound interest that positive month-end balances would earn.

    Interest is rounded down to the cent before it compounds. The rounding rules out a closed-form
    solution, so each account's monthly net amounts are folded in order to produce the principal on
    which each month's interest is due.
    """

    def compute_interest(principal: Column) -> Column:
        eligible_balance = F.greatest(principal, F.lit(0))
        return integer_divide(
            eligible_balance * monthly_rate.numerator, monthly_rate.denominator
        )

    def append_principal(principals: Column, month: Column) -> Column:
        previous_principal = F.element_at(principals, -1)
        net_amount = F.coalesce(F.try_element_at("nets", month), F.lit(0))
        return F.concat(
            principals,
            F.array(
                previous_principal + compute_interest(previous_principal) + net_amount
            ),
        )

    cutoff_date = F.lit(last_month_end(report_date))
    months = F.sequence("first_month", month_index(cutoff_date))
    principals = F.aggregate(months, F.array(F.lit(0).cast("bigint")), append_principal)
    principal = F.col("base")
    months_open = F.col("months_open")
    return (
        filter_complete_transactions(transactions)
        .filter(F.col("txn_date") <= cutoff_date)
        .groupBy("customer_id", month_index(F.col("txn_date")).alias("month"))
        .agg(F.sum(signed_amount()).alias("net"))
        # Repartition first, since partial aggregation of collect_list does not reduce shuffle size.
        .repartition("customer_id")
        .groupBy("customer_id")
        .agg(
            F.min("month").alias("first_month"),
            F.map_from_entries(F.collect_list(F.struct("month", "net"))).alias("nets"),
        )
        .select(
            "customer_id",
            "first_month",
            F.posexplode(principals).alias("months_open", "base"),
        )
        .filter(months_open > 0)
        .select(
            "customer_id",
            month_end(F.col("first_month") + months_open - 1).alias("end_of_month"),
            compute_interest(principal).alias("interest"),
            (principal + compute_interest(principal)).alias("balance_with_interest"),
        )
    )
