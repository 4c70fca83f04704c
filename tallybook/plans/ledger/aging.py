"""Funds aging: how long money stays in an account on a first-in, first-out (FIFO) basis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybook.plans.ledger.entries import (
    account_date_window,
    filter_complete_transactions,
    signed_amount,
)


def funds_aging(transactions: DataFrame) -> DataFrame:
    """Return the ``amount`` each customer received on ``in_date`` and spent on ``out_date``.

    Unspent funds have a null ``out_date``, and an outstanding overdraft has a null ``in_date``.
    ``days_held`` is negative for funds that were spent before they were received.

    Cumulative inflows and cumulative outflows are computed separately for each account. When these
    daily running totals are sorted together, the amount between two consecutive totals has a single
    pair of dates. FIFO matching therefore needs no join, and the sort size is bounded by the number
    of calendar days.
    """
    is_inflow = F.col("incoming")
    cumulative_amount = F.col("last_cent")
    flow_conditions = {"in_date": is_inflow, "out_date": ~is_inflow}
    running_totals = [
        F.when(
            condition,
            F.sum(F.when(condition, F.col("cents"))).over(account_date_window()),
        )
        for condition in flow_conditions.values()
    ]
    descending_window = Window.partitionBy("customer_id").orderBy(
        cumulative_amount.desc()
    )
    date_cols = [
        F.min(F.when(condition, F.col("txn_date"))).over(descending_window).alias(name)
        for name, condition in flow_conditions.items()
    ]
    amount = cumulative_amount - F.lead(cumulative_amount, default=0).over(
        descending_window
    )
    return (
        filter_complete_transactions(transactions)
        .filter(F.col("txn_amount") != 0)
        .groupBy("customer_id", "txn_date", (signed_amount() > 0).alias("incoming"))
        .agg(F.sum(F.abs("txn_amount")).alias("cents"))
        .withColumn("last_cent", F.coalesce(*running_totals))
        .select("customer_id", *date_cols, amount.alias("amount"))
        .filter(F.col("amount") > 0)
        .withColumn("days_held", F.datediff("out_date", "in_date"))
    )
