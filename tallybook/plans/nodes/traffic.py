"""Ledger activity and balances by the node or region a customer was assigned to at the time.

When several assignments cover a date, the one with the latest start date is used, with ties broken
by the highest region and node id. When none covers it, the region and node are null.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions.arithmetic import sum_where
from tallybook.functions.dates import month_end, month_index
from tallybook.operators.intervals import join_covering_interval, upper_quantile_date
from tallybook.operators.skew import split_hot_rows
from tallybook.plans.defaults import REPORT_DATE
from tallybook.plans.ledger.balances import month_end_balances
from tallybook.plans.ledger.entries import daily_activity, transaction_activity
from tallybook.plans.nodes.stays import NODE_KEY, filter_valid_assignments

# Accounts with this many transactions likely have several per day, so pre-aggregation pays off.
_HOT_ACCOUNT_ROW_THRESHOLD = 1000


def transaction_volume(transactions: DataFrame, nodes: DataFrame) -> DataFrame:
    """Aggregate transactions by month and by the customer's node on the transaction date.

    Every complete transaction is counted exactly once. Only hot accounts are pre-aggregated by day
    before the join: for the rest it would add a shuffle and barely reduce the row count.
    """
    (hot_df,), (cold_df,) = split_hot_rows(
        [transactions], ["customer_id"], _HOT_ACCOUNT_ROW_THRESHOLD
    )
    node_activity_df = join_covering_interval(
        points=daily_activity(hot_df).unionByName(transaction_activity(cold_df)),
        intervals=filter_valid_assignments(nodes),
        key="customer_id",
        time="txn_date",
        start="start_date",
        end="end_date",
        labels=NODE_KEY,
        horizon=upper_quantile_date(transactions, "txn_date"),
        shuffle_once=True,
    )
    return node_activity_df.groupBy(
        *NODE_KEY, F.last_day("txn_date").alias("end_of_month")
    ).agg(
        *[
            F.sum(name).alias(name)
            for name in ("transaction_count", "deposits", "debits")
        ]
    )


def region_balances(
    transactions: DataFrame, nodes: DataFrame, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the customer count and the held and overdrawn totals per month end and region."""
    balance = F.col("closing_balance")
    return (
        month_end_balances(transactions, report_date)
        .join(
            _month_end_regions(nodes, report_date),
            ["customer_id", "end_of_month"],
            "left",
        )
        .groupBy("end_of_month", "region_id")
        .agg(
            F.count("*").alias("customers"),
            sum_where(balance > 0, balance).alias("held"),
            sum_where(balance < 0, balance).alias("overdrawn"),
        )
    )


def _month_end_regions(nodes: DataFrame, report_date: date) -> DataFrame:
    """Return each customer's region at every month end covered by one of their assignments."""
    first_month = month_index(F.col("start_date"))
    last_month = month_index(F.date_add(F.least("end_date", F.lit(report_date)), 1)) - 1
    return (
        filter_valid_assignments(nodes)
        .filter(first_month <= last_month)
        .withColumn("month", F.explode(F.sequence(first_month, last_month)))
        .groupBy("customer_id", month_end(F.col("month")).alias("end_of_month"))
        .agg(F.max(F.struct("start_date", "region_id"))["region_id"].alias("region_id"))
    )
