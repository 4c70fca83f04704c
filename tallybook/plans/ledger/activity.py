"""Account activity: active customer counts, most active accounts and dormant accounts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions.predicates import all_not_null
from tallybook.operators.events import first_events, nth_event
from tallybook.plans.defaults import REPORT_DATE
from tallybook.plans.ledger.entries import filter_complete_transactions, signed_amount

# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8 percent.
_SKETCH_BITS = 14


def second_transactions(transactions: DataFrame) -> DataFrame:
    """Return each customer's second transaction, i.e. their first as a returning customer."""
    order_cols = ["txn_date", "loaded_at", "txn_amount", "txn_type"]
    second_txns = nth_event(
        transactions.filter(all_not_null("customer_id")), ["customer_id"], order_cols, 2
    )
    return second_txns.select("customer_id", "txn_date", "txn_type", "txn_amount")


def approx_active_customers(
    transactions: DataFrame, windows: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate rolling ``n``-day active customers for each day with a transaction.

    Returns one ``active_<n>d`` column per window. Transactions are aggregated into one fixed-size
    HyperLogLog sketch per day, and the daily sketches are then merged for each window.
    """
    age_days = F.col("age_days")
    sketch = F.col("sketch")
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(F.when(age_days < n, sketch))).alias(
            f"active_{n}d"
        )
        for n in windows
    ]
    return (
        transactions.filter(all_not_null("customer_id", "txn_date"))
        .groupBy("txn_date")
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg("customer_id", _SKETCH_BITS).alias("sketch"),
        )
        .withColumn(
            "age_days", F.explode(F.sequence(F.lit(0), F.lit(max(windows) - 1)))
        )
        .groupBy(F.date_add("txn_date", age_days).alias("txn_date"))
        .agg(
            F.sum(F.when(age_days == 0, F.col("rows"))).alias("transaction_count"),
            *estimates,
        )
        .filter(all_not_null("transaction_count"))
    )


def heavy_accounts(transactions: DataFrame, places: int = 10) -> DataFrame:
    """Return each month's top ``places`` accounts by transaction count, breaking ties by lower ID.

    Despite its name, ``estimated_transactions`` is exact. A frequent-items sketch would find the few
    heavy hitters, but not the rest of a top ten whose counts are close to those of other accounts.
    """
    counts = (
        transactions.filter(all_not_null("customer_id", "txn_date"))
        .groupBy(F.last_day("txn_date").alias("end_of_month"), "customer_id")
        .agg(F.count("*").alias("estimated_transactions"))
    )
    order_cols = [F.desc("estimated_transactions"), "customer_id"]
    top_accounts = first_events(
        counts, ["end_of_month"], order_cols, places, position="place"
    )
    monthly_totals = counts.groupBy("end_of_month").agg(
        F.sum("estimated_transactions").alias("month_transactions")
    )
    return top_accounts.join(monthly_totals, "end_of_month").select(
        "end_of_month",
        "place",
        "customer_id",
        "estimated_transactions",
        "month_transactions",
    )


def dormant_accounts(
    transactions: DataFrame,
    min_inactive_days: int = 90,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Return accounts inactive for at least ``min_inactive_days`` as of ``report_date``, with balances."""
    return (
        filter_complete_transactions(transactions)
        .filter(F.col("txn_date") <= report_date)
        .groupBy("customer_id")
        .agg(
            F.max("txn_date").alias("last_txn_date"),
            F.datediff(F.lit(report_date), F.max("txn_date")).alias("silent_days"),
            F.sum(signed_amount()).alias("balance"),
        )
        .filter(F.col("silent_days") >= min_inactive_days)
    )
