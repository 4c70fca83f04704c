"""Load delay metrics, which indicate when a period's data can be considered complete."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions.arithmetic import sum_where
from tallybook.functions.predicates import all_not_null
from tallybook.operators.ranks import rank_percentiles
from tallybook.plans.sales.cleansing import filter_dated_sales
from tallybook.sources.schemas import SUBSCRIPTIONS, TRANSACTIONS, WEEKLY_SALES
from tallybook.sources.scratch import stage

_DELAY_PERCENTILES = {
    "Median": 50,
    "95th Percentile": 95,
    "99th Percentile": 99,
    "Maximum": 100,
}


def load_delays(
    subscriptions: DataFrame,
    transactions: DataFrame,
    weekly_sales: DataFrame,
    max_delay_days: int = 3653,
) -> DataFrame:
    """Compute exact percentiles, per table, of the days between a row's period end and its load date.

    A sales row's period is the seven days starting on its date, so an on-time row in any table has
    a delay of 1. Rows loaded before their period began, or more than ``max_delay_days`` after it
    ended, are assumed to have a mistyped date. They are counted as ``implausible_rows`` and excluded
    from the percentiles. A table with only such rows is reported with a null ``metric``.
    """
    tables = [
        (SUBSCRIPTIONS.name, subscriptions, "start_date", 1),
        (TRANSACTIONS.name, transactions, "txn_date", 1),
        (WEEKLY_SALES.name, filter_dated_sales(weekly_sales), "week_date", 7),
    ]

    def count_by_delay(
        table_name: str, df: DataFrame, date_col: str, period_days: int
    ) -> DataFrame:
        delay = F.datediff(F.col("loaded_at").cast("date"), date_col) - (
            period_days - 1
        )
        plausible_delay = F.when(delay.between(1 - period_days, max_delay_days), delay)
        dated_df = df.filter(all_not_null(date_col, "loaded_at"))
        return dated_df.groupBy(
            F.lit(table_name).alias("table_name"), plausible_delay.alias("delay")
        ).count()

    counts = stage(
        reduce(DataFrame.union, [count_by_delay(*table) for table in tables])
    )
    implausible_count = sum_where(F.col("delay").isNull(), F.col("count")).alias(
        "implausible_rows"
    )
    percentiles = rank_percentiles(
        counts.dropna(), ["table_name"], "delay", _DELAY_PERCENTILES, weight="count"
    )
    return (
        counts.groupBy("table_name")
        .agg(implausible_count)
        .join(percentiles, "table_name", "left")
        .select(
            "table_name",
            "metric",
            F.col("value").alias("delay_days"),
            "implausible_rows",
        )
    )
