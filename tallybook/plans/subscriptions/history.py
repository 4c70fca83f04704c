"""Cleaned views of the plan change log, used by the time-based analyses.

The deduplicated views have at most one row per customer and day, so a customer's window partition
is bounded by the date range, regardless of how many rows that customer has in the log.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallybook.functions.dates import OPEN_END, last_month_end, month_index
from tallybook.functions.predicates import all_not_null


def customer_date_window() -> WindowSpec:
    """Return a window partitioned by customer and ordered by start date."""
    return Window.partitionBy("customer_id").orderBy("start_date")


def filter_complete_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Drop rows with a null customer, plan or start date. Unknown plan ids are kept."""
    columns = ("customer_id", "plan_id", "start_date")
    return subscriptions.filter(all_not_null(*columns)).select(*columns)


def deduplicate_daily_plans(subscriptions: DataFrame) -> DataFrame:
    """Deduplicate to one row per customer and start date, keeping the highest plan id."""
    return (
        filter_complete_subscriptions(subscriptions)
        .groupBy("customer_id", "start_date")
        .agg(F.max("plan_id").alias("plan_id"))
    )


def plan_changes(subscriptions: DataFrame) -> DataFrame:
    """Return the :func:`deduplicate_daily_plans` rows where the customer's plan changes."""
    return (
        deduplicate_daily_plans(subscriptions)
        .withColumn("is_change", _is_plan_change())
        .filter("is_change")
        .drop("is_change")
    )


def plan_periods(subscriptions: DataFrame) -> DataFrame:
    """Build each customer's SCD Type 2 plan history, with no gaps or overlaps.

    Periods run from ``valid_from`` through ``valid_to``. ``entered_on`` lists every start date
    logged for the period, including the first. If a late-arriving change falls between two of these
    dates, the plan resumes on the second.
    """
    next_start = F.lead("valid_from").over(
        Window.partitionBy("customer_id").orderBy("valid_from")
    )
    return (
        deduplicate_daily_plans(subscriptions)
        .withColumn("changed_on", F.when(_is_plan_change(), F.col("start_date")))
        .withColumn("valid_from", F.max("changed_on").over(customer_date_window()))
        .groupBy("customer_id", "valid_from", "plan_id")
        .agg(F.sort_array(F.collect_list("start_date")).alias("entered_on"))
        .withColumn("valid_to", F.coalesce(F.date_sub(next_start, 1), F.lit(OPEN_END)))
        .select("customer_id", "valid_from", "valid_to", "plan_id", "entered_on")
    )


def month_end_plan_ranges(subscriptions: DataFrame, report_date: date) -> DataFrame:
    """Return the ranges of month ends at which each customer held a plan, up to ``report_date``.

    ``first_month`` and ``last_month`` are inclusive month indexes. A customer's ranges cover every
    month from their first, and consecutive ranges may have the same plan. Aggregating identical
    ranges before exploding them avoids generating a row per customer and month.
    """
    cutoff = F.lit(last_month_end(report_date))
    next_first_month = F.lead("first_month").over(customer_date_window())
    return (
        deduplicate_daily_plans(subscriptions)
        .filter(F.col("start_date") <= cutoff)
        .withColumn("first_month", month_index(F.col("start_date")))
        .withColumn("last_month", F.coalesce(next_first_month - 1, month_index(cutoff)))
        .filter(F.col("first_month") <= F.col("last_month"))
    )


def _is_plan_change() -> Column:
    return ~F.col("plan_id").eqNullSafe(F.lag("plan_id").over(customer_date_window()))
