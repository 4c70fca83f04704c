"""One-off runs of the streaming queries.

Each function processes all files currently in a source directory and returns the resulting table.
Output is written to a scratch directory that is kept until the application ends.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallybook.jobs.merged_tables import ClosingBalances
from tallybook.sources.readers import read_table
from tallybook.sources.schemas import CLEAN_WEEKLY_SALES, PLANS
from tallybook.sources.scratch import create_scratch_folder
from tallybook.streaming import streams
from tallybook.streaming.daily_totals import DailyTotals
from tallybook.streaming.subscription_tables import CurrentPlans, TrialConversions


def clean_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the cleansed weekly sales, with each row appended exactly once."""
    output_dir = _run_available_now(streams.start_clean_sales, spark, source_dir)
    return spark.read.schema(CLEAN_WEEKLY_SALES.schema).parquet(output_dir)


def closing_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each account's month-end balances, including back-dated transactions."""
    output_dir = _run_available_now(streams.start_closing_balances, spark, source_dir)
    return ClosingBalances(spark, output_dir).balances()


def daily_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return totals and suspected duplicate counts of on-time rows, per day and type."""
    output_dir = _run_available_now(streams.start_daily_totals, spark, source_dir)
    return DailyTotals(spark, output_dir).totals()


def current_plans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each customer's current plan, first start date and whether they ever churned."""
    output_dir = _run_available_now(streams.start_current_plans, spark, source_dir)
    return CurrentPlans(spark, output_dir).customers(
        read_table(spark, source_dir, PLANS)
    )


def trial_conversions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each trial with the first paid plan that followed within 30 days."""
    output_dir = _run_available_now(streams.start_trial_conversions, spark, source_dir)
    return TrialConversions(spark, output_dir).trials()


def _run_available_now(
    start: Callable[[SparkSession, str, str], StreamingQuery],
    spark: SparkSession,
    source_dir: str,
) -> str:
    output_dir = create_scratch_folder(spark)
    start(spark, source_dir, output_dir).awaitTermination()
    return output_dir
