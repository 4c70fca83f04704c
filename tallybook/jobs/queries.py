"""Queries that preview the output of the batch jobs.

Each query runs a full job on a source directory and returns its output. The output is written to
a scratch directory that exists until the application exits.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallybook.jobs import loads, report_runs, year_end
from tallybook.jobs.merged_tables import (
    ClosingBalances,
    LatestSales,
    PlanHistory,
    merge_by_load_time,
)
from tallybook.sources.files import join_path
from tallybook.sources.readers import read_table
from tallybook.sources.schemas import SUBSCRIPTIONS, TRANSACTIONS, WEEKLY_SALES
from tallybook.sources.scratch import create_scratch_folder

# Initial accounting close dates. Rows loaded on or after these cutoffs are merged incrementally.
YEAR_CLOSE = date(2021, 1, 1)
QUARTER_CLOSE = date(2021, 4, 1)


def subscription_report_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the thirteen subscription reports and return their summary."""
    return report_runs.run_subscription_reports(
        spark, source_dir, create_scratch_folder(spark)
    )


def node_ledger_report_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the ten node and ledger reports and return their summary."""
    return report_runs.run_node_ledger_reports(
        spark, source_dir, create_scratch_folder(spark)
    )


def sales_report_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the clean sales table and its eight reports, and return their summary."""
    return report_runs.run_sales_reports(
        spark, source_dir, create_scratch_folder(spark)
    )


def clean_sales_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the clean weekly sales table."""
    return loads.build_clean_sales(spark, source_dir, create_scratch_folder(spark))


def clean_sales_table_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the clean weekly sales table, partitioned by year for partition pruning."""
    output_dir = create_scratch_folder(spark)
    return loads.build_clean_sales(
        spark, source_dir, output_dir, partition_by=["calendar_year"]
    )


def screened_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the accepted and quarantined transactions, each with its status."""
    return loads.screen_transactions(
        spark, source_dir, join_path(create_scratch_folder(spark), "screened")
    )


def repaired_stays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return each customer's repaired node history, including unassigned periods."""
    return loads.repair_stays(
        spark, source_dir, join_path(create_scratch_folder(spark), "repaired")
    )


def closed_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the live ledger after archiving the year and bringing its balances forward."""
    output_dir = join_path(create_scratch_folder(spark), "ledger")
    return year_end.close_ledger_year(spark, source_dir, output_dir).drop("loaded_at")


def restated_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest weekly sales with the outcome of merging rows loaded since year close."""
    table = LatestSales(spark, create_scratch_folder(spark))
    merge_by_load_time(table, read_table(spark, source_dir, WEEKLY_SALES), [YEAR_CLOSE])
    return table.figures()


def restated_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return month-end balances with the outcome of merging rows loaded since quarter close."""
    table = ClosingBalances(spark, create_scratch_folder(spark))
    merge_by_load_time(
        table, read_table(spark, source_dir, TRANSACTIONS), [QUARTER_CLOSE]
    )
    return table.restatements()


def plan_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each customer's plan periods, built as of year close and merged with later loads."""
    table = PlanHistory(spark, create_scratch_folder(spark))
    merge_by_load_time(
        table, read_table(spark, source_dir, SUBSCRIPTIONS), [YEAR_CLOSE]
    )
    return table.periods()
