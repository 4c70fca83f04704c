"""The three standard reporting jobs, each reading a source directory and writing a set of reports.

Each job validates its sources before writing, publishes each complete report under its name, and
returns a reconciliation summary. A rerun rebuilds and overwrites every report, unless it uses the
same ``run_id``, in which case it skips the reports that are already published.

Reports that need the same shuffle by customer share one staged aggregate. The others scan the
source directly, since column pruning and filtering make that cheaper than caching it.
"""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import cache, reduce
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tallybook.jobs.loads import build_clean_sales
from tallybook.plans.defaults import REPORT_YEAR
from tallybook.plans.ledger import reports as ledger
from tallybook.plans.nodes import assignments
from tallybook.plans.sales import reports as sales
from tallybook.plans.subscriptions import lifecycle
from tallybook.sources.files import join_path
from tallybook.sources.readers import read_tables
from tallybook.sources.schemas import (
    CLEAN_WEEKLY_SALES,
    CUSTOMER_NODES,
    PLANS,
    REGIONS,
    SUBSCRIPTIONS,
    TRANSACTIONS,
)
from tallybook.sources.scratch import stage
from tallybook.sources.writers import is_published, publish

# Write reports concurrently so that straggler tasks do not leave the cluster idle.
_CONCURRENT_REPORTS = 8

_Shared = TypeVar("_Shared")


def run_subscription_reports(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    run_id: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Write the thirteen subscription reports and return a summary (:func:`summarise_reports`)."""
    events, plans = read_tables(spark, source_dir, SUBSCRIPTIONS, PLANS)
    initial_plans = _memoize(
        lambda: lifecycle.InitialPlans(
            stage(lifecycle.InitialPlans.of(events, plans).rows)
        )
    )
    churn = _memoize(lambda: stage(lifecycle.churn_rate(events)))
    builders = {
        "sub_customer_journey": lambda: lifecycle.customer_journey(events, plans),
        "sub_customer_count": lambda: churn().select("customer_count"),
        "sub_trial_starts_by_month": lambda: lifecycle.trial_starts_by_month(events),
        "sub_plan_events_after_year": lambda: lifecycle.plan_events_after_year(
            events, plans, year
        ),
        "sub_churn_rate": churn,
        "sub_churn_after_trial": lambda: initial_plans().churn_after_trial(),
        "sub_post_trial_plan_mix": lambda: initial_plans().post_trial_plan_mix(),
        "sub_plan_mix_as_of": lambda: lifecycle.plan_mix_as_of(
            events, plans, date(year, 12, 31)
        ),
        "sub_annual_starts_in_year": lambda: lifecycle.annual_starts_in_year(
            events, plans, year
        ),
        "sub_monthly_to_annual_upgrades": lambda: lifecycle.monthly_to_annual_upgrades(
            events, year
        ),
        "sub_avg_days_to_annual": lambda: lifecycle.avg_days_to_annual(events),
        "sub_days_to_annual_histogram": lambda: lifecycle.days_to_annual_histogram(
            events
        ),
        "sub_downgrades": lambda: lifecycle.downgrades(events, year),
    }
    return summarise_reports(_publish_reports(spark, builders, output_dir, run_id))


def run_node_ledger_reports(
    spark: SparkSession, source_dir: str, output_dir: str, run_id: str | None = None
) -> DataFrame:
    """Write five node and five ledger reports and return a summary (:func:`summarise_reports`)."""
    tables = (CUSTOMER_NODES, REGIONS, TRANSACTIONS)
    nodes, regions, transactions = read_tables(spark, source_dir, *tables)
    monthly_summary = _memoize(
        lambda: ledger.MonthlyAccountSummary(
            stage(ledger.MonthlyAccountSummary.of(transactions).rows)
        )
    )
    distinct_nodes = _memoize(
        lambda: stage(nodes.select("region_id", "node_id").distinct())
    )
    builders = {
        "txn_monthly_closing_balance": lambda: monthly_summary().closing_balances(),
        "txn_totals_by_type": lambda: ledger.totals_by_type(transactions),
        "txn_avg_deposit_profile": lambda: monthly_summary().deposit_profile(),
        "txn_monthly_active_customers": lambda: monthly_summary().active_customers(),
        "node_count": lambda: assignments.node_count(distinct_nodes()),
        "node_count_by_region": lambda: assignments.node_count_by_region(
            distinct_nodes(), regions
        ),
        "node_customers_by_region": lambda: assignments.customers_by_region(
            nodes, regions
        ),
        "node_avg_dwell_days": lambda: assignments.avg_dwell_days(nodes),
        "node_dwell_percentiles": lambda: assignments.dwell_percentiles(nodes, regions),
    }
    published = _publish_reports(spark, builders, output_dir, run_id)
    balances = published["txn_monthly_closing_balance"]
    balance_builders = {
        "txn_balance_growth_share": lambda: ledger.balance_growth_share(balances)
    }
    return summarise_reports(
        published | _publish_reports(spark, balance_builders, output_dir, run_id)
    )


def run_sales_reports(
    spark: SparkSession, source_dir: str, output_dir: str, run_id: str | None = None
) -> DataFrame:
    """Write the clean sales and eight reports, and return a summary (:func:`summarise_reports`)."""
    clean_df = build_clean_sales(
        spark, source_dir, output_dir, replace=True, run_id=run_id
    )
    builders = {
        "sales_week_day_names": lambda: sales.week_day_names(clean_df),
        "sales_rows_by_year": lambda: sales.rows_by_year(clean_df),
        "sales_by_region_month": lambda: sales.sales_by_region_month(clean_df),
        "sales_rows_by_platform": lambda: sales.rows_by_platform(clean_df),
        "sales_platform_share_by_month": lambda: sales.platform_share_by_month(
            clean_df
        ),
        "sales_demographic_share_by_year": lambda: sales.demographic_share_by_year(
            clean_df
        ),
        "sales_retail_segment_contribution": lambda: sales.retail_segment_contribution(
            clean_df
        ),
        "sales_avg_transaction_size": lambda: sales.avg_transaction_size(clean_df),
    }
    published = _publish_reports(spark, builders, output_dir, run_id)
    return summarise_reports({CLEAN_WEEKLY_SALES.name: clean_df} | published)


def summarise_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per ``report`` with its ``row_count`` and ``control_total``.

    The control total is the sum of the report's last numeric column other than ``customer_id``,
    or null if there is no such column or it has no non-null values.
    """
    control_dfs = [_select_control_values(name, df) for name, df in reports.items()]
    spark = control_dfs[0].sparkSession
    # Add an uncounted placeholder row per report so that empty reports appear in the summary.
    names = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(reports))).alias("report")
    )
    return (
        reduce(DataFrame.union, control_dfs)
        .unionByName(names, allowMissingColumns=True)
        .groupBy("report")
        .agg(
            F.count("is_row").alias("row_count"),
            F.sum("figure").cast("double").alias("control_total"),
        )
    )


def _select_control_values(name: str, rows: DataFrame) -> DataFrame:
    numeric_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    ]
    measures = [F.col(column) for column in numeric_cols if column != "customer_id"]
    control_value = measures[-1] if measures else F.lit(None)
    # Cast to decimal for a deterministic total, since floating-point sums depend on row order.
    return rows.select(
        F.lit(name).alias("report"),
        F.lit(True).alias("is_row"),
        control_value.cast("decimal(32,6)").alias("figure"),
    )


def _memoize(build: Callable[[], _Shared]) -> Callable[[], _Shared]:
    """Return a thread-safe getter that calls ``build`` on first use and caches the result."""
    lock, cached_build = Lock(), cache(build)

    def get() -> _Shared:
        with lock:
            return cached_build()

    return get


def _publish_reports(
    spark: SparkSession,
    builders: Mapping[str, Callable[[], DataFrame]],
    output_dir: str,
    run_id: str | None,
) -> dict[str, DataFrame]:
    """Build and publish this run's missing reports, and return all reports read from storage."""

    def publish_report(name: str) -> DataFrame:
        path = join_path(output_dir, name)
        if is_published(spark, path, run_id):
            return spark.read.parquet(path)
        return publish(builders[name](), path, replace=True, run_id=run_id)

    with ThreadPoolExecutor(_CONCURRENT_REPORTS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(publish_report), name)
            for name in builders
        }
    return {name: future.result() for name, future in futures.items()}
