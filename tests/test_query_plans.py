"""Tests for the physical plan properties that the queries depend on at scale."""

import contextlib
import io
import re

import pytest
from pyspark.sql import DataFrameWriter

from tallybook.catalog import all_queries
from tallybook.jobs.merged_tables import LatestSales
from tallybook.operators import markov
from tallybook.operators.skew import BLOCK_ROWS_SETTING
from tallybook.plans.nodes.traffic import transaction_volume
from tallybook.sources.readers import read_table
from tallybook.sources.schemas import CUSTOMER_NODES, TRANSACTIONS, WEEKLY_SALES
from tallybook.sources.scratch import stage
from tests.tables import SOURCE_TABLES, create_dataframe, write_source

QUERIES = all_queries()
ANALYSIS_QUERY_NAMES = [
    name for name in QUERIES if not name.startswith(("jobs.", "streaming."))
]


def explain(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


@pytest.fixture
def plan_of(spark, untidy_dir, configure):
    """Return a function that explains a query as if the fact tables were too large to broadcast."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 2000)

    def get_plan(name: str) -> str:
        df = QUERIES[name](spark, untidy_dir)
        configure("spark.sql.adaptive.enabled", False)
        return explain(df)

    return get_plan


@pytest.mark.parametrize("name", ANALYSIS_QUERY_NAMES)
def test_plan_has_no_python_udf_cross_join_or_unpartitioned_window(plan_of, name):
    plan = plan_of(name)
    assert not re.search("Python|Pandas|InArrow|CartesianProduct|NestedLoopJoin", plan)
    assert not re.search(r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan)


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        (
            "subscriptions.annual_starts_in_year",
            "GreaterThanOrEqual(start_date,2020-01-01)",
        ),
        ("subscriptions.plan_events_after_year", "GreaterThan(start_date,2020-12-31)"),
        ("subscriptions.plan_mix_by_month", "LessThanOrEqual(start_date,2021-06-30)"),
        ("ledger.avg_deposit_profile", "EqualTo(txn_type,deposit)"),
        ("sales.retail_segment_contribution", "EqualTo(platform,Retail)"),
    ],
)
def test_filters_are_pushed_down(plan_of, name, pushed):
    assert pushed in plan_of(name)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("subscriptions.churn_rate", "customer_id:bigint,plan_id:bigint"),
        ("sales.rows_by_platform", "platform:string"),
        ("sales.sales_by_region_month", "week_date:string,region:string,sales:bigint"),
    ],
)
def test_unused_columns_are_pruned(plan_of, name, columns):
    assert f"ReadSchema: struct<{columns}>" in plan_of(name)


@pytest.mark.parametrize(
    "name",
    [
        "ledger.heavy_accounts",
        "ledger.second_transactions",
        "nodes.latest_assignments",
        "subscriptions.churn_after_trial",
        "subscriptions.plan_mix_as_of",
        "subscriptions.post_trial_plan_mix",
    ],
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .*, Partial", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "ledger.deposit_shares",
        "ledger.heavy_accounts",
        "nodes.open_stay_share",
        "sales.retail_segment_contribution",
        "subscriptions.days_to_annual_histogram",
        "subscriptions.plan_mix_as_of",
        "subscriptions.post_trial_plan_mix",
    ],
)
def test_subtotals_and_total_use_one_fact_table_scan(plan_of, name):
    scans = re.findall(r"FileScan .*", plan_of(name))
    assert len([scan for scan in scans if "subscription_plans" not in scan]) == 1


def test_year_filter_prunes_clean_sales_partitions(spark, untidy_dir):
    df = QUERIES["jobs.clean_sales_table_by_year"](spark, untidy_dir)
    assert re.search(
        r"PartitionFilters: \[.*= 2020", explain(df.where("calendar_year = 2020"))
    )


def test_latest_sales_initial_load_shuffles_once(
    spark, untidy_dir, tmp_path, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def write_and_capture_plan(writer, *args, **options):
        plans.append(explain(writer._df))
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_capture_plan)
    LatestSales(spark, str(tmp_path)).merge(
        0, read_table(spark, untidy_dir, WEEKLY_SALES)
    )
    assert [plan.count("Exchange") for plan in plans] == [1]


def test_transaction_volume_shuffles_once_per_input_and_once_to_aggregate(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    transactions = create_dataframe(
        spark, TRANSACTIONS.schema, [(1, "2020-01-05", "deposit", 5)]
    )
    nodes = create_dataframe(
        spark, CUSTOMER_NODES.schema, [(1, 1, 1, "2020-01-01", "2020-12-31")]
    )
    assert explain(transaction_volume(transactions, nodes)).count("Exchange") == 3


def test_audit_reuses_customer_shuffle_to_find_duplicate_transactions(spark, tmp_path):
    for table in SOURCE_TABLES:
        write_source(tmp_path, table, [()])
    plan = explain(QUERIES["audit.source_quality"](spark, str(tmp_path)))
    shuffles = re.findall(r"Exchange hashpartitioning.*", plan)
    assert shuffles
    assert not [shuffle for shuffle in shuffles if "txn_amount" in shuffle]


def test_audit_shuffles_sales_string_fields_as_one_column(plan_of):
    shuffles = re.findall(
        r"Exchange hashpartitioning.*", plan_of("audit.source_quality")
    )
    (sales_shuffle,) = [shuffle for shuffle in shuffles if "sales#" in shuffle]
    assert re.findall(r"(\w+)#", sales_shuffle) == [
        "_has_all_texts",
        "_texts",
        "transactions",
        "sales",
    ]


@pytest.mark.parametrize("operator", ["long_run_shares", "project"])
def test_large_markov_chain_iterations_do_not_broadcast(
    spark, configure, monkeypatch, operator
):
    configure(BLOCK_ROWS_SETTING, 8)
    plans = []

    def stage_and_capture_plan(df):
        if "InMemoryTableScan" in explain(df):
            # The join strategies chosen by AQE only appear in the plan after execution.
            df.collect()
            plans.append(explain(df))
        return stage(df)

    monkeypatch.setattr(markov, "stage", stage_and_capture_plan)
    cycle_edges = [(state, (state + 1) % 5, 1) for state in range(5)]
    transitions = create_dataframe(
        spark, "source bigint, target bigint, moves bigint", cycle_edges
    )
    if operator == "project":
        markov.project(
            transitions,
            create_dataframe(spark, "state bigint, weight bigint", [(0, 1)]),
            1,
        )
    else:
        markov.long_run_shares(transitions)
    assert plans
    assert sum(plan.count("BroadcastExchange") for plan in plans) == 0
