"""Tests for the CLI, run against the shared test SparkSession."""

import pytest

from tallybook.cli import main
from tallybook.jobs.merged_tables import ClosingBalances
from tallybook.plans.ledger.sql import MONTHLY_CLOSING_BALANCE
from tallybook.plans.nodes.sql import NODE_COUNT
from tallybook.session import build_session
from tallybook.sources.csv_files import MALFORMED_RECORD, read_csv
from tests.comparison import assert_matches_sql, assert_rows_equal

pytestmark = pytest.mark.usefixtures("spark")

TABLE_WRITE_COMMANDS = [("merge", "--batch", 0), ("stream",)]


def run(*args) -> int:
    return main([str(arg) for arg in args])


def test_list_describes_each_query(capsys):
    assert run("list") == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions["nodes.node_count"] == "How many node ids are in use."


def test_query_prints_or_writes_results(spark, untidy_dir, tmp_path, capsys):
    query_args = ("query", "nodes.node_count", "--source", untidy_dir)
    assert run(*query_args) == 0
    assert "unique_nodes" in capsys.readouterr().out

    run(*query_args, "--output", tmp_path / "parquet")
    run(*query_args, "--output", tmp_path / "csv", "--format", "csv")
    run(*query_args, "--output", "node_count", "--format", "table")
    for output_df in (
        spark.read.parquet(str(tmp_path / "parquet")),
        read_csv(spark, str(tmp_path / "csv"), "unique_nodes bigint").drop(
            MALFORMED_RECORD
        ),
        spark.table("node_count"),
    ):
        assert_matches_sql(output_df, NODE_COUNT, untidy_dir)


def test_report_run_applies_year_option(spark, untidy_dir, tmp_path, capsys):
    path_args = ("--source", untidy_dir, "--output", tmp_path)
    assert run("subscription-reports", *path_args, "--year", 1999) == 0
    assert "sub_downgrades" in capsys.readouterr().out
    expected_plan_mix = [("trial", 1, 50.0), ("monthly", 1, 50.0)]
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "sub_plan_mix_as_of")), expected_plan_mix
    )


def test_missing_sources_and_existing_output_are_reported(untidy_dir, tmp_path, capsys):
    assert run("sales-reports", "--source", tmp_path, "--output", tmp_path / "out") == 1
    assert "table weekly_sales is missing" in capsys.readouterr().err
    assert run("clean-sales", "--source", untidy_dir, "--output", tmp_path) == 0
    assert run("clean-sales", "--source", untidy_dir, "--output", tmp_path) == 1
    assert "clean_weekly_sales exists" in capsys.readouterr().err


@pytest.mark.parametrize("command", TABLE_WRITE_COMMANDS)
def test_table_writes_are_idempotent(spark, untidy_dir, tmp_path, command):
    for _ in range(2):
        assert (
            run(
                *command,
                "closing-balances",
                "--source",
                untidy_dir,
                "--output",
                tmp_path
            )
            == 0
        )
    balances_df = ClosingBalances(spark, str(tmp_path)).balances()
    assert_matches_sql(balances_df, MONTHLY_CLOSING_BALANCE, untidy_dir)


def test_merge_skips_replayed_batch_and_rejects_duplicate_data(
    untidy_dir, tmp_path, capsys
):
    args = (
        "merge",
        "closing-balances",
        "--source",
        untidy_dir,
        "--output",
        tmp_path,
        "--batch",
    )
    assert [run(*args, batch_id) for batch_id in (0, 0, 1)] == [0, 0, 1]
    captured = capsys.readouterr()
    assert (
        "Skipped batch 0" in captured.out and "already has these rows" in captured.err
    )


@pytest.mark.parametrize(
    ("command", "tables"),
    [("close-year", {"archive", "live"}), ("repair-stays", {"history", "quarantine"})],
)
def test_job_writes_all_tables_to_output_directory(
    untidy_dir, tmp_path, command, tables
):
    assert run(command, "--source", untidy_dir, "--output", tmp_path / "out") == 0
    assert {path.name for path in (tmp_path / "out").iterdir()} == tables


@pytest.mark.parametrize(
    ("first", "second"), [TABLE_WRITE_COMMANDS, TABLE_WRITE_COMMANDS[::-1]]
)
def test_streaming_and_batch_jobs_cannot_share_a_table(
    untidy_dir, tmp_path, first, second
):
    table_args = ("closing-balances", "--source", untidy_dir, "--output", tmp_path)
    assert run(*first, *table_args) == 0
    assert run(*second, *table_args) == 1


def test_build_session_applies_defaults_without_overriding_config(configure):
    configure("spark.sql.files.openCostInBytes", "8m")
    conf = build_session().conf
    assert conf.get("spark.sql.files.openCostInBytes") == "8m"
    assert conf.get("spark.sql.adaptive.coalescePartitions.minPartitionSize") == "256k"
