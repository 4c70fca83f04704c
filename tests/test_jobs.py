"""Tests for batch job output and the handling of interruptions, reruns and invalid sources."""

from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from tallybook.jobs import loads, report_runs, sql
from tallybook.plans.ledger.sql import MONTHLY_CLOSING_BALANCE
from tallybook.plans.sales.sql import SALES_BY_REGION_MONTH
from tallybook.plans.subscriptions.sql import DOWNGRADES
from tallybook.sources import schemas
from tallybook.sources.files import FileSystem
from tallybook.sources.quarantine import accepted_path, quarantine_path
from tallybook.sources.readers import SourceError
from tallybook.sources.schemas import SourceTable
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.tables import SOURCE_TABLES, day, write_source

# Each case is (job function, summary SQL, name of one report, SQL for that report).
REPORT_RUN_CASES = {
    "subscriptions": (
        report_runs.run_subscription_reports,
        sql.SUBSCRIPTION_REPORT_RUN,
        "sub_downgrades",
        DOWNGRADES,
    ),
    "nodes and ledger": (
        report_runs.run_node_ledger_reports,
        sql.NODE_LEDGER_REPORT_RUN,
        "txn_monthly_closing_balance",
        MONTHLY_CLOSING_BALANCE,
    ),
    "sales": (
        report_runs.run_sales_reports,
        sql.SALES_REPORT_RUN,
        "sales_by_region_month",
        SALES_BY_REGION_MONTH,
    ),
}


def list_published_files(output_dir: Path) -> set[Path]:
    return set(output_dir.glob("[!_]*/*.parquet"))


@pytest.mark.parametrize("subject", REPORT_RUN_CASES)
class TestReportRuns:
    def test_interrupted_run_resumes(
        self, spark, untidy_dir, tmp_path, monkeypatch, subject
    ):
        run_reports, summary_sql, report_name, report_sql = REPORT_RUN_CASES[subject]
        original_rename = FileSystem.rename

        def fail_on_report_rename(fs, source, target):
            if target.endswith(report_name):
                raise InterruptedError
            original_rename(fs, source, target)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(FileSystem, "rename", fail_on_report_rename)
            run_reports(spark, untidy_dir, str(tmp_path), run_id="july")
        files_before_resume = list_published_files(tmp_path)
        assert files_before_resume and not (tmp_path / report_name).exists()

        summary_df = run_reports(spark, untidy_dir, str(tmp_path), run_id="july")
        assert_matches_sql(summary_df, summary_sql, untidy_dir)
        assert_matches_sql(
            spark.read.parquet(str(tmp_path / report_name)), report_sql, untidy_dir
        )
        assert files_before_resume < list_published_files(tmp_path)

    def test_new_run_replaces_stale_output(
        self, spark, untidy_dir, empty_dir, tmp_path, subject
    ):
        run_reports, summary_sql, *_ = REPORT_RUN_CASES[subject]
        run_reports(spark, untidy_dir, str(tmp_path))
        assert_matches_sql(
            run_reports(spark, empty_dir, str(tmp_path)), summary_sql, empty_dir
        )

    @pytest.mark.parametrize("fault", ["table", "column"])
    def test_invalid_sources_fail_before_any_write(
        self, spark, tmp_path, subject, fault
    ):
        if fault == "column":
            for name, schema in SOURCE_TABLES:
                write_source(tmp_path, SourceTable(name, schema.partition(", ")[2]), [])
        with pytest.raises(SourceError, match=f"{fault} .* is missing"):
            REPORT_RUN_CASES[subject][0](spark, str(tmp_path), str(tmp_path / "out"))
        assert not (tmp_path / "out").exists()


def test_ledger_reports_scan_transactions_twice(
    spark, untidy_dir, tmp_path, monkeypatch
):
    scan_flags = []

    def spy_on_writer(name: str) -> None:
        def write(df, *args, **kwargs):
            scan_flags.append(
                any(schemas.TRANSACTIONS.name in file for file in df.inputFiles())
            )
            return original_writer(df, *args, **kwargs)

        original_writer = getattr(report_runs, name)
        monkeypatch.setattr(report_runs, name, write)

    spy_on_writer("stage")
    spy_on_writer("publish")
    report_runs.run_node_ledger_reports(spark, untidy_dir, str(tmp_path))
    assert sum(scan_flags) == 2


class TestCleanSales:
    def test_overwrite_requires_replace_flag(
        self, spark, untidy_dir, empty_dir, tmp_path
    ):
        assert loads.build_clean_sales(spark, untidy_dir, str(tmp_path)).count() > 0
        with pytest.raises(FileExistsError):
            loads.build_clean_sales(spark, empty_dir, str(tmp_path))
        assert (
            loads.build_clean_sales(
                spark, empty_dir, str(tmp_path), replace=True
            ).count()
            == 0
        )

    def test_strict_build_fails_on_unparseable_date(self, spark, untidy_dir, tmp_path):
        with pytest.raises(SparkRuntimeException, match="Not a day/month/year date"):
            loads.build_clean_sales(spark, untidy_dir, str(tmp_path), strict=True)
        assert not (tmp_path / "clean_weekly_sales").exists()


def test_ingested_rows_are_accepted_or_quarantined_with_first_error(spark, tmp_path):
    # Synthetic CSV input in which most lines are deliberately invalid.
    status_by_line = {
        '7/9/20,"EAST, UPPER",Retail,null,New,0,0': "accepted",
        "31/2/20,,Retail,C1,New,-1,5": "bad_date",
        '7/9/20,"",Retail,C1,New,-1,5': "no_region",
        "7/9/20,EAST,Retail,C1,New,,5": "bad_measure",
        "7/9/20,EAST,Retail,C1,New,1,-5": "bad_measure",
        "7/9/20,EAST,Retail,C1,New,many,5": "malformed",
        "7/9/20,EAST,UPPER,Retail,C1,New,1,5": "malformed",
        "7/9/20,EAST": "malformed",
    }
    header = "week_date,region,platform,segment,customer_type,transactions,sales"
    (tmp_path / "week.csv").write_text("\n".join([header, *status_by_line]))
    output_dir = str(tmp_path / "loaded")
    loads.ingest_sales_files(spark, str(tmp_path / "week.csv"), output_dir)

    accepted_rows = [
        ("7/9/20", "EAST, UPPER", "Retail", "null", "New", 0, 0, None, "accepted")
    ]
    assert_rows_equal(spark.read.parquet(accepted_path(output_dir)), accepted_rows)
    assert_rows_equal(
        spark.read.parquet(quarantine_path(output_dir)).select(
            "status", "malformed_record"
        ),
        [
            (status, line if status == "malformed" else None)
            for line, status in status_by_line.items()
            if status != "accepted"
        ],
    )


def test_screening_normalizes_transaction_types_and_quarantines_invalid_rows(
    spark, tmp_path
):
    txn_date = day("2020-01-01")
    write_source(tmp_path, schemas.CUSTOMER_NODES, [(1,), (1,), (None,)])
    invalid_rows = [
        (None, txn_date, "fee", 0, "missing_value"),
        (2, txn_date, "Fee ", 0, "unknown_type"),
        (2, txn_date, "purchase", 0, "bad_amount"),
        (2, txn_date, "purchase", 1, "unknown_customer"),
    ]
    transactions = [(1, txn_date, " DePosit ", 5), *[row[:4] for row in invalid_rows]]
    write_source(tmp_path, schemas.TRANSACTIONS, transactions)
    output_dir = str(tmp_path / "screened")
    loads.screen_transactions(spark, str(tmp_path), output_dir)
    assert_rows_equal(
        spark.read.parquet(accepted_path(output_dir)),
        [(1, txn_date, "deposit", 5, "accepted")],
    )
    assert_rows_equal(spark.read.parquet(quarantine_path(output_dir)), invalid_rows)
