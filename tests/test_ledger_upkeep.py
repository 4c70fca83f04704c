"""Tests for the ledger's year-end close, funds aging and top accounts by transaction count."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tallybook.jobs import year_end
from tallybook.plans.ledger.activity import heavy_accounts
from tallybook.plans.ledger.aging import funds_aging
from tallybook.sources.files import FileSystem
from tallybook.sources.schemas import TRANSACTIONS
from tests.comparison import assert_rows_equal
from tests.tables import day, create_dataframe, write_source


class TestYearEndClose:
    ARCHIVED = [
        (1, day("2020-03-01"), "deposit", 100, None),
        (1, day("2020-12-31"), None, 70, datetime(2021, 5, 1)),
        (1, day("2020-12-31"), None, 70, datetime(2021, 5, 1)),
        (2, day("2019-01-01"), "deposit", None, None),
    ]
    CONTINUING = [
        (1, day("2021-01-01"), "purchase", 5, datetime(2021, 1, 2)),
        (1, None, "deposit", 9, None),
        (None, day("2020-01-01"), "deposit", 3, None),
    ]
    LIVE = [
        *[(*row, "transaction", 1) for row in CONTINUING],
        (1, day("2020-12-31"), "deposit", -40, None, "brought_forward", 3),
        (2, day("2020-12-31"), "deposit", None, None, "brought_forward", 1),
    ]

    @pytest.fixture
    def close(self, spark, tmp_path):
        write_source(tmp_path, TRANSACTIONS, self.ARCHIVED + self.CONTINUING)
        return lambda: year_end.close_ledger_year(
            spark, str(tmp_path), str(tmp_path / "out")
        )

    def test_close_recovers_from_interruption_and_is_idempotent(
        self, spark, close, tmp_path, monkeypatch
    ):
        def fail_rename(*_):
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(FileSystem, "rename", fail_rename)
            close()
        for _ in range(2):
            assert_rows_equal(close(), self.LIVE)
            assert_rows_equal(
                spark.read.parquet(str(tmp_path / "out" / "archive")), self.ARCHIVED
            )

    @pytest.mark.usefixtures("close")
    def test_source_directory_cannot_be_overwritten(self, spark, tmp_path):
        with pytest.raises(FileExistsError):
            year_end.close_ledger_year(spark, str(tmp_path), str(tmp_path))

    @pytest.mark.parametrize("column", ["txn_amount", "source_rows"])
    def test_output_is_not_published_when_reconciliation_fails(
        self, close, tmp_path, monkeypatch, column
    ):
        original = year_end._brought_forward
        monkeypatch.setattr(
            year_end,
            "_brought_forward",
            lambda *args: original(*args).withColumn(column, F.col(column) + 1),
        )
        with pytest.raises(year_end.ReconciliationError):
            close()
        assert not (tmp_path / "out").exists()


def test_funds_aging_matches_credits_to_debits_in_fifo_order(spark):
    jan_1 = day("2020-01-01")
    jan_11 = day("2020-01-11")
    jan_31 = day("2020-01-31")
    in_credit_rows = [(1, jan_1, "deposit", 50)] * 2 + [
        (1, jan_11, "fee", 30),
        (1, jan_11, "deposit", 40),
    ]
    in_credit_rows += [
        (1, jan_31, None, 70),
        (1, jan_31, "deposit", 0),
        (1, None, "fee", 1),
    ]
    overdrawn_rows = [(2, jan_1, "deposit", -80), (2, jan_31, "purchase", -50)]
    expected = [
        (1, jan_1, jan_11, 30, 10),
        (1, jan_1, jan_31, 70, 30),
        (1, jan_11, None, 40, None),
        (2, jan_31, jan_1, 50, -30),
        (2, None, jan_1, 30, None),
    ]
    assert_rows_equal(
        funds_aging(
            create_dataframe(
                spark, TRANSACTIONS.schema, in_credit_rows + overdrawn_rows
            )
        ),
        expected,
    )


def test_heavy_accounts_counts_duplicates_and_breaks_ties_by_id(spark):
    january_rows = [
        (customer_id, "2020-01-05") for customer_id in (3, 3, 3, 2, 2, 1, 1, None)
    ]
    df = create_dataframe(
        spark, TRANSACTIONS.schema, [*january_rows, (2, None), (2, "2020-02-29")]
    )
    expected = [(day("2020-01-31"), 1, 3, 3, 7), (day("2020-01-31"), 2, 1, 2, 7)]
    assert_rows_equal(
        heavy_accounts(df, places=2), [*expected, (day("2020-02-29"), 1, 2, 1, 1)]
    )
