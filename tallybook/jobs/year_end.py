"""Year-end close: archive transactions to limit the live ledger's size, preserving balances."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.plans.defaults import YEAR_END
from tallybook.plans.ledger.entries import DEPOSIT, signed_amount
from tallybook.sources.files import FileSystem, join_path
from tallybook.sources.readers import read_table
from tallybook.sources.schemas import TRANSACTIONS
from tallybook.sources.writers import publishing

ARCHIVE, LIVE_LEDGER = "archive", "live"
BROUGHT_FORWARD = "brought_forward"


class ReconciliationError(Exception):
    """Raised when the output of a year-end close does not reconcile with its source."""


def close_ledger_year(
    spark: SparkSession, source_dir: str, output_dir: str, closing_date: date = YEAR_END
) -> DataFrame:
    """Write the ``archive`` and ``live`` tables to ``output_dir`` and return the live ledger.

    Transactions with a customer ID dated on or before ``closing_date`` are archived unchanged. The
    live ledger contains all other rows, plus one brought-forward deposit with the balance of each
    archived account. Its ``entry_kind`` column distinguishes the two, and ``source_rows`` counts
    the source rows that each entry represents. The source is not modified.

    Both tables are published together, only after being read back and reconciled with the source.
    A rerun overwrites both, so repeating or restarting a close never loses or duplicates rows.
    An existing ``output_dir`` that is not the output of a previous close is rejected.
    """
    source = read_table(spark, source_dir, TRANSACTIONS)
    should_archive = F.col("customer_id").isNotNull() & (
        F.col("txn_date") <= closing_date
    )
    is_rerun = set(FileSystem(spark, output_dir).names(output_dir)) == {
        ARCHIVE,
        LIVE_LEDGER,
    }
    with publishing(spark, output_dir, replace=is_rerun) as temp_dir:
        archive = _write_and_read_back(
            source.filter(should_archive), join_path(temp_dir, ARCHIVE)
        )
        live_transactions = source.filter(
            should_archive.isNull() | ~should_archive
        ).withColumns({"entry_kind": F.lit("transaction"), "source_rows": F.lit(1)})
        opening_balances = _brought_forward(archive, closing_date)
        entries = live_transactions.unionByName(
            opening_balances, allowMissingColumns=True
        )
        _reconcile(
            source, _write_and_read_back(entries, join_path(temp_dir, LIVE_LEDGER))
        )
    return spark.read.schema(entries.schema).parquet(join_path(output_dir, LIVE_LEDGER))


def _brought_forward(archive: DataFrame, closing_date: date) -> DataFrame:
    return archive.groupBy("customer_id").agg(
        F.lit(closing_date).alias("txn_date"),
        F.lit(DEPOSIT).alias("txn_type"),
        F.sum(signed_amount()).alias("txn_amount"),
        F.lit(BROUGHT_FORWARD).alias("entry_kind"),
        F.count("*").alias("source_rows"),
    )


def _reconcile(source: DataFrame, live_ledger: DataFrame) -> None:
    """Check that each account's balance and total ``source_rows`` match the source.

    Brought-forward entries are computed from the stored archive, so this also validates it.
    """
    before = source.select(
        "customer_id", F.lit(1).alias("rows"), signed_amount().alias("before")
    )
    after = live_ledger.select(
        "customer_id",
        (-F.col("source_rows")).alias("rows"),
        signed_amount().alias("after"),
    )
    totals_match = (F.sum("rows") == 0) & F.sum("before").eqNullSafe(F.sum("after"))
    accounts = before.unionByName(after, allowMissingColumns=True).groupBy(
        "customer_id"
    )
    if (
        mismatch_count := accounts.agg(totals_match.alias("agrees"))
        .filter(~F.col("agrees"))
        .count()
    ):
        raise ReconciliationError(
            f"The close would change {mismatch_count} accounts; nothing is stored"
        )


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
