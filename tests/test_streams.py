"""Verify that stream output is independent of batch boundaries, arrival order and restarts."""

import os
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tallybook.jobs.merged_tables import ClosingBalances
from tallybook.sources import schemas
from tallybook.sources.files import FileSystem
from tallybook.sources.readers import SourceError, read_table
from tallybook.streaming import sql, streams
from tallybook.streaming.daily_totals import DailyTotals
from tallybook.streaming.subscription_tables import CurrentPlans, TrialConversions
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.tables import create_dataframe, write_source
from tests.untidy import generate_dirty_tables

ONE_FILE_PER_BATCH = streams.TriggerConfig(max_batch_bytes=1)

# Stream name -> (source table, start function, output reader, reference SQL).
STREAM_CASES = {
    "clean sales": (
        schemas.WEEKLY_SALES,
        streams.start_clean_sales,
        lambda spark, _, output_dir: spark.read.parquet(output_dir),
        sql.CLEAN_SALES,
    ),
    "closing balances": (
        schemas.TRANSACTIONS,
        streams.start_closing_balances,
        lambda spark, _, output_dir: ClosingBalances(spark, output_dir).balances(),
        sql.CLOSING_BALANCES,
    ),
    "daily totals": (
        schemas.TRANSACTIONS,
        streams.start_daily_totals,
        lambda spark, _, output_dir: DailyTotals(spark, output_dir).totals(),
        sql.DAILY_TOTALS,
    ),
    "current plans": (
        schemas.SUBSCRIPTIONS,
        streams.start_current_plans,
        lambda spark, source_dir, output_dir: CurrentPlans(spark, output_dir).customers(
            read_table(spark, source_dir, schemas.PLANS)
        ),
        sql.CURRENT_PLANS,
    ),
    "trial conversions": (
        schemas.SUBSCRIPTIONS,
        streams.start_trial_conversions,
        lambda spark, _, output_dir: TrialConversions(spark, output_dir).trials(),
        sql.TRIAL_CONVERSIONS,
    ),
}


def await_and_count_batches(query) -> int:
    """Wait for the query to terminate and return its total micro-batch count across restarts."""
    assert query.awaitTermination(300)
    return query.lastProgress.batchId + 1


@pytest.mark.parametrize("name", STREAM_CASES)
def test_stream_resumes_from_checkpoint_and_processes_new_files(spark, tmp_path, name):
    table, start_stream, read_output, expected_sql = STREAM_CASES[name]
    source_dir = str(tmp_path)
    output_dir = str(tmp_path / "output")
    tables = generate_dirty_tables(seed=2)
    write_source(tmp_path, schemas.PLANS, tables[schemas.PLANS])

    write_source(tmp_path, table, tables[table][0::3], "monday")
    write_source(tmp_path, table, tables[table][1::3], "tuesday")
    assert (
        await_and_count_batches(
            start_stream(spark, source_dir, output_dir, ONE_FILE_PER_BATCH)
        )
        == 2
    )
    assert_matches_sql(
        read_output(spark, source_dir, output_dir), expected_sql, source_dir
    )

    # Simulate a crash after the last batch is written but before its checkpoint commit.
    for commit in (tmp_path / "output" / "_checkpoint" / "commits").glob("*1*"):
        commit.unlink()
    write_source(tmp_path, table, tables[table][2::3], "wednesday")
    assert (
        await_and_count_batches(
            start_stream(spark, source_dir, output_dir, ONE_FILE_PER_BATCH)
        )
        == 3
    )
    assert_matches_sql(
        read_output(spark, source_dir, output_dir), expected_sql, source_dir
    )


@pytest.mark.parametrize("name", STREAM_CASES)
def test_stream_accepts_empty_source_but_rejects_invalid_schema(spark, tmp_path, name):
    table, start_stream, *_ = STREAM_CASES[name]
    source_dir = str(tmp_path)
    output_dir = str(tmp_path / "output")
    (tmp_path / f"{table.name}.parquet").mkdir()
    assert start_stream(spark, source_dir, output_dir).awaitTermination(300)

    write_source(tmp_path, table._replace(schema="note string"), [("",)])
    with pytest.raises(SourceError, match="is missing"):
        start_stream(spark, source_dir, output_dir)


def test_rows_are_counted_or_quarantined_exactly_once_after_crash_between_table_writes(
    spark, untidy_dir, tmp_path, monkeypatch
):
    original_rename = FileSystem.rename

    def fail_on_second_totals_batch(fs, source, target):
        if target.endswith("totals/batch-00000001"):
            raise InterruptedError
        original_rename(fs, source, target)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(FileSystem, "rename", fail_on_second_totals_batch)
        await_and_count_batches(
            streams.start_daily_totals(
                spark, untidy_dir, str(tmp_path), ONE_FILE_PER_BATCH
            )
        )
    await_and_count_batches(
        streams.start_daily_totals(spark, untidy_dir, str(tmp_path), ONE_FILE_PER_BATCH)
    )

    daily_totals = DailyTotals(spark, str(tmp_path))
    assert_matches_sql(daily_totals.totals(), sql.DAILY_TOTALS, untidy_dir)
    aggregated_count = sum(
        row.transaction_count for row in daily_totals.totals().collect()
    )
    source_count = read_table(spark, untidy_dir, schemas.TRANSACTIONS).count()
    assert (
        0
        < aggregated_count
        < source_count
        == aggregated_count + daily_totals.set_aside().count()
    )


def test_duplicate_check_for_late_data_reads_only_matching_dates(spark, tmp_path):
    def create_deposits(*days):
        rows = [(1, day, "deposit", 5, datetime.fromisoformat(day)) for day in days]
        return create_dataframe(spark, schemas.TRANSACTIONS.schema, rows)

    daily_totals = DailyTotals(spark, str(tmp_path))
    daily_totals.apply(0, create_deposits("2020-01-01", "2020-01-02", "2020-02-01"))
    for batch_id in (1, 2, 3):
        daily_totals.apply(batch_id, create_deposits(f"2020-01-1{batch_id}"))

    late_df = create_deposits("2020-01-01")
    seen_df = daily_totals.seen_on(late_df)
    assert seen_df.count() == len(seen_df.inputFiles()) == 1
    daily_totals.apply(4, late_df)
    assert_rows_equal(
        daily_totals.totals().groupBy("suspected_repeats").count(), [(0, 5), (1, 1)]
    )


def test_running_stream_processes_late_file_with_old_modification_time(spark, tmp_path):
    write_source(
        tmp_path, schemas.TRANSACTIONS, [(1, "2020-02-05", "deposit", 100)], "new"
    )
    output_dir = str(tmp_path / "output")
    query = streams.start_closing_balances(
        spark, str(tmp_path), output_dir, streams.TriggerConfig("1 second")
    )
    try:
        query.processAllAvailable()
        backdated_rows = [(1, "2020-01-05", "fee", 1)]
        write_source(tmp_path / "archive", schemas.TRANSACTIONS, backdated_rows, "old")
        (old_file,) = (tmp_path / "archive").rglob("old.parquet")
        os.utime(old_file, (1_600_000_000, 1_600_000_000))
        old_file.rename(tmp_path / old_file.parent.name / old_file.name)
        query.processAllAvailable()
    finally:
        query.stop()
    balances_df = ClosingBalances(spark, output_dir).balances()
    assert_matches_sql(balances_df, sql.CLOSING_BALANCES, str(tmp_path))
