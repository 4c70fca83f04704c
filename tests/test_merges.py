"""Tests for incremental tables: late-arriving data, idempotent merges and compaction."""

from datetime import date, datetime
from pathlib import Path

import pytest

from tallybook.functions.dates import OPEN_END
from tallybook.jobs.merged_tables import (
    ClosingBalances,
    LatestSales,
    PlanHistory,
    merge_by_load_time,
)
from tallybook.jobs.queries import QUARTER_CLOSE, YEAR_CLOSE
from tallybook.jobs.sql import PLAN_HISTORY
from tallybook.plans.ledger.sql import MONTHLY_CLOSING_BALANCE
from tallybook.sources import schemas
from tallybook.sources.files import FileSystem
from tallybook.sources.incremental import BUCKETS_CONFIG_KEY, BatchError
from tallybook.sources.readers import read_table
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.tables import day, create_dataframe

QUARTER_BOUNDARIES = [
    date(2020, 4, 1),
    date(2020, 7, 1),
    date(2020, 10, 1),
    YEAR_CLOSE,
    QUARTER_CLOSE,
]


class TestClosingBalances:
    @pytest.fixture
    def table(self, spark, tmp_path):
        table = ClosingBalances(spark, str(tmp_path))
        rows = [(1, "2020-01-05", "deposit", 100), (1, "2020-03-05", "purchase", 30)]
        table.merge(
            0,
            create_dataframe(
                spark, schemas.TRANSACTIONS.schema, [*rows, (2, None, None, None)]
            ),
        )
        return table

    @pytest.fixture
    def late(self, spark):
        return create_dataframe(
            spark, schemas.TRANSACTIONS.schema, [(1, "2020-02-05", "deposit", 5)]
        )

    RESTATED = [
        (1, day("2020-01-31"), 100, 100, "unchanged"),
        (1, day("2020-02-29"), 105, None, "inserted"),
        (1, day("2020-03-31"), 75, 70, "updated"),
        (2, None, None, None, "unchanged"),
    ]

    def test_backdated_row_restates_later_months_once(self, table, late):
        assert table.merge(1, late)
        assert not table.merge(1, late.repartition(2))
        assert_rows_equal(table.restatements(), self.RESTATED)

    def test_merge_writes_only_affected_accounts(self, spark, table, late, tmp_path):
        table.merge(1, late)
        written_df = spark.read.parquet(str(tmp_path / "batch-00000001"))
        assert_rows_equal(written_df.select("customer_id").distinct(), [(1,)])

    def test_current_transaction_does_not_rewrite_earlier_months(
        self, spark, table, tmp_path
    ):
        table.merge(
            1,
            create_dataframe(
                spark, schemas.TRANSACTIONS.schema, [(1, "2020-03-20", "fee", 1)]
            ),
        )
        written_df = spark.read.parquet(str(tmp_path / "batch-00000001"))
        assert_rows_equal(
            written_df.select("end_of_month", "closing_balance"),
            [(day("2020-03-31"), 69)],
        )

    def test_rejects_reused_batch_id_and_duplicate_batch(self, table, late):
        table.merge(1, late)
        with pytest.raises(BatchError, match="with other rows"):
            table.merge(1, late.union(late))
        with pytest.raises(BatchError, match="these rows, as batch 1"):
            table.merge(2, late)
        assert_rows_equal(table.restatements(), self.RESTATED)

    def test_interrupted_merge_is_atomic_and_retryable(self, table, late, monkeypatch):
        def fail_rename(*_):
            raise InterruptedError

        initial_balances = table.balances().collect()
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(FileSystem, "rename", fail_rename)
            table.merge(1, late)
        assert_rows_equal(table.balances(), initial_balances)
        table.merge(1, late)
        assert_rows_equal(table.restatements(), self.RESTATED)

    def test_empty_batch_leaves_balances_unchanged(self, table, late):
        table.merge(1, late.limit(0))
        assert_rows_equal(
            table.restatements().groupBy("outcome").count(), [("unchanged", 3)]
        )

    def test_rejects_out_of_sequence_batch_id(self, table, late):
        with pytest.raises(ValueError, match="expects batch 1 next"):
            table.merge(2, late)


def test_merges_with_compaction_match_full_rebuild(
    spark, untidy_dir, tmp_path, configure
):
    configure(BUCKETS_CONFIG_KEY, 2)
    table = ClosingBalances(spark, str(tmp_path), compact_after=3)
    merge_by_load_time(
        table, read_table(spark, untidy_dir, schemas.TRANSACTIONS), QUARTER_BOUNDARIES
    )
    assert_matches_sql(table.balances(), MONTHLY_CLOSING_BALANCE, untidy_dir)

    superseded = {Path(path).parent.name for path in table.superseded_folders()}
    assert superseded == {f"batch-0000000{batch_id}" for batch_id in range(4)}
    assert superseded.isdisjoint(
        Path(file).parts[-3] for file in table.read().inputFiles()
    )


def test_merge_reads_and_compacts_only_affected_partition(spark, tmp_path, configure):
    def create_deposits(customer_ids, amount):
        rows = [
            (customer_id, "2020-01-05", "deposit", amount)
            for customer_id in customer_ids
        ]
        return create_dataframe(spark, schemas.TRANSACTIONS.schema, rows)

    def get_input_partitions(df) -> set[str]:
        return {Path(file).parent.name for file in df.inputFiles()}

    table = ClosingBalances(spark, str(tmp_path), compact_after=2)
    table.merge(0, create_deposits(range(200), 100))
    configure(BUCKETS_CONFIG_KEY, 5)
    for batch_id in (1, 2, 3):
        table.merge(batch_id, create_deposits([7], batch_id))

    (affected_partition,) = get_input_partitions(
        table.read(within=create_deposits([7], 0))
    )
    assert len(get_input_partitions(table.read())) == 16
    assert [path.name for path in tmp_path.glob("snapshot-*/part=*")] == [
        affected_partition
    ]
    assert_rows_equal(
        table.balances().groupBy("closing_balance").count(), [(100, 199), (106, 1)]
    )


def test_incremental_plan_history_matches_full_rebuild(spark, untidy_dir, tmp_path):
    table = PlanHistory(spark, str(tmp_path))
    merge_by_load_time(
        table, read_table(spark, untidy_dir, schemas.SUBSCRIPTIONS), QUARTER_BOUNDARIES
    )
    assert_matches_sql(table.periods(), PLAN_HISTORY, untidy_dir)


def test_late_plan_changes_split_and_remove_periods(spark, tmp_path):
    table = PlanHistory(spark, str(tmp_path))
    same_plan_rows = [(1, 1, "2020-01-01"), (1, 1, "2020-03-01")]
    plan_switch_rows = [
        (2, 2, "2020-01-01"),
        (2, 1, "2020-02-01"),
        (2, 2, "2020-03-01"),
    ]
    late_rows = [(1, 2, "2020-02-01"), (2, 2, "2020-02-01")]
    table.merge(
        0,
        create_dataframe(
            spark, schemas.SUBSCRIPTIONS.schema, same_plan_rows + plan_switch_rows
        ),
    )
    table.merge(1, create_dataframe(spark, schemas.SUBSCRIPTIONS.schema, late_rows))
    expected = [
        (1, day("2020-01-01"), day("2020-01-31"), 1),
        (1, day("2020-02-01"), day("2020-02-29"), 2),
        (1, day("2020-03-01"), OPEN_END, 1),
        (2, day("2020-01-01"), OPEN_END, 2),
    ]
    assert_rows_equal(table.periods(), expected)


def test_sales_upsert_keeps_latest_load_regardless_of_batch_order(spark, tmp_path):
    def make_row(week_date, region, sales, month):
        return (
            week_date,
            region,
            "Retail",
            None,
            "New",
            1,
            sales,
            datetime(2020, month, 1),
        )

    table = LatestSales(spark, str(tmp_path))
    first_batch = [
        make_row("7/9/20", region, 10, month=10)
        for region in ("restated", "resent", "stale")
    ]
    second_batch = [
        make_row("07/09/2020", "restated", 5, month=11),
        make_row("07/09/2020", "resent", 10, month=11),
        make_row("07/09/2020", "stale", 99, month=9),
        make_row("07/09/2020", "late", 7, month=11),
        make_row("unreadable", "late", 7, month=11),
    ]
    table.merge(0, create_dataframe(spark, schemas.WEEKLY_SALES.schema, first_batch))
    table.merge(1, create_dataframe(spark, schemas.WEEKLY_SALES.schema, second_batch))
    expected = [("restated", 5, "updated"), ("late", 7, "inserted")]
    expected += [("resent", 10, "unchanged"), ("stale", 10, "unchanged")]
    assert_rows_equal(table.figures().select("region", "sales", "outcome"), expected)

    table.merge(2, create_dataframe(spark, schemas.WEEKLY_SALES.schema, second_batch))
    expected_after_replay = [
        (region, sales, "unchanged") for region, sales, _ in expected
    ]
    assert_rows_equal(
        table.figures().select("region", "sales", "outcome"), expected_after_replay
    )


@pytest.mark.parametrize("versions", [3, 200])
def test_initial_load_deduplicates_consistently_with_and_without_key_skew(
    spark, tmp_path, as_if_huge, versions
):
    loaded_at = datetime(2020, 10, 1)
    null_key = (None,) * 4
    non_null_key = ("EAST", "Retail", "", "null")
    rows = [("7/9/20", *null_key, count, 5, loaded_at) for count in range(versions)] * 2
    rows += [
        ("07/09/2020", *null_key, 999, 999),
        ("7/9/20", *null_key, 999, None, loaded_at),
    ]
    rows += [
        ("junk", *null_key, 1, 1),
        (None, *non_null_key, 1, 1),
        ("7/9/20", *non_null_key),
    ]
    table = LatestSales(spark, str(tmp_path))
    table.merge(0, create_dataframe(spark, schemas.WEEKLY_SALES.schema, []))
    assert_rows_equal(table.figures(), [])

    assert table.merge(1, create_dataframe(spark, schemas.WEEKLY_SALES.schema, rows))
    assert not table.merge(
        1, create_dataframe(spark, schemas.WEEKLY_SALES.schema, rows)
    )
    expected = [
        (day("2020-09-07"), *null_key, versions - 1, 5, "inserted"),
        (day("2020-09-07"), *non_null_key, None, None, "inserted"),
    ]
    assert_rows_equal(table.figures(), expected)


def test_initial_load_does_not_write_a_file_per_task_and_partition(
    spark, sample_dir, tmp_path, configure
):
    num_tasks, num_partitions = 8, 4
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.shuffle.partitions", num_tasks)
    configure(BUCKETS_CONFIG_KEY, num_partitions)
    LatestSales(spark, str(tmp_path)).merge(
        0, read_table(spark, sample_dir, schemas.WEEKLY_SALES)
    )
    assert (
        num_tasks <= len(list(tmp_path.rglob("*.parquet"))) < num_tasks + num_partitions
    )
