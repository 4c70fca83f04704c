"""Incrementally merged tables that handle late-arriving, out-of-order and restated rows.

After any sequence of merges, each table matches a full rebuild from the same rows. Batch and
streaming jobs use the same interface, passing each batch of source rows with its batch id.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybook.functions.dates import week_index
from tallybook.operators.skew import split_hot_rows
from tallybook.plans.ledger.entries import signed_amount
from tallybook.plans.sales.cleansing import SLICE_KEY, filter_dated_sales
from tallybook.plans.sales.restatements import WEEK_SLICE_KEY, version
from tallybook.plans.subscriptions.history import deduplicate_daily_plans, plan_periods
from tallybook.sources.incremental import BATCH_ID_COLUMN, PARTITION_COLUMN, KeyedTable

_INSERTED = "inserted"
_UNCHANGED = "unchanged"


def merge_by_load_time(
    table: KeyedTable, df: DataFrame, cutoffs: Sequence[date]
) -> None:
    """Backfill ``table`` by replaying ``df`` in batches ordered by load time.

    Batch 0 contains the rows whose ``loaded_at`` is null or before the first cutoff. Each cutoff
    starts the next batch.
    """
    loaded_at = F.col("loaded_at")
    starts = [F.lit(cutoff).cast("timestamp_ntz") for cutoff in sorted(cutoffs)]
    for batch_id, (start, end) in enumerate(
        zip([None, *starts], [*starts, None], strict=True)
    ):
        batch_df = df if start is None else df.filter(loaded_at >= start)
        if end is not None:
            batch_df = batch_df.filter(loaded_at.isNull() | (loaded_at < end))
        table.merge(batch_id, batch_df)


class ClosingBalances(KeyedTable):
    """Month-end balances merged from transactions. Backdated entries also restate later months.

    Months before an account's earliest new transaction are read but not rewritten.
    """

    columns = (
        "customer_id bigint, end_of_month date, closing_balance bigint,"
        " previous_balance bigint, outcome string"
    )
    keys = ("customer_id", "end_of_month")
    scope = ("customer_id",)
    counts_repeats = True

    def balances(self) -> DataFrame:
        """Return each account's closing balance for every month in which it has a transaction."""
        return self.read().select("customer_id", "end_of_month", "closing_balance")

    def restatements(self) -> DataFrame:
        """Return every balance with its value before the latest merge and that merge's outcome."""
        in_latest_batch = F.col(BATCH_ID_COLUMN) == self.last_batch()
        balance = F.col("closing_balance")
        previous = F.when(in_latest_batch, F.col("previous_balance")).otherwise(balance)
        column_updates = {
            "previous_balance": previous,
            "outcome": _latest_merge_outcome(self),
        }
        return self.read().withColumns(column_updates).drop(BATCH_ID_COLUMN)

    def summarise(self, df: DataFrame) -> DataFrame:
        """Aggregate transactions to a net amount per account and month."""
        by_month = df.groupBy(
            "customer_id", F.last_day("txn_date").alias("end_of_month")
        )
        return by_month.agg(F.sum(signed_amount()).alias("net"))

    def combine(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Forward-fill the existing balances and add the running total of the new amounts."""
        running_window = Window.partitionBy("customer_id").orderBy("end_of_month")
        base_balance = F.last("previous_balance", ignorenulls=True).over(running_window)
        delta = F.sum("net").over(running_window)
        balance = F.col("closing_balance")
        previous = F.col("previous_balance")
        return (
            existing_df.unionByName(updates_df, allowMissingColumns=True)
            # Each input has at most one row per account-month, so one shuffle by account suffices.
            .repartition("customer_id")
            .groupBy("customer_id", "end_of_month")
            .agg(
                F.max(balance).alias("previous_balance"),
                F.sum("net").alias("net"),
                (F.count("outcome") > 0).alias("was_stored"),
                F.bool_or(F.col("outcome").isNull()).alias("has_news"),
            )
            .withColumns(
                {
                    "closing_balance": F.coalesce(
                        base_balance + delta, base_balance, delta
                    ),
                    "is_affected": F.bool_or("has_news").over(running_window),
                }
            )
            .filter("is_affected")
            .select(
                "customer_id",
                "end_of_month",
                balance,
                previous,
                _merge_outcome(F.col("was_stored"), balance.eqNullSafe(previous)),
            )
        )


class LatestSales(KeyedTable):
    """The latest version of each week and slice, upserted from raw weekly sales.

    Versions are ranked by load time, then sales, then transactions, all descending. Undated rows
    are dropped. The table is partitioned by week, so a merge reads only the affected partitions.
    """

    columns = (
        "week_date date, region string, platform string, segment string, customer_type string,"
        " transactions bigint, sales bigint, loaded_at timestamp_ntz, outcome string"
    )
    keys = WEEK_SLICE_KEY

    def partition(self, num_buckets: int) -> Column:
        """Assign consecutive weeks to partitions in round-robin order."""
        return F.pmod(week_index(F.col("week_date")), F.lit(num_buckets))

    def figures(self) -> DataFrame:
        """Return the current sales rows, each with its ``outcome`` from the latest merge."""
        return (
            self.read()
            .withColumn("outcome", _latest_merge_outcome(self))
            .drop("loaded_at", BATCH_ID_COLUMN)
        )

    def summarise(self, df: DataFrame) -> DataFrame:
        """Deduplicate the batch to the latest version of each week and slice."""
        latest_df = (
            filter_dated_sales(df)
            .groupBy(*self.keys)
            .agg(F.max(version()).alias("latest"))
        )
        return latest_df.select(*self.keys, "latest.*")

    def combine(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Merge existing and incoming rows, keeping the latest version of each key."""
        latest = F.col("latest")
        existing = F.col("stored")
        is_unchanged = latest.dropFields("loaded_at").eqNullSafe(
            existing.dropFields("loaded_at")
        )
        return (
            existing_df.unionByName(updates_df, allowMissingColumns=True)
            .groupBy(*self.keys)
            .agg(
                F.max(version()).alias("latest"),
                F.max(F.when(F.col("outcome").isNotNull(), version())).alias("stored"),
            )
            .select(
                *self.keys,
                "latest.transactions",
                "latest.sales",
                "latest.loaded_at",
                _merge_outcome(existing.isNotNull(), is_unchanged),
            )
        )

    def build(self, df: DataFrame, partition_expr: Column) -> DataFrame:
        """Range-partition the rows and select the latest version of each key in the same shuffle.

        Most keys occur once, so pre-aggregating them would shuffle every row twice. Only skewed
        slices are pre-aggregated, since range partitioning cannot split a hot key.
        """
        (hot_df,), (remaining_df,) = split_hot_rows([df], SLICE_KEY)
        hot_latest_df = self.summarise(hot_df)
        return (
            hot_latest_df.unionByName(
                filter_dated_sales(remaining_df).select(*hot_latest_df.columns)
            )
            .withColumn(PARTITION_COLUMN, partition_expr)
            .repartitionByRange(PARTITION_COLUMN, *self.keys)
            .groupBy(PARTITION_COLUMN, *self.keys)
            .agg(F.max(version()).alias("latest"))
            .select(
                PARTITION_COLUMN,
                *self.keys,
                "latest.transactions",
                "latest.sales",
                "latest.loaded_at",
            )
            .withColumn("outcome", F.lit(_INSERTED))
        )


class PlanHistory(KeyedTable):
    """SCD Type 2 history of each customer's plan, merged from plan changes.

    A late-arriving change may close, split, shift or remove existing periods. Each period stores
    the dates of its plan events in ``entered_on``, so a merge never needs to reread the source.
    """

    columns = "customer_id bigint, valid_from date, valid_to date, plan_id bigint, entered_on array<date>"
    keys = ("customer_id",)

    def periods(self) -> DataFrame:
        """Return plan periods without gaps or overlaps. Each customer's last ends on 9999-12-31."""
        return self.read().select("customer_id", "valid_from", "valid_to", "plan_id")

    def summarise(self, df: DataFrame) -> DataFrame:
        """Deduplicate the batch to one plan per customer and day."""
        return deduplicate_daily_plans(df)

    def combine(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Rebuild the periods from the existing and incoming plan events."""
        events = existing_df.select(
            "customer_id", F.explode("entered_on").alias("start_date"), "plan_id"
        )
        return plan_periods(events.unionByName(updates_df).repartition("customer_id"))


def _merge_outcome(is_existing: Column, is_unchanged: Column) -> Column:
    outcome = (
        F.when(~is_existing, _INSERTED)
        .when(is_unchanged, _UNCHANGED)
        .otherwise("updated")
    )
    return outcome.alias("outcome")


def _latest_merge_outcome(table: KeyedTable) -> Column:
    """Return the stored outcome for rows written by the latest merge, otherwise ``unchanged``."""
    return F.when(
        F.col(BATCH_ID_COLUMN) == table.last_batch(), F.col("outcome")
    ).otherwise(_UNCHANGED)
