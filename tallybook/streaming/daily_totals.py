"""Daily totals per transaction type, with a cutoff for late-arriving rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.functions.dates import month_index
from tallybook.operators.skew import join_null_safe
from tallybook.sources.files import join_path
from tallybook.sources.incremental import BATCH_ID_COLUMN, AppendTable, KeyedTable
from tallybook.sources.schemas import TRANSACTIONS
from tallybook.sources.scratch import staged

# A row is on time if it was loaded on its transaction date or up to this many days later.
ALLOWED_LATENESS_DAYS = 7

# Rows that match on these columns are suspected duplicate deliveries of one transaction.
_TRANSACTION_KEY = ("txn_date", "txn_type", "customer_id", "txn_amount")
_TRANSACTION_SCHEMA = (
    "txn_date date, txn_type string, customer_id bigint, txn_amount bigint,"
    " copies bigint, is_new boolean"
)


class DailyTotals:
    """Three tables under ``path`` that together account for every transaction exactly once.

    ``totals`` holds the published aggregates and ``set_aside`` quarantines rows that were not on
    time. ``entries`` tracks transaction keys to detect duplicates across batches. Lateness is
    based on each row's load time, so replays are deterministic.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._set_aside = AppendTable(
            spark, join_path(path, "set_aside"), TRANSACTIONS.schema
        )
        self._entries = AppendTable(
            spark, join_path(path, "entries"), _TRANSACTION_SCHEMA, _month()
        )
        self._totals = _TotalsTable(spark, join_path(path, "totals"))

    def totals(self) -> DataFrame:
        """Return the transaction count, total amount and suspected duplicates per day and type."""
        return self._totals.read().drop("batches", BATCH_ID_COLUMN)

    def set_aside(self) -> DataFrame:
        """Return quarantined rows: loaded too late or too early, or missing a date or load time."""
        return self._set_aside.read().drop(BATCH_ID_COLUMN)

    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        """Apply a batch idempotently. A retry only writes to tables that have not committed it."""
        delay_days = F.datediff(F.col("loaded_at").cast("date"), "txn_date")
        is_on_time = delay_days.between(0, ALLOWED_LATENESS_DAYS)
        self._set_aside.append(
            batch_id, batch_df.filter(delay_days.isNull() | ~is_on_time)
        )
        if not self._entries.has(batch_id):
            counts_df = (
                batch_df.filter(is_on_time)
                .groupBy(*_TRANSACTION_KEY)
                .agg(F.count("*").alias("copies"))
            )
            with staged(counts_df) as entries_df:
                joined_df = join_null_safe(
                    entries_df, self.seen_on(entries_df), _TRANSACTION_KEY, "left"
                )
                flagged_df = joined_df.select(
                    *_TRANSACTION_KEY,
                    "copies",
                    F.col(BATCH_ID_COLUMN).isNull().alias("is_new")
                )
                self._entries.append(batch_id, flagged_df)
        self._totals.apply(batch_id, self._entries.read(batch_id))

    def seen_on(self, dates_df: DataFrame) -> DataFrame:
        """Return the distinct entries already counted for the ``txn_date`` values in ``dates_df``.

        The totals table records which batches contain each date. Only the matching month
        partitions of those batches are read, and the date filter is pushed down to the scan.
        """
        distinct_dates_df = dates_df.select("txn_date").distinct()
        totals_df = self._totals.read().join(distinct_dates_df, "txn_date", "left_semi")
        partition_rows = (
            totals_df.select("txn_date", F.explode("batches"), _month())
            .distinct()
            .collect()
        )
        entries_df = self._entries.read_pieces(
            {(batch_id, month) for _, batch_id, month in partition_rows}
        )
        date_filter = F.col("txn_date").isin(
            sorted({row.txn_date for row in partition_rows})
        )
        return entries_df.filter(F.col("is_new") & date_filter).select(
            *_TRANSACTION_KEY, BATCH_ID_COLUMN
        )


class _TotalsTable(KeyedTable):
    columns = (
        "txn_date date, txn_type string, transaction_count bigint, total_amount bigint,"
        " suspected_repeats bigint, batches array<bigint>"
    )
    keys = ("txn_date", "txn_type")

    def partition(self, num_buckets: int) -> Column:
        return F.year("txn_date")

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(*self.keys).agg(
            F.sum("copies").alias("transaction_count"),
            F.sum(F.col("txn_amount") * F.col("copies")).alias("total_amount"),
            (F.sum("copies") - F.count_if("is_new")).alias("suspected_repeats"),
            F.array(F.min(BATCH_ID_COLUMN)).alias("batches"),
        )

    def combine(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        metric_columns = ("transaction_count", "total_amount", "suspected_repeats")
        sum_exprs = [F.sum(name).alias(name) for name in metric_columns]
        grouped = existing_df.unionByName(updates_df).groupBy(*self.keys)
        return grouped.agg(
            *sum_exprs, F.flatten(F.collect_list("batches")).alias("batches")
        )


def _month() -> Column:
    return month_index(F.col("txn_date"))
