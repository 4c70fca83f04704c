"""Entry points for starting the streaming queries.

Each query checkpoints to ``<output_dir>/_checkpoint`` so its checkpoint and output stay in sync.
Restarting with the same directories resumes the query without losing or duplicating rows.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallybook.jobs.merged_tables import ClosingBalances
from tallybook.plans.sales.cleansing import clean_weekly_sales
from tallybook.sources.files import FileSystem, join_path
from tallybook.sources.incremental import KeyedTable
from tallybook.sources.readers import read_stream
from tallybook.sources.schemas import (
    SUBSCRIPTIONS,
    TRANSACTIONS,
    WEEKLY_SALES,
    SourceTable,
)
from tallybook.streaming.daily_totals import DailyTotals
from tallybook.streaming.subscription_tables import CurrentPlans, TrialConversions


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and micro-batch size settings for a streaming query.

    With an ``interval`` such as ``"5 minutes"``, the query runs until stopped. Otherwise it
    processes the available files and stops. ``max_batch_bytes`` splits a backlog into micro-batches.
    """

    interval: str | None = None
    max_batch_bytes: int = 2**40


CATCH_UP = TriggerConfig()

_CHECKPOINT = "_checkpoint"


def has_stream_checkpoint(spark: SparkSession, output_dir: str) -> bool:
    """Return whether ``output_dir`` has a checkpoint. If so, only its stream may write there."""
    return FileSystem(spark, output_dir).exists(join_path(output_dir, _CHECKPOINT))


def start_clean_sales(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    trigger_config: TriggerConfig = CATCH_UP,
) -> StreamingQuery:
    """Append cleansed weekly sales to the Parquet table in ``output_dir``."""
    clean_df = clean_weekly_sales(
        read_stream(spark, source_dir, WEEKLY_SALES, trigger_config.max_batch_bytes)
    )
    writer = clean_df.writeStream.format("parquet").option("path", output_dir)
    return _start(spark, writer, output_dir, trigger_config)


def start_closing_balances(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    trigger_config: TriggerConfig = CATCH_UP,
) -> StreamingQuery:
    """Start a stream that incrementally updates :class:`ClosingBalances` in ``output_dir``."""
    return _start_table_stream(
        spark,
        source_dir,
        TRANSACTIONS,
        ClosingBalances(spark, output_dir),
        trigger_config,
    )


def start_daily_totals(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    trigger_config: TriggerConfig = CATCH_UP,
) -> StreamingQuery:
    """Start a stream that incrementally updates :class:`DailyTotals` in ``output_dir``."""
    return _start_table_stream(
        spark, source_dir, TRANSACTIONS, DailyTotals(spark, output_dir), trigger_config
    )


def start_current_plans(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    trigger_config: TriggerConfig = CATCH_UP,
) -> StreamingQuery:
    """Start a stream that incrementally updates :class:`CurrentPlans` in ``output_dir``."""
    return _start_table_stream(
        spark,
        source_dir,
        SUBSCRIPTIONS,
        CurrentPlans(spark, output_dir),
        trigger_config,
    )


def start_trial_conversions(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    trigger_config: TriggerConfig = CATCH_UP,
) -> StreamingQuery:
    """Start a stream that incrementally updates :class:`TrialConversions` in ``output_dir``."""
    target_table = TrialConversions(spark, output_dir)
    return _start_table_stream(
        spark, source_dir, SUBSCRIPTIONS, target_table, trigger_config
    )


def _start_table_stream(
    spark: SparkSession,
    source_dir: str,
    source_table: SourceTable,
    target_table: KeyedTable | DailyTotals,
    trigger_config: TriggerConfig,
) -> StreamingQuery:
    stream_df = read_stream(
        spark, source_dir, source_table, trigger_config.max_batch_bytes
    )
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: target_table.apply(batch_id, batch_df)
    )
    return _start(spark, writer, target_table.path, trigger_config)


def _start(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_dir: str,
    trigger_config: TriggerConfig,
) -> StreamingQuery:
    # A new stream's batch IDs start at 0, so an existing table would skip them as already applied.
    if not has_stream_checkpoint(spark, output_dir) and FileSystem(
        spark, output_dir
    ).names(output_dir):
        raise FileExistsError(f"{output_dir} is not empty and has no stream to resume")
    trigger_options = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    checkpoint_dir = join_path(output_dir, _CHECKPOINT)
    return (
        writer.trigger(**trigger_options)
        .option("checkpointLocation", checkpoint_dir)
        .start()
    )
