"""Ingestion jobs that cleanse raw data, or validate it and quarantine invalid rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallybook.plans.ledger.validation import validate_transactions
from tallybook.plans.nodes.timeline import (
    build_assignment_timeline,
    find_invalid_assignments,
)
from tallybook.plans.sales.cleansing import clean_weekly_sales
from tallybook.plans.sales.validation import validate_deliveries
from tallybook.sources.csv_files import read_csv
from tallybook.sources.files import join_path
from tallybook.sources.quarantine import publish_with_quarantine
from tallybook.sources.readers import read_table, read_tables
from tallybook.sources.schemas import (
    CLEAN_WEEKLY_SALES,
    CUSTOMER_NODES,
    SALES_DELIVERY_SCHEMA,
    TRANSACTIONS,
    WEEKLY_SALES,
)
from tallybook.sources.writers import publish, publishing


def build_clean_sales(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    *,
    strict: bool = False,
    replace: bool = False,
    partition_by: Sequence[str] = (),
    run_id: str | None = None,
) -> DataFrame:
    """Write the cleansed weekly sales to ``<output_dir>/clean_weekly_sales`` and return them.

    Raises if the table already exists, unless ``replace`` is set. With ``strict``, an unparseable
    date fails the job and nothing is published.
    """
    clean_df = clean_weekly_sales(read_table(spark, source_dir, WEEKLY_SALES), strict)
    path = join_path(output_dir, CLEAN_WEEKLY_SALES.name)
    return publish(
        clean_df, path, replace=replace, partition_by=partition_by, run_id=run_id
    )


def ingest_sales_files(
    spark: SparkSession, source_path: str, output_dir: str
) -> DataFrame:
    """Ingest weekly sales CSV files, splitting them into accepted and quarantined rows.

    ``output_dir`` must not already exist. Returns every input row with its ``status``.
    """
    raw_df = read_csv(spark, source_path, SALES_DELIVERY_SCHEMA)
    return publish_with_quarantine(validate_deliveries(raw_df), output_dir)


def screen_transactions(
    spark: SparkSession, source_dir: str, output_dir: str
) -> DataFrame:
    """Standardise transaction types and split the ledger into accepted and quarantined rows.

    ``output_dir`` must not already exist. Returns every transaction with its ``status``.
    """
    transactions, nodes = read_tables(spark, source_dir, TRANSACTIONS, CUSTOMER_NODES)
    return publish_with_quarantine(
        validate_transactions(transactions, nodes), output_dir
    )


def repair_stays(spark: SparkSession, source_dir: str, output_dir: str) -> DataFrame:
    """Write repaired node assignments to ``history`` and invalid rows to ``quarantine``.

    ``output_dir`` must not already exist. Both tables are published together. Returns the history.
    """
    nodes = read_table(spark, source_dir, CUSTOMER_NODES)
    with publishing(spark, output_dir) as staging_dir:
        history_df = build_assignment_timeline(nodes)
        history_df.write.parquet(join_path(staging_dir, "history"))
        find_invalid_assignments(nodes).write.parquet(
            join_path(staging_dir, "quarantine")
        )
    return spark.read.schema(history_df.schema).parquet(
        join_path(output_dir, "history")
    )
