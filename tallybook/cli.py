"""Run queries, batch jobs and streaming jobs on a directory of source tables."""

import argparse
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from tallybook.catalog import all_queries
from tallybook.jobs import loads, merged_tables, report_runs, year_end
from tallybook.plans.defaults import REPORT_YEAR
from tallybook.session import build_session
from tallybook.sources import schemas
from tallybook.sources.csv_files import write_csv
from tallybook.sources.incremental import BatchError
from tallybook.sources.readers import SourceError, read_table
from tallybook.sources.writers import create_table, publish
from tallybook.streaming import streams

_WRITERS = {"parquet": publish, "csv": write_csv, "table": create_table}

_MERGED_TABLES = {
    "closing-balances": (merged_tables.ClosingBalances, schemas.TRANSACTIONS),
    "latest-sales": (merged_tables.LatestSales, schemas.WEEKLY_SALES),
    "plan-history": (merged_tables.PlanHistory, schemas.SUBSCRIPTIONS),
}

_STREAMS = {
    "clean-sales": streams.start_clean_sales,
    "closing-balances": streams.start_closing_balances,
    "current-plans": streams.start_current_plans,
    "daily-totals": streams.start_daily_totals,
    "trial-conversions": streams.start_trial_conversions,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:42} {query.__doc__}")
        return 0
    try:
        args.run(build_session(), args)
    except (
        SourceError,
        BatchError,
        year_end.ReconciliationError,
        FileExistsError,
    ) as error:
        print(f"tallybook: {error}", file=sys.stderr)
        return 1
    return 0


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Show the first rows of a query, or write the full result."""
    result_df = all_queries()[args.name](spark, args.source)
    if args.output:
        _WRITERS[args.format](result_df, args.output)
    else:
        result_df.show(args.rows, truncate=40)


def _run_subscription_reports(spark: SparkSession, args: Namespace) -> None:
    """Write the thirteen subscription reports."""
    run_reports = report_runs.run_subscription_reports
    run_reports(spark, args.source, args.output, args.run_id, args.year).show(
        truncate=False
    )


def _run_node_ledger_reports(spark: SparkSession, args: Namespace) -> None:
    """Write the ten node and ledger reports."""
    run_reports = report_runs.run_node_ledger_reports
    run_reports(spark, args.source, args.output, args.run_id).show(truncate=False)


def _run_sales_reports(spark: SparkSession, args: Namespace) -> None:
    """Write the clean sales table and its eight reports."""
    report_runs.run_sales_reports(spark, args.source, args.output, args.run_id).show(
        truncate=False
    )


def _run_clean_sales(spark: SparkSession, args: Namespace) -> None:
    """Write the clean sales table."""
    options = {
        "strict": args.strict,
        "replace": args.replace,
        "partition_by": args.partition_by,
    }
    clean_df = loads.build_clean_sales(spark, args.source, args.output, **options)
    print(f"Stored {clean_df.count()} rows")


def _run_ingest_sales(spark: SparkSession, args: Namespace) -> None:
    """Ingest weekly sales CSV files from the source directory and quarantine invalid rows."""
    loads.ingest_sales_files(spark, args.source, args.output).groupBy(
        "status"
    ).count().show()


def _run_screen_transactions(spark: SparkSession, args: Namespace) -> None:
    """Standardise transaction types and quarantine invalid rows."""
    loads.screen_transactions(spark, args.source, args.output).groupBy(
        "status"
    ).count().show()


def _run_repair_stays(spark: SparkSession, args: Namespace) -> None:
    """Write each customer's node history without gaps or overlaps, and quarantine invalid rows."""
    print(
        f"Stored {loads.repair_stays(spark, args.source, args.output).count()} periods"
    )


def _run_close_year(spark: SparkSession, args: Namespace) -> None:
    """Archive a year's transactions and write the live ledger with balances brought forward."""
    live_df = year_end.close_ledger_year(
        spark, args.source, args.output, date(args.year, 12, 31)
    )
    live_df.groupBy("entry_kind").count().show()


def _run_merge(spark: SparkSession, args: Namespace) -> None:
    """Merge all rows in the source directory into the target table under the given batch id."""
    table_class, source_table = _MERGED_TABLES[args.table]
    if streams.has_stream_checkpoint(spark, args.output):
        raise FileExistsError(
            f"A stream keeps {args.output}; add the rows to its source instead"
        )
    source_df = read_table(spark, args.source, source_table)
    merged = table_class(spark, args.output).merge(args.batch, source_df)
    print(
        f"Merged batch {args.batch}"
        if merged
        else f"Skipped batch {args.batch}: already merged"
    )


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a table from the files that arrived since the last run."""
    trigger = streams.TriggerConfig(args.interval, args.max_batch_bytes)
    _STREAMS[args.table](spark, args.source, args.output, trigger).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallybook", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")
    commands.add_parser("list", help="List the queries.")

    def add_command(
        name: str, run: Callable, needs_output: bool = True
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.add_argument("--source", required=True, help="folder to read from")
        command.add_argument(
            "--output", required=needs_output, help="where to store the result"
        )
        command.set_defaults(run=run)
        return command

    def add_report_command(name: str, run: Callable) -> argparse.ArgumentParser:
        command = add_command(name, run)
        command.add_argument(
            "--run-id", help="keep the reports already stored under this id"
        )
        return command

    query = add_command("query", _run_query, needs_output=False)
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="as shown by 'list'"
    )
    query.add_argument(
        "--format", choices=_WRITERS, default="parquet", help="how to store it"
    )
    query.add_argument("--rows", type=int, default=20, help="how many rows to show")

    subscriptions = add_report_command(
        "subscription-reports", _run_subscription_reports
    )
    subscriptions.add_argument(
        "--year", type=int, default=REPORT_YEAR, help="year under review"
    )
    add_report_command("node-ledger-reports", _run_node_ledger_reports)
    add_report_command("sales-reports", _run_sales_reports)

    clean = add_command("clean-sales", _run_clean_sales)
    clean.add_argument(
        "--strict", action="store_true", help="fail on an unreadable date"
    )
    clean.add_argument(
        "--replace", action="store_true", help="replace an existing table"
    )
    clean.add_argument("--partition-by", nargs="+", default=(), metavar="COLUMN")
    add_command("ingest-sales", _run_ingest_sales)
    add_command("screen-transactions", _run_screen_transactions)
    add_command("repair-stays", _run_repair_stays)
    close = add_command("close-year", _run_close_year)
    close.add_argument(
        "--year", type=int, default=REPORT_YEAR, help="last year to archive"
    )

    merge = add_command("merge", _run_merge)
    merge.add_argument("table", choices=_MERGED_TABLES)
    merge.add_argument(
        "--batch", type=int, required=True, help="0 at first, then counting up"
    )

    stream = add_command("stream", _run_stream)
    stream.add_argument("table", choices=_STREAMS)
    stream.add_argument(
        "--interval", help="keep running and look this often, like '5 minutes'"
    )
    stream.add_argument(
        "--max-batch-bytes", type=int, default=streams.CATCH_UP.max_batch_bytes
    )
    return parser
