"""Customer assignment history. Start and end dates are inclusive, and duplicates count once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions.dates import OPEN_END
from tallybook.functions.predicates import all_not_null
from tallybook.operators.intervals import merge_intervals
from tallybook.operators.running import (
    with_running_measures,
    preceding_max,
    previous_value,
)

NODE_KEY = ("region_id", "node_id")
ASSIGNMENT_SORT_COLUMNS = ("start_date", "end_date", *NODE_KEY)


def filter_valid_assignments(nodes: DataFrame) -> DataFrame:
    """Drop assignments that contain nulls or end before they start. Does not deduplicate."""
    columns = ("customer_id", *NODE_KEY, "start_date", "end_date")
    is_valid_range = F.col("start_date") <= F.col("end_date")
    return nodes.filter(all_not_null(*columns) & is_valid_range).select(*columns)


def gaps_and_overlaps(nodes: DataFrame) -> DataFrame:
    """Find assignments that overlap an earlier one or start after a gap in coverage.

    ``covered_until`` is the latest end date of the customer's earlier assignments.
    """
    measures = {"covered_until": preceding_max(F.col("end_date"))}
    days_since_covered = F.datediff("start_date", "covered_until")
    return (
        with_running_measures(
            filter_valid_assignments(nodes),
            ["customer_id"],
            ASSIGNMENT_SORT_COLUMNS,
            measures,
            distinct=True,
        )
        .filter(days_since_covered != 1)
        .withColumn("issue", F.when(days_since_covered > 1, "gap").otherwise("overlap"))
    )


def merged_stays(nodes: DataFrame) -> DataFrame:
    """Merge each customer's adjacent or overlapping assignments on the same node.

    ``days_in_node`` is the actual time until reassignment, or null if the merged interval is open.
    """
    duration = F.when(
        F.col("end_date") != OPEN_END, F.datediff("end_date", "start_date")
    )
    return (
        merge_intervals(
            filter_valid_assignments(nodes),
            ["customer_id", *NODE_KEY],
            "start_date",
            "end_date",
        )
        .withColumnRenamed("intervals", "stays")
        .withColumn("days_in_node", duration)
    )


def with_previous_node(nodes: DataFrame) -> DataFrame:
    """Add ``from_region_id`` and ``from_node_id`` from the customer's previous assignment.

    Both are null for a customer's first assignment.
    """
    measures = {f"from_{name}": previous_value(F.col(name)) for name in NODE_KEY}
    return with_running_measures(
        filter_valid_assignments(nodes),
        ["customer_id"],
        ASSIGNMENT_SORT_COLUMNS,
        measures,
        distinct=True,
    )


def region_moves(nodes: DataFrame) -> DataFrame:
    """Count cross-region transitions and distinct customers per month and region pair."""
    return (
        with_previous_node(nodes)
        .filter(F.col("from_region_id") != F.col("region_id"))
        .groupBy(
            F.last_day("start_date").alias("end_of_month"),
            "from_region_id",
            F.col("region_id").alias("to_region_id"),
        )
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )
