"""Resolve overlaps, duplicates and gaps in assignments into a single timeline per customer."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybook.functions.dates import OPEN_END
from tallybook.functions.predicates import all_not_null
from tallybook.operators.intervals import join_covering_interval, upper_quantile_date
from tallybook.plans.nodes.stays import NODE_KEY, filter_valid_assignments


def find_invalid_assignments(nodes: DataFrame) -> DataFrame:
    """Return invalid rows with a ``reason`` of ``missing_value`` or ``ends_before_start``."""
    is_complete = all_not_null("customer_id", *NODE_KEY, "start_date", "end_date")
    ends_before_start = F.col("end_date") < F.col("start_date")
    reason = F.when(~is_complete, "missing_value").when(
        ends_before_start, "ends_before_start"
    )
    return nodes.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def build_assignment_timeline(nodes: DataFrame) -> DataFrame:
    """Return each customer's maximal intervals on a node, from ``valid_from`` through ``valid_to``.

    Assignments that differ only in end date are deduplicated to the shortest, so a closed record
    supersedes a stale open one. Overlaps are resolved by latest start date, then highest region and
    node id; an overridden assignment resumes if it ends later. Gaps between assignments become
    intervals with a null region and node.

    The effective node can change only on a start date or the day after an end date, so only those
    dates are evaluated.
    """
    assignments = (
        filter_valid_assignments(nodes)
        .groupBy("customer_id", *NODE_KEY, "start_date")
        .agg(F.min("end_date").alias("end_date"))
    )
    day_after_end = F.when(F.col("end_date") < OPEN_END, F.date_add("end_date", 1))
    boundary_dates = F.explode(F.array("start_date", day_after_end)).alias("valid_from")
    effective_nodes = join_covering_interval(
        points=assignments.select("customer_id", boundary_dates).dropna().distinct(),
        intervals=assignments,
        key="customer_id",
        time="valid_from",
        start="start_date",
        end="end_date",
        labels=NODE_KEY,
        horizon=upper_quantile_date(filter_valid_assignments(nodes), "start_date"),
    )
    customer_window = Window.partitionBy("customer_id").orderBy("valid_from")
    node_key = F.struct(*NODE_KEY)
    valid_to = F.coalesce(F.date_sub("next_from", 1), F.lit(OPEN_END)).alias("valid_to")
    return (
        effective_nodes.withColumn(
            "continues", node_key.eqNullSafe(F.lag(node_key).over(customer_window))
        )
        .filter(~F.col("continues"))
        .withColumn("next_from", F.lead("valid_from").over(customer_window))
        .filter(F.col("next_from").isNotNull() | F.col("node_id").isNotNull())
        .select("customer_id", "valid_from", valid_to, *NODE_KEY)
    )
