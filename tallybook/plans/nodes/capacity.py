"""Node occupancy and projected load."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions.dates import OPEN_END
from tallybook.operators.intervals import daily_coverage, trim_overlaps
from tallybook.operators.markov import long_run_shares
from tallybook.plans.defaults import REPORT_DATE
from tallybook.plans.nodes.stays import (
    NODE_KEY,
    filter_valid_assignments,
    with_previous_node,
)
from tallybook.sources.scratch import stage


def daily_occupancy(nodes: DataFrame, report_date: date = REPORT_DATE) -> DataFrame:
    """Count distinct customers per node and day, omitting days with no customers.

    Overlaps are trimmed per customer and node, so the assignment count equals the customer count.
    """
    assignments = trim_overlaps(
        filter_valid_assignments(nodes),
        ["customer_id", *NODE_KEY],
        "start_date",
        "end_date",
    )
    coverage = daily_coverage(
        assignments, NODE_KEY, "start_date", "end_date", report_date
    )
    return coverage.withColumnRenamed("intervals", "customers")


def approx_stay_percentiles(nodes: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the median, 80th and 95th percentile of closed assignment durations per node.

    Each estimate is an observed duration with a relative rank error of at most ``rank_error``.
    Only a small sketch per node is shuffled from each input partition.
    """
    duration = F.datediff("end_date", "start_date")
    percentiles = {"p50_days": 0.5, "p80_days": 0.8, "p95_days": 0.95}
    estimates = F.percentile_approx(
        duration, list(percentiles.values()), round(1 / rank_error)
    )
    return (
        nodes.filter(F.col("start_date").isNotNull() & (F.col("end_date") != OPEN_END))
        .groupBy(*NODE_KEY)
        .agg(F.count("*").alias("stays"), estimates.alias("days"))
        .select(
            *NODE_KEY,
            "stays",
            *[F.col("days")[i].alias(name) for i, name in enumerate(percentiles)],
        )
    )


def long_run_load(nodes: DataFrame, damping: float = 0.85) -> DataFrame:
    """Estimate each node's steady-state share of assignments, assuming transition rates persist.

    ``moves_in`` counts the observed transitions into the node. ``load_share`` is the node's
    PageRank in the transition graph, accurate to within 0.1 percent.
    """
    source = F.struct(*[F.col(f"from_{name}").alias(name) for name in NODE_KEY])
    transitions = stage(
        with_previous_node(nodes)
        .groupBy("from_region_id", "from_node_id", *NODE_KEY)
        .agg(F.count("from_node_id").alias("moves"))
        .select(source.alias("source"), F.struct(*NODE_KEY).alias("target"), "moves")
    )
    inbound_counts = transitions.groupBy(F.col("target").alias("state")).agg(
        F.sum("moves").alias("moves_in")
    )
    return inbound_counts.join(long_run_shares(transitions, damping), "state").select(
        "state.*", "moves_in", F.col("share").alias("load_share")
    )
