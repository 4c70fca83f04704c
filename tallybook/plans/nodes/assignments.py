"""Standard node reports.

Input rows are used as is, including duplicate and incomplete rows. Regions with the same name are
grouped together, and reports by region exclude rows with an unknown region.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions.arithmetic import ratio
from tallybook.functions.dates import OPEN_END
from tallybook.operators.events import state_as_of
from tallybook.operators.histograms import duration_histogram
from tallybook.operators.intervals import sum_interval_durations
from tallybook.operators.lookups import join_lookup
from tallybook.operators.ranks import rank_percentiles
from tallybook.operators.shares import entity_share
from tallybook.plans.defaults import YEAR_END


def node_count(nodes: DataFrame) -> DataFrame:
    """How many node ids are in use. An id that several regions use counts once."""
    return nodes.agg(F.count_distinct("node_id").alias("unique_nodes"))


def node_count_by_region(nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Count distinct node ids per region."""
    return _count_distinct_by_region(nodes, regions, "node_id", "nodes")


def customers_by_region(nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Count distinct customers ever assigned to each region."""
    return _count_distinct_by_region(nodes, regions, "customer_id", "unique_customers")


def avg_dwell_days(nodes: DataFrame, open_end: date = OPEN_END) -> DataFrame:
    """Return the mean dwell time in days, summing closed assignments per customer and node."""
    dwell_times = sum_interval_durations(
        nodes, ["customer_id", "node_id"], "start_date", "end_date", open_end
    )
    mean_days = ratio(F.sum("total_days"), F.count("total_days"), 0)
    return dwell_times.agg(mean_days.alias("average_days_in_node"))


def dwell_percentiles(
    nodes: DataFrame, regions: DataFrame, open_end: date = OPEN_END
) -> DataFrame:
    """Return the exact median, 80th and 95th percentile of days per customer and node, by region."""
    keys = ["region_name", "customer_id", "node_id"]
    nodes_with_region = join_lookup(nodes, regions, "region_id")
    dwell_times = sum_interval_durations(
        nodes_with_region, keys, "start_date", "end_date", open_end
    )
    return rank_percentiles(dwell_times, ["region_name"], "total_days")


def customer_days_by_node(nodes: DataFrame, open_end: date = OPEN_END) -> DataFrame:
    """Return closed assignment counts (``intervals``) and ``total_days`` per region id and node."""
    return sum_interval_durations(
        nodes, ["region_id", "node_id"], "start_date", "end_date", open_end
    )


def assignment_duration_histogram(
    nodes: DataFrame, bin_width: int = 7, upper_bound: int = 91
) -> DataFrame:
    """Return a histogram of closed assignment durations in days."""
    closed_assignments = nodes.filter(F.col("end_date") != OPEN_END)
    durations = closed_assignments.select(
        F.datediff("end_date", "start_date").alias("days")
    )
    return duration_histogram(
        durations, "days", bin_width, upper_bound
    ).withColumnRenamed("frequency", "stays")


def latest_assignments(nodes: DataFrame, as_of: date = YEAR_END) -> DataFrame:
    """Return each customer's latest assignment starting on or before ``as_of``, even if it ended."""
    customer_assignments = nodes.filter(F.col("customer_id").isNotNull())
    tiebreak_cols = ["end_date", "region_id", "node_id"]
    return state_as_of(
        customer_assignments, ["customer_id"], "start_date", as_of, tiebreak_cols
    )


def open_stay_share(nodes: DataFrame) -> DataFrame:
    """Return the share of all customers ever assigned who have an open assignment, per region id."""
    shares = entity_share(
        nodes, "customer_id", F.col("end_date") == OPEN_END, by=["region_id"]
    )
    return shares.toDF(
        "region_id", "customers", "all_customers", "percent_of_customers"
    )


def _count_distinct_by_region(
    nodes: DataFrame, regions: DataFrame, input_col: str, output_col: str
) -> DataFrame:
    nodes_with_region = join_lookup(nodes, regions, "region_id")
    return nodes_with_region.groupBy("region_name").agg(
        F.count_distinct(input_col).alias(output_col)
    )
