"""Entry points that run the node analyses with default settings on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from tallybook.plans.nodes import assignments, capacity, rebalancing, stays, traffic
from tallybook.sources.readers import read_table, read_tables
from tallybook.sources.schemas import CUSTOMER_NODES, REGIONS, TRANSACTIONS


def node_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many node ids are in use."""
    return assignments.node_count(read_table(spark, source_dir, CUSTOMER_NODES))


def node_count_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count distinct node ids per region."""
    nodes, regions = read_tables(spark, source_dir, CUSTOMER_NODES, REGIONS)
    return assignments.node_count_by_region(nodes, regions)


def customers_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count distinct customers ever assigned to each region."""
    return assignments.customers_by_region(
        *read_tables(spark, source_dir, CUSTOMER_NODES, REGIONS)
    )


def avg_dwell_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the mean number of days a customer spends on a node."""
    return assignments.avg_dwell_days(read_table(spark, source_dir, CUSTOMER_NODES))


def dwell_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return exact percentiles of days per customer and node, by region."""
    return assignments.dwell_percentiles(
        *read_tables(spark, source_dir, CUSTOMER_NODES, REGIONS)
    )


def customer_days_by_node(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the count and total days of closed assignments per node."""
    return assignments.customer_days_by_node(
        read_table(spark, source_dir, CUSTOMER_NODES)
    )


def stay_length_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a histogram of closed assignment durations in weekly bins."""
    return assignments.assignment_duration_histogram(
        read_table(spark, source_dir, CUSTOMER_NODES)
    )


def latest_assignments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each customer's latest assignment as of the end of the report year."""
    return assignments.latest_assignments(read_table(spark, source_dir, CUSTOMER_NODES))


def open_stay_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the share of all customers who have an open assignment in each region."""
    return assignments.open_stay_share(read_table(spark, source_dir, CUSTOMER_NODES))


def gaps_and_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find gaps and overlaps in each customer's assignment history."""
    return stays.gaps_and_overlaps(read_table(spark, source_dir, CUSTOMER_NODES))


def merged_assignments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge each customer's adjacent or overlapping assignments on the same node."""
    return stays.merged_stays(read_table(spark, source_dir, CUSTOMER_NODES))


def region_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count customer transitions between regions per month."""
    return stays.region_moves(read_table(spark, source_dir, CUSTOMER_NODES))


def daily_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count distinct customers per node and day."""
    return capacity.daily_occupancy(read_table(spark, source_dir, CUSTOMER_NODES))


def approx_stay_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate assignment duration percentiles per node."""
    return capacity.approx_stay_percentiles(
        read_table(spark, source_dir, CUSTOMER_NODES)
    )


def long_run_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate each node's steady-state share of assignments."""
    return capacity.long_run_load(read_table(spark, source_dir, CUSTOMER_NODES))


def transaction_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the monthly transaction volume of the customers assigned to each node."""
    return traffic.transaction_volume(
        *read_tables(spark, source_dir, TRANSACTIONS, CUSTOMER_NODES)
    )


def region_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return total positive and overdrawn balances per region at each month end."""
    return traffic.region_balances(
        *read_tables(spark, source_dir, TRANSACTIONS, CUSTOMER_NODES)
    )


def rebalance_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plan the fewest customer moves needed to balance the nodes in each region."""
    return rebalancing.rebalance_plan(read_table(spark, source_dir, CUSTOMER_NODES))
