"""Customer journey analyses: plan transitions, paths and sampling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybook.functions.arithmetic import percent, ratio
from tallybook.functions.predicates import all_not_null
from tallybook.plans.subscriptions.history import customer_date_window, plan_changes
from tallybook.plans.subscriptions.lifecycle import customer_journey

_SAMPLE_HASH_BUCKETS = 2**32


def plan_transitions(subscriptions: DataFrame) -> DataFrame:
    """Return the transition count, distinct customers and mean days to transition per plan pair.

    ``share_pct`` is the pair's share of all transitions from ``from_plan_id``.
    """
    customer_window = customer_date_window()
    transitions = plan_changes(subscriptions).select(
        "customer_id",
        F.col("plan_id").alias("from_plan_id"),
        F.lead("plan_id").over(customer_window).alias("to_plan_id"),
        F.datediff(F.lead("start_date").over(customer_window), "start_date").alias(
            "days"
        ),
    )
    outgoing_count = F.sum("moves").over(Window.partitionBy("from_plan_id"))
    return (
        transitions.filter(all_not_null("to_plan_id"))
        .groupBy("from_plan_id", "to_plan_id")
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("customer_id").alias("customers"),
            ratio(F.sum("days"), F.count("*"), 1).alias("avg_days"),
        )
        .withColumn("moves_out", outgoing_count)
        .withColumn("share_pct", percent(F.col("moves"), F.col("moves_out"), 1))
        .select(
            "from_plan_id", "to_plan_id", "moves", "customers", "share_pct", "avg_days"
        )
    )


def journey_paths(subscriptions: DataFrame) -> DataFrame:
    """Return the customer count and mean duration in days per full plan path, such as ``0>1>4``."""
    sorted_changes = F.sort_array(F.collect_list(F.struct("start_date", "plan_id")))
    return (
        plan_changes(subscriptions)
        .groupBy("customer_id")
        .agg(
            F.array_join(sorted_changes["plan_id"].cast("array<string>"), ">").alias(
                "path"
            ),
            F.datediff(F.max("start_date"), F.min("start_date")).alias("days"),
        )
        .groupBy("path")
        .agg(
            F.count("*").alias("customer_count"),
            ratio(F.sum("days"), F.count("*"), 1).alias("avg_days"),
        )
    )


def journey_sample(
    subscriptions: DataFrame, plans: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Sample a ``fraction`` of customers and return their complete journeys for manual review.

    Sampling hashes the customer id and seed, so a customer's inclusion is stable as data changes.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must be between 0 and 1, not {fraction}")
    hash_bucket = F.pmod(
        F.xxhash64(F.lit(seed), F.col("customer_id")), F.lit(_SAMPLE_HASH_BUCKETS)
    )
    is_sampled = all_not_null("customer_id") & (
        hash_bucket < int(fraction * _SAMPLE_HASH_BUCKETS)
    )
    return customer_journey(subscriptions.filter(is_sampled), plans)
