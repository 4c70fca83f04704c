"""Rebalance customers across the nodes in each region."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions.arithmetic import integer_divide
from tallybook.operators.events import state_as_of
from tallybook.operators.lookups import join_lookup
from tallybook.operators.running import with_running_measures, running_sum
from tallybook.operators.skew import repeat_rows
from tallybook.plans.defaults import REPORT_DATE
from tallybook.plans.nodes.stays import NODE_KEY, filter_valid_assignments
from tallybook.sources.scratch import stage


def rebalance_plan(nodes: DataFrame, as_of: date = REPORT_DATE) -> DataFrame:
    """Return each customer's node on ``as_of`` and their ``target_node_id`` after rebalancing.

    The plan uses the fewest moves needed for customer counts to differ by at most one across a
    region's nodes, including currently empty ones. Customers with the highest ids are moved off
    overloaded nodes. Within each region, these customers and the free slots are numbered
    separately, then joined on that number.
    """
    assignments = filter_valid_assignments(nodes).filter(F.col("start_date") <= as_of)
    active_assignments = assignments.filter(F.col("end_date") >= as_of)
    latest_assignments = state_as_of(
        active_assignments, ["customer_id"], "start_date", as_of, tiebreak=NODE_KEY
    )
    current_assignments = stage(latest_assignments.select("customer_id", *NODE_KEY))
    quotas = stage(_compute_node_quotas(assignments, current_assignments))
    surplus = F.col("surplus")
    node_key = F.struct(*NODE_KEY)

    free_slots = repeat_rows(quotas, -surplus, number="place")
    numbered_slots = free_slots.select(
        "region_id",
        (F.col("vacancies_so_far") + surplus + F.col("place")).alias("move"),
        F.col("node_id").alias("vacant_node_id"),
    )
    ranked_customers = with_running_measures(
        current_assignments, NODE_KEY, ["customer_id"], {"place": running_sum(F.lit(1))}
    )
    overloaded_nodes = (
        quotas.filter(surplus > 0).withColumn("node", node_key).drop(*NODE_KEY)
    )
    excess_rank = F.col("place") - F.col("quota")
    move_number = F.when(
        excess_rank > 0, F.col("leavers_so_far") - surplus + excess_rank
    )
    return (
        join_lookup(
            ranked_customers.withColumn("node", node_key),
            overloaded_nodes,
            "node",
            "left",
        )
        # Salt the join key of unmoved customers to avoid skew. Negative values never match a slot.
        .withColumn(
            "move",
            F.coalesce(
                move_number, -1 - F.pmod(F.xxhash64("customer_id"), F.lit(2**40))
            ),
        )
        .join(numbered_slots, ["region_id", "move"], "left")
        .withColumn("target_node_id", F.coalesce("vacant_node_id", "node_id"))
        .select("customer_id", *NODE_KEY, "target_node_id")
    )


def _compute_node_quotas(
    assignments: DataFrame, current_assignments: DataFrame
) -> DataFrame:
    """Compute each node's ``quota`` and ``surplus``.

    Also adds running totals of excess customers and free slots within each region. If customers do
    not divide evenly, the most loaded nodes each keep one extra, which saves one move per node.
    """
    node_loads = stage(
        assignments.select(*NODE_KEY)
        .unionByName(current_assignments, allowMissingColumns=True)
        .groupBy(*NODE_KEY)
        .agg(F.count("customer_id").alias("customers"))
    )
    region_totals = stage(
        node_loads.groupBy("region_id").agg(
            F.sum("customers").alias("total"), F.count("*").alias("nodes")
        )
    )
    sort_cols = ["customers", "node_id"]
    ranked_nodes = with_running_measures(
        node_loads, ["region_id"], sort_cols, {"rank": running_sum(F.lit(1))}
    )
    quota = integer_divide(F.col("total") + F.col("rank") - 1, F.col("nodes"))
    surpluses = stage(
        join_lookup(ranked_nodes, region_totals, "region_id").select(
            *NODE_KEY,
            quota.alias("quota"),
            (F.col("customers") - quota).alias("surplus")
        )
    )
    running_totals = {
        "leavers_so_far": running_sum(F.greatest("surplus", F.lit(0))),
        "vacancies_so_far": running_sum(F.greatest(-F.col("surplus"), F.lit(0))),
    }
    return with_running_measures(surpluses, ["region_id"], ["node_id"], running_totals)
