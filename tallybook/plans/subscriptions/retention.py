"""Customer retention analyses and plan mix projections."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybook.functions.arithmetic import percent, ratio
from tallybook.functions.dates import month_end, month_start
from tallybook.operators.lookups import join_lookup
from tallybook.operators.markov import project
from tallybook.plans.defaults import REPORT_DATE
from tallybook.plans.subscriptions import codes
from tallybook.plans.subscriptions.history import (
    customer_date_window,
    month_end_plan_ranges,
    plan_changes,
    deduplicate_daily_plans,
)
from tallybook.sources.scratch import stage


def plan_mix_by_month(
    subscriptions: DataFrame, plans: DataFrame, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return each plan's customer count and percentage of all customers at every month end."""
    plan_counts = (
        month_end_plan_ranges(subscriptions, report_date)
        .groupBy("plan_id", "first_month", "last_month")
        .agg(F.count("*").alias("customers"))
        .withColumn("month", F.explode(F.sequence("first_month", "last_month")))
        .groupBy("month", "plan_id")
        .agg(F.sum("customers").alias("customer_count"))
        .withColumn(
            "all_customers", F.sum("customer_count").over(Window.partitionBy("month"))
        )
    )
    return join_lookup(plan_counts, plans, "plan_id", "left").select(
        month_end(F.col("month")).alias("end_of_month"),
        "plan_id",
        "plan_name",
        "customer_count",
        percent(F.col("customer_count"), F.col("all_customers"), 1).alias(
            "percent_of_customers"
        ),
    )


def cohort_retention(
    subscriptions: DataFrame, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the share of each monthly sign-up cohort on a paid plan at each later month end."""
    is_paid = F.col("plan_id").isin(*codes.PAID_PLANS)
    return (
        month_end_plan_ranges(subscriptions, report_date)
        .withColumn("cohort", F.min("first_month").over(customer_date_window()))
        .groupBy("cohort", "first_month", "last_month")
        .agg(F.count("*").alias("customers"), F.count_if(is_paid).alias("payers"))
        .withColumn("month", F.explode(F.sequence("first_month", "last_month")))
        .groupBy(
            month_start(F.col("cohort")).alias("cohort_month"),
            (F.col("month") - F.col("cohort")).alias("months_since"),
        )
        .agg(
            F.sum("customers").alias("cohort_size"),
            F.sum("payers").alias("paying_customers"),
            percent(F.sum("payers"), F.sum("customers"), 1).alias("retention_pct"),
        )
    )


def churn_survival(
    subscriptions: DataFrame, report_date: date = REPORT_DATE
) -> DataFrame:
    """Estimate Kaplan-Meier curves for days from a customer's first paid plan to their next churn.

    Returns one row per first paid plan and duration with at least one churn. Customers who have
    not churned by ``report_date`` are right-censored: they count as at risk while observed.
    """
    start_date = F.col("start_date")
    is_paid = F.col("plan_id").isin(*codes.PAID_PLANS)
    lifetimes = (
        deduplicate_daily_plans(subscriptions)
        .filter(start_date <= report_date)
        .withColumn(
            "paid_from", F.min(F.when(is_paid, start_date)).over(customer_date_window())
        )
        .filter(F.col("paid_from").isNotNull())
        .groupBy("customer_id", "paid_from")
        .agg(
            F.min_by("plan_id", start_date).alias("first_plan_id"),
            F.min(F.when(F.col("plan_id") == codes.CHURN, start_date)).alias(
                "churned_on"
            ),
        )
    )
    duration = F.datediff(F.coalesce("churned_on", F.lit(report_date)), "paid_from")
    plan_window = Window.partitionBy("first_plan_id")
    survival_rate = 1 - F.col("churned") / F.col("at_risk")
    return (
        lifetimes.groupBy("first_plan_id", duration.alias("duration_days"))
        .agg(F.count("*").alias("ending"), F.count("churned_on").alias("churned"))
        .withColumn(
            "at_risk",
            F.sum("ending").over(plan_window.orderBy(F.desc("duration_days"))),
        )
        .filter(F.col("churned") > 0)
        .withColumn(
            "survival",
            F.product(survival_rate).over(plan_window.orderBy("duration_days")),
        )
        .select("first_plan_id", "duration_days", "at_risk", "churned", "survival")
    )


def winbacks(
    subscriptions: DataFrame, within_days: int = 90, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the win-back count, rate and mean days to reactivation per churn month.

    A win-back is a return to a paid plan within ``within_days``. Churns with an incomplete
    observation window are excluded so that months are comparable.
    """
    start_date = F.col("start_date")
    plan_id = F.col("plan_id")
    desc_window = Window.partitionBy("customer_id").orderBy(start_date.desc())
    next_paid_date = F.min(F.when(plan_id.isin(*codes.PAID_PLANS), start_date)).over(
        desc_window
    )
    days_to_winback = F.when(
        F.col("days_to_paid") <= within_days, F.col("days_to_paid")
    )
    return (
        plan_changes(subscriptions)
        .withColumn("days_to_paid", F.datediff(next_paid_date, start_date))
        .filter(
            (plan_id == codes.CHURN)
            & (F.date_add(start_date, within_days) <= report_date)
        )
        .groupBy(F.trunc(start_date, "month").alias("churn_month"))
        .agg(
            F.count("*").alias("churns"),
            F.count(days_to_winback).alias("won_back"),
            percent(F.count(days_to_winback), F.count("*"), 1).alias("won_back_pct"),
            ratio(F.sum(days_to_winback), F.count(days_to_winback), 1).alias(
                "avg_days_away"
            ),
        )
    )


def plan_mix_projection(
    subscriptions: DataFrame, months: int = 24, report_date: date = REPORT_DATE
) -> DataFrame:
    """Project the monthly plan mix of existing customers using a Markov chain.

    Each transition probability is the plan pair's observed share of all transitions from the source
    plan between consecutive month ends. Assumes no new customers.
    """
    plan_id = F.col("plan_id")
    next_plan_id = F.col("next_plan_id")
    counts = stage(
        month_end_plan_ranges(subscriptions, report_date)
        .withColumn("next_plan_id", F.lead(plan_id).over(customer_date_window()))
        .groupBy(plan_id, next_plan_id)
        .agg(
            F.count("*").alias("runs"),
            F.sum(F.col("last_month") - F.col("first_month")).alias("stays"),
        )
    )
    changes = counts.filter(next_plan_id.isNotNull()).select(
        plan_id, next_plan_id, "runs"
    )
    transitions = changes.union(counts.select(plan_id, plan_id, "stays")).toDF(
        "source", "target", "moves"
    )
    initial_mix = (
        counts.filter(next_plan_id.isNull())
        .select(plan_id, "runs")
        .toDF("state", "weight")
    )
    return project(transitions, initial_mix, months).select(
        F.col("step").alias("months_ahead"),
        F.col("state").alias("plan_id"),
        F.col("weight").alias("expected_customers"),
    )
