"""Entry points that run the subscription analyses on a source directory with default settings."""

from pyspark.sql import DataFrame, SparkSession

from tallybook.plans.subscriptions import (
    churn_model,
    journeys,
    lifecycle,
    retention,
    revenue,
)
from tallybook.sources.readers import read_table, read_tables
from tallybook.sources.schemas import PLANS, SUBSCRIPTIONS


def customer_journey(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every customer's plan changes, with the plan's name and price."""
    return lifecycle.customer_journey(
        *read_tables(spark, source_dir, SUBSCRIPTIONS, PLANS)
    )


def customer_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the distinct customers who ever subscribed."""
    return lifecycle.customer_count(read_table(spark, source_dir, SUBSCRIPTIONS))


def trial_starts_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count trial starts per month."""
    return lifecycle.trial_starts_by_month(read_table(spark, source_dir, SUBSCRIPTIONS))


def plan_events_after_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count plan changes after the report year, by plan name."""
    return lifecycle.plan_events_after_year(
        *read_tables(spark, source_dir, SUBSCRIPTIONS, PLANS)
    )


def churn_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the customer count and the percentage who ever churned."""
    return lifecycle.churn_rate(read_table(spark, source_dir, SUBSCRIPTIONS))


def churn_after_trial(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count customers whose second plan is churn."""
    return lifecycle.churn_after_trial(
        *read_tables(spark, source_dir, SUBSCRIPTIONS, PLANS)
    )


def post_trial_plan_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count customers by their second plan."""
    return lifecycle.post_trial_plan_mix(
        *read_tables(spark, source_dir, SUBSCRIPTIONS, PLANS)
    )


def plan_mix_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count customers by their plan at the end of the report year."""
    return lifecycle.plan_mix_as_of(
        *read_tables(spark, source_dir, SUBSCRIPTIONS, PLANS)
    )


def annual_starts_in_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count annual plan starts in the report year."""
    return lifecycle.annual_starts_in_year(
        *read_tables(spark, source_dir, SUBSCRIPTIONS, PLANS)
    )


def monthly_to_annual_upgrades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count customers who upgraded from a monthly plan to the annual plan in the report year."""
    return lifecycle.monthly_to_annual_upgrades(
        read_table(spark, source_dir, SUBSCRIPTIONS)
    )


def trial_to_annual_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every pair of trial start and annual start per customer, with the gap in days."""
    return lifecycle.trial_to_annual_gaps(read_table(spark, source_dir, SUBSCRIPTIONS))


def avg_days_to_annual(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the mean number of days from trial to annual plan."""
    return lifecycle.avg_days_to_annual(read_table(spark, source_dir, SUBSCRIPTIONS))


def days_to_annual_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a histogram of days from trial to annual plan, in 30-day bins."""
    return lifecycle.days_to_annual_histogram(
        read_table(spark, source_dir, SUBSCRIPTIONS)
    )


def downgrades(spark: SparkSession, source_dir: str) -> DataFrame:
    """The downgrades from pro monthly to basic monthly in the report year."""
    return lifecycle.downgrades(read_table(spark, source_dir, SUBSCRIPTIONS))


def same_month_dropouts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count customers per month who started a trial and churned that month without converting."""
    return lifecycle.same_month_trial_churn(
        read_table(spark, source_dir, SUBSCRIPTIONS)
    )


def plan_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the transition count and mean days to transition per plan pair."""
    return journeys.plan_transitions(read_table(spark, source_dir, SUBSCRIPTIONS))


def journey_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count customers by their full sequence of plans."""
    return journeys.journey_paths(read_table(spark, source_dir, SUBSCRIPTIONS))


def journey_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the complete journeys of a deterministic 10% sample of customers."""
    return journeys.journey_sample(
        *read_tables(spark, source_dir, SUBSCRIPTIONS, PLANS)
    )


def plan_mix_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count customers on each plan at every month end."""
    return retention.plan_mix_by_month(
        *read_tables(spark, source_dir, SUBSCRIPTIONS, PLANS)
    )


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the share of each sign-up cohort on a paid plan at each subsequent month end."""
    return retention.cohort_retention(read_table(spark, source_dir, SUBSCRIPTIONS))


def churn_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate survival curves for paying customers, by first paid plan."""
    return retention.churn_survival(read_table(spark, source_dir, SUBSCRIPTIONS))


def winbacks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count churned customers who returned to a paid plan within 90 days, by churn month."""
    return retention.winbacks(read_table(spark, source_dir, SUBSCRIPTIONS))


def plan_mix_projection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Project the plan mix of existing customers over the next 24 months."""
    return retention.plan_mix_projection(read_table(spark, source_dir, SUBSCRIPTIONS))


def revenue_movements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return annual recurring revenue (ARR) and its movements per month."""
    return revenue.revenue_movements(
        *read_tables(spark, source_dir, SUBSCRIPTIONS, PLANS)
    )


def billing_schedule(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every payment due by the report date."""
    return revenue.billing_schedule(
        *read_tables(spark, source_dir, SUBSCRIPTIONS, PLANS)
    )


def revenue_recognition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return billed, earned and deferred revenue per plan and month."""
    return revenue.revenue_recognition(
        *read_tables(spark, source_dir, SUBSCRIPTIONS, PLANS)
    )


def cohort_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return cumulative revenue per customer for each monthly cohort of new paying customers."""
    return revenue.cohort_revenue(billing_schedule(spark, source_dir))


def churn_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each paying customer's predicted 90-day churn probability and observed label."""
    return churn_model.churn_predictions(read_table(spark, source_dir, SUBSCRIPTIONS))
