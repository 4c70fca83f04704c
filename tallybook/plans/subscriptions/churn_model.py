"""Logistic regression model that predicts churn for paying customers.

The model is trained on customer snapshots whose labels were already known at the cutoff, and scores
the snapshot at the cutoff. Rows after the cutoff are only used to derive evaluation labels.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.functions.arithmetic import sum_where
from tallybook.plans.defaults import YEAR_END
from tallybook.plans.subscriptions import codes
from tallybook.plans.subscriptions.history import plan_changes
from tallybook.sources.scratch import stage

# Customer features as of a snapshot. All are low-cardinality, so any number of customers
# aggregates to a few thousand profiles, which are used as weighted training rows.
_PROFILE_COLUMNS = (
    "plan_id",
    "months_on_plan",
    "renewal_due",
    "earlier_churns",
    "earlier_paid_plans",
)

# Caps for the count features. Larger values are clipped to the cap.
_MAX_PRIOR_EVENTS = 3
_MAX_MONTHS_ON_PLAN = 24

_RIDGE_PENALTY = 0.001


def churn_predictions(
    subscriptions: DataFrame, cutoff: date = YEAR_END, horizon_days: int = 90
) -> DataFrame:
    """Predict churn within the horizon for each customer on a paid plan at ``cutoff``.

    ``churn_probability`` uses no data after the cutoff. ``churned`` is the observed label. The
    model is trained on the full history, using snapshots one horizon apart. Features are capped at
    three prior churns, three prior paid plans and 24 months on the plan.
    """
    scored_customer_id = F.when(F.col("snapshot") == cutoff, F.col("customer_id"))
    profiles = stage(
        build_labelled_snapshots(subscriptions, cutoff, horizon_days)
        .groupBy(scored_customer_id.alias("customer_id"), *_PROFILE_COLUMNS, "churned")
        .agg(F.count("*").alias("weight"))
    )
    probability = _fit_churn_model(profiles.filter(F.col("customer_id").isNull()))
    return profiles.filter(F.col("customer_id").isNotNull()).select(
        "customer_id", "plan_id", "churned", probability.alias("churn_probability")
    )


def build_labelled_snapshots(
    subscriptions: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Build the features and churn label for each paying customer on each ``snapshot`` date.

    Snapshots are taken at the cutoff and at every multiple of ``horizon_days`` before it.
    """
    plan_id = F.col("plan_id")
    age_days = F.col("age_days")
    is_observed = age_days >= 0
    is_churn = plan_id == codes.CHURN
    is_paid = plan_id.isin(*codes.PAID_PLANS)
    days_on_plan = F.col("days_on_plan")
    max_events = F.lit(_MAX_PRIOR_EVENTS)
    # A plan change affects the features of later snapshots and the label of the preceding one.
    max_horizons = (
        F.floor(F.datediff(F.lit(cutoff), "start_date") / horizon_days).cast("int") + 1
    )
    return (
        plan_changes(subscriptions)
        .filter(max_horizons >= 0)
        .withColumn("horizons_back", F.explode(F.sequence(F.lit(0), max_horizons)))
        .withColumn(
            "snapshot", F.date_sub(F.lit(cutoff), F.col("horizons_back") * horizon_days)
        )
        .withColumn("age_days", F.datediff("snapshot", "start_date"))
        .groupBy("customer_id", "snapshot")
        .agg(
            F.min_by(plan_id, F.when(is_observed, age_days)).alias("plan_id"),
            F.min(F.when(is_observed, age_days)).alias("days_on_plan"),
            F.least(F.count_if(is_observed & is_churn), max_events).alias(
                "earlier_churns"
            ),
            F.least(F.count_if(is_observed & is_paid) - 1, max_events).alias(
                "earlier_paid_plans"
            ),
            F.bool_or(~is_observed & is_churn).alias("churned"),
        )
        .filter(is_paid)
        .withColumn(
            "months_on_plan",
            F.least(F.floor(days_on_plan / 30), F.lit(_MAX_MONTHS_ON_PLAN)),
        )
        .withColumn(
            "renewal_due",
            (plan_id == codes.PRO_ANNUAL) & (days_on_plan % 365 + horizon_days >= 365),
        )
        .select("customer_id", "snapshot", *_PROFILE_COLUMNS, "churned")
    )


def _build_features() -> list[Column]:
    plan_id = F.col("plan_id")
    features = [
        plan_id == codes.BASIC_MONTHLY,
        plan_id == codes.PRO_MONTHLY,
        F.when(plan_id.isin(*codes.MONTHLY_PLANS), F.log1p("months_on_plan")).otherwise(
            0
        ),
        F.col("renewal_due"),
        F.col("earlier_churns"),
        F.col("earlier_paid_plans"),
    ]
    return [feature.cast("double") for feature in features]


def _fit_churn_model(profiles: DataFrame) -> Column:
    """Fit the model and return the churn probability as an expression over the profile columns."""
    weight = F.col("weight")
    counts = [
        sum_where(condition, weight) for condition in (F.lit(True), F.col("churned"))
    ]
    total_count, churn_count = profiles.agg(*counts).first()
    if churn_count in (0, total_count):
        # A classifier needs both classes, so fall back to the Laplace-smoothed churn rate.
        return F.lit((churn_count + 1) / (total_count + 2))

    features = _build_features()
    # Sort the training rows so that the same profiles produce exactly the same coefficients.
    training_data = profiles.orderBy(*_PROFILE_COLUMNS, "churned").select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col("churned").cast("double").alias("label"),
        weight,
    )
    model = LogisticRegression(weightCol="weight", regParam=_RIDGE_PENALTY).fit(
        training_data
    )
    terms = (
        col * float(coef)
        for col, coef in zip(features, model.coefficients, strict=True)
    )
    return 1 / (1 + F.exp(-sum(terms, start=F.lit(model.intercept))))
