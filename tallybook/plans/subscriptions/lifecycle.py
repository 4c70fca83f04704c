"""Standard subscription reports.

These use the plan change log without deduplication, so duplicate rows are counted. Each customer's
rows are ordered by ``start_date`` and then ``plan_id``, nulls first.
"""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.functions.dates import is_in_year, month_label
from tallybook.operators.events import first_events, state_as_of
from tallybook.operators.lookups import join_lookup
from tallybook.operators.pairs import event_pairs, mean_pair_gap, pair_gap_histogram
from tallybook.operators.periods import period_activity
from tallybook.operators.shares import entity_share
from tallybook.plans.defaults import REPORT_YEAR, YEAR_END
from tallybook.plans.subscriptions import codes


def customer_journey(
    subscriptions: DataFrame, plans: DataFrame, max_customer_id: int | None = None
) -> DataFrame:
    """Return every change to a known plan, with the plan's name and price."""
    if max_customer_id is not None:
        subscriptions = subscriptions.filter(F.col("customer_id") <= max_customer_id)
    return join_lookup(subscriptions, plans, "plan_id").select(
        "customer_id", "plan_name", "price", "start_date"
    )


def customer_count(subscriptions: DataFrame) -> DataFrame:
    """Count the distinct customers who ever subscribed."""
    return subscriptions.agg(F.count_distinct("customer_id").alias("customer_count"))


def trial_starts_by_month(
    subscriptions: DataFrame, trial_id: int = codes.TRIAL
) -> DataFrame:
    """Count trial starts per month, omitting months with no trials."""
    return (
        subscriptions.filter(_is_on_plan(trial_id))
        .groupBy(F.trunc("start_date", "month").alias("month"))
        .agg(F.count("customer_id").alias("trial_starts"))
        .withColumn("month", month_label(F.col("month")))
    )


def plan_events_after_year(
    subscriptions: DataFrame, plans: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """Count plan changes after the end of ``year``, by plan name."""
    events_after_year = subscriptions.filter(F.col("start_date") > date(year, 12, 31))
    return (
        join_lookup(events_after_year, plans, "plan_id")
        .groupBy("plan_name")
        .agg(F.count("*").alias("count_of_events"))
    )


def churn_rate(subscriptions: DataFrame, churn_id: int = codes.CHURN) -> DataFrame:
    """Return the customer count and the percentage who ever churned, even if later reactivated."""
    return entity_share(
        subscriptions, "customer_id", _is_on_plan(churn_id), places=1
    ).select(
        F.col("population").alias("customer_count"),
        F.col("percent").alias("churned_customers_percent"),
    )


class InitialPlans(NamedTuple):
    """Each customer's first two plans, known plans first. Jobs can stage ``rows`` for reuse."""

    rows: DataFrame

    @classmethod
    def of(cls, subscriptions: DataFrame, plans: DataFrame) -> Self:
        """Build from the log. Unknown plans are kept, sorted last, so their customers count."""
        order_by = [F.desc_nulls_last("is_known"), "start_date", "plan_id"]
        ranked = first_events(
            _with_plan_names(subscriptions, plans), ["customer_id"], order_by, 2
        )
        return cls(ranked.select("customer_id", "position", "plan_name", "is_known"))

    def churn_after_trial(self, churn_name: str = codes.CHURN_PLAN_NAME) -> DataFrame:
        """See :func:`churn_after_trial`."""
        is_trial_churn = (F.col("position") == 2) & (F.col("plan_name") == churn_name)
        return entity_share(self.rows, "customer_id", is_trial_churn, places=0).select(
            F.col("entities").alias("churned_after_trial_customers"),
            F.col("percent").alias("percent_churn_after_trial"),
        )

    def post_trial_plan_mix(self) -> DataFrame:
        """See :func:`post_trial_plan_mix`."""
        known = self.rows.filter("is_known")
        return entity_share(
            known, "customer_id", F.col("position") == 2, by=["plan_name"]
        ).select(
            "plan_name",
            F.col("entities").alias("customer_count"),
            F.col("percent").alias("customer_percent"),
        )


def churn_after_trial(
    subscriptions: DataFrame, plans: DataFrame, churn_name: str = codes.CHURN_PLAN_NAME
) -> DataFrame:
    """Count customers whose second known plan is churn, with their percentage of all customers."""
    return InitialPlans.of(subscriptions, plans).churn_after_trial(churn_name)


def post_trial_plan_mix(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Count customers by their second known plan, which is normally the one after the trial.

    The denominator is all customers with a known plan, so percentages may sum to less than 100.
    """
    return InitialPlans.of(subscriptions, plans).post_trial_plan_mix()


def plan_mix_as_of(
    subscriptions: DataFrame, plans: DataFrame, as_of: date = YEAR_END
) -> DataFrame:
    """Count customers by their plan on ``as_of``, treating churn as a plan.

    Customers on an unknown plan are omitted from the output but included in the denominator.
    """
    latest = state_as_of(
        subscriptions, ["customer_id"], "start_date", as_of, tiebreak=["plan_id"]
    )
    current_plans = _with_plan_names(latest, plans)
    return entity_share(
        current_plans, "customer_id", F.col("is_known"), by=["plan_name"]
    ).select(
        "plan_name",
        F.col("entities").alias("customer_count"),
        F.col("percent").alias("percent_of_customers"),
    )


def annual_starts_in_year(
    subscriptions: DataFrame,
    plans: DataFrame,
    year: int = REPORT_YEAR,
    plan_name: str = codes.ANNUAL_PLAN_NAME,
) -> DataFrame:
    """Count annual plan starts in ``year``. A customer who starts it twice is counted twice."""
    starts = join_lookup(
        subscriptions.filter(is_in_year(F.col("start_date"), year)), plans, "plan_id"
    )
    return starts.filter(F.col("plan_name") == plan_name).agg(
        F.count("customer_id").alias("annual_upgrade_customers")
    )


def monthly_to_annual_upgrades(
    subscriptions: DataFrame,
    year: int = REPORT_YEAR,
    from_ids: Sequence[int] = codes.MONTHLY_PLANS,
    to_id: int = codes.PRO_ANNUAL,
) -> DataFrame:
    """Count customers who started the annual plan in ``year`` after any earlier monthly plan.

    Equivalently, their first monthly start precedes their last annual start of the year.
    """
    start_date = F.col("start_date")
    is_monthly = _is_on_plan(*from_ids)
    is_annual = _is_on_plan(to_id) & is_in_year(start_date, year)
    has_upgraded = F.min(F.when(is_monthly, start_date)) < F.max(
        F.when(is_annual, start_date)
    )
    return (
        subscriptions.filter(is_monthly | is_annual)
        .groupBy("customer_id")
        .agg(has_upgraded.alias("upgraded"))
        .filter("upgraded")
        .agg(F.count("customer_id").alias("annual_upgrade_customers"))
    )


def trial_to_annual_gaps(
    subscriptions: DataFrame, from_id: int = codes.TRIAL, to_id: int = codes.PRO_ANNUAL
) -> DataFrame:
    """Return every pair of trial start and annual start per customer, with the gap in days.

    An annual start before the trial gives a negative gap.
    """
    return event_pairs(
        subscriptions,
        "customer_id",
        "start_date",
        _is_on_plan(from_id),
        _is_on_plan(to_id),
    )


def avg_days_to_annual(
    subscriptions: DataFrame, from_id: int = codes.TRIAL, to_id: int = codes.PRO_ANNUAL
) -> DataFrame:
    """Return the mean of :func:`trial_to_annual_gaps`, including negative gaps."""
    return mean_pair_gap(
        subscriptions,
        "customer_id",
        "start_date",
        _is_on_plan(from_id),
        _is_on_plan(to_id),
    ).withColumnRenamed("mean_gap_days", "average_days_from_trial_to_annual")


def days_to_annual_histogram(
    subscriptions: DataFrame,
    from_id: int = codes.TRIAL,
    to_id: int = codes.PRO_ANNUAL,
    width: int = 30,
    upper: int = 360,
) -> DataFrame:
    """Return a histogram of :func:`trial_to_annual_gaps`. ``customer_count`` counts gaps."""
    return pair_gap_histogram(
        subscriptions,
        "customer_id",
        "start_date",
        _is_on_plan(from_id),
        _is_on_plan(to_id),
        width,
        upper,
    ).withColumnRenamed("frequency", "customer_count")


def downgrades(
    subscriptions: DataFrame,
    year: int = REPORT_YEAR,
    from_id: int = codes.PRO_MONTHLY,
    to_id: int = codes.BASIC_MONTHLY,
) -> DataFrame:
    """Each basic monthly start in ``year``, beside each of the customer's earlier pro starts."""
    is_downgrade = _is_on_plan(to_id) & is_in_year(F.col("start_date"), year)
    return event_pairs(
        subscriptions,
        "customer_id",
        "start_date",
        _is_on_plan(from_id),
        is_downgrade,
        ordered=True,
    ).select(
        "customer_id",
        F.col("first_date").alias("pro_monthly_start"),
        F.col("then_date").alias("basic_monthly_start"),
    )


def same_month_trial_churn(subscriptions: DataFrame) -> DataFrame:
    """Count customers per month with a trial start, a churn and no paid plan start that month."""
    counters = {
        "trials": _is_on_plan(codes.TRIAL),
        "churns": _is_on_plan(codes.CHURN),
        "paid_plans": _is_on_plan(*codes.PAID_PLANS),
    }
    condition = (
        (F.col("trials") > 0) & (F.col("churns") > 0) & (F.col("paid_plans") == 0)
    )
    monthly_churn = period_activity(
        subscriptions, "customer_id", "start_date", counters, condition
    )
    return monthly_churn.withColumnRenamed("entities", "customers")


def _is_on_plan(*plan_ids: int) -> Column:
    return F.col("plan_id").isin(*plan_ids)


def _with_plan_names(df: DataFrame, plans: DataFrame) -> DataFrame:
    """Left join to ``plans``, adding ``plan_name`` and ``is_known`` (true if matched, else null)."""
    plan_lookup = plans.select("plan_id", "plan_name", F.lit(True).alias("is_known"))
    return join_lookup(df, plan_lookup, "plan_id", "left")
