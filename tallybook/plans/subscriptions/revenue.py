"""Revenue and billing analyses derived from plan history."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybook.functions.arithmetic import (
    ratio,
    sum_where,
    integer_divide,
    to_wide_decimal,
)
from tallybook.functions.dates import (
    last_month_end,
    month_end,
    month_index,
    month_start,
)
from tallybook.operators.lookups import join_lookup
from tallybook.operators.periods import forward_fill_months
from tallybook.plans.defaults import REPORT_DATE
from tallybook.plans.subscriptions import codes
from tallybook.plans.subscriptions.history import (
    customer_date_window,
    month_end_plan_ranges,
    plan_changes,
)

_MONEY_TYPE = "decimal(20,2)"


def revenue_movements(
    subscriptions: DataFrame, plans: DataFrame, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return annual recurring revenue (ARR) at each month end, with month-over-month movements.

    A change in a customer's ARR is classified as ``started`` (from zero), ``lost`` (to zero),
    ``expanded`` or ``contracted``. The four signed amounts sum to the change in
    ``recurring_revenue``.
    """
    payments_per_year = integer_divide(F.lit(12), _months_per_payment())
    plan_arr = plans.select(
        "plan_id", (F.col("price") * payments_per_year).alias("value")
    )
    arr = F.col("value")
    prev_arr = F.col("value_before")
    customers = F.col("customers")
    arr_ranges = (
        join_lookup(
            month_end_plan_ranges(subscriptions, report_date),
            plan_arr,
            "plan_id",
            "left",
        )
        .withColumn("value", F.coalesce(arr, F.lit(0)).cast("decimal(14,2)"))
        .withColumn("value_before", F.lag(arr, default=0).over(customer_date_window()))
        .groupBy("first_month", "last_month", arr, prev_arr)
        .agg(F.count("*").alias("customers"))
    )
    movement_conditions = {
        "started": prev_arr == 0,
        "expanded": (prev_arr != 0) & (arr != 0) & (arr > prev_arr),
        "contracted": (prev_arr != 0) & (arr != 0) & (arr < prev_arr),
        "lost": arr == 0,
    }
    is_first_month = F.col("month") == F.col("first_month")
    return (
        arr_ranges.withColumn(
            "month", F.explode(F.sequence("first_month", "last_month"))
        )
        .groupBy(month_end(F.col("month")).alias("end_of_month"))
        .agg(
            *[
                sum_where(is_first_month & condition, (arr - prev_arr) * customers)
                .cast(_MONEY_TYPE)
                .alias(name)
                for name, condition in movement_conditions.items()
            ],
            F.sum(arr * customers).cast(_MONEY_TYPE).alias("recurring_revenue"),
        )
    )


def billing_schedule(
    subscriptions: DataFrame, plans: DataFrame, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return every payment due by ``report_date``, numbered per customer.

    A paid plan is billed in full on its start date and on the same day of each later billing month
    (or the last day of a shorter month), until the customer's next plan change.
    """
    return _generate_payments(subscriptions, plans, report_date).drop("next_due")


def revenue_recognition(
    subscriptions: DataFrame, plans: DataFrame, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return ``billed``, ``earned`` and ``deferred`` revenue per plan and month end.

    Each :func:`billing_schedule` payment is recognised on a straight-line basis over the days until
    the next due date, rounded down to whole cents, even if the customer leaves earlier. Each plan
    has a row for every complete month from its first payment through ``report_date``.
    """
    cutoff = last_month_end(report_date)
    payment_month = month_index(F.col("payment_date"))
    month = F.col("month")
    cents = F.col("cents")
    days = F.datediff("next_due", "payment_date")
    days_elapsed = F.least(F.datediff(month_end(month), "payment_date") + 1, days)
    deferred = cents - integer_divide(
        cents * days_elapsed - F.pmod(cents * days_elapsed, days), days
    )

    def sum_as_money(cents_per_payment: Column) -> Column:
        return (F.sum(to_wide_decimal(cents_per_payment) * F.col("count")) / 100).cast(
            _MONEY_TYPE
        )

    # Aggregate identical payments first, then explode by month until they are fully recognised.
    active_months = (
        _generate_payments(subscriptions, plans, cutoff)
        .withColumn("cents", (F.coalesce("amount", F.lit(0)) * 100).cast("bigint"))
        .groupBy("plan_id", "payment_date", "next_due", cents)
        .count()
        .withColumn(
            "month",
            F.explode(F.sequence(payment_month, month_index(F.col("next_due")))),
        )
        .groupBy("plan_id", month_end(month).alias("end_of_month"))
        .agg(
            sum_as_money(F.when(month == payment_month, cents).otherwise(0)).alias(
                "billed"
            ),
            sum_as_money(deferred).alias("deferred"),
        )
        .withColumn("active_until", F.col("end_of_month"))
    )
    plan_window = Window.partitionBy("plan_id").orderBy("end_of_month")
    prev_deferred = F.lag("deferred", default=0).over(plan_window)
    billed = F.when(
        F.col("end_of_month") == F.col("active_until"), F.col("billed")
    ).otherwise(0)
    return forward_fill_months(
        active_months, ["plan_id"], "end_of_month", cutoff
    ).select(
        "plan_id",
        "end_of_month",
        billed.cast(_MONEY_TYPE).alias("billed"),
        (prev_deferred + billed - F.col("deferred")).cast(_MONEY_TYPE).alias("earned"),
        "deferred",
    )


def cohort_revenue(payments: DataFrame, report_date: date = REPORT_DATE) -> DataFrame:
    """Return monthly revenue per cohort, grouping customers by the month of their first payment.

    ``payments`` is a :func:`billing_schedule`. ``value_per_customer`` is cumulative revenue divided
    by cohort size, which is the break-even customer acquisition cost. Each cohort has a row for
    every month through the month of ``report_date``, including months with no payments.
    """
    payment_month = month_index(F.col("payment_date"))
    cohort_window = Window.partitionBy("cohort").orderBy("paid_in")
    end_month = F.coalesce(
        F.lead("paid_in").over(cohort_window) - 1, month_index(F.lit(report_date))
    )
    revenue = F.when(F.col("month") == F.col("paid_in"), F.col("revenue")).otherwise(0)
    return (
        payments.filter(F.col("payment_date") <= report_date)
        .withColumn(
            "cohort", F.min(payment_month).over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort", payment_month.alias("paid_in"))
        .agg(
            F.count_if(F.col("payment_number") == 1).alias("newcomers"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast(_MONEY_TYPE).alias("revenue"),
        )
        .withColumn("cohort_size", F.sum("newcomers").over(cohort_window))
        .withColumn("revenue_to_date", F.sum("revenue").over(cohort_window))
        .withColumn("until", end_month)
        .withColumn("month", F.explode(F.sequence("paid_in", "until")))
        .select(
            month_start(F.col("cohort")).alias("cohort_month"),
            (F.col("month") - F.col("cohort")).alias("months_since"),
            "cohort_size",
            revenue.cast(_MONEY_TYPE).alias("revenue"),
            ratio(F.col("revenue_to_date"), F.col("cohort_size"), 2).alias(
                "value_per_customer"
            ),
        )
    )


def _generate_payments(
    subscriptions: DataFrame, plans: DataFrame, report_date: date
) -> DataFrame:
    """Generate the billing schedule with ``next_due``, the next due date if the plan continues."""
    window = customer_date_window()
    start_date = F.col("start_date")
    end_date = F.col("last_day")
    cycle_months = F.col("cycle")
    month_diff = month_index(end_date) - month_index(start_date)
    whole_months = month_diff - (F.add_months(start_date, month_diff) > end_date).cast(
        "int"
    )
    prior_payments = F.sum("payments").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    periods = (
        plan_changes(subscriptions.filter(start_date <= report_date))
        .withColumn("next_start", F.lead(start_date).over(window))
        .withColumn(
            "last_day", F.coalesce(F.date_sub("next_start", 1), F.lit(report_date))
        )
        .withColumn("cycle", _months_per_payment())
        .filter(cycle_months.isNotNull())
        .withColumn(
            "payments", (integer_divide(whole_months, cycle_months) + 1).cast("int")
        )
        .withColumn(
            "earlier_payments", F.coalesce(prior_payments, F.lit(0)).cast("int")
        )
    )
    return (
        join_lookup(periods, plans, "plan_id", "left")
        .withColumn("payment", F.explode(F.sequence(F.lit(1), "payments")))
        .select(
            "customer_id",
            F.add_months(start_date, (F.col("payment") - 1) * cycle_months).alias(
                "payment_date"
            ),
            "plan_id",
            F.col("price").alias("amount"),
            (F.col("earlier_payments") + F.col("payment")).alias("payment_number"),
            F.add_months(start_date, F.col("payment") * cycle_months).alias("next_due"),
        )
    )


def _months_per_payment() -> Column:
    """Return the billing cycle length in months, or null for plans that are never billed."""
    plan_id = F.col("plan_id")
    return F.when(plan_id.isin(*codes.MONTHLY_PLANS), 1).when(
        plan_id == codes.PRO_ANNUAL, 12
    )
