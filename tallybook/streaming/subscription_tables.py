"""Materialised subscription views whose results are independent of row arrival order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybook.operators.lookups import join_lookup
from tallybook.plans.subscriptions import codes
from tallybook.plans.subscriptions.history import filter_complete_subscriptions
from tallybook.sources.incremental import KeyedTable

# A trial counts as converted if a paid plan starts at most this many days after the trial starts.
CONVERSION_WINDOW_DAYS = 30


class CurrentPlans(KeyedTable):
    """The latest plan per customer by start date, with ties broken by the highest plan ID."""

    columns = (
        "customer_id bigint, plan_id bigint, start_date date, first_start_date date,"
        " ever_churned boolean"
    )
    keys = ("customer_id",)

    def customers(self, plans_df: DataFrame) -> DataFrame:
        """Return current plans. Names are joined on read, so renaming a plan needs no rewrite."""
        return join_lookup(self.read(), plans_df, "plan_id", "left").select(
            "customer_id",
            "plan_id",
            "plan_name",
            "start_date",
            "first_start_date",
            "ever_churned",
        )

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        """Aggregate a single batch to one row per customer."""
        derived_columns = {
            "first_start_date": F.col("start_date"),
            "ever_churned": F.col("plan_id") == codes.CHURN,
        }
        return self._one_per_customer(
            filter_complete_subscriptions(batch_df).withColumns(derived_columns)
        )

    def combine(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Merge existing rows with updates, using the same aggregation as within a batch."""
        return self._one_per_customer(existing_df.unionByName(updates_df))

    @staticmethod
    def _one_per_customer(df: DataFrame) -> DataFrame:
        latest_plan = F.max(F.struct("start_date", "plan_id"))
        return df.groupBy("customer_id").agg(
            latest_plan["plan_id"].alias("plan_id"),
            latest_plan["start_date"].alias("start_date"),
            F.min("first_start_date").alias("first_start_date"),
            F.bool_or("ever_churned").alias("ever_churned"),
        )


class TrialConversions(KeyedTable):
    """Trials matched to the first paid plan within the conversion window.

    The table has one row per customer and date on which a trial or paid plan started. Paid plan
    rows are retained because the matching trial may arrive in a later batch.
    """

    columns = (
        "customer_id bigint, start_date date, is_trial boolean, started_plan_id bigint,"
        " converted_on date, paid_plan_id bigint"
    )
    keys = ("customer_id",)

    def trials(self) -> DataFrame:
        """Return each trial with ``converted_on`` and ``paid_plan_id``, both null if unconverted."""
        trial_start = F.col("start_date").alias("trial_start")
        trials_df = self.read().filter("is_trial")
        return trials_df.select(
            "customer_id", trial_start, "converted_on", "paid_plan_id"
        )

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        """Aggregate a batch to a trial flag and highest paid plan ID per customer and start date."""
        plan_id = F.col("plan_id")
        derived_columns = {
            "is_trial": plan_id == codes.TRIAL,
            "started_plan_id": F.when(plan_id != codes.TRIAL, plan_id),
        }
        trial_or_paid_df = filter_complete_subscriptions(batch_df).filter(
            plan_id.isin(codes.TRIAL, *codes.PAID_PLANS)
        )
        return self._one_per_day(trial_or_paid_df.withColumns(derived_columns))

    def combine(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Merge existing rows with updates and recompute each trial's first paid plan."""
        conversion_window = (
            Window.partitionBy("customer_id")
            .orderBy(F.unix_date("start_date"))
            .rangeBetween(Window.currentRow, CONVERSION_WINDOW_DAYS)
        )
        paid_start = F.when(
            F.col("started_plan_id").isNotNull(),
            F.struct(
                F.col("start_date").alias("converted_on"),
                F.col("started_plan_id").alias("paid_plan_id"),
            ),
        )
        combined_df = existing_df.unionByName(
            updates_df, allowMissingColumns=True
        ).repartition("customer_id")
        return (
            self._one_per_day(combined_df)
            .withColumn(
                "conversion",
                F.when(F.col("is_trial"), F.min(paid_start).over(conversion_window)),
            )
            .select(
                "customer_id",
                "start_date",
                "is_trial",
                "started_plan_id",
                "conversion.*",
            )
        )

    @staticmethod
    def _one_per_day(df: DataFrame) -> DataFrame:
        return df.groupBy("customer_id", "start_date").agg(
            F.bool_or("is_trial").alias("is_trial"),
            F.max("started_plan_id").alias("started_plan_id"),
        )
