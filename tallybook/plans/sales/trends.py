"""Sales over time and across dimensions. Expects rows with a parsed ``week_date``."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybook.functions.arithmetic import percent, ratio, sum_where, to_wide_decimal
from tallybook.functions.dates import week_index, week_start
from tallybook.functions.predicates import all_not_null
from tallybook.operators.periods import find_missing_periods
from tallybook.plans.sales.cleansing import SLICE_KEY

# The Monday on which the product range changed.
PRODUCT_RANGE_CHANGE_DATE = date(2020, 9, 7)

SUBTOTAL_DIMENSIONS = ("calendar_year", "region", "platform", "customer_type")

# The label of the grand total row.
_ALL = "all"


def missing_weeks(sales_df: DataFrame) -> DataFrame:
    """Return one row per gap of consecutive missing weeks between a slice's reported weeks."""
    dated_df = sales_df.filter(all_not_null("week_date"))
    return find_missing_periods(
        dated_df, SLICE_KEY, week_index(F.col("week_date"))
    ).select(
        *SLICE_KEY,
        week_start(F.col("first")).alias("first_missing_week"),
        week_start(F.col("last")).alias("last_missing_week"),
        (F.col("last") - F.col("first") + 1).alias("missing_weeks"),
    )


def before_and_after(
    sales_df: DataFrame,
    change_date: date = PRODUCT_RANGE_CHANGE_DATE,
    weeks: int = 12,
    dimensions: Sequence[str] = SLICE_KEY,
) -> DataFrame:
    """Compare sales in the ``weeks`` before ``change_date`` with the ``weeks`` starting on it.

    Returns one row per value of each dimension, and always a grand total with dimension ``all``.
    """
    dimension_values = {_ALL: F.lit(None)} | {name: F.col(name) for name in dimensions}
    breakdowns = [
        F.struct(
            F.lit(name).alias("dimension"),
            value.cast("string").alias("dimension_value"),
        )
        for name, value in dimension_values.items()
    ]
    # A placeholder row with null sales guarantees a grand total even if both periods are empty.
    single_row_df = sales_df.sparkSession.range(1, numPartitions=1)
    placeholder_df = single_row_df.select(F.lit(_ALL).alias("dimension"))
    sales = F.col("sales")
    is_after = F.col("is_after")
    return (
        _filter_comparison_periods(sales_df, change_date, weeks)
        .select(F.inline(F.array(*breakdowns)), is_after, sales)
        .unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("dimension", "dimension_value")
        .agg(
            sum_where(~is_after, sales).alias("sales_before"),
            sum_where(is_after, sales).alias("sales_after"),
        )
        .withColumn("sales_change", F.col("sales_after") - F.col("sales_before"))
        .withColumn(
            "change_pct", percent(F.col("sales_change"), F.col("sales_before"), 2)
        )
    )


def change_bridge(
    sales_df: DataFrame, change_date: date = PRODUCT_RANGE_CHANGE_DATE, weeks: int = 12
) -> DataFrame:
    """Decompose the sales change between :func:`before_and_after` periods, per region and platform.

    ``volume_effect`` is the change in transaction count times the earlier average transaction size,
    and ``basket_effect`` is the remainder. Both are null if the earlier period has no transactions.
    Rows with null ``sales`` or ``transactions`` are excluded.
    """
    sales = F.col("sales")
    transactions = F.col("transactions")
    is_after = F.col("is_after")
    sales_before = F.col("sales_before")
    sales_after = F.col("sales_after")
    count_before = F.col("count_before")
    count_change = to_wide_decimal(F.col("count_after") - count_before)
    return (
        _filter_comparison_periods(
            sales_df.filter(all_not_null("sales", "transactions")), change_date, weeks
        )
        .groupBy("region", "platform")
        .agg(
            sum_where(~is_after, sales).alias("sales_before"),
            sum_where(is_after, sales).alias("sales_after"),
            sum_where(~is_after, transactions).alias("count_before"),
            sum_where(is_after, transactions).alias("count_after"),
        )
        .withColumn(
            "volume_effect", ratio(count_change * sales_before, count_before, 0)
        )
        .withColumn(
            "basket_effect", sales_after - sales_before - F.col("volume_effect")
        )
        .drop("count_before", "count_after")
    )


def year_over_year(sales_df: DataFrame) -> DataFrame:
    """Return weekly sales per region with year-to-date totals and year-over-year growth."""
    # Encode the week as YYYYWW, so the same week of the prior year is at an offset of exactly -100.
    year_week = F.col("calendar_year") * 100 + F.col("week_number")
    prior_year_window = (
        Window.partitionBy("region").orderBy(year_week).rangeBetween(-100, -100)
    )
    ytd_window = Window.partitionBy("region", "calendar_year").orderBy("week_number")
    week_sales = F.col("week_sales")
    prior_year_sales = F.col("prior_year_sales")
    return (
        sales_df.filter(all_not_null("week_date", "sales"))
        .groupBy("region", "calendar_year", "week_number")
        .agg(F.sum("sales").alias("week_sales"))
        .withColumn("prior_year_sales", F.sum(week_sales).over(prior_year_window))
        .select(
            "region",
            "calendar_year",
            "week_number",
            week_sales,
            F.sum(week_sales).over(ytd_window).alias("year_to_date_sales"),
            prior_year_sales,
            percent(week_sales - prior_year_sales, prior_year_sales, 2).alias(
                "growth_pct"
            ),
        )
    )


def subtotals(
    sales_df: DataFrame, dimensions: Sequence[str] = SUBTOTAL_DIMENSIONS
) -> DataFrame:
    """Return sales, transactions and transaction size for every grouping set of ``dimensions``.

    ``grouped_by`` names a row's grouping set, which distinguishes subtotal nulls from null values.
    The input is pre-aggregated because the cube expands each row once per grouping set.
    """
    aggregated_df = sales_df.groupBy(*dimensions).agg(
        F.sum("sales").alias("sales"), F.sum("transactions").alias("transactions")
    )
    grouping_set = F.concat_ws(
        ",", *[F.when(F.grouping(name) == 0, name) for name in dimensions]
    )
    total_sales = F.col("total_sales")
    total_transactions = F.col("total_transactions")
    return (
        aggregated_df.cube(*dimensions)
        .agg(
            F.when(grouping_set == "", _ALL)
            .otherwise(grouping_set)
            .alias("grouped_by"),
            F.sum("sales").alias("total_sales"),
            F.sum("transactions").alias("total_transactions"),
        )
        .select(
            "grouped_by",
            *dimensions,
            total_sales,
            total_transactions,
            ratio(total_sales, total_transactions, 0).alias("transaction_size"),
        )
    )


def _filter_comparison_periods(
    sales_df: DataFrame, change_date: date, weeks: int
) -> DataFrame:
    """Filter to the ``weeks`` on either side of ``change_date`` and add an ``is_after`` flag."""
    week_date = F.col("week_date")
    period_length = timedelta(weeks=weeks)
    periods_df = sales_df.filter(
        (week_date >= change_date - period_length)
        & (week_date < change_date + period_length)
    )
    return periods_df.withColumn("is_after", week_date >= change_date)
