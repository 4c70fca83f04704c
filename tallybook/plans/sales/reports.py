"""Standard reports on cleaned sales data. Nulls form their own group and sort first."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions.dates import weekday_name
from tallybook.functions.segments import DEMOGRAPHICS, UNKNOWN
from tallybook.operators.averages import ratio_of_sums
from tallybook.operators.shares import pivot_share, share_of_total

# The two main platforms, as they appear in the source data.
RETAIL = "Retail"
SHOPIFY = "Shopify"


def week_day_names(sales_df: DataFrame) -> DataFrame:
    """Return the distinct weekday names of ``week_date``."""
    dates_df = sales_df.select("week_date").distinct()
    return dates_df.select(
        weekday_name(F.col("week_date")).alias("week_date_day")
    ).distinct()


def rows_by_year(sales_df: DataFrame, counted_in: str | None = None) -> DataFrame:
    """Count the rows with non-null ``transactions`` per year; the transactions are not summed.

    For pre-aggregated input, ``counted_in`` names the column that holds this row count.
    """
    row_count = F.sum(counted_in) if counted_in else F.count("transactions")
    # Downstream consumers depend on the misspelled column name.
    counts_df = sales_df.groupBy("calendar_year").agg(
        row_count.alias("transcations_count")
    )
    return counts_df.orderBy("calendar_year")


def sales_by_region_month(sales_df: DataFrame) -> DataFrame:
    """Sum sales by region and month of the year, across all years."""
    return (
        sales_df.groupBy("region", "month_number")
        .agg(F.sum("sales").alias("total_sales_amount"))
        .orderBy("region", "month_number")
    )


def rows_by_platform(sales_df: DataFrame) -> DataFrame:
    """Count the rows per platform; the transactions are not summed."""
    return sales_df.groupBy("platform").agg(
        F.count("*").alias("transactions_count_for_platform")
    )


def platform_share_by_month(sales_df: DataFrame) -> DataFrame:
    """Return the Retail and Shopify percentages of monthly sales across all platforms."""
    columns = {"retail_sales_percentage": RETAIL, "shopify_sales_percentage": SHOPIFY}
    return pivot_share(
        sales_df, ["calendar_year", "month_number"], "platform", columns, "sales"
    )


def demographic_share_by_year(sales_df: DataFrame) -> DataFrame:
    """Return each demographic's percentage of annual sales."""
    columns = {
        "couples_percentage": DEMOGRAPHICS["C"],
        "Families_percentage": DEMOGRAPHICS["F"],
        "unknown_percentage": UNKNOWN,
    }
    return pivot_share(sales_df, ["calendar_year"], "demographic", columns, "sales")


def retail_segment_contribution(
    sales_df: DataFrame, platform: str = RETAIL
) -> DataFrame:
    """Return the share of the platform's sales by age band and demographic, largest first."""
    platform_df = sales_df.filter(F.col("platform") == platform)
    return (
        share_of_total(platform_df, ["age_band", "demographic"], "sales", places=2)
        .orderBy(F.desc_nulls_last("share_pct"))
        .withColumnsRenamed(
            {
                "total": "total_retail_sales",
                "share_pct": "retail_sales_contribution_pct",
            }
        )
    )


def avg_transaction_size(sales_df: DataFrame) -> DataFrame:
    """Return total sales divided by total transactions per year and platform.

    Averaging the row-level ``avg_transaction`` would weight small and large slices equally.
    """
    return (
        ratio_of_sums(sales_df, ["calendar_year", "platform"], "sales", "transactions")
        .withColumnRenamed("ratio", "transaction_size")
        .orderBy("calendar_year")
    )
