"""Entry points that run the sales analyses with default settings on a source table directory."""

from pyspark.sql import DataFrame, SparkSession

from tallybook.plans.sales import (
    cleansing,
    forecast,
    reports,
    restatements,
    territories,
    trends,
)
from tallybook.sources.readers import read_table
from tallybook.sources.schemas import WEEKLY_SALES


def date_spellings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each distinct date string with its parsed date and row count."""
    return cleansing.date_parsing_summary(read_table(spark, source_dir, WEEKLY_SALES))


def week_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the week number, month and year of each distinct date."""
    return cleansing.week_calendar(read_table(spark, source_dir, WEEKLY_SALES))


def segment_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each distinct segment code with its age band, demographic and row count."""
    return cleansing.segment_codes(read_table(spark, source_dir, WEEKLY_SALES))


def week_day_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the distinct weekday names of ``week_date``."""
    return reports.week_day_names(_totals(spark, source_dir))


def rows_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the rows with non-null ``transactions`` per year."""
    return reports.rows_by_year(_totals(spark, source_dir), counted_in="reporting_rows")


def sales_by_region_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum sales by region and month of the year."""
    return reports.sales_by_region_month(_totals(spark, source_dir, "region"))


def rows_by_platform(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the rows per platform."""
    return reports.rows_by_platform(_read_clean_sales(spark, source_dir))


def platform_share_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the Retail and Shopify percentages of monthly sales."""
    return reports.platform_share_by_month(_totals(spark, source_dir, "platform"))


def demographic_share_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each demographic's percentage of annual sales."""
    totals_df = cleansing.decode_segments(_totals(spark, source_dir, "segment"))
    return reports.demographic_share_by_year(totals_df)


def retail_segment_contribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the share of retail sales by age band and demographic."""
    return reports.retail_segment_contribution(_read_clean_sales(spark, source_dir))


def avg_transaction_size(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the average transaction size per year and platform."""
    return reports.avg_transaction_size(_totals(spark, source_dir, "platform"))


def missing_weeks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the gaps in each slice's weekly time series."""
    return trends.missing_weeks(_read_dated_sales(spark, source_dir))


def pre_post_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare sales in the twelve weeks before and after the product range change."""
    return trends.before_and_after(_read_dated_sales(spark, source_dir))


def sales_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decompose the sales change around the new product range into volume and basket effects."""
    return trends.change_bridge(_read_dated_sales(spark, source_dir))


def year_over_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return weekly sales per region with year-to-date totals and year-over-year growth."""
    return trends.year_over_year(_totals(spark, source_dir, "region"))


def subtotals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate sales by year, region, platform and customer type, with all subtotals."""
    return trends.subtotals(
        _totals(spark, source_dir, "region", "platform", "customer_type")
    )


def customer_type_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the percentage of sales to existing, new and guest customers per region."""
    return territories.customer_type_mix(_read_clean_sales(spark, source_dir))


def basket_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the average transaction size per region and customer type."""
    return territories.basket_sizes(_read_clean_sales(spark, source_dir))


def cumulative_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each region's cumulative sales at every month end."""
    return territories.cumulative_sales(_totals(spark, source_dir, "region"))


def slice_averages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the average weekly sales, weekly transactions and transaction size per slice."""
    return territories.slice_averages(_read_clean_sales(spark, source_dir))


def overall_slice_averages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average the per-slice mean weekly sales and row counts across all slices."""
    return territories.typical_slice(_read_clean_sales(spark, source_dir))


def sales_overstatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the sales overstatement per year caused by duplicate and restated rows."""
    return restatements.double_counting(_read_dated_sales(spark, source_dir))


def weekly_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return thirteen weeks of forecast and actual sales per region and platform."""
    return forecast.weekly_forecast(_totals(spark, source_dir, "region", "platform"))


def _read_clean_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleansing.clean_weekly_sales(read_table(spark, source_dir, WEEKLY_SALES))


def _read_dated_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleansing.filter_dated_sales(read_table(spark, source_dir, WEEKLY_SALES))


def _totals(spark: SparkSession, source_dir: str, *dimensions: str) -> DataFrame:
    return cleansing.weekly_totals(
        read_table(spark, source_dir, WEEKLY_SALES), *dimensions
    )
