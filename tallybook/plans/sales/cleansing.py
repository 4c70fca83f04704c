"""Clean raw weekly sales for reporting by parsing date strings and decoding segment codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions.arithmetic import ratio
from tallybook.functions.dates import parse_dmy, sunday_week
from tallybook.functions.predicates import all_not_null
from tallybook.functions.segments import age_band, demographic

# The dimension columns that identify a slice of the business. Each slice reports once a week.
SLICE_KEY = ("region", "platform", "segment", "customer_type")

CLEAN_COLUMNS = (
    "week_date",
    "week_number",
    "month_number",
    "calendar_year",
    "segment",
    "age_band",
    "demographic",
    "avg_transaction",
    "region",
    "platform",
    "customer_type",
    "sales",
    "transactions",
)


def clean_weekly_sales(raw_df: DataFrame, strict: bool = False) -> DataFrame:
    """Parse ``week_date`` and apply :func:`enrich_sales`, keeping every row.

    An unparseable date becomes null, or fails the query if ``strict`` is set.
    """
    return enrich_sales(
        raw_df.withColumn("week_date", parse_dmy(F.col("week_date"), strict))
    )


def enrich_sales(parsed_df: DataFrame) -> DataFrame:
    """Add the calendar columns, the decoded segment and the sales per transaction."""
    return (
        decode_segments(_with_calendar_columns(parsed_df))
        .withColumn("avg_transaction", ratio(F.col("sales"), F.col("transactions"), 2))
        .select(*CLEAN_COLUMNS)
    )


def decode_segments(sales_df: DataFrame) -> DataFrame:
    """Add ``age_band`` and ``demographic`` columns derived from the ``segment`` code."""
    segment = F.col("segment")
    return sales_df.withColumns(
        {"age_band": age_band(segment), "demographic": demographic(segment)}
    )


def filter_dated_sales(raw_df: DataFrame) -> DataFrame:
    """Parse ``week_date`` and drop rows where it is null or unparseable."""
    return _parse_week_date(raw_df).filter(all_not_null("week_date"))


def weekly_totals(raw_df: DataFrame, *dimensions: str) -> DataFrame:
    """Sum sales and transactions by date string and ``dimensions``, then add calendar columns.

    Parsing a date costs several times as much as aggregating a row. Reports that only need sums
    get the same result from these totals as from the cleaned rows, and parse far fewer strings.
    ``reporting_rows`` counts the rows whose ``transactions`` is not null.
    """
    totals_df = raw_df.groupBy("week_date", *dimensions).agg(
        F.sum("sales").alias("sales"),
        F.sum("transactions").alias("transactions"),
        F.count("transactions").alias("reporting_rows"),
    )
    return _with_calendar_columns(_parse_week_date(totals_df))


def date_parsing_summary(raw_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return each distinct date string with its parsed date and row count, as a pre-build check."""
    return raw_df.groupBy("week_date").agg(
        parse_dmy(F.col("week_date"), strict).alias("parsed_date"),
        F.count("*").alias("row_count"),
    )


def week_calendar(raw_df: DataFrame) -> DataFrame:
    """Return the week number, month, year and row count for each distinct date, including null."""
    by_date = date_parsing_summary(raw_df).groupBy(
        F.col("parsed_date").alias("week_date")
    )
    return _with_calendar_columns(
        by_date.agg(F.sum("row_count").alias("row_count"))
    ).select("week_date", "week_number", "month_number", "calendar_year", "row_count")


def segment_codes(raw_df: DataFrame) -> DataFrame:
    """Return each distinct segment code with its age band, demographic and row count."""
    counts_df = raw_df.groupBy("segment").agg(F.count("*").alias("row_count"))
    return decode_segments(counts_df).select(
        "segment", "age_band", "demographic", "row_count"
    )


def _parse_week_date(raw_df: DataFrame) -> DataFrame:
    # Predicate pushdown inlines a regular expression into every downstream filter on its column,
    # so each string would be parsed several times. A generator (explode) is evaluated only once.
    return raw_df.withColumn(
        "week_date", F.explode(F.array(parse_dmy(F.col("week_date"))))
    )


def _with_calendar_columns(parsed_df: DataFrame) -> DataFrame:
    week_date = F.col("week_date")
    return parsed_df.withColumns(
        {
            "week_number": sunday_week(week_date),
            "month_number": F.month(week_date),
            "calendar_year": F.year(week_date),
        }
    )
