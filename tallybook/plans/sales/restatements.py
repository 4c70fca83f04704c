"""Analysis of duplicate and restated weekly sales. Expects raw rows with a parsed ``week_date``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.functions.arithmetic import percent
from tallybook.plans.sales.cleansing import SLICE_KEY

# Deduplication key: rows that share it are versions of the same record.
WEEK_SLICE_KEY = ("week_date", *SLICE_KEY)


def version() -> Column:
    """Return an ordering struct whose maximum is the latest version of a record.

    Versions are ordered by load time, then by sales and transactions, with nulls lowest.
    """
    return F.struct("loaded_at", "sales", "transactions")


def double_counting(parsed_df: DataFrame) -> DataFrame:
    """Return the sales overstatement per year caused by counting every version of a record."""
    weekly_df = parsed_df.groupBy(*WEEK_SLICE_KEY).agg(
        F.count("*").alias("versions"),
        F.sum("sales").alias("reported_sales"),
        F.max(version())["sales"].alias("latest_sales"),
    )
    reported = F.sum("reported_sales")
    latest = F.sum("latest_sales")
    return weekly_df.groupBy(F.year("week_date").alias("calendar_year")).agg(
        F.sum(F.col("versions") - 1).alias("superseded_rows"),
        reported.alias("reported_sales"),
        latest.alias("latest_sales"),
        percent(reported - latest, latest, 2).alias("overstated_pct"),
    )
