"""Validate incoming weekly sales before loading."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions.dates import parse_dmy
from tallybook.sources.csv_files import MALFORMED_RECORD
from tallybook.sources.quarantine import ACCEPTED


def validate_deliveries(raw_df: DataFrame) -> DataFrame:
    """Return every CSV row unchanged, with a ``status`` column naming its first validation error.

    The errors are ``malformed`` (does not match the schema), ``bad_date``, ``no_region`` and
    ``bad_measure`` (null or negative). Valid rows have the status ``accepted``.
    """
    status = (
        F.when(F.col(MALFORMED_RECORD).isNotNull(), "malformed")
        .when(parse_dmy(F.col("week_date")).isNull(), "bad_date")
        .when(F.col("region").isNull() | (F.col("region") == ""), "no_region")
        .when((F.col("transactions") >= 0) & (F.col("sales") >= 0), ACCEPTED)
        .otherwise("bad_measure")
    )
    return raw_df.withColumn("status", status)
