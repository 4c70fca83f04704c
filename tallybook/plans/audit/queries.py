"""Entry points that run the audits on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from tallybook.plans.audit import quality, timeliness
from tallybook.sources import schemas
from tallybook.sources.readers import read_table


def source_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the incomplete, duplicate and orphaned rows in each fact table."""
    return quality.source_quality(
        subscriptions=read_table(spark, source_dir, schemas.SUBSCRIPTIONS),
        plans=read_table(spark, source_dir, schemas.PLANS),
        nodes=read_table(spark, source_dir, schemas.CUSTOMER_NODES),
        regions=read_table(spark, source_dir, schemas.REGIONS),
        transactions=read_table(spark, source_dir, schemas.TRANSACTIONS),
        weekly_sales=read_table(spark, source_dir, schemas.WEEKLY_SALES),
    )


def load_delays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute load delay percentiles, in days, for each loaded table."""
    return timeliness.load_delays(
        subscriptions=read_table(spark, source_dir, schemas.SUBSCRIPTIONS),
        transactions=read_table(spark, source_dir, schemas.TRANSACTIONS),
        weekly_sales=read_table(spark, source_dir, schemas.WEEKLY_SALES),
    )
