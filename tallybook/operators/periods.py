"""Per-period aggregations of each entity's events.

Rows are aggregated to one per entity and period before any window function runs, so each window
partition is bounded by the number of periods, however many events an entity has.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybook.functions.dates import (
    last_month_end,
    month_end,
    month_index,
    month_label,
)
from tallybook.functions.predicates import all_not_null


def period_activity(
    df: DataFrame,
    key: str,
    time: str,
    counters: Mapping[str, Column],
    predicate: Column,
) -> DataFrame:
    """Count the ``entities`` per ``month`` whose activity satisfies ``predicate``.

    Each counter counts an entity's rows in the month that match its condition, and ``predicate``
    references the counters by name. Months with no qualifying entity are omitted. Null times are
    grouped as one month; null keys are grouped as one entity, which is excluded from the count.
    """
    return (
        df.groupBy(key, F.trunc(time, "month").alias("_month"))
        .agg(
            *[F.count_if(condition).alias(name) for name, condition in counters.items()]
        )
        .filter(predicate)
        .groupBy("_month")
        .agg(F.count(key).alias("entities"))
        .select(month_label(F.col("_month")).alias("month"), "entities")
    )


def period_closing_balance(
    df: DataFrame, keys: Sequence[str], time: str, amount: Column
) -> DataFrame:
    """Return each entity's ``closing_balance`` at the ``end_of_month`` of each month it has rows.

    The balance is the running sum of non-null amounts, and is null until the first one. Null
    times are grouped as one month that sorts first.
    """
    window = Window.partitionBy(*keys).orderBy("end_of_month")
    return (
        df.groupBy(*keys, F.last_day(time).alias("end_of_month"))
        .agg(F.sum(amount).alias("_net"))
        .select(
            *keys, "end_of_month", F.sum("_net").over(window).alias("closing_balance")
        )
    )


def period_over_period(
    df: DataFrame, keys: Sequence[str], period: str, value: str
) -> DataFrame:
    """Add ``next_<period>`` and ``next_<value>`` from the entity's next observed period.

    ``df`` must have one row per entity and period. Each entity's last period is dropped, as are
    rows with a null key or period.
    """
    window = Window.partitionBy(*keys).orderBy(period)
    return (
        df.filter(all_not_null(*keys, period))
        .withColumns(
            {f"next_{name}": F.lead(name).over(window) for name in (period, value)}
        )
        .filter(all_not_null(f"next_{period}"))
    )


def forward_fill_months(
    df: DataFrame, keys: Sequence[str], period: str, through: date
) -> DataFrame:
    """Forward-fill inactive months, up to the last month end on or before ``through``.

    ``df`` must have one row per entity and active month, with ``period`` as that month's last day.
    """
    cutoff = F.lit(last_month_end(through))
    next_active = F.lead(period).over(Window.partitionBy(*keys).orderBy(period))
    return (
        df.filter(F.col(period) <= cutoff)
        .withColumn(
            "_until", F.coalesce(month_index(next_active) - 1, month_index(cutoff))
        )
        .withColumn(
            "_month", F.explode(F.sequence(month_index(F.col(period)), "_until"))
        )
        .withColumn(period, month_end(F.col("_month")))
        .drop("_until", "_month")
    )


def find_missing_periods(
    df: DataFrame, keys: Sequence[str], period: Column
) -> DataFrame:
    """Return the ``first`` and ``last`` period of each gap between an entity's observed periods.

    ``period`` must be a non-null, consecutive integer index. Periods are packed into 64-bit
    bitmaps before the shuffle, and those with both adjacent bits set are never unpacked.
    """
    bitmap, bit = F.col("_present"), F.col("_bit")
    interior_mask = F.shiftleft(bitmap, 1).bitwiseAND(F.shiftrightunsigned(bitmap, 1))
    next_period = F.lead("_period").over(Window.partitionBy(*keys).orderBy("_period"))
    period_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod("_period", F.lit(64))
    )
    return (
        df.select(*keys, period.cast("int").alias("_period"))
        .groupBy(*keys, F.shiftright("_period", 6).alias("_word"))
        .agg(F.bit_or(period_mask).alias("_present"))
        .withColumn("_bit", F.explode(F.sequence(F.lit(0), F.lit(63))))
        .filter(F.getbit(bitmap.bitwiseAND(F.bitwise_not(interior_mask)), bit) == 1)
        .withColumn("_period", F.col("_word") * 64 + bit)
        .withColumns({"first": F.col("_period") + 1, "last": next_period - 1})
        # Drop false gaps, where the next period is present but was not unpacked.
        .filter(F.getbit(F.shiftrightunsigned(bitmap, 1), bit) == 0)
        .filter(F.col("first") <= F.col("last"))
        .select(*keys, "first", "last")
    )
