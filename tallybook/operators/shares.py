"""Percent-of-total aggregations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallybook.functions.arithmetic import percent, to_wide_decimal


def entity_share(
    df: DataFrame, key: str, cohort: Column, by: Sequence[str] = (), places: int = 1
) -> DataFrame:
    """Count the entities with a row matching ``cohort``, and their share of all entities in ``df``.

    Returns the ``by`` columns, ``entities``, ``population`` and ``percent``, computed in a single
    pass. There is one row per group with a matching row, or exactly one row if ``by`` is empty.
    Null keys are excluded from all counts.
    """
    sizes = _group_sizes(df, key, cohort, by) if by else _cohort_size(df, key, cohort)
    return sizes.withColumn(
        "percent", percent(F.col("entities"), F.col("population"), places)
    )


def pivot_share(
    df: DataFrame,
    by: Sequence[str],
    category: str,
    columns: Mapping[str, object],
    measure: str,
    places: int = 2,
) -> DataFrame:
    """Pivot each listed category into a column with its percentage of the group's ``measure``.

    ``columns`` maps each output column to its category. Unlisted categories still count towards
    the total, and a listed category with no values yields null.
    """
    total = F.sum(measure)
    subtotals = {
        name: F.sum(F.when(F.col(category) == value, F.col(measure)))
        for name, value in columns.items()
    }
    return df.groupBy(*by).agg(
        *[
            percent(subtotal, total, places).alias(name)
            for name, subtotal in subtotals.items()
        ]
    )


def share_of_total(
    df: DataFrame, by: Sequence[str], measure: str, places: int | None = None
) -> DataFrame:
    """Return each group's ``total`` of ``measure`` and its ``share_pct`` of the grand total.

    The share is unrounded unless ``places`` is given. The grand total is a scalar subquery that
    reuses the aggregation's shuffle, so the groups are never collected into a single partition.
    """
    totals = df.groupBy(*by).agg(F.sum(measure).alias("total"))
    total = F.col("total")
    is_integral = isinstance(totals.schema["total"].dataType, IntegralType)
    grand_total = totals.agg(
        F.sum(to_wide_decimal(total) if is_integral else total)
    ).scalar()
    if places is None:
        share = F.try_divide(
            total.cast("double") * 100, F.col("_grand_total").cast("double")
        )
    else:
        share = percent(total, F.col("_grand_total"), places)
    return totals.withColumn("_grand_total", grand_total).select(
        *by, total, share.alias("share_pct")
    )


def _cohort_size(df: DataFrame, key: str, cohort: Column) -> DataFrame:
    entities = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.bool_or(cohort).alias("_member"))
    )
    return entities.agg(
        F.count_if("_member").alias("entities"), F.count("*").alias("population")
    )


def _group_sizes(
    df: DataFrame, key: str, cohort: Column, by: Sequence[str]
) -> DataFrame:
    # Assign every row to the null group (the population), and cohort rows to their own group too.
    groups = F.explode(F.array(F.lit(None), F.when(cohort, F.struct(*by))))
    # Filtering on an aggregate prevents predicate pushdown, so both branches reuse one shuffle.
    sizes = (
        df.select(key, groups.alias("_group"))
        .distinct()
        .groupBy("_group")
        .agg(
            F.count(key).alias("entities"),
            F.bool_or(F.isnull("_group")).alias("_everyone"),
        )
    )
    population = sizes.filter("_everyone").select("entities").scalar()
    return sizes.filter(~F.col("_everyone")).select(
        "_group.*", "entities", population.alias("population")
    )
