"""Two easily confused averages of grouped rows: the weighted average and the mean of means."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions.arithmetic import decimal_ratio, ratio


def ratio_of_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    numerator_col: str,
    denominator_col: str,
    places: int = 0,
) -> DataFrame:
    """Compute a weighted average per group as the ``ratio`` of two sums.

    Each sum ignores nulls independently.
    """
    return df.groupBy(*group_cols).agg(
        ratio(F.sum(numerator_col), F.sum(denominator_col), places).alias("ratio")
    )


def mean_of_group_means(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    places: int = 2,
    group_places: int = 4,
) -> DataFrame:
    """Return a single row of averages across groups, weighting every group equally.

    ``mean_value`` is the mean of the group means, each first rounded to ``group_places``, and
    excludes all-null groups. ``mean_rows`` is the mean row count, rounded to a whole number.
    """
    group_stats = df.groupBy(*keys).agg(
        F.sum(value_col).alias("_total"),
        F.count(value_col).alias("_values"),
        F.count("*").alias("_rows"),
    )
    return summarise_group_means(
        group_stats, "_total", "_values", "_rows", places, group_places
    )


def summarise_group_means(
    group_stats: DataFrame,
    sum_col: str,
    value_count_col: str,
    row_count_col: str,
    places: int = 2,
    group_places: int = 4,
) -> DataFrame:
    """Compute :func:`mean_of_group_means` from each group's sum, non-null count and row count."""
    means = group_stats.withColumn(
        "_mean", decimal_ratio(F.col(sum_col), F.col(value_count_col), group_places)
    )
    return means.agg(
        ratio(F.sum("_mean"), F.count("_mean"), places).alias("mean_value"),
        ratio(F.sum(row_count_col), F.count("*"), 0).alias("mean_rows"),
    )
