"""Select rows by their position in an entity's event history.

Filtering on the row number lets Spark keep only the first ``n`` rows per entity in each input
partition before the shuffle, which limits skew from hot keys. This optimization applies for ``n``
up to ``spark.sql.optimizer.windowGroupLimitThreshold``, which is 1000 by default.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_events(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    n: int,
    position: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows per entity, numbered from 1. Duplicate rows count separately."""
    if n < 1:
        raise ValueError(f"n counts from 1, so it cannot be {n}")
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(position, row_number).filter(F.col(position) <= n)


def nth_event(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the ``n``-th row per entity, omitting entities with fewer than ``n`` rows."""
    ranked = first_events(df, keys, order_by, n, position="_position")
    return ranked.filter(F.col("_position") == n).drop("_position")


def state_as_of(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    as_of: date,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Return each entity's latest row on or before ``as_of``.

    Ties are broken by the ``tiebreak`` columns in descending order, with nulls last.
    """
    latest_first = [F.desc_nulls_last(name) for name in (time_col, *tiebreak)]
    return nth_event(df.filter(F.col(time_col) <= as_of), keys, latest_first, 1)
