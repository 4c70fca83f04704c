"""Joins between a fact table and a lookup table that has one row per key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.operators.skew import find_hot_keys, join_null_safe

# Session config key for the broadcast threshold, compared with Spark's size estimate of a lookup.
BROADCAST_BYTES_SETTING = "spark.tallybook.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 10 * 1024 * 1024


def join_lookup(
    facts: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join ``facts`` to ``lookup``, which must be unique on ``key``.

    A small lookup is broadcast to avoid shuffling the facts. For a large lookup, only the rows
    matching the facts' hot keys are broadcast; the remaining, unskewed facts use a shuffle join.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    if _fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), key, how)

    hot_keys = F.broadcast(find_hot_keys(facts, key))
    hot_lookup = F.broadcast(lookup.join(hot_keys, key, "left_semi"))
    hot_joined = join_null_safe(facts, hot_keys, [key], "left_semi").join(
        hot_lookup, key, how
    )
    non_hot_joined = join_null_safe(facts, hot_keys, [key], "left_anti").join(
        lookup, key, how
    )
    return hot_joined.unionByName(non_hot_joined)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the size threshold. Otherwise a join shuffles it."""
    return F.broadcast(df) if _fits_broadcast(df) else df


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and is huge if unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _fits_broadcast(df: DataFrame) -> bool:
    threshold = df.sparkSession.conf.get(
        BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
    )
    return estimated_bytes(df) <= int(threshold)
