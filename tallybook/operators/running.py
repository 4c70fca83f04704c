"""Running aggregates over groups that may be too large for one task.

A window function sorts each group in a single task. :func:`with_running_measures` gives the same
results in three steps: it splits hot groups into consecutive blocks, applies the window within each
block, and merges in the aggregate of the group's preceding blocks. The rows are shuffled once.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallybook.operators.skew import BLOCK, IS_HOT, join_null_safe, with_blocks

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


class WindowMeasure(NamedTuple):
    """A window function decomposed so that it can be evaluated per block.

    ``in_block`` evaluates it within the row's own block. ``summary`` aggregates a whole block,
    given each row's sort key, and ``carry`` aggregates the summaries of the preceding blocks.
    ``merge`` combines the ``in_block`` result with the ``carry``, which is null if no block
    precedes it.
    """

    in_block: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def running_sum(value: Column) -> WindowMeasure:
    """Sum the non-null values up to and including the current row; null until the first one."""
    return WindowMeasure(
        in_block=lambda window: F.sum(value).over(
            window.rowsBetween(*_CUMULATIVE_FRAME)
        ),
        summary=lambda _: F.sum(value),
        carry=F.sum,
        merge=lambda local, carry: F.coalesce(local + carry, local, carry),
    )


def preceding_max(value: Column) -> WindowMeasure:
    """Take the maximum value over all preceding rows; null for the first row."""
    return WindowMeasure(
        in_block=lambda window: F.max(value).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        summary=lambda _: F.max(value),
        carry=F.max,
        merge=F.greatest,
    )


def previous_value(value: Column) -> WindowMeasure:
    """Lag ``value``, which must be non-null, by one row; null for the first row."""
    return WindowMeasure(
        in_block=F.lag(value).over,
        summary=lambda sort_key: F.max(F.struct(sort_key, value.alias("last")))["last"],
        carry=F.last,
        merge=F.coalesce,
    )


def with_running_measures(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, WindowMeasure],
    *,
    distinct: bool = False,
    row_id: str | None = None,
) -> DataFrame:
    """Add one column per measure, partitioned by ``keys`` in ascending ``order``, nulls first.

    Tied rows take consecutive positions. A large set of identical rows cannot be split into blocks
    without a tiebreaker: pass a ``row_id`` column, which is dropped before the shuffle, or set
    ``distinct`` to deduplicate. ``df`` is counted and sampled first, so it must be cheap to scan.
    """
    tiebreaker = [row_id] if row_id else []
    blocked_df = with_blocks(df, keys, [*order, *tiebreaker]).drop(*tiebreaker)
    if distinct:
        blocked_df = blocked_df.distinct()

    window = Window.partitionBy(*keys, BLOCK).orderBy(*order)
    partial_df = blocked_df.withColumns(
        {name: m.in_block(window) for name, m in measures.items()}
    )
    # Safe to broadcast: one row per block of a hot group, and that count has a fixed bound.
    carries = F.broadcast(
        _block_prefix_aggregates(blocked_df.filter(IS_HOT), keys, order, measures)
    )
    merged = {
        name: m.merge(F.col(name), F.col(f"_carry_{name}"))
        for name, m in measures.items()
    }
    return (
        join_null_safe(partial_df, carries, [*keys, BLOCK], "left")
        .withColumns(merged)
        .drop(BLOCK, IS_HOT, *[f"_carry_{name}" for name in measures])
    )


def _block_prefix_aggregates(
    hot_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    """For each block of a hot group, aggregate each measure over the preceding blocks."""
    prefix_window = (
        Window.partitionBy(*keys, IS_HOT).orderBy(BLOCK).rowsBetween(*_PRECEDING_FRAME)
    )
    summaries = [
        m.summary(F.struct(*order)).alias(name) for name, m in measures.items()
    ]
    carries = [
        m.carry(F.col(name)).over(prefix_window).alias(f"_carry_{name}")
        for name, m in measures.items()
    ]
    return (
        hot_df.groupBy(*keys, IS_HOT, BLOCK)
        .agg(*summaries)
        .select(*keys, BLOCK, *carries)
    )
