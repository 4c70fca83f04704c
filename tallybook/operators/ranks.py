"""Exact order statistics for groups of any size."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybook.functions.arithmetic import integer_divide
from tallybook.operators.skew import BLOCK, IS_HOT, join_null_safe, with_blocks
from tallybook.sources.scratch import stage

# Percentiles included in the reports, keyed by label.
REPORTED_PERCENTILES = {"Median": 50, "80th Percentile": 80, "95th Percentile": 95}


def values_at_ranks(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    get_ranks: Callable[[Column], Sequence[Column]],
    weight: str | None = None,
) -> DataFrame:
    """Return each group's values at the given 1-based ranks, in ascending order with nulls first.

    ``get_ranks`` maps a group's row count to a list of target ranks. Returns the ``by`` columns,
    ``rank_index`` (the position in that list) and ``value``. A null rank produces no row.
    The optional ``weight`` column gives each row's frequency.

    A large group is never fully sorted. Its distinct values are split into blocks, the block
    counts identify which block contains each rank, and only those blocks are sorted.
    """
    frequency = F.sum(weight) if weight else F.count("*")
    frequencies = stage(
        df.groupBy(*by, F.col(value).alias("_value")).agg(frequency.alias("_n"))
    )
    blocked_df = with_blocks(frequencies, by, ["_value"])

    def locate_ranks(counts: DataFrame, order: str) -> DataFrame:
        window = Window.partitionBy(*by, IS_HOT)
        target_ranks = F.posexplode(F.array(*get_ranks(F.col("_size")))).alias(
            "rank_index", "_rank"
        )
        num_rows = F.sum("_n")
        totals = {
            "_through": num_rows.over(window.orderBy(order)),
            "_size": num_rows.over(window),
        }
        return _filter_runs_containing_rank(
            counts.withColumns(totals).select("*", target_ranks)
        )

    non_hot_results = locate_ranks(blocked_df.filter(~F.col(IS_HOT)), "_value")

    hot_df = blocked_df.filter(IS_HOT)
    block_counts = hot_df.groupBy(*by, IS_HOT, BLOCK).agg(F.sum("_n").alias("_n"))
    # Safe to broadcast: one row per target rank of a hot group, and that count has a fixed bound.
    target_blocks = F.broadcast(
        locate_ranks(block_counts, BLOCK).select(*by, BLOCK, "rank_index", "_rank")
    )
    block_window = Window.partitionBy(*by, "rank_index").orderBy("_value")
    candidates = join_null_safe(hot_df, target_blocks, [*by, BLOCK], "inner")
    hot_results = _filter_runs_containing_rank(
        candidates.withColumn("_through", F.sum("_n").over(block_window))
    )

    columns = [*by, "rank_index", F.col("_value").alias("value")]
    return non_hot_results.select(columns).union(hot_results.select(columns))


def rank_percentiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    percentiles: Mapping[str, int] = REPORTED_PERCENTILES,
    weight: str | None = None,
) -> DataFrame:
    """Return each group's value at the rank nearest to each percentile, without interpolation.

    ``percentiles`` maps a label to an integer percentage. Returns the ``by`` columns, ``metric``
    and ``value``. Ranks are rounded half up. If several percentiles share a rank in a small group,
    only the first label gets a row. Nulls are included and sort first. The optional ``weight``
    column gives each row's frequency.
    """
    if not percentiles or not all(
        0 <= percentage <= 100 for percentage in percentiles.values()
    ):
        raise ValueError(
            f"points must hold percentages from 0 to 100, not {dict(percentiles)}"
        )

    def get_distinct_ranks(size: Column) -> list[Column]:
        ranks = [
            F.greatest(integer_divide(size * p + 50, 100), F.lit(1))
            for p in percentiles.values()
        ]
        return [F.when(~rank.isin(ranks[:i]), rank) for i, rank in enumerate(ranks)]

    metric = F.get(F.lit(list(percentiles)), "rank_index").alias("metric")
    return values_at_ranks(df, by, value, get_distinct_ranks, weight).select(
        *by, metric, "value"
    )


def with_quantile_scores(
    df: DataFrame, scores: Mapping[str, Column], levels: int
) -> DataFrame:
    """Add quantile scores from 1 to ``levels``, computed over all rows; ties get the same score.

    ``scores`` maps each output column to the non-null integer value to score. With ``k`` of ``n``
    rows strictly lower, the score is ``1 + floor(levels * k / n)``. This equals one plus the number
    of quantile boundaries below the value, so rows are only compared with those few boundaries and
    are not shuffled. ``df`` is scanned twice.
    """
    if levels < 2:
        raise ValueError(f"levels must be at least 2, not {levels}")

    def get_boundary_ranks(size: Column) -> list[Column]:
        return [
            integer_divide(size * level + levels - 1, levels)
            for level in range(1, levels)
        ]

    score_inputs = F.array(*[value.cast("bigint") for value in scores.values()])
    values = df.select(F.posexplode(score_inputs).alias("score", "value"))
    boundaries = values_at_ranks(
        values, ["score"], "value", get_boundary_ranks
    ).collect()
    for index, (name, value) in enumerate(scores.items()):
        exceeded = [
            (value > row.value).cast("int") for row in boundaries if row.score == index
        ]
        df = df.withColumn(name, sum(exceeded, start=F.lit(1)))
    return df


def _filter_runs_containing_rank(counts: DataFrame) -> DataFrame:
    """Keep the runs that contain their ``_rank``. A run is ``_n`` rows ending at rank ``_through``.

    The returned ``_rank`` is relative to the start of the run.
    """
    relative_rank = F.col("_rank") - (F.col("_through") - F.col("_n"))
    return counts.withColumn("_rank", relative_rank).filter(
        F.col("_rank").between(1, F.col("_n"))
    )
