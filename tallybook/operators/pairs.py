"""Time gaps between two types of events for the same entity.

Every row matching ``first`` is paired with every row matching ``then`` that has the same non-null
key, so an entity's pair count grows quadratically with its rows. The mean and the histogram are
therefore computed from counts, without materializing the pairs. Gaps are in calendar days.
"""

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybook.functions.arithmetic import ratio, to_wide_decimal
from tallybook.operators.histograms import bin_edges, duration_histogram
from tallybook.operators.lookups import join_lookup
from tallybook.operators.skew import get_block_rows, repeat_rows, get_shuffle_partitions
from tallybook.sources.scratch import stage


def event_pairs(
    df: DataFrame,
    key: str,
    time: str,
    first: Column,
    then: Column,
    ordered: bool = False,
) -> DataFrame:
    """Return one row per pair, with ``key``, ``first_date``, ``then_date`` and ``gap_days``.

    With ``ordered``, only pairs where ``first_date < then_date`` are kept. Duplicate pairs are
    expanded last, with the work distributed across the cluster.
    """
    pair_counts = count_event_pairs(df, key, time, first, then)
    if ordered:
        pair_counts = pair_counts.filter(F.col("first_date") < F.col("then_date"))
    return repeat_rows(pair_counts, F.col("pairs")).select(
        key,
        "first_date",
        "then_date",
        F.datediff("then_date", "first_date").alias("gap_days"),
    )


def count_event_pairs(
    df: DataFrame, key: str, time: str, first: Column, then: Column
) -> DataFrame:
    """Count the ``pairs`` for each distinct ``key``, ``first_date`` and ``then_date``.

    Both sides of the join are pre-aggregated to one row per entity and time. For an entity with
    many distinct times, both sides are salted, and each pair of salts is joined in its own task.
    """
    spark = df.sparkSession
    event_counts = stage(
        df.filter(F.col(key).isNotNull() & (first | then))
        .groupBy(key, F.col(time).alias("_time"))
        .agg(
            F.count_if(first).alias("_first_rows"), F.count_if(then).alias("_then_rows")
        )
    )
    rows_per_salt = isqrt(get_block_rows(spark))
    salt_counts = [
        F.ceil(F.count_if(F.col(f"_{side}_rows") > 0) / rows_per_salt).alias(
            f"_{side}_bands"
        )
        for side in ("first", "then")
    ]
    hot_keys = stage(
        event_counts.groupBy(key)
        .agg(*salt_counts)
        .filter("_first_bands * _then_bands > 1")
    )
    events = join_lookup(event_counts, hot_keys, key, "left").fillna(
        {"_first_bands": 1, "_then_bands": 1}
    )
    join_keys = [key, "_first_band", "_then_band"]

    def salt_side(side: str, other_side: str) -> DataFrame:
        other_salts = F.sequence(F.lit(0), F.col(f"_{other_side}_bands") - 1)
        return (
            events.filter(F.col(f"_{side}_rows") > 0)
            .select(
                key,
                F.col("_time").alias(f"{side}_date"),
                f"_{side}_rows",
                F.pmod(F.xxhash64("_time"), f"_{side}_bands").alias(f"_{side}_band"),
                F.explode(other_salts).alias(f"_{other_side}_band"),
            )
            .repartition(get_shuffle_partitions(spark), *join_keys)
        )

    pair_count = (F.col("_first_rows") * F.col("_then_rows")).alias("pairs")
    joined = salt_side("first", "then").join(salt_side("then", "first"), join_keys)
    return joined.select(key, "first_date", "then_date", pair_count)


def mean_pair_gap(
    df: DataFrame, key: str, time: str, first: Column, then: Column, places: int = 0
) -> DataFrame:
    """Return a single row with ``mean_gap_days``, which is null if there are no pairs.

    Pairs in either order are included, provided both dates are non-null. An entity with ``a`` rows
    matching ``first`` and ``b`` rows matching ``then`` has ``a * b`` pairs, whose gaps sum to
    ``a * sum(then days) - b * sum(first days)``.
    """
    day = F.unix_date(F.col(time).cast("date"))
    entity_totals = (
        df.filter(F.col(key).isNotNull() & F.col(time).isNotNull() & (first | then))
        .groupBy(key)
        .agg(
            to_wide_decimal(F.count_if(first)).alias("_firsts"),
            to_wide_decimal(F.count_if(then)).alias("_thens"),
            F.sum(F.when(first, day)).alias("_first_days"),
            F.sum(F.when(then, day)).alias("_then_days"),
        )
    )
    gap_sum = F.col("_firsts") * F.col("_then_days") - F.col("_thens") * F.col(
        "_first_days"
    )
    pair_count = F.col("_firsts") * F.col("_thens")
    return entity_totals.agg(
        ratio(F.sum(gap_sum), F.sum(pair_count), places).alias("mean_gap_days")
    )


def pair_gap_histogram(
    df: DataFrame,
    key: str,
    time: str,
    first: Column,
    then: Column,
    width: int,
    upper: int,
) -> DataFrame:
    """Return the :func:`duration_histogram` of the gaps of all pairs, in either order.

    For each day with a ``first`` event, a cumulative count gives the number of ``then`` events up
    to each bin edge. Bin counts are the differences between consecutive cumulative counts.
    """
    edges = bin_edges(width, upper)
    daily_counts = (
        df.filter(F.col(key).isNotNull() & (first | then))
        .groupBy(key, F.unix_date(F.col(time).cast("date")).alias("_day"))
        .agg(F.count_if(first).alias("_firsts"), F.count_if(then).alias("_thens"))
        .withColumn(
            "_dated_thens",
            F.when(F.col("_day").isNotNull(), F.col("_thens")).otherwise(0),
        )
    )
    window = Window.partitionBy(key).orderBy("_day")
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing
    then_counts = [
        F.sum("_dated_thens").over(window.rangeBetween(start, edge)) for edge in edges
    ]
    then_counts.append(F.sum("_thens").over(window.rangeBetween(start, end)))
    names = [f"_through_{index}" for index in range(len(then_counts))]
    totals = daily_counts.withColumns(dict(zip(names, then_counts, strict=True))).agg(
        *[F.sum(F.col("_firsts") * F.col(name)).alias(name) for name in names]
    )

    cumulative = [F.col(name) for name in names]
    bins = [
        F.struct(
            F.lit(edge).cast("int").alias("days"), (total - prev_total).alias("pairs")
        )
        for edge, total, prev_total in zip(
            [*edges, None], cumulative, [F.lit(0), *cumulative[:-1]], strict=True
        )
    ]
    non_empty_bins = totals.select(F.inline(F.array(*bins))).filter(F.col("pairs") > 0)
    return duration_histogram(non_empty_bins, "days", width, upper, weight="pairs")
