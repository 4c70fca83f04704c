"""Operators on date intervals. Both the start and the end date are inclusive."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybook.functions.dates import OPEN_END
from tallybook.operators.skew import get_shuffle_partitions, split_hot_rows

# Bucket width, in days, for the range join between points and intervals.
_BUCKET_DAYS = 64
# Number of distinct date ranges that an interval can cover within a bucket.
_MAX_CANDIDATES_PER_BUCKET = _BUCKET_DAYS * (_BUCKET_DAYS + 1) // 2


def sum_interval_durations(
    df: DataFrame, keys: Sequence[str], start: str, end: str, open_end: date = OPEN_END
) -> DataFrame:
    """Count the closed ``intervals`` per key and sum their lengths as ``total_days``.

    Length is end minus start. Intervals whose end is null or ``open_end`` are excluded. Overlaps,
    duplicates and negative lengths are included as is.
    """
    return (
        df.filter(F.col(end) != open_end)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("intervals"),
            F.sum(F.datediff(end, start)).alias("total_days"),
        )
    )


def merge_intervals(
    df: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Merge each key's overlapping and adjacent intervals into contiguous ranges.

    Returns ``keys``, ``start``, ``end`` and the number of distinct ``intervals`` in each range.
    Every interval must have non-null dates with ``start <= end``.
    """
    starts_island = F.datediff(start, "_covered_until") > 1
    island_id = F.count_if(starts_island).over(
        Window.partitionBy(*keys).orderBy(start, end)
    )
    return (
        _with_previous_max_end(df, keys, start, end)
        .withColumn("_spell", island_id)
        .groupBy(*keys, "_spell")
        .agg(
            F.min(start).alias(start),
            F.max(end).alias(end),
            F.count("*").alias("intervals"),
        )
        .drop("_spell")
    )


def trim_overlaps(
    df: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Trim or drop intervals to remove overlaps without changing the days each key covers.

    Every interval must have non-null dates with ``start <= end``.
    """
    return (
        _with_previous_max_end(df, keys, start, end)
        .select(
            *keys, F.greatest(start, F.date_add("_covered_until", 1)).alias(start), end
        )
        .filter(F.col(start) <= F.col(end))
    )


def daily_coverage(
    df: DataFrame, keys: Sequence[str], start: str, end: str, through: date
) -> DataFrame:
    """Count the active ``intervals`` per key and day (``on_date``), up to ``through``.

    Days with no coverage are omitted. Each interval becomes a +1 and a -1 delta; only a key's
    running total is exploded into days, never the intervals themselves.
    """
    last_day = F.least(F.col(end), F.lit(through))
    deltas = F.array(
        F.struct(F.unix_date(start).alias("_day"), F.lit(1).alias("_step")),
        F.struct((F.unix_date(last_day) + 1).alias("_day"), F.lit(-1).alias("_step")),
    )
    window = Window.partitionBy(*keys).orderBy("_day")
    return (
        df.filter((F.col(start) <= through) & (F.col(start) <= F.col(end)))
        .select(*keys, F.inline(deltas))
        .groupBy(*keys, "_day")
        .agg(F.sum("_step").alias("_step"))
        .withColumn("intervals", F.sum("_step").over(window))
        .withColumn("_until", F.lead("_day").over(window) - 1)
        .filter(F.col("intervals") > 0)
        .withColumn("_day", F.explode(F.sequence("_day", "_until")))
        .select(*keys, F.date_from_unix_date("_day").alias("on_date"), "intervals")
    )


def join_covering_interval(
    points: DataFrame,
    intervals: DataFrame,
    key: str,
    time: str,
    start: str,
    end: str,
    labels: Sequence[str],
    horizon: date,
    *,
    shuffle_once: bool = False,
) -> DataFrame:
    """Left join each point to the interval of the same key that covers it, adding its ``labels``.

    If several intervals match, the one with the latest start is used, with ties broken by the
    greatest labels. A hot key should have one point per day. The join is on key and date bucket,
    and intervals that cover the same days of a bucket are deduplicated by the same precedence.
    This bounds the number of candidates per point, however many intervals its key has.

    All days after ``horizon`` share one bucket, so open-ended intervals do not explode into a huge
    number of segments. It only affects performance; :func:`upper_quantile_date` finds a good value.

    With ``shuffle_once``, both sides are shuffled by key alone, before the intervals are split into
    buckets. Only hot keys are deduplicated before that shuffle. Detecting them requires counting
    and sampling ``intervals`` first, so it must be cheap to scan.
    """

    def to_bucket(day: Column) -> Column:
        return F.floor(F.least(day, horizon_day) / _BUCKET_DAYS).cast("int")

    def split_by_bucket(ranges: DataFrame) -> DataFrame:
        start_day = F.coalesce("_from", F.unix_date("_interval._start"))
        buckets = F.sequence(to_bucket(start_day), to_bucket(F.col("_to")))
        return ranges.withColumn("_bucket", F.explode(buckets)).withColumns(
            {
                "_from": F.greatest(start_day, bucket_start),
                "_to": F.least("_to", bucket_end),
            }
        )

    def deduplicate(segments: DataFrame) -> DataFrame:
        by_range = segments.groupBy(key, "_bucket", "_from", "_to")
        return by_range.agg(F.max("_interval").alias("_interval"))

    day = F.unix_date(time)
    horizon_day = F.unix_date(F.lit(horizon))
    bucket_start = F.col("_bucket") * _BUCKET_DAYS
    bucket_end = F.when(
        F.col("_bucket") < to_bucket(horizon_day), bucket_start + _BUCKET_DAYS - 1
    )
    ranges = intervals.filter(F.col(start) <= F.col(end)).select(
        key,
        # Null until the interval is split, to avoid shuffling its start date twice.
        F.lit(None).cast("int").alias("_from"),
        F.unix_date(end).alias("_to"),
        F.struct(F.col(start).alias("_start"), *labels).alias("_interval"),
    )
    if shuffle_once:
        (hot,), (non_hot,) = split_hot_rows(
            [ranges], [key], hot_from=_MAX_CANDIDATES_PER_BUCKET
        )
        ranges = deduplicate(split_by_bucket(hot)).drop("_bucket").unionByName(non_hot)
        # The join tasks also build the candidate lists, so use twice the usual partition count.
        segments = split_by_bucket(
            ranges.repartition(2 * get_shuffle_partitions(ranges.sparkSession), key)
        )
        in_bucket = day.between(bucket_start, F.coalesce(bucket_end, day))
    else:
        segments = deduplicate(split_by_bucket(ranges))
        in_bucket = to_bucket(day) == F.col("_bucket")
    candidates = segments.groupBy(F.col(key).alias("_key"), "_bucket").agg(
        F.collect_list(F.struct("_interval", "_from", "_to")).alias("_pieces")
    )
    matches = F.filter(
        "_pieces", lambda segment: day.between(segment["_from"], segment["_to"])
    )
    return (
        points.join(candidates, (F.col(key) == F.col("_key")) & in_bucket, "left")
        .withColumn("_interval", F.array_max(matches)["_interval"])
        .select(
            *points.columns, *[F.col("_interval")[name].alias(name) for name in labels]
        )
    )


def upper_quantile_date(df: DataFrame, column: str) -> date:
    """Return the 99.9th percentile date, which unlike the maximum is robust to outliers."""
    daily_counts = df.groupBy(F.unix_date(column).alias("day")).count()
    quantile = F.percentile("day", 0.999, F.col("count")).cast("int")
    return daily_counts.agg(
        F.date_from_unix_date(F.coalesce(quantile, F.lit(0)))
    ).first()[0]


def _with_previous_max_end(
    df: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Return each distinct interval with the maximum end date of its key's preceding intervals.

    Deduplicating first bounds each window partition by the number of possible date ranges.
    """
    window = Window.partitionBy(*keys).orderBy(start, end)
    covered_until = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        df.select(*keys, start, end)
        .distinct()
        .withColumn("_covered_until", covered_until)
    )
