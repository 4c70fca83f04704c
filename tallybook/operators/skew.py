"""Skew handling: detect hot keys and distribute their rows across tasks.

Sampling only determines how the data is partitioned. Every row is still processed, and results do
not depend on which rows were sampled.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.functions.arithmetic import integer_divide

# Session config for the row count at which a key is considered hot and is split into blocks.
BLOCK_ROWS_SETTING = "spark.tallybook.blockRows"
DEFAULT_BLOCK_ROWS = 50_000

# The block size grows if a table would exceed this many blocks. This bounds the sample size, and
# therefore the number of hot keys and split boundaries that are broadcast.
MAX_BLOCKS = 20_000

# Column names for the 0-based block index within a key, and whether the key may span several blocks.
BLOCK = "_block"
IS_HOT = "_is_hot"

_SAMPLES_PER_BLOCK = 16
_CUTS = "_cuts"


def get_block_rows(spark: SparkSession) -> int:
    """Return the target number of rows per task for a single key."""
    return int(spark.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, before AQE coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(df: DataFrame, key: str, hot_from: int | None = None) -> DataFrame:
    """Return the values of ``key``, including null, estimated to fill at least one block.

    At most about ``MAX_BLOCKS`` values are returned. ``hot_from`` lowers the block size below the
    session setting.
    """
    sample, samples_per_block = _bounded_sample(df.select(key), hot_from)
    key_counts = sample.groupBy(key).agg(F.count("*").alias("_rows"))
    hot_keys = key_counts.filter(F.col("_rows") >= samples_per_block).select(key)
    # Collect the keys to the driver so that every consumer sees the same set.
    return df.sparkSession.createDataFrame(hot_keys.toArrow(), hot_keys.schema)


def split_hot_rows(
    tables: Sequence[DataFrame], keys: Sequence[str], hot_from: int | None = None
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Split each table into hot-key rows and remaining rows, returned as two lists in that order.

    Hot keys are detected across all tables combined, so a key is classified the same way in each,
    using null-safe equality. The remaining rows can be shuffled by key without pre-aggregation,
    since none of their keys can overload a task.
    """
    all_keys = reduce(DataFrame.unionByName, [table.select(*keys) for table in tables])
    # Cast to a common type so equal keys hash the same. A collision only marks a non-hot key as hot.
    key_hash = F.xxhash64(
        *[F.col(field.name).cast(field.dataType) for field in all_keys.schema]
    )
    hot_hashes = F.broadcast(
        find_hot_keys(
            all_keys.select(key_hash.alias("_hot_hash")), "_hot_hash", hot_from
        )
    )
    is_hot = key_hash == F.col("_hot_hash")
    return (
        [table.join(hot_hashes, is_hot, "left_semi") for table in tables],
        [table.join(hot_hashes, is_hot, "left_anti") for table in tables],
    )


def with_blocks(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Split each hot key into contiguous ranges of ``order``, adding :data:`BLOCK` and :data:`IS_HOT`.

    The sort order is ascending with nulls first. Tied rows are assigned to the same block.
    """
    sort_key = F.struct(*order)
    sampled_boundaries = _get_split_boundaries(
        df.select(*keys, sort_key.alias("_position")), keys
    )
    # Collect the boundaries to the driver so that a retried task assigns each row to the same block.
    arrow_boundaries = sampled_boundaries.toArrow()
    if arrow_boundaries.num_rows == 0:
        return df.withColumns({BLOCK: F.lit(0), IS_HOT: F.lit(False)})

    boundaries_df = df.sparkSession.createDataFrame(
        arrow_boundaries, sampled_boundaries.schema
    )
    if keys:
        result = join_null_safe(df, F.broadcast(boundaries_df), keys, "left")
    else:
        result = df.withColumn(_CUTS, boundaries_df.scalar())
    # A row's block index is the number of boundaries at or before it, found by binary search.
    result = result.withColumns({BLOCK: F.lit(0), IS_HOT: F.col(_CUTS).isNotNull()})
    max_blocks_per_key = max(
        len(key_boundaries) + 1 for key_boundaries in arrow_boundaries[_CUTS]
    )
    for bit in reversed(range(max_blocks_per_key.bit_length())):
        candidate_block = F.col(BLOCK) + 2**bit
        reached_boundary = F.get(_CUTS, candidate_block - 1) <= sort_key
        result = result.withColumn(
            BLOCK, F.when(reached_boundary, candidate_block).otherwise(F.col(BLOCK))
        )
    # Each step references the previous one three times, so inlining them into a later join or filter
    # would take exponential time. The explode prevents this: Catalyst does not inline generator output.
    return result.drop(_CUTS).withColumn(BLOCK, F.explode_outer(F.array(BLOCK)))


def repeat_rows(
    df: DataFrame, num_copies: Column, number: str | None = None
) -> DataFrame:
    """Repeat each row ``num_copies`` times, distributing a row's copies across tasks.

    If ``number`` is given, add a column of that name with the 1-based copy index.
    """
    block_size = get_block_rows(df.sparkSession)
    # Without an explicit count, AQE would coalesce the partitions, which are small until exploded.
    num_partitions = get_shuffle_partitions(df.sparkSession)
    block_indices = F.sequence(
        F.lit(0), integer_divide(F.col("_copies") - 1, block_size)
    )
    copies_in_block = F.least(
        F.col("_copies") - F.col(BLOCK) * block_size, F.lit(block_size)
    )
    copy_index_cols = (
        [(F.col(BLOCK) * block_size + F.col("_copy")).alias(number)] if number else []
    )
    return (
        df.withColumn("_copies", num_copies)
        .filter(F.col("_copies") > 0)
        .withColumn(BLOCK, F.explode(block_indices))
        .repartition(num_partitions, *df.columns, BLOCK)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), copies_in_block)))
        .select(*df.columns, *copy_index_cols)
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )


def _get_split_boundaries(positions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each hot key with its sorted block boundaries, estimated from a sample."""
    sample, samples_per_block = _bounded_sample(positions)
    sorted_positions = F.sort_array(F.collect_list("_position"))
    boundaries = F.filter(
        sorted_positions, lambda _, index: (index + 1) % samples_per_block == 0
    )
    boundaries_by_key = sample.groupBy(*keys).agg(boundaries.alias(_CUTS))
    return boundaries_by_key.filter(F.size(_CUTS) > 0) if keys else boundaries_by_key


def _bounded_sample(
    df: DataFrame, hot_from: int | None = None
) -> tuple[DataFrame, int]:
    """Return a sample of bounded size and the number of sampled rows that represent one block."""
    row_count = df.count()
    session_block_size = get_block_rows(df.sparkSession)
    block_size = max(
        min(session_block_size, hot_from or session_block_size),
        row_count // MAX_BLOCKS + 1,
    )
    samples_per_block = min(_SAMPLES_PER_BLOCK, block_size)
    if row_count <= block_size:
        return df.filter(F.lit(False)), samples_per_block
    return df.sample(fraction=samples_per_block / block_size, seed=0), samples_per_block
