"""Data quality metrics for rows that the reports silently drop or double-count."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.functions.arithmetic import sum_where
from tallybook.functions.predicates import all_not_null
from tallybook.operators.skew import get_shuffle_partitions, split_hot_rows
from tallybook.sources.schemas import (
    CUSTOMER_NODES,
    SUBSCRIPTIONS,
    TRANSACTIONS,
    WEEKLY_SALES,
)

_COUNT_COLUMNS = ("row_count", "incomplete_rows", "repeated_rows", "orphan_rows")

# Groups with at least this many rows are distributed across tasks to avoid skew.
_HOT_GROUP_ROW_THRESHOLD = 1000


def source_quality(
    subscriptions: DataFrame,
    plans: DataFrame,
    nodes: DataFrame,
    regions: DataFrame,
    transactions: DataFrame,
    weekly_sales: DataFrame,
) -> DataFrame:
    """Run :func:`compute_quality_metrics` on each fact table, ignoring load timestamps."""
    tables = [
        (SUBSCRIPTIONS.name, subscriptions, plans.select("plan_id")),
        (CUSTOMER_NODES.name, nodes, regions.select("region_id")),
        (TRANSACTIONS.name, transactions, nodes.select("customer_id").distinct()),
        (WEEKLY_SALES.name, weekly_sales, None),
    ]
    table_metrics = [
        compute_quality_metrics(
            name, df.drop("loaded_at"), keys, many_parents=name == TRANSACTIONS.name
        )
        for name, df, keys in tables
    ]
    return reduce(DataFrame.unionByName, table_metrics)


def compute_quality_metrics(
    name: str,
    df: DataFrame,
    parent_keys: DataFrame | None = None,
    *,
    many_parents: bool = False
) -> DataFrame:
    """Return one row of data quality counts. An input row may count toward several metrics.

    ``incomplete_rows`` counts rows with a null, and ``repeated_rows`` counts duplicates after the
    first occurrence. ``parent_keys`` must have a single column of unique values, named after the
    foreign key in ``df``. ``orphan_rows`` counts rows whose non-null foreign key has no match.

    ``many_parents`` only affects performance. Set it if the parent key cardinality grows with the
    table, as it does for customers. ``df`` is then counted and sampled first, so it must be cheap
    to scan.
    """
    foreign_key = parent_keys.columns if parent_keys is not None else []
    df = _concat_string_columns(df, keep=foreign_key)
    # Aggregate by foreign key before the join, so that a hot key joins as a single row.
    if foreign_key and many_parents:
        counts = _count_high_cardinality_groups(df, foreign_key)
    else:
        counts = _counts(df, foreign_key)
    is_orphan = F.lit(False)
    if foreign_key:
        counts = counts.join(
            parent_keys.withColumn("_found", F.lit(True)), foreign_key, "left"
        )
        is_orphan = all_not_null(*foreign_key) & F.col("_found").isNull()
    return counts.withColumn("orphan_rows", F.when(is_orphan, F.col("row_count"))).agg(
        F.lit(name).alias("table_name"),
        *[
            F.coalesce(F.sum(metric), F.lit(0)).alias(metric)
            for metric in _COUNT_COLUMNS
        ],
    )


def _counts(df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Compute ``row_count``, ``incomplete_rows`` and ``repeated_rows`` grouped by ``group_cols``."""
    num_copies = F.col("_copies")
    return (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy(*group_cols)
        .agg(
            F.sum(num_copies).alias("row_count"),
            sum_where(~all_not_null(*df.columns), num_copies).alias("incomplete_rows"),
            F.sum(num_copies - 1).alias("repeated_rows"),
        )
    )


def _count_high_cardinality_groups(df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Compute :func:`_counts`, aggregating each non-hot group within a single task.

    Shuffling on all columns would spread every group across partitions, so each task would emit
    partial counts for most groups.
    """
    (hot_df,), (non_hot_df,) = split_hot_rows(
        [df], group_cols, _HOT_GROUP_ROW_THRESHOLD
    )
    # These tasks run the partial and final phases of both aggregations, so use four times the usual
    # partition count and leave the join to a later stage.
    colocated_df = non_hot_df.repartition(
        4 * get_shuffle_partitions(df.sparkSession), *group_cols
    )
    return (
        _counts(hot_df, group_cols)
        .unionByName(_counts(colocated_df, group_cols))
        .repartition(*group_cols)
    )


def _concat_string_columns(df: DataFrame, keep: list[str]) -> DataFrame:
    """Concatenate string columns not in ``keep``, preserving row equality and which rows have nulls.

    This reduces shuffle size: each string column carries an offset, a length and padding, which
    take more space than a short string.
    """
    string_cols = [
        name for name, dtype in df.dtypes if dtype == "string" and name not in keep
    ]
    if len(string_cols) < 2:
        return df
    return df.select(
        F.when(all_not_null(*string_cols), True).alias("_has_all_texts"),
        F.concat_ws("|", *map(_escape_string_column, string_cols)).alias("_texts"),
        *[name for name in df.columns if name not in string_cols],
    )


def _escape_string_column(name: str) -> Column:
    """Escape a string column so its values cannot be confused with the delimiter or null marker."""
    escaped = F.replace(F.col(name), F.lit("\\"), F.lit("\\\\"))
    return F.coalesce(F.replace(escaped, F.lit("|"), F.lit("\\|")), F.lit("\\N"))
