"""Exact deduplication by deterministic block id assignment.

Text blocks are sorted, and equal blocks get the same integer id (the ``name`` column). Pairs of
adjacent ids then get ids in the same way, until a single id represents each text; see R. Karp,
R. Miller and A. Rosenberg, "Rapid identification of repeated patterns in strings, trees and arrays"
(1972). Ids are assigned by comparing content, so different texts never collide, and no sorted row
is larger than a block regardless of text length. Only built-in Spark expressions are used.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybook.functions.arithmetic import integer_divide
from tallybook.llm.corpus import (
    DOC_KEY,
    choose_representatives,
    keep_representatives,
    key_columns,
    text_or_empty,
)
from tallybook.operators.skew import get_shuffle_partitions
from tallybook.sources.scratch import stage

_WHITE_SPACE = " \t\n\x0b\x0c\r"

# Sample this many rows per task; a symbol seen at least half as many times is a hot key. Hot keys
# get their ids from a bounded broadcast table, so their rows need not share a partition.
_SAMPLE_PER_TASK = 32
_MAX_FREQUENT = 8192


def find_exact_duplicates(docs: DataFrame, block_bytes: int = 1024) -> DataFrame:
    """Group documents whose texts are identical after removing all ASCII whitespace.

    Each group keeps the row with the most code points, breaking ties by smallest id, nulls last.
    Returns each row's ``doc_id`` and ``text_hash``, the ``keep_id`` of its group's representative,
    the ``group_size`` in rows, a ``kept`` flag, and the ``text_sha256`` of its text without
    whitespace, which is informational and not used for grouping. Null, empty and blank texts form
    one group. At most one copy of a repeated row is kept.
    """
    if block_bytes < 1:
        raise ValueError(f"block_bytes must be positive, not {block_bytes}")
    members = (
        _assign_content_ids(docs, block_bytes)
        .groupBy("identity", *DOC_KEY, "summary")
        .agg(F.sum("copies").alias("copies"))
    )
    decisions = choose_representatives(
        members, "identity", -F.col("summary.code_points")
    )
    return decisions.select(
        *DOC_KEY, "keep_id", "group_size", "kept", "summary.text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = 1024) -> DataFrame:
    """Return the rows of ``docs`` that :func:`find_exact_duplicates` keeps, with all columns."""
    return keep_representatives(docs, find_exact_duplicates(docs, block_bytes))


def _assign_content_ids(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each row an ``identity``: the level at which it reduces to a single id, and that id."""
    sampled_docs = _sample(docs.select("doc_id", "text"), docs.count())
    symbols = _split_into_blocks(docs, block_bytes)
    sample = _split_into_blocks(sampled_docs, block_bytes)
    resolved_dfs = []
    for level in count():
        symbol_ids = stage(_assign_symbol_ids(symbols, sample))
        identity = F.struct(F.lit(level).alias("level"), "name").alias("identity")
        resolved_dfs.append(
            symbol_ids.filter("last = 0").select(
                identity, *DOC_KEY, "summary", "copies"
            )
        )
        pending = symbol_ids.filter("last > 0")
        n_pending = pending.count()
        if not n_pending:
            return reduce(DataFrame.union, resolved_dfs)
        symbols = _pair_adjacent_ids(pending)
        sample = _sample(_pair_adjacent_ids(pending), n_pending // 2)


def _split_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Explode texts into one row per block (``symbol``), with ``position`` from 0 to ``last``.

    The first block carries the text's ``summary``. An empty text still produces one block.
    """
    stripped_text = reduce(
        lambda text, char: F.replace(text, F.lit(char)), _WHITE_SPACE, text_or_empty()
    )
    texts = docs.select(
        *key_columns(),
        F.length(text_or_empty()).alias("code_points"),
        stripped_text.cast("binary").alias("content"),
    )
    last_position = integer_divide(
        F.greatest(F.length("content") - 1, F.lit(0)), block_bytes
    ).cast("int")

    def extract_block(position: Column) -> Column:
        return F.substring("content", position * block_bytes + 1, block_bytes)

    with_blocks = texts.select(
        *DOC_KEY,
        last_position.alias("last"),
        F.struct("code_points", F.sha2("content", 256).alias("text_sha256")).alias(
            "summary"
        ),
        F.transform(F.sequence(F.lit(0), last_position), extract_block).alias("blocks"),
    )
    return (
        with_blocks.select(
            "*", F.posexplode_outer("blocks").alias("position", "symbol")
        )
        .drop("blocks")
        .withColumn("summary", F.when(F.col("position") == 0, F.col("summary")))
        .withColumn("copies", (F.col("position") == 0).cast("long"))
    )


def _pair_adjacent_ids(symbol_ids: DataFrame) -> DataFrame:
    """Pair adjacent ids into the next level's symbols, padding an unpaired last id with null."""
    pair_ids = [
        F.max(F.when(F.col("position") % 2 == parity, F.col("name")))
        for parity in (0, 1)
    ]
    parent_positions = [
        F.shiftright(column, 1).alias(column) for column in ("last", "position")
    ]
    return symbol_ids.groupBy(*DOC_KEY, *parent_positions).agg(
        F.array(*pair_ids).alias("symbol"),
        F.max("summary").alias("summary"),
        F.sum("copies").alias("copies"),
    )


def _assign_symbol_ids(symbols: DataFrame, sample: DataFrame) -> DataFrame:
    """Replace each ``symbol`` with an id (``name``) that is unique to its value.

    A hot key's id is its negated rank among the sorted hot keys. Any other id is derived from the
    symbol's partition and the position of its first row in that sorted partition, so it is stable
    across task retries. The sample only determines which of the two methods is used.
    """
    hot_keys = (
        sample.groupBy("symbol")
        .count()
        .filter(F.col("count") >= _SAMPLE_PER_TASK // 2)
        .orderBy(F.desc("count"), "symbol")
        .limit(_MAX_FREQUENT)
        .select(
            "symbol", (-F.row_number().over(Window.orderBy("symbol"))).alias("listed")
        )
    )
    salt = F.when(F.col("listed").isNotNull(), F.hash(*DOC_KEY, "position", "origin"))
    first_row_id = F.min("place").over(Window.partitionBy("symbol", "salt"))
    return (
        symbols.join(F.broadcast(hot_keys), "symbol", "left")
        .withColumn("origin", F.spark_partition_id())
        .withColumns(
            {"salt": salt, "symbol": F.when(F.col("listed").isNull(), F.col("symbol"))}
        )
        .repartition(get_shuffle_partitions(symbols.sparkSession), "symbol", "salt")
        .sortWithinPartitions("symbol", "salt")
        .withColumn("place", F.monotonically_increasing_id())
        .withColumn("name", F.coalesce("listed", first_row_id))
        .select(*DOC_KEY, "last", "position", "name", "summary", "copies")
    )


def _sample(df: DataFrame, rows: int) -> DataFrame:
    sample_size = _SAMPLE_PER_TASK * get_shuffle_partitions(df.sparkSession)
    return df.sample(fraction=sample_size / max(rows, sample_size), seed=0)
