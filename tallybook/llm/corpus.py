"""Helpers for reading a documents table and applying filtering and deduplication decisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.operators.lookups import broadcast_if_small, join_lookup
from tallybook.operators.skew import repeat_rows
from tallybook.sources.scratch import stage

# Composite key that identifies a document. Rows with the same key are duplicates.
DOC_KEY = ("doc_id", "text_hash")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def key_columns() -> list[Column]:
    """Return the column expressions that compute :data:`DOC_KEY` for a documents table."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias(DOC_KEY[1]),
    ]


def select_utf8_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select :data:`DOC_KEY`, any ``extra_cols``, and ``text`` as non-null UTF-8 bytes."""
    return docs.select(
        *key_columns(), *extra_cols, text_or_empty().cast("binary").alias("text")
    )


def corpus_size(docs: DataFrame) -> tuple[int, int]:
    """Return the row count and the total text size in bytes."""
    row_count, text_bytes = docs.agg(
        F.count("*"), F.sum(F.octet_length(text_or_empty()))
    ).first()
    return row_count, text_bytes or 0


def drop_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose :data:`DOC_KEY` is in ``rejected``, keeping all columns."""
    return _join_on_doc_key(docs, rejected, "left_anti").select("row.*")


def choose_representatives(
    members: DataFrame, group_col: str, *order_by: Column
) -> DataFrame:
    """Choose the first row per ``group_col``, ordered by ``order_by``, then by ID with nulls last.

    ``members`` has one row per :data:`DOC_KEY` with its ``copies`` count, and is scanned once. The
    result has one row per copy, with the group's ``keep_id`` and ``group_size`` and a ``kept`` flag
    that marks the representative.
    """
    members = stage(members)
    sort_key = F.struct(*order_by, F.col("doc_id").isNull(), *DOC_KEY)
    groups = members.groupBy(group_col).agg(
        F.min(sort_key).alias("best"), F.sum("copies").alias("size")
    )
    best_key = F.coalesce("best", sort_key)
    decisions = join_lookup(
        members, stage(groups.filter("size > 1")), group_col, "left"
    ).select(
        *members.drop(group_col).columns,
        best_key["doc_id"].alias("keep_id"),
        F.coalesce("size", "copies").alias("group_size"),
        (best_key == sort_key).alias("kept"),
    )
    duplicates = repeat_rows(
        decisions.withColumn("kept", F.lit(False)), F.col("copies") - 1
    )
    return decisions.union(duplicates).drop("copies")


def keep_representatives(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` marked as ``kept`` by deduplication, with all columns.

    If a kept document has duplicate rows, exactly one is retained. ``decisions`` is scanned once.
    """
    keep_flags = decisions.groupBy(*DOC_KEY).agg(
        F.max("kept").alias("any"), F.min("kept").alias("all")
    )
    affected_keys = stage(keep_flags.filter(~F.col("all")))
    unaffected_docs = drop_documents(docs, affected_keys)
    duplicate_keys = affected_keys.filter(F.col("any"))
    if duplicate_keys.isEmpty():
        return unaffected_docs
    first_row = F.min_by("row", F.to_json("row")).alias("row")
    deduplicated = (
        _join_on_doc_key(docs, duplicate_keys, "left_semi")
        .groupBy("key")
        .agg(first_row)
    )
    return unaffected_docs.union(deduplicated.select("row.*"))


def _join_on_doc_key(docs: DataFrame, doc_keys: DataFrame, how: str) -> DataFrame:
    """Join on :data:`DOC_KEY`, broadcasting a small key set to avoid shuffling the text."""
    keyed_docs = docs.select(
        F.struct(*key_columns()).alias("key"), F.struct("*").alias("row")
    )
    distinct_keys = stage(doc_keys.select(F.struct(*DOC_KEY).alias("key")).distinct())
    return keyed_docs.join(broadcast_if_small(distinct_keys), "key", how)
