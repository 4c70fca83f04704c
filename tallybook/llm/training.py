"""Select a size-limited sample of labelled documents for training a classifier."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybook.llm.corpus import text_or_empty
from tallybook.sources.scratch import stage


@dataclass(frozen=True)
class SampleLimits:
    """The maximum document count and approximate maximum text size of a training sample."""

    documents: int
    text_bytes: int


def is_in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``.

    Evaluates to false for a null ``doc_id``.
    """
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, limits: SampleLimits
) -> DataFrame:
    """Return a deterministic sample with ``doc_id``, the full ``text`` and a boolean ``label``.

    ``labels`` must have ``doc_id`` and a 0/1 column named by ``label_col``. Null ids and labels are
    dropped. Rows are deduplicated by id: a document is positive if any of its labels is, and keeps
    its lexicographically smallest text.
    """
    sample_order = F.xxhash64("doc_id"), F.col("doc_id")
    sampled_labels = (
        labels.filter(F.col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col(label_col).cast("boolean")).alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(*sample_order)
        .limit(limits.documents)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    sample = stage(texts.groupBy("doc_id", "label").agg(F.min("text").alias("text")))
    sizes = sample.select("doc_id", F.octet_length("text").alias("size"))
    preceding_bytes = F.sum("size").over(Window.orderBy(*sample_order)) - F.col("size")
    within_limit = sizes.withColumn("before", preceding_bytes).filter(
        F.col("before") < limits.text_bytes
    )
    return sample.join(F.broadcast(within_limit), "doc_id", "left_semi")
