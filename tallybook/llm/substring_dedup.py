"""Substring deduplication: remove passages that already appear in an earlier document.

Every window of consecutive words gets two independent Rabin-Karp hashes. One selects the shuffle
bucket, so that identical windows are co-located. The other, a 64-bit hash, identifies the window
within its bucket. Buckets have a fixed size, so the false positive probability per window is below
10**-12 regardless of corpus size.

Words are split on ASCII whitespace and compared without normalization.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.llm.bundles import bundle_bounds, pack_bundles_by_key, unpack_bundles
from tallybook.llm.corpus import corpus_size, select_utf8_texts
from tallybook.llm.tasks import (
    group_by_bucket,
    balanced_bucket_count,
    map_texts,
    replace_text,
    run_bounds,
)
from tallybook.llm.words import TokenizedTexts, rolling_hashes, mix64
from tallybook.operators.skew import (
    find_hot_keys,
    join_null_safe,
    get_shuffle_partitions,
)

# Approximate amount of input text per bucket.
_BUCKET_BYTES = 8 << 20

# Base of the bucketing hash. It can be any odd number other than the base of the window hash.
_BUCKET_HASH_BASE = 0xD1342543DE82EF95

_WINDOWS_SCHEMA = "bucket long, hashes binary, doc_ids binary, settled boolean"
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_RESULT_SCHEMA = (
    "doc_id long, text_hash long, n_words long, n_removed long, "
    "removed array<struct<start: long, end: long>>, kept_text binary"
)


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every run of ``window`` words that also appears under a smaller ``doc_id``.

    Returns each row's ``doc_id``, ``text_hash``, ``n_words`` and ``n_removed``, the maximal
    ``removed`` word spans as ``start`` and exclusive ``end``, and the remaining words, joined by
    single spaces, as ``kept_text``. Windows are matched against the original input, before any
    removal. Duplicates within a document, or between rows with the same id, are ignored. Rows with
    a null id are excluded from matching, so they have no words removed and cause no removals.
    """
    if window < 1:
        raise ValueError(f"window must be positive, not {window}")
    texts = select_utf8_texts(docs)
    num_buckets = balanced_bucket_count(
        docs.sparkSession, corpus_size(docs)[1] // _BUCKET_BYTES
    )
    texts_with_id = texts.select("doc_id", "text").filter("doc_id is not null")
    windows = map_texts(
        texts_with_id,
        lambda batch: _route_windows(batch, window, num_buckets),
        _WINDOWS_SCHEMA,
    )
    duplicates = group_by_bucket(windows, "bucket", num_buckets).applyInArrow(
        _find_duplicate_windows, "doc_id long, hash long"
    )
    texts_with_hashes = _join_duplicate_hashes(texts, duplicates)
    result = map_texts(
        texts_with_hashes,
        lambda batch: _remove_duplicate_spans(batch, window),
        _RESULT_SCHEMA,
    )
    return result.withColumn("kept_text", F.col("kept_text").cast("string"))


def _join_duplicate_hashes(texts: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Join each text to its id's set of duplicate hashes, bounded by that id's window count.

    Hot ids, such as null, are salted across all partitions to avoid skew.
    """
    num_partitions = get_shuffle_partitions(texts.sparkSession)
    hot_keys = F.broadcast(
        find_hot_keys(texts, "doc_id").withColumn("salts", F.lit(num_partitions))
    )
    num_salts = F.coalesce("salts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            join_null_safe(df, hot_keys, ["doc_id"], "left")
            .withColumn("salt", salt)
            .drop("salts")
        )

    hashes_by_doc = (
        add_salt(duplicates, F.explode(F.sequence(F.lit(0), num_salts - 1)))
        .groupBy("doc_id", "salt")
        .agg(F.collect_set("hash").alias("repeats"))
    )
    salted_texts = add_salt(texts, F.spark_partition_id() % num_salts)
    return salted_texts.join(hashes_by_doc, ["doc_id", "salt"], "left").drop("salt")


def _route_windows(
    batch: pa.RecordBatch, window: int, num_buckets: int
) -> pa.RecordBatch:
    """Bundle a batch's windows by bucket.

    Each distinct window is sent to its bucket once, with its smallest ``doc_id`` in the batch, so
    frequent passages do not skew a bucket. Its occurrences in other documents are known duplicates:
    they are flagged as ``settled`` and pass through a bucket chosen by their ``doc_id``.
    """
    words = TokenizedTexts(batch["text"].to_pylist())
    word_hashes = words.hashes()
    starts = words.window_starts(window)
    hashes = rolling_hashes(word_hashes, window)[starts].view(np.int64)
    doc_ids = batch["doc_id"].to_numpy()[words.owners()[starts]]
    first_indices, duplicate_indices = _split_first_and_duplicates(hashes, doc_ids)
    bucket_hashes = rolling_hashes(word_hashes, window, _BUCKET_HASH_BASE)[
        starts[first_indices]
    ]

    def pack_by_bucket(
        indices: np.ndarray, bucket_keys: np.ndarray, known_duplicate: bool
    ) -> pa.RecordBatch:
        bucket_ids = (mix64(bucket_keys.view(np.uint64)) % num_buckets).view(np.int64)
        rows = pack_bundles_by_key(
            "bucket", bucket_ids, hashes=hashes[indices], doc_ids=doc_ids[indices]
        )
        return rows.append_column("settled", pa.repeat(known_duplicate, len(rows)))

    candidates = pack_by_bucket(first_indices, bucket_hashes, known_duplicate=False)
    return pa.concat_batches(
        [
            candidates,
            pack_by_bucket(
                duplicate_indices, doc_ids[duplicate_indices], known_duplicate=True
            ),
        ]
    )


def _find_duplicate_windows(bucket: pa.Table) -> pa.Table:
    """Return the ``doc_id`` and ``hash`` of a bucket's windows that also occur under a lower id."""
    hashes = unpack_bundles(bucket["hashes"])
    doc_ids = unpack_bundles(bucket["doc_ids"])
    is_duplicate = np.repeat(
        bucket["settled"].to_numpy(), np.diff(bundle_bounds(bucket["hashes"]))
    )
    is_duplicate[_split_first_and_duplicates(hashes, doc_ids)[1]] = True
    return pa.table({"doc_id": doc_ids[is_duplicate], "hash": hashes[is_duplicate]})


def _split_first_and_duplicates(
    hashes: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's index in its first document and in each later one, both in input order."""
    order = np.argsort(hashes)
    counts = np.diff(run_bounds(hashes[order]))
    repeated = order[np.repeat(counts > 1, counts)]
    repeated = repeated[np.lexsort((doc_ids[repeated], hashes[repeated]))]
    previous, current = repeated[:-1], repeated[1:]
    same_hash = hashes[current] == hashes[previous]
    is_first = np.ones(len(hashes), bool)
    is_first[current[same_hash]] = False
    duplicate_indices = current[same_hash & (doc_ids[current] != doc_ids[previous])]
    return np.flatnonzero(is_first), np.sort(duplicate_indices)


def _remove_duplicate_spans(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Merge each text's duplicate windows into spans and remove them."""
    texts = batch["text"].to_pylist()
    affected_rows = pc.indices_nonzero(batch["repeats"].is_valid()).to_pylist()
    words = TokenizedTexts([texts[row] for row in affected_rows])
    hashes = rolling_hashes(words.hashes(), window).view(np.int64)
    removed_spans = [[] for _ in texts]
    for row, offset, word_count in zip(affected_rows, words.firsts, words.counts):
        doc_hashes = hashes[offset : offset + max(word_count - window + 1, 0)]
        starts = np.flatnonzero(
            np.isin(doc_hashes, batch["repeats"][row].values.to_numpy())
        )
        runs = np.split(starts, np.flatnonzero(np.diff(starts) > window) + 1)
        removed_spans[row] = [(run[0], run[-1] + window) for run in runs if len(run)]

    n_words, n_removed, kept_texts = [], [], []
    for text, spans in zip(texts, removed_spans, strict=True):
        kept_words = text.split()
        n_words.append(len(kept_words))
        for start, end in reversed(spans):
            del kept_words[start:end]
        n_removed.append(n_words[-1] - len(kept_words))
        kept_texts.append(b" ".join(kept_words))
    return replace_text(
        batch.drop_columns("repeats"),
        n_words=pa.array(n_words),
        n_removed=pa.array(n_removed),
        removed=pa.array(removed_spans, _SPANS_TYPE),
        kept_text=pa.array(kept_texts),
    )
