"""Detect benchmark contamination in training documents using winnowing.

Winnowing keeps only the minimum k-gram hash in each sliding window; see S. Schleimer, D. Wilkerson
and A. Aiken, "Winnowing: local algorithms for document fingerprinting" (2003). The selection
depends only on the window's contents, so texts that share a window also share a fingerprint and
there are no false negatives. Documents are joined to the benchmark on fingerprint, and each
candidate is expanded to full windows and compared word for word, so there are no false positives.

Words are runs of ASCII letters, ASCII digits and non-ASCII characters. Only A-Z are lowercased.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.llm.corpus import (
    DOC_KEY,
    drop_documents,
    select_utf8_texts,
    text_or_empty,
)
from tallybook.llm.tasks import to_list_array, map_texts, replace_text
from tallybook.llm.words import ALPHANUMERIC, TokenizedTexts, rolling_hashes, mix64
from tallybook.operators.lookups import broadcast_if_small
from tallybook.operators.skew import join_null_safe
from tallybook.sources.scratch import stage

# Executors receive a fixed-size Bloom filter (2**27 bits, 16 MiB) with two bits set per benchmark
# fingerprint. It drops nearly all unmatched fingerprints before the join, with no false negatives.
_PREFILTER_BITS = 27

# A fingerprint, the word position of its k-gram, and the context words starting at ``first``.
_ANCHOR_SCHEMA = (
    "struct<fingerprint: long, position: long, first: long, context: binary>"
)


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Find each document's overlap with ``benchmark``, a table of ``item_id`` and ``text``.

    A word is contaminated if it is part of a sequence matching ``window`` consecutive words of an
    item, or all of a shorter item. For every row, returns ``doc_id``, ``text_hash``, ``n_words``,
    the contaminated word count ``n_hit``, the merged ``spans`` of contaminated words (``start``
    and exclusive ``end``), and the sorted ``item_ids``. Null texts and texts without words never
    match on either side. An item with a null ID still matches but is omitted from ``item_ids``.
    """
    if window < 1:
        raise ValueError(f"window must be positive, not {window}")
    windows = stage(_benchmark_windows(benchmark, window))
    doc_anchors = stage(_document_anchors(docs, windows))
    matches = stage(
        _find_window_matches(doc_anchors, windows)
        .groupBy(*DOC_KEY)
        .agg(
            _merge_spans(F.collect_set(F.struct("start", "end"))).alias("spans"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    non_null_arrays = {
        name: F.coalesce(name, F.array()) for name in ("spans", "item_ids")
    }
    n_hit = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )
    return (
        join_null_safe(
            doc_anchors.drop("anchors"), broadcast_if_small(matches), DOC_KEY, "left"
        )
        .withColumns(non_null_arrays)
        .select(*DOC_KEY, "n_words", n_hit.alias("n_hit"), "spans", "item_ids")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by :func:`detect_contamination`, keeping all columns."""
    return drop_documents(
        docs, detect_contamination(docs, benchmark, window).filter("n_hit > 0")
    )


def winnow(
    word_hashes: np.ndarray, starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and value of the minimum k-gram hash in each window.

    Windows begin at ``starts`` and span ``width`` words; k is half of ``width``, rounded up. Ties
    are broken by taking the rightmost k-gram.
    """
    k = _kgram_size(width)
    kgram_hashes = mix64(rolling_hashes(word_hashes, k) + width)
    num_windows = max(len(word_hashes) - width + 1, 0)
    min_hashes = kgram_hashes[:num_windows]
    min_offsets = np.zeros(num_windows, np.int32)
    for offset in range(1, width - k + 1):
        candidates = kgram_hashes[offset : offset + num_windows]
        np.maximum(
            min_offsets, (candidates <= min_hashes) * np.int32(offset), out=min_offsets
        )
        min_hashes = np.minimum(min_hashes, candidates)
    return starts + min_offsets[starts], min_hashes[starts].view(np.int64)


def _benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each item's windows with their ``words``, ``fingerprint`` and its offset ``into``."""
    items = benchmark.select(
        "item_id", text_or_empty().cast("binary").alias("text")
    ).distinct()

    def fingerprint_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = TokenizedTexts(batch["text"].to_pylist(), ALPHANUMERIC, lower=True)
        hashes = words.hashes()
        item_indices = words.owners()
        widths = np.clip(words.counts, 1, window)
        window_batches = []
        for width in np.unique(widths).tolist():
            starts = words.window_starts(width)
            starts = starts[widths[item_indices[starts]] == width]
            positions, fingerprints = winnow(hashes, starts, width)
            window_batches.append(
                pa.record_batch(
                    {
                        "item_id": batch["item_id"].take(item_indices[starts]),
                        "fingerprint": fingerprints,
                        "into": positions - starts,
                        "width": np.full(len(starts), width),
                        "words": _extract_passages(words, starts, starts + width),
                    }
                )
            )
        return pa.concat_batches(window_batches)

    item_id_type = items.schema["item_id"].dataType.simpleString()
    schema = (
        f"item_id {item_id_type}, fingerprint long, into long, width long, words binary"
    )
    return map_texts(items, fingerprint_batch, schema)


def _document_anchors(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Return each row's ``n_words`` and ``anchors``, the fingerprints that pass the prefilter."""
    widths = [row.width for row in windows.select("width").distinct().collect()] or [1]
    prefilter = docs.sparkSession.sparkContext.broadcast(_build_prefilter(windows))

    def fingerprint_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = TokenizedTexts(batch["text"].to_pylist(), ALPHANUMERIC, lower=True)
        anchors = _extract_anchors(words, widths, prefilter.value)
        return replace_text(batch, n_words=words.counts, anchors=anchors)

    schema = (
        f"doc_id long, text_hash long, n_words long, anchors array<{_ANCHOR_SCHEMA}>"
    )
    return map_texts(select_utf8_texts(docs), fingerprint_batch, schema)


def _extract_anchors(
    words: TokenizedTexts, widths: Sequence[int], prefilter: np.ndarray
) -> pa.ListArray:
    hashes, candidates = words.hashes(), []
    for width in widths:
        positions, fingerprints = winnow(hashes, words.window_starts(width), width)
        indices = np.flatnonzero(np.diff(positions, prepend=-1))
        for shift in (0, _PREFILTER_BITS):
            bit_indices = fingerprints[indices] >> shift & (1 << _PREFILTER_BITS) - 1
            indices = indices[
                prefilter[bit_indices >> 6] >> (bit_indices & 63) & 1 == 1
            ]
        anchor_pos = positions[indices]
        earliest_start = anchor_pos + _kgram_size(width) - width
        candidates.append(
            np.stack(
                [fingerprints[indices], anchor_pos, earliest_start, anchor_pos + width]
            )
        )
    candidates = np.concatenate(candidates, axis=1)
    fingerprints, positions, starts, ends = candidates.take(
        np.argsort(candidates[1]), axis=1
    )

    doc_indices = np.searchsorted(words.firsts, positions, side="right") - 1
    doc_offsets = words.firsts[doc_indices]
    starts = np.maximum(starts, doc_offsets)
    ends = np.minimum(ends, words.firsts[doc_indices + 1])
    anchors = pa.record_batch(
        {
            "fingerprint": fingerprints,
            "position": positions - doc_offsets,
            "first": starts - doc_offsets,
            "context": _extract_passages(words, starts, ends),
        }
    )
    return to_list_array(
        anchors.to_struct_array(), np.searchsorted(positions, words.firsts)
    )


def _build_prefilter(windows: DataFrame) -> np.ndarray:
    mask = (1 << _PREFILTER_BITS) - 1
    bits = [
        F.shiftright("fingerprint", shift).bitwiseAND(mask)
        for shift in (0, _PREFILTER_BITS)
    ]
    cells = (
        windows.select(F.explode(F.array(*bits)).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("cell"))
        .agg(F.bit_or(F.expr("shiftleft(1L, bit % 64)")).alias("bits"))
        .toArrow()
    )
    prefilter = np.zeros(1 << _PREFILTER_BITS - 6, np.int64)
    prefilter[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return prefilter


def _find_window_matches(doc_anchors: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the ``start``, ``end`` and ``item_id`` of each benchmark window found in a document.

    Each fingerprint match is expanded once per distinct offset and width rather than once per
    window, which avoids a join explosion when a k-gram is frequent on both sides.
    """
    alignments = stage(windows.select("fingerprint", "into", "width").distinct())
    item_lookup = stage(
        windows.select(F.col("words").cast("string"), "width", "item_id").distinct()
    )
    start = F.col("position") - F.col("into")
    context = F.split(F.col("context").cast("string"), " ")
    context_offset = F.when(start >= F.col("first"), start - F.col("first"))
    words = F.array_join(
        F.slice(context, context_offset + 1, F.col("width")), " "
    ).alias("words")
    return (
        doc_anchors.select(*DOC_KEY, F.inline("anchors"))
        .join(broadcast_if_small(alignments), "fingerprint")
        .select(*DOC_KEY, start.alias("start"), "width", words)
        .join(broadcast_if_small(item_lookup), ["words", "width"])
        .withColumn("end", F.col("start") + F.col("width"))
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into sorted, disjoint spans.

    With starts and ends sorted separately, a gap occurs where an end is less than the next start.
    """

    def merge_sorted(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (F.get(ends, i - 1) < start)
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda a, b: F.struct(a.alias("start"), b.alias("end")),
        )

    sorted_bounds = [
        F.sort_array(spans[field]).alias(f"{field}s") for field in ("start", "end")
    ]
    # Wrap the sorted arrays in a single-element array so that they are evaluated only once.
    return F.transform(F.array(F.struct(*sorted_bounds)), merge_sorted)[0]


def _extract_passages(
    words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> pa.BinaryArray:
    spans = map(slice, starts.tolist(), ends.tolist())
    return pa.array([b" ".join(words.spell(span)) for span in spans], pa.binary())


def _kgram_size(width: int) -> int:
    return (width + 1) // 2
