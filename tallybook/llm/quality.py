"""Score document quality using attention pooling over passages.

Labels are document-level only. The model learns which passages determine the label, so a single
low-quality passage in a long document is not averaged out.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallybook.llm.attention import GatedAttentionNetwork
from tallybook.llm.corpus import select_utf8_texts
from tallybook.llm.tasks import (
    to_list_array,
    map_texts,
    sizes_to_offsets,
    replace_text,
    run_bounds,
)
from tallybook.llm.training import SampleLimits, sample_labelled_documents
from tallybook.llm.words import TokenizedTexts, byte_class, rolling_hashes

DEFAULT_SAMPLE_LIMITS = SampleLimits(documents=8000, text_bytes=32 << 20)

_PASSAGE_BYTES = 512
_MAX_WORD_LENGTH = 16
_WORD_BUCKETS = 64
_REPETITION_NGRAM_SIZES = (1, 3)

# Byte classes used as passage frequency features: common punctuation, then broader categories.
_BYTE_CLASSES = [
    b"[%b]" % chars
    for chars in rb". , ! ? :; '\" | \- ()\[\]{} <>=/ #$%&*@ _~^+".split()
]
_BYTE_CLASSES += [
    rb"[a-z]",
    rb"[A-Z]",
    rb"[aeiouAEIOU]",
    rb"\d",
    rb" ",
    rb"\n",
    rb"[^\w\s\x80-\xff]",
]
_BYTE_CLASSES += [rb"[\x00-\x08\x0e-\x1f]", rb"[\xc2-\xdf]", rb"[\xe0-\xf4]"]
_BYTE_CLASS_TABLE = np.array(
    [list(byte_class(pattern)) for pattern in _BYTE_CLASSES], np.float32
).T

_NUM_FEATURES = (
    len(_BYTE_CLASSES)
    + _MAX_WORD_LENGTH
    + _WORD_BUCKETS
    + len(_REPETITION_NGRAM_SIZES)
    + 1
)


@dataclass(frozen=True)
class QualityModel:
    """A fitted network, with the centre and scale used to standardize its passage features."""

    network: GatedAttentionNetwork
    centre: np.ndarray | float = 0.0
    scale: np.ndarray | float = 1.0


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    limits: SampleLimits = DEFAULT_SAMPLE_LIMITS,
    steps: int = 800,
) -> QualityModel:
    """Fit a quality model on a sample of the labelled documents, capped by ``limits``.

    Passage features are extracted on the executors and collected in place of the text. If there are
    no labelled documents, the model scores every document 0.5.
    """

    def featurize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        features, passage_counts = extract_passage_features(batch["text"].to_pylist())
        return replace_text(
            batch,
            bag=to_list_array(
                features.ravel(), sizes_to_offsets(passage_counts) * _NUM_FEATURES
            ),
        )

    sample = select_utf8_texts(
        sample_labelled_documents(docs, labels, label, limits), "label"
    ).drop("text_hash")
    features_df = map_texts(
        sample, featurize_batch, "doc_id long, label boolean, bag array<float>"
    )
    training_data = features_df.toArrow().sort_by("doc_id")
    network = GatedAttentionNetwork(_NUM_FEATURES)
    if not training_data.num_rows:
        return QualityModel(network)
    bags = [
        bag.values.to_numpy().reshape(-1, _NUM_FEATURES) for bag in training_data["bag"]
    ]
    passages = np.concatenate(bags)
    # Keep the scale at 0.1 or above to avoid amplifying noise in near-constant features.
    centre = passages.mean(axis=0)
    scale = passages.std(axis=0) + 0.1
    network.fit(
        [(bag - centre) / scale for bag in bags],
        training_data["label"].to_numpy(),
        steps,
    )
    return QualityModel(network, centre, scale)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash`` and ``score``, the probability of high quality.

    ``attention`` lists the weight of each passage, in order. A null or empty text is scored as a
    single empty passage.
    """

    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        features, passage_counts = extract_passage_features(batch["text"].to_pylist())
        result = model.network.forward(
            (features - model.centre) / model.scale, passage_counts
        )
        attention = to_list_array(result.attention, sizes_to_offsets(passage_counts))
        return replace_text(batch, score=result.probability, attention=attention)

    schema = "doc_id long, text_hash long, score double, attention array<double>"
    return map_texts(select_utf8_texts(docs), score_batch, schema)


def extract_passage_features(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the passage count of each text.

    Texts are split evenly into passages of at most 512 bytes. Features are the square roots of the
    relative frequencies of byte classes, word lengths, hashed words and repeated word n-grams, and
    of the normalized passage length.
    """
    words = TokenizedTexts(texts)
    text_bytes = np.diff(words.text_starts)
    passage_counts = -(-text_bytes // _PASSAGE_BYTES)
    text_indices = np.repeat(np.arange(len(texts)), passage_counts)
    index_in_text = (
        np.arange(len(text_indices)) - sizes_to_offsets(passage_counts)[text_indices]
    )
    starts = (
        words.text_starts[text_indices]
        + index_in_text * text_bytes[text_indices] // passage_counts[text_indices]
    )
    lengths = np.diff(starts, append=words.text_starts[-1])
    passage_ids = np.arange(len(starts))

    def histogram(
        row_indices: np.ndarray, values: np.ndarray | int, bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            row_indices * bins + values, minlength=len(passage_ids) * bins
        )
        return counts.reshape(-1, bins).astype(np.float32)

    content = np.frombuffer(words.data, np.uint8)[starts[0] : words.text_starts[-1]]
    byte_class_counts = (
        histogram(np.repeat(passage_ids, lengths), content, 256) @ _BYTE_CLASS_TABLE
    )

    word_counts = np.diff(
        np.searchsorted(words.starts, starts), append=len(words.starts)
    )
    word_passage_ids = np.repeat(passage_ids, word_counts)
    hashes = words.hashes()
    word_features = [
        histogram(
            word_passage_ids,
            np.minimum(words.ends - words.starts, _MAX_WORD_LENGTH) - 1,
            _MAX_WORD_LENGTH,
        ),
        histogram(
            word_passage_ids, hashes.view(np.int64) % _WORD_BUCKETS, _WORD_BUCKETS
        ),
    ]
    for ngram_size in _REPETITION_NGRAM_SIZES:
        ngram_starts = words.window_starts(ngram_size)
        ngram_hashes = (rolling_hashes(hashes, ngram_size)[ngram_starts] >> 32).view(
            np.int64
        )
        keys = np.sort(word_passage_ids[ngram_starts] << 32 | ngram_hashes)
        word_features.append(
            histogram(np.delete(keys, run_bounds(keys)[:-1]) >> 32, 0, 1)
        )

    lengths = lengths[:, None]
    word_frequencies = np.hstack(word_features) / np.maximum(word_counts, 1)[:, None]
    features = np.hstack(
        [byte_class_counts / lengths, word_frequencies, lengths / _PASSAGE_BYTES]
    )
    return np.sqrt(features).astype(np.float32), passage_counts
