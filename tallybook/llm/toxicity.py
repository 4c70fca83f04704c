"""Score the toxicity of deobfuscated text.

Texts are normalized by :mod:`tallybook.llm.deobfuscation`. Their words and word prefixes are the
*terms* of a noisy-OR model: each distinct term has its own probability of making a text toxic.
Nearly all probabilities are zero, so a single insult counts at any text length, and a long benign
text does not accumulate a high score. Repetition of a word is a separate term, because some words
are benign when used only once.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.llm.corpus import drop_documents, select_utf8_texts
from tallybook.llm.deobfuscation import Deobfuscator, fit_character_model
from tallybook.llm.tasks import (
    Batches,
    to_list_array,
    flatten_lists,
    map_text_partitions,
    replace_text,
)
from tallybook.llm.training import SampleLimits, sample_labelled_documents
from tallybook.llm.words import ALPHANUMERIC, TokenizedTexts
from tallybook.sources.scratch import release_staged_table, stage

DEFAULT_SAMPLE_LIMITS = SampleLimits(documents=20_000, text_bytes=64 << 20)

_PREFIX_BYTES = range(4, 11)

# Each word expands to several terms, so batches are smaller than in other operators.
_BATCH_BYTES = 1 << 19

# A word or prefix counts as repeated if it recurs in some passage at least once per this many
# words. Two occurrences within twice this distance suffice, regardless of the surrounding text.
_TERM_REPETITION_WORDS = 400

# A candidate term must occur in at least this many toxic texts, and that count must exceed the
# count expected by chance by this many standard deviations.
_MIN_TOXIC_TEXTS = 3
_MIN_DEVIATIONS = 4.0

# Smoothing: a pseudocount of non-toxic texts added to every term to regularize rare ones.
_PRIOR_TEXTS = 1.0
_ITERATIONS = 200
_MIN_TERM_PROBABILITY = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """A character model, hashed ``terms``, their probabilities (``chances``) and a base rate."""

    character_costs: np.ndarray
    terms: np.ndarray
    chances: np.ndarray
    base_chance: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    limits: SampleLimits = DEFAULT_SAMPLE_LIMITS,
) -> ToxicityModel:
    """Fit a character model on all ``docs`` and term probabilities on a labelled sample.

    The sample is capped by ``limits``. With no toxic examples, the model scores every text as zero.
    """
    costs = fit_character_model(docs)
    sample = select_utf8_texts(
        sample_labelled_documents(docs, labels, label, limits), "label"
    ).drop("text_hash")
    schema = "doc_id long, label boolean, terms array<long>"
    doc_terms = stage(_map_deobfuscated(sample, costs, _to_term_lists, schema))
    num_docs, num_toxic = doc_terms.agg(F.count("*"), F.count_if("label")).first()

    toxic_rate = num_toxic / max(num_docs, 1)
    excess = F.col("toxic") - toxic_rate * F.col("seen")
    candidates = (
        doc_terms.select("label", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("seen"), F.count_if("label").alias("toxic"))
        .filter(F.col("toxic") >= _MIN_TOXIC_TEXTS)
        .filter(
            excess
            > _MIN_DEVIATIONS * F.sqrt(toxic_rate * (1 - toxic_rate) * F.col("seen"))
        )
        .toArrow()
        .sort_by("term")
    )
    terms = candidates["term"].to_numpy()
    term_lists = (
        doc_terms.filter("label").toArrow().sort_by("doc_id")["terms"].combine_chunks()
    )
    release_staged_table(doc_terms)
    doc_indices, term_indices = _match_terms(
        term_lists.value_parent_indices().to_numpy(), flatten_lists(term_lists), terms
    )
    term_probs, base_rate = _fit_noisy_or(
        doc_indices, term_indices, candidates["seen"].to_numpy(), num_toxic, num_docs
    )
    is_predictive = term_probs >= _MIN_TERM_PROBABILITY
    return ToxicityModel(
        costs, terms[is_predictive], term_probs[is_predictive], base_rate
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash`` and ``score``, the probability that it is toxic.

    Texts with none of the model's terms, including null and empty texts, get the base rate.
    """
    terms = model.terms
    term_probs = model.chances
    base_rate = model.base_chance

    def score_batch(batch: pa.RecordBatch, texts: list[bytes]) -> pa.RecordBatch:
        doc_indices, term_indices = _match_terms(
            *_extract_terms(texts, among=terms), terms
        )
        scores = _predict_noisy_or(
            doc_indices, term_probs[term_indices], base_rate, len(texts)
        )
        return replace_text(batch, score=scores)

    schema = "doc_id long, text_hash long, score double"
    return _map_deobfuscated(
        select_utf8_texts(docs), model.character_costs, score_batch, schema
    )


def deobfuscate_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash`` and ``restored``, the text the model scores."""
    deobfuscated = _map_deobfuscated(
        select_utf8_texts(docs),
        model.character_costs,
        lambda batch, texts: replace_text(batch, restored=pa.array(texts)),
        "doc_id long, text_hash long, restored binary",
    )
    return deobfuscated.withColumn("restored", F.col("restored").cast("string"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, preserving all columns."""
    return drop_documents(
        docs, score_toxicity(docs, model).filter(F.col("score") >= threshold)
    )


def _map_deobfuscated(
    texts: DataFrame,
    character_costs: np.ndarray,
    batch_fn: Callable[[pa.RecordBatch, list[bytes]], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``batch_fn`` to each batch and its deobfuscated texts."""
    broadcast_costs = texts.sparkSession.sparkContext.broadcast(character_costs)

    def process_partition(batches: Batches) -> Batches:
        deobfuscator = Deobfuscator(broadcast_costs.value)
        for batch in batches:
            yield batch_fn(batch, deobfuscator.restore(batch["text"].to_pylist()))

    return map_text_partitions(texts, process_partition, schema, _BATCH_BYTES)


def _extract_terms(
    texts: list[bytes], among: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (document index, term) pairs as two parallel arrays.

    A term is the hash of a word or prefix, with the lowest bit used as a repetition flag. If
    ``among`` is given, words and prefixes that have no term in it are skipped.
    """
    words = TokenizedTexts(texts, ALPHANUMERIC)
    lengths = words.ends - words.starts
    positions = [np.arange(len(lengths))]
    hashes = [words.hashes()]
    for size in _PREFIX_BYTES:
        long_indices = np.flatnonzero(lengths > size)
        positions.append(long_indices)
        # Invert the bits to distinguish a prefix from a whole word with the same letters.
        hashes.append(
            ~words.hash_ranges(
                words.starts[long_indices], words.starts[long_indices] + size
            )
        )
    base_terms = np.concatenate(hashes).view(np.int64) & -2
    occurrences = pa.table({"term": base_terms, "place": np.concatenate(positions)})
    if among is not None:
        occurrences = occurrences.filter(
            pc.is_in(occurrences["term"], pa.array(among & -2))
        )
    occurrences = occurrences.sort_by([("term", "ascending"), ("place", "ascending")])
    terms = occurrences["term"].to_numpy()
    positions = occurrences["place"].to_numpy()
    doc_indices = words.owners()[positions]
    is_repeat = np.zeros(len(terms), bool)
    is_repeat[1:] = (terms[1:] == terms[:-1]) & (doc_indices[1:] == doc_indices[:-1])
    is_nearby_repeat = is_repeat & (
        np.diff(positions, prepend=0) < 2 * _TERM_REPETITION_WORDS
    )
    repeated = np.unique(np.cumsum(~is_repeat)[is_nearby_repeat]) - 1
    doc_indices = doc_indices[~is_repeat]
    terms = terms[~is_repeat]
    return np.append(doc_indices, doc_indices[repeated]), np.append(
        terms, terms[repeated] | 1
    )


def _to_term_lists(batch: pa.RecordBatch, texts: list[bytes]) -> pa.RecordBatch:
    doc_indices, hashes = _extract_terms(texts)
    order = np.argsort(doc_indices, kind="stable")
    offsets = np.searchsorted(doc_indices[order], np.arange(len(texts) + 1))
    return replace_text(batch, terms=to_list_array(hashes[order], offsets))


def _match_terms(
    doc_indices: np.ndarray, hashes: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and term index of each hash found in ``terms``."""
    term_indices = pc.index_in(hashes, pa.array(terms)).fill_null(-1).to_numpy()
    is_match = term_indices >= 0
    return doc_indices[is_match], term_indices[is_match]


def _predict_noisy_or(
    doc_indices: np.ndarray, term_probs: np.ndarray, base_rate: float, num_docs: int
) -> np.ndarray:
    return 1 - (1 - base_rate) * np.exp(
        np.bincount(doc_indices, np.log1p(-term_probs), num_docs)
    )


def _fit_noisy_or(
    doc_indices: np.ndarray,
    term_indices: np.ndarray,
    doc_freqs: np.ndarray,
    num_toxic: int,
    num_docs: int,
) -> tuple[np.ndarray, float]:
    """Fit term probabilities by expectation maximisation, given the terms in the toxic documents.

    Responsibility for each toxic document is split among its terms and the base rate. A term that
    only co-occurs with real insults converges to zero probability.
    """
    term_probs = np.bincount(term_indices, minlength=len(doc_freqs)) / (
        doc_freqs + _PRIOR_TEXTS
    )
    base_rate = num_toxic / (num_docs + _PRIOR_TEXTS)
    min_base_rate = base_rate / max(num_docs, 1)
    for _ in range(_ITERATIONS):
        inverse_scores = 1 / _predict_noisy_or(
            doc_indices, term_probs[term_indices], base_rate, num_toxic
        )
        term_probs *= np.bincount(
            term_indices, inverse_scores[doc_indices], len(doc_freqs)
        ) / (doc_freqs + _PRIOR_TEXTS)
        base_rate = max(
            base_rate * inverse_scores.sum() / (num_docs + _PRIOR_TEXTS), min_base_rate
        )
    return term_probs, float(base_rate)
