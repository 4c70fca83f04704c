"""Score documents for similarity to a target domain using cross-entropy difference.

One bigram model is trained on the target documents and another on all documents. A document's score
is its mean per-token loss under the target model minus that under the background model, so lower
scores are closer to the target; see R. Moore and W. Lewis, "Intelligent selection of language model
training data" (2010).

The vocabulary and models grow with the corpus, so they are sharded and never collected. Each batch
of documents shuffles its word counts to the owning shards and receives ids for only those words.
It then exchanges its n-gram counts for corpus totals in the same way. As a result, even the most
frequent word or n-gram is sent only once per batch.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.llm.bundles import (
    pack_bundles,
    bundle_bounds,
    pack_bundles_by_key,
    compress,
    decompress,
    unpack_bundles,
)
from tallybook.llm.corpus import DOC_KEY, select_utf8_texts
from tallybook.llm.tasks import (
    to_list_array,
    group_by_bucket,
    balanced_bucket_count,
    flatten_lists,
    map_texts,
    sizes_to_offsets,
)
from tallybook.llm.words import TokenizedTexts, mix64
from tallybook.sources.scratch import stage

# Reserved ids for a unigram's empty context, the document boundary and out-of-vocabulary words.
# Word ids follow. An n-gram is encoded as context_id * 2**32 + token_id.
_NOTHING, _EDGE, _UNKNOWN, _FIRST_WORD = range(4)
_ID_SPACE_SIZE = 1 << 32

# Each shard holds the n-grams for roughly this many tokens.
_TOKENS_PER_SHARD = 1 << 21

_BATCH_SCHEMA = (
    "doc_id array<long>, text_hash array<long>, is_target array<boolean>, n_tokens array<long>, "
    "tokens binary, words binary, target binary, size long, n_words long, target_size long"
)
_WORD_COUNTS_SCHEMA = "shard long, words binary, target binary, batch long"
_WORD_IDS_SCHEMA = "batch long, shard int, ids binary, n_known long"
_NGRAM_COUNTS_SCHEMA = (
    "shard long, grams binary, target binary, background binary, batch long"
)
_NGRAM_TOTALS_SCHEMA = "batch long, shard int, target binary, background binary"
_SCORES_SCHEMA = (
    "doc_id long, text_hash long, n_tokens long, target_loss double, background_loss double, "
    "score double"
)


class _NgramIndex(NamedTuple):
    """A batch's distinct n-grams in ascending order, with each token's indices into them.

    ``keys[0]`` is the empty n-gram, whose count is the total number of tokens.
    """

    keys: np.ndarray
    unigram: np.ndarray
    context: np.ndarray
    bigram: np.ndarray
    owner: np.ndarray
    in_target: np.ndarray


def cross_entropy_difference(
    docs: DataFrame,
    is_target: Column,
    *,
    min_share: float = 0.0,
    prior_weight: float = 500.0
) -> DataFrame:
    """Score every row against the rows for which ``is_target`` is true.

    Returns ``doc_id``, ``text_hash``, ``n_tokens``, the ``target_loss`` and ``background_loss`` in
    bits per token, and their difference as ``score``. Texts are split on ASCII whitespace, ASCII
    letters are lowercased and an end token is appended. Null or empty texts have only that token.

    The shared vocabulary contains the words that occur at least twice in the target and make up at
    least ``min_share`` of it. All other words map to a single unknown token.
    Both models smooth their bigrams towards add-one unigrams with ``prior_weight``. Background
    counts are scaled to the target size so that both are smoothed equally. Scoring is leave-one-out:
    a row's own counts are excluded, and its score is zero if there is no other target row.
    """
    if not 0 <= min_share <= 1 or prior_weight <= 0:
        raise ValueError(
            "min_share must lie in [0, 1], and prior_weight must be positive"
        )
    spark = docs.sparkSession
    texts = select_utf8_texts(
        docs, F.coalesce(is_target, F.lit(False)).alias("is_target")
    )
    encoded = map_texts(texts, _encode_batch, _BATCH_SCHEMA)
    staged = stage(encoded.withColumn("batch", F.monotonically_increasing_id()))
    corpus_stats = staged.agg(
        F.sum("size"), F.sum("n_words"), F.sum("target_size")
    ).first()
    n_tokens, n_words, target_size = (total or 0 for total in corpus_stats)
    word_ids, vocab_size = _build_vocabulary(
        staged, n_words, max(2, target_size * min_share)
    )
    n_token_types = vocab_size + _FIRST_WORD - _EDGE

    n_shards = balanced_bucket_count(spark, n_tokens // _TOKENS_PER_SHARD)
    batches = staged.select(
        "batch", *DOC_KEY, "is_target", "n_tokens", "tokens"
    ).groupBy("batch")
    counts = batches.cogroup(word_ids.groupBy("batch")).applyInArrow(
        lambda row, shard_results: _count_ngrams(row, shard_results, n_shards),
        _NGRAM_COUNTS_SCHEMA,
    )
    totals = group_by_bucket(counts, "shard", n_shards).applyInArrow(
        _sum_ngram_counts, _NGRAM_TOTALS_SCHEMA
    )
    totals_and_ids = totals.unionByName(word_ids, allowMissingColumns=True)
    return batches.cogroup(totals_and_ids.groupBy("batch")).applyInArrow(
        lambda row, shard_results: _score_batch(
            row, shard_results, n_shards, n_token_types, prior_weight
        ),
        _SCORES_SCHEMA,
    )


def _encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Encode a batch as a single row, concatenating the tokens of all its documents.

    Tokens are dictionary-encoded against ``words``, the batch's word hashes in ascending order.
    """
    words = TokenizedTexts(batch["text"].to_pylist(), lower=True)
    encoded = pa.array(words.hashes()).dictionary_encode()
    hashes, ranks = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    word_indices = ranks[encoded.indices.to_numpy()]
    in_target = np.repeat(
        batch["is_target"].to_numpy(zero_copy_only=False), words.counts
    )
    target_counts = np.bincount(word_indices[in_target], minlength=len(hashes))
    tokens = np.insert(word_indices + _FIRST_WORD, words.firsts[1:], _EDGE)
    columns = {name: batch[name] for name in (*DOC_KEY, "is_target")} | {
        "n_tokens": words.counts + 1
    }
    arrays = {"tokens": tokens, "words": hashes.view(np.int64), "target": target_counts}
    return pa.record_batch(
        {
            name: to_list_array(values, [0, len(batch)])
            for name, values in columns.items()
        }
        | {
            name: compress(pack_bundles(array, sizes_to_offsets([len(array)])))
            for name, array in arrays.items()
        }
        | {
            "size": [len(tokens)],
            "n_words": [len(hashes)],
            "target_size": [target_counts.sum()],
        }
    )


def _build_vocabulary(
    batches: DataFrame, n_words: int, min_count: float
) -> tuple[DataFrame, int]:
    """Return each batch's word ids, bundled by shard, and the vocabulary size."""
    n_shards = balanced_bucket_count(batches.sparkSession, n_words // _TOKENS_PER_SHARD)
    counts = batches.select("batch", "words", "target").mapInArrow(
        lambda partition: (
            _shard_word_counts(batch.slice(i, 1), n_shards)
            for batch in partition
            for i in range(len(batch))
        ),
        _WORD_COUNTS_SCHEMA,
    )
    word_ids = stage(
        group_by_bucket(counts, "shard", n_shards).applyInArrow(
            lambda shard: _assign_word_ids(shard, n_shards, min_count), _WORD_IDS_SCHEMA
        )
    )
    vocab_size = (
        word_ids.select("shard", "n_known").distinct().agg(F.sum("n_known")).first()[0]
        or 0
    )
    return word_ids.drop("n_known"), vocab_size


def _shard_word_counts(row: pa.RecordBatch, n_shards: int) -> pa.RecordBatch:
    """Bundle a batch's words and their target counts by shard.

    Hashes are range-partitioned so that the concatenated shard results match the batch's word order.
    """
    words, target_counts = (
        unpack_bundles(decompress(row[name])) for name in ("words", "target")
    )
    shard_ids = ((words.view(np.uint64) >> 32) * n_shards >> 32).view(np.int64)
    bundles = pack_bundles_by_key("shard", shard_ids, words=words, target=target_counts)
    return bundles.append_column("batch", pa.repeat(row["batch"][0], len(bundles)))


def _assign_word_ids(shard: pa.Table, n_shards: int, min_count: float) -> pa.Table:
    """Map each bundle of words to ids, preserving order. Ids are interleaved across shards."""
    _, word_indices = np.unique(unpack_bundles(shard["words"]), return_inverse=True)
    in_vocab = np.bincount(word_indices, unpack_bundles(shard["target"])) >= min_count
    first_id = _FIRST_WORD + shard["shard"][0].as_py()
    ids = np.where(in_vocab, first_id + (np.cumsum(in_vocab) - 1) * n_shards, _UNKNOWN)
    if ids.max() >= _ID_SPACE_SIZE:
        raise OverflowError("The vocabulary does not fit into 32-bit ids")
    return (
        shard.select(["batch", "shard"])
        .append_column(
            "ids",
            compress(pack_bundles(ids[word_indices], bundle_bounds(shard["words"]))),
        )
        .append_column("n_known", pa.repeat(in_vocab.sum(), len(shard)))
    )


def _concat_in_shard_order(shard_results: pa.Table, column: str) -> np.ndarray:
    """Unpack a batch's non-null ``column`` bundles and concatenate them in shard order."""
    non_null = shard_results.select(["shard", column]).drop_null()
    return unpack_bundles(decompress(non_null.sort_by("shard")[column]))


def _build_ngram_index(row: pa.Table, shard_results: pa.Table) -> _NgramIndex:
    ids = np.concatenate(
        [np.arange(_FIRST_WORD), _concat_in_shard_order(shard_results, "ids")]
    )
    tokens = ids[unpack_bundles(decompress(row["tokens"]))]
    unigrams, unigram_indices = np.unique(tokens, return_inverse=True)
    # Every document ends with the boundary token, which is also every document's initial context.
    bigrams, bigram_indices = np.unique(
        np.roll(tokens, 1) << 32 | tokens, return_inverse=True
    )
    n_tokens = flatten_lists(row["n_tokens"])
    return _NgramIndex(
        keys=np.concatenate([[_NOTHING], unigrams, bigrams]),
        unigram=unigram_indices + 1,
        context=np.roll(unigram_indices, 1) + 1,
        bigram=bigram_indices + 1 + len(unigrams),
        owner=np.repeat(np.arange(len(n_tokens)), n_tokens),
        in_target=np.repeat(row["is_target"][0].as_py(), n_tokens),
    )


def _hash_to_shard(keys: np.ndarray, n_shards: int) -> np.ndarray:
    return (mix64(keys.view(np.uint64)) % n_shards).view(np.int64)


def _count_ngrams(row: pa.Table, shard_results: pa.Table, n_shards: int) -> pa.Table:
    """Count a batch's n-grams and bundle the counts by shard."""
    ngrams = _build_ngram_index(row, shard_results)

    def count_selected(selection: np.ndarray | slice) -> np.ndarray:
        ngram_indices = np.concatenate(
            [ngrams.unigram[selection], ngrams.bigram[selection]]
        )
        counts = np.bincount(ngram_indices, minlength=len(ngrams.keys))
        counts[0] = len(ngram_indices) // 2
        return counts

    counts = {
        "target": count_selected(ngrams.in_target),
        "background": count_selected(slice(None)),
    }
    bundles = pack_bundles_by_key(
        "shard", _hash_to_shard(ngrams.keys, n_shards), grams=ngrams.keys, **counts
    )
    return pa.table(
        {"shard": bundles["shard"]}
        | {name: compress(bundles[name]) for name in ("grams", *counts)}
        | {"batch": pa.repeat(row["batch"][0], len(bundles))}
    )


def _sum_ngram_counts(shard: pa.Table) -> pa.Table:
    """Return the corpus-wide totals for the n-grams in each bundle, preserving order."""
    ngrams = decompress(shard["grams"])
    ngram_indices = (
        pa.array(unpack_bundles(ngrams)).dictionary_encode().indices.to_numpy()
    )
    bounds = bundle_bounds(ngrams)
    result = shard.select(["batch", "shard"])
    for model in ("target", "background"):
        totals = np.bincount(
            ngram_indices, unpack_bundles(decompress(shard[model]))
        ).astype(np.int64)
        result = result.append_column(
            model, compress(pack_bundles(totals[ngram_indices], bounds))
        )
    return result


def _score_batch(
    row: pa.Table,
    shard_results: pa.Table,
    n_shards: int,
    n_token_types: int,
    prior_weight: float,
) -> pa.Table:
    ngrams = _build_ngram_index(row, shard_results)
    n_tokens = flatten_lists(row["n_tokens"])
    shard_order = np.argsort(_hash_to_shard(ngrams.keys, n_shards), kind="stable")
    target, background = np.empty((2, len(ngrams.keys)))
    target[shard_order] = _concat_in_shard_order(shard_results, "target")
    background[shard_order] = _concat_in_shard_order(shard_results, "background")

    def count_in_other_docs(indices: np.ndarray) -> np.ndarray:
        """Return each token's n-gram count per model, excluding the token's own document."""
        doc_ngram_ids = (
            pa.array(ngrams.owner << 32 | indices)
            .dictionary_encode()
            .indices.to_numpy()
        )
        in_doc_counts = np.bincount(doc_ngram_ids)[doc_ngram_ids]
        return np.stack(
            [
                target[indices] - in_doc_counts * ngrams.in_target,
                background[indices] - in_doc_counts,
            ]
        )

    corpus_sizes = count_in_other_docs(np.zeros_like(ngrams.unigram))
    scale = corpus_sizes[0] / np.maximum(corpus_sizes, 1)
    probs = (
        prior_weight
        * (scale * count_in_other_docs(ngrams.unigram) + 1)
        / (corpus_sizes[0] + n_token_types)
    )
    probs += scale * count_in_other_docs(ngrams.bigram)
    probs /= scale * count_in_other_docs(ngrams.context) + prior_weight
    losses = (
        np.add.reduceat(-np.log2(probs), sizes_to_offsets(n_tokens)[:-1], axis=1)
        / n_tokens
    )
    return pa.table(
        {name: pc.list_flatten(row[name]) for name in (*DOC_KEY, "n_tokens")}
        | {
            "target_loss": losses[0],
            "background_loss": losses[1],
            "score": losses[0] - losses[1],
        }
    )
