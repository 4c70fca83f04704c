"""Test cross-entropy difference against a brute-force leave-one-out reference."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallybook.llm.lm_scoring import cross_entropy_difference
from tests.llm.corpora import (
    documents,
    id_order,
    make_edge_case_documents,
    generate_random_text,
)

EDGE, UNKNOWN = "edge", "unknown"


def brute_force(rows, is_target, min_share, prior_weight):
    texts = [(text or "").encode().lower().split() for _, text in rows]
    target_mask = [is_target(doc_id) for doc_id, _ in rows]
    target_counts = Counter(
        word
        for words, in_target in zip(texts, target_mask)
        if in_target
        for word in words
    )
    vocabulary = {
        word
        for word, n in target_counts.items()
        if n >= max(2, min_share * target_counts.total())
    }
    sequences = [
        [EDGE, *(w if w in vocabulary else UNKNOWN for w in words), EDGE]
        for words in texts
    ]
    bigrams = [list(zip(tokens, tokens[1:])) for tokens in sequences]

    def cross_entropy(doc_bigrams, train_bigrams, target_size):
        bigram_counts = Counter(train_bigrams)
        unigram_counts = Counter(word for _, word in train_bigrams)
        scale = target_size / max(len(train_bigrams), 1)
        bits = 0
        for prev_word, word in doc_bigrams:
            unigram_prob = (scale * unigram_counts[word] + 1) / (
                target_size + len(vocabulary) + 2
            )
            smoothed_count = (
                scale * bigram_counts[prev_word, word] + prior_weight * unigram_prob
            )
            bits -= math.log2(
                smoothed_count / (scale * unigram_counts[prev_word] + prior_weight)
            )
        return bits / len(doc_bigrams)

    for doc_index, doc_bigrams in enumerate(bigrams):
        train_indices = [i for i in range(len(rows)) if i != doc_index]
        target = [
            bigram for i in train_indices if target_mask[i] for bigram in bigrams[i]
        ]
        background = [bigram for i in train_indices for bigram in bigrams[i]]
        losses = [
            cross_entropy(doc_bigrams, corpus, len(target))
            for corpus in (target, background)
        ]
        yield rows[doc_index][0], len(doc_bigrams), *losses, losses[0] - losses[1]


def test_edge_case_scores_match_brute_force(spark):
    rows = [
        *make_edge_case_documents(),
        *(
            (n, generate_random_text(n, 10 * n, vocabulary=20 + n % 2 * 40))
            for n in range(20)
        ),
    ]
    result = cross_entropy_difference(
        documents(spark, rows), F.col("doc_id") % 2 == 0, min_share=0.01, prior_weight=5
    )
    expected = brute_force(
        rows, lambda doc_id: doc_id is not None and doc_id % 2 == 0, 0.01, 5
    )

    def sort_rows(scored_rows):
        return sorted(scored_rows, key=lambda row: (id_order(row[0]), *row[1:]))

    pairs = zip(
        sort_rows(result.drop("text_hash").collect()), sort_rows(expected), strict=True
    )
    for actual_row, expected_row in pairs:
        assert tuple(actual_row) == pytest.approx(expected_row, abs=1e-9)


def test_word_seen_twice_stays_in_vocabulary_of_large_target_corpus(spark):
    target_rows = [(n, "common " * 1_100_000 + f"rare single{n}") for n in range(2)]
    docs = documents(spark, [*target_rows, (2, "rare"), (3, "single0"), (4, "unseen")])
    scores = cross_entropy_difference(docs, F.col("doc_id") < 2).where("doc_id >= 2")
    rare, singleton, unseen = (row.score for row in scores.orderBy("doc_id").collect())
    assert rare < singleton == unseen


def test_scores_match_brute_force_across_batches_and_shards(spark):
    rows = [(n, generate_random_text(n, 20 * n, vocabulary=1500)) for n in range(20)]
    result = cross_entropy_difference(documents(spark, rows), F.col("doc_id") % 2 == 0)
    expected = brute_force(rows, lambda doc_id: doc_id % 2 == 0, 0, 500)
    for actual_row, expected_row in zip(
        sorted(result.drop("text_hash").collect()), expected, strict=True
    ):
        assert tuple(actual_row) == pytest.approx(expected_row, abs=1e-9)


def test_held_out_documents_in_target_language_score_lowest(spark, sample_dir):
    # Exclude lists and symbol strings, which do not belong to any language.
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").where(
        "text NOT RLIKE '[|!%&]'"
    )
    is_target = (F.col("lang") == "de") & (F.col("doc_id") % 2 == 0)
    scores = (
        cross_entropy_difference(docs, is_target)
        .join(docs.where(~is_target), "doc_id")
        .toPandas()
    )
    is_german = scores.lang == "de"
    assert is_german[scores.score.nsmallest(is_german.sum()).index].mean() > 0.8


def test_scores_are_zero_when_target_is_empty(spark):
    result = cross_entropy_difference(
        documents(spark, [(1, "a b"), (2, None)]), F.lit(False)
    )
    assert [row.score for row in result.collect()] == [0, 0]
