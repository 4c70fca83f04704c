"""Tests that winnowing finds the same contamination as a brute-force n-gram comparison."""

import re
from collections import defaultdict

import pytest

from tallybook.llm.decontamination import detect_contamination
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_random_text,
    load_sample_documents,
)


def extract_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force(rows, benchmark_items, window):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        words = extract_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram[words[start : start + window]].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words, hit_positions, matched_item_ids = extract_words(text), set(), set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if words[start : start + size] in item_ids_by_ngram:
                    hit_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids_by_ngram[words[start : start + size]]
        starts = sorted(hit_positions - {i + 1 for i in hit_positions})
        ends = sorted({i + 1 for i in hit_positions} - hit_positions)
        yield doc_id, len(words), len(hit_positions), list(zip(starts, ends)), sorted(
            matched_item_ids - {None}
        )


def check(spark, rows, benchmark_items, window=10):
    benchmark_df = documents(spark, benchmark_items).withColumnRenamed(
        "doc_id", "item_id"
    )
    result_df = detect_contamination(documents(spark, rows), benchmark_df, window).drop(
        "text_hash"
    )
    expected = list(brute_force(rows, benchmark_items, window))
    assert_rows_equal(result_df, expected)
    return expected


def test_matches_brute_force_on_sample_corpus(spark, sample_dir):
    benchmark_items = load_sample_documents(sample_dir, "benchmark", "item_id")
    assert any(
        hit_count
        for _, _, hit_count, *_ in check(
            spark, load_sample_documents(sample_dir), benchmark_items
        )
    )


@pytest.mark.parametrize("window", [1, 5, 10])
def test_handles_tied_and_repeated_k_grams_from_small_vocabulary(
    spark, as_if_huge, window
):
    rows = [(n, generate_random_text(n, n, vocabulary=3)) for n in range(120)]
    benchmark_items = [
        (n, generate_random_text(-n, 4 + n % 12, vocabulary=3)) for n in range(1, 30)
    ]
    check(spark, rows, benchmark_items, window)


def test_handles_edge_case_rows_in_corpus_and_benchmark(spark):
    passage = generate_random_text(909, 70_000).split()[-10:]
    boundary_rows = [
        (1, " ".join(passage[:9])),
        (2, passage[9]),
        (3, "--".join(passage).upper()),
    ]
    benchmark_items = [
        (1, " ".join(passage)),
        (1, " ".join(passage)),
        (2, "Highest, id!"),
        (3, "école"),
    ]
    benchmark_items += [
        (4, None),
        (5, "?!"),
        (None, generate_random_text(900, 12)),
        (6, "x" * 20_000),
    ]
    check(spark, [*boundary_rows, *make_edge_case_documents()], benchmark_items)


def test_empty_benchmark_produces_no_matches(spark):
    assert check(spark, [(1, "some words")], []) == [(1, 2, 0, [], [])]
