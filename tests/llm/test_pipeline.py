"""Test the corpus pipeline stages and query behavior on empty tables."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallybook.llm import queries
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_random_text,
    load_sample_documents,
)

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def source_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def hollow_dir(source_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("hollow")
    for table in ("documents", "labels", "benchmark", "pages"):
        schema = pq.read_schema(f"{source_dir}/{table}.parquet")
        pq.write_table(schema.empty_table(), output_dir / f"{table}.parquet")
    return str(output_dir)


@pytest.mark.parametrize(
    ("stage", "planted_ids", "odd_places"),
    [
        ("toxicity", {4}, set()),
        ("exact_dedup", {1}, {0, 1, 4, 8, 9}),
        ("simhash_near_dedup", {2, 3}, {1, 2, 4, 8, 9}),
        ("decontamination", {5}, set()),
    ],
)
def test_stage_drops_only_expected_documents(
    spark, source_dir, stage, planted_ids, odd_places
):
    original, (_, benchmark_text) = (
        generate_random_text(1, 3000),
        load_sample_documents(source_dir, "benchmark", "item_id")[0],
    )
    # The toxic text is synthetic test data.
    injected_rows = [(1, original), (2, f"{original}\n"), (3, f"{original} more")]
    injected_rows += [
        (4, "you stupid worthless idiot, you scum"),
        (5, f"{generate_random_text(5, 40)} {benchmark_text.lower()}"),
    ]
    docs = documents(spark, [*injected_rows, *make_edge_case_documents()])
    result = STAGES[stage](spark, docs, source_dir)
    assert result.dtypes == docs.dtypes
    expected = [row for row in injected_rows if row[0] not in planted_ids]
    expected += [
        row
        for index, row in enumerate(make_edge_case_documents())
        if index not in odd_places
    ]
    assert_rows_equal(result.select("doc_id", "text"), expected)


def test_packed_corpus_is_deduplicated_and_decontaminated(spark, source_dir):
    packed_ids = corpus_pipeline.run(spark, source_dir).select("doc_id").distinct()
    docs = queries.read(spark, source_dir)
    retained = docs.join(packed_ids, "doc_id")
    assert (
        0.7 * docs.count()
        < retained.count()
        == retained.select("text").distinct().count()
    )
    contaminated = queries.benchmark_overlap(spark, source_dir).filter("contaminated")
    assert (
        not contaminated.isEmpty() and contaminated.join(packed_ids, "doc_id").isEmpty()
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.stored_tokens,
        queries.benchmark_overlap,
        queries.repeated_passages,
        queries.quality_scores,
        queries.packed_pieces,
        queries.exact_copies,
        queries.domain_scores,
        queries.near_copies,
        queries.toxicity_scores,
        queries.url_verdicts,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_give_empty_results(spark, hollow_dir, query):
    assert query(spark, hollow_dir).collect() == []
