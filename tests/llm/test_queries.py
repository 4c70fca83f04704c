"""Test the columns, checksums and settings of the predefined queries on the sample tables."""

import zlib
from itertools import groupby

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tallybook.llm import queries, sql
from tallybook.llm.simhash import compute_fingerprints
from tallybook.llm.training import is_in_fold
from tests.comparison import assert_rows_equal
from tests.llm.corpora import load_sample_documents, get_reference_token_ids


@pytest.fixture
def source_dir(data_root) -> str:
    return str(data_root / "sf0.001")


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.benchmark_overlap, sql.BENCHMARK_OVERLAP),
        (queries.repeated_passages, sql.REPEATED_PASSAGES),
        (queries.exact_copies, sql.EXACT_COPIES),
    ],
    ids=["benchmark overlap", "repeated passages", "exact copies"],
)
def test_query_matches_reference_sql(spark, source_dir, query, statement):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{source_dir}/{table}.parquet").create_view(table)
        result = query(spark, source_dir)
        expected = connection.sql(statement)
        assert result.columns == expected.columns
        assert_rows_equal(result, expected.fetchall())


def test_stored_tokens_match_reference_tokenizer(spark, source_dir):
    expected, start = [], 0
    for doc_id, text in sorted(load_sample_documents(source_dir)):
        ids = [
            *get_reference_token_ids(queries.STORAGE_TOKENIZER, text),
            queries.END_ID,
        ]
        expected.append((doc_id, start, len(ids), checksum(ids)))
        start += len(ids)
    assert_rows_equal(queries.stored_tokens(spark, source_dir), expected)


def test_packed_pieces_fill_sequences_without_gaps(spark, source_dir):
    ids_by_doc = {
        doc_id: [
            *get_reference_token_ids(queries.PACKING_TOKENIZER, text),
            queries.END_ID,
        ]
        for doc_id, text in load_sample_documents(source_dir)
    }
    pieces = (
        queries.packed_pieces(spark, source_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    sequence_lengths = []
    for _, sequence in groupby(pieces, key=lambda piece: piece.sequence_id):
        sequence_lengths.append(0)
        for doc_id, start, length, digest, doc_tokens, _, offset in sequence:
            assert (offset, doc_tokens) == (
                sequence_lengths[-1],
                len(ids_by_doc[doc_id]),
            )
            assert digest == checksum(ids_by_doc[doc_id][start : start + length])
            sequence_lengths[-1] += length
    assert sum(sequence_lengths) == sum(map(len, ids_by_doc.values()))
    assert 4088 <= min(sequence_lengths[:-1]) and max(sequence_lengths) == 4096


def test_fingerprints_are_formatted_as_16_hex_digits(spark, source_dir):
    fingerprints = (
        compute_fingerprints(queries.read(spark, source_dir))
        .drop("text_hash")
        .collect()
    )
    expected = [
        (doc_id, f"{fingerprint % 2**64:016x}") for doc_id, fingerprint in fingerprints
    ]
    assert_rows_equal(
        queries.near_copies(spark, source_dir).drop("component_id"), expected
    )


def test_fold_assignment_uses_crc32_of_id_string(spark):
    second_fold = (
        spark.range(-50, 50)
        .select(F.col("id").alias("doc_id"))
        .filter(is_in_fold(3, 1))
    )
    assert_rows_equal(
        second_fold, [(n,) for n in range(-50, 50) if zlib.crc32(b"%d" % n) % 3 == 1]
    )
