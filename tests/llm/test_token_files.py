"""Test that tokenization, range coding and block storage reproduce the reference token IDs."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tallybook.llm import range_coder, tokenization
from tallybook.llm.queries import PACKING_TOKENIZER, STORAGE_TOKENIZER
from tallybook.llm.token_files import (
    CorruptBlockError,
    pack_block,
    read_tokens,
    unpack_block,
    write_tokens,
)
from tallybook.llm.tokenization import ID_TYPE, Encoder
from tests.llm.corpora import (
    documents,
    id_order,
    make_edge_case_documents,
    generate_random_text,
    get_reference_token_ids,
    tokenizer,
)

TEXT_FRAGMENTS = [
    *"aZs9 \n\t\r.,!'é€\u0301\u00a0\u0085\u2003\u3000\x1cΣ😀",
    "'ll",
    "<|endoftext|>",
]


def as_ids(data: bytes) -> list[int]:
    return np.frombuffer(data, ID_TYPE).tolist()


@pytest.mark.parametrize("name", [STORAGE_TOKENIZER, PACKING_TOKENIZER])
def test_fragment_encoding_matches_full_text_encoding(name):
    encoder = Encoder(tokenizer(name).to_str())

    @settings(max_examples=500, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_matches_reference(texts):
        encoded = encoder.encode(
            [text.encode() for text in texts], end_id=2
        ).to_pylist()
        assert list(map(as_ids, encoded)) == [
            [*get_reference_token_ids(name, text), 2] for text in texts
        ]

    assert_matches_reference()


@pytest.mark.parametrize("name", [STORAGE_TOKENIZER, PACKING_TOKENIZER])
def test_encoding_matches_reference_across_unicode_scripts(name):
    letters = [
        chr(code_point)
        for code_point in range(0, 0x20000, 7)
        if chr(code_point).isalpha()
    ]
    texts = [f" {letter} a{letter}B {letter}Ġ" for letter in letters]
    encoded = Encoder(tokenizer(name).to_str()).encode(
        [text.encode() for text in texts]
    )
    assert list(map(as_ids, encoded.to_pylist())) == [
        get_reference_token_ids(name, text) for text in texts
    ]


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding():
    custom_tokenizer = Tokenizer.from_str(tokenizer(STORAGE_TOKENIZER).to_str())
    custom_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    text = "One, two.\nThree"
    (encoded,) = Encoder(custom_tokenizer.to_str()).encode([text.encode()]).to_pylist()
    assert as_ids(encoded) == custom_tokenizer.encode(text).ids


@pytest.mark.parametrize("name", [STORAGE_TOKENIZER, PACKING_TOKENIZER])
def test_cache_eviction_bounds_memory_without_changing_output(name, monkeypatch):
    monkeypatch.setattr(tokenization, "_MEMORY_BYTES", 2000)
    encoder = Encoder(tokenizer(name).to_str())
    edge_cases = ["\n!", "a\n\n!!\n \n!\n", "!<|endoftext|>\n!", "x" * 9000, ""]
    for text in [
        *edge_cases,
        *(generate_random_text(seed, 60, vocabulary=300) for seed in range(30)),
        *edge_cases,
    ]:
        (encoded,) = encoder.encode([text.encode()], end_id=2).to_pylist()
        assert as_ids(encoded) == [*get_reference_token_ids(name, text), 2]
        assert encoder.remembered_bytes <= 2000


class TestRangeCoder:
    RANDOM = np.random.default_rng(0)

    @pytest.mark.parametrize(
        "ids",
        [
            np.array([0]),
            np.array([range_coder.MAX_ID, 0] * 700),
            np.zeros(100_000, int),
            RANDOM.integers(50_257, size=513),
            RANDOM.integers(2, size=200_001),
            RANDOM.zipf(1.3, 300_000) % 50_257,
        ],
    )
    def test_round_trip(self, ids):
        alphabet_size = ids.max() + 1
        decoded = range_coder.decode(
            range_coder.encode(ids, alphabet_size), len(ids), alphabet_size
        )
        assert np.array_equal(decoded, ids)

    def bits_per_id(self, ids: np.ndarray) -> float:
        return 8 * len(range_coder.encode(ids, 50_000)) / len(ids)

    def test_order_0_learns_unigram_frequencies(self):
        assert self.bits_per_id(self.RANDOM.integers(16, size=200_000) * 3000) < 4.4

    def test_order_1_learns_bigram_frequencies(self):
        context_ids = self.RANDOM.integers(1024, size=200_000)
        assert (
            self.bits_per_id(np.stack([context_ids, context_ids + 1024]).T.ravel()) < 7
        )

    def test_order_2_learns_trigram_frequencies(self):
        a, b = self.RANDOM.integers(32, size=(2, 100_000))
        predictable = (a + b) % 32
        shuffled = self.RANDOM.permutation((a + b) % 32)
        bit_rates = [
            self.bits_per_id(np.stack([a, b + 32, third + 64]).T.ravel())
            for third in (predictable, shuffled)
        ]
        assert bit_rates[0] < bit_rates[1] - 1.5


def test_rejects_corrupted_or_truncated_blocks():
    ids = np.arange(20, dtype=ID_TYPE).tobytes()
    block = pack_block(pa.record_batch({"doc_id": [7], "ids": [ids]}))
    assert unpack_block(block).to_pylist() == [
        {"doc_id": 7, "n_tokens": 20, "ids": ids}
    ]
    for offset in range(len(block)):
        flipped = block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :]
        for corrupted in (flipped, block[:offset]):
            with pytest.raises(CorruptBlockError):
                unpack_block(corrupted)


def test_token_file_round_trip_preserves_content_and_order(spark, tmp_path):
    rows = [
        *make_edge_case_documents(),
        *(
            (doc_id, generate_random_text(doc_id, doc_id))
            for doc_id in range(60, 0, -1)
        ),
    ]
    path = str(tmp_path / "tokens")
    write_tokens(
        documents(spark, rows), path, STORAGE_TOKENIZER, 2, block_tokens=500, shards=3
    )
    assert spark.read.parquet(path).count() > 3

    stored = read_tokens(spark, path).orderBy("start").collect()
    assert [row.doc_id for row in stored] == sorted(
        (doc_id for doc_id, _ in rows), key=id_order
    )
    assert [row.start for row in stored] == [
        0,
        *np.cumsum([row.n_tokens for row in stored]),
    ][:-1]
    expected = [
        (id_order(doc_id), [*get_reference_token_ids(STORAGE_TOKENIZER, text), 2])
        for doc_id, text in rows
    ]
    assert sorted((id_order(row.doc_id), as_ids(row.ids)) for row in stored) == sorted(
        expected
    )
