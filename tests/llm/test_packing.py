"""Test that sequence packing places every token exactly once and respects all limits."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallybook.llm import packing
from tallybook.llm.packing import PackingLimits, pack, place, assemble_sequences
from tallybook.llm.queries import PACKING_TOKENIZER
from tallybook.llm.tokenization import ID_TYPE
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_random_text,
    get_reference_token_ids,
)

SIZE_STRATEGY = st.integers(1, 12)


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 15), st.integers(0, 15)).filter(sum), min_size=1),
    st.builds(
        PackingLimits,
        SIZE_STRATEGY,
        SIZE_STRATEGY,
        st.none() | SIZE_STRATEGY,
        st.none() | st.integers(0, 20),
    ),
)
def test_places_every_token_once_within_limits(items, limits):
    prompt_tokens, loss_tokens = np.array(items).T
    pieces = list(place(prompt_tokens + loss_tokens, loss_tokens, limits))
    tokens = sorted((p.item, p.start + i) for p in pieces for i in range(p.length))
    assert tokens == [
        (item, i)
        for item, size in enumerate(prompt_tokens + loss_tokens)
        for i in range(size)
    ]
    for _, group in groupby(pieces, key=lambda piece: piece.sequence):
        used_capacity = np.zeros(3)
        for piece in group:
            assert piece.offset == used_capacity[0]
            positions = np.arange(piece.length) + piece.start
            assert piece.loss_tokens == sum(positions >= prompt_tokens[piece.item])
            used_capacity += piece.length, 1, piece.loss_tokens
        assert (used_capacity <= limits.capacity).all()


def test_packs_prompt_heavy_and_loss_heavy_examples_together():
    # Packing by length alone would put the two long prompts together and need three sequences.
    lengths = np.array([50, 50, 45, 45])
    loss_tokens = np.array([2, 2, 38, 38])
    pieces = list(
        place(
            lengths, loss_tokens, PackingLimits(tokens=100, segments=4, loss_tokens=40)
        )
    )
    assert [(piece.item, piece.sequence) for piece in pieces] == [
        (2, 0),
        (0, 0),
        (3, 1),
        (1, 1),
    ]


def test_packs_edge_case_documents_losslessly_with_little_padding(spark, monkeypatch):
    monkeypatch.setattr(packing, "_POOL_EXAMPLES", 100)
    rows = [
        *make_edge_case_documents(),
        *((doc_id, generate_random_text(doc_id, doc_id % 90)) for doc_id in range(300)),
    ]
    limits = PackingLimits(tokens=512, padding=2)
    pieces = pack(documents(spark, rows), PACKING_TOKENIZER, 2, limits).collect()
    expected = Counter()
    for doc_id, text in rows:
        ids = [*get_reference_token_ids(PACKING_TOKENIZER, text), 2]
        expected.update((doc_id, len(ids), *token) for token in enumerate(ids))
    assert expected == Counter(
        (piece.doc_id, piece.doc_tokens, *token)
        for piece in pieces
        for token in enumerate(np.frombuffer(piece.ids, ID_TYPE).tolist(), piece.start)
    )
    assert expected.total() > 0.99 * 512 * len({piece.sequence_id for piece in pieces})


def test_instruction_examples_are_not_split_and_loss_covers_only_answers(spark):
    # Synthetic prompts and answers.
    rng = random.Random(0)
    rows = [
        (
            n,
            f"{generate_random_text(n, rng.randrange(30))}|{generate_random_text(-n, rng.randrange(9))}",
        )
        for n in range(80)
    ]
    columns = {"question": F.split_part("text", F.lit("|"), F.lit(1))}
    columns["text"] = F.split_part("text", F.lit("|"), F.lit(2))
    limits = PackingLimits(tokens=256, segments=3, loss_tokens=60)
    examples = documents(spark, rows).withColumns(columns)
    pieces = pack(examples, PACKING_TOKENIZER, 2, limits, prompt="question")

    actual = []
    for sequence in assemble_sequences(pieces, limits.tokens, pad_id=7).collect():
        ids = np.frombuffer(sequence.ids, ID_TYPE).tolist()
        assert (
            len(sequence.segments) <= 3
            and sum(s.loss_tokens for s in sequence.segments) <= 60
        )
        for offset, length, loss_tokens in sequence.segments:
            end = offset + length
            actual.append(
                (ids[offset : end - loss_tokens], ids[end - loss_tokens : end - 1])
            )
        assert ids[end:] == [7] * (256 - end)
    expected = [
        tuple(get_reference_token_ids(PACKING_TOKENIZER, p) for p in text.split("|"))
        for _, text in rows
    ]
    assert sorted(actual) == sorted(expected)
