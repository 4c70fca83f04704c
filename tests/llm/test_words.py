"""Test the array helpers against pure Python equivalents."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallybook.llm.bundles import pack_bundles, unpack_bundles
from tallybook.llm.tasks import sizes_to_offsets, split_text_batches
from tallybook.llm.words import ALPHANUMERIC, TokenizedTexts, rolling_hashes

TEXTS_STRATEGY = st.lists(
    st.text("ab.É \n\x00", max_size=30).map(str.encode), max_size=6
)
HYPOTHESIS_SETTINGS = settings(deadline=None, database=None)


@HYPOTHESIS_SETTINGS
@given(TEXTS_STRATEGY)
def test_words_do_not_cross_text_boundaries(texts):
    words = TokenizedTexts(texts, ALPHANUMERIC)
    matches_per_text = [re.findall(rb"[\w\x80-\xff]+", text) for text in texts]
    expected = [
        (index, word)
        for index, matches in enumerate(matches_per_text)
        for word in matches
    ]
    assert list(zip(words.owners(), words.spell(slice(None)))) == expected


@HYPOTHESIS_SETTINGS
@given(TEXTS_STRATEGY, st.integers(1, 4))
def test_window_hashes_are_equal_iff_words_are_equal(texts, width):
    words = TokenizedTexts(texts)
    starts = words.window_starts(width)
    windows = [tuple(words.spell(slice(start, start + width))) for start in starts]
    assert len(windows) == sum(max(len(text.split()) - width + 1, 0) for text in texts)
    hashes = rolling_hashes(words.hashes(), width)[starts]
    assert len(set(windows)) == len(set(hashes)) == len(set(zip(windows, hashes)))


def test_word_hash_depends_on_every_byte():
    variants = {
        b"a" * before + b"b" + b"a" * after
        for before in range(45)
        for after in range(45)
    }
    assert len(np.unique(TokenizedTexts(list(variants)).hashes())) == len(variants)


@HYPOTHESIS_SETTINGS
@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1))))
def test_bundles_round_trip_with_reordered_rows(lists):
    bundles = pack_bundles(
        np.array(sum(lists, []), np.int64), sizes_to_offsets(list(map(len, lists)))
    )
    assert unpack_bundles(bundles[::-1]).tolist() == sum(reversed(lists), [])


def test_batches_are_split_by_byte_size_and_preserve_all_rows():
    texts = [b"", b"x" * 25, b"abc", b"", b"defg", b"hijklmnop", b"q"]
    batches = [
        b["text"].to_pylist()
        for b in split_text_batches([pa.record_batch({"text": texts})], 10)
    ]
    assert sum(batches, []) == texts
    assert all(len(b"".join(batch[:-1])) < 10 for batch in batches)
