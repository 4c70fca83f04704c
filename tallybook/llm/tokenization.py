"""Encode texts as token ids with a ``tokenizers`` vocabulary.

Token ids are stored in a binary column as packed little-endian unsigned 32-bit integers. Trainers
can memory-map this format, and Spark can transfer it without serializing each id.
"""

import os
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallybook.llm.tasks import to_binary_array, sizes_to_offsets
from tallybook.llm.words import byte_class, byte_class_mask

ID_TYPE = np.dtype("<u4")

# Per-worker size limit for the cache of fragments and their token ids.
_MEMORY_BYTES = 24 << 20
_FRAGMENTS_PER_CALL = 256

# Sentinel appended to each text as a placeholder for its end id. This byte never occurs in UTF-8.
_END = b"\xff"

# Delimits fragments within one tokenizer call. No fragment can contain it, because texts are
# always split between these two characters.
_SEPARATOR = "\n!"

# Most fragments are a space followed by letters. Byte-level vocabularies encode a space as U+0120.
_PLAIN_WORD = r"^ \pL+$"
_SPELT_SPACE = "Ġ"

# Bytes that always start a non-whitespace character; C2 and E1 to E3 can start Unicode spaces.
_SOLID = byte_class(rb"[!-~\xc3-\xe0\xe4-\xf4]")
_LETTER = byte_class(rb"[A-Za-z]")
_PUNCTUATION = byte_class(rb"[!-&()*,.:;?]")


@dataclass
class Vocabulary:
    """The content of a tokenizer file."""

    content: str

    @cached_property
    def encoder(self) -> "Encoder":
        """The per-process encoder, released when a worker runs a task without this broadcast."""
        return Encoder(self.content)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast[Vocabulary]:
    """Broadcast a tokenizer file. A bare file name is resolved against TOKENIZER_DIR."""
    file = (
        Path(path) if os.path.dirname(path) else Path(os.environ["TOKENIZER_DIR"], path)
    )
    return spark.sparkContext.broadcast(Vocabulary(file.read_text(encoding="utf-8")))


class Encoder:
    """A faster, caching equivalent of ``tokenizer.encode(text, add_special_tokens=False)``.

    Texts are split into fragments (roughly words) at boundaries that the tokenizer also uses, and
    only cache misses are tokenized. Falls back to encoding whole texts if the tokenizer does not
    split at those boundaries.
    """

    def __init__(self, vocabulary: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts_words = self._agrees_with_cuts()
        if self._cuts_words:
            self._tokenizer.add_special_tokens([_SEPARATOR])
        self._opens_word, self._closes_word = _word_boundary_masks(self._tokenizer)
        self._fragments = pa.array([_END])
        self._ids = pa.array([b""])
        self._uses = np.zeros(1, np.int32)

    @property
    def remembered_bytes(self) -> int:
        """The size in bytes of the cached fragments and their token ids."""
        return self._fragments.nbytes + self._ids.nbytes

    def encode(
        self, texts: Sequence[bytes], end_id: int | None = None
    ) -> pa.BinaryArray:
        """Return the token ids of each UTF-8 text, followed by ``end_id`` if given."""
        suffix = np.array([] if end_id is None else [end_id], ID_TYPE).tobytes()
        if not self._cuts_words or not any(texts):
            return pa.array(
                [self._ids_of(text).tobytes() + suffix for text in texts], pa.binary()
            )
        fragments, text_offsets = _split_into_fragments(texts)
        dict_encoded = fragments.dictionary_encode()
        cache_indices = self._entries(dict_encoded.dictionary)
        ids = pc.if_else(cache_indices == 0, suffix, self._ids.take(cache_indices))
        while self.remembered_bytes > _MEMORY_BYTES:
            self._forget_rarer_half()
        _, byte_offsets, data = ids.take(dict_encoded.indices).buffers()
        return to_binary_array(
            data, np.frombuffer(byte_offsets, np.int32)[text_offsets]
        )

    def _forget_rarer_half(self) -> None:
        """Evict the least frequently used half of the cache and decay the remaining use counts.

        ``_END`` is used by every call, so it stays at index 0.
        """
        retained = np.argsort(-self._uses, kind="stable")[: len(self._uses) // 2]
        self._fragments, self._ids = self._fragments.take(retained), self._ids.take(
            retained
        )
        self._uses = self._uses[retained] // 2

    def _entries(self, unique_fragments: pa.BinaryArray) -> np.ndarray:
        """Return the cache index of each fragment, tokenizing and caching any misses."""
        input_indices = pc.index_in(self._fragments, unique_fragments)
        cache_indices = np.full(len(unique_fragments), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            uncached_strings = unique_fragments.take(misses).view(pa.string())
            is_word = np.asarray(
                pc.match_substring_regex(uncached_strings, _PLAIN_WORD)
            )
            words = misses[is_word]
            non_words = misses[~is_word]
            cache_indices[np.append(words, non_words)] = len(
                self._fragments
            ) + np.arange(len(misses))
            self._remember(
                unique_fragments.take(words), unique_fragments.take(non_words)
            )
        self._uses[cache_indices] += 1
        return cache_indices

    def _remember(self, words: pa.BinaryArray, non_words: pa.BinaryArray) -> None:
        ids = [
            *map(self._tokenize_words, _batch_fragments(words)),
            *map(self._tokenize, _batch_fragments(non_words)),
        ]
        self._fragments = pa.concat_arrays([self._fragments, words, non_words])
        self._ids = pa.concat_arrays([self._ids, *ids])
        self._uses = np.pad(self._uses, (0, len(words) + len(non_words)))

    def _tokenize_words(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Tokenize plain words, avoiding costly separators if the tokens mark word boundaries."""
        ids = self._ids_of(b"".join(np.asarray(words)))
        boundaries = (
            np.flatnonzero(self._closes_word[ids[:-1]] | self._opens_word[ids[1:]]) + 1
        )
        if len(boundaries) != len(words) - 1:
            return self._tokenize(words)
        return to_binary_array(
            ids, np.concatenate([[0], boundaries, [len(ids)]]) * ID_TYPE.itemsize
        )

    def _tokenize(self, fragments: pa.BinaryArray) -> pa.BinaryArray:
        """Tokenize fragments independently in one call by delimiting them with a special token."""
        ids = self._ids_of(_SEPARATOR.encode().join([b"", *np.asarray(fragments), b""]))
        is_separator = ids == self._tokenizer.token_to_id(_SEPARATOR)
        offsets = np.flatnonzero(is_separator) - np.arange(len(fragments) + 1)
        return to_binary_array(ids[~is_separator], offsets * ID_TYPE.itemsize)

    def _ids_of(self, text: bytes) -> np.ndarray:
        texts = [text.decode(errors="replace")]
        (encoding,) = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.array(encoding.ids, ID_TYPE)

    def _agrees_with_cuts(self) -> bool:
        """Check that splitting preserves special tokens and pre-tokenization of short sequences."""
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(
            t.lstrip or t.rstrip or len(_fragments(f"{t.content}a")) > 1
            for t in added_tokens
        ):
            return False
        separator_in_vocab = self._tokenizer.token_to_id(_SEPARATOR) is not None
        if separator_in_vocab or self._tokenizer.pre_tokenizer is None:
            return False
        probe = "".join(map("".join, product("sÉ1 \n.'", repeat=4)))
        return self._split(probe) == [
            part for f in _fragments(probe) for part in self._split(f)
        ]

    def _split(self, text: str) -> list[str]:
        if self._tokenizer.normalizer is not None:
            text = self._tokenizer.normalizer.normalize_str(text)
        return [
            part for part, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]


def _word_boundary_masks(tokenizer: Tokenizer) -> tuple[np.ndarray, np.ndarray]:
    """Return boolean masks of the token ids that start a word and those that end one.

    The masks are only populated for byte-level vocabularies, which never drop a word.
    """
    vocabulary = tokenizer.get_vocab()
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
    is_start, is_end = np.zeros((2, max(vocabulary.values()) + 1), bool)
    if all(byte + suffix in vocabulary for byte in ByteLevel.alphabet()):
        if suffix:
            is_end[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True
        else:
            is_start[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.startswith(_SPELT_SPACE)
                ]
            ] = True
    return is_start, is_end


def _batch_fragments(fragments: pa.BinaryArray) -> list[pa.BinaryArray]:
    starts = range(0, len(fragments), _FRAGMENTS_PER_CALL)
    return [fragments.slice(start, _FRAGMENTS_PER_CALL) for start in starts]


def _split_into_fragments(texts: Sequence[bytes]) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return all fragments, with ``_END`` after each text, and each text's fragment offset."""
    data = _END.join([*texts, b""])
    text_starts = sizes_to_offsets([len(text) + 1 for text in texts])
    current = np.frombuffer(data, np.uint8)[:-1]
    next_is_non_space = byte_class_mask(data, _SOLID)[1:]
    is_line_break = (current == ord("\n")) & next_is_non_space
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = is_line_break | (current == ord(" ")) & next_is_non_space
    is_boundary[1:-1] |= (
        is_line_break
        | byte_class_mask(data, _LETTER)[:-1] & byte_class_mask(data, _PUNCTUATION)[1:]
    )
    is_boundary[text_starts] = is_boundary[text_starts[1:] - 1] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, text_starts)


def _fragments(text: str) -> list[str]:
    return [
        fragment.decode()
        for fragment in _split_into_fragments([text.encode()])[0].to_pylist()[:-1]
    ]
