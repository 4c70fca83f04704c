"""Vectorized word tokenization and hashing for batches of texts."""

import re
from collections.abc import Sequence

import numpy as np
import xxhash

from tallybook.llm.tasks import sizes_to_offsets

# Ranges up to this length are hashed in bulk, eight bytes at a time; longer ones individually.
_BULK_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def byte_class(pattern: bytes) -> bytes:
    """Build a ``bytes.translate`` table mapping bytes that match ``pattern`` to 1, others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)
    )


def byte_class_mask(data: bytes, table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that belong to a :func:`byte_class`."""
    return np.frombuffer(data.translate(table), bool)


# Byte classes for word characters. Both include all non-ASCII characters.
NON_SPACE = byte_class(rb"\S")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xff]")


class TokenizedTexts:
    """The words in a batch of UTF-8 texts, indexed consecutively across the batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` begins at ``data[text_starts[t]]`` and has
    ``counts[t]`` words, starting at word index ``firsts[t]``.
    """

    def __init__(
        self, texts: Sequence[bytes], alphabet: bytes = NON_SPACE, lower: bool = False
    ):
        data = b"\n".join([b"", *texts, b"\n" * 8])
        self.data = data.lower() if lower else data
        is_word_byte = byte_class_mask(self.data, alphabet)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.text_starts = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
        self.firsts = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.firsts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words within a single text."""
        end_text_indices = (text_indices := self.owners())[width - 1 :]
        return np.flatnonzero(text_indices[: len(end_text_indices)] == end_text_indices)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self.hash_ranges(self.starts, self.ends)

    def hash_ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each byte range of ``data``."""
        lengths = ends - starts
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        first_chunk = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(lengths.view(np.uint64) * _GOLDEN_RATIO_64 ^ first_chunk)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _BULK_BYTES, 8):
            remaining = lengths[pending] - offset
            chunk = (
                uint64_view[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining > 8]
        for index in pending.tolist():
            hashes[index] = xxhash.xxh64_intdigest(
                self.data[starts[index] : ends[index]]
            )
        return hashes

    def spell(self, indices: np.ndarray | slice) -> list[bytes]:
        """Return the bytes of the selected words."""
        ranges = zip(
            self.starts[indices].tolist(), self.ends[indices].tolist(), strict=True
        )
        return [self.data[start:end] for start, end in ranges]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix with full avalanche, to uint64 values."""
    values = (values ^ values >> 30) * _MIX_MULTIPLIERS[0]
    values = (values ^ values >> 27) * _MIX_MULTIPLIERS[1]
    return values ^ values >> 31


def rolling_hashes(
    hashes: np.ndarray, width: int, base: int = _GOLDEN_RATIO_64
) -> np.ndarray:
    """Compute the Rabin-Karp hash of every window of ``width`` values, modulo 2**64.

    A window's hash is a polynomial in ``base``, which must be odd, with the window's values as
    coefficients. It is computed from two prefix sums, so the cost is independent of ``width``.
    """
    num_windows = max(len(hashes) - width + 1, 0)
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _powers(base, len(hashes)), out=prefix_sums[1:])
    return (prefix_sums[width:] - prefix_sums[:num_windows]) * _powers(
        pow(base, -1, 1 << 64), num_windows
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
