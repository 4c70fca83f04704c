"""Deobfuscate words written to evade a filter, such as ``h3ll0`` or ``h e l l o``.

Obfuscation is modelled as a noisy channel that may replace a letter with a homoglyph, repeat it, or
insert a separator after it. The candidate decodings of each character form a lattice, and the
Viterbi algorithm finds the most likely path under the channel model and a character language model.
The unchanged text is always a candidate path.
"""

import re
from functools import cache, lru_cache
from math import inf
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.llm.corpus import select_utf8_texts
from tallybook.llm.tasks import Batches, map_text_partitions
from tallybook.llm.words import TokenizedTexts, byte_class, byte_class_mask

# Maps each leetspeak character to the letters it commonly replaces.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "*": "aeiou",
}

# Characters that may be inserted between letters.
SEPARATORS = " .-_*"

# Channel costs, as negative log probabilities.
_SUBSTITUTION_COST = 2.0
_REPETITION_COST = 2.0

# Separators are expected within words in a spaced-out span, and between words otherwise.
_UNEXPECTED_SEPARATOR_COST = 2.5

# The language model treats every non-letter as a word break, so leaving a homoglyph unchanged needs
# its own cost. Punctuation is cheaper because it follows words far more often than digits do. In a
# span with no letter to follow, only emphasis marks keep the lower cost.
_UNEXPECTED_CHAR_COST = 6.0
_LITERAL_COSTS = {
    char: _UNEXPECTED_CHAR_COST if char.isdigit() else 3.0 for char in HOMOGLYPHS
}

# A doubled letter or a break between letters is flagged as obfuscation if its language model cost
# exceeds this threshold.
_SURPRISAL_THRESHOLD = 6.0

# The model's alphabet is a word break, the letters a to z, and one symbol for all non-ASCII text.
_NGRAM_ORDER = 4
_BREAK, _FOREIGN, _SYMBOLS = 0, 27, 28
_NUM_STATES = _SYMBOLS ** (_NGRAM_ORDER - 1)
_BYTE_TO_SYMBOL = bytes(
    ascii_lowercase.find(chr(byte)) + 1 if byte < 128 else _FOREIGN
    for byte in range(256)
)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_HOMOGLYPH_TO_LETTER = bytes(
    ord(HOMOGLYPHS.get(chr(byte), chr(byte))[0]) for byte in range(256)
)

_LETTER = byte_class(rb"[a-z\x80-\xff]")
_HOMOGLYPH = byte_class(b"[%b]" % re.escape("".join(HOMOGLYPHS)).encode())
_SEPARATOR = byte_class(b"[%b]" % re.escape(SEPARATORS).encode())
_DIGIT = byte_class(rb"\d")
_EMPHASIS = byte_class(rb"[!*]")

# Numbers, prices, dates and arithmetic consist of homoglyphs but should be read literally.
_NUMERIC = re.compile(rb"[^\d@$!]*\$?\d(?:(?:[^\d@$!]+\$?)?\d)*\$?[^\d@$]*")

_SPAN_CACHE_SIZE = 1 << 17
_MAX_CACHED_SPAN_BYTES = 64


def fit_character_model(docs: DataFrame) -> np.ndarray:
    """Fit a character 4-gram model on all texts, with Witten-Bell smoothing.

    Returns a fixed-size table of negative log probabilities. A word break resets the context.
    """
    texts = select_utf8_texts(docs).select("text")
    partition_counts = map_text_partitions(texts, _count_ngrams, "gram long, n long")
    totals = partition_counts.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(_SYMBOLS**_NGRAM_ORDER)
    counts[totals["gram"].to_numpy()] = totals["n"].to_numpy()
    counts = counts.reshape((_SYMBOLS,) * _NGRAM_ORDER)
    for prefix_length in range(_NGRAM_ORDER - 2, 0, -1):
        after_break = counts.reshape(_SYMBOLS**prefix_length, _SYMBOLS, -1)[:, _BREAK]
        after_break[0], after_break[1:] = after_break.sum(axis=0), 0

    probs = np.full(_SYMBOLS, 1 / _SYMBOLS)
    for backoff_level in reversed(range(_NGRAM_ORDER)):
        ngram_counts = counts.sum(axis=tuple(range(backoff_level)))
        n_types = np.maximum((ngram_counts > 0).sum(axis=-1, keepdims=True), 1)
        probs = (ngram_counts + n_types * probs) / (
            ngram_counts.sum(axis=-1, keepdims=True) + n_types
        )
    return -np.log(probs, dtype=np.float32).ravel()


class Deobfuscator:
    """Deobfuscates texts using a cost table from :func:`fit_character_model`."""

    def __init__(self, costs: np.ndarray):
        self._costs = memoryview(costs)
        self._remembered = lru_cache(_SPAN_CACHE_SIZE)(self.decode)

    def restore(self, texts: list[bytes]) -> list[bytes]:
        """Return the UTF-8 texts with ASCII letters lowercased and all candidate spans decoded."""
        words = TokenizedTexts(texts, lower=True)
        starts, ends = _find_candidate_spans(words, np.asarray(self._costs))
        text_indices = np.searchsorted(words.text_starts, starts, side="right") - 1
        cursors = words.text_starts.tolist()
        parts = [[] for _ in texts]
        for text_idx, start, end in zip(
            text_indices.tolist(), starts.tolist(), ends.tolist(), strict=True
        ):
            decode = (
                self._remembered
                if end - start <= _MAX_CACHED_SPAN_BYTES
                else self.decode
            )
            parts[text_idx] += words.data[cursors[text_idx] : start], decode(
                words.data[start:end]
            )
            cursors[text_idx] = end
        parts_with_tails = zip(parts, cursors, (words.text_starts[1:] - 1).tolist())
        return [
            b"".join(pieces) + words.data[start:end]
            for pieces, start, end in parts_with_tails
        ]

    def decode(self, span: bytes) -> bytes:
        """Return the lowest-cost decoding of a span that starts and ends on word boundaries."""
        spaced_out = is_spaced_out(span)
        no_letters = not any(span.translate(_LETTER))
        # Best path ending in each n-gram state, as (cost, linked list of outputs).
        paths = {_BREAK: (0.0, None)}
        for byte in span + b"\n":
            next_paths = {}
            for state, (cost, path) in paths.items():
                arcs = readings(byte, state % _SYMBOLS, spaced_out, no_letters)
                for output, symbol, channel_cost in arcs:
                    total_cost = cost + channel_cost
                    next_state = state
                    if symbol is not None:
                        ngram = state * _SYMBOLS + symbol
                        total_cost += self._costs[ngram]
                        next_state = ngram % _NUM_STATES if symbol else _BREAK
                    if total_cost < next_paths.get(next_state, (inf,))[0]:
                        next_paths[next_state] = total_cost, (output, path)
            paths = next_paths
        outputs, path = [], paths[_BREAK][1]
        while path:
            output, path = path
            outputs.append(output)
        return b"".join(reversed(outputs))[:-1]


def is_spaced_out(span: bytes) -> bool:
    """Return whether more than a third of the span's characters are separators."""
    separator_mask = span.translate(_SEPARATOR, _CONTINUATION_BYTES)
    return 3 * sum(separator_mask) > len(separator_mask)


@cache
def readings(
    byte: int, prev_symbol: int, spaced_out: bool, no_letters: bool = False
) -> list[tuple[bytes, int | None, float]]:
    """Return the lattice arcs for a byte that follows ``prev_symbol``.

    Each arc is a tuple of (output bytes, language model symbol or None, channel cost).
    """
    character = chr(byte)
    symbol = _BYTE_TO_SYMBOL[byte]
    skip_symbol = byte in _CONTINUATION_BYTES or symbol == prev_symbol == _BREAK
    is_separator = character in SEPARATORS and prev_symbol != _BREAK
    literal_cost = _LITERAL_COSTS.get(
        character, _UNEXPECTED_SEPARATOR_COST * (is_separator and spaced_out)
    )
    if (
        no_letters
        and prev_symbol == _BREAK
        and _HOMOGLYPH[byte]
        and not _EMPHASIS[byte]
    ):
        literal_cost = _UNEXPECTED_CHAR_COST
    arcs = [(bytes([byte]), None if skip_symbol else symbol, literal_cost)]
    if symbol == prev_symbol and character in ascii_lowercase:
        arcs.append((b"", None, _REPETITION_COST))
    for letter in HOMOGLYPHS.get(character, "").encode():
        arcs.append((bytes([letter]), _BYTE_TO_SYMBOL[letter], _SUBSTITUTION_COST))
        if _BYTE_TO_SYMBOL[letter] == prev_symbol:
            arcs.append((b"", None, _SUBSTITUTION_COST + _REPETITION_COST))
    if is_separator:
        arcs.append((b"", None, _UNEXPECTED_SEPARATOR_COST * (not spaced_out)))
    return arcs


def _find_candidate_spans(
    words: TokenizedTexts, costs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the runs of words that look obfuscated.

    The heuristics flag a homoglyph next to a letter, except trailing emphasis; different adjacent
    homoglyphs in a non-numeric word with no letters; a tripled letter or an improbable doubled one;
    a gap inside a word or between fragments that are rarely split; and three or more single
    characters separated by gaps, if one is a letter or they are different punctuation marks.
    A gap is a run of separators of any length.

    Other words are left unchanged. The lattice has alternative paths for them too, but decoding
    them would turn numbers into words and merge ordinary words.
    """
    # Represent each character by its UTF-8 lead byte.
    characters = words.data.translate(None, _CONTINUATION_BYTES)
    data = np.frombuffer(characters, np.uint8)
    byte_offsets = np.flatnonzero(np.frombuffer(words.data, np.uint8) >> 6 != 0b10)
    letter, homoglyph, separator, digit, emphasis = (
        byte_class_mask(characters, table)
        for table in (_LETTER, _HOMOGLYPH, _SEPARATOR, _DIGIT, _EMPHASIS)
    )

    def to_word_indices(positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(words.starts, byte_offsets[positions], side="right") - 1

    is_candidate = np.zeros(len(words.starts), bool)
    mixed_pairs = (
        homoglyph[:-1] & letter[1:] | letter[:-1] & (homoglyph & ~emphasis)[1:]
    )
    is_candidate[to_word_indices(np.flatnonzero(mixed_pairs))] = True
    homoglyph_pairs = (
        homoglyph[:-1]
        & homoglyph[1:]
        & (data[:-1] != data[1:])
        & ~(digit[:-1] & digit[1:])
    )
    homoglyph_words = np.unique(to_word_indices(np.flatnonzero(homoglyph_pairs)))
    is_candidate[homoglyph_words] |= np.fromiter(
        map(_is_symbolic_word, words.spell(homoglyph_words)), bool
    )

    ascii_letter = letter & (data < 128)
    doubled = np.flatnonzero(ascii_letter[1:] & (data[1:] == data[:-1])) + 1
    symbols = np.frombuffer(characters.translate(_BYTE_TO_SYMBOL), np.uint8).astype(
        np.int32
    )
    ngrams = sum(symbols[doubled - lag] * _SYMBOLS**lag for lag in range(_NGRAM_ORDER))
    elongated = doubled[
        (data[doubled] == data[doubled + 1]) | (costs[ngrams] > _SURPRISAL_THRESHOLD)
    ]

    # Map the homoglyphs in candidate words to letters before scoring fragments.
    homoglyph_idx = np.flatnonzero(homoglyph & ~separator)
    homoglyph_idx = homoglyph_idx[is_candidate[to_word_indices(homoglyph_idx)]]
    symbols[homoglyph_idx] = np.frombuffer(
        _HOMOGLYPH_TO_LETTER.translate(_BYTE_TO_SYMBOL), np.uint8
    )[data[homoglyph_idx]]

    gap_edges = np.flatnonzero(separator[1:] != separator[:-1])
    left, right = gap_edges[::2], gap_edges[1::2] + 1
    in_word_gaps = np.flatnonzero(
        letter[left] & letter[right] & (data[left + 1] != ord(" "))
    )
    in_word_gaps = in_word_gaps[
        to_word_indices(left[in_word_gaps]) == to_word_indices(right[in_word_gaps])
    ]
    is_candidate[to_word_indices(np.append(elongated, left[in_word_gaps]))] = True

    isolated = (letter | homoglyph) & ~separator
    isolated[1:-1] &= ~(letter | digit)[:-2] & ~(letter | digit)[2:]
    between_isolated = isolated[left] & isolated[right]
    triple_gaps = np.flatnonzero(
        between_isolated[:-1] & between_isolated[1:] & (right[:-1] == left[1:])
    )
    triples = np.stack([left[triple_gaps], right[triple_gaps], right[triple_gaps + 1]])
    mixed_punctuation = (homoglyph & ~digit)[triples].all(axis=0) & (
        np.ptp(data[triples], axis=0) > 0
    )
    run_ids = np.cumsum(np.diff(triple_gaps, prepend=0) > 1)
    spaced_gaps = triple_gaps[
        np.isin(run_ids, run_ids[ascii_letter[triples].any(axis=0) | mixed_punctuation])
    ]

    widths = right - left - 1
    should_merge = np.zeros(len(left), bool)
    should_merge[spaced_gaps] = should_merge[spaced_gaps + 1] = True
    should_merge[_find_word_boundary_gaps(widths, spaced_gaps)] = False

    # Remove these gaps before scoring the rest, or a spaced-out word would merge with its neighbours.
    symbols = np.delete(
        symbols, np.flatnonzero(separator)[np.repeat(should_merge, widths)]
    )
    remaining_bounds = (np.stack([left, right]) - np.cumsum(widths * should_merge))[
        :, ~should_merge
    ]
    should_merge[~should_merge] = (
        _word_split_costs(symbols, *remaining_bounds, costs) > _SURPRISAL_THRESHOLD
    )

    merge_starts, merge_ends = (
        np.bincount(
            to_word_indices(side[should_merge]) + 1, minlength=len(is_candidate) + 1
        )
        for side in (left, right)
    )
    continues_span = np.cumsum(merge_starts - merge_ends) > 0
    is_candidate |= (merge_starts[1:] > 0) | continues_span[:-1]
    return (
        words.starts[is_candidate & ~continues_span[:-1]],
        words.ends[is_candidate & ~continues_span[1:]],
    )


def _is_symbolic_word(word: bytes) -> bool:
    return not any(word.translate(_LETTER)) and not _NUMERIC.fullmatch(word)


def _word_split_costs(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Return the peak cost saving over the next few symbols from removing each gap between letters."""
    joined_ngrams = np.zeros(len(left), np.int32)
    in_word = np.ones(len(left), bool)
    for lag in range(_NGRAM_ORDER - 1):
        symbol = symbols[left - lag]
        in_word &= symbol != _BREAK
        joined_ngrams += symbol * in_word * _SYMBOLS**lag
    split_ngrams = 0
    in_word = (joined_ngrams != _BREAK) & (symbols[right] != _BREAK)
    # All non-ASCII characters share one symbol, so the model cannot score a gap between two of them.
    in_word &= (symbols[left] != _FOREIGN) | (symbols[right] != _FOREIGN)
    savings = costs[joined_ngrams * _SYMBOLS + _BREAK]
    max_savings = np.zeros(len(left), np.float32)
    for lead in range(_NGRAM_ORDER - 1):
        symbol = symbols[right + lead]
        joined_ngrams = joined_ngrams % _NUM_STATES * _SYMBOLS + symbol
        split_ngrams = split_ngrams * _SYMBOLS + symbol
        savings += costs[split_ngrams] - costs[joined_ngrams]
        max_savings = np.maximum(max_savings, savings * in_word)
        in_word &= symbol != _BREAK
    return max_savings


def _find_word_boundary_gaps(widths: np.ndarray, spaced_gaps: np.ndarray) -> np.ndarray:
    """Return the gaps that border an evenly spaced word and are wider than its internal gaps.

    Each index in ``spaced_gaps`` is the first of two gaps separating three single characters.
    """
    uniform_gaps = spaced_gaps[widths[spaced_gaps] == widths[spaced_gaps + 1]]
    adjacent_gaps = np.clip([uniform_gaps - 1, uniform_gaps + 2], 0, len(widths) - 1)
    return adjacent_gaps[widths[adjacent_gaps] > widths[uniform_gaps]]


def _count_ngrams(batches: Batches) -> Batches:
    counts = np.zeros(_SYMBOLS**_NGRAM_ORDER, np.int64)
    for batch in batches:
        data = b"\n".join([b"", *batch["text"].to_pylist(), b""]).lower()
        symbols = np.frombuffer(
            data.translate(_BYTE_TO_SYMBOL, _CONTINUATION_BYTES), np.uint8
        )
        collapsed_symbols = symbols[1:][
            (symbols[1:] != _BREAK) | (symbols[:-1] != _BREAK)
        ]
        ngrams = collapsed_symbols.astype(np.int32)
        for lag in range(1, _NGRAM_ORDER):
            ngrams[lag:] += collapsed_symbols[:-lag] * np.int32(_SYMBOLS**lag)
        counts += np.bincount(ngrams, minlength=len(counts))
    observed = np.flatnonzero(counts)
    yield pa.record_batch({"gram": observed, "n": counts[observed]})
