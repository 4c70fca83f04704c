"""An adaptive context-mixing range coder for one block of token ids.

The block is split into *lanes* of consecutive ids. Each lane has its own arithmetic coder, and all
advance in lockstep, one id per step, so each step takes a few vectorized operations. The lanes
share one model, which starts empty and adapts to the ids already coded. Only integer arithmetic is
used, so a block decodes identically on any machine.
"""

import numpy as np

from tallybook.llm.tasks import sizes_to_offsets

_LANE_LENGTH = 512

# A coder's range stays between 2**30 and 2**62. Below that, it renormalizes by one 32-bit digit.
_FLOOR_BITS = 30
_DIGIT_BITS = 32
_FULL_RANGE = 1 << _FLOOR_BITS + _DIGIT_BITS
_DIGIT_MASK = (1 << _DIGIT_BITS) - 1

# These limits keep the total mixed frequency well below the minimum range.
MAX_ID = (1 << 20) - 1
_MAX_ODDS = 32

_ORDER_2_SLOTS = 1 << 18
_ORDER_2_MULTIPLIER = 40_503

# One mixing context per combination of the two confidences and whether the predictions agree.
_NUM_MIXING_CONTEXTS = 32


class _ContextPredictor:
    """Tracks the predicted next id for each context, with a confidence counter from 0 to 3."""

    def __init__(self, num_contexts: int):
        self._entries = np.zeros(num_contexts, np.int32)

    def look_up(self, contexts: np.ndarray) -> None:
        self._contexts = contexts
        self._found = self._entries.take(contexts)
        self.ids, self.confidence = self._found >> 2, self._found & 3

    def learn(self, ids: np.ndarray, hit: np.ndarray) -> None:
        """Increment confidence on a hit. On a miss, decrement it, or replace the id if it is 0."""
        missed = ~hit
        zero_confidence = self.confidence == 0
        entries = (
            self._found + (hit & (self.confidence < 3)) - (missed & ~zero_confidence)
        )
        self._entries[self._contexts] = entries + (missed & zero_confidence) * (
            ids - self.ids << 2
        )


class _ContextMixingModel:
    """Models the next id's distribution in each lane as a weighted sum of three predictions.

    Order 0 assigns every id a frequency based on its count so far. Orders 1 and 2 each add a weight
    to the id they predict from the previous one or two ids. The weights are the observed odds of a
    correct prediction in the same mixing context.
    """

    def __init__(self, num_lanes: int, vocab_size: int):
        self._guesses = _ContextPredictor(vocab_size), _ContextPredictor(_ORDER_2_SLOTS)
        self._last = self._second_last = np.zeros(num_lanes, np.intp)
        self._counts = np.zeros(vocab_size, np.int64)
        self._outcomes = np.zeros((_NUM_MIXING_CONTEXTS, 4), np.int64)
        self._recent: list[tuple[np.ndarray, np.ndarray]] = []
        self._steps = 0
        self._refresh()

    def predict(self) -> np.ndarray:
        """Begin a step, and return each lane's total frequency."""
        order_1, order_2 = self._guesses
        order_1.look_up(self._last)
        order_2.look_up(
            self._second_last * _ORDER_2_MULTIPLIER + self._last & _ORDER_2_SLOTS - 1
        )
        self._situation = (order_1.confidence * 4 + order_2.confidence) * 2 + (
            order_1.ids == order_2.ids
        )
        self._weights = self._odds.take(self._situation, axis=1)
        return self._weights[0] + self._weights[1] + self._starts[-1]

    def find(self, targets: np.ndarray) -> np.ndarray:
        """Return the id whose cumulative frequency interval contains each lane's target."""
        order_1, order_2 = self._guesses
        order_1_is_lower = order_1.ids <= order_2.ids
        preceding_weights = (
            self._weights[1] * ~order_1_is_lower,
            self._weights[0] * order_1_is_lower,
        )
        order_0_targets = targets.copy()
        for predictor, weight, shift in zip(
            self._guesses, self._weights, preceding_weights, strict=True
        ):
            offset = targets - shift - self._starts.take(predictor.ids)
            order_0_targets -= np.minimum(offset * (offset > 0), weight)
        if self._id_at is None:
            self._id_at = np.repeat(
                np.arange(len(self._sizes), dtype=np.int32), self._sizes
            )
        return self._id_at.take(order_0_targets)

    def accept(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """End a step: return the start and size of each id's interval, and update the model."""
        self._second_last, self._last = self._last, ids.astype(np.intp)
        start = self._starts.take(self._last)
        size = self._sizes.take(self._last)
        outcome = self._situation
        for predictor, weight in zip(self._guesses, self._weights, strict=True):
            hit = predictor.ids == ids
            start += weight * (predictor.ids < ids)
            size += weight * hit
            outcome = outcome * 2 + hit
            predictor.learn(ids, hit)
        self._recent.append((ids, outcome))
        self._steps += 1
        if self._steps.bit_count() == 1:
            self._refresh()
        return start, size

    def _refresh(self) -> None:
        """Update the order-0 frequencies and mixing weights. Runs when the step count doubles."""
        for histogram, observations in zip(
            (self._counts, self._outcomes.ravel()), zip(*self._recent)
        ):
            histogram += np.bincount(
                np.concatenate(observations), minlength=len(histogram)
            )
        self._recent = []
        frequency_budget = 15 * min(max(len(self._counts), 1 << 10), 1 << 16)
        self._sizes = (
            1 + self._counts * frequency_budget // (self._counts.sum() + 1)
        ).astype(np.int32)
        self._starts = sizes_to_offsets(self._sizes).astype(np.int32)
        self._id_at = None
        neither_hit, only_order_2_hit, only_order_1_hit, both_hit = self._outcomes.T
        total = int(self._starts[-1])
        odds = (
            np.stack([only_order_1_hit, only_order_2_hit + both_hit])
            * total
            // (neither_hit + 1)
        )
        self._odds = np.minimum(odds, _MAX_ODDS * total).astype(np.int32)


def encode(ids: np.ndarray, vocab_size: int) -> bytes:
    """Encode one or more ids below ``vocab_size`` as per-lane digit counts, then the digits."""
    if vocab_size > MAX_ID + 1:
        raise ValueError(f"Token ids must not exceed {MAX_ID}")
    num_lanes, num_steps = _lane_shape(len(ids))
    ids_by_step = np.resize(ids.astype(np.int32), (num_lanes, num_steps)).T.copy()
    model = _ContextMixingModel(num_lanes, vocab_size)
    low, width = np.zeros(num_lanes, np.int64), np.full(num_lanes, _FULL_RANGE)
    digits = np.zeros((num_steps + 2) * num_lanes, np.int64)
    write_positions = np.arange(num_lanes)

    def emit_digits(lanes: np.ndarray) -> None:
        positions = write_positions[lanes]
        lows = low[lanes]
        digits[positions] = lows >> _FLOOR_BITS
        low[lanes] = (lows & (1 << _FLOOR_BITS) - 1) << _DIGIT_BITS
        write_positions[lanes] = positions + num_lanes

    for step_ids in ids_by_step:
        scale = width // model.predict()
        start, size = model.accept(step_ids)
        low += scale * start
        width = scale * size
        renorm_lanes = np.flatnonzero(width < 1 << _FLOOR_BITS)
        emit_digits(renorm_lanes)
        width[renorm_lanes] <<= _DIGIT_BITS
    for _ in range(2):
        emit_digits(np.arange(num_lanes))

    lengths = write_positions // num_lanes
    digit_matrix = digits.reshape(-1, num_lanes)[: lengths.max()]
    for position in range(len(digit_matrix) - 1, 0, -1):
        digit_matrix[position - 1] += digit_matrix[position] >> _DIGIT_BITS
    in_use = np.arange(len(digit_matrix)) < lengths[:, None]
    return (
        lengths.astype("<u2").tobytes() + digit_matrix.astype("<u4").T[in_use].tobytes()
    )


def decode(encoded: bytes, num_ids: int, vocab_size: int) -> np.ndarray:
    """Decode ``num_ids`` token ids from the output of :func:`encode`."""
    num_lanes, num_steps = _lane_shape(num_ids)
    read_positions = sizes_to_offsets(np.frombuffer(encoded, "<u2", num_lanes))[:-1]
    digits = np.frombuffer(encoded, "<u4", offset=2 * num_lanes).astype(np.int64)
    # The range is two bits short of two digits, so each refill spans two adjacent digits.
    spare_bits = _DIGIT_BITS - _FLOOR_BITS
    refills = (digits[:-1] << _FLOOR_BITS | digits[1:] >> spare_bits) & _DIGIT_MASK
    value = (
        digits[read_positions] >> spare_bits << _DIGIT_BITS | refills[read_positions]
    )
    width = np.full(num_lanes, _FULL_RANGE)

    model = _ContextMixingModel(num_lanes, vocab_size)
    ids_by_step = np.empty((num_steps, num_lanes), np.int32)
    for step_ids in ids_by_step:
        scale = width // model.predict()
        step_ids[:] = model.find((value // scale).astype(np.int32))
        start, size = model.accept(step_ids)
        value -= scale * start
        width = scale * size
        renorm_lanes = np.flatnonzero(width < 1 << _FLOOR_BITS)
        read_positions[renorm_lanes] = next_positions = read_positions[renorm_lanes] + 1
        value[renorm_lanes] = (
            value[renorm_lanes] << _DIGIT_BITS | refills[next_positions]
        )
        width[renorm_lanes] <<= _DIGIT_BITS
    return ids_by_step.T.ravel()[:num_ids]


def _lane_shape(num_ids: int) -> tuple[int, int]:
    num_lanes = -(-num_ids // _LANE_LENGTH)
    return num_lanes, -(-num_ids // num_lanes)
