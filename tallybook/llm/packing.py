"""Pack training examples into sequences under multiple capacity constraints.

This is vector bin packing with the dot-product heuristic of R. Panigrahy et al., "Heuristics for
vector bin packing" (2011). An example's demand vector is (tokens, one segment, loss tokens). Each
sequence greedily takes the example whose demand best aligns with its remaining capacity.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.llm.corpus import corpus_size, text_or_empty
from tallybook.llm.tasks import group_by_bucket, map_texts
from tallybook.llm.tokenization import ID_TYPE, broadcast_vocabulary

# Approximate size of a pool, in examples or text bytes. Each pool is packed by a single task.
_POOL_EXAMPLES = 4096
_POOL_BYTES = 8 << 20

# A sequence id is pool * _POOL_STRIDE plus the sequence's index within the pool.
_POOL_STRIDE = 1 << 32

_CHUNKS = "doc_id long, doc_tokens long, prompt_tokens long, start long, ids binary, copy long"
_PIECES = (
    "doc_id long, doc_tokens long, start long, length long, loss_tokens long, ids binary, "
    "sequence_id long, offset long"
)


@dataclass(frozen=True)
class PackingLimits:
    """Capacity limits for a single sequence.

    If ``loss_tokens`` is None, every token may contribute to the loss. An example is split only if it
    exceeds an empty sequence, or to fill one that would have more than ``padding`` unused tokens.
    """

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int | None = None
    padding: int | None = None

    def __post_init__(self):
        if min(self.capacity) < 1 or (self.padding or 0) < 0:
            raise ValueError(f"A sequence must have room for something: {self}")

    @property
    def capacity(self) -> tuple[int, int, int]:
        """The capacity of an empty sequence, as (tokens, segments, loss tokens)."""
        loss_tokens = self.tokens if self.loss_tokens is None else self.loss_tokens
        return self.tokens, self.segments, loss_tokens


class Placement(NamedTuple):
    """A slice of an item (``length`` tokens from ``start``) placed at ``offset`` in a sequence."""

    item: int
    start: int
    length: int
    loss_tokens: int
    sequence: int
    offset: int


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    limits: PackingLimits = PackingLimits(),
    *,
    prompt: str | None = None,
) -> DataFrame:
    """Tokenize examples and assign each token to exactly one sequence; return one row per segment.

    An example is the optional ``prompt`` column, which is excluded from the loss, followed by
    ``text`` and ``end_id``, which are included. Null texts and prompts are treated as empty, so every
    row, including duplicates, yields at least the end id. Each segment has its example's ``doc_id``
    and ``doc_tokens``, its ``start`` and ``length`` in the example, its ``ids``, the number of trailing
    ``loss_tokens``, and its ``sequence_id`` and ``offset``. Sequence ids are unique but not consecutive.

    Examples are hash-partitioned into pools of bounded size, each of which leaves at most a few
    sequences partially filled.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_file)
    prompt_text = F.coalesce(F.col(prompt), F.lit("")) if prompt else F.lit("")
    examples = docs.select(
        F.col("doc_id").cast("long"),
        F.octet_length(prompt_text).alias("prompt_bytes"),
        F.concat(prompt_text, text_or_empty()).cast("binary").alias("text"),
    )
    n_rows, text_bytes = corpus_size(examples)
    n_pools = max(n_rows // _POOL_EXAMPLES, text_bytes // _POOL_BYTES) + 1

    def tokenize(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoder = vocabulary.value.encoder
        text_splits = list(
            zip(batch["text"].to_pylist(), batch["prompt_bytes"].to_pylist())
        )
        prompts = encoder.encode(
            [text[:prompt_bytes] for text, prompt_bytes in text_splits]
        )
        completions = encoder.encode(
            [text[prompt_bytes:] for text, prompt_bytes in text_splits], end_id
        )
        return _chunk_examples(batch["doc_id"], prompts, completions, limits)

    chunks = map_texts(examples, tokenize, _CHUNKS)
    # Salt with the copy number and source partition to spread rows with the same id across pools.
    salted_hash = F.xxhash64("doc_id", "start", "ids", "copy", F.spark_partition_id())
    pooled = chunks.withColumn("pool", F.pmod(salted_hash, F.lit(n_pools)))
    by_pool = group_by_bucket(pooled, "pool", n_pools)
    return by_pool.applyInArrow(lambda pool: _pack_pool(pool, limits), _PIECES)


def assemble_sequences(segments: DataFrame, length: int, pad_id: int = 0) -> DataFrame:
    """Assemble the result of :func:`pack` into one training row per ``sequence_id``.

    ``ids`` is padded to ``length``. The ``segments`` column lists each segment's ``offset``,
    ``length`` and ``loss_tokens``, from which a trainer builds its attention and loss masks.
    """
    segment = F.struct("offset", "length", "loss_tokens", "ids")
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        segments.groupBy("sequence_id")
        .agg(F.sort_array(F.collect_list(segment)).alias("pieces"))
        .select(
            "sequence_id",
            F.rpad(concatenated_ids, length * ID_TYPE.itemsize, padding).alias("ids"),
            F.transform("pieces", lambda segment: segment.dropFields("ids")).alias(
                "segments"
            ),
        )
    )


def place(
    lengths: np.ndarray, loss_tokens: np.ndarray, limits: PackingLimits
) -> Iterator[Placement]:
    """Fill sequences one at a time. Each item's last ``loss_tokens`` tokens contribute to the loss."""
    capacity = np.array(limits.capacity)
    demand = np.stack([lengths, np.ones_like(lengths), loss_tokens])
    max_padding = min(
        limits.tokens - 1, limits.tokens if limits.padding is None else limits.padding
    )
    sequence, free_capacity = 0, capacity.copy()
    while (pending := demand[0] > 0).any():
        candidate_demand = demand
        fits = pending & (demand <= free_capacity[:, None]).all(axis=0)
        if not fits.any() and free_capacity[0] > max_padding and free_capacity[1]:
            candidate_demand = _fitting_prefix_demand(demand, free_capacity)
            fits = candidate_demand[0] > 0
        if not fits.any():
            sequence = sequence + 1
            free_capacity = capacity.copy()
            continue
        alignment = (candidate_demand * (free_capacity / capacity**2)[:, None]).sum(
            axis=0
        )
        item = int(np.argmax(alignment * fits))
        length, _, n_loss_tokens = candidate_demand[:, item].tolist()
        start = int(lengths[item] - demand[0, item])
        offset = int(limits.tokens - free_capacity[0])
        yield Placement(item, start, length, n_loss_tokens, sequence, offset)
        free_capacity -= length, 1, n_loss_tokens
        demand[:, item] -= length, 0, n_loss_tokens


def _fitting_prefix_demand(demand: np.ndarray, free_capacity: np.ndarray) -> np.ndarray:
    """Return the demand of each item's longest prefix that fits in ``free_capacity``."""
    lengths, segments, loss_tokens = demand
    prompt_tokens = lengths - loss_tokens
    prefix_lengths = np.minimum(
        np.minimum(lengths, free_capacity[0]), prompt_tokens + free_capacity[2]
    )
    return np.stack(
        [prefix_lengths, segments, np.maximum(prefix_lengths - prompt_tokens, 0)]
    )


def _chunk_examples(
    doc_ids: pa.Array, prompts: pa.Array, completions: pa.Array, limits: PackingLimits
) -> pa.RecordBatch:
    """Split examples into chunks that fit an empty sequence, so long documents do not skew a pool."""
    max_tokens, _, max_loss_tokens = limits.capacity
    id_bytes = ID_TYPE.itemsize
    rows, copy_counts = [], {}
    for doc_id, prompt, completion in zip(
        *map(pa.Array.to_pylist, (doc_ids, prompts, completions))
    ):
        copy_counts[doc_id] = copy_number = copy_counts.get(doc_id, 0) + 1
        ids, start = prompt + completion, 0
        doc_tokens = len(ids) // id_bytes
        prompt_tokens = len(prompt) // id_bytes
        while start < doc_tokens:
            end = min(start + max_tokens, max(start, prompt_tokens) + max_loss_tokens)
            chunk = ids[start * id_bytes : end * id_bytes]
            rows.append((doc_id, doc_tokens, prompt_tokens, start, chunk, copy_number))
            start = end
    return _to_record_batch(rows, _CHUNKS)


def _pack_pool(pool: pa.Table, limits: PackingLimits) -> pa.Table:
    # Sort so that packing is deterministic across task retries, regardless of input row order.
    sort_keys = [(name, "ascending") for name in pool.column_names]
    chunks = pool.sort_by(sort_keys).to_pylist()
    lengths = np.array([len(chunk["ids"]) // ID_TYPE.itemsize for chunk in chunks])
    remaining_prompt_tokens = np.array(
        [chunk["prompt_tokens"] - chunk["start"] for chunk in chunks]
    )
    rows = []
    for placement in place(
        lengths, lengths - np.clip(remaining_prompt_tokens, 0, lengths), limits
    ):
        chunk = chunks[placement.item]
        ids = np.frombuffer(chunk["ids"], ID_TYPE)[
            placement.start : placement.start + placement.length
        ]
        rows.append(
            (
                chunk["doc_id"],
                chunk["doc_tokens"],
                chunk["start"] + placement.start,
                placement.length,
                placement.loss_tokens,
                ids.tobytes(),
                chunk["pool"] * _POOL_STRIDE + placement.sequence,
                placement.offset,
            )
        )
    return pa.table(_to_record_batch(rows, _PIECES))


def _to_record_batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    arrow_types = {"long": pa.int64(), "binary": pa.binary()}
    fields = [
        (name, arrow_types[type_name])
        for name, type_name in map(str.split, schema.split(","))
    ]
    return pa.record_batch(list(map(list, zip(*rows))), schema=pa.schema(fields))
