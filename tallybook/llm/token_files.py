"""Store a tokenized corpus in compressed, checksummed blocks.

A token table is a Parquet directory with one row per block: ``shard``, ``shard_start`` (the offset
of the block's first token within the shard), ``n_tokens`` and the binary ``block``. Shards are
range-partitioned by ``doc_id``. Parquet is only a container, so Spark can commit to any store.

Each block contains whole documents and can be decoded independently. All numbers are little-endian:

    header      "TKR1", then 32-bit integers: document count, alphabet size, CRC-32 of the token ids
    directory   per document: doc_id (64 bits), null flag (8), token count (32)
    payload     token ids of all documents, encoded by :mod:`tallybook.llm.range_coder`
    trailer     CRC-32 of all preceding bytes
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallybook.llm import range_coder
from tallybook.llm.corpus import select_utf8_texts
from tallybook.llm.tasks import (
    chunk_by_size,
    sizes_to_offsets,
    prepare_workers,
    replace_text,
    split_text_batches,
)
from tallybook.llm.tokenization import ID_TYPE, broadcast_vocabulary
from tallybook.operators.skew import get_shuffle_partitions
from tallybook.sources.writers import publish

_MAGIC = b"TKR1"
_HEADER = struct.Struct("<4sIII")
_ENTRY = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<u4")])
_TRAILER = struct.Struct("<I")

_BLOCKS_SCHEMA = "shard int, shard_start long, n_tokens long, block binary"
_DOCUMENTS_SCHEMA = (
    "doc_id long, n_tokens long, ids binary, shard int, shard_start long"
)


class CorruptBlockError(ValueError):
    """Raised when a stored block fails an integrity check."""


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    *,
    block_tokens: int = 1 << 21,
    shards: int | None = None,
) -> None:
    """Tokenize ``docs``, append ``end_id`` to each, and write to ``path`` sorted by ``doc_id``.

    Null ids sort last and ties are ordered by text hash. A null or empty text produces only
    ``end_id``, and duplicate rows are preserved. A block is flushed once it reaches
    ``block_tokens`` tokens. ``shards`` defaults to the session's number of shuffle partitions.
    ``path`` must not exist, and becomes visible only when the write completes.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    vocabulary = broadcast_vocabulary(spark, tokenizer_file)

    def encode_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = vocabulary.value.encoder
        tokenized = (
            replace_text(batch, ids=encoder.encode(batch["text"].to_pylist(), end_id))
            for batch in split_text_batches(batches, batch_bytes=block_tokens)
        )
        shard = pa.array([TaskContext.get().partitionId()], pa.int32())
        offset = 0
        for documents in map(
            pa.concat_batches, chunk_by_size(tokenized, block_tokens, _count_tokens)
        ):
            num_tokens = _count_tokens(documents)
            yield pa.record_batch(
                {"shard": shard, "shard_start": [offset], "n_tokens": [num_tokens]}
                | {"block": [pack_block(documents)]}
            )
            offset += num_tokens

    # The source partition id acts as a salt, spreading heavily duplicated rows across shards.
    sort_keys = F.col("doc_id").asc_nulls_last(), "text_hash", "origin"
    sorted_docs = (
        select_utf8_texts(docs, F.spark_partition_id().alias("origin"))
        .repartitionByRange(shards or get_shuffle_partitions(spark), *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    publish(
        sorted_docs.select("doc_id", "text").mapInArrow(encode_shard, _BLOCKS_SCHEMA),
        path,
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    A corrupt block fails the job with :class:`CorruptBlockError`.
    """
    prepare_workers(spark)
    blocks = spark.read.schema(_BLOCKS_SCHEMA).parquet(path)
    # Only one row per writer task, so the unpartitioned window and the broadcast are cheap.
    shard_sizes = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    shard_offset = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    global_offset = (F.col("before") + F.col("shard_start")).alias("start")
    return (
        blocks.mapInArrow(_read_blocks, _DOCUMENTS_SCHEMA)
        .join(
            F.broadcast(shard_sizes.select("shard", shard_offset.alias("before"))),
            "shard",
        )
        .select("doc_id", global_offset, "n_tokens", "ids")
    )


def pack_block(documents: pa.RecordBatch) -> bytes:
    """Serialize rows of ``doc_id`` and ``ids`` into a block."""
    id_buffers = documents["ids"].to_pylist()
    directory = np.empty(len(id_buffers), _ENTRY)
    directory["doc_id"] = documents["doc_id"].fill_null(0)
    directory["is_null"] = documents["doc_id"].is_null()
    directory["n_tokens"] = [len(ids) // ID_TYPE.itemsize for ids in id_buffers]
    ids = np.frombuffer(b"".join(id_buffers), ID_TYPE)
    alphabet_size = int(ids.max()) + 1
    header = _HEADER.pack(_MAGIC, len(directory), alphabet_size, zlib.crc32(ids))
    body = header + directory.tobytes() + range_coder.encode(ids, alphabet_size)
    return body + _TRAILER.pack(zlib.crc32(body))


def unpack_block(block: bytes) -> pa.RecordBatch:
    """Deserialize a block into rows of ``doc_id``, ``n_tokens`` and ``ids``.

    Checksums are verified both before and after decoding.
    """
    body = block[: -_TRAILER.size]
    trailer = block[-_TRAILER.size :]
    if not body.startswith(_MAGIC) or trailer != _TRAILER.pack(zlib.crc32(body)):
        raise CorruptBlockError("A token block does not match its checksum")
    _, num_documents, alphabet_size, checksum = _HEADER.unpack_from(body)
    directory = np.frombuffer(body, _ENTRY, num_documents, _HEADER.size)
    offsets = sizes_to_offsets(directory["n_tokens"])
    payload = body[_HEADER.size + directory.nbytes :]
    ids = range_coder.decode(payload, int(offsets[-1]), alphabet_size).astype(ID_TYPE)
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("A token block decodes to other ids than were written")
    return pa.record_batch(
        {
            "doc_id": pa.array(
                directory["doc_id"].copy(), mask=directory["is_null"].copy()
            ),
            "n_tokens": np.diff(offsets),
            "ids": [ids[start:end].tobytes() for start, end in pairwise(offsets)],
        }
    )


def _count_tokens(documents: pa.RecordBatch) -> int:
    return documents["ids"].total_values_length // ID_TYPE.itemsize


def _read_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard, start, block in zip(
            batch["shard"], batch["shard_start"], batch["block"]
        ):
            documents = unpack_block(block.as_py())
            offsets = pa.array(
                start.as_py() + sizes_to_offsets(documents["n_tokens"].to_numpy())[:-1]
            )
            shard_ids = pa.repeat(shard, len(documents))
            yield documents.append_column("shard", shard_ids).append_column(
                "shard_start", offsets
            )
