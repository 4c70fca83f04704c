"""Helpers for running vectorized code in Spark tasks on Arrow batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import TypeVar
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tallybook.operators.lookups import estimated_bytes
from tallybook.operators.skew import get_shuffle_partitions
from tallybook.sources.files import FileSystem, join_path
from tallybook.sources.scratch import create_scratch_folder

# Target bytes of text per batch. Intermediate arrays use up to about 20 times as much memory.
BATCH_BYTES = 2 << 20

_ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# A table this small is likely to be scanned by a single task, and is cheap to repartition.
_ONE_ROW_GROUP_BYTES = 16 << 20

Batches = Iterator[pa.RecordBatch]
_Item = TypeVar("_Item")

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Configure the Arrow batch size and ship this package to the executors.

    Unless already configured, Arrow batches are capped at a small multiple of :data:`BATCH_BYTES`.
    Spark's default is sized for short rows, and uses hundreds of megabytes off-heap on documents.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_SETTING, 4 * BATCH_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, even if it is installed only on the driver."""
    # A package loaded from an archive was already distributed through --py-files.
    if spark.sparkContext in _contexts_with_package or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    scratch_dir = create_scratch_folder(spark)
    path = join_path(scratch_dir, f"{Path(scratch_dir).name}.zip")
    spark.sparkContext.addPyFile(
        FileSystem(spark, path).write_bytes(path, zip_buffer.getvalue())
    )
    _contexts_with_package.add(spark.sparkContext)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to batches of whole rows, each with about :data:`BATCH_BYTES` of ``text``."""
    return map_text_partitions(df, lambda batches: map(func, batches), schema)


def map_text_partitions(
    df: DataFrame,
    func: Callable[[Batches], Batches],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Like :func:`map_texts`, but ``func`` takes an iterator over all of a partition's batches."""
    spark = df.sparkSession
    prepare_workers(spark)
    if estimated_bytes(df) <= _ONE_ROW_GROUP_BYTES:
        # Shuffle order is nondeterministic, so sort to give a retried task the same batches.
        df = df.repartition(spark.sparkContext.defaultParallelism).sortWithinPartitions(
            df.columns
        )
    return df.mapInArrow(
        lambda batches: func(split_text_batches(batches, batch_bytes)), schema
    )


def balanced_bucket_count(spark: SparkSession, min_buckets: int) -> int:
    """Round ``min_buckets`` up to a positive multiple of the shuffle partition count."""
    num_partitions = get_shuffle_partitions(spark)
    return max(-(-min_buckets // num_partitions), 1) * num_partitions


def group_by_bucket(df: DataFrame, bucket_col: str, num_buckets: int) -> GroupedData:
    """Group by a zero-based bucket id column, assigning buckets to partitions round-robin."""
    num_partitions = min(num_buckets, get_shuffle_partitions(df.sparkSession))
    bucketed_df = df.withColumn(bucket_col, F.col(bucket_col).cast("int"))
    return bucketed_df.repartitionById(num_partitions, bucket_col).groupBy(bucket_col)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches so that each holds at most ``batch_bytes`` of ``text`` plus one row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        bounds = run_bounds(sizes_to_offsets(sizes)[:-1] // batch_bytes)
        for start, num_rows in zip(bounds, np.diff(bounds)):
            yield batch.slice(start, num_rows)
        _release_idle_memory()


def _release_idle_memory() -> None:
    """Release unused memory, so workers reused across tasks do not retain their peak allocation."""
    default_pool = pa.default_memory_pool()
    # Only the active pool can be trimmed. The system pool also holds memory freed by numpy and
    # tokenizers.
    for pool in (pa.system_memory_pool(), default_pool):
        pa.set_memory_pool(pool)
        pool.release_unused()


def chunk_by_size(
    items: Iterable[_Item], target_size: int, size_func: Callable[[_Item], int] = len
) -> Iterator[list[_Item]]:
    """Yield lists of consecutive items, ending each once its total size reaches ``target_size``."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size_func(item)
        if chunk_size >= target_size:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def replace_text(
    batch: pa.RecordBatch, **columns: pa.Array | np.ndarray
) -> pa.RecordBatch:
    """Drop the ``text`` column from ``batch`` and append ``columns``."""
    passthrough_columns = {
        name: batch[name] for name in batch.schema.names if name != "text"
    }
    return pa.record_batch(passthrough_columns | columns)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive ranges to their start offsets, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, plus the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array by slicing ``values`` between consecutive ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a single NumPy array."""
    return pc.list_flatten(lists).to_numpy()


def to_binary_array(
    data: bytes | pa.Buffer | np.ndarray, offsets: np.ndarray
) -> pa.BinaryArray:
    """Build a binary array by slicing ``data`` between consecutive ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
