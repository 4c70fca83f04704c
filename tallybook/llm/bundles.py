"""Binary encoding of 64-bit integer arrays to reduce shuffle size.

A *bundle* uses byte stream split encoding: the least significant bytes of all its integers come
first, then their second bytes, and so on. Spark shuffles it as opaque binary data, and shuffle
compression removes the redundant bytes of small or similar values. The result is several times
smaller than one row per integer.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallybook.llm.tasks import to_binary_array, sizes_to_offsets, run_bounds

_VALUE_BYTES = 8
_SIZE_BYTES = 4


def pack_bundles(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack ``values`` into one bundle per pair of consecutive ``offsets``."""
    value_bytes = np.ascontiguousarray(values, "<i8").view(np.uint8)
    packed = np.empty_like(value_bytes)
    positions, strides = _byte_layout(offsets)
    for byte_index in range(_VALUE_BYTES):
        packed[positions] = value_bytes[byte_index::_VALUE_BYTES]
        positions += strides
    return to_binary_array(packed, offsets * _VALUE_BYTES)


def pack_bundles_by_key(
    key: str, keys: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Pack the columns into one row per distinct key, sorted by key and preserving value order."""
    order = np.argsort(keys, kind="stable")
    offsets = run_bounds(keys[order])
    bundles = {
        name: pack_bundles(values[order], offsets) for name, values in columns.items()
    }
    return pa.record_batch({key: keys[order[offsets[:-1]]]} | bundles)


def bundle_bounds(bundles: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return each bundle's offset in the :func:`unpack_bundles` output, then the total length."""
    return sizes_to_offsets(pc.binary_length(bundles).to_numpy() // _VALUE_BYTES)


def unpack_bundles(bundles: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Unpack a column of bundles into one flat array of values."""
    packed = np.frombuffer(b"".join(bundles.to_numpy(zero_copy_only=False)), np.uint8)
    value_bytes = np.empty_like(packed)
    positions, strides = _byte_layout(bundle_bounds(bundles))
    for byte_index in range(_VALUE_BYTES):
        value_bytes[byte_index::_VALUE_BYTES] = packed.take(positions)
        positions += strides
    return value_bytes.view("<i8")


def compress(bundles: pa.Array | pa.ChunkedArray) -> pa.BinaryArray:
    """Compress each bundle with zstd, since Spark's default shuffle codec has no entropy coding."""
    codec = pa.Codec("zstd")
    compressed = [
        len(data).to_bytes(_SIZE_BYTES) + codec.compress(data, asbytes=True)
        for data in bundles.to_pylist()
    ]
    return pa.array(compressed, pa.binary())


def decompress(compressed: pa.Array | pa.ChunkedArray) -> pa.BinaryArray:
    """Restore the original bundles from the output of :func:`compress`."""
    codec = pa.Codec("zstd")
    bundles = [
        codec.decompress(
            data[_SIZE_BYTES:], int.from_bytes(data[:_SIZE_BYTES]), asbytes=True
        )
        for data in compressed.to_pylist()
    ]
    return pa.array(bundles, pa.binary())


def _byte_layout(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's least significant byte position and the stride between its bytes."""
    sizes = np.diff(offsets)
    positions = np.arange(offsets[-1]) + np.repeat(
        offsets[:-1] * (_VALUE_BYTES - 1), sizes
    )
    return positions, np.repeat(sizes, sizes)
