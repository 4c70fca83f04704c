"""Near-duplicate detection with SimHash fingerprints and vantage-point trees.

Fingerprints are deduplicated first. A routing tree, built from a sample, then partitions the
distinct fingerprints into shards, and replicates those near a boundary to the neighbouring shards
as queries. Each shard searches its own local tree. The sample and the :class:`Layout` affect only
how the work is partitioned: every pair within the Hamming distance threshold is found.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallybook.llm.bundles import pack_bundles, unpack_bundles
from tallybook.llm.components import connected_components, contract_to_stars
from tallybook.llm.corpus import (
    DOC_KEY,
    choose_representatives,
    keep_representatives,
    select_utf8_texts,
)
from tallybook.llm.tasks import (
    Batches,
    chunk_by_size,
    map_texts,
    sizes_to_offsets,
    prepare_workers,
    replace_text,
    run_bounds,
)
from tallybook.llm.vantage_tree import EMPTY_POINTS, VantageTree
from tallybook.operators.lookups import join_lookup
from tallybook.operators.skew import get_shuffle_partitions
from tallybook.sources.scratch import stage

_SEED = 42
_SHINGLES_AT_ONCE = 1 << 16

# Size of the sample collected to build the routing trees: per-shard target and overall cap.
_SAMPLE_PER_SHARD = 64
_MAX_SAMPLE = 1 << 22

_MAX_SHARD_SIZE = 1 << 22
_LEAF_SIZE = 256
_POINTS_AT_ONCE = 1 << 18

# Bands widen as the corpus grows, up to a limit, to keep each tree within this many fingerprints.
_TREE_SIZE = 1 << 16
_MAX_BAND_BITS = 16

# A task reduces its buffered pairs to a spanning forest whenever the buffer reaches this size.
_HELD_PAIRS = 1 << 19


@dataclass(frozen=True)
class Layout:
    """Settings for partitioning the search across tasks. They never affect the result.

    Larger shards mean fewer cross-shard queries but less parallelism, so by default ``shard_size``
    grows with the square root of the number of fingerprints.

    A tree prunes only about a sixth of the pairs at each level, so its search cost grows as n**1.75
    and many small trees are faster than one large one. Two neighbours match in at least one of
    ``max_distance + 1`` bands of ``band_bits`` bits, so each value of each band can have its own
    tree. With ``band_bits=0`` there is a single tree. By default bands widen as the corpus grows.
    """

    shard_size: int | None = None
    band_bits: int | None = None

    def fitted(self, total: int, max_distance: int) -> "Layout":
        """Return this layout with its defaults resolved for ``total`` distinct fingerprints."""
        num_bands, bits = max_distance + 1, self.band_bits
        max_bits = min(64 // num_bands, _MAX_BAND_BITS)
        if bits is None:
            bits = min((total // _TREE_SIZE).bit_length(), max_bits)
            # Each fingerprint is searched once per band, so the smaller trees must offset the cost.
            bits = bits if 2 ** (0.75 * bits) > num_bands else 0
        if not 0 <= bits <= max_bits:
            raise ValueError(
                f"band_bits must be from 0 to {max_bits} at this distance, not {bits}"
            )
        return Layout(
            self.shard_size or min(max(32 * isqrt(total), 1024), _MAX_SHARD_SIZE), bits
        )


class _RoutedPoints(NamedTuple):
    shard: int
    visiting: bool
    points: np.ndarray


class _ShardRouter:
    """Assigns fingerprints to shards using routing trees, with one shard per leaf.

    A band value gets a routing tree only if the sample shows that it needs more than one shard.
    This limits skew: shards stay near the target size even if many fingerprints share a band value.
    """

    def __init__(
        self,
        sample: np.ndarray,
        samples_per_shard: int,
        max_distance: int,
        band_bits: int,
    ):
        self._reach = max_distance
        self._band_bits = band_bits
        self._undivided = VantageTree(EMPTY_POINTS, samples_per_shard)
        self._tops = {
            tree_id: VantageTree(points, samples_per_shard)
            for tree_id, points in self._by_tree(sample)
            if len(points) > samples_per_shard
        }

    def route(self, points: np.ndarray) -> Iterator[_RoutedPoints]:
        """Yield each shard's local fingerprints and its cross-shard queries (``visiting``)."""
        for tree_id, tree_points in self._by_tree(points):
            routing_tree = self._tops.get(tree_id, self._undivided)
            for leaf, *point_groups in routing_tree.route(
                tree_points, EMPTY_POINTS, self._reach
            ):
                for is_query in (False, True):
                    if len(point_groups[is_query]):
                        yield _RoutedPoints(
                            tree_id << 32 | leaf, is_query, point_groups[is_query]
                        )

    def _by_tree(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        bits = self._band_bits
        for band in range(self._reach + 1 if bits else 1):
            tree_ids = band << bits | (points >> band * bits) % (1 << bits)
            order = np.argsort(tree_ids, kind="stable")
            for start, end in pairwise(run_bounds(tree_ids[order])):
                yield int(tree_ids[order[start]]), points[order[start:end]]


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash`` and signed 64-bit SimHash ``fingerprint``.

    Text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in the XXH64
    of more than half the shingles, counting duplicates. A text with too few words forms a single
    shingle. A null text, or one with no words, has fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be positive, not {shingle_words}")

    def fingerprint_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        fingerprints = b"".join(
            _compute_simhash(text, shingle_words) for text in batch["text"].to_pylist()
        )
        return replace_text(batch, fingerprint=np.frombuffer(fingerprints, "<i8"))

    return map_texts(
        select_utf8_texts(docs),
        fingerprint_batch,
        "doc_id long, text_hash long, fingerprint long",
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    layout: Layout = Layout(),
) -> DataFrame:
    """Group documents transitively linked by fingerprints within Hamming distance ``max_distance``.

    Returns each row's ``doc_id``, ``text_hash`` and ``fingerprint``, its group's smallest id as
    ``component_id``, and a ``kept`` flag set on one row per group. Null ids sort last, so
    ``component_id`` is null only if no member has an id. Texts with no words are grouped together.
    """
    fingerprints = stage(compute_fingerprints(docs, shingle_words))
    components = connected_components(
        find_near_duplicate_edges(fingerprints, max_distance, layout)
    )
    component_lookup = components.withColumnRenamed("node", "fingerprint")
    members = (
        join_lookup(fingerprints, component_lookup, "fingerprint", "left")
        .groupBy(
            *DOC_KEY,
            "fingerprint",
            F.coalesce("component", "fingerprint").alias("component"),
        )
        .agg(F.count("*").alias("copies"))
    )
    flagged_members = choose_representatives(members, "component")
    return flagged_members.select(
        *DOC_KEY, "fingerprint", F.col("keep_id").alias("component_id"), "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    layout: Layout = Layout(),
) -> DataFrame:
    """Return the rows of ``docs`` kept by :func:`find_near_duplicates`, with all their columns."""
    return keep_representatives(
        docs, find_near_duplicates(docs, shingle_words, max_distance, layout)
    )


def find_near_duplicate_edges(
    df: DataFrame, max_distance: int, layout: Layout = Layout()
) -> DataFrame:
    """Return edges ``a``, ``b`` that connect near-duplicate ``fingerprint`` values.

    The edges give the same connected components as the full set of near pairs, which is not
    returned because it is quadratic in the cluster size.
    """
    if not 0 <= max_distance <= 64:
        raise ValueError(f"max_distance must be from 0 to 64, not {max_distance}")
    spark = df.sparkSession
    prepare_workers(spark)
    points = stage(df.select("fingerprint").distinct())
    total = points.count()
    layout = layout.fitted(total, max_distance)
    max_sample_size = _MAX_SAMPLE // (max_distance + 1)
    fraction = min(
        _SAMPLE_PER_SHARD / layout.shard_size,
        max_sample_size / max(total, max_sample_size),
    )
    sample = (
        points.sample(fraction=fraction, seed=0).toArrow()["fingerprint"].to_numpy()
    )
    samples_per_shard = max(int(fraction * layout.shard_size), 1)
    router = spark.sparkContext.broadcast(
        _ShardRouter(
            sample.view(np.uint64), samples_per_shard, max_distance, layout.band_bits
        )
    )
    return (
        points.mapInArrow(
            lambda batches: _route_fingerprints(batches, router.value),
            "shard long, visiting boolean, points binary",
        )
        .repartition(get_shuffle_partitions(spark), "shard")
        .sortWithinPartitions("shard", "visiting")
        .mapInArrow(
            lambda batches: _reduce_to_spanning_forests(
                _find_near_pairs(batches, max_distance)
            ),
            "a long, b long",
        )
    )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = max(min(shingle_words, len(words)), 1)
    num_shingles = len(words) - width + 1
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, _SHINGLES_AT_ONCE):
        shifted = [
            words[offset : offset + _SHINGLES_AT_ONCE]
            for offset in range(start, start + width)
        ]
        hashes = [
            xxh64_intdigest(shingle, _SEED) for shingle in map(b" ".join, zip(*shifted))
        ]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def _route_fingerprints(batches: Batches, router: _ShardRouter) -> Batches:
    """Bundle fingerprints by their assigned shard, and by every other shard they must query."""
    for batch in map(pa.concat_batches, chunk_by_size(batches, _POINTS_AT_ONCE)):
        routed_groups = router.route(batch["fingerprint"].to_numpy().view(np.uint64))
        for chunk in chunk_by_size(
            routed_groups, _POINTS_AT_ONCE, lambda group: len(group.points)
        ):
            shards, is_query, points = map(list, zip(*chunk))
            offsets = sizes_to_offsets([len(run) for run in points])
            bundles = pack_bundles(np.concatenate(points).view(np.int64), offsets)
            yield pa.record_batch(
                {"shard": shards, "visiting": is_query, "points": bundles}
            )


def _find_near_pairs(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[np.ndarray]:
    """Yield each shard's near pairs, indexing its local points and streaming its query points."""
    tree, tree_shard = None, None
    for (shard, is_query), runs in groupby(
        _iter_shard_runs(batches), key=lambda run: run[0]
    ):
        if not is_query:
            local_points = np.concatenate([points for _, points in runs])
            tree = VantageTree(local_points, _LEAF_SIZE)
            tree_shard = shard
            yield from tree.neighbours(local_points, EMPTY_POINTS, max_distance)
        elif shard == tree_shard:
            for _, query_points in runs:
                yield from tree.neighbours(EMPTY_POINTS, query_points, max_distance)


def _iter_shard_runs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
    for batch in batches:
        group_keys = batch["shard"].to_numpy() * 2 + batch["visiting"].to_numpy(
            zero_copy_only=False
        )
        for start, end in pairwise(run_bounds(group_keys)):
            yield divmod(int(group_keys[start]), 2), unpack_bundles(
                batch["points"][start:end]
            ).view(np.uint64)


def _reduce_to_spanning_forests(
    pair_batches: Iterable[np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Reduce a stream of pairs to edges with the same connected components, in bounded memory."""
    buffer = [np.empty((2, 0), np.uint64)]
    num_buffered = 0
    for pairs in pair_batches:
        buffer.append(pairs)
        num_buffered += pairs.shape[1]
        if num_buffered >= _HELD_PAIRS:
            forest = contract_to_stars(np.concatenate(buffer, axis=1))
            if forest.shape[1] >= _HELD_PAIRS // 2:
                yield _to_edge_batch(forest)
                forest = forest[:, :0]
            buffer, num_buffered = [forest], forest.shape[1]
    yield _to_edge_batch(contract_to_stars(np.concatenate(buffer, axis=1)))


def _to_edge_batch(edges: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"a": edges[0].view(np.int64), "b": edges[1].view(np.int64)})
