"""Connected components of a graph whose nodes are 64-bit integers."""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.llm.tasks import Batches, chunk_by_size, prepare_workers
from tallybook.llm.words import mix64
from tallybook.operators.lookups import join_lookup
from tallybook.sources.scratch import release_staged_table, stage

# Approximate number of edges that a task contracts at a time.
_EDGES_PER_BATCH = 1 << 19


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, given edges (``a``, ``b``) without self-loops.

    A component is identified by one of its nodes. Each iteration ranks the nodes by a newly seeded
    hash and merges each into the lowest-ranked node reachable within any single task's edges. This
    includes all its neighbours, so each iteration removes a constant fraction of the nodes
    regardless of graph topology, and the iteration count is at most logarithmic. See H. Bögeholz,
    M. Brand and R. Todor, "In-database connected component analysis" (2020).
    """
    prepare_workers(edges.sparkSession)
    edges = stage(edges.select(F.col("a").cast("long"), F.col("b").cast("long")))
    mappings = []
    for seed in count():
        mappings.append(stage(_find_local_components(edges, seed)))
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "a", mappings[-1]), "b", mappings[-1]
        ).filter("a != b")
        endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        previous_edges = edges
        edges = stage(contracted.select(*endpoints).distinct())
        release_staged_table(previous_edges)
        if edges.isEmpty():
            break
    components = mappings.pop()
    for mapping in reversed(mappings):
        previous = components
        components = stage(_relabel_nodes(mapping, "component", components))
        release_staged_table(mapping)
        release_staged_table(previous)
    return components


def contract_to_stars(edges: np.ndarray) -> np.ndarray:
    """Reduce a 2 x n edge array to one edge from each non-root node to its component's minimum."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    star_edges = np.stack([nodes, nodes[_find_roots(endpoints, len(nodes))]])
    return star_edges.compress(star_edges[0] != star_edges[1], axis=1)


def _find_roots(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return each node's smallest reachable node, given a 2 x n edge array of zero-based IDs."""
    roots = np.arange(num_nodes)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return roots


def _find_local_components(edges: DataFrame, seed: int) -> DataFrame:
    def contract_partition(batches: Batches) -> Batches:
        for batch in map(pa.concat_batches, chunk_by_size(batches, _EDGES_PER_BATCH)):
            endpoints = np.concatenate([batch["a"], batch["b"]])
            hashes = mix64(mix64(endpoints.view(np.uint64)) + seed).view(np.int64)
            ranks, indices, inverse = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            nodes = endpoints[indices]
            roots = _find_roots(inverse.reshape(2, len(batch)), len(ranks))
            yield pa.record_batch(
                {"node": nodes, "root": nodes[roots], "rank": ranks[roots]}
            )

    return (
        edges.mapInArrow(contract_partition, "node long, root long, rank long")
        .groupBy("node")
        .agg(F.min_by("root", "rank").alias("component"))
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component from ``mapping``, if it has one."""
    lookup = mapping.select(
        F.col("node").alias(column), F.col("component").alias("merged")
    )
    joined = join_lookup(df, lookup, column, "left")
    return joined.withColumn(column, F.coalesce("merged", column)).select(*df.columns)
