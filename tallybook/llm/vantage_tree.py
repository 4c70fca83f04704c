"""Vantage-point trees over 64-bit fingerprints under the Hamming distance.

Each branch partitions fingerprints by whether they lie within a radius of its vantage point. By
the triangle inequality, a search for neighbours within ``r`` of a query at distance ``d`` from that
point can prune the inside subtree if ``d - r > radius`` and the outside subtree if
``d + r <= radius``; see P. Yianilos, "Data structures and algorithms for nearest neighbor search in
general metric spaces" (1993).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Number of candidate vantage points per branch, and the sample size used to evaluate them.
_NUM_CANDIDATES = 8
_SPLIT_SAMPLE_SIZE = 1024

# Number of distances held in memory at once when searching a leaf.
_TILE_SIZE = 1 << 16

EMPTY_POINTS = np.empty(0, np.uint64)


class _Branch(NamedTuple):
    vantage: np.uint64
    radius: int
    inside: "_Branch | int"
    outside: "_Branch | int"


class VantageTree:
    """A vantage-point tree over distinct unsigned fingerprints.

    There are two kinds of query points. *Probes* are routed to every leaf that may contain a
    neighbour. *Members* are routed to the leaf they belong to, and also probe the inside subtree
    of any branch whose radius they fall just outside. For any two neighbouring members, at least
    one therefore reaches the other's leaf.
    """

    def __init__(self, points: np.ndarray, leaf_size: int):
        self._leaves: list[np.ndarray] = []
        self._root = self._grow(
            np.random.default_rng(0).permutation(np.sort(points)), leaf_size
        )

    def route(
        self, members: np.ndarray, probes: np.ndarray, max_distance: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (leaf index, members, probes) for each leaf that receives any query points."""
        stack = [(self._root, members, probes)]
        while stack:
            node, members, probes = stack.pop()
            if not len(members) and not len(probes):
                continue
            if not isinstance(node, _Branch):
                yield node, members, probes
                continue
            member_dists, probe_dists = (
                np.bitwise_count(queries ^ node.vantage)
                for queries in (members, probes)
            )
            is_outside = member_dists > node.radius
            boundary_members = members[
                is_outside & (member_dists <= node.radius + max_distance)
            ]
            inside_probes = np.concatenate(
                [boundary_members, probes[probe_dists <= node.radius + max_distance]]
            )
            stack.append((node.inside, members[~is_outside], inside_probes))
            stack.append(
                (
                    node.outside,
                    members[is_outside],
                    probes[probe_dists + max_distance > node.radius],
                )
            )

    def neighbours(
        self, members: np.ndarray, probes: np.ndarray, max_distance: int
    ) -> Iterator[np.ndarray]:
        """Yield 2 x n arrays pairing queries with indexed points within ``max_distance`` bits."""
        for leaf, *query_groups in self.route(members, probes, max_distance):
            points = self._leaves[leaf]
            queries = np.concatenate(query_groups)
            step = _TILE_SIZE // max(len(points), 1) + 1
            for start in range(0, len(queries), step):
                is_match = (
                    np.bitwise_count(queries[start : start + step, None] ^ points)
                    <= max_distance
                )
                if is_match.any():
                    rows, columns = np.divmod(np.flatnonzero(is_match), len(points))
                    yield np.stack([queries[start + rows], points[columns]])

    def _grow(self, points: np.ndarray, leaf_size: int) -> _Branch | int:
        if len(points) <= leaf_size:
            self._leaves.append(points)
            return len(self._leaves) - 1
        vantage, radius = _find_balanced_split(points[:_SPLIT_SAMPLE_SIZE])
        is_inside = np.bitwise_count(points ^ vantage) <= radius
        subtrees = [
            self._grow(points[mask], leaf_size) for mask in (is_inside, ~is_inside)
        ]
        return _Branch(vantage, radius, *subtrees)


def _find_balanced_split(points: np.ndarray) -> tuple[np.uint64, int]:
    """Return the vantage point and radius that most evenly split two or more distinct points."""
    distances = np.bitwise_count(points[:_NUM_CANDIDATES, None] ^ points)
    inside_counts = np.stack(
        [np.bincount(row, minlength=65) for row in distances]
    ).cumsum(axis=1)
    candidate, radius = np.unravel_index(
        np.abs(2 * inside_counts - len(points)).argmin(), inside_counts.shape
    )
    return points[candidate], int(radius)
