"""Vantage-point trees (Yianilos, 1993) for batched range queries over 64-bit fingerprints.

Hamming distances between unrelated fingerprints cluster around 32, so with a search radius of four
bits, two in three queries would descend both branches of a split. A forest prunes better: when the
bits are divided into a few bands, neighbours differ by at most one bit in at least one band, and
each tree indexes one band.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_NUM_CANDIDATES = 8
_NUM_PROBES = 256
_MIN_SPLIT_FRACTION = 0.2


class HammingBound(NamedTuple):
    """A maximum Hamming distance, ``reach``, measured over the bits in ``mask``."""

    reach: int
    mask: np.uint64 = ~np.uint64(0)

    def distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.bitwise_count((left & self.mask) ^ (right & self.mask))


def forest_bounds(max_bits: int) -> list[tuple[HammingBound, HammingBound]]:
    """Return the bounds for each tree of a forest that finds all pairs within ``max_bits``.

    A pair that exceeded the bound of every band would differ in more than ``max_bits`` bits.
    """
    if not 0 <= max_bits <= 64:
        raise ValueError("fingerprints differ in 0 to 64 bits")
    num_bands = max_bits // 2 + 1
    thresholds = [1] * (num_bands - 1) + [max_bits % 2]
    masks = (
        sum(1 << bit for bit in range(band, 64, num_bands)) for band in range(num_bands)
    )
    return [
        (HammingBound(threshold, np.uint64(mask)), HammingBound(max_bits))
        for threshold, mask in zip(thresholds, masks)
    ]


@dataclass(frozen=True)
class _Split:
    """An internal node whose ``inside`` child holds the points within ``radius`` of ``vantage``.

    Each child is either another split or a leaf index.
    """

    bound: HammingBound
    vantage: np.uint64
    radius: int
    inside: "_Split | int"
    outside: "_Split | int"


class VantagePointTree:
    """Splits distinct points at their median distance from a vantage point, down to ``leaf_size``.

    Each split uses the first of ``bounds`` that gives a sufficiently balanced partition. The last
    bound covers all bits and defines which pairs are neighbours.
    """

    def __init__(
        self, points: np.ndarray, bounds: Sequence[HammingBound], leaf_size: int
    ):
        self.bounds, self.leaves = bounds, []
        self._root = self._grow(np.unique(points), leaf_size)

    def route(
        self, queries: np.ndarray, *, overlap: bool
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf index with the indices of the queries that fall in its region.

        With ``overlap``, also include queries whose search radius overlaps the region. By the
        triangle inequality, the distances of a query and its neighbour from any vantage point
        differ by at most the search radius.
        """
        stack = [(self._root, np.arange(len(queries)))]
        while stack:
            node, indices = stack.pop()
            if not len(indices):
                continue
            if isinstance(node, int):
                yield node, indices
                continue
            distances = node.bound.distances(queries.take(indices), node.vantage)
            margin = node.bound.reach if overlap else 0
            stack.append(
                (node.outside, indices.compress(distances > node.radius - margin))
            )
            stack.append(
                (node.inside, indices.compress(distances <= node.radius + margin))
            )

    def neighbours(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        """Yield all (query, neighbour) pairs that satisfy the bounds, as a 2 x N array per leaf."""
        full_bound = self.bounds[-1]
        for leaf, indices in self.route(queries, overlap=True):
            leaf_queries = queries.take(indices)
            points = self.leaves[leaf]
            is_neighbour = (
                full_bound.distances(points[:, None], leaf_queries) <= full_bound.reach
            )
            point_indices, query_indices = np.divmod(
                np.flatnonzero(is_neighbour), len(leaf_queries)
            )
            yield np.stack([leaf_queries[query_indices], points[point_indices]])

    def _grow(self, points: np.ndarray, leaf_size: int) -> _Split | int:
        if len(points) <= leaf_size:
            self.leaves.append(points)
            return len(self.leaves) - 1
        for bound in self.bounds:
            vantage = _select_vantage_point(points, bound)
            distances = bound.distances(points, vantage)
            inside_counts = np.cumsum(np.bincount(distances))
            min_child_sizes = np.minimum(inside_counts, len(points) - inside_counts)
            radius = int(min_child_sizes.argmax())
            if min_child_sizes[radius] >= _MIN_SPLIT_FRACTION * len(points):
                break
        halves = points[distances <= radius], points[distances > radius]
        return _Split(
            bound, vantage, radius, *(self._grow(half, leaf_size) for half in halves)
        )


def _select_vantage_point(points: np.ndarray, bound: HammingBound) -> np.uint64:
    """Select the sampled candidate whose distances are most spread out around their median."""
    candidates = points[:: max(1, len(points) // _NUM_CANDIDATES)]
    distances = bound.distances(
        candidates[:, None], points[:: max(1, len(points) // _NUM_PROBES)]
    )
    return candidates[
        np.abs(distances - np.median(distances, axis=1, keepdims=True))
        .mean(axis=1)
        .argmax()
    ]
