"""Vantage-point trees over 64-bit fingerprints under the Hamming distance (Yianilos, 1993).

Trees are complete and stored in heap order, so traversal is vectorised over arrays of fingerprints, one level per step.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tapeloom.llm.batches import lengths_to_offsets, ranges, find_run_starts

LEAF_SIZE = 8
QUERIES_PER_STEP = 1024
COMPARISONS_PER_STEP = 1 << 20
# Odd multiplier used to sort fingerprints in pseudo-random order.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class VantageTree:
    """Vantage-point tree. Node n routes points within `radius[n]` of `vantage[n]` to node 2n, the rest to 2n + 1."""

    depth: int
    vantage: np.ndarray
    radius: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, depth: int) -> "VantageTree":
        """Build the tree by splitting each node at the median distance from one of its own `points`."""
        vantage = np.zeros(1 << depth, np.uint64)
        radius = np.zeros(1 << depth, np.int8)
        nodes = np.ones(len(points), np.int64)
        points = points[np.argsort(points * HASH_MULTIPLIER)]
        for level in range(depth):
            starts = find_run_starts(nodes)
            sizes = np.diff(starts, append=len(nodes))
            vantage[nodes[starts]] = points[starts + level % sizes]
            distances = np.bitwise_count(points ^ vantage[nodes])
            radius[nodes[starts]] = (
                np.sort(nodes << 8 | distances)[starts + (sizes - 1) // 2] & 0xFF
            )
            nodes = 2 * nodes + (distances > radius[nodes])
            order = np.argsort(nodes, kind="stable")
            points, nodes = points[order], nodes[order]
        return cls(depth, vantage, radius)

    def homes(self, points: np.ndarray) -> np.ndarray:
        """Return the zero-based leaf index of each point."""
        nodes = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            nodes = 2 * nodes + (self._excess(points, nodes) > 0)
        return nodes - (1 << self.depth)

    def reach(
        self, queries: np.ndarray, max_distance: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, leaf) indices of candidate leaves within `max_distance`, pruned by the triangle inequality."""
        query_idx = np.arange(len(queries))
        nodes = np.ones(len(queries), np.int64)
        for _ in range(self.depth):
            signed_distances = self._excess(queries[query_idx], nodes)
            visit_inner = signed_distances <= max_distance
            visit_outer = signed_distances > -max_distance
            query_idx = np.concatenate([query_idx[visit_inner], query_idx[visit_outer]])
            nodes = np.concatenate([2 * nodes[visit_inner], 2 * nodes[visit_outer] + 1])
        return query_idx, nodes - (1 << self.depth)

    def _excess(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return (
            np.bitwise_count(points ^ self.vantage[nodes]).view(np.int8)
            - self.radius[nodes]
        )


class HammingIndex:
    """Index for exact range searches over one shard's fingerprints, which are stored in `points` sorted by leaf."""

    def __init__(self, points: np.ndarray):
        self.tree = VantageTree.fit(points, (len(points) // LEAF_SIZE).bit_length())
        leaves = self.tree.homes(points)
        self.points = points[np.lexsort((points, leaves))]
        self.leaf_sizes = np.bincount(leaves, minlength=1 << self.tree.depth)
        self.leaf_starts = lengths_to_offsets(self.leaf_sizes)

    def matches(
        self, queries: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield indices into `queries` and `points` for all pairs within `max_distance`, in batches of bounded size."""
        for start in range(0, len(queries), QUERIES_PER_STEP):
            local_query_idx, leaves = self.tree.reach(
                queries[start : start + QUERIES_PER_STEP], max_distance
            )
            splits = find_run_starts(
                np.cumsum(self.leaf_sizes[leaves]) // COMPARISONS_PER_STEP
            )[1:]
            for query_idx, leaf_idx in zip(
                np.split(start + local_query_idx, splits), np.split(leaves, splits)
            ):
                point_idx = ranges(
                    self.leaf_starts[leaf_idx], self.leaf_sizes[leaf_idx]
                )
                query_idx = np.repeat(query_idx, self.leaf_sizes[leaf_idx])
                is_match = (
                    np.bitwise_count(queries[query_idx] ^ self.points[point_idx])
                    <= max_distance
                )
                yield query_idx[is_match], point_idx[is_match]
