"""Suffix sorting with hash-based comparisons.

Polynomial prefix hashes test two substrings for equality in constant time (Karp and Rabin, 1987). A binary search
on them finds the longest common prefix (LCP) of two suffixes, so a comparison takes logarithmic time however long that
prefix is. A bottom-up mergesort uses these comparisons on all groups of suffixes at once. Hashes can collide, so the
order is verified against the raw bytes, and any group that fails is re-sorted by direct byte comparison.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tapeloom.llm.batches import offsets_to_segment_ids

HASH_BASE = 0x9E3779B97F4A7C15
VERIFY_BATCH_SIZE = 1 << 13


class PrefixHashes:
    """Computes the polynomial hash, modulo 2**64, of any substring of `data`. `base` must be odd."""

    def __init__(self, data: np.ndarray, base: int = HASH_BASE):
        self.data = data
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_powers(base, len(data) + 1)[1:] * data, out=self.sums[1:])
        self.unshift = _powers(pow(base, -1, 1 << 64), len(data))

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return the hashes of the substrings at `starts` with the given `lengths`."""
        return (self.sums[starts + lengths] - self.sums[starts]) * self.unshift[starts]

    def sliding(self, length: int) -> np.ndarray:
        """Return the hashes of all substrings of `length` bytes, in order."""
        return (self.sums[length:] - self.sums[:-length]) * self.unshift[
            : len(self.sums) - length
        ]

    def common_extension(
        self, left: np.ndarray, right: np.ndarray, limit: int
    ) -> np.ndarray:
        """Return the LCP length of each pair of suffixes according to the hashes, capped at `limit`."""
        lcp = np.zeros(len(left), np.int64)
        for bit in reversed(range(limit.bit_length())):
            candidate = np.minimum(lcp + (1 << bit), limit)
            lcp = np.where(
                self.of(left, candidate) == self.of(right, candidate), candidate, lcp
            )
        return lcp

    def in_order(self, left: np.ndarray, right: np.ndarray, depth: int) -> np.ndarray:
        """Return whether each left suffix is <= its right suffix, comparing the first `depth` bytes."""
        lcp = self.common_extension(left, right, depth - 1)
        return self.data[left + lcp] <= self.data[right + lcp]


def sort_suffixes(
    hashes: PrefixHashes, suffixes: np.ndarray, bounds: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's suffix array, sorted by the first `depth` bytes, and whether each entry ties with the next.

    `suffixes` are offsets with at least `depth` bytes after them, and `bounds` divides them into groups.
    """
    group_ids = offsets_to_segment_ids(bounds)
    ordered = _mergesort(
        hashes, suffixes, np.arange(len(suffixes)) - bounds[group_ids], depth
    )
    signs = _compare_neighbours(hashes.data, ordered, group_ids, depth)
    unsorted_groups = np.unique(group_ids[signs > 0])
    for start, end in zip(bounds[unsorted_groups], bounds[unsorted_groups + 1]):
        ordered[start:end] = sorted(
            ordered[start:end], key=lambda pos: hashes.data[pos : pos + depth].tobytes()
        )
        signs[start:end] = _compare_neighbours(
            hashes.data, ordered[start:end], group_ids[start:end], depth
        )
    return ordered, signs == 0


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, out=powers)


def _mergesort(
    hashes: PrefixHashes, suffixes: np.ndarray, index_in_group: np.ndarray, depth: int
) -> np.ndarray:
    """Sort each group, given every suffix's index within its group.

    Each merge positions the right run's entries by binary search and fills the remaining slots from the left run.
    """
    ordered, width = suffixes.copy(), 1
    while len(right := np.flatnonzero(index_in_group & width)):
        left_start = right - index_in_group[right] % (2 * width)
        left_rank = np.zeros(len(right), np.int64)
        # The halving steps cover all but the last entry of the left run, so add a final step of 1.
        for step in (*(width >> bit for bit in range(1, width.bit_length())), 1):
            left_rank += step * hashes.in_order(
                ordered[left_start + left_rank + step - 1], ordered[right], depth
            )
        # Ranks ascend unless hashes collide. The running maximum keeps targets unique; verification fixes the order.
        target = (
            right - width + np.maximum.accumulate(left_start + left_rank) - left_start
        )
        merged = np.empty_like(ordered)
        is_free = np.ones(len(ordered), bool)
        merged[target], is_free[target] = ordered[right], False
        merged[is_free] = ordered[index_in_group & width == 0]
        ordered, width = merged, 2 * width
    return ordered


def _compare_neighbours(
    data: np.ndarray, suffixes: np.ndarray, group_ids: np.ndarray, depth: int
) -> np.ndarray:
    """Compare each suffix bytewise with the next: -1 if less, 0 if equal, 1 if greater. The last in a group gets -1."""
    signs = np.full(len(suffixes), -1, np.int16)
    windows = sliding_window_view(data, depth)
    pairs = np.flatnonzero(group_ids[:-1] == group_ids[1:])
    for start in range(0, len(pairs), VERIFY_BATCH_SIZE):
        indices = pairs[start : start + VERIFY_BATCH_SIZE]
        left = suffixes[indices]
        right = suffixes[indices + 1]
        first_mismatch = (windows[left] != windows[right]).argmax(axis=1)
        signs[indices] = np.sign(
            data[left + first_mismatch].astype(np.int16) - data[right + first_mismatch]
        )
    return signs
