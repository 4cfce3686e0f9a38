"""Suffix mergesort using polynomial hash comparisons, with exact verification.

Prefix hashes test substring equality in constant time, so a binary search finds the longest common
prefix (LCP) of two suffixes, and the next byte determines their order. A hash collision can only
overestimate the LCP. Comparing the bytes of adjacent suffixes in the result detects this, and the
sort is then retried with a different hash base.
"""

import random

import numpy as np

from tripstar.llm.arrays import find_runs

# A prime small enough that a row's hash terms sum within 64 bits without modular reduction.
_MODULUS = (1 << 40) - 87


class SuffixSorter:
    """Sorts suffixes of the rows of a byte matrix, for many groups of suffixes at once.

    Row ``i`` ends before column ``ends[i]``, and the matrix has a padding column after the longest
    row. All suffixes in a group start in the same column, so their hashes need no rescaling.
    """

    def __init__(self, matrix: np.ndarray, ends: np.ndarray):
        self._matrix = matrix
        self._width = matrix.shape[1]
        self._bytes = matrix.tobytes()
        self._flat = np.frombuffer(self._bytes, np.uint8)
        self._ends = ends
        self._bases = random.Random(0)
        self._rehash()

    def sort(
        self, rows: np.ndarray, columns: np.ndarray, group_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort the suffixes within each run of equal ``group_ids``.

        Returns the row indices in sorted order and the LCP array: each suffix's common prefix
        length with the previous suffix, or -1 for the first in a group.
        """
        group_starts, group_sizes = find_runs(group_ids)
        index_in_group = np.arange(len(rows)) - np.repeat(group_starts, group_sizes)
        non_first = np.flatnonzero(index_in_group)
        suffixes = np.stack((rows * self._width + columns, self._ends[rows] - columns))
        while True:
            sorted_suffixes = self._mergesort(suffixes, index_in_group)
            left = sorted_suffixes[:, non_first - 1]
            right = sorted_suffixes[:, non_first]
            lcp = self._common_extension(left, right)
            if self._is_true_order(left, right, lcp):
                lcp_array = np.full(len(rows), -1)
                lcp_array[non_first] = lcp
                return sorted_suffixes[0] // self._width, lcp_array
            self._rehash()

    def _rehash(self) -> None:
        base = self._bases.randrange(2, _MODULUS)
        powers = [1]
        while len(powers) < self._width - 1:
            powers.append(powers[-1] * base % _MODULUS)
        prefix_hashes = np.zeros(self._matrix.shape, np.int64)
        np.multiply(self._matrix[:, :-1], powers, out=prefix_hashes[:, 1:])
        self._prefixes = np.cumsum(prefix_hashes, axis=1, out=prefix_hashes).ravel()

    def _mergesort(
        self, suffixes: np.ndarray, index_in_group: np.ndarray
    ) -> np.ndarray:
        """Run a bottom-up mergesort. Each column of ``suffixes`` is a (start, length) pair."""
        for level in range(int(index_in_group.max(initial=0)).bit_length()):
            width = 1 << level
            is_right = (index_in_group & width) > 0
            right_indices = np.flatnonzero(is_right)
            right_suffixes = suffixes[:, right_indices]
            rank = index_in_group[right_indices] % width
            low = right_indices - rank - width
            for step in [*(width >> shift for shift in range(1, level + 1)), 1]:
                low += step * self._at_most(suffixes[:, low + step - 1], right_suffixes)
            # The running maximum is a no-op unless a hash collision corrupted a binary search.
            from_right = np.zeros(len(index_in_group), bool)
            from_right[np.maximum.accumulate(low) + rank] = True
            merged = np.empty_like(suffixes)
            merged[:, from_right], merged[:, ~from_right] = (
                right_suffixes,
                suffixes[:, ~is_right],
            )
            suffixes = merged
        return suffixes

    def _common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        hashes = self._prefixes
        lcp = np.minimum(left[1], right[1])
        hash_diffs = hashes[left[0]] - hashes[right[0]]
        mismatched = np.flatnonzero(
            hashes[left[0] + lcp] - hashes[right[0] + lcp] != hash_diffs
        )
        left_starts = left[0, mismatched]
        right_starts = right[0, mismatched]
        hash_diffs = hash_diffs[mismatched]
        low = np.zeros(len(mismatched), np.int64)
        high = lcp[mismatched]
        for _ in range(int(high.max(initial=0)).bit_length()):
            mid = (low + high) >> 1
            is_equal = (
                hashes[left_starts + mid] - hashes[right_starts + mid] == hash_diffs
            )
            low = np.where(is_equal, mid, low)
            high = np.where(is_equal, high, mid)
        lcp[mismatched] = low
        return lcp

    def _at_most(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lcp = self._common_extension(left, right)
        return self._byte_after(left, lcp) <= self._byte_after(right, lcp)

    def _byte_after(self, suffixes: np.ndarray, lcp: np.ndarray) -> np.ndarray:
        return np.where(lcp < suffixes[1], self._flat[suffixes[0] + lcp], np.int16(-1))

    def _is_true_order(
        self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray
    ) -> bool:
        left_bytes = self._byte_after(left, lcp)
        right_bytes = self._byte_after(right, lcp)
        is_ordered = ((left_bytes < right_bytes) | (left_bytes < 0)).all()
        return (
            is_ordered and byte_ranges_equal(self._bytes, left[0], right[0], lcp).all()
        )


def byte_ranges_equal(
    data: bytes, left: np.ndarray, right: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return whether the byte ranges of the given sizes are equal at each pair of offsets."""
    ranges = zip(left.tolist(), right.tolist(), sizes.tolist())
    return np.array(
        [data[a : a + size] == data[b : b + size] for a, b, size in ranges], bool
    )
