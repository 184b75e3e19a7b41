"""Suffix sorting with mergesort, using polynomial prefix hashes for comparisons.

The hash of any substring can be derived from two prefix hashes, so a binary search finds the longest common prefix
(LCP) of two suffixes in logarithmic time, and the next byte determines their order. Because hashes can collide, the
result is verified against the raw bytes, and the sort is retried with another base if verification fails.
"""

import random
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

from tillwright.llm.arrays import concat_ranges, run_starts

# The product of two residues fits in 63 bits.
MODULUS = (1 << 31) - 1
# Number of terms, each below 2**39, that can be summed without overflow before modular reduction.
_TERMS_PER_BATCH = 1 << 22


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    groups: np.ndarray,
    bases: Iterator[int] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes ``data[starts[i]:ends[i]]`` within each run of equal ``groups``.

    Returns the suffix indices in sorted order and the LCP array: the number of leading bytes each suffix shares with
    its predecessor, or -1 for the first suffix of a group. The sort is stable.
    """
    is_first = run_starts(groups)
    indices = np.arange(len(starts))
    group_positions = indices - np.maximum.accumulate(np.where(is_first, indices, 0))
    non_first_indices = indices[~is_first]
    for base in bases or _generate_hash_bases():
        suffixes = HashedSuffixes(data, starts, ends - starts, base)
        order = _mergesort(suffixes, group_positions)
        previous = order[non_first_indices - 1]
        current = order[non_first_indices]
        adjacent_lcp = suffixes.common_extension(previous, current)
        if suffixes.are_in_order(previous, current, adjacent_lcp):
            lcp = np.full(len(order), -1)
            lcp[non_first_indices] = adjacent_lcp
            return order, lcp
    raise ArithmeticError("The hashes collided under every base")


class HashedSuffixes:
    """Vectorised pairwise comparison of suffixes, which are identified by index."""

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, base: int
    ):
        self._data = np.append(data, np.uint8(0))
        self._starts = starts
        self._lengths = lengths
        self._powers = _powers(base, len(data).bit_length())
        self._prefixes = np.zeros(len(data) + 1, np.int64)
        for low in range(0, len(data), _TERMS_PER_BATCH):
            high = min(low + _TERMS_PER_BATCH, len(data))
            sums = (
                np.cumsum(data[low:high] * self._powers[low:high]) + self._prefixes[low]
            )
            self._prefixes[low + 1 : high + 1] = sums % MODULUS

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length of each pair of suffixes, based on hash equality."""
        left_starts = self._starts[left]
        right_starts = self._starts[right]
        # A difference of prefix hashes is scaled by base**start, so cross-multiply to make the two sides comparable.
        left_prefix_hash = self._prefixes[left_starts]
        right_prefix_hash = self._prefixes[right_starts]
        left_scale = self._powers[right_starts]
        right_scale = self._powers[left_starts]
        max_lcp = np.minimum(self._lengths[left], self._lengths[right])
        lcp = np.zeros(len(left), np.int64)
        for bit in reversed(range(int(max_lcp.max(initial=0)).bit_length())):
            candidate_lcp = np.minimum(lcp + (1 << bit), max_lcp)
            left_hash = (
                self._prefixes[left_starts + candidate_lcp] - left_prefix_hash
            ) * left_scale
            right_hash = (
                self._prefixes[right_starts + candidate_lcp] - right_prefix_hash
            ) * right_scale
            lcp = np.where((left_hash - right_hash) % MODULUS == 0, candidate_lcp, lcp)
        return lcp

    def precedes(
        self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray
    ) -> np.ndarray:
        """Return whether each left suffix ends at the common prefix or has a smaller next byte than the right."""
        is_smaller = (
            self._data[self._starts[left] + lcp] < self._data[self._starts[right] + lcp]
        )
        return (lcp == self._lengths[left]) | (lcp < self._lengths[right]) & is_smaller

    def are_in_order(
        self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray
    ) -> bool:
        """Verify against the raw bytes that the LCP lengths are exact and that every left suffix sorts first."""
        left_bytes, right_bytes = (
            self._data[concat_ranges(self._starts[side], lcp)] for side in (left, right)
        )
        return np.array_equal(left_bytes, right_bytes) and bool(
            self.precedes(left, right, lcp).all()
        )


def _mergesort(suffixes: HashedSuffixes, group_positions: np.ndarray) -> np.ndarray:
    """Sort all groups at once with a bottom-up mergesort. ``group_positions`` is each element's index in its group.

    Two runs are merged by binary searching the left run for the insertion point of each suffix in the right run.
    """
    order, width = np.arange(len(group_positions)), 1
    while width <= group_positions.max(initial=0):
        is_right = group_positions & width != 0
        right_indices = np.flatnonzero(is_right)
        run_offsets = group_positions[right_indices] % width
        low = right_indices - run_offsets - width
        high = low + width
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            left = order[middle]
            right = order[right_indices[active]]
            left_precedes = suffixes.precedes(
                left, right, suffixes.common_extension(left, right)
            )
            low[active[left_precedes]] = middle[left_precedes] + 1
            high[active[~left_precedes]] = middle[~left_precedes]
        merged = np.full(len(order), -1)
        # The running maximum is a no-op unless hashes collided, in which case it keeps the result a valid permutation.
        merged[np.maximum.accumulate(low) + run_offsets] = order[right_indices]
        merged[merged < 0] = order[~is_right]
        order, width = merged, 2 * width
    return order


def _generate_hash_bases() -> Iterator[int]:
    rng = random.Random(0)
    while True:
        yield rng.randrange(256, MODULUS)


@lru_cache(maxsize=2)
def _powers(base: int, doublings: int) -> np.ndarray:
    """Return the first ``2**doublings`` powers of ``base``, modulo ``MODULUS``."""
    powers = np.ones(1, np.int64)
    for _ in range(doublings):
        powers = np.append(powers, powers * pow(base, len(powers), MODULUS) % MODULUS)
    return powers
