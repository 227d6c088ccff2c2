"""An in-memory suffix array over the bounded portion of a corpus processed by one task."""

import numpy as np


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's previous smaller value, or -1, by pointer jumping. Values must be distinct."""
    nearest = np.arange(len(values)) - 1
    pending = np.arange(len(values))
    while len(pending):
        pending = pending[
            (nearest[pending] >= 0) & (values[nearest[pending]] > values[pending])
        ]
        nearest[pending] = nearest[nearest[pending]]
    return nearest


def next_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's next smaller value, or -1. Values must be distinct."""
    reversed_indices = previous_smaller(values[::-1])[::-1]
    return np.where(reversed_indices < 0, -1, len(values) - 1 - reversed_indices)


class SuffixArray:
    """The suffixes of ``symbols`` in sorted ``order``, built by prefix doubling (Manber and Myers, 1993).

    Doubling stops once ``depth`` symbols have been compared, so match lengths are capped at ``depth``.
    """

    def __init__(self, symbols: np.ndarray, depth: int):
        self.depth = depth
        # Level k ranks substrings of length 2**k. Ranks start at 1; 0 is the sentinel for positions past the end.
        self._levels: list[np.ndarray] = []
        self._sort(symbols)
        num_symbols = len(symbols)
        while (span := 1 << len(self._levels) - 1) < depth:
            ranks = self._levels[-1]
            self._sort(
                ranks[:num_symbols].astype(np.int64) << 32
                | ranks[span : span + num_symbols]
            )

    def _sort(self, keys: np.ndarray) -> None:
        self.order = np.argsort(keys, kind="stable" if keys.itemsize == 1 else None)
        sorted_keys = keys[self.order]
        is_new_key = np.ones(len(keys), bool)
        is_new_key[1:] = sorted_keys[1:] != sorted_keys[:-1]
        ranks = np.zeros(len(keys) + self.depth, np.int32)
        ranks[self.order] = np.cumsum(is_new_key, dtype=np.int32)
        self._levels.append(ranks)

    def common_prefix(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length for each pair of distinct suffixes, capped at ``depth``."""
        length = np.zeros(len(left), np.int64)
        for level, ranks in reversed(list(enumerate(self._levels))):
            length += (ranks[left + length] == ranks[right + length]) * (1 << level)
        return np.minimum(length, self.depth)

    def longest_previous_factors(
        self, is_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each position marked in ``is_start``, return the length and position of its longest earlier match.

        Only marked positions are compared; all others get length 0. The longest earlier match is at the nearest smaller
        position on either side in suffix order (Crochemore and Ilie, 2008).
        """
        positions = self.order[is_start[self.order]]
        lengths = np.zeros(len(is_start), np.int64)
        match_positions = np.zeros(len(is_start), np.int64)
        for neighbours in (previous_smaller(positions), next_smaller(positions)):
            later = positions[neighbours >= 0]
            earlier = positions[neighbours[neighbours >= 0]]
            prefix_lengths = self.common_prefix(later, earlier)
            is_longer = prefix_lengths > lengths[later]
            lengths[later[is_longer]], match_positions[later[is_longer]] = (
                prefix_lengths[is_longer],
                earlier[is_longer],
            )
        return lengths, match_positions
