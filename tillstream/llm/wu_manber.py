"""Wu and Manber's "A Fast Algorithm for Multi-Pattern Searching" (1994), over integer symbols."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillstream.llm.batches import concat_ranges

_BLOCK_SIZE = 2
# The search is vectorized, with one cursor per segment of this many symbols.
_SEGMENT_LENGTH = 256
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WuManber:
    """Multi-pattern matcher. The rows of `patterns` must be distinct and of equal length."""

    def __init__(self, patterns: np.ndarray):
        self.length = patterns.shape[1]
        self._patterns = patterns
        self._block = min(_BLOCK_SIZE, self.length)
        self._table_bits = min(max(len(patterns).bit_length() + 4, 16), 26)

        # Shift table: a window can advance until its final block aligns with that block's
        # rightmost occurrence in any pattern. Later positions overwrite earlier ones.
        max_shift = self.length - self._block + 1
        self._shifts = np.full(
            1 << self._table_bits, max_shift, np.min_scalar_type(max_shift)
        )
        for end in range(self._block, self.length + 1):
            blocks = patterns[:, end - self._block : end]
            self._shifts[_hash(blocks, self._table_bits)] = self.length - end

        keys = self._bucket_keys(patterns)
        self._bucketed = np.argsort(keys).astype(np.int32)
        self._keys = keys[self._bucketed]

    def search(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of every match, including overlapping ones."""
        if len(symbols) < self.length:
            return np.empty(0, np.int64), np.empty(0, np.int32)
        windows = sliding_window_view(symbols, self.length)
        candidates = self._stops(windows)
        keys = self._bucket_keys(windows[candidates])
        first = np.searchsorted(self._keys, keys, "left")
        counts = np.searchsorted(self._keys, keys, "right") - first
        starts = np.repeat(candidates, counts)
        pattern_ids = self._bucketed[concat_ranges(first, counts)]
        is_match = (windows[starts] == self._patterns[pattern_ids]).all(axis=1)
        return starts[is_match], pattern_ids[is_match]

    def _stops(self, windows: np.ndarray) -> np.ndarray:
        """Return the indices of candidate windows, which the shift table cannot skip."""
        last_blocks = windows[:, -self._block :]
        cursors = np.arange(0, len(windows), _SEGMENT_LENGTH)
        limits = np.minimum(cursors + _SEGMENT_LENGTH, len(windows))
        candidates = []
        while len(cursors):
            shifts = self._shifts[_hash(last_blocks[cursors], self._table_bits)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidates)

    def _bucket_keys(self, rows: np.ndarray) -> np.ndarray:
        """Build sort keys that bucket rows by suffix hash and order each bucket by prefix hash.

        This allows a binary search instead of a linear scan when many patterns share a suffix.
        """
        suffix = rows[:, -self._block :]
        prefix = rows[:, : -self._block]
        return (_hash(suffix, self._table_bits) << 32) | _hash(prefix, 32)


def _hash(rows: np.ndarray, bits: int) -> np.ndarray:
    hashes = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        hashes = (hashes + column.astype(np.uint64)) * _HASH_MULTIPLIER
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)
