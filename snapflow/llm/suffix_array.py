"""Suffix arrays over integer symbols, with vectorised construction and search."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from snapflow.llm.arrays import concat_ranges, iter_batch_slices

_MATCH_BATCH_SIZE = 2**18


class SuffixArray:
    """Suffix array of ``symbols``, stored in ``order``. Symbols must be non-negative and the last one must be unique.

    Built by prefix doubling, where each round re-sorts only the suffixes that are still tied (Larsson and Sadakane,
    "Faster Suffix Sorting").
    """

    def __init__(self, symbols: np.ndarray):
        self.symbols, size = symbols, len(symbols)
        bits_per_symbol = max(int(symbols.max()).bit_length(), 1)
        prefix_len = min(63 // bits_per_symbol, size)
        keys = np.zeros(size, np.int64)
        for offset in range(prefix_len):
            keys <<= bits_per_symbol
            keys[: size - offset] |= symbols[offset:]

        self.order = np.empty(size, np.int64)
        rank = np.empty(size, np.int64)
        positions = suffixes = np.arange(size)
        while len(positions):
            sort_indices = np.argsort(keys)
            keys = keys[sort_indices]
            suffixes = suffixes[sort_indices]
            self.order[positions] = suffixes
            is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
            rank[suffixes] = np.maximum.accumulate(positions * is_boundary[:-1])
            tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
            positions = positions[tied]
            suffixes = suffixes[tied]
            keys = rank[suffixes] * size + rank[suffixes + prefix_len]
            prefix_len *= 2

    def matches(
        self, query: np.ndarray, starts: np.ndarray, min_lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Find all matches of at least ``min_lengths[i]`` symbols for the suffix of ``query`` at each ``starts[i]``.

        Yields bounded-size batches of (start in ``query``, position in ``symbols``, full match length).

        ``query`` must contain the sentinel -1, which never matches, at its end and wherever else matches must stop.
        """
        match_ranges = [np.empty((4, 0), np.int64)]
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.order))
        length = 0
        while len(starts):
            targets = query[starts + length]
            next_low = self._first_not_below(targets, low, high, length)
            next_high = self._first_not_below(targets + 1, next_low, high, length)
            # Suffixes that fall outside the narrowed range match exactly ``length`` symbols.
            for first, end in ((low, next_low), (next_high, high)):
                ended = np.flatnonzero((first < end) & (min_lengths <= length))
                match_ranges.append(
                    np.stack(
                        [
                            starts[ended],
                            first[ended],
                            (end - first)[ended],
                            np.full_like(ended, length),
                        ]
                    )
                )
            active = next_low < next_high
            starts = starts[active]
            min_lengths = min_lengths[active]
            low = next_low[active]
            high = next_high[active]
            length += 1

        match_ranges = np.concatenate(match_ranges, axis=1)
        for batch in iter_batch_slices(match_ranges[2], _MATCH_BATCH_SIZE):
            starts, range_starts, counts, lengths = match_ranges[:, batch]
            yield np.repeat(starts, counts), self.order[
                concat_ranges(range_starts, counts)
            ], np.repeat(lengths, counts)

    def _first_not_below(
        self, targets: np.ndarray, low: np.ndarray, high: np.ndarray, prefix_len: int
    ) -> np.ndarray:
        """Binary search each range for its target's lower bound, comparing the symbol at offset ``prefix_len``.

        The suffixes in each range must share their first ``prefix_len`` symbols.
        """
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) >> 1
            is_below = self.symbols[self.order[mid] + prefix_len] < targets[active]
            low[active[is_below]] = mid[is_below] + 1
            high[active[~is_below]] = mid[~is_below]
            active = active[low[active] < high[active]]
        return low
