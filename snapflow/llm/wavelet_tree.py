"""A wavelet tree that stores an integer sequence in near-entropy space and supports vectorized range queries."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from snapflow.llm.arrays import lengths_to_offsets


class _Level(NamedTuple):
    """The nodes at one depth. Symbols >= ``split`` go right; ``first_symbol`` and ``is_inner`` have one row per side."""

    sizes: np.ndarray
    split: np.ndarray
    first_symbol: np.ndarray
    is_inner: np.ndarray


class WaveletTree:
    """A frequency-balanced wavelet tree, in which frequent symbols need fewer bits and fewer traversal steps.

    The shape depends only on the symbol ``counts``, so only those and the packed ``bits`` need to be stored.
    """

    def __init__(self, counts: np.ndarray, bits: np.ndarray):
        self.counts, self.bits = counts, bits
        words = np.pad(bits, (0, 4 - len(bits) % 4)).view("<u4").astype(np.int64)
        self._directory = lengths_to_offsets(np.bitwise_count(words))[:-1] << 32 | words

        levels = list(_build_levels(counts))
        node_starts = lengths_to_offsets(
            np.concatenate([level.sizes for level in levels])
        )[:-1]
        first_child_ids = np.cumsum([len(level.sizes) for level in levels])
        # A child is encoded as an internal node's index, or as the bitwise complement of a leaf's symbol.
        children = np.hstack(
            [
                np.where(
                    level.is_inner,
                    first_id + level.is_inner.cumsum().reshape(2, -1) - 1,
                    ~level.first_symbol,
                )
                for level, first_id in zip(levels, first_child_ids)
            ]
        )
        child_starts = np.concatenate(
            [node_starts, lengths_to_offsets(counts)[-2::-1]]
        )[children]
        rank1 = self._ones_before(node_starts)
        self._split = np.concatenate([level.split for level in levels])
        self._children = children.T.ravel()
        self._shifts = (child_starts - np.stack([node_starts - rank1, rank1])).T.ravel()

    @classmethod
    def of(cls, symbols: np.ndarray) -> WaveletTree:
        """Build a tree from a sequence of small non-negative integers."""
        counts = np.bincount(symbols, minlength=2)
        bits = []
        for level in _build_levels(counts):
            go_right = symbols >= np.repeat(level.split, level.sizes)
            left_inner, right_inner = np.repeat(level.is_inner, level.sizes, axis=1)
            symbols = np.concatenate(
                [
                    symbols.compress(left_inner & ~go_right),
                    symbols.compress(right_inner & go_right),
                ]
            )
            bits.append(go_right)
        return cls(counts, np.packbits(np.concatenate(bits), bitorder="little"))

    def sorted_places(self, bounds: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Map each symbol's occurrences within its query range to their range in the stably sorted sequence.

        Both ``bounds`` and the result have two rows: range starts and range ends.
        """
        return self._descend(bounds, symbols)[1]

    def least(self, bounds: np.ndarray) -> np.ndarray:
        """Return the minimum symbol in each range. Ranges must be non-empty."""
        return self._descend(bounds, None)[0]

    def _descend(
        self, bounds: np.ndarray, targets: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray]:
        query_count = bounds.shape[1]
        leaf_symbols = np.empty(query_count, np.int64)
        sorted_bounds = np.empty_like(bounds)
        query_ids = np.arange(query_count)
        nodes = np.zeros(query_count, np.int64)
        while len(query_ids):
            rank1 = self._ones_before(bounds)
            rank0 = bounds - rank1
            go_right = (
                rank0[0] == rank0[1]
                if targets is None
                else targets[query_ids] >= self._split[nodes]
            )
            edges = 2 * nodes + go_right
            bounds = rank0 + go_right * (rank1 - rank0) + self._shifts[edges]
            nodes = self._children[edges]
            if len(finished := np.flatnonzero(nodes < 0)):
                (
                    leaf_symbols[query_ids[finished]],
                    sorted_bounds[:, query_ids[finished]],
                ) = ~nodes[finished], bounds.take(finished, axis=1)
                active = np.flatnonzero(nodes >= 0)
                query_ids = query_ids[active]
                nodes = nodes[active]
                bounds = bounds.take(active, axis=1)
        return leaf_symbols, sorted_bounds

    def _ones_before(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position (rank1).

        Each directory entry holds a 32-bit word in its low half and the popcount of all earlier words in its high half.
        """
        entries = self._directory[positions >> 5]
        return (entries >> 32) + np.bitwise_count(
            entries & ((1 << (positions & 31)) - 1)
        )


def _build_levels(counts: np.ndarray) -> Iterator[_Level]:
    """Yield the levels top-down. All left children precede all right children, so building a level needs no sort."""
    starts = lengths_to_offsets(counts)
    doubled_midpoints = starts[:-1] + starts[1:]
    low, high = np.int64([0]), np.int64([len(counts)])
    while len(low):
        split = np.clip(
            np.searchsorted(doubled_midpoints, starts[low] + starts[high]),
            low + 1,
            high - 1,
        )
        child_lows = np.stack([low, split])
        child_highs = np.stack([split, high])
        is_inner = child_highs - child_lows > 1
        yield _Level(starts[high] - starts[low], split, child_lows, is_inner)
        low = child_lows[is_inner]
        high = child_highs[is_inner]
