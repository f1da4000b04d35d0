"""Blocking keys for fuzzy matching: two words within edit distance 1 are guaranteed to share a key.

A word's multiset of letters is encoded as a binary vector with one dimension per (letter, occurrence) pair. An edit
flips at most two dimensions, so such words share a PartEnum signature for a Hamming distance of two (Arasu, Ganti and
Kaushik, "Efficient Exact Set-Similarity Joins").
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa

from snapflow.llm.arrays import (
    to_list_array,
    odd_constants,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    mix64,
)

HAMMING_DISTANCE = 2

_BITS = 64
# Bit offset between successive occurrences of a letter, chosen so that the first two occurrences of a-z never collide.
_OCCURRENCE_STRIDE = 26
_CODE_POINTS = 2**21
_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class PartEnum:
    """A signature scheme that randomly splits the dimensions into ``partitions``, and each partition into ``parts``.

    By the pigeonhole principle, some partition has at most ``HAMMING_DISTANCE // partitions`` differences, so omitting
    that many of its parts can exclude them all. More parts give more signatures per word and fewer words per signature.
    """

    partitions: int
    parts: int
    seed: int = 0

    def masks(self) -> list[int]:
        """Return a signed 64-bit mask of the dimensions in each combination of parts."""
        max_diffs = HAMMING_DISTANCE // self.partitions
        total_parts = self.partitions * self.parts
        if self.parts <= max_diffs:
            raise ValueError(f"{self} needs more than {max_diffs} parts")
        shuffled_bits = np.int64(1) << np.argsort(odd_constants(_BITS, self.seed))
        part_masks = np.int64(
            [
                np.bitwise_or.reduce(shuffled_bits[part::total_parts])
                for part in range(total_parts)
            ]
        )
        return [
            int(np.bitwise_or.reduce(selected_parts))
            for partition in part_masks.reshape(self.partitions, self.parts)
            for selected_parts in combinations(partition, self.parts - max_diffs)
        ]

    def signatures(self, vector: str, within: str) -> str:
        """Return a SQL expression for the array of a vector's signatures, each hashed with the key ``within``."""
        return f"array({', '.join(f'xxhash64({within}, {mask}L, {vector} & {mask}L)' for mask in self.masks())})"


def letter_vectors(words: pa.Array) -> pa.Array:
    """Encode each word's letter multiset in 64 bits. Words must be non-empty. Collisions can only reduce distances."""
    code_points, offsets = _code_points(words)
    keys = np.sort(offsets_to_row_indices(offsets) * _CODE_POINTS + code_points)
    positions = np.arange(len(code_points))
    occurrences = positions - np.maximum.accumulate(
        positions * (np.diff(keys, prepend=-1) != 0)
    )
    dimensions = (keys % _CODE_POINTS + _OCCURRENCE_STRIDE * occurrences) % _BITS
    return pa.array(np.bitwise_xor.reduceat(np.int64(1) << dimensions, offsets[:-1]))


def hash_word_halves(word: str) -> str:
    """Return a SQL expression for the hashes of a word's first and last halves.

    Halves are sized for both the word's length and that length minus one. A single edit preserves at least one hash.
    """
    sizes = (f"int(length({word}) DIV 2)", f"int((length({word}) - 1) DIV 2)")
    keys = (
        f"xxhash64('{side}', {side}({word}, {size}))"
        for side in ("left", "right")
        for size in sizes
    )
    return f"array_distinct(array({', '.join(keys)}))"


def deletions(words: pa.Array) -> pa.Array:
    """Return the hashes of each word's single-character deletions and of the word itself, in linear time."""
    code_points, offsets = _code_points(words)
    powers = np.cumprod(
        np.full(np.diff(offsets).max(initial=0), _HASH_BASE, np.uint64)
    )[concat_ranges(0, np.diff(offsets))]
    sums = np.append(
        np.uint64(0), np.cumsum(mix64(code_points.astype(np.uint64) + 1) * powers)
    )
    rows = offsets_to_row_indices(offsets)
    deletion_hashes = (
        sums[:-1]
        - sums[offsets[rows]]
        + (sums[offsets[rows + 1]] - sums[1:]) * pow(_HASH_BASE, -1, 2**64)
    )
    hashes = np.insert(deletion_hashes, offsets[1:], np.diff(sums[offsets]))
    return to_list_array(hashes.view(np.int64), offsets + np.arange(len(offsets)))


def _code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = words.to_pylist()
    return np.frombuffer("".join(texts).encode("utf-32-le"), "<u4"), lengths_to_offsets(
        np.int64(list(map(len, texts)))
    )
