"""Min-max hash signatures of shingle sets (Ji et al., "Min-Max Hash for Jaccard Similarity"), and exact comparisons."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from snapflow.llm.arrays import (
    to_text_array,
    to_list_array,
    odd_constants,
    lengths_to_offsets,
    offsets_to_row_indices,
    mix64,
    to_struct_array,
)
from snapflow.llm.words import compute_shingle_sets, split_words

SKETCH = "n_shingles BIGINT, set_key BINARY, buckets ARRAY<BIGINT>"

_COLUMN_BATCH_SIZE = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """When two texts are near copies, and the banding that finds them.

    Texts are alike if the Jaccard similarity of their sets of ``shingle_words``-word shingles reaches ``threshold``.
    There are so many bands of ``band_width`` values that a pair right at the threshold shares none with a chance of
    at most ``miss_rate``; for more similar pairs the chance is far smaller.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_width: int = 6
    miss_rate: float = 1e-6
    seed: int = 1

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_rate < 1
            and min(self.shingle_words, self.band_width) > 0
        ):
            raise ValueError(f"Out of range: {self}")

    @property
    def permutations(self) -> int:
        """Half the length of a signature, since each permutation gives two values."""
        band_fails = 1 - self.threshold**self.band_width
        bands = math.log(self.miss_rate) / math.log(band_fails) if band_fails else 1
        return math.ceil(bands / 2) * self.band_width

    def reached(self, common, total):
        """Whether ``common / total`` reaches the threshold, in exact arithmetic, for arrays as well as columns."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return common * ratio.denominator >= total * ratio.numerator

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The sorted shingle hashes of the texts, and their offsets."""
        return compute_shingle_sets(split_words(texts), self.shingle_words)

    def signatures(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """One row per non-empty set: its minima under all permutations, then its maxima.

        Two sets agree at any one place with a chance equal to their similarity. The two ends of one permutation are
        different elements, so their agreements are negatively correlated and the share of agreeing places varies less.
        """
        values = shingles.astype(np.uint32)
        permuted = np.empty_like(values)
        extremes = np.empty((2, self.permutations, len(starts)), np.uint32)
        for number, factor in enumerate(
            odd_constants(self.permutations, self.seed).astype(np.uint32)
        ):
            np.multiply(values, factor, out=permuted)
            extremes[0, number] = np.minimum.reduceat(permuted, starts)
            extremes[1, number] = np.maximum.reduceat(permuted, starts)
        return extremes.reshape(2 * self.permutations, len(starts)).T

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Per text a :data:`SKETCH`: the size of its set, a 128-bit key of the set, and one bucket per band."""
        shingles, offsets = self.sets(texts)
        sizes = np.diff(offsets)
        starts = offsets[:-1][sizes > 0]
        keys = np.column_stack(
            [
                np.add.reduceat(shingles, starts),
                np.add.reduceat(mix64(shingles), starts),
            ]
        )

        # A band holds only minima or only maxima, so its values are independent.
        shape = (2 * self.permutations // self.band_width, self.band_width)
        weighted = self.signatures(shingles, starts) * odd_constants(
            2 * self.permutations
        )
        buckets = weighted.reshape(len(starts), *shape).sum(axis=2)
        return to_struct_array(
            n_shingles=sizes,
            set_key=to_text_array(
                keys.ravel(), lengths_to_offsets(16 * (sizes > 0))
            ).cast(pa.binary()),
            buckets=to_list_array(
                buckets.ravel().view(np.int64),
                lengths_to_offsets(shape[0] * (sizes > 0)),
            ),
        )

    def shingles(self, texts: pa.Array) -> pa.Array:
        """Per text its full set."""
        shingles, offsets = self.sets(texts)
        return to_list_array(shingles.view(np.int64), offsets)

    def confirm(self, left: pa.Array, right: pa.Array) -> pa.Array:
        """Whether the two texts of each row are alike, judged on their full sets."""
        verdicts = []
        for ours, theirs in zip(
            *(
                np.split(values, ends[1:])[:-1]
                for values, ends in map(self.sets, (left, right))
            )
        ):
            common = len(np.intersect1d(ours, theirs, assume_unique=True))
            verdicts.append(
                common > 0 and self.reached(common, len(ours) + len(theirs) - common)
            )
        return pa.array(verdicts, pa.bool_())

    def merge_groups(self, texts: pa.Array, groups: np.ndarray) -> np.ndarray:
        """For a block of texts that have words: the least group that each can reach through texts that are alike."""
        shingles, offsets = self.sets(texts)
        sizes = np.diff(offsets)
        common = _intersection_sizes(shingles, offsets)
        merged = groups.copy()
        for row, alike in enumerate(
            self.reached(common, sizes[:, None] + sizes - common)
        ):
            if (merged[alike] != merged[row]).any():
                joined = np.append(merged[alike], merged[row])
                merged[np.isin(merged, joined)] = joined.min()
        return merged


def _intersection_sizes(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For any two different sets. It is the product of their incidence matrix, less the shingles of only one set."""
    order = np.argsort(shingles)
    _, holders = np.unique(shingles, return_counts=True)
    rows = offsets_to_row_indices(offsets)[order][np.repeat(holders > 1, holders)]
    column_offsets = lengths_to_offsets(holders[holders > 1])
    common = np.zeros((len(offsets) - 1,) * 2, np.int64)
    for first in range(0, len(column_offsets) - 1, _COLUMN_BATCH_SIZE):
        part = column_offsets[first : first + _COLUMN_BATCH_SIZE + 1]
        incidence = np.zeros((len(common), len(part) - 1), np.float32)
        incidence[rows[part[0] : part[-1]], offsets_to_row_indices(part)] = 1
        common += (incidence @ incidence.T).astype(np.int64)
    return common
