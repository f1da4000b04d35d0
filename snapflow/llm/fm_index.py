"""A compressed full-text index over words (Ferragina and Manzini, "Opportunistic Data Structures with Applications"),
and the matching statistics of query texts against it (Ohlebusch, Gog and Kügel, "Computing Matching Statistics and
Maximal Exact Matches on Compressed Full-Text Indexes")."""

from __future__ import annotations

import io
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from snapflow.llm.arrays import (
    to_text_array,
    lengths_to_offsets,
    concat_ranges,
    text_bytes,
)
from snapflow.llm.passages import word_arrays
from snapflow.llm.suffix_array import SuffixArray
from snapflow.llm.wavelet_tree import WaveletTree

_UNKNOWN, _END, _BORDER, _FIRST_WORD = range(-1, 3)

# Long texts are split into overlapping chunks (lanes) with this stride in words, and searched in one vectorised pass.
_LANE_WORDS = 192
_COMPARISON_BATCH_SIZE = 2**16


@dataclass(frozen=True)
class FmIndex:
    """A word-level FM-index that stores neither the texts nor their suffix array.

    For each suffix in sorted order, it stores the previous symbol (``preceding``, the Burrows-Wheeler transform), the
    index of its document in ``doc_ids`` (``owners``), and the length in words of its longest common prefix (LCP) with
    the previous suffix (``common``).
    """

    vocabulary: pa.Array
    doc_ids: np.ndarray
    preceding: WaveletTree
    owners: WaveletTree
    common: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, doc_ids: np.ndarray) -> FmIndex:
        """Build an index from texts and their document ids. Matches never cross text boundaries."""
        words, offsets = word_arrays(texts)
        encoded = words.dictionary_encode()
        codes = encoded.indices.to_numpy()
        by_frequency = np.argsort(-np.bincount(codes), kind="stable")
        symbols = np.append(
            np.insert(
                np.argsort(by_frequency)[codes] + _FIRST_WORD, offsets[1:], _BORDER
            ),
            _END,
        )
        distinct_ids, doc_indices = np.unique(doc_ids, return_inverse=True)
        suffix_array = SuffixArray(symbols).order
        return cls(
            encoded.dictionary.take(by_frequency),
            distinct_ids,
            WaveletTree.of(symbols[suffix_array - 1]),
            WaveletTree.of(
                np.append(np.repeat(doc_indices, np.diff(offsets) + 1), 0)[suffix_array]
            ),
            _build_lcp_array(symbols, suffix_array),
        )

    def to_bytes(self) -> bytes:
        """Serialise the index for storage or transfer."""
        vocab_bytes, offsets = text_bytes(self.vocabulary)
        int_arrays = (
            np.diff(offsets),
            self.common,
            self.preceding.counts,
            self.owners.counts,
        )
        downcast = (
            values.astype(np.min_scalar_type(values.max(initial=0)))
            for values in int_arrays
        )
        np.savez(
            buffer := io.BytesIO(),
            vocab_bytes,
            self.doc_ids,
            self.preceding.bits,
            self.owners.bits,
            *downcast,
        )
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> FmIndex:
        """Deserialise an index written by :meth:`to_bytes`."""
        vocab_bytes, doc_ids, bwt_bits, doc_bits, *downcast = np.load(
            io.BytesIO(data)
        ).values()
        lengths, lcp, word_counts, doc_counts = (
            values.astype(np.int64) for values in downcast
        )
        trees = WaveletTree(word_counts, bwt_bits), WaveletTree(doc_counts, doc_bits)
        return cls(
            to_text_array(vocab_bytes, lengths_to_offsets(lengths)),
            doc_ids,
            *trees,
            lcp,
        )

    def matching_statistics(
        self, words: pa.Array, offsets: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each word, among indexed documents with a smaller id.

        Uses backward search, tracking each text's current match as a suffix array interval. The match is extended one
        word to the left if the new interval contains an earlier document. Otherwise it is truncated on the right until
        the interval widens.
        """
        vocab_indices = pc.index_in(words, value_set=self.vocabulary).fill_null(
            _UNKNOWN - _FIRST_WORD
        )
        symbols = vocab_indices.to_numpy() + _FIRST_WORD
        match_lengths = np.zeros(len(words), np.int64)
        pos = offsets[1:] - 1
        starts = offsets[:-1]
        doc_limits = np.searchsorted(self.doc_ids, doc_ids)
        length = np.zeros_like(pos)
        bounds = np.outer([0, len(self.common) - 1], np.ones_like(pos))
        while len(active := np.flatnonzero(pos >= starts)):
            pos = pos[active]
            starts = starts[active]
            doc_limits = doc_limits[active]
            length = length[active]
            bounds = bounds.take(active, axis=1)
            extended = self.preceding.sorted_places(bounds, symbols[pos])
            can_extend = (extended[0] < extended[1]) & (symbols[pos] != _UNKNOWN)
            can_extend[can_extend] = (
                self.owners.least(extended.compress(can_extend, axis=1))
                < doc_limits[can_extend]
            )

            max_lcp_bound = np.where(
                self.common[bounds[0]] >= self.common[bounds[1]], *bounds
            )
            should_advance = can_extend | (length == 0)
            bounds = np.where(
                can_extend, extended, self._enclosing.take(max_lcp_bound, axis=1)
            )
            match_lengths[pos] = length = np.where(
                can_extend, length + 1, self.common[max_lcp_bound]
            )
            pos -= should_advance
        return match_lengths

    def matches(
        self, texts: pa.Array, doc_ids: np.ndarray, min_words: int
    ) -> tuple[np.ndarray, ...]:
        """Return (text index, start, end) arrays of word intervals covering all matches of at least ``min_words``."""
        words, offsets = word_arrays(texts)
        lane_counts = np.maximum((np.diff(offsets) - min_words) // _LANE_WORDS + 1, 0)
        rows = np.repeat(np.arange(len(texts)), lane_counts)
        starts = offsets[rows] + _LANE_WORDS * concat_ranges(0, lane_counts)
        sizes = np.minimum(offsets[rows + 1] - starts, _LANE_WORDS + min_words - 1)
        positions = concat_ranges(starts, sizes)
        lengths = self.matching_statistics(
            words.take(positions), lengths_to_offsets(sizes), doc_ids[rows]
        )
        maximal_matches = np.flatnonzero(
            (lengths >= min_words) & (np.diff(lengths, prepend=0) >= 0)
        )
        rows = np.repeat(rows, sizes)[maximal_matches]
        match_starts = positions[maximal_matches] - offsets[rows]
        return rows, match_starts, match_starts + lengths[maximal_matches]

    @cached_property
    def _enclosing(self) -> np.ndarray:
        """The LCP interval of each pair of adjacent suffixes: the range of suffixes sharing their common prefix."""
        last = len(self.common) - 1
        return np.stack(
            [
                _previous_smaller(self.common),
                last - _previous_smaller(self.common[::-1])[::-1],
            ]
        )


def _build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Build the LCP array, with a zero at both ends.

    Adjacent suffixes are compared only if they are not preceded by the same word. Any other common prefix ends at the
    same position as that of the previous suffix in text order (Kärkkäinen, Manzini and Puglisi, "Permuted
    Longest-Common-Prefix Array")."""
    bwt = symbols[suffix_array - 1]
    irreducible = np.flatnonzero((bwt != np.roll(bwt, 1)) | (bwt < _FIRST_WORD))
    suffixes, neighbours, ends, depth = (
        suffix_array[irreducible],
        suffix_array[irreducible - 1],
        np.zeros_like(suffix_array),
        0,
    )
    while len(suffixes):
        offsets = depth + np.arange(
            min(max(_COMPARISON_BATCH_SIZE // len(suffixes), 1), depth + 1)
        )
        left, right = (
            symbols.take(starts[:, None] + offsets, mode="clip")
            for starts in (suffixes, neighbours)
        )
        stop_mask = (left != right) | (left < _FIRST_WORD)
        ends[suffixes] = suffixes + depth + stop_mask.argmax(axis=1)
        active = ~stop_mask.any(axis=1)
        suffixes, neighbours, depth = (
            suffixes[active],
            neighbours[active],
            depth + len(offsets),
        )
    return np.append(np.maximum.accumulate(ends)[suffix_array] - suffix_array, 0)


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each element's previous smaller value, or 0 for a zero. The first value must be zero."""
    indices = np.where(values > 0, np.arange(len(values)) - 1, 0)
    pending = np.flatnonzero(values)
    while len(pending := pending[values[indices[pending]] >= values[pending]]):
        indices[pending] = indices[indices[pending]]
    return indices
