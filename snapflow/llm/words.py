"""Tokenize batches of texts into 64-bit hashes of words and word shingles."""

from __future__ import annotations

from collections.abc import Container
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from snapflow.llm.arrays import (
    odd_constants,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    text_bytes,
)

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def make_translation_table(separators: Container[int]) -> bytes:
    """Build a translation table that lowercases A-Z and maps the separator bytes to spaces."""
    return bytes(_SPACE if byte in separators else byte for byte in range(256)).lower()


WHITESPACE_TABLE = make_translation_table(b" \t\n\v\f\r")
PUNCTUATION_TABLE = make_translation_table(
    [byte for byte in range(128) if not chr(byte).isalnum()]
)


class TokenizedTexts(NamedTuple):
    """Each word's hash, byte offset in its text and byte length, plus each text's offset into those arrays."""

    hashes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def split_words(
    texts: pa.Array, translation_table: bytes = WHITESPACE_TABLE
) -> TokenizedTexts:
    """Tokenize each text in full using a table from :func:`make_translation_table`. Null texts produce no words."""
    data, bounds = text_bytes(texts)
    # A space before each text and after the last separates words; seven more keep every 8-byte read in bounds.
    normalized = (
        np.insert(data, bounds, _SPACE).tobytes().translate(translation_table)
        + b" " * 7
    )
    bounds = bounds + np.arange(1, len(bounds) + 1)
    in_word = np.frombuffer(normalized, np.uint8) != _SPACE
    word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = word_boundaries[::2] + 1
    lengths = word_boundaries[1::2] - word_boundaries[::2]
    offsets = np.searchsorted(starts, bounds)
    hashes = _hash_spans(normalized, starts, lengths)
    return TokenizedTexts(
        hashes, starts - np.repeat(bounds[:-1], np.diff(offsets)), lengths, offsets
    )


def compute_shingle_sets(
    words: TokenizedTexts, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles, and each text's offset into them.

    A text with fewer than ``width`` words produces one shingle covering all of them. A text with no words produces none.
    """
    n_words = np.diff(words.offsets)
    padded_offsets = lengths_to_offsets(n_words + width)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], n_words)] = words.hashes
    window_hashes = sum(
        padded[shift : shift + padded_offsets[-1]] * factor
        for shift, factor in enumerate(odd_constants(width))
    )

    counts = np.maximum(n_words - width + 1, n_words > 0)
    shingles = mix64(window_hashes[concat_ranges(padded_offsets[:-1], counts)])
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = np.ones(len(shingles), bool)
    is_first_occurrence[1:] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    distinct_indices = np.flatnonzero(is_first_occurrence)
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each byte span in 8-byte chunks; most words fit in a single chunk."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            mix64(uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64)
        )

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, extra_chunks)
    chunk_offsets = 8 * concat_ranges(1, extra_chunks)
    hashes[long_spans] += np.add.reduceat(
        hash_chunks(
            starts[span_ids] + chunk_offsets, lengths[span_ids] - chunk_offsets
        ),
        lengths_to_offsets(extra_chunks)[:-1],
    )
    return hashes
