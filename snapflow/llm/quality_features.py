"""Feature extraction for the quality classifier: hashed words, structural text statistics and hashed metadata."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from snapflow.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    to_struct_array,
    text_bytes,
)
from snapflow.llm.words import TokenizedTexts, compute_shingle_sets, split_words

FEATURES_SCHEMA = "buckets ARRAY<INT>, amounts ARRAY<FLOAT>, statistics ARRAY<FLOAT>"

WORD_BUCKETS = 2**16
METADATA_BUCKETS = 2**12
NUM_BUCKETS = WORD_BUCKETS + METADATA_BUCKETS

_PROSE_PUNCTUATION = ".,;:'\"()-"
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    _PROSE_PUNCTUATION,
    "!?",
    "".join(
        char for char in string.punctuation if char not in _PROSE_PUNCTUATION + "!?"
    ),
    "\n",
)
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHARACTER_CLASSES, 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)

NUM_STATISTICS = len(_CHARACTER_CLASSES) + 6

# Pseudo-count added to the word count to smooth per-word ratios, which are unreliable for very short texts.
_PRIOR_WORDS = 10


def extract_features(texts: pa.Array, metadata: pa.Array) -> pa.Array:
    """Extract a :data:`FEATURES_SCHEMA` struct from each full text and its list of hashed metadata values.

    Each word bucket is weighted by the square root of its relative frequency, so word vectors have the same L2 norm.
    """
    words = split_words(texts)
    word_rows = offsets_to_row_indices(words.offsets)
    metadata_rows = offsets_to_row_indices(
        lengths_to_offsets(pc.list_value_length(metadata).to_numpy())
    )
    word_keys = word_rows * NUM_BUCKETS + (words.hashes % WORD_BUCKETS).astype(np.int64)
    metadata_keys = (
        metadata_rows * NUM_BUCKETS
        + WORD_BUCKETS
        + metadata.flatten().to_numpy() % METADATA_BUCKETS
    )
    keys, counts = np.unique(
        np.concatenate([word_keys, metadata_keys]), return_counts=True
    )
    rows = keys // NUM_BUCKETS
    buckets = keys - rows * NUM_BUCKETS

    is_word = buckets < WORD_BUCKETS
    weights = np.where(
        is_word, np.sqrt(counts / np.maximum(np.diff(words.offsets), 1)[rows]), 1
    )
    statistics = _compute_text_statistics(
        texts, words, word_rows, rows[is_word], counts[is_word]
    )
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    return to_struct_array(
        buckets=to_list_array(buckets.astype(np.int32), offsets),
        amounts=to_list_array(weights.astype(np.float32), offsets),
        statistics=to_list_array(
            statistics.astype(np.float32).ravel(),
            NUM_STATISTICS * np.arange(len(texts) + 1),
        ),
    )


def _compute_text_statistics(
    texts: pa.Array,
    words: TokenizedTexts,
    word_rows: np.ndarray,
    term_rows: np.ndarray,
    term_counts: np.ndarray,
) -> np.ndarray:
    """Compute character class, repetition and length statistics for each text.

    ``term_rows`` and ``term_counts`` hold the row index and occurrence count of each distinct word in each text.
    """
    n_texts = len(texts)
    n_words = np.diff(words.offsets)
    data, byte_offsets = text_bytes(texts)
    class_ids = np.frombuffer(data.tobytes().translate(_BYTE_TO_CLASS), np.uint8)
    class_counts = [
        np.diff(np.searchsorted(np.flatnonzero(class_ids == i + 1), byte_offsets))
        for i in range(len(_CHARACTER_CLASSES))
    ]

    max_term_counts = np.ones(n_texts, np.int64)
    np.maximum.at(max_term_counts, term_rows, term_counts)
    is_adjacent_repeat = (words.hashes[1:] == words.hashes[:-1]) & (
        word_rows[1:] == word_rows[:-1]
    )
    repeat_counts = [
        n_words - np.bincount(term_rows, minlength=n_texts),
        max_term_counts - 1,
        np.bincount(word_rows[1:][is_adjacent_repeat], minlength=n_texts),
        np.maximum(n_words - 2 - np.diff(compute_shingle_sets(words, 3)[1]), 0),
    ]
    per_word = np.sqrt(
        np.column_stack([*class_counts, *repeat_counts])
        / (n_words + _PRIOR_WORDS)[:, None]
    )
    bytes_per_word = (np.diff(byte_offsets) + 6 * _PRIOR_WORDS) / (
        n_words + _PRIOR_WORDS
    )
    return np.column_stack([per_word, np.log1p(n_words), np.log(bytes_per_word)])
