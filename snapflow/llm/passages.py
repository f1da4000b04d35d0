"""Split texts into anchored passages and remove word spans. Words are split on ASCII whitespace and not normalized."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from snapflow.llm.arrays import (
    to_text_array,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    mix64,
    to_struct_array,
    text_bytes,
)
from snapflow.llm.words import split_words

PASSAGE_SCHEMA = "first_word INT, end_word INT, first_byte INT, end_byte INT, anchor BIGINT, wording BIGINT"
KEPT_TEXT_SCHEMA = "n_words BIGINT, n_removed BIGINT, kept_text STRING"

_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_HASH_BASE = 0x9E3779B97F4A7C15


def word_arrays(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts as one flat array, and the per-text offsets into it."""
    data, _, starts, ends, offsets = _locate(texts)
    return (
        to_text_array(
            _take_spans(data, starts, ends), lengths_to_offsets(ends - starts)
        ),
        offsets,
    )


def cut_passages(texts: pa.Array, window: int, anchor_words: int) -> pa.Array:
    """Split each text into a list of :data:`PASSAGE_SCHEMA` structs.

    Every run of ``window`` words is fully contained in exactly one passage. A window's anchor is the minimum hash of
    its ``anchor_words``-word n-grams (Schleimer et al., "Winnowing"), so identical windows have the same anchor
    regardless of position. Consecutive windows with the same anchor form a passage, which is shorter than two windows.
    ``wording`` is a hash of all the words in the passage.
    """
    words = split_words(texts, _WHITESPACE_TO_SPACE)
    prefix_sums = np.zeros(len(words.hashes) + 1, np.uint64)
    np.cumsum(
        words.hashes * np.cumprod(np.full(len(words.hashes), _HASH_BASE, np.uint64)),
        out=prefix_sums[1:],
    )
    inv_powers = np.cumprod(
        np.full(len(prefix_sums), pow(_HASH_BASE, -1, 2**64), np.uint64)
    )

    ngrams_per_window = window - anchor_words + 1
    min_hashes = _sliding_minima(
        mix64(
            (prefix_sums[anchor_words:] - prefix_sums[:-anchor_words])
            * inv_powers[:-anchor_words]
        ),
        ngrams_per_window,
    )
    window_counts = np.maximum(np.diff(words.offsets) - window + 1, 0)
    starts = concat_ranges(words.offsets[:-1], window_counts)
    text_offsets = lengths_to_offsets(window_counts)
    anchors = min_hashes[starts]

    is_run_start = np.zeros(len(starts) + 1, bool)
    is_run_start[1:-1] = anchors[1:] != anchors[:-1]
    is_run_start[text_offsets] = True
    # Split long runs, since repetitive text could otherwise produce a passage of unbounded length.
    run_offsets = np.flatnonzero(is_run_start)
    chunk_counts = -(-np.diff(run_offsets) // ngrams_per_window)
    boundaries = np.append(
        np.repeat(run_offsets[:-1], chunk_counts)
        + ngrams_per_window * concat_ranges(0, chunk_counts),
        len(starts),
    )

    offsets = np.searchsorted(boundaries, text_offsets)
    first_word = starts[boundaries[:-1]]
    end_word = starts[boundaries[1:] - 1] + window
    text_start = words.offsets[offsets_to_row_indices(offsets)]
    passages = to_struct_array(
        first_word=(first_word - text_start).astype(np.int32),
        end_word=(end_word - text_start).astype(np.int32),
        first_byte=words.starts[first_word].astype(np.int32),
        end_byte=(words.starts[end_word - 1] + words.lengths[end_word - 1]).astype(
            np.int32
        ),
        anchor=mix64(anchors[boundaries[:-1]]).view(np.int64),
        wording=(
            (prefix_sums[end_word] - prefix_sums[first_word]) * inv_powers[first_word]
        ).view(np.int64),
    )
    return to_list_array(passages, offsets)


def cut_out(texts: pa.Array, spans: pa.Array, keep_layout: bool) -> pa.Array:
    """Remove the words in ``spans`` and return a :data:`KEPT_TEXT_SCHEMA` struct per text. Spans must not overlap.

    If ``keep_layout`` is true, each word is removed along with its trailing whitespace and other whitespace is
    preserved. Otherwise, the remaining words are joined with single spaces.
    """
    data, byte_offsets, starts, ends, offsets = _locate(texts)
    span_offsets = lengths_to_offsets(
        pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    first_word, end_word = (
        offsets[offsets_to_row_indices(span_offsets)] + field.to_numpy()
        for field in spans.flatten().flatten()
    )
    is_kept = ~_span_mask(len(starts), first_word, end_word)
    kept_offsets = lengths_to_offsets(is_kept)[offsets]

    if keep_layout:
        gap_ends = np.minimum(
            np.append(starts, len(data))[end_word],
            byte_offsets[1:][offsets_to_row_indices(span_offsets)],
        )
        removed_before = lengths_to_offsets(gap_ends - starts[first_word])[span_offsets]
        kept_text = to_text_array(
            data[~_span_mask(len(data), starts[first_word], gap_ends)],
            byte_offsets - removed_before,
        )
    else:
        starts, ends = starts[is_kept], ends[is_kept]
        words = to_text_array(
            _take_spans(data, starts, ends), lengths_to_offsets(ends - starts)
        )
        kept_text = pc.binary_join(
            to_list_array(words, kept_offsets), pa.scalar(b" ", pa.large_binary())
        )
    return to_struct_array(
        n_words=np.diff(offsets),
        n_removed=np.diff(offsets - kept_offsets),
        kept_text=kept_text.cast(pa.binary()).view(pa.string()),
    )


def _locate(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return the byte buffer, per-text byte offsets, word start and end positions, and per-text word offsets."""
    (data, byte_offsets), words = text_bytes(texts), split_words(
        texts, _WHITESPACE_TO_SPACE
    )
    starts = words.starts + np.repeat(byte_offsets[:-1], np.diff(words.offsets))
    return data, byte_offsets, starts, starts + words.lengths, words.offsets


def _span_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    boundaries = np.concatenate([[0], np.stack([starts, ends], axis=1).ravel(), [size]])
    return np.repeat(np.arange(len(boundaries) - 1) & 1 == 1, np.diff(boundaries))


def _take_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return data[_span_mask(len(data), starts, ends)]


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
