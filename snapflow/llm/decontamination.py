"""Detect benchmark contamination in training documents using suffix arrays over the training text.

The corpus is never shuffled. Each task splits its documents into shards, builds a word-level suffix array per shard,
and queries it with every suffix of every benchmark item. Results do not depend on how documents are sharded.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapflow.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    to_struct_array,
)
from snapflow.llm.columns import sliced_udf, with_fields
from snapflow.llm.suffix_array import SuffixArray
from snapflow.llm.words import PUNCTUATION_TABLE, TokenizedTexts, split_words
from snapflow.operators.keyed import make_unique_column_name
from snapflow.sources.folders import materialize

WINDOW_WORDS = 10
SHARD_BYTES = 2 * 2**20
BENCHMARK_BLOCK_BYTES = 8 * 2**20

_SPANS = "ARRAY<STRUCT<start_word: BIGINT, end_word: BIGINT, start_byte: BIGINT, end_byte: BIGINT>>"
_MATCHES = "ARRAY<STRUCT<item_id: STRING, n_words: BIGINT, doc_word: BIGINT, item_word: BIGINT>>"


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Annotate each row with the overlaps between its full ``text`` and the benchmark (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A match is at least
    ``window`` consecutive words of an item, or all of a shorter item. Adds or replaces these columns:

    * ``n_words``: the word count; 0 for null or empty text, which never matches.
    * ``spans``: the ranges covered by matches, as zero-based, end-exclusive word and UTF-8 byte offsets.
    * ``matches``: the longest match per item, sorted by item id as a string, with its length and its starting word
      offsets in the document and the item. Ties resolve to the earliest match.

    Duplicate documents are processed independently. Items with the same id, including null, form one item with
    multiple texts; an item with no words never matches. Either input may be empty. The benchmark is sent to tasks in
    blocks of about ``block_bytes``, even if skewed towards one item. Each extra block costs a pass over the documents.
    """
    result_col = make_unique_column_name(docs, "_found")

    def add_block_matches(df: DataFrame, matcher: Callable[..., Column]) -> DataFrame:
        df = df.withColumn(result_col, matcher("text", "spans"))
        matches = _longest_match_per_item(F.concat("matches", f"{result_col}.matches"))
        return with_fields(df, df[result_col].withField("matches", matches)).drop(
            result_col
        )

    initial_df = docs.withColumns(
        {"spans": F.array().cast(_SPANS), "matches": F.array().cast(_MATCHES)}
    )
    return _for_each_block(
        initial_df,
        _iter_block_matchers(benchmark, window, shard_bytes, block_bytes),
        add_block_matches,
    )


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows for which :func:`find_overlaps` finds a match, leaving the rest unchanged."""

    def drop_matching_rows(df: DataFrame, matcher: Callable[..., Column]) -> DataFrame:
        return df.filter(F.size(matcher("text", F.array().cast(_SPANS))["spans"]) == 0)

    return _for_each_block(
        docs,
        _iter_block_matchers(benchmark, window, shard_bytes, block_bytes),
        drop_matching_rows,
    )


def _longest_match_per_item(matches: Column) -> Column:
    """Keep the longest match per item. An item's texts can span several blocks, each reporting its own longest."""

    def negate_length(match: Column) -> Column:
        return match.withField("n_words", -match.n_words)

    def deduplicate(ranked: Column) -> Column:
        return F.filter(
            ranked,
            lambda match, i: (i == 0)
            | ~match.item_id.eqNullSafe(F.get(ranked, i - 1).item_id),
        )

    # Wrap the sorted list in a single-element array so it is evaluated once rather than once per match.
    return F.transform(
        F.transform(
            F.array(F.sort_array(F.transform(matches, negate_length))), deduplicate
        )[0],
        negate_length,
    )


def _for_each_block(
    df: DataFrame, matchers: Iterator[Callable[..., Column]], func: Callable
) -> DataFrame:
    """Apply ``func`` once per block, materializing in between so that no task needs two blocks at once."""
    df = func(df, next(matchers))
    for matcher in matchers:
        df = func(materialize(df), matcher)
    return df


def _iter_block_matchers(
    benchmark: DataFrame, window: int, shard_bytes: int, block_bytes: int
) -> Iterator[Callable[..., Column]]:
    """Yield one UDF per benchmark block, taking a text and its spans found so far. Always yields at least one."""
    if window < 1:
        raise ValueError("window must be positive")
    items = (
        benchmark.selectExpr("CAST(item_id AS STRING) AS item_id", "text")
        .filter("text <> ''")
        .distinct()
    )
    total_bytes = (
        items.selectExpr("sum(octet_length(concat_ws(' ', item_id, text)))").first()[0]
        or 1
    )
    n_blocks = math.ceil(total_bytes / block_bytes)
    for i in range(n_blocks):
        block = _BenchmarkBlock(
            items.filter(f"pmod(xxhash64(item_id, text), {n_blocks}) = {i}").toArrow(),
            window,
        )
        yield sliced_udf(
            block.search,
            f"n_words BIGINT, spans {_SPANS}, matches {_MATCHES}",
            shard_bytes,
        )


class _BenchmarkBlock:
    """Benchmark items concatenated into one word sequence with a separator after each text, plus the query suffixes."""

    def __init__(self, items: pa.Table, window: int):
        words = split_words(items["text"].combine_chunks(), PUNCTUATION_TABLE)
        n_words = np.diff(words.offsets)
        encoded_ids = (
            items["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        self._item_ids = encoded_ids.dictionary
        self._item_of_text = encoded_ids.indices.to_numpy()
        self._hashes = pa.array(words.hashes)
        self._firsts, self._places = _positions_with_gaps(words)

        # Skip trailing suffixes shorter than the window, since they cannot match.
        n_suffixes = np.maximum(n_words - window + 1, n_words > 0)
        self._starts = concat_ranges(self._firsts[:-1], n_suffixes)
        self._least = np.repeat(np.minimum(n_words, window), n_suffixes)

    def search(self, texts: pa.Array, known_spans: pa.Array) -> pa.Array:
        """Search one shard of documents for this block's items."""
        words = split_words(texts, PUNCTUATION_TABLE)
        doc_offsets, word_positions = _positions_with_gaps(words)
        vocabulary = pa.array(words.hashes).dictionary_encode()
        # Terminate each document with a unique sentinel so that matches cannot cross document boundaries.
        symbols = np.empty(doc_offsets[-1], np.int64)
        symbols[word_positions] = vocabulary.indices.to_numpy()
        symbols[doc_offsets[1:] - 1] = len(vocabulary.dictionary) + np.arange(
            len(texts)
        )
        query = np.full(self._firsts[-1], -1)
        query[self._places] = (
            pc.index_in(self._hashes, vocabulary.dictionary).fill_null(-1).to_numpy()
        )

        end_positions = _spans_to_end_positions(known_spans, doc_offsets)
        longest_matches = np.empty((5, 0), np.int64)
        for starts, hits, lengths in SuffixArray(symbols).matches(
            query, self._starts, self._least
        ):
            np.maximum.at(end_positions, hits, hits + lengths)
            doc = np.searchsorted(doc_offsets, hits, "right") - 1
            text = np.searchsorted(self._firsts, starts, "right") - 1
            candidates = [
                doc,
                self._item_of_text[text],
                -lengths,
                hits - doc_offsets[doc],
                starts - self._firsts[text],
            ]
            longest_matches = _min_per_pair(
                np.concatenate([longest_matches, candidates], axis=1)
            )

        doc, item, negated_length, doc_word, item_word = longest_matches
        matches = to_struct_array(
            item_id=self._item_ids.take(item),
            n_words=-negated_length,
            doc_word=doc_word,
            item_word=item_word,
        )
        return to_struct_array(
            n_words=np.diff(words.offsets),
            spans=_end_positions_to_spans(end_positions, doc_offsets, words),
            matches=to_list_array(
                matches, np.searchsorted(doc, np.arange(len(doc_offsets)))
            ),
        )


def _positions_with_gaps(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the text offsets and word positions, reserving one separator slot after each text."""
    text_offsets = lengths_to_offsets(np.diff(words.offsets) + 1)
    return text_offsets, np.arange(len(words.hashes)) + offsets_to_row_indices(
        words.offsets
    )


def _min_per_pair(columns: np.ndarray) -> np.ndarray:
    """Sort the matrix columns lexicographically and deduplicate on their first two values, keeping the first."""
    columns = columns[:, np.lexsort(columns[::-1])]
    return columns[:, np.diff(columns[:2], prepend=-1).any(axis=0)]


def _spans_to_end_positions(spans: pa.Array, doc_offsets: np.ndarray) -> np.ndarray:
    """Return the end of the span starting at each position in the shard, or 0 where no span starts."""
    end_positions = np.zeros(doc_offsets[-1], np.int64)
    flat_spans = spans.flatten()
    base = np.repeat(doc_offsets[:-1], pc.list_value_length(spans).to_numpy())
    end_positions[base + flat_spans.field("start_word").to_numpy()] = (
        base + flat_spans.field("end_word").to_numpy()
    )
    return end_positions


def _end_positions_to_spans(
    end_positions: np.ndarray, doc_offsets: np.ndarray, words: TokenizedTexts
) -> pa.Array:
    is_covered = np.maximum.accumulate(end_positions) > np.arange(len(end_positions))
    starts, ends = np.flatnonzero(np.diff(is_covered, prepend=False)).reshape(-1, 2).T
    doc = np.searchsorted(doc_offsets, starts, "right") - 1
    first_word = starts - doc
    last_word = ends - doc - 1
    spans = to_struct_array(
        start_word=starts - doc_offsets[doc],
        end_word=ends - doc_offsets[doc],
        start_byte=words.starts[first_word],
        end_byte=words.starts[last_word] + words.lengths[last_word],
    )
    return to_list_array(spans, np.searchsorted(doc, np.arange(len(doc_offsets))))
