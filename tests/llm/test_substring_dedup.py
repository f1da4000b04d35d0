"""Tests for substring deduplication against brute-force sliding-window scans."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snapflow.llm import expected, queries
from snapflow.llm.fm_index import FmIndex
from snapflow.llm.passages import cut_passages, word_arrays
from snapflow.llm.substring_dedup import ShardingConfig, remove_duplicate_substrings
from snapflow.llm.wavelet_tree import WaveletTree
from tests.compare import assert_tables_equal, rows
from tests.llm.corpus import random_text, run_sql, table, with_conflicting_columns

TEXTS = st.lists(
    st.lists(st.sampled_from(["a", "a", "b", "A", "é"]), max_size=25).map(" ".join),
    min_size=1,
)


def brute_force_dedup(docs: list[tuple[int, str]], window: int) -> list[tuple]:
    def get_ngrams(words: list[str]) -> list[tuple]:
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    first_seen, results = {}, []
    for doc_id, words in sorted((doc_id, text.split()) for doc_id, text in docs):
        starts = [
            start
            for start, ngram in enumerate(get_ngrams(words))
            if first_seen.setdefault(ngram, doc_id) < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        kept_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        results.append(
            (doc_id, len(words), len(removed_positions), " ".join(kept_words))
        )
    return sorted(results)


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 9) | st.just(3), min_size=1, max_size=70), st.integers(0, 9)
)
def test_wavelet_tree_range_minimum_and_rank_match_brute_force(symbols, target):
    target = min(target, max(symbols))
    tree = WaveletTree.of(np.array(symbols))
    ranges = [(low, high) for high in range(len(symbols) + 1) for low in range(high)]
    bounds = np.array(ranges).T
    n_smaller = sum(symbol < target for symbol in symbols)
    assert tree.least(bounds).tolist() == [
        min(symbols[low:high]) for low, high in ranges
    ]
    positions = tree.sorted_places(bounds, np.full(len(ranges), target))
    assert positions.T.tolist() == [
        [n_smaller + symbols[:end].count(target) for end in endpoints]
        for endpoints in ranges
    ]


def test_wavelet_tree_bits_per_symbol_are_close_to_entropy():
    symbols = np.minimum(np.random.default_rng(1).zipf(1.3, 100_000), 2**14) - 1
    probs = np.unique(symbols, return_counts=True)[1] / len(symbols)
    assert (
        8 * WaveletTree.of(symbols).bits.nbytes / len(symbols)
        < -(probs * np.log2(probs)).sum() + 0.5
        < 8
    )


@settings(deadline=None, database=None)
@given(TEXTS, TEXTS)
def test_matching_statistics_count_only_earlier_documents(indexed_texts, query_texts):
    index = FmIndex.from_bytes(
        FmIndex.of(
            pa.array(indexed_texts), np.arange(len(indexed_texts)) // 2
        ).to_bytes()
    )

    def get_longest_match_length(words: list[str], doc_id: int) -> int:
        earlier_text = "|".join(f" {text} " for text in indexed_texts[: 2 * doc_id])
        return sum(
            f" {' '.join(words[: size + 1])} " in earlier_text
            for size in range(len(words))
        )

    tokenized = [text.split() for text in query_texts]
    expected_lengths = [
        get_longest_match_length(words[start:], doc_id)
        for doc_id, words in enumerate(tokenized)
        for start in range(len(words))
    ]
    assert (
        index.matching_statistics(
            *word_arrays(pa.array(query_texts)), np.arange(len(tokenized))
        ).tolist()
        == expected_lengths
    )


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 4), st.integers(0, 4))
def test_every_window_is_in_one_short_passage_and_equal_windows_share_an_anchor(
    texts, anchor_words, extra_words
):
    window, anchors = anchor_words + extra_words, {}
    for text, passages in zip(
        texts, cut_passages(pa.array(texts), window, anchor_words).to_pylist()
    ):
        words, starts = text.split(), []
        for start_word, end_word, start_byte, end_byte, anchor, _ in map(
            dict.values, passages
        ):
            assert (
                text.encode()[start_byte:end_byte].decode().split()
                == words[start_word:end_word]
                and end_word - start_word < 2 * window
            )
            for start in range(start_word, end_word - window + 1):
                assert (
                    anchors.setdefault(tuple(words[start : start + window]), anchor)
                    == anchor
                )
                starts.append(start)
        assert starts == list(range(len(words) - window + 1))


@pytest.mark.parametrize(
    "sharding",
    [ShardingConfig(), ShardingConfig(3000, 2000, wordings=10)],
    ids=["one shard", "many shards"],
)
def test_dedup_matches_brute_force_for_duplicates_shared_passages_and_periodic_texts(
    spark, sharding
):
    rng = random.Random(1)
    shared_passages = [
        random_text(seed, size) for seed, size in enumerate([5, 11, 12, 13, 40, 500])
    ] + ["ha " * 60]

    def sample_fragment() -> str:
        filler = " ".join(rng.choices("ab", k=rng.randrange(20)))
        return rng.choice(
            [filler, filler, random_text(rng.randrange(10**6), 3), *shared_passages]
        )

    docs = [
        (doc_id, " ".join(sample_fragment() for _ in range(4)))
        for doc_id in rng.sample(range(-(2**61), 2**61), 200)
    ]
    deduped_df = remove_duplicate_substrings(
        table(spark, docs), window=12, keep_layout=False, sharding=sharding
    )
    assert rows(
        deduped_df, "doc_id", "n_words", "n_removed", "kept_text"
    ) == brute_force_dedup(docs, 12)


def test_edge_case_rows(spark):
    long_text = random_text(1, 100_000)
    passage_a = random_text(2, 50)
    passage_b = random_text(3, 50)
    records = [
        (0, None),
        (1, " \n"),
        (2, long_text),
        (3, f"\tnew\n\n{long_text}\x0b end word "),
        (None, f"{long_text} {passage_b}"),
    ]
    records += [
        (4, passage_a),
        (4, passage_a),
        (4, f"{passage_a} {passage_a}"),
        *[(5, f"x\n{passage_a}")] * 2,
        (6, passage_b),
    ]
    docs = with_conflicting_columns(
        table(spark, records),
        "spans",
        "N_Words",
        "version",
        "_version",
        "_spans",
        "_fields",
    )
    deduped_df = remove_duplicate_substrings(docs).selectExpr(
        "doc_id", "n_words", "n_removed", "kept_text", "string(spans)", "_version"
    )
    assert [row[:-1] for row in rows(deduped_df) if row[-1] == "mine"] == [
        (None, 100_050, 0, f"{long_text} {passage_b}", "[]"),
        (0, 0, 0, "", "[]"),
        (1, 0, 0, " \n", "[]"),
        (2, 100_000, 0, long_text, "[]"),
        (3, 100_002, 100_000, "\tnew\n\nend word ", "[{1, 100001}]"),
        *[(4, 50, 0, passage_a, "[]")] * 2,
        (4, 100, 0, f"{passage_a} {passage_a}", "[]"),
        *[(5, 51, 50, "x\n", "[{1, 51}]")] * 2,
        (6, 50, 0, passage_b, "[]"),
    ]


def test_empty_input(spark):
    assert rows(remove_duplicate_substrings(table(spark, []))) == []


def test_query_matches_reference_sql(spark, sample_dir):
    expected_table = run_sql(sample_dir, expected.REPEATED_PASSAGES_SQL)
    assert any(expected_table["n_removed"].to_pylist())
    assert_tables_equal(
        queries.repeated_passages(spark, sample_dir).toArrow(), expected_table
    )
