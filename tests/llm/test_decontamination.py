"""Test benchmark overlap detection against a brute-force comparison of all word offsets."""

from __future__ import annotations

import random
from itertools import takewhile

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snapflow.llm import decontamination, expected, queries
from snapflow.llm.decontamination import find_overlaps, remove_contaminated
from snapflow.llm.suffix_array import SuffixArray
from tests.compare import assert_tables_equal, rows
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    collect_by_key,
    random_text,
    run_sql,
    table,
    with_conflicting_columns,
    random_words,
)


def brute_force_overlaps(
    doc: list[str], items: dict[int, list[str]], window: int
) -> tuple[set[int], list[tuple]]:
    matched_positions, longest_matches = set(), []
    for item_id, item in items.items():
        matches = []
        for doc_offset in range(len(doc)):
            for item_offset in range(len(item)):
                length = len(
                    list(
                        takewhile(
                            lambda pair: pair[0] == pair[1],
                            zip(doc[doc_offset:], item[item_offset:]),
                        )
                    )
                )
                if length >= min(window, len(item)):
                    matched_positions.update(range(doc_offset, doc_offset + length))
                    matches.append((str(item_id), length, doc_offset, item_offset))
        longest_matches += [max(matches, key=lambda match: match[1])] if matches else []
    return matched_positions, sorted(longest_matches)


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 1, 2**30]), max_size=80))
def test_suffixes_are_sorted(symbols):
    symbols = [*symbols, 5]
    assert SuffixArray(np.array(symbols)).order.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 300, "block_bytes": 150}])
def test_spans_and_longest_matches_do_not_depend_on_shard_or_block_size(spark, sizes):
    rng = random.Random(1)
    items = {
        item_id: rng.choices("abc", k=rng.choice([0, 4, 5, 9, 20]))
        for item_id in range(15)
    } | {15: ["a"] * 9}
    docs = {
        doc_id: rng.choices("abc", k=rng.randint(0, 50)) for doc_id in range(80)
    } | {80: ["a"] * 40}
    input_dfs = (
        table(spark, [(key, " ".join(words)) for key, words in dataset.items()])
        for dataset in (docs, items)
    )
    actual = collect_by_key(
        find_overlaps(
            next(input_dfs), next(input_dfs).toDF("item_id", "text"), window=5, **sizes
        )
    )
    for doc_id, doc in docs.items():
        matched_positions = [
            pos
            for span in actual[doc_id]["spans"]
            for pos in range(span["start_word"], span["end_word"])
        ]
        expected_positions, expected_matches = brute_force_overlaps(doc, items, 5)
        assert (actual[doc_id]["n_words"], matched_positions) == (
            len(doc),
            sorted(expected_positions),
        )
        assert [
            tuple(match.values()) for match in actual[doc_id]["matches"]
        ] == expected_matches


@pytest.mark.parametrize("item_id", [7, None])
def test_skewed_item_is_split_across_blocks_and_reported_once(
    spark, monkeypatch, item_id
):
    original_init = decontamination._BenchmarkBlock.__init__
    block_sizes = []

    def record_block_size(block, items, window):
        block_sizes.append(len(items))
        original_init(block, items, window)

    monkeypatch.setattr(decontamination._BenchmarkBlock, "__init__", record_block_size)
    texts = [random_text(seed, 14 if seed in (4, 9) else 11) for seed in range(24)]
    benchmark_df = table(spark, [(item_id, text) for text in texts], BENCHMARK_SCHEMA)
    actual = collect_by_key(
        find_overlaps(
            table(spark, [(1, " ".join(texts))]), benchmark_df, block_bytes=1000
        )
    )[1]
    assert sum(block_sizes) == 24 and max(block_sizes) <= 14
    assert [tuple(match.values()) for match in actual["matches"]] == [
        (item_id and str(item_id), 14, 44, 0)
    ]
    assert [(span["start_word"], span["end_word"]) for span in actual["spans"]] == [
        (0, actual["n_words"])
    ]


def test_benchmark_overlaps_query_matches_reference_sql(spark, sample_dir):
    expected_table = run_sql(sample_dir, expected.BENCHMARK_OVERLAPS_SQL)
    assert any(expected_table["contaminated"].to_pylist())
    assert_tables_equal(
        queries.benchmark_overlaps(spark, sample_dir).toArrow(), expected_table
    )


def test_handles_edge_case_rows(spark):
    item_words = random_words(1, 30)
    items = [
        (1, " ".join(item_words)),
        (1, " ".join(item_words)),
        (1, "Wer's glaubt"),
        (None, "no name"),
        (2, None),
        (3, "?!"),
    ]
    benchmark_df = with_conflicting_columns(
        table(spark, items, BENCHMARK_SCHEMA), "doc_id", "spans"
    )
    values = [
        *enumerate(
            [
                None,
                "",
                "...",
                " ".join(item_words[:9]),
                " ".join(item_words[9:18]),
                "ünd: WER_S, glaubt!",
                "No name",
            ]
        ),
        (7, f"{random_text(2, 300_000)} {'-'.join(item_words[20:])}"),
    ]
    docs_df = with_conflicting_columns(
        table(spark, values), "spans", "Matches", "n_words", "_found", "item_id"
    )
    actual = collect_by_key(find_overlaps(docs_df, benchmark_df))
    assert [actual[doc_id]["n_words"] for doc_id in range(8)] == [
        0,
        0,
        0,
        9,
        9,
        4,
        2,
        300_010,
    ]
    assert actual[5]["spans"] == [
        {"start_word": 1, "end_word": 4, "start_byte": 6, "end_byte": 19}
    ]
    assert actual[6]["matches"] == [
        {"item_id": None, "n_words": 2, "doc_word": 0, "item_word": 0}
    ]
    assert actual[7]["matches"] == [
        {"item_id": "1", "n_words": 10, "doc_word": 300_000, "item_word": 20}
    ]

    duplicated_df = docs_df.union(docs_df)
    assert rows(
        remove_contaminated(duplicated_df, benchmark_df, block_bytes=100)
    ) == rows(duplicated_df.filter("doc_id < 5"))


def test_handles_empty_tables(spark):
    docs_df = table(spark, [(1, "some words"), (None, None)])
    benchmark_df = table(spark, [(1, "some words")], BENCHMARK_SCHEMA)
    assert rows(
        remove_contaminated(docs_df, table(spark, [], BENCHMARK_SCHEMA))
    ) == rows(docs_df)
    assert rows(find_overlaps(table(spark, []), benchmark_df)) == []
