"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snapflow.llm import expected, queries
from snapflow.llm.components import connected_components
from snapflow.llm.minmax_hash import SimilarityConfig
from snapflow.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from snapflow.sources.folders import ScratchDir
from tests.compare import assert_tables_equal, rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    random_text,
    run_sql,
    table,
    with_conflicting_columns,
    random_words,
)


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_groups(texts: dict[int, str | None], threshold_pct: int) -> list[tuple]:
    sets, groups = {doc_id: shingles(text) for doc_id, text in texts.items()}, {
        doc_id: {doc_id} for doc_id in texts
    }
    for a, b in combinations(texts, 2):
        if (
            sets[a]
            and groups[a] is not groups[b]
            and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
        ):
            groups[a] |= groups[b]
            groups |= dict.fromkeys(groups[b], groups[a])
    return sorted(
        (doc_id, len(sets[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    )


def apply_random_edits(words: list[str], n_edits: int, rng: random.Random) -> list[str]:
    positions = rng.sample(range(len(words)), n_edits)
    return [
        f"edit{rng.random()}" if i in positions else word
        for i, word in enumerate(words)
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("aAbé\x00\x1c\u00a0 \n\v", max_size=60), max_size=6)
)
def test_shingle_hashing_preserves_intersection_sizes(texts):
    hashes, offsets = SimilarityConfig().sets(
        pa.array(["skipped", *texts], pa.string())[1:]
    )
    hashed = [set(hashes[start:end]) for start, end in zip(offsets, offsets[1:])]
    unhashed = list(map(shingles, texts))
    assert [[len(a & b) for a in hashed] for b in hashed] == [
        [len(a & b) for a in unhashed] for b in unhashed
    ]


def test_minmax_hash_is_unbiased_with_lower_variance_than_same_length_minhash():
    config, trials = SimilarityConfig(), 6000
    union = np.random.default_rng(1).integers(0, 2**64, (trials, 6), np.uint64)
    left, right = (
        config.signatures(subset.ravel(), 4 * np.arange(trials))
        for subset in (union[:, :4], union[:, 2:])
    )
    estimates = (left == right).mean(axis=1)
    assert left.shape[1] == 2 * config.permutations
    assert estimates.mean() == pytest.approx(1 / 3, abs=0.003)
    assert estimates.var() < 0.9 * (1 / 3) * (2 / 3) / left.shape[1]


def test_pairs_at_similarity_threshold_share_a_bucket():
    originals = [random_words(seed, 24) for seed in range(3000)]
    full, truncated = (
        SimilarityConfig(0.85).sketch(
            pa.array([" ".join(text[:size]) for text in originals])
        )
        for size in (24, 21)
    )
    assert all(
        set(a) & set(b)
        for a, b in zip(
            full.field("buckets").to_pylist(), truncated.field("buckets").to_pylist()
        )
    )


def test_query_matches_reference_sql(spark, sample_dir):
    assert_tables_equal(
        queries.near_duplicates(spark, sample_dir).toArrow(),
        run_sql(sample_dir, expected.NEAR_DUPLICATES_SQL),
    )


@pytest.mark.parametrize("block_documents", [256, 4])
def test_groups_match_brute_force_for_clusters_chains_and_shared_passages(
    spark, block_documents
):
    rng = random.Random(2)
    passage = random_words(1, 120)
    revisions = [random_words(2, 100)]
    for _ in range(120):
        revisions.append(
            apply_random_edits(rng.choice(revisions), rng.choice([1, 1, 2, 3]), rng)
        )
    texts = [
        *revisions,
        *(
            apply_random_edits(random_words(3, 150), rng.randint(0, 4), rng)
            for _ in range(100)
        ),
        *(passage + random_words(100 + i, i % 40) for i in range(100)),
        *(random_words(4, 400)[start : start + 100] for start in range(0, 300, 7)),
    ]
    docs = dict(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))
    groups_df = find_near_duplicate_groups(
        table(spark, docs.items()), SimilarityConfig(0.85), block_documents
    )
    assert rows(groups_df) == brute_force_groups(docs, 85)


def test_edge_case_rows(spark):
    long_doc_words = random_words(5, 120_000)
    docs = {
        **dict(
            enumerate(
                [
                    None,
                    None,
                    "",
                    " \n\t",
                    "One two",
                    "one\tTWO ",
                    "one two three",
                    "É",
                    "é",
                    "a a a a a a a",
                ]
            )
        ),
        10: " ".join(long_doc_words),
        11: " ".join(long_doc_words[:100_000] + random_words(6, 20_000)),
        12: " ".join(random_words(7, 500) + long_doc_words),
        # A Jaccard similarity of 16/20 exactly meets the threshold; 15/19 falls below it.
        13: random_text(8, 24),
        14: random_text(8, 20),
        15: random_text(9, 23),
        16: random_text(9, 19),
    }
    input_df = table(spark, [*docs.items(), (4, "One two"), (None, "one two")])
    input_df = with_conflicting_columns(
        input_df, "kept", "component_id", "version", "bucket", "_place"
    )
    expected_groups = brute_force_groups(docs, 80)
    assert rows(find_near_duplicate_groups(input_df)) == expected_groups
    assert [doc_id for doc_id, *_, kept in expected_groups if not kept] == [5, 12, 14]

    deduped_df = drop_near_duplicates(input_df)
    assert deduped_df.columns == input_df.columns
    assert rows(deduped_df, "doc_id", "kept") == [(None, "mine")] + [
        (row[0], "mine") for row in expected_groups if row[3]
    ]


def test_id_with_multiple_texts_is_treated_as_one_document(spark):
    docs = table(
        spark,
        [
            (1, random_text(1, 30)),
            (1, random_text(2, 40)),
            (2, random_text(1, 31)),
            (3, random_text(2, 41)),
        ],
    )
    (_, first_text), (other_id, _) = rows(drop_near_duplicates(docs))
    assert (first_text, other_id) in [(random_text(1, 30), 3), (random_text(2, 40), 2)]


def test_ties_on_id_and_text_are_broken_deterministically(spark):
    docs = table(
        spark,
        [(1, "same words", source) for source in "qwertyuiopasdf"],
        f"{DOCUMENTS_SCHEMA}, source STRING",
    )
    assert rows(drop_near_duplicates(docs)) == [(1, "same words", "a")]


def test_empty_input(spark):
    assert (
        rows(find_near_duplicate_groups(table(spark, [])))
        == rows(drop_near_duplicates(table(spark, [])))
        == []
    )


def test_connected_components_of_long_chain_and_star_with_max_id_hub(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, 999) for leaf in range(100, 400)),
        (7000, 7000),
        (None, 3),
    ]
    with ScratchDir(spark) as scratch:
        roots = rows(
            connected_components(table(spark, edges, "a BIGINT, b BIGINT"), scratch)
        )
    assert roots == [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in [*range(101, 400), 999]
    ]
