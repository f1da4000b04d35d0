"""Tests for spelling variant grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from functools import partial
from itertools import combinations_with_replacement, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snapflow.llm.letter_signatures import PartEnum, deletions, letter_vectors
from snapflow.llm.spelling_variants import (
    PARTENUM_SCHEMES,
    group_variants,
    extract_words,
)
from tests.compare import rows, run_concurrently
from tests.llm.corpus import table, with_conflicting_columns

LONG = "ab" * 100_000


def is_near(word: str, other: str) -> bool:
    if len(word) == len(other):
        return sum(a != b for a, b in zip(word, other)) == 1
    shorter, longer = sorted([word, other], key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def brute_force_variants(counts: Counter, dominance: int) -> list[tuple]:
    neighbours = {
        word: [other for other in counts if is_near(word, other)] for word in counts
    }
    most_frequent = {
        word: min(candidates, key=lambda other: (-counts[other], other))
        for word, candidates in neighbours.items()
        if candidates
    }
    forms = {
        word: form
        for word, form in most_frequent.items()
        if counts[form] >= dominance * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return sorted(
        (w, forms.get(w), find_root(w), n, len(neighbours[w]), counts.get(forms.get(w)))
        for w, n in counts.items()
    )


def generate_word_counts() -> Counter:
    """Generate counts for many anagrams (whose signatures collide), multibyte words and one long variant chain."""
    rng = random.Random(1)
    words = [
        "".join(letters)
        for size in (1, 2, 7, 8)
        for letters in product("ab", repeat=size)
    ]
    words += ["".join(rng.choices("aé😀～", k=rng.randint(2, 5))) for _ in range(300)]
    chain = {"chain" + "x" * size: 2**size for size in range(9)}
    return Counter({word: rng.choice([1, 1, 2, 4, 8]) for word in words} | chain)


@pytest.fixture(scope="module")
def results(spark):
    def collect_groups(words: list, **kwargs) -> list[tuple]:
        occurrences = with_conflicting_columns(
            table(spark, zip(words), "word STRING"), "n", "form", "bucket", "vector"
        )
        return rows(group_variants(occurrences, **kwargs))

    collect_dense_groups = partial(
        collect_groups,
        list(generate_word_counts().elements()),
        min_letters=1,
        min_count=1,
        dominance=2,
    )
    edge_cases = [None, "", "short", LONG[:-1], f"{LONG[:-2]}ba", "spellin"] * 2 + [
        LONG,
        "spelling",
        "spellins",
    ] * 20
    tasks = {
        size: partial(collect_dense_groups, bucket_words=size) for size in (1000, 6)
    }
    return run_concurrently(
        tasks
        | {
            "odd": partial(collect_groups, [*edge_cases, "spellinx"]),
            "empty": partial(collect_groups, []),
        }
    )


@pytest.mark.parametrize(
    "scheme", [*PARTENUM_SCHEMES, PartEnum(2, 3), PartEnum(1, 3)], ids=str
)
def test_every_dimension_pair_is_excluded_by_a_signature_mask(scheme):
    masks = scheme.masks()
    for first, second in combinations_with_replacement(range(64), 2):
        assert any(not mask & (1 << first | 1 << second) for mask in masks)


@settings(deadline=None, database=None)
@given(
    st.text("aabz😀", min_size=1),
    st.text("abé"),
    st.sampled_from("abq"),
    st.sampled_from(["", "z", "é"]),
)
def test_single_edit_flips_at_most_two_bits_and_shares_a_deletion_variant(
    prefix, suffix, letter, replacement
):
    words = pa.array([prefix + letter + suffix, prefix + replacement + suffix])
    first, second = letter_vectors(words).to_pylist()
    assert ((first ^ second) % 2**64).bit_count() <= 2
    assert set.intersection(*map(set, deletions(words).to_pylist()))


@pytest.mark.parametrize("bucket_words", [1000, 6])
def test_groups_match_brute_force_regardless_of_bucket_size(results, bucket_words):
    assert results[bucket_words].result() == brute_force_variants(
        generate_word_counts(), dominance=2
    )


def test_edge_case_rows(results):
    assert results["odd"].result() == [
        (LONG[:-1], LONG, LONG, 2, 2, 20),
        (LONG, None, LONG, 20, 1, None),
        (f"{LONG[:-2]}ba", None, f"{LONG[:-2]}ba", 2, 1, None),
        ("spellin", "spelling", "spelling", 2, 2, 20),
        ("spelling", None, "spelling", 20, 2, None),
        ("spellins", None, "spellins", 20, 2, None),
    ]
    assert results["empty"].result() == []


def test_extract_words_returns_maximal_letter_runs_and_lowercases_only_ascii(spark):
    docs = table(
        spark, [(1, None), (2, ""), (None, f"ÉCOLE×ÿ2abc, two-words Āabcdefg {LONG}")]
    )
    assert rows(extract_words(docs)) == [
        (None, LONG),
        (None, "abcdefg"),
        (None, "École×ÿ"),
    ]
