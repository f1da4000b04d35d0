"""Group rare spellings under a frequent word at edit distance 1, using an equi-join on signatures.

Anagrams share a letter signature, so each signature is combined with one half of the word, which separates most of
them. Buckets over a fixed size are never joined. Their words are rebucketed with finer signatures, and those still in
oversized buckets (near-anagrams) are keyed by their deletion variants. No step drops a matching pair.
"""

from __future__ import annotations

from collections.abc import Sequence
from os.path import commonprefix
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapflow.llm.columns import sliced_udf
from snapflow.llm.letter_signatures import (
    HAMMING_DISTANCE,
    PartEnum,
    deletions,
    hash_word_halves,
    letter_vectors,
)
from snapflow.operators.keyed import lookup, skew_join, union_tables, summarize
from snapflow.sources.folders import ScratchDir, materialize

MIN_LETTERS = 7
BUCKET_WORDS = 512
PARTENUM_SCHEMES = (
    PartEnum(partitions=3, parts=1),
    PartEnum(partitions=1, parts=5, seed=1),
)

# Spark's levenshtein is quadratic in word length, so longer words are compared in a UDF.
_LONG_WORD_LENGTH = 256


def extract_words(docs: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_letters`` letters.

    Letters are A-Z, a-z and U+00C0 to U+00FF; only A-Z is lower-cased. Texts are never truncated, and null text yields
    no words.
    """
    tokens_expr = rf"explode(regexp_extract_all(text, r'[A-Za-zÀ-ÿ]{{{min_letters},}}+', 0)) AS run"
    word_expr = f"IF(run RLIKE '[A-Z]', translate(run, '{ascii_uppercase}', '{ascii_lowercase}'), run) AS word"
    return docs.selectExpr("doc_id", tokens_expr).selectExpr("doc_id", word_expr)


def group_variants(
    occurrences: DataFrame,
    min_letters: int = MIN_LETTERS,
    min_count: int = 2,
    dominance: int = 10,
    bucket_words: int = BUCKET_WORDS,
    schemes: Sequence[PartEnum] = PARTENUM_SCHEMES,
) -> DataFrame:
    """Return one row per ``word`` with at least ``min_letters`` code points and a count ``n`` >= ``min_count``.

    ``n_near`` counts the word's neighbours: those of these words that differ by one inserted, deleted or substituted
    code point. ``form`` is the most frequent neighbour (the first in sort order on ties) and ``form_n`` its count; both
    are null unless it is at least ``dominance`` times as frequent as the word. ``root`` is the last word in the chain
    of ``form`` links. ``bucket_words`` and ``schemes`` do not affect the result.

    Each input row is one occurrence, so duplicate rows are counted. Null words, empty words and all other columns are
    ignored. Words are never truncated. Empty input returns an empty DataFrame.
    """
    if dominance < 2:
        raise ValueError(
            "A form must be more frequent than its variants, or two could be each other's"
        )
    words = occurrences.selectExpr("make_valid_utf8(word) AS word")
    word_counts = summarize(words, "word", "count(*) AS n").filter(f"n >= {min_count}")
    word_counts = word_counts.filter(f"length(word) >= {max(min_letters, 1)}")
    with ScratchDir(occurrences.sparkSession) as scratch:
        vocabulary = scratch.keep(
            word_counts.withColumn(
                "vector", sliced_udf(letter_vectors, "BIGINT")("word")
            )
        )
        pairs = _find_similar_pairs(
            _assign_buckets(vocabulary, schemes, bucket_words, scratch), scratch
        )
        symmetric_pairs = pairs.selectExpr(
            "stack(2, word, other, other_n, other, word, n) AS (word, other, other_n)"
        )
        neighbour_stats = summarize(
            symmetric_pairs,
            "word",
            "count(*) AS n_near",
            "min(struct(-other_n, other, other_n)) AS best",
        )
        is_dominant = f"best.other_n >= {dominance} * n"
        word_forms = vocabulary.join(
            neighbour_stats.hint("merge"), "word", "left"
        ).selectExpr(
            "word",
            f"IF({is_dominant}, best.other, NULL) AS form",
            "n",
            "coalesce(n_near, 0) AS n_near",
            f"IF({is_dominant}, best.other_n, NULL) AS form_n",
        )
        word_forms = scratch.keep(word_forms)
        with_roots = skew_join(
            word_forms,
            _resolve_root_forms(word_forms, scratch).hint("merge"),
            "form",
            "left",
        )
        root_expr = "coalesce(root, form, word) AS root"
        return materialize(
            with_roots.selectExpr("word", "form", root_expr, "n", "n_near", "form_n")
        )


def _assign_buckets(
    vocabulary: DataFrame,
    schemes: Sequence[PartEnum],
    bucket_words: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Return one row per word and ``bucket``. Words one edit apart share a bucket, and buckets are kept small."""
    assigned = []
    pending = vocabulary.selectExpr(
        "*", f"explode({hash_word_halves('word')}) AS bucket"
    )
    for scheme in schemes:
        bucketed = pending.withColumn(
            "bucket", F.explode(F.expr(scheme.signatures("vector", within="bucket")))
        )
        bucket_sizes = summarize(bucketed, "bucket", "count(*) AS size")
        oversized = scratch.keep(
            bucket_sizes.filter(f"size > {bucket_words}").select("bucket")
        )
        if oversized.isEmpty():
            return union_tables(*assigned, bucketed)
        assigned.append(lookup(bucketed, oversized, "bucket", "left_anti"))
        pending = scratch.keep(lookup(bucketed, oversized, "bucket", "left_semi"))
    deletion_keys = F.explode(
        F.array_distinct(sliced_udf(deletions, "ARRAY<BIGINT>")("word"))
    )
    return union_tables(
        *assigned, pending.drop("bucket").distinct().withColumn("bucket", deletion_keys)
    )


def _find_similar_pairs(bucketed: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return each pair of words at edit distance 1 once, as ``word``, ``n``, ``other`` and ``other_n``."""
    others = bucketed.withColumnsRenamed(
        {"word": "other", "n": "other_n", "vector": "other_vector", "bucket": "shared"}
    )
    is_long = f"octet_length(word) > {_LONG_WORD_LENGTH}"
    # Use a single CASE expression so the cheap checks are evaluated before the edit distance.
    is_candidate = f"""CASE WHEN bit_count(vector ^ other_vector) > {HAMMING_DISTANCE} OR word >= other THEN 0
                       WHEN {is_long} THEN 1
                       ELSE levenshtein(word, other, 1) END = 1"""
    joined = bucketed.join(
        others.hint("merge"), F.expr(f"bucket = shared AND {is_candidate}")
    )
    pairs = scratch.keep(joined.select("word", "n", "other", "other_n").distinct())
    verified_long_pairs = pairs.filter(is_long).filter(
        sliced_udf(_is_one_edit_apart, "BOOLEAN")("word", "other")
    )
    return pairs.filter(f"NOT {is_long}").union(verified_long_pairs)


def _resolve_root_forms(word_forms: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Use pointer jumping to find the ``root`` of each ``form`` that has a form of its own.

    Counts grow geometrically along a chain, so this converges in a few iterations.
    """
    edges = word_forms.filter("form IS NOT NULL")
    roots = edges.selectExpr("word AS form", "form AS root").join(
        edges.hint("merge"), "form", "left_semi"
    )
    while True:
        joined = skew_join(
            roots,
            roots.selectExpr("form AS root", "root AS further").hint("merge"),
            "root",
            "left",
        )
        next_hops = scratch.keep(joined)
        roots = next_hops.selectExpr("form", "coalesce(further, root) AS root")
        if next_hops.filter("further IS NOT NULL").isEmpty():
            return roots


def _is_one_edit_apart(words: pa.Array, others: pa.Array) -> pa.Array:
    def is_within_one_edit(*pair: str) -> bool:
        shorter, longer = sorted(pair, key=len)
        prefix_len = len(commonprefix(pair))
        return (
            longer[prefix_len + 1 :]
            == shorter[prefix_len + (len(shorter) == len(longer)) :]
        )

    return pa.array(
        list(map(is_within_one_edit, words.to_pylist(), others.to_pylist())), pa.bool_()
    )
