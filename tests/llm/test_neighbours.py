"""Tests for approximate nearest neighbour search against exact inner products."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from snapflow.llm import expected, queries
from snapflow.llm.bit_codes import Codes, Quantizer
from snapflow.llm.neighbours import build_index, nearest_neighbours
from tests.compare import rows
from tests.llm.corpus import run_sql, table, with_conflicting_columns

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"


def test_estimates_are_unbiased_and_within_error_bounds():
    rng = np.random.default_rng(1)
    vectors = rng.normal(2, 1, (2000, 48)) * rng.uniform(0.1, 9, (2000, 1))
    query_vectors = rng.normal(0, 3, (50, 48))
    quantizer = Quantizer.around(vectors.mean(axis=0), 256, seed=1)
    encoded = pa.Table.from_struct_array(quantizer.encode(pa.array(vectors.tolist())))
    codes = Codes(quantizer, encoded)
    offsets, scales, estimates = codes.estimate(query_vectors)
    z_scores = (
        estimates - (query_vectors @ vectors.T - offsets[:, None]) / scales[:, None]
    ) / codes.errors
    assert len(encoded["code"][0].as_py()) == 256 // 8
    assert abs(z_scores.mean()) < 0.1 and 0.7 < z_scores.std() < 1.1
    assert (abs(z_scores) > 3).mean() < 0.005


def test_query_recall_against_exact_sql(spark, data_root):
    actual = rows(
        queries.nearest_embeddings(spark, f"{data_root}/sf0.1"), "query_id", "vec_id"
    )
    exact = rows(
        run_sql(f"{data_root}/sf0.1", expected.EXACT_NEAREST_EMBEDDINGS_SQL),
        "query_id",
        "vec_id",
    )
    assert len(actual) == len(exact) > 0
    assert len(set(actual) & set(exact)) >= 0.99 * len(exact)


def test_recall_across_blocks_with_varying_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(0.5, 1, (1500, 32)) * rng.uniform(0.5, 2, (1500, 1))).astype(
        np.float32
    )
    vectors[::3] = 3 * vectors[0]
    vectors_df = table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    actual = rows(
        nearest_neighbours(
            build_index(vectors_df),
            vectors_df.filter("vec_id < 400"),
            5,
            block_values=64 * 300,
        )
    )

    scores = np.cumsum(vectors[:400, None].astype(float) * vectors, axis=2)[:, :, -1]
    np.fill_diagonal(scores, -np.inf)
    exact_top_k = np.argsort(-scores, axis=1, kind="stable")[:, :5]
    assert [row[:2] for row in actual] == [
        (query_id, rank) for query_id in range(400) for rank in range(1, 6)
    ]
    assert all(
        score == scores[query_id, vec_id] for query_id, _, vec_id, score in actual
    )
    assert (
        np.mean(
            [
                vec_id == exact_top_k[query_id, rank - 1]
                for query_id, rank, vec_id, _ in actual
            ]
        )
        >= 0.99
    )


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    valid_vector_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [2.0, 5.0]),
        (3, [2.0]),
        (4, [-(2.0**120), 0.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = with_conflicting_columns(
        table(
            spark, [*valid_vector_rows, *enumerate(invalid_vectors, 10)], VECTORS_SCHEMA
        ),
        "code",
        "score",
        "rank",
        "pos",
    )
    index = build_index(vectors_df)
    actual = rows(
        nearest_neighbours(index, vectors_df.filter("vec_id = 1 OR vec_id >= 10"), 20)
    )
    assert actual == [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -(2.0**120))]
    assert rows(
        nearest_neighbours(index, vectors_df.filter("vec_id = 2"), 1, skip_own_id=False)
    ) == [(2, 1, 2, 29.0)]


def test_empty_index_empty_queries_and_identical_vectors(spark):
    empty_df = table(spark, [], VECTORS_SCHEMA)
    identical_df = table(spark, [(n, [1.0, 2.0]) for n in range(4)], VECTORS_SCHEMA)
    assert rows(nearest_neighbours(build_index(empty_df), identical_df, 2)) == []
    assert rows(nearest_neighbours(build_index(identical_df), empty_df, 2)) == []
    assert rows(
        nearest_neighbours(
            build_index(identical_df), identical_df.filter("vec_id = 1"), 2
        )
    ) == [(1, 1, 0, 5.0), (1, 2, 2, 5.0)]
