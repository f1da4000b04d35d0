"""Tests for the factorisation machine against its definition and the quality classifier on held-out labels."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from snapflow.llm import queries
from snapflow.llm.factorization import FactorizationMachine, SparseRows, Training
from snapflow.llm.quality import filter_by_quality, score_quality, train_quality_model
from tests.compare import rows
from tests.llm.corpus import (
    collect_by_key,
    random_text,
    run_sql,
    table,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def sparse(dense: np.ndarray) -> SparseRows:
    return SparseRows(len(dense), *np.nonzero(dense), dense[dense != 0])


def test_sum_of_squares_identity_matches_pairwise_sum():
    rng = np.random.default_rng(1)
    model = FactorizationMachine(0.3, rng.normal(size=9), rng.normal(size=(4, 9)))
    dense = rng.normal(size=(20, 9)) * (rng.random((20, 9)) < 0.4)
    interactions = sum(
        model.factors[:, i] @ model.factors[:, j] * dense[:, i] * dense[:, j]
        for i, j in combinations(range(9), 2)
    )
    assert model.margins(sparse(dense))[0] == pytest.approx(
        0.3 + dense @ model.weights + interactions
    )


def test_learns_nonlinear_interaction_between_word_and_metadata(spark):
    records = [(n, ["alpha", "beta"][n % 2], n // 2 % 2) for n in range(400)]
    docs = table(spark, records, "doc_id BIGINT, text STRING, kind INT")
    labels = table(
        spark, [(n, int(n % 2 == kind)) for n, _, kind in records], LABELS_SCHEMA
    )
    model = train_quality_model(
        docs, labels, ["kind"], max_examples=200, training=Training(rank=4)
    )
    assert model.n_examples == 200
    assert rows(filter_by_quality(docs, model), "doc_id") == rows(
        labels.filter("quality = 1"), "doc_id"
    )


@pytest.mark.parametrize("scale, accuracy", [("sf0.01", 0.97), ("sf0.1", 0.99)])
def test_held_out_accuracy(spark, data_root, scale, accuracy):
    scored = collect_by_key(queries.quality_scores(spark, f"{data_root}/{scale}"))
    labels = rows(run_sql(f"{data_root}/{scale}", "SELECT doc_id, quality FROM labels"))
    is_correct = [
        scored[doc_id]["predicted"] == label
        for doc_id, label in labels
        if scored[doc_id]["held_out"]
    ]
    assert 0.2 < len(is_correct) / len(labels) < 0.3
    assert np.mean(is_correct) >= accuracy


def test_held_out_labels_language_and_source_do_not_affect_scores(
    spark, sample_dir, tmp_path
):
    docs, labels = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    with_conflicting_columns(docs, "lang", "source").repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_labels = labels.selectExpr(
        "doc_id", f"if({queries.HELD_OUT}, 1 - quality, quality) AS quality"
    )
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    assert rows(queries.quality_scores(spark, str(tmp_path))) == rows(
        queries.quality_scores(spark, sample_dir)
    )


def test_edge_case_rows(spark):
    training_rows = [
        (n, random_text(n, 40 + n) if n % 2 else "BUY!! NOW!! " * (20 + n // 2))
        for n in range(100)
    ]
    text_with_spam_suffix = random_text(1, 1000) + " BUY!! NOW!!" * 100_000
    edge_cases = [
        (100, None),
        (101, ""),
        (102, text_with_spam_suffix),
        (None, random_text(500, 60)),
        training_rows[1],
    ]
    docs = with_conflicting_columns(
        table(spark, training_rows + edge_cases),
        "score",
        "quality",
        "label",
        "features",
        "metadata",
    )
    labels = table(
        spark,
        [(n, n % 2) for n in range(101)] + [(0, 1), (101, None), (None, 1), (999, 0)],
        LABELS_SCHEMA,
    )
    model = train_quality_model(
        docs, with_conflicting_columns(labels, "text"), ["nullif(doc_id, doc_id)"]
    )
    assert model.n_examples == 101

    scores = rows(score_quality(docs, model), "doc_id", "score")
    assert len(set(scores)) == len(scores) - 1 and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[100] == dict(scores)[101]
    filtered_df = filter_by_quality(docs, model)
    assert filtered_df.columns == docs.columns
    assert rows(filtered_df, "doc_id") == [
        (None,),
        (1,),
        *((n,) for n in range(1, 100, 2)),
    ]


def test_empty_tables(spark):
    docs = table(spark, [(1, "some words"), (2, None)])
    model = train_quality_model(docs, table(spark, [], LABELS_SCHEMA))
    assert rows(score_quality(docs, model), "score") == [(0.5,), (0.5,)]
    assert rows(filter_by_quality(docs, model)) == rows(docs)
    assert (
        rows(
            score_quality(
                table(spark, []),
                train_quality_model(
                    table(spark, []), table(spark, [(1, 1)], LABELS_SCHEMA)
                ),
            )
        )
        == []
    )
