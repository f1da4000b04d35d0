"""End-to-end pipeline tests on a synthetic corpus with documents for each stage to remove."""

from __future__ import annotations

import corpus_pipeline
from snapflow.llm.queries import read_table
from snapflow.sources.folders import materialize
from tests.compare import rows
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    random_text,
    table,
    with_conflicting_columns,
)


def write_tables(
    spark, folder, texts: list[tuple], labels: list[tuple], items: list[tuple]
) -> str:
    docs = table(spark, texts).selectExpr(
        "*", "string(NULL) AS lang", "'web' AS source", "length(text) AS n_chars"
    )
    with_conflicting_columns(docs, "score", "kept", "spans", "token_ids").write.parquet(
        f"{folder}/documents.parquet"
    )
    table(spark, labels, "doc_id BIGINT, quality INT").write.parquet(
        f"{folder}/labels.parquet"
    )
    table(spark, items, BENCHMARK_SCHEMA).write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    clean = [(n, random_text(n, n)) for n in range(1, 120)] + [
        (120, None),
        (121, ""),
        (122, random_text(122, 20_000)),
    ]
    low_quality = [(n, f"WIN!! {n}$$$ " * (n - 180)) for n in range(200, 240)]
    duplicates = [
        (300, random_text(100, 100)),
        (301, random_text(101, 95)),
        (301, random_text(101, 95)),
    ]
    contaminated = [
        (400, f"{random_text(400, 60)} {random_text(900, 12)} {random_text(401, 30)}")
    ]
    labels = [(n, 1) for n, _ in clean] + [(n, 0) for n, _ in low_quality]
    data_dir = write_tables(
        spark,
        tmp_path,
        clean + low_quality + duplicates + contaminated,
        labels,
        [(1, random_text(900, 40))],
    )

    docs = read_table(spark, data_dir, "documents")
    for (_, stage), expected_removed in zip(
        corpus_pipeline.STAGES, [low_quality, duplicates, contaminated]
    ):
        filtered_df = materialize(stage(spark, docs, data_dir))
        assert filtered_df.schema == docs.schema
        assert rows(filtered_df) == [
            row for row in rows(docs) if row[0] not in dict(expected_removed)
        ]
        docs = filtered_df
    tokens = corpus_pipeline.run(spark, data_dir).selectExpr(
        "doc_id", "n_tokens > 0", "round_trip"
    )
    assert rows(tokens) == [(doc_id, bool(text), True) for doc_id, text in clean]


def test_empty_tables(spark, tmp_path):
    assert (
        rows(corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], [])))
        == []
    )
