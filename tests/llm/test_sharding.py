"""Tests for sharding against a reference implementation that splits buckets recursively."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from snapflow.llm import queries
from snapflow.llm.sharding import SHARD_BYTES, assign_shards, plan_shards, write_shards
from tests.compare import rows
from tests.llm.corpus import run_sql, table, with_conflicting_columns


def reference_split(
    records: list[tuple], max_bytes: int, prefix: str = ""
) -> list[tuple]:
    if (
        sum(size for _, _, size in records) <= max_bytes
        or len({hash_bits for _, hash_bits, _ in records}) == 1
    ):
        return [(doc_id, f"s{prefix}") for doc_id, _, _ in records]
    buckets = {
        child_prefix: [row for row in records if row[1].startswith(child_prefix)]
        for child_prefix in (prefix + "0", prefix + "1")
    }
    return [
        assignment
        for child_prefix, bucket in buckets.items()
        for assignment in reference_split(bucket, max_bytes, child_prefix)
    ]


@pytest.mark.parametrize("limit", [5000, 300])
def test_only_oversized_buckets_are_split(spark, limit):
    rng = random.Random(1)
    docs = table(
        spark, [(doc_id, "é" * rng.choice([1, 5, 40, 140])) for doc_id in range(1500)]
    )
    records = rows(
        docs.selectExpr(
            "doc_id", "lpad(bin(xxhash64(doc_id)), 64, '0')", "octet_length(text)"
        )
    )
    assignments = assign_shards(docs, limit).toArrow()
    assert rows(assignments, "doc_id", "shard") == sorted(
        reference_split(records, limit)
    )
    assert max(assignments["shard_bytes"].to_pylist()) <= limit
    assert len(set(assignments["local_depth"].to_pylist())) > 1


def test_adding_documents_only_splits_existing_shards(spark):
    docs = table(spark, [(doc_id, "x" * 100) for doc_id in range(700)])
    before, after = (
        dict(rows(assign_shards(df, 4000), "doc_id", "shard"))
        for df in (docs.filter("doc_id < 600"), docs)
    )
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())
    assert (
        0
        < sum(after[doc_id] != shard for doc_id, shard in before.items())
        < len(before)
    )


def test_edge_case_rows_are_all_written_with_one_file_per_shard(spark, tmp_path):
    records = [
        (1, None),
        (2, ""),
        (3, "long" * 10**5),
        *[(4, "x" * 40)] * 3,
        (None, "a"),
        (None, "b"),
        (5, "y" * 100),
    ]
    docs = with_conflicting_columns(
        table(spark, records),
        "shard",
        "N_BYTES",
        "_slot",
        "_entries",
        "_fields",
        "hash",
        "prefix",
    )
    written = write_shards(docs, str(tmp_path / "shards"), max_bytes=100).toArrow()
    assert rows(written, "doc_id", "text", "_slot", "prefix") == rows(
        docs, "doc_id", "text", "_slot", "prefix"
    )
    assert {
        doc_id
        for doc_id, oversized in rows(written, "doc_id", "oversized")
        if oversized
    } == {3, 4}
    file_counts = Counter(path.parent.name for path in tmp_path.rglob("*.parquet"))
    assert file_counts.keys() == {
        f"shard={shard}" for shard in written["shard"].to_pylist()
    }
    assert all(
        file_counts[f"shard={shard}"] == 1
        for doc_id, shard in rows(written, "doc_id", "shard")
        if doc_id != 4
    )


def test_hot_key_shard_is_written_by_multiple_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = session.range(3000).selectExpr(
        "if(id % 3 = 0, 0, id) AS source", "string(id) AS text"
    )
    written_df = write_shards(
        docs, str(tmp_path / "shards"), max_bytes=500, key="source"
    )
    assert rows(written_df, "source", "text") == rows(docs)
    assert (
        written_df.filter("oversized").select("_metadata.file_name").distinct().count()
        > 1
    )


def test_empty_input(spark, tmp_path):
    assert (
        rows(plan_shards(table(spark, [])))
        == rows(write_shards(table(spark, []), str(tmp_path / "shards")))
        == []
    )


def test_query_writes_all_documents_within_shard_size_limit(spark, data_root):
    written_df = queries.document_shards(spark, f"{data_root}/sf0.1")
    expected_sizes = run_sql(
        f"{data_root}/sf0.1", "SELECT doc_id, coalesce(strlen(text), 0) FROM documents"
    )
    assert rows(written_df, "doc_id", "n_bytes") == rows(expected_sizes)
    shards = rows(written_df.groupBy("shard", "shard_bytes").sum("n_bytes"))
    assert len(shards) > 1 and all(
        reported_bytes == actual_bytes <= SHARD_BYTES
        for _, reported_bytes, actual_bytes in shards
    )
