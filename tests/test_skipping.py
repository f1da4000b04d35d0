"""Data skipping tests: bytes read from storage by lookups and segment reads scale with the data requested."""

from __future__ import annotations

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from snapflow.jobs.grooming import apply_incremental_retention
from snapflow.jobs.run import Run
from snapflow.jobs.segment_text import index_snapshots, parse_indexed
from snapflow.operators import skipping
from snapflow.operators.keyed import BROADCAST_LIMIT_KEY, prune_by_keys
from snapflow.operators.skipping import (
    KeyCover,
    compute_key_cover,
    get_lookup_write_options,
    read_rows_at_locations,
    with_data_file,
)
from snapflow.sources.inputs import Inputs
from snapflow.sources.snapshot_files import import_snapshot_files
from snapflow.sources.store import Store
from tests import made_up
from tests.compare import rows

IDS_SCHEMA = {"message_id": "BIGINT", "snapshot_id": "BIGINT"}


@pytest.fixture
def session(spark):
    """Return a session that treats every table as large and records all reads in the file system statistics."""
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_KEY, "0")
    session.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    # The default 64 KB read-ahead per seek would mask the size of the pages actually requested.
    session.conf.set("fs.file.impl.disable.cache", "true")
    session.conf.set("io.file.buffer.size", "4096")
    return session


@pytest.fixture
def bytes_read_by(spark):
    def measure(action: Callable[[], object]) -> int:
        counters = (
            spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics().get(
                "file"
            )
        )
        before = counters.getLong("bytesRead")
        action()
        return counters.getLong("bytesRead") - before

    return measure


def test_key_cover_merges_adjacent_keys_and_closest_ranges(spark):
    keys = spark.sql(f"FROM VALUES 1, 2, 2, 3, 7, 100, NULL, {-(2**63)} AS keys(key)")
    assert compute_key_cover(keys, "key") == KeyCover(
        [(-(2**63), -(2**63)), (1, 3), (7, 7), (100, 100)], True, True
    )
    assert compute_key_cover(keys.filter("key > 0"), "key", terms=2) == KeyCover(
        [(1, 7), (100, 100)], False, False
    )
    assert keys.filter(compute_key_cover(keys, "key").sql("key")).count() == 7
    assert compute_key_cover(keys.limit(0), "key").sql("key") == "false"


@pytest.mark.parametrize("key", ["id", "xxhash64(id)", "'it''s ${' || id"])
def test_pruning_keeps_all_matches_when_keys_exceed_driver_limit(
    session, monkeypatch, key
):
    monkeypatch.setattr(skipping, "MAX_FETCHED", 50)
    stored_df = session.range(5000).selectExpr("id", f"IF(id = 0, NULL, {key}) AS key")
    matched_ids = {
        row_id
        for (row_id,) in rows(
            prune_by_keys(stored_df, stored_df.filter("id % 10 = 0"), "key"), "id"
        )
    }
    assert matched_ids >= set(range(0, 5000, 10)) and len(matched_ids) < 520


@pytest.mark.parametrize(
    "snapshot_id", ["id DIV 500", "xxhash64(id DIV 500)"], ids=["rising", "hashed"]
)
def test_bytes_read_to_append_hashed_ids_grow_sublinearly_with_table_size(
    session, bytes_read_by, monkeypatch, tmp_path, snapshot_id
):
    monkeypatch.setattr("snapflow.sources.table.MERGE_WIDTH", 2)

    def make_messages(start: int, end: int):
        return session.range(start, end, 1, 1).selectExpr(
            "xxhash64(id, 0) AS message_id", f"{snapshot_id} snapshot_id"
        )

    def measure_append(row_count: int) -> int:
        queue = Store(session, str(tmp_path)).table(
            f"queue{row_count}", IDS_SCHEMA, "message_id"
        )
        queue.append(make_messages(0, row_count // 2))
        queue.append(make_messages(row_count // 2, row_count))
        bytes_read = bytes_read_by(
            lambda: queue.append(make_messages(row_count - 1000, row_count + 1000))
        )
        assert queue.read().count() == row_count + 1000
        return bytes_read

    # The growth comes from the page index, capped at one full row group's index for each of the four snapshots.
    assert measure_append(1_000_000) < 3 * measure_append(20_000)


def test_bloom_filter_skips_unsorted_append(session, bytes_read_by, tmp_path):
    table = Store(session, str(tmp_path)).table(
        "ids", {"message_id": "BIGINT", "body": "STRING"}, "message_id"
    )
    table.append(
        session.range(0, 50_000, 1, 1).selectExpr(
            "xxhash64(id) AS message_id", "sha2(string(id), 256) body"
        )
    )
    absent_key_lookup = prune_by_keys(
        table.read(),
        session.range(-20, 0).selectExpr("xxhash64(id) message_id"),
        "message_id",
    )
    assert (
        bytes_read_by(absent_key_lookup.collect)
        < bytes_read_by(table.read().collect) / 5
    )


def test_retention_reads_only_expired_containers_and_handles_late_entries(
    session, bytes_read_by, tmp_path
):
    settings = Inputs(
        session,
        made_up.write_tables(tmp_path / "in", type_settings=[made_up.settings()]),
    ).type_settings
    store = Store(session, str(tmp_path / "store"))
    blobs = session.range(0, 200_000, 1, 20).selectExpr(
        "format_string('snap-boxes-20250301%02d', id DIV 10000) AS container",
        "md5(string(id)) AS blob_path",
        "1 AS shard_index",
        "pmod(hash(id), 1000000000) AS size_bytes",
    )
    store.blobs.append(store.blobs.entries.conform(blobs, fill=True))

    def measure_retention(**elapsed: int) -> int:
        return bytes_read_by(
            lambda: apply_incremental_retention(store, settings, made_up.at(**elapsed))
        )

    measure_retention(days=1)
    full_scan_bytes = bytes_read_by(
        store.blobs.read().groupBy("container").sum("size_bytes").collect
    )
    assert measure_retention(days=2) < full_scan_bytes / 20
    measure_retention(days=4, minutes=30)
    store.blobs.entries.receive(
        blobs.limit(1).withColumn("blob_path", blobs["container"])
    )
    measure_retention(days=4, minutes=40)
    removed = rows(store.removed_containers.read(), "container", "blob_count")
    assert removed == [("snap-boxes-2025030100", 1), ("snap-boxes-2025030100", 10_000)]
    assert store.blobs.read().count() == 190_000


def read_segment(run: Run, segment_index: int, total_segments: int) -> DataFrame:
    segment = run.inputs.spark.sql(
        f"SELECT 1L AS snapshot_id, {segment_index} AS segment_index, {total_segments} AS total_segments"
    )
    return parse_indexed(run, segment, lambda lines: lines)


def collect_line_texts(lines: DataFrame) -> list[str]:
    return [text for _, text in rows(lines, "line_id", "line_text")]


def test_key_cover_merges_ranges_across_small_gaps(spark):
    clustered_keys = spark.range(0, 4000, 2).union(spark.range(10**6, 10**6 + 4000, 2))
    cover = skipping.compute_key_cover(clustered_keys, "id")
    assert (cover.spans, cover.is_exact) == ([(0, 3998), (10**6, 10**6 + 3998)], False)


def test_bytes_read_are_proportional_to_segment_size(session, bytes_read_by, tmp_path):
    texts = [
        text
        for _, text in rows(
            session.range(200_000).selectExpr("id", "sha2(string(id), 512) AS text")
        )
    ]
    (tmp_path / "1.json").write_text("\n".join(texts))
    inputs = Inputs(session, str(tmp_path / "_tables"))
    import_snapshot_files(session, str(tmp_path), inputs.root)
    with Run(
        inputs, Store(session, str(tmp_path / "_store")), settings=session.range(0)
    ) as run:
        full_scan_bytes = bytes_read_by(
            lambda: index_snapshots(run, session.sql("SELECT 1L AS snapshot_id"))
        )
        results = []
        read_ratio = (
            bytes_read_by(lambda: results.append(read_segment(run, 42, 100)))
            / full_scan_bytes
        )
        assert collect_line_texts(*results) == texts[84_000:86_000]
    assert full_scan_bytes < 1.1 * sum(
        part.stat().st_size for part in tmp_path.rglob("_tables/**/part-*")
    )
    assert read_ratio < 0.03


def write_lines(lines: DataFrame, folder, **options: str) -> Inputs:
    lines.write.options(**options).parquet(f"{folder}/snapshot_lines.parquet")
    return Inputs(lines.sparkSession, str(folder))


def test_multiple_scans_of_scattered_segments_read_less_than_single_scan(
    session, bytes_read_by, monkeypatch, tmp_path
):
    total_segments, lines_per_segment = 8000, 256
    lines = session.range(0, total_segments * lines_per_segment, 1, 8).selectExpr(
        "id AS line_id", "1L AS snapshot_id", "md5(string(id)) AS line_text"
    )
    write_options = get_lookup_write_options("line_id", is_sorted=True) | {
        "parquet.page.row.count.limit": str(lines_per_segment)
    }
    inputs = write_lines(lines, tmp_path / "tables", **write_options)
    sampled_segments = session.range(0, total_segments, 20).selectExpr(
        "1L AS snapshot_id",
        "int(id) AS segment_index",
        f"{total_segments} AS total_segments",
    )
    with Run(
        inputs, Store(session, str(tmp_path / "store")), settings=session.range(0)
    ) as run:
        full_scan_bytes = bytes_read_by(lambda: index_snapshots(run, sampled_segments))
        results = []

        def read() -> None:
            results.append(
                parse_indexed(
                    run, sampled_segments, lambda lines: lines.select("line_id")
                )
            )

        read_ratio = bytes_read_by(read) / full_scan_bytes
        monkeypatch.setattr(skipping, "MAX_SCANS", 1)
        single_scan_read_ratio = bytes_read_by(read) / full_scan_bytes
        expected = [
            (line_id,)
            for line_id in range(total_segments * lines_per_segment)
            if line_id // lines_per_segment % 20 == 0
        ]
        assert rows(results[0]) == rows(results[1]) == expected
    # With pages this small, read-ahead and indexes roughly double the bytes read.
    assert read_ratio < single_scan_read_ratio / 4


@pytest.mark.parametrize(("max_places", "files_opened"), [(100, 3), (3, 3), (2, 10)])
def test_read_rows_at_locations_prunes_files_and_returns_no_duplicates(
    session, monkeypatch, tmp_path, max_places, files_opened
):
    monkeypatch.setattr(skipping, "MAX_PLACES", max_places)
    session.conf.set("spark.sql.files.minPartitionNum", "100")
    session.range(0, 1000, 1, 10).write.parquet(
        folder := str(tmp_path / "a name with 100% odd signs")
    )
    stored_df = with_data_file(session.read.parquet(folder))
    start_ids = [100, 104, 150, 190, 420, 470, 910]
    locations = stored_df.filter(stored_df["id"].isin(start_ids)).selectExpr(
        "data_file", "id AS first", "id + 5 AS last"
    )
    expected = sorted(
        {(start_id + offset,) for start_id in start_ids for offset in range(6)}
    )
    assert (
        read_rows_at_locations(stored_df, "id", locations).rdd.getNumPartitions()
        == files_opened
    )

    monkeypatch.setattr(skipping, "MAX_TERMS", 2)
    monkeypatch.setattr(skipping, "MAX_SCANS", 2)
    actual = rows(read_rows_at_locations(stored_df, "id", locations), "id")
    assert [row for row in actual if row in expected] == expected and len(actual) < 200
    assert read_rows_at_locations(stored_df, "id", locations.limit(0)).isEmpty()


def test_compaction_leaves_index_and_segment_unchanged(session, tmp_path):
    lines = session.range(1000).selectExpr(
        "id AS line_id", "1L AS snapshot_id", "lpad(id, 4, '0') AS line_text"
    )
    late_line = session.sql("SELECT 5000L, 1L, repeat('late', 1000)")
    store = Store(session, str(tmp_path / "store"))
    for name, layout in {
        "scattered": lines.repartition(5),
        "compacted": lines.union(late_line).coalesce(1),
    }.items():
        with Run(
            write_lines(layout, tmp_path / name), store, settings=session.range(0)
        ) as run:
            assert collect_line_texts(read_segment(run, 1, 4)) == [
                f"{number:04}" for number in range(250, 500)
            ]
    assert store.line_index.removed.read().isEmpty()


def test_redelivered_file_is_reindexed(spark, store, tmp_path):
    deliveries = [
        made_up.lines(1, "a", "b", "cut"),
        made_up.lines(1, "a", "b", "repaired", "c"),
    ]
    for number, lines in enumerate(deliveries):
        with Run(
            Inputs(
                spark,
                made_up.write_tables(tmp_path / str(number), snapshot_lines=lines),
            ),
            store,
        ) as run:
            assert collect_line_texts(read_segment(run, 0, 1)) == [
                line["line_text"] for line in lines
            ]
    assert rows(store.line_index.read(), "line_count", "file_bytes") == [(4, 15)]


def test_line_is_returned_once_with_duplicate_index_and_more_segments_than_bytes(
    spark, store, tmp_path
):
    inputs = Inputs(
        spark,
        made_up.write_tables(
            tmp_path / "in", snapshot_lines=made_up.lines(1, "a", "b")
        ),
    )
    with Run(inputs, store) as run:
        index = index_snapshots(run, inputs.snapshot_lines)
        store.line_index.append(index.withColumn("edition", index["edition"] + 1))
        assert collect_line_texts(read_segment(run, 2**30 - 1, 2**31 - 1)) == ["b"]
