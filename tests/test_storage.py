"""Tests for table storage, scratch directories and explicitly named files."""

from __future__ import annotations

import hashlib
import io
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from snapflow.jobs.content import check_snapshot_files, stage_block_bytes
from snapflow.operators.keyed import BROADCAST_LIMIT_KEY
from snapflow.operators.lines import with_line_positions
from snapflow.sources import folders
from snapflow.sources.inputs import Inputs
from snapflow.sources.named_files import write_files, write_multipart_files
from snapflow.sources.snapshot_files import (
    fetch_segments,
    import_snapshot_files,
    read_snapshot_lines,
    find_segment_bounds,
    write_snapshot_files,
)
from tests import made_up
from tests.compare import (
    run_sql_with_views,
    assert_tables_equal,
    rows,
    run_concurrently,
)

KEY_VALUE_SCHEMA = {"key": "INT", "value": "STRING"}


@pytest.fixture
def pairs(spark):
    return lambda *records: spark.createDataFrame(
        list(records), "key INT, value STRING"
    ).coalesce(1)


def test_append_skips_existing_keys_including_null(store, pairs):
    table = store.table(
        "pairs", KEY_VALUE_SCHEMA, "key", inherited=pairs((0, "inherited"))
    )
    table.append(pairs((0, "late"), (1, "first"), (None, "first")))
    table.receive(pairs((1, "late"), (None, "late"), (2, "new"), (2, "new")))
    assert rows(table.read()) == [
        (None, "first"),
        (0, "inherited"),
        (1, "first"),
        (2, "new"),
    ]


def test_append_to_large_table_skips_existing_keys(spark, store):
    store.spark = session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_KEY, "0")
    table = store.table("ids", {"kind": "STRING", "id": "BIGINT"}, "kind", "id")
    table.append(
        session.sql(
            "FROM VALUES ('a', 1), ('a', 5), ('a', 9), ('a', NULL) AS t(kind, id)"
        )
    )
    table.append(
        session.sql(
            "FROM VALUES ('a', 5), ('b', 5), ('a', 6), ('a', 9), ('a', NULL) AS t(kind, id)"
        )
    )
    table.append(session.sql("FROM VALUES ('a', NULL), ('b', NULL) AS t(kind, id)"))
    table.append(table.read().limit(0))
    assert rows(table.read()) == [
        ("a", None),
        ("a", 1),
        ("a", 5),
        ("a", 6),
        ("a", 9),
        ("b", None),
        ("b", 5),
    ]
    assert folders.list_dir_names(session, table.path) == ["v00000000"]


def test_concurrent_appends_are_isolated_and_ignore_uncommitted_files(store, pairs):
    table = store.table("pairs", KEY_VALUE_SCHEMA, "key")
    pairs((1, "pending")).write.parquet(
        f"{table.folder()}/added-killed/_temporary/0/task_0"
    )
    for future in run_concurrently(
        {key: partial(table.append, pairs((key, "once"))) for key in range(6)}
    ).values():
        future.result()
    assert rows(table.read()) == [(key, "once") for key in range(6)]


def test_table_supports_self_overwrite_followed_by_append(store, pairs):
    table = store.table(
        "pairs", KEY_VALUE_SCHEMA, "key", inherited=pairs((0, "a"), (1, "b"))
    )
    table.replace(table.read().filter("key > 0"))
    table.append(pairs((0, "c")))
    table.replace(table.read().selectExpr("key", "upper(value) AS value"))
    assert rows(table.read()) == [(0, "C"), (1, "B")]


def test_compaction_limits_file_count_and_empty_appends_leave_no_files(
    spark, store, monkeypatch
):
    monkeypatch.setattr("snapflow.sources.table.MERGE_WIDTH", 3)
    table = store.table("pairs", KEY_VALUE_SCHEMA, "key")
    file_counts = []
    for key in [*range(10), 0, 9]:
        table.append(spark.sql(f"SELECT {key} AS key, 'once' AS value"))
        file_counts.append(len(table.read().inputFiles()))
    assert file_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2, 2, 2]
    assert len(folders.list_dir_names(spark, table.folder())) == 10

    # An append that another job commits late sorts among the appends that are already compacted.
    spark.sql("SELECT 10 AS key, 'once' AS value").write.parquet(
        f"{table.folder()}/added-0"
    )
    assert rows(table.read()) == [(key, "once") for key in range(11)]


def test_appended_since_returns_new_appends_including_late_commits(spark, store, pairs):
    table = store.table("pairs", KEY_VALUE_SCHEMA)
    table.append(pairs((1, "first")))
    _, cursor = table.appended_since("")
    table.append(pairs((2, "second")))
    appended_df, cursor = table.appended_since(cursor)
    assert (rows(appended_df, "key"), rows(table.appended_since(cursor)[0])) == (
        [(2,)],
        [],
    )
    pairs((0, "late")).write.parquet(f"{table.folder()}/added-0")
    assert (0, "late") in rows(table.appended_since(cursor)[0])


def test_failed_replace_leaves_table_unchanged(store, pairs):
    table = store.table("pairs", KEY_VALUE_SCHEMA, "key")
    assert table.read().isEmpty()
    table.replace(pairs((1, "kept")))
    with pytest.raises(PySparkException, match="stop here"):
        table.replace(
            table.read().selectExpr("key", "raise_error('stop here') AS value")
        )
    assert rows(table.read()) == [(1, "kept")]


def test_scratch_cleanup_removes_only_its_own_directory(spark, pairs, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(folders.CHECKPOINT_DIR, str(tmp_path))
    (tmp_path / "foreign").touch()
    with folders.ScratchDir(session) as scratch:
        assert rows(scratch.keep(pairs((1, "a")))) == [(1, "a")]
        assert len(list(tmp_path.iterdir())) == 2
    assert [path.name for path in tmp_path.iterdir()] == ["foreign"]


def test_cluster_without_checkpoint_dir_raises():
    cluster = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=folders.CHECKPOINT_DIR):
        folders.get_shared_root(cluster)


def test_write_files_concatenates_in_order_across_batches_and_overwrites(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    for count in (100, 40):
        chunks = session.range(count).selectExpr(
            "concat('a b/ü', id % 3, '.gz') AS path", "-id AS n", "id || ',' AS content"
        )
        empty_chunk = session.sql("SELECT 'empty' AS path, 0 AS n, '' AS content")
        written = rows(
            write_files(chunks.union(empty_chunk), f"file:{tmp_path}", ["n"])
        )

        expected = {
            f"a b/ü{k}.gz": "".join(f"{n}," for n in range(k, count, 3)[::-1]).encode()
            for k in range(3)
        }
        expected["empty"] = b""
        actual = {
            str(path.relative_to(tmp_path)): path.read_bytes()
            for path in tmp_path.rglob("*")
            if path.is_file()
        }
        assert actual == expected
        assert written == sorted(
            (path, len(data), hashlib.md5(data).hexdigest())
            for path, data in expected.items()
        )


def test_write_files_is_idempotent_on_task_retry(spark, tmp_path):
    def fail_first_attempt(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("lost on purpose")
            yield batch

    chunks = spark.range(9).selectExpr(
        "string(id % 3) AS path", "id", "string(id) AS content"
    )
    written = write_files(chunks, str(tmp_path), ["id"])
    assert rows(written.mapInArrow(fail_first_attempt, written.schema), "path") == [
        ("0",),
        ("1",),
        ("2",),
    ]
    assert {path.name: path.read_text() for path in tmp_path.iterdir()} == {
        "0": "036",
        "1": "147",
        "2": "258",
    }


def test_write_files_supports_non_local_file_system(spark):
    chunks = spark.range(3).selectExpr("'a/b' AS path", "id", "string(id) AS content")
    assert rows(write_files(chunks, "mock:///bucket", ["id"])) == [
        ("a/b", 3, hashlib.md5(b"012").hexdigest())
    ]


def test_multipart_write_concatenates_large_file_parts(spark, tmp_path, monkeypatch):
    locate = folders._locate
    concatenate = folders.ScratchDir.concatenate
    part_counts = []

    def locate_without_checksums(session, path):
        file_system, location = locate(session, path)
        return file_system.getRawFileSystem(), location

    def concatenate_spy(scratch, name):
        part_counts.append(
            len(folders.list_dir_names(spark, f"{scratch.folder}/{name}"))
        )
        return concatenate(scratch, name)

    # Hadoop's RawLocalFileSystem supports concat, so it stands in for HDFS.
    monkeypatch.setattr(folders, "_locate", locate_without_checksums)
    monkeypatch.setattr(folders.ScratchDir, "concatenate", concatenate_spy)
    large_file_chunks = spark.range(300).selectExpr(
        "'a/large' AS path", "format_string('%03d,', id)", "4 * id", "1200L"
    )
    chunks = large_file_chunks.union(spark.sql("SELECT 'small', 'x', 0L, 1L")).toDF(
        "path", "content", "start_byte", "file_bytes"
    )
    assert folders.supports_concat(spark, str(tmp_path))
    for _ in range(2):
        write_multipart_files(chunks, f"file:{tmp_path}", part_bytes=101)
    actual = {
        str(path.relative_to(tmp_path)): path.read_text()
        for path in tmp_path.rglob("*")
        if path.is_file()
    }
    assert actual == {
        "a/large": "".join(f"{number:03d}," for number in range(300)),
        "small": "x",
    }
    assert part_counts == [12, 12]


def test_concatenated_staged_blocks_match_source_file(spark, store, tmp_path):
    texts = ["ü" * 30_000, "", "short", "\U0001f642" * 9000]
    content = "".join(f"{text}\n" for text in texts).encode()
    source_blocks = made_up.blocks(1, 1, 0, 16_383, 50_001, len(content), 5)
    data_dir = made_up.write_tables(
        tmp_path, snapshot_lines=made_up.lines(1, *texts), source_blocks=source_blocks
    )
    inputs = Inputs(spark, data_dir)

    copied = rows(
        stage_block_bytes(store, inputs.snapshot_lines, inputs.source_blocks),
        "block_pos",
        "checksum",
    )

    staged = [
        (tmp_path / f"store/staging/1/{position}.block").read_bytes()
        for position, _ in copied
    ]
    assert b"".join(staged) == content
    assert [len(block) for block in staged] == [
        1,
        0,
        16_383,
        50_001,
        len(content) - 66_385,
        0,
    ]
    assert [checksum for _, checksum in copied] == [
        hashlib.md5(block).hexdigest() for block in staged
    ]


@pytest.fixture(scope="module")
def files_dir(spark, awkward_dir, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("files")
    (folder / "3.json").write_text("left over from an earlier, longer file\n" * 10_000)
    write_snapshot_files(Inputs(spark, awkward_dir).snapshot_lines, str(folder))
    return folder


def test_each_snapshot_is_written_as_one_file_with_exact_content(
    awkward_dir, files_dir
):
    contents_sql = "SELECT snapshot_id || '.json', string_agg(line_text || chr(10), '' ORDER BY line_id) FROM snapshot_lines"
    actual = {path.name: path.read_bytes().decode() for path in files_dir.iterdir()}
    assert actual == dict(
        rows(run_sql_with_views(awkward_dir, f"{contents_sql} GROUP BY snapshot_id"))
    )


@pytest.mark.parametrize("segment_bytes", [701, 2**27])
def test_file_stats_are_independent_of_segment_size(
    spark, awkward_dir, files_dir, store, segment_bytes
):
    store.spark = spark.newSession()
    store.spark.conf.set("spark.sql.files.maxPartitionBytes", str(segment_bytes))
    store.spark.conf.set("spark.sql.files.maxPartitionNum", "16")
    expected_sql = """
        SELECT snapshot_id, file_bytes, count(DISTINCT line_id) AS line_count,
               count(DISTINCT line_id) FILTER (NOT is_sound) AS broken_lines,
               count(j) AS document_count, count(*) FILTER (is_builtin) AS builtin_count
        FROM placed_lines LEFT JOIN line_pieces USING (line_id)
        LEFT JOIN line_documents USING (snapshot_id, line_id, doc_no) GROUP BY ALL"""
    assert_tables_equal(
        check_snapshot_files(store, str(files_dir)).toArrow(),
        run_sql_with_views(awkward_dir, expected_sql),
    )
    was_split = (
        not read_snapshot_lines(store.spark, str(files_dir))
        .filter("segment_start > 0")
        .isEmpty()
    )
    assert was_split == (segment_bytes == 701)


def test_import_preserves_line_order_and_supports_partition_pruning(
    spark, awkward_dir, files_dir, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "3001")
    session.conf.set("spark.sql.files.maxPartitionNum", "4")
    import_snapshot_files(session, str(files_dir), str(tmp_path))
    imported_df, source_df = (
        Inputs(spark, str(folder)).snapshot_lines for folder in (tmp_path, awkward_dir)
    )
    columns = ("snapshot_id", "line_no", "start_byte", "line_text")
    assert rows(with_line_positions(imported_df), *columns) == rows(
        with_line_positions(source_df), *columns
    )

    for part in (tmp_path / "snapshot_lines.parquet/snapshot_id=2").glob("part-*"):
        part.write_text("made unreadable for the test")
    requested_ids = spark.range(9).toDF("snapshot_id").filter("snapshot_id * 2 = 6")
    assert (
        len(rows(with_line_positions(imported_df, requested_ids)))
        == source_df.filter("snapshot_id = 3").count()
    )


def test_line_ids_are_unique_across_files_and_imports(spark, tmp_path):
    for batch_name, snapshot_ids in {"first": (1, 2, 3), "second": (3, 4)}.items():
        (tmp_path / batch_name).mkdir()
        for snapshot_id in snapshot_ids:
            (tmp_path / batch_name / f"{snapshot_id}.json").write_text("{}\n{}\n")
        import_snapshot_files(spark, str(tmp_path / batch_name), str(tmp_path))
    assert rows(
        Inputs(spark, str(tmp_path)).snapshot_lines.selectExpr(
            "count(*)", "count(DISTINCT line_id)"
        )
    ) == [(8, 8)]


def test_bom_is_ignored_only_at_start_of_file(store, tmp_path):
    (tmp_path / "1.json").write_text("\ufeff{}\n\ufeff{}\n", "utf-8")
    counts = check_snapshot_files(store, str(tmp_path))
    assert rows(
        counts, "file_bytes", "line_count", "broken_lines", "document_count"
    ) == [(12, 2, 1, 1)]


def test_fetch_segments_assigns_lines_by_start_offset(spark, tmp_path):
    (tmp_path / "1.json").write_bytes(b"a\r\n\n" + b"b" * 9995 + b"\nc\nunfinished")
    segment_rows = [(1, 0, 3), (1, 1, 3), (1, 2, 3), (1, 3, 3), (2, 0, 1)]
    segments = spark.createDataFrame(
        segment_rows, "snapshot_id BIGINT, segment_index INT, total_segments INT"
    )
    fetched_df = fetch_segments(segments, str(tmp_path), str(tmp_path / "out")).drop(
        "checksum"
    )
    empty = (None, 0, 0)
    assert rows(fetched_df) == [
        (1, 0, 0, 10_000, 3),
        (1, 1, *empty),
        (1, 2, 10_000, 12, 2),
        (1, 3, *empty),
        (2, 0, *empty),
    ]
    assert (tmp_path / "out/1/2.json").read_bytes() == b"c\nunfinished"


def test_find_segment_bounds_reads_only_near_boundaries():
    class ByteCountingFile(io.BytesIO):
        taken = 0

        def read(self, size):
            self.taken += size
            return super().read(size)

    file = ByteCountingFile(b"1234567\n" * 10**6)
    assert find_segment_bounds(file, 8 * 10**6, 1, 3) == (2_666_672, 5_333_336)
    assert file.taken < 10_000
