"""Test job idempotency and side outputs by running each job twice against the same store."""

from __future__ import annotations

import json
import uuid
from collections import Counter
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import pyarrow as pa
import pytest

from snapflow.jobs.groups import write_groups
from snapflow.operators.messages import STAGES
from snapflow.queries.catalog import discover_queries
from snapflow.queries.records import write_partition_sidecars
from snapflow.sources.inputs import Inputs
from snapflow.sources.schemas import DOCUMENT_V3, DOCUMENT_V5, RESOURCE, Schema
from snapflow.sources.store import Store
from tests import made_up
from tests.compare import (
    run_sql_with_views,
    assert_tables_equal,
    rows,
    run_concurrently,
)

SAME_ON_RERUN = [
    "start_copy_job",
    "await_copy_job",
    "process_segments_job",
    "dead_letter_messages_job",
    "reload_settings_job",
    "compact_progress_ledger",
    "upsert_current_resources",
    "derive_partition_notifications",
    "write_partition_sidecars",
    "notification_intake",
    "validate_stage_messages",
    "route_storage_shards",
    "conform_record_versions",
]
DIFFERENT_ON_RERUN = ["block_copy_job", "groom_snapshots_job", "replay_dead_letters"]


@dataclass
class RerunResult:
    first: pa.Table
    second: pa.Table
    store: Store


@pytest.fixture(scope="module")
def twice(spark, awkward_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("reruns")

    def run_twice(name: str) -> RerunResult:
        first, second = (
            discover_queries()[name](
                spark, awkward_dir, output_dir=str(root / name)
            ).toArrow()
            for _ in "12"
        )
        return RerunResult(first, second, Store(spark, str(root / name)))

    futures = run_concurrently(
        {name: partial(run_twice, name) for name in SAME_ON_RERUN + DIFFERENT_ON_RERUN}
    )
    return lambda name: futures[name].result()


def count_values(table: pa.Table, column: str) -> Counter:
    return Counter(table[column].to_pylist())


@pytest.mark.parametrize("name", SAME_ON_RERUN)
def test_rerun_returns_same_result(twice, name):
    assert_tables_equal(twice(name).second, twice(name).first)


def test_block_copy_rerun_preserves_keys_and_sizes(twice):
    result = twice("block_copy_job")
    assert_tables_equal(
        result.second.drop("merge_action"), result.first.drop("merge_action")
    )
    assert "inserted" in count_values(
        result.first, "merge_action"
    ).keys() - count_values(result.second, "merge_action")
    assert set(rows(result.store.set_aside.read(), "reason")) == {
        ("invalid",),
        ("bad_config",),
    }


def test_grooming_rerun_removes_nothing(twice):
    result = twice("groom_snapshots_job")
    assert rows(result.second) == [
        row for row in rows(result.first) if "removed" not in row
    ]
    assert (
        result.store.removed_containers.read().count()
        == count_values(result.first, "verdict")["removed"]
        > 0
    )


def test_dead_letter_replay_rerun_requeues_nothing(twice):
    result = twice("replay_dead_letters")
    expected_requeued = [
        row[1:]
        for row in rows(result.first, "decision", "message_type", "message_id")
        if row[0] == "requeue"
    ]
    requeued = sorted(
        (stage, *row)
        for stage in STAGES
        for row in rows(result.store.queue(stage).read(), "replay_of")
    )
    assert requeued == expected_requeued and {stage for stage, _ in requeued} == set(
        STAGES
    )
    assert "requeue" not in count_values(result.second, "decision")


def test_only_failed_notifications_are_quarantined(twice):
    intake = twice("notification_intake")
    non_failure_outcomes = ("accepted", "duplicate", "disabled", "already_queued")
    failures = [
        row
        for row in rows(intake.first, "message_id", "outcome")
        if row[1] not in non_failure_outcomes
    ]
    assert (
        rows(intake.store.saved("failures/notifications"), "message_id", "outcome")
        == failures
    )
    assert (
        rows(twice("start_copy_job").store.set_aside.read(), "message_id", "reason")
        == failures
    )


def test_not_ready_messages_are_stored_separately_from_failures(twice):
    store = twice("await_copy_job").store
    not_ready_ids, failed_ids = (
        set(rows(table.read(), "message_id"))
        for table in (store.not_ready, store.set_aside)
    )
    assert not_ready_ids and failed_ids and not not_ready_ids & failed_ids


def test_empty_file_without_segments_gets_progress_marker(twice):
    store = twice("await_copy_job").store
    files_df = store.committed_files.read()
    markers_df = store.progress.read().filter(
        "marker = 'segments_queued' AND run_id IS NOT NULL"
    )
    assert rows(markers_df, "snapshot_id") == rows(files_df, "snapshot_id")
    assert not files_df.filter("total_segments = 0").isEmpty()


def test_every_valid_segment_gets_progress_marker_even_if_empty(twice, awkward_dir):
    store = twice("process_segments_job").store
    markers_df = store.progress.read().filter("run_id IS NOT NULL")
    valid_segments = run_sql_with_views(
        awkward_dir, "SELECT snapshot_id, segment_index FROM processed_segments"
    )
    assert rows(markers_df, "snapshot_id", "segment_index") == rows(valid_segments)
    assert not store.segment_counts.read().filter("total = 0").isEmpty()


def repaired(resource_id: str) -> str:
    prefix, separator, suffix = resource_id.rpartition("/")
    try:
        guid = uuid.UUID(suffix.strip().strip("()"))
    except ValueError:
        return resource_id
    accepted_formats = (guid.hex, str(guid), f"{{{guid}}}", f"({guid})")
    return (
        f"{prefix}{separator}{guid}"
        if suffix.strip().lower() in accepted_formats
        else resource_id
    )


def as_published(given: dict, fields: Schema) -> dict:
    """Return the expected published document: its non-null schema fields, with both IDs normalized."""
    transforms = {
        "resource_id": repaired,
        "id": repaired,
        "resource": partial(as_published, fields=RESOURCE),
    }
    non_null_fields = {
        name: given[name] for name in fields if given.get(name) is not None
    }
    return {
        name: transforms[name](value) if name in transforms else value
        for name, value in non_null_fields.items()
    }


def test_stored_files_contain_exactly_the_expected_documents_in_source_order(
    twice, awkward_dir
):
    source_docs_sql = """
        SELECT snapshot_id, segment_index, scope_hash * p.partition_count // 4294967296, scope_type,
               schema_version, list(d.j::VARCHAR ORDER BY line_id, doc_no)
        FROM processed_segments p JOIN queued_segment_lines USING (snapshot_id, segment_index)
        JOIN scoped_documents d USING (snapshot_id, line_id)
        JOIN guarded_segments USING (snapshot_id, segment_index) JOIN type_settings ON resource_type = type_key
        WHERE outcome = 'process' AND scope_type IS NOT NULL
          AND (p.allowed_tenants IS NULL OR list_contains([lower(t) FOR t IN p.allowed_tenants], lower(home_tenant)))
        GROUP BY ALL"""
    manifest_df = twice("process_segments_job").store.manifest.read()
    files = rows(
        manifest_df,
        "snapshot_id",
        "segment_index",
        "partition_id",
        "scope_type",
        "data_uri",
    )
    for (*file_key, uri), (*expected_key, version, source_docs) in zip(
        files, rows(run_sql_with_views(awkward_dir, source_docs_sql)), strict=True
    ):
        stored_docs = [
            json.loads(line)
            for line in Path(uri.removeprefix("file:")).read_bytes().splitlines()
        ]
        fields = DOCUMENT_V5 if version == "5.0" else DOCUMENT_V3
        assert (file_key, stored_docs) == (
            expected_key,
            [as_published(json.loads(doc), fields) for doc in source_docs],
        )


@pytest.mark.parametrize(
    "name, table, expected",
    [
        (
            "dead_letter_messages_job",
            "reports/failures",
            """SELECT message_type AS stage, dimension, dimension_ts, count(*) AS failures
               FROM failed_messages WHERE NOT is_notification GROUP BY ALL""",
        ),
        (
            "reload_settings_job",
            "settings/rejected",
            "SELECT update_id, setting, entry_no, fault FROM setting_entries WHERE fault IS NOT NULL",
        ),
        (
            "validate_stage_messages",
            "failures/invalid_messages",
            "SELECT message_id, body, problems FROM checked_messages WHERE NOT is_valid",
        ),
        (
            "derive_partition_notifications",
            "failures/unannounced",
            "SELECT snapshot_id FROM record_groups EXCEPT SELECT snapshot_id FROM paced_groups",
        ),
        (
            "conform_record_versions",
            "failures/unversioned",
            """SELECT snapshot_id FROM snapshot_lines EXCEPT SELECT snapshot_id FROM first_notifications
               JOIN type_settings s ON s.resource_type = type_key WHERE schema_version IS NOT NULL""",
        ),
        (
            "route_storage_shards",
            "failures/unroutable",
            """SELECT message_id FROM (SELECT message_id, type_key FROM distinct_notifications
                                       UNION ALL SELECT message_id, type_key FROM checked_messages WHERE is_valid)
               ANTI JOIN type_settings ON resource_type = type_key AND shard_index BETWEEN 0 AND 3""",
        ),
    ],
    ids=lambda value: value if "/" in value else "",
)
def test_report_and_quarantine_tables_match_reference_sql(
    twice, awkward_dir, name, table, expected
):
    expected = run_sql_with_views(awkward_dir, expected)
    assert expected.num_rows > 0
    assert_tables_equal(
        twice(name).store.saved(table).toArrow().select(expected.column_names), expected
    )


def test_no_sidecars_are_written_when_disabled(spark, awkward_dir, tmp_path):
    assert write_partition_sidecars(spark, awkward_dir, None, str(tmp_path)).isEmpty()
    assert not any(path.is_file() for path in tmp_path.rglob("*"))


def test_large_group_is_written_as_ordered_part_files_and_overwritten_in_isolation(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    resource = {"id": made_up.GUID.upper(), "kind": "kept", "properties": "{}"}
    common_fields = {
        "resource_type": made_up.TYPE,
        "resource_id": "/accounts/hot/x",
        "resource": resource,
    }
    records = [
        {"record_id": n, "snapshot_id": 1 if n else 2, **common_fields}
        for n in reversed(range(2000))
    ]
    data_dir = made_up.write_tables(
        tmp_path, resource_records=records, type_settings=[made_up.settings()]
    )
    inputs = Inputs(session, data_dir)
    store = Store(session, str(tmp_path / "store"))

    def write_and_read_groups(condition: str) -> dict[int, list[list[dict]]]:
        manifest_df = write_groups(
            store,
            inputs.resource_records.filter(condition),
            inputs.type_settings,
            made_up.START,
        )
        groups = {}
        for snapshot_id, path, size in rows(
            manifest_df, "snapshot_id", "data_path", "size_bytes"
        ):
            parts = [
                part.read_bytes()
                for part in sorted(Path(tmp_path, "store", path).glob("part-*"))
            ]
            assert size == sum(map(len, parts))
            groups[snapshot_id] = [
                [json.loads(line) for line in part.splitlines()] for part in parts
            ]
        return groups

    before = write_and_read_groups("true")
    assert len(before[1]) > 1
    assert [record["record_id"] for part in before[1] for record in part] == list(
        range(1, 2000)
    )
    assert before[2] == [
        [
            {
                "record_id": 0,
                **common_fields,
                "resource": {**resource, "id": made_up.GUID},
            }
        ]
    ]

    after = write_and_read_groups("record_id = 7")
    assert [record["record_id"] for part in after[1] for record in part] == [7]
    assert after[2] == before[2]

    [other_group_dir] = (tmp_path / "store/groups/snapshot_id=2").glob("*/*")
    (other_group_dir / "unreadable.json.gz").write_text(
        "made up for the test, to fail any job that opens it"
    )
    assert write_and_read_groups("record_id = 7") == after
