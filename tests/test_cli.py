"""Tests for the CLI, running stages individually against a shared store."""

from __future__ import annotations

from pathlib import Path

import pytest

from snapflow.cli import main
from snapflow.operators.messages import STAGES
from snapflow.sources.inputs import Inputs
from tests import made_up
from tests.compare import rows


@pytest.fixture
def command(spark, store, tmp_path):
    data_dir = made_up.write_tables(
        tmp_path / "in",
        type_settings=[made_up.settings()],
        setting_updates=[made_up.update(1, "segment_mb", "a:2")],
        stage_policies=[made_up.make_policy("start_copy")],
        notifications=[made_up.notification(1, 1)],
        delivery_attempts=[made_up.attempt(1, 2, "start_copy", "error")],
        source_blocks=made_up.blocks(1, 3, 4, 5),
        snapshot_lines=made_up.lines(1, {"is_builtin": True}),
    )
    return lambda *args: main([*args, "--input", data_dir, "--output", store.root])


def test_stages_pass_work_downstream_through_store(command, store):
    for stage in STAGES:
        command("stage", stage, "--now", "2025-03-02", "--segment-ttl", "77")
    assert rows(store.queue("process").read(), "ttl_s") == [(77,)]
    published = rows(store.published.read(), "scope_type", "record_count", "queued_at")
    assert published == [("builtin", 1, made_up.at(days=1))]

    command("audit")
    assert rows(store.saved("reports/audit")) == [(1, 0, 1, 1, 1)]

    ((data_uri,),) = rows(store.published.read(), "data_uri")
    Path(data_uri.removeprefix("file:")).write_text("made-up damage")
    command("repair-published")
    command("verify-published")
    assert rows(store.saved("reports/repairs")) == [(1, 0, 0, 1, "republished")]
    assert rows(store.saved("reports/verified_partitions"), "file_state") == [
        ("intact",)
    ]

    command("groom")
    assert store.blobs.read().isEmpty()


def test_file_with_incomplete_block_coverage_is_quarantined_and_not_verified(
    command, store
):
    command("commit-files")
    command("verify-files")
    assert rows(
        store.saved("failures/damaged_files"), "file_bytes", "source_bytes"
    ) == [(12, 21)]
    assert rows(store.saved("reports/verified_files")) == []


def test_stages_can_opt_into_updated_settings(command, store):
    for stage in STAGES[:3]:
        command("stage", stage, "--updated-settings")
    assert rows(store.set_aside.read(), "message_type", "reason") == [
        ("await_copy", "bad_config")
    ]


def test_dead_letter_is_replayed_as_new_notification(command, store, capsys):
    command("dead-letters")
    command("replay")
    assert "requeue" in capsys.readouterr().out
    replayed = rows(
        store.queue("start_copy").read(), "replay_of", "is_replayed", "data_uri"
    )
    assert replayed == [(1, True, made_up.notification(1, 1)["data_uri"])]


def test_files_are_checked_and_imported(spark, store, tmp_path):
    (tmp_path / "files").mkdir()
    (tmp_path / "files/7.json").write_text("{}{}\r\nmade-up broken line\n{}")
    main(["check-files", "--input", str(tmp_path / "files"), "--output", store.root])
    main(
        ["import-files", "--input", str(tmp_path / "files"), "--output", str(tmp_path)]
    )
    assert rows(
        store.saved("reports/snapshot_files"),
        "line_count",
        "broken_lines",
        "document_count",
    ) == [(3, 1, 3)]
    assert rows(
        store.saved("failures/broken_file_lines"), "snapshot_id", "broken_text"
    ) == [(7, "made-up broken line")]
    assert Inputs(spark, str(tmp_path)).snapshot_lines.count() == 3


def test_settings_are_reloaded(command, store):
    command("reload-settings")
    assert rows(store.saved("settings/in_force"), "resource_type", "setting_value") == [
        ("a", "2097152")
    ]


def test_named_query_writes_its_result(spark, command, store):
    command("query", "snapshot_file_sizes")
    assert rows(spark.read.parquet(store.root), "snapshot_id", "file_bytes") == [
        (1, 12)
    ]


def test_query_uses_now_option_as_current_time(spark, command, store):
    command("query", "queue_depths", "--now", "2025-03-01T00:01:30")
    assert rows(
        spark.read.parquet(store.root), "due", "poisoned", "longest_wait_us"
    ) == [(1, 0, 30_000_000)]


def test_unknown_query_is_rejected_with_valid_choices(command, capsys):
    with pytest.raises(SystemExit):
        command("query", "nonsense")
    assert "scope_partition_counts" in capsys.readouterr().err
