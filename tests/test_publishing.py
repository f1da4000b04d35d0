"""Test stage four and downstream jobs: unusual folder names, open segments, setting updates, loading and retention."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import pytest

from snapflow.jobs.consumer import load_published
from snapflow.jobs.process_stage import audit_segments, get_segment_stats
from snapflow.queries import stages
from snapflow.sources.store import Store
from tests import made_up
from tests.compare import rows, run_concurrently
from tests.made_up import GUID, TYPE, at

FOLDERS = ["_daily", "a:b", ".x/y=1 %41 [*]", "../../escape"]
PROPERTIES = '{"exact": 12345678901234567890.123456789, "huge":1e400}'
DOCUMENT = f'{{"is_builtin":true,"home_tenant":"t","resource":{{"id":"{GUID.upper()}","properties":{PROPERTIES}}}}}'
OLD = "snap-boxes-2025030100"
NEW = "snap-boxes-2025030900"


def make_segment_message(index: int, **overrides) -> dict:
    return made_up.make_message(
        index,
        "process",
        index,
        made_up.make_segment_body(0, 1, **overrides),
        enqueued_at=at(days=index),
    )


def publish_and_load(spark, folder: Path) -> dict:
    invalid_docs = [
        {"resource_id": f"{n}-{GUID.upper()}" if n else None} for n in range(130)
    ]
    data_dir = made_up.write_tables(
        folder / "in",
        type_settings=[made_up.settings()],
        stored_blobs=[made_up.blob()],
        queue_messages=[
            make_segment_message(n, folder=name) for n, name in enumerate(FOLDERS)
        ],
        snapshot_lines=[
            line
            for n in range(4)
            for line in made_up.lines(n, DOCUMENT * 2, *invalid_docs[: 130 * (n == 0)])
        ],
    )
    store = Store(spark, str(folder / "out"))
    paths = rows(
        stages.process_segments_job(spark, data_dir, output_dir=store.root),
        "snapshot_id",
        "file_path",
    )
    files = [
        folder / f"out/files/snapshot={snapshot_id}" / path
        for snapshot_id, path in paths
    ]

    def load_documents() -> list[tuple]:
        loaded_df = load_published(
            store, store.published.read().union(store.published.read())
        )
        return rows(
            loaded_df.select(
                "snapshot_id", "doc_no", "resource.id", "resource.properties"
            )
        )

    original_text = files[0].read_text()
    files[0].write_text(original_text[:-9])
    truncation_results = {
        "while_cut": load_documents(),
        "unloaded": rows(store.saved("failures/unloaded"), "snapshot_id"),
    }
    files[0].write_text(original_text)
    return truncation_results | {
        "loaded": load_documents(),
        "paths": paths,
        "files": files,
        "store": store,
    }


def publish_and_groom_twice(spark, folder: Path) -> tuple[list, list, Store]:
    stale_blob = made_up.blob(NEW, "file/0/builtin/data_0.json")
    data_dir = made_up.write_tables(
        folder / "in",
        type_settings=[made_up.settings()],
        stored_blobs=[made_up.blob(OLD), stale_blob],
        queue_messages=[
            make_segment_message(n, container=name, partition_count=1)
            for n, name in enumerate([OLD, NEW])
        ],
        snapshot_lines=made_up.lines(0, DOCUMENT)
        + made_up.lines(1, DOCUMENT, DOCUMENT),
    )
    store = Store(spark, str(folder / "out"))
    first_run, second_run = (
        rows(stages.publish_and_groom_job(spark, data_dir, output_dir=store.root))
        for _ in "12"
    )
    listed_blobs = rows(
        store.blobs.read().selectExpr(
            "substring_index(blob_path, '/', -1)", "size_bytes"
        )
    )
    post_expiry_run = rows(
        stages.publish_and_groom_job(spark, data_dir, at(days=40), store.root)
    )
    return [first_run, second_run, post_expiry_run], listed_blobs, store


def process_under_updates(spark, folder: Path) -> list[tuple]:
    data_dir = made_up.write_tables(
        folder,
        type_settings=[made_up.settings()],
        stored_blobs=[made_up.blob()],
        setting_updates=[
            made_up.update(1, "schema_version", f"{TYPE}:3.0", at(days=1)),
            made_up.update(1, "shard_index", f"{TYPE}:2", at(days=1)),
            made_up.update(
                2, "enabled_process", f"{TYPE}:false;{TYPE}:false", at(days=1)
            ),
            made_up.update(3, "allowed_tenants", f"{TYPE}:", at(days=2)),
            made_up.update(4, "process_spread_s", "other:5", at(days=3)),
            made_up.update(5, "enabled_process", "", at(days=4)),
        ],
        queue_messages=[make_segment_message(n) for n in range(5)],
        snapshot_lines=[line for n in range(5) for line in made_up.lines(n, DOCUMENT)],
    )
    return rows(
        stages.process_with_setting_updates_job(spark, data_dir).drop("snapshot_id")
    )


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory):
    scenarios = (publish_and_load, publish_and_groom_twice, process_under_updates)
    return run_concurrently(
        {
            scenario: partial(scenario, spark, tmp_path_factory.mktemp("publishing"))
            for scenario in scenarios
        }
    )


def test_returned_paths_exist_and_only_path_traversal_names_are_sanitized(runs):
    result = runs[publish_and_load].result()
    assert [path.startswith(f"{OLD}/{FOLDERS[n]}/") for n, path in result["paths"]] == [
        True,
        True,
        True,
        False,
    ]
    assert all(file.is_file() and ".." not in file.parts for file in result["files"])
    assert rows(audit_segments(result["store"])) == [(n, 0, 1, 2, 1) for n in range(4)]


def test_consumer_loads_each_document_once_unchanged_and_skips_corrupt_files(runs):
    result = runs[publish_and_load].result()
    assert result["loaded"] == [
        (n, doc_no, GUID, PROPERTIES) for n in range(4) for doc_no in (0, 1)
    ]
    assert (result["while_cut"], result["unloaded"]) == (result["loaded"][2:], [(0,)])


def test_segment_stats_count_all_invalid_documents_and_list_first_100_ids(runs):
    first, second, *_ = rows(
        get_segment_stats(runs[publish_and_load].result()["store"])
    )
    assert first == (
        0,
        0,
        TYPE,
        132,
        0,
        130,
        2,
        [None, *(f"{n}-{GUID.upper()}" for n in range(1, 100))],
    )
    assert second == (1, 0, TYPE, 2, 0, 0, 2, [])


def test_published_files_are_listed_and_deleted_with_their_container(runs):
    (first_run, second_run, _), listed_blobs, store = runs[
        publish_and_groom_twice
    ].result()
    assert first_run == [(1, OLD, "removed", 1, 3, 0, 0), (1, NEW, "kept", 1, 2, 2, 2)]
    assert second_run == [(1, NEW, "kept", 0, 2, 2, 2)]
    stored_files = sorted(
        (path.name, path.stat().st_size)
        for path in Path(store.root.removeprefix("file:")).rglob("data_*")
    )
    assert listed_blobs == stored_files


def test_removed_container_counts_include_documents_from_earlier_runs(runs):
    (*_, post_expiry_run), _, _ = runs[publish_and_groom_twice].result()
    assert post_expiry_run == [(1, NEW, "removed", 0, 2, 0, 2)]


def test_messages_use_settings_as_of_enqueue_time(runs):
    assert runs[process_under_updates].result() == [
        (0, "completed", "v5", 1, 1, 0),
        (1, "completed", "v3", 1, 1, 0),
        (2, "completed", "v3", 0, 0, None),
        (3, "failed", None, None, None, None),
        (4, "bad_config", None, None, None, None),
    ]
