"""Tests that a segment interrupted at any write and reprocessed with a narrower allow-list is replaced atomically."""

from __future__ import annotations

import hashlib
from functools import partial
from pathlib import Path

import pytest
from pyspark import TaskContext

from snapflow.jobs import process_stage
from snapflow.jobs.consumer import load_published
from snapflow.jobs.process_stage import (
    evaluate_segments,
    process_segments,
    get_publication_changes,
    publish_segments,
)
from snapflow.jobs.run import Run
from snapflow.sources import file_sink
from snapflow.sources.file_sink import publish_files
from snapflow.sources.inputs import Inputs
from snapflow.sources.store import Store
from snapflow.sources.table import Table
from tests import made_up
from tests.compare import rows, run_concurrently

DOCUMENTS = [
    {"resource_id": "/accounts/a/1", "home_tenant": "stays"},
    {"resource_id": "/accounts/a/2", "home_tenant": "leaves"},
    {"resource_id": "/providers/3", "home_tenant": "leaves"},
    {"is_builtin": True, "home_tenant": "joins"},
]

# Writes after which a crash is injected into the run that replaces the first edition.
CRASH_POINTS = ["queues/withdrawn", "files", "queues/derived"]


class SimulatedCrash(Exception):
    pass


def find_mismatched_uris(store: Store) -> list[str]:
    """Return the URIs of active notifications whose record count, size or checksum does not match the file."""

    def compute_file_stats(data_uri: str) -> list:
        content = Path(data_uri.removeprefix("file:")).read_bytes()
        return [content.count(b"\n"), len(content), hashlib.md5(content).hexdigest()]

    published = rows(
        store.published.read(), "data_uri", "record_count", "blob_size", "checksum"
    )
    return [
        data_uri
        for data_uri, *stats in published
        if stats != compute_file_stats(data_uri)
    ]


@pytest.fixture(scope="module")
def stories(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("editions")
    crash_paths = set()
    original_append = Table.append
    data_dir = made_up.write_tables(
        root / "in",
        type_settings=[made_up.settings()],
        stored_blobs=[made_up.blob()],
        queue_messages=[
            made_up.make_message(
                1, "process", 1, made_up.make_segment_body(0, 1, partition_count=1)
            )
        ],
        snapshot_lines=made_up.lines(1, *DOCUMENTS),
    )
    inputs = Inputs(spark, data_dir)

    def maybe_crash(path: str) -> None:
        if path in crash_paths:
            crash_paths.remove(path)
            raise SimulatedCrash(path)

    def append_then_crash(table, df):
        original_append(table, df)
        maybe_crash(table.path)

    def publish_then_crash(records_df, store_root, *args):
        manifest_df = publish_files(records_df, store_root, *args)
        maybe_crash(f"{store_root}/files")
        return manifest_df

    def make_run(store: Store, tenant: str) -> Run:
        allow_list_expr = f"array('stays', '{tenant}') AS allowed_tenants"
        return Run(
            inputs,
            store,
            settings=inputs.type_settings.selectExpr(
                "* EXCEPT (allowed_tenants)", allow_list_expr
            ),
        )

    def run_scenario(crash_point: str) -> tuple[Store, list]:
        store = Store.continuing(
            inputs, str(root / crash_point.replace("/", "-")), ["stored_blobs"]
        )
        with make_run(store, "leaves") as run:
            publish_segments(run, evaluate_segments(run, inputs.queue_messages))
        if crash_point == CRASH_POINTS[0]:
            load_published(store, store.published.read())
        crash_paths.add(store.path(crash_point))
        with pytest.raises(SimulatedCrash), make_run(store, "joins") as run:
            process_segments(run, inputs.queue_messages)
        mismatches_after_crash = find_mismatched_uris(store)
        with make_run(store, "joins") as run:
            process_segments(run, inputs.queue_messages)
        return store, mismatches_after_crash

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "append", append_then_crash)
        patch.setattr(process_stage, "publish_files", publish_then_crash)
        return run_concurrently(
            {
                crash_point: partial(run_scenario, crash_point)
                for crash_point in CRASH_POINTS
            }
        )


@pytest.mark.parametrize("stop", CRASH_POINTS)
def test_active_notifications_match_their_files_after_crash_and_recovery(stories, stop):
    store, mismatches_after_crash = stories[stop].result()
    assert mismatches_after_crash == find_mismatched_uris(store) == []
    assert rows(store.manifest.read(), "scope_type", "record_count") == [
        ("account", 1),
        ("builtin", 1),
    ]
    assert rows(store.segment_counts.read(), "total", "filtered", "ingested") == [
        (4, 2, 2)
    ]
    assert rows(store.progress.read(), "marker") == [("completed",)]


def test_reports_changes_between_editions(stories):
    store, _ = stories[CRASH_POINTS[0]].result()
    assert [change[3:] for change in rows(get_publication_changes(store))] == [
        ("account", "replaced", 2, 1, 1, 0, 1, 1),
        ("builtin", "added", 0, 1, 1, 4, 1, 1),
        ("tenant", "withdrawn", 1, 0, None, None, None, None),
    ]


def test_consumer_replaces_loaded_documents_despite_redelivered_stale_notifications(
    stories,
):
    store, _ = stories[CRASH_POINTS[0]].result()
    loaded_df = load_published(store, store.published.entries.read())
    assert rows(loaded_df, "home_tenant") == [("joins",), ("stays",)]


def test_manifest_includes_only_successful_task_attempt(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost on purpose")

    records_df = session.range(9).selectExpr(
        "string(id % 2) AS path", "id", "string(id) AS content", "id AS label"
    )
    with pytest.MonkeyPatch.context() as patch:
        sorted_df = file_sink.by_file(records_df, ["id"], "label")
        patch.setattr(
            file_sink,
            "by_file",
            lambda *_: sorted_df.mapInArrow(fail_first_attempt, sorted_df.schema),
        )
        manifest_df = publish_files(
            records_df, str(tmp_path), ["id"], str(tmp_path / "manifest")
        )
    assert rows(manifest_df, "path", "record_count", "first", "last") == [
        ("0", 5, 0, 8),
        ("1", 4, 1, 7),
    ]
    assert (tmp_path / "0").read_text() == "02468"
