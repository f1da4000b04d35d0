"""Tests for the orphan file sweep after interrupted segments are republished with a narrower allow-list."""

from __future__ import annotations

from pathlib import Path

import pytest

from snapflow.cli import main
from snapflow.jobs.leftovers import sweep
from snapflow.jobs.process_stage import (
    FILES,
    evaluate_segments,
    process_segments,
    publish_segments,
)
from snapflow.jobs.repairs import verify_published
from snapflow.jobs.run import Options, Run
from snapflow.plans.release import Destination
from snapflow.sources.folders import ScratchDir
from snapflow.sources.inputs import Inputs
from snapflow.sources.named_files import walk_files
from snapflow.sources.store import Store
from tests import made_up
from tests.compare import rows

RETAINED_DOCUMENT = {"resource_id": "/accounts/a/1", "home_tenant": "stays"}
DROPPED_DOCUMENT = {"resource_id": "/providers/2", "home_tenant": "leaves"}

NARROWED, ODDLY_NAMED, COLLIDING, COLLIDED, UNFINISHED = range(1, 6)
FOLDERS = {
    NARROWED: "file",
    ODDLY_NAMED: "../up",
    COLLIDING: "shared",
    COLLIDED: "shared",
}

# Synthetic files that mimic those left behind by interrupted runs, lost tasks and other programs.
SEGMENT_DIR = "snap-boxes-2025030100/file/0"
SEEDED_FILES = {
    f"snapshot={NARROWED}/{SEGMENT_DIR}/builtin/data_0.json": "never_announced",
    f"snapshot={NARROWED}/{SEGMENT_DIR}/account/.{'0' * 32}.partial": "partial",
    f"snapshot={UNFINISHED}/{SEGMENT_DIR}/account/data_0.json": "pending",
    f"snapshot={NARROWED}/{SEGMENT_DIR}/account/data_{2**40}.json": "foreign",
    "notes.txt": "foreign",
}


def list_file_stats(directory: Path) -> list[tuple]:
    entries = (
        (str(path.relative_to(directory)), path.stat())
        for path in directory.rglob("*")
        if path.is_file()
    )
    return sorted((path, stat.st_size, stat.st_mtime_ns) for path, stat in entries)


@pytest.fixture(scope="module")
def swept(spark, tmp_path_factory) -> tuple[Store, Path, list]:
    root = tmp_path_factory.mktemp("leftovers")
    documents = dict.fromkeys(FOLDERS, (RETAINED_DOCUMENT, DROPPED_DOCUMENT)) | {
        COLLIDED: ({**DROPPED_DOCUMENT, "home_tenant": "stays"},)
    }
    data_dir = made_up.write_tables(
        root / "in",
        type_settings=[made_up.settings()],
        stored_blobs=[made_up.blob()],
        queue_messages=[
            made_up.make_message(
                snapshot_id,
                "process",
                snapshot_id,
                made_up.make_segment_body(0, 1, partition_count=1, folder=folder),
            )
            for snapshot_id, folder in FOLDERS.items()
        ],
        snapshot_lines=[
            line
            for snapshot_id, docs in documents.items()
            for line in made_up.lines(snapshot_id, *docs)
        ],
    )
    inputs = Inputs(spark, data_dir)
    options = Options(sidecars=Destination("account", "queue"))
    store = Store.continuing(inputs, str(root / "out"), ["stored_blobs"])
    with Run(inputs, store, options=options) as run:
        publish_segments(run, evaluate_segments(run, inputs.queue_messages))
    narrowed_df = inputs.type_settings.selectExpr(
        "* EXCEPT (allowed_tenants)", "array('stays') AS allowed_tenants"
    )
    with Run(inputs, store, options=options, settings=narrowed_df) as run:
        process_segments(run, inputs.queue_messages)

    files_dir = root / "out" / FILES
    for path in SEEDED_FILES:
        (files_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (files_dir / path).write_text("{}\n")
    stats_before = list_file_stats(files_dir)
    main(["sweep", "--input", data_dir, "--output", store.root])
    return store, files_dir, stats_before


def test_sweep_classifies_every_file_without_modifying_any(swept):
    store, files_dir, stats_before = swept
    report_df = store.saved("reports/stored_files")
    assert (
        rows(report_df, "path", "size_bytes", "modified_ns")
        == stats_before
        == list_file_stats(files_dir)
    )

    def get_expected_state(path: str) -> str:
        is_withdrawn = "/tenant/" in path and not path.startswith(
            f"snapshot={COLLIDED}/"
        )
        return SEEDED_FILES.get(path, "withdrawn" if is_withdrawn else "announced")

    assert rows(report_df, "path", "file_state") == [
        (path, get_expected_state(path)) for path, *_ in stats_before
    ]
    assert rows(report_df.filter("is_leftover").groupBy("file_state").count()) == [
        ("never_announced", 1),
        ("partial", 1),
        ("withdrawn", 6),
    ]


def test_withdrawn_files_are_removed_from_listing_unless_another_snapshot_shares_the_entry(
    swept,
):
    store, _, _ = swept
    retained = [
        "../up/0/account",
        "file/0/account",
        "shared/0/account",
        "shared/0/tenant",
    ]
    expected = sorted(
        [
            "other",
            *(
                f"{folder}/data_0{suffix}.json"
                for folder in retained
                for suffix in ("", "_meta")
            ),
        ]
    )
    assert [path for (path,) in rows(store.blobs.read(), "blob_path")] == expected
    assert rows(verify_published(store), "file_state") == [("intact",)] * 4


def test_sweep_is_idempotent_and_skips_segments_under_repair(spark, swept):
    store, _, _ = swept
    blobs_before = rows(store.blobs.read())
    repair_sql = f"SELECT {NARROWED} AS snapshot_id, 0 AS segment_index, 1 AS edition, 1 AS source_message_id"
    store.open_repairs.append(spark.sql(repair_sql))
    assert set(
        rows(sweep(store).filter(f"snapshot_id = {NARROWED}"), "is_leftover")
    ) == {(False,)}
    store.open_repairs.remove(spark.sql(repair_sql))
    assert sweep(store).filter("is_leftover").count() == 8
    assert rows(store.blobs.read()) == blobs_before


def test_sweep_of_empty_store_returns_no_rows(store):
    assert rows(sweep(store)) == []


def test_walk_files_distributes_single_subtree_across_tasks(spark, tmp_path):
    for n in range(64):
        (tmp_path / f"only/{n}").mkdir(parents=True)
        (tmp_path / f"only/{n}/_05:30 ü%20").write_text("x" * n)
    with ScratchDir(spark) as scratch:
        files_df = walk_files(scratch, spark, str(tmp_path))
        assert rows(files_df) == list_file_stats(tmp_path)
        part_counts_df = (
            files_df.selectExpr("input_file_name() AS part").groupBy("part").count()
        )
        assert max(count for _, count in rows(part_counts_df)) < 32
