"""Test that missing or altered published files are detected and their segments republished. Corruption is simulated."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import pytest

from snapflow.jobs.consumer import load_published
from snapflow.jobs.grooming import groom
from snapflow.jobs.process_stage import process_segments
from snapflow.jobs.repairs import repair_published, verify_published
from snapflow.jobs.run import Run
from snapflow.operators.keyed import BROADCAST_LIMIT_KEY
from snapflow.sources.inputs import Inputs
from snapflow.sources.store import Store
from snapflow.sources.table import Table
from tests import made_up
from tests.compare import rows, run_concurrently

# The two lines have equal length, so each becomes a segment with one account file and one tenant file.
LINES = [
    f'{{"resource_id": "/accounts/a/{n}", "home_tenant": "t"}} {{"resource_id": "/providers/{n}", "home_tenant": "t"}}'
    for n in range(2)
]

# A crash is injected after the repair writes to one of these tables.
CRASH_POINTS = ["ledgers/repairs", "queues/withdrawn", "queues/derived"]


class SimulatedCrash(Exception):
    pass


class PublishedStore:
    """A store with both segments published by messages 2 and 3. Message 1 would split the file differently."""

    def __init__(self, spark, folder: Path):
        splits = {1: (0, 1), 2: (0, 2), 3: (1, 2)}
        bodies = {
            message_id: made_up.make_segment_body(*split, partition_count=1)
            for message_id, split in splits.items()
        }
        data_dir = made_up.write_tables(
            folder / "in",
            type_settings=[made_up.settings()],
            stored_blobs=[made_up.blob()],
            queue_messages=[
                made_up.make_message(message_id, "process", 1, body)
                for message_id, body in bodies.items()
            ]
            * 2,
            snapshot_lines=made_up.lines(1, *LINES),
        )
        self.inputs = Inputs(spark, data_dir)
        self.store = Store.continuing(
            self.inputs, str(folder / "out"), ["stored_blobs", "progress_markers"]
        )
        with Run(self.inputs, self.store) as run:
            process_segments(run, self.inputs.queue_messages.filter("message_id > 1"))
        manifest_rows = rows(
            self.store.manifest.read(), "segment_index", "scope_type", "data_uri"
        )
        self.files = {
            (segment, scope): Path(uri.removeprefix("file:"))
            for segment, scope, uri in manifest_rows
        }
        self.first_contents = self.contents()

    def contents(self) -> list[bytes]:
        return [file.read_bytes() for file in self.files.values()]

    def states(self, snapshots_df=None) -> list[str]:
        file_states = rows(
            verify_published(self.store, snapshots_df),
            "segment_index",
            "scope_type",
            "file_state",
        )
        return [state for *_, state in file_states]

    def repair(self, message_filter: str = "true") -> list[tuple]:
        with Run(self.inputs, self.store) as run:
            return rows(
                repair_published(run, self.inputs.queue_messages.filter(message_filter))
            )


def test_repair_republishes_only_corrupt_segment_and_consumer_loads_each_record_once(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_KEY, "-1")
    published = PublishedStore(session, tmp_path)
    store = published.store
    altered_file = published.files[0, "tenant"]
    published.files[0, "account"].unlink()
    altered_file.write_bytes(
        altered_file.read_bytes().replace(b"providers/0", b"providers/7")
    )
    assert published.states() == ["missing", "altered", "intact", "intact"]
    assert published.states(session.sql("SELECT 2L AS snapshot_id")) == []
    load_published(store, store.published.read())

    assert published.repair() == [(1, 0, 1, 1, "republished")]
    assert published.contents() == published.first_contents
    assert rows(store.withdrawn.read(), "segment_index") == [(0,)]
    loaded_ids = rows(load_published(store, store.published.read()), "resource_id")
    assert loaded_ids == [
        ("/accounts/a/0",),
        ("/accounts/a/1",),
        ("/providers/0",),
        ("/providers/1",),
    ]
    assert published.repair() == []


def test_repair_resumes_after_crash_at_any_write(spark, tmp_path, monkeypatch):
    crash_paths, original_append = set(), Table.append

    def append_then_crash(table, df):
        original_append(table, df)
        if table.path in crash_paths:
            crash_paths.remove(table.path)
            raise SimulatedCrash(table.path)

    def run_scenario(crash_point: str) -> None:
        published = PublishedStore(spark, tmp_path / crash_point)
        published.files[0, "account"].write_bytes(b"")
        crash_paths.add(published.store.path(crash_point))
        with pytest.raises(SimulatedCrash):
            published.repair()
        assert published.repair() == [
            (1, 0, 0, int(crash_point == CRASH_POINTS[0]), "republished")
        ]
        assert published.states() == ["intact"] * 4
        assert published.contents() == published.first_contents
        assert published.store.open_repairs.read().isEmpty()

    monkeypatch.setattr(Table, "append", append_then_crash)
    for future in run_concurrently(
        {
            crash_point: partial(run_scenario, crash_point)
            for crash_point in CRASH_POINTS
        }
    ).values():
        future.result()


def test_nothing_is_withdrawn_without_message_or_source_or_after_manual_stop_or_expiry(
    spark, tmp_path
):
    published = PublishedStore(spark, tmp_path)
    published.files[1, "tenant"].unlink()
    assert published.repair("message_id != 3") == [(1, 1, 1, 0, "message_gone")]

    inputs_without_lines = Inputs(
        spark,
        made_up.write_tables(tmp_path / "emptied", type_settings=[made_up.settings()]),
    )
    with Run(inputs_without_lines, published.store) as run:
        assert rows(repair_published(run, published.inputs.queue_messages)) == [
            (1, 1, 1, 0, "source_changed")
        ]

    completed_marker = {
        "snapshot_id": 1,
        "marker": "completed",
        "done_at": made_up.START,
    }
    made_up.add_rows(published.inputs.root, progress_markers=[completed_marker])
    assert published.repair() == [(1, 1, 1, 0, "snapshot_done")]

    groom(published.store, published.inputs.type_settings, made_up.at(days=30))
    assert published.states() == []
    assert published.store.withdrawn.read().isEmpty()
