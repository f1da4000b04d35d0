"""The fan-out from end to end: what it leaves on storage, also when it is run again or stopped on the way."""

from __future__ import annotations

import json
from functools import partial
from pathlib import Path

import pytest

from snapflow.jobs.fanout import fan_out
from snapflow.jobs.process_stage import audit_segments
from snapflow.jobs.run import Options
from snapflow.operators.messages import BODY_FORMATS, parse_messages
from snapflow.plans.release import Destination
from snapflow.sources.snapshot_files import import_snapshot_files
from snapflow.sources.store import Store
from snapflow.sources.table import Table
from tests import made_up
from tests.compare import rows, run_concurrently
from tests.made_up import GUID, at

NOW = at(days=1)
OPTIONS = Options(sidecars=Destination("account", "queue"))
WHOLE, HALF_BROKEN, WAITING, UNKNOWN = 1, 2, 3, 4

RAW_RESOURCE_ID = f"/accounts/A/Boxes/{GUID.replace('-', '').upper()}"
FULL_DOCUMENT = {
    "resource_id": RAW_RESOURCE_ID,
    "home_tenant": "t",
    "additional": {"origin": "scan"},
    "resource": {
        "id": f"({GUID})",
        "name": GUID.upper(),
        "zones": ["1"],
        "properties": {"size": {"gb": 4}},
    },
}

# The writes after which a run is stopped: the table, and which append to it.
CRASH_POINTS = [
    ("queues/await_copy", 1),
    ("ledgers/blobs", 1),
    ("ledgers/progress", 2),
    ("queues/derived", 1),
]


class Stopped(Exception):
    pass


def write_inputs(folder: Path) -> str:
    listed = {
        snapshot_id: made_up.blocks(snapshot_id, 3, 4, 5)
        for snapshot_id in (WHOLE, HALF_BROKEN, WAITING)
    }
    padded = {"resource_id": "/accounts/a/padded", "resource": {"name": "x" * 900}}
    # The cut-off line and the link that tries to leave the store are made up for the test.
    escaping = "https://files.example/..%2F..%2F..%2F..%2Fescape.json"
    return made_up.write_tables(
        folder,
        type_settings=[made_up.settings(partition_count=1)],
        notifications=[
            *[made_up.notification(11, WHOLE, utc_offset_min=-60)] * 2,
            made_up.notification(12, WHOLE),
            made_up.notification(21, HALF_BROKEN, data_uri=escaping),
            made_up.notification(31, WAITING),
            made_up.notification(41, UNKNOWN, resource_type="unknown"),
        ],
        source_blocks=[block for each in listed.values() for block in each],
        staged_blocks=made_up.staged(
            listed[WHOLE] * 2 + listed[HALF_BROKEN] + listed[WAITING][:2]
        ),
        snapshot_lines=[
            *made_up.lines(
                WHOLE,
                '{"resource_id":"/accounts/z/1"} {"resource_id":"/accounts/b/2"}',
                FULL_DOCUMENT,
                "",
                {"resource_id": GUID.upper()},
                {"is_builtin": True},
            ),
            *made_up.lines(HALF_BROKEN, padded, padded, '{"resource_id":"/cut'),
            *made_up.lines(WAITING, {"resource_id": "/accounts/a/late"}),
        ],
    )


def stored_files(output: Path) -> dict[str, list[dict]]:
    return {
        str(path.relative_to(output / "files")): [
            json.loads(line) for line in path.read_text().splitlines()
        ]
        for path in (output / "files").rglob("*")
        if path.is_file()
    }


def collect_store_tables(store: Store) -> list[list[tuple]]:
    tables = [
        store.progress,
        store.manifest,
        store.published,
        store.dead_letters,
        store.committed_blocks,
        store.blobs,
    ]
    tables += [store.queue(stage) for stage in BODY_FORMATS]
    return [
        rows(table.read().drop("run_id", "edition", "data_uri")) for table in tables
    ]


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory) -> dict:
    """The output folders of one plain run, of runs that were stopped and repeated, and of runs with later input."""
    root = tmp_path_factory.mktemp("fanout")
    countdowns, append = {}, Table.append

    def append_then_stop(table, new_rows):
        append(table, new_rows)
        countdowns[table.path] = countdowns.get(table.path, 0) - 1
        if countdowns[table.path] == 0:
            raise Stopped(table.path)

    def run(folder: Path) -> Path:
        fan_out(spark, str(folder / "in"), str(folder / "out"), NOW, OPTIONS)
        return folder / "out"

    def plain(folder: Path) -> Path:
        write_inputs(folder / "in")
        return run(folder)

    def stopped(folder: Path, table: str, appends: int) -> Path:
        countdowns[f"file:{folder}/out/{table}"] = appends
        with pytest.raises(Stopped):
            plain(folder)
        return run(folder)

    def late(folder: Path) -> tuple[dict, Path]:
        written_at = {
            path: path.stat().st_mtime_ns for path in plain(folder).rglob("data_*")
        }
        made_up.add_rows(
            folder / "in",
            staged_blocks=made_up.staged(made_up.blocks(WAITING, 3, 4, 5)[2:]),
        )
        return written_at, run(folder)

    def imported(folder: Path) -> Path:
        """Two snapshots arrive as files, a run apart. By the second run, the text of the first cannot be read."""
        made_up.add_rows(folder / "in", type_settings=[made_up.settings()])
        for snapshot_id in (1, 2):
            for part in (folder / "in/snapshot_lines.parquet").glob("*/part-*"):
                part.write_text("made unreadable for the test")
            drop = folder / f"drop{snapshot_id}"
            listed = made_up.blocks(snapshot_id, 1)
            drop.mkdir()
            (drop / f"{snapshot_id}.json").write_text(
                '{"is_builtin":true}\n' * 60 + "made-up broken line\n"
            )
            import_snapshot_files(spark, str(drop), str(folder / "in"))
            announced = [made_up.notification(snapshot_id, snapshot_id)]
            arrived = made_up.staged(listed)
            made_up.add_rows(
                folder / "in",
                notifications=announced,
                source_blocks=listed,
                staged_blocks=arrived,
            )
            run(folder)
        return folder / "out"

    work = {
        story.__name__: partial(story, root / story.__name__)
        for story in (imported, late, plain)
    }
    work |= {
        stop: partial(stopped, root / f"stop{n}", *stop)
        for n, stop in enumerate(CRASH_POINTS)
    }
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "append", append_then_stop)
        return run_concurrently(work)


@pytest.fixture(scope="module")
def output(outputs) -> Path:
    return outputs["plain"].result()


@pytest.fixture(scope="module")
def store(spark, output) -> Store:
    return Store(spark, str(output))


def test_files_hold_whole_documents_in_source_order_with_repaired_ids(output):
    home = f"snapshot={WHOLE}/snap-boxes-2025022823/file-1/0"
    repaired = {
        **FULL_DOCUMENT,
        "resource_id": f"/accounts/A/Boxes/{GUID}",
        "resource": {**FULL_DOCUMENT["resource"], "id": GUID},
    }
    destination = {"account_name": "account", "queue_name": "queue"}
    assert {
        path: content
        for path, content in stored_files(output).items()
        if path.startswith(home)
    } == {
        f"{home}/account/data_0.json": [
            {"resource_id": "/accounts/z/1"},
            {"resource_id": "/accounts/b/2"},
            repaired,
        ],
        f"{home}/builtin/data_0.json": [{"is_builtin": True}],
        f"{home}/account/data_0_meta.json": [
            {"group_no": 0, "delay_s": 0, **destination}
        ],
        f"{home}/builtin/data_0_meta.json": [
            {"group_no": 1, "delay_s": 4, **destination}
        ],
    }


def test_each_notification_links_to_its_file_inside_the_store(store, output):
    published = store.published.read().toArrow().to_pylist(maps_as_pydicts="strict")
    assert len(published) == 3
    for notification in published:
        file = Path(notification["data_uri"].removeprefix("file:")).resolve()
        assert file.is_relative_to(
            output.resolve() / "files" / f"snapshot={notification['snapshot_id']}"
        )
        assert notification["blob_size"] == file.stat().st_size
        assert (notification["expires_at"], notification["link_expires_at"]) == (
            at(days=3),
            at(days=8),
        )
        assert notification["scope_id"] == "/publishers/acme/feeds/1"
        assert notification["resource_home_tenant"] == "client"
        assert (notification["publisher"], notification["tags"]) == (
            "acme",
            {"env": "test", "empty": None},
        )


def test_failures_become_dead_letters_and_stay_unmarked(store):
    assert rows(store.dead_letters.read(), "snapshot_id", "message_type", "reason") == [
        (HALF_BROKEN, "process", "broken_line"),
        (UNKNOWN, "start_copy", "missing_config"),
    ]
    completed = store.progress.read().filter("marker = 'completed'")
    assert rows(completed, "snapshot_id", "segment_index") == [
        (WHOLE, 0),
        (HALF_BROKEN, 0),
    ]
    assert rows(store.not_ready.read(), "snapshot_id") == [(WAITING,)]


def test_reports_account_for_every_document(store):
    counts = rows(
        store.segment_counts.read(), "snapshot_id", "total", "invalid", "ingested"
    )
    assert counts == [(WHOLE, 5, 1, 4), (HALF_BROKEN, 2, 0, 2)]
    samples = rows(
        store.segment_counts.read(), "snapshot_id", "segment_index", "invalid_ids"
    )
    assert samples == [(WHOLE, 0, [GUID.upper()]), (HALF_BROKEN, 0, [])]
    assert rows(store.file_sizes.read()) == [
        (snapshot, "boxes", 3, 12) for snapshot in (WHOLE, HALF_BROKEN, WAITING)
    ]
    assert rows(audit_segments(store)) == [
        (WHOLE, 0, 2, 4, 2),
        (HALF_BROKEN, 0, 1, 2, 1),
    ]


def test_block_lists_are_committed_in_listing_order(store):
    committed = store.committed_blocks.read().filter(
        f"snapshot_id IN ({WHOLE}, {WAITING})"
    )
    assert rows(committed, "block_no", "block_name", "start_offset") == [
        (0, "b3", 0),
        (1, "b2", 3),
        (2, "b1", 7),
    ]


@pytest.mark.parametrize(
    "stage, count", [("block_copy", 6), ("await_copy", 3), ("process", 3)]
)
def test_queued_messages_pass_their_own_checks(store, stage, count):
    assert (
        rows(parse_messages(store.queue(stage).read(), stage), "problems")
        == [([],)] * count
    )


@pytest.mark.parametrize("stop", CRASH_POINTS, ids=str)
def test_a_stopped_run_is_finished_by_the_next_one(spark, outputs, output, store, stop):
    resumed = outputs[stop].result()
    assert stored_files(resumed) == stored_files(output)
    assert collect_store_tables(Store(spark, str(resumed))) == collect_store_tables(
        store
    )


def test_a_second_run_publishes_only_what_has_arrived_since(spark, outputs):
    written_at, output = outputs["late"].result()
    store = Store(spark, str(output))
    assert rows(store.published.read(), "snapshot_id") == [
        (WHOLE,),
        (WHOLE,),
        (HALF_BROKEN,),
        (WAITING,),
    ]
    assert store.dead_letters.read().count() == 2
    assert written_at == {path: path.stat().st_mtime_ns for path in written_at}


def test_a_second_run_does_not_read_text_that_is_finished_or_has_failed(spark, outputs):
    store = Store(spark, str(outputs["imported"].result()))
    assert rows(
        store.published.read(), "snapshot_id", "segment_index", "record_count"
    ) == [(1, 0, 31), (2, 0, 31)]
    assert rows(store.dead_letters.read(), "snapshot_id", "reason") == [
        (1, "broken_line"),
        (2, "broken_line"),
    ]
