"""Tests for event-time streams (stalled copies and hourly windows), with in-order input and a restart per batch."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from snapflow.queries.streams import stream_close_hours, stream_stalled_copies
from snapflow.sources.store import Store
from snapflow.sources.table import Table
from snapflow.streaming.hours import HourlyWindowFinalizer
from snapflow.streaming.monitoring import BatchLog
from tests import made_up
from tests.compare import rows, run_concurrently
from tests.made_up import at, marker

STALLS, JUST_IN_TIME, COPIED_BY_HAND, QUEUED_LATER, QUEUED_UNSEEN = SNAPSHOTS = range(5)


def state_rows(log: BatchLog, stream: str) -> int:
    return rows(log.read().filter(f"stream = '{stream}'"), "batch_id", "state_rows")[
        -1
    ][1]


def watch_copies(spark, folder: Path) -> list[tuple[list, int]]:
    """Return the stalled-copy reports and the active timer count after each successful batch."""
    source_blocks = {
        snapshot_id: made_up.blocks(snapshot_id, 10, 20) for snapshot_id in SNAPSHOTS
    }
    source_blocks[STALLS].append({**source_blocks[STALLS][1], "block_pos": 99})
    data_dir = made_up.write_tables(
        folder / "in", source_blocks=sum(source_blocks.values(), [])
    )
    store = Store(spark, str(folder / "out"))

    def run_batch(
        markers: list[dict], blocks: list[dict], input_has_ended: bool = False
    ) -> tuple[list, int]:
        made_up.add_rows(data_dir, progress_markers=markers, staged_blocks=blocks)
        with BatchLog(store) as log:
            reports_df = stream_stalled_copies(
                spark, data_dir, input_has_ended=input_has_ended, output_dir=store.root
            )
        return rows(reports_df), state_rows(log, "stalled_copies")

    def make_queued_markers(hours: float, *snapshot_ids: int) -> list[dict]:
        return [
            marker(snapshot_id, "copy_queued", when=at(hours=hours))
            for snapshot_id in snapshot_ids
        ]

    first_markers = make_queued_markers(
        1, STALLS, JUST_IN_TIME, COPIED_BY_HAND
    ) + make_queued_markers(3, STALLS)
    completed_marker = marker(COPIED_BY_HAND, "copy_completed", when=at(hours=3))
    batch_results = [
        run_batch(first_markers, made_up.staged(source_blocks[STALLS][:1])),
        run_batch(
            [completed_marker], made_up.staged(source_blocks[JUST_IN_TIME], at(hours=3))
        ),
    ]
    with pytest.raises(StreamingQueryException, match="crash between"):
        run_batch([], made_up.staged(source_blocks[STALLS], at(hours=3, seconds=1)))
    late_markers = make_queued_markers(
        4, STALLS, COPIED_BY_HAND, QUEUED_LATER
    ) + make_queued_markers(0, QUEUED_UNSEEN)
    return [
        *batch_results,
        run_batch([], []),
        run_batch(late_markers, [], input_has_ended=True),
    ]


def close_hours(spark, folder: Path) -> tuple[list, Store]:
    """Return the report and the snapshot count in open windows after each successful batch, plus the store."""
    data_dir = made_up.write_tables(folder / "in")
    store = Store(spark, str(folder / "out"))

    def run_batch(*messages: tuple[int, int, float]) -> tuple[list, int]:
        """Append the messages and run the stream. Each is received ``message_id`` days after the start time."""
        notifications = [
            made_up.notification(
                message_id,
                snapshot_id,
                event_ts=at(hours=hours),
                received_ts=at(days=message_id),
            )
            for message_id, snapshot_id, hours in messages
        ]
        made_up.add_rows(data_dir, notifications=notifications)
        with BatchLog(store) as log:
            report_df = stream_close_hours(spark, data_dir, output_dir=store.root)
        return rows(report_df), state_rows(log, "hours/count")

    batch_results = [run_batch((1, 1, 0), (2, 1, 0.5), (3, 2, 1.99))]
    with pytest.raises(StreamingQueryException, match="crash between"):
        run_batch((4, 3, 0.9), (5, 4, 2), (6, 5, 0.1), (7, 6, -5))
    return [
        *batch_results,
        run_batch((2, 1, 0.5), (6, 5, 0.1), (0, 7, 0), (8, 8, 9)),
    ], store


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory):
    crash_paths = {"failures/stalled_copies", "hours/late"}
    original_append = Table.append

    def append_then_crash(table, df):
        original_append(table, df)
        if (
            name := table.path.partition("/out/")[2]
        ) in crash_paths and not table.read().isEmpty():
            crash_paths.remove(name)
            raise RuntimeError("crash between the write and the checkpoint")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "append", append_then_crash)
        scenarios = (watch_copies, close_hours)
        return run_concurrently(
            {
                scenario: partial(
                    scenario, spark, tmp_path_factory.mktemp("event_time")
                )
                for scenario in scenarios
            }
        )


def test_stalled_copy_is_reported_once_when_any_block_advances_event_time_past_deadline(
    runs,
):
    stalled = (STALLS, at(hours=3), 3, 2, 40)
    final_reports = [
        stalled,
        (QUEUED_LATER, at(hours=6), 2, 2, 30),
        (QUEUED_UNSEEN, at(hours=2), 2, 2, 30),
    ]
    assert [reports for reports, _ in runs[watch_copies].result()] == [
        [],
        [],
        [stalled],
        final_reports,
    ]


def test_state_is_evicted_for_completed_and_reported_copies(runs):
    assert [timer_count for _, timer_count in runs[watch_copies].result()] == [
        3,
        2,
        0,
        0,
    ]


def test_hourly_window_closes_mid_batch_and_stays_final(runs):
    (before, _), (after, _) = runs[close_hours].result()[0]
    assert before == []
    assert after == [
        (at(hours=-5), at(days=1), 0, 0, 1),
        (at(), at(days=5), 3, 2, 2),
        (at(hours=1), at(days=8), 1, 1, 0),
        (at(hours=2), at(days=8), 1, 1, 0),
    ]


def test_closed_window_state_is_evicted_and_late_notifications_are_retained_in_full(
    runs,
):
    batch_results, store = runs[close_hours].result()
    assert [open_snapshots for _, open_snapshots in batch_results] == [2, 1]
    assert rows(
        HourlyWindowFinalizer(store).late.read(), "message_id", "publisher"
    ) == [(0, "acme"), (6, "acme"), (7, "acme")]
    assert set(rows(BatchLog(store).read(), "dropped_rows")) == {(0,)}
