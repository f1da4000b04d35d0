"""Tests for scheduled work: the calendar queue, message expiry and requeuing of lost segments."""

from __future__ import annotations

from pathlib import Path

import pytest

from snapflow.queries.stages import requeue_lost_segments_job
from snapflow.sources.inputs import Inputs
from snapflow.streaming.calendar import TimeSlotTable
from snapflow.streaming.queues import DelayQueue, ExpiryMonitor
from snapflow.streaming.streams import StreamContext, wait_for
from tests import made_up
from tests.compare import rows
from tests.made_up import START, at


def test_poll_reads_only_due_slots_and_is_retried_after_interruption(spark, tmp_path):
    calendar = TimeSlotTable(
        spark,
        f"file:{tmp_path}",
        {"id": "BIGINT", "due": "TIMESTAMP"},
        "due",
        slot_s=3600,
    )
    calendar.file(
        spark.range(0, 100, 5).selectExpr(
            "id", f"timestamp_seconds({START.timestamp()} + 1800 * id) AS due"
        )
    )

    def poll(hours: float) -> tuple[list[int], int]:
        with calendar.turn(at(hours=hours)) as due_df:
            return [row_id for (row_id,) in rows(due_df, "id")], len(
                due_df.inputFiles()
            )

    assert poll(22.4) == (list(range(0, 45, 5)), 10)
    with pytest.raises(InterruptedError), calendar.turn(at(hours=30)):
        raise InterruptedError
    assert poll(25) == ([45, 50], 2)
    assert poll(25.5) == ([], 1)
    assert calendar.waiting().count() == 9


def test_releasing_messages_does_not_rewrite_held_files(spark, store, tmp_path):
    delayed = [
        made_up.make_message(hours, "process", 1, "body", delay_s=3600 * hours)
        for hours in (1, 2, 2, 3)
    ]
    messages_df = Inputs(
        spark, made_up.write_tables(tmp_path / "in", queue_messages=delayed)
    ).queue_messages
    queue = DelayQueue(store)

    def get_held_file_mtimes() -> dict[Path, int]:
        return {
            file: file.stat().st_mtime_ns
            for file in (tmp_path / "store/queues/held").rglob("part-*")
        }

    queue.turn(messages_df, START)
    initial_mtimes = get_held_file_mtimes()
    queue.turn(messages_df.limit(0), at(hours=2))
    assert get_held_file_mtimes() == initial_mtimes and len(initial_mtimes) == 3
    assert rows(queue.states(), "message_id", "release_state") == [
        (1, "released"),
        (2, "released"),
        (3, "held"),
    ]


def test_message_expires_when_clock_advances_without_new_input(spark, store, tmp_path):
    ttl_messages = [
        made_up.make_message(hours, "process", 1, None, ttl_s=3600 * hours)
        for hours in (1, 2, 3)
    ]
    attempts = [
        made_up.attempt(1, 1, "process", "ok"),
        made_up.attempt(2, 1, "process", "error"),
    ]
    inputs = Inputs(
        spark,
        made_up.write_tables(
            tmp_path / "in", queue_messages=ttl_messages, delivery_attempts=attempts
        ),
    )
    monitor = ExpiryMonitor(store)
    for time in (START, at(hours=2)):
        wait_for(
            monitor.start(StreamContext(inputs, store, clock=lambda now=time: now))
        )
    assert rows(monitor.expired(), "message_id", "timely_attempts") == [(2, 1)]


def test_lost_segment_is_requeued_once_with_latest_body(spark, store, tmp_path):
    expired = [
        made_up.make_message(
            message_id,
            "process",
            1,
            made_up.make_segment_body(0, 1, folder=f"f{message_id}"),
            ttl_s=60,
        )
        for message_id in (1, 2, 2)
    ]
    tables = {
        "type_settings": [made_up.settings()],
        "stored_blobs": [made_up.blob()],
        "queue_messages": expired,
    }
    data_dir = made_up.write_tables(tmp_path / "in", **tables)
    first, second = (
        rows(requeue_lost_segments_job(spark, data_dir, at(hours=1), 600, store.root))
        for _ in "12"
    )
    assert (first, second) == ([(1, 0, 2, "expired", "requeued", at(minutes=70))], [])
    queued = rows(
        store.queue("process").read(), "replay_of", "enqueued_at", "ttl_s", "body"
    )
    assert queued == [(2, at(hours=1), 600, expired[1]["body"])]
