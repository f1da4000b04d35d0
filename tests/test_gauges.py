"""Tests for the queue depth and missing settings metrics, using handcrafted rows."""

from __future__ import annotations

from snapflow.queries.queues import queue_depths
from snapflow.queries.settings import missing_settings
from tests import made_up
from tests.compare import rows
from tests.made_up import at, attempt, make_message


def test_replayed_messages_are_not_poisoned_and_messages_in_backoff_are_not_due(
    spark, tmp_path
):
    data_dir = made_up.write_tables(
        tmp_path,
        stage_policies=[made_up.make_policy("process", backoff_delta_s=600)],
        queue_messages=[
            *(make_message(n, "process", 1, None) for n in (1, 2, 3)),
            make_message(4, "process", 1, None, replay_of=1, enqueued_at=at(minutes=4)),
            make_message(5, "process", 1, None, replay_of=2, enqueued_at=at(minutes=6)),
        ],
        delivery_attempts=[
            attempt(1, 2, "process", "error"),
            attempt(2, 2, "process", None),
            attempt(3, 1, "process", "error"),
        ],
    )
    columns = ("due", "backing_off", "poisoned", "longest_wait_us")
    assert rows(queue_depths(spark, data_dir, at(minutes=5)), *columns) == [
        (1, 1, 1, 60_000_000)
    ]


def test_counts_only_messages_that_fail_on_a_missing_setting(spark, tmp_path):
    data_dir = made_up.write_tables(
        tmp_path,
        type_settings=[
            made_up.settings("off", enabled_copy=False, batch_limit=None),
            made_up.settings("on", batch_limit=None),
        ],
        notifications=[
            made_up.notification(n, n, resource_type=name)
            for n, name in enumerate(["off", "on", "on"])
        ],
        progress_markers=[made_up.marker(2, "copy_queued")],
    )
    assert rows(missing_settings(spark, data_dir)) == [
        ("start_copy", "on", "batch_limit", 1, 1)
    ]
