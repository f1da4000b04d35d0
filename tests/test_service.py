"""End-to-end service tests: resuming from stored state and running over several clock ticks."""

from __future__ import annotations

import time
from collections.abc import Callable
from datetime import datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.streaming import StreamingQuery

from snapflow.jobs.run import Run
from snapflow.jobs.service import _select_due_messages, resume
from snapflow.operators.keyed import BROADCAST_LIMIT_KEY
from snapflow.operators.messages import STAGES
from snapflow.queries.streams import stream_live_service
from snapflow.sources.inputs import Inputs
from snapflow.sources.store import Store
from snapflow.streaming.queues import DelayQueue
from snapflow.streaming.stages import start_fanout
from snapflow.streaming.streams import StreamContext
from tests import made_up
from tests.compare import rows, run_concurrently
from tests.made_up import TYPE, at

ANNOUNCED, COPYING, HALF_DONE, STALLED, STOPPED, UNKNOWN, AWAITED_TWICE = SNAPSHOTS = (
    range(1, 8)
)
DOCUMENT = {"resource_id": "/accounts/a/box"}


def resume_twice(spark, folder: Path) -> tuple[list, list, Store]:
    data_dir = made_up.write_tables(
        folder / "in",
        type_settings=[made_up.settings()],
        notifications=[
            *(
                made_up.notification(snapshot, snapshot)
                for snapshot in (ANNOUNCED, COPYING, HALF_DONE)
            ),
            made_up.notification(UNKNOWN, UNKNOWN, resource_type="unknown"),
        ],
        queue_messages=[
            made_up.make_message(
                20, "block_copy", COPYING, made_up.make_copy_body(("b1", 4))
            ),
            made_up.make_message(21, "await_copy", COPYING, made_up.make_await_body(2)),
            *(
                made_up.make_message(
                    30 + n, "process", HALF_DONE, made_up.make_segment_body(n, 2)
                )
                for n in (0, 1, 1)
            ),
            made_up.make_message(40, "await_copy", STALLED, made_up.make_await_body(2)),
            made_up.make_message(
                50, "process", STOPPED, made_up.make_segment_body(0, 1)
            ),
            made_up.make_message(
                60,
                "await_copy",
                AWAITED_TWICE,
                made_up.make_await_body(2, notification={}),
            ),
            made_up.make_message(
                61, "await_copy", AWAITED_TWICE, made_up.make_await_body(2)
            ),
        ],
        source_blocks=[
            block for snapshot in SNAPSHOTS for block in made_up.blocks(snapshot, 3, 4)
        ],
        staged_blocks=made_up.staged(
            made_up.blocks(COPYING, 3, 4)[:1] + made_up.blocks(AWAITED_TWICE, 3, 4)
        ),
        stored_blobs=[made_up.blob()],
        progress_markers=[
            *(
                made_up.marker(snapshot, "copy_queued")
                for snapshot in (COPYING, HALF_DONE, STALLED)
            ),
            made_up.marker(HALF_DONE, "segments_queued"),
            made_up.marker(HALF_DONE, "completed", 0),
            made_up.marker(STOPPED, "completed"),
        ],
        snapshot_lines=[
            line
            for snapshot in SNAPSHOTS
            for line in made_up.lines(snapshot, DOCUMENT, DOCUMENT)
        ],
    )
    first, second = (
        rows(resume(spark, data_dir, str(folder / "out"), at(days=day)))
        for day in (1, 2)
    )
    return first, second, Store(spark, str(folder / "out"))


def live_through(spark, folder: Path, turns: int = 4) -> list[dict]:
    """Return the service state after each tick. An update adds one type's missing setting; another type has none."""
    data_dir = made_up.write_tables(
        folder / "in",
        type_settings=[made_up.settings(batch_limit=None)],
        stage_policies=[
            made_up.make_policy("start_copy", max_attempts=2),
            made_up.make_policy("await_copy", max_attempts=5),
        ],
        notifications=[
            made_up.notification(1, ANNOUNCED),
            made_up.notification(2, UNKNOWN, resource_type="unknown"),
        ],
        source_blocks=made_up.blocks(ANNOUNCED, 3, 4, 5),
        snapshot_lines=made_up.lines(ANNOUNCED, DOCUMENT),
        queue_messages=[
            made_up.make_message(8, "process", UNKNOWN, "{}", ttl_s=1),
            made_up.make_message(9, "sort", UNKNOWN, "{}"),
        ],
    )
    store = Store(spark, str(folder / "out"))

    def run_tick(now: datetime) -> dict:
        return {
            "status": rows(stream_live_service(spark, data_dir, [now], store.root)),
            "attempts": store.attempts.read().count(),
            "dead": rows(
                store.dead_letters.read().filter("attempts > 0"),
                "message_id",
                "attempts",
            ),
            "undelivered": rows(
                store.dead_letters.read().filter("attempts = 0"), "message_id", "reason"
            ),
            "removed": rows(store.removed_containers.read(), "container"),
        }

    states = [run_tick(at(hours=1))]
    updates = [
        made_up.update(1, "batch_limit", f"{TYPE}:1"),
        made_up.update(2, "batch_limit", f"{TYPE}:many"),
    ]
    made_up.add_rows(data_dir, setting_updates=updates)
    return [
        *states,
        *map(
            run_tick,
            [at(hours=1, seconds=59), at(hours=1, seconds=60), at(days=5)][: turns - 1],
        ),
    ]


def serve_across_a_shard_update(spark, folder: Path) -> list[tuple]:
    """Change two types' shards with work queued. One's initial shard is set at startup, the other's by an update."""
    notifications = (
        made_up.make_nested_notification(resource_type=name) for name in (TYPE, "added")
    )
    bodies = [
        made_up.make_segment_body(0, 1, notification=notification)
        for notification in notifications
    ]
    data_dir = made_up.write_tables(
        folder,
        type_settings=[made_up.settings(), made_up.settings("added", shard_index=None)],
        setting_updates=[
            made_up.update(shard, "shard_index", f"{TYPE}:3;added:{shard}")
            for shard in (1, 2)
        ],
        stored_blobs=[made_up.blob()],
        queue_messages=[
            made_up.make_message(n, "process", n, body) for n, body in enumerate(bodies)
        ],
        snapshot_lines=made_up.lines(0, DOCUMENT) + made_up.lines(1, DOCUMENT),
    )
    stream_live_service(spark, data_dir, [at(hours=1)], str(folder / "out"))
    return rows(
        Store(spark, str(folder / "out")).published.read(), "snapshot_id", "shard_index"
    )


def wait_until(condition: Callable[[], bool], *queries: StreamingQuery) -> None:
    deadline = time.monotonic() + 300
    while not condition():
        assert time.monotonic() < deadline and not any(
            query.awaitTermination(1) for query in queries
        )


def fan_out_without_end(spark, folder: Path) -> Store:
    """Keep all four streams running while one snapshot's last block and another's notification arrive late."""
    first_blocks = made_up.blocks(1, 3, 4)
    second_blocks = made_up.blocks(2, 5)
    data_dir = made_up.write_tables(
        folder / "in",
        type_settings=[made_up.settings()],
        notifications=[made_up.notification(1, 1)],
        source_blocks=first_blocks + second_blocks,
        staged_blocks=made_up.staged(first_blocks[:1] + second_blocks),
        snapshot_lines=made_up.lines(1, DOCUMENT)
        + made_up.lines(2, DOCUMENT, DOCUMENT),
    )
    store = Store(spark, str(folder / "out"))
    queries = start_fanout(
        StreamContext(Inputs(spark, data_dir), store, every="1 second")
    )
    try:
        wait_until(lambda: not store.not_ready.read().isEmpty(), *queries)
        assert store.published.read().isEmpty()
        made_up.add_rows(
            data_dir,
            notifications=[made_up.notification(2, 2)],
            staged_blocks=made_up.staged(first_blocks),
        )
        wait_until(
            lambda: store.progress.read().filter("marker = 'completed'").count() == 2,
            *queries,
        )
    finally:
        for query in queries:
            query.stop()
    return store


def live_by_lookups(spark, folder: Path) -> list[dict]:
    """Run `live_through` up to the dead-letter tick with a zero broadcast limit, so every table counts as large."""
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_KEY, "0")
    return live_through(session, folder, turns=3)


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory):
    scenarios = (
        live_by_lookups,
        live_through,
        resume_twice,
        serve_across_a_shard_update,
        fan_out_without_end,
    )
    return run_concurrently(
        {
            scenario: partial(scenario, spark, tmp_path_factory.mktemp("service"))
            for scenario in scenarios
        }
    )


def test_resume_advances_each_snapshot_until_done_or_blocked(runs):
    status, _, store = runs[resume_twice].result()
    assert status == [
        (ANNOUNCED, "segments_queued", 1, 1, 2, 0, 0),
        (COPYING, "segments_queued", 1, 1, 2, 0, 0),
        (HALF_DONE, "segments_queued", 2, 1, 1, 0, 0),
        (STALLED, "copy_queued", 0, 0, 0, 1, 0),
        (STOPPED, "stopped", 0, 0, 0, 0, 0),
        (UNKNOWN, "announced", 0, 0, 0, 0, 1),
        (AWAITED_TWICE, "segments_queued", 1, 1, 2, 0, 1),
    ]
    dead_letters = rows(store.dead_letters.read(), "snapshot_id", "reason")
    assert dead_letters == [(UNKNOWN, "missing_config"), (AWAITED_TWICE, "bad_config")]


def test_second_resume_retries_only_pending_messages(runs):
    first, second, store = runs[resume_twice].result()
    assert second == first
    assert rows(
        store.attempts.read().filter("attempt > 1"), "message_id", "outcome"
    ) == [(40, "not_ready")]


def test_failed_messages_are_not_retried_during_backoff(runs):
    after_failure, during_backoff, _, _ = runs[live_through].result()
    assert after_failure["status"] == [
        (ANNOUNCED, "announced", 0, 0, 0, 0, 1),
        (UNKNOWN, "announced", 0, 0, 0, 0, 1),
    ]
    assert after_failure["attempts"] == 2 and after_failure["dead"] == []
    assert during_backoff == after_failure


def test_retry_succeeds_with_updated_settings_or_is_dead_lettered(runs):
    _, _, after_retry, _ = runs[live_through].result()
    assert after_retry["status"][0] == (ANNOUNCED, "copy_queued", 0, 0, 0, 1, 0)
    assert after_retry["dead"] == [(2, 2)]


def test_delayed_blocks_complete_snapshot_and_retention_is_applied(runs):
    _, _, after_retry, final_state = runs[live_through].result()
    assert final_state["status"][0] == (ANNOUNCED, "segments_queued", 1, 1, 1, 0, 0)
    assert (after_retry["removed"], final_state["removed"]) == (
        [],
        [("snap-boxes-2025030100",)],
    )
    assert final_state["dead"] == after_retry["dead"]


def test_expired_and_unknown_stage_messages_are_dead_lettered_once(runs):
    assert all(
        state["undelivered"] == [(8, "expired"), (9, "unknown_stage")]
        for state in runs[live_through].result()
    )


def test_backlog_key_lookups_do_not_change_service_results(runs):
    assert runs[live_by_lookups].result() == runs[live_through].result()[:3]


def test_segment_queued_before_shard_update_is_published(runs):
    assert runs[serve_across_a_shard_update].result() == [(0, 1), (1, 1)]


def test_streaming_stages_publish_snapshot_when_last_input_arrives(runs):
    store = runs[fan_out_without_end].result()
    assert rows(store.published.read(), "snapshot_id", "record_count") == [
        (1, 1),
        (2, 2),
    ]
    assert store.progress.read().count() == 2 * len(STAGES)


def test_stream_releases_delayed_message_without_new_input(spark, store, tmp_path):
    delayed = made_up.make_message(1, "process", 1, None, delay_s=60)
    inputs = Inputs(
        spark, made_up.write_tables(tmp_path / "in", queue_messages=[delayed])
    )
    clock = [at(seconds=59)]
    queue = DelayQueue(store)
    query = queue.start(
        StreamContext(inputs, store, every="1 second", clock=lambda: clock[-1])
    )
    try:
        wait_until(lambda: rows(queue.states(), "release_state") == [("held",)], query)
        clock.append(at(seconds=60))
        wait_until(
            lambda: rows(queue.states(), "release_state") == [("released",)], query
        )
    finally:
        query.stop()


def test_due_and_expired_messages_are_independent_of_broadcast_limit(
    spark, sample_dir, tmp_path
):
    def poll_queue(limit: int) -> tuple[list, list]:
        session = spark.newSession()
        session.conf.set(BROADCAST_LIMIT_KEY, str(limit))
        inputs = Inputs(session, sample_dir)
        store = Store.continuing(inputs, str(tmp_path / str(limit)), ["queue_messages"])
        with Run(inputs, store, at(days=7)) as run:
            due_df = _select_due_messages(
                run, inputs.delivery_attempts, store.queue("process").read()
            )
            return rows(due_df), rows(store.dead_letters.read())

    small, large = (
        future.result()
        for future in run_concurrently(
            {n: partial(poll_queue, n) for n in (2**30, 0)}
        ).values()
    )
    assert all(small) and small == large
