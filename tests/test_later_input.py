"""Tests that jobs running against an existing store pick up late-arriving rows in their input tables."""

from __future__ import annotations

from snapflow.jobs.upserts import upsert_resources
from snapflow.queries.progress import groom_snapshots_job
from snapflow.queries.stages import await_copy_job, block_copy_job
from snapflow.sources.inputs import Inputs
from snapflow.sources.store import Store
from snapflow.streaming.queues import ExpiryMonitor
from snapflow.streaming.streams import StreamContext
from tests import made_up
from tests.compare import rows
from tests.made_up import at
from tests.test_service import wait_until


def test_grooming_detects_new_containers_and_await_copy_detects_late_manual_copies(
    spark, store, tmp_path
):
    no_uri_body = made_up.make_await_body(
        1, notification=made_up.make_nested_notification(data_uri=None)
    )
    data_dir = made_up.write_tables(
        tmp_path / "in",
        type_settings=[made_up.settings()],
        stored_blobs=[made_up.blob()],
        queue_messages=[
            made_up.make_message(n, "await_copy", n, body)
            for n, body in enumerate([made_up.make_await_body(1), no_uri_body])
        ],
    )

    def run_grooming() -> list[tuple]:
        return rows(
            groom_snapshots_job(spark, data_dir, output_dir=store.root),
            "container",
            "verdict",
            "blob_count",
        )

    assert run_grooming() == [("snap-boxes-2025030100", "removed", 1)]
    made_up.add_rows(
        data_dir,
        stored_blobs=[
            made_up.blob(blob_path="late"),
            made_up.blob("snap-boxes-2025030200"),
        ],
    )
    assert run_grooming() == [
        ("snap-boxes-2025030100", "removed", 1),
        ("snap-boxes-2025030200", "removed", 1),
    ]
    assert run_grooming() == []

    made_up.add_rows(
        data_dir,
        stored_blobs=[
            made_up.blob("by-hand", str(n), snapshot_id=n, blob_kind="copy")
            for n in (0, 1)
        ],
    )
    assert rows(
        await_copy_job(spark, data_dir, output_dir=store.root),
        "snapshot_id",
        "file_bytes",
    ) == [(0, 5)]
    assert set(rows(store.progress.read(), "snapshot_id")) == {(0,)}
    assert rows(store.set_aside.read(), "snapshot_id", "reason") == [(1, "no_location")]


def test_block_ledger_picks_up_new_input_after_merge(spark, store, tmp_path):
    first_block, second_block = made_up.blocks(1, 10, 20)
    data_dir = made_up.write_tables(
        tmp_path / "in",
        type_settings=[made_up.settings()],
        staged_blocks=made_up.staged([first_block], at(days=400)),
        queue_messages=[
            made_up.make_message(
                1,
                "block_copy",
                1,
                made_up.make_copy_body((first_block["block_name"], 7)),
            )
        ],
    )
    assert rows(block_copy_job(spark, data_dir, output_dir=store.root)) == [
        (1, "b2", 7, "replaced")
    ]
    made_up.add_rows(data_dir, staged_blocks=made_up.staged([second_block]))
    assert rows(block_copy_job(spark, data_dir, output_dir=store.root)) == [
        (1, "b1", 20, "kept"),
        (1, "b2", 7, "replaced"),
    ]


def test_open_store_picks_up_manually_added_marker_and_blob(spark, tmp_path):
    inputs = Inputs(spark, made_up.write_tables(tmp_path / "in"))
    store = Store.continuing(
        inputs, str(tmp_path / "store"), ["progress_markers", "stored_blobs"]
    )
    assert store.progress.read().count() == store.blobs.read().count() == 0
    made_up.add_rows(
        inputs.root,
        progress_markers=[made_up.marker(1, "completed")],
        stored_blobs=[made_up.blob()],
    )
    assert store.progress.read().count() == store.blobs.read().count() == 1


def test_upsert_of_one_resource_type_does_not_rewrite_other_types(
    spark, store, tmp_path
):
    records = [
        {
            "record_id": n,
            "snapshot_id": n,
            "resource_type": name,
            "resource_id": "/accounts/x/box",
        }
        for n, name in enumerate("abb")
    ]
    settings = [made_up.settings(name) for name in "ab"]
    inputs = Inputs(
        spark,
        made_up.write_tables(
            tmp_path / "in", resource_records=records, type_settings=settings
        ),
    )
    for batch_df in (spark.range(2), spark.range(2, 3)):
        snapshots_df = batch_df.selectExpr(
            "id AS snapshot_id", "timestamp_seconds(id) AS event_ts"
        )
        current_df = upsert_resources(
            store, inputs.resource_records, snapshots_df, inputs.type_settings
        )
    assert rows(current_df, "resource_type", "record_id") == [("a", 0), ("b", 2)]
    assert rows(store.saved("current_resources"), "resource_type") == [("b",)]


def test_running_stream_reports_expiry_and_retracts_it_on_late_arriving_attempt(
    spark, store, tmp_path
):
    expiring_message = made_up.make_message(1, "process", 1, None, ttl_s=120)
    inputs = Inputs(
        spark, made_up.write_tables(tmp_path / "in", queue_messages=[expiring_message])
    )
    monitor = ExpiryMonitor(store)
    query = monitor.start(
        StreamContext(inputs, store, every="1 second", clock=lambda: at(seconds=120))
    )
    try:
        wait_until(
            lambda: rows(monitor.expired(), "message_id", "timely_attempts")
            == [(1, 0)],
            query,
        )
        made_up.add_rows(
            inputs.root, delivery_attempts=[made_up.attempt(1, 1, "process", "ok")]
        )
        wait_until(lambda: monitor.expired().isEmpty(), query)
    finally:
        query.stop()
