"""Streaming results match batch results despite incremental input, redeliveries, a crash and restarts."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from snapflow.queries.catalog import discover_queries
from snapflow.queries.defaults import RELEASE_TIMES
from snapflow.queries.expected import load_expected_sql
from snapflow.queries.streams import stream_copy_completion, stream_dead_letters
from snapflow.sources.store import Store
from snapflow.sources.table import Table
from snapflow.streaming import arrivals
from snapflow.streaming.queues import purged_failures_table
from snapflow.streaming.streams import STATE_STORE_SETTINGS
from tests import awkward, made_up
from tests.compare import (
    run_sql_with_views,
    assert_tables_equal,
    rows,
    run_sql,
    run_concurrently,
)

# Query name -> (streaming source tables, output table whose first write triggers an injected crash).
STREAMS = {
    "stream_snapshot_fanout": (["notifications", "staged_blocks"], "queues/process"),
    "stream_start_copy": (["notifications"], "queues/block_copy"),
    "stream_partition_records": (["resource_records"], "counters/records"),
    "stream_release_delayed": (["queue_messages"], "queues/released"),
    "stream_dead_letters": (
        ["queue_messages", "delivery_attempts"],
        "failures/dead_letters",
    ),
    "stream_expired_messages": (["queue_messages", "delivery_attempts"], None),
    "stream_dedupe_notifications": (["notifications"], None),
    "stream_hourly_containers": (["notifications"], "counters/containers"),
    "stream_stage_metrics": (["delivery_attempts"], "counters/stages"),
}


def split_into_batches(
    table_name: str, records: list[dict]
) -> tuple[list[dict], list[dict]]:
    """Split rows into two batches; the second repeats some of the first, except for resource_records (unique IDs)."""
    if table_name == "notifications":
        # A stream may keep any notification for a snapshot. Sort so that it keeps the one the reference SQL expects.
        records = sorted(records, key=lambda row: row["message_id"])
    if table_name == "staged_blocks":
        # Sort so that some files are complete in the first batch and the rest only in the second.
        records = sorted(records, key=lambda row: row["snapshot_id"] > 5)
    midpoint = len(records) // 2
    return records[:midpoint], records[midpoint:] + (
        [] if table_name == "resource_records" else records[:midpoint:5]
    )


@pytest.fixture(scope="module")
def delivered_in_parts(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")
    tables = awkward.tables()
    crash_paths, original_append = set(), Table.append

    def append_then_crash(table, new_rows):
        original_append(table, new_rows)
        if table.path in crash_paths:
            crash_paths.remove(table.path)
            raise RuntimeError("crash between the write and the checkpoint")

    def run_incrementally(name: str, query_dir: Path):
        source_tables, crash_after = STREAMS[name]
        first, second = (
            {
                table: split_into_batches(table, tables[table])[i]
                for table in source_tables
            }
            for i in (0, 1)
        )
        data_dir = made_up.write_tables(query_dir / "in", **{**tables, **first})
        run = partial(
            discover_queries()[name], spark, data_dir, output_dir=str(query_dir / "out")
        )
        run_first_batch = (
            partial(run, clock_times=RELEASE_TIMES[:1])
            if name == "stream_release_delayed"
            else run
        )
        if crash_after:
            crash_paths.add(f"file:{query_dir}/out/{crash_after}")
            with pytest.raises(StreamingQueryException, match="crash between"):
                run_first_batch()
        else:
            run_first_batch()
        made_up.add_rows(data_dir, **second)
        return run().toArrow(), Store(spark, str(query_dir / "out"))

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "append", append_then_crash)
        futures = run_concurrently(
            {name: partial(run_incrementally, name, root / name) for name in STREAMS}
        )
    return lambda name: futures[name].result()


@pytest.mark.parametrize("name", STREAMS)
def test_streaming_result_matches_batch_result(delivered_in_parts, awkward_dir, name):
    result, _ = delivered_in_parts(name)
    assert_tables_equal(result, run_sql(awkward_dir, load_expected_sql(name)))


def test_stream_counts_records_and_quarantines_invalid_records(
    spark, delivered_in_parts, awkward_dir
):
    _, store = delivered_in_parts("stream_partition_records")
    counts_sql = """SELECT coalesce(type_key, ''), count(*), count(*) FILTER (fate = 'ingested')
                FROM judged_records GROUP BY ALL"""
    actual_counts = rows(
        arrivals.record_counts(store), "resource_type", "total", "ingested"
    )
    assert actual_counts == rows(run_sql_with_views(awkward_dir, counts_sql))
    invalid_ids = rows(
        spark.read.parquet(store.path(arrivals.INVALID_RECORDS)), "record_id"
    )
    assert invalid_ids == rows(
        run_sql_with_views(
            awkward_dir, "SELECT record_id FROM judged_records WHERE fate = 'invalid'"
        )
    )


def test_copy_completion_is_emitted_once_when_last_block_arrives(spark, tmp_path):
    first, second = made_up.blocks(1, 10, 20)
    source_blocks = [first, second, {**first, "block_pos": 99}]
    data_dir = made_up.write_tables(tmp_path / "in", source_blocks=source_blocks)

    def process_batch(hour: int, *new_blocks: dict) -> list[tuple]:
        made_up.add_rows(
            data_dir,
            staged_blocks=made_up.staged(list(new_blocks), made_up.at(hours=hour)),
        )
        return rows(stream_copy_completion(spark, data_dir, str(tmp_path / "out")))

    completion_event = (1, 3, 40, made_up.at(hours=5))
    assert (
        process_batch(
            5, first, first, {**second, "block_name": second["block_name"].upper()}
        )
        == []
    )
    assert process_batch(1, second) == [completion_event]
    assert process_batch(9, first, second) == [completion_event]


def test_failures_are_not_lost_after_input_compaction(spark, store, tmp_path):
    messages = [
        made_up.make_message(message_id, "process", 1, f"body {message_id}")
        for message_id in (1, 2)
    ]
    policies = [made_up.make_policy("process", max_attempts=1)]
    data_dir = made_up.write_tables(
        tmp_path / "in", queue_messages=messages, stage_policies=policies
    )
    stream_dead_letters(spark, data_dir, store.root)

    [original_file] = Path(data_dir, "queue_messages.parquet").iterdir()
    original_file.unlink()
    failures = [
        made_up.attempt(message_id, 1, "process", "error") for message_id in (1, 2)
    ]
    made_up.add_rows(data_dir, queue_messages=messages[:1], delivery_attempts=failures)
    assert rows(
        stream_dead_letters(spark, data_dir, store.root), "message_id", "payload"
    ) == [(1, "body 1")]
    assert rows(purged_failures_table(store).read(), "message_id", "reason") == [
        (2, "error")
    ]


def test_state_store_settings_do_not_leak_into_session(spark, delivered_in_parts):
    assert not any(spark.conf.get(key, None) for key in STATE_STORE_SETTINGS)
