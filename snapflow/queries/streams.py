"""Streaming jobs. Each processes the files currently available in its input tables and returns its stored output."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from snapflow.functions.times import hour_start, instant
from snapflow.jobs.consumer import get_loaded_documents
from snapflow.jobs.process_stage import process_segments
from snapflow.jobs.run import Run
from snapflow.jobs.service import status
from snapflow.operators.keyed import union_tables, summarize
from snapflow.operators.messages import AWAIT_COPY, BLOCK_COPY, parse_messages
from snapflow.plans.copy import MESSAGE_BYTES
from snapflow.queries.defaults import (
    AS_OF,
    DELIVERY_TIMES,
    RELEASE_TIMES,
    RUN_TIME,
    SERVICE_TIMES,
    open_store,
)
from snapflow.sources.inputs import Inputs
from snapflow.sources.schemas import NOTIFICATIONS
from snapflow.sources.store import FILE_KEY_SCHEMA
from snapflow.streaming import arrivals, copies, queues, stages
from snapflow.streaming.delivery import NotificationConsumer
from snapflow.streaming.hours import GRACE_S, HourlyWindowFinalizer
from snapflow.streaming.monitoring import BatchLog
from snapflow.streaming.streams import StreamContext, wait_for


def stream_snapshot_fanout(
    spark: SparkSession,
    data_dir: str,
    now: datetime = RUN_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the four stages as chained streams, and return one row per published notification."""
    context = _create_streams(spark, data_dir, output_dir, now)
    wait_for(*stages.start_fanout(context))
    return context.store.published.read().selectExpr(
        "snapshot_id",
        "segment_index",
        "partition_id",
        "scope_type",
        "record_count",
        "delay_s",
    )


def stream_live_service(
    spark: SparkSession,
    data_dir: str,
    clock_times: Sequence[datetime] = SERVICE_TIMES,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the full service once at each clock time, and return each snapshot's status."""
    inputs = Inputs(spark, data_dir)
    store = open_store(inputs, output_dir, "progress_markers", "stored_blobs")
    for time in clock_times:
        wait_for(stages.serve(StreamContext(inputs, store, clock=lambda now=time: now)))
    return status(store)


def stream_start_copy(
    spark: SparkSession,
    data_dir: str,
    now: datetime = RUN_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Plan copies as notifications arrive, and aggregate the enqueued messages per planned snapshot."""
    context = _create_streams(spark, data_dir, output_dir, now, "progress_markers")
    wait_for(stages.plan_copies(context))
    copy_messages, await_messages = (
        parse_messages(context.store.queue(stage).read(), stage)
        for stage in (BLOCK_COPY, AWAIT_COPY)
    )
    queued = union_tables(
        copy_messages.selectExpr(
            "snapshot_id", "batch_no", "delay_s", f"{MESSAGE_BYTES} AS size_bytes"
        ),
        await_messages.selectExpr("snapshot_id", "expected_blocks"),
    )
    return summarize(
        queued,
        "snapshot_id",
        "count(batch_no) AS copy_messages",
        "max(batch_no) + 1 AS batch_count",
        "sum(size_bytes) AS file_bytes",
        "max(delay_s) AS last_delay_s",
        "bigint(max(expected_blocks)) AS expected_blocks",
        "count(expected_blocks) AS await_messages",
    )


def stream_partition_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Partition records as they arrive, and summarize the output by snapshot, key range and scope type."""
    context = _create_streams(spark, data_dir, output_dir)
    wait_for(arrivals.partition_records(context))
    return summarize(
        context.read_files(
            arrivals.PARTITIONED_RECORDS, arrivals.PARTITIONED_RECORD_SCHEMA
        ),
        ["snapshot_id", "partition_id", "scope_type"],
        "count(*) AS record_count",
        "min(record_id) AS first_record_id",
        "max(record_id) AS last_record_id",
    )


def stream_record_counters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Partition records as they arrive, and return the disposition counts per resource type observed while writing."""
    context = _create_streams(spark, data_dir, output_dir)
    with BatchLog(context.store):
        wait_for(arrivals.partition_records(context))
    return arrivals.record_counts(context.store)


def stream_finished_work(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag whether each queue message's work was already complete in the progress ledger when it arrived."""
    context = _create_streams(spark, data_dir, output_dir, RUN_TIME, "progress_markers")
    wait_for(queues.flag_completed_messages(context))
    return (
        queues.sifted_messages(context.store)
        .read()
        .select("message_id", "stage", "snapshot_id", "is_finished")
    )


def stream_dedupe_notifications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate notifications, regardless of how often or how late they are redelivered."""
    context = _create_streams(spark, data_dir, output_dir)
    wait_for(arrivals.dedupe_notifications(context))
    return context.read_files(arrivals.FIRST_DELIVERIES, NOTIFICATIONS).selectExpr(
        "message_id",
        "snapshot_id",
        "resource_type",
        "data_uri",
        "event_ts",
        "received_ts",
    )


def stream_copy_completion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit one completion event per file once all of its listed blocks have arrived."""
    context = _create_streams(spark, data_dir, output_dir)
    wait_for(copies.detect_completed_copies(context))
    return copies.completed_copies(context.store).read()


def stream_stalled_copies(
    spark: SparkSession,
    data_dir: str,
    timeout_s: int = copies.COPY_TIMEOUT_S,
    input_has_ended: bool = True,
    output_dir: str | None = None,
) -> DataFrame:
    """Report each copy that was missing blocks at its deadline. If the input has ended, treat all deadlines as passed."""
    context = _create_streams(spark, data_dir, output_dir)
    monitor = copies.StalledCopyMonitor(context.store, timeout_s)
    wait_for(monitor.start(context))
    if input_has_ended:
        monitor.pass_all_deadlines()
        wait_for(monitor.start(context))
    return monitor.reports.read()


def stream_close_hours(
    spark: SparkSession,
    data_dir: str,
    grace_s: int = GRACE_S,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the final counts and late notifications for each finalized hourly window of snapshot time."""
    context = _create_streams(spark, data_dir, output_dir)
    finalizer = HourlyWindowFinalizer(context.store, grace_s)
    wait_for(*finalizer.start(context))
    return finalizer.report()


def stream_hourly_containers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return running counts of notifications and snapshots per hourly container."""
    context = _create_streams(spark, data_dir, output_dir)
    wait_for(arrivals.count_containers(context))
    return arrivals.CONTAINER_COUNTS.read(context.store)


def stream_release_delayed(
    spark: SparkSession,
    data_dir: str,
    clock_times: Sequence[datetime] = RELEASE_TIMES,
    output_dir: str | None = None,
) -> DataFrame:
    """Release the delayed messages due at each clock time, and return each message's state and release round."""
    inputs = Inputs(spark, data_dir)
    store = open_store(inputs, output_dir)
    delay_queue = queues.DelayQueue(store)
    for time in clock_times:
        wait_for(
            delay_queue.start(StreamContext(inputs, store, clock=lambda now=time: now))
        )
    round_expr = f"int(array_position(array({', '.join(map(instant, clock_times))}), released_at))"
    return delay_queue.states().selectExpr(
        "message_id",
        "stage",
        "release_at",
        "release_state",
        f"{round_expr} AS release_round",
    )


def stream_deliver_notifications(
    spark: SparkSession,
    data_dir: str,
    clock_times: Sequence[datetime] = DELIVERY_TIMES,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish pending segments at the first clock time, then load files with visible notifications at each clock time.

    Return one row per notification, with the round in which it was settled and the record count loaded from its file.
    """
    inputs = Inputs(spark, data_dir)
    store = open_store(inputs, output_dir, "progress_markers", "stored_blobs")
    with Run(inputs, store, clock_times[0]) as run:
        process_segments(run, inputs.queue_messages)
    consumer = NotificationConsumer(store)
    join_keys = [*FILE_KEY_SCHEMA, "edition"]
    for time in clock_times:
        wait_for(
            consumer.start(StreamContext(inputs, store, clock=lambda now=time: now))
        )
    loaded_counts = summarize(
        get_loaded_documents(store).read(), join_keys, "count(*) AS records"
    )
    round_expr = f"int(array_position(array({', '.join(map(instant, clock_times))}), settled_at))"
    return (
        consumer.states()
        .join(loaded_counts, join_keys, "left")
        .selectExpr(
            *FILE_KEY_SCHEMA,
            "delay_s",
            "delivery_state",
            f"{round_expr} AS delivery_turn",
            "coalesce(records, 0) AS loaded_records",
        )
    )


def stream_release_forecast(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Forecast the load per hour and stage from the messages still in the delay queue at ``now``."""
    context = _create_streams(spark, data_dir, output_dir, now)
    delay_queue = queues.DelayQueue(context.store)
    wait_for(delay_queue.start(context))
    return summarize(
        delay_queue.held(),
        [f"{hour_start.sql('release_at')} AS hour_start", "stage"],
        "count(*) AS message_count",
        "count(DISTINCT snapshot_id) AS snapshot_count",
    )


def stream_expired_messages(
    spark: SparkSession,
    data_dir: str,
    now: datetime = RUN_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Return one row per message that was lost because its TTL expired before it was settled."""
    context = _create_streams(spark, data_dir, output_dir, now)
    monitor = queues.ExpiryMonitor(context.store)
    wait_for(monitor.start(context))
    return monitor.expired()


def stream_dead_letters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join fatal delivery attempts to their messages as both arrive, and return one row per dead letter."""
    context = _create_streams(spark, data_dir, output_dir)
    wait_for(queues.collect_dead_letters(context))
    return context.store.dead_letters.read().selectExpr(
        "message_id", "message_type", "snapshot_id", "payload"
    )


def stream_stage_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return running attempt counts and durations per hour, stage and outcome."""
    context = _create_streams(spark, data_dir, output_dir)
    wait_for(queues.count_attempts(context))
    return queues.STAGE_COUNTS.read(context.store)


def _create_streams(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    now: datetime = RUN_TIME,
    *seed_tables: str,
) -> StreamContext:
    inputs = Inputs(spark, data_dir)
    return StreamContext(
        inputs, open_store(inputs, output_dir, *seed_tables), clock=lambda: now
    )
