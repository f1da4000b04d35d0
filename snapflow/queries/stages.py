"""Queries that run the four pipeline stages, end to end or individually, and report their outcomes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from snapflow.functions.times import DAY_S
from snapflow.jobs.copy_stages import await_copy, copy_blocks, start_copy
from snapflow.jobs.fanout import fan_out
from snapflow.jobs.grooming import publish_and_apply_retention
from snapflow.jobs.lost_segments import requeue_lost_segments
from snapflow.jobs.process_stage import process_segments, get_segment_stats
from snapflow.jobs.run import HAS_FAILED, Options, Run
from snapflow.jobs.service import resume
from snapflow.jobs.working_files import commit_and_process
from snapflow.operators.blocks import BLOCK_KEY, get_latest_staged_blocks
from snapflow.operators.guards import check_notifications, check_segment_messages
from snapflow.operators.keyed import lookup, summarize
from snapflow.operators.lines import EFFECTIVE_SCHEMA_VERSION
from snapflow.operators.messages import BLOCK_COPY, PROCESS, parse_messages
from snapflow.operators.progress import SEGMENT_KEY
from snapflow.plans.copy import MESSAGE_BYTES
from snapflow.queries.defaults import (
    AS_OF,
    DESTINATION,
    RUN_TIME,
    open_store,
    resolve_output_root,
)
from snapflow.sources.folders import checkpoint
from snapflow.sources.inputs import Inputs
from snapflow.sources.schemas import NOTIFICATIONS
from snapflow.sources.store import FILE_KEY_SCHEMA


def snapshot_fanout_job(
    spark: SparkSession,
    data_dir: str,
    now: datetime = RUN_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Run incoming snapshots through all stages, and return one row per published notification."""
    published = fan_out(spark, data_dir, resolve_output_root(spark, output_dir), now)
    return published.selectExpr(*FILE_KEY_SCHEMA, "record_count", "scope_id", "delay_s")


def resume_all_stages_job(
    spark: SparkSession,
    data_dir: str,
    now: datetime = RUN_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Resume the service from its queues, ledgers and store, and return each snapshot's progress."""
    return resume(spark, data_dir, resolve_output_root(spark, output_dir), now)


def start_copy_job(
    spark: SparkSession,
    data_dir: str,
    now: datetime = RUN_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Plan a copy for each unplanned snapshot, and return one row per enqueued block copy message."""
    inputs = Inputs(spark, data_dir)
    store = open_store(inputs, output_dir, "progress_markers")
    with Run(inputs, store, now) as run:
        start_copy(run, inputs.notifications)
    return parse_messages(store.queue(BLOCK_COPY).read(), BLOCK_COPY).selectExpr(
        "snapshot_id",
        "message_no",
        "batch_no",
        "blocks[0].start_offset AS start_offset",
        f"{MESSAGE_BYTES} AS size_bytes",
        "blocks.name AS block_names",
        "delay_s",
    )


def block_copy_job(
    spark: SparkSession,
    data_dir: str,
    now: datetime = RUN_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Process the block copy messages, and return one row per block in the ledger with its merge action."""
    inputs = Inputs(spark, data_dir)
    store = open_store(inputs, output_dir, "staged_blocks", "stored_blobs")
    with Run(inputs, store, now) as run:
        copy_blocks(run, inputs.queue_messages)
    latest = get_latest_staged_blocks(store.staged.read(), "merge_action")
    return latest.selectExpr(
        *BLOCK_KEY, "size_bytes", "coalesce(merge_action, 'kept') AS merge_action"
    )


def await_copy_job(
    spark: SparkSession,
    data_dir: str,
    now: datetime = RUN_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Commit fully copied files or reuse existing ones, and return one row per enqueued segment message."""
    inputs = Inputs(spark, data_dir)
    store = open_store(
        inputs, output_dir, "progress_markers", "staged_blocks", "stored_blobs"
    )
    with Run(inputs, store, now) as run:
        await_copy(run, inputs.queue_messages)
    files = store.committed_files.read().selectExpr(
        "snapshot_id", "file_bytes", "newly_committed"
    )
    queued = lookup(
        store.queue(PROCESS).read(), files, "snapshot_id", salt_by="message_no"
    )
    return parse_messages(queued, PROCESS).selectExpr(
        "snapshot_id",
        "segment_index",
        "total_segments",
        "file_bytes",
        "newly_committed",
        "partition_count",
        "target_type",
        "scope_id",
        "routing_type",
    )


def process_segments_job(
    spark: SparkSession,
    data_dir: str,
    now: datetime = RUN_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Process the pending segments in the queue, and return one row per output file."""
    inputs = Inputs(spark, data_dir)
    store = open_store(inputs, output_dir, "progress_markers", "stored_blobs")
    with Run(inputs, store, now) as run:
        process_segments(run, inputs.queue_messages)
    return store.manifest.read().selectExpr(
        *FILE_KEY_SCHEMA,
        "file_path",
        "record_count",
        "first_resource_id",
        "last_resource_id",
        "delay_s",
    )


def segment_record_counts(
    spark: SparkSession,
    data_dir: str,
    now: datetime = RUN_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Process pending segments, and return each completed segment's document counts by disposition and invalid ids."""
    inputs = Inputs(spark, data_dir)
    store = open_store(inputs, output_dir, "progress_markers", "stored_blobs")
    with Run(inputs, store, now) as run:
        process_segments(run, inputs.queue_messages)
    return get_segment_stats(store)


def process_with_setting_updates_job(
    spark: SparkSession,
    data_dir: str,
    now: datetime = RUN_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Process a backlog using the settings as of each message's enqueue time. Return one row per segment message."""
    inputs = Inputs(spark, data_dir)
    store = open_store(inputs, output_dir, "progress_markers", "stored_blobs")
    outcome = """CASE WHEN outcome = 'process' THEN 'completed'
                      WHEN outcome IN ('broken_line', 'bad_spread') THEN 'failed'
                      ELSE outcome END AS outcome"""
    completed_exprs = {
        "schema_used": EFFECTIVE_SCHEMA_VERSION,
        "file_count": "coalesce(files, 0)",
        "record_count": "coalesce(records, 0)",
        "last_delay_s": "last_delay",
    }
    with Run(inputs, store, now, Options(updated_settings=True)) as run:
        results = process_segments(run, inputs.queue_messages)
        agg_exprs = (
            "count(*) AS files",
            "sum(record_count) AS records",
            "max(delay_s) AS last_delay",
        )
        report = lookup(
            results,
            summarize(store.manifest.read(), SEGMENT_KEY, *agg_exprs),
            SEGMENT_KEY,
            "left",
        ).selectExpr(
            "message_id",
            "snapshot_id",
            outcome,
            *(
                f"IF(outcome = 'process', {expr}, NULL) AS {name}"
                for name, expr in completed_exprs.items()
            ),
        )
        return store.save("reports/segment_messages", report)


def commit_and_process_files_job(
    spark: SparkSession,
    data_dir: str,
    now: datetime = RUN_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Copy each file by block, commit and verify the copy, and process its pending segments. Return one row per file."""
    inputs = Inputs(spark, data_dir)
    store = open_store(inputs, output_dir, "progress_markers", "stored_blobs")
    with Run(inputs, store, now) as run:
        return commit_and_process(run, inputs.queue_messages)


def requeue_lost_segments_job(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    ttl_s: int = DAY_S,
    output_dir: str | None = None,
) -> DataFrame:
    """Requeue unfinished segments that have no pending message, and report whether each was requeued."""
    inputs = Inputs(spark, data_dir)
    store = open_store(
        inputs, output_dir, "queue_messages", "progress_markers", "stored_blobs"
    )
    with Run(inputs, store, as_of) as run:
        return requeue_lost_segments(run, ttl_s)


def publish_and_groom_job(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish pending segments with sidecars, apply retention and summarize each container's remaining contents."""
    inputs = Inputs(spark, data_dir)
    store = open_store(inputs, output_dir, "progress_markers", "stored_blobs")
    with Run(inputs, store, as_of, Options(sidecars=DESTINATION)) as run:
        return publish_and_apply_retention(run, inputs.queue_messages, as_of)


def notification_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report whether each notification starts a copy, or the reason it does not, and quarantine failures."""
    inputs = Inputs(spark, data_dir)
    results = checkpoint(
        check_notifications(
            inputs.notifications,
            inputs.type_settings,
            inputs.progress_markers,
            inputs.source_blocks,
        ).selectExpr(*NOTIFICATIONS, "outcome")
    )
    open_store(inputs, output_dir).save(
        "failures/notifications", results.filter(HAS_FAILED)
    )
    return results.selectExpr(
        "message_id", "snapshot_id", "lower(resource_type) AS resource_type", "outcome"
    )


def segment_guard_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether to fail, skip or process each segment message, without reading segment data."""
    inputs = Inputs(spark, data_dir)
    results = check_segment_messages(
        inputs.queue_messages,
        inputs.type_settings,
        inputs.progress_markers,
        inputs.stored_blobs,
    )
    return results.selectExpr(
        "message_id",
        "snapshot_id",
        "IF(is_valid, segment_index, NULL) AS segment_index",
        "outcome",
    )
