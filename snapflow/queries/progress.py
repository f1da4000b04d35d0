"""Queries for the progress ledger and snapshot retention."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from snapflow.functions.times import instant
from snapflow.jobs.grooming import groom
from snapflow.jobs.upserts import compact_progress
from snapflow.operators.progress import compute_segment_progress
from snapflow.operators.retention import CONTAINER_KEY, find_at_risk_copies
from snapflow.queries.defaults import AS_OF, FIRST_LOAD_END, open_store
from snapflow.reports.snapshots import stage_latencies
from snapflow.sources.inputs import Inputs


def compact_progress_ledger(
    spark: SparkSession,
    data_dir: str,
    first_load_end: datetime = FIRST_LOAD_END,
    output_dir: str | None = None,
) -> DataFrame:
    """Load progress markers in two batches split at ``first_load_end``, and return the deduplicated ledger."""
    inputs = Inputs(spark, data_dir)
    store = open_store(inputs, output_dir)
    markers = inputs.progress_markers
    in_first_load = f"done_at < {instant(first_load_end)}"
    compact_progress(store, markers.filter(in_first_load))
    return compact_progress(store, markers.filter(f"NOT {in_first_load}"))


def unfinished_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's completed segment count and first pending segment."""
    inputs = Inputs(spark, data_dir)
    return compute_segment_progress(inputs.queue_messages, inputs.progress_markers)


def snapshot_stage_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time each snapshot spent in each stage."""
    inputs = Inputs(spark, data_dir)
    return stage_latencies(inputs.notifications, inputs.progress_markers)


def groom_snapshots_job(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Remove expired containers from a copy of the blob listing, and return each container's retention decision."""
    inputs = Inputs(spark, data_dir)
    decisions = groom(
        open_store(inputs, output_dir, "stored_blobs"), inputs.type_settings, as_of
    )
    return decisions.selectExpr(
        *CONTAINER_KEY, "snapshot_name", "stamp", "verdict", "blob_count", "size_bytes"
    )


def grooming_hazards(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find working copies that retention would delete before they are fully processed."""
    inputs = Inputs(spark, data_dir)
    return find_at_risk_copies(
        inputs.stored_blobs,
        inputs.type_settings,
        inputs.progress_markers,
        inputs.queue_messages,
        as_of,
    )
