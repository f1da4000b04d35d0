"""Queries over block listings and copy progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapflow.operators.blocks import (
    compare_with_listing,
    classify_copy_states,
    find_missing_ranges,
    reassemble_files,
    find_stalled_snapshots,
)
from snapflow.reports.snapshots import announced_file_sizes, feed_health
from snapflow.sources.inputs import Inputs


def snapshot_file_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and block count of every file referenced by a notification."""
    inputs = Inputs(spark, data_dir)
    return announced_file_sizes(
        inputs.notifications, inputs.source_blocks, inputs.type_settings
    )


def copy_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each snapshot's staged blocks with its listing, detecting mismatches even when the counts agree."""
    inputs = Inputs(spark, data_dir)
    return compare_with_listing(inputs.source_blocks, inputs.staged_blocks).drop(
        "staged_bytes"
    )


def classify_snapshot_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the copy state of every listed snapshot."""
    inputs = Inputs(spark, data_dir)
    return classify_copy_states(
        inputs.source_blocks,
        inputs.staged_blocks,
        inputs.progress_markers,
        inputs.stored_blobs,
    )


def reassemble_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blocks of every fully staged file in listing order, with their offsets."""
    inputs = Inputs(spark, data_dir)
    return reassemble_files(inputs.source_blocks, inputs.staged_blocks)


def missing_block_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimal set of byte ranges needed to complete each stalled copy."""
    inputs = Inputs(spark, data_dir)
    stalled = find_stalled_snapshots(inputs.progress_markers, inputs.stored_blobs)
    return find_missing_ranges(inputs.source_blocks, inputs.staged_blocks, stalled)


def snapshot_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time gap and size change between each snapshot and the previous one in its feed."""
    inputs = Inputs(spark, data_dir)
    return feed_health(inputs.notifications, inputs.source_blocks)
