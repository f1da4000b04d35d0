"""Queries that parse and apply setting updates and report their impact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapflow.jobs.settings import reload_settings
from snapflow.operators.blocks import count_arrivals
from snapflow.operators.guards import (
    check_await_messages,
    check_copy_messages,
    check_notifications,
    check_segment_messages,
)
from snapflow.operators.messages import deduplicate_messages, with_envelope
from snapflow.operators.settings import (
    apply_updates,
    parse_updates,
    get_updated_setting,
    with_settings_as_of,
)
from snapflow.queries.defaults import open_store
from snapflow.reports.settings import (
    compare_allow_lists,
    outcome_changes,
    partition_reassignments,
    find_missing_settings,
)
from snapflow.sources.folders import materialize
from snapflow.sources.inputs import Inputs

_REQUIRED_INTAKE_SETTINGS = (
    "enabled_copy",
    "blocks_per_message",
    "partition_count",
    "shard_index",
    "segment_bytes",
)


def parse_setting_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per update entry, with its canonical value or the validation error that rejects the update."""
    entries = parse_updates(Inputs(spark, data_dir).setting_updates).filter(
        "entry_no IS NOT NULL"
    )
    return entries.selectExpr(
        "update_id",
        "setting",
        "entry_no",
        "resource_type",
        "setting_value",
        "fault",
        "update_accepted",
    )


def reload_settings_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the update log starting from empty settings, and return one row per effective entry."""
    inputs = Inputs(spark, data_dir)
    return reload_settings(open_store(inputs, output_dir), inputs.setting_updates)


def missing_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing required settings per stage and resource type, with the resulting message and snapshot failures."""
    inputs = Inputs(spark, data_dir)
    messages = inputs.queue_messages
    settings = inputs.type_settings
    markers = inputs.progress_markers
    blobs = inputs.stored_blobs
    blocks = inputs.source_blocks
    return find_missing_settings(
        with_envelope(
            check_notifications(inputs.notifications, settings, markers, blocks)
        ),
        check_copy_messages(messages, settings, blobs),
        check_await_messages(
            messages,
            settings,
            markers,
            blobs,
            count_arrivals(blocks, inputs.staged_blocks),
        ),
        check_segment_messages(messages, settings, markers, blobs),
    )


def intake_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per resource type, the notifications whose intake outcome would change under all accepted updates."""
    inputs = Inputs(spark, data_dir)
    initial = inputs.type_settings
    markers = inputs.progress_markers
    blocks = inputs.source_blocks
    updated = materialize(apply_updates(initial, inputs.setting_updates))
    before, after = (
        check_notifications(inputs.notifications, settings, markers, blocks)
        for settings in (initial, updated)
    )
    return outcome_changes(before, after)


def settings_as_of_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the updated settings in effect when each notification was received."""
    inputs = Inputs(spark, data_dir)
    notifications = deduplicate_messages(
        inputs.notifications.selectExpr("message_id", "resource_type", "received_ts")
    )
    is_configured = " AND ".join(
        f"{name} IS NOT NULL" for name in _REQUIRED_INTAKE_SETTINGS
    )
    return with_settings_as_of(
        notifications, inputs.setting_updates, "received_ts", _REQUIRED_INTAKE_SETTINGS
    ).selectExpr(
        "message_id", *_REQUIRED_INTAKE_SETTINGS, f"{is_configured} AS is_configured"
    )


def partition_count_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the updated partition counts reassign records and scopes across key ranges."""
    inputs = Inputs(spark, data_dir)
    new_counts = get_updated_setting(inputs.setting_updates, "partition_count")
    return partition_reassignments(
        inputs.resource_records, inputs.type_settings, new_counts
    )


def allowlist_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tenants whose records are newly allowed or filtered out by the updated allow-lists."""
    inputs = Inputs(spark, data_dir)
    new_allow_lists = get_updated_setting(inputs.setting_updates, "allowed_tenants")
    return compare_allow_lists(
        inputs.resource_records, inputs.type_settings, new_allow_lists
    )
