"""Queries that validate, parse and route queue messages and notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapflow.functions.links import count_signatures, redact_signatures
from snapflow.operators.attempts import deduplicate_attempts
from snapflow.operators.blocks import explode_ranges
from snapflow.operators.keyed import union_tables
from snapflow.operators.messages import (
    AWAIT_COPY,
    BLOCK_COPY,
    PROCESS,
    describe_messages,
    deduplicate_messages,
    get_messages_with_resource_type,
    get_valid_messages,
)
from snapflow.operators.notifications import with_location
from snapflow.operators.settings import with_destination, with_settings
from snapflow.queries.defaults import open_store
from snapflow.reports.queues import shard_loads
from snapflow.reports.snapshots import find_folder_collisions
from snapflow.sources.folders import checkpoint
from snapflow.sources.inputs import Inputs


def validate_stage_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the validation errors for each queue message, and quarantine invalid messages with their body."""
    inputs = Inputs(spark, data_dir)
    validated = describe_messages(inputs.queue_messages).selectExpr(
        "message_id",
        "stage",
        "is_valid",
        "problems",
        "IF(is_valid, NULL, body) AS body",
    )
    results = checkpoint(deduplicate_messages(validated))
    open_store(inputs, output_dir).save(
        "failures/invalid_messages", results.filter("NOT is_valid").drop("is_valid")
    )
    return results.drop("body")


def parse_block_copy_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid block copy messages into one typed row per byte range."""
    messages = deduplicate_messages(
        get_valid_messages(Inputs(spark, data_dir).queue_messages, BLOCK_COPY)
    )
    return explode_ranges(messages).selectExpr(
        "message_id",
        "entry_no",
        "snapshot_id",
        "block_name",
        "start_offset",
        "size_bytes",
        "resource_type",
        "container",
        "blob_path",
        "snapshot_ts",
        "version AS message_version",
    )


def parse_await_and_segment_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid await or segment message into a typed row, with defaults applied."""
    messages = Inputs(spark, data_dir).queue_messages
    common_cols = (
        "message_id",
        "stage",
        "resource_type",
        "data_uri",
        "notification.event_ts",
        "lower(correlation_id) AS correlation_id",
        "version AS message_version",
    )
    segment_cols = (
        "segment_index",
        "total_segments",
        "partition_count",
        "target_type",
        "scope_id",
        "routing_type",
    )
    return deduplicate_messages(
        union_tables(
            get_valid_messages(messages, AWAIT_COPY).selectExpr(
                *common_cols, "expected_blocks"
            ),
            get_valid_messages(messages, PROCESS).selectExpr(
                *common_cols, *segment_cols
            ),
        )
    )


def route_storage_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the load per stage and storage shard, and quarantine unroutable messages."""
    inputs = Inputs(spark, data_dir)
    messages = get_messages_with_resource_type(
        inputs.notifications, inputs.queue_messages
    )
    routed = checkpoint(with_destination(messages, inputs.type_settings))
    unroutable = routed.filter("NOT is_routable").selectExpr(
        "message_id", "stage", "snapshot_id", "resource_type", "destination AS reason"
    )
    open_store(inputs, output_dir).save("failures/unroutable", unroutable)
    return shard_loads(routed)


def snapshot_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly container, folder and path of each notification's working copy."""
    inputs = Inputs(spark, data_dir)
    locations = with_location(
        with_settings(
            deduplicate_messages(inputs.notifications),
            inputs.type_settings,
            "snapshot_name",
        )
    )
    return locations.selectExpr(
        "message_id", "container", "file_name", "folder", "blob_path"
    )


def location_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find working folders that more than one snapshot maps to."""
    inputs = Inputs(spark, data_dir)
    return find_folder_collisions(inputs.notifications, inputs.type_settings)


def redact_signed_uris(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return notification URIs and delivery attempt error messages with all signatures redacted."""
    inputs = Inputs(spark, data_dir)
    uris = deduplicate_messages(inputs.notifications.filter("data_uri IS NOT NULL"))
    errors = deduplicate_attempts(
        inputs.delivery_attempts.filter("error_text IS NOT NULL")
    )
    texts = union_tables(
        uris.selectExpr(
            "'notification' AS origin", "message_id", "0 AS attempt", "data_uri AS text"
        ),
        errors.selectExpr(
            "'attempt' AS origin", "message_id", "attempt", "error_text AS text"
        ),
    )
    redacted = texts.withColumns(
        {
            "safe_text": redact_signatures("text"),
            "hidden_count": count_signatures("text"),
        }
    )
    return redacted.drop("text")
