"""Explicit schemas for all inputs. Schema inference is never used."""

from __future__ import annotations

from collections.abc import Mapping

Schema = Mapping[str, str]


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


def to_struct_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL ``STRUCT`` type for a nested column."""
    return f"STRUCT<{to_ddl(schema)}>"


NOTIFICATIONS = {
    "message_id": "BIGINT",
    "snapshot_id": "BIGINT",
    "resource_type": "STRING",
    "resource_id": "STRING",
    "event_action": "STRING",
    "provider": "STRING",
    "data_uri": "STRING",
    "event_ts": "TIMESTAMP",
    "utc_offset_min": "INT",
    "origin_ts": "TIMESTAMP",
    "received_ts": "TIMESTAMP",
    "correlation_id": "STRING",
    "routing_type": "INT",
    "home_tenant": "STRING",
    "client_tenant": "STRING",
    "resource_location": "STRING",
    "publisher": "STRING",
    "event_source": "STRING",
    "is_replayed": "BOOLEAN",
    "tags": "MAP<STRING, STRING>",
}

RESOURCE = {
    "id": "STRING",
    "name": "STRING",
    "type": "STRING",
    "location": "STRING",
    "kind": "STRING",
    "managed_by": "STRING",
    "sku": "STRING",
    "plan": "STRING",
    "identity": "STRING",
    "system_data": "STRING",
    "extended_location": "STRING",
    "display_name": "STRING",
    "api_version": "STRING",
    "zones": "ARRAY<STRING>",
    "tags": "MAP<STRING, STRING>",
    "properties": "STRING",
}

DOCUMENT_V3 = {
    "resource_id": "STRING",
    "home_tenant": "STRING",
    "resource_home_tenant": "STRING",
    "is_builtin": "BOOLEAN",
    "resource": to_struct_ddl(RESOURCE),
}
ADDED_IN_V5 = {"additional": "MAP<STRING, STRING>"}
DOCUMENT_V5 = {**DOCUMENT_V3, **ADDED_IN_V5}

RESOURCE_RECORDS = {
    "record_id": "BIGINT",
    "snapshot_id": "BIGINT",
    "resource_type": "STRING",
    **DOCUMENT_V3,
}

SNAPSHOT_LINES = {"line_id": "BIGINT", "snapshot_id": "BIGINT", "line_text": "STRING"}

SOURCE_BLOCKS = {
    "snapshot_id": "BIGINT",
    "block_pos": "BIGINT",
    "block_name": "STRING",
    "size_bytes": "BIGINT",
}

STAGED_BLOCKS = {
    "snapshot_id": "BIGINT",
    "block_name": "STRING",
    "size_bytes": "BIGINT",
    "staged_at": "TIMESTAMP",
}

QUEUE_MESSAGES = {
    "message_id": "BIGINT",
    "stage": "STRING",
    "snapshot_id": "BIGINT",
    "enqueued_at": "TIMESTAMP",
    "delay_s": "INT",
    "ttl_s": "INT",
    "replay_of": "BIGINT",
    "body": "STRING",
}

DELIVERY_ATTEMPTS = {
    "message_id": "BIGINT",
    "attempt": "INT",
    "stage": "STRING",
    "worker": "STRING",
    "started_at": "TIMESTAMP",
    "finished_at": "TIMESTAMP",
    "outcome": "STRING",
    "error_text": "STRING",
}

PROGRESS_MARKERS = {
    "snapshot_id": "BIGINT",
    "marker": "STRING",
    "segment_index": "INT",
    "done_at": "TIMESTAMP",
}

STORED_BLOBS = {
    "container": "STRING",
    "blob_path": "STRING",
    "shard_index": "INT",
    "snapshot_id": "BIGINT",
    "blob_kind": "STRING",
    "size_bytes": "BIGINT",
    "modified_at": "TIMESTAMP",
}

TYPE_SETTINGS = {
    "resource_type": "STRING",
    "snapshot_name": "STRING",
    "enabled_copy": "BOOLEAN",
    "enabled_process": "BOOLEAN",
    "schema_version": "STRING",
    "partition_count": "INT",
    "segment_bytes": "BIGINT",
    "target_type": "STRING",
    "scope_id": "STRING",
    "routing_type": "INT",
    "blocks_per_message": "INT",
    "batch_limit": "INT",
    "copy_timeout_s": "INT",
    "copy_spread_s": "INT",
    "process_spread_s": "INT",
    "shard_index": "INT",
    "allowed_tenants": "ARRAY<STRING>",
}

SETTING_UPDATES = {
    "update_id": "BIGINT",
    "component": "STRING",
    "effective_from": "TIMESTAMP",
    "setting": "STRING",
    "setting_text": "STRING",
}

STAGE_POLICIES = {
    "stage": "STRING",
    "max_attempts": "INT",
    "backoff_delta_s": "INT",
    "backoff_max_s": "INT",
    "worker_limit": "INT",
}

INPUT_TABLES = {
    "notifications": NOTIFICATIONS,
    "source_blocks": SOURCE_BLOCKS,
    "staged_blocks": STAGED_BLOCKS,
    "snapshot_lines": SNAPSHOT_LINES,
    "resource_records": RESOURCE_RECORDS,
    "queue_messages": QUEUE_MESSAGES,
    "delivery_attempts": DELIVERY_ATTEMPTS,
    "progress_markers": PROGRESS_MARKERS,
    "stored_blobs": STORED_BLOBS,
    "type_settings": TYPE_SETTINGS,
    "setting_updates": SETTING_UPDATES,
    "stage_policies": STAGE_POLICIES,
}
