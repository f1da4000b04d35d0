"""Builders for small input tables. All tenants, URIs and signatures are synthetic test data."""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from snapflow.sources.schemas import INPUT_TABLES, RESOURCE, to_struct_ddl

START = datetime(2025, 3, 1, tzinfo=timezone.utc)
TYPE = "acme.compute/boxes"
GUID = "0a1b2c3d-4e5f-6a7b-8c9d-0e1f2a3b4c5d"

_ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "ARRAY<STRING>": pa.list_(pa.string()),
    "MAP<STRING, STRING>": pa.map_(pa.string(), pa.string()),
}
_ARROW_TYPES[to_struct_ddl(RESOURCE)] = pa.struct(
    {name: _ARROW_TYPES[sql_type] for name, sql_type in RESOURCE.items()}
)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables under ``folder``, leaving unspecified tables empty."""
    return add_rows(folder, **{name: tables.get(name, []) for name in INPUT_TABLES})


def add_rows(folder: Path | str, **tables: list[dict]) -> str:
    """Append rows to each given table as one new Parquet file."""
    for name, rows in tables.items():
        schema = pa.schema(
            {
                column: _ARROW_TYPES[sql_type]
                for column, sql_type in INPUT_TABLES[name].items()
            }
        )
        table_dir = Path(folder, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        temp_path = table_dir / f".{uuid.uuid4().hex}"
        pq.write_table(pa.Table.from_pylist(rows, schema), temp_path)
        temp_path.rename(table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(folder)


def at(**since_start: float) -> datetime:
    return START + timedelta(**since_start)


def settings(resource_type: str = TYPE, **changed) -> dict:
    return {
        "resource_type": resource_type,
        "snapshot_name": "boxes",
        "enabled_copy": True,
        "enabled_process": True,
        "schema_version": "5.0",
        "partition_count": 2,
        "segment_bytes": 1000,
        "target_type": "boxes/state",
        "scope_id": "/",
        "routing_type": 1,
        "blocks_per_message": 2,
        "batch_limit": 2,
        "copy_timeout_s": 60,
        "copy_spread_s": 10,
        "process_spread_s": 10,
        "shard_index": 1,
        **changed,
    }


def notification(message_id: int, snapshot_id: int, **changed) -> dict:
    return {
        "message_id": message_id,
        "snapshot_id": snapshot_id,
        "resource_type": TYPE,
        "resource_id": "/publishers/acme/feeds/1",
        "event_action": "snapshot",
        "provider": "acme.compute",
        "data_uri": f"https://files.example/out/file-{snapshot_id}.json?sig=made-up",
        "event_ts": START,
        "utc_offset_min": 0,
        "received_ts": at(minutes=1),
        "client_tenant": "client",
        "publisher": "acme",
        "tags": {"env": "test", "empty": None},
        **changed,
    }


def blocks(snapshot_id: int, *sizes: int) -> list[dict]:
    return [
        {
            "snapshot_id": snapshot_id,
            "block_pos": 10 * n,
            "block_name": f"b{len(sizes) - n}",
            "size_bytes": size,
        }
        for n, size in enumerate(sizes)
    ]


def staged(source_blocks: list[dict], when: datetime = START) -> list[dict]:
    return [{**block, "staged_at": when} for block in source_blocks]


def lines(snapshot_id: int, *texts: str | dict) -> list[dict]:
    return [
        {
            "line_id": 1000 * snapshot_id + n,
            "snapshot_id": snapshot_id,
            "line_text": (
                text if isinstance(text, str) else json.dumps(text, ensure_ascii=False)
            ),
        }
        for n, text in enumerate(texts)
    ]


def make_message(
    message_id: int, stage: str, snapshot_id: int, body: dict | str | None, **changed
) -> dict:
    return {
        "message_id": message_id,
        "stage": stage,
        "snapshot_id": snapshot_id,
        "enqueued_at": START,
        "delay_s": 0,
        "body": json.dumps(body) if isinstance(body, dict) else body,
        **changed,
    }


def make_nested_notification(**changed) -> dict:
    return {
        "resource_type": TYPE,
        "resource_id": "/publishers/acme/feeds/1",
        "provider": "acme.compute",
        "data_uri": "https://files.example/out/file.json?sig=made-up",
        "event_ts": "2025-03-01T05:30:00.000+05:30",
        **changed,
    }


def make_copy_body(*names_and_sizes: tuple[str, int], **changed) -> dict:
    return {
        "partner_uri": "https://files.example/out/file.json?sig=made-up",
        "snapshot_ts": "2025-03-01T00:00:00Z",
        "resource_type": TYPE,
        "container": "snap-boxes-2025030100",
        "blob_path": "file/file.json",
        "blocks": [
            {"name": name, "start_offset": 2**33, "size": size}
            for name, size in names_and_sizes
        ],
        **changed,
    }


def make_await_body(expected_blocks: int, **changed) -> dict:
    return {
        "notification": make_nested_notification(),
        "expected_blocks": expected_blocks,
        **changed,
    }


def make_segment_body(segment_index: int, total_segments: int, **changed) -> dict:
    return {
        "notification": make_nested_notification(),
        "partner_uri": "https://files.example/out/file.json?sig=made-up",
        "snapshot_ts": "2025-02-28T16:00:00-08:00",
        "container": "snap-boxes-2025030100",
        "folder": "file",
        "blob_path": "file/file.json",
        "target_type": "boxes/state",
        "segment_index": segment_index,
        "total_segments": total_segments,
        "partition_count": 2,
        **changed,
    }


def marker(
    snapshot_id: int,
    name: str,
    segment_index: int | None = None,
    when: datetime = START,
) -> dict:
    return {
        "snapshot_id": snapshot_id,
        "marker": name,
        "segment_index": segment_index,
        "done_at": when,
    }


def blob(
    container: str = "snap-boxes-2025030100", blob_path: str = "other", **changed
) -> dict:
    return {
        "container": container,
        "blob_path": blob_path,
        "shard_index": 1,
        "size_bytes": 5,
        "modified_at": START,
        **changed,
    }


def attempt(
    message_id: int, number: int, stage: str, outcome: str | None, **changed
) -> dict:
    return {
        "message_id": message_id,
        "attempt": number,
        "stage": stage,
        "outcome": outcome,
        "started_at": at(minutes=number),
        "finished_at": at(minutes=number, seconds=1),
        **changed,
    }


def make_policy(stage: str, max_attempts: int = 2, **changed) -> dict:
    return {
        "stage": stage,
        "max_attempts": max_attempts,
        "backoff_delta_s": 60,
        "backoff_max_s": 600,
        "worker_limit": 2,
        **changed,
    }


def update(
    update_id: int, setting: str, text: str | None, when: datetime = START
) -> dict:
    return {
        "update_id": update_id,
        "component": "any",
        "effective_from": when,
        "setting": setting,
        "setting_text": text,
    }
