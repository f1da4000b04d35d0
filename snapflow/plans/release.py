"""Notify consumers of written files, staggering the notifications to avoid overloading them."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from snapflow.functions.json_text import to_json_object
from snapflow.functions.naming import sidecar_file
from snapflow.functions.pacing import release_delay
from snapflow.functions.rule import quoted
from snapflow.functions.times import DAY_S, instant, plus_seconds
from snapflow.operators.keyed import Keys, to_key_list
from snapflow.sources.store import COPIED_ATTRIBUTES

NOTIFICATION_TTL_S = 2 * DAY_S
LINK_TTL_S = 7 * DAY_S

SIDECAR_SCHEMA = {
    "group_no": "INT",
    "delay_s": "BIGINT",
    "account_name": "STRING",
    "queue_name": "STRING",
}


@dataclass(frozen=True)
class Destination:
    """Target account and queue for derived notifications, as recorded in sidecar files."""

    account_name: str
    queue_name: str


def with_group_no(files: DataFrame, partition_keys: Keys) -> DataFrame:
    """Add a zero-based ``group_no``, ordered by key range and scope type, and ``group_count``.

    A window is safe here: each window partition has at most one row per key range and scope type, regardless of the
    record count.
    """
    partition_clause = f"PARTITION BY {', '.join(to_key_list(partition_keys))}"
    return files.selectExpr(
        "*",
        f"row_number() OVER ({partition_clause} ORDER BY partition_id, scope_type) - 1 AS group_no",
        f"count(*) OVER ({partition_clause}) AS group_count",
    )


def with_release_delay(numbered_files: DataFrame) -> DataFrame:
    """Add ``delay_s`` to stagger the files from :func:`with_group_no` over their ``process_spread_s``."""
    return numbered_files.withColumn(
        "delay_s", release_delay("group_no", "group_count", "process_spread_s")
    )


def derive_notifications(
    files: DataFrame, now: datetime, *passthrough_columns: str
) -> DataFrame:
    """Derive one notification per written file from its snapshot's ``notification``, keeping ``passthrough_columns``."""
    queued_at = instant(now)
    return files.selectExpr(
        "snapshot_id",
        "segment_index",
        "partition_id",
        "scope_type",
        *(f"notification.{name}" for name in COPIED_ATTRIBUTES),
        "notification.resource_id AS scope_id",
        "notification.client_tenant AS resource_home_tenant",
        "'skipped' AS tags_lookup",
        "'fanout' AS internal_source",
        "data_uri",
        "size_bytes AS blob_size",
        "record_count",
        "delay_s",
        f"{queued_at} AS queued_at",
        f"{plus_seconds.sql(queued_at, 'delay_s')} AS visible_at",
        f"{plus_seconds.sql(queued_at, str(NOTIFICATION_TTL_S))} AS expires_at",
        f"{plus_seconds.sql(queued_at, str(LINK_TTL_S))} AS link_expires_at",
        *passthrough_columns,
    )


def build_sidecars(files: DataFrame, destination: Destination) -> DataFrame:
    """Replace each file's ``path`` with its sidecar path and add the sidecar's JSON ``content``."""
    files_with_destination = files.selectExpr(
        "*",
        f"{quoted(destination.account_name)} AS account_name",
        f"{quoted(destination.queue_name)} AS queue_name",
    )
    return files_with_destination.selectExpr(
        "* EXCEPT (path)",
        f"{sidecar_file.sql('path')} AS path",
        rf"{to_json_object(*SIDECAR_SCHEMA)} || '\n' AS content",
    )
