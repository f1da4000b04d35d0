"""Retention policy for the working store: identify expired hourly containers."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame

from snapflow.functions.naming import container_hour, container_snapshot_name
from snapflow.functions.times import instant
from snapflow.operators.keyed import lookup, broadcast_lookup, summarize
from snapflow.operators.progress import get_marker_flags, count_open_segments

RETENTION = timedelta(days=4)
CONTAINER_KEY = ["shard_index", "container"]

_BLOB_HASH = "xxhash64(container, blob_path)"


def with_retention_verdict(
    df: DataFrame,
    settings: DataFrame,
    as_of: datetime,
    retention: timedelta = RETENTION,
) -> DataFrame:
    """Add the retention ``verdict`` for each row's container, plus ``snapshot_name`` and ``stamp`` if it is managed.

    A container is managed only if its name belongs to a resource type on the same shard and ends in a valid hour.
    All other containers are 'foreign' and are never removed.
    """
    owners = settings.selectExpr(
        "shard_index", "snapshot_name AS _name", "true AS _is_owned"
    ).distinct()
    parsed = df.withColumns(
        {
            "_name": container_snapshot_name("container"),
            "_hour": container_hour("container"),
        }
    )
    is_managed = "(_is_owned AND _hour IS NOT NULL)"
    cutoff = instant(as_of.astimezone(timezone.utc) - retention)
    return broadcast_lookup(
        parsed, owners, ["shard_index", "_name"], "left"
    ).selectExpr(
        "* EXCEPT (_name, _hour, _is_owned)",
        f"IF({is_managed}, _name, NULL) AS snapshot_name",
        f"IF({is_managed}, _hour, NULL) AS stamp",
        f"IF({is_managed}, IF(_hour < {cutoff}, 'removed', 'kept'), 'foreign') AS verdict",
    )


def classify_containers(
    blobs: DataFrame,
    settings: DataFrame,
    as_of: datetime,
    retention: timedelta = RETENTION,
) -> DataFrame:
    """Return one row per container with its ``blob_count``, ``size_bytes`` and retention verdict."""
    containers = summarize(
        blobs, CONTAINER_KEY, "count(*) AS blob_count", "sum(size_bytes) AS size_bytes"
    )
    return with_retention_verdict(containers, settings, as_of, retention)


def find_at_risk_copies(
    blobs: DataFrame,
    settings: DataFrame,
    markers: DataFrame,
    messages: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Return working copies with pending work that retention would remove at ``as_of``, labeled by ``hazard``."""
    copies = blobs.filter("blob_kind = 'copy' AND snapshot_id IS NOT NULL")
    expired = with_retention_verdict(copies, settings, as_of).filter(
        "verdict = 'removed'"
    )
    expired = lookup(
        expired, get_marker_flags(markers), "snapshot_id", "left", salt_by=_BLOB_HASH
    )
    expired = lookup(
        expired,
        count_open_segments(messages, markers),
        "snapshot_id",
        "left",
        salt_by=_BLOB_HASH,
    )
    hazard_expr = """CASE WHEN is_stopped THEN NULL
                     WHEN segments_queued IS NOT TRUE THEN 'never_queued'
                     WHEN open_segments > 0 THEN 'open_segments' END AS hazard"""
    return expired.selectExpr(
        *CONTAINER_KEY,
        "blob_path",
        "snapshot_id",
        "size_bytes",
        hazard_expr,
        "coalesce(open_segments, 0) AS open_segments",
    ).filter("hazard IS NOT NULL")
