"""Snapshot file notifications and the working store locations derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from snapflow.functions.links import link_file_name, working_folder, working_path
from snapflow.functions.naming import container_name
from snapflow.operators.keyed import get_first_per_group
from snapflow.operators.settings import with_settings


def get_first_notifications(notifications: DataFrame, *columns: str) -> DataFrame:
    """Return the ``columns`` (default: all) of the notification with the lowest ``message_id`` for each snapshot."""
    if columns:
        notifications = notifications.selectExpr("snapshot_id", "message_id", *columns)
    return get_first_per_group(notifications, "snapshot_id", "message_id")


def get_first_notifications_for(
    df: DataFrame, notifications: DataFrame, *columns: str
) -> DataFrame:
    """Like :func:`get_first_notifications`, but only for the snapshots that have rows in ``df``."""
    snapshot_ids = df.select("snapshot_id").distinct()
    return get_first_notifications(notifications, *columns).join(
        snapshot_ids, "snapshot_id", "left_semi"
    )


def get_snapshot_settings(
    notifications: DataFrame, settings: DataFrame, *columns: str
) -> DataFrame:
    """Look up the settings ``columns`` for each snapshot by the resource type of its first notification."""
    first_notifications = get_first_notifications(notifications, "resource_type")
    return with_settings(first_notifications, settings, *columns).selectExpr(
        "snapshot_id", *columns
    )


def with_location(df: DataFrame, notification_col: str = "") -> DataFrame:
    """Add the working copy's ``container``, ``file_name``, ``folder`` and ``blob_path``.

    ``df`` must have a ``snapshot_name`` column. Notification fields are read from the struct ``notification_col`` if
    given, otherwise from top-level columns.
    """
    prefix = notification_col and f"{notification_col}."
    container = container_name(
        "snapshot_name", f"{prefix}event_ts", f"{prefix}utc_offset_min"
    )
    with_names = df.withColumns(
        {"container": container, "file_name": link_file_name(f"{prefix}data_uri")}
    )
    return with_names.withColumns(
        {"folder": working_folder("file_name"), "blob_path": working_path("file_name")}
    )
