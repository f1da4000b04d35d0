"""Reload settings, maintaining the update log, the entries in effect and the rejected updates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from snapflow.operators.settings import (
    get_current_entries,
    parse_updates,
    build_settings_timeline,
)
from snapflow.plans.release import Destination
from snapflow.sources.store import Store


def reload_settings(store: Store, updates: DataFrame) -> DataFrame:
    """Ingest updates, which may be out of order or replayed, then save and return the entries now in effect."""
    return store.save(
        "settings/in_force",
        get_current_entries(parse_updates(_ingest_updates(store, updates))),
    )


def reload_timeline(store: Store, settings: DataFrame, updates: DataFrame) -> DataFrame:
    """Ingest updates like :func:`reload_settings`, then save and return the timeline from the startup ``settings``."""
    return store.save(
        "settings/timeline",
        build_settings_timeline(settings, _ingest_updates(store, updates)),
    )


def get_sidecar_destination(
    updates: DataFrame, default: Destination | None
) -> Destination | None:
    """Resolve the service-wide ``sidecars`` setting: ``account:NAME;queue:NAME`` enables it, other values disable it."""
    if updates.filter("setting = 'sidecars'").isEmpty():
        return default
    entries = parse_updates(updates).filter("setting = 'sidecars' AND update_accepted")
    if entries.isEmpty():
        return default
    destination_entries = get_current_entries(entries).filter(
        "resource_type IN ('account', 'queue')"
    )
    names = dict(destination_entries.select("resource_type", "setting_value").collect())
    return Destination(names["account"], names["queue"]) if len(names) == 2 else None


def _ingest_updates(store: Store, updates: DataFrame) -> DataFrame:
    """Append the updates to the log, save the validation errors of rejected ones, and return the full log."""
    store.setting_updates.receive(updates)
    # Deduplicate, since concurrent stages may have appended the same update.
    update_log = store.setting_updates.read().distinct()
    errors = parse_updates(update_log).selectExpr(
        "update_id", "effective_from", "setting", "entry_no", "entry", "fault"
    )
    store.save("settings/rejected", errors.filter("fault IS NOT NULL"))
    return update_log
