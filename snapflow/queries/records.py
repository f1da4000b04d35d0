"""Queries for typed resource records: allow-lists, scopes, ids, key ranges and output groups."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from snapflow.functions.times import instant
from snapflow.jobs.groups import (
    GROUP,
    announce_groups,
    read_sidecars,
    write_groups,
    write_sidecars,
)
from snapflow.jobs.upserts import upsert_resources
from snapflow.operators.keyed import summarize
from snapflow.operators.notifications import get_first_notifications_for
from snapflow.operators.records import (
    count_dispositions,
    get_first_invalid_records,
    ingested,
    repair_ids,
    with_allow_list,
    with_disposition,
    with_scope,
)
from snapflow.operators.resources import (
    count_changes,
    find_duplicate_resources,
    pair_successive_snapshots,
)
from snapflow.plans.release import Destination
from snapflow.queries.defaults import DESTINATION, FIRST_LOAD_END, RUN_TIME, open_store
from snapflow.sources.folders import ScratchDir, checkpoint, materialize
from snapflow.sources.inputs import Inputs


def filter_allowed_tenants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter records by their resource type's tenant allow-list, if one is configured."""
    inputs = Inputs(spark, data_dir)
    allowed = with_allow_list(inputs.resource_records, inputs.type_settings).filter(
        "is_allowed"
    )
    return allowed.selectExpr("record_id", "snapshot_id", "home_tenant", "has_list")


def derive_record_scopes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive each record's owning tenant and scope, and save the result partitioned by ``is_valid``."""
    inputs = Inputs(spark, data_dir)
    scoped = with_scope(inputs.resource_records).selectExpr(
        "record_id", "tenant", "scope_type", "scope_id", "is_valid"
    )
    return open_store(inputs, output_dir).save("scopes", scoped, "is_valid")


def normalize_resource_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each record's top-level and nested ids, and flag the ones that changed."""
    records = Inputs(spark, data_dir).resource_records
    original_cols = (
        "resource_id AS given_id",
        "resource.id AS given_nested_id",
        "resource IS NOT NULL AS has_resource",
    )
    repaired = repair_ids(records.selectExpr("*", *original_cols)).selectExpr(
        "* EXCEPT (resource)",
        "resource.id AS nested_id",
        "resource.name AS nested_name",
    )
    return repaired.selectExpr(
        "record_id",
        "resource_id",
        "nested_id",
        "resource_id IS DISTINCT FROM given_id AS outer_changed",
        "nested_id IS DISTINCT FROM given_nested_id AS nested_changed",
        "has_resource",
        "nested_name",
    )


def assign_range_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scope, hash and key range of each ingested record."""
    inputs = Inputs(spark, data_dir)
    return ingested(inputs.resource_records, inputs.type_settings).selectExpr(
        "record_id",
        "snapshot_id",
        "type_key AS resource_type",
        "scope_type",
        "scope_id",
        "scope_hash",
        "partition_id",
    )


def reconcile_snapshot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each snapshot's records by disposition: unconfigured, filtered, invalid or ingested."""
    inputs = Inputs(spark, data_dir)
    records = with_disposition(inputs.resource_records, inputs.type_settings)
    return count_dispositions(
        records, ["snapshot_id", "coalesce(type_key, '') AS resource_type"]
    )


def sample_invalid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's first 100 records without a scope, along with its total invalid count."""
    inputs = Inputs(spark, data_dir)
    invalid = with_disposition(inputs.resource_records, inputs.type_settings).filter(
        "fate = 'invalid'"
    )
    invalid = checkpoint(
        invalid.selectExpr("snapshot_id", "record_id", "resource_id", "fate")
    )
    counts = summarize(invalid, "snapshot_id", "count(*) AS invalid_count")
    sample = get_first_invalid_records(invalid, "snapshot_id", ["record_id"])
    return sample.selectExpr(
        "snapshot_id", "sample_no", "record_id", "resource_id"
    ).join(counts, "snapshot_id")


def write_partition_manifest(
    spark: SparkSession,
    data_dir: str,
    now: datetime = RUN_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Write ingested records as sorted JSON groups, and return one row per group, read back from the files."""
    inputs = Inputs(spark, data_dir)
    manifest = write_groups(
        open_store(inputs, output_dir),
        inputs.resource_records,
        inputs.type_settings,
        now,
    )
    return manifest.drop("group_count")


def derive_partition_notifications(
    spark: SparkSession,
    data_dir: str,
    now: datetime = RUN_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the groups, then publish and return one derived notification per group."""
    inputs = Inputs(spark, data_dir)
    store = open_store(inputs, output_dir)
    settings = inputs.type_settings
    manifest = write_groups(store, inputs.resource_records, settings, now)
    return announce_groups(
        store, manifest, inputs.notifications, settings, now
    ).selectExpr(
        *GROUP,
        "scope_id",
        "resource_home_tenant",
        "tags_lookup",
        "internal_source",
        "resource_type",
        "event_action",
        "provider",
        "event_ts",
        "correlation_id",
        "home_tenant",
        "data_uri",
        "blob_size",
        "delay_s",
        "visible_at",
        "expires_at",
    )


def write_partition_sidecars(
    spark: SparkSession,
    data_dir: str,
    destination: Destination | None = DESTINATION,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a sidecar per group unless ``destination`` is None, and return one row per stored sidecar."""
    inputs = Inputs(spark, data_dir)
    store = open_store(inputs, output_dir)
    settings = inputs.type_settings
    write_sidecars(
        store,
        ingested(inputs.resource_records, settings),
        inputs.notifications,
        settings,
        destination,
    )
    return read_sidecars(store)


def upsert_current_resources(
    spark: SparkSession,
    data_dir: str,
    first_load_end: datetime = FIRST_LOAD_END,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert snapshots in two batches split at ``first_load_end``, and return each resource's latest state."""
    inputs = Inputs(spark, data_dir)
    store = open_store(inputs, output_dir)
    records = inputs.resource_records
    settings = inputs.type_settings
    in_first_load = f"received_ts < {instant(first_load_end)}"
    with ScratchDir(spark) as scratch:
        snapshots = scratch.keep(
            get_first_notifications_for(
                records, inputs.notifications, "event_ts", "received_ts"
            )
        )
        upsert_resources(store, records, snapshots.filter(in_first_load), settings)
        return upsert_resources(
            store, records, snapshots.filter(f"NOT {in_first_load}"), settings
        )


def diff_successive_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the resources added, removed, changed and unchanged since each feed's previous snapshot."""
    inputs = Inputs(spark, data_dir)
    records = inputs.resource_records
    return count_changes(
        records, materialize(pair_successive_snapshots(records, inputs.notifications))
    )


def duplicate_ids_after_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate resources within each snapshot after id normalization."""
    return find_duplicate_resources(Inputs(spark, data_dir).resource_records)
