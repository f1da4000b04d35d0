"""Reports on record distribution and skew across key-range partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from snapflow.operators.keyed import summarize
from snapflow.operators.records import count_records_by_scope

SCOPE_COUNT_AGGS = ("sum(record_count) AS record_count", "count(*) AS scope_count")


def partition_counts(records: DataFrame, settings: DataFrame) -> DataFrame:
    """Count ingested records and distinct scopes per resource type, partition and scope type."""
    scope_counts = count_records_by_scope(records, settings, "scope_type")
    return summarize(
        scope_counts,
        ["type_key AS resource_type", "partition_id", "scope_type"],
        *SCOPE_COUNT_AGGS,
    )


def partition_skew(records: DataFrame, settings: DataFrame) -> DataFrame:
    """Return each snapshot's largest partition, that partition's top scope, and its ratio to the mean size."""
    snapshot_keys = ["snapshot_id", "type_key", "partition_count"]
    partitions = summarize(
        count_records_by_scope(records, settings, "snapshot_id"),
        [*snapshot_keys, "partition_id"],
        "sum(record_count) AS records",
        "min(struct(-record_count AS rank, scope_id, record_count)) AS top_scope",
    )
    snapshots = summarize(
        partitions,
        snapshot_keys,
        "count(*) AS used_partitions",
        "sum(records) AS record_count",
        "min(struct(-records AS rank, partition_id, records, top_scope)) AS top",
    )
    return snapshots.selectExpr(
        "snapshot_id",
        "type_key AS resource_type",
        "partition_count",
        "used_partitions",
        "record_count",
        "top.partition_id AS top_partition",
        "top.records AS top_partition_records",
        "top.top_scope.scope_id AS top_scope_id",
        "top.top_scope.record_count AS top_scope_records",
        "double(top.records) * partition_count / record_count AS skew",
    )
