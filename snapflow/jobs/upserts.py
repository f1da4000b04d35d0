"""Idempotent upserts into current-state tables. Batches may arrive out of order or more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from snapflow.operators.keyed import prefilter
from snapflow.operators.progress import merge_markers
from snapflow.operators.resources import merge_resources
from snapflow.sources.store import Store
from snapflow.sources.table import PartitionedTable

COMPACT_PROGRESS = {
    "snapshot_id": "BIGINT",
    "marker": "STRING",
    "segment_index": "INT",
    "first_done_at": "TIMESTAMP",
    "last_done_at": "TIMESTAMP",
}

CURRENT_RESOURCES = {
    "resource_type": "STRING",
    "resource_key": "STRING",
    "record_id": "BIGINT",
    "snapshot_id": "BIGINT",
    "event_ts": "TIMESTAMP",
    "first_seen_ts": "TIMESTAMP",
    "scope_id": "STRING",
    "partition_id": "INT",
    "properties_text": "STRING",
}

NUM_RESOURCE_PARTITIONS = 256
_PARTITION_EXPR = f"pmod(hash(lower(resource_type)), {NUM_RESOURCE_PARTITIONS})"


def compact_progress(store: Store, markers: DataFrame) -> DataFrame:
    """Merge markers into the deduplicated progress ledger and return it."""
    ledger = store.table("ledgers/compact_progress", COMPACT_PROGRESS)
    ledger.replace(merge_markers(ledger.read(), markers))
    return ledger.read()


def upsert_resources(
    store: Store, records: DataFrame, snapshots: DataFrame, settings: DataFrame
) -> DataFrame:
    """Upsert the records of ``snapshots`` into the current resources table and return it.

    The table is hash-partitioned by resource type. Only partitions with incoming records are read and overwritten.
    """
    target = PartitionedTable(
        store.spark, store.path("current_resources"), CURRENT_RESOURCES
    )
    incoming = prefilter(records, snapshots, "snapshot_id")
    partitions = [
        partition
        for (partition,) in incoming.selectExpr(_PARTITION_EXPR).distinct().collect()
    ]
    target.replace_parts(
        merge_resources(target.read(partitions), incoming, snapshots, settings),
        _PARTITION_EXPR,
    )
    return target.read()
