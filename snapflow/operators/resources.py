"""Track resources across records and snapshots, keyed by their repaired, lower-cased id."""

from __future__ import annotations

from pyspark.sql import DataFrame

from snapflow.functions.ids import resource_key
from snapflow.operators.keyed import lookup, summarize
from snapflow.operators.notifications import get_first_notifications_for
from snapflow.operators.ordered import with_previous
from snapflow.operators.records import ingested

# Properties make up most of a record, so shuffle their SHA-256 digest instead. Null maps to a distinct sentinel value.
_PROPERTIES_DIGEST = "coalesce(unhex(sha2(resource.properties, 256)), X'')"


def with_resource_key(records: DataFrame) -> DataFrame:
    """Add ``resource_key``, dropping records with a null or empty id."""
    return records.filter("resource_id != ''").withColumn(
        "resource_key", resource_key("resource_id")
    )


def merge_resources(
    current: DataFrame, records: DataFrame, snapshots: DataFrame, settings: DataFrame
) -> DataFrame:
    """Upsert the ingested records of ``snapshots`` into the ``current`` resources and return the result.

    ``snapshots`` supplies each record's ``event_ts``. The latest snapshot by event time takes precedence regardless of
    load order, so loads are idempotent and may arrive out of order.
    """
    with_event_ts = lookup(
        records,
        snapshots.selectExpr("snapshot_id", "event_ts"),
        "snapshot_id",
        salt_by="record_id",
    )
    state_columns = ("event_ts", "record_id", "snapshot_id", "scope_id", "partition_id")
    incoming = with_resource_key(ingested(with_event_ts, settings)).selectExpr(
        "type_key AS resource_type",
        "resource_key",
        "event_ts AS first_seen_ts",
        "resource.properties AS properties_text",
        *state_columns,
    )
    return summarize(
        current.unionByName(incoming),
        ["resource_type", "resource_key"],
        f"max(struct({', '.join(state_columns)}, properties_text)) AS newest",
        "min(first_seen_ts) AS first_seen_ts",
    ).selectExpr("* EXCEPT (newest)", "newest.*")


def find_duplicate_resources(records: DataFrame) -> DataFrame:
    """Find resources that appear more than once in a snapshot, and flag those with conflicting properties."""
    id_variants = summarize(
        records.selectExpr(
            "snapshot_id", "resource_id", "record_id", f"{_PROPERTIES_DIGEST} AS digest"
        ),
        ["snapshot_id", "resource_id"],
        "count(*) AS record_count",
        "min(record_id) AS first_record_id",
        "max(record_id) AS last_record_id",
        "min(digest) AS least_digest",
        "max(digest) AS greatest_digest",
    )
    return summarize(
        with_resource_key(id_variants),
        ["snapshot_id", "resource_key"],
        "sum(record_count) AS record_count",
        "count(*) AS spelling_count",
        "min(first_record_id) AS first_record_id",
        "max(last_record_id) AS last_record_id",
        "min(least_digest) != max(greatest_digest) AS has_conflict",
    ).filter("record_count > 1")


def pair_successive_snapshots(
    records: DataFrame, notifications: DataFrame
) -> DataFrame:
    """Pair each ``snapshot_id`` with the ``previous_snapshot_id`` in its feed, ignoring snapshots without records."""
    first_notifications = get_first_notifications_for(
        records, notifications, "resource_id AS feed", "event_ts"
    ).filter("feed IS NOT NULL")
    pairs = with_previous(
        first_notifications, "feed", "event_ts", "snapshot_id"
    ).filter("previous IS NOT NULL")
    return pairs.selectExpr(
        "snapshot_id", "previous.snapshot_id AS previous_snapshot_id"
    )


def count_changes(records: DataFrame, pairs: DataFrame) -> DataFrame:
    """Count the added, removed, changed and unchanged resources for each pair from :func:`pair_successive_snapshots`.

    Each record is joined to the one or two pairs that include its snapshot, so records are read and shuffled only once.
    """
    pair_members = pairs.selectExpr(
        "snapshot_id AS pair_id",
        "stack(2, snapshot_id, true, previous_snapshot_id, false) AS (snapshot_id, is_newer)",
    )
    digests = with_resource_key(records).selectExpr(
        "snapshot_id", "resource_key", "record_id", f"{_PROPERTIES_DIGEST} AS digest"
    )
    digest_pairs = summarize(
        lookup(digests, pair_members, "snapshot_id", salt_by="record_id"),
        ["pair_id", "resource_key"],
        "max_by(digest, IF(is_newer, record_id, NULL)) AS newer",
        "max_by(digest, IF(is_newer, NULL, record_id)) AS older",
    )
    change_conditions = {
        "added": "older IS NULL",
        "removed": "newer IS NULL",
        "changed": "newer != older",
        "unchanged": "newer = older",
    }
    counts = summarize(
        digest_pairs,
        "pair_id AS snapshot_id",
        *(
            f"count_if({condition}) AS {change_type}"
            for change_type, condition in change_conditions.items()
        ),
    )
    return pairs.join(counts, "snapshot_id", "left").selectExpr(
        "snapshot_id",
        "previous_snapshot_id",
        *(
            f"coalesce({change_type}, 0) AS {change_type}"
            for change_type in change_conditions
        ),
    )
