"""Jobs that publish already typed records. Each snapshot is treated as a single segment.

A group holds a snapshot's records for one key range and scope type. Its size is unbounded, so it is stored as a
directory of ordered part files written by parallel tasks.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from snapflow.functions.naming import partition_file
from snapflow.functions.rule import quoted
from snapflow.functions.times import instant, plus_seconds
from snapflow.jobs.run import together
from snapflow.operators.keyed import lookup, prefilter, union_tables, summarize
from snapflow.operators.notifications import (
    get_first_notifications,
    get_snapshot_settings,
)
from snapflow.operators.records import ingested, repair_ids
from snapflow.operators.settings import with_settings
from snapflow.plans.release import (
    LINK_TTL_S,
    SIDECAR_SCHEMA,
    Destination,
    derive_notifications,
    build_sidecars,
    with_group_no,
    with_release_delay,
)
from snapflow.sources import folders
from snapflow.sources.named_files import write_files
from snapflow.sources.schemas import NOTIFICATIONS, RESOURCE_RECORDS, to_ddl
from snapflow.sources.store import Store

GROUP = {"snapshot_id": "BIGINT", "partition_id": "INT", "scope_type": "STRING"}
GROUP_MANIFEST = {
    **GROUP,
    "group_no": "INT",
    "group_count": "BIGINT",
    "record_count": "BIGINT",
    "first_record_id": "BIGINT",
    "last_record_id": "BIGINT",
    "first_resource_id": "STRING",
    "link_expires_at": "TIMESTAMP",
    "data_path": "STRING",
    "size_bytes": "BIGINT",
}
GROUPS, SIDECARS = "groups", "sidecars"


def write_groups(
    store: Store, records: DataFrame, settings: DataFrame, now: datetime
) -> DataFrame:
    """Write the ingested records as JSON in ``record_id`` order, and return the stored manifest of all groups.

    Uses dynamic partition overwrite: groups written by this run are replaced, and all others are unchanged.
    A group's ``data_path`` is its directory relative to the store root.
    """
    root = store.path(GROUPS)
    sort_cols = [*GROUP, "record_id"]
    ingested_records = ingested(records, settings).selectExpr(
        *{**RESOURCE_RECORDS, **GROUP}
    )
    sorted_records = repair_ids(
        ingested_records.repartitionByRange(*sort_cols)
    ).sortWithinPartitions(*sort_cols)
    folders.create(store.spark, root)
    sorted_records.write.option("partitionOverwriteMode", "dynamic").partitionBy(
        *GROUP
    ).json(root, mode="overwrite")

    manifest = store.table("group_manifest", GROUP_MANIFEST)
    with folders.ScratchDir(store.spark) as scratch:
        affected_snapshots = scratch.keep(
            summarize(records, "snapshot_id", "count(*) AS given")
        ).filter("given > 0")
        unchanged_entries = lookup(
            manifest.read(), affected_snapshots, "snapshot_id", "left_anti"
        )
        manifest.replace(
            union_tables(
                unchanged_entries, _build_group_manifest(store, affected_snapshots, now)
            )
        )
    return manifest.read()


def announce_groups(
    store: Store,
    manifest: DataFrame,
    notifications: DataFrame,
    settings: DataFrame,
    now: datetime,
) -> DataFrame:
    """Publish one notification per group in the manifest, and return all published notifications.

    Snapshots with no source notification, or whose type has no release window, are quarantined.
    """
    sources = with_settings(
        get_first_notifications(notifications), settings, "process_spread_s"
    ).selectExpr(
        "snapshot_id",
        "process_spread_s",
        f"struct({', '.join(NOTIFICATIONS)}) AS notification",
    )
    groups = with_release_delay(manifest.join(sources, "snapshot_id", "left"))
    files = groups.filter("delay_s IS NOT NULL").selectExpr(
        "*",
        "0 AS segment_index",
        f"concat({quoted(store.root)}, '/', data_path) AS data_uri",
    )
    failures = summarize(
        groups.filter("delay_s IS NULL"),
        [
            "snapshot_id",
            "IF(notification IS NULL, 'no_source', 'bad_spread') AS reason",
        ],
        "count(*) AS group_count",
    )
    together(
        store.spark,
        lambda: store.published.entries.receive(derive_notifications(files, now)),
        lambda: store.save("failures/unannounced", failures),
    )
    return store.published.read()


def write_sidecars(
    store: Store,
    groups: DataFrame,
    notifications: DataFrame,
    settings: DataFrame,
    destination: Destination | None,
) -> None:
    """Write one sidecar file per group with its release delay and ``destination``. No-op without a destination."""
    if destination is None:
        return
    release_windows = get_snapshot_settings(
        notifications, settings, "process_spread_s"
    ).filter("process_spread_s > 0")
    numbered_groups = with_group_no(groups.selectExpr(*GROUP).distinct(), "snapshot_id")
    scheduled_groups = with_release_delay(
        lookup(numbered_groups, release_windows, "snapshot_id")
    )
    file_name_expr = partition_file.sql("partition_id", "scope_type", "0")
    files = scheduled_groups.selectExpr(
        "*", f"concat(snapshot_id, '/', {file_name_expr}) AS path"
    )
    write_files(build_sidecars(files, destination), store.path(SIDECARS)).write.save(
        format="noop", mode="append"
    )


def read_sidecars(store: Store) -> DataFrame:
    """Read the stored sidecars, parsing the group key from each file path."""
    root = store.path(SIDECARS)
    folders.create(store.spark, root)
    sidecars = (
        store.spark.read.schema(to_ddl(SIDECAR_SCHEMA))
        .option("recursiveFileLookup", True)
        .json(root)
    )
    return sidecars.selectExpr(
        "*", "substring_index(_metadata.file_path, '/', -4) AS sidecar_path"
    ).selectExpr(
        *(
            f"CAST(split(sidecar_path, '/')[{i}] AS {dtype}) AS {name}"
            for i, (name, dtype) in enumerate(GROUP.items())
        ),
        "sidecar_path",
        *SIDECAR_SCHEMA,
    )


def _build_group_manifest(
    store: Store, snapshots: DataFrame, now: datetime
) -> DataFrame:
    """Build manifest rows from the stored files of the given snapshots. Partition pruning skips other snapshots."""
    root = store.path(GROUPS)
    records = store.spark.read.schema(
        to_ddl({"record_id": "BIGINT", "resource_id": "STRING", **GROUP})
    ).json(root)
    file_stats = summarize(
        prefilter(
            records.selectExpr("*", "_metadata.file_name", "_metadata.file_size"),
            snapshots,
            "snapshot_id",
        ),
        [*GROUP, "file_name", "file_size"],
        "count(*) AS record_count",
        "min(struct(record_id, resource_id)) AS first",
        "max(record_id) AS last_record_id",
    )
    group_stats = summarize(
        lookup(file_stats, snapshots, "snapshot_id", "left_semi"),
        list(GROUP),
        "sum(record_count) AS record_count",
        "min(first).record_id AS first_record_id",
        "max(last_record_id) AS last_record_id",
        "min(first).resource_id AS first_resource_id",
        "sum(file_size) AS size_bytes",
    )
    partition_dir_exprs = ", ".join(f"'{name}=' || {name}" for name in GROUP)
    return with_group_no(group_stats, "snapshot_id").selectExpr(
        "*",
        f"{plus_seconds.sql(instant(now), str(LINK_TTL_S))} AS link_expires_at",
        f"concat_ws('/', '{GROUPS}', {partition_dir_exprs}) AS data_path",
    )
