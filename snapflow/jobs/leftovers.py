"""Reconcile the store's files directory against published notifications to find orphaned files.

A republished segment may have fewer files than before, for example after a tenant is removed from the allow-list. The
stale files still contain that tenant's records. Interrupted runs and lost tasks also leave orphaned files. A sweep
finds them, removes them from the working store's blob listing, and reports them for the storage layer to delete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from snapflow.functions.naming import safe_folder_name
from snapflow.functions.rule import quoted
from snapflow.jobs.process_stage import FILES
from snapflow.operators.keyed import prune_history, lookup, union_tables, summarize
from snapflow.operators.progress import SEGMENT_KEY, exclude_completed
from snapflow.sources.folders import ScratchDir
from snapflow.sources.named_files import walk_files
from snapflow.sources.store import FILE_KEY_SCHEMA, Store

_PUBLISHED_PATH = (
    r"(?s)\Asnapshot=(-?\d+)/.+/(\d+)/([^/]+)/data_(\d+)(?:_meta)?\.json\z"
)
_PATH_PARTS = ("snapshot_id", "partition_id", "scope_type", "segment_index")

_FILE_STATE_SQL = r"""CASE WHEN path RLIKE r'/\.[0-9a-f]{32}\.partial\z' THEN 'partial'
                  WHEN snapshot_id IS NULL OR segment_index IS NULL THEN 'foreign'
                  WHEN is_in_force THEN 'announced'
                  WHEN is_pending THEN 'pending'
                  WHEN NOT is_in_force THEN 'withdrawn'
                  ELSE 'never_announced' END AS file_state"""
_IS_LEFTOVER = (
    "file_state IN ('withdrawn', 'never_announced', 'partial') AS is_leftover"
)


def sweep(store: Store) -> DataFrame:
    """Classify every stored file by ``file_state``, and remove orphans (``is_leftover``) from the blob listing.

    Orphans are 'withdrawn' (notification withdrawn), 'never_announced' (no notification although the segment completed)
    or 'partial' (left by a lost task). Other files are 'announced', 'pending' (segment or its repair is incomplete) or
    'foreign' (path does not match stage four's naming pattern). A sidecar inherits the state of its partition file.

    No files are deleted. The result is saved as ``reports/stored_files``, partitioned by ``is_leftover``.
    A later segment version may reuse a path, so delete a file only if its ``modified_ns`` still matches the report.
    Like retention, a sweep must not run concurrently with a publishing job.
    """
    with ScratchDir(store.spark) as scratch:
        key_exprs = (
            f"try_cast(nullif(regexp_extract(path, r'{_PUBLISHED_PATH}', {group_index}), '') AS {FILE_KEY_SCHEMA[name]}) AS {name}"
            for group_index, name in enumerate(_PATH_PARTS, 1)
        )
        uri_expr = f"concat({quoted(store.path(FILES))}, '/', {_data_file_path('path')}) AS data_uri"
        files = walk_files(scratch, store.spark, store.path(FILES)).selectExpr(
            "*", uri_expr, *key_exprs
        )
        files_with_status = files.join(
            _get_notification_status(store), "data_uri", "left"
        )
        flagged_files = lookup(
            files_with_status,
            scratch.keep(_find_pending_segments(store, files)),
            SEGMENT_KEY,
            "left",
        )
        file_states = flagged_files.selectExpr(
            "path", *FILE_KEY_SCHEMA, "size_bytes", "modified_ns", _FILE_STATE_SQL
        ).selectExpr("*", _IS_LEFTOVER)
        report = store.save("reports/stored_files", file_states, "is_leftover")
    store.blobs.remove(
        _get_listing_entries(
            store, report.filter("is_leftover AND snapshot_id IS NOT NULL")
        )
    )
    return report


def _data_file_path(path_expr: str) -> str:
    return rf"regexp_replace({path_expr}, r'_meta\.json\z', '.json')"


def _get_notification_status(store: Store) -> DataFrame:
    history = store.published.entries.read()
    active = store.published.read()
    uris = union_tables(
        history.select("data_uri"), active.selectExpr("data_uri", "1 AS in_force")
    )
    return summarize(uris, "data_uri", "count(in_force) > 0 AS is_in_force")


def _find_pending_segments(store: Store, files: DataFrame) -> DataFrame:
    incomplete = exclude_completed(
        files.select(*SEGMENT_KEY).distinct(), store.progress.read()
    )
    return (
        union_tables(incomplete, store.open_repairs.read().select(*SEGMENT_KEY))
        .distinct()
        .selectExpr("*", "true AS is_pending")
    )


def _get_listing_entries(store: Store, orphaned_files: DataFrame) -> DataFrame:
    """Return the orphans' blob listing entries, except those still used by a snapshot sharing the same directory."""
    blobs = prune_history(orphaned_files, store.blobs.read(), "snapshot_id").filter(
        "blob_kind IN ('partition', 'sidecar')"
    )
    dir_expr = r"regexp_replace(blob_path, r'(?:/[^/]+){3}\z', '')"
    safe_dir_exprs = ", ".join(
        safe_folder_name.sql(expr, quoted(store.root))
        for expr in ("container", dir_expr)
    )
    blobs_with_paths = blobs.selectExpr(
        "*",
        f"concat_ws('/', {safe_dir_exprs}, substring_index(blob_path, '/', -3)) AS file_path",
    ).selectExpr("*", "concat('snapshot=', snapshot_id, '/', file_path) AS path")
    orphaned_entries = blobs_with_paths.join(orphaned_files, "path", "left_semi")
    return orphaned_entries.join(
        store.manifest.read(), ["shard_index", "file_path"], "left_anti"
    )
