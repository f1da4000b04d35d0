"""Retention jobs: remove expired containers from the blob listing and log them for the storage layer to delete."""

from __future__ import annotations

from datetime import datetime, timedelta
from posixpath import basename

from pyspark.sql import DataFrame

from snapflow.functions.rule import quoted
from snapflow.functions.times import instant
from snapflow.jobs.process_stage import FILES, evaluate_segments, publish_segments
from snapflow.jobs.run import Run, together
from snapflow.operators.keyed import (
    prune_history,
    is_large,
    lookup,
    union_tables,
    summarize,
)
from snapflow.operators.progress import COMPLETED, SEGMENT_KEY
from snapflow.operators.retention import (
    CONTAINER_KEY,
    RETENTION,
    classify_containers,
    with_retention_verdict,
)
from snapflow.sources.folders import ScratchDir, read_text, write_text
from snapflow.sources.named_files import read_lines
from snapflow.sources.store import Store


def groom(
    store: Store, settings: DataFrame, as_of: datetime, retention: timedelta = RETENTION
) -> DataFrame:
    """Remove containers older than ``retention``, and return the retention verdict for every container."""
    verdicts = store.save(
        "reports/containers",
        classify_containers(store.blobs.read(), settings, as_of, retention),
    )
    remove_expired(store, verdicts.filter("verdict = 'removed'"), as_of)
    return verdicts


def apply_incremental_retention(
    store: Store, settings: DataFrame, now: datetime
) -> None:
    """Apply retention incrementally, so a service can run it every batch without a full scan of a large listing.

    The names of the containers retained by the previous batch are checkpointed with a cursor into the listing's
    appends. A verdict needs only the name, so a container's entries are read only when it expires. If the listing
    extends an input table, the names in that table are read on every call.
    """
    entries = store.blobs.entries
    with ScratchDir(store.spark) as scratch:

        def expire_containers(blobs: DataFrame) -> None:
            expired = scratch.keep(
                classify_containers(blobs, settings, now).filter("verdict = 'removed'")
            )
            if not expired.isEmpty():
                remove_expired(store, expired, now)

        if not is_large(entries.read()):
            expire_containers(store.blobs.read())
            return
        retained_table = store.table(
            "ledgers/standing_containers",
            {name: entries.schema[name] for name in CONTAINER_KEY},
        )
        cursor_file = f"{retained_table.path}/cursor"
        new_entries, cursor = entries.appended_since(
            read_text(store.spark, cursor_file)
        )
        key_dfs = (
            df.select(*CONTAINER_KEY)
            for df in (retained_table.read(), new_entries, entries.inherited)
            if df is not None
        )
        verdicts = scratch.keep(
            with_retention_verdict(union_tables(*key_dfs).distinct(), settings, now)
        )
        expire_containers(
            prune_history(
                verdicts.filter("verdict = 'removed'"), store.blobs.read(), "container"
            )
        )
        retained_table.replace(verdicts.filter("verdict != 'removed'"))
    write_text(store.spark, cursor_file, cursor)


def remove_expired(store: Store, expired: DataFrame, now: datetime) -> None:
    """Log and report the ``expired`` containers before removing them from the blob listing."""
    snapshot_totals = summarize(
        expired,
        "snapshot_name",
        "count(*) AS containers",
        "sum(size_bytes) AS size_bytes",
    )
    together(
        store.spark,
        lambda: store.removed_containers.append(
            expired.selectExpr("*", f"{instant(now)} AS removed_at")
        ),
        lambda: store.save("reports/groomed", snapshot_totals),
    )
    containers = expired.selectExpr(*CONTAINER_KEY)
    blobs = prune_history(containers, store.blobs.read(), "container")
    store.blobs.remove(
        lookup(
            blobs, containers, CONTAINER_KEY, "left_semi", salt_by="xxhash64(blob_path)"
        )
    )


def publish_and_apply_retention(
    run: Run, messages: DataFrame, as_of: datetime
) -> DataFrame:
    """Run stage four, apply retention, and report each container's verdict, written files and remaining data.

    Files for expiring containers are written to a per-run scratch directory and deleted with it. As in :func:`groom`,
    files from earlier runs are left for the storage layer to delete. Until then, their documents count as remaining
    and their container is still reported as removed.
    """
    store = run.store
    with ScratchDir(store.spark, store.root) as scratch:
        segments = with_retention_verdict(
            evaluate_segments(run, messages), run.settings, as_of
        )
        output_dir_expr = (
            f"IF(verdict = 'removed', {quoted(basename(scratch.folder))}, '{FILES}')"
        )
        completed = publish_segments(run, segments, output_dir_expr).filter(
            "outcome = 'process'"
        )
        run.mark(completed, COMPLETED)
        verdicts = groom(store, run.settings, as_of)

    manifest = store.manifest.read()
    written_files = manifest.join(completed, SEGMENT_KEY, "left_semi")
    stored_lines = read_lines(
        manifest.selectExpr(*CONTAINER_KEY, "data_uri"), "data_uri"
    )
    combined = union_tables(
        verdicts,
        written_files.selectExpr(*CONTAINER_KEY, "file_path"),
        store.blobs.read().selectExpr(*CONTAINER_KEY, "blob_path"),
        stored_lines.selectExpr(*CONTAINER_KEY, "line_no"),
    )
    report = summarize(
        combined,
        CONTAINER_KEY,
        "coalesce(max(verdict), 'removed') AS verdict",
        "count(file_path) AS written_files",
        "coalesce(max(blob_count), 0) AS listed_blobs",
        "count(blob_path) AS remaining_blobs",
        "count(line_no) AS remaining_records",
    )
    return store.save(
        "reports/published_containers",
        report.filter("listed_blobs > 0 OR remaining_records > 0"),
    )
