"""Verify published files against their notifications and republish corrupted segments.

A progress marker makes stage four skip a completed segment permanently, even if one of its files is later lost or
truncated. A repair replays the segment's original message through stage four, which replaces it with a new edition.

Republishing first withdraws the corrupted edition, after which the manifest no longer shows that the segment is
missing. Each repair is therefore recorded in a ledger up front and stays open until the new edition is announced.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from snapflow.jobs.process_stage import (
    broken_segments,
    evaluate_segments,
    publish_segments,
)
from snapflow.jobs.run import Run
from snapflow.jobs.segment_text import TextSource, parse_indexed
from snapflow.operators.keyed import prune_history, lookup, union_tables, summarize
from snapflow.operators.progress import SEGMENT_KEY
from snapflow.operators.records import count_dispositions
from snapflow.operators.retention import CONTAINER_KEY
from snapflow.sources.named_files import with_file_stats
from snapflow.sources.store import SEGMENT_VERSION, FILE_KEY_SCHEMA, Store

_FILE_STATE_SQL = """CASE WHEN stored_bytes IS NULL THEN 'missing'
                 WHEN (stored_bytes, stored_lines, stored_checksum) = (size_bytes, record_count, checksum) THEN 'intact'
                 ELSE 'altered' END AS file_state"""


def verify_published(store: Store, snapshots: DataFrame | None = None) -> DataFrame:
    """Read each file in the manifest, optionally limited to ``snapshots``, and return its ``file_state``.

    A file is 'intact' if its size, record count and checksum match the manifest, otherwise 'missing' or 'altered'.
    Files whose container was removed from the listing by retention are expected to be deleted and are skipped.
    """
    files = store.manifest.read()
    if snapshots is not None:
        snapshot_ids = snapshots.select("snapshot_id").distinct()
        files = lookup(
            prune_history(snapshot_ids, files, "snapshot_id"),
            snapshot_ids,
            "snapshot_id",
            "left_semi",
        )
    live_containers = (
        prune_history(files, store.blobs.read(), "container")
        .select(*CONTAINER_KEY)
        .distinct()
    )
    manifest_cols = (
        "edition",
        "source_message_id",
        "data_uri",
        "size_bytes",
        "record_count",
        "checksum",
    )
    retained_files = lookup(files, live_containers, CONTAINER_KEY, "left_semi").select(
        *FILE_KEY_SCHEMA, *manifest_cols
    )
    return with_file_stats(retained_files, "data_uri").selectExpr("*", _FILE_STATE_SQL)


def repair_published(
    run: Run,
    messages: DataFrame,
    snapshots: DataFrame | None = None,
    source: TextSource = parse_indexed,
) -> DataFrame:
    """Republish every segment that fails :func:`verify_published`, using the run's settings.

    Only the text of those segments is read. Returns one row per corrupted segment or repair left open by an earlier
    run, with ``missing_files``, ``altered_files`` and an ``outcome``: 'republished', 'message_gone' if its message is
    not in ``messages``, 'source_changed' if its document count has changed, or the reason stage four rejected it,
    e.g. because the snapshot was stopped manually. Rejected segments are left unchanged.
    """
    store = run.store
    corrupted_files = verify_published(store, snapshots).filter(
        "file_state != 'intact'"
    )
    segments = run.keep(
        summarize(
            union_tables(corrupted_files, store.open_repairs.read()),
            SEGMENT_KEY,
            "max(edition) AS edition",
            "max_by(source_message_id, edition) AS source_message_id",
            *(
                f"count_if(file_state = '{state}') AS {state}_files"
                for state in ("missing", "altered")
            ),
        )
    )
    evaluated = _reevaluate_messages(run, messages, segments)
    to_repair = segments.join(
        evaluated.filter("outcome = 'process'"), SEGMENT_KEY, "left_semi"
    )
    store.open_repairs.append(to_repair)
    outcomes = publish_segments(
        run,
        evaluated,
        source=source,
        failures=partial(_find_unrepairable_segments, store, to_repair),
    ).selectExpr(
        "message_id AS source_message_id",
        "IF(outcome = 'process', 'republished', outcome) AS outcome",
    )
    report = segments.join(outcomes, "source_message_id", "left").selectExpr(
        *SEGMENT_KEY,
        "missing_files",
        "altered_files",
        "coalesce(outcome, 'message_gone') AS outcome",
    )
    report = store.save("reports/repairs", report)
    resolved = report.filter(
        "outcome IN ('republished', 'container_missing', 'snapshot_done')"
    )
    store.open_repairs.remove(
        store.open_repairs.read().join(resolved, SEGMENT_KEY, "left_semi")
    )
    return report


def _find_unrepairable_segments(
    store: Store, segments: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return a failure for each segment that is malformed or whose document count has changed.

    Without this check, deleted source text would replace a segment's intact files with empty output.
    """
    published_counts = prune_history(
        segments, store.segment_counts.entries.read(), "snapshot_id"
    )
    segment_stats = union_tables(
        segments.join(published_counts, list(SEGMENT_VERSION)).selectExpr(
            "source_message_id AS message_id", "total AS published"
        ),
        count_dispositions(documents, "message_id").select("message_id", "total"),
        broken_segments(documents),
    )
    changed_expr = (
        "IF(max(published) != coalesce(max(total), 0), 'source_changed', NULL)"
    )
    return summarize(
        segment_stats,
        "message_id",
        f"coalesce(max(failure), {changed_expr}) AS failure",
    ).dropna()


def _reevaluate_messages(
    run: Run, messages: DataFrame, segments: DataFrame
) -> DataFrame:
    """Evaluate the segments' original messages against all stage-four guards except the segment marker check."""
    message_ids = segments.selectExpr("source_message_id AS message_id")
    source_messages = lookup(
        prune_history(segments, messages, "snapshot_id"),
        message_ids,
        "message_id",
        "left_semi",
    )
    snapshot_markers = run.store.progress.read().filter("segment_index IS NULL")
    return evaluate_segments(run, run.keep(source_messages), snapshot_markers)
