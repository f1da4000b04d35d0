"""The progress ledger. A stage writes its marker after its output, so marked work never needs to be reprocessed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from snapflow.operators.keyed import prune_history, lookup, union_tables, summarize
from snapflow.operators.messages import (
    AWAIT_COPY,
    BLOCK_COPY,
    PROCESS,
    START_COPY,
    get_valid_messages,
)

COPY_QUEUED = "copy_queued"
COPY_COMPLETED = "copy_completed"
SEGMENTS_QUEUED = "segments_queued"
COMPLETED = "completed"

SEGMENT_KEY = ["snapshot_id", "segment_index"]
MARKER_KEY = ["snapshot_id", "marker", "segment_index"]


def get_marker_flags(markers: DataFrame) -> DataFrame:
    """Return one row per snapshot with a flag for each copy marker, and ``is_stopped`` if an operator stopped it."""
    return summarize(
        markers,
        "snapshot_id",
        *(
            f"bool_or(marker = '{marker}') AS {marker}"
            for marker in (COPY_QUEUED, COPY_COMPLETED, SEGMENTS_QUEUED)
        ),
        f"bool_or(marker = '{COMPLETED}' AND segment_index IS NULL) AS is_stopped",
    )


def get_completed_segments(markers: DataFrame) -> DataFrame:
    """Return one row per completed segment with its earliest completion time."""
    completed = markers.filter(f"marker = '{COMPLETED}' AND segment_index IS NOT NULL")
    return summarize(completed, SEGMENT_KEY, "min(done_at) AS done_at")


def exclude_completed(segments: DataFrame, markers: DataFrame) -> DataFrame:
    """Filter out rows whose segment is completed or whose snapshot has been stopped."""
    stopped = get_marker_flags(markers).filter("is_stopped").select("snapshot_id")
    return lookup(segments, stopped, "snapshot_id", "left_anti").join(
        get_completed_segments(markers), SEGMENT_KEY, "left_anti"
    )


def with_finished_flag(messages: DataFrame, markers: DataFrame) -> DataFrame:
    """Add ``is_finished`` to messages of any ``stage``: true if the ledger shows their work is no longer needed."""
    markers = prune_history(messages, markers, "snapshot_id")
    flags = get_marker_flags(markers)
    completed = get_completed_segments(markers)
    is_finished = f"""CASE stage WHEN '{START_COPY}' THEN copy_queued
                                 WHEN '{BLOCK_COPY}' THEN copy_completed OR segments_queued
                                 WHEN '{AWAIT_COPY}' THEN segments_queued
                                 WHEN '{PROCESS}' THEN is_stopped OR done_at IS NOT NULL END"""
    joined = lookup(
        lookup(messages, flags, "snapshot_id", "left"), completed, SEGMENT_KEY, "left"
    )
    return joined.selectExpr(*messages.columns, f"{is_finished} IS TRUE AS is_finished")


def merge_markers(ledger: DataFrame, markers: DataFrame) -> DataFrame:
    """Merge ``markers`` into the compacted ledger, keeping one row per marker key. The merge is idempotent."""
    incoming = markers.selectExpr(
        *MARKER_KEY, "done_at AS first_done_at", "done_at AS last_done_at"
    )
    time_bounds = (
        "min(first_done_at) AS first_done_at",
        "max(last_done_at) AS last_done_at",
    )
    return summarize(ledger.unionByName(incoming), MARKER_KEY, *time_bounds)


def compute_segment_progress(messages: DataFrame, markers: DataFrame) -> DataFrame:
    """Count the completed segments and find the first open segment of each snapshot that has segment messages.

    The first open segment is either segment 0 or directly follows a completed one, so only those are checked.
    """
    totals = summarize(
        get_valid_messages(messages, PROCESS),
        "snapshot_id",
        "max(total_segments) AS total_segments",
    )
    completed_and_next = markers.filter(f"marker = '{COMPLETED}'").selectExpr(
        "snapshot_id",
        "stack(2, bigint(segment_index), true, segment_index + 1L, false) AS (n, is_done)",
    )
    candidates = union_tables(
        totals.selectExpr("snapshot_id", "0L AS n", "false AS is_done"),
        completed_and_next,
    )
    segments = lookup(
        summarize(candidates, ["snapshot_id", "n"], "bool_or(is_done) AS is_done"),
        totals,
        "snapshot_id",
    )
    in_range = "n BETWEEN 0 AND total_segments - 1"
    return summarize(
        segments,
        ["snapshot_id", "total_segments"],
        f"count_if(is_done AND {in_range}) AS done_segments",
        f"count_if(is_done AND NOT {in_range}) AS stray_markers",
        f"int(min(n) FILTER (WHERE NOT is_done AND {in_range})) AS first_open_segment",
        "bool_or(n IS NULL) AS is_stopped",
    ).selectExpr(
        "* EXCEPT (is_stopped)",
        "IF(first_open_segment IS NULL, 'finished', IF(is_stopped, 'stopped', 'open')) AS progress",
    )


def count_open_segments(messages: DataFrame, markers: DataFrame) -> DataFrame:
    """Count the ``open_segments`` (queued but not completed) per snapshot, omitting snapshots that have none."""
    queued = get_valid_messages(messages, PROCESS).selectExpr(*SEGMENT_KEY).distinct()
    open_segments = queued.join(
        get_completed_segments(markers), SEGMENT_KEY, "left_anti"
    )
    return summarize(open_segments, "snapshot_id", "count(*) AS open_segments")
