"""Jobs that copy snapshot file content by block, validate it, and load it into a single table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from snapflow.operators.blocks import (
    explode_range_cells,
    extract_range_content,
    with_offsets,
)
from snapflow.operators.guards import check_segment_messages
from snapflow.operators.keyed import lookup, summarize
from snapflow.operators.lines import (
    explode_versioned_documents,
    compute_file_sizes,
    with_document_counts,
)
from snapflow.operators.notifications import get_snapshot_settings
from snapflow.sources.byte_ranges import RANGE_BYTES
from snapflow.sources.document_files import read_documents
from snapflow.sources.folders import ScratchDir
from snapflow.sources.named_files import write_files
from snapflow.sources.schemas import DOCUMENT_V5, Schema
from snapflow.sources.snapshot_files import fetch_segments, read_snapshot_lines
from snapflow.sources.store import Store

STAGING, FETCHED = "staging", "fetched"
STAGED_BLOCK_FILE = "concat(snapshot_id, '/', block_pos, '.block')"


def stage_block_bytes(store: Store, lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """Copy each listed byte range to ``staging/SNAPSHOT_ID/BLOCK_POS.block``; return its length and checksum.

    A range that extends past the end of its file is truncated and may be empty.
    """
    path_expr = f"{STAGED_BLOCK_FILE} AS path"
    with ScratchDir(store.spark) as scratch:
        ranges = scratch.keep(
            with_offsets(blocks, scratch.keep(compute_file_sizes(lines))).selectExpr(
                "snapshot_id",
                "block_pos",
                "block_name",
                "start_offset",
                "least(start_offset + size_bytes, file_bytes) AS end_offset",
            )
        )
        empty_chunks = ranges.filter("end_offset <= start_offset").selectExpr(
            "snapshot_id", "block_pos", "start_offset AS start_byte", "X'' AS content"
        )
        chunks = (
            extract_range_content(scratch.keep(explode_range_cells(ranges)), lines)
            .unionByName(empty_chunks)
            .selectExpr("*", path_expr)
        )
        copied_blocks = write_files(chunks, store.path(STAGING), ["start_byte"]).join(
            ranges.selectExpr("*", path_expr), "path"
        )
        return store.save(
            "ledgers/copied_blocks",
            copied_blocks.selectExpr(
                "snapshot_id",
                "block_pos",
                "block_name",
                "start_offset",
                "size_bytes AS copied_bytes",
                "checksum",
            ),
        )


def check_snapshot_files(store: Store, files_dir: str) -> DataFrame:
    """Scan snapshot files once, quarantine malformed lines, and return per-file counts."""
    lines = with_document_counts(read_snapshot_lines(store.spark, files_dir))
    with ScratchDir(store.spark) as scratch:
        # A segment's valid lines aggregate into one row, so only malformed text is materialized.
        segment_counts = scratch.keep(
            summarize(
                lines,
                ["snapshot_id", "file_bytes", "segment_start", "broken_text"],
                "count(*) AS line_count",
                "sum(document_count) AS document_count",
                "sum(builtin_count) AS builtin_count",
            )
        )
        malformed_lines = segment_counts.filter("broken_text IS NOT NULL").drop(
            "file_bytes", "document_count", "builtin_count"
        )
        store.save("failures/broken_file_lines", malformed_lines)
        file_counts = summarize(
            segment_counts,
            ["snapshot_id", "file_bytes"],
            "sum(line_count) AS line_count",
            "sum(IF(broken_text IS NULL, 0, line_count)) AS broken_lines",
            "sum(document_count) AS document_count",
            "sum(builtin_count) AS builtin_count",
        )
        return store.save("reports/snapshot_files", file_counts)


def load_documents(
    store: Store,
    files: DataFrame,
    fields: Schema = DOCUMENT_V5,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Parse files of any layout with :func:`read_documents`, then save and return the documents.

    Files that cannot be fully parsed are quarantined with the offset and size of the unparsed remainder.
    """
    with ScratchDir(store.spark) as scratch:
        documents = store.save(
            "file_documents",
            read_documents(scratch.keep(files), scratch, fields, range_bytes),
        )
    store.save(
        "failures/broken_files",
        documents.filter("is_broken").select(
            *files.columns, "start_byte", "size_bytes"
        ),
    )
    return documents


def fetch_pending_segments(
    store: Store, messages: DataFrame, settings: DataFrame, files_dir: str
) -> DataFrame:
    """Copy only the segments that stage four would process to ``fetched``, and return a per-segment report."""
    outcomes = check_segment_messages(
        messages, settings, store.progress.read(), store.blobs.read()
    )
    fetched = fetch_segments(
        outcomes.filter("outcome = 'process'"), files_dir, store.path(FETCHED)
    )
    return store.save("reports/fetched_segments", fetched)


def conform_versions(
    store: Store, lines: DataFrame, notifications: DataFrame, settings: DataFrame
) -> DataFrame:
    """Conform documents of both schema versions into a single table, then save and return it.

    Snapshots with no known schema version are quarantined without being parsed.
    """
    with ScratchDir(store.spark) as scratch:
        line_counts = summarize(lines, "snapshot_id", "count(*) AS line_count")
        versions = get_snapshot_settings(notifications, settings, "schema_version")
        snapshots = scratch.keep(line_counts.join(versions, "snapshot_id", "left"))
        store.save(
            "failures/unversioned",
            snapshots.filter("schema_version IS NULL").drop("schema_version"),
        )
        versioned_lines = lookup(
            lines,
            snapshots.filter("schema_version IS NOT NULL"),
            "snapshot_id",
            salt_by="line_id",
        )
        documents = explode_versioned_documents(versioned_lines).filter("NOT is_broken")
        conformed = documents.selectExpr(
            "snapshot_id", "line_id", "doc_no", "schema_used", *DOCUMENT_V5
        )
        return store.save("documents", conformed)
