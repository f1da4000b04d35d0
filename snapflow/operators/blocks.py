"""Reconcile a source file's block listing with the blocks staged for its working copy."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from snapflow.functions.times import instant
from snapflow.operators.keyed import lookup, prefilter, union_tables, summarize
from snapflow.operators.lines import with_line_positions
from snapflow.operators.ordered import repeat_numbered, with_running_totals
from snapflow.operators.progress import get_marker_flags

BLOCK_KEY = ["snapshot_id", "block_name"]

# Lines and blocks are binned into cells of this many bytes, which turns the byte range join into an equi-join.
CELL_BYTES = 16_384


def with_offsets(
    blocks: DataFrame, snapshots: DataFrame | None = None, **extra_measures: str
) -> DataFrame:
    """Add ``block_no`` (zero-based, consecutive), ``start_offset`` and any extra running totals in listing order.

    If ``snapshots`` is given, the blocks are also joined to it.
    """
    measures = {"blocks": "1", "bytes": "size_bytes", **extra_measures}
    return with_running_totals(
        blocks, "snapshot_id", "block_pos", measures, snapshots
    ).selectExpr(
        "* EXCEPT (blocks_before, blocks_total, bytes_before, bytes_total)",
        "blocks_before AS block_no",
        "bytes_before AS start_offset",
    )


def file_sizes(blocks: DataFrame) -> DataFrame:
    """Return ``block_count``, ``file_bytes`` and ``largest_block`` for each listed file."""
    return summarize(
        blocks,
        "snapshot_id",
        "count(*) AS block_count",
        "sum(size_bytes) AS file_bytes",
        "max(size_bytes) AS largest_block",
    )


def get_latest_staged_blocks(staged: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the latest staged record for each block key, breaking ties by largest size."""
    latest = summarize(
        staged,
        BLOCK_KEY,
        f"max(struct({', '.join(['staged_at', 'size_bytes', *extra_cols])})) AS latest",
    )
    return latest.selectExpr(*BLOCK_KEY, "latest.*")


def get_stored_copies(blobs: DataFrame) -> DataFrame:
    """Return ``copy_bytes`` for each snapshot whose file is in the working store."""
    copies = blobs.filter("blob_kind = 'copy' AND snapshot_id IS NOT NULL")
    return summarize(copies, "snapshot_id", "max(size_bytes) AS copy_bytes")


def explode_ranges(copy_messages: DataFrame) -> DataFrame:
    """Explode parsed block copy messages into one row per byte range."""
    return copy_messages.selectExpr(
        "* EXCEPT (blocks)", "posexplode(blocks) AS (entry_no, _block)"
    ).selectExpr(
        "* EXCEPT (_block)",
        "_block.name AS block_name",
        "_block.start_offset",
        "_block.size AS size_bytes",
    )


def build_staged_blocks(copy_messages: DataFrame, now: datetime) -> DataFrame:
    """Build ledger rows for the blocks staged by the messages, keeping the last entry for each block key."""
    blocks = summarize(
        explode_ranges(copy_messages),
        BLOCK_KEY,
        "max_by(size_bytes, struct(message_id, entry_no)) AS size_bytes",
    )
    return blocks.selectExpr("*", f"{instant(now)} AS staged_at")


def build_ledger_upserts(ledger: DataFrame, incoming: DataFrame) -> DataFrame:
    """Add ``merge_action`` to ``incoming`` blocks and ensure each is timestamped after its existing ledger rows."""
    existing = summarize(ledger, BLOCK_KEY, "max(staged_at) AS last_at")
    return incoming.join(existing, BLOCK_KEY, "left").selectExpr(
        *BLOCK_KEY,
        "size_bytes",
        "greatest(staged_at, timestamp_micros(unix_micros(last_at) + 1)) AS staged_at",
        "IF(last_at IS NULL, 'inserted', 'replaced') AS merge_action",
    )


def count_arrivals(listed: DataFrame, staged: DataFrame) -> DataFrame:
    """Count listed blocks, missing blocks, staged names and unlisted names for each snapshot in either table.

    ``staged_bytes`` is the size the file would have if it were committed now.
    """
    block_stats = summarize(
        union_tables(
            listed.selectExpr(*BLOCK_KEY),
            staged.selectExpr(*BLOCK_KEY, "struct(staged_at, size_bytes) AS arrival"),
        ),
        BLOCK_KEY,
        "count_if(arrival IS NULL) AS times_listed",
        "max(arrival).size_bytes AS staged_size",
    )
    return summarize(
        block_stats,
        "snapshot_id",
        "sum(times_listed) AS listed_blocks",
        "count(staged_size) AS staged_names",
        "sum(IF(staged_size IS NULL, times_listed, 0)) AS missing_blocks",
        "count_if(times_listed = 0) AS extra_names",
        "coalesce(sum(times_listed * staged_size), 0) AS staged_bytes",
    )


def compute_arrival_progress(listed: DataFrame, staged: DataFrame) -> DataFrame:
    """Compute total and missing block counts and listed bytes per listed file, matching blocks by name only.

    ``last_arrival`` is the latest first-arrival time among the listed blocks that have been staged.
    """
    block_stats = summarize(
        union_tables(
            listed.select(*BLOCK_KEY, "size_bytes"),
            staged.select(*BLOCK_KEY, "staged_at"),
        ),
        BLOCK_KEY,
        "count(size_bytes) AS times_listed",
        "sum(size_bytes) AS size_bytes",
        "min(staged_at) AS arrived_at",
    )
    return summarize(
        block_stats.filter("times_listed > 0"),
        "snapshot_id",
        "sum(times_listed) AS listed_blocks",
        "sum(size_bytes) AS file_bytes",
        "sum(IF(arrived_at IS NULL, times_listed, 0)) AS missing_blocks",
        "sum(IF(arrived_at IS NULL, size_bytes, 0)) AS missing_bytes",
        "max(arrived_at) AS last_arrival",
    )


def compare_with_listing(listed: DataFrame, staged: DataFrame) -> DataFrame:
    """Extend :func:`count_arrivals` with a count of size mismatches and two completeness flags.

    ``count_reached`` is a quick check that enough block names have been staged. Unlike ``is_complete``, it can give
    false positives when blocks are unlisted or truncated.
    """
    staged_sizes = get_latest_staged_blocks(staged).selectExpr(
        *BLOCK_KEY, "size_bytes AS staged_size"
    )
    mismatched = lookup(
        listed, staged_sizes, BLOCK_KEY, "left_semi", "staged_size != size_bytes"
    )
    mismatch_counts = summarize(mismatched, "snapshot_id", "count(*) AS wrong")
    counts = count_arrivals(listed, staged).join(mismatch_counts, "snapshot_id", "left")
    return counts.selectExpr(
        "* EXCEPT (wrong)",
        "coalesce(wrong, 0) AS wrong_size_blocks",
        "listed_blocks > 0 AND staged_names >= listed_blocks AS count_reached",
        "listed_blocks > 0 AND missing_blocks = 0 AND wrong IS NULL AS is_complete",
    )


def classify_copy_states(
    listed: DataFrame, staged: DataFrame, markers: DataFrame, blobs: DataFrame
) -> DataFrame:
    """Classify each listed snapshot's copy state, checking markers first, then the store, then block counts."""
    combined = union_tables(
        listed.selectExpr("snapshot_id", "true AS is_listed"),
        staged.selectExpr(*BLOCK_KEY).distinct(),
        markers.selectExpr("snapshot_id", "marker"),
        blobs.filter("blob_kind = 'copy'").selectExpr(
            "snapshot_id", "true AS is_stored"
        ),
    )
    state = """CASE WHEN bool_or(marker = 'segments_queued') THEN 'queued'
                    WHEN bool_or(marker = 'copy_completed') THEN 'copy_marked'
                    WHEN bool_or(is_stored) THEN 'file_exists'
                    WHEN count(block_name) = 0 THEN 'nothing_staged'
                    WHEN count(block_name) < count(is_listed) THEN 'incomplete'
                    ELSE 'ready' END AS copy_state"""
    counts = (
        "count(is_listed) AS expected_blocks",
        "count(block_name) AS staged_names",
    )
    return summarize(combined, "snapshot_id", state, *counts).filter(
        "expected_blocks > 0"
    )


def reassemble_files(
    listed: DataFrame, staged: DataFrame, snapshots: DataFrame | None = None
) -> DataFrame:
    """Return the blocks of fully staged files, numbered in listing order and optionally limited to ``snapshots``."""
    joined = lookup(
        listed.drop("size_bytes"), get_latest_staged_blocks(staged), BLOCK_KEY, "left"
    )
    complete = with_offsets(joined, snapshots, missing="int(staged_at IS NULL)").filter(
        "missing_total = 0"
    )
    return complete.selectExpr(
        "snapshot_id",
        "block_no",
        "block_name",
        "size_bytes",
        "start_offset",
        "staged_at",
    )


def find_stalled_snapshots(markers: DataFrame, blobs: DataFrame) -> DataFrame:
    """Return snapshots whose copy was queued but has not produced a file."""
    pending = get_marker_flags(markers).filter(
        "copy_queued AND NOT copy_completed AND NOT segments_queued"
    )
    return pending.select("snapshot_id").join(
        get_stored_copies(blobs), "snapshot_id", "left_anti"
    )


def find_missing_ranges(
    listed: DataFrame, staged: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Merge consecutive missing blocks into byte ranges for the given ``snapshots``."""
    listed, staged = (
        prefilter(blocks, snapshots, "snapshot_id") for blocks in (listed, staged)
    )
    staged_keys = staged.selectExpr(*BLOCK_KEY, "1 AS arrived").distinct()
    block_offsets = with_offsets(
        lookup(listed, staged_keys, BLOCK_KEY, "left"), snapshots, arrivals="arrived"
    )
    # Gaps and islands: consecutive missing blocks share the same running count of staged blocks.
    return summarize(
        block_offsets.filter("arrived IS NULL"),
        ["snapshot_id", "arrivals_before"],
        "min(block_pos) AS first_pos",
        "max(block_pos) AS last_pos",
        "count(*) AS block_count",
        "min(start_offset) AS start_offset",
        "sum(size_bytes) AS size_bytes",
    ).drop("arrivals_before")


def explode_range_cells(ranges: DataFrame) -> DataFrame:
    """Explode each block into one row per ``cell`` that overlaps ``[start_offset, end_offset)``."""
    cell_count = (
        f"(end_offset - 1) DIV {CELL_BYTES} - start_offset DIV {CELL_BYTES} + 1"
    )
    non_empty = ranges.filter("end_offset > start_offset")
    return repeat_numbered(
        non_empty, cell_count, "cell_no", ["snapshot_id", "block_pos"]
    ).selectExpr(
        "snapshot_id",
        "block_pos",
        "start_offset",
        "end_offset",
        f"start_offset DIV {CELL_BYTES} + cell_no AS cell",
    )


def extract_range_content(range_cells: DataFrame, lines: DataFrame) -> DataFrame:
    """Extract the bytes for :func:`explode_range_cells` output as chunks with ``start_byte`` and binary ``content``.

    Ranges may split lines and multi-byte characters. Materialize ``range_cells`` first: otherwise Spark estimates its
    size from the unexploded ranges and may try to broadcast it.
    """
    encoded = with_line_positions(lines).selectExpr(
        "snapshot_id",
        "start_byte",
        r"CAST(concat(line_text, '\n') AS BINARY) AS content",
    )
    cells = f"sequence(start_byte DIV {CELL_BYTES}, (start_byte + length(content) - 1) DIV {CELL_BYTES})"
    line_cells = encoded.selectExpr("*", f"explode({cells}) AS cell")
    line_cells = _clip_to_range(
        line_cells, f"cell * {CELL_BYTES}", f"(cell + 1) * {CELL_BYTES}"
    )
    chunks = _clip_to_range(
        line_cells.join(range_cells, ["snapshot_id", "cell"]),
        "start_offset",
        "end_offset",
    )
    return chunks.selectExpr("snapshot_id", "block_pos", "start_byte", "content")


def _clip_to_range(chunks: DataFrame, start: str, end: str) -> DataFrame:
    clip_start = f"greatest(start_byte, {start})"
    clip_end = f"least(start_byte + length(content), {end})"
    return chunks.filter(f"{clip_start} < {clip_end}").selectExpr(
        "* EXCEPT (start_byte, content)",
        f"substring(content, int({clip_start} - start_byte + 1), int({clip_end} - {clip_start})) AS content",
        f"{clip_start} AS start_byte",
    )
