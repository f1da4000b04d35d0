"""Read the text of selected segments from the indexed lines table or from committed working files."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame

from snapflow.functions.rule import quoted
from snapflow.functions.segments import segment_start
from snapflow.jobs.run import Run
from snapflow.operators.keyed import prune_history, lookup, prefilter, prune_by_keys
from snapflow.operators.line_index import (
    get_indexed_files,
    read_segment_lines,
    compute_piece_stats,
    find_segment_pieces,
    build_line_index,
)
from snapflow.operators.skipping import compute_key_cover, with_data_file
from snapflow.sources.byte_ranges import read_range_lines, split_ranges
from snapflow.sources.store import Store

WORKING = "working"

# Takes rows of ``line_id``, ``line_text`` and their segment's columns, and preserves the IDs.
Parser = Callable[[DataFrame], DataFrame]

# Takes segments with ``total_segments`` and returns the materialized parser output for their lines.
TextSource = Callable[[Run, DataFrame, Parser], DataFrame]


def index_snapshots(run: Run, snapshots: DataFrame) -> DataFrame:
    """Index the snapshots that have lines but no index. Return the index for all ``snapshots``, and possibly others.

    Like a commit, indexing freezes a file's contents: lines that arrive in the table later are excluded.
    """
    index_table = run.store.line_index
    snapshot_ids = snapshots.select("snapshot_id")
    indexed = get_indexed_files(
        prune_history(snapshot_ids, index_table.read(), "snapshot_id")
    )
    unindexed = snapshot_ids.join(indexed, "snapshot_id", "left_anti")
    if (cover := compute_key_cover(unindexed, "snapshot_id")).spans:
        lines = with_data_file(run.inputs.snapshot_lines)
        pieces = compute_piece_stats(
            prune_by_keys(lines, unindexed, "snapshot_id", cover)
        )
        pieces = run.keep(
            pieces
            if cover.is_exact
            else pieces.join(unindexed, "snapshot_id", "left_semi")
        )
        index_table.append(
            build_line_index(pieces).selectExpr("*", f"{time.time_ns()} AS edition")
        )
    return prune_history(snapshot_ids, index_table.read(), "snapshot_id")


def parse_indexed(run: Run, segments: DataFrame, parse: Parser) -> DataFrame:
    """Parse segments from the input lines table. Implements :data:`TextSource`.

    Counts are validated against the index during the read. On a mismatch, the read is retried across all data files,
    since compaction may have moved the lines. If the lines really changed, e.g. because a publisher delivered a
    repaired file, the snapshots are reindexed and read again.
    """
    for _ in range(2):
        index = index_snapshots(run, segments)
        indexed_segments = prefilter(segments, get_indexed_files(index), "snapshot_id")
        pieces = run.keep(find_segment_pieces(index.drop("edition"), indexed_segments))
        for pieces_to_read in (pieces, pieces.drop("data_files")):
            parsed = run.keep(
                parse(
                    read_segment_lines(
                        with_data_file(run.inputs.snapshot_lines), pieces_to_read
                    )
                )
            )
            if parsed.filter("line_id IS NULL").isEmpty():
                return parsed
        run.store.line_index.remove(
            get_indexed_files(index).join(segments, "snapshot_id", "left_semi")
        )
    raise RuntimeError("The lines of these snapshots changed while they were read")


def parse_working_files(run: Run, segments: DataFrame, parse: Parser) -> DataFrame:
    """Parse segments from committed working files. Implements :data:`TextSource`.

    Reads only each segment's byte range plus the remainder of its last line. Large segments are split across tasks.
    """
    files = prune_history(
        segments, run.store.working_files.read(), "snapshot_id"
    ).select("snapshot_id", "file_bytes")
    with_paths = lookup(segments, files, "snapshot_id").selectExpr(
        "*", f"{working_file_path(run.store)} AS location"
    )
    return run.keep(
        parse(
            read_range_lines(
                split_ranges(with_byte_bounds(with_paths)), *segments.columns
            )
        )
    )


def with_byte_bounds(segments: DataFrame) -> DataFrame:
    """Add ``start_byte`` and ``end_byte`` to segments that have ``file_bytes``. Segments past the last one are empty."""
    start, end = (
        segment_start.sql(
            f"least(segment_index + {offset}L, total_segments)",
            "total_segments",
            "file_bytes",
        )
        for offset in (0, 1)
    )
    return segments.selectExpr("*", f"{start} AS start_byte", f"{end} AS end_byte")


def working_file_path(store: Store) -> str:
    """Return a SQL expression for the working file path of each row's snapshot."""
    return f"concat({quoted(store.path(WORKING))}, '/', snapshot_id, '.json')"
