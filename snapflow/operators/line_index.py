"""A sparse index of snapshot text that stores the byte offset of each piece (a chunk of consecutive lines).

A segment is a byte range, but the lines table has no offsets, and computing them requires the length of every line.
The index is built in one pass over the text and has one row per piece. A segment's lines can then be located from the
index alone: only the data files that contain them are opened, and the line id filter is pushed down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from snapflow.functions.segments import segment_at
from snapflow.operators.keyed import lookup, prefilter, summarize
from snapflow.operators.lines import LINE_BYTES
from snapflow.operators.ordered import with_running_totals
from snapflow.operators.progress import SEGMENT_KEY
from snapflow.operators.skipping import compute_key_cover, read_rows_at_locations
from snapflow.session import estimate_task_count

# A piece contains the lines of a snapshot whose ids differ only in this many low-order bits.
PIECE_BITS = 8

PIECE_KEY = ["snapshot_id", "line_piece"]

_LINE_PIECE_SQL = f"shiftright(line_id, {PIECE_BITS}) AS line_piece"
_SEGMENTATION_KEY = ["snapshot_id", "total_segments"]

# Segments are range-joined to pieces on bands of 2**bits consecutive indexes. Each piece uses the narrowest band width
# that limits its fan-out to about _BANDS_PER_PIECE rows.
_BAND_BITS = (0, 8, 16, 24)
_BANDS_PER_PIECE = 256


def compute_piece_stats(lines: DataFrame) -> DataFrame:
    """Compute the line id range, ``line_count``, ``size_bytes`` and ``data_files`` of each piece.

    Only the aggregated rows are shuffled.
    """
    # Collecting the files in the same step would require a sort-based aggregation over the text.
    per_file_stats = summarize(
        lines,
        ["snapshot_id", _LINE_PIECE_SQL, "data_file"],
        "min(line_id) AS first_line_id",
        "max(line_id) AS last_line_id",
        "count(*) AS line_count",
        f"sum({LINE_BYTES}) AS size_bytes",
    )
    return summarize(
        per_file_stats,
        PIECE_KEY,
        "min(first_line_id) AS first_line_id",
        "max(last_line_id) AS last_line_id",
        "sum(line_count) AS line_count",
        "sum(size_bytes) AS size_bytes",
        "collect_list(data_file) AS data_files",
    )


def build_line_index(pieces: DataFrame) -> DataFrame:
    """Add ``start_byte`` and the snapshot's ``file_bytes`` to materialized :func:`compute_piece_stats` output."""
    with_offsets = with_running_totals(
        pieces, "snapshot_id", "line_piece", {"bytes": "size_bytes"}
    )
    return with_offsets.withColumnsRenamed(
        {"bytes_before": "start_byte", "bytes_total": "file_bytes"}
    )


def get_indexed_files(index: DataFrame) -> DataFrame:
    """Return the first piece of each snapshot, which represents its file."""
    return index.filter("start_byte = 0")


def find_segment_pieces(index: DataFrame, segments: DataFrame) -> DataFrame:
    """Return the pieces that overlap any of the ``segments``, each with the list of segments it overlaps.

    Pieces that were indexed twice are deduplicated. A segment's byte range depends on its own ``total_segments``,
    which may differ within a snapshot that was planned twice.
    """
    first_segment, last_segment = (
        segment_at.sql(byte_offset, "total_segments", "file_bytes")
        for byte_offset in ("start_byte", "start_byte + size_bytes - 1")
    )
    segmented_index = lookup(
        index, segments.select(*_SEGMENTATION_KEY).distinct(), "snapshot_id"
    )
    band_bits_cases = " ".join(
        f"WHEN _last - _first < {_BANDS_PER_PIECE << bits} THEN {bits}"
        for bits in _BAND_BITS
    )
    pieces = (
        segmented_index.selectExpr(
            "*", f"{first_segment} AS _first", f"{last_segment} AS _last"
        )
        .selectExpr("*", f"CASE {band_bits_cases} END AS _bits")
        .selectExpr(
            "*",
            "explode(sequence(shiftright(_first, _bits), shiftright(_last, _bits))) AS _band",
        )
    )
    bands = ", ".join(
        f"{bits}, shiftright(segment_index, {bits})" for bits in _BAND_BITS
    )
    banded = segments.selectExpr(
        *_SEGMENTATION_KEY,
        "struct(*) AS _segment",
        f"stack({len(_BAND_BITS)}, {bands}) AS (_bits, _band)",
    )
    overlaps = lookup(
        pieces,
        banded,
        [*_SEGMENTATION_KEY, "_bits", "_band"],
        where="_segment.segment_index BETWEEN _first AND _last",
    )
    piece_columns = index.drop("data_files").columns
    return summarize(
        overlaps,
        piece_columns,
        "max(data_files) AS data_files",
        "collect_set(_segment) AS segments",
    )


def read_candidate_lines(lines: DataFrame, pieces: DataFrame) -> DataFrame:
    """Read a superset of the lines in ``pieces``, the materialized output of :func:`find_segment_pieces`.

    The scan is pruned to the pieces' ``data_files``, or to their snapshots' directories if that column is absent.
    Unrelated row groups and pages are skipped, so the better the table is clustered, the closer the amount read is to
    the size of the pieces.
    """
    snapshot_lines = lines.filter(
        compute_key_cover(pieces, "snapshot_id").sql("snapshot_id")
    )
    per_segment = pieces.selectExpr(
        "*", "explode(segments.segment_index) AS segment_index"
    )
    id_bounds = ("min(first_line_id) AS first", "max(last_line_id) AS last")
    if "data_files" not in pieces.columns:
        return snapshot_lines.filter(
            compute_key_cover(
                summarize(per_segment, SEGMENT_KEY, *id_bounds), "first", "last"
            ).sql("line_id")
        )
    per_file = per_segment.selectExpr("*", "explode(data_files) AS data_file")
    return read_rows_at_locations(
        snapshot_lines,
        "line_id",
        summarize(per_file, [*SEGMENT_KEY, "data_file"], *id_bounds),
    )


def read_segment_lines(lines: DataFrame, pieces: DataFrame) -> DataFrame:
    """Read the ``line_id`` and ``line_text`` of each segment's lines, along with the segment's columns.

    ``pieces`` is the materialized output of :func:`find_segment_pieces`. The lines from :func:`read_candidate_lines`
    are repartitioned across all cores. A piece whose lines have changed since indexing, or are no longer in its
    ``data_files``, produces rows with a null ``line_id``.
    """
    candidates = read_candidate_lines(lines, pieces).selectExpr(
        "snapshot_id", "line_id", "line_text", _LINE_PIECE_SQL
    )
    num_partitions = estimate_task_count(
        lines.sparkSession, pieces.selectExpr("sum(size_bytes)").first()[0] or 0
    )
    repartitioned = prefilter(candidates, pieces, PIECE_KEY).repartition(
        num_partitions, *PIECE_KEY
    )

    piece_window = f"PARTITION BY {', '.join(PIECE_KEY)}"
    with_offsets = repartitioned.selectExpr(
        "*",
        f"sum({LINE_BYTES}) OVER ({piece_window} ORDER BY line_id ROWS UNBOUNDED PRECEDING) - {LINE_BYTES} AS _offset",
        f"struct(count(*) OVER ({piece_window}), sum({LINE_BYTES}) OVER ({piece_window})) AS _found",
    )
    joined = (
        pieces.hint("merge")
        .join(with_offsets, PIECE_KEY, "left")
        .selectExpr(
            "IF(_found = struct(line_count, size_bytes), line_id, NULL) AS line_id",
            "line_text",
            "start_byte + _offset AS start_byte",
            "file_bytes",
            "inline(segments)",
        )
    )
    is_in_segment = f"segment_index = {segment_at.sql('start_byte', 'total_segments', 'file_bytes')}"
    return joined.filter(f"line_id IS NULL OR {is_in_segment}").drop(
        "start_byte", "file_bytes"
    )
