"""Split files into segments of about equal size for processing. A line belongs to the segment with its first byte."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from snapflow.functions.segments import parts_needed, segment_at
from snapflow.operators.keyed import summarize
from snapflow.operators.lines import LINE_BYTES, with_line_positions
from snapflow.operators.messages import PROCESS, encode_messages
from snapflow.operators.ordered import repeat_numbered
from snapflow.operators.progress import SEGMENT_KEY
from snapflow.sources.folders import checkpoint


def explode_segments(files: DataFrame) -> DataFrame:
    """Explode each file into ``total_segments`` rows with a zero-based ``segment_index``."""
    numbered = repeat_numbered(files, "total_segments", "_number", "snapshot_id")
    return numbered.selectExpr("* EXCEPT (_number)", "int(_number) AS segment_index")


def segment_messages(files: DataFrame, now: datetime, ttl_s: int) -> DataFrame:
    """Build one process message per segment of each committed file."""
    payloads = explode_segments(files).selectExpr(
        "* EXCEPT (folder)",
        "IF(folder = '', file_name, folder) AS folder",
        "notification.data_uri AS partner_uri",
        "notification.event_ts AS snapshot_ts",
    )
    return encode_messages(
        payloads, PROCESS, now, message_no="segment_index", ttl_s=ttl_s
    )


def compute_segment_extents(lines: DataFrame, target_sizes: DataFrame) -> DataFrame:
    """Count lines and bytes per segment, including empty ones, for snapshots with ``segment_bytes`` in ``target_sizes``."""
    line_sizes = lines.selectExpr(
        "snapshot_id", "line_id", f"{LINE_BYTES} AS line_bytes"
    )
    line_positions = with_line_positions(
        line_sizes, target_sizes.filter("segment_bytes > 0"), "line_bytes"
    )
    total_segments_expr = (
        f"int({parts_needed.sql('file_bytes', 'segment_bytes')}) AS total_segments"
    )
    segment_index_expr = f"{segment_at.sql('start_byte', 'total_segments', 'file_bytes')} AS segment_index"
    nonempty_segments = checkpoint(
        summarize(
            line_positions.selectExpr("*", total_segments_expr),
            ["snapshot_id", segment_index_expr, "total_segments"],
            "count(*) AS line_count",
            "sum(line_bytes) AS size_bytes",
            "min(line_id) AS first_line_id",
            "max(line_id) AS last_line_id",
        )
    )
    all_segments = explode_segments(
        nonempty_segments.filter("segment_index = 0").selectExpr(
            "snapshot_id", "total_segments"
        )
    )
    return all_segments.join(
        nonempty_segments, [*SEGMENT_KEY, "total_segments"], "left"
    ).fillna(0, ["line_count", "size_bytes"])
