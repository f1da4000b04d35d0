"""Read and write snapshots as plain text files named ``SNAPSHOT_ID.json``, with LF-terminated lines."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from functools import partial
from posixpath import basename
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from snapflow.operators.keyed import lookup
from snapflow.operators.lines import with_line_positions
from snapflow.operators.ordered import with_running_totals
from snapflow.operators.skipping import get_lookup_write_options
from snapflow.session import get_shuffle_partitions
from snapflow.sources import folders
from snapflow.sources.byte_ranges import find_next_line_start
from snapflow.sources.document_files import read_documents
from snapflow.sources.inputs import Inputs
from snapflow.sources.named_files import (
    open_store,
    write_large_files,
    write_file_atomically,
)

# Pickle the task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The range of the per-partition row counter in monotonically_increasing_id.
_ROWS_PER_TASK = 2**33

_SNAPSHOT_ID_EXPR = (
    "CAST(substring_index(_metadata.file_name, '.', 1) AS BIGINT) AS snapshot_id"
)

_CHUNK_BYTES = 2**23
_FETCH_RESULT_SCHEMA = pa.schema(
    {
        "snapshot_id": pa.int64(),
        "segment_index": pa.int32(),
        **dict.fromkeys(["start_byte", "size_bytes", "line_count"], pa.int64()),
        "checksum": pa.string(),
    }
)


def write_snapshot_files(lines_df: DataFrame, root: str) -> None:
    """Write each snapshot's lines to a single file, ordered by ``line_id``."""
    spark = lines_df.sparkSession
    chunks_df = with_line_positions(lines_df).selectExpr(
        "concat(snapshot_id, '.json') AS path",
        r"concat(line_text, '\n') AS content",
        "start_byte",
        "file_bytes",
    )
    folders.create(spark, root)
    write_large_files(chunks_df, folders.qualify_path(spark, root))


def read_snapshot_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read the lines of all snapshot files, with their ``snapshot_id``, ``file_bytes`` and ``segment_start``.

    Files are read in parallel in segments of at most ``spark.sql.files.maxPartitionBytes``. A line belongs to the
    segment in which it starts, and a carriage return does not terminate it. A byte order mark at byte 0 is skipped.
    ``line_id`` combines the segment number with the task's row counter, so it increases within a file but has gaps.
    """
    segment_no = f"_metadata.file_block_start DIV {_get_min_segment_bytes(spark)}"
    reader = spark.read.schema("line_text STRING").options(
        lineSep="\n", pathGlobFilter="*.json"
    )
    return reader.text(root).selectExpr(
        f"({segment_no}) * {_ROWS_PER_TASK} + pmod(monotonically_increasing_id(), {_ROWS_PER_TASK}) AS line_id",
        _SNAPSHOT_ID_EXPR,
        "_metadata.file_size AS file_bytes",
        "_metadata.file_block_start AS segment_start",
        "line_text",
    )


def import_snapshot_files(
    spark: SparkSession, root: str, input_dir: str, any_layout: bool = False
) -> None:
    """Load snapshot files into the input table ``snapshot_lines``, without a shuffle.

    The table is partitioned by snapshot, which allows partition pruning. Reimporting a snapshot overwrites its
    partition. Each file is assigned its own range of line IDs, above all existing ones. Parquet pages are kept small
    so that reading one segment scans few unrelated lines.

    With ``any_layout``, documents may span multiple lines or be concatenated on one line of any length. Each is
    normalized to a single line, and an unreadable remainder becomes one malformed line that reports its byte offset.
    """
    table_path = f"{input_dir}/snapshot_lines.parquet"
    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.json").load(root)
    )
    files_df = files_df.selectExpr(
        _SNAPSHOT_ID_EXPR, "path AS location", "length AS file_bytes"
    )
    segment_counts_df = files_df.selectExpr(
        "*",
        "0 AS all_files",
        f"file_bytes DIV {_get_min_segment_bytes(spark)} + 1 AS segments",
    )
    first_segment = _reserve_segments(
        spark,
        input_dir,
        segment_counts_df.selectExpr("coalesce(sum(segments), 0)").first()[0],
    )
    id_offsets_df = with_running_totals(
        segment_counts_df, "all_files", "snapshot_id", {"segments": "segments"}
    )
    id_offsets_df = id_offsets_df.selectExpr(
        "snapshot_id",
        f"(segments_before + {first_segment}) * {_ROWS_PER_TASK} AS start",
    )
    with folders.ScratchDir(spark) as scratch:
        lines_df = (
            _read_documents_as_lines(files_df, scratch)
            if any_layout
            else read_snapshot_lines(spark, root)
        )
        lines_df = lookup(lines_df, scratch.keep(id_offsets_df), "snapshot_id")
        writer = lines_df.selectExpr(
            "start + line_id AS line_id", "snapshot_id", "line_text"
        ).write
        writer = writer.options(
            partitionOverwriteMode="dynamic",
            **get_lookup_write_options("line_id", is_sorted=True),
        )
        writer.parquet(table_path, mode="overwrite", partitionBy="snapshot_id")


def fetch_segments(segments_df: DataFrame, root: str, target: str) -> DataFrame:
    """Copy the lines of each segment from its snapshot's file to ``target/SNAPSHOT_ID/SEGMENT_INDEX.json``.

    ``segments_df`` must have ``snapshot_id``, ``segment_index`` and ``total_segments``. Only the segment's byte range
    is read, plus the remainder of any lines that cross its boundaries. Returns each segment's ``start_byte`` (null if
    the segment is empty or the file is missing), ``size_bytes``, ``line_count`` and MD5 ``checksum``. Segments are
    copied lazily, when the result is evaluated.
    """
    spark = segments_df.sparkSession
    key_cols = ("snapshot_id", "segment_index")
    fetch = partial(
        _fetch_segment_batches,
        folders.qualify_path(spark, root),
        folders.qualify_path(spark, target),
    )
    repartitioned_df = segments_df.select(*key_cols, "total_segments").repartition(
        get_shuffle_partitions(spark), *key_cols
    )
    return repartitioned_df.mapInArrow(fetch, from_arrow_schema(_FETCH_RESULT_SCHEMA))


def find_segment_bounds(
    file: BinaryIO, file_size: int, segment_index: int, total_segments: int
) -> tuple[int, int]:
    """Return the start and end offsets of the byte range covering all lines that start in the segment."""
    return tuple(
        find_next_line_start(file, -(-file_size * i // total_segments), file_size)
        for i in (segment_index, segment_index + 1)
    )


def _read_documents_as_lines(
    files_df: DataFrame, scratch: folders.ScratchDir
) -> DataFrame:
    return read_documents(files_df, scratch, {}, keep_text=True).selectExpr(
        "snapshot_id",
        "doc_no AS line_id",
        "coalesce(one_line, 'unreadable from byte ' || start_byte) AS line_text",
    )


def _fetch_segment_batches(
    root: str, target: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    source = open_store(root)
    destination = open_store(target)
    for batch in batches:
        results = [
            segment | _fetch_segment(*source, *destination, **segment)
            for segment in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(results, _FETCH_RESULT_SCHEMA)


def _fetch_segment(
    source: fs.FileSystem,
    root: str,
    destination: fs.FileSystem,
    target: str,
    snapshot_id: int,
    segment_index: int,
    total_segments: int,
) -> dict:
    try:
        file = source.open_input_file(f"{root}/{snapshot_id}.json")
    except FileNotFoundError:
        file = pa.BufferReader(b"")
    line_count = 0

    def iter_chunks(start: int, end: int) -> Iterator[bytes]:
        nonlocal line_count
        for offset in range(start, end, _CHUNK_BYTES):
            chunk = file.read_at(min(_CHUNK_BYTES, end - offset), offset)
            has_unterminated_line = offset + len(chunk) == end and not chunk.endswith(
                b"\n"
            )
            line_count += chunk.count(b"\n") + has_unterminated_line
            yield chunk

    with file:
        start, end = find_segment_bounds(
            file, file.size(), segment_index, total_segments
        )
        size, checksum = write_file_atomically(
            destination,
            f"{target}/{snapshot_id}/{segment_index}.json",
            iter_chunks(start, end),
        )
    return {
        "start_byte": start if size else None,
        "size_bytes": size,
        "line_count": line_count,
        "checksum": checksum,
    }


def _reserve_segments(spark: SparkSession, input_dir: str, count: int) -> int:
    """Reserve ``count`` unused segment numbers and return the first. A marker lets later imports skip the line ID scan."""
    marker_dir = f"{input_dir}/_line_ids"
    if latest_marker := folders.find_last_glob_match(spark, f"{marker_dir}/*"):
        first_segment = int(basename(latest_marker))
    else:
        folders.create(spark, f"{input_dir}/snapshot_lines.parquet")
        max_line_id = (
            Inputs(spark, input_dir)
            .snapshot_lines.selectExpr("max(line_id)")
            .first()[0]
        )
        first_segment = (
            0 if max_line_id is None else max(max_line_id, 0) // _ROWS_PER_TASK + 1
        )
    folders.create(spark, f"{marker_dir}/{first_segment + count:020d}")
    return first_segment


def _get_min_segment_bytes(spark: SparkSession) -> int:
    sql_conf = spark._jsparkSession.sessionState().conf()
    return max(
        1, min(sql_conf.filesMaxPartitionBytes(), sql_conf.filesOpenCostInBytes())
    )
