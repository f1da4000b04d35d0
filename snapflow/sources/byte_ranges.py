"""Read files as DataFrames of byte ranges, so tasks can process a large file in parallel and read only what they need.

A range is a row with the ``location`` of its file, a ``start_byte`` and an exclusive ``end_byte``.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from snapflow.functions.segments import parts_needed
from snapflow.operators.ordered import repeat_numbered
from snapflow.session import get_shuffle_partitions
from snapflow.sources.named_files import open_store

# Pickle the task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RANGE_BYTES = 2**23

_PROBE_BYTES = 2**12
_FILE_STAT_SCHEMA = pa.schema({"file_bytes": pa.int64(), "modified_ns": pa.int64()})

# Takes an open file and a range (as a dict) and returns columns of equal length.
RangeReader = Callable[[pa.NativeFile, dict], Mapping[str, object]]


def with_file_sizes(files: DataFrame) -> DataFrame:
    """Add ``file_bytes``, the size the filesystem reports for each ``location``, or null if the file is missing."""
    return with_file_metadata(files).drop("modified_ns")


def with_file_metadata(files: DataFrame) -> DataFrame:
    """Like :func:`with_file_sizes`, but also add ``modified_ns``, the modification time in epoch nanoseconds."""

    def stat_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            infos = (
                store.get_file_info(path)
                for store, path in map(open_store, batch["location"].to_pylist())
            )
            stats = [
                (info.size, info.mtime_ns) if info.type == fs.FileType.File else None
                for info in infos
            ]
            columns = pa.array(stats, pa.struct(_FILE_STAT_SCHEMA)).flatten()
            yield pa.record_batch(
                [*batch.columns, *columns],
                [*batch.schema.names, *_FILE_STAT_SCHEMA.names],
            )

    repartitioned = files.repartition(
        get_shuffle_partitions(files.sparkSession), "location"
    )
    return repartitioned.mapInArrow(
        stat_files, StructType([*files.schema, *from_arrow_schema(_FILE_STAT_SCHEMA)])
    )


def to_whole_file_ranges(files: DataFrame) -> DataFrame:
    """Return one range per file, from byte 0 to ``file_bytes``."""
    return files.selectExpr("*", "0L AS start_byte", "file_bytes AS end_byte")


def split_ranges(ranges: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Split ranges into chunks of at most ``range_bytes`` with a zero-based ``range_no``. Empty ranges are kept."""
    count_expr = (
        f"greatest({parts_needed.sql('end_byte - start_byte', str(range_bytes))}, 1)"
    )
    start_expr = f"start_byte + range_no * {range_bytes}"
    return repeat_numbered(
        ranges, count_expr, "range_no", ["location", "start_byte"]
    ).selectExpr(
        "* EXCEPT (start_byte, end_byte)",
        f"least({start_expr} + {range_bytes}, end_byte) AS end_byte",
        f"{start_expr} AS start_byte",
    )


def map_ranges(
    ranges: DataFrame, read: RangeReader, returns: Mapping[str, pa.DataType], *kept: str
) -> DataFrame:
    """Apply ``read`` to each range, passing the range's ``kept`` columns through to every output row."""
    schema = StructType(
        [*ranges.select(*kept).schema, *from_arrow_schema(pa.schema(returns))]
    )
    repartitioned = ranges.repartition(
        get_shuffle_partitions(ranges.sparkSession), "location", "start_byte"
    )
    return repartitioned.mapInArrow(
        partial(_read_ranges, read, returns, list(kept)), schema
    )


def read_contents(ranges: DataFrame, *kept: str) -> DataFrame:
    """Read the binary ``content`` of each range."""
    return map_ranges(
        ranges,
        lambda file, span: {"content": [read_range_bytes(file, span)]},
        {"content": pa.binary()},
        *kept,
    )


def read_crcs(ranges: DataFrame, *kept: str) -> DataFrame:
    """Return the length (``size_bytes``) and CRC-32 (``crc``) of the bytes actually read from each range."""

    def read_crc(file: pa.NativeFile, span: dict) -> dict:
        content = read_range_bytes(file, span)
        return {"size_bytes": [len(content)], "crc": [zlib.crc32(content)]}

    return map_ranges(
        ranges, read_crc, dict.fromkeys(["size_bytes", "crc"], pa.int64()), *kept
    )


def read_range_lines(ranges: DataFrame, *kept: str) -> DataFrame:
    """Read each line that starts in a range as raw ``line_text``, with its byte offset in the file as ``line_id``."""
    lines = map_ranges(
        ranges,
        _read_lines_in_range,
        {"line_id": pa.int64(), "line_text": pa.binary()},
        *kept,
    )
    return lines.withColumn("line_text", lines["line_text"].cast("string"))


def read_range_bytes(file: pa.NativeFile, span: dict) -> bytes:
    """Read the bytes of a range, stopping early at end of file."""
    return file.read_at(span["end_byte"] - span["start_byte"], span["start_byte"])


def find_next_line_start(file: BinaryIO, offset: int, limit: int) -> int:
    """Return the first line start at or after ``offset``, or ``limit`` if no line starts before ``limit``."""
    if not 0 < offset < limit:
        return min(offset, limit)
    file.seek(offset - 1)
    probe_bytes = _PROBE_BYTES
    while (chunk := file.read(min(probe_bytes, limit - offset))) and b"\n" not in chunk:
        offset = offset + len(chunk)
        probe_bytes = min(2 * probe_bytes, RANGE_BYTES)
    return offset + chunk.index(b"\n") if chunk else limit


def _read_lines_in_range(file: pa.NativeFile, span: dict) -> dict:
    start = find_next_line_start(file, span["start_byte"], span["end_byte"])
    if start == span["end_byte"]:
        return {"line_id": [], "line_text": []}
    end = find_next_line_start(file, span["end_byte"], file.size())
    lines = file.read_at(end - start, start).removesuffix(b"\n").split(b"\n")
    sizes = np.fromiter(map(len, lines), np.int64) + 1
    return {"line_id": start + np.cumsum(sizes) - sizes, "line_text": lines}


def _read_ranges(
    read: RangeReader,
    returns: Mapping[str, pa.DataType],
    kept: list[str],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index, span in enumerate(batch.to_pylist()):
            store, path = open_store(span["location"])
            with store.open_input_file(path) as file:
                result = pa.table(dict(read(file, span)), pa.schema(returns))
            for result_batch in result.to_batches():
                passthrough = batch.select(kept).take(
                    np.full(result_batch.num_rows, row_index)
                )
                yield pa.record_batch(
                    [*passthrough.columns, *result_batch.columns], [*kept, *returns]
                )
