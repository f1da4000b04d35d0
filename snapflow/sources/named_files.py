"""Read and write files whose paths come from a DataFrame column.

Spark's built-in writers generate their own file names, but consumers receive links to specific files and a rerun must
overwrite them. Tasks therefore write these files directly from Arrow buffers, without holding a whole file in memory.
Tasks also read them directly, since Spark's readers skip or reject names such as ``_daily`` and ``05:30``.
"""

from __future__ import annotations

import hashlib
import io
import os
import posixpath
import sys
import uuid
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import groupby, pairwise
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from snapflow.session import get_shuffle_partitions
from snapflow.sources import folders

# Pickle the task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PART_BYTES = 2**30

_FILES_PER_BATCH = 1024
_CHARACTERS_PER_BATCH = 2**22
_CHUNK_BYTES = 2**22

_FILE_STATS_SCHEMA = pa.schema(
    {
        "stored_bytes": pa.int64(),
        "stored_lines": pa.int64(),
        "stored_checksum": pa.string(),
    }
)
_DIR_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "size_bytes": pa.int64(),
        "modified_ns": pa.int64(),
    }
)


def write_files(
    chunks_df: DataFrame, root: str, order_by: Sequence[str] = ()
) -> DataFrame:
    """Write one file per ``path`` under ``root``, concatenating the ``content`` of its chunks sorted by ``order_by``.

    Returns the ``path``, ``size_bytes`` and MD5 ``checksum`` of each file. Files are written lazily, when the result is
    evaluated. Each is renamed into place only once complete, so task retries and speculative execution are safe.
    """
    result_schema = "path STRING, size_bytes BIGINT, checksum STRING"
    return by_file(chunks_df, order_by).mapInArrow(
        partial(_write_in_order, root), result_schema
    )


def by_file(
    chunks_df: DataFrame, order_by: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Select ``path``, binary ``content`` and ``extra_cols``, partitioned so each file's chunks are contiguous and sorted."""
    return (
        chunks_df.selectExpr(
            "path", "CAST(content AS BINARY) AS content", *order_by, *extra_cols
        )
        .repartition("path")
        .sortWithinPartitions(F.xxhash64("path"), "path", *order_by)
        .select("path", "content", *extra_cols)
    )


def write_large_files(chunks_df: DataFrame, root: str) -> None:
    """Write files from chunks with known offsets, given as ``path``, ``content``, ``start_byte`` and ``file_bytes``.

    On a mounted file system, tasks write their byte ranges in parallel without a shuffle. File systems that support
    concatenation use :func:`write_multipart_files`. Others allow only one writer per file, so a single task streams it.
    """
    if folder := _get_mounted_path(root):
        binary_chunks_df = chunks_df.selectExpr(
            "path", "CAST(content AS BINARY) AS content", "start_byte", "file_bytes"
        )
        _compute(
            binary_chunks_df.mapInArrow(
                partial(_write_at_offsets, folder), "size_bytes BIGINT"
            )
        )
    elif folders.supports_concat(chunks_df.sparkSession, root):
        write_multipart_files(chunks_df, root)
    else:
        _compute(write_files(chunks_df, root, ["start_byte"]))


def write_multipart_files(
    chunks_df: DataFrame, root: str, part_bytes: int = PART_BYTES
) -> None:
    """Write each file larger than ``part_bytes`` in parallel as up to 1,000 parts, then concatenate them natively.

    Smaller files are written directly. In both cases, a file is renamed into place only once complete.
    """
    with folders.ScratchDir(chunks_df.sparkSession, root) as scratch:
        is_multipart = f"file_bytes > {part_bytes}"
        part_number = f"start_byte DIV greatest({part_bytes}, file_bytes DIV 1000 + 1)"
        part_path = f"format_string('{posixpath.basename(scratch.folder)}/%s/%03d', md5(path), {part_number})"
        _compute(
            write_files(
                chunks_df.withColumn(
                    "path", F.expr(f"IF({is_multipart}, {part_path}, path)")
                ),
                root,
                ["start_byte"],
            )
        )
        file_system, folder = open_store(root)
        for path, path_hash in (
            chunks_df.where(is_multipart)
            .selectExpr("path", "md5(path)")
            .distinct()
            .toLocalIterator()
        ):
            target = f"{folder}/{path}"
            file_system.create_dir(posixpath.dirname(target))
            file_system.move(
                folder + scratch.concatenate(path_hash).removeprefix(root), target
            )


def read_lines(files_df: DataFrame, path: str) -> DataFrame:
    """Explode each row into one per line of the file in column ``path``, adding ``line_no`` (0-based) and ``line_text``.

    A missing file produces one row with both columns null. Each file is streamed by a single task.
    """
    schema = files_df.selectExpr(
        "*", "bigint(NULL) AS line_no", "string(NULL) AS line_text"
    ).schema
    return files_df.repartition(
        get_shuffle_partitions(files_df.sparkSession), path
    ).mapInArrow(partial(_read_lines, path), schema)


def with_file_stats(files_df: DataFrame, path: str) -> DataFrame:
    """Add the ``stored_bytes``, ``stored_lines`` and MD5 ``stored_checksum`` of the file named in column ``path``.

    All three are null for a missing file. Each file is streamed by a single task, and its content is not sent to Spark.
    """
    schema = StructType([*files_df.schema, *from_arrow_schema(_FILE_STATS_SCHEMA)])
    return files_df.repartition(
        get_shuffle_partitions(files_df.sparkSession), path
    ).mapInArrow(partial(_add_file_stats, path), schema)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List the ``path`` of every file in the subdirectories of ``root``. A single task walks each subdirectory."""
    root_df = spark.range(1, numPartitions=1).select(F.lit(root).alias("path"))
    subdirs_df = root_df.mapInArrow(
        partial(_list_paths, fs.FileType.Directory, False), "path STRING"
    )
    repartitioned_df = subdirs_df.repartition(get_shuffle_partitions(spark), "path")
    return repartitioned_df.mapInArrow(
        partial(_list_paths, fs.FileType.File, True), "path STRING"
    )


def walk_files(
    scratch: folders.ScratchDir, spark: SparkSession, root: str
) -> DataFrame:
    """List every file under ``root`` with its relative ``path``, ``size_bytes`` and ``modified_ns`` since the epoch.

    The traversal is breadth-first, so work is distributed across tasks even if one subtree holds most of the files.
    The result is valid only until ``scratch`` is deleted.
    """
    level_df = spark.range(1, numPartitions=1).selectExpr(
        "'' AS path", "true AS is_folder"
    )
    level_dfs = []
    while not (dirs_df := level_df.where("is_folder")).isEmpty():
        repartitioned_df = dirs_df.repartition(get_shuffle_partitions(spark), "path")
        level_df = scratch.keep(
            repartitioned_df.mapInArrow(
                partial(_list_entries, root), from_arrow_schema(_DIR_ENTRY_SCHEMA)
            )
        )
        level_dfs.append(level_df)
    return reduce(DataFrame.union, level_dfs).where("NOT is_folder").drop("is_folder")


def _compute(df: DataFrame) -> None:
    df.write.save(format="noop", mode="append")


def _read_lines(
    path: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index, location in enumerate(batch[path].to_pylist()):
            for line_numbers, lines in _read_numbered_lines(location):
                rows = batch.take(np.full(len(lines), row_index)).append_column(
                    "line_no", pa.array(line_numbers, pa.int64())
                )
                yield rows.append_column("line_text", pa.array(lines, pa.string()))


def _read_numbered_lines(location: str) -> Iterator[tuple[Sequence, list]]:
    file_system, path = open_store(location)
    try:
        stream = file_system.open_input_stream(path, compression=None)
    except FileNotFoundError:
        yield [None], [None]
        return
    with io.TextIOWrapper(stream, "utf-8", "replace", newline="\n") as file:
        line_count = 0
        while lines := file.readlines(_CHARACTERS_PER_BATCH):
            yield range(line_count, line_count := line_count + len(lines)), [
                line.removesuffix("\n") for line in lines
            ]


def _add_file_stats(
    path: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        stats = pa.array(
            map(_compute_file_stats, batch[path].to_pylist()),
            pa.struct(_FILE_STATS_SCHEMA),
        )
        yield pa.record_batch(
            [*batch.columns, *stats.flatten()],
            [*batch.schema.names, *_FILE_STATS_SCHEMA.names],
        )


def _compute_file_stats(location: str) -> tuple[int, int, str] | None:
    file_system, path = open_store(location)
    size = 0
    line_count = 0
    digest = hashlib.md5(usedforsecurity=False)
    try:
        stream = file_system.open_input_stream(path, compression=None)
    except FileNotFoundError:
        return None
    with stream:
        while chunk := stream.read(_CHUNK_BYTES):
            size, line_count = size + len(chunk), line_count + chunk.count(b"\n")
            digest.update(chunk)
    return size, line_count, digest.hexdigest()


def _list_paths(
    kind: fs.FileType, recursive: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for location in (
        location for batch in batches for location in batch["path"].to_pylist()
    ):
        file_system, folder = open_store(location)
        entries = file_system.get_file_info(
            fs.FileSelector(folder, allow_not_found=True, recursive=recursive)
        )
        paths = [
            location + entry.path.removeprefix(folder)
            for entry in entries
            if entry.type == kind
        ]
        yield pa.record_batch({"path": pa.array(paths, pa.string())})


def _list_entries(
    root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root_path = open_store(root)
    for folder in (folder for batch in batches for folder in batch["path"].to_pylist()):
        entries = [
            (
                posixpath.join(folder, entry.base_name),
                entry.type == fs.FileType.Directory,
                entry.size,
                entry.mtime_ns,
            )
            for entry in file_system.get_file_info(
                fs.FileSelector(
                    f"{root_path}/{folder}".rstrip("/"), allow_not_found=True
                )
            )
        ]
        yield pa.RecordBatch.from_struct_array(
            pa.array(entries, pa.struct(_DIR_ENTRY_SCHEMA))
        )


def _get_mounted_path(root: str) -> str | None:
    if root.startswith("file:"):
        return "/" + root.removeprefix("file:").lstrip("/")
    return root if root.startswith("/") else None


def open_store(root: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path to a PyArrow file system that tasks can use and the path within it."""
    if folder := _get_mounted_path(root):
        return fs.LocalFileSystem(), folder
    return fs.FileSystem.from_uri(quote(root.replace("s3a://", "s3://", 1), safe="/:@"))


def iter_file_chunks(
    batch: pa.RecordBatch, also_break: np.ndarray | bool = False
) -> Iterator[tuple[slice, str, pa.Buffer]]:
    """Yield the row slice, path and concatenated content of each run of consecutive rows for the same file."""
    if not batch.num_rows:
        return
    paths = batch["path"]
    content = batch["content"].cast(pa.large_binary())
    _, offsets, data = content.buffers()
    offsets = np.frombuffer(offsets, np.int64)[content.offset :]
    is_boundary = (
        pc.not_equal(paths[1:], paths[:-1]).to_numpy(zero_copy_only=False) | also_break
    )
    for start, end in pairwise([0, *(np.flatnonzero(is_boundary) + 1), batch.num_rows]):
        yield slice(start, end), paths[start].as_py(), data[
            offsets[start] : offsets[end]
        ]


def _write_in_order(
    root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, folder = open_store(root)
    chunks = (chunk for batch in batches for chunk in iter_file_chunks(batch))
    results = []
    for path, file_chunks in groupby(chunks, key=itemgetter(1)):
        size, checksum = write_file_atomically(
            file_system, f"{folder}/{path}", (data for _, _, data in file_chunks)
        )
        results.append({"path": path, "size_bytes": size, "checksum": checksum})
        if len(results) == _FILES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(results)
            results = []
    if results:
        yield pa.RecordBatch.from_pylist(results)


def write_file_atomically(
    file_system: fs.FileSystem, target: str, chunks: Iterable[pa.Buffer | bytes]
) -> tuple[int, str]:
    """Stream the chunks to a temporary file, rename it to ``target``, and return its size and MD5 checksum."""
    folder = posixpath.dirname(target)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.partial"
    size = 0
    digest = hashlib.md5(usedforsecurity=False)
    file_system.create_dir(folder)
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        for chunk in chunks:
            size += stream.write(chunk)
            digest.update(chunk)
    file_system.move(temp_path, target)
    return size, digest.hexdigest()


def _write_at_offsets(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offsets = batch["start_byte"].to_numpy()
        sizes = pc.binary_length(batch["content"]).to_numpy()
        for row_slice, path, data in iter_file_chunks(
            batch, also_break=offsets[1:] != (offsets + sizes)[:-1]
        ):
            target = f"{folder}/{path}"
            os.makedirs(posixpath.dirname(target), exist_ok=True)
            with open(os.open(target, os.O_WRONLY | os.O_CREAT, 0o666), "wb") as file:
                file.truncate(batch["file_bytes"][row_slice.start].as_py())
                file.seek(offsets[row_slice.start])
                file.write(data)
        yield pa.RecordBatch.from_pydict({"size_bytes": [int(sizes.sum())]})
