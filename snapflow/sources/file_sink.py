"""A Spark data source that writes records to files with exact names and commits a manifest of those files.

Each task lists the files it actually wrote in its own manifest part and returns that part's name in its commit message.
Spark delivers exactly one message per task, even with failed or duplicate attempts, and only after all tasks succeed.
The commit records the part names in one atomic write, so the driver handles one name per task, never the file list.
"""

from __future__ import annotations

import json
import sys
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    WriterCommitMessage,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from snapflow.session import register_data_source
from snapflow.sources import folders
from snapflow.sources.named_files import (
    by_file,
    open_store,
    iter_file_chunks,
    write_file_atomically,
)

# Pickle the writer by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_COMMIT_FILE = "committed.json"
_FILES_PER_ROW_GROUP = 2**16

_warmed_up_ids: set[str] = set()


def publish_files(
    records: DataFrame, root: str, order_by: Sequence[str], manifest_dir: str
) -> DataFrame:
    """Write record ``content`` to one file per ``path`` under ``root``, sorted by ``order_by``. Return the manifest.

    The manifest has each file's ``path``, ``size_bytes``, MD5 ``checksum`` and ``record_count``, and the ``label`` of
    its ``first`` and ``last`` record. It is stored in ``manifest_dir``, which must be a new directory. Each file is
    written atomically and overwrites any existing file of the same name.
    """
    spark = records.sparkSession
    manifest_dir = folders.qualify_path(spark, manifest_dir)
    ordered = by_file(records, order_by, "label")
    register_data_source(spark, FileSink)
    ordered.write.save(root, FileSink.name(), "append", manifest=manifest_dir)
    parts = json.loads(folders.read_text(spark, f"{manifest_dir}/{_COMMIT_FILE}"))
    return spark.read.schema(_manifest_schema(ordered.schema)).parquet(
        *(f"{manifest_dir}/{part}" for part in parts)
    )


def warm_up_sink(spark: SparkSession, root: str) -> None:
    """Start the sink's Python workers once per application. This takes seconds, so run it alongside other work."""
    if spark.sparkContext.applicationId not in _warmed_up_ids:
        _warmed_up_ids.add(spark.sparkContext.applicationId)
        empty_df = (
            spark.range(1)
            .where("id < 0")
            .selectExpr("'' AS path", "'' AS content", "id AS label")
        )
        with folders.ScratchDir(spark, root) as scratch:
            publish_files(empty_df, scratch.folder, [], scratch.folder)


class FileSink(DataSource):
    """Sink for rows of ``path``, binary ``content`` and ``label``. Rows of the same file must be contiguous."""

    @classmethod
    def name(cls) -> str:
        return "snapflow_files"

    def writer(self, schema: StructType, overwrite: bool) -> _FileSinkWriter:
        return _FileSinkWriter(
            self.options["path"],
            self.options["manifest"],
            to_arrow_schema(_manifest_schema(schema)),
        )


@dataclass
class _FileCommitMessage(WriterCommitMessage):
    manifest_part: str


@dataclass
class _FileSinkWriter(DataSourceArrowWriter):
    root: str
    manifest_dir: str
    entry: pa.Schema

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _FileCommitMessage:
        store, folder = open_store(self.root)
        chunks = (
            (path, data, batch["label"][rows])
            for batch in iterator
            for rows, path, data in iter_file_chunks(batch)
        )
        entries = (
            _write_file(store, folder, *file_group)
            for file_group in groupby(chunks, itemgetter(0))
        )

        manifest_store, manifest_folder = open_store(self.manifest_dir)
        manifest_store.create_dir(manifest_folder)
        part_name = f"{uuid.uuid4().hex}.parquet"
        with pq.ParquetWriter(
            f"{manifest_folder}/{part_name}", self.entry, manifest_store
        ) as manifest_writer:
            for entry_batch in batched(entries, _FILES_PER_ROW_GROUP):
                manifest_writer.write(
                    pa.RecordBatch.from_pylist(entry_batch, self.entry)
                )
        return _FileCommitMessage(part_name)

    def commit(self, messages: list[_FileCommitMessage]) -> None:
        store, folder = open_store(self.manifest_dir)
        parts_json = json.dumps([message.manifest_part for message in messages])
        write_file_atomically(store, f"{folder}/{_COMMIT_FILE}", [parts_json.encode()])


def _write_file(
    store: fs.FileSystem,
    folder: str,
    path: str,
    chunks: Iterable[tuple[str, pa.Buffer, pa.Array]],
) -> dict:
    entry = {"path": path, "record_count": 0}

    def iter_contents() -> Iterator[pa.Buffer]:
        for _, content, labels in chunks:
            entry.setdefault("first", labels[0].as_py())
            entry.update(
                last=labels[-1].as_py(),
                record_count=entry["record_count"] + len(labels),
            )
            yield content

    entry["size_bytes"], entry["checksum"] = write_file_atomically(
        store, f"{folder}/{path}", iter_contents()
    )
    return entry


def _manifest_schema(records: StructType) -> StructType:
    dtypes = {
        "path": StringType(),
        "size_bytes": LongType(),
        "checksum": StringType(),
        "record_count": LongType(),
    }
    dtypes |= dict.fromkeys(["first", "last"], records["label"].dataType)
    return StructType(
        [StructField(name, dtype) for name, dtype in dtypes.items()]
    ).toNullable()
