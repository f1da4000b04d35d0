"""Keyed Parquet tables with idempotent writes that are safe to retry after a partial job failure."""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from posixpath import basename, dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflow.operators.keyed import prune_history, repartition_sorted, is_large
from snapflow.operators.skipping import get_lookup_write_options
from snapflow.sources import folders
from snapflow.sources.schemas import Schema, to_ddl

# Compaction fan-in: this many appends are compacted into one directory, this many of those into another, and so on.
MERGE_WIDTH = 16

_FIRST_VERSION = "v00000000"


def anti_join_null_safe(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    non_null_col: str | None = None,
) -> DataFrame:
    """Return the rows of ``left_df`` with no match in ``right_df``, using null-safe equality on the join keys.

    ``non_null_col`` uses plain equality so that a filter on it is also pushed down to the scan of ``right_df``.
    """
    right_keys_df = right_df.selectExpr(
        *(f"{name} AS other_{name}" for name in join_keys)
    )
    conditions = (
        f"{name} {'=' if name == non_null_col else '<=>'} other_{name}"
        for name in join_keys
    )
    return left_df.join(right_keys_df, F.expr(" AND ".join(conditions)), "left_anti")


@dataclass(frozen=True)
class Table:
    """A Parquet table stored in numbered version directories under ``path``.

    :meth:`append` adds to the current version. :meth:`replace` writes the next version, which becomes visible only
    once complete, so a table can be overwritten with rows derived from itself. Old versions are never deleted.
    ``inherited`` rows are stored elsewhere and treated as part of the first version. Each write is partitioned by
    the ``folders_by`` columns. The file layout is optimized for lookups on ``clustered_by``; rows with the same key
    must have the same value in that column.
    """

    spark: SparkSession
    path: str
    schema: Schema
    key: tuple[str, ...]
    folders_by: tuple[str, ...] = ()
    inherited: DataFrame | None = None
    clustered_by: str | None = None

    def read(self) -> DataFrame:
        """Return the current rows. Later writes are not visible in the result."""
        df = self._rows_of(self._version())
        return (
            self.conform(self.spark.range(0).limit(0), fill=True) if df is None else df
        )

    def folder(self) -> str:
        """Return the current version's directory, for readers that do not use this class."""
        return f"{self.path}/{self._version()}"

    def stream(self) -> DataFrame:
        """Stream the existing and future rows of an append-only table."""
        version_dir = f"{self.path}/{_FIRST_VERSION}"
        folders.create(self.spark, version_dir)
        return self.spark.readStream.schema(to_ddl(self.schema)).parquet(
            version_dir, recursiveFileLookup=True
        )

    def appended_since(self, cursor: str) -> tuple[DataFrame, str]:
        """Return the rows appended since ``cursor`` and the next cursor. The result may also include older rows."""
        append_dirs, compacted_dirs = self._appends()
        offset = int(cursor.partition(" ")[0] or 0)
        dirs_to_read = (
            append_dirs[offset:]
            if cursor == f"{offset} {_hash_names(append_dirs[:offset])}"
            else append_dirs
        )
        return (
            self._scan(list(_select_covering_folders(dirs_to_read, compacted_dirs))),
            f"{len(append_dirs)} {_hash_names(append_dirs)}",
        )

    def append(self, df: DataFrame) -> None:
        """Insert the rows whose key is not yet stored, or all rows if the table has no key.

        ``df`` must be unique by key. The append is atomic and leaves no files behind if there are no new rows. For a
        large table, only the clusters that ``df`` touches are read, so the cost is roughly proportional to the size
        of the append, even if the keys are hashes.
        """
        version = self._version()
        df = self.conform(df)
        existing_df = self._rows_of(version) if self.key else None
        with folders.ScratchDir(self.spark, self.path) as scratch:
            if existing_df is not None and self.clustered_by and is_large(existing_df):
                df = scratch.keep(df)
                existing_df = prune_history(df, existing_df, self.clustered_by)
            new_df = (
                df
                if existing_df is None
                else anti_join_null_safe(df, existing_df, self.key)
            )
            has_new_rows = self._add(new_df, f"{version}/added-{time.time_ns():020d}")
        if has_new_rows and version == _FIRST_VERSION:
            self._merge_appends()

    def receive(self, df: DataFrame) -> None:
        """Append external rows after filling missing columns with nulls and deduplicating by key."""
        self.append(self.conform(df, fill=True).dropDuplicates(list(self.key)))

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the table with ``df``."""
        self._write(self.conform(df), f"{self.path}/{_next_version(self._version())}")

    def conform(self, df: DataFrame, fill: bool = False) -> DataFrame:
        """Select and cast columns to match the table schema. With ``fill``, add missing columns as nulls."""
        missing_cols = self.schema.keys() - df.columns if fill else ()
        return df.selectExpr(
            *(
                f"CAST({'NULL' if name in missing_cols else name} AS {dtype}) AS {name}"
                for name, dtype in self.schema.items()
            )
        )

    def _version(self) -> str:
        return _get_latest_version(self.spark, self.path)

    def _rows_of(self, version: str) -> DataFrame | None:
        if version != _FIRST_VERSION:
            return self._scan([version])
        dir_names = list(_select_covering_folders(*self._appends()))
        df = self._scan(dir_names) if dir_names else None
        if self.inherited is None:
            return df
        inherited_df = self.conform(self.inherited, fill=True)
        return inherited_df if df is None else inherited_df.union(df)

    def _scan(self, dir_names: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(self.schema))
        return reader.parquet(
            *(f"{self.path}/{name}" for name in dir_names), recursiveFileLookup=True
        )

    def _write(
        self,
        df: DataFrame,
        output_dir: str,
        *outer_partition_cols: str,
        is_sorted: bool = False,
    ) -> None:
        # Partition by copies of the columns so that each data file still contains the full schema.
        partition_cols = {f"by_{name}": F.col(name) for name in self.folders_by}
        writer = df.withColumns(partition_cols).write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        write_options = (
            get_lookup_write_options(self.clustered_by, is_sorted)
            if self.clustered_by
            else {}
        )
        writer.options(**write_options).parquet(
            output_dir, partitionBy=[*outer_partition_cols, *partition_cols]
        )

    def _add(self, df: DataFrame, prefix: str, is_sorted: bool = False) -> bool:
        """Commit ``df`` to a new directory and return whether it had any rows.

        Spark creates a partition directory only if it has rows, so no separate count is needed.
        """
        with folders.ScratchDir(self.spark, self.path) as staging:
            self._write(
                df.withColumn("filled", F.lit(1)),
                staging.folder,
                "filled",
                is_sorted=is_sorted,
            )
            return staging.commit(
                "filled=1", f"{self.path}/{prefix}-{uuid.uuid4().hex}"
            )

    def _appends(self) -> tuple[list[str], dict[str, str]]:
        """Return the append directory names, and the compacted ones keyed by the hash of the appends they cover."""
        append_dirs = folders.list_dir_names(
            self.spark, f"{self.path}/{_FIRST_VERSION}"
        )
        compacted_dirs = (
            folders.list_dir_names(self.spark, f"{self.path}/merged")
            if len(append_dirs) >= MERGE_WIDTH
            else []
        )
        return append_dirs, {name.partition("-")[0]: name for name in compacted_dirs}

    def _merge_appends(self) -> None:
        """Compact groups of appends for faster reads.

        A compacted directory is only a copy of an exact set of appends, so concurrent jobs cannot lose rows.
        """
        append_dirs, compacted_dirs = self._appends()
        for group in _split_compaction_groups(append_dirs, len(append_dirs)):
            if len(group) > 1 and _hash_names(group) not in compacted_dirs:
                df = self._scan(list(_select_covering_folders(group, compacted_dirs)))
                df = (
                    repartition_sorted(df, self.clustered_by)
                    if self.clustered_by
                    else df.hint("rebalance")
                )
                self._add(df, f"merged/{_hash_names(group)}", is_sorted=True)


@dataclass(frozen=True)
class SoftDeleteTable:
    """A table that supports deletes, even of inherited rows and while new rows keep arriving.

    No data is rewritten: reads exclude the ``entries`` that match the key of a tombstone in ``removed``.
    """

    entries: Table
    removed: Table

    def read(self) -> DataFrame:
        """Return the rows that have not been deleted."""
        if not folders.exists(self.removed.spark, self.removed.folder()):
            return self.entries.read()
        return anti_join_null_safe(
            self.entries.read(),
            self.removed.read(),
            self.removed.key,
            self.removed.clustered_by,
        )

    def append(self, df: DataFrame) -> None:
        """Append rows, skipping those whose key is already in ``entries``, even if soft-deleted."""
        self.entries.append(df)

    def upsert(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Insert rows, replacing existing rows with the same key. ``df`` must be unique by ``key_cols``."""
        df = self.entries.conform(df)
        existing_df = prune_history(df, self.read(), self.entries.clustered_by)
        self.remove(
            anti_join_null_safe(
                existing_df.join(df, list(key_cols), "left_semi"), df, self.entries.key
            )
        )
        self.append(df)

    def remove(self, df: DataFrame) -> None:
        """Soft-delete the given rows."""
        self.removed.append(df)


@dataclass(frozen=True)
class PartitionedTable:
    """A table with numbered partitions. A write atomically overwrites only the partitions it has rows for."""

    spark: SparkSession
    path: str
    schema: Schema

    def read(self, partition_ids: Collection[int] | None = None) -> DataFrame:
        """Read the given partitions (default: all), each from the latest committed version that contains it."""
        latest_paths = {}
        for version in folders.list_dir_names(self.spark, self.path):
            names = folders.list_dir_names(self.spark, f"{self.path}/{version}")
            if "_SUCCESS" in names:
                latest_paths |= {
                    name: f"{self.path}/{version}/{name}"
                    for name in names
                    if name.startswith("part=")
                }
        selected_paths = [
            path
            for name, path in latest_paths.items()
            if partition_ids is None or int(name.removeprefix("part=")) in partition_ids
        ]
        return self.spark.read.schema(to_ddl(self.schema)).parquet(*selected_paths)

    def replace_parts(self, df: DataFrame, partition_expr: str) -> None:
        """Overwrite the partitions present in ``df``. ``partition_expr`` is the SQL for a row's partition number."""
        partitioned_df = df.selectExpr(*self.schema, f"{partition_expr} AS part")
        writer = partitioned_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(
            f"{self.path}/{_next_version(_get_latest_version(self.spark, self.path))}",
            partitionBy="part",
        )


def _get_latest_version(spark: SparkSession, path: str) -> str:
    success_path = folders.find_last_glob_match(spark, f"{path}/v*/_SUCCESS")
    return basename(dirname(success_path)) if success_path else _FIRST_VERSION


def _next_version(version: str) -> str:
    return f"v{int(version[1 : len(_FIRST_VERSION)]) + 1:08d}-{uuid.uuid4().hex[:8]}"


def _hash_names(names: Sequence[str]) -> str:
    return hashlib.sha256("/".join(names).encode()).hexdigest()[:32]


def _split_compaction_groups(
    names: Sequence[str], max_size: int
) -> Iterator[Sequence[str]]:
    """Yield consecutive groups of names, each sized to the largest power of :data:`MERGE_WIDTH` that fits."""
    while names:
        group_size = 1
        while group_size * MERGE_WIDTH <= min(len(names), max_size):
            group_size *= MERGE_WIDTH
        yield names[:group_size]
        names = names[group_size:]


def _select_covering_folders(
    append_dirs: Sequence[str], compacted_dirs: Mapping[str, str]
) -> Iterator[str]:
    """Yield directories that cover each of ``append_dirs`` exactly once, preferring compacted copies."""
    if len(append_dirs) == 1:
        yield f"{_FIRST_VERSION}/{append_dirs[0]}"
    elif _hash_names(append_dirs) in compacted_dirs:
        yield f"merged/{compacted_dirs[_hash_names(append_dirs)]}"
    else:
        for group in _split_compaction_groups(append_dirs, len(append_dirs) - 1):
            yield from _select_covering_folders(group, compacted_dirs)
