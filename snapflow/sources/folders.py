"""Hadoop file system utilities and scratch directories shared by all executors."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import closing
from posixpath import basename, dirname

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"

_HADOOP_PATH_CLASS = "org.apache.hadoop.fs.Path"


def _get_java_class(spark: SparkSession, name: str):
    """Look up a Java class by its fully qualified name, using one JVM call instead of one per package."""
    return getattr(spark._jvm, name)


def _locate(spark: SparkSession, path: str):
    hadoop_path = _get_java_class(spark, _HADOOP_PATH_CLASS)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so it resolves the same way on every node."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def create(spark: SparkSession, path: str) -> None:
    """Create the directory and its parents if they do not exist."""
    file_system, hadoop_path = _locate(spark, path)
    file_system.mkdirs(hadoop_path)


def find_last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path in sort order that matches a glob pattern, or None if nothing matches."""
    file_system, hadoop_path = _locate(spark, pattern)
    matches = file_system.globStatus(hadoop_path)
    return matches[-1].getPath().toString() if matches else None


def list_dir_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    file_system, hadoop_path = _locate(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    # Fetch the listing as one string to avoid a Py4J call per Java array element.
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    listing = _get_java_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )[1:-1]
    return sorted(
        basename(path)
        for path in listing.split(f",{listing.partition(':')[0]}:")
        if path
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing file."""
    file_system, hadoop_path = _locate(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    file_system, hadoop_path = _locate(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def supports_concat(spark: SparkSession, path: str) -> bool:
    """Return whether the file system can concatenate files natively, as HDFS does without copying data."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.hasPathCapability(hadoop_path, "fs.capability.paths.concat")


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back on a temporary one."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="snapflow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path under the shared root."""
    return f"{get_shared_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to shared storage so it survives executor loss."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize the DataFrame as Parquet. Like :func:`checkpoint`, but with size statistics and column pruning."""
    spark = rows.sparkSession
    folder = folder or new_shared_path(spark, "table")
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


class ScratchDir:
    """Context manager for a temporary directory under ``parent`` or the shared root, deleted on exit."""

    def __init__(self, spark: SparkSession, parent: str | None = None):
        self._spark = spark
        self._own_folder = f"{(parent or get_shared_root(spark)).rstrip('/')}/scratch-{uuid.uuid4().hex}"

    def __enter__(self):
        return self

    def __exit__(self, *exc_info) -> None:
        file_system, hadoop_path = _locate(self._spark, self._own_folder)
        file_system.delete(hadoop_path, True)

    @property
    def folder(self) -> str:
        """The path of the scratch directory."""
        return self._own_folder

    def keep(self, rows: DataFrame) -> DataFrame:
        """:func:`materialize` the DataFrame in the scratch directory. The result is valid until the context exits."""
        return materialize(rows, f"{self._own_folder}/{uuid.uuid4().hex}")

    def concatenate(self, name: str) -> str:
        """Natively concatenate a subdirectory's files in name order and return the output path."""
        folder = f"{self._own_folder}/{name}"
        parts = [
            part
            for part in list_dir_names(self._spark, folder)
            if not part.startswith(".")
        ]
        file_system, output_path = _locate(self._spark, f"{folder}/whole")
        sources = self._spark.sparkContext._gateway.new_array(
            _get_java_class(self._spark, _HADOOP_PATH_CLASS), len(parts)
        )
        for index, part in enumerate(parts):
            sources[index] = _locate(self._spark, f"{folder}/{part}")[1]
        file_system.create(output_path).close()
        file_system.concat(output_path, sources)
        return f"{folder}/whole"

    def commit(self, name: str, target: str) -> bool:
        """Atomically rename a completed subdirectory to ``target``. Return False if it is missing or ``target`` exists."""
        file_system, source = _locate(self._spark, f"{self._own_folder}/{name}")
        if not file_system.exists(source) or exists(self._spark, target):
            return False
        create(self._spark, dirname(target))
        if not file_system.rename(source, _locate(self._spark, target)[1]):
            raise OSError(f"Could not commit {target}")
        return True
