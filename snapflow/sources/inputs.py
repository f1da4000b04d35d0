"""Read-only access to the input directory, which holds one Parquet file or directory ``NAME.parquet`` per table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from snapflow.sources.schemas import INPUT_TABLES, to_ddl


class _InputTable:
    """Descriptor that reads the table matching its attribute name, refreshing the file listing on each access."""

    def __set_name__(self, owner: type, name: str) -> None:
        self._name = name

    def __get__(self, inputs: Inputs | None, owner: type) -> DataFrame:
        return self if inputs is None else inputs.read(self._name)


@dataclass(frozen=True)
class Inputs:
    """The input tables under ``root``. ``files_per_batch`` limits the micro-batch size of streaming reads."""

    spark: SparkSession
    root: str
    files_per_batch: int = 10_000

    notifications = _InputTable()
    source_blocks = _InputTable()
    staged_blocks = _InputTable()
    snapshot_lines = _InputTable()
    resource_records = _InputTable()
    queue_messages = _InputTable()
    delivery_attempts = _InputTable()
    progress_markers = _InputTable()
    stored_blobs = _InputTable()
    type_settings = _InputTable()
    setting_updates = _InputTable()
    stage_policies = _InputTable()

    def read(self, name: str) -> DataFrame:
        """Read the table's current contents as a batch DataFrame."""
        return self.spark.read.schema(to_ddl(INPUT_TABLES[name])).parquet(
            f"{self.root}/{name}.parquet"
        )

    def stream(self, name: str) -> DataFrame:
        """Read the table's existing and newly arriving files as a streaming DataFrame."""
        reader = self.spark.readStream.schema(to_ddl(INPUT_TABLES[name]))
        # A streaming source cannot be a single file, so use a glob, which matches either a file or a directory.
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            f"{self.root}/{{{name}.parquet}}"
        )
