"""Output store: the queues, ledgers, files and reports that the jobs write under one root directory."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from snapflow.sources import folders, schemas
from snapflow.sources.inputs import Inputs
from snapflow.sources.schemas import Schema
from snapflow.sources.table import SoftDeleteTable, Table

_CONTAINER_KEY = {"shard_index": "INT", "container": "STRING"}
_SEGMENT_KEY = {"snapshot_id": "BIGINT", "segment_index": "INT"}
FILE_KEY_SCHEMA = {**_SEGMENT_KEY, "partition_id": "INT", "scope_type": "STRING"}

QUEUED_NOTIFICATIONS = {**schemas.NOTIFICATIONS, "replay_of": "BIGINT"}
QUEUED_MESSAGES = {
    **schemas.QUEUE_MESSAGES,
    "delay_s": "BIGINT",
    "message_no": "BIGINT",
    "batch_no": "BIGINT",
}

LOGGED_ATTEMPTS = {**schemas.DELIVERY_ATTEMPTS, "snapshot_id": "BIGINT"}

COMMITTED_BLOCKS = {
    **schemas.STAGED_BLOCKS,
    "block_no": "BIGINT",
    "start_offset": "BIGINT",
}

COMMITTED_FILES = {
    "snapshot_id": "BIGINT",
    "file_bytes": "BIGINT",
    "newly_committed": "BOOLEAN",
    "total_segments": "INT",
    "partition_count": "INT",
}

# Each publication of a segment creates a new version (``edition``), which can be withdrawn as a unit.
SEGMENT_VERSION = {**_SEGMENT_KEY, "edition": "BIGINT"}

LINE_INDEX = dict.fromkeys(
    "snapshot_id line_piece first_line_id last_line_id line_count size_bytes start_byte file_bytes edition".split(),
    "BIGINT",
) | {"data_files": "ARRAY<BIGINT>"}

WORKING_FILES = dict.fromkeys(
    ["snapshot_id", "file_bytes", "file_crc", "source_bytes", "source_crc"], "BIGINT"
)

FILE_VERSION = {"snapshot_id": "BIGINT", "version": "BIGINT"}
SOURCE_FILES = {**FILE_VERSION, "document_count": "BIGINT", "broken_from": "BIGINT"}
DOCUMENT_INDEX = {**FILE_VERSION, "mark_no": "BIGINT", "resume_at": "BIGINT"}

# Attributes copied unchanged from a snapshot's source notification to its derived notifications.
COPIED_ATTRIBUTES = {
    name: dtype
    for name, dtype in schemas.NOTIFICATIONS.items()
    if name not in ("message_id", "snapshot_id", "data_uri")
}

DERIVED_NOTIFICATIONS = {
    **FILE_KEY_SCHEMA,
    **COPIED_ATTRIBUTES,
    "scope_id": "STRING",
    "resource_home_tenant": "STRING",
    "tags_lookup": "STRING",
    "internal_source": "STRING",
    "data_uri": "STRING",
    "blob_size": "BIGINT",
    "record_count": "BIGINT",
    "delay_s": "BIGINT",
    "queued_at": "TIMESTAMP",
    "visible_at": "TIMESTAMP",
    "expires_at": "TIMESTAMP",
    "link_expires_at": "TIMESTAMP",
}

FILE_METADATA = {
    "edition": "BIGINT",
    "source_message_id": "BIGINT",
    **_CONTAINER_KEY,
    **dict.fromkeys(
        ["file_path", "checksum", "first_resource_id", "last_resource_id"], "STRING"
    ),
}

DEAD_LETTERS = {
    "message_id": "BIGINT",
    "snapshot_id": "BIGINT",
    "message_type": "STRING",
    "attempts": "INT",
    "failed_at": "TIMESTAMP",
    "reason": "STRING",
    "dimension": "STRING",
    "dimension_ts": "TIMESTAMP",
    "payload": "STRING",
}

FILE_SIZES = {
    "snapshot_id": "BIGINT",
    "snapshot_name": "STRING",
    "block_count": "BIGINT",
    "file_bytes": "BIGINT",
}

SEGMENT_COUNTS = {
    **SEGMENT_VERSION,
    "resource_type": "STRING",
    "total": "BIGINT",
    "filtered": "BIGINT",
    "invalid": "BIGINT",
    "ingested": "BIGINT",
    "invalid_ids": "ARRAY<STRING>",
}

REMOVED_CONTAINERS = {
    **_CONTAINER_KEY,
    "snapshot_name": "STRING",
    "blob_count": "BIGINT",
    "size_bytes": "BIGINT",
    "removed_at": "TIMESTAMP",
}


def _table(
    path: str, schema: Schema, *key_cols: str, continues: str | None = None
) -> property:
    return property(
        lambda store: store.table(
            path, schema, *key_cols, inherited=store.history(continues)
        )
    )


@dataclass(frozen=True)
class Manifest:
    """The active partition files. A file's entry and its notification share one row, so they are always consistent."""

    published: SoftDeleteTable

    def read(self) -> DataFrame:
        """Return one row per file."""
        aliased_cols = (
            "lower(resource_type) AS resource_type",
            "blob_size AS size_bytes",
        )
        files_df = self.published.read().filter("edition IS NOT NULL")
        return files_df.selectExpr(
            *FILE_KEY_SCHEMA,
            *FILE_METADATA,
            *aliased_cols,
            "data_uri",
            "record_count",
            "delay_s",
        )


class Store:
    """The tables under ``root``. Stages may share a store, but concurrent runs of the same stage are not supported."""

    progress = _table(
        "ledgers/progress",
        {**schemas.PROGRESS_MARKERS, "run_id": "STRING"},
        "snapshot_id",
        "marker",
        "segment_index",
        continues="progress_markers",
    )
    staged = _table(
        "ledgers/staged_blocks",
        {**schemas.STAGED_BLOCKS, "merge_action": "STRING"},
        *schemas.STAGED_BLOCKS,
        continues="staged_blocks",
    )
    attempts = _table("ledgers/attempts", LOGGED_ATTEMPTS, "message_id", "attempt")
    working_files = _table("ledgers/working_files", WORKING_FILES, "snapshot_id")
    source_files = _table("ledgers/source_files", SOURCE_FILES, *FILE_VERSION)
    document_marks = _table(
        "ledgers/document_marks", DOCUMENT_INDEX, *FILE_VERSION, "mark_no"
    )
    segment_origins = _table(
        "ledgers/segment_origins",
        {**_SEGMENT_KEY, **FILE_VERSION, "entered_ns": "BIGINT"},
    )
    committed_blocks = _table(
        "ledgers/committed_blocks", COMMITTED_BLOCKS, "snapshot_id", "block_no"
    )
    committed_files = _table("ledgers/committed_files", COMMITTED_FILES, "snapshot_id")
    removed_containers = _table(
        "ledgers/removed_containers", REMOVED_CONTAINERS, *_CONTAINER_KEY, "removed_at"
    )
    setting_updates = _table(
        "settings/updates", schemas.SETTING_UPDATES, "update_id", "setting"
    )
    withdrawn = _table(
        "queues/withdrawn",
        {**SEGMENT_VERSION, "withdrawn_at": "TIMESTAMP"},
        *SEGMENT_VERSION,
    )
    not_ready = _table("queues/not_ready", schemas.QUEUE_MESSAGES, "message_id")
    set_aside = _table("failures/set_aside", DEAD_LETTERS, "message_type", "message_id")
    dead_letters = _table(
        "failures/dead_letters", DEAD_LETTERS, "message_type", "message_id"
    )
    file_sizes = _table("reports/file_sizes", FILE_SIZES, "snapshot_id")

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = folders.qualify_path(spark, root)
        self._history: dict[str, Inputs] = {}

    @classmethod
    def continuing(
        cls, inputs: Inputs, root: str, table_names: Collection[str]
    ) -> Store:
        """Create a store whose ledgers and queues include the given input tables, as they grow, without copying."""
        store = cls(inputs.spark, root)
        store._history = dict.fromkeys(table_names, inputs)
        return store

    def history(self, name: str | None) -> DataFrame | None:
        """Return the current rows of the named input table, or None if this store does not inherit from it."""
        return self._history[name].read(name) if name in self._history else None

    @property
    def blobs(self) -> SoftDeleteTable:
        """The blob inventory of the working store."""
        schema = schemas.STORED_BLOBS
        inherited = self.history("stored_blobs")
        entries = self.table(
            "ledgers/blobs",
            schema,
            *schema,
            inherited=inherited,
            clustered_by="container",
        )
        return SoftDeleteTable(
            entries,
            self.table(
                "ledgers/removed_blobs", schema, *schema, clustered_by="container"
            ),
        )

    @property
    def published(self) -> SoftDeleteTable:
        """The derived notifications, excluding those of :attr:`withdrawn` segment versions."""
        schema = {**DERIVED_NOTIFICATIONS, **FILE_METADATA}
        return SoftDeleteTable(
            self.table("queues/derived", schema, *FILE_KEY_SCHEMA, "edition"),
            self.withdrawn,
        )

    @property
    def manifest(self) -> Manifest:
        """The files referenced by the :attr:`published` notifications."""
        return Manifest(self.published)

    @property
    def segment_counts(self) -> SoftDeleteTable:
        """Document counts by outcome for each segment, excluding :attr:`withdrawn` versions."""
        return SoftDeleteTable(
            self.table("reports/segment_counts", SEGMENT_COUNTS), self.withdrawn
        )

    @property
    def line_index(self) -> SoftDeleteTable:
        """The byte range of each chunk of lines within its snapshot file."""
        key_schema = {"snapshot_id": "BIGINT", "edition": "BIGINT"}
        return SoftDeleteTable(
            self.table("ledgers/line_index", LINE_INDEX),
            self.table("ledgers/stale_indexes", key_schema, *key_schema),
        )

    @property
    def open_repairs(self) -> SoftDeleteTable:
        """Corrupt segment versions whose repair has started but whose replacements are not yet published."""
        started_repairs = self.table(
            "ledgers/repairs",
            {**SEGMENT_VERSION, "source_message_id": "BIGINT"},
            *SEGMENT_VERSION,
        )
        return SoftDeleteTable(
            started_repairs,
            self.table("ledgers/ended_repairs", SEGMENT_VERSION, *SEGMENT_VERSION),
        )

    def path(self, name: str) -> str:
        """Return the full path of a directory in the store."""
        return f"{self.root}/{name}"

    def table(
        self,
        name: str,
        schema: Schema,
        *key_cols: str,
        inherited: DataFrame | None = None,
        clustered_by: str | None = None,
    ) -> Table:
        """Define a table in the store, such as one that is private to a single job.

        A batch touches few snapshots, so rows are clustered by ``snapshot_id`` by default, falling back to the first
        BIGINT key column.
        """
        id_cols = (
            column
            for column in ("snapshot_id", *key_cols)
            if schema.get(column) == "BIGINT"
        )
        return Table(
            self.spark,
            self.path(name),
            schema,
            key_cols,
            (),
            inherited,
            clustered_by or next(id_cols, None),
        )

    def queue(self, stage: str) -> Table:
        """Return a stage's message queue. The first stage's queue holds notifications."""
        if stage == "start_copy":
            schema = QUEUED_NOTIFICATIONS
            inherited = self.history("notifications")
        else:
            schema = QUEUED_MESSAGES
            inherited = self.history("queue_messages")
            inherited = (
                None if inherited is None else inherited.filter(f"stage = '{stage}'")
            )
        return self.table(f"queues/{stage}", schema, "message_id", inherited=inherited)

    def save(self, name: str, df: DataFrame, *partition_cols: str) -> DataFrame:
        """Overwrite a full-refresh table with ``df`` and return the rows read back from storage."""
        table = Table(self.spark, self.path(name), dict(df.dtypes), (), partition_cols)
        table.replace(df)
        return table.read()

    def saved(self, name: str) -> DataFrame:
        """Read the rows that :meth:`save` last wrote under ``name``."""
        return self.spark.read.parquet(self.table(name, {}).folder())
