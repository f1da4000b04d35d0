"""Fan-out consumer: load documents from the files referenced by derived notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame

from snapflow.operators.keyed import prune_history, summarize
from snapflow.operators.lines import explode_documents
from snapflow.sources.folders import ScratchDir
from snapflow.sources.named_files import read_lines
from snapflow.sources.schemas import DOCUMENT_V5
from snapflow.sources.store import SEGMENT_VERSION, FILE_KEY_SCHEMA, Store
from snapflow.sources.table import SoftDeleteTable, Table

LOADED_DOCUMENTS = {
    **FILE_KEY_SCHEMA,
    **SEGMENT_VERSION,
    "doc_no": "BIGINT",
    "feed": "STRING",
    **DOCUMENT_V5,
}

LOAD_FAILURES_PATH = "failures/unloaded"


def get_loaded_documents(store: Store) -> SoftDeleteTable:
    """Return the table of documents loaded by :func:`load_published`, excluding withdrawn segment versions."""
    partition_cols = ("partition_id", "scope_type")
    return SoftDeleteTable(
        Table(store.spark, store.path("loaded"), LOADED_DOCUMENTS, (), partition_cols),
        store.withdrawn,
    )


def load_published(store: Store, notifications: DataFrame) -> DataFrame:
    """Load each derived notification's file once, ignoring duplicate deliveries, and return all loaded documents.

    A file is skipped entirely if it is missing, has malformed documents or does not match its notification's record
    count. It is reported in ``failures/unloaded`` and retried on redelivery. Segment versions in the store's
    ``withdrawn`` queue are skipped, or excluded from the result if already loaded. A consumer with its own store
    receives that queue in the same way as the notification queue.
    """
    key_cols = list(FILE_KEY_SCHEMA | SEGMENT_VERSION)
    table = get_loaded_documents(store)
    files = notifications.selectExpr(
        *key_cols, "scope_id AS feed", "data_uri", "record_count"
    ).dropDuplicates(key_cols)
    loaded, withdrawn = (
        prune_history(files, source.read(), "snapshot_id")
        for source in (table.entries, store.withdrawn)
    )
    with ScratchDir(store.spark) as scratch:
        files = files.join(withdrawn, list(SEGMENT_VERSION), "left_anti")
        files = scratch.keep(
            files.join(loaded.select(*key_cols).distinct(), key_cols, "left_anti")
        )
        lines = read_lines(files.drop("record_count"), "data_uri").drop("data_uri")
        documents = explode_documents(lines, DOCUMENT_V5)
        documents = scratch.keep(
            documents.selectExpr("* EXCEPT (doc_no)", "line_no AS doc_no")
        )

        counts = summarize(
            documents, key_cols, "count_if(NOT is_broken) AS sound", "count(*) AS found"
        )
        invalid_files = files.join(counts, key_cols, "left").filter(
            "(sound = record_count AND found = sound) IS NOT TRUE"
        )
        failures = store.save(LOAD_FAILURES_PATH, invalid_files.drop("found"))
        table.append(
            documents.join(failures, key_cols, "left_anti").hint(
                "rebalance", "partition_id", "scope_type"
            )
        )
    return table.read()
