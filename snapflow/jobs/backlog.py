"""Track pending messages in large queues incrementally, without rescanning completed history."""

from __future__ import annotations

from pyspark.sql import DataFrame

from snapflow.operators.keyed import prune_history, is_large, union_tables
from snapflow.sources import folders
from snapflow.sources.store import Store

_MESSAGE = {"snapshot_id": "BIGINT", "message_id": "BIGINT"}


def read_stage_attempts(store: Store, stage: str) -> DataFrame:
    """Read the logged attempts for one stage. Each append contains a single stage, so the scan skips other stages."""
    return store.attempts.read().filter(f"stage = '{stage}'")


def read_pending_messages(store: Store, stage: str) -> DataFrame:
    """Return a superset of the stage's pending messages: those that have neither succeeded nor been dead-lettered.

    For a large queue, the pending ids from the previous call are persisted with a cursor into the queue's appends. Only
    those ids and rows appended since, by any job, are checked against the attempt log. A queue that inherits from an
    input table cannot detect new rows in that table, so it is read in full.
    """
    queue = store.queue(stage)
    if queue.inherited is not None or not is_large(queue.read()):
        return queue.read()
    backlog = store.table(f"queues/open/{stage}", _MESSAGE)
    cursor_file = f"{backlog.path}/cursor"
    new_messages, cursor = queue.appended_since(
        folders.read_text(store.spark, cursor_file)
    )
    with folders.ScratchDir(store.spark) as scratch:
        candidates = scratch.keep(
            backlog.read().union(new_messages.select(*_MESSAGE)).distinct()
        )
        logs = (
            read_stage_attempts(store, stage).filter("outcome = 'ok'"),
            store.dead_letters.read(),
        )
        completed = union_tables(
            *(
                prune_history(candidates, log, "snapshot_id").select("message_id")
                for log in logs
            )
        )
        backlog.replace(candidates.join(completed, "message_id", "left_anti"))
    folders.write_text(store.spark, cursor_file, cursor)
    messages = prune_history(backlog.read(), queue.read(), "snapshot_id")
    return messages.join(backlog.read(), list(_MESSAGE), "left_semi").select(
        *messages.columns
    )
