"""Dead-letter queue jobs: store messages that exhausted their retries, and replay them."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from snapflow.jobs.run import together
from snapflow.operators.dead_letters import count_failures, decide_replays, requeued
from snapflow.operators.keyed import union_tables
from snapflow.operators.messages import STAGES
from snapflow.sources.store import Store


def store_dead_letters(store: Store, dead_letters: DataFrame) -> DataFrame:
    """Append new dead letters, refresh the failure report, and return all stored dead letters."""
    store.dead_letters.append(dead_letters)
    all_dead_letters = store.dead_letters.read()
    store.save("reports/failures", count_failures(all_dead_letters))
    return all_dead_letters


def replay(store: Store, logged_messages: DataFrame, now: datetime) -> DataFrame:
    """Requeue dead letters whose work is incomplete, and return the ``decision`` for each dead letter.

    Each is replayed at most once: both ``logged_messages`` and the store's queues are checked for earlier replays.
    """
    queues = (logged_messages, *(store.queue(stage).read() for stage in STAGES))
    replayed_ids = union_tables(*(queue.select("replay_of") for queue in queues))
    decisions = store.save(
        "failures/replay_decisions",
        decide_replays(store.dead_letters.read(), replayed_ids, store.progress.read()),
    )
    together(
        store.spark,
        *(
            partial(store.queue(stage).append, requeued(decisions, stage, now))
            for stage in STAGES
        ),
    )
    return decisions.drop("notification", "body")
