"""Deliver derived notifications to the consumer on the schedule set by stage four.

Stage four only assigns each notification a visibility time and an expiry time. This module holds it in a calendar queue
until it is visible, so the files of a large snapshot are loaded across their release window rather than all at once.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from snapflow.functions.times import DAY_S, instant, plus_seconds
from snapflow.jobs.consumer import LOAD_FAILURES_PATH, load_published
from snapflow.operators.keyed import (
    get_first_per_group,
    prune_history,
    union_tables,
    summarize,
)
from snapflow.sources.folders import ScratchDir
from snapflow.sources.store import (
    DERIVED_NOTIFICATIONS,
    SEGMENT_VERSION,
    FILE_KEY_SCHEMA,
    Store,
)
from snapflow.streaming.calendar import SLOT_S, TimeSlotTable
from snapflow.streaming.streams import StreamContext

RETRY_DELAY_S = 300

_KEY_COLUMNS = list(FILE_KEY_SCHEMA | SEGMENT_VERSION)
_ATTEMPT_SCHEMA = {**FILE_KEY_SCHEMA, **SEGMENT_VERSION, "attempt": "INT"}
_PENDING_SCHEMA = {
    **_ATTEMPT_SCHEMA,
    **{
        name: DERIVED_NOTIFICATIONS[name]
        for name in ("scope_id", "data_uri", "record_count", "expires_at")
    },
    "due_at": "TIMESTAMP",
}


class NotificationConsumer:
    """Loads the file for each notification in a store once, as soon as the notification is visible.

    Notifications that are 'withdrawn' or 'expired' at processing time are not 'loaded'. An 'unreadable' file is retried
    until the notification expires, with exponential backoff starting at ``retry_delay_s`` and capped at one day. Every
    attempt is recorded in ``log``. The query is stateless, and an interrupted micro-batch is safe to retry.
    """

    def __init__(
        self, store: Store, retry_delay_s: int = RETRY_DELAY_S, slot_s: int = SLOT_S
    ):
        if retry_delay_s < 1:
            raise ValueError(
                f"A retry has to wait at least a second, not {retry_delay_s}"
            )
        self._store, self._retry_s = store, retry_delay_s
        self._calendar = TimeSlotTable(
            store.spark, store.path("delivery/held"), _PENDING_SCHEMA, "due_at", slot_s
        )
        self.log = store.table(
            "delivery/log",
            {**_ATTEMPT_SCHEMA, "outcome": "STRING", "handled_at": "TIMESTAMP"},
            *_ATTEMPT_SCHEMA,
        )

    def start(self, context: StreamContext) -> StreamingQuery:
        """Start the streaming query that ingests new notifications and delivers the due ones on every trigger."""
        notifications_df = context.with_heartbeat(
            self._store.published.entries.stream()
        )
        return context.for_each_batch(
            "delivery",
            notifications_df,
            lambda batch_df: self.turn(batch_df, context.clock()),
        )

    def turn(self, batch_df: DataFrame, now: datetime) -> None:
        """Ingest a micro-batch of notifications and deliver all new or queued ones that are due."""
        is_due = f"due_at <= {instant(now)}"
        first_attempts_df = batch_df.filter("edition IS NOT NULL").selectExpr(
            "*", "1 AS attempt", "visible_at AS due_at"
        )
        with ScratchDir(self._store.spark) as scratch, self._calendar.turn(
            now
        ) as dequeued_df:
            incoming_df = scratch.keep(first_attempts_df.select(*_PENDING_SCHEMA))
            self._calendar.file(incoming_df.filter(f"NOT {is_due}"))
            due_df = scratch.keep(
                get_first_per_group(
                    union_tables(dequeued_df, incoming_df.filter(is_due)),
                    _KEY_COLUMNS,
                    "-attempt",
                )
            )
            if not due_df.isEmpty():
                attempts_df = scratch.keep(self._try(due_df, now))
                self._calendar.file(
                    self._next_tries(attempts_df.filter("outcome = 'unreadable'"))
                )
                self.log.append(attempts_df)

    def states(self) -> DataFrame:
        """Return every notification with its ``delay_s``, its ``attempts`` so far and its ``delivery_state``.

        The state is 'held' before the first attempt, 'unreadable' while retrying, and then the terminal outcome
        reached at ``settled_at``.
        """
        notifications_df = self._store.published.entries.read().select(
            *_KEY_COLUMNS, "delay_s"
        )
        terminal_attempt = "min(IF(outcome != 'unreadable', struct(attempt, outcome, handled_at), NULL))"
        return summarize(
            union_tables(notifications_df, self.log.read()),
            _KEY_COLUMNS,
            "max(delay_s) AS delay_s",
            "coalesce(max(attempt), 0) AS attempts",
            f"coalesce({terminal_attempt}.outcome, max(outcome), 'held') AS delivery_state",
            f"{terminal_attempt}.handled_at AS settled_at",
        )

    def _try(self, due_df: DataFrame, now: datetime) -> DataFrame:
        store = self._store
        has_expired = f"expires_at <= {instant(now)}"
        load_published(store, due_df.filter(f"NOT {has_expired}"))
        withdrawn_df = prune_history(due_df, store.withdrawn.read(), "snapshot_id")
        load_failures_df = store.saved(LOAD_FAILURES_PATH).selectExpr(
            *_KEY_COLUMNS, "true AS is_unloaded"
        )
        outcome_expr = f"""CASE WHEN withdrawn_at IS NOT NULL THEN 'withdrawn' WHEN {has_expired} THEN 'expired'
                           WHEN is_unloaded THEN 'unreadable' ELSE 'loaded' END AS outcome"""
        joined_df = due_df.join(withdrawn_df, list(SEGMENT_VERSION), "left").join(
            load_failures_df, _KEY_COLUMNS, "left"
        )
        return joined_df.selectExpr(
            *_PENDING_SCHEMA, outcome_expr, f"{instant(now)} AS handled_at"
        )

    def _next_tries(self, failed_df: DataFrame) -> DataFrame:
        backoff_s = f"bigint(least({self._retry_s} * pow(2, attempt - 1), {DAY_S}))"
        due_at_expr = (
            f"least({plus_seconds.sql('handled_at', backoff_s)}, expires_at) AS due_at"
        )
        return failed_df.selectExpr(
            "* EXCEPT (attempt, due_at)", due_at_expr, "attempt + 1 AS attempt"
        )
