"""Streams over queues and delivery attempts: delayed release, expiry, completed work, dead letters and counters."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snapflow.functions.times import hour_start, instant
from snapflow.jobs.run import together
from snapflow.operators.attempts import (
    DURATION_US,
    EXPIRES_AT,
    OUTCOME_OR_LOST,
    VISIBLE_AT,
    deduplicate_attempts,
    get_fatal_attempts,
    with_policy,
)
from snapflow.operators.dead_letters import build_message_dead_letters
from snapflow.operators.keyed import (
    get_first_per_group,
    prune_history,
    prune_by_keys,
    union_tables,
    summarize,
)
from snapflow.operators.messages import describe_messages, deduplicate_messages
from snapflow.operators.progress import with_finished_flag
from snapflow.operators.skipping import compute_key_cover
from snapflow.sources.folders import ScratchDir
from snapflow.sources.schemas import QUEUE_MESSAGES
from snapflow.sources.store import DEAD_LETTERS, Store
from snapflow.sources.table import Table
from snapflow.streaming.calendar import SLOT_S, TimeSlotTable
from snapflow.streaming.streams import CounterTable, StreamContext

STAGE_COUNTS = CounterTable(
    "stages",
    {"hour_start": "TIMESTAMP", "stage": "STRING", "outcome": "STRING"},
    dict.fromkeys(("attempt_count", "retry_count", "total_us", "max_us"), "BIGINT"),
)

_EXPIRING_MESSAGE_SCHEMA = {
    "message_id": "BIGINT",
    "stage": "STRING",
    "snapshot_id": "BIGINT",
    "expires_at": "TIMESTAMP",
}
_ATTEMPT_SCHEMA = {
    "message_id": "BIGINT",
    "attempt": "INT",
    "started_at": "TIMESTAMP",
    "settles": "BOOLEAN",
}
_EXPIRY_RESULT_SCHEMA = {
    **_EXPIRING_MESSAGE_SCHEMA,
    "timely_attempts": "BIGINT",
    "is_settled": "BOOLEAN",
    "batch_id": "BIGINT",
}


class DelayQueue:
    """Buffers delayed messages and releases each one once, when the clock reaches its ``release_at``.

    Messages that would expire before release are dropped. The rest are stored in a :class:`TimeSlotTable` until due.
    """

    def __init__(self, store: Store, slot_s: int = SLOT_S):
        schema = {**QUEUE_MESSAGES, "release_at": "TIMESTAMP"}
        self._store = store
        self.calendar = TimeSlotTable(
            store.spark, store.path("queues/held"), schema, "release_at", slot_s
        )
        self.dropped = store.table("queues/never_released", schema, "message_id")
        self.released = store.table(
            "queues/released", {**schema, "released_at": "TIMESTAMP"}, "message_id"
        )

    def start(self, streams: StreamContext) -> StreamingQuery:
        """Start the stream that ingests messages and releases the due ones on every trigger."""
        incoming = streams.with_heartbeat(streams.inputs.stream("queue_messages"))
        return streams.for_each_batch(
            "delay_queue", incoming, lambda batch: self.turn(batch, streams.clock())
        )

    def held(self) -> DataFrame:
        """Return the messages still pending release."""
        return deduplicate_messages(self.calendar.waiting()).join(
            self.released.read(), "message_id", "left_anti"
        )

    def states(self) -> DataFrame:
        """Return every ingested message with its ``release_state`` and, if released, its ``released_at``."""
        states = {
            "released": self.released.read(),
            "held": self.held(),
            "never": self.dropped.read(),
        }
        return union_tables(
            *(
                messages.selectExpr("*", f"'{name}' AS release_state")
                for name, messages in states.items()
            )
        )

    def turn(self, batch: DataFrame, now: datetime) -> None:
        """Ingest a batch and release all new or buffered messages that are due."""
        is_due = f"release_at <= {instant(now)}"
        expires_before_release = "(ttl_s <= delay_s) IS TRUE"
        with ScratchDir(self._store.spark) as scratch, self.calendar.turn(
            now
        ) as newly_due:
            incoming = scratch.keep(
                batch.filter("message_id IS NOT NULL").withColumn(
                    "release_at", F.expr(VISIBLE_AT)
                )
            )
            deliverable = incoming.filter(f"NOT {expires_before_release}")
            due = deduplicate_messages(
                union_tables(newly_due, deliverable.filter(is_due))
            )
            together(
                self._store.spark,
                lambda: self.released.append(
                    due.selectExpr("*", f"{instant(now)} AS released_at")
                ),
                lambda: self.calendar.file(deliverable.filter(f"NOT {is_due}")),
                lambda: self.dropped.receive(incoming.filter(expires_before_release)),
            )


class ExpiryMonitor:
    """Continuously reports messages whose TTL expires before they are settled by a successful or fatal attempt.

    Each message is stored in a :class:`TimeSlotTable` and evaluated when it expires, then re-evaluated whenever one of
    its attempts is logged later. Messages and attempts are looked up in tables, so the stream is stateless.
    """

    def __init__(self, store: Store, slot_s: int = SLOT_S):
        self._store = store
        self._calendar = TimeSlotTable(
            store.spark,
            store.path("lifetimes/ends"),
            _EXPIRING_MESSAGE_SCHEMA,
            "expires_at",
            slot_s,
        )
        self._mortal = store.table(
            "lifetimes/messages", _EXPIRING_MESSAGE_SCHEMA, clustered_by="message_id"
        )
        self._tries = store.table(
            "lifetimes/attempts", _ATTEMPT_SCHEMA, clustered_by="message_id"
        )
        self._verdicts = store.table("failures/expired", _EXPIRY_RESULT_SCHEMA)

    def start(self, streams: StreamContext) -> StreamingQuery:
        """Start the stream that ingests messages and attempts, which may arrive in either order."""
        inputs = streams.inputs
        messages_with_ttl = inputs.stream("queue_messages").filter("ttl_s IS NOT NULL")
        messages = messages_with_ttl.withColumn("expires_at", F.expr(EXPIRES_AT))
        attempts_with_policy = with_policy(
            inputs.stream("delivery_attempts"), inputs.stage_policies
        )
        attempts = attempts_with_policy.withColumn(
            "settles", F.expr("is_ok OR is_fatal")
        )
        incoming = streams.with_heartbeat(
            union_tables(
                messages.selectExpr(*_EXPIRING_MESSAGE_SCHEMA),
                attempts.selectExpr(*_ATTEMPT_SCHEMA),
            )
        )
        writer = incoming.writeStream.foreachBatch(
            lambda batch, batch_id: self._turn(batch, batch_id, streams.clock())
        )
        return streams.start("lifetimes", writer)

    def expired(self) -> DataFrame:
        """Return expired messages that are unsettled as of their latest evaluation, with ``timely_attempts`` counts."""
        latest = get_first_per_group(self._verdicts.read(), "message_id", "-batch_id")
        return latest.filter("NOT is_settled").drop("is_settled", "batch_id")

    def _turn(self, batch: DataFrame, batch_id: int, now: datetime) -> None:
        with ScratchDir(self._store.spark) as scratch, self._calendar.turn(
            now
        ) as newly_expired:
            batch, is_expired = scratch.keep(batch), f"expires_at <= {instant(now)}"
            messages = batch.filter("expires_at IS NOT NULL").select(
                *_EXPIRING_MESSAGE_SCHEMA
            )
            attempts = batch.filter("attempt IS NOT NULL")
            attempted = prune_history(attempts, self._mortal.read(), "message_id").join(
                attempts, "message_id", "left_semi"
            )
            due, *_ = together(
                self._store.spark,
                lambda: scratch.keep(
                    deduplicate_messages(
                        union_tables(newly_expired, messages, attempted).filter(
                            is_expired
                        )
                    )
                ),
                lambda: self._mortal.append(messages),
                lambda: self._calendar.file(messages.filter(f"NOT {is_expired}")),
                lambda: self._tries.append(attempts),
            )
            expiry_results = summarize(
                due.join(
                    prune_history(due, self._tries.read(), "message_id"),
                    "message_id",
                    "left",
                ),
                list(_EXPIRING_MESSAGE_SCHEMA),
                "count(DISTINCT IF(started_at < expires_at, attempt, NULL)) AS timely_attempts",
                "count_if(started_at < expires_at AND settles) > 0 AS is_settled",
            )
            self._verdicts.append(
                expiry_results.selectExpr("*", f"{batch_id} AS batch_id")
            )


def sifted_messages(store: Store) -> Table:
    """Return the output table of :func:`flag_completed_messages`. Only unfinished messages retain their body."""
    return store.table(
        "queues/sifted", {**QUEUE_MESSAGES, "is_finished": "BOOLEAN"}, "message_id"
    )


def flag_completed_messages(streams: StreamContext) -> StreamingQuery:
    """Deduplicate messages and flag those the progress ledger marks as finished, so that workers skip them.

    Both checks read history only for the snapshots in the batch. Invalid messages are left for their stage to reject.
    """
    store = streams.store

    def flag_batch(batch: DataFrame) -> None:
        with ScratchDir(store.spark) as scratch:
            flagged = with_finished_flag(
                scratch.keep(describe_messages(deduplicate_messages(batch))),
                store.progress.read(),
            )
            flagged = flagged.withColumn(
                "is_finished", F.expr("is_finished AND is_valid")
            )
            sifted_messages(store).append(
                flagged.withColumn("body", F.expr("IF(is_finished, NULL, body)"))
            )

    return streams.for_each_batch(
        "sifted_messages", streams.inputs.stream("queue_messages"), flag_batch
    )


def purged_failures_table(store: Store) -> Table:
    """Return the table of messages with no dead letter because they were purged before exhausting their attempts."""
    schema = {
        name: DEAD_LETTERS[name]
        for name in ("message_id", "attempts", "failed_at", "reason")
    }
    return store.table("failures/bodiless", schema, "message_id")


def collect_dead_letters(streams: StreamContext) -> StreamingQuery:
    """Append a dead letter to the replay store as soon as both a message and its fatal attempt have arrived.

    The join state stores each message's source file instead of its body. The few failed messages are read from those
    files, or looked up by ID if the files have since been compacted. Any not found go to :func:`purged_failures_table`.
    """
    inputs, store = streams.inputs, streams.store
    source_file = "xxhash64(_metadata.file_name)"
    messages = deduplicate_messages(
        inputs.stream("queue_messages").selectExpr(
            "message_id", f"{source_file} AS source_file"
        )
    )
    fatal_attempts = deduplicate_messages(
        get_fatal_attempts(inputs.stream("delivery_attempts"), inputs.stage_policies)
    )

    def write_dead_letters(failures: DataFrame) -> None:
        with ScratchDir(store.spark) as scratch:
            failures = scratch.keep(failures)
            # Filtering only on file metadata lets Spark skip the other files without opening them.
            candidates = inputs.queue_messages.filter(
                compute_key_cover(failures, "source_file").sql(source_file)
            )
            dead_letters = scratch.keep(
                build_message_dead_letters(candidates, failures)
            )
            unmatched = failures.join(dead_letters, "message_id", "left_anti")
            if not unmatched.isEmpty():
                recovered = scratch.keep(
                    build_message_dead_letters(
                        prune_by_keys(inputs.queue_messages, unmatched, "message_id"),
                        unmatched,
                    )
                )
                purged_failures_table(store).append(
                    unmatched.join(recovered, "message_id", "left_anti")
                )
                dead_letters = dead_letters.union(recovered)
            store.dead_letters.append(dead_letters)

    return streams.for_each_batch(
        "dead_letters", messages.join(fatal_attempts, "message_id"), write_dead_letters
    )


def count_attempts(streams: StreamContext) -> StreamingQuery:
    """Maintain :data:`STAGE_COUNTS`: attempt counts and durations per hour, stage and outcome."""
    attempts = streams.inputs.stream("delivery_attempts").selectExpr(
        "message_id",
        "attempt",
        f"{hour_start.sql('started_at')} AS hour_start",
        "stage",
        f"{OUTCOME_OR_LOST} AS outcome",
        f"{DURATION_US} AS duration_us",
    )
    counts = summarize(
        deduplicate_attempts(attempts),
        list(STAGE_COUNTS.key),
        "count(*) AS attempt_count",
        "count_if(attempt > 1) AS retry_count",
        "sum(duration_us) AS total_us",
        "max(duration_us) AS max_us",
    )
    return STAGE_COUNTS.keep_current(streams, counts)
