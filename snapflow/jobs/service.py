"""Run all four stages as a single service over persisted queues, logging each attempt."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from snapflow.functions.rule import quoted
from snapflow.functions.times import instant
from snapflow.jobs.backlog import read_stage_attempts, read_pending_messages
from snapflow.jobs.copy_stages import await_copy, copy_blocks, start_copy
from snapflow.jobs.dead_letters import store_dead_letters
from snapflow.jobs.grooming import apply_incremental_retention
from snapflow.jobs.process_stage import process_segments
from snapflow.jobs.run import HAS_FAILED, Options, Run
from snapflow.jobs.settings import get_sidecar_destination
from snapflow.operators.attempts import get_exhausted_messages, with_delivery_state
from snapflow.operators.dead_letters import (
    build_all_dead_letters,
    build_undeliverable_dead_letters,
)
from snapflow.operators.guards import NOT_READY, SUCCESS_OUTCOMES
from snapflow.operators.keyed import (
    prune_history,
    is_large,
    prefilter,
    union_tables,
    summarize,
)
from snapflow.operators.messages import (
    AWAIT_COPY,
    BLOCK_COPY,
    PROCESS,
    STAGES,
    START_COPY,
    with_envelope,
)
from snapflow.operators.settings import get_settings_for_queued_work
from snapflow.reports.snapshots import service_status
from snapflow.sources.folders import ScratchDir
from snapflow.sources.inputs import Inputs
from snapflow.sources.store import Store

STORED_STATE = (
    "notifications",
    "queue_messages",
    "progress_markers",
    "staged_blocks",
    "stored_blobs",
)

STAGE_JOBS: dict[str, Callable[[Run, DataFrame], DataFrame]] = {
    START_COPY: start_copy,
    BLOCK_COPY: copy_blocks,
    AWAIT_COPY: await_copy,
    PROCESS: process_segments,
}


def resume(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    now: datetime | None = None,
    options: Options = Options(),
) -> DataFrame:
    """Restart from the queues, ledgers and store listing in ``input_dir``; return each snapshot's :func:`status`.

    The stages process their pending messages, ignoring delays and TTLs, until a pass makes no progress on any
    snapshot. Each message is attempted once; later passes pick up those that were skipped as duplicates.
    """
    inputs = Inputs(spark, input_dir)
    store = Store.continuing(inputs, output_dir, STORED_STATE)
    with Run(inputs, store, now, replace(options, final_failures=True)) as run:
        made_progress = True
        while made_progress:
            made_progress = _process_queues(
                run, partial(_select_unattempted_messages, run)
            )
    return status(store)


def serve_once(
    inputs: Inputs, store: Store, now: datetime, options: Options = Options()
) -> None:
    """Run one cycle of the live service using the settings in effect at ``now``.

    Each stage processes its due messages. A failed message is retried after its backoff and may then succeed under
    updated settings. Messages that exhaust their attempts or exceed their TTL are dead-lettered. Retention runs last.
    Settings updates never move a resource type to another shard, since its files would remain on the old one.
    """
    policies = inputs.stage_policies
    updates = store.setting_updates.read().filter(f"effective_from <= {instant(now)}")
    options = replace(
        options, sidecars=get_sidecar_destination(updates, options.sidecars)
    )
    with ScratchDir(inputs.spark) as scratch:
        settings = scratch.keep(
            get_settings_for_queued_work(inputs.type_settings, updates)
        )
        queues = {}
        with Run(inputs, store, now, options, settings) as run:

            def fetch_due_messages(stage: str) -> DataFrame:
                queues[stage] = queue = read_pending_messages(store, stage)
                return _select_due_messages(
                    run, read_stage_attempts(store, stage), _as_messages(stage, queue)
                )

            _process_queues(run, fetch_due_messages)

        notifications = queues.pop(START_COPY)
        downstream_messages = union_tables(*queues.values())
        snapshots = scratch.keep(
            union_tables(notifications, downstream_messages)
            .select("snapshot_id")
            .distinct()
        )
        attempts = prune_history(snapshots, store.attempts.read(), "snapshot_id")
        dead_letters = prune_history(
            snapshots, store.dead_letters.read(), "snapshot_id"
        )
        exhausted = scratch.keep(
            get_exhausted_messages(attempts, policies).join(
                dead_letters, "message_id", "left_anti"
            )
        )
        if not exhausted.isEmpty():
            store_dead_letters(
                store,
                build_all_dead_letters(notifications, downstream_messages, exhausted),
            )

        apply_incremental_retention(store, settings, now)


def status(store: Store) -> DataFrame:
    """Report each snapshot's furthest stage, published output, and failed or waiting messages."""
    return service_status(
        store.progress.read(), store.published.read(), store.attempts.read()
    )


def _as_messages(stage: str, queue: DataFrame) -> DataFrame:
    return with_envelope(queue) if stage == START_COPY else queue


def _select_unattempted_messages(run: Run, stage: str) -> DataFrame:
    """Return the messages a restart has yet to attempt. Selecting by ID first avoids shuffling other message bodies."""
    queue = _as_messages(stage, run.store.queue(stage).read())
    attempted = read_stage_attempts(run.store, stage).filter(
        f"outcome != '{NOT_READY}' OR worker = {quoted(run.run_id)}"
    )
    if attempted.isEmpty():
        return queue
    pending_ids = run.keep(
        queue.select("message_id").join(attempted, "message_id", "left_anti")
    )
    if pending_ids.isEmpty():
        return queue.limit(0)
    return run.keep(
        prefilter(queue, pending_ids, "message_id").join(
            pending_ids, "message_id", "left_semi"
        )
    )


def _select_due_messages(run: Run, attempts: DataFrame, queue: DataFrame) -> DataFrame:
    """Return the messages due for delivery, and dead-letter those that have expired since the last cycle.

    Large queues are evaluated on their timing columns only, to avoid shuffling the bodies of settled messages.
    """
    dead_letters = run.store.dead_letters

    def filter_due_or_expired(messages: DataFrame) -> DataFrame:
        active = messages.join(
            prune_history(messages, dead_letters.read(), "snapshot_id"),
            "message_id",
            "left_anti",
        )
        history = (
            prune_history(messages, attempts, "snapshot_id")
            if "snapshot_id" in attempts.columns
            else attempts
        )
        with_state = with_delivery_state(
            active, history, run.inputs.stage_policies, run.now
        )
        return with_state.filter("message_state IN ('due', 'expired')")

    if is_large(queue):
        join_keys = ["snapshot_id", "message_id"]
        timings = run.keep(queue.select(*join_keys, "enqueued_at", "delay_s", "ttl_s"))
        message_states = run.keep(
            filter_due_or_expired(timings)
            .select(*join_keys, "message_state")
            .distinct()
        )
        if message_states.isEmpty():
            return queue.limit(0)
        candidates = run.keep(
            prune_history(message_states, queue, "snapshot_id").join(
                message_states, join_keys
            )
        )
    else:
        candidates = run.keep(filter_due_or_expired(queue))
    if not (expired := candidates.filter("message_state = 'expired'")).isEmpty():
        dead_letters.append(
            build_undeliverable_dead_letters(expired, "expired", run.now)
        )
    return candidates.filter("message_state = 'due'").selectExpr(*queue.columns)


def _process_queues(run: Run, fetch_messages: Callable[[str], DataFrame]) -> bool:
    """Run each stage in order on the batch from ``fetch_messages``, and return whether any work succeeded.

    Duplicates are not logged as attempts, so they stay queued in case the message ahead of them does not succeed.
    """
    made_progress = False
    for stage in STAGES:
        messages = fetch_messages(stage)
        if not messages.isEmpty():
            evaluated = STAGE_JOBS[stage](run, messages)
            _log_attempts(run, stage, evaluated.filter("outcome != 'duplicate'"))
            made_progress = (
                made_progress
                or not evaluated.filter(
                    f"outcome IN ({quoted(*SUCCESS_OUTCOMES)})"
                ).isEmpty()
            )
    return made_progress


def _log_attempts(run: Run, stage: str, evaluated: DataFrame) -> None:
    history = prune_history(
        evaluated, read_stage_attempts(run.store, stage), "snapshot_id"
    )
    attempt_counts = summarize(
        history, "message_id", "max(attempt) AS earlier_attempts"
    )
    run.store.attempts.append(
        evaluated.join(attempt_counts, "message_id", "left").selectExpr(
            "message_id",
            "snapshot_id",
            "coalesce(earlier_attempts, 0) + 1 AS attempt",
            "stage",
            f"{quoted(run.run_id)} AS worker",
            f"{instant(run.now)} AS started_at",
            f"{instant(run.now)} AS finished_at",
            f"CASE WHEN {HAS_FAILED} THEN 'error' WHEN outcome = '{NOT_READY}' THEN outcome ELSE 'ok' END AS outcome",
            f"IF({HAS_FAILED}, outcome, NULL) AS error_text",
        )
    )
