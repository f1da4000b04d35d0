"""Queries over failed attempts, dead letters and replays."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from snapflow.jobs.dead_letters import replay, store_dead_letters
from snapflow.operators.attempts import get_exhausted_messages, route_failures
from snapflow.operators.dead_letters import (
    build_all_dead_letters,
    count_failures,
    build_message_dead_letters,
    build_notification_dead_letters,
    trace_replays,
)
from snapflow.queries.defaults import RUN_TIME, open_store
from snapflow.sources.folders import materialize
from snapflow.sources.inputs import Inputs


def route_failed_attempts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decide whether and when to retry each failed attempt. Retries and poison messages are stored separately."""
    inputs = Inputs(spark, data_dir)
    routed = route_failures(inputs.delivery_attempts, inputs.stage_policies)
    return open_store(inputs, output_dir).save("failures/routed", routed, "route")


def dead_letter_notifications_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Move notifications that exhausted their retries to the replay store. Return one row per dead letter."""
    inputs = Inputs(spark, data_dir)
    dead_letters = build_notification_dead_letters(
        inputs.notifications, _load_exhausted_messages(inputs)
    )
    return store_dead_letters(open_store(inputs, output_dir), dead_letters)


def dead_letter_messages_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Move queue messages that exhausted their retries to the replay store. Return one row per dead letter."""
    inputs = Inputs(spark, data_dir)
    dead_letters = build_message_dead_letters(
        inputs.queue_messages, _load_exhausted_messages(inputs)
    )
    return store_dead_letters(open_store(inputs, output_dir), dead_letters)


def failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages that exhausted their retries, grouped by stage and that stage's failure dimensions."""
    inputs = Inputs(spark, data_dir)
    return count_failures(
        build_all_dead_letters(
            inputs.notifications,
            inputs.queue_messages,
            _load_exhausted_messages(inputs),
        )
    )


def replay_dead_letters(
    spark: SparkSession,
    data_dir: str,
    now: datetime = RUN_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Populate the replay store and requeue unfinished work. Return one row per dead letter with its replay decision."""
    inputs = Inputs(spark, data_dir)
    store = open_store(inputs, output_dir, "progress_markers")
    messages = inputs.queue_messages
    store.dead_letters.append(
        build_all_dead_letters(
            inputs.notifications, messages, _load_exhausted_messages(inputs)
        )
    )
    return replay(store, messages, now)


def replay_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each message through its replays back to the original, to identify work that fails repeatedly."""
    return trace_replays(Inputs(spark, data_dir).queue_messages)


def _load_exhausted_messages(inputs: Inputs) -> DataFrame:
    """Materialize the exhausted messages so Spark knows there are few and can avoid shuffling all other message bodies."""
    return materialize(
        get_exhausted_messages(inputs.delivery_attempts, inputs.stage_policies)
    )
