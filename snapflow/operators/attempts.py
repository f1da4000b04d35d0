"""Derive retries, exhausted messages and message visibility from the delivery attempt log.

A null outcome means the worker was lost and is treated as a regular failure.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapflow.functions.pacing import backoff_seconds
from snapflow.functions.times import instant, micros_between, plus_seconds
from snapflow.operators.keyed import get_first_per_group, broadcast_lookup, summarize

ENDED_AT = "coalesce(finished_at, started_at)"
DURATION_US = micros_between.sql("started_at", "finished_at")
OUTCOME_OR_LOST = "coalesce(outcome, 'lost')"
VISIBLE_AT = plus_seconds.sql("enqueued_at", "delay_s")
EXPIRES_AT = plus_seconds.sql("enqueued_at", "ttl_s")


def deduplicate_attempts(attempts: DataFrame) -> DataFrame:
    """Deduplicate attempts by message ID and attempt number."""
    return attempts.dropDuplicates(["message_id", "attempt"])


def with_policy(attempts: DataFrame, policies: DataFrame) -> DataFrame:
    """Add the stage's retry policy, ``is_ok`` and ``is_fatal`` (failed with no retries left)."""
    return broadcast_lookup(attempts, policies, "stage", "left").selectExpr(
        "*",
        "outcome <=> 'ok' AS is_ok",
        "NOT outcome <=> 'ok' AND (attempt >= max_attempts) IS TRUE AS is_fatal",
    )


def route_failures(attempts: DataFrame, policies: DataFrame) -> DataFrame:
    """Assign each failed attempt a ``route``: 'retry' (with backoff), 'poison' or 'no_policy'."""
    route = "CASE WHEN max_attempts IS NULL THEN 'no_policy' WHEN is_fatal THEN 'poison' ELSE 'retry' END"
    backoff = f"IF({route} = 'retry', {backoff_seconds.sql('attempt', 'backoff_delta_s', 'backoff_max_s')}, NULL)"
    failed = with_policy(attempts, policies).filter("NOT is_ok")
    return deduplicate_attempts(
        failed.selectExpr(
            "message_id",
            "attempt",
            "stage",
            f"{route} AS route",
            f"{backoff} AS backoff_s",
            f"{plus_seconds.sql(ENDED_AT, backoff)} AS next_visible_at",
            "NOT outcome <=> 'not_ready' AS is_error",
        )
    )


def get_fatal_attempts(attempts: DataFrame, policies: DataFrame) -> DataFrame:
    """Return ``message_id``, ``attempts``, ``failed_at`` and ``reason`` for failures with no retries left."""
    fatal = with_policy(attempts, policies).filter("is_fatal")
    return fatal.selectExpr(
        "message_id",
        "attempt AS attempts",
        f"{ENDED_AT} AS failed_at",
        f"{OUTCOME_OR_LOST} AS reason",
    )


def get_exhausted_messages(attempts: DataFrame, policies: DataFrame) -> DataFrame:
    """Return the first fatal attempt for each message that has exhausted its retries."""
    return get_first_per_group(
        get_fatal_attempts(attempts, policies), "message_id", "attempts"
    )


def with_visibility(
    messages: DataFrame, attempts: DataFrame, policies: DataFrame, as_of: datetime
) -> DataFrame:
    """Add ``visible_at``, ``expires_at`` and each message's ``message_state`` at ``as_of``."""
    now = instant(as_of)
    finished = with_policy(attempts.filter(f"{ENDED_AT} <= {now}"), policies)
    terminal = summarize(
        finished.filter("is_ok OR is_fatal"),
        "message_id",
        "bool_or(is_ok) AS _was_handled",
    )
    state = f"""CASE WHEN enqueued_at > {now} THEN 'future'
                     WHEN _was_handled THEN 'handled'
                     WHEN NOT _was_handled THEN 'poisoned'
                     WHEN {EXPIRES_AT} <= {now} THEN 'expired'
                     WHEN {VISIBLE_AT} > {now} THEN 'delayed'
                     ELSE 'due' END AS message_state"""
    return messages.join(terminal, "message_id", "left").selectExpr(
        "* EXCEPT (_was_handled)",
        f"{VISIBLE_AT} AS visible_at",
        f"{EXPIRES_AT} AS expires_at",
        state,
    )


def with_delivery_state(
    messages: DataFrame, attempts: DataFrame, policies: DataFrame, as_of: datetime
) -> DataFrame:
    """Like :func:`with_visibility`, but mark messages in retry backoff as 'backing_off' instead of 'due'."""
    now = instant(as_of)
    retries = route_failures(attempts.filter(f"{ENDED_AT} <= {now}"), policies).filter(
        f"next_visible_at > {now}"
    )
    in_backoff = retries.selectExpr("message_id", "true AS _backs_off").distinct()
    return (
        with_visibility(messages, attempts, policies, as_of)
        .join(in_backoff, "message_id", "left")
        .withColumn(
            "message_state",
            F.expr(
                "IF(message_state = 'due' AND _backs_off, 'backing_off', message_state)"
            ),
        )
        .drop("_backs_off")
    )
