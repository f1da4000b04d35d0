"""Load metrics for queues, workers and storage shards, derived from the message and attempt logs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from snapflow.functions.times import SECOND_US, hour_start, instant, micros_between
from snapflow.operators.attempts import (
    ENDED_AT,
    EXPIRES_AT,
    VISIBLE_AT,
    with_delivery_state,
    with_policy,
)
from snapflow.operators.keyed import broadcast_lookup, summarize
from snapflow.operators.messages import deduplicate_messages, with_envelope
from snapflow.operators.ordered import TIME_PIECE_BITS, with_running_totals
from snapflow.sources.folders import checkpoint

_ENVELOPE_COLUMNS = ("message_id", "stage", "enqueued_at", "delay_s", "ttl_s")


def union_message_envelopes(notifications: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the timing columns of the deduplicated messages from all four stages."""
    first_stage = deduplicate_messages(
        with_envelope(notifications).selectExpr(*_ENVELOPE_COLUMNS)
    )
    return first_stage.union(
        deduplicate_messages(messages.selectExpr(*_ENVELOPE_COLUMNS))
    )


def hourly_backlog(
    envelopes: DataFrame, attempts: DataFrame, policies: DataFrame
) -> DataFrame:
    """Count the messages entering and leaving each stage per hour, with the queue ``depth`` at the end of the hour."""
    terminal_attempts = with_policy(attempts, policies).filter("is_ok OR is_fatal")
    settled = summarize(
        terminal_attempts, "message_id", f"min({ENDED_AT}) AS settled_at"
    )
    exit_at = f"least(settled_at, {EXPIRES_AT})"
    events = envelopes.join(settled, "message_id", "left").selectExpr(
        "stage",
        f"stack(2, enqueued_at, true, IF({exit_at} < enqueued_at, enqueued_at, {exit_at}), false) AS (at, enters)",
    )
    hourly = summarize(
        events.filter("at IS NOT NULL"),
        ["stage", f"{hour_start.sql('at')} AS hour_start"],
        "count_if(enters) AS entered",
        "count_if(NOT enters) AS departed",
    )
    return hourly.selectExpr(
        "*",
        "sum(entered - departed) OVER (PARTITION BY stage ORDER BY hour_start) AS depth",
    )


def queue_depths_as_of(
    envelopes: DataFrame,
    replays: DataFrame,
    attempts: DataFrame,
    policies: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Return each stage's message counts by open state, dead-letter count and longest wait at ``as_of``.

    A ``poisoned`` message leaves the dead-letter queue once a row of ``replays`` references it in ``replay_of``.
    """
    replayed = replays.filter(f"enqueued_at <= {instant(as_of)}").selectExpr(
        "replay_of AS message_id", "true AS is_replayed"
    )
    states = with_delivery_state(envelopes, attempts, policies, as_of).join(
        replayed.distinct(), "message_id", "left"
    )
    longest_wait_us = micros_between.sql(
        "min(visible_at) FILTER (WHERE message_state = 'due')", instant(as_of)
    )
    return summarize(
        states,
        "stage",
        *(
            f"count_if(message_state = '{state}') AS {state}"
            for state in ("due", "backing_off", "delayed", "expired")
        ),
        "count_if(message_state = 'poisoned' AND is_replayed IS NULL) AS poisoned",
        f"{longest_wait_us} AS longest_wait_us",
    )


def hourly_wait_times(messages: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return the count, peak per-second rate and queue wait times of newly visible messages per stage and hour."""
    first_attempts = summarize(attempts, "message_id", "min(started_at) AS tried_at")
    visible = deduplicate_messages(
        messages.selectExpr("message_id", "stage", f"{VISIBLE_AT} AS visible_at")
    )
    wait_us = micros_between.sql("visible_at", "tried_at")
    per_second = summarize(
        visible.join(first_attempts, "message_id", "left"),
        ["stage", "timestamp_seconds(unix_seconds(visible_at)) AS second_start"],
        "count(*) AS released",
        "count(tried_at) AS tried",
        f"min({wait_us}) AS least_us",
        f"sum(CAST({wait_us} AS DECIMAL(20))) AS total_us",
        f"max({wait_us}) AS most_us",
    )
    return summarize(
        per_second,
        ["stage", f"{hour_start.sql('second_start')} AS hour_start"],
        "sum(released) AS released",
        "sum(released - tried) AS untried",
        "max(released) AS peak_per_second",
        f"min(least_us) / {SECOND_US} AS min_wait_s",
        f"try_divide(double(sum(total_us)), sum(tried)) / {SECOND_US} AS avg_wait_s",
        f"max(most_us) / {SECOND_US} AS max_wait_s",
    )


def peak_worker_concurrency(attempts: DataFrame, policies: DataFrame) -> DataFrame:
    """Return the peak number of concurrent attempts and the total busy time per worker and stage.

    Uses a sweep line to avoid a self-join: starts count +1 and ends -1, so the running total is the concurrency.
    """
    keys = ["worker", "stage"]
    finished = attempts.filter("worker IS NOT NULL AND finished_at > started_at")
    spans = finished.selectExpr(
        "message_id", "attempt", *keys, "started_at", "finished_at"
    ).distinct()
    events = spans.selectExpr(
        *keys,
        "stack(2, unix_micros(started_at), 1, unix_micros(finished_at), -1) AS (at, step)",
    )
    deltas = summarize(
        events, [*keys, "at"], "sum(step) AS step", "count_if(step > 0) AS starts"
    )
    levels = with_running_totals(
        checkpoint(deltas), keys, "at", {"running": "step"}, piece_bits=TIME_PIECE_BITS
    )
    busy_expr = "CAST(CASE WHEN running_before = 0 THEN -at WHEN running = 0 THEN at END AS DECIMAL(20))"
    per_level = summarize(
        levels.selectExpr("*", "running_before + step AS running"),
        [*keys, "running"],
        "sum(starts) AS starts",
        "min(at) AS first_at",
        f"sum({busy_expr}) AS busy",
    )
    peaks = summarize(
        per_level,
        keys,
        "sum(starts) AS attempt_count",
        "max(running) AS peak",
        "timestamp_micros(max_by(first_at, running)) AS peak_at",
        "bigint(sum(busy)) AS busy_us",
    )
    peaks_with_limits = broadcast_lookup(
        peaks, policies.selectExpr("stage", "worker_limit"), "stage", "left"
    )
    return peaks_with_limits.selectExpr(
        "* EXCEPT (worker_limit)", "peak > worker_limit AS over_limit"
    )


def shard_loads(routed_messages: DataFrame) -> DataFrame:
    """Count messages, distinct snapshots and distinct resource types per stage and destination."""
    return summarize(
        routed_messages,
        ["stage", "destination"],
        "count(*) AS message_count",
        "count(DISTINCT snapshot_id) AS snapshot_count",
        "count(DISTINCT type_key) AS type_count",
    )
