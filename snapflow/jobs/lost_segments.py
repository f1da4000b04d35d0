"""Find and requeue incomplete segments that no pending message will process."""

from __future__ import annotations

from pyspark.sql import DataFrame

from snapflow.functions.times import DAY_S, instant, plus_seconds
from snapflow.jobs.run import Run
from snapflow.operators.attempts import with_visibility
from snapflow.operators.guards import check_segment_messages
from snapflow.operators.keyed import union_tables, summarize
from snapflow.operators.messages import (
    PROCESS,
    derived_message_id,
    get_valid_messages,
    with_bodies,
)
from snapflow.operators.progress import COMPLETED, SEGMENT_KEY, exclude_completed


def requeue_lost_segments(run: Run, ttl_s: int = DAY_S) -> DataFrame:
    """Enqueue a new message for each recoverable lost segment, and return the ``decision`` for every lost segment.

    A segment is lost if it has no completion marker and none of its valid messages is delayed or due: they expired,
    exhausted their retries, or were acknowledged without completing it. The decision depends on its latest message:
    'dead_letter' (left for replay) if retries were exhausted, stage four's outcome if it would be rejected or skipped,
    and otherwise 'requeued' with the same body and a TTL of ``ttl_s``, so a rerun no longer treats it as lost.
    """
    store = run.store
    queue = run.store.queue(PROCESS)
    now_expr = instant(run.now)
    markers = store.progress.read().filter(f"marker = '{COMPLETED}'")
    attempts = union_tables(run.inputs.delivery_attempts, store.attempts.read())
    incomplete = exclude_completed(
        get_valid_messages(queue.read().filter(f"enqueued_at <= {now_expr}"), PROCESS),
        markers,
    )
    segments = summarize(
        with_visibility(incomplete, attempts, run.inputs.stage_policies, run.now),
        SEGMENT_KEY,
        "bool_or(message_state IN ('delayed', 'due')) AS is_awaited",
        "max(struct(enqueued_at, message_id, message_state, stage, body)) AS latest",
    )
    lost_segments = run.keep(
        segments.filter("NOT is_awaited").select("snapshot_id", "latest.*")
    )

    decision_expr = "CASE WHEN message_state = 'poisoned' THEN 'dead_letter' WHEN outcome = 'process' THEN 'requeued' END"
    checked = check_segment_messages(
        lost_segments, run.settings, markers, store.blobs.read(), run.keep
    )
    decisions = with_bodies(run.keep(checked), lost_segments).selectExpr(
        *SEGMENT_KEY,
        "message_id AS last_message_id",
        "message_state AS last_state",
        f"coalesce({decision_expr}, outcome) AS decision",
        f"IF({decision_expr} = 'requeued', {plus_seconds.sql(now_expr, str(ttl_s))}, NULL) AS expires_at",
        "body",
    )
    decisions = store.save("reports/lost_segments", decisions)
    queue.receive(
        decisions.filter("decision = 'requeued'").selectExpr(
            derived_message_id("'replay'", "last_message_id") + " AS message_id",
            f"'{PROCESS}' AS stage",
            "snapshot_id",
            f"{now_expr} AS enqueued_at",
            "0 AS delay_s",
            f"{ttl_s} AS ttl_s",
            "last_message_id AS replay_of",
            "body",
        )
    )
    return decisions.drop("body")
