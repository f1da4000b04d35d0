"""Dead-letter handling: store failed messages with their full payload for failure counts and replay."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from snapflow.functions.json_text import to_json_object
from snapflow.functions.times import instant, micros_between
from snapflow.operators.keyed import lookup, union_tables, summarize
from snapflow.operators.messages import (
    START_COPY,
    derived_message_id,
    describe_messages,
    deduplicate_messages,
    parse_notifications,
)
from snapflow.operators.progress import with_finished_flag
from snapflow.sources.folders import ScratchDir, checkpoint
from snapflow.sources.schemas import NOTIFICATIONS

_FAILURE_COLUMNS = ("attempts", "failed_at", "reason")


def describe_notifications(notifications: DataFrame) -> DataFrame:
    """Add ``stage``, the failure dimensions and a JSON ``body`` to match parsed queue messages."""
    return notifications.selectExpr(
        "*",
        f"'{START_COPY}' AS stage",
        "provider AS dimension",
        "origin_ts AS dimension_ts",
        f"{to_json_object(*NOTIFICATIONS)} AS body",
    )


def to_dead_letters(failed: DataFrame) -> DataFrame:
    """Convert described messages with ``attempts``, ``failed_at`` and ``reason`` to the replay store schema."""
    return failed.selectExpr(
        "message_id",
        "snapshot_id",
        "stage AS message_type",
        *_FAILURE_COLUMNS,
        "dimension",
        "dimension_ts",
        "body AS payload",
    )


def build_notification_dead_letters(
    notifications: DataFrame, exhausted: DataFrame
) -> DataFrame:
    """Build one dead letter per notification in ``exhausted``."""
    return to_dead_letters(
        describe_notifications(
            deduplicate_messages(lookup(notifications, exhausted, "message_id"))
        )
    )


def build_message_dead_letters(messages: DataFrame, exhausted: DataFrame) -> DataFrame:
    """Build one dead letter per queue message in ``exhausted``, parsing only those messages' bodies."""
    return to_dead_letters(
        describe_messages(
            deduplicate_messages(lookup(messages, exhausted, "message_id"))
        )
    )


def build_undeliverable_dead_letters(
    messages: DataFrame, reason: str, now: datetime
) -> DataFrame:
    """Build one dead letter per message removed from its queue without a final delivery attempt."""
    failure_cols = (
        "0 AS attempts",
        f"{instant(now)} AS failed_at",
        f"'{reason}' AS reason",
    )
    return to_dead_letters(
        describe_messages(deduplicate_messages(messages)).selectExpr("*", *failure_cols)
    )


def build_all_dead_letters(
    notifications: DataFrame, messages: DataFrame, exhausted: DataFrame
) -> DataFrame:
    """Build the dead letters for all four stages."""
    return build_notification_dead_letters(notifications, exhausted).union(
        build_message_dead_letters(messages, exhausted)
    )


def count_failures(dead_letters: DataFrame) -> DataFrame:
    """Count failures and distinct snapshots by stage and failure dimensions."""
    return summarize(
        dead_letters,
        ["message_type AS stage", "dimension", "dimension_ts"],
        "count(*) AS failures",
        "count(DISTINCT snapshot_id) AS snapshot_count",
    )


def decide_replays(
    dead_letters: DataFrame, replays: DataFrame, markers: DataFrame
) -> DataFrame:
    """Parse each dead letter and add its ``decision``: 'replayed', 'unreadable', 'obsolete' or 'requeue'.

    The ``replay_of`` column of ``replays`` identifies messages that have already been requeued.
    """
    messages = dead_letters.selectExpr(
        "message_id", "message_type AS stage", "snapshot_id", "payload AS body"
    )
    parsed = union_tables(
        parse_notifications(
            messages.filter(f"stage = '{START_COPY}'"), "body"
        ).selectExpr(
            "*",
            "notification.message_id <=> message_id AS is_valid",
            "notification.resource_type",
            "notification.data_uri",
        ),
        describe_messages(messages.filter(f"stage != '{START_COPY}'")),
    )
    replayed = replays.selectExpr(
        "replay_of AS message_id", "true AS was_replayed"
    ).distinct()
    parsed = with_finished_flag(parsed.join(replayed, "message_id", "left"), markers)
    decision = """CASE WHEN was_replayed THEN 'replayed'
                       WHEN NOT is_valid THEN 'unreadable'
                       WHEN is_finished THEN 'obsolete'
                       ELSE 'requeue' END AS decision"""
    return parsed.selectExpr(
        "stage AS message_type",
        "message_id",
        "snapshot_id",
        decision,
        "IF(is_valid, resource_type, NULL) AS resource_type",
        "IF(is_valid, data_uri, NULL) AS data_uri",
        "notification",
        "body",
    )


def requeued(decisions: DataFrame, stage: str, now: datetime) -> DataFrame:
    """Build replay messages for one stage's queue, with ``replay_of`` referencing the source dead letter."""
    to_requeue = decisions.filter(f"decision = 'requeue' AND message_type = '{stage}'")
    id_cols = (
        derived_message_id("'replay'", "message_id") + " AS message_id",
        "message_id AS replay_of",
    )
    if stage == START_COPY:
        copied_cols = (
            name
            for name in NOTIFICATIONS
            if name not in ("message_id", "received_ts", "is_replayed")
        )
        reset_cols = (f"{instant(now)} AS received_ts", "true AS is_replayed")
        return to_requeue.selectExpr(
            *id_cols, *reset_cols, *(f"notification.{name}" for name in copied_cols)
        )
    reset_cols = (f"{instant(now)} AS enqueued_at", "0 AS delay_s", "NULL AS ttl_s")
    null_cols = ("NULL AS message_no", "NULL AS batch_no")
    return to_requeue.selectExpr(
        *id_cols,
        *reset_cols,
        *null_cols,
        "message_type AS stage",
        "snapshot_id",
        "body",
    )


def trace_replays(messages: DataFrame) -> DataFrame:
    """Trace each message's replay chain back to its root message.

    Uses pointer jumping, so the iteration count is logarithmic in the chain length. Only replays take part in the
    iterations. If an iteration resolves no new messages to a root, only cycles remain.
    """
    nodes = deduplicate_messages(
        messages.selectExpr("message_id", "replay_of", "enqueued_at")
    )
    parents = nodes.selectExpr(
        "message_id AS replay_of",
        "replay_of AS grandparent",
        "enqueued_at AS parent_at",
    )
    replays = nodes.filter("replay_of IS NOT NULL")
    links = lookup(
        replays, parents, "replay_of", "left", salt_by="message_id"
    ).selectExpr(
        "message_id",
        "enqueued_at",
        "IF(parent_at IS NULL, message_id, replay_of) AS ancestor",
        "coalesce(parent_at, enqueued_at) AS ancestor_at",
        "IF(parent_at IS NULL, 0L, 1L) AS steps",
        "CASE WHEN parent_at IS NULL THEN 'purged' WHEN grandparent IS NULL THEN 'whole' END AS lineage",
    )
    with ScratchDir(messages.sparkSession) as scratch:
        links, previous_count = scratch.keep(links), None
        while (unresolved_count := links.filter("lineage IS NULL").count()) not in (
            0,
            previous_count,
        ):
            links, previous_count = (
                scratch.keep(_jump_pointers(links)),
                unresolved_count,
            )
        links = checkpoint(links)

    originals = nodes.filter("replay_of IS NULL").selectExpr(
        "message_id",
        "message_id AS root_message_id",
        "0 AS replay_depth",
        "0L AS age_us",
        "'whole' AS lineage",
    )
    resolved = links.filter("lineage IS NOT NULL").selectExpr(
        "message_id",
        "ancestor AS root_message_id",
        "int(steps) AS replay_depth",
        f"{micros_between.sql('ancestor_at', 'enqueued_at')} AS age_us",
        "lineage",
    )
    return union_tables(
        originals,
        resolved,
        links.filter("lineage IS NULL").selectExpr("message_id", "'cycle' AS lineage"),
    )


def _jump_pointers(links: DataFrame) -> DataFrame:
    next_hops = links.selectExpr(
        "message_id AS ancestor",
        "struct(ancestor, ancestor_at, steps, lineage) AS onward",
    )
    updated = lookup(
        links.filter("lineage IS NULL"), next_hops, "ancestor", salt_by="message_id"
    ).selectExpr(
        "message_id",
        "enqueued_at",
        "onward.ancestor",
        "onward.ancestor_at",
        "steps + onward.steps AS steps",
        "onward.lineage",
    )
    return links.filter("lineage IS NOT NULL").unionByName(updated)
