"""Precondition checks that each stage runs before processing messages. Each check adds an ``outcome`` column.

A message is processed (:data:`SUCCESS_OUTCOMES`), deferred (:data:`NOT_READY`), rejected (:data:`FAILURE_OUTCOMES`) or
silently skipped. A bad message never fails the job. Ledger and listing reads are pruned to the batch's keys.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from snapflow.functions.segments import parts_needed
from snapflow.operators.blocks import get_stored_copies
from snapflow.operators.keyed import (
    prune_history,
    lookup,
    prefilter,
    has_small_inputs,
    skew_join,
    union_tables,
    summarize,
)
from snapflow.operators.messages import (
    AWAIT_COPY,
    BLOCK_COPY,
    PROCESS,
    START_COPY,
    deduplicate_messages,
    parse_messages,
)
from snapflow.operators.notifications import with_location
from snapflow.operators.progress import (
    COMPLETED,
    COPY_QUEUED,
    SEGMENT_KEY,
    get_marker_flags,
)
from snapflow.operators.settings import HAS_SHARD, with_settings
from snapflow.sources.folders import materialize

SUCCESS_OUTCOMES = ("accepted", "copy", "commit", "adopt", "process")
NOT_READY = "not_ready"
SEGMENT_FAILURES = ("bad_spread", "broken_line")
FAILURE_OUTCOMES = (
    "invalid",
    "missing_config",
    "bad_config",
    "bad_plan_config",
    "bad_shard",
    "bad_uri",
    "no_blocks",
    "copy_lost",
    "no_location",
    "too_many_segments",
    *SEGMENT_FAILURES,
)

# Settings each stage requires for a message's type, keyed by the outcome reported when they are missing or invalid.
# A segment without ``process_spread_s`` passes the guards and fails during processing.
CHECKED_SETTINGS = {
    START_COPY: {
        "missing_config": ("shard_index", "snapshot_name", "enabled_copy"),
        "bad_plan_config": ("blocks_per_message", "batch_limit", "copy_spread_s"),
    },
    BLOCK_COPY: {"bad_config": ("shard_index", "copy_timeout_s")},
    AWAIT_COPY: {
        "bad_config": (
            "shard_index",
            "snapshot_name",
            "segment_bytes",
            "partition_count",
            "target_type",
            "scope_id",
            "routing_type",
        )
    },
    PROCESS: {
        "bad_config": ("shard_index", "enabled_process", "schema_version"),
        "process": ("process_spread_s",),
    },
}
NEEDED_SETTINGS = {
    stage: sum(checks.values(), ()) for stage, checks in CHECKED_SETTINGS.items()
}

MAX_SEGMENTS = 2**31 - 1

# Materializes a DataFrame that is read more than once and returns the materialized result.
Materializer = Callable[[DataFrame], DataFrame]

# These columns make up most of a parsed message's size, and no guard needs them after validation.
_PAYLOAD_COLUMNS = (
    "body",
    "problems",
    "partner_uri",
    "data_uri",
    "snapshot_ts",
    "correlation_id",
    "version",
)
_SEGMENT_PAYLOAD_COLUMNS = (
    *_PAYLOAD_COLUMNS,
    "notification",
    "blob_path",
    "target_type",
    "scope_id",
    "routing_type",
)


def check_notifications(
    notifications: DataFrame, settings: DataFrame, markers: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Validate notifications (stage 1). At most one notification per snapshot is 'accepted'.

    Also adds the copy's settings and location, and the file's ``block_count`` and ``file_bytes``.
    """
    rejection = f"""CASE WHEN shard_index IS NULL OR snapshot_name IS NULL OR enabled_copy IS NULL THEN 'missing_config'
                       WHEN NOT {HAS_SHARD} THEN 'bad_shard'
                       WHEN file_name IS NULL THEN 'bad_uri'
                       WHEN NOT enabled_copy THEN 'disabled' END"""
    can_plan = (
        "(blocks_per_message > 0 AND batch_limit > 0 AND copy_spread_s > 0) IS TRUE"
    )
    enriched = with_location(
        with_settings(
            notifications, settings, *NEEDED_SETTINGS[START_COPY], time="received_ts"
        )
    )
    blocks, markers = (
        prune_history(notifications, history, "snapshot_id")
        for history in (blocks, markers)
    )
    snapshots = summarize(
        union_tables(
            blocks.selectExpr("snapshot_id", "size_bytes"),
            markers.filter(f"marker = '{COPY_QUEUED}'").selectExpr(
                "snapshot_id", "marker"
            ),
            enriched.filter(f"{rejection} IS NULL AND {can_plan}").selectExpr(
                "snapshot_id", "message_id"
            ),
        ),
        "snapshot_id",
        "count(size_bytes) AS block_count",
        "sum(size_bytes) AS file_bytes",
        "count(marker) > 0 AS _is_queued",
        "min(message_id) AS _first_usable",
    )
    outcome = f"""CASE WHEN _is_queued THEN 'already_queued'
                       WHEN NOT {can_plan} THEN 'bad_plan_config'
                       WHEN block_count = 0 THEN 'no_blocks'
                       WHEN message_id > _first_usable THEN 'duplicate'
                       ELSE 'accepted' END"""
    joined = lookup(enriched, snapshots, "snapshot_id", "left", salt_by="message_id")
    return deduplicate_messages(
        joined.selectExpr(
            "* EXCEPT (_is_queued, _first_usable)",
            f"coalesce({rejection}, {outcome}) AS outcome",
        )
    )


def check_copy_messages(
    messages: DataFrame,
    settings: DataFrame,
    blobs: DataFrame,
    materializer: Materializer = materialize,
) -> DataFrame:
    """Validate block copy messages (stage 2).

    The outcome is 'copy' unless the message or its config is invalid, or its file is already committed.
    Each body is parsed once and then dropped; see :func:`~snapflow.operators.messages.with_bodies`.
    """
    parsed = materializer(parse_messages(messages, BLOCK_COPY).drop(*_PAYLOAD_COLUMNS))
    blob_key = ["shard_index", "container", "blob_path"]
    outcome = f"""CASE WHEN NOT is_valid THEN 'invalid'
                       WHEN (copy_timeout_s > 0 AND {HAS_SHARD}) IS NOT TRUE THEN 'bad_config'
                       WHEN _is_stored THEN 'file_exists'
                       ELSE 'copy' END AS outcome"""
    configured = with_settings(parsed, settings, *NEEDED_SETTINGS[BLOCK_COPY])
    pruned = prefilter(
        prune_history(parsed, blobs, "container"), parsed, ["container", "blob_path"]
    )
    enriched = lookup(
        configured,
        _distinct(pruned.selectExpr(*blob_key, "true AS _is_stored"), materializer),
        blob_key,
        "left",
    )
    return deduplicate_messages(enriched.selectExpr("* EXCEPT (_is_stored)", outcome))


def check_await_messages(
    messages: DataFrame,
    settings: DataFrame,
    markers: DataFrame,
    blobs: DataFrame,
    arrivals: DataFrame,
    require_folder: bool = True,
    materializer: Materializer = materialize,
) -> DataFrame:
    """Validate await-copy messages (stage 3). A stored file is reused as is ('adopt'); a fully staged one gets 'commit'.

    ``arrivals`` holds ``staged_names``, ``missing_blocks`` and ``staged_bytes`` per snapshot. Also adds the location,
    the settings propagated by segment messages, ``file_bytes`` and ``total_segments``. The outcome is 'no_location' if
    there is no timestamp or valid URI, or if ``require_folder`` is set and the file name is only an extension.
    """
    markers, blobs = (
        prune_history(messages, history, "snapshot_id") for history in (markers, blobs)
    )
    parsed = materializer(
        parse_messages(
            deduplicate_messages(messages.filter(f"stage = '{AWAIT_COPY}'")), AWAIT_COPY
        )
    )
    state_cols = (
        "copy_completed",
        "segments_queued",
        "copy_bytes",
        "staged_names",
        "missing_blocks",
        "staged_bytes",
    )
    snapshots = summarize(
        union_tables(
            parsed.filter("is_valid").selectExpr("snapshot_id", "message_id"),
            get_marker_flags(markers),
            get_stored_copies(blobs),
            arrivals,
        ),
        "snapshot_id",
        "min(message_id) AS message_id",
        *(f"max({name}) AS {name}" for name in state_cols),
    )
    # Join each snapshot's state only to its first valid message to avoid a hot join key.
    first_messages = snapshots.filter("message_id IS NOT NULL").selectExpr(
        "message_id", "true AS leads", *state_cols
    )
    is_configured = f"""snapshot_name IS NOT NULL AND routing_type IS NOT NULL AND {HAS_SHARD}
                        AND segment_bytes > 0 AND partition_count > 0 AND target_type != '' AND scope_id != ''"""
    file_bytes = "coalesce(copy_bytes, staged_bytes)"
    total_segments = parts_needed.sql(file_bytes, "segment_bytes")
    is_fully_staged = "(staged_names >= expected_blocks AND missing_blocks = 0) IS TRUE"
    outcome = f"""CASE WHEN NOT is_valid THEN 'invalid'
                       WHEN leads IS NULL THEN 'duplicate'
                       WHEN segments_queued THEN 'already_queued'
                       WHEN ({is_configured}) IS NOT TRUE THEN 'bad_config'
                       WHEN container IS NULL OR folder IS NULL OR folder = '' AND {require_folder} THEN 'no_location'
                       WHEN copy_bytes IS NULL AND copy_completed THEN 'copy_lost'
                       WHEN copy_bytes IS NULL AND NOT {is_fully_staged} THEN '{NOT_READY}'
                       WHEN {total_segments} > {MAX_SEGMENTS} THEN 'too_many_segments'
                       WHEN copy_bytes IS NULL THEN 'commit'
                       ELSE 'adopt' END AS outcome"""
    configured = with_settings(parsed, settings, *NEEDED_SETTINGS[AWAIT_COPY])
    return (
        with_location(configured, "notification")
        .join(first_messages, "message_id", "left")
        .selectExpr(
            f"* EXCEPT (leads, {', '.join(state_cols)})",
            f"{file_bytes} AS file_bytes",
            f"{total_segments} AS total_segments",
            outcome,
        )
    )


def check_segment_messages(
    messages: DataFrame,
    settings: DataFrame,
    markers: DataFrame,
    blobs: DataFrame,
    materializer: Materializer = materialize,
) -> DataFrame:
    """Validate segment messages (stage 4) and add processing settings. At most one message per segment gets 'process'.

    Each body is parsed once and then dropped; see :func:`~snapflow.operators.messages.with_bodies`.
    """
    container_key = ["shard_index", "container"]
    parsed = materializer(
        parse_messages(messages, PROCESS).drop(*_SEGMENT_PAYLOAD_COLUMNS)
    )
    configured = with_settings(parsed, settings, *NEEDED_SETTINGS[PROCESS])
    containers = prune_history(parsed, blobs, "container").selectExpr(
        *container_key, "true AS has_container"
    )
    enriched = lookup(
        configured, _distinct(containers, materializer), container_key, "left"
    )
    rejection = f"""CASE WHEN NOT is_valid THEN 'invalid'
                       WHEN schema_version IS NULL OR enabled_process IS NULL THEN 'bad_config'
                       WHEN ({HAS_SHARD}) IS NOT TRUE THEN 'bad_config'
                       WHEN NOT enabled_process THEN 'disabled'
                       WHEN has_container IS NULL THEN 'container_missing' END"""
    completed = prune_history(parsed, markers, "snapshot_id").filter(
        f"marker = '{COMPLETED}'"
    )
    stopped = _distinct(
        completed.filter("segment_index IS NULL").selectExpr(
            "snapshot_id", "true AS is_stopped"
        ),
        materializer,
    )
    segments = summarize(
        union_tables(
            enriched.filter(f"{rejection} IS NULL").selectExpr(
                *SEGMENT_KEY, "message_id"
            ),
            completed,
        ),
        SEGMENT_KEY,
        "min(message_id) AS first_usable",
        "count(done_at) > 0 AS is_done",
    )
    outcome = """CASE WHEN is_stopped THEN 'snapshot_done'
                      WHEN is_done THEN 'segment_done'
                      WHEN message_id > first_usable THEN 'duplicate'
                      ELSE 'process' END"""
    checked = skew_join(
        lookup(enriched, stopped, "snapshot_id", "left"), segments, SEGMENT_KEY, "left"
    ).selectExpr(
        "* EXCEPT (has_container, is_stopped, is_done, first_usable)",
        f"coalesce({rejection}, {outcome}) AS outcome",
    )
    return deduplicate_messages(checked)


def _distinct(df: DataFrame, materializer: Materializer) -> DataFrame:
    """Return distinct rows, materializing them if the input is large.

    Otherwise Spark estimates the result to be as large as the input and never broadcasts it.
    """
    return df.distinct() if has_small_inputs(df) else materializer(df.distinct())
