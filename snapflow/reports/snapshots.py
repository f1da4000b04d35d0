"""Health reports for snapshots and the feeds that publish them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from snapflow.functions.times import micros_between
from snapflow.operators.blocks import file_sizes
from snapflow.operators.keyed import lookup, union_tables, summarize
from snapflow.operators.messages import deduplicate_messages
from snapflow.operators.notifications import get_first_notifications, with_location
from snapflow.operators.ordered import with_previous, with_running_totals
from snapflow.operators.progress import (
    COMPLETED,
    COPY_COMPLETED,
    COPY_QUEUED,
    MARKER_KEY,
    SEGMENTS_QUEUED,
)
from snapflow.operators.settings import with_settings
from snapflow.sources.folders import checkpoint

# A gap between snapshots or a size change beyond this factor is flagged as an anomaly.
ANOMALY_FACTOR = 2


def announced_file_sizes(
    notifications: DataFrame, blocks: DataFrame, settings: DataFrame
) -> DataFrame:
    """Return the snapshot name, block count and size in bytes of each file referenced by a notification."""
    notified = get_first_notifications(notifications, "resource_type", "event_ts")
    named = with_settings(notified, settings, "snapshot_name").selectExpr(
        "snapshot_id", "snapshot_name", "event_ts"
    )
    return named.join(file_sizes(blocks), "snapshot_id", "left").fillna(
        0, ["block_count", "file_bytes"]
    )


def stage_latencies(notifications: DataFrame, markers: DataFrame) -> DataFrame:
    """Return each snapshot's arrival, planning, copy, processing and total latency in microseconds."""
    is_segment_done = f"marker = '{COMPLETED}' AND segment_index IS NOT NULL"
    times = summarize(
        summarize(markers, MARKER_KEY, "min(done_at) AS done_at"),
        "snapshot_id",
        *(
            f"min(done_at) FILTER (WHERE marker = '{marker}') AS {marker}"
            for marker in (COPY_QUEUED, COPY_COMPLETED, SEGMENTS_QUEUED)
        ),
        f"max(done_at) FILTER (WHERE {is_segment_done}) AS last_segment",
        f"count_if({is_segment_done}) AS done_segments",
    )
    intervals = {
        "arrival_us": ("event_ts", "received_ts"),
        "plan_us": ("received_ts", COPY_QUEUED),
        "copy_us": (COPY_QUEUED, COPY_COMPLETED),
        "process_us": (SEGMENTS_QUEUED, "last_segment"),
        "total_us": ("event_ts", "last_segment"),
    }
    timeline = get_first_notifications(notifications, "event_ts", "received_ts").join(
        times, "snapshot_id", "left"
    )
    return timeline.selectExpr(
        "snapshot_id",
        *(
            f"{micros_between.sql(*bounds)} AS {name}"
            for name, bounds in intervals.items()
        ),
        "coalesce(done_segments, 0) AS done_segments",
    )


def feed_health(notifications: DataFrame, blocks: DataFrame) -> DataFrame:
    """Flag snapshots that follow an unusually long gap for their feed, and classify each snapshot's size change."""
    notified = get_first_notifications(
        notifications, "resource_id AS feed", "event_ts"
    ).filter("feed IS NOT NULL")
    sizes = notified.join(file_sizes(blocks), "snapshot_id", "left").fillna(
        0, ["file_bytes"]
    )
    snapshots = checkpoint(
        with_previous(
            sizes, "feed", "event_ts", "snapshot_id", "file_bytes"
        ).selectExpr(
            "snapshot_id",
            "feed",
            "file_bytes",
            f"{micros_between.sql('previous.event_ts', 'event_ts')} AS gap_us",
            "try_divide(file_bytes, previous.file_bytes) AS size_ratio",
        )
    )
    gap_counts = summarize(
        snapshots.filter("gap_us IS NOT NULL"), ["feed", "gap_us"], "count(*) AS times"
    )
    ranked = with_running_totals(gap_counts, "feed", "gap_us", {"gaps": "times"})
    median_rows = ranked.filter(
        "(gaps_total + 1) DIV 2 BETWEEN gaps_before + 1 AND gaps_before + times"
    )
    medians = median_rows.selectExpr("feed", "gap_us AS median_us")
    size_flag = f"""CASE WHEN size_ratio IS NULL THEN 'unknown'
                         WHEN size_ratio * {ANOMALY_FACTOR} < 1 THEN 'shrunk'
                         WHEN size_ratio > {ANOMALY_FACTOR} THEN 'grown'
                         ELSE 'steady' END AS size_flag"""
    return lookup(snapshots, medians, "feed", "left", salt_by="snapshot_id").selectExpr(
        "* EXCEPT (median_us, size_ratio)",
        f"(gap_us > {ANOMALY_FACTOR} * median_us) IS TRUE AS after_pause",
        "size_ratio",
        size_flag,
    )


def find_folder_collisions(notifications: DataFrame, settings: DataFrame) -> DataFrame:
    """Return working folders shared by multiple snapshots, with the first to arrive and those it would shadow."""
    keys = ["shard_index", "container", "folder"]
    located = with_location(
        with_settings(notifications, settings, "snapshot_name", "shard_index")
    ).dropna(subset=keys)
    snapshot_folders = summarize(
        deduplicate_messages(located),
        [*keys, "snapshot_id"],
        "count(*) AS message_count",
        "min(struct(received_ts, message_id)) AS arrival",
    )
    folders = summarize(
        snapshot_folders,
        keys,
        "count(*) AS snapshot_count",
        "sum(message_count) AS message_count",
        "min_by(snapshot_id, arrival) AS first_snapshot_id",
        "sort_array(collect_list(snapshot_id)) AS snapshot_ids",
    )
    return folders.filter("snapshot_count > 1").selectExpr(
        "* EXCEPT (snapshot_ids)",
        "array_remove(snapshot_ids, first_snapshot_id) AS hidden_snapshot_ids",
    )


def service_status(
    markers: DataFrame, published: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Return each snapshot's furthest stage, published file and record counts, and failed and waiting message counts.

    ``attempts`` holds the service's delivery attempts, each with the ``snapshot_id`` of its message.
    """
    last_outcomes = summarize(
        attempts, ["snapshot_id", "message_id"], "max_by(outcome, attempt) AS outcome"
    )
    files = published.selectExpr("snapshot_id", "record_count")
    combined = union_tables(
        markers.selectExpr(*MARKER_KEY).distinct(), files, last_outcomes
    )
    reached = f"""CASE WHEN bool_or(marker = '{COMPLETED}' AND segment_index IS NULL) THEN 'stopped'
                       WHEN bool_or(marker = '{SEGMENTS_QUEUED}') THEN '{SEGMENTS_QUEUED}'
                       WHEN bool_or(marker = '{COPY_COMPLETED}') THEN '{COPY_COMPLETED}'
                       WHEN bool_or(marker = '{COPY_QUEUED}') THEN '{COPY_QUEUED}'
                       ELSE 'announced' END AS reached"""
    return summarize(
        combined,
        "snapshot_id",
        reached,
        f"count_if(marker = '{COMPLETED}' AND segment_index IS NOT NULL) AS done_segments",
        "count(record_count) AS published_files",
        "coalesce(sum(record_count), 0) AS published_records",
        "count_if(outcome = 'not_ready') AS waiting_messages",
        "count_if(outcome = 'error') AS failed_messages",
    )
