"""Build the messages that copy a file: staggered batches of block copies, plus one message that awaits completion."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from snapflow.functions.pacing import release_delay
from snapflow.functions.segments import PAGE_SIZE, page_starts, parts_needed
from snapflow.operators.blocks import with_offsets
from snapflow.operators.keyed import lookup, summarize
from snapflow.operators.messages import AWAIT_COPY, BLOCK_COPY, encode_messages
from snapflow.sources.schemas import NOTIFICATIONS

MESSAGE_BYTES = "aggregate(blocks, 0L, (total, block) -> total + block.size)"


def build_block_copy_messages(
    accepted: DataFrame, blocks: DataFrame, now: datetime
) -> DataFrame:
    """Build messages that cover each accepted notification's file exactly once, in listing order.

    Each message holds up to ``blocks_per_message`` byte ranges; each batch of ``batch_limit`` messages shares a delay.
    """
    ranges_expr = "sort_array(collect_list(struct(block_no, block_name, start_offset, size_bytes)))"
    block_groups = summarize(
        with_offsets(blocks, accepted.selectExpr("snapshot_id", "blocks_per_message")),
        ["snapshot_id", "block_no DIV blocks_per_message AS message_no"],
        f"transform({ranges_expr}, r -> struct(r.block_name AS name, r.start_offset, r.size_bytes AS size)) AS blocks",
    )
    files = accepted.selectExpr(
        "snapshot_id",
        "data_uri AS partner_uri",
        "event_ts AS snapshot_ts",
        "resource_type",
        "container",
        "blob_path",
        "correlation_id",
        "batch_limit",
        "copy_spread_s",
        f"{parts_needed.sql('block_count', 'blocks_per_message')} AS message_count",
    )
    # Replicate each file's row per page of messages so that a very large file does not skew the join.
    file_pages = files.selectExpr(
        "*", f"explode({page_starts.sql('message_count')}) AS page"
    )
    paged_groups = block_groups.selectExpr(
        "*", f"message_no DIV {PAGE_SIZE} * {PAGE_SIZE} AS page"
    )
    batch_no = "message_no DIV batch_limit"
    delay_s = release_delay.sql(
        batch_no, parts_needed.sql("message_count", "batch_limit"), "copy_spread_s"
    )
    payloads = lookup(paged_groups, file_pages, ["snapshot_id", "page"])
    return encode_messages(payloads, BLOCK_COPY, now, "message_no", batch_no, delay_s)


def await_messages(accepted: DataFrame, now: datetime) -> DataFrame:
    """Build one await-copy message per accepted notification, containing the notification and expected block count."""
    notification_expr = f"struct({', '.join(NOTIFICATIONS)}) AS notification"
    return encode_messages(
        accepted.selectExpr("*", notification_expr, "block_count AS expected_blocks"),
        AWAIT_COPY,
        now,
    )
