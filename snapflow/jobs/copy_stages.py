"""Stages one to three: plan the copy of a snapshot file, stage its blocks, and commit it.

Each stage consumes its messages and returns them with an ``outcome`` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from snapflow.functions.times import instant
from snapflow.jobs.run import Run
from snapflow.jobs.segment_text import index_snapshots
from snapflow.operators.blocks import (
    build_staged_blocks,
    count_arrivals,
    reassemble_files,
    build_ledger_upserts,
)
from snapflow.operators.dead_letters import describe_notifications
from snapflow.operators.guards import (
    NOT_READY,
    check_await_messages,
    check_copy_messages,
    check_notifications,
)
from snapflow.operators.keyed import prune_history
from snapflow.operators.line_index import get_indexed_files
from snapflow.operators.messages import AWAIT_COPY, BLOCK_COPY, PROCESS
from snapflow.operators.progress import COPY_COMPLETED, COPY_QUEUED, SEGMENTS_QUEUED
from snapflow.plans.copy import await_messages, build_block_copy_messages
from snapflow.plans.segments import segment_messages
from snapflow.sources.schemas import NOTIFICATIONS


def start_copy(run: Run, notifications: DataFrame) -> DataFrame:
    """Stage one: enqueue block copy messages and an await message for each snapshot without a progress marker."""
    store = run.store
    blocks = run.inputs.source_blocks
    checked = check_notifications(
        notifications.selectExpr(*NOTIFICATIONS),
        run.settings,
        store.progress.read(),
        blocks,
    )
    outcomes = describe_notifications(run.keep(checked))
    accepted = outcomes.filter("outcome = 'accepted'")
    if accepted.isEmpty():
        run.set_aside(outcomes)
        return outcomes

    run.together(
        lambda: store.queue(BLOCK_COPY).append(
            build_block_copy_messages(accepted, blocks, run.now)
        ),
        lambda: store.queue(AWAIT_COPY).append(await_messages(accepted, run.now)),
        lambda: store.file_sizes.append(accepted),
        lambda: run.set_aside(outcomes),
    )
    run.mark(accepted, COPY_QUEUED)
    return outcomes


def copy_blocks(run: Run, messages: DataFrame) -> DataFrame:
    """Stage two: upsert the messages' blocks into the staged blocks ledger.

    An append is sufficient because every ledger reader selects the latest row per block.
    """
    ledger, messages = run.store.staged, messages.filter(f"stage = '{BLOCK_COPY}'")
    outcomes = run.keep(
        check_copy_messages(messages, run.settings, run.store.blobs.read(), run.keep)
    )
    to_copy = outcomes.filter("outcome = 'copy'")
    upserts = build_ledger_upserts(
        prune_history(to_copy, ledger.read(), "snapshot_id"),
        build_staged_blocks(to_copy, run.now),
    )
    run.together(
        lambda: ledger.append(upserts), lambda: run.set_aside(outcomes, messages)
    )
    return outcomes


def await_copy(run: Run, messages: DataFrame, by_content: bool = False) -> DataFrame:
    """Stage three: commit fully staged files, register manually copied files, and enqueue their segments.

    By default, a file's length is the sum of its staged block sizes. With ``by_content``, its text is indexed at
    commit time and the length comes from the index. That mode is for files accepted by stage one in the same store.
    """
    store = run.store
    stage_messages = messages.filter(f"stage = '{AWAIT_COPY}'")
    source_blocks = prune_history(
        stage_messages, run.inputs.source_blocks, "snapshot_id"
    )
    staged_blocks = prune_history(stage_messages, store.staged.read(), "snapshot_id")
    staging_stats = count_arrivals(source_blocks, staged_blocks)
    if by_content:
        staging_stats = _measure_file_lengths(run, stage_messages, staging_stats)
    ledgers = (store.progress.read(), store.blobs.read())
    checked = check_await_messages(
        stage_messages, run.settings, *ledgers, staging_stats, not by_content, run.keep
    )
    outcomes = run.keep(checked)
    run.together(
        lambda: _commit_and_queue(
            run,
            outcomes.filter("outcome IN ('commit', 'adopt')"),
            source_blocks,
            staged_blocks,
        ),
        lambda: store.not_ready.append(outcomes.filter(f"outcome = '{NOT_READY}'")),
        lambda: run.set_aside(outcomes),
    )
    return outcomes


def _measure_file_lengths(
    run: Run, messages: DataFrame, staging_stats: DataFrame
) -> DataFrame:
    """Index only the files that are ready to commit, and read their lengths from the index."""
    queued = prune_history(messages, run.store.progress.read(), "snapshot_id").filter(
        f"marker = '{SEGMENTS_QUEUED}'"
    )
    unqueued = staging_stats.join(messages, "snapshot_id", "left_semi").join(
        queued, "snapshot_id", "left_anti"
    )
    fully_staged = run.keep(
        unqueued.filter(
            "listed_blocks > 0 AND staged_names >= listed_blocks AND missing_blocks = 0"
        )
    )
    return fully_staged.join(
        get_indexed_files(index_snapshots(run, fully_staged)), "snapshot_id", "left"
    ).selectExpr(
        "snapshot_id",
        "staged_names",
        "missing_blocks",
        "coalesce(file_bytes, 0) AS staged_bytes",
    )


def _commit_and_queue(
    run: Run, ready_files: DataFrame, source_blocks: DataFrame, staged_blocks: DataFrame
) -> None:
    if ready_files.isEmpty():
        return
    store = run.store
    to_commit = ready_files.filter("outcome = 'commit'")

    def commit_files() -> None:
        store.committed_blocks.append(
            reassemble_files(
                source_blocks, staged_blocks, to_commit.select("snapshot_id")
            )
        )
        copied_blobs = to_commit.filter(
            "container IS NOT NULL AND blob_path IS NOT NULL"
        ).selectExpr(
            "*",
            "'copy' AS blob_kind",
            "file_bytes AS size_bytes",
            f"{instant(run.now)} AS modified_at",
        )
        store.blobs.append(copied_blobs)

    run.together(
        commit_files,
        lambda: store.committed_files.append(
            ready_files.selectExpr("*", "outcome = 'commit' AS newly_committed")
        ),
    )
    # Read the segment and partition counts from the store, where the first write wins, so that a rerun with different
    # settings cannot enqueue segments that overlap those of the interrupted run.
    split_cols = ("total_segments", "partition_count")
    committed = prune_history(ready_files, store.committed_files.read(), "snapshot_id")
    files = ready_files.drop(*split_cols).join(
        committed.selectExpr("snapshot_id", *split_cols), "snapshot_id"
    )
    run.together(
        lambda: store.queue(PROCESS).append(
            segment_messages(files, run.now, run.options.segment_ttl_s)
        ),
        lambda: run.mark(ready_files, COPY_COMPLETED),
    )
    run.mark(ready_files, SEGMENTS_QUEUED)
