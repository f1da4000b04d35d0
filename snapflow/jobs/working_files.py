"""Commit staged blocks as a single working file, verify it against its source, and process it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from snapflow.functions.rule import quoted
from snapflow.jobs.content import STAGED_BLOCK_FILE, STAGING, stage_block_bytes
from snapflow.jobs.process_stage import process_segments
from snapflow.jobs.run import Run, together
from snapflow.jobs.segment_text import WORKING, parse_working_files, working_file_path
from snapflow.operators.blocks import BLOCK_KEY, with_offsets
from snapflow.operators.checksums import (
    combine_crcs,
    compute_line_crcs,
    compute_source_crcs,
)
from snapflow.operators.guards import SEGMENT_FAILURES
from snapflow.operators.keyed import (
    prune_history,
    lookup,
    prune_by_keys,
    skew_join,
    union_tables,
    summarize,
)
from snapflow.operators.progress import SEGMENT_KEY
from snapflow.sources.byte_ranges import (
    read_contents,
    read_crcs,
    split_ranges,
    to_whole_file_ranges,
    with_file_sizes,
)
from snapflow.sources.folders import ScratchDir
from snapflow.sources.named_files import write_large_files
from snapflow.sources.store import WORKING_FILES, Store

_IS_INTACT = "(file_bytes = source_bytes AND file_crc = source_crc) IS TRUE"


def commit_files(store: Store, lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """Copy, commit and verify the file of each snapshot that has ``lines`` and ``blocks`` but no verified file yet.

    Returns the sizes, CRCs and ``is_intact`` flag of all verified files and of this run's corrupted ones. Corrupted
    files are reported in ``failures/damaged_files`` and copied again on the next run.
    """
    verified = store.working_files
    with ScratchDir(store.spark) as scratch:
        snapshot_ids = blocks.select("snapshot_id").distinct()
        pending_ids = scratch.keep(
            snapshot_ids.join(verified.read(), "snapshot_id", "left_anti")
        )
        lines = prune_by_keys(lines, pending_ids, "snapshot_id")
        blocks = lookup(
            blocks, pending_ids, "snapshot_id", "left_semi", salt_by="block_pos"
        )
        _, source_crcs = together(
            store.spark,
            lambda: concatenate_blocks(store, stage_block_bytes(store, lines, blocks)),
            lambda: scratch.keep(
                compute_source_crcs(scratch.keep(compute_line_crcs(lines))).join(
                    pending_ids, "snapshot_id"
                )
            ),
        )
        source_crcs = source_crcs.withColumnsRenamed(
            {"file_bytes": "source_bytes", "file_crc": "source_crc"}
        )
        comparison = scratch.keep(
            source_crcs.join(
                compute_stored_crcs(store, source_crcs), "snapshot_id", "left"
            ).select(*WORKING_FILES)
        )
        _, corrupted_files = together(
            store.spark,
            lambda: verified.append(comparison.filter(_IS_INTACT)),
            lambda: store.save(
                "failures/damaged_files", comparison.filter(f"NOT {_IS_INTACT}")
            ),
        )
    return (
        verified.read()
        .union(corrupted_files)
        .selectExpr("*", f"{_IS_INTACT} AS is_intact")
    )


def concatenate_blocks(store: Store, staged: DataFrame) -> None:
    """Write each snapshot's working file by concatenating its staged blocks in listing order.

    ``staged`` is the output of :func:`stage_block_bytes`. A duplicate block name resolves to its last block's bytes.
    """
    latest = summarize(
        staged,
        BLOCK_KEY,
        "max(block_pos) AS staged_pos",
        "max_by(copied_bytes, block_pos) AS size_bytes",
    )
    resolved_blocks = skew_join(
        staged.select(*BLOCK_KEY, "block_pos"), latest, BLOCK_KEY
    )
    block_offsets = with_offsets(resolved_blocks, whole="size_bytes").selectExpr(
        "snapshot_id",
        "staged_pos AS block_pos",
        "start_offset",
        "size_bytes AS end_byte",
        "whole_total AS file_bytes",
    )
    location_expr = (
        f"concat({quoted(store.path(STAGING))}, '/', {STAGED_BLOCK_FILE}) AS location"
    )
    ranges = split_ranges(
        block_offsets.selectExpr("*", location_expr, "0L AS start_byte")
    )
    chunks = read_contents(
        ranges, "snapshot_id", "start_offset", "start_byte", "file_bytes"
    ).selectExpr(
        "concat(snapshot_id, '.json') AS path",
        "content",
        "start_offset + start_byte AS start_byte",
        "file_bytes",
    )
    write_large_files(chunks, store.path(WORKING))


def compute_stored_crcs(store: Store, snapshots: DataFrame) -> DataFrame:
    """Compute ``file_bytes`` and ``file_crc`` for each existing working file, reading it in byte ranges."""
    files = with_file_sizes(
        snapshots.selectExpr("snapshot_id", f"{working_file_path(store)} AS location")
    )
    ranges = split_ranges(to_whole_file_ranges(files.filter("file_bytes IS NOT NULL")))
    return combine_crcs(
        read_crcs(ranges, "snapshot_id", "start_byte", "file_bytes"), "snapshot_id"
    )


def verify_files(store: Store) -> DataFrame:
    """Recheck all previously verified files and return ``is_intact`` for each. Missing files are not intact."""
    verified = store.working_files.read().drop("file_bytes", "file_crc")
    comparison = verified.join(
        compute_stored_crcs(store, verified), "snapshot_id", "left"
    )
    return comparison.selectExpr(*WORKING_FILES, f"{_IS_INTACT} AS is_intact")


def commit_and_process(run: Run, messages: DataFrame) -> DataFrame:
    """Run :func:`commit_files`, then run stage four on the intact working files.

    Adds this run's ``new_segments``, ``failed_segments`` and ``published_records`` to each intact file.
    """
    store = run.store
    files = commit_files(store, run.inputs.snapshot_lines, run.inputs.source_blocks)
    ready_messages = lookup(
        messages,
        files.filter("is_intact").select("snapshot_id"),
        "snapshot_id",
        "left_semi",
    )
    evaluated = process_segments(run, ready_messages, parse_working_files)
    completed = evaluated.filter("outcome = 'process'")
    published = prune_history(completed, store.manifest.read(), "snapshot_id").join(
        completed, SEGMENT_KEY, "left_semi"
    )
    metric_exprs = {
        "new_segments": "count_if(outcome = 'process')",
        "failed_segments": f"count_if(outcome IN ({quoted(*SEGMENT_FAILURES)}))",
        "published_records": "sum(record_count)",
    }
    metrics = summarize(
        union_tables(
            evaluated.select("snapshot_id", "outcome"),
            published.select("snapshot_id", "record_count"),
        ),
        "snapshot_id",
        *(f"{expr} AS {name}" for name, expr in metric_exprs.items()),
    )
    report = files.join(metrics, "snapshot_id", "left").selectExpr(
        *files.columns,
        *(
            f"IF(is_intact, coalesce({name}, 0), NULL) AS {name}"
            for name in metric_exprs
        ),
    )
    return store.save("reports/processed_files", report)
