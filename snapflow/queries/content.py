"""Queries over the raw text of snapshot files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapflow.jobs.content import conform_versions, stage_block_bytes
from snapflow.jobs.process_stage import evaluate_segments
from snapflow.jobs.run import Run
from snapflow.jobs.segment_text import index_snapshots, parse_indexed
from snapflow.operators.lines import broken_lines, explode_documents
from snapflow.operators.notifications import get_snapshot_settings
from snapflow.operators.progress import SEGMENT_KEY
from snapflow.plans.segments import compute_segment_extents
from snapflow.queries.defaults import open_store
from snapflow.sources.inputs import Inputs
from snapflow.sources.schemas import DOCUMENT_V3

_IDENTIFYING_FIELDS = {**DOCUMENT_V3, "resource": "STRUCT<id STRING, name STRING>"}


def read_snapshot_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per JSON document with its identifying fields, skipping malformed lines."""
    documents = explode_documents(
        Inputs(spark, data_dir).snapshot_lines, _IDENTIFYING_FIELDS
    )
    return documents.filter("NOT is_broken").selectExpr(
        "line_id",
        "doc_no",
        "snapshot_id",
        "resource_id",
        "home_tenant",
        "resource_home_tenant",
        "is_builtin",
        "resource.id AS nested_id",
        "resource.name AS nested_name",
    )


def quarantine_broken_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine each malformed line with its position in the file so that the publisher can fix it."""
    inputs = Inputs(spark, data_dir)
    return open_store(inputs, output_dir).save(
        "failures/broken_lines", broken_lines(inputs.snapshot_lines)
    )


def split_file_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each file by its type's target segment size and return line and byte counts per segment."""
    inputs = Inputs(spark, data_dir)
    target_sizes = get_snapshot_settings(
        inputs.notifications, inputs.type_settings, "segment_bytes"
    )
    return compute_segment_extents(inputs.snapshot_lines, target_sizes)


def conform_record_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Conform documents of both schema versions into one table. Return one row per document."""
    inputs = Inputs(spark, data_dir)
    store = open_store(inputs, output_dir)
    documents = conform_versions(
        store, inputs.snapshot_lines, inputs.notifications, inputs.type_settings
    )
    return documents.selectExpr(
        "line_id",
        "doc_no",
        "schema_used",
        "resource_id",
        "resource.api_version",
        "resource.zones",
        "array_size(map_keys(resource.tags)) AS tag_count",
        "sort_array(map_keys(additional)) AS additional_keys",
    )


def copy_block_ranges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy each file's listed byte ranges. Return one row per block with the checksum of the written bytes."""
    inputs = Inputs(spark, data_dir)
    return stage_block_bytes(
        open_store(inputs, output_dir), inputs.snapshot_lines, inputs.source_blocks
    )


def index_snapshot_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index any unindexed snapshots. Return one row per chunk of lines with its byte offset in the file."""
    inputs = Inputs(spark, data_dir)
    store = open_store(inputs, output_dir)
    with Run(inputs, store) as run:
        index_snapshots(
            run, run.keep(inputs.snapshot_lines.select("snapshot_id").distinct())
        )
    return store.line_index.read().select(
        "snapshot_id",
        "first_line_id",
        "last_line_id",
        "line_count",
        "start_byte",
        "size_bytes",
        "file_bytes",
    )


def read_open_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Use the line index to read the segments that stage four has yet to process. Return one row per line."""
    inputs = Inputs(spark, data_dir)
    store = open_store(inputs, output_dir, "progress_markers", "stored_blobs")
    with Run(inputs, store) as run:
        open_segments = evaluate_segments(run, inputs.queue_messages).filter(
            "outcome = 'process'"
        )
        lines = parse_indexed(
            run,
            open_segments.select(*SEGMENT_KEY, "total_segments"),
            lambda lines: lines,
        )
        return store.save(
            "open_lines", lines.select(*SEGMENT_KEY, "line_id", "line_text")
        )
