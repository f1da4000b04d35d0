"""Stage four: convert segments of snapshot text into partition files and publish their notifications.

All segments are processed in a single query plan, and their text is parsed once. A segment without a completion marker
is reprocessed as a new version (``edition``) with the same file names. Its writes happen in this order:

1. Any previous version is withdrawn, so no notification references the files about to be overwritten.
2. The files are written, along with the segment counts that let later runs detect this version.
3. The manifest and the notifications are published as the same rows in a single append.
4. The completion marker is set.

As a result, every active notification matches its file, wherever a run is interrupted and whatever the next run's settings.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from snapflow.functions.naming import partition_file, safe_folder_name, sidecar_file
from snapflow.functions.rule import quoted
from snapflow.functions.times import instant
from snapflow.jobs.run import Run
from snapflow.jobs.segment_text import TextSource, parse_indexed
from snapflow.operators.guards import check_segment_messages
from snapflow.operators.keyed import (
    get_first_per_group,
    prune_history,
    lookup,
    union_tables,
    summarize,
)
from snapflow.operators.lines import explode_versioned_documents
from snapflow.operators.messages import PROCESS, parse_messages, with_bodies
from snapflow.operators.progress import COMPLETED, SEGMENT_KEY
from snapflow.operators.records import (
    count_dispositions,
    get_first_invalid_records,
    repair_ids,
    with_document_text,
    with_disposition,
)
from snapflow.operators.retention import CONTAINER_KEY
from snapflow.plans.release import (
    derive_notifications,
    build_sidecars,
    with_group_no,
    with_release_delay,
)
from snapflow.sources.file_sink import publish_files, warm_up_sink
from snapflow.sources.folders import ScratchDir
from snapflow.sources.named_files import list_files, read_lines, write_files
from snapflow.sources.store import (
    SEGMENT_VERSION,
    FILE_KEY_SCHEMA,
    FILE_METADATA,
    Store,
)

FILES = "files"

_BLOB = [*CONTAINER_KEY, "blob_path"]


def process_segments(
    run: Run, messages: DataFrame, source: TextSource = parse_indexed
) -> DataFrame:
    """Process each segment without a completion marker, and return the messages with their ``outcome`` but no body."""
    messages = messages.filter(f"stage = '{PROCESS}'")
    outcomes = publish_segments(
        run, _validate_messages(run, messages), source=source, messages=messages
    )
    run.mark(outcomes.filter("outcome = 'process'"), COMPLETED)
    return outcomes


def evaluate_segments(
    run: Run, messages: DataFrame, markers: DataFrame | None = None
) -> DataFrame:
    """Validate segment messages against ``markers`` (the store's by default) without reading segment data."""
    messages = messages.filter(f"stage = '{PROCESS}'")
    return run.keep(with_bodies(_validate_messages(run, messages, markers), messages))


def broken_segments(documents: DataFrame) -> DataFrame:
    """Return the ``message_id`` and ``failure`` of each segment that contains a malformed line."""
    return (
        documents.filter("is_broken")
        .selectExpr("message_id", "'broken_line' AS failure")
        .distinct()
    )


def publish_segments(
    run: Run,
    outcomes: DataFrame,
    output_dir_expr: str = quoted(FILES),
    source: TextSource = parse_indexed,
    failures: Callable[[DataFrame], DataFrame] = broken_segments,
    messages: DataFrame | None = None,
) -> DataFrame:
    """Write files, notifications and reports for segments whose outcome is 'process'. Does not set their markers.

    Returns ``outcomes`` with each failed segment's outcome set to the failure reason. ``output_dir_expr`` is the SQL for
    a segment's output directory within the store. ``failures`` identifies failed segments from the parsed documents.
    ``messages`` supplies the bodies if ``outcomes`` lacks them; they are fetched only for segments that fail or produce files.
    """
    messages = outcomes if messages is None else messages
    to_process = outcomes.filter("outcome = 'process' AND process_spread_s > 0")
    invalid_spread_expr = "outcome = 'process' AND (process_spread_s > 0) IS NOT TRUE"
    outcomes = outcomes.selectExpr(
        "* EXCEPT (outcome)",
        f"IF({invalid_spread_expr}, 'bad_spread', outcome) AS outcome",
    )
    if to_process.isEmpty():
        run.set_aside(outcomes, messages)
        return outcomes

    required_cols = (
        "total_segments",
        "message_id",
        "enqueued_at",
        "type_key",
        "partition_count",
        "schema_version",
    )
    documents, _ = run.together(
        lambda: source(
            run,
            to_process.select(*SEGMENT_KEY, *required_cols),
            partial(_classify_documents, run.settings),
        ),
        lambda: warm_up_sink(run.store.spark, run.store.root),
    )
    failed_segments = run.keep(failures(documents))
    unchanged_outcomes = lookup(outcomes, failed_segments, "message_id", "left_anti")
    valid_segments = unchanged_outcomes.filter("outcome = 'process'").selectExpr(
        "*", f"{time.time_ns()} AS edition"
    )

    def quarantine_failures() -> DataFrame:
        failed_outcomes = lookup(
            outcomes.drop("outcome"), failed_segments, "message_id"
        ).withColumnRenamed("failure", "outcome")
        final_outcomes = unchanged_outcomes.unionByName(run.keep(failed_outcomes))
        run.set_aside(final_outcomes, messages)
        return final_outcomes

    return run.together(
        lambda: _publish(run, documents, valid_segments, messages, output_dir_expr),
        quarantine_failures,
    )[1]


def audit_segments(store: Store) -> DataFrame:
    """Scan storage and count each segment's files, documents, and files with an active notification."""
    root = store.path(FILES)
    lines = read_lines(
        list_files(store.spark, root).filter(r"path RLIKE r'/data_\d+\.json\z'"), "path"
    )
    document_counts = summarize(
        lines, "path", "count(line_no) AS documents"
    ).selectExpr(
        rf"bigint(regexp_extract(substring(path, {len(root)}), r'/snapshot=(-?\d+)/', 1)) AS snapshot_id",
        r"int(regexp_extract(path, r'_(\d+)\.json\z', 1)) AS segment_index",
        "documents",
    )
    return summarize(
        union_tables(
            document_counts, store.published.read().selectExpr(*SEGMENT_KEY, "data_uri")
        ),
        SEGMENT_KEY,
        "count(documents) AS file_count",
        "coalesce(sum(documents), 0) AS record_count",
        "count(DISTINCT data_uri) AS notified_files",
    )


def get_publication_changes(store: Store) -> DataFrame:
    """Compare the latest withdrawn version of every file ever published with its active version.

    ``publish_action`` is 'added', 'withdrawn' or 'replaced', and ``old_records`` is the previous record count. The
    current count is reported from three sources: the notification, the manifest, and the file itself. A withdrawn file
    has no active notification, but remains in the store and its blob listing until its container expires.
    """
    withdrawn = store.published.entries.read().join(
        store.withdrawn.read(), list(SEGMENT_VERSION), "left_semi"
    )
    active = store.published.read()
    combined = union_tables(
        withdrawn.selectExpr(*FILE_KEY_SCHEMA, "struct(edition, record_count) AS old"),
        active.selectExpr(
            *FILE_KEY_SCHEMA, "record_count AS announced_records", "delay_s"
        ),
        store.manifest.read().selectExpr(
            *FILE_KEY_SCHEMA, "record_count AS manifest_records"
        ),
        read_lines(active.select(*FILE_KEY_SCHEMA, "data_uri"), "data_uri").select(
            *FILE_KEY_SCHEMA, "line_no"
        ),
    )
    is_active_expr = "count(announced_records) > 0"
    return summarize(
        combined,
        list(FILE_KEY_SCHEMA),
        f"IF({is_active_expr}, IF(count(old) > 0, 'replaced', 'added'), 'withdrawn') AS publish_action",
        "coalesce(max(old).record_count, 0) AS old_records",
        "count(announced_records) AS notification_count",
        *(
            f"max({name}) AS {name}"
            for name in ("announced_records", "delay_s", "manifest_records")
        ),
        f"IF({is_active_expr}, count(line_no), NULL) AS stored_records",
    )


def get_segment_stats(store: Store) -> DataFrame:
    """Return the document counts of each processed segment, with its first ``invalid_ids`` in source order."""
    return store.segment_counts.read().drop("edition")


def _validate_messages(
    run: Run, messages: DataFrame, markers: DataFrame | None = None
) -> DataFrame:
    markers = run.store.progress.read() if markers is None else markers
    return run.keep(
        check_segment_messages(
            messages, run.settings, markers, run.store.blobs.read(), run.keep
        )
    )


def _classify_documents(settings: DataFrame, lines: DataFrame) -> DataFrame:
    """Explode lines into one narrow row per document, with its disposition and, if ingested, its output text."""
    documents = with_disposition(explode_versioned_documents(lines), settings)
    return with_document_text(
        repair_ids(documents, only="fate = 'ingested'")
    ).selectExpr(
        "message_id",
        "line_id",
        "doc_no",
        "is_broken",
        "fate",
        "partition_id",
        "scope_type",
        "resource_id",
        "IF(fate = 'ingested', content, NULL) AS content",
    )


def _publish(
    run: Run,
    documents: DataFrame,
    segments: DataFrame,
    messages: DataFrame,
    output_dir_expr: str,
) -> None:
    store = run.store
    previous_versions = prune_history(
        segments, store.segment_counts.read(), "snapshot_id"
    ).join(segments, SEGMENT_KEY, "left_semi")
    store.withdrawn.append(
        previous_versions.selectExpr(
            *SEGMENT_VERSION, f"{instant(run.now)} AS withdrawn_at"
        )
    )
    files, _ = run.together(
        lambda: _write_partitions(run, documents, segments, messages, output_dir_expr),
        lambda: store.segment_counts.append(
            _compute_segment_stats(documents, segments)
        ),
    )
    blobs = files.selectExpr("*", "'partition' AS blob_kind")
    if run.options.sidecars:
        sidecars = build_sidecars(files, run.options.sidecars)
        write_files(sidecars, store.root).write.save(format="noop", mode="append")
        listing_exprs = (
            f"{sidecar_file.sql('blob_path')} AS blob_path",
            "bigint(octet_length(content)) AS size_bytes",
        )
        blobs = union_tables(
            blobs,
            sidecars.selectExpr(
                *CONTAINER_KEY, "snapshot_id", *listing_exprs, "'sidecar' AS blob_kind"
            ),
        )
    # Deduplicate by blob key: snapshots that map to the same working store directory share its listing entries.
    blobs = get_first_per_group(
        blobs.selectExpr(*_BLOB, "snapshot_id", "blob_kind", "size_bytes"),
        _BLOB,
        "snapshot_id",
    )
    run.together(
        lambda: store.published.append(
            derive_notifications(files, run.now, *FILE_METADATA)
        ),
        lambda: store.blobs.upsert(
            blobs.selectExpr("*", f"{instant(run.now)} AS modified_at"), _BLOB
        ),
    )


def _write_partitions(
    run: Run,
    documents: DataFrame,
    segments: DataFrame,
    messages: DataFrame,
    output_dir_expr: str,
) -> DataFrame:
    """Write the ingested documents to partition files, and return the metadata committed for each file."""
    root = run.store.root
    ingested = documents.filter("fate = 'ingested'")
    segments = run.keep(
        lookup(
            segments,
            run.keep(ingested.select("message_id").distinct()),
            "message_id",
            "left_semi",
        )
    )
    safe_dir_exprs = ", ".join(
        safe_folder_name.sql(name, quoted(root)) for name in ("container", "folder")
    )
    segment_dirs = segments.selectExpr(
        "message_id",
        "segment_index",
        f"concat_ws('/', {output_dir_expr}, 'snapshot=' || snapshot_id, {safe_dir_exprs}) AS home",
    )
    file_name_expr = partition_file.sql("partition_id", "scope_type", "segment_index")
    records = lookup(ingested, segment_dirs, "message_id").selectExpr(
        "*",
        f"concat(home, '/', {file_name_expr}) AS path",
        "struct(message_id, partition_id, scope_type, resource_id) AS label",
    )
    parsed_messages = parse_messages(
        with_bodies(segments.select("message_id", "stage"), messages), PROCESS
    )
    segment_metadata = segments.select(
        "message_id", *SEGMENT_VERSION, *CONTAINER_KEY, "folder", "process_spread_s"
    ).join(parsed_messages.select("message_id", "notification"), "message_id")
    with ScratchDir(run.store.spark, root) as scratch:
        written_files = publish_files(
            records, root, ["line_id", "doc_no"], scratch.folder
        ).selectExpr(
            "*",
            "first.*",
            "first.resource_id AS first_resource_id",
            "last.resource_id AS last_resource_id",
        )
        return run.keep(
            with_release_delay(
                with_group_no(written_files, "message_id").join(
                    segment_metadata, "message_id"
                )
            ).selectExpr(
                "*",
                "message_id AS source_message_id",
                f"concat_ws('/', {safe_dir_exprs}, {file_name_expr}) AS file_path",
                f"concat_ws('/', folder, {file_name_expr}) AS blob_path",
                f"concat({quoted(root)}, '/', path) AS data_uri",
            )
        )


def _compute_segment_stats(documents: DataFrame, segments: DataFrame) -> DataFrame:
    invalid_samples = summarize(
        get_first_invalid_records(documents, "message_id", ["line_id", "doc_no"]),
        "message_id",
        "sort_array(collect_list(struct(sample_no, resource_id))).resource_id AS sample",
    )
    segment_metadata = segments.selectExpr(
        "message_id", *SEGMENT_VERSION, "type_key AS resource_type"
    )
    counts = segment_metadata.join(
        count_dispositions(documents, "message_id"), "message_id", "left"
    ).fillna(0)
    return counts.join(invalid_samples, "message_id", "left").selectExpr(
        "*", "coalesce(sample, array()) AS invalid_ids"
    )
