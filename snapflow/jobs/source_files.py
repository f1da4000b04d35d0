"""Run stage four directly on publisher files, whose documents may span lines or lack newline delimiters.

The text is never copied. A file is scanned in full only for indexing, the first time it has a pending segment. After
that, a segment reads only its own bytes, the rest of its last document, and the gap from the preceding index mark to
each of its ranges.

Each index is tied to one file version, identified by path, size and modification time. A redelivered file therefore
gets a new index, and existing indexes never need to be updated or deleted.
"""

from __future__ import annotations

import time
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from snapflow.functions.rule import quoted
from snapflow.jobs.process_stage import evaluate_segments, publish_segments
from snapflow.jobs.run import Run
from snapflow.jobs.segment_text import Parser, with_byte_bounds
from snapflow.operators.keyed import (
    get_first_per_group,
    prune_history,
    lookup,
    union_tables,
    summarize,
)
from snapflow.operators.progress import COMPLETED, SEGMENT_KEY
from snapflow.sources import folders
from snapflow.sources.byte_ranges import RANGE_BYTES, split_ranges, with_file_metadata
from snapflow.sources.document_files import read_documents
from snapflow.sources.document_marks import (
    INDEX_INTERVAL_BYTES,
    build_document_index,
    read_range_documents,
)
from snapflow.sources.store import FILE_VERSION, Store

_VERSION = list(FILE_VERSION)


@dataclass(frozen=True)
class SourceFiles:
    """The ``SNAPSHOT_ID.json`` files under ``root``. ``mark_bytes`` and ``range_bytes`` do not affect the output."""

    root: str
    mark_bytes: int = INDEX_INTERVAL_BYTES
    range_bytes: int = RANGE_BYTES

    def process(self, run: Run, messages: DataFrame) -> DataFrame:
        """Process each segment not yet marked complete, and return the messages with their ``outcome``.

        A document belongs to the segment it starts in. Document boundaries are unknown after a file's first parse
        error, so that segment and all later ones fail as 'broken_line', while earlier ones are published.
        Segments of a missing file stay pending with the outcome 'file_missing'.

        Segments from different file versions are incompatible. If a partially published file changes, the segments
        this job has completed are reopened and are replaced the next time their messages are passed in.
        """
        evaluated, files = self._decide(run, messages)
        outcome_expr = "IF(outcome = 'process' AND file_bytes IS NULL, 'file_missing', outcome) AS outcome"
        with_sizes = lookup(
            evaluated, files.select("snapshot_id", "file_bytes"), "snapshot_id", "left"
        )
        validated = with_sizes.selectExpr(
            "* EXCEPT (outcome, file_bytes)", outcome_expr
        )
        evaluated = publish_segments(run, validated, source=partial(self._parse, files))
        completed = evaluated.filter("outcome = 'process'").select(*SEGMENT_KEY)
        origins = lookup(completed, files, "snapshot_id").selectExpr(
            "*", f"{time.time_ns()} AS entered_ns"
        )
        run.store.segment_origins.append(origins)
        run.mark(completed, COMPLETED)
        return evaluated

    def parse(self, run: Run, segments: DataFrame, parse: Parser) -> DataFrame:
        """Parse segments from the source files. Implements :data:`~snapflow.jobs.segment_text.TextSource`.

        A segment that ends after a parse error, or whose file is missing, is not read and yields one malformed line.
        """
        return self._parse(run.keep(self._versions(segments)), run, segments, parse)

    def _decide(self, run: Run, messages: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return guard outcomes, treating stale segments as pending, and the current files of incomplete snapshots."""
        store = run.store
        evaluated = evaluate_segments(run, messages)
        origins = get_first_per_group(
            prune_history(evaluated, store.segment_origins.read(), "snapshot_id"),
            SEGMENT_KEY,
            "-entered_ns",
        )
        mixed_versions = summarize(
            origins, "snapshot_id", "min(version) != max(version) AS is_mixed"
        ).filter("is_mixed")
        files = run.keep(
            self._versions(
                union_tables(evaluated.filter("outcome = 'process'"), mixed_versions)
            )
        )
        current_versions = files.filter("file_bytes IS NOT NULL").selectExpr(
            "snapshot_id", "version AS present_version"
        )
        stale = lookup(
            origins,
            current_versions,
            "snapshot_id",
            "left_semi",
            where="version != present_version",
        )
        if not stale.isEmpty():
            markers = store.progress.read().join(
                run.keep(stale), SEGMENT_KEY, "left_anti"
            )
            evaluated = evaluate_segments(run, messages, markers)
        return evaluated, files

    def _parse(
        self, files: DataFrame, run: Run, segments: DataFrame, parse: Parser
    ) -> DataFrame:
        files = self._indexed(
            run, files.join(segments.select("snapshot_id").distinct(), "snapshot_id")
        )
        is_unreadable = "file_bytes IS NULL OR (broken_from < end_byte AND start_byte < end_byte) IS TRUE"
        with_bounds = with_byte_bounds(lookup(segments, files, "snapshot_id"))
        ranges = split_ranges(
            with_bounds.filter(f"NOT ({is_unreadable})"), self.range_bytes
        )
        # Deduplicate, since jobs indexing the same version concurrently write identical rows.
        marks = prune_history(
            files, run.store.document_marks.read(), "snapshot_id"
        ).distinct()
        lines = read_range_documents(
            ranges, marks, _VERSION, *segments.columns, mark_bytes=self.mark_bytes
        )
        unreadable = with_bounds.filter(is_unreadable).selectExpr(
            *segments.columns, "coalesce(broken_from, 0) AS line_id"
        )
        parsed = run.keep(
            parse(union_tables(lines, unreadable).fillna("?", "line_text"))
        )
        if not self._versions(files).join(files, _VERSION, "left_anti").isEmpty():
            raise RuntimeError(
                "The files of these snapshots changed while they were read"
            )
        return parsed

    def _versions(self, snapshots: DataFrame) -> DataFrame:
        root = quoted(folders.qualify_path(snapshots.sparkSession, self.root))
        files = snapshots.selectExpr(
            "snapshot_id", f"concat({root}, '/', snapshot_id, '.json') AS location"
        ).distinct()
        version_expr = f"xxhash64(location, file_bytes, modified_ns, {self.mark_bytes}L) AS version"
        return with_file_metadata(files).selectExpr(
            "* EXCEPT (modified_ns)", version_expr
        )

    def _indexed(self, run: Run, files: DataFrame) -> DataFrame:
        """Index files as needed; add the first parse error offset, ``broken_from``, and the ``document_count`` before it."""

        def read_indexed_files() -> DataFrame:
            return prune_history(files, run.store.source_files.read(), "snapshot_id")

        unindexed = files.filter("file_bytes IS NOT NULL").join(
            read_indexed_files(), _VERSION, "left_anti"
        )
        if not unindexed.isEmpty():
            self._index_anew(run.store, run.keep(unindexed))
        return run.keep(files.join(read_indexed_files().distinct(), _VERSION, "left"))

    def _index_anew(self, store: Store, files: DataFrame) -> None:
        """Index the files. Marks are written before a file is registered, so an interrupted run is safe to retry."""
        with folders.ScratchDir(store.spark) as scratch:
            documents = read_documents(files, scratch, {}, self.range_bytes)
            store.document_marks.append(
                build_document_index(
                    documents.filter("NOT is_broken"), _VERSION, self.mark_bytes
                )
            )
            aggs = (
                "count_if(NOT is_broken) AS document_count",
                "min(IF(is_broken, start_byte, NULL)) AS broken_from",
            )
            store.source_files.append(
                summarize(union_tables(files, documents), _VERSION, *aggs)
            )
