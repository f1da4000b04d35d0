"""A sparse index for random access into files of concatenated JSON documents.

A reader cannot tell whether an arbitrary byte lies inside a document. The index therefore defines seek points (marks)
at a fixed byte interval and stores the end offset of the document that spans each mark. Marks between documents need
no entry. A byte range locates its documents from the preceding mark, using an equi-join that has no hot key and does
not shuffle the document text.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from snapflow.operators.keyed import Keys, to_key_list, lookup
from snapflow.operators.ordered import repeat_numbered
from snapflow.sources.byte_ranges import map_ranges
from snapflow.sources.json_scan import documents_starting_in

# The interval between marks, which bounds the extra bytes read before the start of a range.
INDEX_INTERVAL_BYTES = 2**18


def build_document_index(
    documents: DataFrame, file_keys: Keys, mark_bytes: int = INDEX_INTERVAL_BYTES
) -> DataFrame:
    """Return one row per file and ``mark_no`` inside a document, with that document's end offset as ``resume_at``.

    ``documents`` must have ``start_byte`` and ``size_bytes``. Only documents that span a mark are shuffled.
    """
    spans = documents.selectExpr(
        *to_key_list(file_keys),
        f"start_byte DIV {mark_bytes} + 1 AS first_mark",
        "start_byte + size_bytes AS resume_at",
    )
    marks = repeat_numbered(
        spans, f"(resume_at - 1) DIV {mark_bytes} - first_mark + 1", "step", "resume_at"
    )
    return marks.selectExpr(
        *to_key_list(file_keys), "first_mark + step AS mark_no", "resume_at"
    )


def read_range_documents(
    ranges: DataFrame,
    index: DataFrame,
    file_keys: Keys,
    *keep_cols: str,
    mark_bytes: int = INDEX_INTERVAL_BYTES,
) -> DataFrame:
    """Read each document that starts in a range as single-line ``line_text``, with its byte offset as ``line_id``.

    Newlines, which can only occur between tokens, are replaced by spaces. ``index`` must come from
    :func:`build_document_index` with the same ``mark_bytes``, and no range may extend past the indexed documents.
    """
    keyed_ranges = ranges.selectExpr("*", f"start_byte DIV {mark_bytes} AS mark_no")
    scans = lookup(
        keyed_ranges, index, [*to_key_list(file_keys), "mark_no"], "left"
    ).selectExpr(
        *keep_cols,
        "location",
        "start_byte AS wanted_from",
        f"coalesce(resume_at, mark_no * {mark_bytes}) AS start_byte",
        "end_byte",
        "false AS in_string",
        "0 AS depth",
    )
    non_empty = scans.filter("greatest(start_byte, wanted_from) < end_byte")
    output_types = {"doc_start": pa.int64(), "text": pa.binary()}
    documents = map_ranges(
        non_empty, documents_starting_in, output_types, *keep_cols, "wanted_from"
    ).filter("doc_start >= wanted_from")
    return documents.selectExpr(
        *keep_cols,
        "doc_start AS line_id",
        r"replace(string(text), '\n', ' ') AS line_text",
    )
