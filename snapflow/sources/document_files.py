"""Read files of concatenated JSON documents in any layout, whether multiline or without any newlines.

These files have no safe split points, so they are read in two passes over byte ranges of any size:

1. Each range reports whether it toggles the in-string state, and its nesting depth change for either initial state.
2. Two running totals over these summaries give the state and depth at the first byte of each range.
3. Each range extracts the documents that start in it, reading past its end to finish the last, and Spark parses them.

The result matches that of a sequential parser that stops at the first error.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from snapflow.operators.keyed import lookup, summarize
from snapflow.operators.lines import explode_documents
from snapflow.operators.ordered import with_running_totals
from snapflow.sources.byte_ranges import (
    RANGE_BYTES,
    map_ranges,
    split_ranges,
    to_whole_file_ranges,
)
from snapflow.sources.folders import ScratchDir
from snapflow.sources.json_scan import documents_starting_in, summarize_range
from snapflow.sources.schemas import DOCUMENT_V5, Schema

_RANGE_KEY = ["location", "range_no"]

# Range numbers are contiguous, so one level of bucketing is enough for any file.
_RANGE_PIECE_BITS = (16,)


def read_documents(
    files: DataFrame,
    scratch: ScratchDir,
    fields: Schema = DOCUMENT_V5,
    range_bytes: int = RANGE_BYTES,
    keep_text: bool = False,
) -> DataFrame:
    """Return one row per top-level JSON object in ``files``, which must have ``file_bytes`` and a unique ``location``.

    Each row has the file's columns, a zero-based ``doc_no``, the document's ``start_byte`` and ``size_bytes``, and the
    parsed ``fields``. ``keep_text`` adds the raw text as ``one_line``, with newlines replaced by spaces. A byte order
    mark at byte 0 is skipped. From the first text that is neither whitespace nor a strictly valid object, the rest of
    the file becomes one final row with null fields and ``is_broken`` set to true. An empty file yields no rows.

    Documents are shuffled only if there are too many ranges to broadcast. The result is valid only until ``scratch``
    is cleaned up.
    """
    ranges = _with_initial_scan_states(
        split_ranges(
            to_whole_file_ranges(files.select("location", "file_bytes")), range_bytes
        ),
        scratch,
    )
    output_types = {"doc_start": pa.int64(), "item_no": pa.int64(), "text": pa.binary()}
    raw_documents = map_ranges(ranges, documents_starting_in, output_types, *_RANGE_KEY)
    documents = scratch.keep(_parse_documents(raw_documents, fields, keep_text))

    counts = summarize(
        documents,
        _RANGE_KEY,
        "count(*) AS items",
        "min(IF(is_broken, item_no, NULL)) AS first_broken",
    )
    sum_exprs = {"items": "items", "faults": "int(first_broken IS NOT NULL)"}
    cumulative = with_running_totals(
        counts, "location", "range_no", sum_exprs, piece_bits=_RANGE_PIECE_BITS
    )
    readable = cumulative.filter("faults_before = 0").select(
        *_RANGE_KEY, "items_before", "first_broken"
    )
    readable = scratch.keep(lookup(readable, files, "location"))
    return lookup(
        documents,
        readable,
        _RANGE_KEY,
        where="first_broken IS NULL OR item_no <= first_broken",
    ).selectExpr(
        *files.columns,
        "items_before + item_no AS doc_no",
        "doc_start AS start_byte",
        "IF(is_broken, file_bytes - doc_start, size_bytes) AS size_bytes",
        "is_broken",
        *fields,
        *["IF(is_broken, NULL, one_line) AS one_line"] * keep_text,
    )


def _with_initial_scan_states(ranges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Add the scanner state at the start of each range: ``in_string`` and the object nesting ``depth``."""
    output_types = dict.fromkeys(["flips", "if_outside", "if_inside"], pa.int64())
    summaries = scratch.keep(
        map_ranges(
            ranges, summarize_range, output_types, *_RANGE_KEY, "start_byte", "end_byte"
        )
    )
    states = with_running_totals(
        summaries,
        "location",
        "range_no",
        {"flips": "flips"},
        piece_bits=_RANGE_PIECE_BITS,
    )
    states = scratch.keep(states.selectExpr("*", "flips_before % 2 = 1 AS in_string"))
    depth_delta = {"depth": "IF(in_string, if_inside, if_outside)"}
    depths = with_running_totals(
        states, "location", "range_no", depth_delta, piece_bits=_RANGE_PIECE_BITS
    )
    return depths.selectExpr(
        *_RANGE_KEY, "start_byte", "end_byte", "in_string", "depth_before AS depth"
    )


def _parse_documents(
    raw_documents: DataFrame, fields: Schema, keep_text: bool
) -> DataFrame:
    """Parse each document as a single line by replacing LF with CR, which JSON allows in exactly the same places."""
    lines = raw_documents.selectExpr(
        "* EXCEPT (text)",
        "bigint(length(text)) AS size_bytes",
        r"coalesce(replace(try_validate_utf8(string(text)), '\n', '\r'), '?') AS line_text",
        *[r"replace(string(text), '\n', ' ') AS one_line"] * keep_text,
    )
    return explode_documents(lines, fields).drop("doc_no")
