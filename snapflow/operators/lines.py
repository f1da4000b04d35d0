"""Line positions and JSON document parsing for the raw text of snapshot files.

A line is valid if it contains only JSON objects and whitespace. Any other line is treated as broken in its entirety,
and none of its documents are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapflow.functions.json_text import (
    parse_object,
    parse_objects,
    to_json_string,
    extract_raw_object,
    mask_objects_named,
)
from snapflow.operators.keyed import summarize
from snapflow.operators.ordered import with_running_totals
from snapflow.sources.schemas import ADDED_IN_V5, DOCUMENT_V3, DOCUMENT_V5, Schema

LINE_BYTES = "(octet_length(line_text) + 1L)"

# Only this exact schema_version value selects version 5; any other value selects version 3.
V5_SETTING = "5.0"
EFFECTIVE_SCHEMA_VERSION = f"IF(schema_version = '{V5_SETTING}', 'v5', 'v3')"


def with_line_positions(
    lines: DataFrame, snapshots: DataFrame | None = None, size: str = LINE_BYTES
) -> DataFrame:
    """Add each line's 1-based ``line_no`` and 0-based ``start_byte``, and the ``file_bytes`` of its snapshot.

    If ``snapshots`` is given, the lines are also joined to it.
    """
    return with_running_totals(
        lines, "snapshot_id", "line_id", {"lines": "1", "bytes": size}, snapshots
    ).selectExpr(
        "* EXCEPT (lines_before, lines_total, bytes_before, bytes_total)",
        "lines_before + 1 AS line_no",
        "bytes_before AS start_byte",
        "bytes_total AS file_bytes",
    )


def compute_file_sizes(lines: DataFrame) -> DataFrame:
    """Compute ``file_bytes`` for each snapshot that has lines."""
    return summarize(lines, "snapshot_id", f"sum({LINE_BYTES}) AS file_bytes")


def explode_documents(lines: DataFrame, fields: Schema = DOCUMENT_V3) -> DataFrame:
    """Explode lines into one row per document, replacing ``line_text`` with ``doc_no`` and the parsed ``fields``.

    ``doc_no`` is the document's position within its line. A broken line produces a single row with null fields and
    ``is_broken`` set to true. A blank line produces no rows.
    ``resource.properties`` has no fixed schema, so it is preserved verbatim as raw JSON text.
    """
    return _parse_and_explode(
        lines,
        fields,
        lambda text, *extra_exprs: parse_object(text, fields, *extra_exprs),
    )


def explode_versioned_documents(lines: DataFrame) -> DataFrame:
    """Like :func:`explode_documents`, but parse each line by its ``schema_version`` and output the version 5 schema."""

    def parse(text: str, *extra_exprs: str) -> str:
        null_fields = (
            f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in ADDED_IN_V5.items()
        )
        v5 = parse_object(text, DOCUMENT_V5, *extra_exprs)
        v3 = parse_object(text, DOCUMENT_V3, *null_fields, *extra_exprs)
        return f"IF(schema_used = 'v5', {v5}, {v3})"

    versioned = lines.selectExpr("*", f"{EFFECTIVE_SCHEMA_VERSION} AS schema_used")
    return _parse_and_explode(versioned, DOCUMENT_V5, parse)


def _parse_and_explode(
    lines: DataFrame, fields: Schema, parse: Callable[..., str]
) -> DataFrame:
    has_properties = fields.get("resource") == DOCUMENT_V3["resource"]

    def parse_with_masked_properties(text: str) -> str:
        return parse(mask_objects_named(text, "properties"), f"{text} AS _source")

    documents = parse_objects(
        "line_text", parse_with_masked_properties if has_properties else parse
    )
    explode_expr = (
        f"posexplode(coalesce({documents}, array(NULL))) AS (doc_no, _document)"
    )
    df = lines.selectExpr("* EXCEPT (line_text)", explode_expr).selectExpr(
        "* EXCEPT (_document)", "_document IS NULL AS is_broken", "_document.*"
    )
    if not has_properties:
        return df
    properties = f"coalesce({extract_raw_object('_source', 'resource', 'properties')}, {to_json_string('resource.properties')})"
    # Use a generator so that Spark does not inline the extraction into every reference to the resource.
    df = df.selectExpr(
        "* EXCEPT (_source)", f"explode(array({properties})) AS _properties"
    )
    resource = F.col("resource").withField("properties", F.col("_properties"))
    return df.withColumn("resource", resource).drop("_properties")


def with_document_counts(lines: DataFrame) -> DataFrame:
    """Replace ``line_text`` with ``document_count``, ``builtin_count`` and, for broken lines, ``broken_text``."""
    documents = parse_objects(
        "line_text",
        lambda text: parse_object(text, {"is_builtin": DOCUMENT_V3["is_builtin"]}),
    )
    return lines.selectExpr(
        "*", f"explode(array({documents})) AS _documents"
    ).selectExpr(
        "* EXCEPT (line_text, _documents)",
        "coalesce(array_size(_documents), 0) AS document_count",
        "coalesce(array_size(filter(_documents, document -> document.is_builtin)), 0) AS builtin_count",
        "IF(_documents IS NULL, line_text, NULL) AS broken_text",
    )


def broken_lines(lines: DataFrame) -> DataFrame:
    """Return the broken lines with their file position and a ``reason``. The text of valid lines is not shuffled."""
    with_sizes = lines.selectExpr(
        "line_id",
        "snapshot_id",
        f"{LINE_BYTES} AS line_bytes",
        f"IF({parse_objects('line_text', lambda text: parse_object(text, {}))} IS NULL, line_text, NULL) AS line_text",
    )
    reason = r"""CASE WHEN line_text RLIKE r'\A\s*+\[' THEN 'a list instead of objects'
                      WHEN line_text NOT RLIKE r'\A\s*+\{' THEN 'does not start with an object'
                      WHEN line_text NOT RLIKE r'\}\s*+\z' THEN 'cut off, or followed by other text'
                      ELSE 'bad JSON inside or between objects' END AS reason"""
    broken = with_line_positions(with_sizes, size="line_bytes").filter(
        "line_text IS NOT NULL"
    )
    return broken.selectExpr(
        "line_id", "snapshot_id", "line_no", "start_byte", "line_text", reason
    )
