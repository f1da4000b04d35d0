"""Read WARC files and reassemble segmented records, even when their segments span multiple files."""

from __future__ import annotations

import gzip
import io
import zlib
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import chain, groupby, repeat
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from snapflow.llm.warc_format import (
    FramingError,
    base32_sha1,
    extract_http_payload,
    get_int_field,
    parse_records,
)
from snapflow.operators.keyed import get_first_per_group, skew_join, summarize
from snapflow.sources.folders import materialize
from snapflow.sources.named_files import open_store

_NAMED_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "refers_to_id": "warc-refers-to",
}
_RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["path", "status", *_NAMED_FIELDS], pa.string()),
        "fields": pa.map_(pa.string(), pa.string()),
        "segments": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
# Segment rows extend the record schema with an origin ID, a segment number and a raw block instead of a payload.
_RECORD_OR_SEGMENT_SCHEMA = pa.schema(
    [
        *_RECORD_SCHEMA,
        ("origin_id", pa.string()),
        ("number", pa.int64()),
        ("block", pa.binary()),
    ]
)

_GZIP_MAGIC = b"\x1f\x8b"
_BATCH_BYTES = 2**22
_ROW_BYTES = 2**10


def read_warc(
    spark: SparkSession, input_dir: str, keep_payloads: bool = True
) -> DataFrame:
    """Recursively read ``.warc`` and ``.warc.gz`` files into one row per record, reassembling segmented records.

    Rows have ``path``, ``status``, ``record_id``, ``record_type``, ``url``, ``refers_to_id``, all ``fields`` keyed by
    lowercase name, the number of ``segments``, and the ``payload`` (null unless ``keep_payloads``) with its
    ``payload_bytes`` and base32 SHA-1 ``payload_digest``. Revisits have no payload; see :func:`resolve_revisits`.

    Corrupt data never fails the job. The status is ``ok`` or one of these errors, of which only the last has a payload:
    ``missing_segment``, ``conflicting_segments`` (exact duplicates of a segment are allowed), ``length_mismatch``,
    ``broken_chunks``, ``unreadable`` (one row for the rest of a file) and ``digest_mismatch``. The result is empty if
    there are no files. Duplicate records are preserved; a segmented record appears once per copy of its first segment.

    Files are streamed, and only segments are shuffled. Each task processes one record at a time.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    files = reader.load(input_dir).select("path")
    scanned = materialize(
        files.mapInArrow(
            partial(_scan, keep_payloads), from_arrow_schema(_RECORD_OR_SEGMENT_SCHEMA)
        )
    )

    segments = scanned.where("origin_id IS NOT NULL").select(
        "origin_id", "number", "block", "path", "fields"
    )
    agg_exprs = (
        f"min_by({name}, path) AS {name}" for name in ("block", "path", "fields")
    )
    deduplicated = summarize(
        segments,
        ["origin_id", "number", "xxhash64(block) AS version"],
        *agg_exprs,
        "count(*) AS copies",
    )
    sorted_segments = deduplicated.repartition("origin_id").sortWithinPartitions(
        "origin_id", "number"
    )
    reassembled = sorted_segments.mapInArrow(
        partial(_reassemble_records, keep_payloads), from_arrow_schema(_RECORD_SCHEMA)
    )
    return (
        scanned.where("origin_id IS NULL")
        .select(*_RECORD_SCHEMA.names)
        .union(materialize(reassembled))
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit from :func:`read_warc` to its response, filling the payload columns and ``response_fields``.

    A revisit whose response is missing or corrupt gets the status ``missing_response``.
    """
    response_cols = ("fields", "payload_bytes", "payload_digest", "payload")
    valid_responses = records.where("record_type = 'response' AND status = 'ok'")
    responses = valid_responses.selectExpr(
        "record_id AS refers_to_id",
        "path",
        *(f"{name} AS response_{name}" for name in response_cols),
    )
    responses = get_first_per_group(responses, "refers_to_id", "path").drop("path")
    revisits = skew_join(
        records.where("record_type = 'revisit'"), responses, "refers_to_id", "left"
    ).withColumns(
        {
            "status": F.expr("if(response_fields IS NULL, 'missing_response', status)"),
            **{name: F.col(f"response_{name}") for name in response_cols[1:]},
        }
    )
    non_revisits = records.where("record_type IS DISTINCT FROM 'revisit'")
    return non_revisits.unionByName(
        revisits.select(*records.columns, "response_fields"), allowMissingColumns=True
    )


def _scan(
    keep_payloads: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    paths = (path for batch in batches for path in batch["path"].to_pylist())
    return _to_record_batches(
        (row for path in paths for row in _scan_file(path, keep_payloads)),
        _RECORD_OR_SEGMENT_SCHEMA,
    )


def _scan_file(path: str, keep_payloads: bool) -> Iterator[dict]:
    store, store_path = open_store(path)
    with store.open_input_file(store_path) as file:
        is_gzipped = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
        file.seek(0)
        try:
            for fields, block in parse_records(
                gzip.GzipFile(fileobj=file) if is_gzipped else io.BufferedReader(file)
            ):
                origin_id = fields.get("warc-segment-origin-id") or fields.get(
                    "warc-record-id"
                )
                segment_number = get_int_field(fields, "warc-segment-number")
                if origin_id and segment_number is not None:
                    yield {
                        "path": path,
                        "fields": fields,
                        "origin_id": origin_id,
                        "number": segment_number,
                        "block": block,
                    }
                else:
                    yield _decode_payload(
                        _build_record_metadata(path, fields, 1), block, keep_payloads
                    )
        except (FramingError, EOFError, gzip.BadGzipFile, zlib.error):
            yield {"path": path, "status": "unreadable"}


def _reassemble_records(
    keep_payloads: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    segments = (
        segment
        for batch in batches
        for segment in batch.to_pylist(maps_as_pydicts="strict")
    )
    segment_groups = (
        list(group) for _, group in groupby(segments, itemgetter("origin_id"))
    )
    record_copies = (
        repeat(_merge_segments(group, keep_payloads), group[0]["copies"])
        for group in segment_groups
    )
    return _to_record_batches(chain.from_iterable(record_copies), _RECORD_SCHEMA)


def _merge_segments(segments: list[dict], keep_payloads: bool) -> dict:
    """Build a record from its segments, which must be deduplicated and sorted by segment number."""
    first = segments[0]
    segment_numbers = [segment["number"] for segment in segments]
    record = _build_record_metadata(first["path"], first["fields"], len(segments)) | {
        "record_id": first["origin_id"]
    }
    total_length = get_int_field(segments[-1]["fields"], "warc-segment-total-length")
    if len(set(segment_numbers)) < len(segment_numbers):
        return record | {"status": "conflicting_segments"}
    if total_length is None or segment_numbers != list(range(1, len(segments) + 1)):
        return record | {"status": "missing_segment"}
    block = b"".join(segment["block"] for segment in segments)
    return (
        _decode_payload(record, block, keep_payloads)
        if len(block) == total_length
        else record | {"status": "length_mismatch"}
    )


def _build_record_metadata(
    path: str, fields: Mapping[str, str], segment_count: int
) -> dict:
    named_fields = {column: fields.get(name) for column, name in _NAMED_FIELDS.items()}
    return {
        "path": path,
        "status": "ok",
        **named_fields,
        "fields": fields,
        "segments": segment_count,
    }


def _decode_payload(record: dict, block: bytes, keep_payloads: bool) -> dict:
    if record["record_type"] == "revisit":
        return record
    try:
        is_http = (
            record["fields"]
            .get("content-type", "")
            .lower()
            .startswith("application/http")
        )
        payload = extract_http_payload(block) if is_http else block
    except FramingError:
        return record | {"status": "broken_chunks"}
    digest = base32_sha1(payload)
    expected_digest = record["fields"].get("warc-payload-digest", "").upper()
    can_verify = expected_digest.startswith("SHA1:") and len(expected_digest) == len(
        f"SHA1:{digest}"
    )
    return record | {
        "status": (
            "digest_mismatch"
            if can_verify and not expected_digest.endswith(digest)
            else "ok"
        ),
        "payload_bytes": len(payload),
        "payload_digest": digest,
        "payload": payload if keep_payloads else None,
    }


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += _ROW_BYTES + len(
            row.get("payload") or row.get("block") or b""
        )
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
