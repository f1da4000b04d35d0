"""Write pages to WARC files, deduplicating payloads and splitting large records into segments."""

from __future__ import annotations

import base64
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from snapflow.llm.warc_format import encode_chunked, format_record
from snapflow.operators.keyed import skew_join, summarize
from snapflow.sources import folders
from snapflow.sources.named_files import open_store, write_file_atomically

_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_INVALID_FIELD_CHARS = re.compile(r"[\x00-\x20\x7f]")

_BATCH_ROWS = 256


@dataclass(frozen=True)
class WarcLayout:
    """Output settings: HTTP chunk size, segment block size, compressed file size at rollover, and gzip level."""

    chunk_bytes: int = 2**12
    segment_bytes: int = 2**14
    file_bytes: int = 2**28
    gzip_level: int = 1

    def __post_init__(self) -> None:
        if min(self.chunk_bytes, self.segment_bytes, self.file_bytes) < 1:
            raise ValueError(f"Sizes must be positive: {self}")


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    layout: WarcLayout = WarcLayout(),
    date: datetime | None = None,
) -> DataFrame:
    """Write one record per row (``page_id``, ``url``, ``html``) to a new directory; return ``path`` and ``size_bytes``.

    The payload is the full HTML in UTF-8, or empty for null. Among pages that share a payload of at least
    ``min_revisit_bytes``, the one with the highest ID becomes the response and the rest become revisit records. A row
    with a null ID is always a response. A null URL omits the URI field; spaces and control characters in a URL are
    percent-encoded. Rows with the same ID, URL and HTML produce identical records, all of which are written and read
    back. Other columns are ignored, and empty input produces no files.

    Each record is a separate gzip member. Each task writes its own files, and task retries are idempotent.
    """
    spark = pages.sparkSession
    if folders.exists(spark, output_dir):
        raise FileExistsError(output_dir)
    folders.create(spark, output_dir)
    pages = pages.selectExpr(
        "page_id", "url", "CAST(coalesce(html, '') AS BINARY) AS payload"
    )
    pages = pages.selectExpr("*", "sha1(payload) AS sha1")
    stamp = (
        (date or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    with folders.ScratchDir(spark) as scratch:
        digests = scratch.keep(
            pages.filter(f"length(payload) >= {min_revisit_bytes}").drop("payload")
        )
        payload_groups = summarize(
            digests,
            "sha1",
            "max(struct(page_id, url)) AS refers_to",
            "count(*) AS copies",
        )
        duplicates = payload_groups.filter("copies > 1").drop("copies")
        revisits = skew_join(
            digests.drop("url"), duplicates, "sha1", where="page_id < refers_to.page_id"
        ).distinct()
        records = pages.join(
            scratch.keep(revisits), ["page_id", "sha1"], "left"
        ).selectExpr(
            "page_id",
            "url",
            "sha1",
            "refers_to",
            "if(refers_to IS NULL, payload, NULL) AS payload",
        )
        write_partition = partial(
            _write_files, folders.qualify_path(spark, output_dir), layout, stamp
        )
        sorted_records = records.sortWithinPartitions("page_id", "sha1", "url")
        return folders.materialize(
            sorted_records.mapInArrow(write_partition, "path STRING, size_bytes BIGINT")
        )


def _write_files(
    root: str, layout: WarcLayout, stamp: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    store, output_dir = open_store(root)
    pages = (
        page
        for batch in batches
        for offset in range(0, batch.num_rows, _BATCH_ROWS)
        for page in batch.slice(offset, _BATCH_ROWS).to_pylist()
    )
    records = (
        record
        for page in pages
        for record in _format_page_records(layout, stamp, **page)
    )
    members = (zlib.compress(record, layout.gzip_level, wbits=31) for record in records)
    for file_index, first_member in enumerate(members):
        filename = (
            f"part-{TaskContext.get().partitionId():05d}-{file_index:05d}.warc.gz"
        )
        size, _ = write_file_atomically(
            store,
            f"{output_dir}/{filename}",
            _take_until_full(chain([first_member], members), layout.file_bytes),
        )
        yield pa.RecordBatch.from_pylist(
            [{"path": f"{root}/{filename}", "size_bytes": size}]
        )


def _take_until_full(members: Iterator[bytes], remaining_bytes: int) -> Iterator[bytes]:
    for member in members:
        yield member
        if (remaining_bytes := remaining_bytes - len(member)) <= 0:
            return


def _format_page_records(
    layout: WarcLayout,
    stamp: str,
    page_id: int | None,
    url: str | None,
    sha1: str,
    refers_to: dict | None,
    payload: bytes,
) -> Iterator[bytes]:
    """Serialize a page as a revisit record, or as a response record followed by any continuation records."""
    record_id = _record_id(sha1, page_id, url)
    target_uri = url and _INVALID_FIELD_CHARS.sub(
        lambda match: f"%{ord(match[0]):02X}", url
    )
    common_fields = {"WARC-Date": stamp, "WARC-Target-URI": target_uri}
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        **common_fields,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        response_id = _record_id(sha1, **refers_to)
        revisit_fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": response_id,
        }
        yield format_record(fields | revisit_fields, _HTTP_HEADER)
        return
    block = _HTTP_HEADER + encode_chunked(payload, layout.chunk_bytes)
    segment_bytes = layout.segment_bytes
    yield format_record(
        fields | {"WARC-Segment-Number": 1 if len(block) > segment_bytes else None},
        block[:segment_bytes],
    )
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _record_id(sha1, page_id, url, segment_number),
            **common_fields,
            "WARC-Segment-Origin-ID": record_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        yield format_record(continuation_fields, block[start : start + segment_bytes])


def _record_id(
    sha1: str, page_id: int | None, url: str | None, segment_number: int = 1
) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{sha1}/{segment_number}/{url!a}')}>"
