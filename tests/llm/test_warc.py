"""Tests for WARC reading and writing: exact round trips and deliberately corrupted archives."""

from __future__ import annotations

import gzip
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snapflow.llm import expected, queries
from snapflow.llm.warc_format import (
    FramingError,
    encode_chunked,
    format_record,
    extract_http_payload,
)
from snapflow.llm.warc_reader import read_warc, resolve_revisits
from snapflow.llm.warc_writer import WarcLayout, write_warc
from tests.compare import assert_tables_equal, rows
from tests.llm.corpus import (
    PAGES_SCHEMA,
    random_text,
    run_sql,
    table,
    with_conflicting_columns,
)

CHUNKED_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
HTTP_RECORD_HEADERS = {"Content-Type": "application/http; msgtype=response"}


def make_segment_record(
    origin_id: str, number: int, block: bytes, total_length: int | None = None
) -> bytes:
    first_headers = {"WARC-Type": "resource", "WARC-Record-ID": origin_id}
    continuation_headers = {
        "WARC-Type": "continuation",
        "WARC-Record-ID": f"{origin_id}{number}",
        "WARC-Segment-Origin-ID": origin_id,
    }
    segment_headers = {
        "WARC-Segment-Number": number,
        "WARC-Segment-Total-Length": total_length,
    }
    return format_record(
        (first_headers if number == 1 else continuation_headers) | segment_headers,
        block,
    )


def read_warc_rows(spark, archive_dir) -> list[tuple]:
    columns = (
        "bigint(fields['page-id'])",
        "record_type",
        "bigint(response_fields['page-id'])",
        "string(payload)",
    )
    return rows(
        resolve_revisits(read_warc(spark, str(archive_dir))).selectExpr(
            *columns, "url", "status"
        )
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([b"\r\n", b"0", b"a", b"\xff"])).map(b"".join),
    st.integers(1, 20),
)
def test_chunked_encoding_round_trip(payload, chunk_bytes):
    assert (
        extract_http_payload(
            CHUNKED_RESPONSE_HEADER + encode_chunked(payload, chunk_bytes)
        )
        == payload
    )


def test_chunk_extensions_trailers_and_unchunked_bodies():
    assert (
        extract_http_payload(
            CHUNKED_RESPONSE_HEADER
            + b"2;a=b\r\nab\r\nA \n0123456789\n000\r\nExpires: 0\r\n\r\n"
        )
        == b"ab0123456789"
    )
    assert (
        extract_http_payload(b"HTTP/1.1 200 OK\r\n\r\nTransfer-Encoding: chunked\r\n")
        == b"Transfer-Encoding: chunked\r\n"
    )


@pytest.mark.parametrize(
    "body",
    [
        b"2\r\nab\r\n",
        b"5\r\nab",
        b"1\r\nab\r\n0\r\n\r\n",
        b"-1\r\n",
        b"f" * 40 + b"\r\n",
    ],
)
def test_malformed_chunks_raise_framing_error(body):
    with pytest.raises(FramingError):
        extract_http_payload(CHUNKED_RESPONSE_HEADER + body)


def test_edge_case_pages_round_trip_with_segments_across_files(spark, tmp_path):
    long_text = random_text(1, 30_000)
    warc_like_text = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n0\r\n\r\n\x00😀"
    records = [
        (1, "u", None),
        (2, None, ""),
        (3, "u", long_text),
        (4, "u", long_text),
        (5, "a b\r\nX: y", warc_like_text),
        (None, "u", ""),
    ]
    pages = with_conflicting_columns(
        table(spark, [*records, (1, "u", None)], PAGES_SCHEMA),
        "payload",
        "sha1",
        "refers_to",
    )
    archive_dir = tmp_path / "new 100% archives"
    files = write_warc(
        pages,
        str(archive_dir),
        layout=WarcLayout(chunk_bytes=999, segment_bytes=5000, file_bytes=20_000),
    )
    assert files.count() == len(list(archive_dir.glob("*.warc.gz"))) > 5
    assert read_warc_rows(spark, archive_dir) == [
        (None, "response", None, "", "u", "ok"),
        *[(1, "revisit", 2, "", "u", "ok")] * 2,
        (2, "response", None, "", None, "ok"),
        (3, "revisit", 4, long_text, "u", "ok"),
        (4, "response", None, long_text, "u", "ok"),
        (5, "response", None, warc_like_text, "a%20b%0D%0AX:%20y", "ok"),
    ]
    with pytest.raises(FileExistsError):
        write_warc(pages, str(archive_dir))


def test_duplicate_rows_round_trip_with_and_without_segments(spark, tmp_path):
    records = [
        (page_id, url, "x" * size)
        for size in (100, 20_000)
        for page_id in (size, None)
        for url in ("u", "u", "other")
    ]
    write_warc(table(spark, records, PAGES_SCHEMA), str(tmp_path / "archives"))
    expected = Counter(
        (page_id, "response", None, html, url, "ok") for page_id, url, html in records
    )
    assert Counter(read_warc_rows(spark, tmp_path / "archives")) == expected


def test_repeated_payloads_are_deduplicated_unless_below_min_revisit_bytes(
    spark, tmp_path
):
    pages = table(
        spark,
        [(page_id, "u", "tiny" if page_id % 3 else "large") for page_id in range(900)],
        PAGES_SCHEMA,
    )
    write_warc(pages, str(tmp_path / "archives"), min_revisit_bytes=5)
    record_counts = Counter(
        row[1:4] for row in read_warc_rows(spark, tmp_path / "archives")
    )
    assert record_counts == {
        ("response", None, "tiny"): 600,
        ("response", None, "large"): 1,
        ("revisit", 897, "large"): 299,
    }


def test_reassembles_segments_across_files_and_reports_corruption(spark, tmp_path):
    valid_segments = [
        make_segment_record(
            "whole", number, b"%d," % number, 24 if number == 11 else None
        )
        for number in range(11, 0, -1)
    ]
    corrupt_records = [
        *(make_segment_record("gap", 1, b"a"), make_segment_record("gap", 3, b"c", 2)),
        *(
            make_segment_record("headless", 2, b"b", 1),
            make_segment_record("endless", 1, b"a"),
        ),
        *(
            make_segment_record("short", 1, b"a"),
            make_segment_record("short", 2, b"b", 3),
        ),
        *(
            make_segment_record("twice", 1, b"a"),
            make_segment_record("twice", 2, b"b", 2),
            make_segment_record("twice", 2, b"c", 2),
        ),
        format_record(
            {"WARC-Record-ID": "chunks", **HTTP_RECORD_HEADERS},
            CHUNKED_RESPONSE_HEADER + b"9\r\nab",
        ),
        format_record(
            {"WARC-Record-ID": "digest", "WARC-Payload-Digest": "sha1:" + "A" * 32},
            b"text",
        ),
        format_record(
            {
                "WARC-Record-ID": "orphan",
                "WARC-Type": "revisit",
                "WARC-Refers-To": "gone",
            },
            b"",
        ),
    ]
    (tmp_path / "plain.warc").write_bytes(
        b"".join([*valid_segments[:6], *corrupt_records, b"not a record"])
    )
    (tmp_path / "cut.warc.gz").write_bytes(
        b"".join(
            map(
                gzip.compress,
                [*valid_segments[5:], make_segment_record("lost", 1, b"x")],
            )
        )[:-30]
    )
    (tmp_path / "other.txt").write_text("not an archive")
    assert rows(
        resolve_revisits(read_warc(spark, str(tmp_path))),
        "record_id",
        "status",
        "payload",
    ) == [
        *[(None, "unreadable", None)] * 2,
        ("chunks", "broken_chunks", None),
        ("digest", "digest_mismatch", b"text"),
        ("endless", "missing_segment", None),
        ("gap", "missing_segment", None),
        ("headless", "missing_segment", None),
        ("orphan", "missing_response", None),
        ("short", "length_mismatch", None),
        ("twice", "conflicting_segments", None),
        ("whole", "ok", b"1,2,3,4,5,6,7,8,9,10,11,"),
    ]


def test_empty_input(spark, tmp_path):
    assert (
        rows(write_warc(table(spark, [], PAGES_SCHEMA), str(tmp_path / "archives")))
        == []
    )
    assert read_warc_rows(spark, tmp_path / "archives") == []


def test_query_matches_reference_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    assert_tables_equal(
        queries.archived_pages(spark, data_dir).toArrow(),
        run_sql(data_dir, expected.ARCHIVED_PAGES_SQL),
    )
