"""Tests comparing byte-range reads of JSON in any layout with a sequential parser. Malformed inputs are synthetic."""

from __future__ import annotations

import json
from functools import partial

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snapflow.jobs.content import load_documents
from snapflow.sources.byte_ranges import (
    read_crcs,
    split_ranges,
    to_whole_file_ranges,
    with_file_sizes,
)
from snapflow.sources.inputs import Inputs
from snapflow.sources.json_scan import documents_starting_in, summarize_range
from snapflow.sources.snapshot_files import import_snapshot_files
from snapflow.sources.store import Store
from tests.compare import rows, run_concurrently
from tests.sequential_json import iter_documents

EDGE_CASE_DOCUMENT = {
    "resource_id": 'a}{"\\',
    "resource": {"id": "😀\\\\", "properties": {"x": [{}, {"y": "{{"}]}},
}
PRETTY_JSON = json.dumps(EDGE_CASE_DOCUMENT, indent=2, ensure_ascii=False)

FILES = {
    "pretty": "\n".join([PRETTY_JSON] * 5).encode(),
    "packed": json.dumps(EDGE_CASE_DOCUMENT).encode() * 5,
    "marked": b"\xef\xbb\xbf{}\xef\xbb\xbf{}",
    "empty": b"",
    "blank": b" \r\n\t",
    "cut in a string": f'{PRETTY_JSON} {{"resource_id": "cut{PRETTY_JSON}{PRETTY_JSON}'.encode(),
    "cut at the end": f'{PRETTY_JSON}{{"a": {{'.encode(),
    "stray brace": b"{} }{} {}",
    "list": b"{}[{}]",
    "trailing comma": b'{}{"a":1,}{}',
    "line feed in a string": b'{"a":"b"}{"a":"b\nc"}{}',
    "not UTF-8": b'{}{"a":"\xff"}{}',
}
RANGE_SIZES = [1, 37, 2**20]


class CountingReader(pa.BufferReader):
    bytes_read = 0

    def read_at(self, size: int, offset: int) -> bytes:
        self.bytes_read += len(content := super().read_at(size, offset))
        return content


def scan_in_ranges(
    file: pa.NativeFile, range_bytes: int
) -> list[tuple[int, bytes | None]]:
    documents, in_string, depth = [], False, 0
    for start in range(0, file.size(), range_bytes):
        byte_range = {
            "start_byte": start,
            "end_byte": min(start + range_bytes, file.size()),
        }
        range_documents = documents_starting_in(
            file, byte_range | {"in_string": in_string, "depth": depth}
        )
        documents += zip(range_documents["doc_start"], range_documents["text"])
        summary = summarize_range(file, byte_range)
        depth += summary["if_inside" if in_string else "if_outside"][0]
        in_string ^= bool(summary["flips"][0])
    return documents


DOCUMENTS = st.builds(
    lambda name, text, indent: json.dumps(
        {name: [text, {text: {}}, -1e30, None]}, ensure_ascii=False, indent=indent
    ),
    *[st.text('"\\{}[], a\né')] * 2,
    st.sampled_from([None, 1]),
)


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(DOCUMENTS | DOCUMENTS | st.sampled_from([" ", "\r\n", "﻿", *'"\\{}x'])),
    st.integers(1, 40),
)
def test_any_range_size_finds_documents_up_to_first_parse_error(parts, range_bytes):
    content = "".join(parts).encode()
    actual = scan_in_ranges(pa.BufferReader(content), range_bytes)
    expected = list(iter_documents(content))
    if expected and expected[-1][2] is None:
        (start, text), actual = actual[len(expected) - 1], actual[: len(expected) - 1]
        assert start == expected.pop()[0] and (
            text is None or next(iter_documents(text))[2] is None
        )
    assert actual == [
        (start, content[start : start + size]) for start, size, _ in expected
    ]


@pytest.mark.parametrize("cut", ['{"a": ', '{"a": "cut', '{"a": [1, '])
def test_truncated_document_does_not_make_one_task_read_rest_of_file(cut):
    file = CountingReader((cut + PRETTY_JSON * 20_000).encode())
    first_range = {"start_byte": 0, "end_byte": 5, "in_string": False, "depth": 0}
    assert documents_starting_in(file, first_range)["doc_start"] == [0]
    assert file.bytes_read < 20_000


def test_long_backslash_sequence_has_bounded_read_amplification():
    file = CountingReader(json.dumps({"a": "\\" * 500_000}).encode())
    assert [len(text) for _, text in scan_in_ranges(file, 999)] == [file.size()]
    assert file.bytes_read < 6 * file.size()


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("layouts")
    for name, content in FILES.items():
        (root / name).write_bytes(content)
    files_df = spark.createDataFrame(
        pa.table(
            {"name": list(FILES), "location": [str(root / name) for name in FILES]}
        )
    )

    def load(range_bytes: int) -> Store:
        store = Store(spark, str(root / f"store{range_bytes}"))
        load_documents(store, with_file_sizes(files_df), range_bytes=range_bytes)
        return store

    return run_concurrently({size: partial(load, size) for size in RANGE_SIZES})


@pytest.mark.parametrize("range_bytes", RANGE_SIZES)
def test_loaded_documents_match_sequential_parser(loaded, range_bytes):
    store = loaded[range_bytes].result()
    expected = sorted(
        (
            name,
            doc_no,
            start,
            size,
            document is None,
            (document or {}).get("resource_id"),
        )
        for name, content in FILES.items()
        for doc_no, (start, size, document) in enumerate(iter_documents(content))
    )
    documents_df = store.saved("file_documents")
    assert (
        rows(
            documents_df,
            "name",
            "doc_no",
            "start_byte",
            "size_bytes",
            "is_broken",
            "resource_id",
        )
        == expected
    )
    [(properties,)] = rows(
        documents_df.filter("name = 'pretty'").select("resource.properties").distinct()
    )
    assert json.loads(properties) == EDGE_CASE_DOCUMENT["resource"]["properties"]
    expected_failures = [
        (name, start) for name, _, start, _, is_broken, _ in expected if is_broken
    ]
    assert (
        rows(store.saved("failures/broken_files"), "name", "start_byte")
        == expected_failures
    )


def test_ranges_of_one_file_are_distributed_across_tasks(spark, tmp_path):
    (tmp_path / "one").write_bytes(bytes(1000))
    file_df = spark.sql(f"SELECT '{tmp_path}/one' AS location, 1000L AS file_bytes")
    ranges_df = read_crcs(split_ranges(to_whole_file_ranges(file_df), 10)).selectExpr(
        "spark_partition_id() AS task", "size_bytes"
    )
    bytes_per_task = [
        size for _, size in rows(ranges_df.groupBy("task").sum("size_bytes"))
    ]
    assert sum(bytes_per_task) == 1000 and max(bytes_per_task) < 400


def test_files_in_any_layout_are_imported_as_one_document_per_line(spark, tmp_path):
    for snapshot_id, name in enumerate(["pretty", "stray brace"]):
        (tmp_path / f"{snapshot_id}.json").write_bytes(FILES[name])
    import_snapshot_files(
        spark, str(tmp_path), str(tmp_path / "_tables"), any_layout=True
    )
    lines = rows(
        Inputs(spark, str(tmp_path / "_tables")).snapshot_lines,
        "line_id",
        "snapshot_id",
        "line_text",
    )
    expected = [
        *[(0, PRETTY_JSON.replace("\n", " "))] * 5,
        (1, "{}"),
        (1, "unreadable from byte 3"),
    ]
    assert [line[1:] for line in lines] == expected
