"""Tests for validating working files against whole-file checksums and reading them in segments."""

from __future__ import annotations

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snapflow.jobs.run import Run
from snapflow.jobs.segment_text import parse_working_files
from snapflow.jobs.working_files import commit_files, verify_files
from snapflow.operators.checksums import shift_crcs
from snapflow.sources.byte_ranges import (
    read_range_lines,
    split_ranges,
    to_whole_file_ranges,
    with_file_sizes,
)
from snapflow.sources.inputs import Inputs
from snapflow.sources.store import Store
from tests import made_up
from tests.compare import rows

TEXTS = ["﻿{}", "", "ü😀\r", "x" * 5000, '{"a":1}']
SOURCE = "".join(f"{text}\n" for text in TEXTS).encode()
INTACT, SHORT, NAMED_TWICE, EMPTY, WITHOUT_LINES, UNLISTED = range(6)


@settings(deadline=None, database=None)
@given(st.lists(st.binary(max_size=300), max_size=9))
def test_combined_chunk_crcs_match_whole_file_crc(chunks):
    content = b"".join(chunks)
    trailing_bytes = np.int64(
        [len(content) - end for end in accumulate(map(len, chunks))]
    )
    shifted_crcs = shift_crcs(
        np.int64([zlib.crc32(chunk) for chunk in chunks]), trailing_bytes
    )
    assert np.bitwise_xor.reduce(shifted_crcs) == zlib.crc32(content)


def test_crc_shift_supports_offsets_beyond_32_bits():
    crc = np.int64([zlib.crc32(b"123456789")])
    period = 2**32 - 1
    assert (
        shift_crcs(crc, np.int64([5000 * period + 7]))
        == shift_crcs(crc, np.int64([7]))
        != crc
    )


@pytest.fixture(scope="module")
def committed(spark, tmp_path_factory) -> tuple[Inputs, Store, list]:
    root = tmp_path_factory.mktemp("working")
    first, second, third = made_up.blocks(NAMED_TWICE, 8, 8, len(SOURCE))
    blocks = [
        *made_up.blocks(INTACT, 1, 0, 7, 3, 4000, 9999),
        *made_up.blocks(SHORT, 10),
        *(first, {**second, "block_name": first["block_name"]}, third),
        *made_up.blocks(EMPTY, 0),
        *made_up.blocks(WITHOUT_LINES, 5),
    ]
    lines = [
        line
        for file in (INTACT, SHORT, NAMED_TWICE, EMPTY, UNLISTED)
        for line in made_up.lines(file, *TEXTS)
    ]
    inputs = Inputs(
        spark,
        made_up.write_tables(root / "in", source_blocks=blocks, snapshot_lines=lines),
    )
    store = Store(spark, str(root / "out"))
    return (
        inputs,
        store,
        rows(commit_files(store, inputs.snapshot_lines, inputs.source_blocks)),
    )


def test_commit_checksums_stored_bytes_and_marks_only_exact_copies_intact(committed):
    _, store, files = committed
    expected_contents = {
        INTACT: SOURCE,
        SHORT: SOURCE[:10],
        NAMED_TWICE: SOURCE[8:16] + SOURCE[8:],
        EMPTY: b"",
    }
    assert files == [
        (
            snapshot_id,
            len(content),
            zlib.crc32(content),
            len(SOURCE),
            zlib.crc32(SOURCE),
            snapshot_id == INTACT,
        )
        for snapshot_id, content in expected_contents.items()
    ]
    assert rows(store.saved("failures/damaged_files"), "snapshot_id") == [
        (SHORT,),
        (NAMED_TWICE,),
        (EMPTY,),
    ]


def test_lines_are_preserved_and_assigned_to_segments_by_start_offset(spark, committed):
    inputs, store, _ = committed
    index_expr = f"explode(array(0, 1, 2, 3, {2**31 - 1})) AS segment_index"
    with Run(inputs, store) as run:
        segments_df = spark.sql(
            f"SELECT {INTACT}L AS snapshot_id, 3 AS total_segments, {index_expr}"
        )
        lines = rows(
            parse_working_files(run, segments_df, lambda df: df),
            "line_id",
            "segment_index",
            "line_text",
        )
    assert [line[1:] for line in lines] == list(zip([0, 0, 0, 0, 2], TEXTS))


def test_three_byte_ranges_read_each_line_exactly_once(spark, tmp_path):
    (tmp_path / "unfinished").write_bytes(SOURCE[:-1])
    file_df = with_file_sizes(spark.sql(f"SELECT '{tmp_path}/unfinished' AS location"))
    assert [
        text
        for _, text in rows(
            read_range_lines(split_ranges(to_whole_file_ranges(file_df), 3))
        )
    ] == TEXTS


def test_verify_files_detects_swapped_blocks(committed):
    _, store, _ = committed
    file_path = Path(store.path(f"working/{INTACT}.json").removeprefix("file:"))
    results = []
    for content in (SOURCE[8:16] + SOURCE[:8] + SOURCE[16:], SOURCE):
        file_path.write_bytes(content)
        results += rows(verify_files(store), "file_bytes", "is_intact")
    assert results == [(len(SOURCE), False), (len(SOURCE), True)]
