"""Tests for stage four (process) on files in any JSON layout. The documents and file corruption are synthetic."""

from __future__ import annotations

import json
from codecs import BOM_UTF8
from pathlib import Path

import pytest

from snapflow.cli import main
from snapflow.jobs.process_stage import process_segments
from snapflow.jobs.run import Run
from snapflow.jobs.source_files import SourceFiles
from snapflow.sources import document_marks
from snapflow.sources.inputs import Inputs
from snapflow.sources.json_scan import documents_starting_in
from snapflow.sources.store import FILE_KEY_SCHEMA, Store
from tests import made_up
from tests.compare import rows, run_concurrently
from tests.sequential_json import iter_documents

DOCUMENTS = [
    {
        "resource_id": f"/accounts/a{n % 5}/{n}",
        "home_tenant": "t",
        "resource": {"name": name, "properties": {"n": n}},
    }
    for n, name in enumerate(
        ["plain", '}{"', "\\" * 9, "ü😀", "long" * 200, "", '\\"{'] * 3
    )
]
CONCATENATED_JSON = "".join(
    json.dumps(document, ensure_ascii=False) for document in DOCUMENTS
).encode()
PRETTY_PRINTED_JSON = (
    BOM_UTF8
    + "\r\n \n".join(json.dumps(document, indent=2) for document in DOCUMENTS).encode()
)
TRUNCATED_JSON = CONCATENATED_JSON + b'{"resource_id": "/cut' + CONCATENATED_JSON
FILE_CONTENTS = [
    CONCATENATED_JSON,
    PRETTY_PRINTED_JSON,
    TRUNCATED_JSON,
    PRETTY_PRINTED_JSON + b" prose " + CONCATENATED_JSON,
    b"",
    b" \n" * 99,
    b"{}",
]


def write_files(folder: Path, contents: dict[int, bytes]) -> str:
    folder.mkdir(exist_ok=True)
    for snapshot_id, content in contents.items():
        (folder / f"{snapshot_id}.json").write_bytes(content)
    return str(folder)


def read_segments(
    store: Store, files: SourceFiles, segments: list[tuple], parse=lambda lines: lines
) -> list[tuple]:
    segments_df = store.spark.createDataFrame(
        segments, "snapshot_id BIGINT, total_segments INT, segment_index INT"
    )
    with Run(Inputs(store.spark, store.root), store, settings=segments_df) as run:
        return rows(files.parse(run, run.keep(segments_df.coalesce(1)), parse))


def parse_lines_sequentially(
    content: bytes, total_segments: int, segment_index: int
) -> list[tuple[int, str]]:
    offsets = [
        offset
        for offset in range(len(content))
        if offset * total_segments // len(content) == segment_index
    ]
    documents = [
        document
        for document in iter_documents(content)
        if offsets and document[0] <= offsets[-1]
    ]
    if documents and documents[-1][2] is None:
        return [(documents[-1][0], "?")]
    return [
        (start, content[start : start + size].decode().replace("\n", " "))
        for start, size, _ in documents
        if start >= offsets[0]
    ]


def test_segments_match_sequential_parser_across_mark_intervals_range_sizes_and_plans(
    spark, tmp_path
):
    root = write_files(tmp_path / "files", dict(enumerate(FILE_CONTENTS)))
    segments = [
        (snapshot_id, total, n)
        for snapshot_id in range(len(FILE_CONTENTS))
        for total in (1, 3, 40)
        for n in range(total + 1)
    ]
    expected = [
        (snapshot_id, *segment, *line)
        for snapshot_id, *segment in segments
        for line in parse_lines_sequentially(FILE_CONTENTS[snapshot_id], *segment)
    ]
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.snapflow.broadcastLimitBytes", "0")

    def make_reader(session, mark_bytes: int, range_bytes: int):
        store = Store(session, str(tmp_path / f"store-{mark_bytes}"))
        return lambda: read_segments(
            store, SourceFiles(root, mark_bytes, range_bytes), segments
        )

    readers = [
        make_reader(spark, 1, 7),
        make_reader(no_broadcast_session, 100, 333),
        make_reader(spark, 2**18, 2**23),
    ]
    assert [
        future.result()
        for future in run_concurrently(dict(enumerate(readers))).values()
    ] == [expected] * len(readers)


def test_bytes_read_from_indexed_file_are_proportional_to_segment_size(
    spark, store, tmp_path, monkeypatch
):
    content = CONCATENATED_JSON * 1000
    bytes_read = spark.sparkContext.accumulator(0)
    files = SourceFiles(write_files(tmp_path / "files", {1: content}), mark_bytes=2**14)
    read_segments(store, files, [(1, 100, 0)])

    class ByteCountingFile:
        def __init__(self, file):
            self.file, self.size = file, file.size

        def read_at(self, size: int, start: int) -> bytes:
            bytes_read.add(size)
            return self.file.read_at(size, start)

    def read_and_count_bytes(file, span):
        return documents_starting_in(ByteCountingFile(file), span)

    monkeypatch.setattr(document_marks, "documents_starting_in", read_and_count_bytes)
    monkeypatch.setattr(
        SourceFiles, "_index_anew", lambda *_: pytest.fail("indexed again")
    )
    expected_offsets = [
        start
        for start, *_ in iter_documents(content)
        if start * 100 // len(content) == 57
    ]
    assert [
        line[3] for line in read_segments(store, files, [(1, 100, 57)])
    ] == expected_offsets
    assert 0.01 <= bytes_read.value / len(content) < 0.015


def test_file_replaced_during_read_raises(store, tmp_path):
    def replace_file(lines):
        write_files(tmp_path / "files", {1: PRETTY_PRINTED_JSON})
        return lines

    with pytest.raises(RuntimeError, match="changed while they were read"):
        read_segments(
            store,
            SourceFiles(write_files(tmp_path / "files", {1: CONCATENATED_JSON})),
            [(1, 2, 1)],
            replace_file,
        )


def test_late_truncated_and_corrupt_files_eventually_match_line_table_output(
    spark, tmp_path
):
    def to_json_line(document: dict) -> str:
        return json.dumps(document, separators=(",", ":")).replace(
            '","home', '", "home'
        )

    texts = [to_json_line(document) for document in DOCUMENTS]
    # Move the newlines from between the documents to inside them, preserving each document's byte offset.
    content = "".join(text.replace(" ", "\n") + " " for text in texts).encode()
    messages = [
        made_up.make_message(
            10 * snapshot_id + n,
            "process",
            snapshot_id,
            made_up.make_segment_body(n, 3, folder=f"file-{snapshot_id}"),
        )
        for snapshot_id in (1, 2)
        for n in range(3)
    ]
    data_dir = made_up.write_tables(
        tmp_path / "in",
        type_settings=[made_up.settings()],
        stored_blobs=[made_up.blob()],
        queue_messages=messages,
        snapshot_lines=[*made_up.lines(1, *texts), *made_up.lines(2, *texts)],
    )
    inputs = Inputs(spark, data_dir)
    root = write_files(tmp_path / "files", {1: content[: content.index(b"/a0/15")]})
    store, baseline_store = (
        Store.continuing(inputs, str(tmp_path / name), ["stored_blobs"])
        for name in ("out", "plain")
    )
    with Run(inputs, store) as run, Run(inputs, baseline_store) as baseline_run:
        outcomes_df, _ = run.together(
            lambda: SourceFiles(root).process(run, inputs.queue_messages),
            lambda: process_segments(baseline_run, inputs.queue_messages),
        )
        outcomes = [
            outcome for _, outcome in rows(outcomes_df.select("message_id", "outcome"))
        ]
    assert outcomes == ["process", "process", "broken_line", *["file_missing"] * 3]
    assert rows(store.progress.read(), "snapshot_id", "segment_index") == [
        (1, 0),
        (1, 1),
    ]
    assert rows(store.set_aside.read(), "message_id", "reason") == [(12, "broken_line")]

    # The full file is longer, so the two completed segments no longer align with the third. Retry only the third first.
    write_files(tmp_path / "files", {1: content, 2: content})
    with Run(inputs, store) as run:
        SourceFiles(root).process(run, inputs.queue_messages.filter("message_id = 12"))
    cli_args = ["--input", data_dir, "--output", store.root, "--files", root]
    main(["process-files", *cli_args])
    manifest_columns = (*FILE_KEY_SCHEMA, "record_count", "checksum", "delay_s")
    assert rows(store.manifest.read(), *manifest_columns) == rows(
        baseline_store.manifest.read(), *manifest_columns
    )
    with Run(inputs, store) as run:
        assert set(
            rows(
                SourceFiles(root).process(run, inputs.queue_messages).select("outcome")
            )
        ) == {("segment_done",)}

    corrupt_path = Path(
        rows(store.manifest.read(), "data_uri")[0][0].removeprefix("file:")
    )
    original_bytes = corrupt_path.read_bytes()
    corrupt_path.write_bytes(b"")
    main(["repair-published", *cli_args])
    assert corrupt_path.read_bytes() == original_bytes
