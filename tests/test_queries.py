"""Test every query against an independent reference result, on both the sample and edge-case datasets.

The edge-case ("awkward") dataset is queried with broadcast joins disabled and in a time zone with a half-hour offset
and daylight saving time, to cover both join strategies and verify that no result depends on the session time zone.
"""

from __future__ import annotations

import json
import zlib
from datetime import datetime
from functools import partial

import pytest

from snapflow.operators.keyed import BROADCAST_LIMIT_KEY
from snapflow.queries.catalog import discover_queries
from snapflow.queries.expected import load_expected_sql, list_queries_with_expected_sql
from tests.compare import (
    run_sql_with_views,
    assert_tables_equal,
    rows,
    run_sql,
    run_concurrently,
)


@pytest.fixture(scope="module", params=["sample", "awkward"])
def tables(request, spark, sample_dir, awkward_dir):
    """Return the input data directory and a function that gets a query's result on that data by query name."""
    session, data_dir = spark.newSession(), sample_dir
    if request.param == "awkward":
        data_dir = awkward_dir
        session.conf.set(BROADCAST_LIMIT_KEY, "-1")
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        session.conf.set("spark.sql.session.timeZone", "America/St_Johns")

    def run_query(name):
        return discover_queries()[name](session, data_dir).toArrow()

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    query_names = [
        params["name"]
        for params in selected_params
        if params["tables"] == request.param and "name" in params
    ]
    futures = run_concurrently({name: partial(run_query, name) for name in query_names})
    return data_dir, lambda name: (
        futures[name].result() if name in futures else run_query(name)
    )


@pytest.mark.parametrize("name", list_queries_with_expected_sql())
def test_query_matches_reference_sql(tables, name):
    data_dir, get_result = tables
    expected = run_sql(data_dir, load_expected_sql(name))
    assert expected.num_rows > 0
    assert_tables_equal(get_result(name), expected)


@pytest.mark.parametrize("name", list_queries_with_expected_sql(partial=True))
def test_exact_columns_match_partial_reference_sql(tables, name):
    data_dir, get_result = tables
    expected = run_sql(data_dir, load_expected_sql(name))
    assert expected.num_rows > 0
    assert_tables_equal(get_result(name).select(expected.column_names), expected)


def test_source_crc_covers_full_text_and_matches_only_intact_copies(tables):
    data_dir, get_result = tables
    source_text_sql = "SELECT snapshot_id, string_agg(line_text || chr(10), '' ORDER BY line_id) FROM snapshot_lines GROUP BY ALL"
    expected_crcs = {
        snapshot_id: zlib.crc32(text.encode())
        for snapshot_id, text in rows(run_sql_with_views(data_dir, source_text_sql))
    }
    for file in get_result("commit_and_process_files_job").to_pylist():
        assert file["source_crc"] == expected_crcs[file["snapshot_id"]]
        assert (file["file_crc"] == file["source_crc"]) == file["is_intact"]


def test_every_quarantined_line_has_a_reason(tables):
    _, get_result = tables
    assert all(get_result("quarantine_broken_lines")["reason"].to_pylist())


def test_dead_lettered_notification_can_be_restored_from_payload(tables):
    data_dir, get_result = tables
    notifications = run_sql_with_views(data_dir, "FROM notifications").to_pylist(
        maps_as_pydicts="strict"
    )
    originals = {row["message_id"]: row for row in notifications}
    for message_id, payload in rows(
        get_result("dead_letter_notifications_job"), "message_id", "payload"
    ):
        restored = {
            name: datetime.fromisoformat(value) if name.endswith("_ts") else value
            for name, value in json.loads(payload).items()
        }
        assert restored == {
            name: value
            for name, value in originals[message_id].items()
            if value is not None
        }


def test_copy_completes_at_a_block_arrival_when_all_block_names_are_staged(tables):
    data_dir, get_result = tables
    valid_completions = run_sql_with_views(
        data_dir,
        """SELECT snapshot_id, staged_at FROM staged_blocks s
           WHERE NOT EXISTS (SELECT block_name FROM source_blocks b WHERE b.snapshot_id = s.snapshot_id
                             EXCEPT SELECT block_name FROM staged_blocks e
                             WHERE e.snapshot_id = s.snapshot_id AND e.staged_at <= s.staged_at)""",
    )
    assert set(
        rows(get_result("stream_copy_completion"), "snapshot_id", "completed_at")
    ) <= set(rows(valid_completions))
