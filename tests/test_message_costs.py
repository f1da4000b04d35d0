"""Cost tests for large queues: message bodies are parsed once and shuffled only when needed downstream."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from snapflow.jobs.process_stage import process_segments
from snapflow.jobs.run import Run
from snapflow.jobs.service import resume
from snapflow.operators.guards import check_copy_messages, check_segment_messages
from snapflow.operators.keyed import BROADCAST_LIMIT_KEY
from snapflow.sources.inputs import Inputs
from snapflow.sources.store import Store
from tests import made_up
from tests.compare import rows


@pytest.fixture
def session(spark):
    """A session with a broadcast limit of zero, so every table is treated as large."""
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_KEY, "0")
    return session


@pytest.fixture
def plans(session, monkeypatch) -> list[str]:
    """Capture the optimized plan of every DataFrame collected or written as Parquet during the test."""
    captured_plans = []

    def spy_on_action(cls: type, method_name: str) -> None:
        action = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            df = self if isinstance(self, DataFrame) else self._df
            captured_plans.append(df._jdf.queryExecution().optimizedPlan().toString())
            return action(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    spy_on_action(type(session.range(0)), "collect")
    spy_on_action(DataFrameWriter, "parquet")
    return captured_plans


def test_guards_parse_segment_messages_once(session, plans, tmp_path):
    messages = [
        made_up.make_message(n, "process", 1, made_up.make_segment_body(n // 2, 2))
        for n in (0, 1, 1, 2)
    ]
    tables = {
        "type_settings": [made_up.settings()],
        "stored_blobs": [made_up.blob()],
        "queue_messages": messages,
    }
    inputs = Inputs(session, made_up.write_tables(tmp_path, **tables))
    ledgers = (inputs.progress_markers, inputs.stored_blobs)
    outcomes_df = check_segment_messages(
        inputs.queue_messages, inputs.type_settings, *ledgers
    )
    assert rows(outcomes_df, "message_id", "outcome") == [
        (0, "process"),
        (1, "duplicate"),
        (2, "process"),
    ]
    assert sum(plan.count("from_json(") for plan in plans) == 1


def test_guards_parse_block_copy_messages_once(session, plans, tmp_path):
    bodies = [
        made_up.make_copy_body(("b1", 4), blob_path=path)
        for path in ("new", "other", "")
    ]
    messages = 2 * [
        made_up.make_message(n, "block_copy", 1, body) for n, body in enumerate(bodies)
    ]
    tables = {
        "type_settings": [made_up.settings()],
        "stored_blobs": [made_up.blob()],
        "queue_messages": messages,
    }
    inputs = Inputs(session, made_up.write_tables(tmp_path, **tables))
    outcomes_df = check_copy_messages(
        inputs.queue_messages, inputs.type_settings, inputs.stored_blobs
    )
    assert rows(outcomes_df, "message_id", "outcome") == [
        (0, "copy"),
        (1, "file_exists"),
        (2, "invalid"),
    ]
    assert sum(plan.count("from_json(") for plan in plans) == 1


def test_restart_parses_each_queue_once(session, plans, tmp_path):
    data_dir = made_up.write_tables(
        tmp_path / "in",
        type_settings=[made_up.settings()],
        stored_blobs=[made_up.blob()],
        source_blocks=made_up.blocks(1, 3, 4),
        queue_messages=[
            made_up.make_message(1, "block_copy", 1, made_up.make_copy_body(("b1", 4))),
            made_up.make_message(2, "block_copy", 1, "{}"),
            made_up.make_message(3, "await_copy", 1, made_up.make_await_body(2)),
        ],
    )
    assert rows(resume(session, data_dir, str(tmp_path / "out"))) == [
        (1, "announced", 0, 0, 0, 1, 1)
    ]
    assert rows(
        Store(session, str(tmp_path / "out")).dead_letters.read(),
        "message_id",
        "payload",
    ) == [(2, "{}")]
    assert sum(plan.count("from_json(") for plan in plans) == 2


def test_pruned_bodies_are_restored_for_failures_and_notifications(session, tmp_path):
    valid, corrupt, empty = (
        made_up.make_message(n, "process", n, made_up.make_segment_body(0, 1))
        for n in (1, 2, 3)
    )
    # The truncated body and line are synthetic test data.
    invalid = made_up.make_message(4, "process", 4, '{"folder":')
    data_dir = made_up.write_tables(
        tmp_path / "in",
        type_settings=[made_up.settings()],
        stored_blobs=[made_up.blob()],
        queue_messages=2 * [valid, corrupt, empty, invalid],
        snapshot_lines=made_up.lines(1, {"resource_id": "/accounts/a/box"})
        + made_up.lines(2, '{"resource_id":'),
    )
    inputs = Inputs(session, data_dir)
    store = Store.continuing(inputs, str(tmp_path / "out"), ["stored_blobs"])
    with Run(inputs, store) as run:
        outcomes_df = process_segments(run, inputs.queue_messages)
        assert not {"body", "notification"} & set(outcomes_df.columns)
        outcomes = rows(outcomes_df, "message_id", "outcome")
    assert outcomes == [
        (1, "process"),
        (2, "broken_line"),
        (3, "process"),
        (4, "invalid"),
    ]
    assert rows(store.set_aside.read(), "message_id", "payload") == [
        (2, corrupt["body"]),
        (4, invalid["body"]),
    ]
    assert rows(store.published.read(), "snapshot_id", "provider", "record_count") == [
        (1, "acme.compute", 1)
    ]
    assert rows(store.segment_counts.read(), "snapshot_id", "total") == [(1, 1), (3, 0)]
