"""Tests for scheduled delivery of derived notifications. The notifications, files and corruption are synthetic."""

from __future__ import annotations

from datetime import datetime

import pytest

from snapflow.cli import main
from snapflow.functions.times import instant
from snapflow.jobs.consumer import get_loaded_documents
from snapflow.sources.store import Store
from snapflow.sources.table import Table
from snapflow.streaming.delivery import NotificationConsumer
from tests.compare import rows
from tests.made_up import at

AT_ONCE, DELAYED, LATE_FILE, CUT_FILE, WITHDRAWN, MISSED, FAR_OFF = range(7)

# The minutes at which each notification becomes visible and expires.
VISIBILITY_WINDOWS = {
    AT_ONCE: (0, 99),
    DELAYED: (5, 99),
    LATE_FILE: (0, 99),
    CUT_FILE: (0, 30),
    WITHDRAWN: (5, 99),
    MISSED: (20, 25),
    FAR_OFF: (98, 99),
}


def notification(
    snapshot_id: int, data_uri: str, visible_at: datetime, expires_at: datetime
) -> str:
    return f"""SELECT {snapshot_id} AS snapshot_id, 0 AS segment_index, 0 AS partition_id, 'tenant' AS scope_type,
                      1 AS edition, '{data_uri}' AS data_uri, 2 AS record_count,
                      {instant(visible_at)} AS visible_at, {instant(expires_at)} AS expires_at"""


@pytest.fixture(scope="module")
def story(spark, tmp_path_factory) -> tuple[Store, list]:
    root = tmp_path_factory.mktemp("delivery")
    original_append = Table.append
    store = Store(spark, str(root / "store"))
    published = store.published.entries
    statements = (
        notification(n, f"{root}/{n}.json", *(at(minutes=m) for m in window))
        for n, window in VISIBILITY_WINDOWS.items()
    )
    published.receive(spark.sql(" UNION ALL ".join(statements)))
    for snapshot_id in VISIBILITY_WINDOWS.keys() - {LATE_FILE}:
        (root / f"{snapshot_id}.json").write_text(
            "{}\n{" if snapshot_id == CUT_FILE else "{}\n{}\n"
        )

    def deliver(minutes: int) -> None:
        main(
            [
                "deliver",
                "--input",
                str(root),
                "--output",
                store.root,
                "--now",
                at(minutes=minutes).isoformat(),
            ]
        )

    def crash_before_log_append(table, df):
        if table.path == NotificationConsumer(store).log.path:
            raise InterruptedError
        original_append(table, df)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "append", crash_before_log_append)
        NotificationConsumer(store).turn(published.read(), at(minutes=0))
    deliver(0)
    initial_states = rows(
        NotificationConsumer(store).states(), "snapshot_id", "delivery_state"
    )

    (root / f"{LATE_FILE}.json").write_text("{}\n{}\n")
    withdrawn_df = published.read().filter(f"snapshot_id = {WITHDRAWN}")
    store.withdrawn.append(withdrawn_df.selectExpr("*", "now() AS withdrawn_at"))
    for minutes in (5, 14, 15, 30):
        deliver(minutes)
    return store, initial_states


def test_delivery_is_not_attempted_before_notification_is_visible(story):
    attempted_states = {
        AT_ONCE: "loaded",
        LATE_FILE: "unreadable",
        CUT_FILE: "unreadable",
    }
    assert (
        dict(story[1]) == dict.fromkeys(VISIBILITY_WINDOWS, "held") | attempted_states
    )


def test_notifications_reach_terminal_state_at_expected_time(story):
    assert rows(
        NotificationConsumer(story[0]).states(),
        "snapshot_id",
        "delivery_state",
        "attempts",
        "settled_at",
    ) == [
        (AT_ONCE, "loaded", 1, at(minutes=0)),
        (DELAYED, "loaded", 1, at(minutes=5)),
        (LATE_FILE, "loaded", 2, at(minutes=5)),
        (CUT_FILE, "expired", 4, at(minutes=30)),
        (WITHDRAWN, "withdrawn", 1, at(minutes=5)),
        (MISSED, "expired", 1, at(minutes=30)),
        (FAR_OFF, "held", 0, None),
    ]


def test_retry_backoff_increases_and_is_capped_at_expiry(story):
    attempts_df = (
        NotificationConsumer(story[0]).log.read().filter(f"snapshot_id = {CUT_FILE}")
    )
    assert rows(attempts_df, "handled_at") == [
        (at(minutes=minutes),) for minutes in (0, 5, 15, 30)
    ]


def test_documents_are_loaded_once_when_interrupted_delivery_is_retried(story):
    loaded = rows(get_loaded_documents(story[0]).read(), "snapshot_id", "doc_no")
    assert loaded == [
        (snapshot_id, doc_no)
        for snapshot_id in (AT_ONCE, DELAYED, LATE_FILE)
        for doc_no in (0, 1)
    ]
