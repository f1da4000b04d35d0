"""Timeout detection using one timer per running operation in Spark's state store."""

from __future__ import annotations

import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues

# Pickle the processor by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def detect_missed_deadlines(events_df: DataFrame, timeout_us: int) -> DataFrame:
    """Stream the ``key`` and ``deadline_us`` of operations that do not end within ``timeout_us`` of starting.

    ``events_df`` is a watermarked stream with columns ``key``, ``at_us`` (event time) and ``begins`` (true for a start
    event, false for an end event). Because ``at_us`` is a plain number, late events are never dropped. A deadline is
    emitted when the watermark reaches it. State is cleared once an operation ends or times out, so a duplicate or
    out-of-order start event that arrives afterwards sets a new deadline.
    """
    return events_df.groupBy("key").transformWithState(
        _DeadlineProcessor(timeout_us),
        "key BIGINT, deadline_us BIGINT",
        outputMode="append",
        timeMode="eventTime",
    )


class _DeadlineProcessor(StatefulProcessor):
    def __init__(self, timeout_us: int):
        self._timeout_us = timeout_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._timers, self._deadline = handle, handle.getValueState(
            "deadline", "deadline_us BIGINT"
        )

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        (stored_deadline,), events = self._deadline.get() or [None], list(rows)
        deadlines = [event.at_us + self._timeout_us for event in events if event.begins]
        deadline = min(
            deadlines if stored_deadline is None else [stored_deadline, *deadlines],
            default=None,
        )
        if deadline is not None and any(
            event.at_us <= deadline for event in events if not event.begins
        ):
            deadline = None
        if deadline != stored_deadline and stored_deadline is not None:
            self._timers.deleteTimer(stored_deadline // 1000)
            self._deadline.clear()
        if deadline != stored_deadline and deadline is not None:
            self._timers.registerTimer(deadline // 1000)
            self._deadline.update((deadline,))
        return iter(())

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[Row]:
        (deadline,) = self._deadline.get()
        self._deadline.clear()
        yield Row(key=key[0], deadline_us=deadline)
