"""Streaming queries that monitor file copies: one detects completed copies, the other reports stalled ones.

Both record block arrivals in a ledger and check only the files a micro-batch touches. Counting a file's blocks is
therefore distributed across tasks, however many there are, and completed files add no ongoing cost.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from snapflow.functions.rule import quoted
from snapflow.functions.times import SECOND_US, instant, plus_seconds
from snapflow.operators.blocks import BLOCK_KEY, compute_arrival_progress
from snapflow.operators.keyed import prune_history, lookup, union_tables, summarize
from snapflow.operators.progress import COPY_COMPLETED, COPY_QUEUED, SEGMENTS_QUEUED
from snapflow.sources.folders import ScratchDir
from snapflow.sources.inputs import Inputs
from snapflow.sources.store import Store
from snapflow.sources.table import Table
from snapflow.streaming.deadlines import detect_missed_deadlines
from snapflow.streaming.streams import StreamContext

COPY_TIMEOUT_S = 2 * 3600

_BLOCK_ARRIVAL_SCHEMA = {
    "snapshot_id": "BIGINT",
    "block_name": "STRING",
    "staged_at": "TIMESTAMP",
}
_COPY_EVENT_SCHEMA = {
    "snapshot_id": "BIGINT",
    "marker": "STRING",
    "block_name": "STRING",
    "event_at": "TIMESTAMP",
}
_STALLED_COPY_SCHEMA = {
    "snapshot_id": "BIGINT",
    "deadline": "TIMESTAMP",
    **dict.fromkeys(["listed_blocks", "missing_blocks", "missing_bytes"], "BIGINT"),
}

_IS_COPY_MARKER = f"marker IN ({quoted(COPY_QUEUED, COPY_COMPLETED, SEGMENTS_QUEUED)})"


def completed_copies(store: Store) -> Table:
    """Return the table of completion events written by :func:`detect_completed_copies`."""
    schema = {
        "snapshot_id": "BIGINT",
        "listed_blocks": "BIGINT",
        "file_bytes": "BIGINT",
        "completed_at": "TIMESTAMP",
    }
    return store.table("queues/completed_copies", schema, "snapshot_id")


def detect_completed_copies(context: StreamContext) -> StreamingQuery:
    """Emit one completion event per file, in the micro-batch in which its last expected block arrives."""
    arrivals_table = context.store.table("ledgers/arrivals", _BLOCK_ARRIVAL_SCHEMA)

    def process_batch(batch_df: DataFrame) -> None:
        arrivals_table.append(batch_df)
        source_blocks_df = prune_history(
            batch_df, context.inputs.source_blocks, "snapshot_id"
        )
        staged_blocks_df = prune_history(batch_df, arrivals_table.read(), "snapshot_id")
        completed_df = compute_arrival_progress(
            source_blocks_df, staged_blocks_df
        ).filter("missing_blocks = 0")
        completed_copies(context.store).append(
            completed_df.withColumnRenamed("last_arrival", "completed_at")
        )

    return context.for_each_batch(
        "completed_copies", context.inputs.stream("staged_blocks"), process_batch
    )


class StalledCopyMonitor:
    """Reports each copy that is still incomplete at its deadline once, with its missing block and byte counts.

    The deadline is ``timeout_s`` after the copy was first queued. The watermark is the latest event time of any marker
    or block minus ``lateness_s``, the tolerance for out-of-order events. State is one timer per running copy.
    """

    def __init__(
        self, store: Store, timeout_s: int = COPY_TIMEOUT_S, lateness_s: int = 0
    ):
        self._store = store
        self._timeout_s = timeout_s
        self._lateness_s = lateness_s
        self._events = store.table("ledgers/copy_events", _COPY_EVENT_SCHEMA)
        self._ticks = store.table("ledgers/copy_clock", {"event_at": "TIMESTAMP"})
        self.reports = store.table(
            "failures/stalled_copies", _STALLED_COPY_SCHEMA, "snapshot_id"
        )

    def start(self, context: StreamContext) -> StreamingQuery:
        """Start the streaming query over progress markers and staged blocks."""
        markers_df = context.inputs.stream("progress_markers").selectExpr(
            "snapshot_id", "marker", "done_at AS event_at"
        )
        blocks_df = context.inputs.stream("staged_blocks").selectExpr(
            *BLOCK_KEY, "staged_at AS event_at"
        )
        events_df = union_tables(markers_df, blocks_df, self._ticks.stream())
        # Add 1 ms because a block arriving exactly at the deadline is still on time. Use explode because a filter
        # would be pushed below the watermark and stop block events from advancing it.
        timer_events_df = events_df.withWatermark(
            "event_at", f"{1000 * self._lateness_s + 1} milliseconds"
        ).selectExpr(
            "snapshot_id AS key",
            f"marker = '{COPY_QUEUED}' AS begins",
            f"explode(IF({_IS_COPY_MARKER}, array(unix_micros(event_at)), NULL)) AS at_us",
        )
        timed_out_df = detect_missed_deadlines(
            timer_events_df, self._timeout_s * SECOND_US
        )
        combined_df = union_tables(
            events_df.filter(f"{_IS_COPY_MARKER} OR block_name IS NOT NULL"),
            timed_out_df.selectExpr(
                "key AS snapshot_id", "timestamp_micros(deadline_us) AS deadline"
            ),
        )
        return context.for_each_batch(
            "stalled_copies",
            combined_df,
            lambda batch_df: self._turn(batch_df, context.inputs),
        )

    def advance_clock(self, event_time: datetime) -> None:
        """Advance the watermark with a heartbeat at ``event_time`` so that timers fire while the input is idle."""
        self._ticks.append(
            self._store.spark.sql(f"SELECT {instant(event_time)} AS event_at")
        )

    def pass_all_deadlines(self) -> None:
        """Advance the watermark past every deadline. Call this once the input has ended and been fully processed."""
        heartbeat_expr = plus_seconds.sql(
            "max(event_at)", str(self._timeout_s + self._lateness_s + 1)
        )
        queued_df = self._events.read().filter(f"marker = '{COPY_QUEUED}'")
        self._ticks.append(
            queued_df.selectExpr(f"{heartbeat_expr} AS event_at").dropna()
        )

    def _turn(self, batch_df: DataFrame, inputs: Inputs) -> None:
        with ScratchDir(self._store.spark) as scratch:
            batch_df = scratch.keep(batch_df)
            self._events.append(batch_df.filter("deadline IS NULL"))
            timed_out_df = batch_df.filter("deadline IS NOT NULL").select(
                "snapshot_id", "deadline"
            )
            if not timed_out_df.isEmpty():
                self.reports.append(self._stalled(timed_out_df, inputs.source_blocks))

    def _stalled(
        self, timed_out_df: DataFrame, source_blocks_df: DataFrame
    ) -> DataFrame:
        """Return the timed-out copies that the ledger confirms are stalled.

        The ledger is the source of truth because the timers cannot account for copies whose state has been evicted.
        """
        events_df = prune_history(timed_out_df, self._events.read(), "snapshot_id")
        on_time_df = lookup(
            events_df, timed_out_df, "snapshot_id", where="event_at <= deadline"
        )
        first_deadline = plus_seconds.sql("min(event_at)", str(self._timeout_s))
        is_running_expr = f"bool_and(marker = '{COPY_QUEUED}') AND {first_deadline} = deadline AS is_running"
        running_df = summarize(
            on_time_df.filter("marker IS NOT NULL"),
            timed_out_df.columns,
            is_running_expr,
        ).filter("is_running")
        staged_blocks_df = on_time_df.filter(
            "block_name IS NOT NULL"
        ).withColumnRenamed("event_at", "staged_at")
        progress_df = compute_arrival_progress(
            prune_history(timed_out_df, source_blocks_df, "snapshot_id"),
            staged_blocks_df,
        )
        return running_df.join(progress_df.filter("missing_blocks > 0"), "snapshot_id")
