"""Hourly event-time windows for snapshots: final counts emitted once, plus a table of late-arriving rows.

Spark's watermark advances only between batches and silently drops rows behind it, so relying on it alone would make
the counts depend on batch boundaries. The work is therefore split across two streams. The first tracks the exact
arrival that closed each hour and routes later rows to the late table. The second aggregates only on-time rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snapflow.functions.times import hour_start, plus_seconds
from snapflow.jobs.run import together
from snapflow.operators.keyed import prune_history, lookup, union_tables, summarize
from snapflow.operators.messages import deduplicate_messages
from snapflow.sources.folders import ScratchDir
from snapflow.sources.schemas import NOTIFICATIONS
from snapflow.sources.store import Store
from snapflow.streaming.streams import StreamContext, wait_for

GRACE_S = 3600

_CLOSED_HOUR_SCHEMA = {"hour_start": "TIMESTAMP", "closed_at": "TIMESTAMP"}
_COUNTS_SCHEMA = {"message_count": "BIGINT", "snapshot_count": "BIGINT"}
_ON_TIME_SCHEMA = {
    name: NOTIFICATIONS[name] for name in ("message_id", "snapshot_id", "event_ts")
}
_WATERMARK_SCHEMA = {
    "open_from": "TIMESTAMP",
    "batch_id": "BIGINT",
    "received_ts": "TIMESTAMP",
}


class HourlyWindowFinalizer:
    """Closes each hourly window on the first notification whose ``event_ts`` is at least ``grace_s`` past its end.

    Notifications are expected in ``received_ts`` order. Those that arrive in a later batch for a closed hour are late
    regardless of their ``received_ts``, so an emitted hour never changes and no notification is lost.
    """

    def __init__(self, store: Store, grace_s: int = GRACE_S):
        self._store, self._grace_s = store, grace_s
        self._advances = store.table("hours/advances", _WATERMARK_SCHEMA, "open_from")
        self._on_time = store.table("hours/on_time", _ON_TIME_SCHEMA, "message_id")
        self.late = store.table(
            "hours/late", {**NOTIFICATIONS, **_CLOSED_HOUR_SCHEMA}, "message_id"
        )
        self.closed = store.table(
            "hours/closed", {**_CLOSED_HOUR_SCHEMA, **_COUNTS_SCHEMA}, "hour_start"
        )

    def start(self, streams: StreamContext) -> list[StreamingQuery]:
        """Start two streams: one splits notifications into on-time and late, the other counts the on-time ones."""
        notifications = streams.inputs.stream("notifications")
        routing_query = streams.start(
            "hours/sort", notifications.writeStream.foreachBatch(self._sort)
        )
        if not streams.every:
            wait_for(routing_query)
        on_time = self._on_time.stream().withWatermark(
            "event_ts", f"{self._grace_s} seconds"
        )
        per_snapshot = on_time.groupBy(
            F.window("event_ts", "1 hour"), "snapshot_id"
        ).count()
        hourly_counts = summarize(
            per_snapshot,
            "window",
            "sum(count) AS message_count",
            "count(*) AS snapshot_count",
        )
        return [
            routing_query,
            streams.for_each_batch("hours/count", hourly_counts, self._emit),
        ]

    def report(self) -> DataFrame:
        """Return each closed hour that has messages, with its emitted counts and current ``late_count``."""
        rows = union_tables(
            self.closed.read(),
            self.late.read().select(*_CLOSED_HOUR_SCHEMA, "message_id"),
        )
        count_exprs = (f"coalesce(max({name}), 0) AS {name}" for name in _COUNTS_SCHEMA)
        return summarize(
            rows,
            list(_CLOSED_HOUR_SCHEMA),
            *count_exprs,
            "count(message_id) AS late_count",
        )

    def _sort(self, batch: DataFrame, batch_id: int) -> None:
        open_from = hour_start.sql(plus_seconds.sql("event_ts", str(-self._grace_s)))
        is_late = f"(received_ts > closed_at OR closed_in < {batch_id}) IS TRUE"
        with ScratchDir(self._store.spark) as scratch:
            batch = scratch.keep(
                deduplicate_messages(batch).withColumn(
                    "hour_start", hour_start("event_ts")
                )
            )
            watermarks = summarize(
                batch, f"{open_from} AS open_from", "min(received_ts) AS received_ts"
            )
            self._advances.append(watermarks.withColumn("batch_id", F.lit(batch_id)))
            enriched = lookup(batch, scratch.keep(self._closings(batch)), "hour_start")
            already_counted = prune_history(batch, self._on_time.read(), "snapshot_id")
            together(
                self._store.spark,
                lambda: self._on_time.append(enriched.filter(f"NOT {is_late}")),
                lambda: self.late.append(
                    enriched.filter(is_late).join(
                        already_counted, "message_id", "left_anti"
                    )
                ),
            )

    def _emit(self, windows: DataFrame) -> None:
        with ScratchDir(self._store.spark) as scratch:
            hourly_counts = scratch.keep(
                windows.selectExpr("window.start AS hour_start", *_COUNTS_SCHEMA)
            )
            if not hourly_counts.isEmpty():
                self.closed.append(
                    hourly_counts.join(self._closings(hourly_counts), "hour_start")
                )

    def _closings(self, df: DataFrame) -> DataFrame:
        """Return the arrival time and batch ID that closed each hour in ``df``, or nulls if it is still open.

        The unpartitioned window holds only one row per hour, regardless of the number of notifications.
        """
        advance_expr = "struct(batch_id, received_ts) AS advance"
        watermarks = self._advances.read().selectExpr(
            "open_from AS hour_start", advance_expr
        )
        hours = summarize(
            union_tables(df.select("hour_start"), watermarks),
            "hour_start",
            "min(advance) AS advance",
        )
        later_hours = (
            "ORDER BY hour_start DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        )
        return hours.selectExpr(
            "hour_start", f"min(advance) OVER ({later_hours}) AS closing"
        ).selectExpr(
            "hour_start",
            "closing.received_ts AS closed_at",
            "closing.batch_id AS closed_in",
        )
