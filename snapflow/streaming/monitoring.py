"""Metrics observed during batch processing, and a per-batch progress log. Neither needs an extra scan of the data."""

from __future__ import annotations

import json
import threading
from collections import Counter, defaultdict
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from snapflow.operators.records import DISPOSITION_COUNTS, count_dispositions
from snapflow.sources import folders
from snapflow.sources.schemas import to_ddl
from snapflow.sources.store import Store

BATCH_LOG_SCHEMA = {
    "stream": "STRING",
    "batch_id": "BIGINT",
    "started_at": "TIMESTAMP",
    "duration_ms": "BIGINT",
    "input_rows": "BIGINT",
    "state_rows": "BIGINT",
    "dropped_rows": "BIGINT",
    "watermark": "TIMESTAMP",
    "counters": "MAP<STRING, BIGINT>",
}

MAX_TRACKED_PAIRS = 10_000

_NORMALIZED_TYPE_EXPR = "coalesce(lower(resource_type), '')"
_OBSERVATION_NAME = "counters"
_LAST_REPORT_WAIT_S = 60


def observe_counters(
    df: DataFrame,
    counters: Mapping[str, str],
    observation: Observation | str = _OBSERVATION_NAME,
) -> DataFrame:
    """Attach named SQL aggregates to ``df`` as observed metrics, reported to :class:`BatchLog` by default."""
    return df.observe(
        observation,
        *(F.expr(aggregate).alias(name) for name, aggregate in counters.items()),
    )


class RecordOutcomeCounter:
    """Counts a batch's records during the write, by lowercased resource type (null as empty) and disposition.

    Observations do not support grouping, so this uses a top-k sketch, which is exact up to ``pairs`` distinct values.
    Use it in a stream's own session only: Spark 4.1 cannot serialize MLlib models from a session that has used ``observe``.
    """

    def __init__(self, pairs: int = MAX_TRACKED_PAIRS):
        self._sketch = f"approx_top_k(concat(fate, ' ', {_NORMALIZED_TYPE_EXPR}), {pairs}, {pairs})"
        self._observation = Observation()

    def of(self, records: DataFrame) -> DataFrame:
        """Attach the observation. Retried tasks count once, provided there is no shuffle between here and the write."""
        return observe_counters(
            records, {"pairs": self._sketch, **DISPOSITION_COUNTS}, self._observation
        )

    def per_type(self, records: DataFrame) -> DataFrame:
        """Return counts per type, rescanning ``records`` only if the sketch overflowed and disagrees with the totals."""
        totals = self._observation.get
        by_type = defaultdict(Counter)
        for pair, count in totals.pop("pairs"):
            disposition, _, resource_type = pair.partition(" ")
            by_type[resource_type].update({disposition: count, "total": count})
        if sum(by_type.values(), Counter()) != Counter(totals):
            return count_dispositions(
                records, f"{_NORMALIZED_TYPE_EXPR} AS resource_type"
            )
        counts = {
            name: pa.array([counter[name] for counter in by_type.values()], pa.int64())
            for name in DISPOSITION_COUNTS
        }
        return records.sparkSession.createDataFrame(
            pa.table({"resource_type": pa.array(by_type, pa.string()), **counts})
        )


class BatchLog(StreamingQueryListener):
    """Context manager that logs each batch of the store's streams as a :data:`BATCH_LOG_SCHEMA` row.

    The ``counters`` column comes from :func:`observe_counters`. Intended for monitoring only: a batch that finishes
    just before a driver failure is not logged, and rows that a batch recomputes are counted twice.
    """

    def __init__(self, store: Store):
        self._store = store
        self._folder = store.path("counters/batches")
        self._running = set()
        self._changed = threading.Condition()

    def __enter__(self):
        self._store.spark.streams.addListener(self)
        return self

    def __exit__(self, *exc_info) -> None:
        """Wait for the streams' final events, which arrive on another thread, then remove the listener."""
        with self._changed:
            self._changed.wait_for(lambda: not self._running, _LAST_REPORT_WAIT_S)
        self._store.spark.streams.removeListener(self)

    def read(self) -> DataFrame:
        """Return all batches logged in this store."""
        folders.create(self._store.spark, self._folder)
        return self._store.spark.read.schema(to_ddl(BATCH_LOG_SCHEMA)).json(
            self._folder, recursiveFileLookup=True
        )

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if (event.name or "").startswith(self._store.path("")):
            self._running.add(event.runId)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        if progress.runId not in self._running or "addBatch" not in progress.durationMs:
            return
        counters = progress.observedMetrics.get(_OBSERVATION_NAME)
        entry = {
            "stream": progress.name.removeprefix(self._store.path("")),
            "batch_id": progress.batchId,
            "started_at": progress.timestamp,
            "duration_ms": progress.batchDuration,
            "input_rows": progress.numInputRows,
            "state_rows": sum(state.numRowsTotal for state in progress.stateOperators),
            "dropped_rows": sum(
                state.numRowsDroppedByWatermark for state in progress.stateOperators
            ),
            "watermark": progress.eventTime.get("watermark"),
            "counters": counters and counters.asDict(),
        }
        path = f"{self._folder}/{entry['stream']}/{progress.batchId}.json"
        folders.write_text(self._store.spark, path, json.dumps(entry))

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        with self._changed:
            self._running.discard(event.runId)
            self._changed.notify_all()
