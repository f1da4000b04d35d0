"""Helpers for running streaming queries against a store: checkpoints, triggers, state and sinks."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from snapflow.jobs.run import Clock, wall_clock
from snapflow.operators.keyed import get_first_per_group
from snapflow.sources.inputs import Inputs
from snapflow.sources.schemas import Schema, to_ddl
from snapflow.sources.store import Store
from snapflow.sources.table import Table

_QUERY_START_LOCK = threading.Lock()
_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"

# Streams that accept arbitrarily late rows have no watermark to bound their state, so store it on disk, not the heap.
STATE_STORE_SETTINGS = {
    _STATE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


@dataclass(frozen=True)
class StreamContext:
    """The inputs, store, trigger interval and clock shared by streaming jobs.

    If ``every`` is set (such as "1 minute"), queries run until stopped. Otherwise they process the available data
    and terminate, which suits periodic runs from a scheduler.
    """

    inputs: Inputs
    store: Store
    every: str | None = None
    clock: Clock = wall_clock

    def for_each_batch(
        self,
        name: str,
        df: DataFrame,
        handler: Callable[[DataFrame], object],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``handler`` on each micro-batch. The last batch may be replayed after a restart."""
        return self.start(
            name,
            df.writeStream.outputMode(mode).foreachBatch(
                lambda batch, _: handler(batch)
            ),
        )

    def to_files(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> StreamingQuery:
        """Append ``df`` to the Parquet directory ``name`` with exactly-once semantics."""
        writer = df.writeStream.format("parquet").option("path", self.store.path(name))
        return self.start(name, writer.partitionBy(*partition_by))

    def read_files(self, name: str, schema: Schema) -> DataFrame:
        """Read the rows that :meth:`to_files` has committed so far."""
        return self.store.spark.read.schema(to_ddl(schema)).parquet(
            self.store.path(name)
        )

    def with_heartbeat(self, df: DataFrame) -> DataFrame:
        """Add an all-null row to every trigger so that time-based work runs even when there is no new input."""
        heartbeats = (
            self.store.spark.readStream.format("rate-micro-batch")
            .options(rowsPerBatch=1, numPartitions=1)
            .load()
        )
        return df.unionByName(heartbeats.select(), allowMissingColumns=True)

    def start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        """Start a streaming query, resuming from its checkpoint in the store."""
        writer = (
            writer.trigger(processingTime=self.every)
            if self.every
            else writer.trigger(availableNow=True)
        )
        writer = writer.queryName(self.store.path(name))
        with _use_rocksdb_state_store(self.store.spark):
            return writer.option(
                "checkpointLocation", self.store.path(f"checkpoints/{name}")
            ).start()


@dataclass(frozen=True)
class CounterTable:
    """A running aggregate stored as a table. Each batch appends its updated rows; reads return the latest per key."""

    name: str
    key: Schema
    values: Schema

    def keep_current(
        self, streams: StreamContext, aggregate: DataFrame
    ) -> StreamingQuery:
        """Start the stream that maintains the table."""
        table = self._table(streams.store)
        writer = aggregate.writeStream.outputMode("update").foreachBatch(
            lambda updates, batch_id: table.append(
                updates.selectExpr("*", f"{batch_id} AS batch_id")
            )
        )
        return streams.start(self.name, writer)

    def read(self, store: Store) -> DataFrame:
        """Return the current value of every counter."""
        return get_first_per_group(
            self._table(store).read(), list(self.key), "-batch_id"
        ).drop("batch_id")

    def _table(self, store: Store) -> Table:
        return store.table(
            f"counters/{self.name}", {**self.key, **self.values, "batch_id": "BIGINT"}
        )


def wait_for(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any unset :data:`STATE_STORE_SETTINGS` while a starting query copies the session config.

    Nothing is applied if the session already has a state store provider configured.
    """
    with _QUERY_START_LOCK:
        configured_keys = {
            key for key in STATE_STORE_SETTINGS if spark.conf.get(key, None)
        }
        temporary_keys = (
            set()
            if _STATE_PROVIDER_KEY in configured_keys
            else STATE_STORE_SETTINGS.keys() - configured_keys
        )
        try:
            for key in temporary_keys:
                spark.conf.set(key, STATE_STORE_SETTINGS[key])
            yield
        finally:
            for key in temporary_keys:
                spark.conf.unset(key)
