"""A calendar queue: an append-only table partitioned by the time each row becomes due."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from math import inf

from pyspark.sql import DataFrame, SparkSession

from snapflow.functions.times import DAY_S, instant
from snapflow.sources import folders
from snapflow.sources.schemas import Schema, to_ddl

SLOT_S = 900


@dataclass(frozen=True)
class TimeSlotTable:
    """Parquet files under ``path``, partitioned by ``day`` and ``slot``, both start times in Unix epoch seconds.

    Each poll (:meth:`turn`) scans only the slots between the previous poll time and its own, however many rows other
    slots hold. ``slot_s`` must divide a day evenly and must not change. Delivery is at-least-once because interrupted
    polls and writes are retried, so consumers must deduplicate by key.
    """

    spark: SparkSession
    path: str
    schema: Schema
    due: str
    slot_s: int = SLOT_S

    def __post_init__(self) -> None:
        if self.slot_s < 1 or DAY_S % self.slot_s:
            raise ValueError(f"Slots of {self.slot_s} seconds do not divide a day")

    def file(self, df: DataFrame) -> None:
        """Enqueue rows that are not due in the current poll. Skewed slots are split across tasks."""
        due_epoch_s = f"unix_seconds({self.due})"
        partition_widths = {"day": DAY_S, "slot": self.slot_s}
        partition_exprs = (
            f"{due_epoch_s} - pmod({due_epoch_s}, {width_s}) AS {name}"
            for name, width_s in partition_widths.items()
        )
        partitioned_df = df.selectExpr(*self.schema, *partition_exprs).hint(
            "rebalance", *partition_widths
        )
        partitioned_df.sortWithinPartitions(*partition_widths, self.due).write.parquet(
            f"{self.path}/slots", "append", list(partition_widths)
        )

    @contextmanager
    def turn(self, now: datetime) -> Iterator[DataFrame]:
        """Yield the rows that became due since the last poll, and checkpoint ``now`` if the block succeeds."""
        last_poll_at = self._last_turn()
        due_df = self._scan(list(self._slots(last_poll_at, now))).filter(
            f"{self.due} <= {instant(now)}"
        )
        yield (
            due_df.filter(f"{self.due} > {instant(last_poll_at)}")
            if last_poll_at
            else due_df
        )
        folders.write_text(self.spark, f"{self.path}/last_turn", now.isoformat())

    def waiting(self) -> DataFrame:
        """Return the rows that were not yet due at the last poll."""
        last_poll_at = self._last_turn()
        df = self._scan(list(self._slots(last_poll_at, None)))
        return (
            df.filter(f"{self.due} > {instant(last_poll_at)}") if last_poll_at else df
        )

    def _last_turn(self) -> datetime | None:
        """Return the last poll time, if any. A checkpoint left empty by a crash only causes redelivery of old rows."""
        checkpoint = folders.read_text(self.spark, f"{self.path}/last_turn")
        return datetime.fromisoformat(checkpoint) if checkpoint else None

    def _slots(self, since: datetime | None, until: datetime | None) -> Iterator[str]:
        start_s = since.timestamp() if since else -inf
        end_s = until.timestamp() if until else inf

        def list_partitions_in_range(
            parent_dir: str, partition_col: str, width_s: int
        ) -> Iterator[str]:
            for dir_name in folders.list_dir_names(self.spark, parent_dir):
                if (
                    dir_name.startswith(f"{partition_col}=")
                    and start_s - width_s < int(dir_name.partition("=")[2]) <= end_s
                ):
                    yield f"{parent_dir}/{dir_name}"

        for day_dir in list_partitions_in_range(f"{self.path}/slots", "day", DAY_S):
            yield from list_partitions_in_range(day_dir, "slot", self.slot_s)

    def _scan(self, slot_dirs: list[str]) -> DataFrame:
        return self.spark.read.schema(to_ddl(self.schema)).parquet(*slot_dirs)
