"""Run context shared by the four stages: inputs, store, settings, clock and scratch space."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from snapflow.functions.rule import quoted
from snapflow.functions.times import DAY_S, instant
from snapflow.jobs.settings import reload_timeline
from snapflow.operators.dead_letters import to_dead_letters
from snapflow.operators.guards import FAILURE_OUTCOMES
from snapflow.operators.messages import with_bodies
from snapflow.operators.progress import COMPLETED
from snapflow.plans.release import Destination
from snapflow.sources.folders import ScratchDir
from snapflow.sources.inputs import Inputs
from snapflow.sources.store import Store

Clock = Callable[[], datetime]

HAS_FAILED = f"outcome IN ({quoted(*FAILURE_OUTCOMES)})"


def wall_clock() -> datetime:
    """Return the current UTC time."""
    return datetime.now(timezone.utc)


def together(spark: SparkSession, *writes: Callable[[], object]) -> list:
    """Run independent writes concurrently and return their results once all have finished."""
    with ThreadPoolExecutor(len(writes)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write)) for write in writes
        ]
        return [future.result() for future in futures]


@dataclass(frozen=True)
class Options:
    """Service-wide settings that apply to all resource types.

    ``sidecars`` enables sidecar files. With ``final_failures``, a rejected message is dead-lettered immediately;
    otherwise it goes to the ``set_aside`` table and the sender may retry. With ``updated_settings``, each message is
    processed using the startup settings plus any updates in effect when it was enqueued.
    """

    segment_ttl_s: int = 3 * DAY_S
    sidecars: Destination | None = None
    final_failures: bool = False
    updated_settings: bool = False


class Run(ScratchDir):
    """Context manager for one pass of one or more stages. DataFrames returned by stages are invalid after it exits."""

    def __init__(
        self,
        inputs: Inputs,
        store: Store,
        now: datetime | None = None,
        options: Options = Options(),
        settings: DataFrame | None = None,
        run_id: str | None = None,
    ):
        super().__init__(inputs.spark)
        self.inputs = inputs
        self.store = store
        self.now = now or wall_clock()
        self.options = options
        self.settings = inputs.type_settings if settings is None else settings
        if settings is None and options.updated_settings:
            self.settings = reload_timeline(
                store, self.settings, inputs.setting_updates
            )
        self.run_id = run_id or uuid.uuid4().hex

    def together(self, *writes: Callable[[], object]) -> list:
        """Run independent writes concurrently."""
        return together(self.inputs.spark, *writes)

    def mark(self, completed: DataFrame, marker: str) -> None:
        """Append progress markers for the ``completed`` work. Call this only after its output has been written."""
        self.store.progress.append(
            completed.selectExpr(
                "snapshot_id",
                f"'{marker}' AS marker",
                "segment_index" if marker == COMPLETED else "NULL AS segment_index",
                f"{instant(self.now)} AS done_at",
                f"{quoted(self.run_id)} AS run_id",
            )
        )

    def set_aside(
        self, evaluated: DataFrame, messages: DataFrame | None = None
    ) -> None:
        """Store the rejected messages from ``evaluated`` in full, using their outcome as the failure reason.

        If their bodies were dropped, pass ``messages`` to restore them.
        """
        rejected = evaluated.filter(HAS_FAILED).selectExpr(
            "*",
            "1 AS attempts",
            f"{instant(self.now)} AS failed_at",
            "outcome AS reason",
        )
        table = (
            self.store.dead_letters
            if self.options.final_failures
            else self.store.set_aside
        )
        table.append(
            to_dead_letters(
                rejected if messages is None else with_bodies(rejected, messages)
            )
        )
