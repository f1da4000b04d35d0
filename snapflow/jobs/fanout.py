"""Main entry point: consume snapshot notifications and publish partition files with their own notifications."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from snapflow.jobs.copy_stages import await_copy, start_copy
from snapflow.jobs.process_stage import process_segments
from snapflow.jobs.run import Options, Run
from snapflow.operators.messages import AWAIT_COPY, PROCESS
from snapflow.sources.inputs import Inputs
from snapflow.sources.store import Store


def fan_out(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    now: datetime | None = None,
    options: Options = Options(),
) -> DataFrame:
    """Run the pipeline for each snapshot notification, and return all notifications published in ``output_dir``.

    Planned block copies stay queued for the storage workers, which log to the ``staged_blocks`` input table.
    A snapshot with missing blocks is deferred to a later run. Runs are incremental: they read and publish
    only new data. A failed segment is not retried until its dead letter is replayed.
    """
    inputs = Inputs(spark, input_dir)
    store = Store.continuing(inputs, output_dir, ["staged_blocks"])
    with create_fanout_run(inputs, store, now, options) as run:
        start_copy(run, inputs.notifications)
        await_copy(run, store.queue(AWAIT_COPY).read(), by_content=True)
        process_segments(
            run,
            store.queue(PROCESS)
            .read()
            .join(store.dead_letters.read(), "message_id", "left_anti"),
        )
    return store.published.read()


def create_fanout_run(
    inputs: Inputs, store: Store, now: datetime | None, options: Options
) -> Run:
    """Create a run for directly chained stages. There is no redelivery, so rejected messages are dead-lettered."""
    return Run(inputs, store, now, replace(options, final_failures=True))
