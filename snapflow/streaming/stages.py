"""The four stages as streams. They run the same code as the batch jobs, one micro-batch at a time."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from snapflow.functions.rule import quoted
from snapflow.jobs.copy_stages import await_copy, start_copy
from snapflow.jobs.fanout import create_fanout_run
from snapflow.jobs.process_stage import process_segments
from snapflow.jobs.run import Options, Run, together
from snapflow.jobs.service import serve_once
from snapflow.operators.dead_letters import build_undeliverable_dead_letters
from snapflow.operators.keyed import lookup, union_tables
from snapflow.operators.messages import AWAIT_COPY, PROCESS, STAGES, START_COPY
from snapflow.sources.folders import ScratchDir
from snapflow.sources.table import Table
from snapflow.streaming.streams import StreamContext, wait_for

_SERVICE_INPUTS = (
    "notifications",
    "queue_messages",
    "staged_blocks",
    "setting_updates",
)


def plan_copies(streams: StreamContext, options: Options = Options()) -> StreamingQuery:
    """Start only the first stage. Planned snapshots are tracked in the progress ledger, not in streaming state."""

    def plan_batch(notifications: DataFrame) -> None:
        with Run(streams.inputs, streams.store, streams.clock(), options) as run:
            start_copy(run, notifications)

    return streams.for_each_batch(
        START_COPY, streams.inputs.stream("notifications"), plan_batch
    )


def start_fanout(
    streams: StreamContext, options: Options = Options()
) -> list[StreamingQuery]:
    """Start one stream per stage, each reading the stored output of the previous stage.

    Stage three does not poll. A snapshot is checked whenever its await message or one of its blocks is stored, so
    it advances when the last of them arrives, however late.
    """
    inputs, store = streams.inputs, streams.store

    def plan_batch(notifications: DataFrame) -> None:
        with create_fanout_run(inputs, store, streams.clock(), options) as run:
            start_copy(run, notifications)

    def commit_batch(snapshot_ids: DataFrame) -> None:
        with create_fanout_run(inputs, store, streams.clock(), options) as run:
            await_messages = lookup(
                store.queue(AWAIT_COPY).read(),
                run.keep(snapshot_ids.distinct()),
                "snapshot_id",
                "left_semi",
            )
            await_copy(run, run.keep(await_messages), by_content=True)

    def process_batch(messages: DataFrame) -> None:
        with create_fanout_run(inputs, store, streams.clock(), options) as run:
            process_segments(run, messages)

    updated_snapshots = (
        store.queue(AWAIT_COPY)
        .stream()
        .select("snapshot_id")
        .union(store.staged.stream().select("snapshot_id"))
    )
    phases = (
        {
            "fanout/start_copy": (inputs.stream("notifications"), plan_batch),
            "fanout/block_copy": (inputs.stream("staged_blocks"), store.staged.receive),
        },
        {"fanout/await_copy": (updated_snapshots, commit_batch)},
        {"fanout/process": (store.queue(PROCESS).stream(), process_batch)},
    )
    queries = []
    for phase in phases:
        # An availableNow query sees only the data present when it starts, so upstream queries must finish first.
        if not streams.every:
            wait_for(*queries)
        queries += [
            streams.for_each_batch(name, df, handler)
            for name, (df, handler) in phase.items()
        ]
    return queries


def serve(streams: StreamContext, options: Options = Options()) -> StreamingQuery:
    """Start the live service. Each trigger stores the new input and then runs one service cycle.

    A cycle runs the four stages with their retries, dead-letter handling and retention; see
    :func:`snapflow.jobs.service.serve_once`. Setting updates are ingested as input and need no restart.
    """
    inputs, store = streams.inputs, streams.store

    def write_if_nonempty(table: Table, df: DataFrame) -> None:
        if not df.isEmpty():
            table.receive(df)

    def process_batch(batch: DataFrame) -> None:
        now = streams.clock()
        with ScratchDir(store.spark) as scratch:
            batch = scratch.keep(batch)
            by_input = {
                name: batch.filter(f"{name} IS NOT NULL").select(f"{name}.*")
                for name in _SERVICE_INPUTS
            }
            unroutable = by_input["queue_messages"].filter(
                f"stage NOT IN ({quoted(*STAGES[1:])})"
            )
            writes = [
                (store.queue(START_COPY), by_input["notifications"]),
                *(
                    (
                        store.queue(stage),
                        by_input["queue_messages"].filter(f"stage = '{stage}'"),
                    )
                    for stage in STAGES[1:]
                ),
                (store.staged, by_input["staged_blocks"]),
                (store.setting_updates, by_input["setting_updates"]),
                (
                    store.dead_letters,
                    build_undeliverable_dead_letters(unroutable, "unknown_stage", now),
                ),
            ]
            together(
                store.spark,
                *(partial(write_if_nonempty, table, df) for table, df in writes),
            )
        serve_once(inputs, store, now, options)

    incoming = union_tables(
        *(
            inputs.stream(name).selectExpr(f"struct(*) AS {name}")
            for name in _SERVICE_INPUTS
        )
    )
    return streams.for_each_batch(
        "service", streams.with_heartbeat(incoming), process_batch
    )
