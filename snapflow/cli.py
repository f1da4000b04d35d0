"""Split snapshot files into key-partitioned files, and manage the supporting queues and state tables."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from snapflow.jobs import dead_letters, grooming, service
from snapflow.jobs.content import check_snapshot_files
from snapflow.jobs.fanout import fan_out
from snapflow.jobs.leftovers import sweep
from snapflow.jobs.lost_segments import requeue_lost_segments
from snapflow.jobs.process_stage import audit_segments
from snapflow.jobs.repairs import repair_published, verify_published
from snapflow.jobs.run import Options, Run, wall_clock
from snapflow.jobs.segment_text import parse_indexed
from snapflow.jobs.settings import reload_settings
from snapflow.jobs.source_files import SourceFiles
from snapflow.jobs.working_files import commit_and_process, verify_files
from snapflow.operators.attempts import get_exhausted_messages
from snapflow.operators.dead_letters import build_all_dead_letters
from snapflow.operators.messages import PROCESS
from snapflow.plans.release import Destination
from snapflow.queries.catalog import discover_queries
from snapflow.session import build_session
from snapflow.sources.inputs import Inputs
from snapflow.sources.snapshot_files import import_snapshot_files
from snapflow.sources.store import Store
from snapflow.streaming import stages
from snapflow.streaming.copies import StalledCopyMonitor
from snapflow.streaming.delivery import NotificationConsumer
from snapflow.streaming.hours import HourlyWindowFinalizer
from snapflow.streaming.monitoring import BatchLog
from snapflow.streaming.streams import StreamContext, wait_for


class Commands:
    """CLI handlers, one method per command. Batch commands print a short summary and write full output to the store."""

    def __init__(self, spark: SparkSession, arguments: argparse.Namespace):
        self._spark = spark
        self._arguments = arguments
        self._inputs = Inputs(spark, arguments.input)
        self._options = Options(
            segment_ttl_s=arguments.segment_ttl,
            sidecars=Destination(*arguments.sidecars) if arguments.sidecars else None,
            updated_settings=arguments.updated_settings,
        )

    def import_files(self) -> None:
        """import the SNAPSHOT_ID.json files in --input into the lines table in --output"""
        import_snapshot_files(
            self._spark,
            self._arguments.input,
            self._arguments.output,
            self._arguments.any_layout,
        )

    def check_files(self) -> None:
        """count lines and documents in the SNAPSHOT_ID.json files in --input, and quarantine malformed lines"""
        counts = check_snapshot_files(self._store(), self._arguments.input)
        counts.selectExpr(
            "count(*) AS files",
            "sum(document_count) AS documents",
            "sum(broken_lines) AS broken",
        ).show()

    def fanout(self) -> None:
        """run all four stages for the incoming snapshot notifications"""
        published = fan_out(
            self._spark,
            self._arguments.input,
            self._arguments.output,
            self._now(),
            self._options,
        )
        published.selectExpr(
            "count(*) AS files",
            "sum(record_count) AS records",
            "sum(blob_size) AS bytes",
        ).show()

    def resume(self) -> None:
        """resume the service from its persisted queues, state tables and blob listing"""
        status = service.resume(
            self._spark,
            self._arguments.input,
            self._arguments.output,
            self._now(),
            self._options,
        )
        status.groupBy("reached").count().show()

    def stage(self) -> None:
        """run one stage on its queue"""
        name = self._arguments.name
        store = self._store(*service.STORED_STATE)
        with Run(self._inputs, store, self._now(), self._options) as run:
            service.STAGE_JOBS[name](run, store.queue(name).read()).groupBy(
                "outcome"
            ).count().show()

    def process_files(self) -> None:
        """process pending segments directly from the files in --files, whose documents may have any layout"""
        store = self._store(*service.STORED_STATE)
        files = SourceFiles(self._arguments.files)
        with Run(self._inputs, store, self._now(), self._options) as run:
            files.process(run, store.queue(PROCESS).read()).groupBy(
                "outcome"
            ).count().show()

    def commit_files(self) -> None:
        """copy each snapshot block by block, commit and verify its working file, and process segments from that file"""
        store = self._store(*service.STORED_STATE)
        with Run(self._inputs, store, self._now(), self._options) as run:
            commit_and_process(run, store.queue(PROCESS).read()).groupBy(
                "is_intact"
            ).count().show()

    def verify_files(self) -> None:
        """re-read the committed working files and compare their checksums with the source checksums"""
        store = self._store()
        store.save("reports/verified_files", verify_files(store)).groupBy(
            "is_intact"
        ).count().show()

    def requeue_lost(self) -> None:
        """requeue unfinished segments that no pending message will process"""
        with Run(self._inputs, self._store(*service.STORED_STATE), self._now()) as run:
            requeue_lost_segments(run).groupBy("decision").count().show()

    def audit(self) -> None:
        """count the stored partition files and documents, and compare with the number of files in notifications"""
        store = self._store()
        store.save("reports/audit", audit_segments(store)).selectExpr(
            "sum(file_count) AS files",
            "sum(record_count) AS records",
            "sum(notified_files) AS announced",
        ).show()

    def verify_published(self) -> None:
        """re-read the published files and validate them against their notifications"""
        store = self._store("stored_blobs")
        store.save("reports/verified_partitions", verify_published(store)).groupBy(
            "file_state"
        ).count().show()

    def repair_published(self) -> None:
        """republish segments with missing or modified files"""
        store = self._store(*service.STORED_STATE)
        source = (
            SourceFiles(self._arguments.files).parse
            if self._arguments.files
            else parse_indexed
        )
        with Run(self._inputs, store, self._now(), self._options) as run:
            repair_published(run, store.queue(PROCESS).read(), source=source).groupBy(
                "outcome"
            ).count().show()

    def sweep(self) -> None:
        """find orphaned files that no notification references, and remove them from the blob listing"""
        files = sweep(self._store("progress_markers", "stored_blobs"))
        files.groupBy("file_state", "is_leftover").count().show()

    def dead_letters(self) -> None:
        """move messages that have exhausted their retries to the replay store"""
        inputs = self._inputs
        exhausted = get_exhausted_messages(
            inputs.delivery_attempts, inputs.stage_policies
        )
        dead_letters_df = build_all_dead_letters(
            inputs.notifications, inputs.queue_messages, exhausted
        )
        dead_letters.store_dead_letters(self._store(), dead_letters_df).groupBy(
            "message_type"
        ).count().show()

    def replay(self) -> None:
        """requeue dead letters whose work is still pending"""
        decisions = dead_letters.replay(
            self._store("progress_markers"), self._inputs.queue_messages, self._now()
        )
        decisions.groupBy("decision").count().show()

    def groom(self) -> None:
        """remove expired containers from the working store's blob listing"""
        decisions = grooming.groom(
            self._store("stored_blobs"), self._inputs.type_settings, self._now()
        )
        decisions.groupBy("verdict").count().show()

    def reload_settings(self) -> None:
        """apply the log of setting updates"""
        reload_settings(self._store(), self._inputs.setting_updates).groupBy(
            "setting"
        ).count().show()

    def stream_fanout(self) -> None:
        """run the four stages as chained streams"""
        with BatchLog(self._store()):
            wait_for(*stages.start_fanout(self._streams(), self._options))

    def serve(self) -> None:
        """run the stages, retries, dead-letter handling and retention as one stream"""
        with BatchLog(self._store()):
            wait_for(
                stages.serve(
                    self._streams("progress_markers", "stored_blobs"), self._options
                )
            )

    def deliver(self) -> None:
        """load each published file once its notification is visible, and retry unreadable ones until they expire"""
        streams = self._streams()
        with BatchLog(streams.store):
            wait_for(NotificationConsumer(streams.store).start(streams))

    def watch(self) -> None:
        """report stalled copies and finalize hourly snapshot-time windows"""
        streams = self._streams()
        with BatchLog(streams.store):
            wait_for(
                StalledCopyMonitor(streams.store).start(streams),
                *HourlyWindowFinalizer(streams.store).start(streams),
            )

    def query(self) -> None:
        """write the result of one query to a new Parquet directory"""
        query = discover_queries()[self._arguments.name]
        now = self._now()
        time_kwargs = {"now": now, "as_of": now, "clock_times": [now]}
        kwargs = {
            name: value
            for name, value in time_kwargs.items()
            if name in inspect.signature(query).parameters
        }
        query(self._spark, self._arguments.input, **kwargs).write.parquet(
            self._arguments.output
        )

    def _now(self) -> datetime:
        return self._arguments.now or wall_clock()

    def _store(self, *inherited_tables: str) -> Store:
        return Store.continuing(self._inputs, self._arguments.output, inherited_tables)

    def _streams(self, *inherited_tables: str) -> StreamContext:
        return StreamContext(
            self._inputs,
            self._store(*inherited_tables),
            self._arguments.every,
            self._now,
        )


def iso_time(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per public method of :class:`Commands`."""
    parent_parser = argparse.ArgumentParser(add_help=False)
    parent_parser.add_argument(
        "--input", required=True, help="folder of the input tables"
    )
    parent_parser.add_argument(
        "--output",
        required=True,
        help="folder of the store; use the same one to continue",
    )
    parent_parser.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )

    parser = argparse.ArgumentParser(prog="snapflow", description=__doc__)
    parser.set_defaults(
        now=None,
        sidecars=None,
        segment_ttl=Options.segment_ttl_s,
        updated_settings=False,
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    commands = {}
    for name, method in vars(Commands).items():
        if not name.startswith("_"):
            commands[name] = subparsers.add_parser(
                name.replace("_", "-"), parents=[parent_parser], help=method.__doc__
            )
            commands[name].set_defaults(command=method)

    commands["import_files"].add_argument(
        "--any-layout",
        action="store_true",
        help="documents may span lines, or share one without end",
    )
    commands["stage"].add_argument("name", choices=service.STAGE_JOBS)
    commands["query"].add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    for name in ("process_files", "repair_published"):
        commands[name].add_argument(
            "--files",
            required=name == "process_files",
            help="folder of files SNAPSHOT_ID.json to read the text from",
        )
    batch_commands = (
        "fanout",
        "resume",
        "stage",
        "process_files",
        "commit_files",
        "repair_published",
    )
    streaming_commands = ("stream_fanout", "serve")
    publishing_commands = (*batch_commands, *streaming_commands)
    for name in (
        *publishing_commands,
        "replay",
        "requeue_lost",
        "groom",
        "deliver",
        "query",
    ):
        commands[name].add_argument(
            "--now",
            type=iso_time,
            help="clock time to work with, instead of the present",
        )
    for name in publishing_commands:
        commands[name].add_argument(
            "--sidecars",
            nargs=2,
            metavar=("ACCOUNT", "QUEUE"),
            help="write sidecar files",
        )
        commands[name].add_argument(
            "--segment-ttl",
            type=int,
            default=Options.segment_ttl_s,
            help="seconds that a segment message lives",
        )
    for name in (*batch_commands, "stream_fanout"):
        commands[name].add_argument(
            "--updated-settings",
            action="store_true",
            help="apply the updates in force when each message was queued",
        )
    for name in (*streaming_commands, "deliver", "watch"):
        commands[name].add_argument(
            "--every",
            help="keep running with this trigger interval, such as '1 minute'",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    arguments = build_parser().parse_args(argv)
    arguments.command(
        Commands(
            SparkSession.getActiveSession() or build_session(arguments.master),
            arguments,
        )
    )
