"""Streaming queries that ingest notifications and records from publishers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snapflow.functions.naming import container_name
from snapflow.functions.rule import quoted
from snapflow.functions.times import HOUR_US, micros_between
from snapflow.operators.keyed import summarize
from snapflow.operators.messages import deduplicate_messages
from snapflow.operators.records import DISPOSITION_COUNTS, repair_ids, with_disposition
from snapflow.operators.settings import with_settings
from snapflow.sources import folders
from snapflow.sources.schemas import RESOURCE_RECORDS
from snapflow.sources.store import Store
from snapflow.sources.table import Table
from snapflow.streaming.monitoring import RecordOutcomeCounter, observe_counters
from snapflow.streaming.streams import CounterTable, StreamContext

FIRST_DELIVERIES = "first_deliveries"
PARTITIONED_RECORDS = "partitioned_records"
INVALID_RECORDS = "invalid_records"

PARTITIONED_RECORD_SCHEMA = {
    **RESOURCE_RECORDS,
    "scope_id": "STRING",
    "partition_id": "INT",
    "scope_type": "STRING",
}

CONTAINER_COUNTS = CounterTable(
    "containers",
    {"container": "STRING"},
    {
        "message_count": "BIGINT",
        "snapshot_count": "BIGINT",
        "late_count": "BIGINT",
        "last_received_ts": "TIMESTAMP",
    },
)

_GROUP_COLUMNS = ("partition_id", "scope_type")


def dedupe_notifications(context: StreamContext) -> StreamingQuery:
    """Append the first delivery of each notification to :data:`FIRST_DELIVERIES`."""
    return context.to_files(
        FIRST_DELIVERIES, deduplicate_messages(context.inputs.stream("notifications"))
    )


def count_containers(context: StreamContext) -> StreamingQuery:
    """Maintain notification and snapshot counts per hourly container in :data:`CONTAINER_COUNTS`.

    Streaming does not support distinct aggregations, so each notification is unpivoted into a message row and a
    snapshot row, which are then deduplicated and counted.
    """
    notifications_df = with_settings(
        context.inputs.stream("notifications"),
        context.inputs.type_settings,
        "snapshot_name",
    )
    unpivoted_df = notifications_df.filter("snapshot_name IS NOT NULL").selectExpr(
        f"{container_name.sql('snapshot_name', 'event_ts', 'utc_offset_min')} AS container",
        f"{micros_between.sql('event_ts', 'received_ts')} > {HOUR_US} AS is_late",
        "received_ts",
        "stack(2, true, message_id, false, snapshot_id) AS (is_message, id)",
    )
    counts_df = summarize(
        unpivoted_df.dropDuplicates(["container", "is_message", "id"]),
        "container",
        "count_if(is_message) AS message_count",
        "count_if(NOT is_message) AS snapshot_count",
        "count_if(is_message AND is_late) AS late_count",
        "max(received_ts) AS last_received_ts",
    )
    return CONTAINER_COUNTS.keep_current(context, counts_df)


def partition_records(context: StreamContext) -> StreamingQuery:
    """Append ingested records to :data:`PARTITIONED_RECORDS`, quarantine invalid ones, and count all by resource type.

    Each micro-batch is read once and counted during the write. Its output directories are committed atomically under
    the batch ID, so replaying a batch is idempotent.
    """
    store = context.store
    output_dirs = {
        "ingested": store.path(PARTITIONED_RECORDS),
        "invalid": store.path(INVALID_RECORDS),
    }
    should_write = f"fate IN ({quoted(*output_dirs)})"
    for output_dir in output_dirs.values():
        folders.create(store.spark, output_dir)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        records_df = repair_ids(batch_df, only="fate = 'ingested'")
        null_conditions = {
            "resource": f"NOT {should_write}",
            **dict.fromkeys(_GROUP_COLUMNS, "fate != 'ingested'"),
        }
        records_df = records_df.withColumns(
            {
                name: F.expr(f"IF({condition}, NULL, {name})")
                for name, condition in null_conditions.items()
            }
        )
        counter = RecordOutcomeCounter()
        records_df = counter.of(
            records_df.selectExpr(*PARTITIONED_RECORD_SCHEMA, "fate").hint(
                "rebalance", "fate", *_GROUP_COLUMNS
            )
        )
        with folders.ScratchDir(store.spark, store.root) as staging:
            records_df.filter(should_write).write.parquet(
                staging.folder, partitionBy=["fate", *_GROUP_COLUMNS]
            )
            _batch_counts_table(store).append(
                counter.per_type(batch_df).selectExpr("*", f"{batch_id} AS batch_id")
            )
            for disposition, output_dir in output_dirs.items():
                staging.commit(f"fate={disposition}", f"{output_dir}/batch={batch_id}")

    classified_df = observe_counters(
        with_disposition(
            context.inputs.stream("resource_records"), context.inputs.type_settings
        ),
        DISPOSITION_COUNTS,
    )
    return context.start(
        PARTITIONED_RECORDS, classified_df.writeStream.foreachBatch(write_batch)
    )


def record_counts(store: Store) -> DataFrame:
    """Return the running totals from :func:`partition_records` for each resource type."""
    return summarize(
        _batch_counts_table(store).read(),
        "resource_type",
        *(f"sum({name}) AS {name}" for name in DISPOSITION_COUNTS),
    )


def _batch_counts_table(store: Store) -> Table:
    schema = {
        "batch_id": "BIGINT",
        "resource_type": "STRING",
        **dict.fromkeys(DISPOSITION_COUNTS, "BIGINT"),
    }
    return store.table("counters/records", schema, "batch_id", "resource_type")
