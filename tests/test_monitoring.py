"""Test that metrics collected during processing match the output written in the same pass."""

from __future__ import annotations

import pytest

from snapflow.sources.inputs import Inputs
from snapflow.streaming import arrivals
from snapflow.streaming.monitoring import BatchLog, RecordOutcomeCounter
from snapflow.streaming.streams import StreamContext, wait_for
from tests import made_up
from tests.compare import rows


def test_batch_metrics_match_output_and_input_is_read_once(spark, store, tmp_path):
    data_dir = made_up.add_rows(tmp_path / "in", type_settings=[made_up.settings()])
    for batch_size in (3, 7):
        resource_ids = [
            "/accounts/a/box" if i % 3 else "no scope" for i in range(batch_size)
        ]
        common_fields = {"snapshot_id": batch_size, "resource_type": made_up.TYPE}
        records = [
            {
                "record_id": 10 * batch_size + i,
                "resource_id": resource_id,
                **common_fields,
            }
            for i, resource_id in enumerate(resource_ids)
        ]
        made_up.add_rows(data_dir, resource_records=records)
    with BatchLog(store) as log:
        wait_for(
            arrivals.partition_records(
                StreamContext(Inputs(spark, data_dir, files_per_batch=1), store)
            )
        )

    batches_df = log.read()
    assert rows(batches_df.select("input_rows", "counters.total")) == [(3, 3), (7, 7)]
    for outcome, table_path in {
        "ingested": arrivals.PARTITIONED_RECORDS,
        "invalid": arrivals.INVALID_RECORDS,
    }.items():
        stored_counts_df = (
            spark.read.parquet(store.path(table_path)).groupBy("batch").count()
        )
        assert rows(batches_df.select("batch_id", f"counters.{outcome}")) == rows(
            stored_counts_df
        )


@pytest.mark.parametrize("pairs", [1000, 8], ids=["roomy", "overflowing"])
def test_outcome_counts_are_exact_regardless_of_type_cardinality(spark, pairs):
    outcome_expr = "IF(id < 100, 'invalid', 'ingested') AS fate"
    records_df = (
        spark.newSession()
        .range(300)
        .selectExpr("'Type ' || id % 50 AS resource_type", outcome_expr)
    )
    counter = RecordOutcomeCounter(pairs)
    counter.of(records_df).write.save(format="noop", mode="append")
    assert rows(counter.per_type(records_df)) == sorted(
        (f"type {i}", 6, 0, 0, 2, 4) for i in range(50)
    )
