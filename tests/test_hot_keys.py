"""Tests that skew-handling operators match their naive equivalents and distribute work across tasks."""

from __future__ import annotations

import random
from itertools import accumulate

import pytest

from snapflow.functions.sql import register_functions
from snapflow.operators.keyed import (
    BROADCAST_LIMIT_KEY,
    fits_broadcast,
    prune_history,
    lookup,
    prefilter,
    summarize,
)
from snapflow.operators.line_index import (
    read_segment_lines,
    compute_piece_stats,
    find_segment_pieces,
    build_line_index,
)
from snapflow.operators.ordered import (
    repeat_numbered,
    with_previous,
    with_running_totals,
)
from snapflow.operators.records import get_first_invalid_records
from snapflow.operators.skipping import with_data_file
from snapflow.queries.catalog import discover_queries
from snapflow.reports.queues import peak_worker_concurrency
from snapflow.sources.folders import materialize
from tests.compare import rows
from tests.made_up import at


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df, column: str) -> int:
    """Count the rows written by shuffles whose schema includes the column."""

    def count_subtree_rows(node) -> int:
        name, children = node.nodeName(), node.children()
        if name.endswith("QueryStage"):
            return count_subtree_rows(node.plan())
        shuffles_column = name == "Exchange" and column in node.schema().fieldNames()
        node_rows = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_column
            else 0
        )
        return node_rows + sum(
            count_subtree_rows(children.apply(n)) for n in range(children.size())
        )

    df.collect()
    return count_subtree_rows(df._jdf.queryExecution().executedPlan().executedPlan())


def max_partition_fraction(df) -> float:
    partition_counts_df = summarize(
        df.selectExpr("*", "spark_partition_id() AS task"), "task", "count(n)"
    )
    sizes = [size for _, size in rows(partition_counts_df)]
    return max(sizes) / sum(sizes)


@pytest.fixture
def shuffling(spark):
    """A session with broadcasts disabled and low AQE thresholds, so small data is planned as if at cluster scale."""
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_KEY, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    return session


@pytest.fixture
def skewed(shuffling):
    return shuffling.range(0, 300_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id % 1000) AS key", "id AS n"
    )


def test_running_totals_match_reference_for_any_id_distribution(spark):
    rng = random.Random(1)
    positions = {
        rng.randrange(-(2**bits), 2**bits)
        for bits in (4, 14, 39, 63)
        for _ in range(150)
    }
    positions |= {-(2**63), 2**63 - 1}
    data = sorted(
        (rng.choice("ab"), position, rng.choice([None, 0, -3, 2**40]))
        for position in positions
    )
    expected = []
    for group in "ab":
        group_rows = [row for row in data if row[0] == group]
        prefix_sums = list(
            accumulate((amount or 0 for _, _, amount in group_rows), initial=0)
        )
        expected += [
            (*row, sum_before, prefix_sums[-1])
            for row, sum_before in zip(group_rows, prefix_sums)
        ]

    df = spark.createDataFrame(
        rng.sample(data, len(data)), "group STRING, place BIGINT, amount BIGINT"
    )
    totals_df = with_running_totals(df, "group", "place", {"sum": "amount"})
    assert (
        rows(totals_df, "group", "place", "amount", "sum_before", "sum_total")
        == expected
    )


def test_with_previous_handles_bucket_boundaries_and_ties(spark):
    data = [
        ("a", at(seconds=seconds), n)
        for n, seconds in enumerate([0, 0, 1, 70, 70, 90_000])
    ] + [("b", at(), 9)]
    lagged_df = with_previous(
        spark.createDataFrame(data, "feed STRING, time TIMESTAMP, n INT"),
        "feed",
        "time",
        "n",
    )
    previous = dict(rows(lagged_df.selectExpr("n", "previous.n AS previous_n")))
    assert previous == {0: None, 1: 0, 2: 1, 3: 2, 4: 3, 5: 4, 9: None}


@pytest.mark.parametrize(
    "micros", ["0", "id * 100"], ids=["one instant", "within a minute"]
)
def test_with_previous_distributes_burst_across_tasks(shuffling, micros):
    df = shuffling.range(60_000).selectExpr(
        "'a' AS feed", f"timestamp_micros({micros}) AS time", "id * 20 AS n"
    )
    lagged_df = materialize(
        with_previous(df, "feed", "time", "n").selectExpr(
            "*", "spark_partition_id() AS task"
        )
    )
    assert rows(lagged_df.filter("previous.n IS DISTINCT FROM n - 20"), "n") == [(0,)]
    sizes = [size for _, size in rows(summarize(lagged_df, "task", "count(*)"))]
    assert sum(sizes) == 60_000 and max(sizes) < 6000


def test_peak_concurrency_of_burst_does_not_sort_individual_attempts(shuffling):
    time_exprs = (
        "timestamp_seconds(id % 2) AS started_at",
        "timestamp_seconds(1 + id % 2) AS finished_at",
    )
    df = shuffling.range(50_001).selectExpr(
        "id AS message_id", "1 AS attempt", "'w' worker", "'s' stage", *time_exprs
    )
    peaks_df = peak_worker_concurrency(
        df, shuffling.sql("SELECT 's' AS stage, 10 AS worker_limit")
    )
    assert count_shuffled_rows(peaks_df, "step") == 3
    assert rows(peaks_df, "attempt_count", "peak", "busy_us", "over_limit") == [
        (50_001, 25_001, 2_000_000, True)
    ]


def test_prune_history_limits_scan_and_shuffle_to_batch_keys(shuffling):
    shuffling.conf.set("spark.sql.maxMetadataStringLength", "2000")
    batch_df = shuffling.range(190_000, 200_000, 100)
    matched_df = batch_df.join(
        prune_history(batch_df, materialize(shuffling.range(200_000)), "id"), "id"
    )
    assert "GreaterThanOrEqual(id,190000)" in get_final_plan(matched_df)
    assert len(rows(matched_df)) == 100 and count_shuffled_rows(matched_df, "id") < 250


def test_running_totals_distribute_hot_key_across_partitions(skewed):
    totals_df = with_running_totals(skewed, "key", "n", {"rows": "1"})
    assert max_partition_fraction(totals_df.selectExpr("rows_before AS n")) < 0.1


def test_plan_segments_distributes_large_file_across_tasks(shuffling):
    shuffling.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    register_functions(shuffling)
    segments_df = shuffling.sql(
        "SELECT start_byte AS n FROM range(1) JOIN LATERAL plan_segments(id + 400000, 1)"
    )
    assert max_partition_fraction(segments_df) < 0.15


def test_repeat_numbered_distributes_large_count_across_tasks(shuffling):
    shuffling.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    counts_df = shuffling.createDataFrame(
        [(1, 400_001), (2, 0), (3, None), (4, 1)], "key INT, times INT"
    )
    numbered_df = repeat_numbered(counts_df, "times", "n", "key")
    assert rows(
        summarize(numbered_df, "key", "count(*)", "count(DISTINCT n)", "max(n)")
    ) == [
        (1, 400_001, 400_001, 400_000),
        (4, 1, 1, 0),
    ]
    assert max_partition_fraction(numbered_df) < 0.15


def test_lookup_in_large_aggregate_uses_skew_join(skewed):
    joined_df = lookup(
        skewed, summarize(skewed, "key", "count(*) AS size"), "key", "left"
    )
    hot_count_df = summarize(
        joined_df, ["key", "n % 2"], "count_if(size > 1000) AS hot"
    ).selectExpr("sum(hot)")
    assert "skew=true" in get_final_plan(
        hot_count_df
    ) and "Broadcast" not in get_final_plan(hot_count_df)
    assert hot_count_df.first()[0] == skewed.filter("key = 0").count()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(skewed, how):
    lookup_df = skewed.sparkSession.range(900).selectExpr(
        "id DIV 2 AS key", "id AS value"
    )
    checksum_exprs = ("count(*) AS rows", "sum(hash(*)) AS hashes")
    salted_df = lookup(skewed, lookup_df, "key", how, salt_by="n")
    unsalted_df = skewed.join(lookup_df, "key", how)
    assert rows(salted_df.selectExpr(*checksum_exprs)) == rows(
        unsalted_df.selectExpr(*checksum_exprs)
    )


def test_salted_lookup_distributes_hot_key_without_aqe(shuffling, skewed):
    shuffling.conf.set("spark.sql.adaptive.enabled", "false")
    assert (
        max_partition_fraction(
            lookup(skewed, shuffling.range(1000).toDF("key"), "key", salt_by="n")
        )
        < 0.1
    )


def test_lookup_in_small_table_does_not_shuffle(spark):
    plan = get_final_plan(lookup(spark.range(100), spark.range(10), "id"))
    assert "BroadcastHashJoin" in plan and "ShuffleQueryStage" not in plan


def test_large_but_highly_compressed_table_is_not_broadcast(spark, tmp_path):
    spark.range(0, 300_000, 1, 1).selectExpr(
        "repeat('folder/', 10) || id % 100 AS path"
    ).write.parquet(f"{tmp_path}/t")
    listing_df = spark.read.parquet(f"{tmp_path}/t")
    assert not fits_broadcast(listing_df)
    df = spark.range(10**7).selectExpr("string(id) AS path")
    assert (
        "Broadcast"
        not in lookup(df, listing_df, "path", "left")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


def test_prefilter_drops_rows_when_key_set_is_too_large_to_broadcast(shuffling):
    retained_keys = {
        key
        for (key,) in rows(
            prefilter(shuffling.range(200_000), shuffling.range(0, 200_000, 10), "id")
        )
    }
    assert retained_keys >= set(range(0, 200_000, 10)) and len(retained_keys) < 21_000


def test_reading_one_segment_shuffles_a_proportional_share_of_lines(shuffling):
    lines_df = shuffling.range(100_000).selectExpr(
        "1L AS snapshot_id", "id AS line_id", "md5(string(id)) AS line_text"
    )
    lines_df = with_data_file(materialize(lines_df))
    segments_df = shuffling.sql(
        "SELECT 1L AS snapshot_id, 42 AS segment_index, 100 AS total_segments"
    )
    index_df = build_line_index(compute_piece_stats(lines_df))
    assert count_shuffled_rows(index_df, "line_text") == 0
    result_df = read_segment_lines(
        lines_df, materialize(find_segment_pieces(materialize(index_df), segments_df))
    )
    assert 1000 <= count_shuffled_rows(result_df, "line_text") < 2000
    assert rows(result_df, "line_id") == [
        (line_id,) for line_id in range(42_000, 43_000)
    ]


def test_sample_limit_is_applied_before_shuffle(skewed):
    plan = get_final_plan(
        get_first_invalid_records(
            skewed.selectExpr("*", "'invalid' AS fate"), "key", ["n"], size=2
        )
    )
    assert "row_number(), 2, Partial" in plan


@pytest.mark.parametrize(
    "name",
    [
        "filter_allowed_tenants",
        "assign_range_partitions",
        "normalize_resource_ids",
        "read_snapshot_documents",
    ],
)
def test_row_level_queries_avoid_shuffles_python_udfs_and_unused_fields(
    spark, sample_dir, name
):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = get_final_plan(discover_queries()[name](session, sample_dir))
    assert (
        "ShuffleQueryStage" not in plan
        and "Python" not in plan
        and "properties" not in plan
    )
