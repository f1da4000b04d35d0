"""Tests comparing estimates with exact counts, on inputs large enough to make the sketches lossy."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from snapflow.plans.ranges import compute_balanced_boundaries
from snapflow.queries.queues import approx_attempt_percentiles
from snapflow.queries.ranges import (
    approx_balanced_ranges,
    approx_distinct_resources,
    approx_heavy_scopes,
)
from tests import made_up
from tests.compare import run_sql_with_views, rows


@pytest.fixture(scope="module")
def large_dir(tmp_path_factory) -> str:
    rng = random.Random(5)
    accounts = [f"a{n}" for n in range(50_000)] + [
        f"heavy:{n}" for n in range(1, 20) for _ in range(40 * n)
    ]
    records = [
        {
            "record_id": n,
            "snapshot_id": 1,
            "resource_type": made_up.TYPE,
            "resource_id": f"/accounts/{account}/{rng.choice(['box', 'BOX'])}",
            "home_tenant": f"t{n % 9000}",
        }
        for n, account in enumerate(rng.sample(accounts, len(accounts)))
    ]
    attempts = [
        made_up.attempt(
            n,
            1,
            "process",
            "ok",
            finished_at=made_up.at(minutes=1, seconds=rng.lognormvariate(0, 2)),
        )
        for n in range(60_000)
    ]
    return made_up.write_tables(
        tmp_path_factory.mktemp("large"),
        resource_records=records,
        delivery_attempts=attempts,
        type_settings=[made_up.settings(partition_count=37)],
    )


@pytest.fixture(params=["sample_dir", "awkward_dir", "large_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def rank_error(sorted_values: list[int], value: int, target_rank: float) -> float:
    """Return the distance from ``target_rank`` to the nearest 1-based rank of ``value``."""
    first = bisect_left(sorted_values, value) + 1
    last = bisect_right(sorted_values, value)
    assert first <= last, f"{value} does not occur"
    return max(first - target_rank, target_rank - last, 0)


def test_distinct_resources_and_tenants_are_within_five_percent(spark, data_dir):
    exact_sql = """SELECT coalesce(type_key, ''), count(*), count(DISTINCT nullif(lower(repaired), '')),
                      count(DISTINCT nullif(lower(tenant), ''))
               FROM scoped_records LEFT JOIN repaired_ids ON given = resource_id GROUP BY 1"""
    estimates = rows(approx_distinct_resources(spark, data_dir))
    for estimated, exact in zip(
        estimates, rows(run_sql_with_views(data_dir, exact_sql)), strict=True
    ):
        assert estimated[:2] == exact[:2]
        assert estimated[2:] == pytest.approx(exact[2:], rel=0.05)


def test_percentiles_are_observed_durations_within_rank_tolerance(spark, data_dir):
    exact_sql = """SELECT stage, coalesce(outcome, 'lost'), list_sort(list(epoch_us(finished_at) - epoch_us(started_at)))
               FROM judged_attempts WHERE finished_at IS NOT NULL GROUP BY ALL"""
    pairs = zip(
        rows(approx_attempt_percentiles(spark, data_dir)),
        rows(run_sql_with_views(data_dir, exact_sql)),
        strict=True,
    )
    for (*group, count, p50, p95, p99, max_duration), (
        *expected_group,
        durations,
    ) in pairs:
        assert (group, count, max_duration) == (
            expected_group,
            len(durations),
            durations[-1],
        )
        assert p50 <= p95 <= p99
        for quantile, value in {0.5: p50, 0.95: p95, 0.99: p99}.items():
            assert rank_error(durations, value, quantile * count) <= 0.002 * count + 1


def test_heavy_hitters_include_all_frequent_scopes_and_exclude_rare_ones(
    spark, data_dir
):
    exact_counts = Counter(
        rows(
            run_sql_with_views(
                data_dir,
                "SELECT scope_type, scope_id FROM scoped_records WHERE scope_type IS NOT NULL",
            )
        )
    )
    total = exact_counts.total()
    heavy_hitters = rows(approx_heavy_scopes(spark, data_dir))
    assert (
        {row[:2] for row in heavy_hitters}
        >= {scope for scope, count in exact_counts.items() if count >= 0.005 * total}
        != set()
    )
    for scope_type, scope_id, estimate, total_records in heavy_hitters:
        assert (
            total_records == total
            and exact_counts[scope_type, scope_id] >= 0.0025 * total
        )
        assert abs(estimate - exact_counts[scope_type, scope_id]) <= 0.001 * total


def test_proposed_boundaries_split_each_type_into_balanced_partitions(spark, data_dir):
    exact_sql = "SELECT type_key, partition_count, list_sort(list(scope_hash)) FROM ingested_records GROUP BY ALL"
    types = rows(run_sql_with_views(data_dir, exact_sql))
    expected = [
        (name, k, k / partition_count, hashes)
        for name, partition_count, hashes in types
        for k in range(1, partition_count)
    ]
    for proposed, (name, k, quantile, hashes) in zip(
        rows(approx_balanced_ranges(spark, data_dir)), expected, strict=True
    ):
        assert (proposed[0], proposed[1], proposed[3]) == (name, k, len(hashes))
        assert (
            rank_error(hashes, proposed[2], quantile * len(hashes))
            <= 0.001 * len(hashes) + 1
        )


def test_boundaries_never_decrease_even_with_more_ranges_than_records(spark):
    schema = "type_key STRING, partition_count INT, scope_hash BIGINT"
    records_df = spark.createDataFrame(
        [("t", 5000, scope_hash) for scope_hash in (9, 1, 5)], schema
    )
    bounds = [
        bound
        for _, bound in rows(
            compute_balanced_boundaries(records_df), "boundary_no", "upper_hash"
        )
    ]
    assert len(bounds) == 4999 and bounds == sorted(bounds) and set(bounds) == {1, 5, 9}
