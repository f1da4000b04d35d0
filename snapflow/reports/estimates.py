"""Sketch-based estimates that need a single pass and a shuffle whose size is independent of cardinality."""

from __future__ import annotations

from pyspark.sql import DataFrame

from snapflow.functions.ids import resource_key
from snapflow.functions.scopes import owning_tenant
from snapflow.operators.attempts import (
    DURATION_US,
    OUTCOME_OR_LOST,
    deduplicate_attempts,
)
from snapflow.operators.keyed import summarize
from snapflow.operators.records import with_scope

# 2**14 registers give a standard error of 0.8%.
HLL_BITS = 14
QUANTILE_ACCURACY = 10_000

# This many counters bound the error of each count to 0.03% of all records.
TRACKED_SCOPES = 10_000

# Pre-aggregate the per-task sketches into buckets so that no single task has to merge them all.
_BUCKET_EXPR = "pmod(spark_partition_id(), 256) AS lane"


def estimate_distinct_resources(records: DataFrame) -> DataFrame:
    """Return the record count and approximate distinct resource and tenant counts per resource type."""
    value_exprs = {
        "resource": resource_key.sql("resource_id"),
        "tenant": f"lower({owning_tenant.sql('resource_home_tenant', 'home_tenant')})",
    }
    bucketed = records.selectExpr(
        "coalesce(lower(resource_type), '') AS resource_type",
        _BUCKET_EXPR,
        *(f"{sql} AS {name}" for name, sql in value_exprs.items()),
    )
    partial_sketches = summarize(
        bucketed,
        ["resource_type", "lane"],
        "count(*) AS record_count",
        *(
            f"hll_sketch_agg(IF({name} != '', xxhash64({name}), NULL), {HLL_BITS}) AS {name}"
            for name in value_exprs
        ),
    )
    return summarize(
        partial_sketches,
        "resource_type",
        "sum(record_count) AS record_count",
        *(
            f"hll_sketch_estimate(hll_union_agg({name})) AS {name}_estimate"
            for name in value_exprs
        ),
    )


def estimate_duration_percentiles(attempts: DataFrame) -> DataFrame:
    """Return the approximate p50, p95 and p99 and the maximum attempt duration per stage and outcome."""
    finished = attempts.filter("finished_at IS NOT NULL").selectExpr(
        "message_id",
        "attempt",
        "stage",
        f"{OUTCOME_OR_LOST} AS outcome",
        f"{DURATION_US} AS duration_us",
    )
    return summarize(
        deduplicate_attempts(finished),
        ["stage", "outcome"],
        "count(*) AS attempt_count",
        f"percentile_approx(duration_us, array(0.5, 0.95, 0.99), {QUANTILE_ACCURACY}) AS quantiles",
        "max(duration_us) AS max_us",
    ).selectExpr(
        "* EXCEPT (quantiles, max_us)",
        "quantiles[0] AS p50_us",
        "quantiles[1] AS p95_us",
        "quantiles[2] AS p99_us",
        "max_us",
    )


def find_heavy_hitter_scopes(
    records: DataFrame, min_share: float = 0.00375
) -> DataFrame:
    """Return the scopes whose estimated count is at least ``min_share`` of all records with a valid scope."""
    scoped = (
        with_scope(records)
        .filter("is_valid")
        .selectExpr("concat(scope_type, ':', scope_id) AS scope", _BUCKET_EXPR)
    )
    partial_sketches = summarize(
        scoped,
        "lane",
        "count(*) AS records",
        f"approx_top_k_accumulate(scope, {TRACKED_SCOPES}) AS sketch",
    )
    # Without a grouping key, an empty partition would yield an empty sketch, which Spark cannot combine.
    merged = summarize(
        partial_sketches,
        "true AS everything",
        "sum(records) AS total_records",
        f"approx_top_k_combine(sketch, {TRACKED_SCOPES}) AS sketch",
    )
    top_scopes = merged.selectExpr(
        "total_records",
        f"inline(approx_top_k_estimate(sketch, {TRACKED_SCOPES})) AS (scope, record_estimate)",
    )
    return top_scopes.filter(
        f"record_estimate >= {min_share}D * total_records"
    ).selectExpr(
        "substring_index(scope, ':', 1) AS scope_type",
        "substring(scope, instr(scope, ':') + 1) AS scope_id",
        "record_estimate",
        "total_records",
    )
