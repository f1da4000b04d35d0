"""Propose key ranges that distribute each type's records more evenly than equal-width ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame

from snapflow.functions.scopes import HASH_BITS
from snapflow.operators.keyed import summarize
from snapflow.sources.folders import checkpoint

QUANTILE_GRID = 2000
QUANTILE_ACCURACY = 2000

_COARSE_DEPTH = 14


def compute_balanced_boundaries(records: DataFrame) -> DataFrame:
    """Compute the ``upper_hash`` boundaries that split each type's ingested records into ranges of about equal count.

    Builds one quantile sketch per type in a single pass. Each boundary's rank error is below 0.1% of the record count.
    """
    grid = f"array({', '.join(f'{step / QUANTILE_GRID}D' for step in range(QUANTILE_GRID + 1))})"
    sketches = summarize(
        records.filter("partition_count > 1"),
        ["type_key", "partition_count"],
        "count(*) AS record_count",
        f"percentile_approx(scope_hash, {grid}, {QUANTILE_ACCURACY}) AS quantiles",
    )
    quantile_index = (
        f"int((boundary_no * {2 * QUANTILE_GRID}L DIV partition_count + 1) DIV 2)"
    )
    return sketches.selectExpr(
        "*", "explode(sequence(1, partition_count - 1)) AS boundary_no"
    ).selectExpr(
        "type_key AS resource_type",
        "boundary_no",
        f"quantiles[{quantile_index}] AS upper_hash",
        "record_count",
    )


def bisect_hot_ranges(record_counts: DataFrame, split_factor: int = 16) -> DataFrame:
    """Bisect each type's hash range until every range has at most 1/``split_factor`` of its records or a single hash.

    If a range needs no split, neither do its subranges. The final ranges are therefore those that need no split but
    whose parent does, so all depths are evaluated at once rather than iteratively. Hashes are first pre-aggregated into
    coarse buckets wherever the bucket is not overloaded, which keeps the row count low for any number of scopes.
    """

    def range_start_expr(depth: str) -> str:
        return f"shiftleft(shiftright(scope_hash, {HASH_BITS} - {depth}), {HASH_BITS} - {depth})"

    def needs_split(record_count: str, hash_count: str) -> str:
        return f"({record_count} * {split_factor} > total AND {hash_count} > 1)"

    hashes = checkpoint(
        summarize(
            record_counts,
            ["type_key", "scope_hash"],
            "sum(record_count) AS record_count",
        )
    )
    hashes = hashes.selectExpr("*", f"{range_start_expr(str(_COARSE_DEPTH))} AS cell")
    buckets = summarize(
        hashes, ["type_key", "cell"], "sum(record_count) AS cell_records"
    )
    buckets = buckets.selectExpr(
        "*", "sum(cell_records) OVER (PARTITION BY type_key) AS total"
    )
    leaves = summarize(
        hashes.join(buckets, ["type_key", "cell"]),
        [
            "type_key",
            "total",
            f"IF(cell_records * {split_factor} > total, scope_hash, cell) AS scope_hash",
        ],
        "sum(record_count) AS record_count",
        "count(*) AS hash_count",
    )
    ranges = summarize(
        leaves.selectExpr("*", f"explode(sequence(0, {HASH_BITS})) AS depth"),
        ["type_key", "total", "depth", f"{range_start_expr('depth')} AS range_start"],
        "sum(record_count) AS record_count",
        "sum(hash_count) AS hash_count",
    )
    parent_window = f"OVER (PARTITION BY type_key, depth, shiftright(range_start, {HASH_BITS + 1} - depth))"
    is_reached = f"depth = 0 OR {needs_split(f'sum(record_count) {parent_window}', f'sum(hash_count) {parent_window}')}"
    final_ranges = ranges.selectExpr("*", f"{is_reached} AS is_reached").filter(
        f"is_reached AND NOT {needs_split('record_count', 'hash_count')}"
    )
    return final_ranges.selectExpr(
        "type_key AS resource_type",
        "range_start",
        f"range_start + shiftleft(1L, {HASH_BITS} - depth) AS range_end",
        "depth",
        "record_count",
        "hash_count",
    )
