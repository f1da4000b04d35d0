"""Reports on missing settings and the impact of settings changes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from snapflow.functions.scopes import hash_range
from snapflow.operators.guards import CHECKED_SETTINGS
from snapflow.operators.keyed import union_tables, summarize
from snapflow.operators.records import count_records_by_scope, with_allow_list
from snapflow.operators.settings import SETTING_COLUMNS, with_settings
from snapflow.reports.partitions import SCOPE_COUNT_AGGS


def find_missing_settings(*stage_dfs: DataFrame) -> DataFrame:
    """Count the failing messages and snapshots per stage, resource type and missing ``setting``.

    Each DataFrame holds messages with their ``stage``, its required settings and the ``outcome`` of its guards.
    """

    def build_missing_expr(names: tuple[str, ...]) -> str:
        return (
            "array("
            + ", ".join(f"IF({name} IS NULL, '{name}', NULL)" for name in names)
            + ")"
        )

    columns = ("stage", "outcome", "type_key", "snapshot_id", *SETTING_COLUMNS)
    messages = union_tables(
        *(
            df.select(*(name for name in columns if name in df.columns))
            for df in stage_dfs
        )
    )
    cases = " ".join(
        f"WHEN stage = '{stage}' AND outcome = '{outcome}' THEN {build_missing_expr(names)}"
        for stage, checks in CHECKED_SETTINGS.items()
        for outcome, names in checks.items()
    )
    return summarize(
        messages.selectExpr(
            "*", f"explode(array_compact(CASE {cases} END)) AS setting"
        ),
        ["stage", "type_key AS resource_type", "setting"],
        "count(*) AS message_count",
        "count(DISTINCT snapshot_id) AS snapshot_count",
    )


def outcome_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count outcome transitions per resource type between two evaluations of the same messages."""
    outcomes = before.selectExpr(
        "message_id", "type_key AS resource_type", "outcome AS old_outcome"
    ).join(after.selectExpr("message_id", "outcome AS new_outcome"), "message_id")
    changed = outcomes.filter("old_outcome != new_outcome")
    return summarize(
        changed,
        ["resource_type", "old_outcome", "new_outcome"],
        "count(*) AS message_count",
    )


def partition_reassignments(
    records: DataFrame, settings: DataFrame, new_counts: DataFrame
) -> DataFrame:
    """Count records and scopes for each pair of old and new partitions under a new ``partition_count``."""
    scope_counts = with_settings(
        count_records_by_scope(records, settings),
        new_counts,
        "partition_count AS proposed",
    )
    scope_counts = scope_counts.selectExpr(
        "*", "IF(proposed > 0, proposed, partition_count) AS new_count"
    )
    keys = [
        "type_key AS resource_type",
        "partition_id AS old_partition",
        f"{hash_range.sql('scope_hash', 'new_count')} AS new_partition",
        "new_count",
    ]
    return summarize(scope_counts, keys, *SCOPE_COUNT_AGGS).selectExpr(
        "*", "old_partition != new_partition AS is_moved"
    )


def compare_allow_lists(
    records: DataFrame, old_lists: DataFrame, new_lists: DataFrame
) -> DataFrame:
    """Return the tenants whose records are allowed by only one of the old and new ``allowed_tenants`` lists."""
    before = (
        with_allow_list(records, old_lists)
        .drop("has_list")
        .withColumnRenamed("is_allowed", "was_allowed")
    )
    effect_expr = "IF(is_allowed, 'admitted', 'dropped') AS effect"
    return summarize(
        with_allow_list(before, new_lists).filter("is_allowed != was_allowed"),
        ["type_key AS resource_type", "lower(home_tenant) AS tenant", effect_expr],
        "count(*) AS record_count",
        "count(DISTINCT snapshot_id) AS snapshot_count",
    )
