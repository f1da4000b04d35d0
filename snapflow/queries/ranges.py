"""Queries that measure key range skew and plan rebalancing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapflow.operators.records import ingested, count_records_by_scope
from snapflow.plans.ranges import compute_balanced_boundaries, bisect_hot_ranges
from snapflow.reports.estimates import (
    estimate_distinct_resources,
    find_heavy_hitter_scopes,
)
from snapflow.reports.partitions import partition_counts, partition_skew
from snapflow.sources.inputs import Inputs


def scope_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ingested records and their scopes per resource type, key range and scope type."""
    inputs = Inputs(spark, data_dir)
    return partition_counts(inputs.resource_records, inputs.type_settings)


def partition_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each snapshot's skew across key ranges and the scope that causes it."""
    inputs = Inputs(spark, data_dir)
    return partition_skew(inputs.resource_records, inputs.type_settings)


def split_hot_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bisect each resource type's hash range until no splittable range holds more than 1/16 of its records."""
    inputs = Inputs(spark, data_dir)
    return bisect_hot_ranges(
        count_records_by_scope(inputs.resource_records, inputs.type_settings)
    )


def approx_balanced_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hash boundaries that spread each resource type's records roughly evenly across its key ranges."""
    inputs = Inputs(spark, data_dir)
    return compute_balanced_boundaries(
        ingested(inputs.resource_records, inputs.type_settings)
    )


def approx_heavy_scopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter scopes, including all with at least 0.5% of the records and none with less than 0.25%."""
    return find_heavy_hitter_scopes(Inputs(spark, data_dir).resource_records)


def approx_distinct_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct resource and tenant counts per resource type, for partition sizing."""
    return estimate_distinct_resources(Inputs(spark, data_dir).resource_records)
