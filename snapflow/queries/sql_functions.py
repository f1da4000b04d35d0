"""Spark SQL queries that apply the pipeline's rules through registered SQL functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapflow.functions.sql import register_functions
from snapflow.operators.blocks import file_sizes
from snapflow.operators.keyed import lookup
from snapflow.operators.notifications import (
    get_first_notifications_for,
    get_snapshot_settings,
)
from snapflow.operators.settings import with_settings
from snapflow.sources.folders import materialize
from snapflow.sources.inputs import Inputs

_SNAPSHOT_RULES = """
    SELECT snapshot_id,
           container_name(snapshot_name, event_ts, utc_offset_min) AS container,
           link_parts(data_uri).blob_path AS blob_path,
           redact_signatures(data_uri) AS safe_uri
    FROM {announcements}
"""

_RECORD_RULES = """
    SELECT record_id,
           repair_id(resource_id) AS resource_id,
           key_range(home_tenant, 16) AS tenant_range,
           container,
           blob_path,
           safe_uri
    FROM {records}
"""

_PLANNED_SEGMENTS = """
    SELECT snapshot_id, segments.*
    FROM {files} JOIN LATERAL plan_segments(file_bytes, segment_bytes) AS segments
"""


def sql_scalar_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's normalized id and tenant key range, with its snapshot's location and redacted URI."""
    inputs = Inputs(spark, data_dir)
    register_functions(spark)
    records = inputs.resource_records
    required_cols = ("resource_type", "event_ts", "utc_offset_min", "data_uri")
    notifications = get_first_notifications_for(
        records, inputs.notifications, *required_cols
    )
    locations = spark.sql(
        _SNAPSHOT_RULES,
        announcements=with_settings(
            notifications, inputs.type_settings, "snapshot_name"
        ),
    )
    enriched = lookup(
        records, materialize(locations), "snapshot_id", "left", salt_by="record_id"
    )
    return spark.sql(_RECORD_RULES, records=enriched)


def sql_segment_planning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the segment byte ranges for each file referenced by a notification."""
    inputs = Inputs(spark, data_dir)
    target_sizes = get_snapshot_settings(
        inputs.notifications, inputs.type_settings, "segment_bytes"
    )
    register_functions(spark)
    return spark.sql(
        _PLANNED_SEGMENTS,
        files=file_sizes(inputs.source_blocks).join(target_sizes, "snapshot_id"),
    )
