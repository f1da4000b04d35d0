"""Expose the rules as named SQL functions. Spark inlines them, so they add no runtime overhead."""

from pyspark.sql import SparkSession

from snapflow.functions import ids, links, naming, pacing, scopes
from snapflow.functions.segments import (
    page_numbers,
    page_starts,
    parts_needed,
    segment_start,
)
from snapflow.session import get_shuffle_partitions

SCALAR_RULES = (
    ids.repair_id,
    ids.resource_key,
    scopes.owning_tenant,
    scopes.scope_type,
    scopes.scope_id,
    scopes.key_range,
    naming.container_name,
    naming.partition_file,
    links.link_parts,
    links.redact_signatures,
    pacing.release_delay,
    pacing.backoff_seconds,
)


def register_functions(spark: SparkSession) -> None:
    """Register :data:`SCALAR_RULES` and the table function ``plan_segments`` as temporary SQL functions."""
    for scalar_rule in SCALAR_RULES:
        spark.sql(scalar_rule.definition())
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION plan_segments(file_bytes BIGINT, segment_bytes BIGINT)
        RETURNS TABLE (segment_index INT, total_segments INT, start_byte BIGINT, end_byte BIGINT)
        RETURN
        SELECT n, total, {segment_start.sql("n", "total", "bytes")}, {segment_start.sql("n + 1", "total", "bytes")}
        FROM (SELECT /*+ REPARTITION({get_shuffle_partitions(spark)}) */ *, explode({page_starts.sql("total")}) AS page
              FROM (SELECT file_bytes AS bytes, {parts_needed.sql("file_bytes", "segment_bytes")} AS total))
        LATERAL VIEW explode({page_numbers.sql("page", "total")}) AS n
    """)
