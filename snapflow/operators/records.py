"""Resource record transformations: allow-list filtering, scope resolution, key range assignment and id repair.

None of these steps shuffles the records, and all of them also support streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapflow.functions.ids import repair_id
from snapflow.functions.scopes import (
    hash_range,
    owning_tenant,
    scope_hash,
    scope_id,
    scope_type,
)
from snapflow.operators.keyed import Keys, to_key_list, summarize
from snapflow.operators.settings import with_settings
from snapflow.sources.schemas import DOCUMENT_V5, RESOURCE

INVALID_SAMPLE_SIZE = 100
DISPOSITIONS = ("unconfigured", "filtered", "invalid", "ingested")
DISPOSITION_COUNTS = {
    "total": "count(*)",
    **{
        disposition: f"count_if(fate = '{disposition}')" for disposition in DISPOSITIONS
    },
}


def with_allow_list(
    records: DataFrame, settings: DataFrame, *extra_settings: str
) -> DataFrame:
    """Add ``has_list`` and ``is_allowed``, plus any ``extra_settings`` from the same lookup.

    If there is no allow-list, every record is allowed; otherwise its ``home_tenant`` must be on the list.
    """
    tenants_expr = "explode(array_distinct(transform(allowed_tenants, tenant -> lower(tenant)))) AS _reporter"
    enriched = with_settings(
        records, settings, "allowed_tenants IS NOT NULL AS _has_list", *extra_settings
    )
    enriched = enriched.selectExpr(
        "*", "IF(_has_list, lower(home_tenant), NULL) AS _reporter"
    )
    return with_settings(
        enriched, settings, tenants_expr, "true AS _is_listed", also_on=["_reporter"]
    ).selectExpr(
        "* EXCEPT (_has_list, _reporter, _is_listed)",
        "_has_list IS TRUE AS has_list",
        "_has_list IS NOT TRUE OR _is_listed IS TRUE AS is_allowed",
    )


def with_scope(records: DataFrame) -> DataFrame:
    """Add ``tenant``, ``scope_type``, ``scope_id`` and ``is_valid``. Scopes are derived from the unrepaired ids."""
    tenant = owning_tenant.sql("resource_home_tenant", "home_tenant")
    with_scope_type = records.selectExpr(
        "*",
        f"{tenant} AS tenant",
        f"{scope_type.sql('resource_id', tenant, 'is_builtin')} AS scope_type",
    )
    return with_scope_type.selectExpr(
        "*",
        f"{scope_id.sql('resource_id', 'tenant', 'scope_type')} AS scope_id",
        "scope_type IS NOT NULL AS is_valid",
    )


def with_partition(df: DataFrame) -> DataFrame:
    """Add ``scope_hash`` and ``partition_id`` from ``scope_id`` and ``partition_count``."""
    hashed = df.withColumn("scope_hash", scope_hash("scope_id"))
    return hashed.withColumn(
        "partition_id", hash_range("scope_hash", "partition_count")
    )


def with_disposition(records: DataFrame, settings: DataFrame) -> DataFrame:
    """Add the scope, the key range and a ``fate`` column with the first of :data:`DISPOSITIONS` that applies.

    An existing ``partition_count`` column is preserved; otherwise it comes from the resource type's settings.
    """
    missing_settings = (
        () if "partition_count" in records.columns else ("partition_count",)
    )
    disposition_expr = """CASE WHEN (partition_count > 0) IS NOT TRUE THEN 'unconfigured'
                   WHEN NOT is_allowed THEN 'filtered'
                   WHEN NOT is_valid THEN 'invalid'
                   ELSE 'ingested' END AS fate"""
    return with_partition(
        with_scope(with_allow_list(records, settings, *missing_settings))
    ).selectExpr("*", disposition_expr)


def ingested(records: DataFrame, settings: DataFrame) -> DataFrame:
    """Return the records accepted for ingestion, each with its scope and key range."""
    return with_disposition(records, settings).filter("fate = 'ingested'")


def count_records_by_scope(
    records: DataFrame, settings: DataFrame, *extra_keys: str
) -> DataFrame:
    """Compute the ingested ``record_count`` and key range per scope id, resource type and ``extra_keys``.

    Scopes are hashed after aggregation, once per group rather than once per record.
    """
    group_keys = ["type_key", "partition_count", "scope_id", *extra_keys]
    return with_partition(
        summarize(ingested(records, settings), group_keys, "count(*) AS record_count")
    )


def count_dispositions(records: DataFrame, keys: Keys) -> DataFrame:
    """Count the records from :func:`with_disposition` by disposition. Each group's counts sum to its ``total``."""
    return summarize(
        records,
        keys,
        *(f"{count_expr} AS {name}" for name, count_expr in DISPOSITION_COUNTS.items()),
    )


def get_first_invalid_records(
    records: DataFrame,
    keys: Keys,
    order_by: Sequence[str],
    size: int = INVALID_SAMPLE_SIZE,
) -> DataFrame:
    """Return the first ``size`` invalid records of each group, numbered by ``sample_no``.

    Spark applies the limit in each task before the shuffle, so only a few rows are shuffled even for a large group.
    """
    row_number = f"row_number() OVER (PARTITION BY {', '.join(to_key_list(keys))} ORDER BY {', '.join(order_by)})"
    return (
        records.filter("fate = 'invalid'")
        .selectExpr("*", f"{row_number} AS sample_no")
        .filter(f"sample_no <= {size}")
    )


def repair_ids(records: DataFrame, only: str = "true") -> DataFrame:
    """Repair ``resource_id`` and ``resource.id`` independently in the records that match the predicate ``only``."""

    def repair_column(name: str) -> Column:
        return F.when(F.expr(only), repair_id(name)).otherwise(F.col(name))

    repaired_resource = F.col("resource").withField("id", repair_column("resource.id"))
    return records.withColumns(
        {"resource_id": repair_column("resource_id"), "resource": repaired_resource}
    )


def with_document_text(documents: DataFrame) -> DataFrame:
    """Add ``content``: the document serialized as one line of JSON.

    ``resource.properties`` is already JSON text, so the rest of the document is serialized first and the properties
    are inserted verbatim before its last two closing braces.
    """
    document_fields = ", ".join(name for name in DOCUMENT_V5 if name != "resource")
    resource_fields = ", ".join(
        f"resource.{name}" for name in RESOURCE if name != "properties"
    )
    without_properties = f"struct({document_fields}, IF(resource IS NULL, NULL, struct({resource_fields})) AS resource)"
    json_prefix = "string(substring(binary(_rest), 1, octet_length(_rest) - 2)), IF(endswith(_rest, '{}}'), '', ',')"
    content = rf"""coalesce(concat({json_prefix}, '"properties":', resource.properties, '}}}}\n'), _rest || '\n')"""
    serialized = documents.selectExpr(
        "*", f"to_json({without_properties}, map('ignoreNullFields', 'true')) AS _rest"
    )
    return serialized.selectExpr("* EXCEPT (_rest)", f"{content} AS content")
