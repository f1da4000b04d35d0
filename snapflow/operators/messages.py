"""Body schemas, validation and defaults for the queue messages that pass work between stages."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame

from snapflow.functions.json_text import parse_object, to_json_object
from snapflow.functions.times import instant, stated_instant, stated_offset
from snapflow.operators.keyed import prefilter
from snapflow.sources.schemas import NOTIFICATIONS, Schema, to_struct_ddl

START_COPY, BLOCK_COPY, AWAIT_COPY, PROCESS = STAGES = (
    "start_copy",
    "block_copy",
    "await_copy",
    "process",
)

_NOTIFICATION_STRUCT = to_struct_ddl(NOTIFICATIONS)
_COMMON_BODY_FIELDS = {"correlation_id": "STRING", "version": "INT"}


@dataclass(frozen=True)
class BodyFormat:
    """The JSON body schema and validation rules for one stage's messages.

    A ``required`` field must not be null or empty; an ``optional`` string may be missing but not empty. ``facts``
    maps the attributes shared across stages to their field paths in this body.
    """

    required: Schema
    facts: Mapping[str, str]
    optional: Schema = field(default_factory=dict)
    minimum: Mapping[str, int] = field(default_factory=dict)

    @property
    def fields(self) -> Schema:
        return {**self.required, **self.optional, **_COMMON_BODY_FIELDS}


BODY_FORMATS = {
    BLOCK_COPY: BodyFormat(
        required={
            "partner_uri": "STRING",
            "snapshot_ts": "TIMESTAMP",
            "resource_type": "STRING",
            "container": "STRING",
            "blob_path": "STRING",
            "blocks": "ARRAY<STRUCT<name STRING, start_offset BIGINT, size BIGINT>>",
        },
        facts={
            "resource_type": "resource_type",
            "data_uri": "partner_uri",
            "dimension": "container",
            "dimension_ts": "snapshot_ts",
        },
    ),
    AWAIT_COPY: BodyFormat(
        required={"notification": _NOTIFICATION_STRUCT, "expected_blocks": "INT"},
        minimum={"expected_blocks": 1},
        facts={
            "resource_type": "notification.resource_type",
            "data_uri": "notification.data_uri",
            "dimension": "notification.provider",
            "dimension_ts": "notification.event_ts",
        },
    ),
    PROCESS: BodyFormat(
        required={
            "notification": _NOTIFICATION_STRUCT,
            "partner_uri": "STRING",
            "snapshot_ts": "TIMESTAMP",
            "container": "STRING",
            "folder": "STRING",
            "blob_path": "STRING",
            "target_type": "STRING",
            "segment_index": "INT",
            "total_segments": "INT",
            "partition_count": "INT",
        },
        optional={"scope_id": "STRING", "routing_type": "INT"},
        minimum={"segment_index": 0, "total_segments": 1, "partition_count": 1},
        facts={
            "resource_type": "notification.resource_type",
            "data_uri": "notification.data_uri",
            "dimension": "target_type",
            "dimension_ts": "snapshot_ts",
            "segment_index": "segment_index",
        },
    ),
}

# Default values for missing or null body fields.
BODY_DEFAULTS = {"version": "1", "scope_id": "'/'", "routing_type": "0"}

_FACT_TYPES = {
    "resource_type": "STRING",
    "data_uri": "STRING",
    "dimension": "STRING",
    "dimension_ts": "TIMESTAMP",
    "segment_index": "INT",
}


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate by ``message_id``. Queue delivery is at-least-once, so rows that share an id are duplicates."""
    return messages.dropDuplicates(["message_id"])


def with_bodies(df: DataFrame, messages: DataFrame) -> DataFrame:
    """Join the message ``body`` to materialized rows. Unrelated ``messages`` are filtered out before the shuffle."""
    bodies = prefilter(messages.select("message_id", "body"), df, "message_id")
    return df.drop("body").join(
        deduplicate_messages(bodies).hint("merge"), "message_id", "left"
    )


def parse_messages(messages: DataFrame, stage: str) -> DataFrame:
    """Parse one stage's messages, adding the typed body fields and ``facts``, plus ``problems`` and ``is_valid``."""
    body_format = BODY_FORMATS[stage]
    column_exprs = {
        name: _extract_fact(body_format, "_body", name) for name in body_format.facts
    }
    column_exprs |= {
        name: _cast_field(name, data_type)
        for name, data_type in body_format.fields.items()
    }
    invalid_fields = _invalid_fields_sql(body_format, "_body")
    return _with_parsed(
        messages.filter(f"stage = '{stage}'"), {"_body": _parse(body_format)}
    ).selectExpr(
        "* EXCEPT (_body)",
        *(f"{expr} AS {name}" for name, expr in column_exprs.items()),
        f"{invalid_fields} AS problems",
        f"size({invalid_fields}) = 0 AS is_valid",
    )


def get_valid_messages(messages: DataFrame, stage: str) -> DataFrame:
    """Return the rows from :func:`parse_messages` that pass validation."""
    return parse_messages(messages, stage).filter("is_valid")


def describe_messages(messages: DataFrame) -> DataFrame:
    """Add the columns shared across stages in a single pass, parsing each body with its own stage's schema.

    The columns are ``problems`` and ``is_valid``; ``resource_type``, ``data_uri`` and ``segment_index``; and
    ``dimension`` and ``dimension_ts``, by which the stage's failure counts are grouped. An invalid body still
    populates whichever fields it has.
    """
    parse_exprs = {
        f"_{stage}": f"IF(stage = '{stage}', {_parse(body_format)}, NULL)"
        for stage, body_format in BODY_FORMATS.items()
    }
    cases = " ".join(
        f"WHEN '{stage}' THEN {_invalid_fields_sql(body_format, f'_{stage}')}"
        for stage, body_format in BODY_FORMATS.items()
    )

    def coalesce_across_stages(name: str) -> str:
        exprs = (
            _extract_fact(body_format, f"_{stage}", name)
            for stage, body_format in BODY_FORMATS.items()
            if name in body_format.facts
        )
        return f"coalesce({', '.join(exprs)}) AS {name}"

    described = _with_parsed(messages, parse_exprs).selectExpr(
        f"* EXCEPT ({', '.join(parse_exprs)})",
        f"CASE stage {cases} ELSE array('stage') END AS problems",
        *map(coalesce_across_stages, _FACT_TYPES),
    )
    return described.selectExpr("*", "size(problems) = 0 AS is_valid")


def parse_notifications(df: DataFrame, json_col: str) -> DataFrame:
    """Parse ``json_col`` into a ``notification`` struct column, which is null if parsing fails."""
    parsed = _with_parsed(
        df,
        {
            "_notification": parse_object(
                json_col, _timestamps_as_strings(NOTIFICATIONS)
            )
        },
    )
    return parsed.selectExpr(
        "* EXCEPT (_notification)",
        f"{_cast_notification('_notification')} AS notification",
    )


def with_envelope(notifications: DataFrame) -> DataFrame:
    """Add the queue envelope columns. Notifications are the first stage's messages, with no visibility delay or TTL."""
    return notifications.selectExpr(
        "*",
        f"'{START_COPY}' AS stage",
        "received_ts AS enqueued_at",
        "0 AS delay_s",
        "CAST(NULL AS INT) AS ttl_s",
    )


def get_messages_with_resource_type(
    notifications: DataFrame, messages: DataFrame
) -> DataFrame:
    """Return deduplicated notifications and valid queue messages with their stage, snapshot and ``resource_type``."""
    columns = ("message_id", "stage", "snapshot_id", "resource_type")
    first_stage = deduplicate_messages(
        with_envelope(notifications).selectExpr(*columns)
    )
    return first_stage.union(
        deduplicate_messages(
            describe_messages(messages).filter("is_valid").selectExpr(*columns)
        )
    )


def derived_message_id(*key_exprs: str) -> str:
    """Build SQL for a deterministic message id: the same work always gets the same id, above any queue-assigned id."""
    return f"(shiftrightunsigned(xxhash64({', '.join(key_exprs)}), 2) + {2**62})"


def encode_messages(
    payloads: DataFrame,
    stage: str,
    now: datetime,
    message_no: str = "0",
    batch_no: str = "0",
    delay_s: str = "0",
    ttl_s: int | None = None,
) -> DataFrame:
    """Encode ``payloads``, whose columns are the stage's body fields, as queue messages numbered per snapshot."""
    body_format = BODY_FORMATS[stage]
    fields = (
        *body_format.required,
        *body_format.optional,
        "correlation_id",
        f"{BODY_DEFAULTS['version']} AS version",
    )
    encoded = payloads.selectExpr(
        f"'{stage}' AS stage",
        "snapshot_id",
        f"{instant(now)} AS enqueued_at",
        f"{delay_s} AS delay_s",
        f"{'NULL' if ttl_s is None else ttl_s} AS ttl_s",
        "NULL AS replay_of",
        f"{to_json_object(*fields)} AS body",
        f"bigint({message_no}) AS message_no",
        f"{batch_no} AS batch_no",
    )
    return encoded.selectExpr(
        "*",
        derived_message_id("stage", "snapshot_id", "message_no", "body")
        + " AS message_id",
    )


def _with_parsed(df: DataFrame, parse_exprs: Mapping[str, str]) -> DataFrame:
    """Add columns through a generator so that Spark does not inline the parsing into every filter on them."""
    struct_fields = ", ".join(f"{expr} AS {name}" for name, expr in parse_exprs.items())
    return df.selectExpr("*", f"inline(array(struct({struct_fields})))")


def _timestamps_as_strings(fields: Schema) -> Schema:
    """Replace timestamp types with strings for the initial parse.

    This preserves the UTC offset and ensures that an empty timestamp invalidates only its own field.
    """
    return {
        name: data_type.replace("TIMESTAMP", "STRING")
        for name, data_type in fields.items()
    }


def _parse(body_format: BodyFormat) -> str:
    return parse_object("body", _timestamps_as_strings(body_format.fields))


def _cast_value(expr: str, data_type: str) -> str:
    return stated_instant.sql(expr) if data_type == "TIMESTAMP" else expr


def _extract_fact(body_format: BodyFormat, struct_col: str, name: str) -> str:
    return _cast_value(f"{struct_col}.{body_format.facts[name]}", _FACT_TYPES[name])


def _cast_field(name: str, data_type: str) -> str:
    if data_type == _NOTIFICATION_STRUCT:
        return _cast_notification(f"_body.{name}")
    expr = _cast_value(f"_body.{name}", data_type)
    return f"coalesce({expr}, {BODY_DEFAULTS[name]})" if name in BODY_DEFAULTS else expr


def _cast_notification(struct_col: str) -> str:
    field_exprs = {
        name: _cast_value(f"{struct_col}.{name}", data_type)
        for name, data_type in NOTIFICATIONS.items()
    }
    field_exprs["utc_offset_min"] = (
        f"coalesce({struct_col}.utc_offset_min, {stated_offset.sql(f'{struct_col}.event_ts')})"
    )
    return f"IF({struct_col} IS NULL, NULL, struct({', '.join(f'{expr} AS {name}' for name, expr in field_exprs.items())}))"


def _invalid_fields_sql(body_format: BodyFormat, struct_col: str) -> str:
    """Build SQL for the sorted names of the fields that fail validation."""

    def build_field_check(name: str, data_type: str) -> str:
        field_path = f"{struct_col}.{name}"
        conditions = [
            f"{field_path} IS NULL" if name in body_format.required else "false"
        ]
        if data_type in ("STRING", "TIMESTAMP"):
            conditions.append(f"{field_path} = ''")
        if data_type.startswith("ARRAY"):
            conditions.append(f"size({field_path}) = 0")
        if name in body_format.minimum:
            conditions.append(f"{field_path} < {body_format.minimum[name]}")
        return f"IF({' OR '.join(conditions)}, '{name}', NULL)"

    checks = (
        build_field_check(name, data_type)
        for name, data_type in sorted(
            {**body_format.required, **body_format.optional}.items()
        )
    )
    return f"IF({struct_col} IS NULL, array('body'), array_compact(array({', '.join(checks)})))"
