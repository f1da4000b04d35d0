"""Look up settings by resource type and apply a log of updates to them.

Rows are joined to settings on ``type_key``, their lower-cased ``resource_type``. For each setting it changes, an update
contains the full mapping ``type:value;type:value``. Each update is accepted or rejected atomically.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapflow.functions.rule import quoted
from snapflow.operators.keyed import broadcast_lookup, union_tables, summarize
from snapflow.sources.schemas import TYPE_SETTINGS

SHARDS = ("store0", "store1", "store2", "store3")
HAS_SHARD = f"shard_index BETWEEN 0 AND {len(SHARDS) - 1}"

# Updatable settings by data type. All others are strings.
BOOLEAN_SETTINGS = ("enabled_copy", "enabled_process")
INTEGER_SETTINGS = (
    "partition_count",
    "segment_mb",
    "routing_type",
    "blocks_per_message",
    "batch_limit",
    "copy_timeout_s",
    "copy_spread_s",
    "process_spread_s",
    "shard_index",
)
LIST_SETTINGS = ("allowed_tenants",)

BYTES_PER_MB = 1_048_576
SETTING_COLUMNS = tuple(name for name in TYPE_SETTINGS if name != "resource_type")

# Updates do not migrate a type's files, so queued work must keep using the original shard.
PINNED_SETTINGS = ("shard_index",)

_VALIDITY_COLUMNS = ("valid_from", "valid_until")
_MIN_TIMESTAMP = "TIMESTAMP '0001-01-01 00:00:00Z'"


def with_type_key(df: DataFrame) -> DataFrame:
    """Add the ``type_key`` column if it is missing."""
    return (
        df
        if "type_key" in df.columns
        else df.selectExpr("*", "lower(resource_type) AS type_key")
    )


def with_settings(
    df: DataFrame,
    settings: DataFrame,
    *columns: str,
    time: str = "enqueued_at",
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Left join the given settings ``columns`` to each row; they are null for types without settings.

    If ``settings`` comes from :func:`build_settings_timeline`, each row gets the settings in effect at its ``time``.
    ``also_on`` lists the ``columns`` to use as extra join keys instead of adding them.
    """
    validity_columns = (
        _VALIDITY_COLUMNS if _VALIDITY_COLUMNS[0] in settings.columns else ()
    )
    lookup_table = settings.selectExpr(
        "resource_type AS type_key", *columns, *validity_columns
    )
    is_effective = (
        f"{time} >= valid_from AND ({time} < valid_until OR valid_until IS NULL)"
        if validity_columns
        else "true"
    )
    return broadcast_lookup(
        with_type_key(df), lookup_table, ["type_key", *also_on], "left", is_effective
    ).drop(*validity_columns)


def with_destination(
    df: DataFrame, settings: DataFrame, shards: Sequence[str] = SHARDS
) -> DataFrame:
    """Add ``destination``: the storage shard for the row's type, or 'missing_config' or 'bad_shard' if unroutable."""
    shard_expr = f"get(array({quoted(*shards)}), shard_index)"
    return with_settings(df, settings, "shard_index").selectExpr(
        "*",
        f"coalesce({shard_expr}, IF(shard_index IS NULL, 'missing_config', 'bad_shard')) AS destination",
        f"{shard_expr} IS NOT NULL AS is_routable",
    )


def parse_updates(updates: DataFrame) -> DataFrame:
    """Parse updates into one row per entry, with its normalized ``setting_value`` or ``fault``, and ``update_accepted``.

    An empty mapping yields one row with a null ``entry_no``, because it still replaces the previous mapping.
    """
    entries_expr = "filter(split(setting_text, ';'), piece -> trim(piece) != '')"
    key_expr = "lower(trim(substring_index(entry, ':', 1)))"
    int_expr = r"IF(raw RLIKE r'\A[+-]?[0-9]+\z', try_cast(raw AS INT), NULL)"
    value_expr = f"""CASE
        WHEN setting IN ({quoted(*BOOLEAN_SETTINGS)}) THEN IF(lower(raw) IN ('true', 'false'), lower(raw), NULL)
        WHEN setting IN ({quoted(*INTEGER_SETTINGS)})
            THEN CAST({int_expr} * IF(setting = 'segment_mb', {BYTES_PER_MB}L, 1L) AS STRING)
        WHEN setting IN ({quoted(*LIST_SETTINGS)})
            THEN array_join(array_remove(transform(split(raw, ','), item -> lower(trim(item))), ''), ',')
        ELSE raw END"""
    fault_expr = """CASE WHEN resource_type IS NULL THEN 'syntax'
                    WHEN count(*) OVER (PARTITION BY update_id, setting, resource_type) > 1 THEN 'duplicate'
                    WHEN value IS NULL THEN 'value' END"""
    return (
        updates.repartition("update_id")
        .selectExpr(
            "update_id",
            "effective_from",
            "setting",
            f"posexplode_outer({entries_expr}) AS (entry_no, entry)",
        )
        .selectExpr(
            "*",
            f"IF(contains(entry, ':'), nullif({key_expr}, ''), NULL) AS resource_type",
            "trim(substring(entry, instr(entry, ':') + 1)) AS raw",
        )
        .selectExpr("* EXCEPT (raw)", f"{value_expr} AS value")
        .selectExpr("*", f"IF(entry_no IS NULL, NULL, {fault_expr}) AS fault")
        .selectExpr(
            "* EXCEPT (value)",
            "IF(fault IS NULL, value, NULL) AS setting_value",
            "count(fault) OVER (PARTITION BY update_id) = 0 AS update_accepted",
        )
    )


def build_entry_history(entries: DataFrame) -> DataFrame:
    """Return the accepted entries from :func:`parse_updates` with ``replaced_at``, which is null for current entries."""
    version_expr = "dense_rank() OVER (PARTITION BY setting ORDER BY effective_from, update_id) AS version"
    next_version_window = "PARTITION BY setting ORDER BY version RANGE BETWEEN 1 FOLLOWING AND 1 FOLLOWING"
    return (
        entries.filter("update_accepted")
        .selectExpr("*", version_expr)
        .selectExpr(
            "*", f"min(effective_from) OVER ({next_version_window}) AS replaced_at"
        )
        .filter("entry_no IS NOT NULL")
        .selectExpr(
            "setting",
            "resource_type",
            "setting_value",
            "update_id",
            "effective_from",
            "replaced_at",
        )
    )


def get_current_entries(entries: DataFrame) -> DataFrame:
    """Return the entries of each setting's latest accepted mapping."""
    return (
        build_entry_history(entries).filter("replaced_at IS NULL").drop("replaced_at")
    )


def get_updated_setting(updates: DataFrame, column: str) -> DataFrame:
    """Return ``resource_type`` and the current typed value of one settings ``column``, based only on the updates."""
    entries = get_current_entries(parse_updates(updates)).filter(
        f"setting = '{_get_setting_name(column)}'"
    )
    return entries.selectExpr(
        "resource_type", f"{_cast_setting('setting_value', column)} AS {column}"
    )


def apply_updates(settings: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply the updates to the settings table. Settings with no accepted update keep their startup values."""
    entries = parse_updates(updates)
    replaced = entries.filter("update_accepted").select("setting")
    values = union_tables(
        broadcast_lookup(_explode_settings(settings), replaced, "setting", "left_anti"),
        get_current_entries(entries),
    )
    return summarize(
        values,
        "resource_type",
        *(
            f"max({_coalesce_startup_and_entry(name)}) FILTER (WHERE setting = '{_get_setting_name(name)}') AS {name}"
            for name in SETTING_COLUMNS
        ),
    )


def get_settings_for_queued_work(settings: DataFrame, updates: DataFrame) -> DataFrame:
    """Like :func:`apply_updates`, but pin each type to its first valid shard, where its files are stored."""
    entries = build_entry_history(parse_updates(updates)).filter(
        "setting = 'shard_index'"
    )
    shards = union_tables(
        settings.select("resource_type", "shard_index"),
        entries.selectExpr(
            "*", f"{_cast_setting('setting_value', 'shard_index')} AS shard_index"
        ),
    )
    first_shard_expr = "min(struct(effective_from, update_id, shard_index)) AS first"
    first_shards = summarize(
        shards.filter(HAS_SHARD), "resource_type", first_shard_expr
    )
    updated = broadcast_lookup(
        apply_updates(settings, updates), first_shards, "resource_type", "left"
    )
    return updated.withColumn(
        "shard_index", F.coalesce("first.shard_index", "shard_index")
    ).drop("first")


def build_settings_timeline(
    settings: DataFrame, updates: DataFrame, pinned: Sequence[str] = PINNED_SETTINGS
) -> DataFrame:
    """Build an SCD Type 2 settings table with one row per type and period [``valid_from``, ``valid_until``).

    A null ``valid_until`` marks an open-ended period. Each setting keeps its startup values until its first accepted
    update. The ``pinned`` settings never change.
    """
    entries = parse_updates(updates).filter(
        ~F.col("setting").isin([_get_setting_name(name) for name in pinned])
    )
    first_updates = summarize(
        entries.filter("update_accepted"),
        "setting",
        "min(effective_from) AS replaced_at",
    )
    startup = broadcast_lookup(
        _explode_settings(settings), first_updates, "setting", "left"
    )
    history = union_tables(
        startup.selectExpr("*", f"{_MIN_TIMESTAMP} AS effective_from"),
        build_entry_history(entries),
    )
    return _split_validity_periods(
        history, {name: _coalesce_startup_and_entry(name) for name in SETTING_COLUMNS}
    )


def with_settings_as_of(
    df: DataFrame, updates: DataFrame, time: str, columns: Sequence[str]
) -> DataFrame:
    """Add the settings ``columns`` as of each row's ``time``, based only on the updates."""
    value_exprs = {name: _cast_setting("setting_value", name) for name in columns}
    return with_settings(
        df,
        _split_validity_periods(
            build_entry_history(parse_updates(updates)), value_exprs
        ),
        *columns,
        time=time,
    )


def _split_validity_periods(
    history: DataFrame, value_exprs: Mapping[str, str]
) -> DataFrame:
    """Split each type's history into non-overlapping periods wherever a selected setting's value starts or ends."""
    nonempty_periods = history.filter(
        f"setting IN ({quoted(*map(_get_setting_name, value_exprs))}) AND effective_from IS DISTINCT FROM replaced_at"
    )
    changes = nonempty_periods.selectExpr(
        "*",
        "stack(2, effective_from, true, replaced_at, false) AS (valid_from, begins)",
    )
    # The struct distinguishes a removed value from an unchanged one; a new value takes precedence over a removal.
    change_points = summarize(
        changes.filter("valid_from IS NOT NULL"),
        ["resource_type", "valid_from"],
        *(
            f"max(struct(IF(begins, {value_expr}, NULL) AS value)) FILTER (WHERE setting = '{_get_setting_name(name)}') AS {name}"
            for name, value_expr in value_exprs.items()
        ),
    )
    history_window = "OVER (PARTITION BY resource_type ORDER BY valid_from)"
    return change_points.selectExpr(
        "resource_type",
        "valid_from",
        f"lead(valid_from) {history_window} AS valid_until",
        *(
            f"(last({name}, true) {history_window}).value AS {name}"
            for name in value_exprs
        ),
    )


def _explode_settings(settings: DataFrame) -> DataFrame:
    return settings.selectExpr(
        "*",
        f"explode(array({quoted(*map(_get_setting_name, SETTING_COLUMNS))})) AS setting",
    )


def _coalesce_startup_and_entry(column: str) -> str:
    return f"coalesce({column}, {_cast_setting('setting_value', column)})"


def _get_setting_name(column: str) -> str:
    return "segment_mb" if column == "segment_bytes" else column


def _cast_setting(value_expr: str, column: str) -> str:
    if column in LIST_SETTINGS:
        return f"array_remove(split({value_expr}, ','), '')"
    return f"try_cast({value_expr} AS {TYPE_SETTINGS[column]})"
