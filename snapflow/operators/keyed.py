"""Skew-tolerant joins, filters and aggregations by key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapflow.operators.skipping import KeyCover, compute_key_cover

BROADCAST_LIMIT_KEY = "spark.snapflow.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 10 * 2**20

# Each key gets at most NUM_SALTS salts; rows whose IDs differ only in the lowest SALT_RUN_BITS bits share a salt.
NUM_SALTS = 4096
SALT_RUN_BITS = 10

# Maximum size of the prefilter bitset in 64-bit words, regardless of the number of keys.
FILTER_WORDS = 2**18

_VARIABLE_WIDTH_TYPES = ("string", "binary", "array", "map", "struct")

Keys = str | Sequence[str]


def to_key_list(keys: Keys) -> list[str]:
    """Normalize one or more column names to a list."""
    return [keys] if isinstance(keys, str) else list(keys)


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def is_large(df: DataFrame) -> bool:
    """Return whether Spark's size estimate already exceeds the broadcast limit. Does not read any data."""
    return _estimate_size_bytes(df) > _get_broadcast_limit(df)


def has_small_inputs(df: DataFrame) -> bool:
    """Return whether the total stored size of the plan's inputs is within the broadcast limit.

    For small inputs the simplest plan is fastest: an extra job or stage would cost more than the shuffle it avoids.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    limit = _get_broadcast_limit(df)
    return not df.isStreaming and all(total <= limit for total in accumulate(sizes))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the in-memory size of ``df`` is within the broadcast limit.

    Spark's estimate is based on compressed on-disk size, so it can only rule out a broadcast. If the estimate is
    within the limit, a small job measures the rows.
    """
    if is_large(df):
        return False
    str_cols = (
        F.col(f"`{name}`").cast("string")
        for name, dtype in df.dtypes
        if dtype.startswith(_VARIABLE_WIDTH_TYPES)
    )
    row_bytes = sum(
        (F.coalesce(F.octet_length(col), F.lit(0)) for col in str_cols),
        F.lit(8 + 8 * len(df.columns)),
    )
    return (df.select(F.sum(row_bytes)).first()[0] or 0) <= _get_broadcast_limit(df)


def broadcast_lookup(
    left: DataFrame, right: DataFrame, on: Keys, how: str = "inner", where: str = "true"
) -> DataFrame:
    """Like :func:`lookup`, but skip the sizing job. Use for tables that do not grow with the data, such as settings."""
    if is_large(right):
        return skew_join(left, right, on, how, where)
    return _join(left, F.broadcast(right), to_key_list(on), how, where)


def lookup(
    left: DataFrame,
    right: DataFrame,
    on: Keys,
    how: str = "inner",
    where: str = "true",
    salt_by: str | None = None,
) -> DataFrame:
    """Join ``left``, which may have hot keys, to the lookup table ``right``, which has few rows per key.

    Broadcasts ``right`` if it passes :func:`fits_broadcast` and uses :func:`skew_join` otherwise. If ``salt_by`` names
    an ID column of ``left``, the keys are salted first and ``right`` is replicated only for the salts that occur. This
    scans the keys twice, so it works best when ``left`` is read directly from storage. If both sides are small, Spark
    chooses the join strategy.
    """
    keys = to_key_list(on)
    if has_small_inputs(left) and has_small_inputs(right):
        return skew_join(left, right, keys, how, where)
    if fits_broadcast(right):
        return _join(left, F.broadcast(right), keys, how, where)
    # Force a sort-merge join so Spark does not broadcast based on its own size estimate.
    right = right.hint("merge")
    if not salt_by:
        return skew_join(left, right, keys, how, where)
    salt = make_unique_column_name(left, "_salt")
    left = left.selectExpr(
        "*",
        f"pmod(hash(shiftright({salt_by}, {SALT_RUN_BITS})), {NUM_SALTS}) AS {salt}",
    )
    salted_right = skew_join(left.selectExpr(*keys, salt).distinct(), right, keys)
    return skew_join(left, salted_right, [*keys, salt], how, where).drop(salt)


def skew_join(
    left: DataFrame, right: DataFrame, on: Keys, how: str = "inner", where: str = "true"
) -> DataFrame:
    """Perform a shuffle join that allows hot keys in ``left`` to be split across tasks.

    Adding the key's hash to the join key gives both sides a shuffle that no adjacent aggregate or window can reuse,
    which adaptive query execution (AQE) requires before it splits a skewed partition.
    """
    return _join(left, right, to_key_list(on), how, where, by_hash=True)


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: str,
    where: str,
    by_hash: bool = False,
) -> DataFrame:
    key_aliases = {
        name: make_unique_column_name(left, f"_table_{name}") for name in keys
    }
    predicates = [
        where,
        *(f"{left_key} = {right_key}" for left_key, right_key in key_aliases.items()),
    ]
    if by_hash:
        predicates.append(
            f"xxhash64({', '.join(key_aliases)}) = xxhash64({', '.join(key_aliases.values())})"
        )
    condition = F.expr(" AND ".join(f"({predicate})" for predicate in predicates))
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def prefilter(df: DataFrame, filter_df: DataFrame, on: Keys) -> DataFrame:
    """Drop rows whose integer or string key is not in ``filter_df``, without a shuffle, to reduce a join's input.

    If there are too many keys to broadcast, they are hashed into a fixed-size bitset, which allows false positives.
    Otherwise, if ``df`` is partitioned on disk by the key and ``filter_df`` has a simple comparison filter, Spark also
    applies dynamic partition pruning.
    """
    keys = filter_df.selectExpr(*to_key_list(on))
    if has_small_inputs(df) and has_small_inputs(keys):
        return df.join(keys, to_key_list(on), "left_semi")
    if fits_broadcast(keys):
        return df.join(F.broadcast(keys), to_key_list(on), "left_semi")
    key_hash = f"xxhash64({', '.join(name if dtype == 'string' else f'bigint({name})' for name, dtype in keys.dtypes)})"
    word = f"pmod(shiftright({key_hash}, 6), {FILTER_WORDS})"
    bit = f"shiftleft(1L, int({key_hash} & 63))"
    bit_set = summarize(keys, f"{word} AS _word", f"bit_or({bit}) AS _bits")
    return df.join(
        F.broadcast(bit_set),
        F.expr(f"{word} = _word AND ({bit} & _bits) != 0"),
        "left_semi",
    )


def prune_by_keys(
    df: DataFrame, filter_df: DataFrame, key: str, cover: KeyCover | None = None
) -> DataFrame:
    """Prune a stored table to rows whose integer or string ``key`` is in ``filter_df``, including null keys.

    The result may contain false positives. The ``cover`` predicate is pushed down to the scan to skip partitions, row
    groups and pages with no matching keys. If it is inexact, :func:`prefilter` drops most other rows before a shuffle.
    """
    cover = cover or compute_key_cover(filter_df, key)
    candidates = df.filter(cover.sql(key))
    if not cover.is_exact:
        candidates = prefilter(candidates, filter_df, key).select(*df.columns)
    return (
        candidates.union(df.filter(f"{key} IS NULL")) if cover.has_null else candidates
    )


def prune_history(batch: DataFrame, history: DataFrame, key: str) -> DataFrame:
    """Prune a large stored ``history`` to the batch's keys with :func:`prune_by_keys`; return a small one unchanged."""
    return prune_by_keys(history, batch, key) if is_large(history) else history


def repartition_sorted(df: DataFrame, key: str) -> DataFrame:
    """Range-partition and sort a stored table by ``key``.

    Partitions are sized to one file split to limit the file count, since a lookup opens every file.
    """
    num_partitions = (
        _estimate_size_bytes(df) // df.sparkSession._jconf.filesMaxPartitionBytes() + 1
    )
    return df.repartitionByRange(num_partitions, key).sortWithinPartitions(key)


def summarize(df: DataFrame, by: Keys, *aggregates: str) -> DataFrame:
    """Group and aggregate using SQL expressions, with partial aggregation before the shuffle."""
    return df.groupBy(*map(F.expr, to_key_list(by))).agg(*map(F.expr, aggregates))


def get_first_per_group(df: DataFrame, by: Keys, order_by: str) -> DataFrame:
    """Return the row with the smallest ``order_by`` value in each group. Tied rows must be exact duplicates."""
    value_cols = (name for name in df.columns if name not in to_key_list(by))
    return summarize(
        df, by, *(f"min_by({name}, {order_by}) AS {name}" for name in value_cols)
    )


def union_tables(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    A union followed by an aggregation combines per-key data from several tables in a single shuffle.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _get_broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_LIMIT))
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().analyzed().stats().sizeInBytes()))
