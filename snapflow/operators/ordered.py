"""Skew-resistant running totals and lag for groups of any size.

A plain window sorts each group in a single task, and one snapshot may contain a third of all rows. These operators
split each group into pieces (ranges of its ordering column), apply the window within each piece, and pass only one
summary row per piece to the next level.
Pieces depend only on column values, so a lost partition is recomputed deterministically.
A plain window is used only when the inputs total no more than a few megabytes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapflow.functions.segments import page_numbers, page_starts
from snapflow.operators.keyed import (
    Keys,
    to_key_list,
    lookup,
    prefilter,
    has_small_inputs,
    summarize,
)
from snapflow.session import get_shuffle_partitions

# These widths limit a window partition to 2**13 full rows or 2**26 summary rows for any distribution of 64-bit ids.
ID_PIECE_BITS = (13, 25)

# For microsecond timestamps, a first-level piece spans about a second and a second-level piece about twelve days.
# Pre-aggregate rows that share a timestamp.
TIME_PIECE_BITS = (20, 20)


def with_running_totals(
    df: DataFrame,
    keys: Keys,
    order_col: str,
    measures: Mapping[str, str],
    groups: DataFrame | None = None,
    piece_bits: Sequence[int] = ID_PIECE_BITS,
) -> DataFrame:
    """For each named measure, add ``NAME_before`` (its sum over the group's preceding rows) and ``NAME_total``.

    ``order_col`` is an integer column; ties are ordered arbitrarily. ``order_col`` and ``keys`` must not contain nulls.
    ``piece_bits`` gives the number of low-order bits of ``order_col`` that a piece spans at each successive level.
    If ``groups`` is given, the result is inner-joined to it on ``keys``. The join runs on the piece summaries, which
    avoids hot keys and an extra shuffle of the rows.
    """
    keys, piece_col = to_key_list(keys), f"_piece{len(piece_bits)}"
    if not piece_bits or has_small_inputs(df):
        totals = df.selectExpr(
            "*",
            *(
                f"{_sum_before(measure, keys, order_col)} AS {name}_before"
                for name, measure in measures.items()
            ),
            *(
                f"sum({measure}) OVER (PARTITION BY {', '.join(keys)}) AS {name}_total"
                for name, measure in measures.items()
            ),
        )
        return totals if groups is None else lookup(totals, groups, keys)

    piece_keys = [*keys, piece_col]
    if groups is not None:
        df = prefilter(df, groups, keys)
    # A non-nullable key stops the join from adding null filters to one use of the sums, so they are computed only once.
    df = df.selectExpr(
        "*", f"coalesce(shiftright({order_col}, {piece_bits[0]}), 0) AS {piece_col}"
    )

    piece_sums = summarize(
        df,
        piece_keys,
        *(f"sum({measure}) AS {name}" for name, measure in measures.items()),
    )
    piece_offsets = with_running_totals(
        piece_sums,
        keys,
        piece_col,
        {name: name for name in measures},
        piece_bits=piece_bits[1:],
    )
    piece_offsets = piece_offsets.selectExpr(
        *piece_keys,
        *(f"{name}_before AS _{name}_start" for name in measures),
        *(f"{name}_total" for name in measures),
    )
    if groups is not None:
        piece_offsets = lookup(piece_offsets, groups, keys)

    local_sums = (
        f"{_sum_before(measure, piece_keys, order_col)} AS _{name}_inside"
        for name, measure in measures.items()
    )
    temp_columns = ", ".join(f"_{name}_start, _{name}_inside" for name in measures)
    totals = (f"_{name}_start + _{name}_inside AS {name}_before" for name in measures)
    return (
        df.selectExpr("*", *local_sums)
        .join(piece_offsets, piece_keys)
        .selectExpr(f"* EXCEPT ({piece_col}, {temp_columns})", *totals)
    )


def with_previous(
    df: DataFrame, keys: Keys, time_col: str, tiebreaker: str, *extra_columns: str
) -> DataFrame:
    """Add ``previous``: a struct of ``time_col``, ``tiebreaker`` and ``extra_columns`` from the group's preceding row.

    ``tiebreaker`` is an integer id. The finest-grained pieces are split on it, so even a burst of rows with the same
    timestamp is distributed across many tasks.
    """
    micros = f"unix_micros(_row.{time_col})"
    piece_exprs = [
        f"struct({micros} AS at, shiftright(_row.{tiebreaker}, {ID_PIECE_BITS[0]}) AS ids)",
        *(f"shiftright({micros}, {bits})" for bits in accumulate(TIME_PIECE_BITS)),
    ]
    df = df.selectExpr(
        "*", f"struct({', '.join([time_col, tiebreaker, *extra_columns])}) AS _row"
    )
    return _with_previous_row(
        df, to_key_list(keys), () if has_small_inputs(df) else piece_exprs
    ).drop("_row")


def repeat_numbered(
    df: DataFrame, count: str, index_col: str, partition_keys: Keys
) -> DataFrame:
    """Repeat each row ``count`` times, numbered from 0 in ``index_col``. Large counts are distributed across tasks."""
    pages = df.selectExpr("*", f"explode({page_starts.sql(count)}) AS _page")
    pages = pages.repartition(
        get_shuffle_partitions(df.sparkSession), *to_key_list(partition_keys), "_page"
    )
    return pages.withColumn(index_col, F.explode(page_numbers("_page", count))).drop(
        "_page"
    )


def _with_previous_row(
    df: DataFrame, keys: list[str], piece_exprs: Sequence[str]
) -> DataFrame:
    """Add ``previous`` by recursing over ``piece_exprs``, the SQL expressions for progressively coarser pieces.

    The predecessor of a piece's first ``_row`` is the last ``_row`` of the preceding piece.
    """

    def build_lag_sql(partition_keys: list[str]) -> str:
        return (
            f"lag(_row) OVER (PARTITION BY {', '.join(partition_keys)} ORDER BY _row)"
        )

    if not piece_exprs:
        return df.selectExpr("*", f"{build_lag_sql(keys)} AS previous")
    piece_keys = [*keys, "_piece"]
    df = df.withColumn("_piece", F.expr(piece_exprs[0]))
    last_rows = _with_previous_row(
        summarize(df, piece_keys, "max(_row) AS _row").drop("_piece"),
        keys,
        piece_exprs[1:],
    )
    boundary_rows = last_rows.selectExpr(
        *keys, f"{piece_exprs[0]} AS _piece", "previous AS _handed_over"
    )
    return (
        df.selectExpr("*", f"{build_lag_sql(piece_keys)} AS _inside")
        .join(boundary_rows, piece_keys)
        .selectExpr(
            "* EXCEPT (_piece, _inside, _handed_over)",
            "coalesce(_inside, _handed_over) AS previous",
        )
    )


def _sum_before(measure: str, partition_keys: Sequence[str], order_col: str) -> str:
    window_spec = f"PARTITION BY {', '.join(partition_keys)} ORDER BY {order_col} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return f"coalesce(sum({measure}) OVER ({window_spec}), 0)"
