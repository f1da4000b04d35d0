"""Repair conversations with minimum-cost edits so that user and assistant turns alternate.

Each conversation is shuffled once, and the search receives only a string with one character per row. A conversation
too long for one task is split into chunks. Each chunk is searched for every pair of grammar states, a second search
over those results selects the boundary states, and the chunks are then repaired in parallel. Chunking does not change
the result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache, partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapflow.llm.columns import sliced_udf, with_fields
from snapflow.llm.edit_lattice import (
    END,
    MUST_DELETE,
    START,
    Costs,
    Edge,
    audit_of,
    find_shortest_path,
    path_cost,
    iter_repaired_turns,
)
from snapflow.operators.keyed import lookup, skew_join, summarize
from snapflow.operators.ordered import repeat_numbered
from snapflow.sources.folders import ScratchDir, materialize

PIECE_ROWS = 2048
FAULTS = ("blank", "duplicate", "truncated")

_COUNTS = ("gaps", *FAULTS, "illegal", "cost")
_ROW = ["conv_id", "turn", "role", "text"]

_REPAIR = "cost BIGINT, audit STRING, turns ARRAY<STRUCT<row INT, role STRING>>"
_ARROW_REPAIR = pa.struct(
    {
        "cost": pa.int64(),
        "audit": pa.string(),
        "turns": pa.list_(pa.struct({"row": pa.int32(), "role": pa.string()})),
    }
)


def repair_conversations(
    turns: DataFrame, costs: Costs = Costs(), piece_rows: int = PIECE_ROWS
) -> DataFrame:
    """Repair conversations given as rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns one row per conversation, or one per chunk if it has more than ``piece_rows`` rows (``piece`` is the
    zero-based chunk index and ``pieces`` the chunk count). Each row has the repaired ``messages`` (``turn``, null if
    inserted, ``role`` and ``text``), their ``cost`` and ``audit``, and data quality counts: ``gaps`` in the turn
    numbers, ``illegal`` adjacent role pairs, and faulty rows. A row counts under the first fault that applies:
    ``blank``, ``duplicate`` (same role and text as an earlier row) or ``truncated`` (does not end in ``.``, ``!`` or
    ``?``). Blank and duplicate rows are always deleted. Roles are identified by their first letter.

    Rows are ordered by turn (nulls first), then role, then text. A null role or text is treated as empty, and texts
    are read in full regardless of length. Identical rows count as duplicates. ``gaps`` is null on 64-bit overflow.
    Rows with a null ``conv_id`` and any extra columns are ignored. Empty input yields empty output.
    """
    df = turns.filter("conv_id IS NOT NULL").selectExpr(
        "conv_id",
        "bigint(turn) AS turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    long_conv_ids = (
        summarize(df, "conv_id", "count(*) AS size")
        .filter(f"size > {piece_rows}")
        .select("conv_id")
    )
    if long_conv_ids.isEmpty():
        return _repair_chunks(_whole(df), costs)
    long_conv_ids = materialize(long_conv_ids)
    short_df, long_df = (
        lookup(df, long_conv_ids, "conv_id", how) for how in ("left_anti", "left_semi")
    )
    return _repair_chunks(
        _whole(short_df).unionByName(
            _add_boundary_states(_split_into_chunks(long_df, piece_rows), costs)
        ),
        costs,
    )


def repair_report(repaired_df: DataFrame) -> DataFrame:
    """Return one row per repaired conversation with its counts, ``audit`` and the SHA-256 of its ``role:text`` lines.

    Hashing is order-dependent, so one task streams a long conversation's chunks without holding them all in memory.
    """
    transcript_expr = r"array_join(transform(messages, message -> message.role || ':' || message.text), '\n')"
    digest_expr = f"sha2({transcript_expr}, 256) AS repaired_sha256"
    unchunked_df = repaired_df.filter("pieces = 1")
    chunked_df = repaired_df.filter("pieces > 1")
    totals = summarize(
        chunked_df,
        "conv_id",
        *(
            f"IF(count({name}) = count(*), try_sum({name}), NULL) AS {name}"
            for name in _COUNTS
        ),
        "array_join(sort_array(collect_list(struct(piece, audit))).audit, '') AS audit",
    )
    lines_df = chunked_df.selectExpr(
        "conv_id", "piece", f"binary({transcript_expr}) AS lines"
    )
    sorted_df = lines_df.repartition("conv_id").sortWithinPartitions("conv_id", "piece")
    digests = sorted_df.mapInArrow(
        _hash_conversations, unchunked_df.selectExpr("conv_id", digest_expr).schema
    )
    return unchunked_df.selectExpr("conv_id", *_COUNTS, "audit", digest_expr).union(
        totals.join(digests, "conv_id")
    )


def _whole(df: DataFrame) -> DataFrame:
    duplicate_expr = "row_number() OVER (PARTITION BY conv_id, role, text ORDER BY turn) > 1 AS is_repeat"
    return _collect_chunk_rows(
        df.repartition("conv_id").selectExpr("*", duplicate_expr, "0L AS piece")
    ).selectExpr(
        "*",
        "1L AS pieces",
        f"{START}L AS entry",
        f"{END}L AS leave",
        "CAST(NULL AS STRUCT<turn BIGINT, initial STRING>) AS before",
    )


def _split_into_chunks(df: DataFrame, piece_rows: int) -> DataFrame:
    """Materialize chunks of consecutive rows. Identical rows are numbered so they can be spread across tasks."""
    dedup_keys = ["conv_id", "role", "digest"]
    sort_keys = [*_ROW, "copy_no"]
    with ScratchDir(df.sparkSession) as scratch:
        deduped = scratch.keep(
            summarize(df, _ROW, "count(*) AS copies", "sha2(text, 256) AS digest")
        )
        min_turns = summarize(
            deduped, dedup_keys, "min(struct(turn)).turn AS first_turn"
        )
        copies = repeat_numbered(
            skew_join(deduped, min_turns, dedup_keys),
            "copies",
            "copy_no",
            [*dedup_keys, "turn"],
        )
        flagged = scratch.keep(
            copies.selectExpr(
                *sort_keys,
                "copy_no > 0 OR turn IS DISTINCT FROM first_turn AS is_repeat",
            )
        )
        sorted_df = flagged.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        chunked_df = scratch.keep(
            sorted_df.selectExpr(
                "*", f"monotonically_increasing_id() DIV {piece_rows} AS piece"
            )
        )
        return materialize(_collect_chunk_rows(chunked_df))


def _collect_chunk_rows(df: DataFrame) -> DataFrame:
    """Aggregate each chunk into its sorted ``rows`` and their ``shape``, the encoding used by the edit lattice."""
    trimmed_expr = r"trim(TRAILING ' \t\n\u000B\u000C\r' FROM text) AS trimmed"
    fault_expr = """CASE WHEN trimmed = '' THEN 'blank'
                    WHEN is_repeat THEN 'duplicate'
                    WHEN NOT (endswith(trimmed, '.') OR endswith(trimmed, '!') OR endswith(trimmed, '?'))
                    THEN 'truncated' END AS fault"""
    initial_expr = "IF(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), 'o') AS initial"
    classified_df = df.selectExpr("*", trimmed_expr).selectExpr(
        "*", fault_expr, initial_expr
    )
    sorted_rows_expr = "sort_array(collect_list(struct(turn, role, text, is_repeat, fault, initial))) AS rows"
    symbol_expr = f"IF(r.fault IS NULL, r.initial, IF(r.fault = 'truncated', upper(r.initial), '{MUST_DELETE}'))"
    chunks = summarize(classified_df, ["conv_id", "piece"], sorted_rows_expr)
    return chunks.selectExpr(
        "*", f"array_join(transform(rows, r -> {symbol_expr}), '') AS shape"
    )


def _add_boundary_states(chunks: DataFrame, costs: Costs) -> DataFrame:
    """Renumber the chunks, and add each chunk's optimal entry and exit states and the row preceding it."""

    def compute_transitions(shapes: pa.Array) -> pa.Array:
        return pa.array(
            list(map(costs.crossings, shapes.to_pylist())),
            pa.list_(pa.list_(pa.int64())),
        )

    def resolve_boundaries(summaries: pa.Table) -> pa.Table:
        summaries, n_chunks = summaries.sort_by("piece"), summaries.num_rows
        layers = [
            [Edge(*edge) for edge in layer] for layer in summaries["layer"].to_pylist()
        ]
        entry_states = [
            edge.source
            for edge in find_shortest_path([*layers, costs.closing_layer], START, END)[
                :n_chunks
            ]
        ]
        return pa.table(
            {
                "conv_id": summaries["conv_id"],
                "piece": summaries["piece"],
                "before": summaries["before"].take(
                    pa.array([None, *range(n_chunks - 1)], pa.int64())
                ),
                "number": list(range(n_chunks)),
                "pieces": [n_chunks] * n_chunks,
                "entry": entry_states,
                "leave": [*entry_states[1:], END],
            }
        )

    last_row_expr = "struct(element_at(rows, -1).turn AS turn, element_at(rows, -1).initial AS initial) AS before"
    shapes_df = chunks.selectExpr("conv_id", "piece", last_row_expr, "shape")
    summaries = shapes_df.withColumn(
        "layer", sliced_udf(compute_transitions, "ARRAY<ARRAY<BIGINT>>")("shape")
    ).drop("shape")
    boundary_fields = "number BIGINT, pieces BIGINT, entry BIGINT, leave BIGINT"
    schema = ", ".join(
        [
            *(f"{name} {dtype}" for name, dtype in shapes_df.drop("shape").dtypes),
            boundary_fields,
        ]
    )
    boundaries = materialize(
        summaries.groupBy("conv_id").applyInArrow(resolve_boundaries, schema)
    )
    return (
        chunks.join(boundaries, ["conv_id", "piece"])
        .withColumn("piece", F.col("number"))
        .drop("number")
    )


def _repair_chunks(chunks: DataFrame, costs: Costs) -> DataFrame:
    repairs = with_fields(
        chunks,
        sliced_udf(partial(_find_repairs, costs), _REPAIR)("shape", "entry", "leave"),
    )
    turn_numbers_expr = (
        "array_distinct(array_compact(array_append(rows.turn, before.turn))) AS numbers"
    )
    role_pair_expr = (
        "IF(place = 0, before.initial, rows[place - 1].initial) || r.initial"
    )
    message_expr = """struct(get(rows, made.row).turn AS turn, coalesce(made.role, get(rows, made.row).role) AS role,
                        coalesce(get(rows, made.row).text, '') AS text)"""
    return repairs.selectExpr("*", turn_numbers_expr).selectExpr(
        "conv_id",
        "piece",
        "pieces",
        "IF(size(numbers) = 0, 0, try_subtract(array_max(numbers) - (size(numbers) - 1), array_min(numbers))) AS gaps",
        *(
            f"bigint(size(filter(rows, r -> r.fault = '{fault}'))) AS {fault}"
            for fault in FAULTS
        ),
        f"bigint(size(filter(rows, (r, place) -> {role_pair_expr} NOT IN ('su', 'ua', 'au')))) AS illegal",
        "cost",
        "audit",
        f"transform(turns, made -> {message_expr}) AS messages",
    )


def _find_repairs(costs: Costs, *shapes_and_states: pa.Array) -> pa.Array:
    """Find the minimum-cost repair of each chunk. Results are cached because most conversations share a few shapes."""

    @cache
    def repair(shape: str, entry_state: int, exit_state: int) -> tuple:
        path = costs.edits(shape, entry_state, exit_state)
        return path_cost(path), audit_of(path), list(iter_repaired_turns(path))

    return pa.array(
        list(map(repair, *(column.to_pylist() for column in shapes_and_states))),
        _ARROW_REPAIR,
    )


def _hash_conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (
        chunk for batch in batches for chunk in zip(batch["conv_id"], batch["lines"])
    )
    for conv_id, conv_chunks in groupby(chunks, itemgetter(0)):
        digest = hashlib.sha256()
        for i, lines in enumerate(
            filter(None, (lines.as_py() for _, lines in conv_chunks))
        ):
            digest.update(b"\n" + lines if i else lines)
        yield pa.record_batch(
            {"conv_id": pa.array([conv_id]), "repaired_sha256": [digest.hexdigest()]}
        )
