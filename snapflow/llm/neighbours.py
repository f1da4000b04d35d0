"""Maximum inner product search using one-bit quantization.

Every inner product is estimated from packed bit codes. Only vectors whose upper bound reaches a query's current top
scores are rescored exactly. Rescoring runs in the task that selected the candidates, because shuffling them to join
with their embeddings would cost more than it saves.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapflow.llm.bit_codes import QUERY_BATCH_SIZE, Codes, Quantizer
from snapflow.llm.columns import sliced_udf, with_fields
from snapflow.operators.keyed import summarize
from snapflow.session import get_shuffle_partitions
from snapflow.sources.folders import materialize

# Size of a search block, measured as number of vectors times dimension.
BLOCK_VALUES = 2**20

# Upper bound on the relative rounding error of a double-precision sum.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Index:
    """A quantized vector index.

    ``rows`` is a materialized table of ``vec_id``, ``embedding``, ``code``, ``radius`` and ``alignment``.
    """

    quantizer: Quantizer
    rows: DataFrame


def build_index(vectors: DataFrame, min_bits: int = 256, seed: int = 1) -> Index:
    """Quantize every valid ``embedding`` into an index. Estimation error scales as 1 / sqrt(number of bits).

    Rows are dropped if ``vec_id`` is null, or if the vector is null, empty, all zeros or contains a null or non-finite
    value. Rows with the same ID are deduplicated, keeping the lexicographically largest vector. Shorter vectors are
    zero-padded, and other columns are ignored.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    means = summarize(
        valid_vectors.selectExpr("posexplode(embedding)"), "pos", "avg(col) AS mean"
    ).collect()
    quantizer = Quantizer.around(
        np.array([row.mean for row in sorted(means)] or [0.0]), min_bits, seed
    )
    encode = sliced_udf(
        quantizer.encode, "code BINARY, radius DOUBLE, alignment DOUBLE"
    )
    return Index(
        quantizer, materialize(with_fields(valid_vectors, encode("embedding")))
    )


def nearest_neighbours(
    index: Index,
    queries: DataFrame,
    k: int,
    confidence: float = 3.0,
    skip_own_id: bool = True,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return the ``k`` nearest neighbours of each query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the exact double-precision inner product, with ties broken by the smaller ID. A vector is rescored if
    its estimate is within ``confidence`` standard errors of the top ``k``; at 3, about one in a thousand borderline
    neighbours is missed. Queries (``vec_id``, ``embedding``) are filtered and deduplicated as in :func:`build_index`.
    The result is empty if there are no queries or no vectors.

    Both queries and vectors are partitioned into blocks and searched one block pair at a time, so neither side has to
    be small.
    """
    quantizer = index.quantizer
    dimension = len(index.quantizer.centre)
    queries = materialize(
        _filter_valid_vectors(queries).withColumn(
            "embedding", F.slice("embedding", 1, dimension)
        )
    )
    rows_per_block = max(1, block_values // max(dimension, 64))
    query_blocks, vector_blocks = (
        max(1, math.ceil(df.count() / rows_per_block)) for df in (queries, index.rows)
    )

    def group_by_tile(
        df: DataFrame,
        block_col: str,
        block_count: int,
        other_col: str,
        other_count: int,
    ):
        replicated = df.selectExpr(
            "*",
            f"pmod(hash(vec_id), {block_count}) AS {block_col}",
            f"explode(sequence(0, {other_count - 1})) AS {other_col}",
        )
        tile_keys = ("query_block", "vector_block")
        return replicated.repartition(
            get_shuffle_partitions(df.sparkSession), *tile_keys
        ).groupBy(*tile_keys)

    def search(query_table: pa.Table, index_table: pa.Table) -> pa.Table:
        return _search_tile(
            quantizer, query_table, index_table, k, confidence, skip_own_id
        )

    candidates = (
        group_by_tile(
            queries, "query_block", query_blocks, "vector_block", vector_blocks
        )
        .cogroup(
            group_by_tile(
                index.rows, "vector_block", vector_blocks, "query_block", query_blocks
            )
        )
        .applyInArrow(search, "query_id BIGINT, vec_id BIGINT, score DOUBLE")
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return candidates.selectExpr("query_id", rank_expr, "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
    valid_vectors = vectors.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x <> 0)"
    )
    return summarize(
        valid_vectors, "CAST(vec_id AS BIGINT) AS vec_id", "max(embedding) AS embedding"
    )


def _search_tile(
    quantizer: Quantizer,
    query_table: pa.Table,
    index_table: pa.Table,
    k: int,
    confidence: float,
    skip_own_id: bool,
) -> pa.Table:
    results = [
        pa.table(
            {"query_id": np.int64([]), "vec_id": np.int64([]), "score": np.float64([])}
        )
    ]
    if not (query_table.num_rows and index_table.num_rows):
        return results[0]
    ids = index_table["vec_id"].to_numpy()
    vectors = quantizer.matrix(index_table["embedding"])
    codes = Codes(quantizer, index_table)
    magnitude_bounds = abs(vectors).max(axis=0) + abs(quantizer.centre)
    # Take one extra candidate, since a query may match itself.
    shortlist_size = min(k + 1, len(ids))

    for batch in query_table.to_batches(QUERY_BATCH_SIZE):
        query_ids = batch["vec_id"].to_numpy()
        queries = quantizer.matrix(batch["embedding"])
        offsets, scales, estimates = codes.estimate(queries)

        # The exact scores of the top estimates set the cutoff that every other vector's upper bound must reach.
        rows = np.repeat(np.arange(len(queries)), shortlist_size)
        columns = np.argpartition(estimates, -shortlist_size, axis=1)[
            :, -shortlist_size:
        ].ravel()
        cutoff = (
            _inner_products(queries, rows, vectors, columns)
            .reshape(-1, shortlist_size)
            .min(axis=1)
        )
        cutoff -= _ROUNDING_TOLERANCE * (abs(queries) @ magnitude_bounds)
        is_candidate = (
            estimates + confidence * codes.errors
            >= np.float32((cutoff - offsets) / scales)[:, None]
        )
        is_candidate[rows, columns] = True

        rows, columns = np.divmod(np.flatnonzero(is_candidate), len(ids))
        # Use matmul only to filter: it is faster than _inner_products, but its rounding is machine-dependent.
        per_query = zip(
            queries, np.split(columns, np.searchsorted(rows, range(1, len(queries))))
        )
        keep_mask = (
            np.concatenate([vectors[indices] @ query for query, indices in per_query])
            >= cutoff[rows]
        )
        keep_mask &= ~(skip_own_id & (query_ids[rows] == ids[columns]))
        rows = rows[keep_mask]
        columns = columns[keep_mask]
        scores = _inner_products(queries, rows, vectors, columns)
        top_k = np.lexsort((ids[columns], -scores, rows))[
            np.arange(len(rows)) - np.searchsorted(rows, rows) < k
        ]
        results.append(
            pa.table(
                {
                    "query_id": query_ids[rows[top_k]],
                    "vec_id": ids[columns[top_k]],
                    "score": scores[top_k],
                }
            )
        )
    return pa.concat_tables(results)


def _inner_products(
    queries: np.ndarray, rows: np.ndarray, vectors: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute inner products, summing left to right so that identical vectors get identical scores in every task."""
    scores = np.empty(len(rows))
    batch_size = max(1, 2**16 // vectors.shape[1])
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = np.cumsum(
            queries[rows[batch]] * vectors[columns[batch]], axis=1
        )[:, -1]
    return scores
