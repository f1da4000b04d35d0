"""Compute a file's CRC-32 by combining any number of chunk CRCs, in any order.

A CRC is a polynomial remainder over GF(2). Appending n bytes to a chunk multiplies its remainder by x**(8n), so a
file's CRC is the XOR of its chunk CRCs, each shifted by the number of trailing bytes. XOR is a regular aggregate with
partial aggregation before the shuffle. The result depends on each chunk's offset, so swapped blocks are detected.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapflow.operators.keyed import Keys, summarize
from snapflow.operators.lines import LINE_BYTES, with_line_positions

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# IEEE 802.3 generator polynomial in reflected (bit-reversed) form.
_CRC32_POLYNOMIAL = 0xEDB88320


def combine_crcs(chunks: DataFrame, by: Keys) -> DataFrame:
    """Compute ``file_bytes`` and ``file_crc`` for each file from chunks that cover it without gaps or overlaps.

    Each chunk must have ``start_byte``, ``size_bytes``, its own ``crc`` and the total ``file_bytes``.
    """

    def shift_batch(crcs: pa.Array, trailing_bytes: pa.Array) -> pa.Array:
        return pa.array(
            shift_crcs(crcs.to_numpy(), trailing_bytes.to_numpy()), pa.int64()
        )

    shifted = F.arrow_udf(shift_batch, "BIGINT")(
        "crc", F.expr("file_bytes - start_byte - size_bytes")
    )
    return summarize(
        chunks.withColumn("crc", shifted),
        by,
        "sum(size_bytes) AS file_bytes",
        "bit_xor(crc) AS file_crc",
    )


def compute_line_crcs(lines: DataFrame) -> DataFrame:
    """Replace each line's text with its ``size_bytes`` and ``crc``, both including the trailing newline."""
    crc = r"crc32(concat(line_text, '\n')) AS crc"
    return lines.selectExpr(
        "snapshot_id", "line_id", f"{LINE_BYTES} AS size_bytes", crc
    )


def compute_source_crcs(line_crcs: DataFrame) -> DataFrame:
    """Apply :func:`combine_crcs` per source file to the materialized output of :func:`compute_line_crcs`."""
    return combine_crcs(
        with_line_positions(line_crcs, size="size_bytes"), "snapshot_id"
    )


def shift_crcs(crcs: np.ndarray, trailing_bytes: np.ndarray) -> np.ndarray:
    """Shift each CRC by its number of trailing bytes to get its contribution to the combined CRC.

    A one-byte shift is a 32x32 matrix over GF(2), stored as one column per input bit. Repeated squaring gives the
    shifts for 2, 4, 8, ... bytes, and each is applied where the corresponding bit of ``trailing_bytes`` is set.
    """
    crcs = crcs.astype(np.uint32)
    matrix = np.uint32(1) << np.arange(32, dtype=np.uint32)
    for _ in range(8):
        matrix = matrix >> 1 ^ (matrix & 1) * np.uint32(_CRC32_POLYNOMIAL)
    for power in range(int(trailing_bytes.max(initial=0)).bit_length()):
        tables = _build_byte_tables(matrix)
        indices = np.flatnonzero(trailing_bytes >> power & 1)
        crcs[indices], matrix = _apply_byte_tables(
            tables, crcs[indices]
        ), _apply_byte_tables(tables, matrix)
    return crcs


def _build_byte_tables(matrix: np.ndarray) -> np.ndarray:
    """Build four 256-entry lookup tables that apply ``matrix`` to each byte of a 32-bit value."""
    has_bit = (
        np.arange(256, dtype=np.uint32)[:, None] >> np.arange(8, dtype=np.uint32) & 1
    )
    return np.bitwise_xor.reduce(has_bit * matrix.reshape(4, 1, 8), axis=2)


def _apply_byte_tables(tables: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.bitwise_xor.reduce(
        [
            table[values >> 8 * byte_index & 255]
            for byte_index, table in enumerate(tables)
        ]
    )
