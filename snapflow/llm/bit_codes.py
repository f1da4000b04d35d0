"""Binary vector quantization and inner product estimation (Gao and Long, "RaBitQ").

Each vector is centered, normalized and randomly rotated, and only its sign bits are kept. Together with two scalars,
the bits give an unbiased estimate of any inner product and an error bound. Codes are never unpacked: each query is
converted to lookup tables of per-byte contributions, and codes are scored one byte at a time.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from snapflow.llm.arrays import to_text_array, to_struct_array, text_bytes

# Query and code batches are sized so that their partial sums fit in the CPU cache.
QUERY_BATCH_SIZE = 128
_CODE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class Quantizer:
    """RaBitQ quantizer. ``rotation`` has orthonormal rows; it zero-pads a vector to the code length and rotates it."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def around(cls, centroid: np.ndarray, min_bits: int, seed: int) -> Quantizer:
        """Create a quantizer with at least one bit per dimension, rounded up to whole 64-bit words."""
        bits = 64 * math.ceil(max(min_bits, len(centroid)) / 64)
        q, r = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((bits, len(centroid)))
        )
        return cls(centroid, (q * np.sign(np.diag(r))).T.astype(np.float32))

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Convert the vectors to a zero-padded float64 matrix with one row per vector."""
        rows = np.zeros((len(vectors), len(self.centre)))
        mask = (
            np.arange(len(self.centre))
            < pc.list_value_length(vectors).to_numpy()[:, None]
        )
        rows[mask] = pc.list_flatten(vectors).to_numpy()
        return rows

    def encode(self, vectors: pa.Array) -> pa.Array:
        """Encode each vector as packed sign bits, centroid distance, and the cosine between its direction and signs."""
        radius, directions = self.rotated_directions(self.matrix(vectors) - self.centre)
        codes = np.packbits(directions > 0, axis=1, bitorder="little")
        alignment = np.abs(directions).sum(axis=1, dtype=np.float64) / math.sqrt(
            directions.shape[1]
        )
        return to_struct_array(
            code=to_text_array(
                codes.ravel(), codes.shape[1] * np.arange(len(codes) + 1)
            ).cast(pa.binary()),
            radius=radius,
            alignment=np.where(alignment > 0, np.minimum(alignment, 1), 1),
        )

    def rotated_directions(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the L2 norms of the rows and their rotated unit vectors."""
        norms = np.linalg.norm(rows, axis=1)
        return (
            norms,
            (rows / np.where(norms > 0, norms, 1)[:, None]).astype(np.float32)
            @ self.rotation,
        )


class Estimates(NamedTuple):
    """The inner product of query q and vector v is approximately ``offsets[q] + scales[q] * values[q, v]``."""

    offsets: np.ndarray
    scales: np.ndarray
    values: np.ndarray


class Codes:
    """A block of quantized vectors. ``errors[v]`` bounds the standard error of the estimated values for vector v."""

    def __init__(self, quantizer: Quantizer, encoded: pa.Table):
        self._quantizer = quantizer
        bits = quantizer.rotation.shape[1]
        code_bytes = text_bytes(encoded["code"].combine_chunks())[0].reshape(
            -1, bits // 8
        )
        self._bytes = np.ascontiguousarray(code_bytes.T, np.intp)
        # Quantize queries to integers at the finest scale at which no signed sum overflows the dtype.
        self._kind, self._reach = (
            (np.int16, 2**15 - bits) if bits <= 2**12 else (np.int32, 2**24)
        )

        alignment = encoded["alignment"].to_numpy()
        weights = encoded["radius"].to_numpy() / alignment
        self._heaviest = weights.max() or 1.0
        self._weights = (weights / self._heaviest).astype(np.float32)
        self.errors = self._weights * np.float32(
            np.sqrt(self._reach**2 * (1 - alignment**2) / (bits - 1) + bits / 4)
        )

    def estimate(self, queries: np.ndarray) -> Estimates:
        """Estimate the inner product of each query with every vector in the block."""
        norms, directions = self._quantizer.rotated_directions(queries)
        tables = _build_lookup_tables(
            np.rint(directions.T * self._reach / math.sqrt(directions.shape[1])).astype(
                self._kind
            )
        )
        values = np.empty((len(queries), len(self._weights)), np.float32)
        for start in range(0, len(self._weights), _CODE_BATCH_SIZE):
            batch = slice(start, start + _CODE_BATCH_SIZE)
            sums, lookup_buffer = np.zeros(
                (2, len(self._weights[batch]), len(queries)), self._kind
            )
            for table, code_bytes in zip(tables, self._bytes[:, batch]):
                sums += table.take(code_bytes, axis=0, out=lookup_buffer, mode="clip")
            values[:, batch] = sums.T * self._weights[batch]
        scales = np.where(norms > 0, norms, 1) * self._heaviest / self._reach
        return Estimates(queries @ self._quantizer.centre, scales, values)


def _build_lookup_tables(quantized_queries: np.ndarray) -> np.ndarray:
    """Precompute each query's partial sum over eight sign bits for every byte position and byte value."""
    tables = np.zeros(
        (len(quantized_queries) // 8, 1, quantized_queries.shape[1]),
        quantized_queries.dtype,
    )
    for bit in range(8):
        component = quantized_queries[bit::8, None]
        tables = np.concatenate([tables - component, tables + component], axis=1)
    return np.ascontiguousarray(tables)
