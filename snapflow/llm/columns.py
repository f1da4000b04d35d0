"""Helpers for adding computed columns to DataFrames with arbitrary column names."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapflow.llm.arrays import iter_batch_slices
from snapflow.operators.keyed import make_unique_column_name

# Small enough for a slice's working arrays to fit in the CPU cache.
SLICE_SIZE = 2**19

_ROW_OVERHEAD = 16


def sliced_udf(
    func: Callable[..., pa.Array], return_type: str, slice_size: int = SLICE_SIZE
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on slices of whole rows, each about ``slice_size`` bytes or list elements
    of the first column. This keeps working memory independent of the session's batch size.
    """

    def process_batch(*columns: pa.Array) -> pa.Array:
        slices = _iter_column_slices(columns[0], slice_size)
        return pa.concat_arrays(
            [func(*(column[span] for column in columns)) for span in slices]
        )

    return F.arrow_udf(process_batch, return_type)


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing any existing columns with the same names."""
    temp_col = make_unique_column_name(df, "_fields")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {name: F.col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def with_streamed_fields(
    df: DataFrame,
    input_col: str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Like :func:`with_fields` with a :func:`sliced_udf` on ``input_col``, for outputs larger than their input.

    Each slice is streamed back as soon as it is computed. The trade-off is that every column passes through Python,
    so select only the required columns first.
    """
    output_fields = StructType.fromDDL(return_type)
    input_df = df.drop(*output_fields.names)
    col_index = [name.lower() for name in input_df.columns].index(input_col)
    # Use positional names, since mapInArrow cannot take columns whose names need quoting.
    renamed_df = input_df.toDF(*(f"_{i}" for i in range(len(input_df.columns))))
    schema = StructType([*renamed_df.schema, *output_fields])

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[span]
            for batch in batches
            for span in _iter_column_slices(batch[col_index], slice_size)
        ):
            yield pa.record_batch(
                [*chunk.columns, *func(chunk[col_index]).flatten()], schema.names
            )

    return renamed_df.mapInArrow(process_batches, schema).toDF(
        *input_df.columns, *output_fields.names
    )


def _iter_column_slices(column: pa.Array, slice_size: int) -> Iterator[slice]:
    length_func = (
        pc.list_value_length if pa.types.is_nested(column.type) else pc.binary_length
    )
    return iter_batch_slices(
        length_func(column).fill_null(0).to_numpy() + _ROW_OVERHEAD, slice_size
    )
