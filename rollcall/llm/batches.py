"""Apply vectorized functions to a DataFrame's text in size-bounded Arrow batches."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays are tens of times larger than the text. An oversized row is never split.
SLICE_SIZE = 1 << 20


def whole_text(column: str = "text") -> Column:
    """Sanitize text for all operators: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit("")).alias(
        column
    )


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema from lists, numpy arrays or Arrow arrays."""
    arrays = [
        values.cast(dtype) if isinstance(values, pa.Array) else pa.array(values, dtype)
        for values, dtype in zip(columns, schema.types, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def iter_slices(
    columns: Sequence[pa.Array], slice_size: int = SLICE_SIZE
) -> Iterator[slice]:
    """Slice text or list rows, grouping those starting in the same ``slice_size`` bytes or items."""
    row_sizes = np.ones(len(columns[0]), np.int64)
    for values in columns:
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        row_sizes += length_fn(values).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff((np.cumsum(row_sizes) - row_sizes) // slice_size, prepend=-1)
    )
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(row_sizes)]))


def add_batch_columns(
    df: DataFrame,
    input_columns: Sequence[Column],
    batch_fn: Callable[..., Sequence],
    ddl: str,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add the columns in ``ddl``, computed by ``batch_fn`` from one array per input column.

    Only the input columns are sent to Python. Existing columns with the same names are replaced.
    """
    schema = arrow_schema(ddl)

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else [batch]
            for row_slice in iter_slices(columns, slice_size):
                new_columns = batch_fn(*(values[row_slice] for values in columns))
                yield to_record_batch(new_columns, schema).to_struct_array()

    # Mark the UDF nondeterministic so a filter on a new column doesn't evaluate it twice.
    batch_udf = F.arrow_udf(
        process_batches, StructType.fromDDL(ddl)
    ).asNondeterministic()
    result_col = temp_column_name()
    fields = {name: F.col(result_col)[name] for name in schema.names}
    return (
        df.withColumn(result_col, batch_udf(*input_columns))
        .withColumns(fields)
        .drop(result_col)
    )


def map_slices(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Sequence],
    ddl: str,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Map each slice of ``df`` to any number of output rows. Requires a ``text`` column."""
    schema = arrow_schema(ddl)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices([batch["text"]], slice_size):
                yield to_record_batch(batch_fn(batch[row_slice]), schema)

    return df.mapInArrow(process_batches, ddl)
