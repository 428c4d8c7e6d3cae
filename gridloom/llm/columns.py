"""Helpers for applying Python functions to a text column in slices of bounded size."""

from collections.abc import Callable, Iterator, Sequence
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 1 << 20
SLICE_ROWS = 256

# Maps an Arrow array of texts to one result per text.
TextKernel = Callable[[pa.Array], pa.Array | Sequence]


def sanitize_text(text: Column | str) -> Column:
    """Prepare text for Python UDFs by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def apply_to_texts(
    kernel: TextKernel,
    text: Column | str,
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``kernel`` to a text column as an Arrow UDF with the DDL type ``return_type``.

    Only the text column is sent to Python. The kernel receives whole texts, about ``slice_bytes`` at a time, so its
    memory usage scales with that size or the longest text rather than with the partition size.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_text_slices(texts, slice_bytes):
                yield pa.array(kernel(texts[row_slice]), arrow_type)

    return F.arrow_udf(apply, spark_type)(sanitize_text(text))


def apply_to_rows(
    func: Callable, columns: Sequence[Column | str], return_type: str
) -> Column:
    """Apply ``func`` to the Python values of ``columns`` in each row. Rows are transferred in Arrow batches."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), SLICE_ROWS):
                rows = batch[start : start + SLICE_ROWS].to_numpy(zero_copy_only=False)
                yield pa.array([func(*row.values()) for row in rows], arrow_type)

    return F.arrow_udf(apply, spark_type)(F.struct(*columns))


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive row slices with at most ``slice_bytes`` of text each. An oversized text gets its own slice."""
    offsets = np.r_[0, np.cumsum(pc.binary_length(texts).to_numpy())]
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + slice_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def struct_array(**fields) -> pa.StructArray:
    """Build an Arrow struct array from one array per field, for use as a kernel result."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def temp_column_name() -> str:
    """Generate a unique column name that won't collide with input columns."""
    return f"_{uuid4().hex}"


def with_pushdown_barrier(column: Column) -> Column:
    """Wrap ``column`` in a single-row generator so Catalyst can't push a filter through it and evaluate it again."""
    return F.explode(F.array(column))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns with the same names."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, with_pushdown_barrier(struct))
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)
