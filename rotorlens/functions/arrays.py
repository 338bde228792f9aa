"""Conversions between Arrow columns and NumPy matrices that avoid creating a Python object per value."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Kernels make several passes over their input, so they process chunks that fit in the CPU cache.
_CELLS_PER_CHUNK = 1 << 16


def iter_chunk_slices(n_rows: int, cells_per_row: int) -> Iterator[slice]:
    """Yield consecutive cache-sized slices covering `n_rows` rows."""
    step = max(1, _CELLS_PER_CHUNK // max(cells_per_row, 1))
    return (slice(start, min(start + step, n_rows)) for start in range(0, n_rows, step))


def flatten_to_numpy(column: pa.Array) -> np.ndarray:
    """Flatten a possibly nested column to a 1-D array, preserving order and converting null values to NaN."""
    while pa.types.is_nested(column.type):
        column = column.flatten()
    return column.to_numpy(zero_copy_only=False)


def to_arrow_lists(array: np.ndarray) -> pa.Array:
    """Convert each entry along the first axis to a (nested) Arrow list, replacing NaN with null."""
    column = pa.array(array.ravel(), pa.float64(), from_pandas=True)
    for axis in range(array.ndim - 1, 0, -1):
        n_lists = int(np.prod(array.shape[:axis]))
        column = pa.ListArray.from_arrays(
            np.arange(n_lists + 1, dtype=np.int32) * array.shape[axis], column
        )
    return column


def to_arrow_columns(matrix: np.ndarray) -> list[pa.Array]:
    """Convert each matrix column to an Arrow array, replacing NaN with null."""
    return [
        pa.array(column, pa.float64(), from_pandas=True)
        for column in np.ascontiguousarray(matrix.T)
    ]


def build_double_schema(names: Sequence[str]) -> str:
    """Build a DDL schema string with one double field per name."""
    return ", ".join(f"{name} double" for name in names)


def _apply_in_chunks(
    kernel: Callable[[np.ndarray], np.ndarray], list_array: pa.Array
) -> np.ndarray:
    matrix = flatten_to_numpy(list_array).reshape(len(list_array), -1)
    return np.concatenate(
        [kernel(matrix[chunk]) for chunk in iter_chunk_slices(*matrix.shape)]
    )


def map_to_array(
    kernel: Callable[[np.ndarray], np.ndarray], column: Column | str
) -> Column:
    """Apply a matrix-to-matrix kernel to a column of equal-length arrays; each result row becomes an array."""

    def apply(list_array: pa.Array) -> pa.Array:
        return to_arrow_lists(_apply_in_chunks(kernel, list_array))

    apply.__name__ = kernel.__name__
    return arrow_udf(apply, "array<double>")(column)


def map_to_struct(
    kernel: Callable[[np.ndarray], np.ndarray],
    column: Column | str,
    names: Sequence[str],
) -> Column:
    """Like `map_to_array`, but each result row becomes a struct with the given fields."""

    def apply(list_array: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            to_arrow_columns(_apply_in_chunks(kernel, list_array)), list(names)
        )

    apply.__name__ = kernel.__name__
    return arrow_udf(apply, build_double_schema(names))(column)
