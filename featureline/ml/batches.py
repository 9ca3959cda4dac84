"""Conversions between Arrow columns and NumPy matrices, used inside tasks."""

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def as_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    """Stack numeric columns into a matrix of doubles, converting nulls to NaN."""
    return np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in columns]
    ).astype(float, copy=False)


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def pack_doubles(values: np.ndarray) -> pa.RecordBatch:
    """Serialize an array of doubles in row-major order into a single-row record batch."""
    return pa.record_batch({"doubles": [values.tobytes()]})


def unpack_doubles(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield a flat, zero-copy array for each row produced by `pack_doubles`."""
    return (
        np.frombuffer(value.as_buffer())
        for batch in batches
        for value in batch.column(0)
    )
