"""Executor-side helpers for converting ids and vectors between Arrow batches and NumPy."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Limit temporary arrays to about this many elements for CPU cache locality.
_ELEMENTS_PER_CHUNK = 1 << 19

ArrowData = pa.Table | pa.RecordBatch


class Vectors(NamedTuple):
    """Vectors stored as matrix rows, sorted by ascending id."""

    ids: np.ndarray
    matrix: np.ndarray


def column_to_numpy(batch: ArrowData, name: str) -> np.ndarray:
    """Convert a column to a NumPy array. The column must not contain nulls."""
    return batch[name].to_numpy(zero_copy_only=False)


def flatten_list_column(batch: ArrowData, name: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the length of each list."""
    lists = batch[name]
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)


def to_matrix(batch: ArrowData, name: str = "features") -> np.ndarray:
    """Convert a column of equal-length lists to a read-only matrix."""
    values, lengths = flatten_list_column(batch, name)
    return values.reshape(len(lengths), lengths[0] if len(lengths) else 0)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_vectors(batch: ArrowData) -> Vectors:
    """Convert `id, features` rows to `Vectors`, sorted by id."""
    sorted_batch = batch.sort_by("id")
    return Vectors(column_to_numpy(sorted_batch, "id"), to_matrix(sorted_batch))


def find_indices(ids: np.ndarray, lookup_ids: np.ndarray) -> np.ndarray:
    """Return the index of each lookup id in `ids`, or -1 if absent. `ids` must be unique."""
    return (
        pc.index_in(lookup_ids, pa.array(ids)).fill_null(-1).to_numpy().astype(np.int64)
    )


def chunk_slices(n_rows: int, width: int) -> Iterator[slice]:
    """Yield row slices sized to bound memory use when each row expands to `width` elements."""
    chunk_size = max(1, _ELEMENTS_PER_CHUNK // max(width, 1))
    for start in range(0, n_rows, chunk_size):
        yield slice(start, min(start + chunk_size, n_rows))
