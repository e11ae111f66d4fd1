"""Conversions between Arrow list columns and NumPy matrices."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

NO_TOKEN = -1


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Concatenate the values of all lists into a flat array."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def get_list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list."""
    return pc.list_value_length(lists).to_numpy()


def to_padded_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert token lists to matrix rows, right-padded with ``NO_TOKEN``."""
    matrix = np.full((len(lists), width), NO_TOKEN, dtype=np.int64)
    matrix[np.arange(width) < get_list_lengths(lists)[:, None]] = flatten_lists(lists)
    return matrix


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def iter_slices(length: int, step: int) -> Iterator[slice]:
    """Yield consecutive slices of at most ``step`` items that cover ``length`` items."""
    step = max(step, 1)
    return (slice(start, min(start + step, length)) for start in range(0, length, step))
