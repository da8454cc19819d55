"""Helpers for iterating, slicing and converting Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_VALUES_PER_BATCH = 128


def iter_values(column: pa.Array) -> Iterator:
    """Yield a column's values as Python objects, converting in small batches to limit memory."""
    for start in range(0, len(column), _VALUES_PER_BATCH):
        yield from column.slice(start, _VALUES_PER_BATCH).to_pylist()


def split_by_size(
    column: pa.Array, sizes: pa.Array, target_size: int
) -> Iterator[pa.Array]:
    """Yield consecutive slices whose `sizes` sum to about `target_size`. Values are never split."""
    cumulative_sizes = np.cumsum(sizes.to_numpy(), dtype=np.int64)
    split_indices = np.flatnonzero(np.diff(cumulative_sizes // target_size)) + 1
    for start, stop in zip([0, *split_indices], [*split_indices, len(column)]):
        yield column.slice(start, stop - start)


def to_padded_matrix(
    vectors: pa.Array, dtype: type, width: int | None = None
) -> np.ndarray:
    """Convert a list column without nulls to a matrix, right-padding shorter lists with zeros."""
    lengths = pc.list_value_length(vectors).to_numpy()
    width = lengths.max(initial=0) if width is None else width
    matrix = np.zeros((len(vectors), width), dtype)
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix
