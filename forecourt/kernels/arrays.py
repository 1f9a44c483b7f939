"""Conversions between Arrow columns and NumPy arrays."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ROWS_PER_COPY = 2_000


def to_matrix(points: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix, mapping nulls to NaN."""
    values = pc.list_flatten(points).to_numpy(zero_copy_only=False)
    return values.reshape(len(points), len(values) // max(len(points), 1))


def to_permuted_matrix(points: pa.ChunkedArray, order: np.ndarray) -> np.ndarray:
    """Return ``to_matrix(points)[order]`` for a permutation, converting in batches to avoid a second full copy."""
    matrix = np.empty((len(points), len(points[0]) if len(points) else 0))
    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    for batch_slice in iter_slices(len(points), _ROWS_PER_COPY):
        matrix[inverse_order[batch_slice]] = to_matrix(points[batch_slice])
    return matrix


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def replace_column(table: pa.Table, name: str, values: pa.Array) -> pa.Table:
    """Return the table with the named column replaced by ``values``."""
    return table.set_column(table.column_names.index(name), name, values)


def group_indices(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Iterate over each distinct label and its row indices, in ascending order."""
    order = np.argsort(labels, kind="stable")
    unique_labels, group_starts = np.unique(labels[order], return_index=True)
    return zip(unique_labels.tolist(), np.split(order, group_starts[1:]), strict=False)


def group_indices_by_pair(
    labels_a: np.ndarray, labels_b: np.ndarray
) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
    """Yield each distinct label pair and its row indices, like ``group_indices``."""
    for label_a, rows in group_indices(labels_a):
        for label_b, local_indices in group_indices(labels_b[rows]):
            yield (label_a, label_b), rows[local_indices]


def iter_slices(n: int, size: int) -> Iterator[slice]:
    """Split ``n`` rows into consecutive slices of at most ``size`` rows."""
    return (slice(start, start + size) for start in range(0, n, size))


def rebatch_by_rows(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    """Combine a task's record batches into tables of roughly ``target_rows`` rows."""
    buffer, n_buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered_rows += batch.num_rows
        if n_buffered_rows >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, n_buffered_rows = [], 0
    if n_buffered_rows:
        yield pa.Table.from_batches(buffer)
