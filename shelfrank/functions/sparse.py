"""Executor-side sparse matrix operations on Arrow lists of (bucket, weight) entries."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ENTRIES_PER_BATCH = 1024


class SparseMatrix(NamedTuple):
    """Sparse matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    weights: np.ndarray


def from_lists(entries: pa.Array) -> SparseMatrix:
    """Build a sparse matrix with one row per Arrow list."""
    buckets, weights = (field.to_numpy() for field in entries.flatten().flatten())
    return SparseMatrix(pc.list_parent_indices(entries).to_numpy(), buckets, weights)


def to_lists(matrix: SparseMatrix, n_rows: int) -> pa.Array:
    entries = pa.StructArray.from_arrays(
        [matrix.columns, matrix.weights], ["bucket", "weight"]
    )
    offsets = np.searchsorted(matrix.rows, np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, entries)


def normalize_rows(entries: pa.Array) -> SparseMatrix:
    """L2-normalize each row. Zero vectors produce no entries."""
    matrix = from_lists(entries)
    rows, columns, weights = (field[matrix.weights > 0] for field in matrix)
    return SparseMatrix(
        rows, columns, weights / np.sqrt(np.bincount(rows, weights * weights))[rows]
    )


def sort_by_row(
    rows: np.ndarray, columns: np.ndarray, weights: np.ndarray
) -> SparseMatrix:
    # Downcast because NumPy sorts integers of up to 16 bits in linear time.
    order = np.argsort(
        rows.astype(np.min_scalar_type(rows.max(initial=0))), kind="stable"
    )
    return SparseMatrix(rows[order], columns[order], weights[order])


def transpose(matrix: SparseMatrix) -> SparseMatrix:
    return sort_by_row(matrix.columns, matrix.rows, matrix.weights)


def add_product(out: np.ndarray, matrix: SparseMatrix, dense: np.ndarray) -> np.ndarray:
    """Add ``matrix @ dense`` to ``out`` in place, batching rows with equal entry counts."""
    row_nnz = np.bincount(matrix.rows)
    row_starts = row_nnz.cumsum() - row_nnz
    order = np.argsort(row_nnz)
    for group in np.split(order, np.flatnonzero(np.diff(row_nnz[order], prepend=0)))[
        1:
    ]:
        offsets = np.arange(row_nnz[group[0]])
        batch_size = _ENTRIES_PER_BATCH // len(offsets) + 1
        for start in range(0, len(group), batch_size):
            rows = group[start : start + batch_size]
            entry_idx = row_starts[rows, None] + offsets
            factors = dense.take(matrix.columns[entry_idx], axis=0)
            out[rows] += np.einsum("re,rec->rc", matrix.weights[entry_idx], factors)
    return out
