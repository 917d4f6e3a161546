"""Conversions between Arrow columns and NumPy arrays."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_SLICE_ENTRIES = 1 << 18
_MIN_SLICE_ROWS = 16


@dataclass(frozen=True)
class Points:
    """A bounded batch of points: an id array and a coordinate matrix with one row per point."""

    ids: np.ndarray
    coords: np.ndarray

    def __len__(self) -> int:
        return len(self.ids)

    def __getitem__(self, index: slice | np.ndarray | list[int]) -> "Points":
        return Points(self.ids[index], self.coords[index])

    def __add__(self, other: "Points") -> "Points":
        return Points(
            np.concatenate([self.ids, other.ids]),
            np.concatenate([self.coords, other.coords]),
        )

    @staticmethod
    def none() -> "Points":
        """Return an empty batch of points."""
        return Points(np.empty(0, dtype=np.int64), np.empty((0, 0)))

    @staticmethod
    def of(table: pa.Table) -> "Points":
        """Create points from the ``id`` and ``vec`` columns of an Arrow table."""
        return Points(table["id"].to_numpy(), to_matrix(table["vec"].combine_chunks()))


def to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix with one row per vector."""
    return _reshape_to_matrix(
        _flatten_values(vectors), np.diff(vectors.offsets.to_numpy())
    )


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow list column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def row_values(column: pa.Array) -> Iterable:
    """Return each row's value: ``Points`` for ``array<struct<id, vec, ...>>``, NumPy for other arrays, else a scalar.

    Points are converted lazily, so single-precision coordinates are never upcast for a whole batch at once.
    """
    if not pa.types.is_list(column.type):
        return column.to_pylist()
    row_lengths = column.value_lengths().fill_null(0).to_numpy()
    row_ends = np.cumsum(row_lengths)
    row_ranges = list(zip((row_ends - row_lengths).tolist(), row_ends.tolist()))
    elements = column.flatten()
    if pa.types.is_struct(elements.type):
        ids = elements.field("id").to_numpy(zero_copy_only=False)
        vectors = elements.field("vec")
        values, lengths = _flatten_values(vectors), vectors.value_lengths().to_numpy()
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        rows = (
            Points(
                ids[start:end],
                _reshape_to_matrix(
                    values[offsets[start] : offsets[end]], lengths[start:end]
                ),
            )
            for start, end in row_ranges
        )
    else:
        values = elements.to_numpy(zero_copy_only=False)
        rows = [values[start:end] for start, end in row_ranges]
    return (
        row if is_valid else None
        for row, is_valid in zip(rows, column.is_valid().to_pylist())
    )


def rank_within_runs(sorted_values: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each sorted value within its run of equal values."""
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)


def row_slices(n_rows: int, n_columns: int) -> Iterator[slice]:
    """Return consecutive row slices for processing a matrix that is too large to hold in memory at once."""
    step = max(_SLICE_ENTRIES // max(n_columns, 1), _MIN_SLICE_ROWS)
    return (slice(start, start + step) for start in range(0, n_rows, step))


def _flatten_values(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False)


def _reshape_to_matrix(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    if len(lengths) == 0:
        return np.empty((0, 0))
    if lengths.min() != lengths.max():
        raise ValueError(
            f"points of {lengths.min()} and of {lengths.max()} coordinates cannot be compared"
        )
    return values.astype(np.float64, copy=False).reshape(len(lengths), lengths[0])
