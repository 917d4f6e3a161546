"""Square grids over points of a few dimensions. A cell is named by its lowest corner, an ``array<double>``."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The number of neighboring cells grows exponentially with the dimension.
MAX_GRID_DIM = 3


def validate_grid_dim(dim: int) -> None:
    """Raise ``ValueError`` unless ``dim`` is between 1 and ``MAX_GRID_DIM``."""
    if not 1 <= dim <= MAX_GRID_DIM:
        raise ValueError(f"points must have 1 to {MAX_GRID_DIM} coordinates, got {dim}")


def grid_cell(vec_col: str, dim: int, cell_size: Column | float) -> Column:
    """Return the cell containing a point. ``cell_size`` must be a power of two to keep corner arithmetic exact."""

    def snap_to_grid(x: Column) -> Column:
        return F.when(
            F.abs(x) / cell_size < 2.0**52, F.floor(x / cell_size) * cell_size
        ).otherwise(x)

    return F.array(*(snap_to_grid(F.col(vec_col)[axis]) for axis in range(dim)))


def neighbor_cells(
    cell_col: str, cell_size: Column | float, offsets: Iterable[tuple[int, ...]]
) -> Column:
    """Return the distinct cells at the given per-axis offsets from a cell. Offsets are measured in cells."""
    offset_array = F.lit([list(offset) for offset in offsets])
    return F.array_distinct(
        F.transform(
            offset_array,
            lambda offset: F.zip_with(cell_col, offset, lambda x, n: x + n * cell_size),
        )
    )
