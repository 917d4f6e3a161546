"""Detection of isolated points, which have few neighbors within a radius."""

import math
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farflung.functions.grids import (
    MAX_GRID_DIM,
    grid_cell,
    neighbor_cells,
    validate_grid_dim,
)
from farflung.functions.vectors import squared_distance
from farflung.operators.vicinity import count_neighbors
from farflung.plans.checkpoints import materialize
from farflung.plans.joins import join_lookup
from farflung.settings import validate_positive


@dataclass(frozen=True)
class NeighborGrid:
    """A grid sized so that any two points in the same cell are within ``radius`` of each other."""

    dim: int
    radius: float

    def __post_init__(self) -> None:
        validate_grid_dim(self.dim)
        if not 1e-150 < self.radius < 1e150:
            raise ValueError(
                f"radius must be positive and have a finite square, got {self.radius}"
            )

    @property
    def side(self) -> float:
        """The side length of a cell."""
        return 2.0 ** math.floor(math.log2(0.999 * self.radius / math.sqrt(self.dim)))

    def filed(self, points: DataFrame) -> DataFrame:
        """Assign each point to a grid cell and return ``id, vec, cell``."""
        return points.select(
            "id", "vec", grid_cell("vec", self.dim, self.side).alias("cell")
        )

    def in_reach(self) -> Column:
        """Return the cells that may contain a neighbor of a point in ``cell``, including ``cell`` itself."""
        max_offset = int(self.radius / self.side) + 1
        offsets = product(range(-max_offset, max_offset + 1), repeat=self.dim)
        min_dists = {
            offset: math.hypot(*(max(abs(n) - 1, 0) for n in offset)) * self.side
            for offset in offsets
        }
        return neighbor_cells(
            "cell",
            self.side,
            [
                offset
                for offset, dist in min_dists.items()
                if dist <= 1.001 * self.radius
            ],
        )

    def close(self, a: str, b: str) -> Column:
        """Return whether two vectors are within ``radius`` of each other."""
        return squared_distance(a, b, self.dim) <= self.radius * self.radius

    def neighbors(self, indexed_df: DataFrame, queries: DataFrame) -> DataFrame:
        """Join indexed points to queries within the radius, adding the query id (``visitor``) and vector (``origin``)."""
        exploded_df = queries.withColumn("cell", F.explode(self.in_reach()))
        queries_by_cell = materialize(
            exploded_df.selectExpr("cell", "id AS visitor", "vec AS origin")
        )
        return join_lookup(indexed_df, queries_by_cell, ["cell"]).filter(
            self.close("origin", "vec")
        )


def find_isolated_points(
    points: DataFrame, dim: int, radius: float, min_neighbors: int
) -> DataFrame:
    """Return ``id, n_neighbors`` for points with fewer than ``min_neighbors`` neighbors within ``radius``.

    Duplicates count as neighbors. Uses a grid in low dimensions and a pivot index in higher dimensions.
    """
    validate_positive(min_neighbors=min_neighbors)
    if dim > MAX_GRID_DIM:
        counts = count_neighbors(points, radius, below=min_neighbors)
    else:
        counts = _count_sparse_cell_neighbors(
            points, NeighborGrid(dim, radius), min_neighbors
        )
    return counts.filter(F.col("n_neighbors") < min_neighbors).selectExpr(
        "id", "int(n_neighbors)"
    )


def _count_sparse_cell_neighbors(
    points: DataFrame, grid: NeighborGrid, min_neighbors: int
) -> DataFrame:
    """Count the neighbors of each point in a sparse cell.

    All points in a cell are neighbors, so a row count rules out dense cells. Only points in sparse cells are joined to
    nearby cells. Each cell thus receives a bounded number of queries, and the work is linear no matter how many points
    share a cell or a position.
    """
    indexed_df = grid.filed(points)
    sparse_cells = materialize(
        indexed_df.groupBy("cell")
        .count()
        .filter(F.col("count") <= min_neighbors)
        .drop("count")
    )
    neighbor_pairs = grid.neighbors(
        indexed_df, join_lookup(indexed_df, sparse_cells, ["cell"])
    )
    return neighbor_pairs.groupBy(F.col("visitor").alias("id")).agg(
        (F.count(F.lit(1)) - 1).alias("n_neighbors")
    )
