"""k-center using r-nets, for a k that grows with the input size (based on Hochbaum and Shmoys, 1986).

An r-net is a maximal independent set: its centers are more than r apart and cover all points within radius r. A net
with more than k centers proves that no k centers can cover the points within r / 2. So if one radius needs more than
k centers and a slightly larger one does not, the larger radius is close to a 2-approximation.

Nets are built in parallel. Space is split into tiles, colored so that tiles of the same color are too far apart to
conflict, and the 2 ** dim colors are processed sequentially. Each pass builds the nets for a full octave of radii.
Only the net sizes are collected to the driver, and the number of passes is independent of k. Above three dimensions,
tiles have too many neighbors, so the nets are built by :mod:`farflung.operators.independent_sets` instead.
"""

import math
from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farflung.functions.grids import MAX_GRID_DIM, grid_cell, neighbor_cells
from farflung.kernels.arrays import Points
from farflung.kernels.nets import extend_nets
from farflung.operators.independent_sets import build_nested_nets
from farflung.operators.points import deduplicate_positions
from farflung.plans.blocks import elements_at, apply_block_kernel
from farflung.plans.checkpoints import materialize
from farflung.settings import validate_positive, get_shuffle_partitions

# Octave L contains the radii sqrt(dim) * 2 ** (L + i / _STEPS_PER_OCTAVE) for i from 1 to _STEPS_PER_OCTAVE.
_STEPS_PER_OCTAVE = 24
# Grid sizes in units of 2 ** L. Each cell keeps one representative; a tile is wider than the octave's largest radius.
_CELL_SIDE = 1 / 16
_TILE_SIDE = 4.0
# Range of octaves whose squared radii are representable as doubles.
_FINEST, _COARSEST = -500, 509
_RADII_PER_PASS = 12
_TILE_KEYS = ["octave", "tile"]
_CENTERS_TYPE = "array<struct<id: long, vec: array<double>, mask: int>>"

APPROXIMATION_FACTOR = 2 * (2 ** (1 / _STEPS_PER_OCTAVE) + _CELL_SIDE)


def thin(points: DataFrame, k: int, dim: int) -> DataFrame:
    """Select up to ``k`` centers with a cover radius within ``APPROXIMATION_FACTOR`` (below 2.2) of optimal.

    Returns ``id, vec``. Centers have distinct positions and are independent of row order and partitioning. A tile
    holds at most ``64 ** dim`` points regardless of density. The bound holds for radii between about 1e-150 and 1e150.
    """
    validate_positive(k=k, dim=dim)
    positions = deduplicate_positions(
        points, largest=F.expr("max(greatest(array_max(vec), -array_min(vec)))")
    )
    if positions.rows <= k:
        return positions.df.select("id", "vec")
    if dim > MAX_GRID_DIM:
        return build_nested_nets(positions.df.select("id", "vec"), k)
    initial_level = _estimate_grid_level(
        positions.df, dim, k, positions.metrics["largest"]
    )
    nets, sizes, octaves = {}, {}, [initial_level - 2, initial_level - 1]
    while octaves:
        centers = build_nets(positions.df, dim, octaves)
        nets |= dict.fromkeys(octaves, centers)
        counts = centers.groupBy("octave").agg(
            *(F.sum(F.getbit("mask", F.lit(step))) for step in range(_STEPS_PER_OCTAVE))
        )
        sizes |= {octave: net_sizes for octave, *net_sizes in counts.collect()}
        octaves = _next_search_octaves(sizes, k)
    feasible = [
        (octave, step)
        for octave, net_sizes in sizes.items()
        for step, size in enumerate(net_sizes)
        if size <= k
    ]
    octave, step = min(feasible, default=(_COARSEST, _STEPS_PER_OCTAVE - 1))
    selected = (
        nets[octave]
        .filter(f"octave = {octave} AND getbit(mask, {step}) = 1")
        .select("id", "vec")
    )
    return selected if feasible else selected.orderBy("id").limit(k)


def build_nets(points: DataFrame, dim: int, octaves: Sequence[int]) -> DataFrame:
    """Build a net for every radius in the given octaves.

    Returns the centers as ``octave, id, vec, mask``, where ``mask`` has one membership bit per radius.
    """

    def select_centers(
        members: Points,
        octave: int,
        existing_centers: Points | None,
        masks: np.ndarray | None,
    ) -> tuple:
        sq_radii = dim * 4.0 ** (
            octave + np.arange(1, _STEPS_PER_OCTAVE + 1) / _STEPS_PER_OCTAVE
        )
        return extend_nets(
            members.coords, sq_radii, (existing_centers or members[:0]).coords, masks
        )

    tile_side = F.pow(2.0, "octave") * _TILE_SIDE
    tile_color = sum(
        (F.col("tile")[axis] % (2 * tile_side) != 0).cast("int") * 2**axis
        for axis in range(dim)
    )
    neighbor_tile = F.explode(
        neighbor_cells("tile", tile_side, product((-1, 0, 1), repeat=dim))
    )
    selection = apply_block_kernel(
        select_centers,
        "struct<at: array<int>, masks: array<int>>",
        "members",
        "octave",
        "given",
        "given.mask",
    )
    new_centers = F.zip_with(
        elements_at("members", "found.at"),
        "found.masks",
        lambda center, mask: center.withField("mask", mask),
    )

    tiles = materialize(_build_grid_tiles(points, dim, octaves)).df
    centers = tiles.limit(0).select(
        *_TILE_KEYS, F.lit(None).cast(_CENTERS_TYPE).alias("centers")
    )
    for color in range(2**dim):
        replicated = centers.withColumn("tile", neighbor_tile).filter(
            tile_color == color
        )
        neighbor_centers = replicated.groupBy(*_TILE_KEYS).agg(
            F.flatten(F.collect_list("centers")).alias("given")
        )
        active_tiles = tiles.filter(tile_color == color).repartition(
            get_shuffle_partitions(points), *_TILE_KEYS
        )
        processed_tiles = active_tiles.join(
            neighbor_centers.hint("merge"), _TILE_KEYS, "left"
        ).withColumn("found", selection)
        centers = centers.union(
            materialize(
                processed_tiles.select(*_TILE_KEYS, new_centers.alias("centers")),
                "size(centers) > 0",
            ).df
        )
    return centers.select("octave", F.inline("centers"))


def _build_grid_tiles(points: DataFrame, dim: int, octaves: Sequence[int]) -> DataFrame:
    """Return ``octave, tile, members``, keeping the point with the smallest id per cell via map-side aggregation."""
    unit = F.pow(2.0, "octave")
    replicated = points.withColumn("octave", F.explode(F.lit(list(octaves))))
    vec = F.array(*(F.min_by(F.col("vec")[axis], "id") for axis in range(dim))).alias(
        "vec"
    )
    representatives = replicated.groupBy(
        "octave", grid_cell("vec", dim, unit * _CELL_SIDE)
    ).agg(F.min("id").alias("id"), vec)
    by_tile = representatives.groupBy(
        "octave", grid_cell("vec", dim, unit * _TILE_SIDE).alias("tile")
    )
    return by_tile.agg(
        F.sort_array(F.collect_list(F.struct("id", "vec"))).alias("members")
    )


def _estimate_grid_level(points: DataFrame, dim: int, k: int, largest: float) -> int:
    """Estimate the smallest L for which the points occupy at most ``k`` cells of side 2 ** L.

    The estimate is only used as the starting point for the radius search.
    """
    low = _FINEST + 1
    high = min(max(math.frexp(largest)[1] + 1, low + 1), _COARSEST + 1)
    levels = range(max(high - _RADII_PER_PASS, low + 1), high)
    # Center a cell on the origin. With a corner there, points around it would fall in different cells at every level.
    cell_hash = F.xxhash64(
        *(F.rint(F.col("vec")[axis] / F.pow(2.0, "level")) for axis in range(dim))
    )
    while levels:
        replicated = points.withColumn("level", F.explode(F.lit(list(levels))))
        cell_counts = (
            replicated.groupBy("level")
            .agg(F.approx_count_distinct(cell_hash))
            .collect()
        )
        high = min([high, *(level for level, n_cells in cell_counts if n_cells <= k)])
        low = max([low, *(level for level in levels if level < high)])
        levels = range(low + 1, high, math.ceil((high - low) / _RADII_PER_PASS))
    return high


def _next_search_octaves(sizes: dict[int, list[int]], k: int) -> list[int]:
    """Choose the next octave to evaluate, using exponential search followed by binary search.

    Returns an empty list once the radius just below the smallest feasible one has been evaluated.
    """
    high = min(
        (octave for octave, net_sizes in sizes.items() if min(net_sizes) <= k),
        default=_COARSEST + 1,
    )
    low = max((octave for octave in sizes if octave < high), default=_FINEST - 1)
    if high - low == 1 or (high in sizes and sizes[high][0] > k):
        return []
    stride = min(2 ** (len(sizes) - 2), (high - low) // 2)
    return [high - stride if high in sizes else low + stride]
