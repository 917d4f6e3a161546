"""A distributed ball tree that partitions points into compact blocks and finds block pairs that may be far apart.

The tree is stored as two DataFrames, so it scales with its groups and is never collected to the driver. A node's id is
its path from the root, whose id is the empty string. If one node's id sorts before another's, the ids of their
descendants sort the same way.
"""

import math
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farflung.functions.vectors import distance
from farflung.kernels.arrays import Points, row_slices
from farflung.kernels.distances import (
    RELATIVE_TOLERANCE,
    squared,
    squared_distance_matrix,
)
from farflung.kernels.pivots import fit_kmeans, nearest_pivot
from farflung.plans.blocks import Blocks, pack, apply_block_kernel, plan_tile_groups
from farflung.plans.checkpoints import Materialized, materialize
from farflung.plans.joins import join_lookup, null_safe_join

_MAX_CHILDREN = 16
# Nodes that are still oversized at this depth keep their random block assignment.
_MAX_DEPTH = 12
_PARTNERS_PER_ROW = 4096
_POINTS_TYPE = "array<struct<id: int, vec: array<double>>>"


@dataclass(frozen=True)
class BallTree:
    """A ball tree for each group of points.

    ``balls`` has ``keys, parent, node, center, radius``; ``leaves`` has those plus ``members`` for the leaf nodes.
    Each leaf is also its own child, so all paths have length ``depth``. A group has about ``width`` leaves.
    """

    keys: list[str]
    balls: DataFrame
    leaves: DataFrame
    depth: int
    width: int

    @staticmethod
    def of(blocks: Blocks) -> "BallTree":
        """Build the tree from random blocks, splitting each oversized node with k-means fitted on one of its blocks."""
        keys = blocks.keys
        node_keys = [*blocks.keys, "node"]
        level = replace(blocks, df=blocks.df.withColumn("node", F.lit("")))
        inner_balls = []
        finished_blocks = []
        while level.width > 1 and len(inner_balls) < _MAX_DEPTH:
            level_df = level.checkpointed().df if inner_balls else level.df
            centroids = apply_block_kernel(
                _compute_child_centroids, _POINTS_TYPE, "members", "n_blocks"
            ).alias("means")
            splits = materialize(
                level_df.filter("n_blocks > 1 AND block = 0").select(
                    *node_keys, centroids
                ),
                "size(means) > 1",
            )
            with_centroids = join_lookup(level_df, splits, node_keys, "left")
            assignments = materialize(
                _assign_to_children(with_centroids.filter("means IS NOT NULL"), keys)
            )
            finished_blocks.append(with_centroids.filter("means IS NULL").drop("means"))
            inner_balls.append(_compute_child_balls(splits.df, assignments.df, keys))
            level = pack(
                assignments.df.drop("gap"), node_keys, at_most=assignments.rows
            )

        ball = apply_block_kernel(
            _bounding_ball, "struct<center: array<double>, radius: double>", "members"
        )
        leaf_blocks = reduce(
            DataFrame.unionByName, finished_blocks, level.df
        ).withColumn("ball", ball)
        leaf_nodes = leaf_blocks.selectExpr(
            *keys,
            "node AS parent",
            "concat(node, '/', block) AS node",
            "ball.*",
            "members",
        )
        leaves = materialize(leaf_nodes).df
        leaf_balls = leaves.drop("members").withColumn(
            "parent", F.explode(F.array("parent", "node"))
        )
        return BallTree(
            keys,
            reduce(DataFrame.unionByName, inner_balls, leaf_balls),
            leaves,
            len(inner_balls) + 1,
            2 * blocks.width,
        )

    def far_leaves(self, thresholds: Materialized) -> Materialized:
        """Return ``keys, node, partner, bar`` for the leaf pairs that may contain two points at least ``bar`` apart.

        ``thresholds`` has ``keys, bar``. Node pairs are expanded into child pairs level by level, and pruned as soon as
        their distance upper bound falls below the threshold. A leaf may be paired with itself.
        """
        keys = self.keys
        balls = materialize(
            join_lookup(self.balls, thresholds, keys, "left").fillna({"bar": 0.0})
        ).df
        left = balls.selectExpr(
            *keys, "parent AS node", "struct(node, center, radius) AS a", "bar"
        ).hint("merge")
        right = balls.selectExpr(
            *keys, "parent AS partner", "struct(node, center, radius) AS b"
        ).hint("merge")
        upper_bound = (
            distance("a.center", "b.center", 0) + F.col("a.radius") + F.col("b.radius")
        )
        frontier = (
            balls.filter("parent = ''")
            .selectExpr(*keys, "parent AS node", "parent AS partner")
            .distinct()
        )
        for _ in range(self.depth):
            children = null_safe_join(
                null_safe_join(frontier, left, [*keys, "node"]),
                right,
                [*keys, "partner"],
            )
            pairs = children.filter(
                (F.col("a.node") <= F.col("b.node")) & (upper_bound >= F.col("bar"))
            )
            frontier = pairs.selectExpr(*keys, "a.node", "b.node AS partner")
        return materialize(self._look_closer(pairs))

    def tiles(self, pairs: Materialized) -> DataFrame:
        """Return ``keys, members, others, bar`` per row of :meth:`far_leaves`; ``others`` is null for self-pairs.

        Tiles are partitioned into square groups, and each leaf is shuffled once per tile group that needs it.
        """
        keys, node_keys = self.keys, [*self.keys, "node"]
        group_side, n_partitions = plan_tile_groups(pairs.df, pairs.rows)
        n_buckets = math.ceil(self.width / group_side)
        endpoints = [
            F.expr(
                f"struct(pmod(hash({column}), {n_buckets}) AS strip, {column} AS node)"
            )
            for column in ("node", "partner")
        ]
        ordered_pairs = pairs.df.select(
            *keys,
            "bar",
            F.least(*endpoints).alias("a"),
            F.greatest(*endpoints).alias("b"),
        )
        bucketed_pairs = ordered_pairs.withColumn(
            "square", F.struct(*keys, F.array("a.strip", "b.strip"))
        )
        left = bucketed_pairs.groupBy(*keys, "square", "bar", "a.node").agg(
            F.collect_list("b.node").alias("partners")
        )
        right = bucketed_pairs.select(*keys, "square", "b.node").distinct()
        leaves = self.leaves.select(*node_keys, "members").hint("merge")
        left, right = (
            null_safe_join(df, leaves, node_keys).repartition(n_partitions, "square")
            for df in (left, right)
        )
        joined = left.join(
            right.selectExpr("square", "node AS partner", "members AS others").hint(
                "merge"
            ),
            "square",
        )
        others = F.when(F.col("node") != F.col("partner"), F.col("others")).alias(
            "others"
        )
        return joined.filter("array_contains(partners, partner)").select(
            *keys, "members", others, "bar"
        )

    def _look_closer(self, pairs: DataFrame) -> DataFrame:
        """Prune pairs with an upper bound that is much tighter than the bounding-ball bound in high dimensions.

        For p in a leaf centered at a and q in one centered at b, |p-q|^2 = |p-b|^2 + |q-a|^2 - |a-b|^2 - 2 (p-a).(q-b).
        Each leaf computes its half of the bound from the other leaf's center, so leaves exchange only their centers.
        """
        keys, node_keys = self.keys, [*self.keys, "node"]
        directed_pairs = pairs.selectExpr(
            *keys, "bar", "stack(2, a.node, b, b.node, a) AS (node, other)"
        )
        bucket = F.pmod(
            F.xxhash64("other.node"), F.lit(math.ceil(self.width / _PARTNERS_PER_ROW))
        ).alias("row")
        partner_centers = F.expr(
            "collect_list(struct(other.node AS id, other.center AS vec)) AS others"
        )
        leaves_with_partners = null_safe_join(
            directed_pairs.groupBy(*node_keys, "bar", bucket).agg(partner_centers),
            self.leaves.hint("merge"),
            node_keys,
        )
        half_bounds = apply_block_kernel(
            _half_distance_bounds,
            "array<double>",
            "members",
            "center",
            "radius",
            "others",
        ).alias("half")
        leaf_bounds = leaves_with_partners.select(
            *node_keys, "bar", "others.id", half_bounds
        )
        exploded = leaf_bounds.select(
            *node_keys, "bar", F.inline(F.arrays_zip("id", "half"))
        )
        ordered_pairs = exploded.selectExpr(
            *keys,
            "least(node, id) AS node",
            "greatest(node, id) AS partner",
            "bar",
            "half",
        )
        pair_bounds = ordered_pairs.groupBy(*node_keys, "partner", "bar").agg(
            F.sum("half").alias("bound")
        )
        # Overflow produces NaN, which Spark orders above every number, so those pairs are kept.
        return pair_bounds.filter("bound >= bar * bar OR bar = 0").drop("bound")


def _compute_child_centroids(sample: Points, n_blocks: int) -> list[tuple]:
    return list(enumerate(fit_kmeans(sample.coords, min(2 * n_blocks, _MAX_CHILDREN))))


def _assign_to_children(blocks: DataFrame, keys: list[str]) -> DataFrame:
    """Assign each member to the child node with the nearest centroid.

    Returns ``keys, node, id, vec, gap``, where ``gap`` is the squared distance to that centroid.
    """

    def find_nearest_centroid(members: Points, centroids: Points) -> tuple:
        return nearest_pivot(members.coords, centroids.coords)

    assignments = apply_block_kernel(
        find_nearest_centroid,
        "struct<child: array<int>, gap: array<double>>",
        "members",
        "means",
    )
    assigned_blocks = blocks.withColumn("homes", assignments).select(
        *keys, "node", "members", "homes.*"
    )
    exploded = assigned_blocks.select(
        *keys, "node", F.inline(F.arrays_zip("members", "child", "gap"))
    )
    return exploded.selectExpr(
        *keys, "concat(node, hex(child)) AS node", "members.*", "gap"
    )


def _compute_child_balls(
    splits: DataFrame, assignments: DataFrame, keys: list[str]
) -> DataFrame:
    centroids = splits.select(*keys, "node", F.inline("means"))
    children = centroids.selectExpr(
        *keys, "node AS parent", "concat(node, hex(id)) AS node", "vec AS center"
    )
    radii = assignments.groupBy(*keys, "node").agg(F.sqrt(F.max("gap")).alias("radius"))
    return null_safe_join(children, radii.hint("merge"), [*keys, "node"])


def _bounding_ball(members: Points) -> tuple[np.ndarray, float]:
    center = np.nan_to_num((members.coords / len(members)).sum(axis=0))
    return center, math.sqrt(squared(members.coords, center).max())


def _half_distance_bounds(
    members: Points, center: np.ndarray, radius: float, others: Points
) -> np.ndarray:
    slices = row_slices(len(others), len(members))
    max_sq_distances = np.concatenate(
        [
            squared_distance_matrix(others.coords[rows], members.coords).max(axis=1)
            for rows in slices
        ]
    )
    # r1^2 + r2^2 >= 2 * r1 * r2, so adding each leaf's squared radius bounds the cross term.
    return (max_sq_distances + radius * radius) * (
        1 + 4 * RELATIVE_TOLERANCE
    ) - squared(others.coords, center) / 2
