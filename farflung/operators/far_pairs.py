"""Farthest-pair search for groups that span many blocks, pruning most tiles before comparing points."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farflung.kernels.arrays import Points
from farflung.kernels.distances import squared
from farflung.kernels.partners import top_candidate_pairs, required_pair_count
from farflung.kernels.selection import farthest_pairs, select_centers, limit_duplicates
from farflung.operators.pruning import pruning_threshold
from farflung.plans.balltree import BallTree
from farflung.plans.blocks import Blocks, select_members, apply_block_kernel, tiles
from farflung.plans.checkpoints import Materialized, materialize
from farflung.plans.joins import join_lookup
from farflung.plans.ranking import top_n_per_group

# Up to this many blocks, scanning every tile is cheaper than building a ball tree.
_MAX_SAMPLE_BLOCKS = 4
_PROBES_PER_BLOCK = 32
_PROBES_PER_GROUP = 4096


def far_tiles(blocks: Blocks, k: int) -> DataFrame:
    """Return tiles of ``id, vec`` that contain every pair chosen by a group's greedy selection of ``k`` points.

    The output columns are ``keys, members, others, bar``, where ``bar`` is a lower bound on those pairs' distances.
    The blocks are regrouped into the leaves of a ball tree, and leaf pairs that cannot reach this threshold are never
    generated. For unclustered data, such as points on a sphere, no tiles are pruned.
    """
    if blocks.width <= _MAX_SAMPLE_BLOCKS:
        return tiles(blocks).withColumn("bar", F.lit(0.0))
    checkpointed_df = blocks.checkpointed().df
    multi_block_groups = replace(blocks, df=checkpointed_df.filter("n_blocks > 1"))
    tree = BallTree.of(multi_block_groups)
    single_block_tiles = far_tiles(
        Blocks(checkpointed_df.filter("n_blocks = 1"), blocks.keys), k
    )
    return single_block_tiles.unionByName(
        tree.tiles(tree.far_leaves(_compute_distance_thresholds(multi_block_groups, k)))
    )


def find_farthest_partners(blocks: Blocks, k: int) -> DataFrame:
    """Return the candidate pairs for each group's greedy selection of ``k`` points, as ``keys, id_a, id_b, place``.

    One pass over the tiles finds, for each point, up to ``k - 1`` farthest partners with a larger id and as many with
    a smaller id. Only the top pairs are kept, fewer than ``2 * k * k`` per group, with their rank in ``place``.
    """

    def find_candidate_pairs(
        members: Points, others: Points | None, threshold: float
    ) -> tuple:
        return top_candidate_pairs(members, others, k, threshold)

    keys = blocks.keys
    order = [F.desc("squared"), "id_a", "id_b"]
    return_type = "struct<id_a: array<long>, id_b: array<long>, squared: array<double>>"
    candidates_col = apply_block_kernel(
        find_candidate_pairs, return_type, "members", "others", "bar"
    )
    tiles_df = far_tiles(
        blocks.keeping(lambda members: limit_duplicates(members.coords, k)), k
    )
    pair_arrays = tiles_df.withColumn("found", candidates_col).select(*keys, "found.*")
    pairs = pair_arrays.select(*keys, F.inline(F.arrays_zip("id_a", "id_b", "squared")))
    for id_col in ("id_a", "id_b"):
        pairs = top_n_per_group(pairs, [*keys, id_col], order, k - 1, "place")
    return top_n_per_group(pairs, keys, order, required_pair_count(k), "place").drop(
        "squared"
    )


def select_farthest_pairs(blocks: Blocks, k: int) -> DataFrame:
    """Repeatedly select the farthest remaining pair from materialized blocks and return ``keys, picks``."""
    keys = blocks.keys
    members = blocks.df.select(*keys, F.explode("members").alias("member")).withColumn(
        "id", F.col("member.id")
    )
    projected_df = blocks.df.withColumn(
        "members", F.expr("transform(members, m -> struct(m.id AS id, m.vec AS vec))")
    )
    partners = find_farthest_partners(replace(blocks, df=projected_df), max(k, 2))
    pairs = partners.select(
        *keys, F.struct("place", F.array("id_a", "id_b").alias("ends")).alias("pair")
    )
    smallest_ids = top_n_per_group(
        members.select(*keys, "id"), keys, ["id"], k + 1, "place"
    ).drop("place")
    agg_exprs = (
        F.sort_array(F.collect_list(column)).alias(f"{column}s")
        for column in ("pair", "id")
    )
    grouped_df = (
        pairs.unionByName(smallest_ids, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(*agg_exprs)
    )

    paired_ids = F.expr(
        "aggregate(pairs.ends, cast(array() AS array<long>), (taken, ends) ->"
        f" if(size(taken) + 2 > {k} OR arrays_overlap(taken, ends), taken, concat(taken, ends)))"
    )
    ids = F.when(F.size("ids") <= k, F.col("ids")).otherwise(
        F.slice(F.array_union(paired_ids, "ids"), 1, k)
    )
    selected_ids = materialize(
        grouped_df.select(*keys, F.posexplode(ids).alias("place", "id"))
    )
    selected_df = join_lookup(members, selected_ids, [*keys, "id"])
    return selected_df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("place", "member")))["member"].alias(
            "picks"
        )
    )


def _compute_distance_thresholds(blocks: Blocks, k: int) -> Materialized:
    """Compute pruning thresholds (``keys, bar``) from well-separated probe points in a few random blocks.

    A selected pair overlaps at most two pairs in any disjoint set. So if the probes form 2 m - 1 disjoint pairs of at
    least some distance, none of the first m selected pairs is closer than that.
    """
    n_endpoints = 2 * (2 * (k // 2) - 1)
    probes_per_block = max(n_endpoints, _PROBES_PER_BLOCK)

    def compute_threshold(probes: Points) -> float:
        if len(probes) < n_endpoints:
            return 0.0
        endpoints = probes.coords[farthest_pairs(probes.coords, n_endpoints)]
        return max(
            pruning_threshold(squared(endpoints[::2], endpoints[1::2]).min()), 0.0
        )

    sampled_df = blocks.df.filter(
        F.col("block") <= _PROBES_PER_GROUP // probes_per_block
    )
    probes_df = sampled_df.withColumn(
        "scouts",
        select_members(
            lambda members: select_centers(members, probes_per_block), "members"
        ),
    )
    grouped_df = probes_df.groupBy(*blocks.keys).agg(
        F.flatten(F.collect_list("scouts")).alias("scouts")
    )
    return materialize(
        grouped_df.select(
            *blocks.keys,
            apply_block_kernel(compute_threshold, "double", "scouts").alias("bar"),
        )
    )
