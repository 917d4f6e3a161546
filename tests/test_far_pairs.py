"""Farthest pairs in large groups: a ball tree prunes tiles, and one candidate table yields all greedy selections."""

from itertools import combinations

import numpy as np
import pytest

from farflung.kernels.arrays import Points
from farflung.kernels.partners import top_candidate_pairs, required_pair_count
from farflung.operators import far_pairs
from farflung.operators.diameter import farthest_pair
from farflung.operators.diversity import greedy_diverse
from farflung.plans.balltree import BallTree
from farflung.plans.blocks import pack
from farflung.plans.checkpoints import materialize
from farflung.queries import diversity
from farflung.settings import Limit
from tests import brute_force as plain
from tests.helpers import (
    assert_rows,
    make_grouped_points_df,
    make_points_df,
    collect_rows,
    generate_points,
)


def generate_clustered_unit_vectors(
    n: int, dim: int, clusters: int, noise: float
) -> dict:
    rng = np.random.default_rng(1)
    coords = rng.normal(size=(clusters, dim))[
        rng.integers(clusters, size=n)
    ] + rng.normal(0, noise, (n, dim))
    return dict(
        enumerate((coords / np.linalg.norm(coords, axis=1, keepdims=True)).tolist())
    )


@pytest.mark.parametrize(
    "shape", ["clusters", "grid", "shell", "copies", "line", "far"]
)
@pytest.mark.parametrize("k", [2, 3, 8])
def test_top_candidate_pairs_reproduce_greedy_selection_including_ties(shape, k):
    points = generate_points(shape, 900 if k == 3 else 60, 3)
    block = Points(
        np.array(sorted(points)), np.array([points[i] for i in sorted(points)])
    )
    tiles = (block[::2], None), (block[1::2], None), (block[1::2], block[::2])
    pairs_by_tile = [list(zip(*top_candidate_pairs(*tile, k, 0.0))) for tile in tiles]
    selected = []
    for a, b, _ in sorted(sum(pairs_by_tile, []), key=lambda pair: (-pair[2], *pair)):
        if len(selected) + 2 <= k and a not in selected and b not in selected:
            selected += [a, b]
    assert selected == plain.greedy_diverse_subset(points, k - k % 2) and max(
        map(len, pairs_by_tile)
    ) <= required_pair_count(k)


@pytest.mark.filterwarnings("ignore::RuntimeWarning")
def test_each_pair_meeting_distance_threshold_appears_in_exactly_one_tile(
    spark, set_limits
):
    set_limits({Limit.BLOCK_ROWS: 16})
    groups = {
        None: generate_points("clusters", 400, 4),
        "tied": generate_points("grid", 90, 2),
    }
    groups |= {
        "no bar": generate_points("copies", 40, 1),
        "huge": generate_points("far", 40, 1),
    }
    groups["huge"] |= {1: [1e308], 2: [-1e308]}
    thresholds = {None: 60.0, "tied": 6 - 1e-6, "huge": 1e150}
    tree = BallTree.of(
        pack(make_grouped_points_df(spark, groups), ["group"]).checkpointed()
    )
    tiles = tree.tiles(
        tree.far_leaves(
            materialize(
                spark.createDataFrame(thresholds.items(), "group string, bar double")
            )
        )
    )
    compared_pairs = []
    for group, members, others in collect_rows(
        tiles.select("group", "members.id", "others.id")
    ):
        pairs = (
            combinations(members, 2)
            if others is None
            else ((a, b) for a in members for b in others)
        )
        compared_pairs += [(group, *sorted(pair)) for pair in pairs]
    assert len(compared_pairs) == len(set(compared_pairs))
    for group, points in groups.items():
        ids, vectors = zip(*sorted(points.items()))
        far_mask = np.triu(
            plain.distances(vectors, vectors) >= thresholds.get(group, 0), 1
        )
        assert far_mask.any() and {
            (group, ids[a], ids[b]) for a, b in zip(*np.nonzero(far_mask))
        } <= set(compared_pairs)


def test_prunes_most_tiles_for_clustered_unit_vectors(spark, set_limits):
    set_limits({Limit.BLOCK_ROWS: 100})
    points = generate_clustered_unit_vectors(3000, 24, clusters=20, noise=0.15)
    tiles = collect_rows(
        far_pairs.far_tiles(pack(make_points_df(spark, points), []), 2).select(
            "members.id", "others.id"
        )
    )
    a, b, dist = plain.farthest_pair(points)
    assert any({a, b} <= {*members, *(others or [])} for members, others in tiles)
    assert (
        sum(len(members) * len(others or members) for members, others in tiles)
        < 0.1 * 3000 * 2999 / 2
    )
    assert_rows(farthest_pair(make_points_df(spark, points)), [(a, b, dist)])


def test_greedy_diverse_selects_in_one_pass_and_preserves_columns(
    spark, set_limits, monkeypatch
):
    set_limits({Limit.BLOCK_ROWS: 40})
    pass_widths, far_tiles = [], far_pairs.far_tiles
    monkeypatch.setattr(
        far_pairs,
        "far_tiles",
        lambda blocks, k: pass_widths.append(blocks.width) or far_tiles(blocks, k),
    )
    groups = {
        None: generate_points("clusters", 600, 5),
        "tied": generate_points("grid", 300, 3),
    }
    groups |= {
        "copies": generate_points("copies", 100, 4),
        "unit": generate_clustered_unit_vectors(400, 8, 5, 0.1),
    }
    selected_df = greedy_diverse(
        make_grouped_points_df(spark, groups).selectExpr("*", "-id AS tag"),
        9,
        ["group"],
    )
    expected = [
        (group, rank, point_id, -point_id, score)
        for group, points in groups.items()
        for rank, point_id, score in plain.selection_rows(
            points, plain.greedy_diverse_subset(points, 9)
        )
    ]
    assert_rows(selected_df.drop("vec"), expected)
    assert sum(width > 1 for width in pass_widths) == 1


def test_greedy_diverse_features_matches_brute_force(spark, folder, set_limits):
    points = plain.valid_points_by_id(plain.table(folder, "feature_points"), 32)
    set_limits({Limit.BLOCK_ROWS: len(points) // 2})
    assert_rows(
        diversity.greedy_diverse_features(spark, folder),
        plain.selection_rows(points, plain.greedy_diverse_subset(points, 16)),
    )
