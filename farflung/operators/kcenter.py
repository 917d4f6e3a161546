"""Farthest-first traversal of a whole table (Gonzalez, 1985).

Each new center is the point farthest from its nearest existing center. The first k centers cover the table with at
most twice the optimal radius.

The standard algorithm scans the table once per center. Here each scan collects a bounded shortlist of the farthest
points, and the traversal continues within it as long as the selected point outranks every excluded point. The
centers match the standard algorithm exactly, the table is never shuffled, and one scan yields many centers. A very
large table is first filtered in the same way to a distributed tier of its farthest points, so that the number of full
scans does not grow with the table size.

These operators run their scans eagerly. They read the input DataFrame once.
"""

import math
from collections.abc import Callable, Generator, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farflung.kernels.arrays import Points
from farflung.kernels.distances import find_best_matches, squared
from farflung.kernels.selection import ShortlistCutoff, farthest_first
from farflung.operators.neighbors import assign_to_centers
from farflung.operators.points import to_frame
from farflung.operators.sampling import sample_points
from farflung.plans.checkpoints import Materialized
from farflung.plans.chunks import Chunks, Scorer
from farflung.plans.joins import join_lookup
from farflung.settings import DEFAULT_SEED, Limit, validate_positive

# Approximate ratio between the sizes of consecutive tiers.
_TIER_RATIO = 32


@dataclass(frozen=True)
class Centers:
    """Centers in selection order, each with its squared distance to the nearest earlier center."""

    points: Points = field(default_factory=Points.none)
    gaps: list[float] = field(default_factory=list)

    def __len__(self) -> int:
        return len(self.gaps)

    @staticmethod
    def of(points: Points) -> "Centers":
        """Create centers from points, preserving their order."""
        sq_dists = [
            float(find_best_matches(points[[i]], points[:i])[1][0]) if i else math.inf
            for i in range(len(points))
        ]
        return Centers(points, sq_dists)

    def ranks(self) -> np.ndarray:
        """Return the 1-based ranks in selection order."""
        return np.arange(1, len(self) + 1, dtype=np.int32)

    def by_rank(self) -> Points:
        """Return the centers with their ranks as ids."""
        return Points(self.ranks().astype(np.int64), self.points.coords)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return ``center_rank, id, vec, gap``, where ``gap`` is the distance to the nearest earlier center."""
        dists = pa.array(
            [math.sqrt(sq_dist) if i else None for i, sq_dist in enumerate(self.gaps)],
            pa.float64(),
        )
        centers_df = to_frame(
            spark, self.points, center_rank=pa.array(self.ranks()), gap=dists
        )
        return centers_df.select("center_rank", "id", "vec", "gap")

    def assign(self, points: DataFrame) -> DataFrame:
        """Add ``center_rank, center_id, squared, dist`` for the nearest center; ties go to the lowest rank."""
        assigned = assign_to_centers(points, self.by_rank()).withColumn(
            "center_rank", F.col("center_id").cast("int")
        )
        id_lookup = pa.table(
            {"center_rank": self.ranks(), "center_id": self.points.ids}
        )
        return join_lookup(
            assigned.drop("center_id"),
            Materialized.of(points.sparkSession, id_lookup),
            ["center_rank"],
        )


def k_center(
    points: DataFrame | Chunks, k: int, start: Centers | None = None
) -> Centers:
    """Return the first ``k`` centers, or fewer if there are not enough distinct positions.

    The traversal resumes from ``start`` if given, and otherwise begins at the smallest id.
    """
    validate_positive(k=k)
    return traverse_until(traverse(points, start), lambda centers: len(centers) >= k)


def pick_random_start(points: DataFrame, seed: int = DEFAULT_SEED) -> Centers:
    """Sample the initial center uniformly. The result depends only on the seed and the ids."""
    return Centers.of(sample_points(points, 1, seed))


def radius_curve(points: DataFrame, max_k: int) -> DataFrame:
    """Return the cover radius and diameter of the first k centers for each k, as ``k, radius, center_diameter``."""
    validate_positive(max_k=max_k)
    centers = k_center(points, max_k + 1)
    coords = centers.points.coords
    sq_diameters = np.maximum.accumulate(
        [squared(coords[: i + 1], coords[i]).max() for i in range(len(coords))]
    )
    curve = pa.table(
        {
            "k": centers.ranks(),
            "radius": _cover_radii(centers),
            "center_diameter": np.sqrt(sq_diameters),
        }
    )
    return points.sparkSession.createDataFrame(curve[:max_k])


def k_center_until_shrunk(points: DataFrame, shrink: float) -> DataFrame:
    """Select centers (``center_rank, id, radius``) until the radius is at most ``1 / shrink`` of its initial value."""

    def is_covered(centers: Centers) -> bool:
        return len(centers) > 1 and centers.gaps[-1] * shrink**2 <= centers.gaps[1]

    centers = traverse_until(traverse(points), is_covered)
    cover = pa.table(
        {
            "center_rank": centers.ranks(),
            "id": centers.points.ids,
            "radius": _cover_radii(centers),
        }
    )
    return points.sparkSession.createDataFrame(
        cover[:-1] if is_covered(centers) else cover
    )


def traverse(
    points: DataFrame | Chunks,
    start: Centers | None = None,
    before_scan: Callable[[Centers], None] = lambda centers: None,
) -> Iterator[Centers]:
    """Yield the accumulated centers after each addition, scanning the table lazily.

    ``before_scan`` is called with the current centers before each scan. Pass them as ``start`` to resume a later run.
    """
    chunks = Chunks.of(points)
    if chunks.rows:
        centers = start or Centers.of(chunks.first)
        yield centers
        yield from _extend_centers(chunks, 0, centers, None, before_scan)


def traverse_until(
    traversal: Iterator[Centers], should_stop: Callable[[Centers], bool]
) -> Centers:
    """Advance a traversal until ``should_stop`` returns true or it is exhausted, and return the centers."""
    centers = Centers()
    for centers in traversal:
        if should_stop(centers):
            break
    return centers


def _cover_radii(centers: Centers) -> np.ndarray:
    """Return the cover radius after each center: the next center's gap, or 0 once the table is exhausted."""
    return np.sqrt([*centers.gaps, 0.0][1:])


def _extend_centers(
    chunks: Chunks,
    n_scored: int,
    centers: Centers,
    cutoff: ShortlistCutoff | None,
    before_scan: Callable,
    depth: int = 0,
) -> Generator[Centers, None, Centers]:
    """Add centers from ``chunks`` while they rank ahead of ``cutoff``, beyond which points have been filtered out.

    The chunks are already scored against the first ``n_scored`` centers, so only newer centers are sent to the tasks.
    """
    size = chunks.shortlist_size
    while True:
        before_scan(centers)
        if centers.points[n_scored:].coords.nbytes > Limit.BROADCAST_BYTES.of(
            chunks.df
        ):
            chunks = chunks.rescored(
                _make_distance_scorer(centers.points[n_scored:], cutoff)
            )
            n_scored = len(centers)
        new_centers = centers.points[n_scored:]
        if chunks.rows > max(size, Limit.TIER_ROWS.of(chunks.df)):
            sampled_scorer = _make_sampled_scorer(
                _make_distance_scorer(new_centers, cutoff), size / chunks.rows, depth
            )
            _, _, scan_cutoff = _collect_farthest_candidates(
                chunks, sampled_scorer, max(1, size // _TIER_RATIO)
            )
            tier = chunks.rescored(
                _make_distance_scorer(new_centers, scan_cutoff or cutoff)
            )
            centers = yield from _extend_centers(
                tier,
                len(centers),
                centers,
                scan_cutoff or cutoff,
                before_scan,
                depth + 1,
            )
        else:
            shortlist, sq_dists, scan_cutoff = _collect_farthest_candidates(
                chunks, _make_distance_scorer(new_centers, cutoff), size
            )
            for index, sq_dist in farthest_first(
                shortlist, sq_dists, scan_cutoff or cutoff
            ):
                centers = Centers(
                    centers.points + shortlist[[index]], [*centers.gaps, sq_dist]
                )
                yield centers
        if scan_cutoff is None:
            return centers


def _make_distance_scorer(
    new_centers: Points, cutoff: ShortlistCutoff | None
) -> Scorer:
    """Build a scorer that returns the squared distance to the nearest center, or 0 for points beyond the cutoff."""

    def score(batch: Points, prev_scores: np.ndarray) -> np.ndarray:
        sq_dists = (
            np.minimum(prev_scores, find_best_matches(batch, new_centers)[1])
            if new_centers
            else prev_scores
        )
        return (
            sq_dists
            if cutoff is None
            else np.where(cutoff.admits(sq_dists, batch.ids), sq_dists, 0.0)
        )

    return score


def _make_sampled_scorer(scorer: Scorer, fraction: float, seed: int) -> Scorer:
    def score_sample(batch: Points, prev_scores: np.ndarray) -> np.ndarray:
        is_sampled = (
            np.random.default_rng([seed, int(batch.ids[0]) % 2**64]).random(len(batch))
            < fraction
        )
        scores = np.zeros(len(batch))
        scores[is_sampled] = scorer(batch[is_sampled], prev_scores[is_sampled])
        return scores

    return score_sample


def _collect_farthest_candidates(
    chunks: Chunks, scorer: Scorer, size: int
) -> tuple[Points, np.ndarray, ShortlistCutoff | None]:
    """Return the ``size`` farthest points in id order, their squared distances, and a cutoff if more may exist."""
    points, sq_dists = chunks.best(scorer, size)
    order = np.argsort(points.ids)
    return (
        points[order],
        sq_dists[order],
        ShortlistCutoff(sq_dists[-1], points.ids[-1]) if len(points) == size else None,
    )
