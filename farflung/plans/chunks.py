"""Chunked point storage for repeated scans.

Deserializing array rows costs several times more than computing their distances. Iterative algorithms therefore
convert them once, without a shuffle, into rows of raw NumPy buffers, so that later scans are compute-bound.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farflung.kernels.arrays import Points, to_vectors
from farflung.plans.arrow import Batches, coalesce_batches, map_batches
from farflung.plans.checkpoints import materialize
from farflung.settings import Limit

# A task that writes a checkpoint keeps its last hundred rows on the heap, so chunks are kept small.
_CHUNK_BYTES = 1 << 19
_CHUNKS_PER_PART = 8
_FAN_IN = 32
_CHUNK_SCHEMA = "ids binary, coords binary, scores binary, dtype string, first_id long, first_vec array<double>"

# Takes a batch of points and their stored scores, and returns their new scores.
Scorer = Callable[[Points, np.ndarray], np.ndarray]
ScoredParts = Iterator[tuple[Points, np.ndarray]]


@dataclass(frozen=True)
class Chunks:
    """Checkpointed points, each with a score that is initialized to infinity.

    ``rows`` is the point count, ``tasks`` is the partition count and ``first`` is the point with the smallest id.
    """

    df: DataFrame
    tasks: int
    rows: int
    first: Points

    @staticmethod
    def of(points: "DataFrame | Chunks") -> "Chunks":
        """Encode and checkpoint the ``id, vec`` columns of a DataFrame. Return existing ``Chunks`` unchanged."""
        if isinstance(points, Chunks):
            return points

        def encode(batches: Batches) -> Batches:
            for part in map(Points.of, coalesce_batches(batches, _CHUNK_BYTES)):
                chunk_rows = math.ceil(
                    len(part) / max(1, part.coords.nbytes // _CHUNK_BYTES)
                )
                for start in range(0, len(part), chunk_rows):
                    chunk = part[start : start + chunk_rows]
                    yield pa.record_batch(
                        _encode_chunk(chunk, np.full(len(chunk), np.inf))
                    )

        return Chunks._stored(
            map_batches(
                points.selectExpr("bigint(id) AS id", "vec"), encode, _CHUNK_SCHEMA
            )
        )

    @property
    def shortlist_size(self) -> int:
        """The number of points that fit in one block under both the row and byte limits."""
        rows_by_bytes = Limit.BLOCK_BYTES.of(self.df) // max(
            self.first.coords.nbytes, 1
        )
        return max(min(Limit.BLOCK_ROWS.of(self.df), rows_by_bytes), 1)

    def scan(
        self, func: Callable[[ScoredParts], Iterable[dict]], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each partition's points and scores. It must yield batches as dictionaries of columns."""
        buffers = self.df.select("ids", "coords", "scores", "dtype")
        return map_batches(
            buffers,
            lambda batches: map(pa.record_batch, func(_decode_chunks(batches))),
            schema,
        )

    def best(self, scorer: Scorer, n: int) -> tuple[Points, np.ndarray]:
        """Collect the top ``n`` positive-scoring points and their scores, ordered by descending score, then id.

        Each task emits its local top ``n``. With many tasks, a tree reduction avoids merging them all in one place.
        """
        if self.tasks > _FAN_IN:
            candidates = self.scan(
                lambda parts: starmap(_encode_chunk, _top_n_by_score(parts, scorer, n)),
                _CHUNK_SCHEMA,
            )
            n_tasks = math.ceil(self.tasks / _FAN_IN)
            return replace(
                self, df=candidates.repartition(n_tasks), tasks=n_tasks
            ).best(lambda _, scores: scores, n)

        def emit_local_top_n(parts: ScoredParts) -> Iterator[dict]:
            for top_points, scores in _top_n_by_score(parts, scorer, n):
                yield {
                    "id": top_points.ids,
                    "vec": to_vectors(top_points.coords),
                    "score": scores,
                }

        candidates = self.scan(
            emit_local_top_n, "id long, vec array<double>, score double"
        )
        table = candidates.orderBy(F.desc("score"), "id").limit(n).toArrow()
        return Points.of(table), table["score"].to_numpy()

    def total(
        self, func: Callable[[Points], np.ndarray], shape: tuple[int, ...]
    ) -> np.ndarray:
        """Sum the results of ``func`` over all chunks. Each task shuffles one partial sum of the given ``shape``."""

        def sum_partition(parts: ScoredParts) -> Iterator[dict]:
            sums = sum((func(part) for part, _ in parts), np.zeros(shape))
            yield {"place": np.arange(sums.size), "amount": sums.ravel()}

        merged = (
            self.scan(sum_partition, "place long, amount double")
            .groupBy("place")
            .sum("amount")
            .toArrow()
        )
        totals = np.zeros(shape)
        totals.flat[merged["place"].to_numpy()] = merged["sum(amount)"].to_numpy()
        return totals

    def rescored(self, scorer: Scorer) -> "Chunks":
        """Update the scores and checkpoint the points whose new score is positive."""
        filtered = self.scan(
            lambda parts: starmap(
                _encode_chunk, _filter_positive_scores(parts, scorer)
            ),
            _CHUNK_SCHEMA,
        )
        return Chunks._stored(filtered.hint("rebalance"))

    @staticmethod
    def _stored(chunks: DataFrame) -> "Chunks":
        checkpoint = materialize(
            chunks,
            points=F.expr("coalesce(sum(octet_length(ids) div 8), 0)"),
            first=F.expr("min_by(struct(first_id, first_vec), first_id)"),
            mixed=F.expr("min(size(first_vec)) < max(size(first_vec))"),
        )
        if checkpoint.metrics["mixed"]:
            raise ValueError(
                "points of different numbers of coordinates cannot be compared"
            )
        first = checkpoint.metrics["first"]
        first_point = (
            Points(np.array([first.first_id]), np.array([first.first_vec]))
            if first
            else Points.none()
        )
        return Chunks(
            checkpoint.df,
            checkpoint.df.rdd.getNumPartitions(),
            checkpoint.metrics["points"],
            first_point,
        )


def _top_n_by_score(parts: ScoredParts, scorer: Scorer, n: int) -> ScoredParts:
    """Yield the top ``n`` positive-scoring points across all parts as a single part."""
    top_points = Points.none()
    top_scores = np.empty(0)
    threshold = 0.0
    for part, scores in _filter_positive_scores(parts, scorer):
        part = part[scores >= threshold]
        scores = scores[scores >= threshold]
        top_points = top_points + part if top_points else part
        top_scores = np.concatenate([top_scores, scores])
        if len(top_points) > n:
            threshold = np.partition(top_scores, -n)[-n]
            above = np.flatnonzero(top_scores > threshold)
            tied = np.flatnonzero(top_scores == threshold)
            top_indices = np.concatenate(
                [above, tied[np.argsort(top_points.ids[tied])]]
            )[:n]
            top_points = top_points[top_indices]
            top_scores = top_scores[top_indices]
    if top_points:
        yield top_points, top_scores


def _filter_positive_scores(parts: ScoredParts, scorer: Scorer) -> ScoredParts:
    for part, stored_scores in parts:
        scores = scorer(part, stored_scores)
        positive_indices = np.flatnonzero(scores > 0)
        if len(positive_indices):
            yield part[positive_indices], scores[positive_indices]


def _encode_chunk(part: Points, scores: np.ndarray) -> dict:
    first = part[[part.ids.argmin()]]
    coords = _downcast_lossless(part.coords)
    buffers = {
        "ids": [part.ids.tobytes()],
        "coords": [coords.tobytes()],
        "scores": [scores.tobytes()],
    }
    return {
        **buffers,
        "dtype": [coords.dtype.str],
        "first_id": first.ids,
        "first_vec": to_vectors(first.coords),
    }


def _downcast_lossless(coords: np.ndarray) -> np.ndarray:
    """Downcast the coordinates to int8 or float32 if they round-trip bit for bit."""
    with np.errstate(invalid="ignore", over="ignore"):
        candidates = (coords.astype(dtype) for dtype in (np.int8, np.float32))
        return next(
            (
                array
                for array in candidates
                if array.astype(np.float64).tobytes() == coords.tobytes()
            ),
            coords,
        )


def _decode_chunks(batches: Batches) -> ScoredParts:
    """Decode several chunks at a time to amortize NumPy call overhead."""
    for batch in batches:
        for start in range(0, len(batch), _CHUNKS_PER_PART):
            ids, coords, scores, dtypes = (
                column.to_pylist() for column in batch.slice(start, _CHUNKS_PER_PART)
            )
            ids = np.frombuffer(b"".join(ids), np.int64)
            scores = np.frombuffer(b"".join(scores))
            coords = np.concatenate(
                list(map(np.frombuffer, coords, dtypes)), dtype=np.float64
            )
            yield Points(ids, coords.reshape(len(ids), -1)), scores
