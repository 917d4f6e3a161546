"""Point table helpers. ``id`` is a unique 64-bit integer and ``vec`` is a non-empty array of finite numbers."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farflung.functions.vectors import is_valid_vector
from farflung.kernels.arrays import Points, to_vectors
from farflung.plans.checkpoints import Materialized, collect_if_small, materialize
from farflung.plans.joins import join_lookup


@dataclass(frozen=True)
class PointStats:
    """Point table statistics: row count, maximum dimension, and the larger range of the first two coordinates."""

    rows: int
    dim: int
    extent: float


def as_points(
    df: DataFrame,
    id_column: str,
    dim: int | None = None,
    vec: str = "vec",
    keep: Sequence[Column | str] = (),
) -> DataFrame:
    """Return ``id, vec`` and the ``keep`` columns for rows with a valid vector, casting coordinates to double."""
    columns = [
        F.col(id_column).cast("long").alias("id"),
        F.col(vec).cast("array<double>").alias("vec"),
        *keep,
    ]
    return df.filter(is_valid_vector(vec, dim)).select(*columns)


def get_rejected_rows(
    df: DataFrame, dim: int | None = None, vec: str = "vec"
) -> DataFrame:
    """Return the rows that :func:`as_points` filters out, unchanged."""
    return df.filter(~is_valid_vector(vec, dim))


def describe_points(points: DataFrame) -> PointStats:
    """Compute point table statistics in a single pass."""
    stats = points.selectExpr(
        "count(*)",
        "coalesce(max(size(vec)), 0)",
        "double(greatest(max(vec[0]) - min(vec[0]), max(get(vec, 1)) - min(get(vec, 1)), 0))",
    )
    return PointStats(*stats.first())


def describe_groups(
    points: DataFrame, keys: Sequence[str], *aggregates: Column
) -> tuple[DataFrame, PointStats]:
    """Compute ``keys, n_points`` and ``aggregates`` per group, plus table-level statistics, in a single pass."""
    bounding_box = F.expr(
        "struct(max(size(vec)) AS dim, min(vec[0]) AS west, max(vec[0]) AS east,"
        " min(get(vec, 1)) AS south, max(get(vec, 1)) AS north)"
    )
    groups = materialize(
        points.groupBy(*keys).agg(
            F.count("*").alias("n_points"), *aggregates, bounding_box.alias("_box")
        ),
        rows=F.expr("coalesce(sum(n_points), 0)"),
        dim=F.expr("coalesce(max(_box.dim), 0)"),
        extent=F.expr(
            "double(greatest(max(_box.east) - min(_box.west), max(_box.north) - min(_box.south), 0))"
        ),
    )
    return groups.df.drop("_box"), PointStats(**groups.metrics)


def deduplicate_positions(points: DataFrame, **metrics: Column) -> Materialized:
    """Return each distinct ``vec`` with its smallest ``id`` and point count (``weight``), pre-aggregating map-side."""
    return materialize(
        points.groupBy("vec").agg(
            F.min("id").alias("id"), F.count("*").alias("weight")
        ),
        **metrics
    )


def expand_to_duplicates(
    results: DataFrame, positions: Materialized, points: DataFrame
) -> DataFrame:
    """Expand ``results``, which has a row per ``id`` in ``positions``, to all points at the same position."""
    results = materialize(results).df
    lookup = materialize(
        positions.df.filter("weight > 1")
        .join(results, "id")
        .withColumnRenamed("id", "first_id")
    )
    duplicates = join_lookup(
        points.select("id", "vec"), lookup, ["vec"], weight="weight"
    ).filter("id != first_id")
    return results.unionByName(duplicates.select(*results.columns))


def collect_first_points(
    points: DataFrame, order: Sequence[Column | str], n: int
) -> Points:
    """Collect the first ``n`` points by ``order``, which must be a total order, and return them sorted by id."""
    return Points.of(points.orderBy(*order).limit(n).toArrow().sort_by("id"))


def local_if_small(points: DataFrame) -> Points | DataFrame:
    """Collect the points sorted by id if they fit the broadcast limit; otherwise return an ``id, vec`` DataFrame."""
    projected = points.select("id", "vec")
    table = collect_if_small(projected)
    return projected if table is None else Points.of(table.sort_by("id"))


def to_frame(spark: SparkSession, points: Points, **columns: pa.Array) -> DataFrame:
    """Convert collected points to a DataFrame with ``id, vec`` and any extra ``columns``."""
    return spark.createDataFrame(
        pa.table({"id": points.ids, "vec": to_vectors(points.coords), **columns})
    )
