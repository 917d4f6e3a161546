"""Expressions over ``array<double>`` coordinates."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Up to this dimension a distance is spelled out term by term, which keeps it inside generated code. With more
# terms the generated method grows too large for the JVM to compile.
_UNROLLED_DIMENSIONS = 12


def is_valid_vector(vec: Column | str, dim: int | None = None) -> Column:
    """Whether a vector is non-empty, of length ``dim`` if that is given, and all finite numbers. Never null."""
    sized = F.array_size(vec) > 0 if dim is None else F.array_size(vec) == dim
    # NaN sorts above infinity, and array_contains gives null when it misses in an array that holds a null.
    finite = (F.array_max(vec) < math.inf) & ~F.array_contains(vec, -math.inf)
    return F.coalesce(sized & finite, F.lit(False))


def squared_distance(a: str, b: str, dim: int) -> Column:
    """The squared differences between two vector columns, summed in coordinate order."""
    if not 0 < dim <= _UNROLLED_DIMENSIONS:
        return F.expr(
            f"aggregate(zip_with({a}, {b}, (x, y) -> (x - y) * (x - y)), 0d, (s, x) -> s + x)"
        )
    return F.expr(
        " + ".join(
            f"pow(get({a}, {axis}) - get({b}, {axis}), 2)" for axis in range(dim)
        )
    )


def distance(a: str, b: str, dim: int) -> Column:
    """The Euclidean distance between two vector columns."""
    return F.sqrt(squared_distance(a, b, dim))


def mean_vector(vec: str, dim: int) -> Column:
    """Aggregate: the coordinate-wise mean of vectors of length ``dim``."""
    means = ", ".join(f"avg(get({vec}, {axis}))" for axis in range(dim))
    return F.expr(f"cast(array({means}) as array<double>)")
