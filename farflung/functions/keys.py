"""Bucket assignment and deterministic pseudorandom values.

Random values are hashes of a seed and the row's own values, so a retried task produces the same results.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FRACTION_BITS = 53


def mod_bucket(key: Column | str, num_buckets: Column | int) -> Column:
    """Return ``key mod num_buckets``, which is in [0, num_buckets) even for negative keys."""
    return F.pmod(key, F.lit(num_buckets)).cast("int")


def random_sort_key(seed: int, *keys: Column | str) -> Column:
    """Return a 64-bit hash that sorts distinct keys in a uniformly random, seed-dependent order."""
    return F.xxhash64(F.lit(seed).cast("long"), *keys)


def random_bucket(seed: int, num_buckets: Column | int, *keys: Column | str) -> Column:
    """Return a uniformly distributed bucket in [0, num_buckets) that depends only on the seed and keys."""
    return mod_bucket(random_sort_key(seed, *keys), num_buckets)


def random_fraction(seed: int, *keys: Column | str) -> Column:
    """Return a uniformly distributed value in [0, 1) that depends only on the seed and keys."""
    return F.shiftrightunsigned(
        random_sort_key(seed, *keys), 64 - _FRACTION_BITS
    ) / float(1 << _FRACTION_BITS)
