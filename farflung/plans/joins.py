"""Null-safe equi-joins that handle skewed keys."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farflung.plans.checkpoints import Materialized, materialize, estimate_row_bytes
from farflung.settings import Limit

# Per-row overhead in the hash table of a broadcast join, including intermediate copies.
_HASHED_ROW_BYTES = 160


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the key columns of the left side."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        operator.and_,
        (F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()),
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def broadcast_if_small(table: Materialized) -> DataFrame:
    """Hint a broadcast join if the checkpointed lookup table is small enough, otherwise a sort-merge join.

    A checkpoint is read as a fresh scan, so each side of a shuffle join gets its own exchange. AQE needs that plan
    shape to split a skewed partition across tasks.
    """
    return F.broadcast(table.df) if fits_hash_join(table) else table.df.hint("merge")


def fits_hash_join(table: Materialized) -> bool:
    """Return whether a table fits the broadcast limit, including hash table overhead."""
    return table.size + _HASHED_ROW_BYTES * table.rows <= Limit.BROADCAST_BYTES.of(
        table.df
    )


def join_lookup(
    df: DataFrame,
    lookup: Materialized,
    keys: Sequence[str],
    how: str = "inner",
    weight: str | None = None,
) -> DataFrame:
    """Inner or left join a large, possibly skewed ``df`` to a lookup table with few rows per key.

    A lookup within the broadcast limits is broadcast in full. Both row and byte limits apply, since a hash table of
    narrow rows is several times their size. For a larger lookup, only the entries for as many hot keys as fit are
    broadcast, so their rows avoid a shuffle; the remaining keys use a sort-merge join.
    Hot keys are found from the lookup's ``weight`` column if given, otherwise by counting the rows of ``df``.
    With no join keys, the lookup must have at most one row, which is joined to every row of ``df``.
    """
    if not keys:
        joined = df.withColumn("_entry", lookup.df.select(F.struct("*")).scalar())
        return joined.select(*df.columns, "_entry.*").filter(
            F.lit(lookup.rows > 0 or how == "left")
        )
    if lookup.fits_broadcast and lookup.rows <= Limit.BROADCAST_ROWS.of(df):
        return null_safe_join(df, F.broadcast(lookup.df), keys, how)
    hot_keys = F.broadcast(_find_hot_keys(df, lookup, keys, weight))
    hot_lookup = F.broadcast(null_safe_join(lookup.df, hot_keys, keys, "left_semi"))
    hot_joined = null_safe_join(
        null_safe_join(df, hot_keys, keys, "left_semi"), hot_lookup, keys, how
    )
    cold_joined = null_safe_join(
        null_safe_join(df, hot_keys, keys, "left_anti"),
        lookup.df.hint("merge"),
        keys,
        how,
    )
    return hot_joined.unionByName(cold_joined)


def _find_hot_keys(
    df: DataFrame, lookup: Materialized, keys: Sequence[str], weight: str | None
) -> DataFrame:
    """Return the keys with over 1/n of the total weight, where the entries of n keys fit the broadcast limits.

    Fewer than n keys can exceed this threshold.
    """
    size_aggs = F.sum(estimate_row_bytes(lookup.df.schema)).alias("_size"), F.count(
        "*"
    ).alias("_rows")
    entry_bytes, entry_rows = (
        lookup.df.groupBy(*keys)
        .agg(*size_aggs)
        .agg(F.max("_size"), F.max("_rows"))
        .first()
    )
    max_keys = min(
        Limit.BROADCAST_BYTES.of(df) // entry_bytes,
        Limit.BROADCAST_ROWS.of(df) // entry_rows,
    )
    weighted = (
        df.withColumn("_weight", F.lit(1))
        if weight is None
        else lookup.df.withColumn("_weight", F.col(weight))
    )
    key_weights = materialize(
        weighted.groupBy(*keys).agg(F.sum("_weight").alias("_weight")),
        total=F.sum("_weight"),
    )
    hot_keys = key_weights.df.filter(
        F.col("_weight") * float(max_keys) > (key_weights.metrics["total"] or 0)
    )
    return materialize(hot_keys.select(*keys)).df
