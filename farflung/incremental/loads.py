"""Exactly-once processing of numbered batch loads."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farflung.plans.checkpoints import materialize, temporary_checkpoints
from farflung.sources.store import Store, partition_name

Merge = Callable[[Store, DataFrame], None]


def apply_loads(loads_df: DataFrame, path: str, merge: Merge) -> Store:
    """Merge each ``load_no`` in ``loads_df`` not yet applied to the store at ``path``, with one commit per load.

    The list of applied loads is committed atomically with the tables, so replaying a load is idempotent and an
    interrupted run never leaves a load partially applied.
    """
    store = Store(loads_df.sparkSession, path)
    incoming_loads = {
        row.load_no for row in loads_df.select("load_no").distinct().collect()
    }
    for load_no in sorted(incoming_loads - set(store.notes.get("loads", []))):
        with temporary_checkpoints():
            merge(store, loads_df.filter(F.col("load_no") == load_no))
        store.commit(loads=[*store.notes.get("loads", []), load_no])
    return ensure_tables(store, loads_df, merge)


def ensure_tables(store: Store, template_df: DataFrame, merge: Merge) -> Store:
    """Initialize the store with empty tables if it has no commits yet."""
    if store.version == 0:
        merge(store, template_df.limit(0))
        store.commit()
    return store


def find_new_rows(
    store: Store,
    table: str,
    df: DataFrame,
    dedup_keys: Sequence[str],
    partition_date: Column,
) -> tuple[DataFrame, list[str]]:
    """Return the deduplicated rows whose ``dedup_keys`` are not yet in ``table``, and the dates present in ``df``.

    ``df`` is read once. The table is partitioned by ``partition_date`` and duplicates share a date, so only the
    affected partitions are scanned, no matter how late a duplicate arrives. If ``df`` fits the broadcast threshold,
    stored rows are prefiltered by key hash so that only the matching ones are shuffled.
    """
    dedup_keys = list(dedup_keys)
    incoming = materialize(
        df.dropDuplicates(dedup_keys),
        days=F.collect_set(partition_name(partition_date)),
    )
    affected_dates = sorted(incoming.metrics["days"])
    if not store.folders(table, affected_dates):
        return incoming.df, affected_dates
    existing_keys_df = store.read(table, affected_dates).select(*dedup_keys)
    if incoming.fits_broadcast:
        key_hashes_df = F.broadcast(
            incoming.df.select(F.xxhash64(*dedup_keys).alias("_hash"))
        )
        existing_keys_df = existing_keys_df.join(
            key_hashes_df, F.xxhash64(*dedup_keys) == F.col("_hash"), "left_semi"
        )
    return incoming.df.join(existing_keys_df, dedup_keys, "left_anti"), affected_dates
