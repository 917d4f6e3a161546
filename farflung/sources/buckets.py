"""Bucketed tables whose stored partitioning is known to Spark, so they can be joined without a shuffle."""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farflung.settings import validate_positive
from farflung.sources import files
from farflung.sources.store import Store

# Up to this many rows, rewriting the table is as fast as writing to a buffer.
_UNBUFFERED_ROWS = 10_000


class BucketedTable:
    """A stored table with one row per ``key``, using Spark's native hash bucketing with one sorted file per bucket.

    Spark only supports bucketing for catalog tables, so the folders are registered as an external table while in use.
    Dropping that table does not delete the files. The bucket count is set on the first write and can only be changed
    by :meth:`split`.
    """

    def __init__(
        self, store: Store, name: str, schema: StructType, key: str, buckets: int
    ):
        validate_positive(buckets=buckets)
        bucket_counts = store.notes.setdefault("buckets", {})
        if name in store and name not in bucket_counts:
            raise ValueError(
                f"the table {name!r} under {store.path} was not written in buckets"
            )
        self.store = store
        self.name = name
        self.schema = schema
        self.key = key
        self.buckets: int = bucket_counts.setdefault(name, buckets)

    @property
    def bucket(self) -> Column:
        """The column expression for a row's bucket ID."""
        return F.pmod(F.hash(self.key), F.lit(self.buckets))

    def to_buckets(self, df: DataFrame) -> DataFrame:
        """Co-partition ``df`` with the table, so that a join on the key pairs each partition with one bucket."""
        return df.repartition(self.buckets, self.key).hint("merge")

    @contextmanager
    def open(self, buckets: Iterable[int] | None = None) -> Iterator[DataFrame]:
        """Yield all or the given buckets for joins and aggregations on the key. Actions must run inside the block."""
        spark = self.store.spark
        bucket_ids = range(self.buckets) if buckets is None else buckets
        folders = {
            bucket: folder
            for bucket in bucket_ids
            for folder in self.store.folders(self.name, [str(bucket)])
        }
        with self._catalog_entry() as temp_table:
            spark.sql(
                f"CREATE TABLE {temp_table} ({self.schema.toNullable().toDDL()}, part INT) USING parquet"
                f" PARTITIONED BY (part) CLUSTERED BY (`{self.key}`) SORTED BY (`{self.key}`)"
                f" INTO {self.buckets} BUCKETS LOCATION ?",
                [f"{self.store.path}/{self.name}"],
            )
            if folders:
                partition_specs = " ".join(
                    f"PARTITION (part = {bucket}) LOCATION ?" for bucket in folders
                )
                spark.sql(
                    f"ALTER TABLE {temp_table} ADD {partition_specs}",
                    list(folders.values()),
                )
            yield spark.table(temp_table).drop("part")

    def upsert(self, updates: DataFrame, buckets: Iterable[int] | None = None) -> None:
        """Insert or replace rows by key. Keys must be unique, and ``buckets``, if given, must cover all of them."""
        with self.open(buckets) as existing:
            new, old = (
                df.select(self.key, F.struct(*self.schema.names).alias("row"))
                for df in (updates, existing)
            )
            joined = self.to_buckets(new).join(
                old.withColumnRenamed("row", "old_row"), self.key, "full"
            )
            merged = joined.select(F.coalesce("row", "old_row").alias("row")).select(
                "row.*"
            )
            self.store.replace(self.name, merged, self.bucket, self._save)

    def delete(self, keys: DataFrame, buckets: Sequence[int]) -> None:
        """Delete the rows with the given keys, which must all belong to ``buckets``."""
        with self.open(buckets) as existing:
            self._rewrite(
                buckets,
                existing.join(self.to_buckets(keys), self.key, "left_anti").select(
                    self.schema.names
                ),
            )

    def clear(self, buckets: Sequence[int]) -> None:
        """Delete all rows in ``buckets``."""
        with self.open([]) as empty_df:
            self._rewrite(buckets, empty_df)

    def split(self, factor: int) -> None:
        """Split each bucket into ``factor`` buckets. Each new bucket has a single parent, so no shuffle is needed."""
        validate_positive(factor=factor)
        with self.open() as existing:
            old_buckets = range(self.buckets)
            self.buckets = self.store.notes["buckets"][self.name] = (
                self.buckets * factor
            )
            self._rewrite(old_buckets, existing)

    def _rewrite(self, buckets: Sequence[int], df: DataFrame) -> None:
        """Overwrite ``buckets`` with ``df``. A bucket left empty gets a folder containing only a marker file."""

        def save_with_markers(partitioned_df: DataFrame, folder: str) -> None:
            self._save(partitioned_df, folder)
            for empty_partition in {f"part={bucket}" for bucket in buckets} - set(
                files.list_visible_names(self.store.spark, folder)
            ):
                files.write_text_atomic(
                    self.store.spark, f"{folder}/{empty_partition}/_EMPTY", ""
                )

        self.store.replace(self.name, df, self.bucket, save_with_markers)

    def _save(self, df: DataFrame, folder: str) -> None:
        with self._catalog_entry() as temp_table:
            writer = (
                df.write.partitionBy("part")
                .bucketBy(self.buckets, self.key)
                .sortBy(self.key)
            )
            writer.saveAsTable(temp_table, "parquet", path=folder)

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        temp_table = f"farflung_{uuid.uuid4().hex}"
        try:
            yield temp_table
        finally:
            self.store.spark.sql(f"DROP TABLE IF EXISTS {temp_table}")


class BufferedTable:
    """A bucketed table that buffers upserts in a second table, ``recent_<name>``, to reduce write amplification.

    Even a small load touches every bucket, so loads are merged into the buffer. The buffer is compacted into the base
    table once its cumulative write cost in rows reaches the table size. Loads of d rows into a table of n rows then
    write about ``sqrt(8 n d)`` rows each instead of n. Both tables use the same bucketing, so joins shuffle neither.
    """

    def __init__(
        self, store: Store, name: str, schema: StructType, key: str, buckets: int
    ):
        self.settled = BucketedTable(store, name, schema, key, buckets)
        self._store = store
        self._recent_name = f"recent_{name}"
        self._key = key
        self._waiting = store.notes.setdefault("waiting", {}).setdefault(
            name, {"buckets": [], "rows": 0, "cost": 0}
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key as a plain DataFrame, with no catalog entry or bucketing metadata."""
        base_df = self._store.read(self.settled.name)
        if not self._waiting["buckets"]:
            return base_df
        buffer_df = self._store.read(self._recent_name)
        return buffer_df.unionByName(base_df.join(buffer_df, self._key, "left_anti"))

    @contextmanager
    def match(self, df: DataFrame, buckets: Sequence[int]) -> Iterator[DataFrame]:
        """Yield ``df`` with each key's latest row, or null, as the struct ``stored``. Keys must be in ``buckets``."""
        joined = self.settled.to_buckets(df)
        tiers = {f"_{tier.name}": tier for tier in self._tiers()}
        with ExitStack() as stack:
            for column, tier in tiers.items():
                existing = stack.enter_context(tier.open(buckets)).select(
                    self._key, F.struct("*").alias(column)
                )
                joined = joined.join(existing.hint("merge"), self._key, "left")
            yield joined.select(*df.columns, F.coalesce(*tiers).alias("stored"))

    def upsert(
        self, updates: DataFrame, buckets: Sequence[int], n_rows: int, n_total: int
    ) -> None:
        """Upsert ``n_rows`` rows with unique keys, all in ``buckets``. ``n_total`` is the resulting table row count."""
        if not n_rows and self.settled.name in self._store:
            return
        pending = self._waiting
        n_buffered = pending["rows"] + n_rows
        should_compact = n_total <= max(pending["cost"] + n_buffered, _UNBUFFERED_ROWS)
        if should_compact and not pending["buckets"]:
            self.settled.upsert(updates, buckets)
            return
        self._recent().upsert(updates, buckets)
        pending.update(
            buckets=sorted({*pending["buckets"], *buckets}),
            rows=n_buffered,
            cost=pending["cost"] + n_buffered,
        )
        if should_compact:
            self.settle()

    def settle(self) -> None:
        """Compact the buffered rows into the base table and clear the buffer."""
        if buckets := self._waiting["buckets"]:
            with self._recent().open(buckets) as buffer_df:
                self.settled.upsert(buffer_df, buckets)
            self._recent().clear(buckets)
            self._waiting.update(buckets=[], rows=0, cost=0)

    def delete(self, keys: DataFrame, buckets: Sequence[int]) -> None:
        """Immediately delete the given keys from the buffer and the base table. Keys must be in ``buckets``."""
        for tier in self._tiers():
            tier.delete(keys, buckets)

    def split(self, factor: int) -> None:
        """Split each bucket of the buffer and the base table into ``factor`` buckets."""
        if self._recent_name in self._store:
            self._recent().split(factor)
        self.settled.split(factor)

    def _recent(self) -> BucketedTable:
        return BucketedTable(
            self._store,
            self._recent_name,
            self.settled.schema,
            self._key,
            self.settled.buckets,
        )

    def _tiers(self) -> list[BucketedTable]:
        return (
            [self._recent(), self.settled]
            if self._waiting["buckets"]
            else [self.settled]
        )
