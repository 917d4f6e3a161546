"""Versioned Parquet tables with atomic multi-table commits.

Plain Parquet cannot update two tables atomically, or replace a table that is being read. So every write goes to a new
folder, and a small versioned manifest, published last, lists the folders that make up each table::

    <path>/manifests/7.json
    <path>/<table>/<unique name>/[part=<value>/]*.parquet

An interrupted run leaves the last committed manifest in effect, and nothing is overwritten. Concurrent writers are not
supported. A writer retains its last few versions for active readers, and deletes the files it wrote for expired ones.
Files written by other runs are never deleted.
"""

import json
import uuid
from collections import deque
from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farflung.settings import validate_positive
from farflung.sources import files

_UNPARTITIONED = ""
_FOLDERS_PER_LEVEL = 16
RETAINED_VERSIONS = 3

TableWriter = Callable[[DataFrame, str], None]


def partition_name(value: Column) -> Column:
    """Return the partition name for a date or numeric value, or ``none`` for null."""
    return F.coalesce(value.cast("string"), F.lit("none"))


def save_rebalanced(rows: DataFrame, folder: str) -> None:
    """Write rows partitioned by ``part``, with one file per small partition and large ones split across tasks."""
    rows.hint("rebalance", "part").write.parquet(folder, partitionBy="part")


class Store:
    """The latest committed tables under a path, plus this instance's writes, which others see only after commit."""

    def __init__(
        self, spark: SparkSession, path: str, kept_versions: int = RETAINED_VERSIONS
    ):
        validate_positive(kept_versions=kept_versions)
        self.spark = spark
        self.path = path.rstrip("/")
        self.kept_versions = kept_versions
        self.version = self._latest_version()
        manifest = (
            json.loads(files.read_text(spark, self._manifest(self.version)))
            if self.version
            else {}
        )
        self.notes: dict[str, Any] = manifest.get("notes", {})
        self._tables: dict[str, dict] = manifest.get("tables", {})
        # Track this instance's writes (with their remaining folders) and versions (with the folders they reference).
        self._own_writes: dict[str, set[str]] = {}
        self._own_versions: deque[tuple[int, set[str]]] = deque()

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def folders(self, table: str, partitions: Iterable[str] | None = None) -> list[str]:
        """List the current folders of a table or of selected partitions, excluding superseded folders."""
        partition_levels = self._tables[table]["parts"] if table in self else {}
        levels = (
            level
            for name in (partition_levels if partitions is None else partitions)
            for level in partition_levels.get(name, [])
        )
        return [f"{self.path}/{folder}" for level in levels for folder in level]

    def read(
        self,
        table: str,
        partitions: Iterable[str] | None = None,
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Read a table or selected partitions. Given ``like``, a missing table reads as empty with that schema."""
        if table in self:
            return self._scan(
                self.folders(table, partitions),
                StructType.fromJson(self._tables[table]["schema"]),
            )
        if like is None:
            raise LookupError(
                f"no table {table!r} has been committed under {self.path}"
            )
        return like.limit(0)

    def replace(
        self,
        table: str,
        rows: DataFrame,
        partition_col: Column | None = None,
        writer: TableWriter = save_rebalanced,
    ) -> DataFrame:
        """Overwrite a table or, given ``partition_col``, only the partitions in ``rows``. Return the stored rows."""
        new_folders = self._write(table, rows, partition_col, writer)
        self._tables[table]["parts"].update(
            {name: [[folder]] for name, folder in new_folders.items()}
        )
        return self.read(table, new_folders)

    def append(
        self,
        table: str,
        rows: DataFrame,
        partition_col: Column | None = None,
        combine: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Append rows to a table, optionally partitioned by a date or a number. Return the new rows as stored.

        Tiered compaction keeps frequent appends from accumulating small files. When a level of a partition fills up,
        its folders are compacted into one at the next level, so a row is rewritten a logarithmic number of times.
        ``combine`` may merge rows during compaction.
        """
        pending = new_folders = self._write(table, rows, partition_col)
        partition_levels, level = self._tables[table]["parts"], 0
        while pending:
            to_compact = []
            for name, folder in pending.items():
                levels = partition_levels.setdefault(name, [])
                if level == len(levels):
                    levels.append([])
                levels[level].append(folder)
                if len(levels[level]) == _FOLDERS_PER_LEVEL:
                    to_compact += [
                        f"{self.path}/{old_folder}" for old_folder in levels[level]
                    ]
                    levels[level] = []
            pending = (
                self._write(
                    table, combine(self._scan(to_compact, rows.schema)), partition_col
                )
                if to_compact
                else {}
            )
            level += 1
        return self._scan(
            [f"{self.path}/{folder}" for folder in new_folders.values()], rows.schema
        )

    def commit(self, **notes: Any) -> None:
        """Atomically publish all writes, along with small JSON metadata (``notes``) such as the applied loads."""
        self.notes = {**self.notes, **notes}
        manifest_json = json.dumps({"notes": self.notes, "tables": self._tables})
        if self._latest_version() != self.version:
            raise FileExistsError(
                f"{self.path} was changed by someone else in the meantime"
            )
        files.write_text_atomic(
            self.spark, self._manifest(self.version + 1), manifest_json
        )
        self.version += 1
        self._own_versions.append(
            (
                self.version,
                {folder for table in self._tables for folder in self.folders(table)},
            )
        )
        self._expire()

    def _expire(self) -> None:
        """Delete this instance's oldest manifest if over the retention limit, then delete its unreferenced folders."""
        if len(self._own_versions) > self.kept_versions:
            files.delete_owned_path(
                self.spark, self._manifest(self._own_versions.popleft()[0])
            )
        referenced = set().union(*(folders for _, folders in self._own_versions))
        for target, folders in list(self._own_writes.items()):
            for unreferenced in (
                folders - referenced if folders & referenced else [target]
            ):
                files.delete_owned_path(self.spark, unreferenced)
            folders &= referenced
            if not folders:
                del self._own_writes[target]

    def _write(
        self,
        table: str,
        rows: DataFrame,
        partition_col: Column | None,
        writer: TableWriter = save_rebalanced,
    ) -> dict:
        """Write rows to a new folder, and return the folder of each partition, relative to the store."""
        self._tables.setdefault(table, {"parts": {}})[
            "schema"
        ] = rows.schema.jsonValue()
        folder = f"{table}/{uuid.uuid4().hex}"
        target = f"{self.path}/{folder}"
        if partition_col is None:
            rows.write.parquet(target)
            new_folders = {_UNPARTITIONED: folder}
        else:
            writer(rows.withColumn("part", partition_name(partition_col)), target)
            new_folders = {
                name.removeprefix("part="): f"{folder}/{name}"
                for name in files.list_visible_names(self.spark, target)
            }
        self._own_writes[target] = {
            f"{self.path}/{new_folder}" for new_folder in new_folders.values()
        }
        return new_folders

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*folders)

    def _manifest(self, version: int) -> str:
        return f"{self.path}/manifests/{version}.json"

    def _latest_version(self) -> int:
        names = files.list_visible_names(self.spark, f"{self.path}/manifests")
        return max((int(name.removesuffix(".json")) for name in names), default=0)
