"""Parquet sinks for tables that are updated incrementally, one batch at a time.

Plain Parquet has no ``MERGE``, so each batch is written to its own numbered folder and is
committed only once Spark writes the success marker. A failure never exposes a partial batch,
retrying a committed batch is a no-op, and write cost scales with the batch rather than the table.
A single writer is assumed, as with a streaming checkpoint.
"""

from __future__ import annotations

import sys
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epitide import schemas
from epitide.operators.relational import (
    join_null_safe,
    get_latest_rows,
    semi_join,
    upsert_rows,
)
from epitide.runtime import enable_concurrent_writers, materialize
from epitide.sources import files
from epitide.sources.outputs import OutputFolder
from epitide.sources.readers import read_stream

LATEST_BATCH = sys.maxsize
FILES_PER_TASK = 16


def _list_partition_values(spark: SparkSession, folder: str, column: str) -> list[int]:
    """Return the values of the ``<column>=<number>`` subfolders in ascending order."""
    split_names = (
        name.partition("=") for name in files.list_child_names(spark, folder)
    )
    return sorted(int(value) for name, _, value in split_names if name == column)


@dataclass(frozen=True)
class AppendTable:
    """An append-only table with exactly-once batch writes. Batches are written in order."""

    spark: SparkSession
    path: str
    columns: Mapping[str, str]
    partition_by: Sequence[str] = ()

    def folder(self, batch_id: int) -> str:
        """Return the path of a batch's folder."""
        return f"{self.path}/batch={batch_id}"

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return files.is_complete(self.spark, self.folder(batch_id))

    def batch_ids(self, after: int = -1, as_of: int = LATEST_BATCH) -> list[int]:
        """Return the batch IDs above ``after``, up to the last one committed as of ``as_of``."""
        ids = [
            n
            for n in _list_partition_values(self.spark, self.path, "batch")
            if after < n <= as_of
        ]
        while ids and not self.has_batch(ids[-1]):
            ids.pop()
        return ids

    def last_batch_id(self, as_of: int = LATEST_BATCH) -> int:
        """Return the latest committed batch ID up to ``as_of``, or -1 if there is none."""
        return max(self.batch_ids(as_of=as_of), default=-1)

    def write(self, batch_id: int, rows: DataFrame) -> None:
        """Write a batch, overwriting any previous attempt."""
        files.write_parquet(
            rows.select(*self.columns), self.folder(batch_id), self.partition_by
        )

    def append(self, batch_id: int, rows: DataFrame) -> None:
        """Write a batch unless it is already committed."""
        if not self.has_batch(batch_id):
            self.write(batch_id, rows)

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        """Read the given batch or partition folders, with the batch ID in the ``batch`` column."""
        columns = {**self.columns, "batch": "bigint"}
        if not folders:
            return self.spark.createDataFrame([], schemas.to_ddl(columns)).limit(0)
        reader = self.spark.read.schema(schemas.to_ddl(columns)).option(
            "basePath", self.path
        )
        return reader.parquet(*folders).select(*columns)

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, with the batch ID in the ``batch`` column."""
        return self.read_folders([self.folder(batch_id) for batch_id in batch_ids])

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self.read_batches(self.batch_ids()).drop("batch")


@dataclass(frozen=True)
class RangePartitioning:
    """Range partitioning on an integer column, with ``width`` consecutive values per range.

    Partition IDs are taken modulo ``count``, which bounds the number of folders for sparse values.
    """

    column: str
    width: int = 1
    count: int = 256

    def number(self) -> Column:
        """Return an expression for a row's partition ID."""
        bucket = F.call_function(
            "div", F.col(self.column).cast("long"), F.lit(self.width)
        )
        return F.coalesce(F.pmod(bucket, F.lit(self.count)).cast("int"), F.lit(0))

    def numbers_in(self, rows: DataFrame) -> set[int]:
        """Return the distinct partition IDs of ``rows``."""
        return {part for (part,) in rows.select(self.number()).distinct().collect()}


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per key and batch inserts, updates and deletes.

    Reads apply subsequent changes to each partition's latest snapshot, and lookups prune to the
    partitions containing their keys. After ``compact_every`` batches, the modified partitions are
    compacted into a new snapshot, whose manifest points to the snapshots holding the others.
    Cleanup of superseded folders is left to the storage retention policy.

    Attributes:
        version: Columns whose highest values identify a key's current row, regardless of merge
            order. On a tie, or with no version columns, the latest batch takes precedence.
        ranges: Range partitioning on one of the key columns. Not needed for small tables.
        insert_only: Whether rows are written only through :meth:`insert_new`, which lets reads
            skip deduplication.
    """

    spark: SparkSession
    path: str
    columns: Mapping[str, str]
    key: Sequence[str]
    version: Sequence[str] = ()
    compact_every: int = 16
    ranges: RangePartitioning | None = None
    insert_only: bool = False

    def _log(self, name: str) -> AppendTable:
        columns = {**self.columns, "deleted": "boolean", "part": "int"}
        return AppendTable(self.spark, f"{self.path}/{name}", columns, ["part"])

    @property
    def changes(self) -> AppendTable:
        """The change log of merged batches, for downstream tables to consume."""
        return self._log("changes")

    @property
    def _snapshots(self) -> AppendTable:
        return self._log("snapshots")

    @property
    def _carried_over(self) -> OutputFolder:
        return OutputFolder(self.spark, f"{self.path}/carried_over")

    def _partitioned(self, rows: DataFrame) -> DataFrame:
        if self.ranges is None:
            return rows.withColumn("part", F.lit(0))
        return rows.withColumn("part", self.ranges.number()).hint("rebalance", "part")

    def last_batch_id(self, as_of: int = LATEST_BATCH) -> int:
        """Return the latest applied batch ID up to ``as_of``, or -1 if there is none."""
        return max(
            self._snapshots.last_batch_id(as_of), self.changes.last_batch_id(as_of)
        )

    def replace(self, batch_id: int, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, unless the batch is already applied."""
        rows = self._partitioned(rows.withColumn("deleted", F.lit(False)))
        self._snapshots.append(batch_id, rows)

    def latest_of(self, df: DataFrame) -> DataFrame:
        """Deduplicate ``df`` to the highest version per key, ready for :meth:`merge`.

        Deduplication requires a shuffle. If the rows span few partitions, ``part`` is added here
        so that the same tasks can write them. Otherwise they are repartitioned later in a second
        shuffle, to avoid every task writing a small file to every partition.
        """
        latest_df = get_latest_rows(df, self.key, self.version)
        if self.ranges is None or len(self.ranges.numbers_in(df)) > FILES_PER_TASK:
            return latest_df
        enable_concurrent_writers(df.sparkSession)
        return latest_df.withColumn("part", self.ranges.number())

    def merge(
        self, batch_id: int, rows: DataFrame, delete_when: Column | None = None
    ) -> None:
        """Upsert ``rows``, which must be unique by key, unless the batch is already applied.

        Rows matching ``delete_when`` delete their key instead. Rows that already have a ``part``
        column from :meth:`latest_of` are written without another shuffle.
        """
        if batch_id <= self.last_batch_id():
            return
        rows = rows.withColumn(
            "deleted", F.lit(False) if delete_when is None else delete_when
        )
        self.changes.write(
            batch_id, rows if "part" in rows.columns else self._partitioned(rows)
        )
        pending_ids = self.changes.batch_ids(self._snapshots.last_batch_id())
        if len(pending_ids) >= self.compact_every:
            self._compact(pending_ids)

    def upsert(self, rows: DataFrame, delete_when: Column | None = None) -> None:
        """Merge ``rows`` as the next batch. Use only when reapplying the rows is idempotent."""
        self.merge(self.last_batch_id() + 1, rows, delete_when)

    def insert_new(self, rows: DataFrame) -> None:
        """Insert one row for each key in ``rows`` that is not already in the table."""
        rows = get_latest_rows(rows, self.key, self.key)
        if self.last_batch_id() >= 0:
            rows = materialize(rows)
            existing_keys = self.read(only=rows.select(*self.key)).select(*self.key)
            rows = join_null_safe(rows, existing_keys, self.key, "left_anti")
        self.upsert(rows)

    def read(
        self, only: DataFrame | None = None, as_of: int = LATEST_BATCH
    ) -> DataFrame:
        """Read the current rows, or the table's state after batch ``as_of``.

        Args:
            only: Values to filter by, in columns that are immutable for a key. The semi join
                runs before deduplication, so a lookup shuffles only the matching rows.
        """
        rows = (
            self._current(None, as_of) if only is None else self._look_up(only, as_of)
        )
        return self._live(rows)

    def transitions(
        self, batch_id: int, columns: Collection[str] | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the before and after images of the keys modified by a batch.

        The first batch has no previous versions to compare against, so it needs no shuffle.

        Args:
            columns: Columns to read and shuffle in addition to key and version. Defaults to all.
        """
        selected = {
            *self.key,
            *self.version,
            *(self.columns if columns is None else columns),
        }
        projected = replace(
            self,
            columns={c: dtype for c, dtype in self.columns.items() if c in selected},
        )
        batch_df = projected.changes.read_batches([batch_id])
        if self.last_batch_id(as_of=batch_id - 1) < 0:
            before, after = batch_df.limit(0), batch_df
        else:
            before = materialize(
                projected._look_up(batch_df.select(*self.key), batch_id - 1)
            )
            after = get_latest_rows(
                before.unionByName(batch_df), self.key, [*self.version, "batch"]
            )
        return projected._live(before), projected._live(after)

    def read_inserts(self) -> DataFrame:
        """Read the inserted rows as a stream. Requires retaining all of :attr:`changes`.

        Run the stream only between writer runs, when every batch is committed.
        """
        path = f"{self.changes.path}/batch=*/part=*"
        return read_stream(self.spark, path, self.columns, batch_bytes=None)

    def _live(self, rows: DataFrame) -> DataFrame:
        return rows.filter("NOT deleted").select(*self.columns)

    def _snapshot_ids(self, snapshot_id: int) -> dict[int, int]:
        """Map each partition to the ID of the snapshot containing it as of ``snapshot_id``."""
        manifest = self._carried_over.read_json(str(snapshot_id)) or {}
        written_parts = _list_partition_values(
            self.spark, self._snapshots.folder(snapshot_id), "part"
        )
        return {int(part): sid for part, sid in manifest.items()} | dict.fromkeys(
            written_parts, snapshot_id
        )

    def _layers(self, parts: Collection[int] | None, as_of: int) -> list[DataFrame]:
        """Return a base DataFrame with one row per key, followed by later changes, if any."""

        def get_partition_paths(
            log: AppendTable, batch_by_part: Mapping[int, int]
        ) -> list[str]:
            selected_parts = (
                part for part in batch_by_part if parts is None or part in parts
            )
            return [
                f"{log.folder(batch_by_part[part])}/part={part}"
                for part in selected_parts
            ]

        def get_change_paths(batch_id: int) -> list[str]:
            changed_parts = _list_partition_values(
                self.spark, self.changes.folder(batch_id), "part"
            )
            return get_partition_paths(
                self.changes, dict.fromkeys(changed_parts, batch_id)
            )

        snapshot_id = self._snapshots.last_batch_id(as_of)
        change_paths = [
            *filter(
                None, map(get_change_paths, self.changes.batch_ids(snapshot_id, as_of))
            )
        ]
        if snapshot_paths := get_partition_paths(
            self._snapshots, self._snapshot_ids(snapshot_id)
        ):
            base_df = self._snapshots.read_folders(snapshot_paths)
        else:
            base_df = self.changes.read_folders(
                change_paths.pop(0) if change_paths else []
            )
        return (
            [base_df, self.changes.read_folders(sum(change_paths, []))]
            if change_paths
            else [base_df]
        )

    def _touched_by(self, batch_ids: Sequence[int]) -> set[int]:
        folders = map(self.changes.folder, batch_ids)
        return {
            part
            for folder in folders
            for part in _list_partition_values(self.spark, folder, "part")
        }

    def _current(self, parts: Collection[int] | None, as_of: int) -> DataFrame:
        base_df, *changes = self._layers(parts, as_of)
        if changes and not self.insert_only:
            pending_ids = self.changes.batch_ids(
                self._snapshots.last_batch_id(as_of), as_of
            )
            is_changed = F.col("part").isin(self._touched_by(pending_ids))
            merged_df = upsert_rows(
                base_df.filter(is_changed), *changes, self.key, [*self.version, "batch"]
            )
            return base_df.filter(~is_changed).unionByName(merged_df)
        return base_df.union(*changes) if changes else base_df

    def _look_up(self, only: DataFrame, as_of: int) -> DataFrame:
        parts = None
        if self.ranges is not None and self.ranges.column in only.columns:
            parts = self.ranges.numbers_in(only)
        base_df, *changes = self._layers(parts, as_of)
        matched_df = semi_join(base_df.union(*changes) if changes else base_df, only)
        if changes and not self.insert_only:
            return get_latest_rows(matched_df, self.key, [*self.version, "batch"])
        return matched_df

    def _compact(self, pending_ids: Sequence[int]) -> None:
        changed_parts = self._touched_by(pending_ids)
        snapshot_by_part = self._snapshot_ids(self._snapshots.last_batch_id())
        manifest = {
            part: sid
            for part, sid in snapshot_by_part.items()
            if part not in changed_parts
        }
        self._carried_over.write_json(str(pending_ids[-1]), manifest)
        # Versioned tables keep tombstones so that older versions arriving late stay deleted.
        rows = self._current(changed_parts, pending_ids[-1])
        rows = rows if self.version else rows.filter("NOT deleted")
        self._snapshots.write(pending_ids[-1], self._partitioned(rows))
