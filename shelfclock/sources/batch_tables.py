"""Partitioned Parquet tables that are updated in numbered batches.

Each batch adds a folder to every partition it affects, then writes a commit marker. Readers see
only committed folders, so partial writes are never visible. A retried batch supersedes its
earlier attempt and can read the table exactly as it was before that batch. Concurrent writers
are not supported.
"""

import re
import secrets
from collections.abc import Collection, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    max_by,
    pmod,
    struct,
    unix_date,
    zeroifnull,
)
from pyspark.sql.types import StructType

from shelfclock.functions.numeric import sum_or_zero, truncating_divide
from shelfclock.operators.joins import join_summary, union_all
from shelfclock.sources.filesystem import (
    escape_glob,
    glob,
    list_names,
    remove_folder,
    touch,
)
from shelfclock.sources.parquet import append_table, read_tables

MAX_ID_PARTS = 4096


def partition_by_date(column_name: str) -> Column:
    """Return an expression that partitions a date or timestamp column by day."""
    return unix_date(col(column_name).cast("date"))


def partition_by_id_range(column_name: str, ids_per_partition: int = 1 << 20) -> Column:
    """Return an expression that partitions by ID range, so recent rows span few partitions."""
    return pmod(
        truncating_divide(col(column_name), ids_per_partition), lit(MAX_ID_PARTS)
    )


class AppendTable:
    """An append-only table. ``part`` computes a row's partition ID (default: one partition)."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        part: Column | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._part = None if part is None else zeroifnull(part)
        self._made: dict[tuple[int, int], str] = {}

    def append(
        self, df: DataFrame, batch_id: int, sort_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write and commit a batch, then return its rows as read back from storage."""
        attempt_id = f"{batch_id}_{len(self._marks())}_{secrets.token_hex(4)}"
        df = df.to(self.schema).withColumns({"part": lit(0), "batch": lit(attempt_id)})
        if self._part is not None:
            df = df.withColumn("part", self._part).hint("rebalance", "part")
        partition_cols = ["part", "batch"]
        append_table(
            df.sortWithinPartitions(*partition_cols, *sort_by),
            self.folder,
            partition_cols,
        )
        touch(self.spark, f"{self.folder}/_finished/{attempt_id}")
        folders = glob(
            self.spark, f"{escape_glob(self.folder)}/part=*/batch={attempt_id}"
        )
        for folder in folders:
            self._made[int(re.findall(r"part=(-?\d+)", folder)[-1]), batch_id] = folder
        return self.read_folders(folders)

    def batches(self, before: int | None = None) -> dict[int, str]:
        """Map each committed batch ID to its latest attempt ID."""
        commits = sorted(
            (*map(int, marker.split("_")[:2]), marker) for marker in self._marks()
        )
        return {
            batch_id: marker
            for batch_id, _, marker in commits
            if before is None or batch_id < before
        }

    def parts_of(self, df: DataFrame | None) -> list[int]:
        """Return the partition IDs of the rows in ``df``, or all existing ones if it is None."""
        if self._part is None:
            return [0]
        if df is None:
            names = list_names(self.spark, self.folder)
            return [
                int(name.removeprefix("part="))
                for name in names
                if name.startswith("part=")
            ]
        return df.agg(collect_set(self._part)).first()[0]

    def parts_written(self, batch_id: int) -> list[int]:
        """Return the partitions that this instance wrote for the given batch."""
        return [
            part
            for part, written_batch_id in self._made
            if written_batch_id == batch_id
        ]

    def folders(
        self, parts: Iterable[int], before: int | None
    ) -> dict[int, dict[int, str]]:
        """Return the committed batch folders, keyed by partition ID and then batch ID."""
        committed = {
            f"batch={marker}": batch_id
            for batch_id, marker in self.batches(before).items()
        }
        folders_by_part = {}
        for part in parts:
            folder = f"{self.folder}/part={part}"
            names = (
                committed.keys() & list_names(self.spark, folder) if committed else ()
            )
            folders_by_part[part] = {
                committed[name]: f"{folder}/{name}" for name in names
            }
        return folders_by_part

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally only ``before`` a batch or in the partitions of ``near``."""
        batch_folders = self.folders(self.parts_of(near), before).values()
        return self.read_folders(
            [folder for batches in batch_folders for folder in batches.values()]
        )

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        return read_tables(self.spark, list(map(escape_glob, folders)), self.schema)

    def retire(self, part: int, before: int) -> None:
        """Delete a partition's batches older than ``before``, if this instance wrote them."""
        for expired_key in [
            key for key in self._made if key[0] == part and key[1] < before
        ]:
            remove_folder(self.spark, self._made.pop(expired_key))

    def _marks(self) -> list[str]:
        return list_names(self.spark, f"{self.folder}/_finished")


class _Partition(NamedTuple):
    """The batch ID and folder of a partition's latest snapshot, plus later change folders."""

    since: int
    snapshot: str | None
    changes: list[str]


class UpsertTable:
    """A merge-on-read table with one row per key, stored as per-partition snapshots and changes.

    A batch writes only the rows that it changes. When a partition exceeds ``max_changes`` change
    batches, it is compacted into a new snapshot to keep reads fast. Folders older than the
    previous snapshot are never read again: those from the current run are deleted, and those from
    earlier runs can be left to a retention policy. ``part`` must depend only on the key columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str],
        part: Column | None = None,
        max_changes: int = 16,
    ):
        self.keys = list(keys)
        self.max_changes = max_changes
        self._snapshots = AppendTable(spark, f"{folder}/snapshots", schema, part)
        self.schema = self._snapshots.schema
        change_schema = (
            StructType([*self.schema]).add("_deleted", "boolean").add("_batch", "long")
        )
        self._changes = AppendTable(spark, f"{folder}/changes", change_schema, part)

    def next_batch(self) -> int:
        """Return the next batch ID for a non-streaming write, or 0 for a new table."""
        return (
            max([*self._snapshots.batches(), *self._changes.batches()], default=-1) + 1
        )

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest state, or the state ``before`` a batch.

        If ``near`` is given, read only the partitions that its rows map to.
        """
        parts = self._changes.parts_of(near) if self._snapshots.batches(before) else []
        if near is None:
            parts = {*parts, *self._snapshots.parts_of(None)}
        return self._merge(self._current(parts, before, before).values())

    def upsert(
        self, df: DataFrame, batch_id: int, deleted: Column | bool = False
    ) -> DataFrame:
        """Upsert ``df``, which must have one row per key, deleting keys where ``deleted`` is true.

        Returns the inserted and updated rows as read back from storage.
        """
        changes_df = df.withColumns({"_deleted": lit(deleted), "_batch": lit(batch_id)})
        not_deleted = ~col("_deleted")
        if not self._snapshots.batches(batch_id):
            return self._snapshots.append(changes_df.filter(not_deleted), batch_id)
        written_df = self._changes.append(changes_df, batch_id)
        self._compact(batch_id)
        return written_df.filter(not_deleted).select(self.schema.names)

    def plus(self, deltas_df: DataFrame, batch_id: int) -> DataFrame:
        """Return totals for the keys in ``deltas_df``: their pre-batch values plus the deltas."""
        value_cols = deltas_df.drop(*self.keys).columns
        affected_keys_df = deltas_df.select(self.keys).distinct()
        previous_df = join_summary(
            self.read(batch_id, near=deltas_df),
            affected_keys_df,
            self.keys,
            "left_semi",
        )
        return (
            union_all([previous_df, deltas_df])
            .groupBy(self.keys)
            .agg(*(sum_or_zero(name).alias(name) for name in value_cols))
        )

    def _compact(self, batch_id: int) -> None:
        """Write a new snapshot for each partition that this batch pushed over ``max_changes``."""
        affected = self._current(
            self._changes.parts_written(batch_id), batch_id, batch_id + 1
        )
        to_compact = {
            part: state
            for part, state in affected.items()
            if len(state.changes) > self.max_changes
        }
        if to_compact:
            # Sort by key so that range lookups can skip most files using their statistics.
            self._snapshots.append(
                self._merge(to_compact.values()), batch_id, sort_by=self.keys
            )
        for part, state in to_compact.items():
            self._snapshots.retire(part, before=state.since)
            self._changes.retire(part, before=state.since + 1)

    def _current(
        self,
        parts: Collection[int],
        snapshots_before: int | None,
        changes_before: int | None,
    ) -> dict[int, _Partition]:
        changes = self._changes.folders(parts, changes_before)
        states = {}
        for part, snapshots in self._snapshots.folders(parts, snapshots_before).items():
            snapshot_batch_id = max(snapshots, default=-1)
            change_folders = [
                folder
                for batch_id, folder in changes[part].items()
                if batch_id > snapshot_batch_id
            ]
            states[part] = _Partition(
                snapshot_batch_id, snapshots.get(snapshot_batch_id), change_folders
            )
        return states

    def _merge(self, partitions: Collection[_Partition]) -> DataFrame:
        snapshot_df = self._snapshots.read_folders(
            [state.snapshot for state in partitions if state.snapshot]
        )
        if not (
            change_folders := [
                folder for state in partitions for folder in state.changes
            ]
        ):
            return snapshot_df
        changes_df = self._changes.read_folders(change_folders)
        value_struct = struct(*snapshot_df.drop(*self.keys).columns, "_deleted")
        latest_df = (
            changes_df.groupBy(self.keys)
            .agg(max_by(value_struct, "_batch").alias("_latest"))
            .select(*self.keys, "_latest.*")
        )
        unchanged_df = join_summary(
            snapshot_df, changes_df.select(self.keys), self.keys, "left_anti"
        )
        return unchanged_df.unionByName(
            latest_df.filter(~col("_deleted")).drop("_deleted")
        )
