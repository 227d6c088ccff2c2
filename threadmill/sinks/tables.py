"""Parquet tables with atomic commits.

Spark's overwrite mode deletes the old files before the new ones are in place, so a failure mid-write corrupts the
table. Here every write goes to a new directory under ``data/``, and a small JSON manifest under ``commits/``
then lists the directories that make up the table. Nothing is ever deleted. Concurrent writers are not supported.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from threadmill.operators.keys import KeySet, hash_keys, latest
from threadmill.storage import Location, escape_glob

CommitMetadata = Mapping[str, Any]

# Columns added to upserted rows: a tombstone flag and the table version the upsert was applied to.
CHANGE_METADATA_FIELDS = (
    StructField("_gone", BooleanType()),
    StructField("_version", LongType()),
)
_KEY_HASH_FIELD = StructField("_slot", IntegerType())
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}


@dataclass(frozen=True)
class Commit:
    """The manifest of one table version. ``notes`` holds small metadata committed atomically with the data."""

    version: int = 0
    schema: dict | None = None
    folders: Sequence[str] = ()
    change_folders: Sequence[str] = ()
    notes: CommitMetadata = field(default_factory=dict)


def partition_value(folder: str) -> str:
    return unquote(folder.rpartition("=")[2])


def _list_other_partitions(head: Commit, partition_values: Collection) -> list[str]:
    excluded_values = set(map(str, partition_values))
    return [
        folder
        for folder in head.folders
        if partition_value(folder) not in excluded_values
    ]


class VersionedTable:
    """A table that supports atomic overwrites, appends and partition overwrites.

    cluster_by: sort each file by a hash of these columns, so selective key lookups skip most Parquet pages.
    compact_after: compact small directories once appends leave more than this many in a partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        cluster_by: Sequence[str] = (),
        compact_after: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self.cluster_by = list(cluster_by)
        self.compact_after = compact_after
        self._data = Location(spark, path) / "data"
        self._commits = Location(spark, path) / "commits"
        self._known = Commit()

    def head(self) -> Commit:
        """Return the latest commit, listing the commit files only if the cached commit is missing or stale."""
        if (
            not self._known.version
            or self._commit_file(self._known.version + 1).exists()
        ):
            latest_file = self._commits.last("[0-9]*.json")
            self._known = (
                Commit(**json.loads(latest_file.read_text()))
                if latest_file
                else Commit()
            )
        return self._known

    def exists(self) -> bool:
        return self.head().version > 0

    def columns(self) -> list[str]:
        return self._schema(self.head()).names

    def has_delivered(self, delivery_id: str | None) -> bool:
        """Return whether ``delivery_id`` was the last one committed, as when a micro-batch is replayed."""
        return (
            delivery_id is not None
            and self.head().notes.get("delivery_id") == delivery_id
        )

    def read(self, key_filter: KeySet | None = None) -> DataFrame:
        """Read the current snapshot, optionally restricted to the keys in ``key_filter``."""
        head = self.head()
        return self._scan(head.folders, self._schema(head), key_filter)

    def replace(self, df: DataFrame, notes: CommitMetadata | None = None) -> None:
        self._commit(
            self.head(),
            df,
            notes,
            folders=self._write(self._by_slot(df)),
            change_folders=(),
        )

    def append(
        self,
        df: DataFrame,
        delivery_id: str | None = None,
        notes: CommitMetadata | None = None,
        replacing: Collection = (),
    ) -> None:
        """Append ``df`` and drop the partitions in ``replacing`` in one commit. Replayed batches are skipped."""
        head = self.head()
        if not self.has_delivered(delivery_id):
            df = self._fold(df)
            notes = {
                **(notes or {}),
                **({"delivery_id": delivery_id} if delivery_id else {}),
            }
            self._commit(
                head,
                df,
                notes,
                folders=[*_list_other_partitions(head, replacing), *self._write(df)],
            )
            self._merge_small_folders()

    def replace_partitions(
        self,
        df: DataFrame,
        partition_values: Collection,
        notes: CommitMetadata | None = None,
    ) -> None:
        """Overwrite the partitions present in ``df`` and clear any others listed in ``partition_values``."""
        head, new_folders = self.head(), self._write(df)
        retained_folders = _list_other_partitions(
            head, [*partition_values, *map(partition_value, new_folders)]
        )
        self._commit(head, df, notes, folders=retained_folders + new_folders)

    def compact(self) -> None:
        """Rewrite the table into a single directory to consolidate many small writes."""
        self.replace(self.read())

    def unused_folders(self) -> list[str]:
        """List directories left by superseded or incomplete writes, for the storage retention job to delete."""
        head = self.head()
        active_folders = {
            folder.partition("/")[0] for folder in (*head.folders, *head.change_folders)
        }
        return [
            folder.uri
            for folder in self._data.glob("write=*")
            if folder.name not in active_folders
        ]

    def _schema(self, head: Commit) -> StructType:
        if head.schema is None:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        return StructType.fromJson(head.schema)

    def _scan(
        self,
        folders: Sequence[str],
        schema: StructType,
        key_filter: KeySet | None = None,
    ) -> DataFrame:
        paths = [escape_glob((self._data / folder).uri) for folder in folders]
        df = (
            self.spark.read.schema(StructType([*schema, _KEY_HASH_FIELD]))
            .option("basePath", self._data.uri)
            .parquet(*paths)
        )
        if key_filter and key_filter.keys.columns == self.head().notes.get(
            "clustered_by"
        ):
            df = df.filter(key_filter.may_be_in(_KEY_HASH_FIELD.name))
        return (key_filter.keep(df) if key_filter else df).select(*schema.names)

    def _fold(self, df: DataFrame) -> DataFrame:
        return df

    def _by_slot(self, df: DataFrame) -> DataFrame:
        return (
            df.repartitionByRange(hash_keys(self.cluster_by)) if self.cluster_by else df
        )

    def _write(self, df: DataFrame) -> list[str]:
        folder = self._data / f"write=w{uuid.uuid4().hex}"
        writer = df.write
        if self.cluster_by:
            sorted_df = df.withColumn(
                _KEY_HASH_FIELD.name, hash_keys(self.cluster_by)
            ).sortWithinPartitions(_KEY_HASH_FIELD.name)
            writer = sorted_df.write.options(**_SMALL_PAGE_OPTIONS)
        if self.partition_by is None:
            writer.parquet(folder.uri)
            return [folder.name]
        writer.partitionBy(self.partition_by).parquet(folder.uri)
        return [
            f"{folder.name}/{partition.name}"
            for partition in folder.glob(f"{self.partition_by}=*")
        ]

    def _worth_merging(self, folders: Sequence[str]) -> Sequence[str]:
        """Select directories to compact, starting at the first that is no larger than all newer ones combined.

        Falls back to the last two. This defers rewriting a large directory until as much new data has accumulated.
        """
        sizes = [(self._data / folder).size() for folder in folders]
        start_indexes = (
            index for index, size in enumerate(sizes) if size <= sum(sizes[index + 1 :])
        )
        return folders[next(start_indexes, -2) :]

    def _merge_small_folders(self) -> None:
        head = self.head()
        folders_by_partition = defaultdict(list)
        for folder in head.folders:
            folders_by_partition[folder.partition("/")[2]].append(folder)
        fragmented_groups = (
            group
            for group in folders_by_partition.values()
            if len(group) > self.compact_after
        )
        if folders_to_compact := {
            folder
            for group in fragmented_groups
            for folder in self._worth_merging(group)
        }:
            compacted_df = self._by_slot(
                self._fold(self._scan(sorted(folders_to_compact), self._schema(head)))
            )
            retained_folders = [
                folder for folder in head.folders if folder not in folders_to_compact
            ]
            self._commit(
                head,
                compacted_df,
                None,
                folders=retained_folders + self._write(compacted_df),
            )

    def _commit(
        self,
        head: Commit,
        df: DataFrame,
        notes: CommitMetadata | None,
        **folders: Sequence[str],
    ) -> None:
        clustering_unchanged = (
            head.notes.get("clustered_by", self.cluster_by) == self.cluster_by
        )
        notes = {
            **head.notes,
            **(notes or {}),
            "clustered_by": self.cluster_by if clustering_unchanged else None,
        }
        commit = replace(
            head,
            version=head.version + 1,
            schema=df.schema.jsonValue(),
            notes=notes,
            **folders,
        )
        temp_file = self._commits / f"_draft-{uuid.uuid4().hex}"
        temp_file.write_text(json.dumps(asdict(commit)))
        temp_file.move_to(self._commit_file(commit.version))
        self._known = commit

    def _commit_file(self, version: int) -> Location:
        return self._commits / f"{version:010d}.json"


class KeyedTable(VersionedTable):
    """A merge-on-read table with one row per key, where upsert cost scales with the incoming rows.

    Upserts are stored as change files that override the base data on read. Every ``compact_after`` upserts they
    are compacted together, and merged into the base data only once they reach its size. Keys must not be null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_after: int = 16,
        cluster_by: Sequence[str] | None = None,
    ):
        super().__init__(
            spark, path, cluster_by=cluster_by or keys, compact_after=compact_after
        )
        self.keys = list(keys)

    def read(self, key_filter: KeySet | None = None) -> DataFrame:
        """Read the current snapshot, optionally restricted by ``key_filter`` on a subset of the key columns."""
        if key_filter and not set(key_filter.keys.columns) <= set(self.keys):
            raise ValueError(f"rows can only be looked up by {', '.join(self.keys)}")
        base_df = super().read(key_filter)
        change_folders = self.head().change_folders
        if not change_folders:
            return base_df
        changes_df = self._changes(change_folders, key_filter)
        upserts_df = (
            latest(changes_df, self.keys, ["_version"])
            .filter(~col("_gone"))
            .select(*base_df.columns)
        )
        return upserts_df.unionByName(
            KeySet(changes_df.select(*self.keys)).drop(base_df)
        )

    def upsert(
        self,
        df: DataFrame,
        remove_if: Column | None = None,
        notes: CommitMetadata | None = None,
    ) -> None:
        """Upsert ``df``, which must have one row per key. Rows matching ``remove_if`` delete their key instead."""
        head = self.head()
        is_deleted = lit(False) if remove_if is None else remove_if.eqNullSafe(True)
        if head.schema is None:
            self.replace(df.filter(~is_deleted), notes)
            return
        columns = self.columns()
        changes_df = df.select(
            *columns,
            is_deleted.alias("_gone"),
            lit(head.version).cast("long").alias("_version"),
        )
        self._commit(
            head,
            df.select(*columns),
            notes,
            change_folders=[*head.change_folders, *self._write(changes_df)],
        )
        if len(head.change_folders) + 1 >= self.compact_after:
            self._merge_changes()

    def _by_slot(self, df: DataFrame) -> DataFrame:
        return df.repartitionByRange(hash_keys(self.cluster_by), *self.keys)

    def _changes(
        self, folders: Sequence[str], key_filter: KeySet | None = None
    ) -> DataFrame:
        return self._scan(
            folders,
            StructType([*self._schema(self.head()), *CHANGE_METADATA_FIELDS]),
            key_filter,
        )

    def _merge_changes(self) -> None:
        head = self.head()
        folders_to_compact = self._worth_merging([*head.folders, *head.change_folders])
        if len(folders_to_compact) > len(head.change_folders):
            self.compact()
            return
        compacted_df = self._by_slot(
            latest(self._changes(folders_to_compact), self.keys, ["_version"])
        )
        folders = [
            *head.change_folders[: -len(folders_to_compact)],
            *self._write(compacted_df),
        ]
        self._commit(
            head, compacted_df.select(*self.columns()), None, change_folders=folders
        )


class IncrementalAggregateTable(VersionedTable):
    """Running totals stored as partial aggregates per append, so an update does not need to read existing totals.

    ``aggregate_fn`` combines partial aggregates, preserving their schema. It runs on append, compaction and read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        aggregate_fn: Callable[[DataFrame], DataFrame],
        **table_options,
    ):
        super().__init__(spark, path, **table_options)
        self._fold = aggregate_fn

    def partial_totals(self, key_filter: KeySet | None = None) -> DataFrame:
        return super().read(key_filter)

    def read(self, key_filter: KeySet | None = None) -> DataFrame:
        return self._fold(self.partial_totals(key_filter))
