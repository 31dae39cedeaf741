"""Versioned Parquet tables with atomic commits, so an interrupted job cannot corrupt them.

Each write goes to a new directory and is then committed by a small version file that lists the table's
current directories. Readers therefore see a consistent snapshot, earlier versions stay readable for
auditing, and nothing is ever overwritten or deleted. Each table supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from wardflow.operators.joins import lookup_join, prefilter_by_keys
from wardflow.operators.ordering import first_per_group
from wardflow.session import materialize
from wardflow.sources.files import Folder
from wardflow.sources.names import (
    HIVE_DEFAULT_PARTITION,
    register_external_table,
    register_partition_view,
)

CommitMetadata = Mapping[str, object]
PartitionSpec = Mapping[str, int | bool | date | None]

# Streaming jobs compact a partition once it has more than this many writes.
MAX_WRITES = 32


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot. ``marks`` holds commit metadata recording which runs or batches it includes."""

    number: int
    schema: dict
    folders: list[str]
    marks: dict[str, object]


class Table:
    """A versioned Parquet table under ``path``, optionally partitioned by ``partition_by``."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = tuple(partition_by)
        self._data = Folder(spark, f"{self.path}/data")
        self._versions = Folder(spark, f"{self.path}/versions")

    def version_numbers(self) -> list[int]:
        return [int(name.removesuffix(".json")) for name in self._versions.names()]

    def exists(self) -> bool:
        return bool(self.version_numbers())

    def version(self, number: int | None = None) -> TableVersion:
        """Return the given version, or the current one by default. Version 0 is the table before its first commit."""
        if number is None:
            number = max(self.version_numbers(), default=0)
        if number == 0:
            return TableVersion(0, {}, [], {})
        return TableVersion(
            **json.loads(self._versions.read_text(f"{number:010d}.json"))
        )

    def read(
        self,
        version: int | None = None,
        partitions: Iterable[PartitionSpec] | None = None,
    ) -> DataFrame:
        """Read a version, optionally pruned to ``partitions``. Pruned directories are never listed.

        The result is a snapshot and is unaffected by later commits.
        """
        snapshot = self.version(version)
        return self._read_folders(
            snapshot,
            (
                snapshot.folders
                if partitions is None
                else _filter_partition_dirs(snapshot.folders, partitions)
            ),
        )

    def read_last_change(self) -> tuple[DataFrame, DataFrame]:
        """Return the rows added and the rows removed by the latest commit."""
        current = self.version()
        previous = self.version(max(current.number - 1, 0))
        added_dirs = set(current.folders) - set(previous.folders)
        removed_dirs = set(previous.folders) - set(current.folders)
        return self._read_folders(current, added_dirs), self._read_folders(
            current, removed_dirs
        )

    def _read_folders(
        self, snapshot: TableVersion, folders: Iterable[str], *extra_columns: str
    ) -> DataFrame:
        if snapshot.number == 0:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        schema = StructType.fromJson(snapshot.schema)
        reader = self.spark.read.schema(schema).option("basePath", self._data.path)
        df = reader.parquet(
            *[f"{self._data.path}/{folder}" for folder in sorted(folders)]
        )
        return df.select(*schema.names, *extra_columns)

    def replace(
        self, df: DataFrame, metadata: CommitMetadata | None = None
    ) -> DataFrame:
        """Replace the table's contents with ``df`` and return the result read back from storage."""
        self.commit(self.draft(df), metadata or {})
        return self.read()

    def append(
        self,
        df: DataFrame,
        metadata: CommitMetadata | None = None,
        replacing: Iterable[PartitionSpec] = (),
    ) -> None:
        """Append ``df``, dropping the partitions in ``replacing`` in the same commit."""
        current = self.version()
        self._swap(
            current, _filter_partition_dirs(current.folders, replacing), df, metadata
        )

    def replace_keys(self, keys_df: DataFrame, df: DataFrame) -> None:
        """Delete the rows matching ``keys_df`` and append ``df``. Only writes containing a match are rewritten."""
        current, stale_dirs = self.version(), []
        if current.folders:
            matched_df = prefilter_by_keys(
                self._read_folders(current, current.folders, "write"),
                keys_df,
                keys_df.columns,
                keys_df.count(),
            )
            stale_dirs = _filter_partition_dirs(
                current.folders,
                [
                    row.asDict()
                    for row in matched_df.select("write").distinct().collect()
                ],
            )
            df = df.unionByName(
                lookup_join(
                    self._read_folders(current, stale_dirs),
                    keys_df,
                    keys_df.columns,
                    "left_anti",
                )
            )
        self._swap(current, stale_dirs, df)

    def compact(
        self,
        max_writes: int = 1,
        reduce_fn: Callable[[DataFrame, bool], DataFrame] | None = None,
    ) -> None:
        """Merge the small, recent writes of each partition with more than ``max_writes``, preserving rows and metadata.

        Older writes that are larger than all later ones combined are skipped, so each row is rewritten O(log n) times.
        ``reduce_fn`` may drop rows during compaction; its second argument says whether it received the whole table.
        """
        current = self.version()
        dirs_by_partition = defaultdict(list)
        dirs_to_compact = []
        for folder in current.folders:
            dirs_by_partition[folder.partition("/")[2]].append(folder)
        for dirs_oldest_first in dirs_by_partition.values():
            if len(dirs_oldest_first) > max_writes:
                sizes = [self._data.size(folder) for folder in dirs_oldest_first]
                candidate_indices = [
                    index
                    for index, size in enumerate(sizes)
                    if size <= sum(sizes[index + 1 :])
                ]
                dirs_to_compact += dirs_oldest_first[
                    min(candidate_indices, default=-2) :
                ]
        if dirs_to_compact:
            df = self._read_folders(current, dirs_to_compact)
            df = (
                reduce_fn(df, len(dirs_to_compact) == len(current.folders))
                if reduce_fn
                else df
            )
            self._swap(current, dirs_to_compact, df.hint("rebalance"))

    def unused_folders(self, keep_versions: int) -> list[str]:
        """List the directories not referenced by the last ``keep_versions`` versions, including uncommitted writes.

        Intended for a retention job, which must not run concurrently with a writer.
        """
        if keep_versions < 1:
            raise ValueError("the current version must be kept")
        dirs_per_version = [
            self.version(number).folders for number in self.version_numbers()
        ]
        unused_dirs = (
            set()
            .union(*dirs_per_version[:-keep_versions])
            .difference(*dirs_per_version[-keep_versions:])
        )
        unused_dirs |= set(self._data.names()) - {
            folder.partition("/")[0]
            for folders in dirs_per_version
            for folder in folders
        }
        return sorted(f"{self._data.path}/{folder}" for folder in unused_dirs)

    def draft(self, df: DataFrame) -> TableVersion:
        """Stage ``df`` in a new directory that stays invisible to readers until :meth:`commit` is called."""
        write_dir = f"write=w{uuid.uuid4().hex}"
        # Rebalance so that tasks do not each write a small file to every partition. Large partitions are split.
        clustered_df = (
            df.hint("rebalance", *self.partition_by) if self.partition_by else df
        )
        base_version = self.version().number
        clustered_df.write.partitionBy(*self.partition_by).parquet(
            f"{self._data.path}/{write_dir}"
        )
        return TableVersion(
            base_version,
            df.schema.jsonValue(),
            self._data.nested_names(write_dir, len(self.partition_by)),
            {},
        )

    def commit(self, snapshot: TableVersion, metadata: CommitMetadata) -> None:
        """Commit the directories of a staged write, or of the current version, as the next version."""
        version = TableVersion(
            snapshot.number + 1, snapshot.schema, snapshot.folders, dict(metadata)
        )
        self._versions.publish_text(
            f"{version.number:010d}.json", json.dumps(asdict(version))
        )

    def _swap(
        self,
        current: TableVersion,
        removed_dirs: Iterable[str],
        df: DataFrame,
        metadata: CommitMetadata | None = None,
    ) -> None:
        partition_layouts = {
            tuple(segment.partition("=")[0] for segment in folder.split("/")[1:])
            for folder in current.folders
        }
        if partition_layouts - {self.partition_by}:
            raise ValueError(
                f"the table at {self.path} is divided by other columns and must be rebuilt first"
            )
        staged, removed_dirs = self.draft(df), set(removed_dirs)
        folders = [
            folder for folder in current.folders if folder not in removed_dirs
        ] + staged.folders
        self.commit(
            TableVersion(current.number, staged.schema, folders, {}),
            {**current.marks, **(metadata or {})},
        )

    def register(self, name: str, columns: Sequence[str] | None = None) -> None:
        """Register the current version, or selected ``columns``, in the catalog as ``name``. Call again to refresh.

        An unpartitioned, single-directory table with no column selection becomes an external table; others become views.
        """
        snapshot = self.version()
        schema = StructType.fromJson(snapshot.schema)
        if not columns and not self.partition_by and len(snapshot.folders) == 1:
            register_external_table(
                self.spark, name, f"{self._data.path}/{snapshot.folders[0]}", schema
            )
            return
        partitions = defaultdict(list)
        for folder in snapshot.folders:
            write_dir, _, partition = folder.partition("/")
            partitions[f"{self._data.path}/{write_dir}"].append(partition)
        view_schema = StructType([schema[column] for column in columns or schema.names])
        register_partition_view(
            self.spark, name, partitions, self.partition_by, view_schema
        )


def _filter_partition_dirs(
    folders: Sequence[str], partitions: Iterable[PartitionSpec]
) -> list[str]:
    """Return the directories that match any of ``partitions``. All partition specs must use the same columns."""
    partitions = list(partitions)
    prefixes = tuple(
        f"{column}=" for partition in partitions[:1] for column in partition
    )
    target_partitions = {
        frozenset(_partition_dir_name(*item) for item in partition.items())
        for partition in partitions
    }

    def parse_partition(folder: str) -> frozenset[str]:
        return frozenset(
            segment for segment in folder.split("/") if segment.startswith(prefixes)
        )

    return [
        folder for folder in folders if parse_partition(folder) in target_partitions
    ]


def _partition_dir_name(column: str, value: int | bool | date | None) -> str:
    return f"{column}={HIVE_DEFAULT_PARTITION if value is None else str(value).lower()}"


def publish_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Create or replace the table at ``path`` and return its contents read back from storage."""
    return Table(df.sparkSession, path, partition_by).replace(df)


def append_batch_if_absent(
    log_table: Table,
    batch_df: DataFrame,
    batch_id: int,
    max_writes: int = MAX_WRITES,
    metadata: CommitMetadata | None = None,
) -> DataFrame:
    """Append a micro-batch to ``log_table`` unless already committed, and return it materialized for reuse.

    Start joins from ``log_table.read()``: the batch belongs to the stream's own session, where adaptive
    query execution, and therefore skew join handling, is disabled.
    """
    materialized_df = materialize(batch_df)
    if log_table.version().marks.get("batch") != batch_id:
        log_table.append(materialized_df, {**(metadata or {}), "batch": batch_id})
        log_table.compact(max_writes)
    return materialized_df


class KeyedTable:
    """A merge-on-read table with one row per key, maintained by streaming upserts.

    An upsert appends only the changed rows, so its cost scales with the batch rather than the table. Reads
    return the latest row per key. Small, recent writes are compacted once the table has more than ``fold_after`` writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        fold_after: int = MAX_WRITES,
    ):
        self.keys = tuple(keys)
        self.changes = Table(spark, path)
        self._fold_after = fold_after

    def upsert(self, df: DataFrame, delete: Column | None = None) -> None:
        """Upsert ``df`` by key, deleting the keys for which ``delete`` is true. This operation is idempotent."""
        change_version = lit(self.changes.version().number + 1)
        is_deleted = lit(False) if delete is None else delete
        self.changes.append(
            df.withColumns({"_change": change_version, "_deleted": is_deleted})
        )
        self.changes.compact(self._fold_after, self._newest)

    def read(self) -> DataFrame:
        return self._newest(self.changes.read(), is_whole=True).drop(
            "_change", "_deleted"
        )

    def _newest(self, changes_df: DataFrame, is_whole: bool) -> DataFrame:
        """Return the latest change per key. Keep tombstones unless ``is_whole``, as older writes may still hold the key."""
        latest_df = first_per_group(changes_df, self.keys, [desc("_change")])
        return latest_df.filter("_deleted IS NOT TRUE") if is_whole else latest_df
