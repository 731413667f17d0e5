"""A Parquet table with atomic writes.

Appending to or overwriting a plain Parquet folder is not atomic: a failed job can leave partial
output or may already have deleted the old files. Instead, Spark writes each batch to a new folder,
and a small JSON commit file then records which folders make up the table::

    songplays/_commits/0000000002.json
    songplays/batch-<id>/_verdict=accepted/part-*.parquet
    songplays/batch-<id>/_verdict=rejected/part-*.parquet

A table supports one writer at a time and any number of concurrent readers.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playmart.functions.dates import is_on_dates
from playmart.operators.sizing import get_shuffle_partitions
from playmart.schemas import DATE, STRING, TableSpec, build_schema
from playmart.storage.batch import (
    ACCEPTED,
    DAY_COLUMN,
    DELIVERY_COLUMN,
    REJECTED,
    Batch,
    range_partition,
    read_folders,
    write_batch,
)
from playmart.storage.buckets import HOT_KEY_COLUMN, BucketedRows, BucketSpec
from playmart.storage.files import Journal, Location, OwnedFolder

# Replaced files are retained for this many more commits so that in-flight reads can finish.
RETAINED_COMMITS = 10
# Spark's folder name for a null partition value.
_NULL_DAY_PARTITION = "__HIVE_DEFAULT_PARTITION__"

CommitMarkers = Mapping[str, Any]


class MissingTableError(LookupError):
    """The table has not been created, or has been dropped."""


@dataclass
class _Commit:
    """The full state of a table at one version.

    Attributes:
        folders, quarantine: Each folder mapped to its date, or ``None`` if not a date partition.
        unchecked_ids: Adopted folders that may contain IDs greater than or equal to ``next_id``.
        distribution: The serialized ``BucketSpec`` of all folders, if the table is bucketed.
    """

    number: int = 0
    generation: int = 0
    schema: dict[str, Any] | None = None
    folders: dict[str, str | None] = field(default_factory=dict)
    quarantine: dict[str, str | None] = field(default_factory=dict)
    marks: dict[str, Any] = field(default_factory=dict)
    next_id: int = 0
    unchecked_ids: list[str] = field(default_factory=list)
    distribution: dict[str, Any] | None = None

    @property
    def buckets(self) -> BucketSpec | None:
        return self.distribution and BucketSpec(**self.distribution)

    def batch_names(self) -> set[str]:
        return {path.partition("/")[0] for path in [*self.folders, *self.quarantine]}


@dataclass(frozen=True)
class UncommittedBatch:
    """A written batch that is invisible to readers until ``commit`` is called with its markers."""

    batch: Batch
    commit: Callable[[CommitMarkers], None]


class Table:
    """A table and its quarantine of rejected rows.

    The write methods share these options:

    * ``strict``: fail the write instead of quarantining invalid rows.
    * ``marks``: markers committed atomically with the rows, so that a restarted job can detect
      that the write already succeeded.
    * ``gathered``: each input partition already holds only a few dates, so skip the shuffle by date.
    """

    def __init__(self, folder: Location, spec: TableSpec):
        self.spark = folder.spark
        self.spec = spec
        self._folder = folder
        self._journal = Journal(folder / "_commits")
        self._last_use_of_own: dict[OwnedFolder, int] = {}
        self._own_parts: dict[OwnedFolder, list[str]] = {}

    def exists(self) -> bool:
        return self._latest().schema is not None

    def create(self) -> Table:
        """Create an empty table if it does not exist."""
        latest = self._latest()
        if latest.schema is None:
            latest.schema = self.spec.schema.jsonValue()
            self._commit_after(latest)
        return self

    def drop(self) -> None:
        """Drop the table, including its rows and quarantine, if it exists.

        Files written by this instance are deleted. Files from earlier runs are no longer readable
        through the table and are listed by ``unused_folders``.
        """
        latest = self._latest()
        if latest.schema is not None:
            self._commit_after(_Commit(latest.number, latest.generation + 1))

    def read(
        self, days: Collection[date | None] | None = None, *, with_source: bool = False
    ) -> DataFrame:
        """Read the current version. Later commits do not affect the returned DataFrame.

        Args:
            days: Read only these dates, pruning the data for all others.
            with_source: Include the ``file_path`` of each staged row's raw source file.
        """
        commit = self._current()
        schema = StructType.fromJson(commit.schema)
        if with_source:
            schema = build_schema(schema, file_path=STRING)
        if self.spec.by_delivery:
            schema = build_schema(schema, log_date=DATE)
        if days is None:
            return self._read(schema, commit.folders, commit.buckets)
        partition_values = {None, *_day_partition_values(days)}
        folders = [
            path
            for path, day in self._days_of(commit.folders)
            if day in partition_values
        ]
        if self.spec.by_delivery:
            return self._read(schema, folders).filter(is_on_dates("log_date", days))
        df = self._read(build_schema(schema, **{DAY_COLUMN: DATE}), folders)
        # Adopted files lack the day column, so use it only for pruning and let nulls through.
        return df.filter(
            is_on_dates(DAY_COLUMN, {None, *days}) & is_on_dates(self.spec.day_of, days)
        ).drop(DAY_COLUMN)

    def read_buckets(self) -> BucketedRows:
        """Read a bucketed table with its hot keys split out, for a skew-aware join."""
        commit = self._current()
        if not commit.buckets:
            raise ValueError(f"{self.spec.name} is not distributed")
        schema = StructType.fromJson(commit.schema)
        hot_paths = [
            path for path in commit.folders if path.endswith(f"{HOT_KEY_COLUMN}=true")
        ]
        return BucketedRows(
            rows=self._read(schema, commit.folders, commit.buckets),
            balanced=self._read(
                schema, sorted(commit.folders.keys() - hot_paths), commit.buckets
            ),
            hot=self._read(schema, hot_paths),
        )

    def quarantined(self) -> DataFrame:
        """Return rejected rows with their reason, plus the source file and text for raw records."""
        detail_fields = dict.fromkeys(
            ("reason", "column_name", "file_path", "raw_text"), STRING
        )
        commit = self._current()
        schema = build_schema(StructType.fromJson(commit.schema), **detail_fields)
        return self._read(schema, commit.quarantine)

    def days(self) -> list[date]:
        """Return the dates that have their own partition, in ascending order."""
        partition_values = {
            day for _, day in self._days_of(self._current().folders)
        } - {None, _NULL_DAY_PARTITION}
        return sorted(date.fromisoformat(value) for value in partition_values)

    def generation(self) -> int:
        """Return the number of times the table has been dropped."""
        return self._latest().generation

    def mark(self, name: str) -> Any:
        """Return the last committed value of a marker, or ``None`` if it is not set."""
        return self._current().marks.get(name)

    def data_folders(self) -> list[str]:
        """Return the table's plain Parquet data folders, for external tools to read."""
        return self._absolute(self._current().folders)

    def unused_folders(self) -> list[str]:
        """List dropped, replaced or uncommitted batches and date partitions that can be deleted."""
        latest = self._latest()
        active_paths = {*latest.folders, *latest.quarantine}
        active_batches = latest.batch_names()
        unused_paths = {
            name for name in self._folder.names() if name.startswith("batch-")
        } - active_batches
        for pattern in (
            f"batch-*/{DAY_COLUMN}=*",
            f"batch-*/*=*/{{{DAY_COLUMN},{DELIVERY_COLUMN}}}=*",
        ):
            for _, path, _ in (self._folder / pattern).matches():
                relative_path = path[path.rindex("/batch-") + 1 :]
                if (
                    relative_path not in active_paths
                    and relative_path.partition("/")[0] in active_batches
                ):
                    unused_paths.add(relative_path)
        return self._absolute(sorted(unused_paths))

    def adopt(self, paths: Sequence[str]) -> None:
        """Register existing Parquet data in place, creating the table if needed.

        The files are never copied, modified or deleted.
        """
        commit = self._latest()
        if commit.buckets:
            raise ValueError(
                f"{self.spec.name} is distributed; append the rows instead"
            )
        commit.schema = commit.schema or self.spec.schema.jsonValue()
        folders = [Location(self.spark, path).absolute() for path in paths]
        commit.folders.update(dict.fromkeys(folders))
        if self.spec.identity:
            commit.unchecked_ids += folders
        self._commit_after(commit)

    def append(self, rows: DataFrame, **options: Any) -> Batch:
        """Append rows by column name. Any generated IDs are greater than all earlier ones."""
        return self._write(self._current(), rows, **options)

    def draft(self, rows: DataFrame, *, strict: bool = False) -> UncommittedBatch:
        """Write rows like ``append`` but defer the commit, so they can be inspected first."""
        return self._draft(self._current(), rows, strict)

    def insert(self, columns: Sequence[str], rows: DataFrame, **options: Any) -> Batch:
        """Add rows by position to a list of columns; the table's other columns are null."""
        unknown_cols = [name for name in columns if name not in self.spec.value_columns]
        if unknown_cols:
            raise ValueError(f"{self.spec.name} takes no values for {unknown_cols}")
        omitted_cols = [name for name in self.spec.value_columns if name not in columns]
        null_cols = [
            F.lit(None).cast(self.spec.schema[name].dataType).alias(name)
            for name in omitted_cols
        ]
        return self.append(rows.toDF(*columns).select("*", *null_cols), **options)

    def replace(self, rows: DataFrame, **options: Any) -> Batch:
        """Create or overwrite the table with ``rows``, which may be derived from the table itself."""
        commit = self._latest()
        commit.schema, commit.folders = self.spec.schema.jsonValue(), {}
        return self._write(commit, rows, **options)

    def replace_days(
        self, days: Collection[date | None], rows: DataFrame, **options: Any
    ) -> Batch:
        """Delete the stored and quarantined rows for ``days`` and append ``rows`` in one commit."""
        return self._write(self._without_days(days), rows, **options)

    def drop_days(self, days: Collection[date | None]) -> None:
        """Drop only the given date partitions. Their files are cleaned up as in ``drop``."""
        before = self._current()
        after = self._without_days(days)
        self._commit_after(after)
        dropped_paths = {*before.folders, *before.quarantine} - {
            *after.folders,
            *after.quarantine,
        }
        for folder, partitions in self._own_parts.items():
            for partition in partitions:
                if f"{folder.name}/{partition}" in dropped_paths:
                    folder.remove(partition)

    def _without_days(self, days: Collection[date | None]) -> _Commit:
        commit = self._current()
        days_to_drop = _day_partition_values(days)
        has_unpartitioned_data = any(
            day is None for _, day in self._days_of(commit.folders)
        )
        if not self.spec.folder_per_day or commit.buckets or has_unpartitioned_data:
            raise ValueError(
                f"{self.spec.name} does not keep each day in a folder of its own"
            )
        for folders in (commit.folders, commit.quarantine):
            for path, day in self._days_of(folders):
                if day in days_to_drop:
                    del folders[path]
        return commit

    def _days_of(
        self, folders: Mapping[str, str | None]
    ) -> list[tuple[str, str | None]]:
        """Pair each folder with its partition date, if any (delivery or event date, per the spec)."""
        fallback_day = _NULL_DAY_PARTITION if self.spec.by_delivery else None
        return [
            (
                path,
                (
                    day
                    if (f"/{DELIVERY_COLUMN}=" in path) == self.spec.by_delivery
                    else fallback_day
                ),
            )
            for path, day in folders.items()
        ]

    def readmit(self, rows: DataFrame, **options: Any) -> Batch:
        """Clear the quarantine and append ``rows``, its corrected records, in one commit."""
        commit = self._current()
        commit.quarantine = {}
        return self._write(commit, rows, **options)

    def compact(self) -> Batch:
        """Compact the small batches left by frequent appends into one batch of evenly sized files.

        A table with a sort key is sorted across files to improve data skipping.
        """
        df = self.read(with_source=self.spec.takes_records)
        sort_key = self.spec.sort_key
        return self.replace(
            range_partition(df, sort_key) if sort_key else df.hint("rebalance")
        )

    def distribute(self, key: str, buckets: int | None = None) -> Batch:
        """Rewrite the table bucketed by ``key``. Later writes keep this layout until it is dropped.

        Tables that will be joined need the same number of ``buckets``, which defaults to the
        session's shuffle partition count. Bucketing replaces date partitioning, so date-range
        reads rely on Parquet statistics for data skipping instead.
        """
        commit = self._current()
        df = self.read(with_source=self.spec.takes_records)
        bucket_spec = BucketSpec(
            key,
            self.spec.sort_key or key,
            buckets or get_shuffle_partitions(self.spark),
        )
        commit.folders, commit.distribution = {}, asdict(bucket_spec)
        return self._write(commit, df)

    def _write(
        self,
        commit: _Commit,
        rows: DataFrame,
        *,
        strict: bool = False,
        marks: CommitMarkers | None = None,
        gathered: bool = False,
    ) -> Batch:
        uncommitted = self._draft(commit, rows, strict, gathered)
        uncommitted.commit(marks or {})
        return uncommitted.batch

    def _draft(
        self, commit: _Commit, rows: DataFrame, strict: bool, gathered: bool = False
    ) -> UncommittedBatch:
        if commit.schema != self.spec.schema.jsonValue():
            raise ValueError(
                f"{self.spec.name} was created with other columns; drop it first"
            )
        if commit.unchecked_ids:
            adopted_df = self._read(self.spec.schema, commit.unchecked_ids)
            commit.next_id, commit.unchecked_ids = (
                self._id_after(adopted_df, commit.next_id),
                [],
            )
        folder = OwnedFolder(self._folder, "batch")
        self._last_use_of_own[folder] = commit.number
        batch = write_batch(
            rows, self.spec, folder, commit.next_id, strict, commit.buckets, gathered
        )
        self._own_parts[folder] = [
            path for partitions in batch.parts.values() for path in partitions
        ]
        commit.folders.update(batch.folders(ACCEPTED))
        commit.quarantine.update(batch.folders(REJECTED))
        if self.spec.identity:
            commit.next_id = self._id_after(batch.rows(), commit.next_id)

        def commit_batch(marks: CommitMarkers) -> None:
            commit.marks.update(marks)
            self._commit_after(commit)

        return UncommittedBatch(batch, commit_batch)

    def _commit_after(self, commit: _Commit) -> None:
        """Commit the updated state as the next version. Fails if another writer committed first."""
        commit.number += 1
        self._journal.write(commit.number, asdict(commit))
        active_batches = commit.batch_names()
        retained_commits = 0 if commit.schema is None else RETAINED_COMMITS
        for folder, last_used_version in list(self._last_use_of_own.items()):
            if folder.name in active_batches:
                self._last_use_of_own[folder] = commit.number
            elif commit.number - last_used_version > retained_commits:
                folder.remove()
                del self._last_use_of_own[folder]
                self._own_parts.pop(folder, None)

    def _id_after(self, rows: DataFrame, lower_bound: int) -> int:
        max_id = rows.agg(F.max(self.spec.identity)).first()[0]
        return lower_bound if max_id is None else max(lower_bound, max_id + 1)

    def _latest(self) -> _Commit:
        version = self._journal.last_number()
        return _Commit(**self._journal.read(version)) if version else _Commit()

    def _current(self) -> _Commit:
        latest = self._latest()
        if latest.schema is None:
            raise MissingTableError(f"there is no table at {self._folder.uri}")
        return latest

    def _absolute(self, paths: Collection[str]) -> list[str]:
        return [
            f"{self._folder.uri}/{p}" if p.startswith("batch-") else p for p in paths
        ]

    def _read(
        self,
        schema: StructType,
        paths: Collection[str],
        buckets: BucketSpec | None = None,
    ) -> DataFrame:
        if buckets and paths:
            return buckets.read_parts(self._folder, paths, schema)
        return read_folders(self.spark, schema, self._absolute(paths))


def _day_partition_values(days: Collection[date | None]) -> set[str]:
    return {_NULL_DAY_PARTITION if day is None else day.isoformat() for day in days}
