"""Parquet tables with atomic writes.

Spark's overwrite mode deletes before it writes, and its append mode exposes partial output after a crash. Here
every write goes to a new numbered folder, which is committed only once Spark writes its ``_SUCCESS`` marker:

    fact_daily_price/commit=00000001-append-2026-02-17/date=2026-02-13/part-....parquet

Committed files are immutable, so an interrupted write loses no data and a DataFrame read before a write remains
a consistent snapshot. Reads list only the folders they need. Each table supports one writer at a time.
"""

import re
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from closebell.functions.dates import is_in_dates
from closebell.schemas import DATE, STRING, struct
from closebell.sources.filesystem import (
    ensure_folder,
    exists,
    find,
    hadoop_path,
    glob_any_of,
)
from closebell.sources.tables import create_empty_df

Partition = date | int

_APPEND = "append"
_REPLACE = "replace"
_PATCH = "patch"


@dataclass(frozen=True)
class Commit:
    """A single write to a table. The label identifies the run that produced it."""

    number: int
    kind: str
    label: str

    @classmethod
    def from_folder(cls, folder: str) -> "Commit":
        number, kind, *label_parts = folder.removeprefix("commit=").split("-")
        return cls(int(number), kind, "-".join(label_parts))

    @property
    def name(self) -> str:
        return "-".join(filter(None, (f"{self.number:08d}", self.kind, self.label)))


@dataclass(frozen=True)
class WriteResult:
    """The number of rows written and a function that reads them back."""

    count: int
    read: Callable[[], DataFrame]


@dataclass(frozen=True)
class Partitioning:
    """A table's partition column (dates or bucket numbers) and the expression that derives it.

    ``span`` converts a partition range into a predicate on the source columns, for data skipping in an unpartitioned
    seed. ``one_per_write`` means each write targets a single partition, so no shuffle is needed.
    """

    column: str
    value: Column
    span: Callable[[date, date], Column] | None = None
    one_per_write: bool = False
    kind: DataType = DATE

    def within(self, partitions: Collection[Partition]) -> Column:
        predicate = self._is_among(partitions)
        return (
            predicate & self.span(min(partitions), max(partitions))
            if partitions and self.span
            else predicate
        )

    def outside(self, partitions: Collection[Partition]) -> Column:
        return F.isnull(self.column) | ~self._is_among(partitions)

    def of_folder(self, name: str) -> Partition | None:
        value = name.partition("=")[2]
        return (
            (date.fromisoformat if self.kind == DATE else int)(value)
            if value[0].isdigit()
            else None
        )

    def as_arranged(self) -> "Partitioning":
        """Return a copy that skips the shuffle, for rows that already have the partition column and are ordered by it."""
        return replace(self, value=F.col(self.column), one_per_write=True)

    def _is_among(self, partitions: Collection[Partition]) -> Column:
        return (
            is_in_dates(self.column, partitions)
            if self.kind == DATE
            else F.col(self.column).isin(list(partitions))
        )


@dataclass(frozen=True)
class CommitFolder:
    """The files that one commit wrote to one partition, or to an unpartitioned table."""

    commit: Commit
    partition: Partition | None
    path: str


@dataclass(frozen=True, eq=False)
class Table:
    """A table stored under ``path``, optionally initialized from the read-only Parquet dataset ``seed``.

    Writes may include audit columns outside ``schema``. These are visible via ``WriteResult.read`` but not table reads.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partitioning: Partitioning | None = None
    seed: str | None = None

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partitions."""
        predicate = (
            F.lit(True) if partitions is None else self.partitioning.within(partitions)
        )
        return self._with_seed(self.folders(partitions), predicate)

    def read_except(self, partitions: Collection[Partition]) -> DataFrame:
        """Read the current snapshot, excluding the given partitions."""
        folders = [
            folder for folder in self.folders() if folder.partition not in partitions
        ]
        return self._with_seed(folders, self.partitioning.outside(partitions))

    def read_after(self, version: int) -> DataFrame:
        """Read the current rows committed after ``version``, for incremental consumers."""
        return self._scan(folder.path for folder in self.folders(after=version))

    def read_commits(self, commits: Iterable[Commit]) -> DataFrame:
        """Read the rows written by the given commits, even if they have since been overwritten."""
        return self._scan(map(self.path_of, commits))

    def read_labelled(self, *labels: str) -> DataFrame:
        return self.read_commits(
            commit for commit in self.commits() if commit.label in labels
        )

    def read_seed(self, partitions: Collection[Partition]) -> DataFrame:
        """Read the seed rows for the given partitions. The result is empty after a full table overwrite."""
        return self._seed_rows(
            self.partitioning.within([] if self.replaced_at() else partitions)
        )

    def append(self, rows: DataFrame, label: str = "") -> WriteResult:
        """Append ``rows`` to the table. Empty input creates no commit."""
        return self._commit(rows, _APPEND, label)

    def replace(self, rows: DataFrame, label: str = "") -> WriteResult:
        """Overwrite the whole table with ``rows``, which may be derived from the table itself."""
        return self._commit(rows, _REPLACE, label)

    def replace_partitions(
        self, rows: DataFrame, label: str = "", also: Collection[Partition] = ()
    ) -> WriteResult:
        """Overwrite only the partitions present in ``rows`` or listed in ``also``, clearing any that get no rows."""
        if self.partitioning is None:
            raise ValueError(f"{self.path} has no partitions")
        return self._commit(rows, _PATCH, label, also)

    def commits(self) -> list[Commit]:
        """Return all completed commits, oldest first."""
        return self._finished("*")

    def appends(self, after: int = 0) -> list[Commit]:
        """Return the completed append commits newer than version ``after``."""
        names = [
            attempt.name
            for attempt in self._attempts()
            if attempt.kind == _APPEND and attempt.number > after
        ]
        return self._finished(glob_any_of(names)) if names else []

    def version(self) -> int:
        """Return the number of the latest completed commit, or 0 if there is none."""
        return self._last_finished(self._attempts())

    def replaced_at(self) -> int:
        """Return the commit number of the latest full table overwrite, or 0 if there is none."""
        return self._last_finished(self._attempts(), _REPLACE)

    def labels(self) -> set[str]:
        return {commit.label for commit in self.commits() if commit.label}

    def folders(
        self, partitions: Collection[Partition] | None = None, after: int = 0
    ) -> list[CommitFolder]:
        """List the current snapshot's folders, optionally limited to ``partitions`` or commits newer than ``after``."""
        attempts = self._attempts()
        # Pin the version first so that a write completing concurrently is never partially visible.
        min_version = max(self._last_finished(attempts, _REPLACE), after + 1)
        max_version = self._last_finished(attempts)
        folders = self._folders_of(
            [
                attempt
                for attempt in attempts
                if min_version <= attempt.number <= max_version
            ],
            partitions,
        )
        completed = (
            set(self._finished(glob_any_of({folder.commit.name for folder in folders})))
            if folders
            else set()
        )
        folders = [folder for folder in folders if folder.commit in completed]
        patch_versions = {
            folder.partition: folder.commit.number
            for folder in folders
            if folder.commit.kind == _PATCH
        }
        return [
            folder
            for folder in folders
            if folder.commit.number >= patch_versions.get(folder.partition, 0)
        ]

    def superseded_folders(self) -> list[str]:
        """List folders superseded by later commits, including incomplete writes. Cleanup is left to the operator."""
        commits, version = self.commits(), self.version()
        incomplete = {
            attempt for attempt in self._attempts() if attempt.number < version
        } - set(commits)
        overwritten = set(self._folders_of(commits)) - set(self.folders())
        return sorted(
            [*map(self.path_of, incomplete), *(folder.path for folder in overwritten)]
        )

    def path_of(self, commit: Commit) -> str:
        return f"{self.path}/commit={commit.name}"

    def _attempts(self) -> list[Commit]:
        return [
            Commit.from_folder(folder)
            for (folder,) in find(self.spark, self.path, "commit=*")
        ]

    def _finished(self, name_glob: str) -> list[Commit]:
        return [
            Commit.from_folder(folder)
            for folder, _ in find(self.spark, self.path, f"commit={name_glob}/_SUCCESS")
        ]

    def _last_finished(self, attempts: list[Commit], kind: str | None = None) -> int:
        """Return the latest completed commit number, optionally of one ``kind``, without checking earlier attempts."""
        candidates = (
            attempt for attempt in reversed(attempts) if kind in (None, attempt.kind)
        )
        return next(
            (
                attempt.number
                for attempt in candidates
                if exists(self.spark, f"{self.path_of(attempt)}/_SUCCESS")
            ),
            0,
        )

    def _folders_of(
        self, commits: list[Commit], partitions: Collection[Partition] | None = None
    ) -> list[CommitFolder]:
        if not self.partitioning:
            return [
                CommitFolder(commit, None, self.path_of(commit)) for commit in commits
            ]
        if not commits or (partitions is not None and not partitions):
            return []
        partition_glob = "*" if partitions is None else glob_any_of(partitions)
        pattern = f"commit={glob_any_of([commit.name for commit in commits])}/{self.partitioning.column}={partition_glob}"
        return [
            CommitFolder(
                Commit.from_folder(parent),
                self.partitioning.of_folder(name),
                f"{self.path}/{parent}/{name}",
            )
            for parent, name in find(self.spark, self.path, pattern)
        ]

    def _with_seed(self, folders: list[CommitFolder], predicate: Column) -> DataFrame:
        rows = self._scan(folder.path for folder in folders)
        if not self.seed or self.replaced_at():
            return rows
        if patched_partitions := {
            folder.partition for folder in folders if folder.commit.kind == _PATCH
        }:
            predicate &= self.partitioning.outside(patched_partitions)
        return rows.union(self._seed_rows(predicate))

    def _seed_rows(self, predicate: Column) -> DataFrame:
        if not self.seed or not exists(self.spark, self.seed):
            return create_empty_df(self.spark, self.schema)
        rows = self.spark.read.schema(self.schema).parquet(self.seed)
        return self._with_partition(rows).filter(predicate).select(*self.schema.names)

    def _scan(
        self, paths: Iterable[str], schema: StructType | None = None
    ) -> DataFrame:
        paths, schema = list(paths), schema or self.schema
        if not paths:
            return create_empty_df(self.spark, schema)
        partition_fields = (
            {self.partitioning.column: self.partitioning.kind}
            if self.partitioning
            else {}
        )
        reader = self.spark.read.schema(
            struct(schema, commit=STRING, **partition_fields)
        ).option("basePath", self.path)
        return reader.parquet(*paths).select(*schema.names)

    def _commit(
        self, rows: DataFrame, kind: str, label: str, also: Collection[Partition] = ()
    ) -> WriteResult:
        self._check(rows, label)
        attempts = self._attempts()
        path = self.path_of(
            Commit(attempts[-1].number + 1 if attempts else 1, kind, label)
        )
        for partition in also:
            ensure_folder(self.spark, f"{path}/{self.partitioning.column}={partition}")
        row_count = self._write(rows, path)
        if row_count == 0 and kind != _REPLACE and not also:
            filesystem, commit_path = hadoop_path(self.spark, path)
            filesystem.delete(commit_path, True)
        return WriteResult(
            row_count, lambda: self._scan([path] if row_count else [], rows.schema)
        )

    def _check(self, rows: DataFrame, label: str) -> None:
        missing = {
            (field.name, field.dataType.simpleString()) for field in self.schema
        } - set(rows.dtypes)
        if missing:
            raise ValueError(f"Rows for {self.path} lack the columns {sorted(missing)}")
        if not re.fullmatch(r"[\w.-]*", label):
            raise ValueError(f"The label {label!r} cannot be part of a folder name")

    def _write(self, rows: DataFrame, folder: str) -> int:
        observation = Observation()
        partition_columns = [self.partitioning.column] if self.partitioning else []
        rows = self._with_partition(rows)
        if partition_columns and not self.partitioning.one_per_write:
            # Rebalancing coalesces small partitions into one task and splits large ones across tasks.
            rows = rows.hint("rebalance", *partition_columns)
        writer = (
            rows.observe(observation, F.count("*").alias("rows"))
            .write.partitionBy(*partition_columns)
            .mode("append")
        )
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(folder)
        return observation.get["rows"]

    def _with_partition(self, rows: DataFrame) -> DataFrame:
        if self.partitioning is None:
            return rows
        return rows.withColumn(self.partitioning.column, self.partitioning.value)
