"""Parquet tables that jobs overwrite or update atomically.

Every write goes to its own numbered folder, and readers see only complete folders.
This module never deletes superseded folders, since a reader may still be scanning them.
"""

import math
import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.types import StructType

from corater.sources.folders import (
    children,
    iter_complete_partitions,
    is_complete,
    replace_folder,
)

MergeFunction = Callable[[DataFrame], DataFrame]


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write a new table version and return a scan of it. Readers see the previous version until the write succeeds."""
    spark = df.sparkSession
    version = next(iter_complete_partitions(spark, path, "version"), 0) + 1
    return write_table(df, f"{path}/version={version}")


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest successfully published version of the table."""
    version = next(iter_complete_partitions(spark, path, "version"), None)
    if version is None:
        raise FileNotFoundError(f"Nothing has been published at {path}.")
    return spark.read.parquet(f"{path}/version={version}")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite an unversioned Parquet folder and return a scan of it."""
    replace_folder(df, path, "parquet")
    return df.sparkSession.read.schema(df.schema).parquet(path)


class LogTable:
    """A log-structured table updated through numbered commits, each of which is atomic and idempotent.

    A commit writes only its own rows, so its cost scales with the batch rather than the table. `merge_fn` merges rows
    from multiple commits, each tagged with its `commit_no`. When a read would scan more than `max_folders` folders,
    the table is compacted into a snapshot, so a read covers one snapshot and the commits after it.
    Without a `merge_fn`, the table is append-only and rows are never rewritten. Files are sorted by `sort_by`, which
    enables data skipping for filters on that column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge_fn: MergeFunction | None = None,
        max_folders: int = 16,
        sort_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.max_folders = max_folders
        self._schema = StructType.fromDDL(f"{schema}, commit_no bigint")
        self._fold = merge_fn
        self._sort_by = sort_by

    def has(self, commit_no: int) -> bool:
        """Return whether the given commit is complete."""
        return is_complete(self.spark, f"{self.path}/commit={commit_no}")

    def next_number(self, default: int = 0) -> int:
        """Return the number after the last complete commit, or `default` if there is none."""
        return (
            next(iter_complete_partitions(self.spark, self.path, "commit"), default - 1)
            + 1
        )

    def commit(self, commit_no: int, df: DataFrame) -> None:
        """Commit the table's columns from `df`, unless `commit_no` is already committed. Numbers must increase."""
        if self.has(commit_no):
            return
        if commit_no < self.next_number(default=commit_no):
            raise ValueError(
                f"Commit {commit_no} cannot follow the higher ones of {self.path}."
            )
        self._write(df, f"commit={commit_no}", commit_no)
        if self._fold and len(folders := self._runs()) > self.max_folders:
            # Rebalance so that compaction reduces the number of small files.
            snapshot = self._fold(self._scan(folders)).hint(
                "rebalance", *filter(None, [self._sort_by])
            )
            self._write(
                snapshot, f"commits={self._first_number()}..{commit_no}", commit_no
            )

    def added_since(self, commit_no: int) -> DataFrame:
        """Return the unmerged rows written by `commit_no` and all later commits."""
        return self._scan(self._commits(commit_no, math.inf)).drop("commit_no")

    def read(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read the current table, or its state prior to commit `before`.

        `matching` holds key values to filter by with a semi join. `where` is pushed down to the Parquet scan. Both
        apply before the merge, so if `where` matches a row, it must also match every row that supersedes it.
        """
        df = self._scan(self._runs(before))
        if where is not None:
            df = df.filter(where)
        if matching is not None:
            df = df.join(matching, matching.columns, "left_semi")
        return (self._fold(df) if self._fold else df).select(*self._schema.names[:-1])

    def _runs(self, before: int | None = None) -> list[str]:
        """Return the folders of the latest complete snapshot prior to `before` and of the commits in between."""
        before = math.inf if before is None else before
        prefix = f"commits={self._first_number()}.."
        for last_commit in self._numbers(re.escape(prefix) + r"(-?\d+)"):
            if last_commit < before and is_complete(
                self.spark, snapshot := f"{self.path}/{prefix}{last_commit}"
            ):
                return [*self._commits(last_commit + 1, before), snapshot]
        return self._commits(-math.inf, before)

    def _commits(self, since: float, before: float) -> list[str]:
        commit_numbers = (
            commit_no
            for commit_no in self._numbers(r"commit=(-?\d+)")
            if since <= commit_no < before
        )
        return [
            f"{self.path}/commit={commit_no}"
            for commit_no in commit_numbers
            if self.has(commit_no)
        ]

    def _first_number(self) -> int:
        return min(self._numbers(r"commits?=(-?\d+)(?:\.\.-?\d+)?"), default=0)

    def _numbers(self, pattern: str) -> list[int]:
        matches = (
            re.fullmatch(pattern, name) for name in children(self.spark, self.path)
        )
        return sorted((int(match[1]) for match in matches if match), reverse=True)

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self._schema).limit(0)
        return self.spark.read.schema(self._schema).parquet(*folders)

    def _write(self, df: DataFrame, folder_name: str, commit_no: int) -> None:
        with_commit_no = df.withColumn("commit_no", lit(commit_no))
        typed = with_commit_no.select(
            *(col(field.name).cast(field.dataType) for field in self._schema)
        )
        output = typed.sortWithinPartitions(self._sort_by) if self._sort_by else typed
        replace_folder(output, f"{self.path}/{folder_name}", "parquet")


class KeyedTable(LogTable):
    """A table with one row per key. Each committed row is an upsert, or a tombstone if `deleted` is true."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        **options: int | str,
    ):
        super().__init__(
            spark, path, f"{schema}, deleted boolean", self._newest_rows, **options
        )
        self._key = key

    def upsert(self, commit_no: int, df: DataFrame) -> None:
        """Commit every row of `df` as an insert or update."""
        self.commit(commit_no, df.withColumn("deleted", lit(False)))

    def read(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        return (
            super()
            .read(before, matching, where)
            .filter(~col("deleted"))
            .drop("deleted")
        )

    def _newest_rows(self, df: DataFrame) -> DataFrame:
        value_columns = [
            name for name in df.columns if name not in (*self._key, "commit_no")
        ]
        return df.groupBy(*self._key).agg(
            *(max_by(name, "commit_no").alias(name) for name in value_columns)
        )
