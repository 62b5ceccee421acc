"""Parquet tables that support atomic overwrites of the whole table, files or day partitions.

Spark's overwrite mode deletes the old files first and cannot read the table it is writing. Here
new files are written alongside the old ones and committed atomically, so a failed rewrite changes
nothing and in-flight reads can finish.
"""

from collections.abc import Collection
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date
from pyspark.sql.types import StructType

from deedflow.sources import files
from deedflow.sources.commits import FOLDER_PATTERN, CommitLog, new_commit_folder_name
from deedflow.sources.parquet import ParquetTable
from deedflow.sources.table import RewritableTable, with_file_path

# Once this many recent writes are small, the next append compacts the smaller half of them.
_MAX_SMALL_WRITES = 16
_SMALL_WRITE_BYTES = 128 << 20


class CommittedTable(ParquetTable):
    """A table made up of the folders listed in its latest commit."""

    _folder_pattern = FOLDER_PATTERN

    def __init__(self, spark: SparkSession, location: str, schema: StructType):
        super().__init__(spark, location, schema)
        self.commits = CommitLog(spark, location)

    def exists(self) -> bool:
        if self.commits.count():
            return True
        if files.glob_paths(self.spark, self.location, "*.parquet"):
            raise ValueError(
                f"{self.location} is a plain Parquet table; copy it to a new location"
            )
        return False

    def obsolete_folders(self) -> list[str]:
        """Return the folders left by earlier versions and failed writes.

        They are safe to delete when no write and no read of an older version is in progress.
        """
        all_folders = files.glob_paths(self.spark, self.location, self._folder_pattern)
        depth = self._folder_pattern.count("/") + 1
        active_folders = {
            "/".join(path.split("/")[:depth]) for path in self.commits.latest()
        }
        return [
            f"{self.location}/{folder}"
            for folder in all_folders
            if folder not in active_folders
        ]

    def _current_folders(self) -> list[str]:
        return self.commits.latest() if self.exists() else []

    def _unchecked(self) -> DataFrame:
        folders = [f"{self.location}/{path}" for path in self.commits.latest()]
        return self.spark.read.schema(self.schema).parquet(
            *folders, recursiveFileLookup=True
        )


class VersionedTable(CommittedTable, RewritableTable):
    """A table that commits each write atomically as a separate folder.

    Small writes are compacted, so the number of active folders grows with table size, not age.
    """

    def create_in_files(self, df: DataFrame, column: str) -> None:
        """Create the table with one file per distinct value of ``column``."""
        if self.exists():
            raise FileExistsError(f"{self.location} exists already")
        folder = new_commit_folder_name(0)
        output_df = (
            self._in_declared_form(df)
            .withColumn("file", col(column))
            .repartition("file")
        )
        output_df.write.parquet(f"{self.location}/{folder}", partitionBy="file")
        self.commits.record(0, [folder])

    def read_with_files(self) -> DataFrame:
        return with_file_path(self.read())

    def replace(self, df: DataFrame) -> None:
        self.commits.write(self.commits.count(), self._in_declared_form(df))

    def replace_files(self, paths: Collection[str], df: DataFrame) -> None:
        root = f"{files.qualify_path(self.spark, self.location)}/"
        replaced_files = {path.removeprefix(root) for path in paths}
        affected_folders = {path.partition("/")[0] for path in replaced_files}
        retained = [
            p
            for p in self._current_folders()
            if p.partition("/")[0] not in affected_folders
        ]
        if replaced_files:
            uris = files.get_input_files(self.read())
            active_files = {files.location_of(uri).removeprefix(root) for uri in uris}
            if unknown_files := replaced_files - active_files:
                raise FileNotFoundError(
                    f"{min(unknown_files)} is not a file of {self.location}"
                )
            retained += sorted(
                p
                for p in active_files - replaced_files
                if p.partition("/")[0] in affected_folders
            )
        self.commits.write(
            self.commits.count(), self._in_declared_form(df), beside=retained
        )

    def _append(self, df: DataFrame) -> None:
        active_paths = self._current_folders()
        if sizes := self._due_for_folding(active_paths):
            small_writes_df = self.read_files(
                [f"{self.location}/{path}" for path in sizes]
            )
            compacted_df = small_writes_df.coalesce(
                sum(sizes.values()) // _SMALL_WRITE_BYTES + 1
            )
            df = df.union(compacted_df.sortWithinPartitions(self.schema.names[0]))
        retained = [path for path in active_paths if path not in sizes]
        self.commits.write(self.commits.count(), df, beside=retained)

    def _due_for_folding(self, paths: list[str]) -> dict[str, int]:
        """Return the paths to compact into the next write, mapped to their sizes in bytes."""
        recent = (
            paths[-2 * _MAX_SMALL_WRITES :] if len(paths) >= _MAX_SMALL_WRITES else []
        )
        sizes = {
            path: files.get_size_bytes(self.spark, f"{self.location}/{path}")
            for path in recent
        }
        small_paths = sorted(
            (p for p in recent if sizes[p] < _SMALL_WRITE_BYTES), key=sizes.get
        )
        if len(small_paths) < _MAX_SMALL_WRITES:
            return {}
        return {path: sizes[path] for path in small_paths[: len(small_paths) // 2]}


class DailyTable(CommittedTable):
    """A table partitioned by the date of ``time_stamp``: ``day=2026-01-31/revision=...``."""

    _folder_pattern = "day=*/revision=*"

    def replace_days(self, days: Collection[date], df: DataFrame) -> None:
        """Atomically clear the given days and append ``df``. Other days' files are untouched."""
        revision = f"r{uuid4().hex}"
        (
            self._in_declared_form(df)
            .withColumns({"day": to_date("time_stamp"), "revision": lit(revision)})
            .repartitionByRange("day", self.schema.names[0])
            .sortWithinPartitions("day", "revision", self.schema.names[0])
            .write.parquet(
                self.location, mode="append", partitionBy=["day", "revision"]
            )
        )
        new_folders = files.glob_paths(
            self.spark, self.location, f"day=*/revision={revision}"
        )
        replaced_days = {f"day={day}" for day in days}
        retained = [
            p
            for p in self._current_folders()
            if p.partition("/")[0] not in replaced_days
        ]
        self.commits.record(self.commits.count(), retained + new_folders)

    def _append(self, df: DataFrame) -> None:
        self.replace_days([], df)
