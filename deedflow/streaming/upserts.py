"""Upsert table for streaming results: one row per key, with one commit per micro-batch."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType, LongType, StructType

from deedflow.operators.keys import latest_per_key
from deedflow.operators.ordering import range_partition_and_sort
from deedflow.schemas import require_schema, build_schema, get_column_types
from deedflow.session import create_local_df
from deedflow.sources import files
from deedflow.sources.commits import FOLDER_PATTERN, CommitLog

_COMPACTION_FAN_IN = 8


class UpsertTable:
    """A keyed merge-on-read Parquet table in which each batch writes only its changed rows.

    For each key, reads return the row with the greatest ``newest_by``, which defaults to the batch
    ID. Every 8th batch also compacts the last 8 batches, every 64th the last 64, and so on. Reads
    therefore open few folders, and only compaction rewrites stored rows. Compacted files are sorted
    by the last key column, so queries for recent keys can skip older data.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        key: Sequence[str],
        newest_by: str | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.key = list(key)
        self._newest_by = newest_by or "_batch"
        self._commits = CommitLog(spark, location)
        self._stored = build_schema(
            **get_column_types(schema), _batch=LongType(), _deleted=BooleanType()
        )

    def batches(self) -> int:
        """Return the number of committed batches."""
        return self._commits.count()

    def upsert(
        self, batch_id: int, df: DataFrame, deleted: Column | bool = False
    ) -> None:
        """Upsert a batch with one row per key, writing rows that match ``deleted`` as tombstones.

        Must be called for every batch. Idempotent: replaying a batch after a restart has no effect.
        """
        changes = df.select(
            *self.schema.names,
            lit(batch_id).cast("bigint").alias("_batch"),
            lit(deleted).alias("_deleted"),
        )
        require_schema(changes.schema, self._stored, self._commits.location)
        first_batch = _first_batch_in(batch_id)
        if first_batch < batch_id:
            compacted_df = self._newest(
                changes.union(self._changes(first_batch, batch_id))
            )
            if first_batch == 0:
                # A full compaction leaves no older rows to mask, so tombstones can be dropped.
                compacted_df = compacted_df.filter(~col("_deleted"))
            changes = range_partition_and_sort(compacted_df, self.key[-1])
        self._commits.write(batch_id, changes)

    def read(self, before_batch: int | None = None) -> DataFrame:
        """Return the current snapshot, or the snapshot just before the given batch."""
        latest_df = self._newest(
            self._changes(0, self.batches() if before_batch is None else before_batch)
        )
        return latest_df.filter(~col("_deleted")).select(self.schema.names)

    def obsolete_folders(self) -> list[str]:
        """Return the folders left by failed writes or superseded by compaction."""
        location = self._commits.location
        active_folders = self._folders(0, self.batches())
        all_folders = files.glob_paths(self.spark, location, FOLDER_PATTERN)
        return sorted(
            {f"{location}/{folder}" for folder in all_folders}.difference(
                active_folders
            )
        )

    def _newest(self, changes: DataFrame) -> DataFrame:
        return latest_per_key(changes, self.key, self._newest_by)

    def _folders(self, first_batch: int, before_batch: int) -> list[str]:
        return [
            f"{self._commits.location}/{folder}"
            for commit_id in _covering_commits(first_batch, before_batch)
            for folder in self._commits.folders(commit_id)
        ]

    def _changes(self, first_batch: int, before_batch: int) -> DataFrame:
        folders = self._folders(first_batch, before_batch)
        if not folders:
            return create_local_df(self.spark, [], self._stored)
        return self.spark.read.schema(self._stored).parquet(*folders)


def _first_batch_in(commit_id: int) -> int:
    """Return the first batch ID covered by a commit. The last is ``commit_id`` itself."""
    span = 1
    while (commit_id + 1) % (span * _COMPACTION_FAN_IN) == 0:
        span *= _COMPACTION_FAN_IN
    return commit_id + 1 - span


def _covering_commits(first_batch: int, before_batch: int) -> Iterator[int]:
    """Yield the minimal set of commit IDs covering batches ``[first_batch, before_batch)``."""
    while before_batch > first_batch:
        yield before_batch - 1
        before_batch = _first_batch_in(before_batch - 1)
