"""Base classes for streaming jobs: storage layout, query startup and table replay."""

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from deedflow.session import default_settings
from deedflow.sources.parquet import ParquetTable
from deedflow.sources.scratch import new_scratch_path, temporary_scratch
from deedflow.streaming.upserts import UpsertTable

FILES_PER_BATCH = 1000

_MIN_BATCHES = 3

_STATE_SETTINGS = {
    # Keep state on disk instead of the heap, and upload only the changelog after each batch.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Stream-stream joins use one state store per partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
    # Spark rejects some chains of stateful operators that could drop late rows. Without a
    # watermark, no row is late.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
}


class FileStreamSource(ParquetTable):
    """A streaming source of Parquet files matching the ``names`` glob in a folder tree."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        files_per_batch: int,
        names: str = "*",
    ):
        super().__init__(spark, location, schema)
        self._files_per_batch = files_per_batch
        self._listing = {"pathGlobFilter": names, "recursiveFileLookup": True}

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame that reads each file once."""
        # By default, Spark ignores files more than a week older than the newest file it has read.
        options = {"maxFilesPerTrigger": self._files_per_batch, "maxFileAge": "36500d"}
        reader = self.spark.readStream.options(**options).schema(self.schema)
        return reader.parquet(self.location, **self._listing)

    def _unchecked(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            self.location, **self._listing
        )


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``location``.

    Starting a job at the location of a stopped one resumes from its checkpoint. The in-flight
    micro-batch is retried, and all writes are idempotent, so no rows are lost or duplicated.

    A file that does not match the declared schema fails the job with ``SchemaMismatch`` before its
    rows are used. The job can resume once the file has been replaced with a valid one.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    @abstractmethod
    def changes(self, *streams: DataFrame) -> DataFrame:
        """Transform the input streams into the job's output stream."""

    @abstractmethod
    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the stream returned by ``changes``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last completed micro-batch."""

    @abstractmethod
    def obsolete_folders(self) -> list[str]:
        """Return the superseded folders of the table that the job manages."""

    def start(
        self, *sources: FileStreamSource, interval: str | None = None
    ) -> StreamingQuery:
        """Trigger a micro-batch every ``interval``, or if None, process available data and stop."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            for source in sources:
                source.read()
            with temporary_scratch(batch_df.sparkSession):
                self.add_batch(batch_df, batch_id)

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        changes_df = self.changes(*(source.stream() for source in sources))
        writer = changes_df.writeStream.foreachBatch(process_batch).outputMode(
            self.output_mode
        )
        with default_settings(
            self.spark, _STATE_SETTINGS | _local_settings(self.spark)
        ):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{self.location}/checkpoint"
            )

    def replay(self, *tables: ParquetTable) -> DataFrame:
        """Stream stored tables through the job in several micro-batches and return its result.

        The job stops after each table's first file, then resumes from its checkpoint for the rest.
        """
        for sources in zip(*map(_create_initial_and_full_sources, tables), strict=True):
            self.start(*sources).awaitTermination()
        return self.result()


class UpsertJob(StreamJob):
    """A streaming job that upserts the rows from ``changes`` into ``table`` by key.

    The table is output only. The job's state is kept in Spark's state store.
    """

    output_mode = "update"
    schema: StructType
    key: Sequence[str]
    newest_by: str | None = None

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.table = UpsertTable(
            spark, f"{location}/table", self.schema, self.key, self.newest_by
        )

    def removes_key(self) -> Column | bool:
        """Return the condition under which a changed row deletes its key from the table."""
        return False

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < self.table.batches():
            force_state_commit(batch_df)
        else:
            self.table.upsert(batch_id, batch_df, self.removes_key())

    def result(self) -> DataFrame:
        return self.table.read()

    def obsolete_folders(self) -> list[str]:
        return self.table.obsolete_folders()


def force_state_commit(batch_df: DataFrame) -> None:
    """Write a retried micro-batch to the noop sink, since Spark commits state only if it runs."""
    batch_df.write.format("noop").mode("append").save()


def _local_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for one shuffle partition per core in local mode.

    This limits overhead, since every partition opens its state stores in each micro-batch.
    """
    sc = spark.sparkContext
    is_local = sc.master.startswith("local")
    return (
        {"spark.sql.shuffle.partitions": str(sc.defaultParallelism)} if is_local else {}
    )


def _create_initial_and_full_sources(
    table: ParquetTable,
) -> tuple[FileStreamSource, FileStreamSource]:
    """Return one stream source for the table's first file and another for all its files.

    Files are read in place. The table is copied only if it has too few files for several batches.
    """
    folder, df = table.location, table.read()
    if len(df.inputFiles()) < _MIN_BATCHES:
        folder = new_scratch_path(table.spark, "feed")
        rows_per_file = df.count() / _MIN_BATCHES
        df.write.option("maxRecordsPerFile", math.ceil(rows_per_file)).parquet(folder)
        df = table.spark.read.schema(table.schema).parquet(folder)
    first_file, *other_files = sorted(df.inputFiles())
    files_per_batch = min(
        math.ceil(len(other_files) / (_MIN_BATCHES - 1)) or 1, FILES_PER_BATCH
    )
    create_source = partial(
        FileStreamSource, table.spark, folder, table.schema, files_per_batch
    )
    return create_source(names=first_file.rpartition("/")[2]), create_source()
