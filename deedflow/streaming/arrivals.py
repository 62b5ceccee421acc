"""Streaming deduplication and data quality monitoring for the incoming feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.types import LongType, TimestampNTZType

from deedflow.functions.times import floor_time
from deedflow.operators.keys import deduplicate_within_batches
from deedflow.register.houses import is_complete_house
from deedflow.schemas import BATCH_KEY, HOUSE_BATCHES_SCHEMA, build_schema
from deedflow.sources.folder import open_table
from deedflow.sources.scratch import new_scratch_path
from deedflow.sources.versioned import VersionedTable
from deedflow.streaming.job import UpsertJob, StreamJob, force_state_commit

MONITORING_INTERVAL_SECONDS = 15

FEED_COUNTS_SCHEMA = build_schema(
    window_start=TimestampNTZType(),
    **dict.fromkeys(
        ("source_rows", "no_owner_rows", "rejected_rows", "total_rows"), LongType()
    ),
)


class FirstArrivalsJob(StreamJob):
    """Deduplicates pending houses, no matter how long after the original a duplicate arrives."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.table = VersionedTable(spark, f"{location}/table", HOUSE_BATCHES_SCHEMA)

    def changes(self, house_batches_df: DataFrame) -> DataFrame:
        return deduplicate_within_batches(house_batches_df, BATCH_KEY).dropDuplicates(
            BATCH_KEY
        )

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the micro-batch as one commit, using the commit count to detect retries."""
        if batch_id < self.table.commits.count():
            force_state_commit(batch_df)
        else:
            self.table.append(batch_df)

    def result(self) -> DataFrame:
        return self.table.read() if self.table.exists() else self.table.read_files([])

    def obsolete_folders(self) -> list[str]:
        return self.table.obsolete_folders()


class FeedHealthJob(UpsertJob):
    """Counts incoming and invalid houses per tumbling window of their creation time.

    Late houses count toward their event-time window. Houses with no timestamp share a null window.
    """

    schema, key = FEED_COUNTS_SCHEMA, ("window_start",)

    def changes(self, houses_df: DataFrame) -> DataFrame:
        window_start = floor_time(col("time_stamp"), MONITORING_INTERVAL_SECONDS)
        return houses_df.groupBy(window_start.alias("window_start")).agg(
            count("*").alias("source_rows"),
            count_if(col("owner_id").isNull()).alias("no_owner_rows"),
            count_if(~is_complete_house()).alias("rejected_rows"),
            count_if(is_complete_house()).alias("total_rows"),
        )


def stream_drop_resent_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Emit each pending house exactly once, even when producers resend rows or whole batches.

    Replays the folder's house batches as a stream and returns the job's output table.
    """
    job = FirstArrivalsJob(spark, new_scratch_path(spark, "first-arrivals"))
    return job.replay(open_table(spark, folder, "house_batches"))


def stream_feed_health(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain running counts of incoming and invalid houses per 15-second window.

    Replays the folder's houses as a stream and returns the stored counts.
    """
    job = FeedHealthJob(spark, new_scratch_path(spark, "feed-health"))
    return job.replay(open_table(spark, folder, "houses"))
