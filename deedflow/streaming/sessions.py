"""Streaming sessionization of house records by owner.

Spark's session window keeps all of a key's rows in one task, and without a watermark can only
rewrite its whole result after every batch. This job keys its state by owner and time bucket instead.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when
from pyspark.sql.types import LongType, TimestampNTZType

from deedflow.functions.numbers import EXACT_INTEGER_TYPE, exact_sum
from deedflow.functions.times import floor_time, interval_seconds
from deedflow.operators.ordering import max_before, running, running_in_small_groups
from deedflow.operators.skew import apply_with_skew_split
from deedflow.schemas import build_schema
from deedflow.sources.folder import open_table
from deedflow.sources.scratch import new_scratch_path, stage
from deedflow.streaming.job import UpsertJob

_TIME_BUCKETS_SCHEMA = build_schema(
    owner_id=LongType(),
    cell_start=TimestampNTZType(),
    first_at=TimestampNTZType(),
    last_at=TimestampNTZType(),
    house_count=LongType(),
    total_price=EXACT_INTEGER_TYPE,
)


class OwnerSessionsJob(UpsertJob):
    """Groups each owner's houses into sessions separated by gaps longer than ``gap_seconds``.

    The state store has one entry per owner and time bucket. Buckets are ``gap_seconds`` wide, so all
    houses in a bucket belong to one session, and a batch updates only its own buckets. Adjacent
    buckets are merged on read, so a late record between two sessions needs no special handling.
    """

    schema, key = _TIME_BUCKETS_SCHEMA, ("owner_id", "cell_start")

    def __init__(self, spark: SparkSession, location: str, gap_seconds: int = 60):
        super().__init__(spark, location)
        self.gap_seconds = gap_seconds

    def changes(self, houses: DataFrame) -> DataFrame:
        valid_df = houses.filter(
            col("owner_id").isNotNull() & col("time_stamp").isNotNull()
        )
        bucket_start = floor_time(col("time_stamp"), self.gap_seconds).alias(
            "cell_start"
        )
        return valid_df.groupBy("owner_id", bucket_start).agg(
            F.min("time_stamp").alias("first_at"),
            F.max("time_stamp").alias("last_at"),
            count("*").alias("house_count"),
            exact_sum("house_price").alias("total_price"),
        )

    def result(self) -> DataFrame:
        return apply_with_skew_split(
            stage(self.table.read(), "cells"),
            ["owner_id"],
            ordinary=lambda buckets_df: self._sessions(
                buckets_df, running_in_small_groups
            ),
            crowded=lambda buckets_df: self._sessions(buckets_df, running),
        )

    def _sessions(
        self, buckets_df: DataFrame, running_agg: Callable[..., DataFrame]
    ) -> DataFrame:
        with_prev_end = running_agg(
            buckets_df, ["cell_start"], ["owner_id"], reached=max_before("last_at")
        )
        within_gap = col("first_at") - col("reached") <= interval_seconds(
            self.gap_seconds
        )
        new_session_start = when(~within_gap.eqNullSafe(True), col("first_at"))
        with_start = running_agg(
            with_prev_end,
            ["cell_start"],
            ["owner_id"],
            started=max_before(new_session_start),
        )
        return with_start.groupBy(
            "owner_id", coalesce(new_session_start, "started").alias("first_at")
        ).agg(
            F.max("last_at").alias("last_at"),
            F.sum("house_count").alias("house_count"),
            exact_sum("total_price").alias("total_price"),
        )


def stream_owner_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize incoming houses by owner to detect bulk registrations.

    Replays the folder's houses as a stream and returns the sessions.
    """
    job = OwnerSessionsJob(spark, new_scratch_path(spark, "owner-sessions"))
    return job.replay(open_table(spark, folder, "houses"))
