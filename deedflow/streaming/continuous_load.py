"""Streaming insert-only load, run on each micro-batch of incoming houses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, TimestampNTZType

from deedflow.operators.id_sets import build_id_range_filter
from deedflow.plans.load import find_new_houses
from deedflow.plans.metrics import utc_now
from deedflow.schemas import build_schema
from deedflow.session import cached, create_local_df
from deedflow.sources.commits import CommitLog
from deedflow.sources.folder import open_table, shallow_clone_table
from deedflow.sources.scratch import new_scratch_path
from deedflow.sources.table import Table
from deedflow.streaming.job import StreamJob
from deedflow.streaming.upserts import UpsertTable

_COUNTERS = ("source_rows", "total_rows", "new_rows", "appended_rows")

BATCH_HISTORY_SCHEMA = build_schema(
    batch_id=LongType(),
    time_stamp=TimestampNTZType(),
    **dict.fromkeys(_COUNTERS, LongType()),
)


class ContinuousLoadJob(StreamJob):
    """Cleans incoming houses, adds owner names, appends them and records per-batch counters.

    The persons table is re-read for every micro-batch. A resent house is appended only once.
    """

    def __init__(
        self, spark: SparkSession, location: str, persons: Table, target: Table
    ):
        super().__init__(spark, location)
        self.persons = persons
        self.target = target
        self._counters = UpsertTable(
            spark, f"{location}/history", BATCH_HISTORY_SCHEMA, ["batch_id"]
        )
        self._finished = CommitLog(spark, f"{location}/finished")

    def changes(self, houses_df: DataFrame) -> DataFrame:
        self.target.create_if_absent()
        return houses_df

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the micro-batch's new houses. A retry appends only those still missing."""
        if batch_id < self._finished.count():
            return
        with cached(batch_df) as houses_df:
            # Each target file covers a range of ids, so the filter prunes nearly all files.
            new_houses = find_new_houses(
                houses_df, self.target.read().filter(build_id_range_filter(houses_df))
            )
            # Write counters first: a retry would count rows from the first attempt as existing.
            row = (
                batch_id,
                utc_now(),
                *(new_houses.counters[name] for name in _COUNTERS),
            )
            self._counters.upsert(
                batch_id, create_local_df(self.spark, [row], BATCH_HISTORY_SCHEMA)
            )
            new_houses.append_to(self.target, self.persons.read())
        self._finished.record(batch_id, [])

    def result(self) -> DataFrame:
        return self.target.read()

    def history(self) -> DataFrame:
        """Return per-batch counters, with a ``finished`` flag for completed writes."""
        is_finished = col("batch_id") < self._finished.count()
        return self._counters.read().withColumn("finished", is_finished)

    def obsolete_folders(self) -> list[str]:
        return self._counters.obsolete_folders()


def stream_load_new_houses(spark: SparkSession, folder: str) -> DataFrame:
    """Load each house exactly once as it arrives, instead of on a schedule.

    Replays the folder's houses into a shallow clone of its target and returns the appended rows
    as stored.
    """
    persons = open_table(spark, folder, "persons")
    target = shallow_clone_table(spark, folder, "loaded_houses")
    job = ContinuousLoadJob(
        spark, new_scratch_path(spark, "continuous-load"), persons, target
    )
    job.replay(open_table(spark, folder, "houses"))
    return target.written()
