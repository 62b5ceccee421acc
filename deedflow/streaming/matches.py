"""Stream-stream join of houses to their owners."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit
from pyspark.sql.types import LongType, StringType

from deedflow.operators.keys import collect_within_batches, latest_per_key
from deedflow.register.houses import is_complete_house
from deedflow.register.persons import select_owner_names
from deedflow.schemas import build_schema
from deedflow.sources.folder import open_table
from deedflow.sources.scratch import new_scratch_path
from deedflow.streaming.job import UpsertJob

OWNED_HOUSES_SCHEMA = build_schema(
    id=LongType(),
    person_id=LongType(),
    status=StringType(),
    owner_full_name=StringType(),
)


class OwnerJoinJob(UpsertJob):
    """Joins complete houses to persons, regardless of arrival order or delay.

    Both sides are kept in Spark's state store, where a new row looks up only its own join key.
    Each row costs several state reads and writes, so an owner's house ids are collected into arrays
    before the join. Even a skewed key with a third of all houses then contributes only one row per
    few thousand houses.
    """

    output_mode = "append"
    schema, key = OWNED_HOUSES_SCHEMA, ("id",)

    def changes(self, houses_df: DataFrame, persons_df: DataFrame) -> DataFrame:
        """Emit each house as ``waiting`` on arrival and as ``matched`` once its owner arrives."""
        valid_df = houses_df.filter(is_complete_house()).select(
            "id", col("owner_id").alias("person_id")
        )
        grouped_df = collect_within_batches(valid_df, "person_id", "id", "ids")
        joined_df = grouped_df.join(select_owner_names(persons_df), "person_id")
        # Repartition before exploding to spread a skewed owner's arrays across all tasks.
        rebalanced_df = joined_df.repartition(col("ids")[0])
        matched_df = rebalanced_df.select(
            explode("ids").alias("id"), "person_id", "owner_full_name"
        )
        return matched_df.withColumn("status", lit("matched")).unionByName(
            valid_df.withColumn("status", lit("waiting")), allowMissingColumns=True
        )

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        flagged_df = batch_df.withColumn("is_matched", col("status") == "matched")
        super().add_batch(latest_per_key(flagged_df, ["id"], "is_matched"), batch_id)


def stream_join_houses_to_owners(spark: SparkSession, folder: str) -> DataFrame:
    """Join the house and person streams so that a house gets its owner's name in either order.

    Replays the folder's houses and persons as streams and returns matched and waiting houses.
    """
    job = OwnerJoinJob(spark, new_scratch_path(spark, "owner-matches"))
    return job.replay(
        open_table(spark, folder, "houses"), open_table(spark, folder, "persons")
    )
