"""Streaming jobs that derive latest house versions and owner holdings from late or duplicate extracts."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftright
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import LongType

from deedflow.functions.numbers import EXACT_INTEGER_TYPE, exact_sum
from deedflow.functions.times import epoch_microseconds
from deedflow.operators.keys import latest_per_key, deduplicate_within_batches
from deedflow.schemas import HOUSE_EXTRACTS_SCHEMA, build_schema
from deedflow.sources.folder import open_table
from deedflow.sources.scratch import new_scratch_path
from deedflow.sources.shipping import ship_package
from deedflow.streaming.job import UpsertJob

HOLDINGS_SCHEMA = build_schema(
    owner_id=LongType(), house_count=LongType(), total_price=EXACT_INTEGER_TYPE
)

# Per-house state. All columns are non-null 64-bit integers, so pandas does not lose precision.
_OWNERSHIP_COLUMNS = ["id", "version", "is_owned", "owner_id", "house_price"]
# Each state store entry covers 1,024 consecutive IDs so that updates can be vectorized.
_ID_BITS_PER_ENTRY = 10


class LatestHousesJob(UpsertJob):
    """Maintains the latest version of each house. A late-arriving older version never replaces it."""

    schema, key, newest_by = HOUSE_EXTRACTS_SCHEMA, ("id",), "extracted_at"

    def changes(self, extracts: DataFrame) -> DataFrame:
        return extracts

    def add_batch(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert the batch's latest version of each house."""
        self.table.upsert(batch_id, latest_per_key(changes, ["id"], "extracted_at"))


class OwnerHoldingsJob(UpsertJob):
    """Incrementally maintains each owner's house count and total value as owners and prices change.

    The state store holds each house's current version and each owner's totals. A batch subtracts
    each changed house from its previous owner's totals and adds it to its current owner's, so an
    owner's other houses are never rescanned, however many there are.
    """

    schema, key = HOLDINGS_SCHEMA, ("owner_id",)

    def changes(self, extracts: DataFrame) -> DataFrame:
        ship_package(self.spark)
        versions = extracts.select(
            "id",
            epoch_microseconds(col("extracted_at")),
            col("owner_id").isNotNull().cast("bigint"),
            coalesce("owner_id", lit(0)),
            coalesce("house_price", lit(0)),
        ).toDF(*_OWNERSHIP_COLUMNS)
        deltas = (
            deduplicate_within_batches(versions, ["id"], newest_by="version")
            .withColumn("entry", shiftright("id", _ID_BITS_PER_ENTRY))
            .groupBy("entry")
            .applyInPandasWithState(
                _moves,
                outputStructType="owner_id bigint, house_price bigint, houses bigint",
                stateStructType="versions binary",
                outputMode="append",
                timeoutConf=GroupStateTimeout.NoTimeout,
            )
        )
        return deltas.groupBy("owner_id").agg(
            F.sum("houses").alias("house_count"),
            exact_sum(
                col("house_price").cast(EXACT_INTEGER_TYPE) * col("houses")
            ).alias("total_price"),
        )

    def removes_key(self) -> Column:
        return col("house_count") == 0


def _moves(
    _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Apply newer house versions to one state entry and yield additions (+1) and retractions (-1)."""
    state_array = np.frombuffer(state.get[0] if state.exists else b"", "<i8")
    current = previous = pd.DataFrame(
        state_array.reshape(-1, len(_OWNERSHIP_COLUMNS)), columns=_OWNERSHIP_COLUMNS
    )
    for batch in batches:
        sorted_versions = pd.concat([current, batch[_OWNERSHIP_COLUMNS]]).sort_values(
            "version"
        )
        current = sorted_versions.drop_duplicates("id", keep="last")
    state.update((current.to_numpy("<i8").tobytes(),))
    signed_rows = pd.concat([current.assign(houses=1), previous.assign(houses=-1)])
    deltas = signed_rows.drop_duplicates(["id", "version"], keep=False)
    yield deltas.loc[deltas["is_owned"] == 1, ["owner_id", "house_price", "houses"]]


def stream_upsert_latest_houses(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest version of each house from extracts that may be late or duplicated.

    Replays the folder's extracts as a stream and returns the stored table.
    """
    job = LatestHousesJob(spark, new_scratch_path(spark, "latest-houses"))
    return job.replay(open_table(spark, folder, "house_extracts"))


def stream_owner_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain each owner's house count and total value as houses are sold and repriced.

    Replays the folder's extracts as a stream and returns the stored holdings.
    """
    job = OwnerHoldingsJob(spark, new_scratch_path(spark, "owner-holdings"))
    return job.replay(open_table(spark, folder, "house_extracts"))
