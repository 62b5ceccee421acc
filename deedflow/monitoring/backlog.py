"""Reports on the load backlog and on gaps in the source's id sequences."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_count,
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    lit,
    shiftleft,
    try_subtract,
    when,
)

from deedflow.functions.text import first_matching_label
from deedflow.operators import id_sets
from deedflow.operators.id_sets import WORD_COLUMN
from deedflow.operators.ordering import max_before, running, sum_before
from deedflow.operators.reshape import union_with_label
from deedflow.register.houses import (
    creation_day,
    is_complete_house,
    is_loadable,
    with_loaded_flag,
)
from deedflow.sources.folder import read_tables, read_tables_by_name


def find_missing_id_ranges(houses: DataFrame, target: DataFrame) -> DataFrame:
    """Return the maximal ranges of loadable houses, in id order, that are missing from the target.

    Houses are in the same range if they have the same number of loaded houses with a lower id.
    ``below_mark`` counts those below the high-water mark (the target's maximum id), which an
    incremental load resuming from that id would never pick up.
    """
    target_bitmap = id_sets.build_id_bitmap(target).select(
        WORD_COLUMN, col("bits").alias("stored")
    )
    words = (
        id_sets.build_id_bitmap(houses.filter(is_loadable()))
        .join(target_bitmap, WORD_COLUMN, "left")
        .withColumn("waiting", id_sets.bitmap_and_not("bits", "stored"))
        .select(
            WORD_COLUMN,
            "waiting",
            id_sets.bitmap_and_not("bits", "waiting").alias("loaded"),
        )
    )
    cumulative = running(
        words, [WORD_COLUMN], in_lower_words=sum_before(bit_count("loaded"))
    )
    loaded_below = coalesce("in_lower_words", lit(0)) + bit_count(
        id_sets.bits_below_id("loaded")
    )
    high_water_mark = target.agg(F.max("id")).scalar()
    return (
        id_sets.explode_bitmap(cumulative.filter(col("waiting") != 0), "waiting")
        .withColumns(
            {"loaded_below": loaded_below, "is_below_mark": col("id") < high_water_mark}
        )
        .groupBy("loaded_below")
        .agg(
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            count("*").alias("house_count"),
            count_if("is_below_mark").alias("below_mark"),
        )
        .drop("loaded_below")
    )


def find_id_gaps(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the gaps between consecutive ``id`` values in each table."""
    words = union_with_label(
        "table_name", {name: id_sets.build_id_bitmap(df) for name, df in tables.items()}
    )
    preceding_max_id = max_before(id_sets.bitmap_max_id(col("bits")))
    with_preceding_max = running(
        words, [WORD_COLUMN], ["table_name"], in_lower_words=preceding_max_id
    )
    previous_id = coalesce(
        id_sets.bitmap_max_id(id_sets.bits_below_id("bits")), "in_lower_words"
    )
    range_start_bits = col("bits").bitwiseAND(bitwise_not(shiftleft("bits", 1)))
    return (
        id_sets.explode_bitmap(
            with_preceding_max.withColumn("after_a_hole", range_start_bits),
            "after_a_hole",
        )
        .withColumn("previous", previous_id)
        .filter(col("previous") + 1 < col("id"))
        .select(
            "table_name",
            (col("previous") + 1).alias("gap_start"),
            (col("id") - 1).alias("gap_end"),
            try_subtract(col("id") - 1, "previous").alias("missing_ids"),
        )
    )


def compute_daily_backlog(houses: DataFrame, target: DataFrame) -> DataFrame:
    """Count the dropped, loaded and pending houses per creation day."""
    status_conditions = {
        "no_owner_rows": col("has_no_owner"),
        "incomplete_rows": ~col("is_complete"),
        "loaded_rows": col("is_loaded"),
        "pending_rows": ~col("is_loaded"),
    }
    flagged = houses.select(
        "id",
        creation_day(),
        col("owner_id").isNull().alias("has_no_owner"),
        is_complete_house().alias("is_complete"),
    )
    daily_counts = (
        with_loaded_flag(flagged, target)
        .withColumn("fate", first_matching_label(status_conditions))
        .groupBy("day")
        .agg(
            count("*").alias("source_rows"),
            *(
                count_if(col("fate") == status).alias(status)
                for status in status_conditions
            ),
        )
    )
    # An unpartitioned window is safe: there is one row per calendar day, regardless of data volume.
    cumulative_pending = F.sum("pending_rows").over(
        Window.orderBy(asc_nulls_last("day"))
    )
    return daily_counts.withColumn(
        "pending_so_far", when(col("day").isNotNull(), cumulative_pending)
    )


def unloaded_id_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """List the id ranges missing from the target, such as those left by an interrupted run."""
    return find_missing_id_ranges(
        *read_tables(spark, folder, "houses", "loaded_houses")
    )


def source_id_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """List the gaps in the source's serial ids, left by rolled-back batches and deleted rows."""
    return find_id_gaps(read_tables_by_name(spark, folder, "persons", "houses"))


def daily_load_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Report the load backlog as daily counts of dropped, loaded and pending houses."""
    return compute_daily_backlog(*read_tables(spark, folder, "houses", "loaded_houses"))
