"""Source-to-target reconciliation: by row, by id range, or by sampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_or, col, count, expr, lit, when, xxhash64

from deedflow.functions.numbers import exact_sum, floor_to, sum_or_zero
from deedflow.functions.text import all_matching_labels, first_matching_label
from deedflow.operators import id_sets
from deedflow.operators.joins import skew_aware_join
from deedflow.operators.keys import compare_row_counts, top_n_per_key
from deedflow.operators.skew import ROW_SALT_COLUMN, with_row_salt
from deedflow.register.houses import (
    TARGET_VALUE_COLUMNS,
    build_expected_target,
    creation_day,
    is_loadable,
    filter_not_loaded,
)
from deedflow.session import shuffle_partitions
from deedflow.sources.folder import read_table, read_tables

_COLUMN_BITS = {name: 1 << index for index, name in enumerate(TARGET_VALUE_COLUMNS)}


def reconcile_houses(
    houses: DataFrame, persons: DataFrame, target: DataFrame
) -> DataFrame:
    """Find ids that are missing, extra, unloadable, mismatched or duplicated in the target."""
    missing_df = filter_not_loaded(houses.filter(is_loadable()), target).selectExpr(
        "id", "'missing' AS status", "0L AS target_copies", "'' AS differing_columns"
    )
    status = first_matching_label(
        {
            "extra": col("is_loadable").isNull(),
            "unloadable": ~col("is_loadable"),
            "different": col("differing") != 0,
            "repeated": col("target_copies") > 1,
        }
    )
    mismatch_flags = {
        name: col("differing").bitwiseAND(bit) != 0
        for name, bit in _COLUMN_BITS.items()
    }
    compared_df = _compare_target_rows(
        build_expected_target(houses, persons), target
    ).select(
        "id",
        status.alias("status"),
        "target_copies",
        all_matching_labels(mismatch_flags).alias("differing_columns"),
    )
    return missing_df.unionByName(compared_df.filter(col("status").isNotNull()))


def _compare_target_rows(expected_df: DataFrame, target: DataFrame) -> DataFrame:
    """Return each target id's row count and a bitmask of columns that differ in any of its rows."""
    actual_df = target.withColumnsRenamed(
        {name: f"stored_{name}" for name in TARGET_VALUE_COLUMNS}
    )
    bitmask_sql = " | ".join(
        f"if({name} <=> stored_{name}, 0, {bit})" for name, bit in _COLUMN_BITS.items()
    )
    return (
        skew_aware_join(
            with_row_salt(actual_df),
            expected_df,
            ["id"],
            "left",
            spread_by=ROW_SALT_COLUMN,
        )
        .groupBy("id", "is_loadable")
        .agg(
            count("*").alias("target_copies"),
            bit_or(when(col("is_loadable"), expr(bitmask_sql)).otherwise(0)).alias(
                "differing"
            ),
        )
    )


def compare_id_ranges(
    houses: DataFrame, target: DataFrame, range_size: int = 1000
) -> DataFrame:
    """Compute control totals per id range and check that owners and prices match on both sides.

    The totals are pre-aggregated map-side. Only the exact comparison shuffles every row.
    """
    person_id = col("owner_id").alias("person_id")
    source_df = houses.filter(is_loadable()).select("id", person_id, "house_price")
    target_df = target.select(source_df.columns)
    range_start = floor_to(col("id"), range_size).alias("range_start")
    source_totals = source_df.groupBy(range_start).agg(
        count("*").alias("source_rows"), exact_sum("house_price").alias("source_price")
    )
    target_totals = target_df.groupBy(range_start, id_sets.word_index()).agg(
        count("*").alias("target_rows"),
        exact_sum("house_price").alias("target_price"),
        id_sets.bitmap_agg().alias("ids"),
    )
    mismatched_rows = compare_row_counts(source_df, target_df).filter(
        "source_rows <> target_rows"
    )
    mismatched_ranges = mismatched_rows.select(range_start, lit(True).alias("differs"))
    return (
        source_totals.unionByName(target_totals, allowMissingColumns=True)
        .unionByName(mismatched_ranges, allowMissingColumns=True)
        .groupBy("range_start")
        .agg(
            sum_or_zero("source_rows").alias("source_rows"),
            sum_or_zero("target_rows").alias("target_rows"),
            id_sets.bitmap_cardinality("ids").alias("target_ids"),
            exact_sum("source_price").alias("source_price"),
            exact_sum("target_price").alias("target_price"),
            (count("differs") == 0).alias("matches"),
        )
    )


def sample_per_day(
    target: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Return a uniform, deterministic sample of each day's distinct ids for manual inspection."""
    bitmaps = target.groupBy(creation_day(), id_sets.word_index()).agg(
        id_sets.bitmap_agg().alias("bits")
    )
    # Spark would otherwise coalesce the small bitmaps into a few tasks that must sort all the ids.
    repartitioned_df = bitmaps.repartition(
        shuffle_partitions(target.sparkSession), id_sets.WORD_COLUMN
    )
    ids_df = id_sets.explode_bitmap(repartitioned_df).select("day", "id")
    sort_hash = xxhash64(lit(seed), "day", "id")
    sampled_df = top_n_per_key(
        ids_df, ["day"], [sort_hash, col("id")], sample_size, rank="sample_no"
    )
    daily_counts = bitmaps.groupBy("day").agg(
        id_sets.bitmap_cardinality("bits").alias("day_ids")
    )
    return sampled_df.join(daily_counts, "day").select(
        "day", "sample_no", "id", "day_ids"
    )


def reconcile_source_target(spark: SparkSession, folder: str) -> DataFrame:
    """List every house that differs between source and target, with the type of mismatch."""
    return reconcile_houses(
        *read_tables(spark, folder, "houses", "persons", "loaded_houses")
    )


def reconcile_id_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Compare source and target by control totals per 1,000 ids, to narrow down differences."""
    return compare_id_ranges(*read_tables(spark, folder, "houses", "loaded_houses"))


def inspection_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Deterministically sample 20 loaded houses per day for manual checks against the source."""
    return sample_per_day(read_table(spark, folder, "loaded_houses"))
