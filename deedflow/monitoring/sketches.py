"""Approximate metrics from mergeable sketches, for cases where exact results require a shuffle."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    posexplode,
    spark_partition_id,
)
from pyspark.sql.types import BinaryType, DateType, LongType

from deedflow.operators.id_screen import (
    ID_SUMMARY_SCHEMA,
    flag_candidate_ids,
    build_id_summary,
)
from deedflow.register.houses import creation_day, is_complete_house
from deedflow.schemas import build_schema
from deedflow.sources.folder import read_table, read_tables, create_scratch_table
from deedflow.sources.scratch import stage_with_metrics

DAILY_SKETCHES_SCHEMA = build_schema(
    day=DateType(), target_rows=LongType(), ids=BinaryType(), owners=BinaryType()
)

# Gives a 0.8% standard error on distinct counts, at 8 KB per sketch.
_HLL_PRECISION = 14
# Gives a rank error of 0.02% of the group size, with 99% confidence.
_KLL_SIZE = 16384
_PARTITIONS_PER_MERGE = 256


def _merge_group() -> Column:
    """Return the group key for a two-stage merge, so no task gets a sketch from every split."""
    return floor(spark_partition_id() / _PARTITIONS_PER_MERGE)


def build_daily_sketches(target: DataFrame) -> DataFrame:
    """Return the target's row count and HyperLogLog sketches of its ids and owners, per day."""
    return target.groupBy(creation_day()).agg(
        count("*").alias("target_rows"),
        hll_sketch_agg("id", _HLL_PRECISION).alias("ids"),
        hll_sketch_agg("person_id", _HLL_PRECISION).alias("owners"),
    )


def estimate_cumulative_distinct(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct ids and owners from ``build_daily_sketches``."""
    # An unpartitioned window is safe: there is one row per calendar day, regardless of data volume.
    cumulative_window = Window.orderBy("day")
    return sketches.select(
        "day",
        "target_rows",
        hll_sketch_estimate("ids").alias("day_ids"),
        hll_sketch_estimate("owners").alias("day_owners"),
        hll_sketch_estimate(hll_union_agg("ids").over(cumulative_window)).alias(
            "ids_so_far"
        ),
        hll_sketch_estimate(hll_union_agg("owners").over(cumulative_window)).alias(
            "owners_so_far"
        ),
    )


def estimate_distinct_in_range(
    sketches: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Estimate distinct ``ids`` and ``owners`` in a date range from ``build_daily_sketches``."""
    return sketches.filter(col("day").between(first_day, last_day)).agg(
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in ("ids", "owners")
        )
    )


def estimate_price_percentiles(
    houses: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate the price percentiles of complete houses per building year.

    Unlike ``percentile_approx``, a KLL sketch keeps 64-bit prices exact, so every returned price
    occurs in the data.
    """
    yearly_sketches = (
        houses.filter(is_complete_house())
        .select("year", "house_price", _merge_group().alias("part"))
        .groupBy("year", "part")
        .agg(kll_sketch_agg_bigint("house_price", _KLL_SIZE).alias("sketch"))
        .groupBy("year")
        .agg(kll_merge_agg_bigint("sketch", _KLL_SIZE).alias("sketch"))
    )
    ranks = lit([percentile / 100 for percentile in percentiles])
    estimates = yearly_sketches.select(
        "year",
        kll_sketch_get_n_bigint("sketch").alias("house_count"),
        posexplode(kll_sketch_get_quantile_bigint("sketch", ranks)).alias(
            "place", "price"
        ),
    )
    percentile = lit(list(percentiles))[col("place")]
    return estimates.select("year", percentile.alias("percent"), "house_count", "price")


def find_frequent_owners(houses: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return all owners with at least ``min_share`` of the owned houses, and none below 80% of it.

    Each merge group computes its top-k owners from a sketch, and their counts are then summed.
    The error from estimation and top-k truncation stays below a tenth of ``min_share``.
    """
    top_k = math.ceil(25 / min_share)
    partial_top_k, metrics = stage_with_metrics(
        houses.filter(col("owner_id").isNotNull())
        .select("owner_id", _merge_group().alias("part"))
        .groupBy("part")
        .agg(
            expr(f"approx_top_k(owner_id, {top_k}, {4 * top_k})").alias("frequent"),
            count("*").alias("houses"),
        ),
        "frequent-owners",
        owned_rows=F.sum("houses"),
    )
    return (
        partial_top_k.select(inline("frequent").alias("owner_id", "houses"))
        .groupBy("owner_id")
        .agg(F.sum("houses").alias("estimated_houses"))
        .withColumn("owned_rows", lit(metrics["owned_rows"]).cast("bigint"))
        .filter(col("estimated_houses") >= 0.9 * min_share * col("owned_rows"))
    )


def flag_maybe_loaded_houses(houses: DataFrame, summary: DataFrame) -> DataFrame:
    """Compute ``maybe_loaded`` per complete house, using only the target's ``build_id_summary``.

    A false flag means the house is definitely new, so only the rest need an exact check.
    """
    return flag_candidate_ids(
        houses.filter(is_complete_house()), summary, "maybe_loaded"
    )


def approx_target_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the target's daily and cumulative distinct houses and owners.

    Stores daily sketches, so ``estimate_distinct_in_range`` can query any date range without
    reading the target.
    """
    sketch_table = create_scratch_table(spark, "daily-sketches", DAILY_SKETCHES_SCHEMA)
    sketch_table.create(
        build_daily_sketches(read_table(spark, folder, "loaded_houses"))
    )
    return estimate_cumulative_distinct(sketch_table.read())


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the price percentiles of each building year in one pass, without sorting."""
    return estimate_price_percentiles(read_table(spark, folder, "houses"))


def approx_heavy_owners(spark: SparkSession, folder: str) -> DataFrame:
    """Find the heavy hitters, owners with at least 0.5% of all owned houses, in one pass."""
    return find_frequent_owners(read_table(spark, folder, "houses"))


def approx_loaded_id_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Identify houses that are definitely new, using a compact summary of the target's ids.

    Stores the summary, so later runs can prefilter houses without reading the target.
    """
    houses, target = read_tables(spark, folder, "houses", "loaded_houses")
    summary_table = create_scratch_table(spark, "id-summary", ID_SUMMARY_SCHEMA)
    summary_table.create(build_id_summary(target))
    return flag_maybe_loaded_houses(houses, summary_table.read())
