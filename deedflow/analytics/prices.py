"""House price reports: totals, outliers, comparables and inventory over time."""

from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    date_sub,
    explode,
    lag,
    lead,
    lit,
    sequence,
    try_divide,
    unix_date,
)

from deedflow.functions.numbers import EXACT_INTEGER_TYPE, exact_sum
from deedflow.functions.text import first_matching_label
from deedflow.operators.id_sets import (
    WORD_COLUMN,
    bitmap_agg,
    bitmap_cardinality,
    word_index,
)
from deedflow.operators.joins import skew_aware_join, materialize_join_side
from deedflow.operators.keys import latest_per_key
from deedflow.operators.quantiles import quantiles_per_group
from deedflow.operators.sliding import sliding_sums_per_position, sliding_sums_per_row
from deedflow.register.houses import is_complete_house
from deedflow.sources.folder import read_table


def aggregate_house_totals(houses: DataFrame) -> DataFrame:
    """Aggregate complete houses by building year, floor and unit type, with all subtotals.

    Sums are rolled up from the finest grain. Distinct owner counts are not additive, so they use
    bitmaps, which shuffle far fewer rows than (group, owner) pairs would.
    """
    dimensions = ["year", "floor", "is_single_unit"]
    complete_houses = houses.filter(is_complete_house())
    measures = {
        "house_count": count("*"),
        "total_price": exact_sum("house_price"),
        "total_area": F.sum("area"),
    }
    base_totals = complete_houses.groupBy(*dimensions).agg(
        *(expr.alias(name) for name, expr in measures.items())
    )
    totals = base_totals.cube(*dimensions).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    grouping_sets = [
        [*subset, WORD_COLUMN]
        for n in range(len(dimensions) + 1)
        for subset in combinations(dimensions, n)
    ]
    owner_bitmaps = (
        complete_houses.withColumn(WORD_COLUMN, word_index("owner_id"))
        .groupingSets(grouping_sets, *dimensions, WORD_COLUMN)
        .agg(bitmap_agg("owner_id").alias("owners"))
    )
    return (
        totals.unionByName(owner_bitmaps, allowMissingColumns=True)
        .groupBy(*dimensions)
        .agg(
            F.sum("house_count").alias("house_count"),
            bitmap_cardinality("owners").alias("owner_count"),
            F.sum("total_price").alias("total_price"),
            try_divide(F.sum("total_price").cast("double"), F.sum("total_area")).alias(
                "price_per_area"
            ),
        )
    )


def find_unit_price_outliers(
    houses: DataFrame, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Return houses whose price per unit area is more than ``iqr_multiplier`` times the
    interquartile range below Q1 or above Q3 for their building year.
    """
    unit_prices = houses.filter(
        "area > 0 AND year IS NOT NULL AND house_price IS NOT NULL"
    ).select("id", "year", try_divide("house_price", "area").alias("unit_price"))
    probabilities = {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}
    quartiles = materialize_join_side(
        quantiles_per_group(
            unit_prices, ["year"], "unit_price", spread_by="id", **probabilities
        ),
        "quartiles",
    )
    price = col("unit_price")
    q1 = col("q1")
    q3 = col("q3")
    margin = iqr_multiplier * (q3 - q1)
    outlier_side = first_matching_label(
        {"low": price < q1 - margin, "high": price > q3 + margin}
    )
    return (
        skew_aware_join(unit_prices, quartiles, ["year"], "inner", spread_by="id")
        .select("id", "year", price, q1, q3, outlier_side.alias("side"))
        .filter(col("side").isNotNull())
    )


def compare_with_similar(houses: DataFrame, area_tolerance: int = 5) -> DataFrame:
    """Return each complete house's price and the mean price of other owners' comparable houses.

    Comparables have the same year, floor and bedroom count, and an area within ``area_tolerance``.
    To avoid a pairwise self-join, the owner's own totals are subtracted from the overall totals.
    """
    group_keys = ["year", "floor", "number_of_bedroom"]
    owner_keys = [*group_keys, "owner_id"]
    offsets = (-area_tolerance, area_tolerance)
    complete_houses = houses.filter(is_complete_house()).select(
        "id", "house_price", "area", *owner_keys
    )
    one = lit(1)
    price = col("house_price").cast(EXACT_INTEGER_TYPE)
    with_owner_totals = sliding_sums_per_row(
        complete_houses,
        "area",
        offsets,
        owner_keys,
        spread_by="id",
        own_houses=one,
        own_price=price,
    )
    overall_totals = sliding_sums_per_position(
        complete_houses, "area", offsets, group_keys, all_houses=one, all_price=price
    )
    joined = skew_aware_join(
        with_owner_totals,
        materialize_join_side(overall_totals, "comparables"),
        [*group_keys, "area"],
        "inner",
        spread_by="id",
    )
    comparable_count = col("all_houses") - col("own_houses")
    comparable_total = (col("all_price") - col("own_price")).cast("double")
    return joined.select(
        "id",
        "house_price",
        comparable_count.alias("comparable_count"),
        try_divide(comparable_total, comparable_count).alias("mean_price"),
    )


def compute_daily_inventory(extracts: DataFrame) -> DataFrame:
    """Return the count and total value of known houses as of the end of each calendar day.

    Each house contributes deltas only on the days it was extracted, avoiding a houses-by-days cross
    join. After deduplicating by house and day, each window partition has at most one row per day.
    """
    house_versions = extracts.select(
        "id",
        col("extracted_at").cast("date").alias("day"),
        "extracted_at",
        col("owner_id").isNotNull().alias("is_owned"),
        "house_price",
    )
    measures = {
        "house_count": lit(1),
        "owned_houses": col("is_owned").cast("int"),
        "total_price": coalesce("house_price", lit(0)).cast(EXACT_INTEGER_TYPE),
    }
    house_window = Window.partitionBy("id").orderBy("day")
    day_window = Window.orderBy("day")
    deltas = {
        name: value - lag(value, 1, 0).over(house_window)
        for name, value in measures.items()
    }
    inventory = (
        latest_per_key(house_versions, ["id", "day"], "extracted_at")
        .withColumns(deltas)
        .groupBy("day")
        .agg(*(F.sum(name).alias(name) for name in deltas))
        .withColumns({name: F.sum(name).over(day_window) for name in deltas})
        .withColumn(
            "last_day", coalesce(date_sub(lead("day").over(day_window), 1), "day")
        )
    )
    epoch_day = explode(sequence(unix_date("day"), unix_date("last_day")))
    return inventory.withColumn("day_no", epoch_day).select(
        date_from_unix_date("day_no").alias("day"), *deltas
    )


def price_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate houses by building year, floor and unit type, with subtotals for dashboards."""
    return aggregate_house_totals(read_table(spark, tables_dir, "houses"))


def price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find price outliers within each building year, such as those caused by unit errors."""
    return find_unit_price_outliers(read_table(spark, tables_dir, "houses"))


def comparable_house_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each house's price with the mean price of other owners' comparable houses."""
    return compare_with_similar(read_table(spark, tables_dir, "houses"))


def daily_stock_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconstruct the daily count and total value of known houses from the extracts."""
    return compute_daily_inventory(read_table(spark, tables_dir, "house_extracts"))
