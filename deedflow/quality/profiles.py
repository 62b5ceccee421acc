"""Column profiling: missing values, summary statistics, lossy casts and distribution drift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    isnan,
    lit,
    stddev_pop,
    try_divide,
    when,
)
from pyspark.sql.types import StringType, StructField

from deedflow.functions.gaps import is_floating
from deedflow.functions.numbers import is_finite, sum_or_zero
from deedflow.functions.text import first_matching_label, is_blank
from deedflow.functions.times import floor_time
from deedflow.operators.conform import is_lossy_cast
from deedflow.operators.joins import skew_aware_join
from deedflow.operators.quantiles import median, rank_distinct_values
from deedflow.operators.reshape import (
    aggregate_to_rows,
    unpivot_finite_values,
    union_with_label,
)
from deedflow.register.houses import (
    NUMERIC_COLUMNS,
    is_complete_house,
    with_loaded_flag,
)
from deedflow.schemas import TARGET_SCHEMA
from deedflow.session import create_local_df
from deedflow.sources.folder import read_table, read_tables, read_tables_by_name
from deedflow.sources.scratch import stage_with_metrics

DRIFT_COLUMNS = (
    "area",
    "number_of_bedroom",
    "number_of_bathroom",
    "year",
    "plot_size",
    "floor",
    "is_plot_owned",
    "parking_lot_owned",
    "is_single_unit",
)

_FILLED, _NULL, _NAN, _BLANK = range(4)


def profile_missing_values(df: DataFrame) -> DataFrame:
    """Count each column's nulls, NaNs and blanks, and the rows where it is the only null or NaN.

    Rows are pre-aggregated by their missing-value pattern, since there are few distinct patterns.
    """
    pattern_counts = df.groupBy(*map(_classify_missing_value, df.schema)).agg(
        count("*").alias("_rows")
    )
    # Add a zero-count pattern so that an empty table still produces a row for each column.
    placeholder_df = create_local_df(
        df.sparkSession, [[0] * len(pattern_counts.columns)], pattern_counts.schema
    )
    missing_per_row = sum(
        col(name).isin(_NULL, _NAN).cast("int") for name in df.columns
    )
    unpivoted_df = (
        pattern_counts.union(placeholder_df)
        .withColumn("_gaps", missing_per_row)
        .unpivot(["_rows", "_gaps"], df.columns, "column_name", "state")
    )
    state = col("state")
    conditions = {
        "row_count": lit(True),
        "null_rows": state == _NULL,
        "nan_rows": state == _NAN,
        "blank_rows": state == _BLANK,
        "sole_gap_rows": state.isin(_NULL, _NAN) & (col("_gaps") == 1),
    }
    return unpivoted_df.groupBy("column_name").agg(
        *(
            sum_or_zero(when(condition, col("_rows"))).alias(name)
            for name, condition in conditions.items()
        )
    )


def _classify_missing_value(field: StructField) -> Column:
    value = col(field.name)
    state = when(value.isNull(), _NULL)
    if is_floating(field):
        state = state.when(isnan(value), _NAN)
    if isinstance(field.dataType, StringType):
        state = state.when(is_blank(value), _BLANK)
    return state.otherwise(_FILLED).alias(field.name)


def profile_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact counts, min, max, mean, median and stddev over each column's finite values."""

    def build_summary_aggs(name: str) -> dict[str, Column]:
        value = when(is_finite(col(name)), col(name).cast("double"))
        return {
            "value_count": count(value),
            "min_value": F.min(value),
            "max_value": F.max(value),
            "mean_value": avg(value),
            "stddev_value": stddev_pop(value),
        }

    ranked_df = rank_distinct_values(
        unpivot_finite_values(df, columns), ["column_name"], ["value", "whole"]
    )
    rank_stats = ranked_df.groupBy("column_name").agg(
        count("*").alias("distinct_values"), median("value").alias("median_value")
    )
    summary_stats = aggregate_to_rows(
        df, "column_name", {name: build_summary_aggs(name) for name in columns}
    )
    return summary_stats.join(broadcast(rank_stats), "column_name", "left").select(
        "column_name",
        "value_count",
        coalesce("distinct_values", lit(0)).alias("distinct_values"),
        "min_value",
        "max_value",
        "mean_value",
        "median_value",
        "stddev_value",
    )


def profile_lossy_casts(houses: DataFrame, persons: DataFrame) -> DataFrame:
    """Count the complete houses whose value each narrower target column would alter or reject."""
    downcast_columns = ("number_of_bedroom", "number_of_bathroom", "house_price")
    loss_conditions = {
        name: is_lossy_cast(TARGET_SCHEMA[name]) for name in downcast_columns
    }
    loss_conditions["time_stamp"] = floor_time(col("time_stamp")) != col("time_stamp")
    loss_conditions["owner_full_name"] = col("is_known").isNull()
    known_owners = persons.select(
        col("id").alias("owner_id"), lit(True).alias("is_known")
    )
    joined_df = skew_aware_join(
        houses.filter(is_complete_house()),
        known_owners,
        ["owner_id"],
        "left",
        spread_by="id",
    )
    aggregations = {
        name: {
            "checked_rows": count("*"),
            "affected_rows": count_if(is_affected),
            "first_id": F.min(when(is_affected, col("id"))),
        }
        for name, is_affected in loss_conditions.items()
    }
    return aggregate_to_rows(joined_df, "column_name", aggregations)


def measure_pending_drift(houses: DataFrame, target: DataFrame) -> DataFrame:
    """Measure per-column distribution drift between pending and loaded complete houses.

    ``distance`` is the total variation distance: 0 if the distributions are identical, 1 if they
    have no value in common.
    """
    flagged_df = with_loaded_flag(houses.filter(is_complete_house()), target)
    value_counts = flagged_df.groupingSets(
        [[name] for name in DRIFT_COLUMNS], *DRIFT_COLUMNS
    ).agg(
        count_if("is_loaded").alias("loaded"),
        count_if(~col("is_loaded")).alias("pending"),
    )
    column_label = first_matching_label(
        {name: col(name).isNotNull() for name in DRIFT_COLUMNS}
    )
    is_first_column = col("column_name") == DRIFT_COLUMNS[0]
    staged_df, totals = stage_with_metrics(
        value_counts.select(column_label.alias("column_name"), "loaded", "pending"),
        "value-counts",
        loaded=F.sum(when(is_first_column, col("loaded"))),
        pending=F.sum(when(is_first_column, col("pending"))),
    )
    loaded_rows, pending_rows = (
        lit(totals[status]).cast("bigint") for status in ("loaded", "pending")
    )
    frequency_diff = F.abs(
        try_divide("loaded", loaded_rows) - try_divide("pending", pending_rows)
    )

    def build_drift_aggs(name: str) -> dict[str, Column]:
        matches_column = col("column_name") == name
        distance = F.sum(when(matches_column, frequency_diff)) / 2
        return {
            "loaded_rows": loaded_rows,
            "pending_rows": pending_rows,
            "distance": when(distance > 1, 1.0).otherwise(distance),
            "unseen_values": count_if(matches_column & (col("loaded") == 0)),
        }

    return aggregate_to_rows(
        staged_df,
        "column_name",
        {name: build_drift_aggs(name) for name in DRIFT_COLUMNS},
    )


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing values per source column, to see which causes the most rejected rows."""
    tables = read_tables_by_name(spark, folder, "persons", "houses")
    return union_with_label(
        "table_name", {name: profile_missing_values(df) for name, df in tables.items()}
    )


def numeric_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact summary statistics per numeric house column, to check ranges and types."""
    return profile_numeric_columns(read_table(spark, folder, "houses"), NUMERIC_COLUMNS)


def conversion_loss_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the values that the target's narrower, non-nullable types would alter or reject."""
    return profile_lossy_casts(*read_tables(spark, folder, "houses", "persons"))


def pending_distribution_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure per-column distribution drift between pending and loaded houses before a load."""
    return measure_pending_drift(*read_tables(spark, folder, "houses", "loaded_houses"))
