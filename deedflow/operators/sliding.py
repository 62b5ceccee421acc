"""Sliding-window sums over integer positions, such as areas or hours.

Each sum covers the rows in the same group whose position is within ``offsets`` of the current row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, sequence

from deedflow.functions.numbers import floor_div
from deedflow.operators.joins import skew_aware_join, materialize_join_side
from deedflow.operators.skew import apply_with_skew_split

_BAND_WIDTH = 512


def with_sliding_sums(
    rows: DataFrame,
    position_col: str,
    offsets: tuple[int, int],
    group_cols: Sequence[str] = (),
    **sums: Column | str,
) -> DataFrame:
    """Add sliding sums to data with only a few rows per group and position.

    Positions are bucketed into fixed-width bands to bound the size of each window partition. Rows
    near a band boundary are replicated into the adjacent band.
    """
    lower_offset, upper_offset = offsets
    position = col(position_col).cast("bigint")
    overlapping_bands = sequence(
        floor_div(position - max(upper_offset, 0), _BAND_WIDTH),
        floor_div(position - min(lower_offset, 0), _BAND_WIDTH),
    )
    window = (
        Window.partitionBy(*group_cols, "_band")
        .orderBy(position)
        .rangeBetween(lower_offset, upper_offset)
    )
    sum_exprs = {
        name: coalesce(F.sum(value).over(window), lit(0))
        for name, value in sums.items()
    }
    return (
        rows.withColumn("_band", explode(overlapping_bands))
        .withColumns(sum_exprs)
        .filter(col("_band") == floor_div(position, _BAND_WIDTH))
        .drop("_band")
    )


def sliding_sums_per_position(
    rows: DataFrame,
    position_col: str,
    offsets: tuple[int, int],
    group_cols: Sequence[str],
    **sums: Column,
) -> DataFrame:
    """Return sliding sums per distinct group and position, for any number of rows per position."""
    key_cols = [*group_cols, position_col]
    partial_sums = (F.sum(value).alias(f"_{name}") for name, value in sums.items())
    preaggregated_df = rows.groupBy(*key_cols).agg(*partial_sums)
    sums_df = with_sliding_sums(
        preaggregated_df,
        position_col,
        offsets,
        group_cols,
        **{name: f"_{name}" for name in sums},
    )
    return sums_df.select(*key_cols, *sums)


def sliding_sums_per_row(
    rows: DataFrame,
    position_col: str,
    offsets: tuple[int, int],
    group_cols: Sequence[str],
    spread_by: str,
    **sums: Column,
) -> DataFrame:
    """Add sliding sums in a single shuffle, for data whose groups are mostly small.

    Hot groups are instead pre-aggregated to one row per position and joined back to their rows.
    Group keys and positions must not be null.
    """

    def sum_with_window(non_skewed_df: DataFrame) -> DataFrame:
        return with_sliding_sums(
            non_skewed_df, position_col, offsets, group_cols, **sums
        )

    def sum_with_join(skewed_df: DataFrame) -> DataFrame:
        sums_df = materialize_join_side(
            sliding_sums_per_position(
                skewed_df, position_col, offsets, group_cols, **sums
            ),
            "sums",
        )
        return skew_aware_join(
            skewed_df, sums_df, [*group_cols, position_col], "inner", spread_by
        )

    return apply_with_skew_split(rows, group_cols, sum_with_window, sum_with_join)
