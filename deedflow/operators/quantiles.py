"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects all of a group's distinct values in one task. These operators count
equal values before the shuffle and derive their ranks from distributed running totals.
"""

from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, col, count, when

from deedflow.functions.numbers import log_bucket
from deedflow.operators.joins import skew_aware_join, materialize_join_side
from deedflow.operators.ordering import (
    running,
    running_in_small_groups,
    sum_after,
    sum_before,
)

HALF = Fraction(1, 2)

_BUCKET_WIDTH = 0.004


def rank_distinct_values(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    weight: str | None = None,
    along: Callable[..., DataFrame] = running,
) -> DataFrame:
    """Return one row per group and distinct ``order_cols`` value, for ``quantile`` and ``median``.

    ``copies`` is the value's frequency; ``below`` and ``above`` count the group's rows with smaller
    and larger values. Rows are weighted by the ``weight`` column if one is given.
    """
    frequency = count("*") if weight is None else F.sum(weight)
    counts_df = rows.groupBy(*group_cols, *order_cols).agg(frequency.alias("copies"))
    ranked_df = along(
        counts_df,
        order_cols,
        group_cols,
        below=sum_before("copies"),
        above=sum_after("copies"),
    )
    return ranked_df.fillna(0, ["below", "above"])


def quantile(value: str, probability: Fraction) -> Column:
    """Build an aggregate for the value at rank ``ceil(probability * n)`` in a group of n values."""
    cumulative_count = col("below") + col("copies")
    reaches_rank = (
        cumulative_count * probability.denominator
        >= (cumulative_count + col("above")) * probability.numerator
    )
    return F.min(when(reaches_rank, col(value)))


def median(value: str) -> Column:
    """Build an aggregate for the median, averaging the two middle values if the count is even."""
    is_past_midpoint = col("below") + col("copies") > col("above")
    return quantile(value, HALF) / 2 + F.min(when(is_past_midpoint, col(value))) / 2


def quantiles_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    value: str,
    spread_by: str,
    **probabilities: Fraction
) -> DataFrame:
    """Compute exact quantiles per group for a high-cardinality column of finite doubles.

    The first pass builds a fine-grained histogram to locate each quantile's bucket. The second
    ranks individual values only in those buckets, and every other bucket as a whole.
    Group keys and values must not be null.
    """
    bucketed_df = rows.withColumn("_bucket", log_bucket(col(value), _BUCKET_WIDTH))
    target_buckets_df = (
        rank_distinct_values(
            bucketed_df, group_cols, ["_bucket"], along=running_in_small_groups
        )
        .groupBy(*group_cols)
        .agg(
            array(
                *(
                    quantile("_bucket", probability)
                    for probability in probabilities.values()
                )
            ).alias("_wanted")
        )
    )
    joined_df = skew_aware_join(
        bucketed_df,
        materialize_join_side(target_buckets_df, "buckets"),
        group_cols,
        "inner",
        spread_by,
    )
    candidate_value = when(array_contains("_wanted", col("_bucket")), col(value))
    return (
        rank_distinct_values(
            joined_df.withColumn(value, candidate_value), group_cols, ["_bucket", value]
        )
        .groupBy(*group_cols)
        .agg(
            *(
                quantile(value, probability).alias(name)
                for name, probability in probabilities.items()
            )
        )
    )
