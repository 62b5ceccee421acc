"""Running totals, lag/lead values and row numbers over ordered data too large for one task.

Spark evaluates each window partition in a single task. These operators range-partition the rows
instead, apply a window within each range partition, and merge in the contribution of the other
partitions from a summary with one row per partition.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from deedflow.functions.gaps import all_of, any_of
from deedflow.sources.scratch import stage_with_metrics

_PARTITION_ID_COLUMN = "_slice"


@dataclass(frozen=True, eq=False)
class CumulativeAggregate:
    """An aggregate over all preceding or all following rows; null if there are none."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]
    looks_ahead: bool


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


def sum_before(value: Column | str) -> CumulativeAggregate:
    """Define a sum over the preceding rows."""
    return CumulativeAggregate(value, F.sum, _null_safe_add, looks_ahead=False)


def sum_after(value: Column | str) -> CumulativeAggregate:
    """Define a sum over the following rows."""
    return CumulativeAggregate(value, F.sum, _null_safe_add, looks_ahead=True)


def max_before(value: Column | str) -> CumulativeAggregate:
    """Define a maximum over the preceding rows; equivalent to ``lag`` for an increasing value."""
    return CumulativeAggregate(value, F.max, greatest, looks_ahead=False)


def min_after(value: Column | str) -> CumulativeAggregate:
    """Define a minimum over the following rows; equivalent to ``lead`` for an increasing value."""
    return CumulativeAggregate(value, F.min, least, looks_ahead=True)


def running_in_small_groups(
    rows: DataFrame,
    order_cols: Sequence[str],
    groups: Sequence[str] = (),
    **aggregates: CumulativeAggregate,
) -> DataFrame:
    """Like ``running``, but use plain window functions, for groups known to fit in one task."""

    def build_window_expr(agg: CumulativeAggregate) -> Column:
        direction = desc if agg.looks_ahead else asc
        window = Window.partitionBy(*groups).orderBy(*map(direction, order_cols))
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return agg.aggregate(agg.value).over(frame)

    return rows.withColumns(
        {name: build_window_expr(agg) for name, agg in aggregates.items()}
    )


def running(
    rows: DataFrame,
    order_cols: Sequence[str],
    groups: Sequence[str] = (),
    **aggregates: CumulativeAggregate,
) -> DataFrame:
    """Add a column per cumulative aggregate, by ascending ``order_cols`` within groups of any size.

    ``order_cols`` must be unique within each group.
    """
    staged_df, num_partitions = _stage_range_partitions(
        rows.repartitionByRange(*groups, *order_cols)
    )
    window_keys = [*groups, _PARTITION_ID_COLUMN]
    if num_partitions == 1:
        return running_in_small_groups(
            staged_df, order_cols, window_keys, **aggregates
        ).drop(_PARTITION_ID_COLUMN)
    repartitioned_df = staged_df.repartitionById(num_partitions, _PARTITION_ID_COLUMN)
    local_aggs_df = running_in_small_groups(
        repartitioned_df, order_cols, window_keys, **aggregates
    ).alias("inside")
    offsets_df = _compute_partition_offsets(staged_df, groups, aggregates).alias(
        "outside"
    )
    join_condition = all_of(
        col(f"inside.{name}").eqNullSafe(col(f"outside.{name}")) for name in window_keys
    )
    return local_aggs_df.join(broadcast(offsets_df), join_condition, "left").select(
        *(f"inside.{name}" for name in rows.columns),
        *(
            agg.merge(col(f"inside.{name}"), col(f"outside.{name}")).alias(name)
            for name, agg in aggregates.items()
        ),
    )


def _stage_range_partitions(partitioned_df: DataFrame) -> tuple[DataFrame, int]:
    """Stage range-partitioned rows with their partition id; return them and the partition count.

    Range boundaries are sampled, so staging is needed to keep them stable across reuse and retries.
    """
    with_partition_id_df = partitioned_df.withColumn(
        _PARTITION_ID_COLUMN, spark_partition_id()
    )
    staged_df, metrics = stage_with_metrics(
        with_partition_id_df, "slices", last_slice=F.max(_PARTITION_ID_COLUMN)
    )
    return staged_df, metrics["last_slice"] + 1


def _compute_partition_offsets(
    staged_df: DataFrame,
    groups: Sequence[str],
    aggregates: dict[str, CumulativeAggregate],
) -> DataFrame:
    """Compute the contribution of each group's rows in other partitions. Returns at most two rows
    per partition, since only its first and last groups can cross a partition boundary.
    """
    totals_df = staged_df.groupBy(*groups, _PARTITION_ID_COLUMN).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    offset_aggs = {name: replace(agg, value=name) for name, agg in aggregates.items()}
    offsets_df = running_in_small_groups(
        totals_df, [_PARTITION_ID_COLUMN], groups, **offset_aggs
    )
    return offsets_df.filter(any_of(col(name).isNotNull() for name in aggregates))


def with_row_number(
    rows: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers ordered by ``order_by``, using a single shuffle."""
    indexed_df = range_partition_and_sort(rows, *order_by).withColumn(
        "_place", monotonically_increasing_id()
    )
    staged_df, num_partitions = _stage_range_partitions(indexed_df)
    if num_partitions == 1:
        return staged_df.select(
            *rows.columns, (col("_place") + start).alias(output_col)
        )
    sizes_df = staged_df.groupBy(_PARTITION_ID_COLUMN).agg(
        count("*").alias("rows"), F.min("_place").alias("first")
    )
    offsets_df = running_in_small_groups(
        sizes_df, [_PARTITION_ID_COLUMN], earlier=sum_before("rows")
    ).select(
        _PARTITION_ID_COLUMN,
        (coalesce("earlier", lit(0)) - col("first")).alias("_shift"),
    )
    row_number = col("_place") + col("_shift") + start
    # Safe to broadcast: there is one offset per partition, regardless of data volume.
    return staged_df.join(broadcast(offsets_df), _PARTITION_ID_COLUMN).select(
        *rows.columns, row_number.alias(output_col)
    )


def range_partition_and_sort(rows: DataFrame, *sort_keys: Column | str) -> DataFrame:
    """Range-partition and sort so that each output file is sorted and covers its own key range."""
    return rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
