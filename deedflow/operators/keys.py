"""Per-key deduplication and aggregation. Each operator reduces a key's rows before the shuffle."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, max_by, min_by
from pyspark.sql.types import ArrayType, StructType


def latest_per_key(df: DataFrame, key_cols: Sequence[str], order_col: str) -> DataFrame:
    """Return the row with the maximum ``order_col`` per key. Tied rows must be identical."""
    return _deduplicate_by_key(df, key_cols, max_by, order_col)


def earliest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Return the row with the minimum ``order_col`` per key. Tied rows must be identical."""
    return _deduplicate_by_key(df, key_cols, min_by, order_col)


def _deduplicate_by_key(
    df: DataFrame,
    key_cols: Sequence[str],
    agg_func: Callable[[str, str], Column],
    order_col: str,
) -> DataFrame:
    agg_exprs = (
        agg_func(name, order_col).alias(name)
        for name in df.columns
        if name not in key_cols
    )
    return df.groupBy(*key_cols).agg(*agg_exprs)


def deduplicate_within_batches(
    df: DataFrame, key_cols: Sequence[str], newest_by: str | None = None
) -> DataFrame:
    """Deduplicate by key within each Arrow batch, without a shuffle or state.

    Stateful streaming operators send every row of a key to one task. This reduces a hot key to one
    row per batch: the row with the maximum ``newest_by``, or any row if they are all identical.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for input_batch in batches:
            batch = (
                input_batch.sort_by([(newest_by, "descending")])
                if newest_by
                else input_batch
            )
            is_duplicate = (
                batch.select(list(key_cols))
                .to_pandas(integer_object_nulls=True)
                .duplicated()
            )
            yield batch.filter(pa.array(~is_duplicate))

    return df.mapInArrow(deduplicate_batches, df.schema)


def collect_within_batches(
    df: DataFrame, key_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Collect each key's values into the array ``output_col``, without a shuffle or state.

    Spark cannot aggregate a stream before a join without a watermark. This emits one row per key
    and Arrow batch, so array length is bounded by the batch size, even for hot keys.
    """

    def collect_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = (
                pa.table(batch)
                .group_by(key_col, use_threads=False)
                .aggregate([(value_col, "list")])
            )
            yield from pa.table(
                {key_col: grouped[key_col], output_col: grouped[f"{value_col}_list"]}
            ).to_batches()

    schema = StructType([df.schema[key_col]]).add(
        output_col, ArrayType(df.schema[value_col].dataType)
    )
    return df.select(key_col, value_col).mapInArrow(collect_batches, schema)


def top_n_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank: str,
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, numbered from 1 in the column ``rank``.

    Spark applies the limit on both sides of the shuffle, so no task sends more than ``n`` rows per
    key. This holds for ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn(rank, row_number).where(col(rank) <= n)


def count_rows_per_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the row count per key in the column ``copies``."""
    return df.groupBy(*key_cols).agg(count("*").alias("copies"))


def count_versions_per_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the row count (``copies``) and distinct row count (``versions``) per key."""
    return (
        count_rows_per_key(df, df.columns)
        .groupBy(*key_cols)
        .agg(F.sum("copies").alias("copies"), count("*").alias("versions"))
    )


def compare_row_counts(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return each distinct row with its counts in ``source_rows`` and ``target_rows``.

    The DataFrames are equal as multisets if and only if the two counts match on every row.
    """
    combined_df = source_df.withColumn("_in_source", lit(True)).unionByName(
        target_df.withColumn("_in_source", lit(False))
    )
    return combined_df.groupBy(*source_df.columns).agg(
        count_if("_in_source").alias("source_rows"),
        count_if(~col("_in_source")).alias("target_rows"),
    )
