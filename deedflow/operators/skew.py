"""Data skew handling: detect hot keys with too many rows for one task and process them separately."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    desc,
    expr,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from deedflow.session import shuffle_partitions

ROW_SALT_COLUMN = "_row_tag"

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 5
# Splits are hash-partitioned, so many small ones are needed to balance the partitions.
_SPLITS_PER_PARTITION = 64

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class HotKeys:
    """Keys that would each fill at least half a shuffle partition.

    ``hashes`` maps each key's hash to its number of splits, which is proportional to its share of
    the rows. These estimates affect only how work is distributed, never the results.
    """

    columns: Sequence[str]
    hashes: Mapping[int, int]

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def holds_row(self) -> Column:
        """Return a predicate that is true for rows with a hot key and is never null."""
        quoted_columns = ", ".join(f"`{name}`" for name in self.columns)
        return expr(
            f"xxhash64({quoted_columns}) IN ({', '.join(f'{key_hash}L' for key_hash in self.hashes)})"
        )

    def pieces(self) -> Column:
        """Return the number of splits for the row's key, or 1 if the key is not hot."""
        map_entries = ", ".join(
            f"{key_hash}L, {num_splits}L"
            for key_hash, num_splits in self.hashes.items()
        )
        hot_key_splits = expr(f"map({map_entries})")[xxhash64(*self.columns)]
        return when(self.holds_row(), hot_key_splits).otherwise(1)


def find_hot_keys(rows: DataFrame, columns: Sequence[str]) -> HotKeys:
    """Estimate the hot keys from a sample of the key columns. Null counts as a key."""
    num_partitions = shuffle_partitions(rows.sparkSession)
    # The grand total sorts first, and at most 2 * num_partitions keys can each fill half a partition.
    key_counts = (
        rows.select(xxhash64(*columns).alias("hash"))
        .sample(fraction=_SAMPLE_FRACTION, seed=0)
        .rollup("hash")
        .agg(count("*").alias("rows"))
        .filter(col("rows") >= _MIN_SAMPLED_ROWS)
        .orderBy(desc("rows"), asc_nulls_first("hash"))
        .take(1 + 2 * num_partitions)
    )
    if len(key_counts) < 2:
        return HotKeys(columns, {})
    total, *top_keys = key_counts
    rows_per_partition = total.rows / num_partitions
    splits_by_hash = {
        key.hash: math.ceil(key.rows / rows_per_partition * _SPLITS_PER_PARTITION)
        for key in top_keys
        if key.rows >= rows_per_partition / 2
    }
    return HotKeys(columns, splits_by_hash)


def apply_with_skew_split(
    rows: DataFrame, key: Sequence[str], ordinary: Transform, crowded: Transform
) -> DataFrame:
    """Apply ``crowded`` to rows with hot keys and ``ordinary`` to the rest, then union the results.

    ``ordinary`` can safely process a whole key in one task; only hot keys incur splitting overhead.
    """
    hot_keys = find_hot_keys(rows, key)
    if not hot_keys:
        return ordinary(rows)
    is_hot = hot_keys.holds_row()
    return ordinary(rows.filter(~is_hot)).unionByName(crowded(rows.filter(is_hot)))


def with_row_salt(df: DataFrame) -> DataFrame:
    """Add ``ROW_SALT_COLUMN`` so that even identical rows can be distributed across tasks.

    The salt is the row's position in the scan, so it is stable across retries only for rows read
    directly from files.
    """
    return df.withColumn(ROW_SALT_COLUMN, monotonically_increasing_id())
