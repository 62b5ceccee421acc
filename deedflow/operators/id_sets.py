"""Exact sets of 64-bit ids, represented as bitmap tables.

A set has one row per ``word``, a range of 64 possible ids, whose ``bits`` mark the members. Serial
ids that are clustered in files compress up to 64-fold before the shuffle, and duplicates of an id
collapse to one bit. Sparse ids cost no more than a ``distinct``. Intersection and difference are
computed word by word, without reading the original rows.
"""

from heapq import nlargest
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    shiftleft,
    shiftright,
    when,
)

from deedflow.functions.gaps import any_of
from deedflow.functions.numbers import log_bucket
from deedflow.operators.joins import can_broadcast, materialize_join_side
from deedflow.sources.scratch import stage

WORD_COLUMN = "word"
IDS_PER_WORD = 64

_WORD_SHIFT = 6
# Yields fewer than 4,500 buckets for 64-bit ids.
_AGE_BUCKET_WIDTH = 0.01


def word_index(id_column: str = "id") -> Column:
    """Return the index of the bitmap word containing an id, aliased as ``word``."""
    return shiftright(id_column, _WORD_SHIFT).alias(WORD_COLUMN)


def bitmap_agg(id_column: str = "id", condition: Column | None = None) -> Column:
    """Aggregate ids into a bitmap per ``word_index`` group, optionally filtered by ``condition``."""
    bit = expr(f"shiftleft(1L, {_bit_position_sql(id_column)})")
    return bit_or(bit if condition is None else when(condition, bit).otherwise(0))


def bitmap_cardinality(bits: Column | str) -> Column:
    """Return an aggregate that counts the set bits across all words."""
    return coalesce(F.sum(bit_count(bits)), lit(0))


def bitmap_and_not(bits: str, other: str) -> Column:
    """Return the bits not set in ``other``, treating a null ``other`` (a missing word) as empty."""
    return col(bits).bitwiseAND(bitwise_not(coalesce(other, lit(0))))


def bits_below_id(bits: str) -> Column:
    """Mask the word containing ``id`` to keep only the members lower than ``id``."""
    return col(bits).bitwiseAND(expr(f"~shiftleft(-1L, {_bit_position_sql('id')})"))


def bitmap_max_id(bits: Column) -> Column:
    """Return the maximum id in the bits of ``word``, or null if no bit is set."""
    return when(
        bits != 0, shiftleft(WORD_COLUMN, _WORD_SHIFT) + (length(F.bin(bits)) - 1)
    )


def bitmap_contains_id(bits: str = "bits") -> Column:
    """Return whether the bit for ``id`` is set in its word; false if the bits are null."""
    return expr(f"getbit(`{bits}`, {_bit_position_sql('id')}) <=> 1")


def build_id_bitmap(df: DataFrame) -> DataFrame:
    """Build a bitmap of the ``id`` column, with each word's input row count in ``rows``."""
    return df.groupBy(word_index()).agg(
        bitmap_agg().alias("bits"), count("*").alias("rows")
    )


def flag_ids_in_bitmap(df: DataFrame, bitmap: DataFrame, flag_column: str) -> DataFrame:
    """Add a column indicating whether ``id`` is in the bitmap.

    If the ids in ``df`` are unique, no join key has more than 64 rows.
    """
    joined = df.withColumn(WORD_COLUMN, word_index()).join(
        bitmap.select(WORD_COLUMN, "bits"), WORD_COLUMN, "left"
    )
    return joined.select(*df.columns, bitmap_contains_id().alias(flag_column))


def flag_shared_ids(df: DataFrame, other: DataFrame, flag_column: str) -> DataFrame:
    """Add a column indicating whether ``id`` also occurs in ``other``.

    ``df`` is not shuffled if either the ids in ``other`` or those missing from it can be broadcast.
    """
    other_bitmap = materialize_join_side(build_id_bitmap(other), "ids")
    if can_broadcast(other_bitmap):
        return flag_ids_in_bitmap(df, other_bitmap, flag_column)
    joined = build_id_bitmap(df).join(
        other_bitmap.select(WORD_COLUMN, col("bits").alias("present")),
        WORD_COLUMN,
        "left",
    )
    missing_bitmap = joined.select(
        WORD_COLUMN, bitmap_and_not("bits", "present").alias("bits")
    ).filter("bits <> 0")
    return flag_ids_in_bitmap(df, stage(missing_bitmap, "ids"), flag_column).withColumn(
        flag_column, ~col(flag_column)
    )


def filter_by_bitmap(df: DataFrame, bitmap: DataFrame) -> DataFrame:
    """Return the rows whose ``id`` is in the bitmap."""
    joined = df.withColumn(WORD_COLUMN, word_index()).join(
        bitmap.select(WORD_COLUMN, "bits"), WORD_COLUMN
    )
    return joined.filter(bitmap_contains_id()).select(df.columns)


def explode_bitmap(bitmap: DataFrame, bits: str = "bits") -> DataFrame:
    """Return one row per set bit, with its word's columns and the corresponding ``id``."""
    positions = bitmap.withColumn(
        "_place", explode(expr(f"sequence(0, {IDS_PER_WORD - 1})"))
    )
    ids = positions.withColumn(
        "id", shiftleft(WORD_COLUMN, _WORD_SHIFT) + col("_place")
    )
    return ids.filter(bitmap_contains_id(bits)).drop("_place")


def build_id_range_filter(df: DataFrame, max_ranges: int = 16) -> Column:
    """Build an ``id`` predicate that matches all ids in ``df`` and lets a scan skip most others.

    The predicate consists of a few ranges that exclude the widest gaps. Gaps are found by bucketing
    the distance from the maximum id on a log scale, so late-arriving houses do not widen the range
    covering the recent ones.
    """
    max_id = df.agg(F.max("id")).scalar().cast("double")
    age_bucket = log_bucket(max_id - col("id"), _AGE_BUCKET_WIDTH)
    bucketed = df.dropna(subset="id").withColumn("age", age_bucket)
    id_ranges = sorted(
        row[1:]
        for row in bucketed.groupBy("age").agg(F.min("id"), F.max("id")).collect()
    )
    if not id_ranges:
        return lit(False)
    gaps = [(before[1], after[0]) for before, after in pairwise(id_ranges)]
    widest_gaps = sorted(
        nlargest(max_ranges - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    bounds = [id_ranges[0][0], *chain(*widest_gaps), id_ranges[-1][1]]
    return any_of(map(col("id").between, bounds[::2], bounds[1::2]))


def _bit_position_sql(id_column: str) -> str:
    """Return SQL for an id's zero-based bit position within its word."""
    return f"int(`{id_column}` & {IDS_PER_WORD - 1})"
