"""Join helpers that minimize shuffling and handle key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64

from deedflow.operators.skew import find_hot_keys
from deedflow.sources.scratch import stage, stage_with_metrics


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, without computing the DataFrame."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's broadcast threshold."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def materialize_join_side(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a join side that is likely to be much smaller than its source table.

    Spark estimates its size from the source table, and has already shuffled the other side by the
    time runtime statistics are available. ``df`` is therefore staged, unless the estimate already
    allows a broadcast.
    """
    return df if can_broadcast(df) else stage(df, purpose)


def skew_aware_join(
    df: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str,
    spread_by: Column | str,
) -> DataFrame:
    """Join a DataFrame that may have hot keys to one that has few rows per key.

    If ``other`` is small, Spark broadcasts it and skew does not matter. Otherwise each hot key is
    salted with a hash of ``spread_by``, and only the hot keys' rows in ``other`` are replicated for
    each salt value. ``spread_by`` must vary within a key and be deterministic across task retries.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the repeated rows")
    hot_keys = None if can_broadcast(other) else find_hot_keys(df, on)
    if not hot_keys:
        return df.join(other, list(on), how)
    num_salts = hot_keys.pieces()
    salted = df.withColumn("_piece", pmod(xxhash64(spread_by), num_salts))
    replicated = other.withColumn("_piece", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*on, "_piece"], how).drop("_piece")


def filter_by_keys(
    df: DataFrame, keys: DataFrame, key: str, spread_by: str | None = None
) -> DataFrame:
    """Semi-join a large table to a typically small set of ``keys`` on the integer column ``key``.

    The keys are staged first, so their min/max range enables file skipping and, if they can be
    broadcast, the table is not shuffled. Pass ``spread_by`` if the table may have hot keys.
    """
    distinct_keys = keys.select(key).distinct()
    if can_broadcast(df):
        return df.join(distinct_keys, key, "left_semi")
    distinct_keys, bounds = stage_with_metrics(
        distinct_keys, "keys", lowest=F.min(key), highest=F.max(key)
    )
    in_range = df.filter(col(key).between(bounds["lowest"], bounds["highest"]))
    if spread_by:
        return skew_aware_join(in_range, distinct_keys, [key], "left_semi", spread_by)
    return in_range.join(distinct_keys, key, "left_semi")
