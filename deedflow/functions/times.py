"""Arithmetic on timestamps without time zone (TIMESTAMP_NTZ).

``date_trunc`` and ``unix_micros`` convert through the session time zone, which shifts local times
that fall in a daylight saving gap. These expressions return the same result in every time zone.
"""

from collections.abc import Iterable
from datetime import date, datetime
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, floor, when, window


def interval_seconds(seconds: int) -> Column:
    """Return an interval literal of the given number of seconds."""
    return expr(f"INTERVAL {seconds} SECONDS")


def to_local_timestamp(timestamp: datetime) -> Column:
    """Convert a datetime to a TIMESTAMP_NTZ literal."""
    return expr(f"TIMESTAMP_NTZ '{timestamp}'")


def is_on_dates(column: str, dates: Iterable[date]) -> Column:
    """Check whether a timestamp falls on any of the dates, using ranges for predicate pushdown."""
    indexed_dates = enumerate(sorted(set(dates)))
    ranges = []
    for _, group in groupby(indexed_dates, lambda item: item[1].toordinal() - item[0]):
        consecutive_dates = [day for _, day in group]
        start = f"{consecutive_dates[0]} 00:00:00"
        end = f"{consecutive_dates[-1]} 23:59:59.999999"
        ranges.append(
            f"`{column}` BETWEEN TIMESTAMP_NTZ '{start}' AND TIMESTAMP_NTZ '{end}'"
        )
    return expr(" OR ".join(ranges) or "false")


def floor_time(timestamp: Column, step_seconds: int = 1) -> Column:
    """Round a timestamp down to a multiple of ``step_seconds``. Null input returns null.

    Uses the start of a tumbling window; Spark allows only one per ``select`` or ``groupBy``.
    """
    # F.window drops rows with a null timestamp, so substitute a placeholder.
    non_null = coalesce(timestamp, expr("TIMESTAMP_NTZ '1970-01-01'"))
    return when(
        timestamp.isNotNull(), window(non_null, f"{step_seconds} seconds").start
    )


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds, rounded toward negative infinity."""
    return floor((end - start).cast("decimal(20,6)")).cast("bigint")


def epoch_microseconds(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    since_epoch = timestamp - expr("TIMESTAMP_NTZ '1970-01-01'")
    return (since_epoch.cast("decimal(20,6)") * 1_000_000).cast("bigint")
