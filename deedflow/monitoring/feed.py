"""Feed health checks: outages, defect rate spikes and extraction latency."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    hour,
    least,
    lit,
    unix_date,
    when,
)

from deedflow.functions.numbers import EXACT_INTEGER_TYPE
from deedflow.functions.times import floor_time, interval_seconds, whole_seconds_between
from deedflow.operators.keys import earliest_per_key
from deedflow.operators.ordering import max_before, running, sum_before
from deedflow.operators.quantiles import HALF, quantile, rank_distinct_values
from deedflow.operators.sliding import with_sliding_sums
from deedflow.register.houses import creation_day
from deedflow.sources.folder import read_table


def find_outages(houses: DataFrame, threshold_seconds: int = 300) -> DataFrame:
    """Return the periods with no new houses, each with the row count since the previous outage.

    An outage is longer than ``threshold_seconds``, so it cannot fit inside a time bucket of that
    width. Only each bucket's first and last timestamps therefore need to be sorted.
    """
    buckets = (
        houses.filter(col("time_stamp").isNotNull())
        .groupBy(floor_time(col("time_stamp"), threshold_seconds).alias("cell"))
        .agg(
            F.min("time_stamp").alias("silent_until"),
            F.max("time_stamp").alias("last_at"),
            count("*").alias("houses"),
        )
    )
    ordered = running(
        buckets,
        ["cell"],
        silent_from=max_before("last_at"),
        so_far=sum_before("houses"),
    )
    start = col("silent_from")
    end = col("silent_until")
    outages = ordered.filter(end - start > interval_seconds(threshold_seconds))
    return running(outages, ["cell"], at_previous=max_before("so_far")).select(
        start,
        end,
        whole_seconds_between(start, end).alias("silent_seconds"),
        (col("so_far") - coalesce("at_previous", lit(0))).alias("rows_before"),
    )


def missing_owner_alerts(
    houses: DataFrame, factor: Fraction = Fraction(3, 2), min_rows: int = 100
) -> DataFrame:
    """Flag the hours whose missing-owner rate exceeds ``factor`` times the rate of the preceding
    24 hours. An alert requires at least ``min_rows`` houses in both periods.
    """
    created_at = col("time_stamp")
    hour_start = col("hour_start")
    hourly_counts = (
        houses.filter(created_at.isNotNull())
        .groupBy(floor_time(created_at, 3600).alias("hour_start"))
        .agg(
            count("*").alias("row_count"),
            count_if(col("owner_id").isNull()).alias("no_owner_rows"),
        )
        .withColumn(
            "hour_no",
            unix_date(hour_start.cast("date")).cast("bigint") * 24 + hour(hour_start),
        )
    )
    with_baseline = with_sliding_sums(
        hourly_counts,
        "hour_no",
        (-24, -1),
        base_rows="row_count",
        base_no_owner_rows="no_owner_rows",
    )
    observed = (
        col("no_owner_rows").cast(EXACT_INTEGER_TYPE)
        * col("base_rows")
        * factor.denominator
    )
    threshold = (
        col("base_no_owner_rows").cast(EXACT_INTEGER_TYPE)
        * col("row_count")
        * factor.numerator
    )
    has_min_rows = least("row_count", "base_rows") >= min_rows
    return with_baseline.drop("hour_no").withColumn(
        "alert", has_min_rows & (observed > threshold)
    )


def first_read_delays(extracts: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Summarize the delay in seconds from creation to first extraction, per creation day."""
    timestamps = extracts.select("id", "time_stamp", "extracted_at")
    first_reads = earliest_per_key(timestamps, ["id"], "extracted_at").dropna(
        subset="time_stamp"
    )
    delay = whole_seconds_between(col("time_stamp"), col("extracted_at")).alias("delay")
    is_late = col("delay") > late_after_seconds
    ranked = rank_distinct_values(
        first_reads.select(creation_day(), delay), ["day"], ["delay"]
    )
    return ranked.groupBy("day").agg(
        F.sum("copies").alias("house_count"),
        quantile("delay", HALF).alias("median_delay"),
        quantile("delay", Fraction(99, 100)).alias("p99_delay"),
        F.max("delay").alias("max_delay"),
        F.sum(when(is_late, col("copies")).otherwise(0)).alias("late_houses"),
    )


def feed_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Find outages of several minutes in a source that normally gets houses every few seconds."""
    return find_outages(read_table(spark, folder, "houses"))


def defect_rate_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the hours in which the missing-owner rate spikes relative to the preceding 24 hours."""
    return missing_owner_alerts(read_table(spark, folder, "houses"))


def extraction_delay_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the daily extraction latency of new houses, to track freshness and late rows."""
    return first_read_delays(read_table(spark, folder, "house_extracts"))
