"""Flatten and normalize the persons table, which stores the birthplace as a JSON string."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from deedflow.register.persons import (
    COORDINATE_TYPE,
    birthplace_json,
    full_name,
    with_birthplace_coordinates,
)
from deedflow.sources.folder import read_table

_NEGLIGIBLE_DEGREES = 1e-12


def flatten(persons: DataFrame) -> DataFrame:
    """Return persons with a full name and numeric birthplace latitude and longitude columns."""
    return with_birthplace_coordinates(persons).select(
        "id",
        col("f_name").alias("first_name"),
        col("l_name").alias("last_name"),
        full_name().alias("full_name"),
        "national_code",
        "birth_lat",
        "birth_long",
        "birthday",
        "time_stamp",
    )


def normalize_birthplaces(persons: DataFrame) -> DataFrame:
    """Return each birthplace as canonical JSON (null if invalid) with a ``changed`` flag."""
    canonical_json = birthplace_json(
        _round_coordinate(col("lat_text"), 90), _round_coordinate(col("long_text"), 180)
    )
    normalized = with_birthplace_coordinates(persons).withColumn(
        "standard", canonical_json
    )
    return normalized.select(
        "id",
        col("standard").alias("place_of_birth"),
        (~col("standard").eqNullSafe(col("place_of_birth"))).alias("changed"),
    )


def _round_coordinate(coordinate: Column, max_degrees: int) -> Column:
    """Round a coordinate string, returning null if its magnitude exceeds ``max_degrees``.

    Rounding uses the exact decimal digits rather than the nearest double. The cast to double only
    guards the decimal arithmetic against extreme exponents.
    """
    magnitude = F.abs(coordinate.cast("double"))
    is_in_range = when(
        magnitude <= max_degrees,
        F.abs(coordinate.try_cast("decimal(38,35)")) <= max_degrees,
    )
    return when(magnitude < _NEGLIGIBLE_DEGREES, lit(0).cast(COORDINATE_TYPE)).when(
        is_in_range, coordinate.try_cast(COORDINATE_TYPE)
    )


def flatten_persons(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten persons for SQL queries, with a full name and numeric birthplace coordinates."""
    return flatten(read_table(spark, folder, "persons"))


def normalize_birth_places(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize birthplaces to canonical JSON so that equal locations compare equal as strings."""
    return normalize_birthplaces(read_table(spark, folder, "persons"))
