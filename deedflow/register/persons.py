"""Name formatting, birthplace parsing and validation rules for persons."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    explode,
    format_string,
    lit,
    regexp_replace,
    when,
)
from pyspark.sql.types import DecimalType

from deedflow.functions.json_text import extract_numeric_fields
from deedflow.functions.text import is_blank, is_digits
from deedflow.register import limits

# The only person columns that a load needs.
NAME_COLUMNS = ("id", "f_name", "l_name")

COORDINATE_TYPE = DecimalType(
    3 + limits.COORDINATE_DECIMALS, limits.COORDINATE_DECIMALS
)


def full_name() -> Column:
    """Concatenate the non-null names with a space, without trimming. Return '' if both are null."""
    return concat_ws(" ", "f_name", "l_name")


def select_owner_names(persons: DataFrame) -> DataFrame:
    """Select ``person_id`` and ``owner_full_name`` for every person."""
    return persons.select(
        col("id").alias("person_id"), full_name().alias("owner_full_name")
    )


def with_birthplace_coordinates(persons: DataFrame) -> DataFrame:
    """Parse ``place_of_birth`` into ``lat_text`` and ``long_text`` (raw strings) and ``birth_lat``
    and ``birth_long`` (doubles). Each is null unless the coordinate is a JSON number.
    """
    # Using a generator (explode) stops the optimizer from re-parsing in every downstream filter.
    coordinates = extract_numeric_fields(col("place_of_birth"), ["lat", "long"])
    lat = col("_members")[0]
    long = col("_members")[1]
    return (
        persons.withColumn("_members", explode(array(coordinates)))
        .withColumns({"lat_text": lat, "long_text": long})
        .withColumns(
            {"birth_lat": lat.cast("double"), "birth_long": long.cast("double")}
        )
        .drop("_members")
    )


def is_born_in_region() -> Column:
    """Check that the birthplace is within the register's bounding box.

    Requires the columns added by ``with_birthplace_coordinates``.
    """
    lat = col("birth_lat")
    long = col("birth_long")
    return lat.between(*limits.LATITUDE_RANGE) & long.between(*limits.LONGITUDE_RANGE)


def birthplace_json(lat: Column, long: Column) -> Column:
    """Format two ``COORDINATE_TYPE`` values as canonical JSON, or return null if either is null."""

    def format_coordinate(degrees: Column) -> Column:
        formatted = format_string(
            f"%.{limits.COORDINATE_DECIMALS}f", degrees.cast("double")
        )
        return when(
            degrees.isNotNull(), regexp_replace(formatted, r"(?<=[0-9])0+\z", "")
        )

    return concat(
        lit('{"lat": '),
        format_coordinate(lat),
        lit(', "long": '),
        format_coordinate(long),
        lit("}"),
    )


def person_rules() -> dict[str, Column]:
    """Return the validation rules by name. Each is true for a valid value, otherwise false or null.

    Requires the columns added by ``with_birthplace_coordinates``.
    """
    return {
        "f_name": ~is_blank(col("f_name")),
        "l_name": ~is_blank(col("l_name")),
        "national_code": is_digits(
            col("national_code"), limits.PERSON_TEXT_LENGTHS["national_code"]
        ),
        "birthday": col("birthday").between(*limits.BIRTHDAY_RANGE),
        "place_of_birth": is_born_in_region(),
    }
