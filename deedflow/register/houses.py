"""Load eligibility, validation rules and target schema mapping for houses."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from deedflow.functions.gaps import is_complete
from deedflow.functions.numbers import fits_field_type
from deedflow.functions.text import is_digits
from deedflow.functions.times import floor_time
from deedflow.operators.conform import conform_to_schema
from deedflow.operators.id_sets import flag_shared_ids
from deedflow.operators.joins import skew_aware_join
from deedflow.register import limits
from deedflow.register.persons import select_owner_names
from deedflow.schemas import HOUSES_SCHEMA, TARGET_SCHEMA

NUMERIC_COLUMNS = (
    "area",
    "number_of_bedroom",
    "number_of_bathroom",
    "plot_size",
    "floor",
    "parking_lot_owned",
    "house_price",
)

TARGET_VALUE_COLUMNS = tuple(name for name in TARGET_SCHEMA.names if name != "id")


def is_complete_house() -> Column:
    """Check that a house has no null or NaN in any column."""
    return is_complete(HOUSES_SCHEMA)


def price_fits_target() -> Column:
    """Check that the price does not overflow the target's narrower type."""
    return fits_field_type(TARGET_SCHEMA["house_price"])


def is_loadable() -> Column:
    """Check that a house is complete and its price fits the target type."""
    return is_complete_house() & price_fits_target()


def creation_day() -> Column:
    """Return the date of ``time_stamp``, aliased as ``day``."""
    return col("time_stamp").cast("date").alias("day")


def with_loaded_flag(houses: DataFrame, target: DataFrame) -> DataFrame:
    """Add ``is_loaded``: whether the house's id is in the target."""
    return flag_shared_ids(houses, target, "is_loaded")


def filter_not_loaded(houses: DataFrame, target: DataFrame) -> DataFrame:
    """Return the houses whose id is not in the target."""
    return with_loaded_flag(houses, target).filter(~col("is_loaded")).drop("is_loaded")


def with_owner_name(houses: DataFrame, persons: DataFrame) -> DataFrame:
    """Rename ``owner_id`` to ``person_id`` and add ``owner_full_name``, null for unknown owners."""
    renamed_df = houses.withColumnRenamed("owner_id", "person_id")
    joined_df = skew_aware_join(
        renamed_df, select_owner_names(persons), ["person_id"], "left", spread_by="id"
    )
    return joined_df.select(*renamed_df.columns, "owner_full_name")


def cast_to_target_types(
    enriched_houses: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Cast loadable houses from ``with_owner_name`` to the target schema.

    Null owner names become empty strings, and timestamps are truncated to whole seconds.
    """
    conversions = {
        "owner_full_name": coalesce("owner_full_name", lit("")),
        "time_stamp": floor_time(col("time_stamp")),
    }
    return conform_to_schema(
        enriched_houses.withColumns(conversions), TARGET_SCHEMA, keep
    )


def to_target_rows(houses: DataFrame, persons: DataFrame) -> DataFrame:
    """Enrich loadable houses with owner names and cast them to the target schema."""
    return cast_to_target_types(with_owner_name(houses, persons))


def build_expected_target(houses: DataFrame, persons: DataFrame) -> DataFrame:
    """Convert all houses to the target schema and add ``is_loadable``.

    For houses that are not loadable, only the id is meaningful.
    """
    flagged_df = houses.withColumn("is_loadable", is_loadable()).withColumn(
        "house_price", when(col("is_loadable"), col("house_price"))
    )
    return cast_to_target_types(
        with_owner_name(flagged_df, persons), keep=["is_loadable"]
    )


def parse_building_year() -> Column:
    """Parse ``year`` as an integer, returning null unless it is four ASCII digits."""
    year = col("year")
    return when(
        is_digits(year, limits.HOUSE_TEXT_LENGTHS["year"]), year.try_cast("int")
    )


class ValidationRule(NamedTuple):
    """A condition on a house that can be evaluated only if none of its input values is missing."""

    holds: Column
    columns: tuple[str, ...]

    def can_be_judged(self) -> Column:
        """Check that none of the rule's input columns is null or NaN."""
        return is_complete(HOUSES_SCHEMA[name] for name in self.columns)


def house_rules() -> dict[str, ValidationRule]:
    """Return the value and cross-column rules in schema order, each keyed by its first column."""
    is_ground_floor = col("floor").isin(*limits.GROUND_FLOORS)
    can_own_plot = (col("plot_size") != 0) & is_ground_floor
    price_range = (
        col("area").cast("bigint") * factor for factor in limits.PRICE_PER_AREA_RANGE
    )
    year_range = (limits.MIN_YEAR, F.year("time_stamp"))
    rules = [
        ValidationRule(col("area").between(*limits.AREA_RANGE), ("area",)),
        ValidationRule(
            col("number_of_bedroom").isin(*limits.ALLOWED_BEDROOMS),
            ("number_of_bedroom",),
        ),
        ValidationRule(
            col("number_of_bathroom").isin(*limits.ALLOWED_BATHROOMS),
            ("number_of_bathroom",),
        ),
        ValidationRule(
            parse_building_year().between(*year_range).eqNullSafe(True),
            ("year", "time_stamp"),
        ),
        ValidationRule(
            col("plot_size").between(*limits.PLOT_SIZE_RANGE), ("plot_size",)
        ),
        ValidationRule(col("floor").between(*limits.FLOOR_RANGE), ("floor",)),
        ValidationRule(
            ~col("is_plot_owned") | can_own_plot,
            ("is_plot_owned", "plot_size", "floor"),
        ),
        ValidationRule(
            col("parking_lot_owned").between(*limits.PARKING_LOTS_RANGE),
            ("parking_lot_owned",),
        ),
        ValidationRule(
            ~col("is_single_unit") | is_ground_floor, ("is_single_unit", "floor")
        ),
        ValidationRule(
            col("house_price").between(*price_range), ("house_price", "area")
        ),
    ]
    return {rule.columns[0]: rule for rule in rules}
