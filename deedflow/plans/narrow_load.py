"""Load into a target whose integer column types are narrower than the source's."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, when
from pyspark.sql.types import IntegralType, StringType

from deedflow.functions.numbers import fits_field_type
from deedflow.functions.text import all_matching_labels
from deedflow.operators.conform import conform_to_schema
from deedflow.operators.joins import filter_by_keys
from deedflow.register.houses import (
    to_target_rows,
    is_complete_house,
    filter_not_loaded,
)
from deedflow.schemas import (
    HOUSES_SCHEMA,
    TARGET_SCHEMA,
    build_schema,
    get_column_types,
)
from deedflow.sources.scratch import stage_with_metrics
from deedflow.sources.table import Table

log = logging.getLogger(__name__)

OVERFLOWING_HOUSES_SCHEMA = build_schema(
    **get_column_types(HOUSES_SCHEMA), overflow_columns=StringType()
)


def run_narrow_load(
    houses: DataFrame, persons: DataFrame, target: Table, quarantine: Table
) -> DataFrame:
    """Append new, complete houses that fit the target's integer types; quarantine any that overflow.

    All rows are validated before any are written, and reruns are idempotent for both tables.
    Returns each house's ``outcome``, ``overflow_columns``, and stored id, price and owner.
    """
    integer_fields = [
        field
        for field in target.stored_schema()
        if isinstance(field.dataType, IntegralType)
    ]
    stored_types = {field.name: field.dataType for field in integer_fields}
    narrow_types = {
        name: stored_types.get(name, data_type)
        for name, data_type in get_column_types(TARGET_SCHEMA).items()
        if isinstance(data_type, IntegralType)
    }
    target = target.declared_as(
        build_schema(**get_column_types(TARGET_SCHEMA) | narrow_types)
    )
    loaded_ids = target.read().select(col("id").cast("bigint"))
    new_houses = filter_not_loaded(houses.filter(is_complete_house()), loaded_ids)
    overflow_columns = all_matching_labels(
        {name: ~fits_field_type(target.schema[name]) for name in narrow_types}
    )
    is_in_range = col("overflow_columns") == ""
    validated, metrics = stage_with_metrics(
        new_houses.withColumn("person_id", col("owner_id"))
        .withColumn("overflow_columns", overflow_columns)
        .select(OVERFLOWING_HOUSES_SCHEMA.names),
        "judged-houses",
        loaded=count_if(is_in_range),
        refused=count_if(~is_in_range),
    )
    valid_houses = validated.filter(is_in_range)
    if metrics["loaded"]:
        target_rows = conform_to_schema(
            to_target_rows(valid_houses, persons), target.schema
        )
        target.append(target_rows.sortWithinPartitions("id"))
    quarantine.append_absent(validated.filter(~is_in_range), ["id", "overflow_columns"])
    log.info("loaded %s: %s", target.location, metrics)

    stored = filter_by_keys(target.read(), valid_houses, "id").selectExpr(
        "id AS stored_id",
        "house_price AS stored_price",
        "person_id AS stored_person_id",
    )
    outcome = when(is_in_range, "loaded").otherwise("refused").alias("outcome")
    outcomes = validated.select("id", outcome, "overflow_columns")
    return outcomes.join(stored, col("id") == col("stored_id"), "left")
