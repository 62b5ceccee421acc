"""Validation of the register's length limits, value ranges and cross-column rules."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, length, lit, when

from deedflow.functions.gaps import any_of
from deedflow.operators.reshape import (
    aggregate_to_rows,
    explode_labelled,
    union_with_label,
)
from deedflow.register import limits
from deedflow.register.houses import house_rules
from deedflow.register.persons import person_rules, with_birthplace_coordinates
from deedflow.schemas import BATCH_KEY
from deedflow.sources.folder import read_table


def find_overlong_values(
    batches: DataFrame, max_lengths: Mapping[str, int]
) -> DataFrame:
    """Find pending values over their column's limit in code points, deduplicating resent rows."""
    length_fields = {
        name: {"max_length": lit(limit), "actual_length": length(name)}
        for name, limit in max_lengths.items()
    }
    return (
        batches.filter(
            any_of(length(name) > limit for name, limit in max_lengths.items())
        )
        .select(*BATCH_KEY, explode_labelled("column_name", length_fields))
        .filter(col("actual_length") > col("max_length"))
        .distinct()
    )


def count_house_rule_results(houses: DataFrame) -> DataFrame:
    """Count the houses that pass each rule, fail it, or are missing a value that it needs."""
    rules = house_rules()
    results_df = houses.select(
        [
            when(rule.can_be_judged(), rule.holds).alias(name)
            for name, rule in rules.items()
        ]
    )
    aggregations = {
        name: {
            "passed_rows": count_if(name),
            "failed_rows": count_if(~col(name)),
            "unknown_rows": count_if(col(name).isNull()),
        }
        for name in rules
    }
    return aggregate_to_rows(results_df, "rule", aggregations)


def find_person_rule_violations(persons: DataFrame) -> DataFrame:
    """Return one row per person and violated rule. A null value counts as a violation."""
    rule_fields = {
        name: {"holds": condition} for name, condition in person_rules().items()
    }
    results_df = with_birthplace_coordinates(persons).select(
        "id", explode_labelled("rule", rule_fields)
    )
    return results_df.filter(~col("holds").eqNullSafe(True)).drop("holds")


def overlong_text_values(spark: SparkSession, folder: str) -> DataFrame:
    """List pending values that are too long for the register and would get their batch rejected."""
    max_lengths_by_table = {
        "person_batches": limits.PERSON_TEXT_LENGTHS,
        "house_batches": limits.HOUSE_TEXT_LENGTHS,
    }
    violations_by_table = {
        name: find_overlong_values(read_table(spark, folder, name), max_lengths)
        for name, max_lengths in max_lengths_by_table.items()
    }
    return union_with_label("table_name", violations_by_table)


def house_rule_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the houses that pass, fail or have missing values for each validation rule."""
    return count_house_rule_results(read_table(spark, folder, "houses"))


def person_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """List the persons whose name, national code, birthday or birthplace fails validation."""
    return find_person_rule_violations(read_table(spark, folder, "persons"))
