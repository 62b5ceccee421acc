"""Load with a data quality gate: houses that pass every rule are loaded, the rest quarantined."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, when
from pyspark.sql.types import StringType

from deedflow.functions.text import all_matching_labels
from deedflow.register.houses import (
    house_rules,
    cast_to_target_types,
    is_complete_house,
    filter_not_loaded,
    with_owner_name,
)
from deedflow.schemas import HOUSES_SCHEMA, build_schema, get_column_types
from deedflow.sources.folder import (
    read_tables,
    create_scratch_table,
    shallow_clone_table,
)
from deedflow.sources.scratch import stage_with_metrics
from deedflow.sources.table import Table

log = logging.getLogger(__name__)

QUARANTINED_HOUSES_SCHEMA = build_schema(
    **get_column_types(HOUSES_SCHEMA), broken_rules=StringType()
)


def run_gated_load(
    houses_df: DataFrame,
    persons_df: DataFrame,
    target_table: Table,
    quarantine_table: Table,
) -> DataFrame:
    """Load or quarantine each new complete house; return its ``outcome`` and ``broken_rules``.

    Quarantined houses are revalidated on every run, so they are loaded once corrected. A house gets
    another quarantine row only if it violates a different set of rules than before.
    """
    target_table.create_if_absent()
    new_houses_df = filter_not_loaded(
        houses_df.filter(is_complete_house()), target_table.read()
    )
    violations = {name: ~rule.holds for name, rule in house_rules().items()}
    violations["owner_id"] = col("owner_full_name").isNull()
    is_valid = col("broken_rules") == ""
    validated_df, metrics = stage_with_metrics(
        with_owner_name(new_houses_df, persons_df).withColumn(
            "broken_rules", all_matching_labels(violations)
        ),
        "judged-houses",
        loaded=count_if(is_valid),
        quarantined=count_if(~is_valid),
    )
    if metrics["loaded"]:
        target_table.append(
            cast_to_target_types(validated_df.filter(is_valid)).sortWithinPartitions(
                "id"
            )
        )
    invalid_df = validated_df.filter(~is_valid).withColumnRenamed(
        "person_id", "owner_id"
    )
    quarantine_table.append_absent(
        invalid_df.select(QUARANTINED_HOUSES_SCHEMA.names), ["id", "broken_rules"]
    )
    log.info("gated load of %s: %s", target_table.location, metrics)
    outcome = when(is_valid, "loaded").otherwise("quarantined")
    return validated_df.select("id", outcome.alias("outcome"), "broken_rules")


def quality_gated_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the houses that pass every data quality rule and quarantine the rest.

    Runs against a clone of the folder's target table, and returns each new complete house's outcome.
    """
    return run_gated_load(
        *read_tables(spark, folder, "houses", "persons"),
        shallow_clone_table(spark, folder, "loaded_houses"),
        create_scratch_table(spark, "quarantine", QUARANTINED_HOUSES_SCHEMA),
    )
