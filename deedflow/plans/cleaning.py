"""Alternatives to silently dropping invalid houses: quarantine, lenient filtering and imputation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StringType

from deedflow.functions.gaps import is_complete, is_missing
from deedflow.functions.text import all_matching_labels, first_matching_label
from deedflow.operators.joins import skew_aware_join
from deedflow.operators.quantiles import HALF, quantile, rank_distinct_values
from deedflow.operators.reshape import unpivot_finite_values, explode_labelled
from deedflow.register.houses import (
    NUMERIC_COLUMNS,
    is_complete_house,
    is_loadable,
    price_fits_target,
    with_owner_name,
)
from deedflow.schemas import HOUSES_SCHEMA, build_schema, get_column_types
from deedflow.session import run_concurrently
from deedflow.sources.folder import read_table, read_tables, create_scratch_table
from deedflow.sources.scratch import stage
from deedflow.sources.table import Table

REJECTED_HOUSES_SCHEMA = build_schema(
    **get_column_types(HOUSES_SCHEMA), reason=StringType(), missing_columns=StringType()
)


def split_loadable(houses_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the loadable houses, and the rejected ones with ``reason`` and ``missing_columns``."""
    rejection_reasons = {
        "no_owner": col("owner_id").isNull(),
        "incomplete": ~is_complete_house(),
        "price_overflow": ~price_fits_target(),
    }
    missing_checks = {field.name: is_missing(field) for field in HOUSES_SCHEMA}
    rejected_df = houses_df.filter(~is_loadable()).withColumns(
        {
            "reason": first_matching_label(rejection_reasons),
            "missing_columns": all_matching_labels(missing_checks),
        }
    )
    return houses_df.filter(is_loadable()), rejected_df


def write_accepted_and_rejected(
    houses_df: DataFrame, accepted_table: Table, rejected_table: Table
) -> None:
    """Write each house to exactly one of two new tables."""
    accepted_df, rejected_df = split_loadable(houses_df)
    run_concurrently(
        houses_df.sparkSession,
        lambda: accepted_table.create(accepted_df),
        lambda: rejected_table.create(rejected_df),
    )


def enrich_owned_houses(houses_df: DataFrame, persons_df: DataFrame) -> DataFrame:
    """Apply lenient cleaning: drop only houses without an owner, and add the owner's name."""
    return with_owner_name(houses_df.filter(col("owner_id").isNotNull()), persons_df)


def impute_missing_values(houses_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Impute missing numeric values of owned houses; return all houses and an imputation report.

    Uses the lower median of houses built in the same year, falling back to that of all houses.
    The report has one row per missing value.
    """
    medians_df = _medians_by_year(houses_df)
    yearly_medians_df = medians_df.filter(col("year").isNotNull()).withColumnRenamed(
        "medians", "of_year"
    )
    global_medians = medians_df.filter(col("year").isNull()).select("medians").scalar()
    joined_df = skew_aware_join(
        houses_df, yearly_medians_df, ["year"], "left", spread_by="id"
    )
    joined_df = joined_df.withColumn("of_all", global_medians)
    is_owned = col("owner_id").isNotNull()

    def get_fill_value(name: str) -> Column:
        return coalesce(f"of_year.{name}", f"of_all.{name}")

    fill_values = {
        name: when(is_owned & is_missing(HOUSES_SCHEMA[name]), get_fill_value(name))
        for name in NUMERIC_COLUMNS
    }
    imputed_df = joined_df.withColumns(
        {name: coalesce(fill_value, name) for name, fill_value in fill_values.items()}
    )
    report_columns = {
        name: {
            "is_gap": is_missing(HOUSES_SCHEMA[name]),
            "filled_value": get_fill_value(name).cast("double"),
            "basis": when(col(f"of_year.{name}").isNull(), "all").otherwise("year"),
        }
        for name in NUMERIC_COLUMNS
    }
    incomplete_df = joined_df.filter(
        is_owned & ~is_complete(HOUSES_SCHEMA[name] for name in NUMERIC_COLUMNS)
    )
    report_df = incomplete_df.select(
        "id", explode_labelled("column_name", report_columns)
    ).filter("is_gap")
    return imputed_df.select(HOUSES_SCHEMA.names), report_df.drop("is_gap")


def _medians_by_year(houses_df: DataFrame) -> DataFrame:
    """Return a struct of lower medians per ``year``; the null year holds the global medians."""
    counts_df = (
        unpivot_finite_values(houses_df, NUMERIC_COLUMNS, keep=["year"])
        .groupBy("year", "column_name", "value", "whole")
        .agg(count("*").alias("houses"))
    )
    with_global_group_df = counts_df.withColumn(
        "year", explode(array_distinct(array("year", lit(None))))
    )
    ranked_df = rank_distinct_values(
        with_global_group_df,
        ["year", "column_name"],
        ["value", "whole"],
        weight="houses",
    )
    medians_df = ranked_df.groupBy("year", "column_name").agg(
        quantile("value", HALF).alias("value"), quantile("whole", HALF).alias("whole")
    )

    def pivot_and_cast(name: str) -> Column:
        data_type = HOUSES_SCHEMA[name].dataType
        value = coalesce(
            col("whole").try_cast(data_type), col("value").try_cast(data_type)
        )
        return F.max(when(col("column_name") == name, value)).alias(name)

    medians_struct = struct(*map(pivot_and_cast, NUMERIC_COLUMNS)).alias("medians")
    return stage(medians_df.groupBy("year").agg(medians_struct), "medians")


def quarantine_rejected_houses(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine houses that the load would silently drop, with their reason and missing columns.

    Writes accepted and rejected houses to separate tables, and returns the stored rejected rows.
    """
    rejected_table = create_scratch_table(
        spark, "rejected-houses", REJECTED_HOUSES_SCHEMA
    )
    accepted_table = create_scratch_table(spark, "accepted-houses", HOUSES_SCHEMA)
    write_accepted_and_rejected(
        read_table(spark, folder, "houses"), accepted_table, rejected_table
    )
    return rejected_table.read()


def owned_houses_with_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return all owned houses with owner names, for consumers that tolerate other missing values."""
    return enrich_owned_houses(*read_tables(spark, folder, "houses", "persons"))


def repair_incomplete_houses(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing numeric values of owned houses with medians, so they need not be dropped.

    Writes an imputed copy of the folder's houses, and returns one row per imputed value.
    """
    imputed_df, report_df = impute_missing_values(read_table(spark, folder, "houses"))
    create_scratch_table(spark, "repaired-houses", HOUSES_SCHEMA).create(imputed_df)
    return report_df
