"""Key uniqueness and referential integrity checks."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit, struct, xxhash64

from deedflow.functions.numbers import sum_or_zero
from deedflow.functions.times import whole_seconds_between
from deedflow.operators.joins import skew_aware_join, materialize_join_side
from deedflow.operators.keys import count_rows_per_key, count_versions_per_key
from deedflow.operators.reshape import union_with_label
from deedflow.operators.skew import ROW_SALT_COLUMN, with_row_salt
from deedflow.schemas import BATCH_KEY
from deedflow.session import run_concurrently
from deedflow.sources.folder import read_table, read_tables, read_tables_by_name
from deedflow.sources.scratch import stage, stage_with_metrics

TABLE_KEYS = {
    "persons": ["id"],
    "houses": ["id"],
    "loaded_houses": ["id"],
    "house_extracts": ["id"],
    "person_batches": BATCH_KEY,
    "house_batches": BATCH_KEY,
}


def count_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return one row with the counts of rows, distinct keys, duplicate keys and distinct rows."""
    is_duplicate = col("copies") > 1
    duplicate_keys, metrics = stage_with_metrics(
        count_rows_per_key(df, key_columns),
        "repeated-keys",
        keep=lambda key_counts: key_counts.filter(is_duplicate),
        row_count=F.sum("copies"),
        distinct_keys=F.count("*"),
        repeated_keys=count_if(is_duplicate),
    )
    candidates = df if metrics["repeated_keys"] else df.limit(0)
    return _count_duplicate_versions(candidates, duplicate_keys, key_columns).agg(
        *(lit(count).cast("bigint").alias(name) for name, count in metrics.items()),
        (sum_or_zero(col("versions") - 1) + metrics["distinct_keys"]).alias(
            "distinct_rows"
        ),
    )


def find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return non-null duplicate keys with their total (``copies``) and distinct (``versions``) rows."""
    duplicate_keys = count_rows_per_key(df, key_columns).filter(col("copies") > 1)
    return _count_duplicate_versions(
        df, materialize_join_side(duplicate_keys, "repeated-keys"), key_columns
    )


def _count_duplicate_versions(
    df: DataFrame, duplicate_keys: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Count distinct rows per key, comparing full rows only for keys in ``duplicate_keys``."""
    duplicate_rows = skew_aware_join(
        with_row_salt(df),
        duplicate_keys,
        key_columns,
        "left_semi",
        spread_by=ROW_SALT_COLUMN,
    )
    return count_versions_per_key(duplicate_rows.drop(ROW_SALT_COLUMN), key_columns)


def find_duplicate_national_codes(persons: DataFrame, batches: DataFrame) -> DataFrame:
    """Return codes shared by multiple registered or pending persons; resent rows count once."""
    pending = batches.select("national_code", *BATCH_KEY).distinct()
    all_codes = pending.unionByName(
        persons.select("national_code", "id"), allowMissingColumns=True
    )
    return (
        all_codes.filter(col("national_code").isNotNull())
        .groupBy("national_code")
        .agg(
            F.count("id").alias("registered_rows"),
            F.count("batch_id").alias("waiting_rows"),
            count_distinct("batch_id").alias("waiting_batches"),
            F.min("id").alias("person_id"),
        )
        .filter(col("registered_rows") + col("waiting_rows") > 1)
    )


def find_unknown_owners(
    tables: Mapping[str, DataFrame], persons: DataFrame
) -> DataFrame:
    """Return each house table's owner ids missing from ``persons``, with first and last seen times."""
    owner_references = {
        name: df.withColumnRenamed("person_id", "owner_id").select(
            "owner_id", "time_stamp"
        )
        for name, df in tables.items()
    }
    owners = (
        union_with_label("table_name", owner_references)
        .filter(col("owner_id").isNotNull())
        .groupBy("table_name", "owner_id")
        .agg(
            F.count("*").alias("row_count"),
            F.min("time_stamp").alias("first_seen"),
            F.max("time_stamp").alias("last_seen"),
        )
    )
    return owners.join(persons, owners["owner_id"] == persons["id"], "left_anti")


def find_houses_predating_owner(houses: DataFrame, persons: DataFrame) -> DataFrame:
    """Return houses created before their owner was registered, with the gap in whole seconds."""
    created_at = col("time_stamp")
    registered_at = col("registered_at")
    owned_houses = houses.select("id", "owner_id", "time_stamp").filter(
        col("owner_id").isNotNull()
    )
    owners = persons.selectExpr("id AS owner_id", "time_stamp AS registered_at")
    return (
        skew_aware_join(owned_houses, owners, ["owner_id"], "inner", spread_by="id")
        .filter(created_at < registered_at)
        .select(*owned_houses.columns, registered_at)
        .withColumn("early_seconds", whole_seconds_between(created_at, registered_at))
    )


def find_retried_inserts(houses: DataFrame) -> DataFrame:
    """Return houses that duplicate one with a lower id in all other columns, including creation time.

    Only hashes are shuffled to find the few candidates, which are then compared by value.
    """
    values = struct(*(name for name in houses.columns if name != "id"))
    hashed = houses.filter(col("time_stamp").isNotNull()).select(
        "id", values.alias("values"), xxhash64(values).alias("hash")
    )
    duplicate_hashes = materialize_join_side(
        count_rows_per_key(hashed, ["hash"]).filter("copies > 1"), "shared-hashes"
    )
    candidates = stage(
        skew_aware_join(hashed, duplicate_hashes, ["hash"], "left_semi", "id"),
        "candidates",
    )
    groups = candidates.groupBy("values").agg(
        F.min("id").alias("first_id"), F.count("*").alias("group_size")
    )
    members = skew_aware_join(candidates, groups, ["values"], "inner", spread_by="id")
    return members.filter(col("id") > col("first_id")).select(
        "id", "first_id", "group_size"
    )


def table_key_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Report row and key counts for every keyed table to reveal uniqueness violations."""

    def count_table_keys(table_name: str) -> DataFrame:
        return count_keys(read_table(spark, folder, table_name), TABLE_KEYS[table_name])

    counts = run_concurrently(
        spark, *(partial(count_table_keys, table_name) for table_name in TABLE_KEYS)
    )
    return union_with_label("table_name", dict(zip(TABLE_KEYS, counts, strict=True)))


def target_duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """List duplicate ids in the target and show whether their rows conflict."""
    return find_duplicate_keys(read_table(spark, folder, "loaded_houses"), ["id"])


def duplicate_national_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Find the national codes that break uniqueness, or would once waiting persons are inserted."""
    return find_duplicate_national_codes(
        *read_tables(spark, folder, "persons", "person_batches")
    )


def orphan_owner_references(spark: SparkSession, folder: str) -> DataFrame:
    """Find unregistered owner ids referenced by source, target or pending houses."""
    tables = read_tables_by_name(
        spark, folder, "persons", "houses", "house_batches", "loaded_houses"
    )
    persons = tables.pop("persons")
    return find_unknown_owners(tables, persons)


def houses_older_than_owner(spark: SparkSession, folder: str) -> DataFrame:
    """Find houses created before their owner; a load in between stores them with no owner name."""
    return find_houses_predating_owner(*read_tables(spark, folder, "houses", "persons"))


def repeated_house_inserts(spark: SparkSession, folder: str) -> DataFrame:
    """Find houses that a retry reinserted under a new id, which the load treats as new houses."""
    return find_retried_inserts(read_table(spark, folder, "houses"))
