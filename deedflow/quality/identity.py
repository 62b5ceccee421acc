"""Entity resolution for duplicate persons that the unique national code does not prevent."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    explode,
    length,
    lit,
    ltrim,
    when,
)

from deedflow.functions.numbers import sum_or_zero
from deedflow.functions.text import normalize_text, is_digits
from deedflow.operators.components import connected_components, build_shared_key_edges
from deedflow.operators.joins import skew_aware_join
from deedflow.operators.near_matches import find_pairs_within_one_edit
from deedflow.sources.folder import read_table, read_tables
from deedflow.sources.scratch import stage


def find_similar_persons(persons: DataFrame) -> DataFrame:
    """Return all pairs with the same birthday whose names are within one code point edit.

    Case and leading or trailing spaces are ignored. Persons with a null birthday or a blank name
    are excluded.
    """
    normalized_name = concat(
        normalize_text(col("f_name")), lit(" "), normalize_text(col("l_name"))
    )
    candidates = persons.select(
        "id", col("birthday").alias("block"), normalized_name.alias("text")
    ).dropna()
    return find_pairs_within_one_edit(candidates).withColumnRenamed("block", "birthday")


def resolve_identities(persons: DataFrame, houses: DataFrame) -> DataFrame:
    """Return each person's identity group, with the group's size and house count.

    Records match on numeric national code, on birthday and birthplace, or on birthday and names.
    Each group is a connected component of these matches, identified by its lowest person id.
    """
    match_key = explode(array_compact(array(*_build_match_keys())))
    node_keys = persons.select(col("id").alias("node"), match_key.alias("key"))
    components = connected_components(
        build_shared_key_edges(node_keys)
    ).withColumnRenamed("node", "id")
    house_counts = houses.groupBy(col("owner_id").alias("id")).agg(
        count("*").alias("houses")
    )
    members = (
        persons.select("id")
        .join(components, "id", "left")
        .join(house_counts, "id", "left")
    )
    members = stage(
        members.select("id", coalesce("root", "id").alias("group_id"), "houses"),
        "identities",
    )
    group_stats = members.groupBy("group_id").agg(
        count("*").alias("group_size"), sum_or_zero("houses").alias("group_houses")
    )
    joined = skew_aware_join(
        members, group_stats, ["group_id"], "inner", spread_by="id"
    )
    return joined.select("id", "group_id", "group_size", "group_houses")


def _build_match_keys() -> list[Column]:
    """Build one string key per match rule, equal only for records that match under that rule.

    A key is null if any of its parts is missing or invalid.
    """
    code = col("national_code")
    birthplace = col("place_of_birth")
    birthday = col("birthday")
    first_name = normalize_text(col("f_name"))
    last_name = normalize_text(col("l_name"))

    def build_key(prefix: str, *parts: Column) -> Column:
        return concat(
            lit(prefix), *(concat(lit(":"), part.cast("string")) for part in parts)
        )

    return [
        when(is_digits(code), build_key("code", ltrim(code, lit("0")))),
        when(birthplace.rlike("[0-9]"), build_key("place", birthday, birthplace)),
        build_key("name", birthday, length(first_name), first_name, last_name),
    ]


def similar_person_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely duplicate persons by exact birthday and fuzzy name match."""
    return find_similar_persons(read_table(spark, folder, "persons"))


def person_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the records that refer to the same person and count each group's houses."""
    return resolve_identities(*read_tables(spark, folder, "persons", "houses"))
