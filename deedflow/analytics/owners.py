"""Ownership reports. Houses are aggregated or filtered per owner before joining to persons."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    lit,
    when,
    year,
)

from deedflow.functions.numbers import exact_sum, floor_to
from deedflow.operators.joins import skew_aware_join
from deedflow.operators.keys import top_n_per_key
from deedflow.operators.ordering import running, sum_after
from deedflow.register.houses import is_complete_house
from deedflow.register.persons import (
    full_name,
    select_owner_names,
    with_birthplace_coordinates,
)
from deedflow.sources.folder import read_tables
from deedflow.sources.scratch import stage


def _with_portfolio_totals(persons: DataFrame, houses: DataFrame) -> DataFrame:
    """Add aggregates of each person's complete houses, with totals of 0 if they own none."""
    owner_totals = (
        houses.filter(is_complete_house())
        .groupBy(col("owner_id").alias("id"))
        .agg(
            count("*").alias("house_count"),
            F.sum("area").alias("total_area"),
            exact_sum("house_price").alias("total_price"),
            F.max("time_stamp").alias("last_added"),
        )
    )
    joined = persons.join(owner_totals, "id", "left")
    return joined.fillna(0, ["house_count", "total_area", "total_price"])


def rank_portfolios(houses: DataFrame, persons: DataFrame) -> DataFrame:
    """Return each person's portfolio totals and rank by total price. Ties share a rank."""
    person_names = persons.select("id", full_name().alias("full_name"))
    portfolios = stage(
        _with_portfolio_totals(person_names, houses).withColumnRenamed(
            "id", "person_id"
        ),
        "portfolios",
    )
    price_counts = portfolios.groupBy("total_price").agg(count("*").alias("persons"))
    ranks = running(price_counts, ["total_price"], richer=sum_after("persons")).select(
        "total_price", (coalesce("richer", lit(0)) + 1).alias("price_rank")
    )
    ranked = skew_aware_join(
        portfolios, ranks, ["total_price"], "inner", spread_by="person_id"
    )
    return ranked.select(*portfolios.columns, "price_rank")


def most_expensive_houses(
    houses: DataFrame, persons: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each owner's name and top N complete houses by price, breaking ties by lowest id."""
    complete_houses = houses.filter(is_complete_house()).withColumnRenamed(
        "owner_id", "person_id"
    )
    order_by = [desc("house_price"), asc("id")]
    top_houses = top_n_per_key(
        complete_houses, ["person_id"], order_by, top_n, rank="rank_no"
    )
    return top_houses.join(select_owner_names(persons), "person_id", "left").select(
        "person_id", "rank_no", "id", "area", "house_price", "owner_full_name"
    )


def ownership_by_birth_cohort(
    houses: DataFrame, persons: DataFrame, cells_per_degree: int = 50
) -> DataFrame:
    """Aggregate persons, owners and their houses by birth decade and birthplace grid cell."""
    has_valid_coords = col("birth_lat").between(-180, 180) & col("birth_long").between(
        -180, 180
    )

    def to_grid_cell(coord_col: str) -> Column:
        return when(
            has_valid_coords, floor(col(coord_col) * cells_per_degree).cast("int")
        )

    person_cohorts = with_birthplace_coordinates(persons).select(
        "id",
        floor_to(year("birthday"), 10).alias("birth_decade"),
        to_grid_cell("birth_lat").alias("lat_cell"),
        to_grid_cell("birth_long").alias("long_cell"),
    )
    return (
        _with_portfolio_totals(person_cohorts, houses)
        .groupBy("birth_decade", "lat_cell", "long_cell")
        .agg(
            count("*").alias("person_count"),
            count_if(col("house_count") > 0).alias("owner_count"),
            F.sum("house_count").alias("house_count"),
            exact_sum("total_price").alias("total_price"),
        )
    )


def owner_portfolios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate each person's houses and rank all persons by portfolio value."""
    return rank_portfolios(*read_tables(spark, tables_dir, "houses", "persons"))


def top_houses_per_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List each owner's three most expensive houses, with the owner's name."""
    return most_expensive_houses(*read_tables(spark, tables_dir, "houses", "persons"))


def ownership_by_age_and_birthplace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Break down ownership by birth decade and birthplace grid cell."""
    return ownership_by_birth_cohort(
        *read_tables(spark, tables_dir, "houses", "persons")
    )
