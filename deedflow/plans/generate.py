"""Generate synthetic test data of any size that mimics the register's feed.

Each feed cycle registers a few persons, followed by many houses that they own. Output is
deterministic for a given seed regardless of partitioning, and can be resumed at ``first_cycle``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, date_add, lit, nullif

from deedflow.functions.draws import KeyedRandom
from deedflow.functions.numbers import floor_div
from deedflow.functions.times import interval_seconds
from deedflow.register import limits
from deedflow.register.persons import COORDINATE_TYPE, birthplace_json
from deedflow.schemas import HOUSES_SCHEMA, PERSONS_SCHEMA
from deedflow.sources.folder import read_table, create_scratch_table

# Row counts and timing of the feed cycles.
PERSONS_PER_CYCLE = 7
HOUSES_PER_CYCLE = 130
SECONDS_PER_CYCLE = 5
START_YEAR = 2026

_ROWS_PER_PARTITION = 4_000_000

# Fragments used to build synthetic names.
_NAME_STEMS = "Al Ber Cor Dan El Far Gil Han Ir Jor Kam Lor Mar Nor Or Par Ros Sam Tal Var".split()
_NAME_INFIXES = "a e i o an el in or ad em il ov".split()
_FIRST_NAME_SUFFIXES = "n ra s la m na d ya".split()
_LAST_NAME_SUFFIXES = "son berg ford ton wick mont dale stad".split()


def make_persons(
    spark: SparkSession, cycles: int, seed: int, first_cycle: int = 0
) -> DataFrame:
    """Invented persons that keep every rule of the register, with unique national codes."""
    code_length = limits.PERSON_TEXT_LENGTHS["national_code"]
    if (first_cycle + cycles) * PERSONS_PER_CYCLE > 10**code_length:
        raise ValueError("there are not enough national codes for so many persons")
    rng = KeyedRandom(seed, col("id"))
    min_birthday, max_birthday = limits.BIRTHDAY_RANGE
    day_offset = rng.integer("birthday", 0, (max_birthday - min_birthday).days).cast(
        "int"
    )
    birthplace = birthplace_json(
        _random_coordinate(rng, "lat", limits.LATITUDE_RANGE),
        _random_coordinate(rng, "long", limits.LONGITUDE_RANGE),
    )
    columns = {
        "f_name": _random_name(rng, "f_name", _FIRST_NAME_SUFFIXES),
        "l_name": _random_name(rng, "l_name", _LAST_NAME_SUFFIXES),
        "national_code": rng.unique_digits("national_code", code_length),
        "place_of_birth": birthplace,
        "birthday": date_add(lit(min_birthday), day_offset),
        "time_stamp": _cycle_start_time(PERSONS_PER_CYCLE),
    }
    return _generate_ids(spark, PERSONS_PER_CYCLE, cycles, first_cycle).withColumns(
        columns
    )


def make_houses(
    spark: SparkSession, cycles: int, seed: int, first_cycle: int = 0
) -> DataFrame:
    """Generate houses that satisfy all value constraints, but sometimes have no owner.

    Missing owners are the feed's only intentional defect. ``owner_id`` is sampled uniformly from
    null and the persons of the same cycle.
    """
    rng = KeyedRandom(seed, col("id"))
    base_columns = {
        "area": rng.integer("area", *limits.AREA_RANGE).cast("int"),
        "number_of_bedroom": rng.choice("number_of_bedroom", limits.ALLOWED_BEDROOMS),
        "number_of_bathroom": rng.choice(
            "number_of_bathroom", limits.ALLOWED_BATHROOMS
        ),
        "year": rng.integer("year", limits.MIN_YEAR, START_YEAR).cast("string"),
        "plot_size": rng.integer("plot_size", *limits.PLOT_SIZE_RANGE).cast("int"),
        "floor": rng.integer("floor", *limits.FLOOR_RANGE).cast("int"),
        "parking_lot_owned": rng.integer(
            "parking_lot_owned", *limits.PARKING_LOTS_RANGE
        ).cast("int"),
        "time_stamp": _cycle_start_time(HOUSES_PER_CYCLE),
    }
    is_ground_floor = col("floor").isin(*limits.GROUND_FLOORS)
    owner_offset = nullif(rng.integer("owner_id", 0, PERSONS_PER_CYCLE), lit(0))
    price_range = (col("area") * factor for factor in limits.PRICE_PER_AREA_RANGE)
    derived_columns = {
        "is_plot_owned": is_ground_floor
        & (col("plot_size") != 0)
        & rng.coin("is_plot_owned"),
        "is_single_unit": is_ground_floor & rng.coin("is_single_unit"),
        "owner_id": _cycle_no(HOUSES_PER_CYCLE) * PERSONS_PER_CYCLE + owner_offset,
        "house_price": rng.integer("house_price", *price_range),
    }
    ids = _generate_ids(spark, HOUSES_PER_CYCLE, cycles, first_cycle)
    return (
        ids.withColumns(base_columns)
        .withColumns(derived_columns)
        .select(HOUSES_SCHEMA.names)
    )


def _generate_ids(
    spark: SparkSession, rows_per_cycle: int, cycles: int, first_cycle: int
) -> DataFrame:
    first_id = first_cycle * rows_per_cycle + 1
    num_rows = cycles * rows_per_cycle
    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_rows // _ROWS_PER_PARTITION
    )
    return spark.range(first_id, first_id + num_rows, numPartitions=num_partitions)


def _cycle_no(rows_per_cycle: int) -> Column:
    return floor_div(col("id") - 1, rows_per_cycle)


def _cycle_start_time(rows_per_cycle: int) -> Column:
    start = lit(f"{START_YEAR}-01-01").cast("timestamp_ntz")
    return start + interval_seconds(SECONDS_PER_CYCLE) * _cycle_no(rows_per_cycle)


def _random_name(rng: KeyedRandom, label: str, suffixes: list[str]) -> Column:
    parts = {"stem": _NAME_STEMS, "middle": _NAME_INFIXES, "end": suffixes}
    return concat(
        *(rng.choice(f"{label}:{part}", choices) for part, choices in parts.items())
    )


def _random_coordinate(
    rng: KeyedRandom, label: str, bounds: tuple[float, float]
) -> Column:
    scale = 10**limits.COORDINATE_DECIMALS
    low, high = (round(bound * scale) for bound in bounds)
    return (rng.integer(label, low, high) / scale).cast(COORDINATE_TYPE)


def _count_required_cycles(spark: SparkSession, folder: str) -> int:
    return -(-read_table(spark, folder, "houses").count() // HOUSES_PER_CYCLE)


def _with_cycle_no(df: DataFrame, rows_per_cycle: int) -> DataFrame:
    return df.select("id", _cycle_no(rows_per_cycle).alias("cycle_no"), *df.columns[1:])


def generate_test_persons(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Generate valid test persons for enough cycles to cover the folder's house count.

    Writes them to a new table and returns its rows with a ``cycle_no`` column.
    """
    table = create_scratch_table(spark, "test-persons", PERSONS_SCHEMA)
    table.create(make_persons(spark, _count_required_cycles(spark, folder), seed))
    return _with_cycle_no(table.read(), PERSONS_PER_CYCLE)


def generate_test_houses(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Generate roughly as many test houses as the folder has, about one in eight without an owner.

    Writes them to a new table and returns its rows with a ``cycle_no`` column.
    """
    table = create_scratch_table(spark, "test-houses", HOUSES_SCHEMA)
    table.create(make_houses(spark, _count_required_cycles(spark, folder), seed))
    return _with_cycle_no(table.read(), HOUSES_PER_CYCLE)
