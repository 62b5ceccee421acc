"""Test column expressions against reference results from Python's standard library."""

import random
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StringType, TimestampNTZType

from deedflow.functions.draws import KeyedRandom
from deedflow.functions.gaps import is_complete
from deedflow.functions.json_text import is_json, extract_numeric_fields
from deedflow.functions.numbers import exact_sum, floor_div
from deedflow.functions.times import floor_time, whole_seconds_between
from deedflow.plans.persons import normalize_birthplaces
from deedflow.schemas import HOUSES_SCHEMA, PERSONS_SCHEMA, build_schema
from deedflow.session import create_local_df
from deedflow.sources.folder import read_table
from tests.odd_tables import BIRTHPLACES
from tests.rows import (
    collect_sorted_dicts,
    create_df,
    person,
    get_formatted_plan,
    settings,
    values,
)
from tests.strict_json import INVALID, Number, parse_json


def make_malformed_birthplaces():
    """Return the edge-case birthplaces plus deliberately corrupted copies for fuzz testing."""
    rng = random.Random(1)
    texts = [text for text in BIRTHPLACES if text]
    for text in texts * 60:
        position = rng.randrange(len(text))
        inserted_char = rng.choice(["", *'{}[]",:\\ \n.-+e019ux\x00 '])
        texts.append(
            text[:position] + inserted_char + text[position + rng.randint(0, 1) :]
        )
    texts.append("{" + '"lat": 1, "long": "2", ' * 50_000 + '"long": 3}')
    return [
        *texts,
        "",
        None,
        '{"note": "' + '\\"x' * 200_000 + '", "lat": 1.0}',
        "9" * 3000,
    ]


def parse_coordinates(text):
    parsed = parse_json(text)
    fields = parsed if isinstance(parsed, dict) else {}
    return [
        fields[key] if isinstance(fields.get(key), Number) else None
        for key in ("lat", "long")
    ]


def test_json_parsing_matches_strict_parser(spark):
    df = create_local_df(
        spark,
        [[text] for text in make_malformed_birthplaces()],
        build_schema(text=StringType()),
    )
    text = col("text")
    for row in df.select(
        text, is_json(text), extract_numeric_fields(text, ["lat", "long"])
    ).collect():
        assert row[1] == (parse_json(row.text) is not INVALID), row.text
        assert (row[2] or [None, None]) == parse_coordinates(row.text), row.text


def normalize_coordinates_json(text):
    formatted = []
    for coordinate, limit in zip(parse_coordinates(text), (90, 180)):
        if coordinate is None or abs(float(coordinate)) > limit:
            return None
        exact = Decimal(coordinate) if float(coordinate) else Decimal(0)
        if exact.copy_abs() > limit:
            return None
        digits = f"{exact.quantize(Decimal('1e-8'), ROUND_HALF_UP) + 0:f}".rstrip("0")
        formatted.append(digits + "0" if digits.endswith(".") else digits)
    return '{{"lat": {}, "long": {}}}'.format(*formatted)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_birthplace_normalization_uses_decimal_rounding_and_is_idempotent(spark, ansi):
    texts = [
        *make_malformed_birthplaces(),
        '{"lat": 90.00000000000000000001, "long": 1}',
    ]
    persons = [
        person(person_id, place_of_birth=text) for person_id, text in enumerate(texts)
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        normalized_df = normalize_birthplaces(create_df(spark, PERSONS_SCHEMA, persons))
        assert values(normalized_df, "id", "place_of_birth", "changed") == [
            (
                person_id,
                normalize_coordinates_json(text),
                normalize_coordinates_json(text) != text,
            )
            for person_id, text in enumerate(texts)
        ]
        assert normalize_birthplaces(normalized_df).filter("changed").isEmpty()


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_timestamp_flooring_is_time_zone_independent(spark, zone):
    start = datetime(2026, 3, 8, 2, 30, 0, 500_000)
    timestamps = [
        datetime(1, 1, 1, 0, 0, 16),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        start - timedelta(microseconds=1),
        datetime(9999, 12, 31, 23, 59, 45),
    ]
    schema = build_schema(start=TimestampNTZType(), moment=TimestampNTZType())
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        result_df = create_local_df(
            spark, [(start, ts) for ts in timestamps], schema
        ).select(
            floor_time(col("moment"), 15).alias("floor"),
            whole_seconds_between(col("start"), col("moment")).alias("seconds"),
        )
        one_second = timedelta(seconds=1)
        assert values(result_df, "floor", "seconds") == [
            (
                ts.replace(second=ts.second // 15 * 15, microsecond=0),
                (ts - start) // one_second,
            )
            for ts in timestamps
        ]


def test_integer_arithmetic_is_exact(spark):
    numbers = [-8, -7, -1, 0, 2**63 - 2, 2**63 - 1]
    df = create_local_df(
        spark, [[number] for number in numbers], build_schema(n=LongType())
    )
    assert values(df, floor_div(col("n"), 7)) == [number // 7 for number in numbers]
    assert df.agg(exact_sum("n")).first()[0] == sum(numbers)


def test_is_complete_matches_dropna_and_is_pushed_down(spark, odd_folder):
    houses_df = read_table(spark, odd_folder, "houses")
    complete_df = houses_df.filter(is_complete(HOUSES_SCHEMA))
    assert collect_sorted_dicts(complete_df) == collect_sorted_dicts(houses_df.dropna())
    assert all(
        f"IsNotNull({name})" in get_formatted_plan(complete_df)
        for name in HOUSES_SCHEMA.names
    )


def test_unique_digits_are_a_permutation(spark):
    code = KeyedRandom(3, col("id")).unique_digits("code", 4).alias("code")
    assert values(spark.range(5, 10_005), code) == [
        f"{number:04d}" for number in range(10_000)
    ]
