"""Test that generated data passes validation, is uniformly distributed and is reproducible."""

import math
from collections import Counter
from datetime import datetime, timedelta

import pytest

from deedflow.plans.generate import (
    generate_test_houses,
    generate_test_persons,
    make_houses,
    make_persons,
)
from deedflow.plans.persons import flatten, normalize_birthplaces
from deedflow.quality.rules import find_person_rule_violations, count_house_rule_results
from tests.rows import collect_sorted_dicts, read_rows, values


def assert_uniform(samples, choices):
    counts = Counter(samples)
    expected = counts.total() / len(choices)
    assert set(counts) == set(choices)
    assert all(
        abs(count - expected) < 5 * math.sqrt(expected) for count in counts.values()
    )


def decile_index(value, low, high):
    return min(9, int((value - low) / (high - low) * 10))


@pytest.mark.parametrize(
    ("query", "per_cycle"), [(generate_test_persons, 7), (generate_test_houses, 130)]
)
def test_cycle_count_is_derived_from_house_count(spark, any_folder, query, per_cycle):
    num_cycles = math.ceil(len(read_rows(any_folder, "houses")) / 130)
    assert values(query(spark, any_folder), "id", "cycle_no", "time_stamp") == [
        (
            n + 1,
            n // per_cycle,
            datetime(2026, 1, 1) + timedelta(seconds=n // per_cycle * 5),
        )
        for n in range(num_cycles * per_cycle)
    ]


@pytest.mark.parametrize("make", [make_persons, make_houses])
def test_rows_depend_on_seed_but_not_on_batching(spark, make):
    all_rows = collect_sorted_dicts(make(spark, 5, seed=1))
    assert all_rows == collect_sorted_dicts(
        make(spark, 2, seed=1)
    ) + collect_sorted_dicts(make(spark, 3, seed=1, first_cycle=2))
    assert all_rows != collect_sorted_dicts(make(spark, 5, seed=2))


def test_generated_persons_are_valid_and_uniform(spark):
    persons_df = make_persons(spark, 3000, seed=0)
    assert find_person_rule_violations(persons_df).isEmpty()
    assert normalize_birthplaces(persons_df).filter("changed").isEmpty()
    rows = collect_sorted_dicts(flatten(persons_df))
    assert len({row["national_code"] for row in rows}) == len(rows)
    assert len({row["full_name"] for row in rows}) > 0.9 * len(rows)
    for position in (0, 9):
        assert_uniform((row["national_code"][position] for row in rows), "0123456789")
    assert_uniform((row["birthday"].year for row in rows), range(1950, 2001))
    assert_uniform(
        (decile_index(row["birth_lat"], 35.6, 35.8) for row in rows), range(10)
    )
    assert_uniform(
        (decile_index(row["birth_long"], 51.24, 51.5) for row in rows), range(10)
    )


def test_raises_when_persons_exceed_available_national_codes(spark):
    with pytest.raises(ValueError, match="national codes"):
        make_persons(spark, 2 * 10**9, seed=0)


def test_generated_houses_are_valid_and_uniform(spark):
    houses_df = make_houses(spark, 400, seed=0)
    assert set(
        values(count_house_rule_results(houses_df), "failed_rows", "unknown_rows")
    ) == {(0, 0)}
    rows = collect_sorted_dicts(houses_df)
    allowed_values = {
        "area": range(60, 201),
        "number_of_bedroom": [1, 2, 3, 4],
        "number_of_bathroom": [1, 1.5, 2, 2.5],
        "year": [str(year) for year in range(2000, 2027)],
        "plot_size": range(61),
        "floor": range(11),
        "parking_lot_owned": range(6),
    }
    for column, choices in allowed_values.items():
        assert_uniform((row[column] for row in rows), choices)
    assert_uniform(
        (decile_index(row["house_price"] / row["area"], 70, 180) for row in rows),
        range(10),
    )
    owner_offsets = (
        row["owner_id"] and row["owner_id"] - (row["id"] - 1) // 130 * 7 for row in rows
    )
    assert_uniform(owner_offsets, [None, *range(1, 8)])
    unconstrained_rows = [row for row in rows if row["floor"] < 2 and row["plot_size"]]
    assert_uniform(
        (
            2 * row["is_plot_owned"] + row["is_single_unit"]
            for row in unconstrained_rows
        ),
        range(4),
    )
