"""Test load output and metrics, including reruns, interruptions and concurrent writes."""

from datetime import timedelta
from itertools import count

import pytest

from deedflow.plans.extracts import backfill_extracts, load_latest_versions
from deedflow.plans.gated_load import QUARANTINED_HOUSES_SCHEMA, run_gated_load
from deedflow.schemas import (
    HOUSE_EXTRACTS_SCHEMA,
    HOUSES_SCHEMA,
    PERSONS_SCHEMA,
    TARGET_SCHEMA,
)
from tests.rows import (
    NOON,
    collect_sorted_dicts,
    create_df,
    house,
    loaded_house,
    person,
    create_table,
    values,
)

SOURCE = [
    house(1, house_price=1),
    house(2, time_stamp=NOON + timedelta(microseconds=999_999)),
    house(3, owner_id=None),
    house(4, owner_id=99),
    house(5, house_price=2**31),
    house(6, area=None),
]
EXISTING_TARGET_ROWS = [loaded_house(1), loaded_house(1), loaded_house(50)]
EXPECTED_APPENDED_ROWS = [
    loaded_house(2),
    loaded_house(4, person_id=99, owner_full_name=""),
]
EXPECTED_COUNTERS = {
    "person_rows": 1,
    "source_rows": 6,
    "rejected_rows": 2,
    "total_rows": 4,
    "target_rows": 3,
    "target_ids": 2,
    "new_rows": 3,
    "old_rows": 1,
    "appended_rows": 2,
}


@pytest.fixture
def persons(spark):
    return create_df(spark, PERSONS_SCHEMA, [person(1)])


@pytest.fixture
def houses(spark):
    return create_df(spark, HOUSES_SCHEMA, SOURCE)


@pytest.fixture
def target(spark):
    return create_table(spark, TARGET_SCHEMA, EXISTING_TARGET_ROWS)


def make_extract_row(run_index, house_id, **overrides):
    return house(house_id, extracted_at=NOON + timedelta(hours=run_index), **overrides)


EXTRACT_ROWS = [
    *(
        make_extract_row(0, 1),
        make_extract_row(0, 2, house_price=2**31),
        make_extract_row(0, 3, area=70),
    ),
    *(
        make_extract_row(1, 2, area=80),
        make_extract_row(1, 2, area=80),
        make_extract_row(1, 3, area=90),
    ),
    *(make_extract_row(2, 2, area=None), make_extract_row(2, 4, area=None)),
]


def test_load_latest_versions_is_idempotent(spark, persons, target):
    extracts_df = create_df(spark, HOUSE_EXTRACTS_SCHEMA, EXTRACT_ROWS)
    first_run = load_latest_versions(extracts_df, persons, target)
    assert load_latest_versions(extracts_df, persons, target).metrics.appended_rows == 0
    assert values(first_run.read_back(), "id", "area") == [(2, 80), (3, 90)]
    incomplete_count = sum(None in row.values() for row in EXTRACT_ROWS)
    assert (first_run.metrics.source_rows, first_run.metrics.rejected_rows) == (
        len(EXTRACT_ROWS),
        incomplete_count,
    )
    assert (first_run.metrics.new_rows, first_run.metrics.appended_rows) == (2, 2)


def test_invalid_house_is_quarantined_once_and_loaded_when_corrected(
    spark, persons, target
):
    quarantine_table = create_table(spark, QUARANTINED_HOUSES_SCHEMA)
    source_df = create_df(
        spark, HOUSES_SCHEMA, [house(2), house(3, floor=11, owner_id=99)]
    )
    for _ in range(2):
        run_gated_load(source_df, persons, target, quarantine_table)
        assert collect_sorted_dicts(target.read().filter("id IN (2, 3)")) == [
            loaded_house(2)
        ]
        assert values(quarantine_table.read(), "id", "broken_rules") == [
            (3, "floor,owner_id")
        ]
    run_gated_load(
        create_df(spark, HOUSES_SCHEMA, [house(3)]), persons, target, quarantine_table
    )
    assert values(target.read(), "id") == [1, 1, 2, 3, 50]
