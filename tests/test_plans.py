"""Test the load's Spark query plans: scans, predicate pushdown and shuffles."""

import re

import pytest
from deedflow.plans.upkeep import reload_days
from deedflow.register.houses import is_loadable
from deedflow.schemas import HOUSES_SCHEMA, PERSONS_SCHEMA, TARGET_SCHEMA
from deedflow.sources.versioned import DailyTable
from tests.rows import house, get_formatted_plan, create_table


class PlanCapturingTarget:
    """Stub target table that records the query plan of an append instead of writing it."""

    def append(self, df):
        self.plan = get_formatted_plan(df)


@pytest.fixture(scope="module")
def houses(spark):
    return create_table(spark, HOUSES_SCHEMA, [house(1), house(640), house(700)]).read()


def test_target_type_bounds_are_pushed_down_to_scan(houses):
    assert "LessThanOrEqual(house_price,2147483647)" in get_formatted_plan(
        houses.filter(is_loadable())
    )


def test_reload_reads_only_mismatched_days(spark, houses):
    class PlanCapturingTable(DailyTable):
        def replace_days(self, days, df):
            self.plan = get_formatted_plan(df)
            super().replace_days(days, df)

    target = create_table(spark, TARGET_SCHEMA, [], PlanCapturingTable)
    reload_days(houses, create_table(spark, PERSONS_SCHEMA, []).read(), target)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(time_stamp,2026-01-10", target.plan
    )
