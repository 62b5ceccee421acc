"""Test that each query with a SQL definition matches DuckDB's result for that SQL."""

import inspect
import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from deedflow.queries import QUERIES, get_query_description, get_sql_definition
from tests.rows import (
    LARGE_TABLE_SETTINGS,
    assert_matches_sql,
    get_formatted_plan,
    settings,
)

QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if get_sql_definition(query)
]

SPARK_CONF_BY_DATASET = {
    "sample": {},
    # One edge-case timestamp does not exist in this time zone because it falls in the DST gap.
    "odd": LARGE_TABLE_SETTINGS | {"spark.sql.session.timeZone": "America/New_York"},
    "empty": {},
}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_folder, odd_folder, empty_folder):
    """Run the selected comparisons concurrently, since each one leaves most cores idle."""
    dataset_dirs = {"sample": sample_folder, "odd": odd_folder, "empty": empty_folder}

    def compare_with_sql(name, tables):
        session, query = spark.newSession(), QUERIES[name]
        with settings(session, SPARK_CONF_BY_DATASET[tables]):
            result_df = query(session, dataset_dirs[tables])
            assert not re.search(
                "Cartesian|NestedLoop|EvalPython", get_formatted_plan(result_df)
            )
            return assert_matches_sql(
                result_df, get_sql_definition(query), dataset_dirs[tables]
            )

    selected_tests = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        test: pool.submit(compare_with_sql, **test.callspec.params)
        for test in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", SPARK_CONF_BY_DATASET)
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(request, comparisons, name, tables):
    row_count = comparisons[request.node].result()
    assert row_count > 0 or tables == "empty"


def test_every_query_is_documented():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    for name, query in QUERIES.items():
        assert f"`{name}`" in docs and get_query_description(query) in docs
