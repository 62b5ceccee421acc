"""Helpers for building test tables and comparing results. All persons and houses are synthetic."""

import math
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema

from deedflow.schemas import TABLE_SCHEMAS, TARGET_SCHEMA
from deedflow.session import create_local_df
from deedflow.sources.folder import create_scratch_table
from deedflow.sources.parquet import ParquetTable

NOON = datetime(2026, 1, 10, 12)

LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def person(person_id, **overrides):
    """Return a valid person record, with any overrides applied."""
    return {
        "id": person_id,
        "f_name": "Ada",
        "l_name": f"Stone{person_id}",
        "national_code": f"{person_id % 10**10:010d}",
        "place_of_birth": '{"lat": 35.7, "long": 51.3}',
        "birthday": date(1980, 5, 17),
        "time_stamp": NOON,
    } | overrides


def house(house_id, **overrides):
    """Return a valid house record, with any overrides applied."""
    return {
        "id": house_id,
        "area": 100,
        "number_of_bedroom": 2.0,
        "number_of_bathroom": 1.5,
        "year": "2010",
        "plot_size": 30,
        "floor": 1,
        "is_plot_owned": False,
        "parking_lot_owned": 1,
        "is_single_unit": False,
        "owner_id": 1,
        "house_price": 12_000,
        "time_stamp": NOON,
    } | overrides


def loaded_house(house_id, **overrides):
    """Return the target row for a ``house`` owned by ``person(1)``, with any overrides applied."""
    record = house(house_id, person_id=1, owner_full_name="Ada Stone1") | overrides
    return {name: record[name] for name in TARGET_SCHEMA.names}


def person_batch_row(batch_id, row_no, **overrides):
    """Return a person batch row that is valid for insertion, with any overrides applied."""
    record = person(5_000_000 + batch_id * 1000 + row_no, birthday="1980-05-17")
    return record | {"batch_id": batch_id, "row_no": row_no} | overrides


def house_batch_row(batch_id, row_no, **overrides):
    """Return a house batch row that is valid for insertion, with any overrides applied."""
    return house(None, batch_id=batch_id, row_no=row_no) | overrides


def create_df(spark, schema, rows):
    return create_local_df(
        spark, [[row[name] for name in schema.names] for row in rows], schema
    )


def create_table(spark, schema, rows=None, kind=ParquetTable):
    """Return a scratch table containing ``rows``. If ``rows`` is None, it is not created yet."""
    table = create_scratch_table(spark, "test", schema, kind)
    if rows is not None:
        table.create(create_df(spark, schema, rows))
    return table


def write_tables(folder, **tables):
    """Write every table to ``folder`` as Parquet. Tables not provided are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, f"{folder}/{name}.parquet")
    return str(folder)


def read_rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def read_complete_houses(folder):
    def is_missing(value):
        return value is None or (isinstance(value, float) and math.isnan(value))

    return [
        row
        for row in read_rows(folder, "houses")
        if not any(map(is_missing, row.values()))
    ]


def collect_sorted_dicts(df):
    """Collect a DataFrame as a list of dicts in a deterministic order."""
    return sorted(df.toArrow().to_pylist(), key=_sort_key)


def values(df, *columns):
    """Collect one column as sorted values, or several columns as sorted tuples."""
    rows = [tuple(row.values()) for row in collect_sorted_dicts(df.select(*columns))]
    return [value for (value,) in rows] if len(columns) == 1 else rows


def largest_partition_fraction(df):
    """Return the fraction of a DataFrame's rows that are in its largest partition."""
    sizes = values(df.groupBy(spark_partition_id()).count(), "count")
    return max(sizes) / sum(sizes)


def read_ids_per_file(table):
    """Return the IDs of each non-empty data file in stored order, with files sorted by first ID."""
    id_columns = (
        pq.ParquetFile(path).read(["id"])["id"] for path in table.read().inputFiles()
    )
    return sorted(ids.to_pylist() for ids in id_columns if len(ids))


def get_formatted_plan(df):
    """Return the ``explain("formatted")`` plan via the JVM; capturing stdout is not thread-safe."""
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def run_duckdb_query(query, folder):
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            if path.stem in query:
                connection.execute(f"CREATE TABLE {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(query))


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts are equal, ignoring row order and small float differences."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in expected_row
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df, query, folder):
    """Assert that a DataFrame matches the DuckDB result in schema and rows; return the row count."""
    actual = df.toArrow()
    expected = run_duckdb_query(query, folder)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
    return actual.num_rows


@contextmanager
def settings(spark, overrides):
    original_conf = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def _sort_key(row):
    def to_comparable(value):
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.6g}"))
        return (0, 0) if value is None else (1, value)

    return [to_comparable(value) for value in row.values()]
