"""Test that ingestion matches inserting the batches sequentially, one transaction each."""

import re
from datetime import date

import pytest

from deedflow.plans.ingest import (
    LINEAGE_SCHEMA,
    REJECTED_BATCHES_SCHEMA,
    ingest_house_batches,
    ingest_houses,
    ingest_person_batches,
    ingest_persons,
    refused_batches,
    with_batch_lineage,
)
from deedflow.schemas import (
    HOUSE_BATCHES_SCHEMA,
    HOUSES_SCHEMA,
    PERSON_BATCHES_SCHEMA,
    PERSONS_SCHEMA,
)
from deedflow.sources.parquet import ParquetTable
from tests.rows import (
    assert_same_rows,
    collect_sorted_dicts,
    create_df,
    house,
    person,
    read_rows,
    create_table,
    values,
    house_batch_row,
    person_batch_row,
)
from tests.strict_json import INVALID, parse_json


def read_batches(folder, table_name):
    batches = {}
    for row in read_rows(folder, table_name):
        batches.setdefault(row["batch_id"], {})[row["row_no"]] = row
    return [list(rows.values()) for _, rows in sorted(batches.items())]


def cast_person_row(row):
    """Cast a row to its stored types. Raise ``ValueError`` if a database would reject it."""
    max_lengths = {"f_name": 50, "l_name": 50, "national_code": 10}
    birthplace = row["place_of_birth"]
    birthday = row["birthday"]
    if (
        any(len(row[column] or "") > limit for column, limit in max_lengths.items())
        or (birthplace is not None and parse_json(birthplace) is INVALID)
        or (
            birthday is not None
            and not re.fullmatch(r"\d{4}-\d\d-\d\d", birthday, re.ASCII)
        )
    ):
        raise ValueError(row)
    return row | {"birthday": birthday and date.fromisoformat(birthday)}


def accepted_persons(folder):
    existing_codes = {row["national_code"] for row in read_rows(folder, "persons")}
    accepted_rows = []
    for batch in read_batches(folder, "person_batches"):
        codes = [
            row["national_code"] for row in batch if row["national_code"] is not None
        ]
        try:
            typed_rows = [cast_person_row(row) for row in batch]
        except ValueError:
            continue
        if len(set(codes) - existing_codes) == len(codes):
            existing_codes.update(codes)
            accepted_rows += typed_rows
    return accepted_rows


def accepted_houses(folder):
    valid_owner_ids = {None, *(row["id"] for row in read_rows(folder, "persons"))}
    return [
        row
        for batch in read_batches(folder, "house_batches")
        if all(
            len(row["year"] or "") <= 4 and row["owner_id"] in valid_owner_ids
            for row in batch
        )
        for row in batch
    ]


@pytest.mark.parametrize(
    ("query", "table", "brute_force"),
    [
        (ingest_person_batches, "persons", accepted_persons),
        (ingest_house_batches, "houses", accepted_houses),
    ],
)
def test_accepted_rows_get_sequential_ids(spark, any_folder, query, table, brute_force):
    max_id = max((row["id"] for row in read_rows(any_folder, table)), default=0)
    sorted_rows = sorted(
        brute_force(any_folder), key=lambda row: (row["batch_id"], row["row_no"])
    )
    expected = [
        row | {"id": new_id} for new_id, row in enumerate(sorted_rows, start=max_id + 1)
    ]
    assert_same_rows(collect_sorted_dicts(query(spark, any_folder)), expected)


def test_rejected_batches_are_reported(spark, any_folder):
    reference_by_table = {
        "house_batches": accepted_houses,
        "person_batches": accepted_persons,
    }
    expected = [
        (table_name, batch_id)
        for table_name, brute_force in reference_by_table.items()
        for batch_id in {row["batch_id"] for row in read_rows(any_folder, table_name)}
        - {row["batch_id"] for row in brute_force(any_folder)}
    ]
    assert values(
        refused_batches(spark, any_folder), "table_name", "batch_id"
    ) == sorted(expected)


def test_rejected_person_batches_record_reason(spark):
    batches = [
        *(
            person_batch_row(1, 1, national_code="a"),
            person_batch_row(1, 2, f_name="x" * 51),
        ),
        *(
            person_batch_row(2, 1, national_code="a"),
            person_batch_row(2, 1, national_code="a"),
        ),
        *(
            person_batch_row(3, 1, national_code="a"),
            person_batch_row(3, 2, national_code="b"),
        ),
        person_batch_row(4, 1, national_code="b"),
        *(
            person_batch_row(5, 1, national_code="c"),
            person_batch_row(5, 2, national_code="c"),
        ),
        person_batch_row(6, 1, national_code=person(9)["national_code"]),
        person_batch_row(7, 1, birthday="1980-02-30"),
        person_batch_row(8, 1, place_of_birth=""),
    ]
    persons_table = create_table(spark, PERSONS_SCHEMA, [person(9)])
    rejected_table = create_table(spark, REJECTED_BATCHES_SCHEMA)
    assert (
        ingest_persons(
            create_df(spark, PERSON_BATCHES_SCHEMA, batches),
            persons_table,
            rejected_table,
        ).table_rows
        == 3
    )
    codes = values(persons_table.read(), "id", "national_code")
    assert codes == [(9, "0000000009"), (10, "a"), (11, "b")]
    assert dict(rejected_table.read().collect()) == {
        1: "f_name_too_long",
        3: "code_in_earlier_batch",
        5: "code_twice_in_batch",
        6: "code_registered",
        7: "birthday_not_a_date",
        8: "place_of_birth_not_json",
    }


def test_ingest_houses_creates_missing_table(spark):
    batches = [
        *(house_batch_row(1, 1), house_batch_row(1, 2, owner_id=2)),
        house_batch_row(2, 1, year="2010 "),
        house_batch_row(3, 1, owner_id=None, area=-1),
    ]
    houses_table = create_table(spark, HOUSES_SCHEMA)
    rejected_table = create_table(spark, REJECTED_BATCHES_SCHEMA)
    persons_df = create_df(spark, PERSONS_SCHEMA, [person(1)])
    ingest_houses(
        create_df(spark, HOUSE_BATCHES_SCHEMA, batches),
        persons_df,
        houses_table,
        rejected_table,
    )
    assert collect_sorted_dicts(houses_table.read()) == [
        house(1, owner_id=None, area=-1)
    ]
    assert dict(rejected_table.read().collect()) == {
        1: "unknown_owner",
        2: "year_too_long",
    }


@pytest.mark.parametrize(("is_written", "ids"), [(False, [3, 4, 5]), (True, [1, 2, 3])])
def test_retry_after_failed_insert_is_idempotent_with_lineage(spark, is_written, ids):
    class FailingTable(ParquetTable):
        def append(self, df):
            if is_written:
                super().append(df)
            raise OSError("stopped")

    def ingest(batches, table):
        persons_df = create_df(spark, PERSONS_SCHEMA, [person(1)])
        batches_df = create_df(spark, HOUSE_BATCHES_SCHEMA, batches)
        return ingest_houses(
            batches_df, persons_df, table, rejected_table, lineage_table
        ).outcomes()

    batches = [
        house_batch_row(n, row_no, floor=n) for n, row_no in ((1, 1), (1, 2), (3, 1))
    ]
    invalid_batch = [house_batch_row(2, 1, owner_id=9)]
    houses_table = create_table(spark, HOUSES_SCHEMA, [])
    rejected_table = create_table(spark, REJECTED_BATCHES_SCHEMA)
    lineage_table = create_table(spark, LINEAGE_SCHEMA)
    with pytest.raises(OSError, match="stopped"):
        ingest(batches[:2], FailingTable(spark, houses_table.location, HOUSES_SCHEMA))
    for _ in range(2):
        outcomes_df = ingest(batches + invalid_batch, houses_table)
        assert values(houses_table.read(), "id", "floor") == list(zip(ids, [1, 1, 3]))
        assert values(rejected_table.read(), "batch_id") == [2]
    assert values(outcomes_df, "outcome") == [
        "already_stored",
        "already_stored",
        "refused",
    ]
    lineage_df = with_batch_lineage(houses_table.read(), lineage_table.read())
    assert values(lineage_df, "batch_id", "row_no", "id") == list(
        zip([1, 1, 3], [1, 2, 1], ids)
    )
