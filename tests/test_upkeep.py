"""Test the output and idempotency of the data cleaning and table maintenance jobs."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from deedflow.plans.cleaning import (
    REJECTED_HOUSES_SCHEMA,
    write_accepted_and_rejected,
    impute_missing_values,
)
from deedflow.plans.rollback import roll_back_to_timestamp
from deedflow.plans.upkeep import compact, merge, refresh_names, reload_days
from deedflow.quality.reconcile import reconcile_houses
from deedflow.schemas import (
    HOUSES_SCHEMA,
    PERSONS_SCHEMA,
    TARGET_SCHEMA,
    TARGET_FILES_SCHEMA,
)
from deedflow.sources.folder import (
    ShallowClone,
    copy_table_as,
    read_table,
    read_tables,
    create_versioned_target,
)
from deedflow.sources.versioned import DailyTable, VersionedTable
from tests.rows import (
    assert_same_rows,
    collect_sorted_dicts,
    create_df,
    house,
    read_ids_per_file,
    loaded_house,
    person,
    read_rows,
    create_table,
    values,
)


def test_quarantine_neither_drops_nor_duplicates_rows(spark, odd_folder):
    accepted = create_table(spark, HOUSES_SCHEMA)
    rejected = create_table(spark, REJECTED_HOUSES_SCHEMA)
    write_accepted_and_rejected(
        read_table(spark, odd_folder, "houses"), accepted, rejected
    )
    combined_df = accepted.read().union(rejected.read().select(HOUSES_SCHEMA.names))
    assert_same_rows(collect_sorted_dicts(combined_df), read_rows(odd_folder, "houses"))


def test_imputation_changes_only_reported_missing_values(spark, odd_folder):
    imputed_df, report_df = impute_missing_values(
        read_table(spark, odd_folder, "houses")
    )
    expected = {row["id"]: row for row in read_rows(odd_folder, "houses")}
    for imputation in report_df.collect():
        original_value = expected[imputation.id][imputation.column_name]
        assert original_value is None or math.isnan(original_value)
        expected[imputation.id][imputation.column_name] = imputation.filled_value
    assert imputed_df.dtypes == create_df(spark, HOUSES_SCHEMA, []).dtypes
    assert_same_rows(collect_sorted_dicts(imputed_df), list(expected.values()))


def test_imputation_preserves_precision_of_large_prices(spark):
    houses = [house(n, house_price=2**62 + n) for n in (1, 2, 3)] + [
        house(4, house_price=None)
    ]
    imputed_df, _ = impute_missing_values(create_df(spark, HOUSES_SCHEMA, houses))
    assert values(imputed_df.filter("id = 4"), "house_price") == [2**62 + 2]


def test_compaction_sorts_files_by_id_and_is_idempotent(spark, as_if_large, odd_folder):
    target = copy_table_as(spark, odd_folder, "loaded_houses", VersionedTable)
    expected_ids = sorted(set(values(target.read(), "id")))
    compact(target)
    compacted_rows = collect_sorted_dicts(target.read())
    ids_per_file = read_ids_per_file(target)
    assert len(ids_per_file) > 1
    assert [
        house_id for house_ids in ids_per_file for house_id in house_ids
    ] == expected_ids
    compact(target)
    assert_same_rows(collect_sorted_dicts(target.read()), compacted_rows)


def test_merge_applies_and_counts_each_action(spark):
    houses = [
        *map(house, (1, 3, 6)),
        house(2, area=61),
        house(4, area=None),
        house(7, year=None),
    ]
    source_dfs = create_df(spark, HOUSES_SCHEMA, houses), create_df(
        spark, PERSONS_SCHEMA, [person(1)]
    )
    target = create_table(
        spark,
        TARGET_SCHEMA,
        [*map(loaded_house, (1, 2, 3, 3, 4, 4, 5, 5))],
        VersionedTable,
    )
    counters = merge(*source_dfs, target).counters
    assert counters == {
        "inserted": 1,
        "updated": 2,
        "unchanged": 1,
        "kept": 2,
        "deleted": 2,
    }
    assert collect_sorted_dicts(target.read()) == [
        loaded_house(1),
        loaded_house(2, area=61),
        *map(loaded_house, (3, 4, 4, 6)),
    ]


def test_merge_is_idempotent(spark, odd_folder):
    source_dfs = read_tables(spark, odd_folder, "houses", "persons")
    target = copy_table_as(spark, odd_folder, "loaded_houses", VersionedTable)
    merged_df = merge(*source_dfs, target).rows.drop("action")
    assert_same_rows(
        collect_sorted_dicts(target.read()), collect_sorted_dicts(merged_df)
    )
    assert set(values(reconcile_houses(*source_dfs, target.read()), "status")) == {
        "unloadable"
    }
    version = target.commits.latest()
    assert set(values(merge(*source_dfs, target).rows, "action")) == {
        "unchanged",
        "kept",
    }
    assert target.commits.latest() == version


def test_refresh_names_updates_only_owner_names(spark, as_if_large, odd_folder):
    names_by_id = {
        row["id"]: " ".join(
            name for name in (row["f_name"], row["l_name"]) if name is not None
        )
        for row in read_rows(odd_folder, "persons")
    }
    expected = [
        row
        | {"owner_full_name": names_by_id.get(row["person_id"], row["owner_full_name"])}
        for row in read_rows(odd_folder, "loaded_houses")
    ]
    persons_df = read_table(spark, odd_folder, "persons")
    target = copy_table_as(spark, odd_folder, "loaded_houses", VersionedTable)
    assert not refresh_names(persons_df, target).isEmpty()
    assert_same_rows(collect_sorted_dicts(target.read()), expected)
    assert refresh_names(persons_df, target).isEmpty()


def test_reload_preserves_files_of_matching_partitions(spark, sample_folder):
    source_dfs = read_tables(spark, sample_folder, "houses", "persons")
    target = copy_table_as(spark, sample_folder, "loaded_houses", DailyTable)
    files_before = set(target.read().inputFiles())
    matching_days = values(
        reload_days(*source_dfs, target).filter("NOT reloaded"), "day"
    )
    retained_files = {
        path
        for path in files_before
        if any(f"/day={day}/" in path for day in matching_days)
    }
    assert retained_files and retained_files == files_before & set(
        target.read().inputFiles()
    )
    assert all(ids == sorted(ids) for ids in read_ids_per_file(target))
    assert reload_days(*source_dfs, target).filter("reloaded").isEmpty()


@pytest.mark.parametrize("is_working_copy", [False, True])
@pytest.mark.parametrize("job", ["merge", "refresh names"])
def test_single_row_update_rewrites_one_file(spark, tmp_path, job, is_working_copy):
    initial_rows = [
        loaded_house(n, **({"owner_full_name": "old"} if n == 7 else {}))
        for n in range(40)
    ]
    target = VersionedTable(spark, str(tmp_path / "the target"), TARGET_SCHEMA)
    target.create(
        create_df(spark, TARGET_SCHEMA, initial_rows).repartitionByRange(4, "id")
    )
    if is_working_copy:
        target = ShallowClone(target, str(tmp_path / "copy"))
    files_before = set(target.read().inputFiles())
    persons_df = create_df(spark, PERSONS_SCHEMA, [person(1)])
    if job == "merge":
        merge(
            create_df(spark, HOUSES_SCHEMA, map(house, range(40))), persons_df, target
        )
    else:
        refresh_names(persons_df, target)
    assert len(files_before & set(target.read().inputFiles())) == 3
    assert collect_sorted_dicts(target.read()) == [loaded_house(n) for n in range(40)]
    assert is_working_copy or not target.obsolete_folders()


def test_merge_detects_updates_despite_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *columns: lit(0))
    target = create_table(
        spark, TARGET_SCHEMA, [loaded_house(1, house_price=10_000)], VersionedTable
    )
    result = merge(
        create_df(spark, HOUSES_SCHEMA, [house(1)]),
        create_df(spark, PERSONS_SCHEMA, [person(1)]),
        target,
    )
    assert collect_sorted_dicts(result.rows) == [
        loaded_house(1) | {"action": "updated"}
    ]


def test_rollback_archives_newer_rows_and_preserves_unaffected_files(spark, odd_folder):
    target = create_versioned_target(spark, odd_folder)
    cutoff = datetime(2026, 1, 5)
    files_before = set(target.read().inputFiles())
    archive_table = create_table(spark, TARGET_FILES_SCHEMA)
    rows = read_rows(odd_folder, "loaded_house_files")
    newer_rows = [row for row in rows if row["written_at"] > cutoff]
    roll_back_to_timestamp(target, cutoff, archive_table)
    assert_same_rows(collect_sorted_dicts(archive_table.read()), newer_rows)
    assert_same_rows(collect_sorted_dicts(target.read()) + newer_rows, rows)
    assert len(files_before) == len({row["file_id"] for row in rows})
    assert len(files_before - set(target.read().inputFiles())) == len(
        {row["file_id"] for row in newer_rows}
    )
    assert roll_back_to_timestamp(
        target, cutoff, create_table(spark, TARGET_FILES_SCHEMA)
    ).isEmpty()
