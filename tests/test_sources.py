"""Test that every table type round-trips its data and rejects schema mismatches."""

import random
import shutil
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import assert_true, col, lit
from pyspark.sql.types import LongType

from deedflow.schemas import (
    HOUSES_SCHEMA,
    PERSONS_SCHEMA,
    TARGET_SCHEMA,
    SchemaMismatch,
    build_schema,
)
from deedflow.session import create_local_df
from deedflow.sources import footers
from deedflow.sources.catalog import CatalogTable
from deedflow.sources.csv import CsvTable
from deedflow.sources.parquet import ParquetTable
from deedflow.sources.scratch import new_scratch_path, stage, temporary_scratch
from deedflow.sources.versioned import DailyTable, VersionedTable
from deedflow.streaming.upserts import UpsertTable
from tests.odd_tables import generate_edge_case_tables
from tests.rows import (
    assert_same_rows,
    collect_sorted_dicts,
    create_df,
    loaded_house,
    person,
    create_table,
    values,
)

COUNTS_SCHEMA = build_schema(key=LongType(), count=LongType())


def with_failing_assertion(df):
    return df.filter(assert_true(col(df.columns[0]) < 0).isNull())


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        (lambda df: df.drop("birthday"), "missing column birthday"),
        (lambda df: df.withColumn("age", lit(1)), "unexpected column age"),
        (lambda df: df.withColumn("id", lit("1")), "id is string, not bigint"),
    ],
)
def test_schema_mismatch_fails_read_and_write(spark, tmp_path, change, complaint):
    drifted_df = change(create_df(spark, PERSONS_SCHEMA, [person(1)]))
    table = ParquetTable(spark, str(tmp_path / "persons"), PERSONS_SCHEMA)
    with pytest.raises(SchemaMismatch, match=complaint):
        table.append(drifted_df)
    drifted_df.write.parquet(table.location)
    with pytest.raises(SchemaMismatch, match=complaint):
        table.read()


@pytest.mark.parametrize("few_files", [0, 64], ids=["on executors", "directly"])
@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        (lambda df: df.withColumnRenamed("l_name", "surname"), "missing column l_name"),
        (lambda df: df.drop("id"), "missing column id"),
        (lambda df: df.withColumn("id", lit(1)), "id is int, not bigint"),
    ],
)
def test_schema_mismatch_in_single_file_fails_read(
    spark, tmp_path, monkeypatch, few_files, change, complaint
):
    monkeypatch.setattr(footers, "_FEW_FILES", few_files)
    table = ParquetTable(spark, str(tmp_path / "100% of persons"), PERSONS_SCHEMA)
    table.create(
        create_df(spark, PERSONS_SCHEMA, map(person, range(20))).repartition(5)
    )
    assert table.read().count() == 20
    change(create_df(spark, PERSONS_SCHEMA, [person(20)])).write.parquet(
        table.location, mode="append"
    )
    for reader in (table, ParquetTable(spark, table.location, PERSONS_SCHEMA)):
        with pytest.raises(SchemaMismatch, match=complaint):
            reader.read()


def test_reads_partition_column_from_directory_names(spark, tmp_path):
    create_df(spark, PERSONS_SCHEMA, [person(1)]).write.parquet(
        f"{tmp_path}/persons", partitionBy="f_name"
    )
    assert collect_sorted_dicts(
        ParquetTable(spark, f"{tmp_path}/persons", PERSONS_SCHEMA).read()
    ) == [person(1)]


def test_small_appends_keep_directory_count_bounded(spark):
    table = create_table(spark, COUNTS_SCHEMA, kind=VersionedTable)
    for key in range(26):
        table.append(create_local_df(spark, [(key, 1)], COUNTS_SCHEMA))
        assert len(table.commits.latest()) <= 16
    assert values(table.read(), "key") == list(range(26))


@pytest.mark.parametrize(
    "kind", [ParquetTable, CsvTable, VersionedTable, DailyTable, CatalogTable]
)
def test_append_does_not_commit_files_from_killed_write(spark, tmp_path, kind):
    table = kind(
        spark, tmp_path.name if kind is CatalogTable else str(tmp_path), PERSONS_SCHEMA
    )
    table.append(create_df(spark, PERSONS_SCHEMA, [person(1)]))
    (data_file,) = (Path(urlparse(path).path) for path in table.read().inputFiles())
    # Simulate a killed write, which leaves the output of its completed tasks under _temporary.
    for directory in (data_file.parent, tmp_path):
        task_dir = directory / "_temporary" / "0" / "task_202601100000_0001_m_000000"
        task_dir.mkdir(parents=True, exist_ok=True)
        shutil.copy(data_file, task_dir / f"part-of-killed-run{data_file.suffix}")
    table.append(create_df(spark, PERSONS_SCHEMA, [person(2)]))
    assert values(table.read(), "id") == [1, 2]


def test_versioned_table_rejects_existing_plain_parquet_location(spark):
    parquet_table = create_table(spark, TARGET_SCHEMA, [loaded_house(1)])
    with pytest.raises(ValueError, match="plain Parquet"):
        VersionedTable(spark, parquet_table.location, TARGET_SCHEMA).create_if_absent()


def test_csv_round_trips_strings(spark):
    # Generate names from characters and tokens that text formats often fail to preserve.
    rng = random.Random(8)
    special_tokens = [*"\"',\\ \t\r\n#\x00﻿ a😀", "\r\n", '""', "null", "NaN"]

    def generate_name():
        return "".join(rng.choices(special_tokens, k=rng.randint(0, 4)))

    persons = [
        person(person_id, f_name=generate_name(), l_name=generate_name())
        for person_id in range(4000)
    ]
    persons.append(person(-1, f_name=None, l_name="x" * 3_000_000))
    assert_same_rows(
        collect_sorted_dicts(
            create_table(spark, PERSONS_SCHEMA, persons, CsvTable).read()
        ),
        persons,
    )


def test_csv_round_trips_numbers_and_timestamps(spark):
    houses = generate_edge_case_tables()["houses"]
    stored_rows = collect_sorted_dicts(
        create_table(spark, HOUSES_SCHEMA, houses, CsvTable).read()
    )
    assert repr(stored_rows) == repr(sorted(houses, key=lambda row: row["id"]))


@pytest.mark.parametrize(
    "dump",
    [
        "count,key\n1,2\n",
        "key\n1\n",
        "key,count\n1\n",
        "key,count\n1,2,3\n",
        "key,count\n1,two\n",
    ],
)
def test_csv_schema_mismatch_fails_read(spark, tmp_path, dump):
    (tmp_path / "dump.csv").write_text(dump)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        CsvTable(spark, str(tmp_path), COUNTS_SCHEMA).snapshot()


@pytest.mark.parametrize("kind", [VersionedTable, DailyTable])
def test_failed_overwrite_leaves_table_unchanged(spark, kind):
    table = create_table(spark, TARGET_SCHEMA, [loaded_house(1), loaded_house(2)], kind)

    def overwrite(df):
        return (
            table.replace(df)
            if kind is VersionedTable
            else table.replace_days([day], df)
        )

    day = date(2026, 1, 10)
    old_snapshot_df = table.read()
    with pytest.raises(Exception, match="is not true"):
        overwrite(with_failing_assertion(table.read()))
    assert values(table.read(), "id") == [1, 2]
    overwrite(table.read().filter("id = 2"))
    assert values(table.read(), "id") == [2]
    assert values(old_snapshot_df, "id") == [1, 2]

    def is_obsolete(path):
        return any(f"{directory}/" in path for directory in table.obsolete_folders())

    assert all(map(is_obsolete, old_snapshot_df.inputFiles()))
    assert not any(map(is_obsolete, table.read().inputFiles()))


def test_replace_days_overwrites_or_clears_only_given_partitions(spark):
    def make_house(house_id, day):
        return loaded_house(house_id, time_stamp=datetime(2026, 1, day))

    table = create_table(
        spark,
        TARGET_SCHEMA,
        [make_house(1, 1), make_house(2, 2), make_house(3, 3)],
        DailyTable,
    )
    (untouched_file,) = [
        path for path in table.read().inputFiles() if "/day=2026-01-01/" in path
    ]
    table.replace_days(
        [date(2026, 1, 2), date(2026, 1, 3)],
        create_df(spark, TARGET_SCHEMA, [make_house(4, 2)]),
    )
    assert values(table.read(), "id") == [1, 4]
    assert untouched_file in table.read().inputFiles()


def test_upserts_match_reference_dict_across_compactions_and_retries(spark, tmp_path):
    rng = random.Random(9)
    table = UpsertTable(spark, str(tmp_path), COUNTS_SCHEMA, ["key"])
    expected_states = [{}]
    for batch_id in range(18):
        changes = {key: rng.randrange(3) for key in rng.sample(range(12), 4)}
        changes_df = create_local_df(spark, changes.items(), COUNTS_SCHEMA).coalesce(1)
        table.upsert(batch_id, changes_df, deleted=col("count") == 0)
        table.upsert(batch_id, with_failing_assertion(changes_df))
        expected_states.append(
            {
                key: count
                for key, count in (expected_states[-1] | changes).items()
                if count
            }
        )
    for before_batch_id in (0, 7, 8, 9, 16, 18):
        assert (
            dict(table.read(before_batch_id).collect())
            == expected_states[before_batch_id]
        )
    assert len({Path(path).parent for path in table.read().inputFiles()}) == 4
    for out_of_order_batch_id in (0, 19):
        with pytest.raises(ValueError, match="expects commit 18"):
            table.upsert(out_of_order_batch_id, changes_df)


def test_full_compaction_drops_tombstones_and_marks_inputs_obsolete(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), COUNTS_SCHEMA, ["key"])
    for batch_id in range(8):
        table.upsert(
            batch_id,
            create_local_df(spark, [(batch_id // 2, 1)], COUNTS_SCHEMA),
            batch_id % 2 == 1,
        )
    assert spark.read.parquet(*table.read().inputFiles()).isEmpty()
    assert len(table.obsolete_folders()) == 7


def test_temporary_scratch_removes_only_its_own_directory(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    retained_df = stage(spark.range(3), "lasting")
    paths_before = set(checkpoint_dir.iterdir())
    with temporary_scratch(spark):
        assert stage(spark.range(2), "passing").count() == 2
        assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert retained_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(
        master="yarn", applicationId="test", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=spark_context), "anything"
        )
