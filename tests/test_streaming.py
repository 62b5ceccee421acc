"""Test that streaming jobs produce the same result regardless of restarts and late data."""

import os
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from deedflow.queries import get_sql_definition
from deedflow.schemas import (
    HOUSE_BATCHES_SCHEMA,
    HOUSE_EXTRACTS_SCHEMA,
    HOUSES_SCHEMA,
    PERSONS_SCHEMA,
    TARGET_SCHEMA,
)
from deedflow.sources.commits import CommitLog
from deedflow.sources.folder import read_table
from deedflow.sources.parquet import ParquetTable
from deedflow.streaming import arrivals, matches, sessions, versions
from deedflow.streaming.continuous_load import ContinuousLoadJob
from deedflow.streaming.job import FileStreamSource
from tests.rows import (
    NOON,
    assert_matches_sql,
    create_df,
    house,
    person,
    read_rows,
    create_table,
    values,
)


def make_file_stream(df, files=2):
    """Write the DataFrame to files and return a stream source that reads one file per micro-batch."""
    source_table = create_table(df.sparkSession, df.schema)
    source_table.create(df.repartition(files))
    return FileStreamSource(
        df.sparkSession, source_table.location, df.schema, files_per_batch=1
    )


class StreamingJobRunner:
    """Append rows to a job's source tables and run the job to termination after each append."""

    def __init__(self, job, *schemas):
        self.job = job
        self.tables = [create_table(job.spark, schema, []) for schema in schemas]

    def deliver(self, *rows_per_source):
        spark = self.job.spark
        for table, rows in zip(self.tables, rows_per_source, strict=True):
            table.append(create_df(spark, table.schema, rows))
        streams = [
            FileStreamSource(spark, t.location, t.schema, 100) for t in self.tables
        ]
        self.last_run = self.job.start(*streams)
        self.last_run.awaitTermination()
        return self.job.result()


@pytest.mark.parametrize(
    ("kind", "query", "tables", "commits_before_stop"),
    [
        (arrivals.FeedHealthJob, arrivals.stream_feed_health, ["houses"], 1),
        (
            versions.LatestHousesJob,
            versions.stream_upsert_latest_houses,
            ["house_extracts"],
            1,
        ),
        (
            versions.OwnerHoldingsJob,
            versions.stream_owner_holdings,
            ["house_extracts"],
            1,
        ),
        (
            versions.OwnerHoldingsJob,
            versions.stream_owner_holdings,
            ["house_extracts"],
            2,
        ),
        (sessions.OwnerSessionsJob, sessions.stream_owner_sessions, ["houses"], 2),
        (
            matches.OwnerJoinJob,
            matches.stream_join_houses_to_owners,
            ["houses", "persons"],
            1,
        ),
        (
            matches.OwnerJoinJob,
            matches.stream_join_houses_to_owners,
            ["houses", "persons"],
            2,
        ),
    ],
)
def test_job_recovers_from_mid_batch_failure(
    spark, odd_folder, tmp_path, monkeypatch, kind, query, tables, commits_before_stop
):
    original_write, commits = CommitLog.write, []

    def commit_and_fail_once(self, commit_id, rows):
        commits.append(original_write(self, commit_id, rows))
        if len(commits) == commits_before_stop:
            raise OSError("stopped")

    monkeypatch.setattr(CommitLog, "write", commit_and_fail_once)
    streams = [make_file_stream(read_table(spark, odd_folder, name)) for name in tables]
    with pytest.raises(StreamingQueryException, match="stopped"):
        kind(spark, str(tmp_path)).start(*streams).awaitTermination()
    resumed_job = kind(spark, str(tmp_path))
    resumed_job.start(*streams).awaitTermination()
    assert_matches_sql(resumed_job.result(), get_sql_definition(query), odd_folder)


def test_deduplicates_resent_rows_after_batch_retry(spark, odd_folder, tmp_path):
    rows = read_rows(odd_folder, "house_batches")
    runner = StreamingJobRunner(
        arrivals.FirstArrivalsJob(spark, str(tmp_path)), HOUSE_BATCHES_SCHEMA
    )
    runner.deliver(rows[:1000])
    # Delete the checkpoint's commit file so that Spark treats the batch as incomplete and reruns it.
    for file_name in ("0", ".0.crc"):
        Path(tmp_path, "checkpoint", "commits", file_name).unlink()
    reference_sql = get_sql_definition(arrivals.stream_drop_resent_rows)
    assert_matches_sql(runner.deliver(rows), reference_sql, odd_folder)


def test_continuous_load_completes_partially_written_batch(spark, tmp_path):
    class FailingTable(ParquetTable):
        def append(self, df):
            super().append(df.limit(1))
            raise OSError("stopped")

    persons = create_table(spark, PERSONS_SCHEMA, [person(1)])
    target = create_table(spark, TARGET_SCHEMA, [])
    stream = make_file_stream(
        create_df(spark, HOUSES_SCHEMA, [house(1), house(2), house(3, area=None)]),
        files=1,
    )
    failing_target = FailingTable(spark, target.location, TARGET_SCHEMA)
    failing_job = ContinuousLoadJob(spark, str(tmp_path), persons, failing_target)
    with pytest.raises(StreamingQueryException, match="stopped"):
        failing_job.start(stream).awaitTermination()
    history_columns = ("batch_id", "source_rows", "appended_rows", "finished")
    assert values(failing_job.history(), *history_columns) == [(0, 3, 2, False)]
    resumed_job = ContinuousLoadJob(spark, str(tmp_path), persons, target)
    resumed_job.start(stream).awaitTermination()
    assert values(target.read(), "id") == [1, 2]
    assert values(resumed_job.history(), *history_columns) == [(0, 3, 2, True)]


def test_continuous_load_reads_each_batch_once(spark, tmp_path):
    persons = create_table(spark, PERSONS_SCHEMA, [])
    target = create_table(spark, TARGET_SCHEMA)
    job = ContinuousLoadJob(spark, str(tmp_path), persons, target)
    query = job.start(
        make_file_stream(create_df(spark, HOUSES_SCHEMA, map(house, range(5))), files=1)
    )
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 5


def test_schema_mismatch_fails_running_load_before_write(spark, tmp_path):
    houses = create_table(spark, HOUSES_SCHEMA, [house(1)])
    target = create_table(spark, TARGET_SCHEMA)
    job = ContinuousLoadJob(
        spark, str(tmp_path), create_table(spark, PERSONS_SCHEMA, []), target
    )
    query = job.start(
        FileStreamSource(spark, houses.location, HOUSES_SCHEMA, 100),
        interval="1 second",
    )
    query.processAllAvailable()
    drifted_df = create_df(spark, HOUSES_SCHEMA, [house(2)]).withColumn(
        "note", lit("undeclared")
    )
    drifted_df.write.parquet(houses.location, mode="append")
    with pytest.raises(
        StreamingQueryException, match="SchemaMismatch.*unexpected column note"
    ):
        query.awaitTermination(120)
    assert values(target.read(), "id") == [1] and values(job.history(), "batch_id") == [
        0
    ]


@pytest.mark.parametrize(
    ("kind", "schemas"),
    [
        (matches.OwnerJoinJob, [HOUSES_SCHEMA, PERSONS_SCHEMA]),
        (sessions.OwnerSessionsJob, [HOUSES_SCHEMA]),
        (versions.OwnerHoldingsJob, [HOUSE_EXTRACTS_SCHEMA]),
    ],
)
def test_batch_does_not_read_output_of_previous_batches(spark, tmp_path, kind, schemas):
    runner = StreamingJobRunner(kind(spark, str(tmp_path)), *schemas)
    runner.job.result = runner.job.table.batches
    for batch_number in (1, 2):
        rows_per_source = [house(batch_number, extracted_at=NOON)], [
            person(batch_number)
        ]
        assert runner.deliver(*rows_per_source[: len(schemas)]) == batch_number
        # Corrupt the output files so that any later read of them fails.
        for path in Path(tmp_path, "table").rglob("*.parquet"):
            path.write_bytes(b"unreadable")


def test_continuous_load_picks_up_new_persons_and_skips_duplicate_houses(
    spark, tmp_path
):
    persons = create_table(spark, PERSONS_SCHEMA, [])
    target = create_table(spark, TARGET_SCHEMA)
    runner = StreamingJobRunner(
        ContinuousLoadJob(spark, str(tmp_path), persons, target), HOUSES_SCHEMA
    )
    runner.deliver([house(5)])
    persons.append(create_df(spark, PERSONS_SCHEMA, [person(1)]))
    loaded_df = runner.deliver([house(5), house(2)])
    assert values(loaded_df, "id", "owner_full_name") == [(2, "Ada Stone1"), (5, "")]


@pytest.mark.parametrize(("files", "batches"), [(1, [2, 2, 1]), (5, [1, 2, 2])])
def test_replay_processes_each_row_once_across_multiple_batches(
    spark, tmp_path, files, batches
):
    houses = create_table(spark, HOUSES_SCHEMA)
    for first_id in range(files):
        houses.append(
            create_df(
                spark, HOUSES_SCHEMA, map(house, range(first_id, 5, files))
            ).coalesce(1)
        )
    persons = create_table(spark, PERSONS_SCHEMA, [])
    target = create_table(spark, TARGET_SCHEMA)
    job = ContinuousLoadJob(spark, str(tmp_path), persons, target)
    assert values(job.replay(houses), "id") == list(range(5))
    assert values(job.history(), "batch_id", "source_rows") == list(enumerate(batches))


def test_reads_new_file_regardless_of_modification_time(spark, tmp_path):
    runner = StreamingJobRunner(
        versions.LatestHousesJob(spark, str(tmp_path)), HOUSE_EXTRACTS_SCHEMA
    )
    runner.deliver([house(1, extracted_at=NOON)])
    (source_table,) = runner.tables
    source_table.append(
        create_df(spark, HOUSE_EXTRACTS_SCHEMA, [house(2, extracted_at=NOON)])
    )
    for path in Path(source_table.location).iterdir():
        os.utime(path, (1, 1))
    assert values(runner.deliver([]), "id") == [1, 2]


def test_join_buffers_house_until_owner_arrives(spark, tmp_path):
    runner = StreamingJobRunner(
        matches.OwnerJoinJob(spark, str(tmp_path)), HOUSES_SCHEMA, PERSONS_SCHEMA
    )
    assert values(runner.deliver([house(1)], []), "status") == ["waiting"]
    matched_df = runner.deliver([], [person(1)])
    assert values(matched_df, "status", "owner_full_name") == [
        ("matched", "Ada Stone1")
    ]


def test_join_state_stores_each_name_once_and_hot_key_houses_in_few_rows(
    spark, tmp_path
):
    runner = StreamingJobRunner(
        matches.OwnerJoinJob(spark, str(tmp_path)), HOUSES_SCHEMA, PERSONS_SCHEMA
    )
    result_df = runner.deliver(map(house, range(3000)), map(person, range(100)))
    assert values(result_df, "id", "status") == [
        (house_id, "matched") for house_id in range(3000)
    ]
    (join_state,) = runner.last_run.lastProgress.stateOperators
    assert (
        100 < join_state.numRowsTotal <= 100 + len(runner.tables[0].read().inputFiles())
    )


def test_join_handles_duplicate_ids_and_nulls(spark, tmp_path):
    runner = StreamingJobRunner(
        matches.OwnerJoinJob(spark, str(tmp_path)), HOUSES_SCHEMA, PERSONS_SCHEMA
    )
    assert runner.deliver([house(None), house(9, owner_id=None)], []).isEmpty()
    duplicates = [house(1), house(1), house(2), house(2, owner_id=7)]
    runner.deliver(
        [*duplicates, house(3, owner_id=2)], [person(1), person(1), person(7, id=None)]
    )
    result_df = runner.deliver(
        [house(1), house(4, owner_id=7)], [person(2, f_name=None, l_name=None)]
    )
    assert values(result_df, *matches.OWNED_HOUSES_SCHEMA.names) == [
        (1, 1, "matched", "Ada Stone1"),
        (2, 1, "matched", "Ada Stone1"),
        (3, 2, "matched", ""),
        (4, 7, "waiting", None),
    ]


def test_late_event_merges_two_sessions(spark, tmp_path):
    def make_house_at(seconds):
        return house(seconds, time_stamp=NOON + timedelta(seconds=seconds))

    runner = StreamingJobRunner(
        sessions.OwnerSessionsJob(spark, str(tmp_path)), HOUSES_SCHEMA
    )
    assert values(
        runner.deliver([make_house_at(0), make_house_at(120), make_house_at(181)]),
        "house_count",
    ) == [1, 1, 1]
    assert values(runner.deliver([make_house_at(60)]), "first_at", "house_count") == [
        (NOON, 3),
        (NOON + timedelta(seconds=181), 1),
    ]


def test_holdings_apply_owner_change_and_ignore_stale_extract(spark, tmp_path):
    def make_extract(hour, owner_id):
        return [house(1, owner_id=owner_id, extracted_at=NOON.replace(hour=hour))]

    runner = StreamingJobRunner(
        versions.OwnerHoldingsJob(spark, str(tmp_path)), HOUSE_EXTRACTS_SCHEMA
    )
    for extract_rows, expected_owner_id in (
        (make_extract(1, 7), 7),
        (make_extract(3, 8), 8),
        (make_extract(2, 7), 8),
    ):
        assert values(runner.deliver(extract_rows), "owner_id", "house_count") == [
            (expected_owner_id, 1)
        ]


def test_starting_job_leaves_session_config_unchanged(spark, tmp_path):
    conf_before = spark.conf.getAll
    StreamingJobRunner(
        arrivals.FeedHealthJob(spark, str(tmp_path)), HOUSES_SCHEMA
    ).deliver([house(1)])
    assert spark.conf.getAll == conf_before
