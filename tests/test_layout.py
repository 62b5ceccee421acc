"""Test the target's file layout report against a brute-force pairwise comparison of files."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from deedflow.monitoring.layout import describe_files
from deedflow.plans.upkeep import compact
from deedflow.schemas import TARGET_SCHEMA
from deedflow.sources.versioned import DailyTable, VersionedTable
from tests.rows import create_df, loaded_house, create_table, values


def test_overlap_counts_match_pairwise_comparison(spark, as_if_large, tmp_path):
    rng = random.Random(10)
    starts = [rng.randrange(60) for _ in range(40)]
    id_ranges = sorted((start, start + rng.choice([0, 1, 5, 30])) for start in starts)
    for file_index, ids in enumerate(id_ranges):
        pq.write_table(pa.table({"id": ids}), tmp_path / f"{file_index}.parquet")
    file_stats_df = describe_files(spark.read.parquet(str(tmp_path)))
    assert values(
        file_stats_df, "first_id", "last_id", "row_count", "overlapping_files"
    ) == [
        (
            first_id,
            last_id,
            2,
            sum(start <= last_id and first_id <= end for start, end in id_ranges) - 1,
        )
        for first_id, last_id in id_ranges
    ]


def test_compaction_removes_file_overlap(spark, as_if_large):
    target = create_table(spark, TARGET_SCHEMA, kind=VersionedTable)
    for first_id in (1, 2):
        target.append(
            create_df(
                spark, TARGET_SCHEMA, map(loaded_house, range(first_id, 100, 2))
            ).coalesce(1)
        )
    assert values(describe_files(target.read()), "overlapping_files") == [1, 1]
    compact(target)
    assert set(values(describe_files(target.read()), "overlapping_files")) == {0}


def test_report_is_empty_for_table_without_files(spark):
    assert describe_files(
        create_table(spark, TARGET_SCHEMA, [], DailyTable).read()
    ).isEmpty()
