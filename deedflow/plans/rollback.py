"""Roll back writes from faulty runs using the target's per-row write timestamp."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from deedflow.functions.times import to_local_timestamp
from deedflow.schemas import TARGET_FILES_SCHEMA
from deedflow.sources.folder import create_scratch_table, create_versioned_target
from deedflow.sources.table import RewritableTable, Table, collect_file_paths

log = logging.getLogger(__name__)

_ROLLBACK_TIMESTAMP = datetime(2026, 1, 5)


def roll_back_to_timestamp(
    target: RewritableTable, cutoff: datetime, archive: Table
) -> DataFrame:
    """Move rows with ``written_at`` after ``cutoff`` to the new table ``archive``.

    Rows are archived before the target is modified, and only files containing them are rewritten.
    Returns one row per affected id. If its ``kept_rows`` is 0, the next load treats the id as new.
    """
    is_after_cutoff = col("written_at") > to_local_timestamp(cutoff)
    affected_files = collect_file_paths(
        target.read_with_files().filter(is_after_cutoff)
    )
    file_rows = target.read_files(affected_files)
    archive.create(file_rows.filter(is_after_cutoff))
    if affected_files:
        target.replace_files(
            affected_files,
            file_rows.filter(~is_after_cutoff).sortWithinPartitions("id"),
        )
    log.info(
        "rolled %d files of %s back to %s", len(affected_files), target.location, cutoff
    )
    removed_stats = (
        archive.read()
        .groupBy("id")
        .agg(
            count("*").alias("removed_rows"),
            F.min("written_at").alias("first_written"),
            F.max("written_at").alias("last_written"),
        )
    )
    remaining_counts = target.read().groupBy("id").agg(count("*").alias("kept_rows"))
    return removed_stats.join(remaining_counts, "id", "left").fillna(0, "kept_rows")


def roll_back_target(spark: SparkSession, folder: str) -> DataFrame:
    """Roll back rows written after 2026-01-05 00:00 so that they can be reloaded.

    Runs on a copy of the folder's target files and returns one row per affected house.
    """
    archive = create_scratch_table(spark, "removed-houses", TARGET_FILES_SCHEMA)
    return roll_back_to_timestamp(
        create_versioned_target(spark, folder), _ROLLBACK_TIMESTAMP, archive
    )
