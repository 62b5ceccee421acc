"""Measure how well the target's files are clustered by id, to decide when to compact them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, when

from deedflow.operators.ordering import running, sum_before
from deedflow.sources.folder import create_versioned_target

_PATH_AND_SIZE = ("_metadata.file_path", "_metadata.file_size")


def describe_files(
    df: DataFrame, file_columns: Sequence[str] = _PATH_AND_SIZE
) -> DataFrame:
    """Return the id range and overlap count of each file, identified by ``file_columns``.

    An id lookup must open every file whose range contains the id: only one after compaction.
    A sweep line avoids a self-join: a range overlaps those that start before it ends, minus those
    that end before it starts.
    """
    file_stats = df.groupBy(*file_columns).agg(
        count("*").alias("row_count"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
    )
    is_end = col("is_end")
    endpoints = file_stats.withColumn("is_end", explode(lit([False, True]))).withColumn(
        "id", when(is_end, col("last_id")).otherwise(col("first_id"))
    )
    running_counts = running(
        endpoints,
        ["id", "is_end", file_stats.columns[0]],
        begun=sum_before((~is_end).cast("int")),
        ended=sum_before(is_end.cast("int")),
    )
    overlap_count = F.sum(when(is_end, col("begun") - 1).otherwise(-col("ended")))
    return running_counts.groupBy(file_stats.columns).agg(
        overlap_count.alias("overlapping_files")
    )


def target_file_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Report each target file's id range and overlap count, to decide when to compact.

    Operates on a copy of the folder's target files and returns one row per file.
    """
    target = create_versioned_target(spark, folder).read()
    return describe_files(target, ["_metadata.file_path", "file_id"]).selectExpr(
        "file_id",
        "row_count",
        "first_id AS min_id",
        "last_id AS max_id",
        "overlapping_files",
    )
