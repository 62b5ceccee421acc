"""Count edits made to houses after their first extraction, which the insert-only load misses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, min_by, struct

from deedflow.operators.reshape import aggregate_to_rows
from deedflow.schemas import HOUSES_SCHEMA
from deedflow.sources.folder import read_table

_VALUE_COLUMNS = [name for name in HOUSES_SCHEMA.names if name != "id"]


def count_edits(extracts: DataFrame) -> DataFrame:
    """Count, per column, the houses whose latest value differs from their first (null-safe).

    ``reread_houses`` counts the houses extracted more than once, since only those can show an edit.
    """
    values = struct(*_VALUE_COLUMNS)
    extracted_at = col("extracted_at")
    first_and_latest = extracts.groupBy("id").agg(
        min_by(values, extracted_at).alias("first"),
        max_by(values, extracted_at).alias("latest"),
        (F.min(extracted_at) < F.max(extracted_at)).alias("is_reread"),
    )

    def build_metrics(name: str) -> dict[str, Column]:
        is_edited = ~col(f"first.{name}").eqNullSafe(col(f"latest.{name}"))
        return {
            "house_count": count("*"),
            "reread_houses": count_if("is_reread"),
            "edited_houses": count_if(is_edited),
        }

    return aggregate_to_rows(
        first_and_latest,
        "column_name",
        {name: build_metrics(name) for name in _VALUE_COLUMNS},
    )


def edits_since_first_read(spark: SparkSession, folder: str) -> DataFrame:
    """Count houses edited since their first extraction, per column, to see if a merge is needed."""
    return count_edits(read_table(spark, folder, "house_extracts"))
