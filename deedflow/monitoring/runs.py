"""Audit past load runs using their recorded counters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, try_subtract, when

from deedflow.functions.gaps import is_complete
from deedflow.functions.numbers import EXACT_INTEGER_TYPE
from deedflow.operators.ordering import min_after, running
from deedflow.schemas import RUN_HISTORY_SCHEMA
from deedflow.sources.folder import read_table


def audit_runs(history: DataFrame) -> DataFrame:
    """Check that each run's counters reconcile and that the target grew by its new row count.

    Rows containing a null are dropped, and duplicate run records are counted once.
    """
    columns = RUN_HISTORY_SCHEMA.names
    runs = history.filter(is_complete(RUN_HISTORY_SCHEMA)).distinct()
    growth = col("growth")
    expected_growth = col("new_rows")
    outcome = (
        when(col("next_run").isNull(), "unknown")
        .when(growth == expected_growth, "complete")
        .when(growth == 0, "nothing_written")
        .when((growth > 0) & (growth < expected_growth), "partial")
        .otherwise("unexplained")
    )
    return (
        running(runs, columns, next_run=min_after(struct(*columns)))
        .withColumn(
            "adds_up",
            expected_growth.cast(EXACT_INTEGER_TYPE) + col("old_rows")
            == col("total_rows"),
        )
        .withColumn("growth", try_subtract("next_run.target_ids", "target_ids"))
        .withColumn("outcome", outcome)
        .drop("next_run")
    )


def run_history_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find past runs whose counters do not reconcile, or whose rows never reached the target."""
    return audit_runs(read_table(spark, folder, "run_history"))
