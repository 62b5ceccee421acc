"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

They lie on storage that all executors see, so losing an executor loses none of them.
"""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, lit

from deedflow.sources import files

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_temporary_root: ContextVar[str | None] = ContextVar("temporary_root", default=None)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    tmp_dir = tempfile.mkdtemp(prefix="deedflow-")
    atexit.register(shutil.rmtree, tmp_dir, ignore_errors=True)
    sc.setCheckpointDir(tmp_dir)
    return sc.getCheckpointDir()


def get_application_folder(spark: SparkSession) -> str:
    """Return the checkpoint subfolder that persists for the lifetime of the application."""
    return f"{_get_checkpoint_dir(spark)}/deedflow-{spark.sparkContext.applicationId}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the scratch folder."""
    return f"{_temporary_root.get() or get_application_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Use a temporary scratch folder within the block and delete it on exit.

    DataFrames created in the block may depend on that folder, so they must not be used after it.
    """
    with files.temporary_folder(spark, _get_checkpoint_dir(spark)) as folder:
        token = _temporary_root.set(folder)
        try:
            yield
        finally:
            _temporary_root.reset(token)


def stage(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize a DataFrame as Parquet in the scratch folder and read it back.

    This truncates its lineage, freezes its contents and gives the optimizer its actual size.
    """
    path = new_scratch_path(rows.sparkSession, prefix)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage_with_metrics(
    rows: DataFrame,
    prefix: str,
    keep: Callable[[DataFrame], DataFrame] | None = None,
    **metrics: Column,
) -> tuple[DataFrame, dict[str, int]]:
    """Stage ``rows``, or the subset that ``keep`` selects, and compute metrics over all rows.

    Metrics are observed in the final stage of the write, where Spark counts each partition once.
    An earlier stage would double-count if it were retried after executor loss.
    An aggregate over empty input returns 0.
    """
    observation = Observation()
    observed_df = rows.observe(
        observation,
        *(coalesce(expr, lit(0)).alias(name) for name, expr in metrics.items()),
    )
    return (
        stage(observed_df if keep is None else keep(observed_df), prefix),
        observation.get,
    )
