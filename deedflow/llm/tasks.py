"""Helpers for mapping Python functions over DataFrame partitions in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deedflow.operators.joins import estimate_size_bytes
from deedflow.sources.shipping import ship_package

Record = dict[str, Any]
RecordStep = Callable[[Iterator[Record]], Iterable[Record]]

# Small enough that the arrays derived from a batch fit in the CPU cache.
_BATCH_BYTES = 1 << 20

# With Spark's default of 64 MB, the JVM and each worker hold several buffers of that size.
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 3_500_000

_UNSPLIT_FILE_BYTES = 32 << 20


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small single-file input, which would otherwise be processed by one task."""
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(
        size_bytes // _BATCH_BYTES, df.sparkSession.sparkContext.defaultParallelism
    )
    should_repartition = (
        num_partitions > 1
        and size_bytes <= _UNSPLIT_FILE_BYTES
        and len(df.inputFiles()) == 1
    )
    return df.repartition(num_partitions) if should_repartition else df


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch | Record]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It may yield record batches or column dicts.

    Input batches are never empty, and exceed 1 MB only if they hold a single row. Also sets the
    session's maximum Arrow batch size in bytes, unless it is already configured.
    """
    output_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(output_schema)
    column_names = df.columns

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        renamed = (batch.rename_columns(column_names) for batch in batches)
        for result in func(
            chunk for batch in renamed for chunk in _split_oversized_batch(batch)
        ):
            yield (
                pa.RecordBatch.from_pydict(result, arrow_schema)
                if isinstance(result, dict)
                else result
            )
        # Python workers are reused across tasks and would otherwise retain this task's memory.
        pa.default_memory_pool().release_unused()

    spark = df.sparkSession
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, _ARROW_BATCH_BYTES)
    # Use positional names, because mapInArrow parses a dot in a column name as field access.
    return df.toDF(*(f"_{i}" for i in range(len(column_names)))).mapInArrow(
        process_partition, output_schema
    )


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch | Record],
    schema: StructType | str,
) -> DataFrame:
    """Like ``map_partitions``, for a function that maps one batch to another."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def map_records(df: DataFrame, func: RecordStep, schema: str) -> DataFrame:
    """Like ``map_partitions``, for a function that consumes and yields rows as dicts."""
    return map_partitions(df, lambda batches: apply_record_step(batches, func), schema)


def apply_record_step(
    batches: Iterator[pa.RecordBatch], func: RecordStep
) -> Iterator[Record]:
    """Apply ``func`` to the rows of the batches and yield its output as columnar batches.

    Output is flushed whenever ``func`` starts a new input batch, so large rows do not accumulate.
    """
    batches_started = 0

    def iter_records() -> Iterator[Record]:
        nonlocal batches_started
        for batch in batches:
            batches_started += 1
            yield from batch.to_pylist()

    for _, output_records in groupby(func(iter_records()), lambda _: batches_started):
        yield from to_columnar_batches(output_records)


def to_columnar_batches(
    records: Iterable[Record], rows_per_batch: int = 256
) -> Iterator[Record]:
    """Group row dicts into batches, each a dict of column name to values."""
    records = iter(records)
    while batch := list(islice(records, rows_per_batch)):
        yield {name: [record[name] for record in batch] for name in batch[0]}


def _split_oversized_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    if len(batch) > 1 and batch.nbytes > _BATCH_BYTES:
        yield from _split_oversized_batch(batch[: len(batch) // 2])
        yield from _split_oversized_batch(batch[len(batch) // 2 :])
    elif len(batch):
        yield batch
