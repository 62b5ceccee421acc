"""Corpus reader and DataFrame helpers shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    max_by,
    regexp_replace,
    struct,
)

from deedflow.session import default_settings
from deedflow.sources.scratch import stage, stage_with_metrics

# Without the file cleanup setting, shuffle files stay on disk until garbage collection runs.
_LOW_DISK_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
# About 100 MB as a hash table.
_MAX_BROADCAST_IDS = 2_000_000


def read_corpus(
    spark: SparkSession, folder: str, table_name: str = "documents"
) -> DataFrame:
    """Read the table at ``<folder>/<table_name>.parquet``."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def or_empty(column: str) -> Column:
    """Cast a column to string, replacing null with '' and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit("")).alias(column)


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's columns."""
    return documents.select(col("doc_id").cast("long"), or_empty("text"))


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of ASCII whitespace with a single space."""
    # The pattern skips single spaces, which avoids nearly all replacements.
    return regexp_replace(
        text, r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "
    )


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Stage a DataFrame with compression and clean up the shuffle files used to compute it."""
    with default_settings(df.sparkSession, _LOW_DISK_CONF):
        return stage(df, purpose)


def materialize_and_count(df: DataFrame, purpose: str) -> tuple[DataFrame, int]:
    """Like ``materialize``, but also return the row count."""
    with default_settings(df.sparkSession, _LOW_DISK_CONF):
        staged_df, metrics = stage_with_metrics(df, purpose, stored_rows=count("*"))
    return staged_df, metrics["stored_rows"]


def deduplicate_by_id(
    df: DataFrame, key_col: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Deduplicate on ``key_col``, for operators whose output references rows by that key.

    Rows with a null key are dropped. For each key, the row with the greatest ``order_col`` is kept.
    If all keys are already unique and non-null, the input is returned after scanning only the keys.
    """
    counts_df = df.groupBy(key_col).agg(count("*").alias("rows"))
    if counts_df.filter(col(key_col).isNull() | (col("rows") > 1)).count() == 0:
        return df
    max_row = max_by(struct(df["*"]), or_empty(order_col)).alias("row")
    deduplicated_df = df.filter(col(key_col).isNotNull()).groupBy(key_col).agg(max_row)
    return materialize(deduplicated_df.select("row.*"), "identified")


def filter_by_ids(documents: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    """Keep (``left_semi``) or drop (``left_anti``) the documents matching a table of distinct ids.

    The ids are counted first. Broadcasting them avoids shuffling the text, so it pays off well past
    Spark's auto-broadcast threshold. Above ``_MAX_BROADCAST_IDS``, both sides are shuffled.
    """
    ids_df, n_ids = materialize_and_count(ids_df.select("doc_id"), "ids")
    join_condition = documents["doc_id"] == ids_df["doc_id"]
    return documents.join(
        broadcast(ids_df) if n_ids <= _MAX_BROADCAST_IDS else ids_df,
        join_condition,
        how,
    )


def filter_documents(
    documents: DataFrame, classify: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the documents that ``classify`` flags as ``kept``, one per id, with all columns."""
    documents = deduplicate_by_id(documents)
    return filter_by_ids(
        documents, classify(documents).filter(~col("kept")), "left_anti"
    )
