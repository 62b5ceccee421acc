"""Skew-resistant exact deduplication, using only DataFrame functions.

Duplicates are aggregated in three stages: within each input partition, then within salted groups,
and finally across the representatives of those groups. Every stage includes the full text in the
grouping key, so hash collisions cannot cause false matches. A text is shuffled at most once per
input partition however many duplicates it has, and no task sees its ids for more than one salt.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sha2,
    size,
    spark_partition_id,
    struct,
    xxhash64,
)

from deedflow.llm.corpus import (
    select_id_and_text,
    filter_documents,
    read_corpus,
    collapse_whitespace,
)
from deedflow.session import shuffle_partitions


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the UTF-8 encoded text as lowercase hex."""
    return sha2(text, 256)


def find_exact_copies(
    documents: DataFrame,
    salts: int | None = None,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Group documents whose text is identical after collapsing whitespace.

    Returns one row per input row: ``doc_id``; ``keep_id``, the group's smallest id; ``group_size``;
    ``kept``, whether ``doc_id`` equals ``keep_id``; and the ``digest`` of the normalized text.
    ``salts`` defaults to the number of shuffle partitions.

    Null text is treated as empty. Rows with a null id are dropped, since they cannot be referenced.
    Fully duplicated rows are each counted and get the same result. Extra columns are ignored.
    """
    salts = salts or shuffle_partitions(documents.sparkSession)
    normalized_df = (
        select_id_and_text(documents)
        .filter(col("doc_id").isNotNull())
        .select(
            "doc_id",
            collapse_whitespace("text").alias("content"),
            pmod(spark_partition_id(), lit(salts)).alias("salt"),
        )
        .withColumn("digest", digest(col("content")))
    )
    # All rows in a partition share a salt, so map-side partial aggregation is the first stage.
    salted_df = normalized_df.groupBy("digest", "salt", "content").agg(
        collect_list("doc_id").alias("ids")
    )
    # Key each salted group by its smallest id and salt, plus a text hash in case ids are not unique.
    representatives_df = salted_df.withColumn(
        "winner", struct(array_min("ids").alias("id"), "salt", xxhash64("content"))
    )
    group_stats_df = (
        representatives_df.groupBy("digest", "content")
        .agg(
            F.min("winner.id").alias("keep_id"),
            F.sum(size("ids")).alias("group_size"),
            collect_list("winner").alias("winners"),
        )
        .select(explode("winners").alias("winner"), "keep_id", "group_size")
    )
    members_df = representatives_df.select("winner", "ids", "digest").join(
        group_stats_df, "winner"
    )
    return members_df.withColumn("doc_id", explode("ids")).select(
        "doc_id",
        "keep_id",
        "group_size",
        (col("doc_id") == col("keep_id")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Keep one document per duplicate group, with all its columns. See ``deduplicate_by_id``."""
    return filter_documents(documents, find_exact_copies)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Map every document to the one kept from its group of exact duplicates."""
    return find_exact_copies(read_corpus(spark, folder)).withColumnRenamed(
        "digest", "text_sha256"
    )
