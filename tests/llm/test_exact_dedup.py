"""Tests for exact deduplication against its reference SQL query."""

import re

import pytest
from pyspark.sql.functions import col, length, when

from deedflow.llm.corpus import read_corpus
from deedflow.llm.definitions import read_query_sql
from deedflow.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_copies,
    find_exact_copies,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_equals_sql,
    create_documents_df,
    generate_prose,
    with_clashing_columns,
)
from tests.rows import largest_partition_fraction, get_formatted_plan, values

LONG_TEXT = generate_prose(1, 200_000)
ROWS = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            LONG_TEXT,
            LONG_TEXT + "!",
            LONG_TEXT.replace(" ", "\t "),
            *EDGE_CASE_TEXTS,
        ],
        -5,
    ),
    *[(70, "twice"), (70, "twice"), (70, "other"), (None, "one")],
]


def test_sample_matches_sql_without_python_udfs(spark, sample_folder):
    result_df = exact_copies(spark, sample_folder)
    assert not re.search("Python|Pandas|Arrow", get_formatted_plan(result_df))
    assert_equals_sql(
        result_df,
        read_query_sql(exact_copies),
        documents=read_corpus(spark, sample_folder),
    )


@pytest.mark.parametrize("rows, salts", [(ROWS, None), (ROWS, 1), ([], None)])
def test_edge_case_rows_match_sql(spark, as_if_large, rows, salts):
    input_df = create_documents_df(spark, rows)
    result_df = find_exact_copies(with_clashing_columns(input_df), salts)
    renamed_df = result_df.withColumnRenamed("digest", "text_sha256")
    assert_equals_sql(renamed_df, read_query_sql(exact_copies), documents=input_df)


def test_hash_collisions_are_not_treated_as_duplicates(spark):
    input_df = create_documents_df(spark, ROWS)
    columns = ("doc_id", "keep_id", "group_size")
    colliding_df = find_exact_copies(input_df, digest=lambda text: length(text) % 2)
    assert values(colliding_df, *columns) == values(
        find_exact_copies(input_df), *columns
    )


def test_salting_spreads_hot_key_across_partitions(spark, as_if_large):
    text = when(col("id") % 10 > 0, "hot").otherwise(col("id").cast("string"))
    input_df = spark.range(0, 20_000, 1, 32).select(
        col("id").alias("doc_id"), text.alias("text")
    )
    result_df = find_exact_copies(input_df, salts=32)
    assert values(
        result_df.where("kept AND group_size > 1"), "doc_id", "group_size"
    ) == [(1, 18_000)]
    assert largest_partition_fraction(result_df) < 0.35


def test_keeps_one_full_row_per_duplicate_group(spark):
    rows = [(3, "a b"), (2, "a\nb"), (2, "a\nb"), (5, None), (4, ""), (None, "c")]
    input_df = with_clashing_columns(create_documents_df(spark, rows))
    deduplicated_df = drop_exact_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert values(deduplicated_df, "doc_id", "text", "kept") == [
        (2, "a\nb", "extra"),
        (4, "", "extra"),
    ]
