"""Tests for the token store and its grammar compression: lossless full and range reads."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from deedflow.llm.corpus import read_corpus
from deedflow.llm.grammar import SYMBOL_DTYPE, _rank_pairs, compress
from deedflow.llm.token_store import (
    read_token_store,
    stored_token_ids,
    write_token_store,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    FAST_SETTINGS,
    token_ids_crc32,
    create_documents_df,
    decode_token_ids,
    generate_prose,
    with_clashing_columns,
)
from tests.rows import get_formatted_plan, values


def expected_token_layout(rows, library_ids):
    """Return the expected (doc ID, start offset, token IDs) for each row, in input order."""
    start, expected = 0, []
    for doc_id, text in rows:
        expected.append((doc_id, start, [*library_ids(text), 2]))
        start += len(expected[-1][2])
    return expected


def read_back(df):
    rows = values(df, "start", "doc_id", "ids")
    return [(doc_id, start, decode_token_ids(ids)) for start, doc_id, ids in rows]


@FAST_SETTINGS
@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 12), st.data())
def test_grammar_expands_any_span_to_original_ids(pattern, repeats, data):
    ids = pattern * repeats
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    grammar = compress(np.array(ids))
    assert grammar.expand(0, len(ids)).tolist() == ids
    assert grammar.expand(start, stop).tolist() == ids[start:stop]


@FAST_SETTINGS
@given(
    st.lists(st.integers(0, 3), min_size=8, max_size=200), st.sampled_from([1, 2**30])
)
def test_ranks_pairs_by_frequency_for_small_and_large_symbols(pattern, scale):
    symbols = [symbol * scale for symbol in pattern]
    counts = Counter(pairwise(symbols))
    rank_by_position, pairs = _rank_pairs(np.array(symbols, SYMBOL_DTYPE))
    ranks = {tuple(pair): rank for rank, pair in enumerate(pairs.tolist())}
    assert [counts[pair] for pair in ranks] == sorted(
        n for n in counts.values() if n >= 4
    )
    assert rank_by_position.tolist() == [
        ranks.get(pair, -1) for pair in pairwise(symbols)
    ]


def test_most_frequent_pair_is_replaced_first():
    ids = [n for other in range(10, 15) for n in (1, 2, 3, other, 2, 3, other + 10)]
    grammar = compress(np.array(ids))
    assert grammar.rules.tolist() == [[2, 3], [1, grammar.first_rule]]
    assert grammar.lengths.tolist() == [2, 3]


@pytest.mark.parametrize("pattern", [[7], list(range(500))])
def test_nested_rules_compress_long_repeats(pattern):
    grammar = compress(np.resize(pattern, 100_000))
    assert len(grammar.sequence) + len(grammar.rules) < 600


def test_stored_token_ids_match_reference_on_sample_data(
    spark, sample_folder, library_ids
):
    expected = expected_token_layout(
        values(read_corpus(spark, sample_folder), "doc_id", "text"), library_ids
    )
    result_df = stored_token_ids(spark, sample_folder)
    assert values(result_df, *result_df.columns) == [
        (doc_id, start, len(ids), token_ids_crc32(ids))
        for doc_id, start, ids in expected
    ]


def test_edge_case_rows_round_trip_in_full_and_range_reads(
    spark, as_if_large, tmp_path, library_ids
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 60_000),
        *(generate_prose(n, 40) for n in range(60)),
    ]
    rows = [
        *zip(range(-9, 900, 3), texts),
        (2**62, "a"),
        (2**62, "a"),
        (2**62, "b"),
        (None, "c"),
    ]
    docs_df = with_clashing_columns(create_documents_df(spark, rows[::-1]))
    write_token_store(docs_df, str(tmp_path), end_id=2, shard_tokens=500)
    expected = expected_token_layout(rows, library_ids)
    assert read_back(read_token_store(spark, str(tmp_path))) == expected
    for low, high in [(50, 99), (60, 60), (61, 62), (9, 3)]:
        range_df = read_token_store(spark, str(tmp_path), (low, high))
        assert f"GreaterThanOrEqual(last_doc_id,{low})" in get_formatted_plan(range_df)
        assert read_back(range_df) == [
            row for row in expected[:-1] if low <= row[0] <= high
        ]


def test_null_and_duplicate_ids_do_not_skew_shards(
    spark, as_if_large, tmp_path, library_ids
):
    rows = [(doc_id, generate_prose(n, 20)) for doc_id in (7, None) for n in range(200)]
    write_token_store(create_documents_df(spark, rows), str(tmp_path), end_id=2)
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[1]))
    assert read_back(read_token_store(spark, str(tmp_path))) == expected_token_layout(
        sorted_rows, library_ids
    )
    shard_sizes_df = spark.read.parquet(f"{tmp_path}/shards").selectExpr(
        "size(doc_ids) AS n_documents"
    )
    assert max(values(shard_sizes_df, "n_documents")) < len(rows) / 4


def test_empty_store_round_trips(spark, tmp_path):
    write_token_store(create_documents_df(spark, []), str(tmp_path), end_id=2)
    assert read_token_store(spark, str(tmp_path)).isEmpty()
