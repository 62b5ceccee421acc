"""Tests for substring deduplication, checked against a brute-force search of all windows."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from deedflow.llm import substring_dedup
from deedflow.llm.corpus import read_corpus
from deedflow.llm.definitions import read_query_sql
from deedflow.llm.shard_matching import ShardMatcher
from deedflow.llm.substring_dedup import remove_repeated_passages, repeated_passages
from deedflow.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    FAST_SETTINGS,
    assert_equals_sql,
    collect_by_key,
    create_documents_df,
    apply_random_edits,
    generate_prose,
    with_clashing_columns,
    words_of,
)


def assert_removes_every_repeat(results, texts, window):
    seen_windows = set()
    assert len(results) == len(texts)
    for doc_id, words in enumerate(map(words_of, texts)):
        windows = [tuple(words[n : n + window]) for n in range(len(words) - window + 1)]
        starts = [n for n, ngram in enumerate(windows) if ngram in seen_windows]
        removed = {n + offset for n in starts for offset in range(window)}
        seen_windows.update(windows)
        row = results[doc_id]
        assert {n for span in row["removed"] for n in range(*span.values())} == removed
        assert (row["n_words"], row["n_removed"]) == (len(words), len(removed))
        assert words_of(row["text"]) == [
            word for n, word in enumerate(words) if n not in removed
        ]


@FAST_SETTINGS
@given(st.text("abc", max_size=40), st.text("abcd", max_size=40))
def test_matching_statistics_match_brute_force(reference, text):
    expected = [
        max(
            length for length in range(end + 1) if text[end - length : end] in reference
        )
        for end in range(1, len(text) + 1)
    ]
    assert SuffixAutomaton(reference).matching_statistics(text) == expected


def test_repeated_passages_match_sql_on_sample_data(spark, sample_folder):
    docs_df = read_corpus(spark, sample_folder)
    result_df = repeated_passages(spark, sample_folder)
    assert_equals_sql(result_df, read_query_sql(repeated_passages), documents=docs_df)


@pytest.mark.parametrize(
    "window, shard_windows, broadcast_shards", [(7, 16, 0), (8, 5, 9)]
)
def test_removes_repeats_with_small_vocabulary_and_hot_anchors(
    spark, as_if_large, window, shard_windows, broadcast_shards
):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(70))) for _ in range(60)]
    docs_df = create_documents_df(spark, texts)
    result_df = remove_repeated_passages(
        docs_df, window, shard_windows, broadcast_shards
    )
    assert_removes_every_repeat(collect_by_key(result_df), texts, window)


def test_handles_chained_duplicates_edge_cases_and_threshold_length_passages(spark):
    source = generate_prose(1, 300)
    long_text = generate_prose(2, 30_000)
    edited = apply_random_edits(source, 3, 8)
    words = source.split()
    texts = [
        *EDGE_CASE_TEXTS,
        *(source, edited, edited, long_text, f"{generate_prose(4, 60)} " * 2),
        *(f"{length}\n{' '.join(words[9 : 9 + length])}\tend" for length in (49, 50)),
        *("intro " + apply_random_edits(long_text, 5, 40), *EDGE_CASE_TEXTS),
    ]
    results = collect_by_key(
        remove_repeated_passages(
            with_clashing_columns(create_documents_df(spark, texts))
        )
    )
    assert_removes_every_repeat(results, texts, 50)
    assert "50\nend" in [row["text"] for row in results.values()]


def test_anchor_hash_collisions_do_not_affect_results(spark, monkeypatch):
    class CollidingShardMatcher(ShardMatcher):
        def anchors(self, texts, anchor_words):
            anchors = super().anchors(texts, anchor_words)
            return anchors | {"fingerprint": np.zeros_like(anchors["fingerprint"])}

    monkeypatch.setattr(substring_dedup, "ShardMatcher", CollidingShardMatcher)
    texts = [
        generate_prose(6, 80),
        generate_prose(7, 80),
        generate_prose(8, 80),
        "also " + generate_prose(7, 80),
    ]
    results = collect_by_key(
        remove_repeated_passages(create_documents_df(spark, texts))
    )
    assert_removes_every_repeat(results, texts, 50)


@pytest.mark.parametrize("ids, expected", [([], {}), ([4, 4, None, 9], {4: 0, 9: 60})])
def test_duplicate_rows_count_as_one_document(spark, ids, expected):
    results = collect_by_key(
        remove_repeated_passages(
            create_documents_df(spark, [(n, generate_prose(9, 60)) for n in ids])
        )
    )
    assert {doc_id: row["n_removed"] for doc_id, row in results.items()} == expected
