"""Tests for near-duplicate detection against a brute-force pairwise alignment."""

import random
from bisect import bisect_left
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from deedflow.llm import near_dedup, order_minhash
from deedflow.llm.classes import EDGE_SCHEMA, find_component_roots
from deedflow.llm.corpus import read_corpus
from deedflow.llm.near_dedup import (
    drop_near_duplicates,
    find_near_duplicates,
    near_copies,
)
from deedflow.llm.order_minhash import OrderMinHash, has_common_subsequence, labelled
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    FAST_SETTINGS,
    collect_by_key,
    create_documents_df,
    apply_random_edits,
    generate_prose,
    table,
    with_clashing_columns,
    words_of,
)
from tests.rows import values

symbol_sequences = st.lists(st.integers(0, 3), min_size=1, max_size=25)


def lcs_length(first, second):
    """Return the length of the longest common subsequence."""
    positions, min_tails = defaultdict(list), []
    for position, symbol in reversed(list(enumerate(second))):
        positions[symbol].append(position)
    for position in (position for symbol in first for position in positions[symbol]):
        length = bisect_left(min_tails, position)
        min_tails[length : length + 1] = [position]
    return len(min_tails)


def brute_force_classes(texts):
    shingles = [
        [tuple(words[n : n + 5]) for n in range(max(1, len(words) - 4))]
        for words in map(words_of, texts)
    ]
    hash_sets, class_ids = [
        set(map(hash, doc_shingles)) for doc_shingles in shingles
    ], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        shorter, longer = sorted([len(shingles[a]), len(shingles[b])])
        if (
            class_ids[a] != class_ids[b]
            and 5 * shorter >= 4 * longer
            and hash_sets[a] & hash_sets[b]
        ):
            matches = lcs_length(shingles[a], shingles[b])
            if 5 * matches >= 4 * (shorter + longer - matches):
                low, high = sorted([class_ids[a], class_ids[b]])
                class_ids = [
                    low if class_id == high else class_id for class_id in class_ids
                ]
    return class_ids


def collect_class_ids(df):
    rows = collect_by_key(df)
    assert all(
        row["kept"] == (row["class_id"] == doc_id) for doc_id, row in rows.items()
    )
    return [rows[doc_id]["class_id"] for doc_id in range(len(rows))]


def bucket_collision_rate(minhash, *texts):
    first, second = map(minhash.buckets, minhash.shingles(pa.array(texts)))
    return np.mean(first == second)


@FAST_SETTINGS
@given(symbol_sequences, symbol_sequences, st.sampled_from([1, 3, 1024]))
def test_banded_alignment_matches_full_alignment(first, second, rows_per_shift):
    lcs = lcs_length(first, second)
    sequences = (np.array(first), np.array(second))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(order_minhash, "_ROWS_PER_BAND_SHIFT", rows_per_shift)
        assert [has_common_subsequence(*sequences, n) for n in range(1, 27)] == [
            n <= lcs for n in range(1, 27)
        ]


@FAST_SETTINGS
@given(symbol_sequences, symbol_sequences)
def test_labelled_shingle_overlap_equals_multiset_intersection_size(first, second):
    shingle_sets = [
        set(labelled(np.array(sequence, np.uint64) << 40).tolist())
        for sequence in (first, second)
    ]
    assert len(shingle_sets[0] & shingle_sets[1]) == sum(
        min(first.count(n), second.count(n)) for n in range(4)
    )


def test_sketch_collision_rate_reflects_similarity_and_order():
    minhash = OrderMinHash(sketches=3000)
    words = generate_prose(1, 1004).split()
    text, truncated, reordered = map(
        " ".join, (words, words[:804], words[502:] + words[:502])
    )
    assert bucket_collision_rate(minhash, text, truncated) == pytest.approx(
        0.8**4, abs=0.03
    )
    assert bucket_collision_rate(minhash, text, reordered) == pytest.approx(
        2 * 0.5**4, abs=0.03
    )


@pytest.mark.parametrize("links_per_task", [40, 1000])
def test_finds_connected_components_within_and_across_tasks(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr("deedflow.llm.classes._LINKS_PER_TASK", links_per_task)
    chains = [
        random.Random(low).sample(range(low, low + 50), 50) for low in (-50, 0, 2**62)
    ]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])]
    roots_df = find_component_roots(table(spark, EDGE_SCHEMA, edges))
    expected = [(node, min(chain)) for chain in chains for node in sorted(chain)[1:]]
    assert values(roots_df, "node", "root") == expected


def test_sample_matches_brute_force(spark, sample_folder):
    texts = [
        text for _, text in values(read_corpus(spark, sample_folder), "doc_id", "text")
    ]
    assert collect_class_ids(near_copies(spark, sample_folder)) == brute_force_classes(
        texts
    )


def test_hot_bucket_preserves_edges_between_non_leader_documents(spark, as_if_large):
    base_text = generate_prose(2, 400)
    variants = [apply_random_edits(base_text, n, 12) for n in range(40)]
    texts = [
        base_text,
        *variants,
        *(apply_random_edits(text, 100 + n, 7) for n, text in enumerate(variants)),
    ]
    texts += [apply_random_edits(base_text, 200 + n, 1) for n in range(30)]
    random.Random(3).shuffle(texts)
    # With a single shingle per sketch, most of these texts collide in every bucket.
    result_df = find_near_duplicates(
        create_documents_df(spark, texts), OrderMinHash(sampled=1, sketches=5), 3000
    )
    assert collect_class_ids(result_df) == brute_force_classes(texts)


def test_documents_sharing_only_boilerplate_are_not_paired(spark, monkeypatch):
    texts = [f"{generate_prose(0, 150)} {generate_prose(n, 50)}" for n in range(1, 400)]
    texts += [apply_random_edits(text, n, 1) for n, text in enumerate(texts[:20])]
    original_tiles = near_dedup._tiles
    captured_dfs = []
    monkeypatch.setattr(
        near_dedup, "_tiles", lambda df: captured_dfs.append(df) or original_tiles(df)
    )
    result_df = find_near_duplicates(
        create_documents_df(spark, texts), block_shingles=3000
    )
    assert collect_class_ids(result_df) == [*range(399), *range(20)]
    assert max(values(captured_dfs[0], "partners"), default=0) <= 5


def test_handles_transitive_chains_edge_cases_and_threshold_pairs(spark):
    chain = [generate_prose(4, 300)]
    long_text = generate_prose(5, 40_000)
    for step in range(6):
        chain.append(apply_random_edits(chain[-1], step, 4))
    at_threshold = generate_prose(6, 104).split()
    below_threshold = generate_prose(7, 104).split()
    texts = [
        *(
            *EDGE_CASE_TEXTS,
            *chain,
            long_text,
            apply_random_edits(long_text, 8, 200) + " " + long_text[:900],
            *EDGE_CASE_TEXTS,
        ),
        *map(
            " ".join,
            (at_threshold, at_threshold[:84], below_threshold, below_threshold[:83]),
        ),
    ]
    class_ids = collect_class_ids(
        find_near_duplicates(with_clashing_columns(create_documents_df(spark, texts)))
    )
    assert class_ids == brute_force_classes(texts)
    assert class_ids[-4] == class_ids[-3] and class_ids[-2] != class_ids[-1]


def test_keeps_one_full_row_per_duplicate_cluster(spark):
    text = generate_prose(9, 200)
    rows = [
        (7, text),
        (7, text),
        (8, apply_random_edits(text, 1, 1)),
        (None, text),
        (9, None),
    ]
    input_df = with_clashing_columns(create_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert values(deduplicated_df, "doc_id", "text") == [(7, text), (9, None)]
