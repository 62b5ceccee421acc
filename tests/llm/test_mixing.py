"""Tests for data mixing: hierarchical quota allocation and document sampling."""

import random
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, xxhash64

from deedflow.llm.corpus import read_corpus
from deedflow.llm.mixing import (
    LEVELS,
    Mixture,
    allocate_quotas,
    mix_documents,
    mixed_sources,
    sample_documents,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_prose,
    table,
    with_clashing_columns,
)
from tests.rows import values

LEAVES = [
    ("books", "de", "novels", 10),
    ("books", "en", "novels", 20),
    ("books", "en", "poems", 1000),
    ("web", "en", "blogs", 5000),
    ("web", "en", "news", 5000),
]


def compute_quotas(spark, leaves, mixture):
    leaves_df = table(
        spark, "domain string, lang string, source string, supply long", leaves
    )
    return [
        row[-1] for row in values(allocate_quotas(leaves_df, mixture), *LEVELS, "quota")
    ]


def create_corpus_df(spark, rows):
    return table(spark, "doc_id long, text string, lang string, source string", rows)


@pytest.mark.parametrize(
    "mixture, expected",
    [
        pytest.param(
            Mixture(32, weights={("web",): 3}), [4, 2, 2, 12, 12], id="by weight"
        ),
        pytest.param(
            Mixture(1000), [10, 20, 470, 250, 250], id="siblings make up first"
        ),
        pytest.param(
            Mixture(4000), [10, 20, 1000, 1485, 1485], id="then other domains"
        ),
        pytest.param(Mixture(1000, max_epochs=3), [30, 60, 410, 250, 250], id="epochs"),
        pytest.param(
            Mixture(share=2.0), [10, 20, 1000, 5000, 5000], id="too little in all"
        ),
        pytest.param(
            Mixture(50, weights={("books", "en"): 0}), [10, 0, 0, 20, 20], id="excluded"
        ),
        pytest.param(
            Mixture(weights={("web", "en"): 0, ("books",): 0}), [0] * 5, id="nothing"
        ),
    ],
)
def test_allocates_quotas(spark, mixture, expected):
    assert compute_quotas(spark, LEAVES, mixture) == expected


def test_rounded_quotas_sum_exactly_to_large_budget(spark):
    rng = random.Random(1)
    leaves = [
        (f"d{n % 3}", f"l{n % 7}", f"s{n}", rng.randrange(10**12)) for n in range(200)
    ]
    weights = {leaf[:depth]: rng.random() for leaf in leaves for depth in (1, 2, 3)}
    quotas = compute_quotas(spark, leaves, Mixture(7 * 10**13 + 1, weights=weights))
    assert sum(quotas) == 7 * 10**13 + 1
    assert all(0 <= quota <= leaf[-1] for quota, leaf in zip(quotas, sorted(leaves)))


def test_allocates_quotas_for_high_cardinality_sources(spark, as_if_large):
    supplies = [1 + n * 7919 % 1000 for n in range(200_000)]
    leaves = [("web", "en", f"host{n:06}", supply) for n, supply in enumerate(supplies)]
    expected = [min(supply, 300) for supply in supplies]
    actual = compute_quotas(spark, leaves, Mixture(sum(expected) + 54_321))
    indices_by_supply = sorted(range(len(leaves)), key=supplies.__getitem__)
    for n in indices_by_supply[-54_321:]:
        expected[n] += 1
    assert actual == expected


def test_each_leaf_fills_quota_in_seeded_shuffle_order(spark, as_if_large, library_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 20_000),
        *(generate_prose(n, 5 + n % 40) for n in range(600)),
    ]
    rows = [
        (
            n,
            text,
            [None, "en", "en"][n % 3],
            "rare" if n % 50 == 49 else [None, "hot"][n % 9 > 0],
        )
        for n, text in enumerate(texts)
    ]
    mixture = Mixture(share=0.6, domain_of={"rare": "books"}, max_epochs=3, seed=5)
    input_df = create_corpus_df(spark, [*rows, rows[20], (None, "no id", "en", "hot")])
    epochs_df = create_corpus_df(spark, rows).withColumn(
        "epoch", explode(expr("array(0L, 1L, 2L)"))
    )
    hashed_df = epochs_df.withColumn("draw", xxhash64(lit(5), "epoch", "doc_id"))

    docs_by_leaf = defaultdict(list)
    token_counts = [len(library_ids(text)) + 1 for text in texts]
    for epoch, _, doc_id in values(hashed_df, "epoch", "draw", "doc_id"):
        lang, source = (name or "" for name in rows[doc_id][2:])
        docs_by_leaf["books" if source == "rare" else "web", lang, source].append(
            (doc_id, epoch)
        )
    leaves = sorted(
        (*leaf, sum(token_counts[n] for n, _ in docs) // 3)
        for leaf, docs in docs_by_leaf.items()
    )
    expected = []
    for leaf, remaining_quota in zip(leaves, compute_quotas(spark, leaves, mixture)):
        for doc_id, epoch in docs_by_leaf[leaf[:3]]:
            if taken_tokens := min(remaining_quota, token_counts[doc_id]):
                expected.append(
                    (doc_id, *leaf[:3], epoch, token_counts[doc_id], taken_tokens)
                )
                remaining_quota -= taken_tokens
    result_df = mix_documents(with_clashing_columns(input_df), mixture)
    assert values(result_df, *result_df.columns) == sorted(expected)


def test_sample_corpus_mix_matches_budget_and_weights(
    spark, sample_folder, library_ids
):
    texts = values(read_corpus(spark, sample_folder), "text")
    budget = sum(len(library_ids(text)) + 1 for text in texts)
    mixed_df = mixed_sources(spark, sample_folder)
    tokens_by_domain = dict(
        mixed_df.groupBy("domain").agg(F.sum("taken_tokens")).collect()
    )
    assert sum(tokens_by_domain.values()) == budget
    expected = {"web": 0.5 * budget, "reference": 0.3 * budget, "forums": 0.2 * budget}
    assert tokens_by_domain == pytest.approx(expected, abs=1)


def test_sample_documents_returns_full_rows_of_mixed_documents(spark):
    input_df = with_clashing_columns(
        create_corpus_df(
            spark, [(n, generate_prose(n, 9), "en", "a") for n in range(40)]
        )
    )
    mixture = Mixture(share=0.5)
    sample_df = sample_documents(input_df, mixture)
    assert sample_df.columns == input_df.columns
    assert values(sample_df, "doc_id") == values(
        mix_documents(input_df, mixture), "doc_id"
    )
    with pytest.raises(ValueError):
        sample_documents(input_df, replace(mixture, max_epochs=2))
