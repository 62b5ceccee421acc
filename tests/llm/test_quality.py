"""Tests for the quality rules: base counts, the conditional random field (CRF), and filtering."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from deedflow.llm.corpus import read_corpus
from deedflow.llm.crf import ChainModel, negative_log_likelihood
from deedflow.llm.definitions import read_query_sql
from deedflow.llm.quality import (
    UNTRAINED_MODEL,
    QualityRules,
    document_quality,
    drop_low_quality_documents,
    fit_line_model,
    evaluate_documents,
    build_quality_rules,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_equals_sql,
    collect_by_key,
    create_documents_df,
    generate_prose,
    table,
    with_clashing_columns,
)
from tests.rows import get_formatted_plan, values

BASE_COUNTS = read_query_sql(document_quality, "base_counts")
BOUNDS = np.array([0, 0, 1, 4, 4, 12])

MENU_TEXT = "\n".join(f"Home | Shop {n} | Login" for n in range(30))
NUMERIC_TEXT = "\n".join(f"{n * 7919} {n * 104729} {n}.{n * 31}" for n in range(40))
VERSE_TEXT = "\n".join(generate_prose(n, 4).rstrip(".").capitalize() for n in range(30))


def score_all_labellings(scores, cost):
    """Return the score of every possible label sequence for one chain."""
    return {
        labels: scores @ labels - cost * np.count_nonzero(np.diff(labels))
        for labels in product([False, True], repeat=len(scores))
    }


@pytest.mark.parametrize("cost", [-1.0, 0.0, 0.7, 5.0])
def test_decode_finds_highest_scoring_labelling(cost):
    features = np.random.default_rng(1).normal(size=(12, 2))
    labels = ChainModel((1.0, -2.0), cost).decode(features, BOUNDS)
    for start, end in zip(BOUNDS, BOUNDS[1:]):
        scores = score_all_labellings(features[start:end] @ [1.0, -2.0], cost)
        assert tuple(labels[start:end]) == max(scores, key=scores.get)


def test_loss_and_gradient_match_brute_force():
    rng = np.random.default_rng(2)
    features = rng.normal(size=(12, 2))
    labels = rng.random(12) < 0.5

    def brute_force_loss(parameters):
        total = 0.0
        for start, end in zip(BOUNDS, BOUNDS[1:]):
            scores = score_all_labellings(
                features[start:end] @ parameters[:2], parameters[2]
            )
            total += (
                np.logaddexp.reduce(list(scores.values()))
                - scores[tuple(labels[start:end])]
            )
        return total

    point = np.array([0.5, -1.0, 0.8])
    loss, gradient = negative_log_likelihood(point, features, labels, BOUNDS)
    assert loss == pytest.approx(brute_force_loss(point))
    steps = 1e-5 * np.eye(3)
    assert gradient == pytest.approx(
        [
            (brute_force_loss(point + h) - brute_force_loss(point - h)) / 2e-5
            for h in steps
        ]
    )


def test_base_counts_match_sql_on_edge_case_and_long_texts(spark):
    boundary_texts = [
        generate_prose(3, 49),
        generate_prose(3, 50),
        "a b c d e " * 5 + generate_prose(4, 25),
    ]
    docs_df = create_documents_df(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *boundary_texts,
            "a b",
            "c a b c",
            generate_prose(5, 150_000),
        ],
    )
    assert_equals_sql(
        evaluate_documents(with_clashing_columns(docs_df)),
        BASE_COUNTS,
        documents=docs_df,
    )


def test_base_counts_match_sql_on_sample_data(spark, sample_folder):
    docs_df = read_corpus(spark, sample_folder)
    assert_equals_sql(
        document_quality(spark, sample_folder), BASE_COUNTS, documents=docs_df
    )


def test_accuracy_on_held_out_documents(spark, sample_folder):
    docs_df = read_corpus(spark, sample_folder)
    labels_df = read_corpus(spark, sample_folder, "labels")
    is_held_out = col("doc_id") % 2 == 0
    rules = QualityRules(
        fit_line_model(docs_df, labels_df.filter(~is_held_out)), 0, 100
    )
    assert rules.model != UNTRAINED_MODEL
    evaluated_df = evaluate_documents(docs_df, rules).join(
        labels_df.filter(is_held_out), "doc_id"
    )
    keep_rate_by_label = dict(
        evaluated_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rate_by_label[1] > 0.99 and keep_rate_by_label[0] < 0.1


@pytest.mark.parametrize("is_trained", [False, True])
def test_filters_documents_by_content_fraction(spark, sample_folder, is_trained):
    sample_df = read_corpus(spark, sample_folder)
    rules = (
        build_quality_rules(spark, sample_df, sample_folder)
        if is_trained
        else QualityRules()
    )
    article = generate_prose(6, 400).replace("\n", " ")
    texts = [
        f"{MENU_TEXT}\n\n{article}",
        f"{MENU_TEXT}\n{generate_prose(7, 30)}",
        NUMERIC_TEXT,
        VERSE_TEXT,
    ]
    results = collect_by_key(
        evaluate_documents(create_documents_df(spark, texts), rules)
    )
    assert [results[n]["kept"] for n in range(4)] == [True, False, False, True]
    assert not any(row["base_failed"] for row in map(results.get, (0, 2, 3)))
    assert results[0]["boilerplate_lines"] == list(range(30))


def test_ambiguous_line_takes_label_of_adjacent_lines(spark):
    texts = [
        f"{context}\nTop 10\n{context} again."
        for context in ("A | B | C", generate_prose(8, 12))
    ]
    results = collect_by_key(evaluate_documents(create_documents_df(spark, texts)))
    assert (
        1 in results[0]["boilerplate_lines"]
        and 1 not in results[1]["boilerplate_lines"]
    )


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, None), (None, 0), (2, 0), (9, 0)]])
def test_model_stays_untrained_without_lines_from_both_classes(spark, labels):
    docs_df = create_documents_df(spark, [generate_prose(9, 80), MENU_TEXT, None])
    assert (
        fit_line_model(docs_df, table(spark, "doc_id long, quality int", labels))
        == UNTRAINED_MODEL
    )


def test_filter_preserves_passing_rows_without_shuffle(spark):
    good_text = generate_prose(10, 80)
    docs_df = with_clashing_columns(
        create_documents_df(
            spark, [(1, good_text), (1, good_text), (None, good_text), (2, None)]
        )
    )
    filtered_df = drop_low_quality_documents(docs_df)
    assert (
        filtered_df.schema == docs_df.schema
        and "Exchange" not in get_formatted_plan(filtered_df)
    )
    assert values(filtered_df, "doc_id", "kept") == [
        (None, "extra"),
        (1, "extra"),
        (1, "extra"),
    ]
    assert evaluate_documents(create_documents_df(spark, [])).isEmpty()
