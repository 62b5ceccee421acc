"""Tests that every corpus pipeline stage takes effect, including on edge-case rows."""

import pytest

import corpus_pipeline
from deedflow.llm.corpus import read_corpus, materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    decode_token_ids,
    generate_prose,
    table,
    with_clashing_columns,
)
from tests.rows import values

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_documents_folder(df, folder):
    df.write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def test_each_stage_removes_expected_documents(spark, tmp_path, library_ids):
    clean = {n: generate_prose(n, 20_000 if n == 0 else 150) for n in range(40)}
    low_quality = dict(
        enumerate([*EDGE_CASE_TEXTS, " ".join(f"{n}$$$" for n in range(99))], 100)
    )
    exact_duplicates = {200: clean[1], 201: clean[2].replace(" ", "  ")}
    near_duplicates = {
        300: apply_random_edits(clean[3], 1, 1),
        301: apply_random_edits(clean[0], 2, 50),
    }
    texts = [
        *(clean | low_quality | exact_duplicates | near_duplicates).items(),
        (4, clean[4]),
        (None, generate_prose(99, 150)),
    ]
    rows = [
        (n, text, "en", [None, "src1", "src7"][(n or 0) % 3], None) for n, text in texts
    ]
    folder = write_documents_folder(
        with_clashing_columns(table(spark, DOCUMENTS_SCHEMA, rows)), tmp_path
    )

    docs_df, ids_by_stage = read_corpus(spark, folder), {}
    for stage_name, stage_fn in corpus_pipeline.STAGES:
        assert docs_df.schema == read_corpus(spark, folder).schema
        docs_df = materialize(stage_fn(spark, docs_df, folder), stage_name)
        ids_by_stage[stage_name] = set(values(docs_df, "doc_id"))
    assert ids_by_stage["quality_rules"] == {
        None,
        *clean,
        *exact_duplicates,
        *near_duplicates,
    }
    assert ids_by_stage["exact_dedup"] == {*clean, *near_duplicates}
    assert ids_by_stage["near_dedup"] == set(clean)
    assert ids_by_stage["packing"] == ids_by_stage["mixing"] < set(clean)
    packed_tokens = [
        token
        for *_, ids in values(docs_df, "doc_id", "start", "ids")
        for token in decode_token_ids(ids)
    ]
    mixed_doc_ids = sorted(ids_by_stage["mixing"])
    assert packed_tokens == [
        token for n in mixed_doc_ids for token in (*library_ids(clean[n]), 0)
    ]


@pytest.mark.parametrize("rows", [[], [(1, None, None, None, None)]])
def test_empty_or_null_input_produces_empty_output(spark, tmp_path, rows):
    assert corpus_pipeline.run(
        spark, write_documents_folder(table(spark, DOCUMENTS_SCHEMA, rows), tmp_path)
    ).isEmpty()
