"""Tests for the word, token and ID helpers against plain Python and the tokenizers library."""

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from deedflow.llm import arrays
from deedflow.llm.corpus import deduplicate_by_id
from deedflow.llm.tasks import map_batches
from deedflow.llm.tokens import Encoder, load_tokenizer, tokenizer_file
from deedflow.llm.words import Words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    FAST_SETTINGS,
    create_documents_df,
    generate_prose,
    tricky_texts,
    with_clashing_columns,
    words_of,
)
from tests.rows import values


def make_sliced_array(texts):
    """Return the texts as a slice of a larger Arrow array, as Spark tasks receive them."""
    return pa.array(["before", *texts, "after"], pa.string())[1:-1]


def split(ids, bounds):
    return [ids[start:end].tolist() for start, end in zip(bounds, bounds[1:])]


@FAST_SETTINGS
@given(st.lists(st.none() | tricky_texts, max_size=5))
def test_word_splitting_matches_regex(texts):
    words = Words(make_sliced_array(texts))
    actual = arrays.slice_byte_spans(words.data, words.starts, words.ends).cast(
        pa.large_string()
    )
    assert split(actual, words.bounds) == list(map(words_of, texts))


def test_fingerprints_are_unique_per_ngram_and_position_independent():
    texts = [
        "a b \x00a a\x00 b a b " + "y" * 17,
        generate_prose(1, 500),
        "y" * 16 + " a\n\tb " + "y" * 17,
    ]
    pairs = set()
    for batch in (texts, texts[::-1], texts[2:]):
        words = Words(make_sliced_array(batch))
        flat_words = words_of(" ".join(batch))
        hashes = words.fingerprints(np.arange(len(words) - 1), 2)
        pairs |= set(zip(zip(flat_words, flat_words[1:]), hashes.tolist()))
    assert (
        len(pairs) == len(dict(pairs)) == len({fingerprint for _, fingerprint in pairs})
    )


@pytest.fixture(scope="module")
def forgetful_encoder():
    """Return an encoder with a cache small enough to force slot collisions and frequent resets."""
    return Encoder(load_tokenizer(tokenizer_file()), memo_bytes=8192)


@FAST_SETTINGS
@given(texts=st.lists(st.none() | tricky_texts | st.text(), max_size=6))
def test_per_word_encoding_matches_full_text_encoding(
    forgetful_encoder, library_ids, texts
):
    expected = [[*library_ids(text), 2] for text in texts]
    for _ in range(2):
        assert (
            split(*forgetful_encoder.encode(make_sliced_array(texts), end_id=2))
            == expected
        )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_tokenizer_ids_offsets_and_decoded_text(name):
    tokenizer = load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))
    encoder = Encoder(tokenizer)
    texts = [*EDGE_CASE_TEXTS[1:], generate_prose(2, 3000)]
    expected = tokenizer.encode_batch(texts, add_special_tokens=False)
    ids, bounds, offsets = encoder.encode_with_offsets(texts)
    assert (
        split(ids, bounds)
        == split(*encoder.encode(make_sliced_array(texts)))
        == [e.ids for e in expected]
    )
    char_offset = 0
    for text, encoding, start, end in zip(texts, expected, bounds, bounds[1:]):
        assert list(zip(*offsets[:, start:end] - char_offset)) == encoding.offsets
        assert encoder.decode(ids[start:end]) == tokenizer.decode(encoding.ids, False)
        char_offset += len(text)


def test_map_batches_limits_batch_size_for_large_texts(spark):
    input_df = create_documents_df(
        spark, ["x" * 600_000] * 5 + ["y" * 3_000_000]
    ).coalesce(1)
    batch_sizes_df = map_batches(
        input_df, lambda batch: {"rows": [len(batch)]}, "rows long"
    )
    assert values(batch_sizes_df, "rows") == [1] * 6


def test_deduplicate_by_id_keeps_one_row_per_non_null_id(spark):
    documents_df = create_documents_df(
        spark, [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (None, "c")]
    )
    input_df = with_clashing_columns(documents_df)
    deduplicated_df = deduplicate_by_id(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert values(deduplicated_df, "doc_id", "text") == [(1, "b"), (2, None)]
    assert deduplicate_by_id(deduplicated_df) is deduplicated_df
