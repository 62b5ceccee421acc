"""Test corpora and helpers. All texts, pages and conversations in these tests are synthetic."""

import random
import re
import zlib

import duckdb
import numpy as np
import pyarrow as pa
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from deedflow.session import create_local_df
from tests.rows import assert_same_rows

FAST_SETTINGS = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)

_SYLLABLES = ["ka", "lo", "mi", "ren", "sta", "ü", "vo", "the", "ing", "é", "dor", "pa"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    " one",
    "one\n",
    "two  words",
    "two\nwords",
    "no\u00a0break\u2003space\u0085here\x1c",
    "日本語のテキスト 😀 e\u0301 \x00 nul",
    "same line\nsame line\n\n \nsame line \nsame line",
    "#*$%&|<> a|b <|endoftext|> \n\n<|endoftext|>",
    "x" * 5000,
    "la " * 300,
]

# Short texts dense in characters that tend to break word splitting and tokenization.
tricky_texts = st.lists(
    st.sampled_from(
        [
            *" \n\t\r\x0b\x1cab1.'<é\u00a0\u2003\u3000€😀\x00",
            "'s",
            " the",
            "\n\n",
            "<|endoftext|>",
        ]
    ),
    max_size=30,
).map("".join)


def generate_prose(seed, n_words):
    """Generate seeded random sentences of synthetic words, with a few sentences per line."""
    rng, words = random.Random(seed), []
    for _ in range(n_words):
        separator = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0]
        words.append("".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) + separator)
    return "".join(words).rstrip(" ,.\n") + "."


def apply_random_edits(text, seed, n_edits):
    """Apply ``n_edits`` random word substitutions, deletions or insertions to the text."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        new_word = f"edit{rng.randrange(10**6)}"
        words[index : index + 1] = rng.choice(
            [[new_word], [], [words[index], new_word]]
        )
    return " ".join(words)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(spark, schema, rows):
    """Create a multi-partition DataFrame from a DDL schema and rows."""
    return create_local_df(spark, rows, StructType.fromDDL(schema))


def create_documents_df(spark, texts):
    """Create a documents DataFrame from a list of texts or ``(doc_id, text)`` pairs."""
    rows = [
        text if isinstance(text, tuple) else (n, text) for n, text in enumerate(texts)
    ]
    return table(spark, "doc_id long, text string", rows)


def with_clashing_columns(df):
    """Add columns whose names collide with those the operators create."""
    names = (
        "kept n_words content digest salt ids winner part words repeats bucket size leader node"
        " root pool domain n_tokens draw host path listed layout site section count row rows a.b"
    )
    return df.withColumns({name: lit("extra") for name in names.split()})


def collect_by_key(df, key="doc_id"):
    """Collect rows as dicts indexed by ``key``, asserting that the key is unique."""
    rows = df.toArrow().to_pylist()
    assert len(rows) == len({row[key] for row in rows})
    return {row[key]: row for row in rows}


def decode_token_ids(encoded_ids):
    return np.frombuffer(encoded_ids, "<u4").tolist()


def token_ids_crc32(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def assert_equals_sql(df, query, **tables):
    """Assert that ``df`` matches DuckDB's result for ``query`` over ``tables``, on the query's columns."""
    with duckdb.connect() as connection:
        for name, table_df in tables.items():
            connection.register(name, table_df.toArrow())
        expected = pa.table(connection.sql(query))
    actual = df.select(expected.schema.names).toArrow()
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
