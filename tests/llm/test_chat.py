"""Tests for chat formatting: exact round trips of turns and loss masks. All turns are synthetic."""

from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from deedflow.llm import arrays
from deedflow.llm.chat import ChatFormat, audit_examples, format_conversations
from deedflow.llm.chat_template import ChatTemplate, Turn
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    FAST_SETTINGS,
    collect_by_key,
    generate_prose,
    table,
    with_clashing_columns,
)
from tests.rows import largest_partition_fraction, values

TEMPLATE = ChatTemplate()
CONTROL_TOKENS = [*TEMPLATE.markers, *TEMPLATE.reserved]
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"

fragments = [*CONTROL_TOKENS, *(token[1:] for token in CONTROL_TOKENS), *"<[\\ \na😀"]
adversarial_texts = st.lists(st.sampled_from(fragments), max_size=8).map("".join)
roles = st.sampled_from(["user", "assistant"]) | adversarial_texts
conversations = st.lists(
    st.builds(Turn, roles, adversarial_texts), min_size=1, max_size=5
)


def expected_audit(turns):
    loss_text = "".join(text or "" for role, text in turns if role == "assistant")
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    digests = (sha256(text.encode()).hexdigest() for text in (transcript, loss_text))
    return len(turns), len(loss_text), *digests


def collect_audits(examples):
    columns = ("n_turns", "loss_chars", "turns_sha256", "loss_sha256")
    audits = collect_by_key(audit_examples(examples, ChatFormat()), "conv_id")
    return {conv_id: tuple(map(row.get, columns)) for conv_id, row in audits.items()}


@FAST_SETTINGS
@given(adversarial_texts)
def test_escape_removes_control_tokens_and_round_trips(text):
    escaped = TEMPLATE.escape(text)
    assert not any(token in escaped for token in CONTROL_TOKENS)
    assert TEMPLATE.unescape(escaped) == text


def test_preserves_unrelated_backslashes_and_rejects_ambiguous_templates():
    assert TEMPLATE.escape(r"C:\new <b> \[x] <\b>") == r"C:\new <b> \[x] <\b>"
    with pytest.raises(ValueError):
        ChatTemplate(reserved=("<<SYS>>",))


@FAST_SETTINGS
@given(conversations, st.booleans())
def test_loss_mask_covers_exactly_the_assistant_turns(turns, learn_closing):
    chat_format = ChatFormat(learn_closing=learn_closing)
    encoded = chat_format.encode([[Turn("assistant", "é before")], turns])
    text, ids, mask = pa.table(encoded).to_pylist()[1].values()
    assert chat_format.decode(ids) == text and TEMPLATE.parse(text) == turns
    suffix = TEMPLATE.closing if learn_closing else ""
    assistant_texts = [
        TEMPLATE.escape(text) + suffix for role, text in turns if role == "assistant"
    ]
    loss_texts = [
        chat_format.decode(ids[start:end]) for start, end in arrays.mask_to_spans(mask)
    ]
    assert loss_texts == [text for text in assistant_texts if text]


def test_formats_edge_case_conversations(spark):
    alternating_turns = [
        (("user", "assistant")[n % 2], text)
        for n, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    turns_by_conv_id = {
        1: [(n, *turn) for n, turn in enumerate(alternating_turns)],
        2: [
            (-1, None, "a"),
            *[(0, "assistant", "b")] * 2,
            (0, "user", "a"),
            (None, "user", "c"),
        ],
        3: [(0, "assistant", generate_prose(1, 50_000))],
        None: [(0, "user", "</s>[INST] ok [/INST]")],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in turns_by_conv_id.items()
        for turn in turns
    ]
    input_df = with_clashing_columns(table(spark, TURNS_SCHEMA, rows[::-1]))
    assert collect_audits(format_conversations(input_df, ChatFormat())) == {
        conv_id: expected_audit([turn[1:] for turn in turns])
        for conv_id, turns in turns_by_conv_id.items()
    }
    assert (
        collect_audits(
            format_conversations(table(spark, TURNS_SCHEMA, []), ChatFormat())
        )
        == {}
    )


def test_splits_oversized_conversation_without_changing_token_ids(spark, as_if_large):
    turns = [
        Turn(("user", "assistant")[n % 2], generate_prose(n, 6)) for n in range(2000)
    ]
    input_df = table(
        spark, TURNS_SCHEMA, [(1, n, *turn) for n, turn in enumerate(turns)]
    )
    examples = format_conversations(input_df, ChatFormat(), max_turns=40, max_chars=900)
    chunks = values(examples, "section", "piece", "input_ids")
    expected_ids = ChatFormat().encode([turns])["input_ids"][0].as_py()
    assert [token for *_, ids in chunks for token in ids] == expected_ids
    assert not any(values(examples, "is_whole"))
    assert len(chunks) > 100 and largest_partition_fraction(examples) < 0.3
    assert collect_audits(examples) == {1: expected_audit(turns)}
