"""Format conversations for fine-tuning, with a loss mask over the assistant's turns.

Each conversation is rendered in full and tokenized once, so its token ids match what the model sees
at inference time. The mask is built by binary-searching the token offsets for each turn's span.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from hashlib import sha256
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, expr, lit

from deedflow.llm import arrays
from deedflow.llm.chat_template import ChatTemplate, Turn
from deedflow.llm.corpus import or_empty
from deedflow.llm.tasks import (
    Record,
    to_columnar_batches,
    map_partitions,
    map_records,
    apply_record_step,
)
from deedflow.llm.tokens import Encoder, encoder_for, tokenizer_file

_CHUNK_SCHEMA = "conv_id long, section long, piece long, is_whole boolean"
_EXAMPLE_SCHEMA = (
    f"{_CHUNK_SCHEMA}, text string, input_ids array<int>, loss_mask array<boolean>"
)
_DECODED_SCHEMA = (
    "n_turns long, transcript string, loss_text string, formatted_chars long"
)
_AUDIT_SCHEMA = """
    n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"""


@dataclass(frozen=True)
class ChatFormat:
    """Chat template, tokenizer and loss mask settings. The mask covers the text of turns in
    ``learned_roles`` and, if ``learn_closing`` is set, their end-of-turn marker.
    """

    template: ChatTemplate = ChatTemplate()
    tokenizer_path: str = field(default_factory=tokenizer_file)
    learned_roles: tuple[str, ...] = ("assistant",)
    learn_closing: bool = False

    def encode(self, conversations: Sequence[list[Turn]]) -> Record:
        """Return the rendered ``text``, ``input_ids`` and ``loss_mask`` of each conversation."""
        texts, loss_spans, char_offset = [], [], 0
        for turns in conversations:
            text, spans = self.template.render(turns)
            for turn, (start, end) in zip(turns, spans):
                if turn.role in self.learned_roles:
                    loss_spans.append((char_offset + start, char_offset + end))
            texts.append(text)
            char_offset += len(text)
        starts, ends = np.array(loss_spans, np.int64).reshape(-1, 2).T
        if self.learn_closing:
            ends += len(self.template.closing)
        ids, offsets, (token_starts, token_ends) = self._encoder().encode_with_offsets(
            texts
        )
        mask_starts = np.searchsorted(token_ends, starts, "right")
        mask_ends = np.searchsorted(token_starts, ends)
        return {
            "text": texts,
            "input_ids": pa.ListArray.from_arrays(offsets, ids.view(np.int32)),
            "loss_mask": pa.ListArray.from_arrays(
                offsets, arrays.spans_to_mask(len(ids), mask_starts, mask_ends)
            ),
        }

    def decode(self, ids: Sequence[int]) -> str:
        """Decode token ids back to the rendered text."""
        return self._encoder().decode(np.asarray(ids))

    def _encoder(self) -> Encoder:
        return encoder_for(self.tokenizer_path, self.template.markers)


def format_conversations(
    turns_df: DataFrame,
    chat_format: ChatFormat,
    max_turns: int = 4096,
    max_chars: int = 1_000_000,
) -> DataFrame:
    """Build training examples from conversations, with columns ``conv_id``, ``section``, ``piece``,
    ``is_whole`` and those returned by ``ChatFormat.encode``.

    To bound task memory, long conversations are split into several examples at turn boundaries: a
    new section starts at each multiple of ``max_turns`` in ``turn``, and a new piece after
    ``max_chars`` of text. Concatenating the examples in that order gives exactly the token ids of
    the full conversation. ``is_whole`` is true if the example is the only piece of section 0 and
    there are no other sections.

    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    Rows with a null ``turn`` come last, ties are broken by role and text, and duplicate rows are
    kept as repeated turns. Extra columns are ignored.
    """
    section = expr(f"bigint(turn) div {max_turns:d}").alias("section")
    input_df = turns_df.select(
        col("conv_id").cast("long"), section, "turn", or_empty("role"), or_empty("text")
    )
    # A sentinel row with null text in section 0 signals that the conversation has other sections.
    sentinel_df = (
        input_df.filter(~col("section").eqNullSafe(0)).select("conv_id").distinct()
    )
    sorted_df = (
        input_df.unionByName(
            sentinel_df.withColumn("section", lit(0)), allowMissingColumns=True
        )
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "section", "turn", "role", "text")
    )

    def build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
        for chunks in apply_record_step(
            batches, partial(_chunk_conversations, max_chars=max_chars)
        ):
            yield chunks | chat_format.encode(chunks["turns"])

    return map_partitions(sorted_df, build_examples, _EXAMPLE_SCHEMA)


def _chunk_conversations(rows: Iterator[Record], max_chars: int) -> Iterator[Record]:
    for (conv_id, section), group in groupby(rows, itemgetter("conv_id", "section")):
        chunk = {
            "conv_id": conv_id,
            "section": section,
            "piece": 0,
            "is_whole": section == 0,
        }
        turns, n_chars = [], 0
        for row in group:
            chunk["is_whole"] &= row["text"] is not None and n_chars < max_chars
            if n_chars >= max_chars:
                yield chunk | {"turns": turns}
                chunk["piece"], turns, n_chars = chunk["piece"] + 1, [], 0
            if row["text"] is not None:
                turns.append(Turn(row["role"], row["text"]))
                n_chars += 1 + len(row["role"]) + len(row["text"])
        if turns:
            yield chunk | {"turns": turns}


def audit_examples(examples_df: DataFrame, chat_format: ChatFormat) -> DataFrame:
    """Decode each conversation from its token ids and loss masks to audit what a model trains on.

    ``turns_sha256`` hashes the role and text of every turn, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text under the loss mask. Unsplit
    conversations are hashed before the shuffle. The chunks of a split conversation must be hashed
    in order, so they are streamed through a single task.
    """

    def decode_batch(batch: pa.RecordBatch) -> Iterator[Record]:
        examples = batch.drop_columns(["input_ids", "loss_mask"]).to_pylist()
        for example, ids, mask in zip(examples, batch["input_ids"], batch["loss_mask"]):
            part = _decode_example(
                np.asarray(ids.values), np.asarray(mask.values), chat_format
            )
            audit = _audit_conversation([part]) if example["is_whole"] else None
            yield example | {"audit": audit, "part": None if audit else part}

    def merge_parts(rows: Iterator[Record]) -> Iterator[Record]:
        for (conv_id, audit), group in groupby(rows, itemgetter("conv_id", "audit")):
            yield {"conv_id": conv_id} | (
                audit or _audit_conversation(map(itemgetter("part"), group))
            )

    parts_df = map_partitions(
        examples_df.drop("text"),
        lambda batches: chain.from_iterable(
            to_columnar_batches(decode_batch(batch)) for batch in batches
        ),
        f"{_CHUNK_SCHEMA}, audit struct<{_AUDIT_SCHEMA}>, part struct<{_DECODED_SCHEMA}>",
    )
    sorted_df = parts_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", asc_nulls_last("section"), "piece"
    )
    return map_records(sorted_df, merge_parts, f"conv_id long, {_AUDIT_SCHEMA}")


def _decode_example(
    ids: np.ndarray, mask: np.ndarray, chat_format: ChatFormat
) -> Record:
    rendered = chat_format.decode(ids)
    turns = chat_format.template.parse(rendered)
    loss_texts = (
        chat_format.decode(ids[start:end]) for start, end in arrays.mask_to_spans(mask)
    )
    return {
        "n_turns": len(turns),
        "transcript": "".join(f"{role}\n{text}\n" for role, text in turns),
        "loss_text": "".join(map(chat_format.template.unescape, loss_texts)),
        "formatted_chars": len(rendered),
    }


def _audit_conversation(parts: Iterable[Record]) -> Record:
    turns_hash, loss_hash = sha256(), sha256()
    totals = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars"], 0)
    for part in parts:
        turns_hash.update(part["transcript"].encode())
        loss_hash.update(part["loss_text"].encode())
        totals["n_turns"] += part["n_turns"]
        totals["loss_chars"] += len(part["loss_text"])
        totals["formatted_chars"] += part["formatted_chars"]
    return totals | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
