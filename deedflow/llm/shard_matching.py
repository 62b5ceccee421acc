"""Executor-side steps of substring deduplication, applied to batches of texts or passages.

Terminology:

- Window: ``window`` consecutive words.
- Text: a document, or an excerpt of one starting at word offset ``origin``.
- Shard: ``shard_windows`` consecutive windows of a text, keyed by ``doc_id`` and the offset of its
  ``first`` word.
- Anchor: a fingerprint shared by ``count`` consecutive windows from offset ``start`` in a shard.
  Identical windows always have the same fingerprint.
"""

import pickle
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from deedflow.llm import arrays
from deedflow.llm.suffix_automaton import SuffixAutomaton
from deedflow.llm.tasks import Record
from deedflow.llm.words import Words

SPANS_TYPE = "array<struct<start: long, end: long>>"
ANCHOR_SCHEMA = "fingerprint long, doc_id long, first long, start int, count int"
PASSAGE_SCHEMA = """
    doc_id long, first long, reference_id long, reference_first long, wanted array<array<int>>,
    words binary"""
MATCH_RESULT_SCHEMA = f"doc_id long, repeats {SPANS_TYPE}, unsettled array<struct<origin: long, text: string>>"
DEDUPED_TEXT_SCHEMA = (
    f"doc_id long, text string, n_words long, n_removed long, removed {SPANS_TYPE}"
)


@dataclass(frozen=True)
class ShardMatcher:
    """Anchoring, passage extraction and matching for a given window size and shard size."""

    window: int
    shard_windows: int

    def __post_init__(self):
        if min(self.window, self.shard_windows) < 1:
            raise ValueError("a window needs a word, and a shard a window")

    def anchors(self, batch: pa.RecordBatch, anchor_words: int) -> Record:
        """Anchor each window by its minimizer: the minimum hash of its ``anchor_words``-word n-grams."""
        words = Words(batch["text"])
        covered_words = anchor_words
        minimizers = words.fingerprints(
            np.arange(len(words) - anchor_words + 1), anchor_words
        )
        while covered_words < self.window:
            step = min(covered_words - anchor_words + 1, self.window - covered_words)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered_words = covered_words + step

        window_offsets = arrays.lengths_to_offsets(
            np.maximum(np.diff(words.bounds) - self.window + 1, 0)
        )
        text_idx = arrays.owners(window_offsets)
        positions = arrays.segment_positions(window_offsets)
        minimizers = minimizers[words.bounds[text_idx] + positions]
        is_run_start = positions % self.shard_windows == 0
        is_run_start[1:] |= minimizers[1:] != minimizers[:-1]
        run_starts = np.flatnonzero(is_run_start)
        text_idx = text_idx[run_starts]
        start_in_shard = positions[run_starts] % self.shard_windows
        return {
            "fingerprint": minimizers[run_starts].view(np.int64),
            "doc_id": batch["doc_id"].take(text_idx),
            "first": batch["origin"].to_numpy()[text_idx]
            + positions[run_starts]
            - start_in_shard,
            "start": start_in_shard,
            "count": np.diff(run_starts, append=len(positions)),
        }

    def passages(self, rows: Iterator[Record]) -> Iterator[Record]:
        """Yield each request in a row's ``needs`` with its ``words`` attached. A probe gets the words
        spanning its ``wanted`` windows; a reference, which has no ``wanted``, gets its whole shard.
        """
        for row in rows:
            words = row["text"].encode().split()
            for request in row["needs"]:
                runs = request["wanted"] or [(0, self.shard_windows)]
                min_start, (max_start, count, *_) = min(runs)[0], max(runs)
                offset = request["first"] - row["origin"]
                yield request | {
                    "doc_id": row["doc_id"],
                    "first": request["first"] + min_start,
                    "wanted": request["wanted"]
                    and [(start - min_start, *rest) for start, *rest in runs],
                    "words": b" ".join(
                        words[
                            offset
                            + min_start : offset
                            + max_start
                            + count
                            + self.window
                            - 1
                        ]
                    ),
                }

    def match(
        self,
        probes: Iterator[Record],
        broadcast_automata: Mapping[tuple[int, int], bytes],
    ) -> Iterator[Record]:
        """Match each probe against the suffix automaton of its reference shard.

        The automaton is loaded from ``broadcast_automata`` or built from ``reference_words``, and is
        reused for consecutive probes with the same reference.
        """
        reference_key = automaton = None
        for probe in probes:
            if reference_key != (probe["reference_id"], probe["reference_first"]):
                reference_key = probe["reference_id"], probe["reference_first"]
                if reference_key in broadcast_automata:
                    automaton = pickle.loads(broadcast_automata[reference_key])
                else:
                    automaton = build_automaton(probe["reference_words"])
            yield self._outcome(probe, automaton)

    def _outcome(self, probe: Record, automaton: SuffixAutomaton) -> Record:
        """Return the match result for one probe.

        ``repeats`` holds the word spans duplicated from another document. ``unsettled`` holds the
        text of ambiguous windows (fingerprint shared by three or more anchors) that were not found
        in the reference and need another pass.
        """
        words = probe["words"].split()
        offset = probe["first"]
        overlap = self.window - 1
        is_candidate, is_matched, is_ambiguous = np.zeros((3, len(words)), bool)
        for start, count, ambiguous in probe["wanted"]:
            is_candidate[start : start + count] = True
            is_ambiguous[start : start + count] = ambiguous
        for start, end in arrays.mask_to_spans(is_candidate):
            match_lengths = automaton.matching_statistics(words[start : end + overlap])
            is_matched[start:end] = np.array(match_lengths[overlap:]) >= self.window
        duplicate_spans = (
            arrays.mask_to_spans(is_matched)
            if probe["doc_id"] != probe["reference_id"]
            else []
        )
        return {
            "doc_id": probe["doc_id"],
            "repeats": [
                (offset + start, offset + end + overlap)
                for start, end in duplicate_spans
            ],
            "unsettled": [
                (offset + start, b" ".join(words[start : end + overlap]))
                for start, end in arrays.mask_to_spans(is_ambiguous & ~is_matched)
            ],
        }


def build_automaton(words: bytes) -> SuffixAutomaton:
    """Build a suffix automaton from a shard's whitespace-separated words."""
    return SuffixAutomaton(words.split())


def remainders(documents: pa.RecordBatch) -> Record:
    """Remove the word spans in ``repeats`` from each text, including their trailing whitespace."""
    words = Words(documents["text"])
    duplicate_spans = documents["repeats"]
    is_kept = np.ones(len(words.data), bool)
    kept_byte_counts = np.diff(words.byte_bounds)
    removed_spans = [[] for _ in range(len(documents))]
    for row_idx in np.flatnonzero(duplicate_spans.is_valid()):
        word_starts = words.starts[words.bounds[row_idx] : words.bounds[row_idx + 1]]
        byte_offsets = np.append(word_starts, words.byte_bounds[row_idx + 1])
        starts, ends = (
            field.to_numpy() for field in duplicate_spans[row_idx].values.flatten()
        )
        for start, end in arrays.mask_to_spans(
            arrays.spans_to_mask(len(word_starts), starts, ends)
        ):
            is_kept[byte_offsets[start] : byte_offsets[end]] = False
            kept_byte_counts[row_idx] -= byte_offsets[end] - byte_offsets[start]
            removed_spans[row_idx].append((start, end))
    return {
        "doc_id": documents["doc_id"],
        "text": arrays.to_binary_array(
            words.data[is_kept], arrays.lengths_to_offsets(kept_byte_counts)
        ),
        "n_words": np.diff(words.bounds),
        "n_removed": [
            sum(end - start for start, end in spans) for spans in removed_spans
        ],
        "removed": removed_spans,
    }
