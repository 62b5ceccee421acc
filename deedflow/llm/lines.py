"""Compute per-line features for a batch of texts, used to tell content from boilerplate."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from deedflow.llm import arrays
from deedflow.llm.words import Words

# Line features and their weights before training. Positive weights indicate content.
PRIOR_WEIGHTS = {
    "constant": -0.5,
    "ends_sentence": 1.0,
    "is_notice": -9.0,
    "length": 3.0,
    "symbols_per_word": -10.0,
    "capital_share": -6.0,
    "digit_share": -6.0,
    "mark_share": -10.0,
    "repeated_share": -2.0,
    "is_duplicate": -5.0,
}

# Legal and navigation boilerplate, matched only in lines of at most _MAX_NOTICE_WORDS words.
_NOTICE_PATTERN = (
    "all rights reserved|copyright|©|licensed under|privacy policy|terms of (use|service)"
    "|uses? cookies|enable javascript|sign (in|up)|subscribe|read more|click here"
)
_MAX_NOTICE_WORDS = 16
_TYPICAL_LINE_WORDS = 16

_CHAR_CLASS_BYTES = {
    "symbol": b"#*$%&|<>",
    "capital": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "mark": b"!+/=@[\\]^_`{}~",
    "continuation": bytes(range(0x80, 0xC0)),
}
_SENTENCE_ENDS = list(b".!?:\"')")


class Lines:
    """Statistics for each line that contains at least one word.

    Attributes:
        bounds: Offsets that delimit each text's lines in the per-line arrays below.
        number: Zero-based line number within the text, counting blank lines.
        n_words: Number of words.
        n_chars: Number of characters in those words.
        n_symbols: Number of symbol characters.
        n_repeat_words: Number of words in a trigram that occurs more than once in the text.
        is_duplicate: Whether the line duplicates an earlier line of the same text.
    """

    def __init__(self, texts: pa.Array):
        self._words = words = Words(texts)
        newlines = np.flatnonzero(words.data == ord("\n"))
        starts = np.sort(np.concatenate([words.byte_bounds[:-1], newlines + 1]))
        ends = np.sort(np.concatenate([words.byte_bounds[1:], newlines]))
        first_word_indices = np.searchsorted(words.starts, starts)
        has_word = np.searchsorted(words.starts, ends) > first_word_indices
        starts, ends = starts[has_word], ends[has_word]
        self._text = arrays.slice_byte_spans(words.data, starts, ends)
        self._word_bounds = np.append(first_word_indices[has_word], len(words))
        self._kinds = _count_char_classes(
            words.data, np.append(starts, len(words.data))
        )

        self.bounds = np.searchsorted(starts, words.byte_bounds)
        text_indices = arrays.owners(self.bounds)
        newlines_before_text = np.searchsorted(newlines, words.byte_bounds)[
            text_indices
        ]
        self.number = np.searchsorted(newlines, starts) - newlines_before_text
        self.n_words = np.diff(self._word_bounds)
        n_bytes = arrays.segment_sums(words.ends - words.starts, self._word_bounds)
        self.n_chars = n_bytes - self._kinds["continuation"]
        self.n_symbols = self._kinds["symbol"]
        self.n_repeat_words = arrays.segment_counts(
            _repeated_trigram_mask(words), self._word_bounds
        )
        self.is_duplicate = np.ones(len(starts), bool)
        keys = text_indices * len(starts) + arrays.factorize(self._text)
        self.is_duplicate[np.unique(keys, return_index=True)[1]] = False

    def features(self) -> np.ndarray:
        """Return the feature matrix: one row per line, with columns in ``PRIOR_WEIGHTS`` order.

        Ratios are scaled by line length, since they are a stronger signal in longer lines.
        """
        last_bytes = self._words.data[self._words.ends[self._word_bounds[1:] - 1] - 1]
        n_chars = np.maximum(self.n_chars, 1)
        length_scale = np.sqrt(self.n_words / _TYPICAL_LINE_WORDS)
        ratios = {
            "symbols_per_word": np.minimum(self.n_symbols / self.n_words, 1),
            "capital_share": self._kinds["capital"] / n_chars,
            "digit_share": self._kinds["digit"] / n_chars,
            "mark_share": self._kinds["mark"] / n_chars,
            "repeated_share": self.n_repeat_words / self.n_words,
            "is_duplicate": self.is_duplicate,
        }
        feature_columns = {
            name: ratio * length_scale for name, ratio in ratios.items()
        } | {
            "constant": np.ones(len(length_scale)),
            "ends_sentence": np.isin(last_bytes, _SENTENCE_ENDS),
            "is_notice": self._are_notices(),
            "length": length_scale,
        }
        return np.column_stack([feature_columns[name] for name in PRIOR_WEIGHTS])

    def _are_notices(self) -> np.ndarray:
        is_notice = self.n_words <= _MAX_NOTICE_WORDS
        short_lines = self._text.filter(is_notice).view(pa.large_string())
        matches = pc.match_substring_regex(
            short_lines, _NOTICE_PATTERN, ignore_case=True
        )
        is_notice[is_notice] = matches.to_numpy(zero_copy_only=False)
        return is_notice


def _count_char_classes(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    lookup_table = np.zeros(256, np.uint8)
    for code, class_bytes in enumerate(_CHAR_CLASS_BYTES.values(), 1):
        lookup_table[list(class_bytes)] = code
    class_codes = np.frombuffer(
        data.tobytes().translate(lookup_table.tobytes()), np.uint8
    )
    char_classes = enumerate(_CHAR_CLASS_BYTES, 1)
    return {
        name: arrays.segment_counts(class_codes == code, bounds)
        for code, name in char_classes
    }


def _repeated_trigram_mask(words: Words) -> np.ndarray:
    """Return a mask of the words in any trigram that occurs more than once in the same text."""
    codes = words.codes()
    text_indices = arrays.owners(words.bounds)
    trigram_starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    keys = text_indices[trigram_starts]
    # Prune candidates at each step: an n-gram can only repeat if its prefix does.
    for offset in range(3):
        keys = arrays.factorize(keys * len(words) + codes[trigram_starts + offset])
        is_repeated = np.bincount(keys)[keys] > 1
        trigram_starts = trigram_starts[is_repeated]
        keys = keys[is_repeated]
    mask = np.zeros(len(words), bool)
    mask[trigram_starts[:, None] + np.arange(3)] = True
    return mask
