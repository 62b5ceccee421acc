"""Vectorized word splitting for batches of texts, on ASCII whitespace (space and bytes 9 to 13)."""

from functools import cached_property

import numpy as np
import pyarrow as pa

from deedflow.llm import arrays

_INVERSE_OF_GOLDEN_RATIO = np.uint64(pow(int(arrays.GOLDEN_RATIO), -1, 2**64))


class Words:
    """The UTF-8 byte spans of the words in a batch of texts, indexed across the whole batch.

    ``starts`` and ``ends`` are byte offsets into ``data``. ``byte_bounds`` holds the per-text byte
    offsets, and ``bounds`` the per-text word offsets. A null text has no words.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.byte_bounds = arrays.to_byte_buffer(texts)
        is_word_byte = (self.data != 32) & ((self.data < 9) | (self.data > 13))
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[self.byte_bounds] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words as integer codes, comparable only within this batch."""
        return arrays.factorize(
            arrays.slice_byte_spans(self.data, self.starts, self.ends)
        )

    def fingerprints(
        self, start_indices: np.ndarray, length: np.ndarray | int
    ) -> np.ndarray:
        """Return a 64-bit hash of the ``length`` words at each index, stable across batches."""
        prefix_sums, inverse_powers = self._polynomial
        return arrays.mix64(
            (prefix_sums[start_indices + length] - prefix_sums[start_indices])
            * inverse_powers[start_indices]
        )

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        """Prefix sums and inverse powers for a polynomial rolling hash over the word hashes."""
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        powers = np.cumprod(np.full(len(self), arrays.GOLDEN_RATIO))
        np.cumsum(
            arrays.hash_spans(self.data, self.starts, self.ends) * powers,
            out=prefix_sums[1:],
        )
        return prefix_sums, np.cumprod(np.full(len(self) + 1, _INVERSE_OF_GOLDEN_RATIO))
