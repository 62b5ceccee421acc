"""Re-Pair compression of a sequence of ids (Larsson and Moffat, 1999), with random access.

Frequent pairs of adjacent symbols are repeatedly replaced with new symbols. Instead of replacing a
single pair, each pass replaces every occurrence that is more frequent than the two pairs it
overlaps, so a few vectorized passes do the work of thousands of individual replacements.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from deedflow.llm import arrays

SYMBOL_DTYPE = np.dtype("<u4")

# Storing a rule costs three integers, and each use of it saves one.
_MIN_PAIR_COUNT = 4
# Stop once a pass shortens the sequence by less than this fraction.
_MIN_GAIN = 0.05

_SORT_KEY_BITS = 64


@dataclass(frozen=True)
class Grammar:
    """A compressed ``sequence`` of symbols. Symbols below ``first_rule`` are terminals (raw ids).

    Symbol ``first_rule + n`` expands to the pair ``rules[n]``, and finally to ``lengths[n]`` ids.
    """

    first_rule: int
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decompress the ids in ``[start, stop)``, expanding only symbols that overlap the range."""
        ids = np.empty(stop - start, SYMBOL_DTYPE)
        first = np.searchsorted(self._bounds, start, "right") - 1
        last = np.searchsorted(self._bounds, stop) if len(ids) else first
        symbols = self.sequence[first:last]
        positions = self._bounds[first:last] - start
        is_unaligned = self._bounds[first] != start or self._bounds[last] != stop
        while len(symbols):
            if is_unaligned:
                in_range = (positions < len(ids)) & (
                    positions + self._sizes[symbols] > 0
                )
                symbols = symbols[in_range]
                positions = positions[in_range]
            # Nonterminals written here are overwritten as their expansion proceeds.
            ids[np.maximum(positions, 0)] = symbols
            nonterminals = np.flatnonzero(symbols >= self.first_rule)
            left, right = self.rules.take(
                symbols[nonterminals] - SYMBOL_DTYPE.type(self.first_rule), axis=0
            ).T
            positions = positions[nonterminals]
            symbols = np.concatenate([left, right])
            positions = np.concatenate([positions, positions + self._sizes[left]])
        return ids

    @cached_property
    def _sizes(self) -> np.ndarray:
        """The expanded length of each symbol."""
        return np.concatenate([np.ones(self.first_rule, SYMBOL_DTYPE), self.lengths])

    @cached_property
    def _bounds(self) -> np.ndarray:
        return arrays.lengths_to_offsets(self._sizes[self.sequence])


def compress(ids: np.ndarray) -> Grammar:
    """Compress a sequence of ids into a grammar."""
    sequence = ids.astype(SYMBOL_DTYPE)
    first_rule = int(sequence.max(initial=0)) + 1
    rules = np.empty((0, 2), SYMBOL_DTYPE)
    sizes = np.ones(first_rule, SYMBOL_DTYPE)
    while len(sequence) >= 2 * _MIN_PAIR_COUNT:
        positions, rule_indices, pairs = _find_replacements(sequence)
        sequence[positions] = len(sizes) + rule_indices
        sequence = np.delete(sequence, positions + 1)
        rules = np.concatenate([rules, pairs])
        sizes = np.concatenate([sizes, sizes[pairs[:, 0]] + sizes[pairs[:, 1]]])
        if len(positions) < _MIN_GAIN * len(sequence):
            break
    return Grammar(first_rule, rules, sizes[first_rule:], sequence)


def _find_replacements(
    sequence: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the pair positions to replace in one pass, their rule indices, and the new rules."""
    ranks, pairs = _rank_pairs(sequence)
    is_selected = ranks >= 0
    is_selected[1:] &= ranks[1:] >= ranks[:-1]
    is_selected[:-1] &= ranks[:-1] >= ranks[1:]
    _clear_overlapping_pairs(is_selected)
    positions = np.flatnonzero(is_selected)
    selected_ranks = ranks[positions].astype(np.intp)
    meets_min_count = (
        np.bincount(selected_ranks, minlength=len(pairs)) >= _MIN_PAIR_COUNT
    )
    kept_indices = np.flatnonzero(meets_min_count[selected_ranks])
    rule_indices = (np.cumsum(meets_min_count) - 1)[selected_ranks[kept_indices]]
    return positions[kept_indices], rule_indices, pairs[meets_min_count]


def _rank_pairs(sequence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each position's pair rank (-1 if rare) and the frequent pairs by ascending count."""
    codes, positions = _sort_pairs(sequence)
    lag = _MIN_PAIR_COUNT - 1
    is_frequent = codes[lag:] == codes[:-lag]
    boundaries = np.flatnonzero(np.diff(is_frequent, prepend=False, append=False))
    starts = boundaries[::2]
    counts = boundaries[1::2] - boundaries[::2] + lag
    # Break ties by hash so that identical subsequences are split the same way.
    order = np.argsort(counts.view(np.uint64) << 32 | arrays.mix64(codes[starts]) >> 32)
    starts, counts = starts[order], counts[order]
    offsets = arrays.lengths_to_offsets(counts)
    occurrences = np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])
    ranks = np.full(len(codes), -1, np.int32)
    ranks[positions[occurrences]] = np.repeat(
        np.arange(len(counts), dtype=np.int32), counts
    )
    return ranks, sequence[positions[starts, None] + np.arange(2)]


def _sort_pairs(sequence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode each adjacent pair as an integer and return the sorted codes with their positions."""
    symbol_bits = int(sequence.max()).bit_length()
    position_bits = len(sequence).bit_length()
    codes = np.left_shift(sequence[:-1], symbol_bits, dtype=np.uint64)
    codes |= sequence[1:]
    if 2 * symbol_bits + position_bits > _SORT_KEY_BITS:
        positions = np.argsort(codes)
        return codes[positions], positions
    # Packing the position into the sort key is several times faster than argsort.
    positions = np.arange(len(codes), dtype=np.uint64)
    codes <<= position_bits
    codes |= positions
    codes.sort()
    np.bitwise_and(codes, (1 << position_bits) - 1, out=positions)
    codes >>= position_bits
    return codes, positions.view(np.int64)


def _clear_overlapping_pairs(is_selected: np.ndarray) -> None:
    """Deselect every second pair, in place, where a repeated symbol makes selected pairs overlap."""
    overlaps = np.flatnonzero(is_selected[1:] & is_selected[:-1]) + 1
    is_first_overlap = np.diff(overlaps, prepend=-1) > 1
    first_overlaps = np.maximum.accumulate(np.where(is_first_overlap, overlaps, 0))
    is_selected[overlaps[(overlaps - first_overlaps) % 2 == 0]] = False
