"""Order MinHash (Marçais et al., 2019), with sequence alignment to verify candidate pairs.

Each text is represented as a sequence of shingles (word n-grams). Two texts are aligned on their
longest common subsequence of shingles, and their similarity is the fraction of alignment columns
that match. This equals the Jaccard similarity if they differ only by edits, and is lower if
passages have been reordered.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from deedflow.llm import arrays
from deedflow.llm.words import Words

_HASH_BATCH_SIZE = 1 << 18
_ROWS_PER_BAND_SHIFT = 1024


@dataclass(frozen=True)
class OrderMinHash:
    """Locality-sensitive hashing (LSH) and verification of near-duplicate texts.

    Texts are near-duplicates if their similarity over shingles of ``shingle_words`` words is at
    least ``threshold``.

    Each of the ``sketches`` hash functions selects the ``sampled`` shingles with the smallest
    hashes and combines them, in text order, into a bucket id. Texts with similarity s collide in
    each bucket with probability about ``s ** sampled``. With the defaults, 3 in 10,000 pairs at the
    threshold share no bucket.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sampled: int = 4
    sketches: int = 16
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.sampled, self.sketches) < 1
        ):
            raise ValueError(
                "the threshold must lie in (0, 1], and all counts be positive"
            )

    def shingles(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's shingle hashes. A text shorter than a shingle yields a single hash."""
        words = Words(texts)
        n_words = np.diff(words.bounds)
        bounds = arrays.lengths_to_offsets(
            np.maximum(n_words - self.shingle_words + 1, 1)
        )
        text_indices = arrays.owners(bounds)
        shingle_starts = words.bounds[text_indices] + arrays.segment_positions(bounds)
        hashes = words.fingerprints(
            shingle_starts, np.minimum(n_words, self.shingle_words)[text_indices]
        )
        return np.split(hashes, bounds[1:-1])

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return a text's LSH bucket id for each hash function."""
        unique_shingles = labelled(shingles)
        sample_size = min(self.sampled, len(shingles))
        batch_size = max(1, _HASH_BATCH_SIZE // len(unique_shingles))
        positions = np.empty((self.sketches, sample_size), np.intp)
        for start in range(0, self.sketches, batch_size):
            hashes = (
                self._multipliers[start : start + batch_size, None] * unique_shingles
            )
            positions[start : start + batch_size] = hashes.argpartition(
                sample_size - 1
            )[:, :sample_size]
        positions.sort()
        order_weights = arrays.GOLDEN_RATIO ** np.arange(sample_size, dtype=np.uint64)
        return (unique_shingles[positions] @ order_weights + self._multipliers).view(
            np.int64
        )

    def matches_needed(self, total_shingles: np.ndarray | int) -> np.ndarray:
        """Return the matches needed to reach the threshold, given a pair's total shingle count."""
        return np.ceil(
            np.round(total_shingles * self.threshold / (1 + self.threshold), 6)
        )

    def are_near(self, first: np.ndarray, second: np.ndarray) -> bool:
        """Return whether two shingle sequences meet the similarity threshold."""
        return has_common_subsequence(
            first, second, math.ceil(self.matches_needed(len(first) + len(second)))
        )

    def links(
        self,
        texts: Sequence[np.ndarray],
        component_ids: np.ndarray,
        split_index: int | None,
    ) -> Iterator[tuple[int, int]]:
        """Yield index pairs that form a spanning forest of the near-duplicates among ``texts``.

        Each text is an array of shingles. Texts with the same value in ``component_ids`` are
        already connected. If ``split_index`` is set, only ``texts[:split_index]`` is compared with
        ``texts[split_index:]``. A pair is aligned only if it is not yet connected and shares enough
        shingles, ignoring order.
        """
        sizes = np.array([len(text) for text in texts])
        component_ids = component_ids.copy()
        bounds = arrays.lengths_to_offsets(sizes)
        codes = arrays.factorize(np.concatenate([labelled(text) for text in texts]))
        in_left = np.zeros(len(codes), np.int32)
        for left in range(split_index or len(texts) - 1):
            right_start = split_index or left + 1
            left_codes = codes[bounds[left] : bounds[left + 1]]
            in_left[left_codes] = 1
            starts = bounds[right_start:-1]
            overlap_counts = np.add.reduceat(
                in_left[codes[starts[0] :]], starts - starts[0]
            )
            in_left[left_codes] = 0
            is_candidate = overlap_counts >= self.matches_needed(
                sizes[left] + sizes[right_start:]
            )
            for right in right_start + np.flatnonzero(
                is_candidate & (component_ids[right_start:] != component_ids[left])
            ):
                if component_ids[right] != component_ids[left] and self.are_near(
                    texts[left], texts[right]
                ):
                    component_ids[component_ids == component_ids[right]] = (
                        component_ids[left]
                    )
                    yield left, right

    @cached_property
    def _multipliers(self) -> np.ndarray:
        hash_seeds = np.arange(self.sketches) + self.seed * self.sketches + 1
        return arrays.mix64(
            hash_seeds.view(np.uint64) * arrays.GOLDEN_RATIO
        ) | np.uint64(1)


def labelled(shingles: np.ndarray) -> np.ndarray:
    """Make shingles unique by rehashing each repeat with its occurrence number."""
    order = np.argsort(shingles, kind="stable")
    sorted_shingles = shingles[order]
    repeat_indices = np.flatnonzero(sorted_shingles[1:] == sorted_shingles[:-1]) + 1
    if not len(repeat_indices):
        return shingles
    occurrence = (
        repeat_indices
        - np.searchsorted(sorted_shingles, sorted_shingles[repeat_indices])
    ).view(np.uint64)
    unique_shingles = shingles.copy()
    unique_shingles[order[repeat_indices]] = arrays.mix64(
        sorted_shingles[repeat_indices] + occurrence
    )
    return unique_shingles


def has_common_subsequence(
    first: np.ndarray, second: np.ndarray, min_matches: int
) -> bool:
    """Return whether the longest common subsequence (LCS) has at least ``min_matches`` symbols.

    Such an alignment skips few symbols of either sequence, so only a band around the diagonal is
    computed. Uses bit-parallel LCS (Crochemore et al., 2001): each row of the band is one integer,
    with a zero bit for each column where the match count increases.
    """
    rows, columns = first.tolist(), second.tolist()
    shared_symbols = set(rows).intersection(columns)
    rows, columns = (
        list(filter(shared_symbols.__contains__, sequence))
        for sequence in (rows, columns)
    )
    if min(len(rows), len(columns)) < min_matches:
        return False
    if rows == columns:
        return True
    n_matches = band_start = band_end = bits = 0
    for row_start in range(0, len(rows), _ROWS_PER_BAND_SHIFT):
        block = rows[row_start : row_start + _ROWS_PER_BAND_SHIFT]
        shift = max(0, row_start - (len(rows) - min_matches)) - band_start
        n_matches += shift - (bits & ((1 << shift) - 1)).bit_count()
        band_start = band_start + shift
        prev_end = band_end
        band_end = min(
            len(columns), row_start + len(block) + len(columns) - min_matches
        )
        band_mask = (1 << (band_end - band_start)) - 1
        bits = (bits >> shift) | (
            band_mask >> (prev_end - band_start) << (prev_end - band_start)
        )
        position_masks = _build_position_bitmasks(
            set(block), columns[band_start:band_end]
        )
        for symbol in block:
            match_bits = bits & position_masks[symbol]
            bits = ((bits + match_bits) | (bits - match_bits)) & band_mask
    return n_matches + band_end - band_start - bits.bit_count() >= min_matches


def _build_position_bitmasks(symbols: set[int], columns: list[int]) -> dict[int, int]:
    """Map each symbol to a bitmask of its positions in ``columns``."""
    bitmaps = {symbol: bytearray(len(columns) // 8 + 1) for symbol in symbols}
    for position, symbol in enumerate(columns):
        if symbol in bitmaps:
            bitmaps[symbol][position >> 3] |= 1 << (position & 7)
    return {
        symbol: int.from_bytes(bitmap, "little") for symbol, bitmap in bitmaps.items()
    }
