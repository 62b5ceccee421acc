"""Helpers for ragged arrays stored flat. Segment ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

import numpy as np
import pyarrow as pa

# SplitMix64 multipliers and increment.
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_positions(offsets: np.ndarray) -> np.ndarray:
    """Return the position of each element within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def segment_counts(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in each segment. Faster than ``segment_sums`` for sparse masks."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def spans_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` that is true inside any span. Spans may overlap."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def mask_to_spans(mask: np.ndarray) -> list[list[int]]:
    """Return the start and exclusive end of each maximal run of true values."""
    padded = np.concatenate([[False], mask, [False]])
    return np.flatnonzero(padded[1:] != padded[:-1]).reshape(-1, 2).tolist()


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode values as integer codes below ``len(values)``, one code per distinct value."""
    column = values if isinstance(values, pa.Array) else pa.array(values)
    return column.dictionary_encode().indices.to_numpy().astype(np.int64)


def to_byte_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column. Nulls are treated as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from bytes and offsets. Inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def slice_byte_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Extract byte spans into a binary array. Spans must be sorted and non-overlapping."""
    offsets = np.append(np.column_stack([starts, ends]), len(data))
    return to_binary_array(data, offsets).take(np.arange(0, 2 * len(starts), 2))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, eight bytes at a time. Spans must be non-empty."""
    padded = np.append(data, np.zeros(8, np.uint8))
    word_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    word_offsets = lengths_to_offsets((ends - starts + 7) >> 3)
    span_ids = owners(word_offsets)
    byte_offsets = (np.arange(len(span_ids)) - word_offsets[span_ids]) << 3
    word_starts = starts[span_ids] + byte_offsets
    word_lengths = np.minimum(ends[span_ids] - word_starts, 8)
    words = word_view[word_starts] << (64 - (word_lengths << 3)).view(np.uint64)
    hashes = mix64(words + (byte_offsets + word_lengths).view(np.uint64) * GOLDEN_RATIO)
    return np.diff(np.cumsum(hashes)[word_offsets[1:] - 1], prepend=np.uint64(0))
