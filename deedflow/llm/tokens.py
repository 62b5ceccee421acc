"""Batch tokenization with the ``tokenizers`` library.

A byte-level tokenizer encodes each word independently, so every distinct word is tokenized once
and cached per worker. The resulting ids are identical to those from encoding whole texts, which
is the fallback for all other tokenizers.
"""

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from deedflow.llm import arrays

TOKEN_ID_DTYPE = np.dtype("<u4")

_DEFAULT_FILE = "byte_bpe_50k.json"
_CACHE_BYTES = 64 << 20
_WORDS_PER_TEXT = 256
_TEXTS_PER_CALL = 64
# Possible UTF-8 lead bytes of a Unicode whitespace character.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"


def tokenizer_file(path: str | None = None) -> str:
    """Return ``path`` or the default file in ``TOKENIZER_DIR``. All executors need read access."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], _DEFAULT_FILE)


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer without truncation or padding, single-threaded as a task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class _EncodingCache:
    """A direct-mapped cache of word encodings with a fixed byte budget, cleared when full.

    Entries share one binary array, each word followed by its encoding. Entry 0 is the empty word.
    """

    def __init__(self, size: int):
        self._entry_of_slot = np.zeros(size // 16, np.int32)
        self._bounds = np.zeros(size // 32, np.int64)
        self._data = np.zeros(size // 2, np.uint8)
        self._entries = 2

    def get(self, words: pa.Array) -> pa.Array:
        """Return the cached encoding of each word, or an empty value on a cache miss."""
        entries = arrays.to_binary_array(self._data, self._bounds[: self._entries + 1])
        entry_indices = self._entry_of_slot[self._slots(words)]
        is_hit = pc.equal(entries.take(entry_indices), words).to_numpy(
            zero_copy_only=False
        )
        return entries.take(entry_indices * is_hit + 1)

    def put(self, words: pa.Array, encodings: pa.Array) -> None:
        """Cache the encodings, evicting any existing word that hashes to the same slot."""
        interleaved_indices = np.arange(2 * len(words)).reshape(2, -1).T.ravel()
        data, offsets = arrays.to_byte_buffer(
            pa.concat_arrays([words, encodings]).take(interleaved_indices)
        )
        next_entry = self._entries
        used_bytes = self._bounds[self._entries]
        if next_entry + len(offsets) > len(self._bounds) or used_bytes + len(
            data
        ) > len(self._data):
            self._entry_of_slot[:], self._entries = 0, 2
            return
        self._data[used_bytes : used_bytes + len(data)] = data
        self._bounds[next_entry : next_entry + len(offsets)] = used_bytes + offsets
        self._entry_of_slot[self._slots(words)] = next_entry + 2 * np.arange(len(words))
        self._entries += 2 * len(words)

    def _slots(self, words: pa.Array) -> np.ndarray:
        data, offsets = arrays.to_byte_buffer(words)
        hashes = arrays.hash_spans(data, offsets[:-1], offsets[1:])
        return (hashes % np.uint64(len(self._entry_of_slot))).view(np.int64)


class Encoder:
    """A batch encoder whose ids match ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, tokenizer: Tokenizer, memo_bytes: int = _CACHE_BYTES):
        self._tokenizer = tokenizer
        self._memo = (
            _EncodingCache(memo_bytes)
            if _encodes_words_independently(tokenizer)
            else None
        )
        self._opens_word = np.ones(256, bool)
        self._opens_word[list(_WHITESPACE_LEAD_BYTES)] = False
        for added_token in tokenizer.get_added_tokens_decoder().values():
            self._opens_word[added_token.content.encode()[0]] = False
        if self._memo:
            self._spellings = _spellings(tokenizer)
            self._token_bytes = pc.binary_length(self._spellings).to_numpy()

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets.

        ``end_id``, if given, is appended to each text. Null texts are treated as empty.
        """
        data, offsets = arrays.to_byte_buffer(texts)
        ids, offsets = (
            self._by_words(data, offsets) if self._memo else self._whole(data, offsets)
        )
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def encode_with_offsets(
        self, texts: list[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token ids, per-text offsets, and character spans in the concatenated texts."""
        if not self._memo:
            encodings = self._tokenizer.encode_batch(texts, add_special_tokens=False)
            offsets = arrays.lengths_to_offsets(list(map(len, encodings)))
            ids = np.array(
                [token_id for encoding in encodings for token_id in encoding.ids],
                TOKEN_ID_DTYPE,
            )
            char_spans = np.array(
                [span for encoding in encodings for span in encoding.offsets]
            ).reshape(-1, 2)
            text_char_starts = arrays.lengths_to_offsets(list(map(len, texts)))[
                arrays.owners(offsets)
            ]
            return ids, offsets, char_spans.T + text_char_starts
        data, offsets = arrays.to_byte_buffer(pa.array(texts, pa.large_string()))
        ids, offsets = self._by_words(data, offsets)
        byte_to_char = arrays.lengths_to_offsets(data >> 6 != 0b10)
        token_byte_offsets = arrays.lengths_to_offsets(self._token_bytes[ids])
        return (
            ids,
            offsets,
            np.array(
                [
                    byte_to_char[token_byte_offsets[:-1] + 1] - 1,
                    byte_to_char[token_byte_offsets[1:]],
                ]
            ),
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text, including special tokens."""
        if not self._memo:
            return self._tokenizer.decode(ids.tolist(), skip_special_tokens=False)
        return (
            self._spellings.take(ids).buffers()[2].to_pybytes().decode(errors="replace")
        )

    def _whole(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        texts = arrays.to_binary_array(data, offsets).view(pa.large_string())
        ids, lengths = [np.empty(0, TOKEN_ID_DTYPE)], []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL].to_pylist()
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids.append(np.array(encoding.ids, TOKEN_ID_DTYPE))
                lengths.append(len(encoding))
        return np.concatenate(ids), arrays.lengths_to_offsets(lengths)

    def _by_words(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        word_offsets = self._cuts(data, offsets)
        words = arrays.to_binary_array(data, word_offsets).dictionary_encode()
        id_bytes, encoding_offsets = arrays.to_byte_buffer(
            self._encodings(words.dictionary).take(words.indices)
        )
        return (
            id_bytes.view(TOKEN_ID_DTYPE),
            encoding_offsets[np.searchsorted(word_offsets, offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return byte offsets that no token crosses.

        These are the text boundaries, the position before a word's leading space, and both sides
        of a newline that precedes a word.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        separators = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
        separators = separators[
            self._opens_word[data[1:][separators]] & ~is_boundary[1:][separators]
        ]
        is_boundary[separators] = True
        is_boundary[separators[data[separators] == ord("\n")] + 1] = True
        return np.flatnonzero(is_boundary)

    def _encodings(self, words: pa.Array) -> pa.Array:
        """Encode distinct words. Cache misses with a leading space are tokenized together."""
        cached_encodings = self._memo.get(words)
        miss_indices = np.flatnonzero(
            pc.binary_length(cached_encodings).to_numpy() == 0
        )
        data, offsets = arrays.to_byte_buffer(words)
        second_bytes = data[
            np.minimum(offsets[miss_indices] + 1, offsets[miss_indices + 1] - 1)
        ]
        has_leading_space = (
            data[offsets[miss_indices]] == ord(" ")
        ) & self._opens_word[second_bytes]
        miss_indices = np.concatenate(
            [miss_indices[has_leading_space], miss_indices[~has_leading_space]]
        )

        new_words = words.take(miss_indices)
        data, offsets = arrays.to_byte_buffer(new_words)
        spaced_offsets, unspaced_offsets = np.split(offsets, [has_leading_space.sum()])
        ids, _ = self._whole(
            data, np.concatenate([spaced_offsets[::_WORDS_PER_TEXT], unspaced_offsets])
        )
        token_offsets = np.searchsorted(
            arrays.lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        new_encodings = arrays.to_binary_array(
            ids, token_offsets * TOKEN_ID_DTYPE.itemsize
        )
        self._memo.put(new_words, new_encodings)

        take_indices = np.arange(len(words))
        take_indices[miss_indices] = len(words) + np.arange(len(miss_indices))
        return pa.concat_arrays([cached_encodings, new_encodings]).take(take_indices)


@lru_cache(maxsize=1)
def encoder_for(
    path: str, special_tokens: tuple[str, ...] = (), memo_bytes: int = _CACHE_BYTES
) -> Encoder:
    """Return the encoder for a tokenizer file, cached per process and reused across tasks.

    Any ``special_tokens`` missing from the vocabulary are assigned the next available ids.
    """
    tokenizer = load_tokenizer(path)
    tokenizer.add_special_tokens(list(special_tokens))
    return Encoder(tokenizer, memo_bytes)


def _spellings(tokenizer: Tokenizer) -> pa.Array:
    """Return the raw bytes of each token of a byte-level tokenizer, indexed by token id.

    The byte-level alphabet maps printable bytes to themselves, and all other bytes to consecutive
    code points starting at 256.
    """
    alphabet = sorted(map(ord, pre_tokenizers.ByteLevel.alphabet()))
    code_point_to_byte = dict(
        enumerate(sorted(set(range(256)).difference(alphabet)), 256)
    )
    bytes_by_id = {
        token_id: token.translate(code_point_to_byte).encode("latin-1", "replace")
        for token, token_id in tokenizer.get_vocab().items()
    }
    for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
        bytes_by_id[token_id] = added_token.content.encode()
    return pa.array(
        [bytes_by_id.get(i, b"") for i in range(max(bytes_by_id) + 1)],
        pa.large_binary(),
    )


def _encodes_words_independently(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and None not in map(tokenizer.token_to_id, pre_tokenizer.alphabet())
        and not any(
            getattr(tokenizer.model, option, None)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            added_token.lstrip
            or added_token.rstrip
            or added_token.content.split() != [added_token.content]
            for added_token in tokenizer.get_added_tokens_decoder().values()
        )
    )
