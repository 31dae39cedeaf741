"""Per-worker token cache that tokenizes each distinct word once instead of once per occurrence.

BPE tokenizers pre-tokenize text with a regex and never merge across its matches. Text can therefore
be split wherever that regex is guaranteed to split, and the token IDs of each "word" looked up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardflow.llm.batches import (
    to_binary_array,
    get_flat_bytes,
    to_list_array,
    get_offsets,
    spans,
)

CACHE_BYTES = 48 << 20
# Each slice of texts scans the cache once, so these slices are larger than usual.
SLICE_BYTES = 4 << 20
TOKEN_IDS_TYPE = pa.list_(pa.int32())

_NEW_BYTES_PER_CALL = 4096
# Final bytes of the non-ASCII whitespace characters in UTF-8.
_UNICODE_SPACE_LAST_BYTES = [*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]


def _build_split_table() -> np.ndarray:
    """Build a lookup table of byte pairs that are safe to split, indexed by ``first * 256 + second``."""
    can_split = np.zeros((256, 256), bool)
    non_space_bytes = [
        byte for byte in range(0x21, 0x100) if byte not in _UNICODE_SPACE_LAST_BYTES
    ]
    letters = [byte for byte in range(0x80) if chr(byte).isalpha()]
    can_split[np.ix_(non_space_bytes, list(b" \n"))] = True
    can_split[np.ix_(letters, list(b".,;:!?"))] = True
    return can_split.ravel()


_SPLIT_TABLE = _build_split_table()


def _find_split_points(data: np.ndarray) -> np.ndarray:
    return _SPLIT_TABLE[data[:-1].astype(np.uint16) << 8 | data[1:]]


def has_no_split_points(strings: Iterable[str]) -> bool:
    """Return True if none of ``strings`` contains a split point, as required for a tokenizer's special tokens."""
    return not any(
        _find_split_points(np.frombuffer(string.encode(), np.uint8)).any()
        for string in strings
    )


class WordCache:
    """Encodes texts word by word, calling ``encode_words`` only for cache misses."""

    def __init__(
        self,
        encode_words: Callable[[list[str]], pa.Array],
        max_bytes: int = CACHE_BYTES,
    ):
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data = get_flat_bytes(texts)
        text_offsets = get_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = _find_split_points(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        words = to_binary_array(data, word_offsets).dictionary_encode()
        token_ids = self._look_up(words.dictionary).take(words.indices)
        return to_list_array(
            token_ids.flatten(),
            get_offsets(token_ids)[np.searchsorted(word_offsets, text_offsets)],
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        while self._words.nbytes + self._ids.nbytes > self._max_bytes:
            # Frequent words tend to be cached early, so evict the newest entries.
            num_retained = len(self._words) * 3 // 4
            self._words, self._ids = (
                self._words[:num_retained],
                self._ids[:num_retained],
            )

        word_indices = pc.index_in(self._words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            word_indices.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        new_words = words.take(misses)
        new_ids = [
            self._encode_words(
                new_words[start:stop]
                .cast(pa.string())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            for start, stop in spans(get_offsets(new_words), _NEW_BYTES_PER_CALL)
        ]
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(cache_indices)
