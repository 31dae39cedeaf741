"""Vectorized word tokenization for batches of texts."""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardflow.llm.batches import (
    sizes_to_offsets,
    to_binary_array,
    to_code_points,
    get_flat_bytes,
    get_offsets,
)


@dataclass(frozen=True)
class WordBatch:
    """The flattened words of a batch of texts. A word is a lowercased run of letters, marks and digits."""

    distinct: list[str]
    indices: np.ndarray
    """Index of each word in ``distinct``."""
    texts: np.ndarray
    """Index of the text that contains each word."""
    bounds: np.ndarray
    """Offset of each text's first word, followed by the total word count."""
    starts: np.ndarray
    ends: np.ndarray
    """Together with ``starts``, the code point range of each word within its text."""

    @classmethod
    def of(cls, texts: pa.Array) -> WordBatch:
        lengths = pc.utf8_length(texts).to_numpy()
        folded = _build_case_folding_table().take(
            to_code_points(get_flat_bytes(texts).tobytes().decode())
        )
        folded = np.insert(folded, sizes_to_offsets(lengths)[1:], 0)
        text_starts = sizes_to_offsets(lengths + 1)
        is_word_char = folded != 0
        starts, ends = (
            np.flatnonzero(np.diff(is_word_char, prepend=False)).reshape(-1, 2).T
        )

        encoded = to_binary_array(
            folded[is_word_char], sizes_to_offsets(ends - starts)
        ).dictionary_encode()
        vocab_text = get_flat_bytes(encoded.dictionary).tobytes().decode("utf-32-le")
        vocab_offsets = (get_offsets(encoded.dictionary) // folded.itemsize).tolist()
        distinct = [
            vocab_text[start:end]
            for start, end in zip(vocab_offsets, vocab_offsets[1:])
        ]

        bounds = np.searchsorted(starts, text_starts)
        text_indices = np.repeat(np.arange(len(texts)), np.diff(bounds))
        base_offsets = text_starts[text_indices]
        return cls(
            distinct,
            encoded.indices.to_numpy(),
            text_indices,
            bounds,
            starts - base_offsets,
            ends - base_offsets,
        )


@cache
def _build_case_folding_table() -> np.ndarray:
    """Map each code point to its lowercase form, or to zero if it is not a word character."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (
            ord(c.lower()[0]) if unicodedata.category(c)[0] in "LMN" else 0
            for c in characters
        ),
        "<u4",
    )
