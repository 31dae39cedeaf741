"""Byte-level BPE encoding and decoding that matches the output of the ``tokenizers`` library."""

from __future__ import annotations

from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col

from wardflow.llm.batches import get_flat_bytes, map_slices, get_offsets, whole_text
from wardflow.llm.vocabulary import (
    CONTRACTIONS,
    ByteVocabulary,
    character_classes,
    read_tokenizer_json,
)
from wardflow.llm.word_cache import TOKEN_IDS_TYPE, SLICE_BYTES, WordCache

_TOMBSTONE = -1


def encode(
    docs: DataFrame,
    tokenizer_file: str,
    text_col: str = "text",
    output_col: str = "ids",
) -> DataFrame:
    """Add a column with the token ids of each full text. Empty or null text yields an empty array.

    No BOS or EOS tokens are added. A special token that appears literally in the text is encoded as its own id.
    """
    definition = read_tokenizer_json(tokenizer_file)
    ids = map_slices(
        whole_text(text_col),
        lambda arr: _get_codec(definition).encode(arr),
        "array<int>",
        SLICE_BYTES,
    )
    return docs.withColumn(output_col, ids)


def decode(
    docs: DataFrame,
    tokenizer_file: str,
    ids_col: str = "ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add a column with the decoded text of each token id array, including special tokens.

    Null arrays, null ids and unknown ids decode to an empty string. Invalid UTF-8 is replaced with U+FFFD.
    """
    definition = read_tokenizer_json(tokenizer_file)
    ids = coalesce(col(ids_col).cast("array<long>"), array())
    return docs.withColumn(
        output_col,
        map_slices(ids, lambda arr: _get_codec(definition).decode(arr), "string"),
    )


def round_trip(
    docs: DataFrame, tokenizer_file: str, text_col: str = "text"
) -> DataFrame:
    """Apply :func:`encode` and :func:`decode` in a single Python UDF, adding ``ids`` and ``decoded`` columns."""
    result = _encode_and_decode(text_col, read_tokenizer_json(tokenizer_file))
    return docs.withColumns({"ids": result["ids"], "decoded": result["decoded"]})


def _encode_and_decode(text_col: str, definition: str) -> Column:
    def round_trip_batch(texts: pa.Array) -> pa.Array:
        codec = _get_codec(definition)
        ids = codec.encode(texts)
        return pa.StructArray.from_arrays([ids, codec.decode(ids)], ["ids", "decoded"])

    return map_slices(
        whole_text(text_col),
        round_trip_batch,
        "ids array<int>, decoded string",
        SLICE_BYTES,
    )


def merge_bytes(word: bytes, vocabulary: ByteVocabulary) -> list[int]:
    """Return the token ids of one word, merging adjacent pairs by lowest rank, leftmost first, in O(n log n).

    Symbols are stored in a doubly linked list and candidate merges in a min-heap. Heap entries invalidated
    by a merge are deleted lazily: they are detected as stale and skipped when popped.
    """
    get_merge = vocabulary.merges.get
    # The trailing sentinel never merges. It is also at index -1, so it terminates both ends of the list.
    symbols = [*map(vocabulary.byte_ids.__getitem__, word), _TOMBSTONE]
    prev_pos = list(range(-1, len(word)))
    next_pos = list(range(1, len(word) + 2))
    heap = [
        (merge[0], pos)
        for pos, merge in enumerate(map(get_merge, zip(symbols, symbols[1:])))
        if merge
    ]
    heapify(heap)
    while heap:
        rank, pos = heappop(heap)
        pair_pos = next_pos[pos]
        merge = get_merge((symbols[pos], symbols[pair_pos]))
        if not merge or merge[0] != rank:
            continue
        merged_id = symbols[pos] = merge[1]
        symbols[pair_pos] = _TOMBSTONE
        left, right = prev_pos[pos], next_pos[pair_pos]
        next_pos[pos], prev_pos[right] = right, pos
        if merge := get_merge((symbols[left], merged_id)):
            heappush(heap, (merge[0], left))
        if merge := get_merge((merged_id, symbols[right])):
            heappush(heap, (merge[0], pos))
    return [symbol for symbol in symbols if symbol != _TOMBSTONE]


class BpeCodec:
    """BPE encoder and decoder for Arrow arrays, bound to a single vocabulary."""

    def __init__(self, vocabulary: ByteVocabulary):
        letter, number = character_classes()
        patterns = [
            *CONTRACTIONS,
            f" ?{letter}+",
            f" ?{number}+",
            rf" ?[^\s{letter}{number}]+",
            r"\s+(?!\S)",
            r"\s+",
        ]
        special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._vocabulary = vocabulary
        self._find_pieces = regex.compile("|".join(patterns), regex.V1).findall
        self._split_specials = regex.compile(
            f"({'|'.join(map(regex.escape, special_tokens)) or '(?!)'})"
        ).split
        self._strings = pa.array([*vocabulary.strings, b""], pa.large_binary())
        self._cache = WordCache(
            lambda words: pa.array(
                [self._encode_word(word) for word in words], TOKEN_IDS_TYPE
            )
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._cache.encode(texts)

    def _encode_word(self, word: str) -> list[int]:
        ids = []
        for i, segment in enumerate(self._split_specials(word)):
            if i % 2:
                ids.append(self._vocabulary.special_ids[segment])
            else:
                for piece in self._find_pieces(segment):
                    ids += merge_bytes(piece.encode(), self._vocabulary)
        return ids

    def decode(self, id_lists: pa.Array) -> pa.Array:
        empty_id = len(self._strings) - 1
        ids = pc.fill_null(id_lists.flatten(), empty_id)
        tokens = self._strings.take(
            pc.if_else(pc.less(ids, 0), empty_id, pc.min_element_wise(ids, empty_id))
        )
        data = get_flat_bytes(tokens).tobytes()
        offsets = get_offsets(tokens)[get_offsets(id_lists)].tolist()
        texts = [
            data[start:stop].decode(errors="replace")
            for start, stop in zip(offsets, offsets[1:])
        ]
        return pa.array(texts, pa.string())


@lru_cache(maxsize=1)
def _get_codec(definition: str) -> BpeCodec:
    return BpeCodec(ByteVocabulary.parse(definition))
