"""Token ids from the ``tokenizers`` library, packed as little-endian unsigned 32-bit integers."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from wardflow.functions.columns import ColumnOrName
from wardflow.llm.batches import (
    sizes_to_offsets,
    to_binary_array,
    to_list_array,
    map_slices,
    get_offsets,
    whole_text,
)
from wardflow.llm.vocabulary import (
    CONTRACTIONS,
    has_plain_added_tokens,
    read_tokenizer_json,
    uses_byte_level_split,
)
from wardflow.llm.word_cache import TOKEN_IDS_TYPE, SLICE_BYTES, WordCache

PACKED_ID_DTYPE = np.dtype("<u4")

# Normalizer and pre-tokenizer settings of tokenizers that use an end-of-word suffix.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = "|".join([*CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"])
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# A space or newline followed by Latin-1 letters, whose byte length the normalizers above preserve.
_PLAIN_WORD_PATTERN = re.compile("[ \n][A-Za-zÀ-ÖØ-öø-ÿ]+")
# Space and newline as represented in byte-level vocabularies.
_BYTE_LEVEL_WHITESPACE = "ĠĊ"


def encode_packed_ids(
    text: ColumnOrName, tokenizer_file: str, end_id: int | None = None
) -> Column:
    """Encode the full text as packed ids without the tokenizer's BOS/EOS tokens, appending ``end_id`` if given."""
    definition = read_tokenizer_json(tokenizer_file)

    def encode_and_pack(texts: pa.Array) -> pa.Array:
        encoded = library_encoder(definition)(texts)
        ids = encoded.flatten().to_numpy().astype(PACKED_ID_DTYPE)
        offsets = get_offsets(encoded)
        if end_id is not None:
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
        return to_binary_array(ids, offsets)

    return map_slices(whole_text(text), encode_and_pack, "binary", SLICE_BYTES)


@lru_cache(maxsize=1)
def library_encoder(definition: str) -> Callable[[pa.Array], pa.ListArray]:
    """Return a function that encodes texts as token ids, using a word cache when that cannot change the output."""
    # Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_texts(texts: pa.Array) -> pa.ListArray:
        return pa.array(
            [
                tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ],
            TOKEN_IDS_TYPE,
        )

    return (
        WordCache(_WordEncoder(tokenizer)).encode
        if _supports_word_cache(json.loads(definition))
        else encode_texts
    )


class _WordEncoder:
    """Encode a batch of words into one list of token ids per word.

    ``tokenizers`` is almost twice as fast on a single text without offsets as on separate words. Plain words are
    therefore concatenated and encoded once, and the ids are split back into words using each token's byte length.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        vocab = tokenizer.get_vocab()
        word_suffix = tokenizer.model.end_of_word_suffix or ""
        self._letter_bytes = np.zeros(max(vocab.values()) + 1, np.int64)
        self._letter_bytes[list(vocab.values())] = [
            len(token.removesuffix(word_suffix).lstrip(_BYTE_LEVEL_WHITESPACE))
            for token in vocab
        ]

    def __call__(self, words: list[str]) -> pa.ListArray:
        is_plain = np.fromiter(
            map(_PLAIN_WORD_PATTERN.fullmatch, words), bool, len(words)
        )
        plain_words = list(compress(words, is_plain.tolist()))
        other_words = list(compress(words, (~is_plain).tolist()))
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_words) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays(
            [self._together(plain_words), self._one_by_one(other_words)]
        ).take(indices)

    def _together(self, words: list[str]) -> pa.ListArray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            ["".join(words)], add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.int32)
        word_offsets = sizes_to_offsets([len(word.encode()) - 1 for word in words])
        return to_list_array(
            ids,
            np.searchsorted(sizes_to_offsets(self._letter_bytes[ids]), word_offsets),
        )

    def _one_by_one(self, words: list[str]) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        sizes = np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(words))
        return to_list_array(np.array(encoding.ids, np.int32), sizes_to_offsets(sizes))


def _supports_word_cache(config: dict) -> bool:
    """Check for byte-level BPE with one of the two supported pre-tokenizers and no word-like added tokens."""
    model = config["model"]
    normalizers = (config["normalizer"] or {}).get("normalizers")
    pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers")
    return (
        model["type"] == "BPE"
        and not (model.get("dropout") or model.get("continuing_subword_prefix"))
        and (
            uses_byte_level_split(config)
            or (normalizers, pre_tokenizers)
            == (_WORD_NORMALIZERS, _WORD_PRE_TOKENIZERS)
        )
        and all(
            byte + (model.get("end_of_word_suffix") or "") in model["vocab"]
            for byte in ByteLevel.alphabet()
        )
        and has_plain_added_tokens(config)
        and not any(
            re.fullmatch(r"\s*\w*", token["content"])
            for token in config["added_tokens"]
        )
    )
