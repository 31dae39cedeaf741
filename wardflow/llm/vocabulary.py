"""Load and parse tokenizer files in the JSON format of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import sys
import unicodedata
from dataclasses import dataclass
from functools import cache
from itertools import groupby
from pathlib import Path

import regex
from tokenizers.pre_tokenizers import ByteLevel

from wardflow.llm.word_cache import has_no_split_points

BYTE_BPE_FILE = "byte_bpe_50k.json"
WORD_BPE_FILE = "word_bpe_49k.json"

# English contraction suffixes that byte-level tokenizers split into separate words.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of ``name`` in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def read_tokenizer_json(path: str) -> str:
    """Read a tokenizer file as text. It is serialized with the job, so executors do not need access to ``path``."""
    return Path(path).read_text(encoding="utf-8")


def uses_byte_level_split(config: dict) -> bool:
    """Return whether the tokenizer applies the byte-level split regex with no normalizer or prefix space."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    return (
        is_byte_level
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
    )


def has_plain_added_tokens(config: dict) -> bool:
    """Return whether all added tokens match as literal strings within a single word, regardless of context."""
    added_tokens = config["added_tokens"]
    options = ("single_word", "lstrip", "rstrip", "normalized")
    return has_no_split_points(token["content"] for token in added_tokens) and not any(
        token[option] for token in added_tokens for option in options
    )


@dataclass(frozen=True)
class ByteVocabulary:
    """A byte-level BPE vocabulary."""

    strings: list[bytes]
    """The bytes of each token, indexed by token id."""
    byte_ids: list[int]
    """The token id of each byte value."""
    merges: dict[tuple[int, int], tuple[int, int]]
    """Maps each mergeable pair of token ids to its rank and merged id."""
    special_ids: dict[str, int]

    @classmethod
    def parse(cls, definition: str) -> ByteVocabulary:
        """Parse tokenizer JSON, raising ``ValueError`` for anything other than plain byte-level BPE."""
        config = json.loads(definition)
        model = config["model"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        is_plain = model["type"] == "BPE" and not any(
            model.get(option) for option in unsupported_options
        )
        if not (
            is_plain
            and uses_byte_level_split(config)
            and has_plain_added_tokens(config)
        ):
            raise ValueError("only plain byte-level BPE tokenizers are supported")

        vocab = model["vocab"]
        alphabet = _build_byte_alphabet()
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        strings = {
            token_id: token.translate(char_to_byte).encode("latin-1", "replace")
            for token, token_id in vocab.items()
        }
        strings |= {token_id: token.encode() for token, token_id in special_ids.items()}
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        return cls(
            strings=[
                strings.get(token_id, b"") for token_id in range(max(strings) + 1)
            ],
            byte_ids=[vocab[char] for char in alphabet],
            merges={
                (vocab[left], vocab[right]): (rank, vocab[left + right])
                for rank, (left, right) in enumerate(pairs)
            },
            special_ids=special_ids,
        )


def _build_byte_alphabet() -> list[str]:
    """Return the byte-to-Unicode table: visible Latin-1 characters map to themselves, the rest in order from U+0100."""
    substitutes = map(chr, range(0x100, 0x200))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(0x100))
    ]


@cache
def character_classes() -> tuple[str, str]:
    """Return ``regex`` character classes (V1 syntax) for letters and numbers as ``tokenizers`` defines them.

    The two libraries may use different Unicode versions, so recently added characters are checked against ``tokenizers``.
    """
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    is_alphanumeric = regex.compile(r"[\p{L}\p{N}]").match
    unassigned = (
        char
        for char in map(chr, range(sys.maxunicode + 1))
        if unicodedata.category(char) == "Cn"
    )
    candidates = filter(is_alphanumeric, unassigned)
    unsupported = [
        ord(char)
        for char in candidates
        if len(pre_tokenizer.pre_tokenize_str("!" + char)) == 1
    ]
    if not unsupported:
        return r"[\p{L}]", r"[\p{N}]"
    runs = (
        [code_point for _, code_point in run]
        for _, run in groupby(enumerate(unsupported), lambda pair: pair[1] - pair[0])
    )
    ranges = "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)
    return rf"[a-zA-Z[\p{{L}}--[{ranges}]]]", rf"[0-9[\p{{N}}--[{ranges}]]]"
