"""A byte-level BPE tokenizer compiled into a deterministic finite-state transducer that counts tokens.

Each transition consumes one character and emits the number of tokens it finalizes. The transducer is the
composition of three state machines, and its state combines theirs:

1. Special token matching: the buffered characters that could still complete a special token.
2. Pre-tokenization: the character class of the current word, and the characters not yet assigned to a word.
3. BPE merging: the bytes of the current word whose tokens may still change.

All three need only bounded lookahead, so the state space is finite. It is far too large to enumerate, and a corpus
visits little of it, so transitions are compiled on first use, like the lazy DFA of a regex engine.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import regex

from wardflow.llm.bpe import merge_bytes
from wardflow.llm.vocabulary import CONTRACTIONS, ByteVocabulary, character_classes

START_STATE = 0
END_SYMBOL = 0x110000
"""The end-of-text symbol. It transitions from every state to ``START_STATE``."""

_NONE, _LETTER, _NUMBER, _SPACE, _OTHER = range(5)
_SYMBOL_BITS = 21
_SYMBOL_MASK = (1 << _SYMBOL_BITS) - 1
_SLOT_BITS = 21
# The odd number nearest to 2**64 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BREAK_MARKER = ""


class _State(NamedTuple):
    special: str = ""
    kind: int = _NONE
    held: str = ""
    pending: bytes = b""


class CountingTransducer:
    """The lazily compiled transition table for one vocabulary.

    State ids are multiples of 2**21, which leaves the low bits free. A transition's key packs a state with a
    symbol, and its value packs the next state with a token count.
    """

    def __init__(self, vocabulary: ByteVocabulary):
        specials = self._specials = set(vocabulary.special_ids)
        if any(
            token != other and token in other or regex.search(r"\s", token)
            for token in specials
            for other in specials
        ):
            raise ValueError(
                "special tokens must not contain each other or white space"
            )
        letter_class, number_class = character_classes()
        self._vocabulary = vocabulary
        self._match_kind = regex.compile(
            rf"({letter_class})|({number_class})|(\s)|(.)", regex.V1
        ).match
        self._special_starts = {
            token[:size] for token in specials for size in range(len(token))
        } | {""}
        self._token_starts = {
            token[:size]
            for token in vocabulary.strings
            for size in range(1, len(token))
        }
        self._tokens = lru_cache(maxsize=1 << 16)(
            lambda word: merge_bytes(word, vocabulary)
        )
        self._split = lru_cache(maxsize=1 << 14)(self._split)

        self._states = [_State()]
        self._numbers = {_State(): START_STATE}
        self._transitions: dict[int, int] = {}
        # A direct-mapped cache of the transitions, for vectorized NumPy lookups across lanes.
        self._slots = np.full((1 << _SLOT_BITS, 2), -1, np.int64)

    def __len__(self) -> int:
        return len(self._transitions)

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each lane by one transition and return the next states and emitted token counts."""
        keys = states | symbols
        slots = (
            keys.view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(64 - _SLOT_BITS)
        ).view(np.int64)
        cached_keys, values = self._slots.take(slots, axis=0).T
        misses = np.flatnonzero(cached_keys != keys)
        if len(misses):
            values[misses] = [self._transition(key) for key in keys[misses].tolist()]
            self._slots[slots[misses]] = np.column_stack([keys[misses], values[misses]])
        return values & ~_SYMBOL_MASK, values & _SYMBOL_MASK

    def walk(self, state: int, symbols: list[int]) -> tuple[int, int]:
        """Consume ``symbols`` in a single lane and return the final state and emitted token count."""
        total = 0
        for symbol in symbols:
            value = self._transition(state | symbol)
            state = value & ~_SYMBOL_MASK
            total = total + (value & _SYMBOL_MASK)
        return state, total

    def _transition(self, key: int) -> int:
        value = self._transitions.get(key)
        if value is None:
            symbol = key & _SYMBOL_MASK
            state, emitted = self._compile(
                self._states[key >> _SYMBOL_BITS],
                _BREAK_MARKER if symbol == END_SYMBOL else chr(symbol),
            )
            if state not in self._numbers:
                self._numbers[state] = len(self._states) << _SYMBOL_BITS
                self._states.append(state)
            value = self._transitions[key] = self._numbers[state] | emitted
        return value

    def _compile(self, state: _State, character: str) -> tuple[_State, int]:
        """Run one character, or the end-of-text break marker, through the three state machines."""
        special, kind, buffered, pending = state
        special, emitted = special + character, 0
        if character == _BREAK_MARKER:
            special, regular_chars = "", [*special, _BREAK_MARKER]
        elif special in self._specials:
            special, regular_chars, emitted = "", [_BREAK_MARKER], 1
        else:
            num_flushed = next(
                size
                for size in range(len(special) + 1)
                if special[size:] in self._special_starts
            )
            special, regular_chars = special[num_flushed:], special[:num_flushed]

        for character in regular_chars:
            kind, buffered, pieces = self._split(kind, buffered, character)
            for piece in pieces:
                if piece == _BREAK_MARKER:
                    pending, num_finalized = b"", len(self._tokens(pending))
                else:
                    pending, num_finalized = self._settle(pending + piece.encode())
                emitted += num_finalized
        return _State(special, kind, buffered, pending), emitted

    def _split(
        self, kind: int, buffered: str, character: str
    ) -> tuple[int, str, tuple[str, ...]]:
        """Advance the pre-tokenizer and return the next word kind, the buffer, and any finalized text and word breaks."""
        new_kind = self._match_kind(character).lastindex if character else _NONE
        if not buffered:
            if new_kind == kind:
                return kind, "", (character,)
            if new_kind == _SPACE or character == "'":
                return new_kind, character, (_BREAK_MARKER,)
            return new_kind, "", (_BREAK_MARKER, character)

        if kind == _SPACE:
            # If more text follows a whitespace run, its last character is split off; a space then prefixes the next word.
            if new_kind == _SPACE:
                return kind, character, (buffered,)
            if new_kind == _NONE:
                return _NONE, "", (buffered, _BREAK_MARKER)
            if buffered == " ":
                return new_kind, "", (_BREAK_MARKER, buffered, character)
            kind, flushed = _NONE, (_BREAK_MARKER, buffered)
        elif buffered + character in CONTRACTIONS:
            return _NONE, "", (buffered + character, _BREAK_MARKER)
        elif character and any(
            contraction.startswith(buffered + character) for contraction in CONTRACTIONS
        ):
            return kind, buffered + character, ()
        elif buffered == "'":
            flushed = (buffered,)
        else:
            kind = _LETTER
            flushed = ("'", _BREAK_MARKER, buffered[1:])
        kind, buffered, pieces = self._split(kind, "", character)
        return kind, buffered, flushed + pieces

    def _settle(self, word: bytes) -> tuple[bytes, int]:
        """Strip a partial word's leading tokens that no continuation can change; return the remainder and their count.

        For any continuation, a token starts either at the word's current end or at a suffix that is a prefix of
        some token. The bytes before that boundary are tokenized independently, so the common prefix of all
        these tokenizations is final.
        """
        stable_tokens = self._tokens(word)
        for start in range(len(word)):
            if stable_tokens and word[start:] in self._token_starts:
                prefix_tokens = self._tokens(word[:start])
                common_length = next(
                    (
                        i
                        for i, (a, b) in enumerate(zip(stable_tokens, prefix_tokens))
                        if a != b
                    ),
                    len(prefix_tokens),
                )
                stable_tokens = stable_tokens[:common_length]
        return word[
            sum(len(self._vocabulary.strings[token]) for token in stable_tokens) :
        ], len(stable_tokens)


def find_reset_points(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of the symbols after which the state is the same as if they were read from ``START_STATE``.

    This holds for ``END_SYMBOL``, and for a space or newline that follows a non-whitespace character.
    """
    previous = np.roll(symbols, 1)
    # All whitespace lies below U+0021, from U+0085 to U+00A0, or from U+1680 to U+3000.
    follows_non_space = (
        (previous > 0x20) & (previous < 0x85)
        | (previous > 0xA0) & (previous < 0x1680)
        | (previous > 0x3000)
    )
    return (symbols == END_SYMBOL) | follows_non_space & (
        (symbols == 0x20) | (symbols == 0x0A)
    )
