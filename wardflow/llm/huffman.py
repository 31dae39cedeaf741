"""Canonical, length-limited Huffman coding of token ids."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from wardflow.llm.batches import sizes_to_offsets

# A code word must fit in a byte-aligned 32-bit window, which can start up to seven bits before it.
MAX_CODE_BITS = 24


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return the code lengths of the optimal prefix code with at most ``max_bits`` bits per code word.

    Uses package-merge (Larmore and Hirschberg, 1990). Each level merges the symbols with packages (pairs) from the
    previous level. A symbol's code length is the number of levels at which the minimum-weight selection includes it.
    """
    num_symbols = len(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or num_symbols > 1 << max_bits:
        raise ValueError(
            f"max_bits must lie between 1 and {MAX_CODE_BITS} and allow {num_symbols} different codes"
        )
    if num_symbols <= 1:
        return np.ones(num_symbols, np.uint8)
    count_order = np.argsort(counts, kind="stable")
    symbol_weights = counts[count_order].astype(np.int64)
    packages, levels = symbol_weights[:0], []
    for _ in range(max_bits):
        weights = np.concatenate([symbol_weights, packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < num_symbols)
        packages = weights[order][: len(order) // 2 * 2].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(num_symbols, np.uint8)
    num_selected = 2 * num_symbols - 2
    for is_symbol in reversed(levels):
        num_selected_symbols = int(is_symbol[:num_selected].sum())
        lengths[count_order[:num_selected_symbols]] += 1
        num_selected = 2 * (num_selected - num_selected_symbols)
    return lengths


@dataclass(frozen=True)
class BitStreams:
    """Encoded token ids for a batch of documents. Each stream is byte-aligned, most significant bit first."""

    data: np.ndarray
    byte_bounds: np.ndarray
    checkpoints: np.ndarray
    """Bit offset of each block, relative to the start of its document's stream."""
    block_bounds: np.ndarray


@dataclass(frozen=True)
class HuffmanCode:
    """A canonical Huffman code: ``ids`` are sorted by code length, then value, and assigned consecutive code words."""

    ids: np.ndarray
    lengths: np.ndarray
    block_tokens: int

    @classmethod
    def from_lengths(
        cls, ids: np.ndarray, lengths: np.ndarray, block_tokens: int
    ) -> HuffmanCode:
        order = np.lexsort((ids, lengths))
        return cls(
            np.asarray(ids, np.uint32)[order],
            np.asarray(lengths, np.uint8)[order],
            block_tokens,
        )

    @cached_property
    def _width(self) -> int:
        return int(self.lengths.max(initial=1))

    @cached_property
    def _slots(self) -> np.ndarray:
        """Number of decoding table entries per code word, i.e. the maximum-length bit patterns that start with it."""
        return 1 << (self._width - self.lengths.astype(np.int64))

    @cached_property
    def _encoding_table(self) -> tuple[np.ndarray, np.ndarray]:
        """Lookup table from token id to its code word (left-aligned in 64 bits) and code length."""
        table_size = int(self.ids.max(initial=0)) + 1
        codes = np.zeros(table_size, np.uint64)
        lengths = np.zeros(table_size, np.uint8)
        codes[self.ids] = sizes_to_offsets(self._slots)[:-1].astype(
            np.uint64
        ) << np.uint64(64 - self._width)
        lengths[self.ids] = self.lengths
        return codes, lengths

    @cached_property
    def _decoding_table(self) -> tuple[np.ndarray, np.ndarray]:
        """Lookup table from bit pattern to the token id and code length of its leading code word."""
        return tuple(
            np.resize(np.repeat(column, self._slots), 1 << self._width)
            for column in (self.ids, self.lengths)
        )

    def _blocks(
        self, doc_sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each block's document index and token offset in that document, and the per-document block bounds."""
        block_counts = -(-doc_sizes // self.block_tokens)
        doc_idx = np.repeat(np.arange(len(doc_sizes)), block_counts)
        block_bounds = sizes_to_offsets(block_counts)
        return (
            doc_idx,
            (np.arange(len(doc_idx)) - block_bounds[doc_idx]) * self.block_tokens,
            block_bounds,
        )

    def encode(self, ids: np.ndarray, doc_bounds: np.ndarray) -> BitStreams:
        """Encode a batch of documents, where document ``i`` is ``ids[doc_bounds[i]:doc_bounds[i + 1]]``."""
        codes, lengths = (column.take(ids) for column in self._encoding_table)
        if not lengths.all():
            raise ValueError("an id has no code word")
        doc_sizes = np.diff(doc_bounds)
        bit_offsets = sizes_to_offsets(lengths)
        byte_bounds = sizes_to_offsets((np.diff(bit_offsets[doc_bounds]) + 7) // 8)
        bit_pos = bit_offsets[:-1] + np.repeat(
            (8 * byte_bounds - bit_offsets[doc_bounds])[:-1], doc_sizes
        )

        # Accumulate code words by the 32-bit word they start in; each accumulator's low half overflows into the next.
        accumulators = np.zeros(byte_bounds[-1] // 4 + 2, np.uint64)
        np.add.at(accumulators, bit_pos >> 5, codes >> (bit_pos & 31).view(np.uint64))
        packed = (accumulators >> np.uint64(32)).astype(np.uint32)
        packed[1:] |= accumulators[:-1].astype(np.uint32)

        doc_idx, token_offsets, block_bounds = self._blocks(doc_sizes)
        checkpoints = (
            bit_pos[doc_bounds[doc_idx] + token_offsets] - 8 * byte_bounds[doc_idx]
        )
        return BitStreams(
            packed.astype(">u4").view(np.uint8), byte_bounds, checkpoints, block_bounds
        )

    def decode(self, streams: BitStreams, doc_sizes: np.ndarray) -> np.ndarray:
        """Decode documents with ``doc_sizes`` tokens. Vectorized across blocks, with one table lookup per token."""
        doc_idx, token_offsets, _ = self._blocks(doc_sizes)
        bit_pos = 8 * streams.byte_bounds[doc_idx] + streams.checkpoints
        padded = np.concatenate([streams.data, np.zeros(4, np.uint8)])
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=1).astype(
            np.uint32
        )
        ids, lengths = self._decoding_table

        decoded = np.empty((self.block_tokens, len(bit_pos)), np.uint32)
        for row in decoded:
            window = windows.take(bit_pos >> 3, mode="clip")
            pattern = (window >> (32 - self._width - (bit_pos & 7))) & (len(ids) - 1)
            row[:] = ids.take(pattern)
            bit_pos += lengths.take(pattern)
        return decoded.T[
            np.arange(self.block_tokens) < (doc_sizes[doc_idx] - token_offsets)[:, None]
        ]
